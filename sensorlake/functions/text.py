"""Column expressions for parsing file paths and delimited text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    split_part,
    substring,
    substring_index,
    transform,
    when,
)

_QUOTED = r'"(?:[^"]++|"")*+"'
_ALL = 2**31 - 2


def file_name(path: Column) -> Column:
    """Return the last segment of a path."""
    return substring_index(path, "/", -1)


def parent_name(path: Column) -> Column:
    """Return the parent directory name, or '' if there is none."""
    return split_part(path, lit("/"), lit(-2))


def header_line(text: Column) -> Column:
    """Return the first line, stripping any trailing carriage return."""
    return regexp_replace(substring_index(text, "\n", 1), r"\r\z", "")


def data_lines(text: Column) -> Column:
    """Return the non-empty lines after the header, stripping any trailing carriage return from each."""
    lines = when(text.contains("\r"), split(text, r"\r?\n|\r\z")).otherwise(
        split(text, "\n")
    )
    return array_remove(F.slice(lines, 2, _ALL), "")


def split_quoted(line: Column) -> Column:
    """Split a CSV line into fields. Fields may be double-quoted, with embedded quotes escaped as ""."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.rlike(rf"\A{_QUOTED}\z"), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"({_QUOTED}|[^,]*+),"), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def header_index(header: Column, name: str) -> Column:
    """Return the zero-based index of the first occurrence of `name` in the header, or -1 if absent."""
    return (array_position(header, name) - 1).cast("int")


def field_at(fields: Column, index: Column) -> Column:
    """Return the field at a zero-based index, or '' if it is missing."""
    return coalesce(get(fields, index), lit(""))
