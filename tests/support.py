"""Test helpers for comparing results and building small tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlake.model import to_ddl
from sensorlake.queries import sql
from sensorlake.sources.snapshot import SCHEMAS


def create_df(
    spark: SparkSession,
    columns: Mapping[str, str] | str,
    rows: Iterable[Sequence | Mapping],
) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(
        columns if isinstance(columns, str) else to_ddl(columns)
    )
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_snapshot(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write a Parquet snapshot with the given rows and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(StructType.fromDDL(to_ddl(columns)), tables.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table present in the snapshot."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Return rows as tuples in a deterministic order that ignores floating-point rounding differences."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value * math.pi + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match."""
    table = actual.toArrow()
    assert table.schema.names == expected.schema.names
    assert table.schema.types == expected.schema.types
    assert_same_rows(table, expected)


def assert_matches_sql(result: DataFrame, name: str, folder: str | Path) -> None:
    """Assert that the result matches the output of the named SQL statement run on the snapshot in DuckDB."""
    assert_same_table(
        result, connect_duckdb(folder).sql(sql.statement(name)).to_arrow_table()
    )


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
