"""Extraction of links, day folders and data files from the archive's directory listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    substring,
)

from sensorlake.functions.parsing import DATE, parse_date
from sensorlake.functions.text import file_name

_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_OTHER_ATTRIBUTE = (
    rf"""\s*+(?!href\s*+=\s*+["'])[^\s=>]++(?:\s*+=\s*+(?:{_QUOTED}|[^\s>]*+))?+"""
)
# Skip whole attributes so that "href" inside another attribute's name or value is not matched as a link.
ANCHOR_PATTERN = rf"(?i)<a(?=\s)(?:{_OTHER_ATTRIBUTE})*+\s*+href\s*+=\s*+({_QUOTED})"

YEAR_LINK_PATTERN = r"\A\d{4}/\z"
DAY_LINK_PATTERN = rf"\A{DATE}/\z"
SENSOR_FILE_PATTERN = (
    rf"\A{DATE}_[A-Za-z0-9]+_sensor_(\d{{1,18}})(?:_indoor)?\.csv(?:\.gz)?\z"
)


def extract_links(pages: DataFrame) -> DataFrame:
    """Return one row per anchor with a quoted href: all page columns except `html`, then `link_no` and the raw href."""
    page_cols = [name for name in pages.columns if name != "html"]
    anchors = pages.select(
        *page_cols,
        posexplode(regexp_extract_all("html", lit(ANCHOR_PATTERN), 1)).alias(
            "slot", "quoted"
        ),
    )
    return anchors.select(
        *page_cols,
        (col("slot") + 1).alias("link_no"),
        substring("quoted", 2, length("quoted") - 2).alias("href"),
    )


def extract_year_folders(root_pages: DataFrame) -> DataFrame:
    """Return the distinct year `folder` values, such as '2022/', linked from the root pages."""
    year_links = extract_links(root_pages).filter(col("href").rlike(YEAR_LINK_PATTERN))
    return year_links.select(col("href").alias("folder")).distinct()


def extract_day_folders(pages: DataFrame) -> DataFrame:
    """Return the day folders linked from pages (folder, html), with each folder's date and link count."""
    href = col("href")
    day_links = extract_links(pages).filter(href.rlike(DAY_LINK_PATTERN))
    folder_date = parse_date(left(href, lit(10)))
    day_folders = day_links.select(
        concat("folder", href).alias("folder"), folder_date.alias("folder_date")
    )
    return (
        day_folders.dropna()
        .groupBy("folder", "folder_date")
        .agg(count("*").alias("link_count"))
    )


def extract_data_files(pages: DataFrame, root_url: str) -> DataFrame:
    """Return the distinct (folder, url, file_name) of links on pages (folder, html) whose href contains '.csv'."""
    links = (
        extract_links(pages)
        .filter(col("href").contains(".csv"))
        .select("folder", "href")
        .distinct()
    )
    url = concat(lit(root_url), "folder", "href")
    return links.select("folder", url.alias("url"), file_name(url).alias("file_name"))


def parse_sensor_days(df: DataFrame, file_name_col: Column) -> DataFrame:
    """Parse (day, sensor_id) from daily sensor file names, dropping rows that do not match."""
    return df.select(
        parse_date(left(file_name_col, lit(10))).alias("day"),
        regexp_extract(file_name_col, SENSOR_FILE_PATTERN, 1)
        .try_cast("bigint")
        .alias("sensor_id"),
    ).dropna()
