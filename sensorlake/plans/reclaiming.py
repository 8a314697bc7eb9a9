"""Identify transformed files that are safe to delete after loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count_if,
    element_at,
    lit,
    octet_length,
    sort_array,
    transform,
    when,
    xxhash64,
)

from sensorlake.functions.text import data_lines, header_line
from sensorlake.model import DIMENSIONS, FACTS, TableSpec
from sensorlake.operators import table_files
from sensorlake.operators.facts import belongs_to
from sensorlake.operators.frames import union_by_name, with_columns_evaluated_once
from sensorlake.operators.table_files import ROW_ORDER
from sensorlake.plans.loading import check_facts
from sensorlake.runtime import materialize
from sensorlake.sources.lake import Lake
from sensorlake.sources.storage import Folder, temporary_folder
from sensorlake.sources.warehouse import Warehouse

_STATES = ("stored", "unusable", "orphan")


def reclaim(lake: Lake) -> DataFrame:
    """Review the files loaded since the last review and record those that are safe to delete in `lake.reclaimable`.

    Every row is reconciled against the warehouse. Orphan rows (valid but not stored, usually because a dimension row
    is missing) are written back to the zone under their original object key, so a later load handles them the same
    way. Folders left behind by interrupted jobs are also recorded. Nothing is deleted, and the warehouse is unchanged.

    Returns one row per file with its `action` (reclaim, carry_over, or keep if it is outside the table folders), its
    size, and its total and per-state row counts.
    """
    zone, spark = lake.zone, lake.spark
    review, deliveries = zone.begin_review()
    # Two bundles may contain the same object key, so prefix it with a hash of the path to count their rows separately.
    files = zone.files(deliveries).withColumnRenamed("object_key", "given_key")
    files = files.withColumn(
        "object_key", concat_ws("/", xxhash64("path"), "given_key")
    )
    with temporary_folder(spark, "facts") as temp_dir:
        row_states = _classify_rows(files, lake.warehouse, temp_dir)
        state = col("state")
        counts = (count_if(state == name).alias(f"{name}_rows") for name in _STATES)
        orphans = sort_array(
            collect_list(when(state == "orphan", col("line_no")))
        ).alias("orphans")
        file_stats = materialize(row_states.groupBy("object_key").agg(*counts, orphans))
    zone.import_files(
        _build_orphan_files(
            files.join(file_stats.filter("orphan_rows > 0"), "object_key")
        ),
        review,
    )

    action = when(col("orphan_rows") > 0, "carry_over").otherwise("reclaim")
    loaded = _with_file_sizes(files).join(file_stats, "object_key", "left")
    loaded = loaded.withColumns({"action": action, "object_key": col("given_key")})
    unloadable = _with_file_sizes(zone.files(zone.unloadable())).withColumn(
        "action", lit("keep")
    )
    count_columns = [f"{name}_rows" for name in _STATES]
    report = union_by_name([loaded, unloadable]).select(
        "object_key", "action", "size_bytes", "data_rows", *count_columns, "path"
    )
    report = materialize(report.fillna(0))

    reclaimable = (
        report.filter("action != 'keep'")
        .groupBy("path")
        .agg(F.sum("size_bytes").alias("size_bytes"))
    )
    unused_folders = [
        (uri, Folder(spark, uri).size())
        for uri in zone.unused_folders() + lake.staging.unused_folders()
    ]
    lake.reclaimable.record(
        reclaimable.union(spark.createDataFrame(unused_folders, reclaimable.schema)),
        review,
    )
    zone.end_review(review)
    return report.drop("path")


def _classify_rows(files: DataFrame, warehouse: Warehouse, temp_dir: str) -> DataFrame:
    """Return the `state` of every data row. Reads only the daily fact partitions that the files reference."""

    def classify(df: DataFrame, spec: TableSpec, stored: DataFrame) -> DataFrame:
        joined = df.join(
            stored.select(*spec.key, lit(True).alias("is_stored")),
            list(spec.key),
            "left",
        )
        state = (
            when(col("is_unusable"), "unusable")
            .when(col("is_stored"), "stored")
            .otherwise("orphan")
        )
        return joined.select(*ROW_ORDER, state.alias("state"))

    star, row_states = warehouse.star(), []
    for spec in DIMENSIONS:
        rows = table_files.parse_dimension_rows(files, spec).withColumn(
            "is_unusable", col("fault").isNotNull()
        )
        row_states.append(classify(rows, spec, star[spec]))
    facts = materialize(
        check_facts(
            table_files.fact_rows(files), {spec: star[spec] for spec in DIMENSIONS}
        ),
        temp_dir,
    )
    facts = facts.withColumn(
        "is_unusable", col("reason").isin("malformed", "no_measure")
    )
    days = warehouse.tables[FACTS[0]].partitions_of(facts.filter("reason IS NULL"))
    row_states += [
        classify(
            facts.filter(belongs_to(spec)), spec, warehouse.tables[spec].read(days)
        )
        for spec in FACTS
    ]
    return union_by_name(row_states)


def _build_orphan_files(files: DataFrame) -> DataFrame:
    """Rebuild each file with only its header and orphan rows. CRLF line endings preserve any trailing CR in a row."""
    with_lines = with_columns_evaluated_once(
        files, {"lines": data_lines(col("csv_text"))}
    )
    orphan_lines = transform(
        "orphans", lambda line_no: element_at("lines", line_no.cast("int"))
    )
    text = concat_ws("\r\n", header_line(col("csv_text")), orphan_lines, lit(""))
    return with_lines.select(
        col("given_key").alias("object_key"), text.alias("csv_text")
    )


def _with_file_sizes(files: DataFrame) -> DataFrame:
    sizes = {
        "size_bytes": octet_length("csv_text"),
        "data_rows": F.size(data_lines(col("csv_text"))),
    }
    return files.withColumns(
        {name: size.cast("bigint") for name, size in sizes.items()}
    ).drop("csv_text")
