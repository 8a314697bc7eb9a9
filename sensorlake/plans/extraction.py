"""Extraction jobs that download archive files for a date range into the staging area."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    sha2,
    struct,
    when,
)

from sensorlake.functions.text import file_name
from sensorlake.operators import links
from sensorlake.operators.frames import (
    create_empty_df,
    find_superseded_ranks,
    union_by_name,
    with_columns_evaluated_once,
    anti_join_large_rows,
)
from sensorlake.operators.sensor_files import has_required_header
from sensorlake.runtime import materialize, pin, settings, repartition_small_scan
from sensorlake.sources.archive import Archive
from sensorlake.sources.files import SMALL_FILE_SETTINGS, decode_text
from sensorlake.sources.lake import DOWNLOAD_SCHEMA, MANIFEST_SCHEMA, Lake
from sensorlake.sources.storage import temporary_folder

STAGED, REJECTED, FAILED = STATUSES = ("staged", "rejected", "failed")
PRESENT = "present"
FOLDERS_PER_COMMIT = 7


@dataclass(frozen=True)
class DateRange:
    """The inclusive date range requested for a run."""

    start: date
    end: date

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(
                f"The start date {self.start} is after the end date {self.end}."
            )

    @classmethod
    def parse(cls, start_date: str, end_date: str) -> DateRange:
        """Parse a date range, accepting only valid dates in YYYY-MM-DD format."""
        for text in (start_date, end_date):
            if not isinstance(text, str) or not re.fullmatch(
                r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text
            ):
                raise ValueError(f"{text!r} is not a date written YYYY-MM-DD.")
        return cls(date.fromisoformat(start_date), date.fromisoformat(end_date))


def discover_folders(archive: Archive) -> DataFrame:
    """Return the day folders (folder, folder_date, link_count) on the archive's root page and linked year pages."""
    root_pages = archive.root_pages()
    return links.extract_day_folders(
        root_pages.unionByName(archive.pages(links.extract_year_folders(root_pages)))
    )


def register_folders(lake: Lake, archive: Archive, dates: DateRange) -> DataFrame:
    """Add the archive's folders in the date range to the ledger as pending, and return the newly registered ones."""
    return lake.ledger.register(
        discover_folders(archive).filter(
            col("folder_date").between(dates.start, dates.end)
        )
    )


def write_manifests(lake: Lake, archive: Archive) -> list[str]:
    """Write a file manifest for each pending folder, regardless of date, and return the non-empty ones, sorted."""
    pending = lake.ledger.pending()
    manifests = lake.manifests.partitions_of(pending)
    lake.manifests.replace(
        links.extract_data_files(archive.pages(pending), archive.root_url), manifests
    )
    return sorted(lake.manifests.partitions().intersection(manifests))


def download_pending(
    lake: Lake,
    archive: Archive,
    bundle: bool = False,
    keep_staged: bool = False,
    folders_per_commit: int = FOLDERS_PER_COMMIT,
) -> DataFrame:
    """Download the files in all pending folders, stage those with the required header, and return a status per URL.

    Files, statuses and ledger updates are committed every `folders_per_commit` folders, so an interruption loses at
    most one batch. A folder is marked processed once it has no failed URLs, and later runs retry only the failed ones.
    With `keep_staged`, URLs whose file name is already pending or retired in staging are skipped and marked `present`.
    """
    manifests = write_manifests(lake, archive)
    attempted = lake.downloads.partitions().intersection(manifests)
    already_staged = create_empty_df(lake.spark, MANIFEST_SCHEMA)
    run_number = 1 + (
        lake.downloads.read(attempted).agg(F.max("last_run")).first()[0]
        if attempted
        else 0
    )
    if keep_staged:
        already_staged = materialize(
            lake.manifests.read(manifests).join(
                lake.staging.file_names(), "file_name", "left_semi"
            )
        )
    for start in range(0, len(manifests), folders_per_commit):
        batch = manifests[start : start + folders_per_commit]
        urls = _with_last_status(lake, batch, already_staged)
        needs_download = col("status").isNull() | (col("status") == FAILED)
        responses = archive.fetch(
            urls.filter(needs_download).select(
                *MANIFEST_SCHEMA, col("attempts").alias("earlier_attempts")
            )
        )
        with temporary_folder(lake.spark, "downloads") as temp_dir:
            # Materialize before any reads so that each URL is fetched once and the statuses match what was staged.
            downloads = materialize(
                _validate_downloads(
                    responses.withColumn(
                        "attempts", expr("earlier_attempts + attempts")
                    )
                ),
                temp_dir,
            )
            _stage_accepted_files(
                lake,
                downloads,
                lake.downloads.read(
                    {*manifests[:start], *_get_same_day_manifests(batch)}
                ),
                bundle,
            )
            lake.downloads.replace(
                union_by_name(
                    [
                        urls.filter(~needs_download),
                        downloads.withColumn("last_run", lit(run_number)),
                    ]
                ),
                batch,
            )
        folders = (
            lake.downloads.read(batch)
            .groupBy("folder")
            .agg(bool_or(col("status") == FAILED).alias(FAILED))
        )
        lake.ledger.mark_processed(folders.filter(~col(FAILED)))
    return lake.downloads.read(manifests).select(*DOWNLOAD_SCHEMA)


def stage_folder(lake: Lake, folder: str, bundle: bool = False) -> DataFrame:
    """Recursively stage the plain or gzipped sensor files under a folder as if they had been downloaded."""
    files = lake.spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv*"
    )
    path = col("path")
    metadata = {
        "folder": lit(""),
        "url": path,
        "file_name": file_name(path),
        "attempts": lit(1),
    }
    with settings(lake.spark, SMALL_FILE_SETTINGS), temporary_folder(
        lake.spark, "downloads"
    ) as temp_dir:
        downloads = materialize(
            _validate_downloads(
                files.withColumns(metadata).withColumnRenamed("content", "body")
            ),
            temp_dir,
        )
        _stage_accepted_files(
            lake, downloads, create_empty_df(lake.spark, DOWNLOAD_SCHEMA), bundle
        )
        lake.downloads.append(downloads)
        return pin(downloads.drop("csv_text"))


def extract(
    lake: Lake,
    archive: Archive,
    dates: DateRange,
    bundle: bool = False,
    folders_per_commit: int = FOLDERS_PER_COMMIT,
) -> DataFrame:
    """Register the requested folders, download all pending ones, and mark those without failures as processed.

    Returns one row per ledger folder, with the number of URLs listed in this run and how many of them are staged,
    rejected and failed. A folder with an empty listing stays pending, since its page may have been unreachable.
    """
    register_folders(lake, archive, dates)
    statuses = download_pending(
        lake, archive, bundle, folders_per_commit=folders_per_commit
    )
    counts = statuses.groupBy("folder").agg(
        count("*").alias("listed"),
        *(count_if(col("status") == status).alias(status) for status in STATUSES),
    )
    return lake.ledger.folders().join(counts, "folder", "left").fillna(0)


def _with_last_status(
    lake: Lake, manifests: Sequence[str], already_staged: DataFrame
) -> DataFrame:
    """Return the manifest entries with their last known download status, which is null for new URLs."""
    join_keys = list(MANIFEST_SCHEMA)
    urls = lake.manifests.read(manifests).join(
        lake.downloads.read(manifests).select(*DOWNLOAD_SCHEMA), join_keys, "left"
    )
    urls = urls.join(
        already_staged.select(*join_keys, lit(PRESENT).alias("found")),
        join_keys,
        "left",
    )
    return (
        urls.withColumn("status", coalesce("status", "found"))
        .select(*DOWNLOAD_SCHEMA)
        .fillna(0)
    )


def _get_same_day_manifests(manifests: Sequence[str]) -> set[str]:
    """Return the given manifests plus those for the same days at the archive root or under the year folder."""
    days = [manifest.split("/")[-2] for manifest in manifests]
    return {
        *manifests,
        *(f"{year}/{day}/" for day in days for year in ("", f"/{day[:4]}")),
    }


def _stage_accepted_files(
    lake: Lake, downloads: DataFrame, previous_downloads: DataFrame, bundle: bool
) -> None:
    """Stage accepted files, deduplicating by file name across current and previous downloads to keep the lowest URL."""
    accepted, already_staged = (
        df.filter(col("status") == STAGED).withColumn("origin", struct("url", "folder"))
        for df in (downloads, previous_downloads)
    )
    superseded = find_superseded_ranks(
        union_by_name([accepted, already_staged]), "file_name", "origin"
    )
    lake.staging.deliver(
        anti_join_large_rows(repartition_small_scan(accepted, "file_name"), superseded),
        bundle,
    )


def _validate_downloads(responses: DataFrame) -> DataFrame:
    decoded = with_columns_evaluated_once(
        responses, {"text": decode_text(col("body"), col("url").endswith(".gz"))}
    )
    text = col("text")
    status = (
        when(text.isNull(), FAILED)
        .when(has_required_header(text), STAGED)
        .otherwise(REJECTED)
    )
    valid_text = when(col("status") == STAGED, text)
    return decoded.withColumn("status", status).select(
        *MANIFEST_SCHEMA,
        "status",
        "attempts",
        sha2(valid_text, 256).alias("text_sha256"),
        valid_text.alias("csv_text"),
    )
