"""Clients for the web archive of daily sensor files, either live or replayed from recorded tables."""

from __future__ import annotations

import http.client
import logging
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, concat, lit, make_valid_utf8
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from sensorlake.operators.frames import first_per_key
from sensorlake.runtime import pin

log = logging.getLogger(__name__)

# Maximum number of requests for a URL before it is considered failed.
MAX_ATTEMPTS = 5


class Archive(Protocol):
    """A site whose `root_url` lists day and year folders, and whose day folders list files."""

    root_url: str

    def root_pages(self) -> DataFrame:
        """Return the root listing (folder, html), with `folder` set to ''. It may span several pages."""

    def pages(self, folders_df: DataFrame) -> DataFrame:
        """Return the listings (folder, html) of the given distinct day or year folders."""

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch each row's `url`, adding the `attempts` count and the `body`, which is null if all attempts failed."""


@dataclass(frozen=True)
class RecordedArchive:
    """An offline archive that replays `listings` (url, html) and `responses` (url, attempt, http_status, body)."""

    root_url: str
    listings: Callable[[], DataFrame]
    responses: Callable[[], DataFrame]

    def root_pages(self) -> DataFrame:
        return (
            self.listings()
            .filter(col("url") == self.root_url)
            .select(lit("").alias("folder"), "html")
        )

    def pages(self, folders_df: DataFrame) -> DataFrame:
        # Safe to broadcast: there are at most two folders per day and one per year.
        urls_df = broadcast(
            folders_df.select(
                "folder", concat(lit(self.root_url), "folder").alias("url")
            )
        )
        return self.listings().join(urls_df, "url").select("folder", "html")

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Replay the recorded responses, resuming after each request's `earlier_attempts`."""
        ok_df = (
            self.responses()
            .filter("http_status = 200")
            .selectExpr("url AS answered", "attempt", "body")
        )
        offset = col("attempt") - col("earlier_attempts")
        joined = requests_df.join(
            ok_df,
            (col("url") == col("answered")) & offset.between(1, MAX_ATTEMPTS),
            "left",
        )
        attempts = coalesce(offset.cast("int"), lit(MAX_ATTEMPTS)).alias("attempts")
        return first_per_key(joined, requests_df.columns, ["attempt"]).select(
            *requests_df.columns, attempts, "body"
        )


def read_url(url: str, timeout: float) -> bytes:
    """Read the body of an http, https or file URL. For a directory in a local mirror, read its index.html."""
    if url.startswith("file:") and url.endswith("/"):
        url += "index.html"
    request = urllib.request.Request(url, headers={"User-Agent": "sensorlake"})
    with urllib.request.urlopen(request, timeout=timeout) as response:
        if response.status not in (200, None):
            raise urllib.error.URLError(f"status {response.status}")
        return response.read()


@dataclass(frozen=True)
class Downloader:
    """Downloads URLs, retrying with exponential backoff. All durations are in seconds."""

    timeout: float = 60.0
    first_pause: float = 2.0
    read: Callable[[str, float], bytes] = read_url

    def download(self, url: str) -> tuple[int, bytes | None]:
        """Return the number of attempts made and the response body, which is None if all attempts failed."""
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if attempt > 1:
                time.sleep(self.first_pause * 2 ** (attempt - 2))
            try:
                return attempt, self.read(url, self.timeout)
            except (OSError, ValueError, http.client.HTTPException):
                continue
        return MAX_ATTEMPTS, None

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Download and yield one row at a time, so a task holds only one response body in memory."""
        for batch in batches:
            for i, url in enumerate(batch["url"].to_pylist()):
                attempts, body = self.download(url)
                result = batch.slice(i, 1).append_column(
                    "attempts", pa.array([attempts], pa.int32())
                )
                yield result.append_column("body", pa.array([body], pa.binary()))


@dataclass(frozen=True)
class WebArchive:
    """The live archive. Executors send at most `connections` concurrent requests to limit load on the site."""

    spark: SparkSession
    root_url: str
    connections: int = 64
    downloader: Downloader = Downloader()

    def root_pages(self) -> DataFrame:
        root_df = self.pages(self.spark.range(1).select(lit("").alias("folder")))
        if root_df.dropna().isEmpty():
            raise ConnectionError(f"The archive at {self.root_url} did not answer.")
        return root_df

    def pages(self, folders_df: DataFrame) -> DataFrame:
        responses_df = self.fetch(
            folders_df.select(
                "folder", concat(lit(self.root_url), "folder").alias("url")
            )
        )
        pages_df = pin(
            responses_df.select(
                "folder", make_valid_utf8(col("body").cast("string")).alias("html")
            )
        )
        if failed_count := pages_df.filter(col("html").isNull()).count():
            log.warning(
                "%d listing pages of %s did not answer; repeat the run for them",
                failed_count,
                self.root_url,
            )
        return pages_df

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        response_fields = [
            StructField("attempts", IntegerType()),
            StructField("body", BinaryType()),
        ]
        repartitioned_df = requests_df.repartition(self.connections, "url")
        return repartitioned_df.mapInArrow(
            self.downloader, StructType([*requests_df.schema, *response_fields])
        )
