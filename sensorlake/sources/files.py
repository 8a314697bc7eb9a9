"""Read whole text files as DataFrame rows, and write rows as files."""

from __future__ import annotations

import gzip
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from itertools import compress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, try_validate_utf8, when

from sensorlake.model import to_ddl
from sensorlake.runtime import fixed_task_count

# File names that are valid on every file system and that Spark does not treat as hidden.
_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]{0,199}(?<!_)")
_NUM_SUB_FOLDERS = 256
SUB_FOLDER_PATTERN = re.compile(r"[0-9a-f]{2}")
_MAX_BYTES_PER_BATCH = 1 << 20

# Limit Arrow batches: the default is 10,000 whole files or 64 MB, and a Python worker holds several copies of each.
WHOLE_FILE_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(_MAX_BYTES_PER_BATCH)
}

# Sensor files are tiny. With Spark's default open cost of 4 MB, a task would read only a few dozen of them.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": str(64 * 1024)}

# Standard CSV that preserves leading and trailing whitespace, and writes '' as "" and null as an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "maxRecordsPerFile": "250000",
}


def read_text_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one row (path, csv_text) per file under `paths`. Spark skips empty files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return files_df.select("path", col("content").cast("string").alias("csv_text"))


class HashedFiles:
    """Individual files, sharded into subdirectories by a hash of the file name. All I/O runs on executors.

    The directory must be accessible through PyArrow. Use bundles on file systems that only Spark supports.
    """

    def __init__(self, folder_uri: str):
        self._uri = _to_arrow_uri(folder_uri)
        try:
            FileSystem.from_uri(self._uri)
        except (pa.ArrowException, OSError) as error:
            raise ValueError(
                f"Single files cannot be kept at {folder_uri}; ask for bundles instead."
            ) from error

    def write(self, files_df: DataFrame) -> DataFrame:
        """Lazily write rows (file_name, csv_text) as files. The result keeps the text only of unsafely named files.

        Each file is written under a temporary name and then renamed, so task retries are safe. Evaluate the result
        with `WHOLE_FILE_SETTINGS` applied.
        """

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(self._uri)
            temp_name = f".{uuid.uuid4().hex}"
            for batch in batches:
                names = batch["file_name"].to_pylist()
                safe_mask = [
                    _SAFE_NAME_PATTERN.fullmatch(name) is not None for name in names
                ]
                for name, text in compress(zip(names, batch["csv_text"]), safe_mask):
                    fs.create_dir(shard_dir := _sub_folder(root, name))
                    with fs.open_output_stream(
                        f"{shard_dir}/{temp_name}", compression=None
                    ) as stream:
                        stream.write(text.as_buffer())
                    fs.move(f"{shard_dir}/{temp_name}", f"{shard_dir}/{name}")
                unsafe_idx = pa.array(
                    [None if is_safe else i for i, is_safe in enumerate(safe_mask)],
                    pa.int32(),
                )
                yield pa.record_batch(
                    {
                        "file_name": batch["file_name"],
                        "csv_text": batch["csv_text"].take(unsafe_idx),
                    }
                )

        return files_df.mapInArrow(write_partition, "file_name string, csv_text string")

    def read(self, listing_df: DataFrame) -> DataFrame:
        """Read (file_name, csv_text) for each (file_name, folder), where `folder` is a sharded root under this one."""

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(self._uri)
            for batch in batches:
                rows, buffered_bytes = [], 0
                for count, (name, folder) in enumerate(
                    zip(*batch.to_pydict().values()), 1
                ):
                    with fs.open_input_file(
                        f"{_sub_folder(f'{root}/{folder}', name)}/{name}"
                    ) as stream:
                        rows.append({"file_name": name, "content": stream.read()})
                    buffered_bytes += len(rows[-1]["content"])
                    if buffered_bytes > _MAX_BYTES_PER_BATCH or count == len(batch):
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0

        # Use a fixed partition count: the listing is tiny relative to the files, so its size must not set parallelism.
        paths_df = listing_df.select("file_name", "folder").repartition(
            fixed_task_count(listing_df.sparkSession), "file_name"
        )
        contents_df = paths_df.mapInArrow(
            read_partition, "file_name string, content binary"
        )
        return contents_df.select(
            "file_name", col("content").cast("string").alias("csv_text")
        )

    def move_in(self, spark: SparkSession, source_uris: Sequence[str]) -> None:
        """Move non-hidden files here from the source directories. Listing runs on executors. Safe to retry."""
        source_dirs = [
            FileSystem.from_uri(_to_arrow_uri(uri))[1] for uri in source_uris
        ]

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, _ = FileSystem.from_uri(self._uri)
            for source_idx in (i for batch in batches for i in batch["id"].to_pylist()):
                file_infos = fs.get_file_info(
                    FileSelector(source_dirs[source_idx], allow_not_found=True)
                )
                if names := [
                    info.base_name
                    for info in file_infos
                    if info.is_file and info.base_name[0] not in "._"
                ]:
                    yield pa.record_batch(
                        {"source": [source_idx] * len(names), "file_name": names}
                    )

        def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(self._uri)
            for batch in batches:
                for source_idx, name in zip(*batch.to_pydict().values()):
                    paths = [
                        f"{source_dirs[source_idx]}/{name}",
                        f"{_sub_folder(root, name)}/{name}",
                    ]
                    if [info.type for info in fs.get_file_info(paths)] == [
                        FileType.File,
                        FileType.NotFound,
                    ]:
                        fs.create_dir(_sub_folder(root, name))
                        fs.move(*paths)
                yield batch

        listing_df = spark.range(len(source_dirs)).mapInArrow(
            list_files, "source long, file_name string"
        )
        # Files with the same name go to the same task, which moves the first and leaves the duplicates in place.
        repartitioned_df = listing_df.repartition(fixed_task_count(spark), "file_name")
        repartitioned_df.mapInArrow(move_files, listing_df.schema).write.format(
            "noop"
        ).mode("append").save()

    def names(self, spark: SparkSession) -> DataFrame:
        """Return the `file_name` of every stored file, listing the shards in parallel."""

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = FileSystem.from_uri(self._uri)
            for shard_id in (i for batch in batches for i in batch["id"].to_pylist()):
                if file_infos := fs.get_file_info(
                    FileSelector(f"{root}/{shard_id:02x}", allow_not_found=True)
                ):
                    yield pa.record_batch(
                        {"file_name": [info.base_name for info in file_infos]}
                    )

        return spark.range(_NUM_SUB_FOLDERS).mapInArrow(list_files, "file_name string")


def _sub_folder(root: str, file_name: str) -> str:
    return f"{root}/{zlib.crc32(file_name.encode()) % _NUM_SUB_FOLDERS:02x}"


def decode_text(body: Column, is_compressed: Column) -> Column:
    """Decode bytes to text, or null for corrupt gzip or invalid UTF-8. Only compressed bodies are sent to Python."""

    def try_decompress(data: bytes | None) -> bytes | None:
        try:
            return None if data is None else gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return None

    @arrow_udf("binary")
    def gunzip(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [try_decompress(data) for data in bodies.to_pylist()], pa.binary()
        )

    decompressed = when(is_compressed, gunzip(when(is_compressed, body))).otherwise(
        body
    )
    return try_validate_utf8(decompressed.cast("string"))


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: Mapping[str, str]
) -> DataFrame:
    """Losslessly read files written with `CSV_WRITE_OPTIONS`. Fail if a header or row does not match the schema."""
    # Use a random null marker that matches no data, since Spark's default would also read a quoted "" as null.
    options = {
        "nullValue": uuid.uuid4().hex,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(to_ddl(schema))
        .options(**CSV_WRITE_OPTIONS, **options, lineSep="\n")
        .csv(list(paths))
    )


def _to_arrow_uri(hadoop_uri: str) -> str:
    return quote(re.sub(r"^s3[an]:", "s3:", hadoop_uri), safe=":/@")
