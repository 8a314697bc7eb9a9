import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorlake.plans import extraction
from sensorlake.plans.extraction import DateRange
from sensorlake.queries import archive, loads, sql
from sensorlake.sources.archive import Downloader, WebArchive, read_url
from tests.examples import BASE_HEADER
from tests.support import assert_same_rows, assert_same_table, connect_duckdb

SAMPLE_TEXT = f"{BASE_HEADER}\r\nü"
NO_BACKOFF_DOWNLOADER = Downloader(first_pause=0.0)


def write_listing(folder: Path, *hrefs: str) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "index.html").write_text("".join(f'<a href="{href}">' for href in hrefs))


def expected_downloads(
    connection, prior_attempts: dict[str, int] | None = None
) -> list[tuple]:
    """Simulate sequential downloads and return (folder, url, file_name, status, attempts, text) per manifest entry."""
    responses = connection.sql(
        "SELECT url, attempt, body FROM archive_responses WHERE http_status = 200"
    ).fetchall()
    bodies = {(url, attempt): body for url, attempt, body in responses}
    results = []
    for folder, url, name in connection.sql(
        sql.statement("list_folder_files")
    ).fetchall():
        attempt_range = range(
            (prior_attempts or {}).get(url, 0) + 1,
            (prior_attempts or {}).get(url, 0) + 6,
        )
        attempts = next(
            (attempt for attempt in attempt_range if (url, attempt) in bodies),
            attempt_range[-1],
        )
        body, status, text = bodies.get((url, attempts)), "failed", None
        if body is not None:
            try:
                text = (gzip.decompress(body) if url.endswith(".gz") else body).decode()
                header = text.split("\n")[0].removesuffix("\r").split(";")
                status = (
                    "staged"
                    if set(BASE_HEADER.split(";")) <= set(header)
                    else "rejected"
                )
            except (EOFError, OSError, UnicodeDecodeError):
                pass
        results.append(
            (folder, url, name, status, attempts, text if status == "staged" else None)
        )
    return results


@pytest.fixture
def indexed(data_dir):
    """Return a DuckDB connection with the requested folders indexed in the ledger."""
    connection = connect_duckdb(data_dir)
    connection.execute(
        f"CREATE TABLE indexed AS {sql.statement('index_archive_folders')}"
    )
    connection.execute(
        "CREATE OR REPLACE VIEW folder_ledger AS SELECT folder, processed FROM indexed"
    )
    return connection


@pytest.mark.parametrize(
    "dates",
    [("2022-3-1", "2022-03-02"), ("20220301",) * 2, ("2022-02-30",) * 2, (None, None)],
)
def test_date_range_rejects_invalid_dates(dates):
    with pytest.raises(ValueError):
        DateRange.parse(*dates)


def test_date_range_rejects_start_after_end():
    with pytest.raises(ValueError, match="after"):
        DateRange.parse("2022-03-02", "2022-03-01")


@pytest.mark.parametrize(
    ("failures", "expected"), [(0, (1, b"ok")), (4, (5, b"ok")), (5, (5, None))]
)
def test_download_makes_at_most_five_attempts(failures, expected):
    calls = []

    def flaky_read(url: str, timeout: float) -> bytes:
        calls.append(url)
        if len(calls) <= failures:
            raise TimeoutError
        return b"ok"

    assert (
        Downloader(first_pause=0.0, read=flaky_read).download("somewhere") == expected
    )
    assert len(calls) == expected[0]


def test_downloads_match_recorded_responses(spark, data_dir):
    downloads = expected_downloads(connect_duckdb(data_dir))
    expected = [
        (*entry, text and hashlib.sha256(text.encode()).hexdigest())
        for *entry, text in downloads
    ]
    assert_same_rows(archive.download_and_stage_files(spark, data_dir), expected)


def test_extraction_counts_match_recorded_responses(spark, data_dir, indexed):
    counts = Counter(
        (folder, status) for folder, _, _, status, _, _ in expected_downloads(indexed)
    )
    expected = []
    for folder, processed in indexed.sql("FROM folder_ledger").fetchall():
        staged, rejected, failed = (
            counts[folder, status] for status in ("staged", "rejected", "failed")
        )
        is_complete = staged + rejected > 0 and failed == 0
        expected.append(
            (
                folder,
                processed or is_complete,
                staged + rejected + failed,
                staged,
                rejected,
                failed,
            )
        )
    assert_same_rows(archive.extract_archive(spark, data_dir), expected)


def test_resumed_extraction_matches_recorded_responses(spark, data_dir):
    connection, rows = connect_duckdb(data_dir), []
    staged_keys = {
        key
        for (key,) in connection.sql("SELECT object_key FROM staged_files").fetchall()
    }
    first_run = expected_downloads(connection)
    second_run = expected_downloads(
        connection, {url: attempts for _, url, _, _, attempts, _ in first_run}
    )
    for run_results in zip(sorted(first_run), sorted(second_run)):
        run = 2 if run_results[0][3] == "failed" else 1
        folder, url, name, status, attempts, text = run_results[run - 1]
        outcome = (
            status,
            run,
            attempts,
            text and hashlib.sha256(text.encode()).hexdigest(),
        )
        is_present = staged_keys & {f"files/new/{name}", f"files/processed/{name}"}
        rows.append(
            (folder, url, *(("present", 0, 0, None) if is_present else outcome))
        )
    pending_folders = {row[0] for row in rows if row[2] == "failed"}
    assert {row[3] for row in rows} == {0, 1, 2}
    assert_same_rows(
        archive.resume_extraction(spark, data_dir),
        [(*row, row[0] not in pending_folders) for row in rows],
    )


def test_restart_does_not_download_committed_files_again(
    spark, lake, tmp_path, monkeypatch
):
    root = tmp_path / "mirror"
    days = ["2022-03-01", "2022-03-02", "2022-03-03"]
    log_path = tmp_path / "requests"
    write_listing(root, *(f"{day}/" for day in days))
    for day in days:
        write_listing(root / day, "same.csv", *["absent.csv"] * (day == days[1]))
        (root / day / "same.csv").write_text(f"{BASE_HEADER}\n{day}")

    def read_and_log(url: str, timeout: float) -> bytes:
        with log_path.open("a") as log_file:
            log_file.write(f"{url}\n" * url.endswith(".csv"))
        return read_url(url, timeout)

    mirror = WebArchive(
        spark, f"{root.as_uri()}/", 1, Downloader(first_pause=0.0, read=read_and_log)
    )
    dates = DateRange.parse(days[0], days[-1])
    deliver_calls = iter([lake.staging.deliver] * 2)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(lake.staging, "deliver", lambda *args: next(deliver_calls)(*args))
        extraction.extract(lake, mirror, dates, bundle=True, folders_per_commit=1)
    ledger_df = extraction.extract(lake, mirror, dates, bundle=True).select(
        "folder", "processed"
    )
    assert_same_rows(ledger_df, [(f"{day}/", day != days[1]) for day in days])
    request_counts = Counter(
        url.partition("2022-03-")[2] for url in log_path.read_text().split()
    )
    assert request_counts == {
        "01/same.csv": 1,
        "02/same.csv": 1,
        "02/absent.csv": 10,
        "03/same.csv": 2,
    }
    assert dict(lake.staging.files().collect()) == {
        "same.csv": f"{BASE_HEADER}\n{days[0]}"
    }


def test_archive_to_warehouse_matches_reference_sql(spark, data_dir, indexed, tmp_path):
    files = dict(
        indexed.sql("SELECT object_key, csv_text FROM staged_files").fetchall()
    )
    downloads_by_url_desc = sorted(
        expected_downloads(indexed), key=lambda entry: entry[1], reverse=True
    )
    files |= {
        f"files/new/{name}": text
        for _, _, name, _, _, text in downloads_by_url_desc
        if text
    }
    pq.write_table(
        pa.table({"object_key": list(files), "csv_text": list(files.values())}),
        tmp_path / "files.parquet",
    )
    indexed.execute(
        f"CREATE OR REPLACE VIEW staged_files AS FROM '{tmp_path}/files.parquet'"
    )
    expected = indexed.sql(sql.statement("described_facts")).to_arrow_table()
    assert_same_table(loads.run_archive_to_warehouse(spark, data_dir), expected)


def test_mirror_crawl_leaves_folder_pending_when_a_download_fails(
    spark, lake, tmp_path
):
    root = tmp_path / "mirror"
    flat_dir = root / "2022-03-01"
    nested_dir = root / "2022" / "2022-03-02"
    write_listing(root, "2022-03-01/", "2022-03-03/", "2022/")
    write_listing(root / "2022", "2022-03-02/")
    write_listing(flat_dir, "a.csv", "b.csv.gz", "notice.csv", "notes.txt")
    write_listing(nested_dir, "a.csv", "absent.csv", "cut.csv.gz", "surrogate.csv")
    # The corrupt response bodies are synthetic test data.
    bodies = {
        flat_dir / "a.csv": SAMPLE_TEXT.encode(),
        flat_dir / "b.csv.gz": gzip.compress(SAMPLE_TEXT.encode()),
        flat_dir / "notice.csv": b"Back soon",
        nested_dir / "a.csv": BASE_HEADER.encode(),
        nested_dir / "cut.csv.gz": gzip.compress(SAMPLE_TEXT.encode())[:-5],
        nested_dir / "surrogate.csv": SAMPLE_TEXT.encode() + b"\xed\xa0\x80",
    }
    for path, body in bodies.items():
        path.write_bytes(body)
    mirror = WebArchive(spark, f"{root.as_uri()}/", 2, NO_BACKOFF_DOWNLOADER)
    dates = DateRange.parse("2022-03-01", "2022-03-02")

    expected_first_run = [
        ("2022-03-01/", True, 3, 2, 1, 0),
        ("2022/2022-03-02/", False, 4, 1, 0, 3),
    ]
    assert_same_rows(extraction.extract(lake, mirror, dates), expected_first_run)
    assert dict(lake.staging.files().collect()) == {
        "a.csv": SAMPLE_TEXT,
        "b.csv.gz": SAMPLE_TEXT,
    }

    write_listing(nested_dir, "absent.csv")
    (nested_dir / "absent.csv").write_bytes(SAMPLE_TEXT.encode())
    expected_second_run = [
        ("2022-03-01/", True, 0, 0, 0, 0),
        ("2022/2022-03-02/", True, 1, 1, 0, 0),
    ]
    assert_same_rows(extraction.extract(lake, mirror, dates), expected_second_run)
    assert lake.manifests.read().count() == 4


def test_unreachable_archive_raises_connection_error(spark, tmp_path):
    with pytest.raises(ConnectionError):
        extraction.discover_folders(
            WebArchive(spark, f"{tmp_path.as_uri()}/", 1, NO_BACKOFF_DOWNLOADER)
        )
