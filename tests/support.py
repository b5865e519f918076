"""Test helpers for building small inputs and comparing results regardless of row order."""

import io
import json
import os
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firstlight.files import ManagedDirectories
from firstlight.plans.sql import load_statement, with_views
from firstlight.streaming.bounded import BoundedDedup

# Midnight at the start of 2024-03-10 in UTC+8.
DAY_ONE = datetime(2024, 3, 9, 16, tzinfo=UTC)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ACTOR_LIST_TYPE = pa.list_(
    pa.struct({"actor_id": pa.int64(), "actor_name": pa.string()})
)
_COLUMN_TYPES = {
    **dict.fromkeys(
        ["received_at", "appended_at", "saved_at", "sent_at", "reviewed_at"],
        _TIMESTAMP_TYPE,
    ),
    **dict.fromkeys(
        ["log_id", "sender_id", "partition_id", "record_offset", "ts"], pa.int64()
    ),
    **dict.fromkeys(
        ["batch_id", "from_offset", "until_offset", "movie_id"], pa.int64()
    ),
    **dict.fromkeys(
        ["write_id", "bulk_id", "request_id", "match_id", "review_id"], pa.int64()
    ),
    **dict.fromkeys(["page_from", "page_size"], pa.int32()),
    "score": pa.float64(),
    "actor_list": _ACTOR_LIST_TYPE,
}
COLUMNS = {
    "app_logs": "log_id received_at sender_id body",
    "edge_logs": "log_id received_at sender_id body",
    "device_reviews": "review_id mid reviewed_at verdict",
    "topic_records": "topic partition_id record_offset appended_at record_key record_value",
    "offset_ledger": "topic group_id partition_id batch_id from_offset until_offset saved_at",
    "seen_devices": "dt mid",
    "dau_index": "index_date mid uid ar ch vc dt hr mi ts",
    "movies": "doc_id movie_id movie_name score actor_list",
    "doc_writes": "write_id bulk_id sent_at index_name doc_id doc",
    "search_requests": "request_id match_text match_id actor_name page_from page_size",
}


def timestamp_at(hours: float = 0, **timedelta_kwargs) -> datetime:
    return DAY_ONE + timedelta(hours=hours, **timedelta_kwargs)


def millis_at(hours: float = 0, **timedelta_kwargs) -> int:
    return round(timestamp_at(hours, **timedelta_kwargs).timestamp() * 1000)


def day(number: int) -> str:
    """Return the date ``number`` days after 2024-03-10 as YYYY-MM-DD."""
    return timestamp_at(24 * number + 8).strftime("%Y-%m-%d")


def make_log_line(mid, ts, start=True, **common) -> str:
    """Build a synthetic startup log line, or an event log line if ``start=False``."""
    payload = {"start": {"entry": "icon"}} if start else {"page": {"name": "home"}}
    return json.dumps({"common": {"mid": mid, **common}, **payload, "ts": ts})


def make_topic_record(offset, hours, value, partition=0, topic="STARTUP") -> tuple:
    return topic, partition, offset, timestamp_at(hours), None, value


def make_dau_row(
    mid, day_offset, index_date=None, uid=None, ch="web", vc="v1.0.0", hr="09"
) -> tuple:
    """Build a ``dau_index`` row. ``day_offset`` and ``index_date`` are days since 2024-03-10."""
    index_dt = day(day_offset if index_date is None else index_date)
    return (
        index_dt,
        mid,
        uid,
        "001",
        ch,
        vc,
        day(day_offset),
        hr,
        "00",
        millis_at(24 * day_offset + int(hr)),
    )


def make_arrow_table(table_name: str, rows) -> pa.Table:
    columns = COLUMNS[table_name].split()
    schema = pa.schema(
        {column: _COLUMN_TYPES.get(column, pa.string()) for column in columns}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_table_df(spark, table_name: str, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_df(spark, schema: str, rows):
    """Create a DataFrame through Arrow so that no Python workers are needed."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def add_file(data_dir, table_name: str, rows) -> str:
    """Append a Parquet file to a table. Streams read the files in the order they were added."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.glob("*.parquet")))
    staging_path = table_dir / f".{file_index:04d}"
    pq.write_table(make_arrow_table(table_name, rows), staging_path)
    mtime = timestamp_at().timestamp() + file_index
    os.utime(staging_path, (mtime, mtime))
    staging_path.rename(table_dir / f"{file_index:04d}.parquet")
    return str(data_dir)


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_name in COLUMNS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(table_name)
        else:
            connection.register(table_name, make_arrow_table(table_name, []))
    return connection


def query_duckdb(query: str, data_dir) -> list[tuple]:
    """Run a DuckDB query against the input tables and the jobs' shared SQL views."""
    return connect_duckdb(data_dir).sql(with_views(query)).fetchall()


def _normalize_value(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.timestamp()
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def to_multiset(rows) -> Counter:
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_rows_equal(actual, expected) -> None:
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def assert_matches_sql(result_df, job_name: str, data_dir) -> None:
    expected = connect_duckdb(data_dir).sql(load_statement(job_name))
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())


def assert_one_on_time_record_per_device_day(result_df, data_dir, out_dir) -> None:
    """Assert that bounded deduplication keeps one arbitrary on-time record per (dt, mid).

    Invalid and out-of-window records must be written to the diverted table.
    """
    on_time_filter = "reason IS NULL AND abs(dt::DATE - arrival_dt::DATE) <= 1"
    on_time_rows = set(
        query_duckdb(
            f"SELECT dt, mid, ts FROM startups WHERE {on_time_filter}", data_dir
        )
    )
    deduped_rows = result_df.collect()
    assert set(deduped_rows) <= on_time_rows
    assert_rows_equal(
        [row[:2] for row in deduped_rows], {row[:2] for row in on_time_rows}
    )
    diverted_df = BoundedDedup(result_df.sparkSession, out_dir).diverted.read()
    diverted_clause = f"FROM records WHERE topic = 'STARTUP' AND NOT ({on_time_filter})"
    expected = query_duckdb(
        f"SELECT partition_id, record_offset {diverted_clause}", data_dir
    )
    assert_rows_equal(diverted_df.select("partition_id", "record_offset"), expected)


def list_data_files(directory) -> dict[str, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")
    }


def fail_once_in_batch(monkeypatch, batch_id: int) -> None:
    """Fail one write of the given batch at commit time, after all its files are in place."""
    original_discard = ManagedDirectories.discard
    failures = iter([OSError("made-up failure")])

    def discard_or_fail(self, folder):
        if f"_unfinished/write={batch_id}_{batch_id}_" in folder:
            for failure in failures:
                raise failure
        original_discard(self, folder)

    monkeypatch.setattr(ManagedDirectories, "discard", discard_or_fail)


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
