"""Tests for data passed to the Kafka and search connectors, using Spark's JSON writer as a stub."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from firstlight.cli import jobs
from firstlight.schemas import TOPIC_RECORDS_SCHEMA
from firstlight.sinks.services import KafkaSink, SearchIndexSink
from firstlight.sources.tables import stream_table
from firstlight.sources.topics import KafkaTopic, from_kafka_rows, open_retained_topic
from firstlight.streaming.collector import Collector
from firstlight.streaming.daily_active import DailyActive
from firstlight.streaming.job import Pace
from tests.support import (
    add_file,
    assert_rows_equal,
    timestamp_at,
    day,
    make_log_line,
    millis_at,
    make_topic_record,
    make_df,
)

JOBS = jobs()
# Placeholder addresses; nothing connects to them.
BROKERS = "broker.invalid:9092"
NODES = "search.invalid"


def test_collector_routes_each_line_to_its_topic(spark, tmp_path, out_dir):
    sink_path = str(tmp_path / "sent")
    bodies = [make_log_line("a", 1), make_log_line("a", 2, start=False), "junk"]
    data_dir = add_file(
        tmp_path,
        "app_logs",
        [(n, timestamp_at(), 0, body) for n, body in enumerate(bodies)],
    )
    kafka_sink = KafkaSink(BROKERS, {"path": sink_path}, connector="json")
    assert kafka_sink.writer_options()["kafka.bootstrap.servers"] == BROKERS
    Collector(spark, out_dir, broker=kafka_sink).run(
        stream_table(spark, data_dir, "app_logs")
    )
    assert_rows_equal(
        spark.read.json(sink_path), [("STARTUP", bodies[0]), ("EVENT", bodies[1])]
    )


def test_failed_index_write_is_retried_on_restart(spark, tmp_path, out_dir):
    data_dir = add_file(
        tmp_path,
        "topic_records",
        [make_topic_record(0, 1, make_log_line("a", millis_at(1)))],
    )
    stream_df = open_retained_topic(data_dir, "STARTUP").stream(spark)
    (tmp_path / "a file").write_text("")
    failing_sink, healthy_sink = (
        SearchIndexSink(NODES, options={"path": str(tmp_path / name)}, connector="json")
        for name in ("a file/sent", "sent")
    )
    with pytest.raises(StreamingQueryException):
        DailyActive(spark, out_dir, search_index=failing_sink).run(stream_df)
    assert DailyActive(spark, out_dir).ledger.read().isEmpty()
    DailyActive(spark, out_dir, search_index=healthy_sink).run(stream_df)
    assert_rows_equal(
        spark.read.json(healthy_sink.options["path"]).select("dt", "mid"),
        [(day(0), "a")],
    )
    expected_options = {"es.resource": "dau_info_{dt}", "es.mapping.id": "mid"}
    assert healthy_sink.writer_options().items() >= expected_options.items()


def test_subscription_starts_at_latest_unless_offsets_are_given():
    topic = KafkaTopic(BROKERS, "STARTUP", "G", partitions=2)
    assert (
        topic.reader_options().items()
        >= {"subscribe": "STARTUP", "groupIdPrefix": "G"}.items()
    )
    assert topic.starting_offsets(None) == "latest"
    assert json.loads(topic.starting_offsets({1: 2**40})) == {
        "STARTUP": {"0": -2, "1": 2**40}
    }
    assert topic.since(timestamp_at(1)).reader_options()["startingTimestamp"] == str(
        millis_at(1)
    )


def test_kafka_rows_are_converted_to_topic_records(spark):
    columns = "key binary, value binary, topic string, partition int, offset bigint"
    kafka_df = make_df(
        spark,
        f"{columns}, timestamp timestamp",
        [(None, "é".encode(), "T", 3, 7, timestamp_at())],
    )
    expected_df = make_df(
        spark, TOPIC_RECORDS_SCHEMA, [make_topic_record(7, 0, "é", 3, "T")]
    )
    assert from_kafka_rows(kafka_df).dtypes == expected_df.dtypes
    assert_rows_equal(from_kafka_rows(kafka_df), expected_df)


@pytest.fixture
def handed_over(monkeypatch):
    """Capture the options and rows of each connector write."""
    writes = []

    def fake_send(rows, connector, options):
        writes.append((options, rows.collect()))
        return len(writes[-1][1])

    monkeypatch.setattr("firstlight.sinks.services._send", fake_send)
    return writes


def test_collector_job_writes_to_configured_brokers(spark, tmp_path, handed_over):
    data_dir = add_file(
        tmp_path, "app_logs", [(0, timestamp_at(), 0, make_log_line("a", 1))]
    )
    JOBS["collect_logs"](spark, data_dir, brokers=BROKERS)
    [(options, rows)] = handed_over
    assert options["kafka.bootstrap.servers"] == BROKERS
    assert_rows_equal(rows, [("STARTUP", None, make_log_line("a", 1))])


def test_retracted_document_is_deleted_from_processing_day_index(
    spark, tmp_path, handed_over
):
    add_file(
        tmp_path,
        "topic_records",
        [make_topic_record(0, 25, make_log_line("a", millis_at(5)))],
    )
    data_dir = add_file(
        tmp_path,
        "topic_records",
        [make_topic_record(0, 4, make_log_line("a", millis_at(4)), 1)],
    )
    trigger_config = Pace(files_per_batch=1)
    JOBS["dau_stream_processing_day"](
        spark, data_dir, search_nodes=NODES, pace=trigger_config
    )
    assert {options["es.resource"] for options, _ in handed_over} == {
        "dau_info_{index_date}"
    }
    operations = [
        (options["es.write.operation"], row.index_date)
        for options, rows in handed_over
        for row in rows
    ]
    assert operations == [("index", day(1)), ("index", day(0)), ("delete", day(1))]


def test_bulk_upsert_routes_documents_to_target_indexes(spark, tmp_path, handed_over):
    writes = [
        (1, 1, timestamp_at(), "movies", "7", ' { "name": "x"}'),
        (2, 1, timestamp_at(), "tests", 'a"b', "{ }"),
    ]
    JOBS["doc_bulk_upsert"](
        spark, add_file(tmp_path, "doc_writes", writes), search_nodes=NODES
    )
    [(options, rows)] = handed_over
    assert (
        options.items()
        >= {"es.resource": "{index_name}", "es.mapping.id": "doc_id"}.items()
    )
    assert [json.loads(row.doc) for row in sorted(rows)] == [
        {"index_name": "movies", "doc_id": "7", "name": "x"},
        {"index_name": "tests", "doc_id": 'a"b'},
    ]


@pytest.mark.parametrize(
    "name, first_start",
    [
        ("dau_resume", 4),
        ("resume_from_offsets", 4),
        ("offset_store_handover", 4),
        ("subscribe_latest", 9),
    ],
)
def test_kafka_stream_starts_at_committed_or_latest_offsets(
    spark, tmp_path, monkeypatch, name, first_start
):
    for table in ("dau_index", "seen_devices", "topic_records"):
        add_file(tmp_path, table, [])
    data_dir = add_file(
        tmp_path, "offset_ledger", [("STARTUP", "G", 0, 1, 0, 4, timestamp_at())]
    )
    schema = "topic string, partition_id bigint, first_offset bigint, end_offset bigint"
    bounds_df = make_df(spark, schema, [("STARTUP", 0, 2, 9), ("STARTUP", 1, 0, 5)])
    captured_options = []

    def fake_stream(topic, spark, starts=None):
        captured_options.append(topic.stream_options(spark, starts))
        return open_retained_topic(data_dir, topic.name).stream(spark)

    monkeypatch.setattr(KafkaTopic, "bounds", lambda topic, spark: bounds_df)
    monkeypatch.setattr(KafkaTopic, "stream", fake_stream)
    JOBS[name](spark, data_dir, group="G", brokers=BROKERS)
    assert json.loads(captured_options[0]["startingOffsets"]) == {
        "STARTUP": {"0": first_start, "1": 5}
    }
    assert (
        captured_options[0]["kafka.bootstrap.servers"] == BROKERS
        and "maxOffsetsPerTrigger" in captured_options[0]
    )
