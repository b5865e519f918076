"""Parquet and Kafka topic sources that produce rows of ``schemas.TOPIC_RECORDS_SCHEMA``."""

import json
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field, replace
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firstlight.defaults import DEFAULT_GROUP
from firstlight.operators.offsets import get_partition_bounds
from firstlight.operators.skew import get_shuffle_partitions
from firstlight.schemas import POSITION_COLUMNS, TOPIC_RECORDS_SCHEMA
from firstlight.sources.tables import (
    batch_limit_options,
    literal_dataframe,
    repartition_small_file,
    stream_files,
    table_path,
)

_KAFKA_EARLIEST = -2
_BATCH_RECORDS_PER_TASK = 500_000
_BOUNDS_SCHEMA = (
    "topic string, partition_id bigint, first_offset bigint, end_offset bigint"
)


@dataclass(frozen=True)
class FileTopic:
    """Topic ``name``, backed by the Parquet files at ``path`` (read recursively if ``nested``).

    Files need not be in arrival order. ``ends`` limits the topic to an earlier snapshot: only the
    given partitions are read, up to their exclusive end offsets.
    """

    path: str
    name: str
    files_per_batch: int | None = None
    nested: bool = False
    ends: Mapping[int, int] | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.schema(TOPIC_RECORDS_SCHEMA).option(
            "recursiveFileLookup", self.nested
        )
        return reader.parquet(self.path).filter(self._has_record())

    def bounds(self, spark: SparkSession) -> DataFrame:
        """Return each partition's offset bounds without scanning record payloads."""
        return get_partition_bounds(self.read(spark))

    def stream(
        self, spark: SparkSession, offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Stream records starting at ``offsets``; unlisted partitions are read in full."""
        options = {
            "recursiveFileLookup": self.nested,
            **batch_limit_options(spark, self.files_per_batch),
        }
        df = stream_files(spark, self.path, TOPIC_RECORDS_SCHEMA, **options).filter(
            self._has_record()
        )
        filtered_df = df.filter(start_offset_filter(offsets)) if offsets else df
        return repartition_small_file(filtered_df, self.path)

    def _has_record(self) -> Column:
        in_topic, partition, offset = col("topic") == self.name, *map(
            col, POSITION_COLUMNS
        )
        if self.ends is None:
            return in_topic
        end_filters = [
            (partition == p) & (offset < end) for p, end in self.ends.items()
        ]
        return in_topic & _balanced_or(end_filters)


def start_offset_filter(offsets: Mapping[int, int]) -> Column:
    """Build a start-offset filter from simple comparisons, so Parquet pushdown skips row groups."""
    partition, offset = map(col, POSITION_COLUMNS)
    start_filters = [
        (partition == p) & (offset >= start) for p, start in offsets.items()
    ]
    ids = sorted(offsets)
    gap_filters = [
        partition.between(a + 1, b - 1) for a, b in pairwise(ids) if a + 1 < b
    ]
    return _balanced_or(
        [*start_filters, *gap_filters, partition < ids[0], partition > ids[-1]]
    )


def _balanced_or(conditions: Sequence[Column]) -> Column:
    """Combine conditions in a balanced OR tree; chaining thousands overflows the stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return _balanced_or(conditions[::2]) | _balanced_or(conditions[1::2])


def open_retained_topic(
    data_dir: str, name: str, files_per_batch: int | None = None
) -> FileTopic:
    """Open a topic stored in the ``topic_records`` table."""
    return FileTopic(table_path(data_dir, "topic_records"), name, files_per_batch)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Kafka needs a start offset for every partition; set ``partitions`` if some may still be empty.
    """

    brokers: str
    name: str
    group: str = DEFAULT_GROUP
    partitions: int = 0
    options: Mapping[str, str] = field(default_factory=dict)

    def since(self, start_time: datetime) -> "KafkaTopic":
        """Return a copy that initially reads from ``start_time``, whenever the query is started."""
        start_options = {
            "startingTimestamp": str(int(start_time.timestamp() * 1000)),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return replace(self, options={**self.options, **start_options})

    def reader_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "groupIdPrefix": self.group,
            **self.options,
        }

    def starting_offsets(self, offsets: Mapping[int, int] | None) -> str:
        if not offsets:
            return "latest"
        default_offsets = dict.fromkeys(range(self.partitions), _KAFKA_EARLIEST)
        return json.dumps({self.name: {**default_offsets, **offsets}})

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_rows(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )

    def bounds(self, spark: SparkSession) -> DataFrame:
        """Fetch each partition's offset bounds from the broker without consuming records."""
        kafka = spark._jvm.org.apache.kafka
        config = {
            name.removeprefix("kafka."): value
            for name, value in self.reader_options().items()
            if name.startswith("kafka.")
        }
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(config, deserializer, deserializer)
        ) as client:
            partition_ids = [
                partition.partition() for partition in client.partitionsFor(self.name)
            ]
            partitions = [
                kafka.common.TopicPartition(self.name, p) for p in partition_ids
            ]
            earliest = client.beginningOffsets(partitions)
            latest = client.endOffsets(partitions)
        rows = [
            (self.name, tp.partition(), earliest[tp], latest[tp]) for tp in partitions
        ]
        return literal_dataframe(spark, _BOUNDS_SCHEMA, rows)

    def stream_options(
        self, spark: SparkSession, offsets: Mapping[int, int] | None
    ) -> dict[str, str]:
        return {
            "startingOffsets": self.starting_offsets(offsets),
            "maxOffsetsPerTrigger": str(
                get_shuffle_partitions(spark) * _BATCH_RECORDS_PER_TASK
            ),
            **self.reader_options(),
        }

    def stream(
        self, spark: SparkSession, offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Stream records from ``offsets``, or else from latest. A checkpoint overrides both."""
        reader = spark.readStream.format("kafka").options(
            **self.stream_options(spark, offsets)
        )
        return from_kafka_rows(reader.load())


Topic = FileTopic | KafkaTopic


def open_topic(
    data_dir: str,
    name: str,
    group: str,
    brokers: str | None,
    files_per_batch: int | None,
) -> Topic:
    """Open the Kafka topic if ``brokers`` is set, otherwise the retained topic in ``data_dir``."""
    if brokers:
        return KafkaTopic(brokers, name, group)
    return open_retained_topic(data_dir, name, files_per_batch)


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the topic record schema."""
    return df.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("appended_at"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("record_value"),
    )
