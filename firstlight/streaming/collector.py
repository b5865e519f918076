"""Log collector that archives every raw line, then forwards it unchanged to its topic."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from firstlight import files
from firstlight.defaults import EVENT_TOPIC, STARTUP_TOPIC, ZONE
from firstlight.functions.clock import local_day
from firstlight.operators.logs import is_routable, route_lines, with_ingest_day
from firstlight.operators.per_row import ensure_parallelism
from firstlight.schemas import TOPIC_RECORDS_SCHEMA
from firstlight.sinks.archive import filter_archivable, open_log_archive
from firstlight.sinks.services import KafkaSink
from firstlight.sinks.tables import Table
from firstlight.sources.topics import FileTopic
from firstlight.streaming.job import Report, StreamJob

# A file-backed topic has one partition, with an ID that can't collide with a Kafka partition.
FOLDER_PARTITION = -1


class Collector(StreamJob):
    """Writes ``archive``, ``topics`` and ``quarantine``; topics go to Kafka if ``broker`` is set.

    File-backed topics use ``log_id`` as the offset and ``received_at`` as the append time.
    Downstream jobs stream the archive and topic files, so these are never compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        zone: str = ZONE,
        archive_dir: str | None = None,
        topics_dir: str | None = None,
        broker: KafkaSink | None = None,
    ):
        super().__init__(spark, folder, zone)
        self.broker = broker
        self.archive = open_log_archive(spark, archive_dir or f"{folder}/archive")
        topics_dir = topics_dir or f"{folder}/topics"
        self.topics = {
            name: Table(spark, f"{topics_dir}/{name}", TOPIC_RECORDS_SCHEMA)
            for name in (STARTUP_TOPIC, EVENT_TOPIC)
        }
        self.outputs += [self.archive, *self.topics.values()]
        self.quarantine = self.log_table(
            "quarantine", "log_id bigint, ingest_dt string, reason string, body string"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("log_id", "received_at", "body")

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return with_ingest_day(route_lines(ensure_parallelism(batch_df)), self.zone)

    def process(self, batch_df: DataFrame, batch_id: int) -> Report:
        # Commit to the archive before forwarding any lines.
        archived_count = self.archive.append(filter_archivable(batch_df), batch_id)
        unroutable_df = batch_df.filter(~is_routable()).withColumnRenamed(
            "route", "reason"
        )
        return {"archived": archived_count} | self.side_by_side(
            quarantined=lambda: self.quarantine.append(unroutable_df, batch_id),
            **self._deliveries(
                _to_topic_records(batch_df.filter(is_routable())), batch_id
            ),
        )

    def topic(self, name: str) -> FileTopic:
        """Return a file-backed topic for downstream jobs. Delivery is at-least-once, like Kafka."""
        topic_dir = files.make_directory(self.spark, self.topics[name].path)
        return FileTopic(topic_dir, name, nested=True)

    def routed_lines(self) -> DataFrame:
        """Read every line and its route from the file-backed topics and the quarantine table."""
        records_df = (
            self.topics[STARTUP_TOPIC].read().union(self.topics[EVENT_TOPIC].read())
        )
        routed_df = records_df.select(
            col("record_offset").alias("log_id"),
            local_day("appended_at", self.zone).alias("ingest_dt"),
            col("topic").alias("route"),
            col("record_value").alias("body"),
        )
        return routed_df.unionByName(
            self.quarantine.read().withColumnRenamed("reason", "route")
        )

    def _deliveries(
        self, records_df: DataFrame, batch_id: int
    ) -> dict[str, Callable[[], int]]:
        """Return the write callbacks: one for Kafka if configured, otherwise one per topic."""
        if self.broker:
            return {"sent": partial(self.broker.write, records_df)}
        return {
            name: partial(
                table.append, records_df.filter(col("topic") == name), batch_id
            )
            for name, table in self.topics.items()
        }


def _to_topic_records(routed_df: DataFrame) -> DataFrame:
    return routed_df.select(
        col("route").alias("topic"),
        lit(FOLDER_PARTITION).cast("bigint").alias("partition_id"),
        col("log_id").alias("record_offset"),
        col("received_at").alias("appended_at"),
        lit(None).cast("string").alias("record_key"),
        col("body").alias("record_value"),
    )
