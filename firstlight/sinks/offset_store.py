"""Consumer offsets, stored as one string map per topic and consumer group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    lit,
    map_from_entries,
    struct,
)

from firstlight.defaults import OFFSET_KEY_PREFIX
from firstlight.operators.offsets import CONSUMER_KEY, get_latest_commits
from firstlight.sinks.keyed_table import KeyedTable

_SCHEMA = (
    "offset_key string, topic string, group_id string, offsets map<string, string>, "
    "saves map<string, struct<batch_id: bigint, saved_at: timestamp>>"
)


class OffsetStore:
    """Maps ``offset:<topic>:<group>`` to ``{partition: offset}``, with each offset's commit time."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _SCHEMA, CONSUMER_KEY)

    def save(self, offset_ranges: DataFrame) -> int:
        """Commit the end offsets of newer ledger rows and return the number of maps written."""
        if offset_ranges.isEmpty():
            return 0
        batch_id = self.table.next_batch_id()
        incoming = get_latest_commits(offset_ranges)
        stored = _positions(self.table.matching(incoming, batch_id)).select(
            *incoming.columns
        )
        partition = col("partition_id").cast("string")
        offset_entry = struct(partition, col("until_offset").cast("string"))
        commit_entry = struct(partition, struct("batch_id", "saved_at"))
        offset_key = concat(lit(OFFSET_KEY_PREFIX), "topic", lit(":"), "group_id")
        offset_maps = (
            get_latest_commits(incoming.unionByName(stored))
            .groupBy(*CONSUMER_KEY)
            .agg(
                map_from_entries(collect_list(offset_entry)).alias("offsets"),
                map_from_entries(collect_list(commit_entry)).alias("saves"),
            )
        )
        return self.table.upsert(
            offset_maps.withColumn("offset_key", offset_key), batch_id
        )

    def load(self) -> DataFrame:
        """Return one row per topic, group and partition, with a numeric ``saved_offset``."""
        return self.as_ledger().withColumnRenamed("until_offset", "saved_offset")

    def as_ledger(self) -> DataFrame:
        """Return the latest committed offsets as ledger rows for a consumer to resume from."""
        return _positions(self.table.read())


def _positions(offset_maps: DataFrame) -> DataFrame:
    commit = col("saves")[col("partition")]
    return offset_maps.select(
        "*", explode("offsets").alias("partition", "offset")
    ).select(
        *CONSUMER_KEY,
        col("partition").cast("bigint").alias("partition_id"),
        "offset_key",
        commit["batch_id"].alias("batch_id"),
        col("offset").cast("bigint").alias("until_offset"),
        commit["saved_at"].alias("saved_at"),
    )
