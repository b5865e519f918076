"""Kafka and Elasticsearch sinks, built on their public Spark connectors.

Both write synchronously and raise if the service rejects a row, which fails the batch.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    regexp_replace,
    struct,
    to_json,
    when,
)

from firstlight.defaults import DAU_INDEX_PREFIX
from firstlight.sinks.tables import write_and_count


@dataclass(frozen=True)
class KafkaSink:
    """Writes each record to the topic in its ``topic`` column, with at-least-once delivery."""

    brokers: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def writer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "kafka.acks": "all",
            **self.options,
        }

    def write(self, records: DataFrame) -> int:
        messages = records.select(
            "topic", col("record_key").alias("key"), col("record_value").alias("value")
        )
        return _send(messages, self.connector, self.writer_options())


@dataclass(frozen=True)
class SearchIndexSink:
    """Upserts whole documents by ID. ``index`` may contain ``{column}`` placeholders."""

    nodes: str
    index: str = f"{DAU_INDEX_PREFIX}{{dt}}"
    id_column: str = "mid"
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "es"

    def writer_options(self) -> dict[str, str]:
        return {
            "es.nodes": self.nodes,
            "es.resource": self.index,
            "es.mapping.id": self.id_column,
            "es.write.operation": "index",
            **self.options,
        }

    def write(self, documents: DataFrame) -> int:
        return _send(documents, self.connector, self.writer_options())

    def write_texts(self, documents: DataFrame) -> int:
        """Write each raw JSON object ``doc`` to the index ``index_name`` with ID ``doc_id``.

        The connector reads both values from the JSON itself, so they are prepended as fields.
        """
        metadata_json = to_json(struct("index_name", "doc_id"))
        doc_tail = regexp_replace("doc", r"\A\s*\{\s*", "")
        separator = when(doc_tail.startswith("}"), "").otherwise(",")
        merged_json = concat(
            left(metadata_json, length(metadata_json) - 1), separator, doc_tail
        )
        json_docs = documents.select(merged_json.alias("doc"))
        json_options = {
            "es.resource": "{index_name}",
            "es.mapping.id": "doc_id",
            "es.input.json": "true",
        }
        return _send(json_docs, self.connector, self.writer_options() | json_options)

    def delete(self, documents: DataFrame) -> int:
        options = self.writer_options() | {"es.write.operation": "delete"}
        return _send(documents, self.connector, options)


def _send(df: DataFrame, connector: str, options: Mapping[str, str]) -> int:
    return write_and_count(
        df,
        lambda output_df: output_df.write.format(connector)
        .options(**options)
        .mode("append")
        .save(),
    )
