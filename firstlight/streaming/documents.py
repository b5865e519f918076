"""Jobs that consume the stream of full-document writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp, lit

from firstlight import files
from firstlight.defaults import MOVIE_INDEX
from firstlight.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF
from firstlight.operators.documents import MOVIE_COLUMNS, validate_writes, parse_movies
from firstlight.operators.grouping import last_per_key
from firstlight.operators.logs import filter_rejected, filter_valid
from firstlight.operators.per_row import ensure_parallelism
from firstlight.operators.search import index_requests, match_requests
from firstlight.schemas import DOC_WRITES_SCHEMA
from firstlight.sinks.services import SearchIndexSink
from firstlight.sources.tables import stream_files
from firstlight.streaming.job import Report, StreamJob
from firstlight.streaming.state import (
    ROCKSDB_STATE_CONF,
    union_with_aggregates,
    get_aggregate_rows,
    get_input_rows,
)


class DocumentWriter(StreamJob):
    """Upserts each document's valid write with the highest ``write_id`` into ``documents``.

    The table holds the full text and is partitioned by index. The state store tracks every write
    ID and every document, so batches never read the table.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_CONF

    def __init__(self, *args, search_index: SearchIndexSink | None = None, **options):
        super().__init__(*args, **options)
        self.search_index = search_index
        self.inbox = f"{self.folder}/inbox"
        self.documents = self.keyed_table(
            "documents",
            "index_name string, doc_id string, write_id bigint, doc_version bigint, doc string",
            key=["index_name", "doc_id"],
            partition_by=["index_name"],
        )
        self.quarantine = self.log_table(
            "quarantine", f"{DOC_WRITES_SCHEMA}, reason string"
        )

    def submit(self, write_id: int, index_name: str, doc_id: str, doc: str) -> None:
        """Queue a document for the next batch as a single-item bulk request."""
        write_df = self.spark.range(1, numPartitions=1).select(
            lit(write_id).cast("bigint").alias("write_id"),
            lit(write_id).cast("bigint").alias("bulk_id"),
            current_timestamp().alias("sent_at"),
            lit(index_name).alias("index_name"),
            lit(doc_id).cast("string").alias("doc_id"),
            lit(doc).cast("string").alias("doc"),
        )
        write_df.write.mode("append").parquet(self.inbox)

    def transform(self, stream: DataFrame) -> DataFrame:
        inbox = files.make_directory(self.spark, self.inbox)
        writes = stream.unionByName(stream_files(self.spark, inbox, DOC_WRITES_SCHEMA))
        new_writes = validate_writes(writes.dropDuplicates(["write_id"]))
        key = self.documents.key
        valid_writes = filter_valid(new_writes).select(*key, "write_id", "doc")
        return union_with_aggregates(
            new_writes,
            last_per_key(valid_writes, key, ["write_id"], doc_version=count("*")),
        )

    def process(self, rows: DataFrame, batch_id: int) -> Report:
        new_writes = get_input_rows(rows)
        documents = get_aggregate_rows(rows)
        report = self.side_by_side(
            documents=lambda: self.documents.upsert(documents, batch_id),
            failed=lambda: self.quarantine.append(
                filter_rejected(new_writes), batch_id
            ),
            saved=filter_valid(new_writes).count,
        )
        if self.search_index:
            report["indexed"] = self.search_index.write_texts(documents)
        return report


class SearchAlerts(StreamJob):
    """Maintains ``alerts``: the first matching write for each saved search and movie."""

    settings = {**StreamJob.settings, **ALLOW_DUPLICATE_KEYS_CONF}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        requests: DataFrame,
        index_name: str = MOVIE_INDEX,
    ):
        super().__init__(spark, folder)
        self.searches = index_requests(requests)
        self.index = index_name
        self.alerts = self.keyed_table(
            "alerts",
            "request_id bigint, doc_id string, write_id bigint",
            ["request_id", "doc_id"],
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("index_name") == self.index).select(
            "write_id", "doc_id", "doc"
        )

    def prepare(self, batch: DataFrame) -> DataFrame:
        movies = filter_valid(parse_movies(ensure_parallelism(batch))).select(
            "write_id", *MOVIE_COLUMNS
        )
        matches = match_requests(movies, self.searches)
        return matches.groupBy(*self.alerts.key).agg(
            F.min("write_id").alias("write_id")
        )

    def process(self, rows: DataFrame, batch_id: int) -> Report:
        upserts = self.alerts.earlier_than_stored(rows, ["write_id"], batch_id)
        return {"alerts": self.alerts.upsert(upserts, batch_id)}
