from collections import Counter

import numpy as np
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from firstlight.llm.batches import word_hashes
from firstlight.llm.repeated_keys import SATURATED_COUNT, find_repeated_keys
from tests.llm.corpus import documents
from tests.support import assert_rows_equal, settings

# One third of the texts share a hot key, one third occur in pairs and one third are unique.
TEXTS = [["hot", f"pair{n % 3000}", f"single{n}"][n % 3] for n in range(6000)]


def find_repeated_words(docs_df):
    def extract_entries(batch):
        return {
            "key": word_hashes(batch["text"])[0],
            "doc_id": batch["doc_id"].to_numpy(),
        }

    return find_repeated_keys(
        docs_df.select("doc_id", "text"), extract_entries, {"doc_id": np.int64}, 10**8
    )


def test_counts_repeated_keys_and_spreads_hot_key_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        repeated_df = find_repeated_words(documents(spark, TEXTS))
        rows = repeated_df.withColumn("task", spark_partition_id()).collect()
    expected = [
        (n, [SATURATED_COUNT, 2][n % 3]) for n in range(len(TEXTS)) if n % 3 < 2
    ]
    assert_rows_equal([(row.doc_id, row["count"]) for row in rows], expected)
    hot_rows_per_partition = Counter(
        row.task for row in rows if row["count"] == SATURATED_COUNT
    )
    assert max(hot_rows_per_partition.values()) < hot_rows_per_partition.total() / 4


def test_task_retries_do_not_change_result(spark):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch[:100]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up failure")
            yield batch[100:]

    docs_df = documents(spark, TEXTS).repartition(3)
    assert_rows_equal(
        find_repeated_words(docs_df.mapInArrow(fail_first_attempt, docs_df.schema)),
        find_repeated_words(docs_df),
    )
