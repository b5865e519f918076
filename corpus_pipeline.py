"""Build a tokenized training mix from raw documents.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage takes a session, the previous stage's output, and the input table directory. Stage
outputs are materialized as Parquet, so losing an executor recomputes at most part of one stage.
See each stage's operator for how it handles null, empty and duplicate rows.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from firstlight.llm import bpe, jobs
from firstlight.llm.mixing import mix_sources
from firstlight.llm.near_duplicates import drop_near_duplicates
from firstlight.llm.secret_scan import redact_secrets
from firstlight.llm.toxicity import score_toxicity
from firstlight.session import build_session
from firstlight.workspace import materialize, scratch_space

# Output columns of every stage except the last. Any other input columns are dropped.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop documents scoring 0.3 or more."""
    scored_df = score_toxicity(docs, jobs.train_toxicity_model(spark, data_dir))
    return scored_df.filter(col("score") < jobs.TOXICITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the affected documents."""
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redact_secrets(docs).withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero, one or two times."""
    return mix_sources(docs, **jobs.MIX_OPTIONS).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each row's text as token ``ids``."""
    encoded_df = bpe.encode(docs, jobs.load_tokenizer_vocabulary(spark))
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secrets", mask_secrets),
    ("mix", mix),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, retaining only the final output in the shared directory."""
    docs = jobs.read_corpus(spark, data_dir)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_space(spark) as persist_result:
        for stage in intermediate_stages:
            docs = materialize(stage(spark, docs, data_dir))
        return persist_result(final_stage(spark, docs, data_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents and labels")
    parser.add_argument("out_dir", help="a new folder for the tokenized mix")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir).write.parquet(
        arguments.out_dir
    )
