"""Tests common to all operators: empty input, column name collisions and query plans."""

import pytest
from pyspark.sql.functions import array, col, concat, lit, make_valid_utf8, struct

from firstlight.llm import bpe, jobs
from firstlight.llm.mixing import mix_sources
from firstlight.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from firstlight.llm.neighbours import build_index, search
from firstlight.llm.pii import pseudonymize
from firstlight.llm.quality import judge_documents
from firstlight.llm.repeats import remove_repeats
from firstlight.llm.secret_scan import redact_secrets
from firstlight.llm.toxicity import score_toxicity, train
from firstlight.llm.url_filter import RULE_SCHEMA, filter_urls
from tests.llm.corpus import documents, random_text
from tests.support import assert_rows_equal, get_query_plan, make_df

OPERATORS = {
    "secrets": redact_secrets,
    "urls": lambda df: filter_urls(
        df, make_df(df.sparkSession, RULE_SCHEMA, jobs.URL_RULES)
    ),
    "mix": lambda df: mix_sources(df, [1]),
    "pii": pseudonymize,
    "groups": group_near_duplicates,
    "near duplicates": drop_near_duplicates,
    "repeats": remove_repeats,
    "toxicity": lambda df: score_toxicity(
        df, train(df, df.withColumn("toxic", lit(0)))
    ),
    "neighbours": lambda df: search(build_index(df), df),
    "quality": judge_documents,
    "tokens": lambda df: bpe.encode(
        df, {bytes([byte]): byte for byte in range(256)}, True
    ),
}
OUTPUT_COLUMNS = (
    "secrets host path rule verdict size source_size target copies copy entities n_shingles "
    "component_id removed n_words n_removed score terms ids decoded kept rank"
).split()
INTERNAL_COLUMNS = (
    "doc note key count value kind start end block shard dimensions words digest odd.name _doc "
    "_note _salt _best _block _turn _share _least _goes _replacements _toxicity _ENCODED"
).split()


@pytest.fixture(scope="module")
def rows(spark):
    # The email address, password and invalid UTF-8 byte are synthetic test data.
    texts = [
        random_text(50, 1),
        random_text(50, 1),
        "mail jo@example.com password=hunter22",
        None,
    ]
    return documents(spark, texts, sources=["a", "a", None, "b"]).withColumns(
        {
            "text": concat("text", lit(b" \xff").cast("string")),
            "url": lit("http://example.com/en/"),
            "vec_id": col("doc_id"),
            "embedding": array(col("doc_id") + 1.0),
        }
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(rows, name):
    assert OPERATORS[name](rows.limit(0)).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_column_name_collisions_do_not_change_result(rows, name):
    expected_df = OPERATORS[name](rows)
    actual_df = OPERATORS[name](
        rows.withColumns(dict.fromkeys(OUTPUT_COLUMNS + INTERNAL_COLUMNS, lit("mine")))
    )
    row_as_string = make_valid_utf8(struct(*expected_df.columns).cast("string"))
    assert_rows_equal(
        actual_df.select(row_as_string), expected_df.select(row_as_string)
    )
    if "lang" in expected_df.columns:
        passthrough_df = actual_df.select(
            [f"`{column}`" for column in INTERNAL_COLUMNS]
        )
        assert set(passthrough_df.first()) == {"mine"}


@pytest.mark.parametrize(
    "job",
    [
        jobs.secret_spans,
        jobs.source_mix,
        jobs.pseudonymized_documents,
        jobs.quality_verdicts,
    ],
)
def test_native_jobs_avoid_python_udfs_and_cartesian_joins(
    spark, sample_dir, job, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_write = dataframe_cls.write.fget

    def capture_plan_on_write(df):
        plans.append(get_query_plan(df))
        return original_write(df)

    monkeypatch.setattr(dataframe_cls, "write", property(capture_plan_on_write))
    plans.append(get_query_plan(job(spark, sample_dir)))
    assert len(plans) > 1
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Cartesian")
    )
