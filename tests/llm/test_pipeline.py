"""Tests for the corpus pipeline. All toxic phrases and credentials are synthetic."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from firstlight.llm import bpe, jobs
from firstlight.workspace import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    random_text,
    make_documents_table,
    write_tables,
)

TOXIC = range(20)
CLEAN = range(20, 120)
COPIES = range(120, 123)
LEAK = 123


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    texts = [f"{random_text(60, doc_id)} worthless idiot" for doc_id in TOXIC]
    texts += [random_text(60, doc_id) for doc_id in CLEAN]
    texts += [texts[20], texts[21].upper(), apply_random_edits(texts[22], 1, 1)]
    texts += [
        f"{random_text(30, 'leak')} password = hunter22",
        *EDGE_CASE_TEXTS,
        random_text(50_000, "long"),
    ]
    labels = pa.table(
        {"doc_id": range(120), "toxic": [int(n in TOXIC) for n in range(120)]}
    )
    docs = make_documents_table(texts, sources=[None] * len(texts))
    docs = pa.concat_tables([docs, docs[30:31]])
    return texts, write_tables(
        tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
    )


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    texts, data_dir = corpus
    docs_df = jobs.read_corpus(spark, data_dir)
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        colliding_columns = dict.fromkeys(
            ["score", "secrets", "size", "copies"], lit("mine")
        )
        docs_df = materialize(
            stage(spark, docs_df.withColumns(colliding_columns), data_dir)
        )
        assert docs_df.toArrow().schema == DOCUMENTS_SCHEMA
        rows_by_stage[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in rows_by_stage.items()
    }
    assert id_counts["toxicity"] == Counter([*range(len(TOXIC), len(texts)), 30])
    assert (
        id_counts["near_duplicates"]
        == id_counts["secrets"]
        == Counter(set(id_counts["toxicity"]) - set(COPIES))
    )
    [redacted_row] = [
        row for row in rows_by_stage["secrets"] if row.text != texts[row.doc_id]
    ]
    assert redacted_row.text == texts[LEAK].replace("hunter22", "[SECRET]")
    assert redacted_row.n_chars == len(redacted_row.text)
    assert set(id_counts["mix"]) == set(id_counts["secrets"]) and set(
        id_counts["mix"].values()
    ) == {1, 2}


def test_end_to_end_run_tokenizes_cleaned_texts(spark, corpus):
    texts, data_dir = corpus
    rows = bpe.decode(
        corpus_pipeline.run(spark, data_dir), jobs.load_tokenizer_vocabulary(spark)
    ).collect()
    assert {row.doc_id for row in rows} == set(range(len(texts))) - {*TOXIC, *COPIES}
    for row in rows:
        assert row.decoded.decode() == (texts[row.doc_id] or "").replace(
            "hunter22", "[SECRET]"
        )


def test_empty_tables(spark, tmp_path):
    labels = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}).empty_table()
    data_dir = write_tables(tmp_path, documents=make_documents_table([]), labels=labels)
    assert corpus_pipeline.run(spark, data_dir).collect() == []
