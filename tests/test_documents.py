"""Tests for document writes and search. All documents are synthetic."""

import json

import pytest

from firstlight.functions.json_text import ALLOW_DUPLICATE_KEYS_CONF
from firstlight.functions.text import distinct_tokens
from firstlight.operators.documents import validate_movies
from firstlight.operators.search import paginate_hits
from firstlight.plans.documents import (
    doc_bulk_upsert,
    movie_index_merge,
    movie_search,
    search_batch,
)
from firstlight.session import clone_session
from firstlight.streaming.documents import DocumentWriter
from tests.support import (
    add_file,
    assert_rows_equal,
    timestamp_at,
    make_table_df,
    make_df,
)


def write(write_id, doc_id, doc):
    return write_id, 1, timestamp_at(), "movie_index", doc_id, doc


def make_movie_row(doc_id, name, score=None, actor=None, movie_id=None):
    return (
        doc_id,
        movie_id,
        name,
        score,
        [None, {"actor_id": None, "actor_name": actor}],
    )


def test_single_and_bulk_upserts_replace_whole_documents(spark, tmp_path, out_dir):
    bulk_writes = [
        write(2, "a", '{"x":1}'),
        write(1, "a", "{}"),
        write(3, "a", "[]"),
        write(4, "", "{}"),
    ]
    data_dir = add_file(tmp_path, "doc_writes", bulk_writes + bulk_writes)
    documents_df = doc_bulk_upsert(spark, data_dir, out_dir=out_dir)
    assert_rows_equal(documents_df, [("movie_index", "a", 2, 2, '{"x":1}')])
    writer = DocumentWriter(spark, out_dir)
    writer.submit(5, "movie_index", "a", '{"y":2}')
    documents_df = doc_bulk_upsert(spark, data_dir, out_dir=out_dir)
    assert_rows_equal(documents_df, [("movie_index", "a", 5, 3, '{"y":2}')])
    assert [(report["saved"], report["failed"]) for report in writer.reports()] == [
        (2, 2),
        (1, 0),
    ]
    failed_df = writer.quarantine.read().select("write_id", "reason")
    assert_rows_equal(failed_df, [(3, "not_object"), (4, "no_id")])


def test_movie_validation_reports_field_with_invalid_type(spark):
    cases = [
        ({"id": -(2**63), "score": 7, "actorList": [None, {}], "other": 1}, None),
        ({"id": 2**63}, "bad_id"),
        ({"id": "1"}, "bad_id"),
        ({"name": 1}, "bad_name"),
        ({"score": "7.5"}, "bad_score"),
        ({"actorList": {}}, "bad_actorList"),
        ({"actorList": [{"id": 1.5}]}, "bad_actorList"),
    ]
    writes = [write(n, "a", json.dumps(doc)) for n, (doc, _) in enumerate(cases)]
    writes = make_table_df(
        clone_session(spark, ALLOW_DUPLICATE_KEYS_CONF), "doc_writes", writes
    )
    validated_df = validate_movies(writes).select("write_id", "reason")
    assert_rows_equal(validated_df, enumerate(reason for _, reason in cases))


def test_movie_index_merge_is_idempotent(spark, odd_dir, out_dir):
    first_run_rows = (
        movie_index_merge(spark, odd_dir, out_dir=out_dir).drop("action").collect()
    )
    assert_rows_equal(
        movie_index_merge(spark, odd_dir, out_dir=out_dir).drop("action"),
        first_run_rows,
    )


def test_text_is_tokenized_before_lowercasing(spark):
    expected = {
        "RED: red_line 2": ["red", "line", "2"],
        "Réd 红海": ["réd", "红海"],
        "İx": ["İx".lower()],
        " ?! ": [],
        None: None,
    }
    titles_df = make_df(spark, "title string", [(title,) for title in expected])
    assert_rows_equal(
        titles_df.select("title", distinct_tokens("title")), expected.items()
    )


@pytest.mark.parametrize("shallow", [0, 100])
def test_deep_and_shallow_pagination_use_same_sort_order(spark, shallow):
    scores = {"9": 9.0, "none": None, "10": 9.0, "low": -1.0, "top": 9.5}
    hits_df = make_table_df(
        spark,
        "movies",
        [make_movie_row(doc_id, "x", score) for doc_id, score in scores.items()],
    )
    ranks = paginate_hits(hits_df, 1, 9, shallow).select("hit_rank", "doc_id").collect()
    assert ranks == [(2, "10"), (3, "9"), (4, "low"), (5, "none")]
    with pytest.raises(ValueError):
        paginate_hits(hits_df, -1)


def test_search_prints_hits_for_requested_page(spark, tmp_path, capsys):
    movies = [
        make_movie_row("a", "Blue", 9, "ana"),
        make_movie_row("b", "blue, too", 8.25, "ana"),
    ]
    data_dir = add_file(tmp_path, "movies", [*movies, make_movie_row("c", "blue")])
    movie_search(spark, data_dir, words="BLUE", actor="ana", page_from=1)
    expected = "actorList -> [null, {id=null, name=ana}],id -> null,name -> blue, too,score -> 8.3"
    assert capsys.readouterr().err == f"{expected}\n"


def test_search_distinguishes_same_value_in_title_id_and_actor_fields(spark, tmp_path):
    movies = [
        make_movie_row("word", "7"),
        make_movie_row("id", None, movie_id=7),
        make_movie_row("actor", "", actor="7"),
    ]
    add_file(
        tmp_path,
        "movies",
        [*movies, make_movie_row("all", "7 8", actor="7", movie_id=7)],
    )
    conditions = [
        ("8 7", None, None),
        (None, 7, None),
        (None, None, "7"),
        (None, None, "*"),
    ]
    requests = [(n, *filters, None, None) for n, filters in enumerate(conditions)]
    hits_df = search_batch(spark, add_file(tmp_path, "search_requests", requests))
    expected = [
        (n, hit)
        for n, doc_id in enumerate(["word", "id", "actor"])
        for hit in (doc_id, "all")
    ]
    assert_rows_equal(hits_df.select("request_id", "doc_id"), expected)
