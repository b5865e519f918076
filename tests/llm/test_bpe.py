import random

import pyarrow as pa
import pytest
import tiktoken

from firstlight.llm import bpe, jobs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    read_sample_texts,
    sha256,
    make_documents_table,
    write_tables,
)
from tests.support import make_df


def make_tiktoken_encoder(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def make_edge_case_texts():
    rng = random.Random(10)
    fragments = [
        *" \n\t\xa0\x85\x1c\u3000'.!é漢😀²7",
        "  ",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "x ",
        " x",
        "b" + "a" * 100_000,
        " " * 20_001 + "x",
        "=-" * 5001,
    ]
    texts += [
        "".join(rng.choices("etaoinshr", k=length))
        for length in (127, 128, 129, 193, 20_000)
    ]
    return texts + ["".join(rng.choices(fragments, k=30)) for _ in range(500)]


def test_tokens_match_tiktoken_and_round_trip(spark, sample_dir, tmp_path):
    texts = [*make_edge_case_texts(), *read_sample_texts(sample_dir)]
    reference_encode = make_tiktoken_encoder(jobs.load_tokenizer_vocabulary(spark))
    rows = collect_sorted(
        jobs.token_round_trip(
            spark, write_tables(tmp_path, documents=make_documents_table(texts))
        )
    )
    for row, text in zip(rows, texts, strict=True):
        token_ids = reference_encode(text or "")
        digests = sha256(" ".join(map(str, token_ids))), sha256(text or "")
        assert tuple(row.values())[1:] == (len(token_ids), *digests), repr(text)[:200]


def test_encode_handles_arbitrary_rank_order(spark):
    rng = random.Random(11)
    merged = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([n]) for n in range(256)), *merged])
    }
    texts = [
        "".join(rng.choices("aab", k=rng.choice([3, 5, 40, 700]))) for _ in range(200)
    ]
    rows = collect_sorted(bpe.encode(documents(spark, texts), ranks))
    assert [row["ids"] for row in rows] == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


def test_cache_eviction_does_not_change_encoding(spark, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 100)
    ranks = jobs.load_tokenizer_vocabulary(spark)
    texts = make_edge_case_texts()[-20:]
    with bpe.Codec(*bpe.build_codec_tables(ranks)) as codec:
        actual = [codec.encode(pa.array([text]))[0].as_py() for text in texts]
    assert actual == list(map(make_tiktoken_encoder(ranks), texts))


def test_decode_handles_empty_null_and_unknown_ids(spark):
    ranks = {bytes([byte]): byte for byte in range(256)}
    cases = [([104, 105, 104], b"hih"), ([255], b"\xff"), ([], b""), (None, None)]
    cases += [([104, 999], None), ([None], None)]
    rows = bpe.decode(
        make_df(spark, "ids array<int>, expected binary", cases), ranks
    ).collect()
    assert len(rows) == len(cases) and all(row.decoded == row.expected for row in rows)


def test_rejects_vocabulary_with_missing_byte_tokens(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(spark, str(tmp_path / "ranks"))
