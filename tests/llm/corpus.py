"""Small synthetic corpora and reference implementations of primitives shared by the operators."""

import hashlib
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00 \x01\x1c \x85 no\xa0break \u2028 \ufeff",
    "  padded  with   spaces \n",
    "İstanbul ẞ ǅ 漢字 😀😀 e\u0301 𝔘𝔫𝔦",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def random_text(num_words: int, seed: object) -> str:
    """Generate a text of random words. Texts with different seeds share no phrases."""
    rng = random.Random(str(seed))
    syllables = [consonant + vowel for consonant in "ghklmnrvz" for vowel in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def make_documents_table(texts, ids=None, sources=None) -> pa.Table:
    columns = [
        list(range(len(texts)) if ids is None else ids),
        list(texts),
        ["en"] * len(texts),
        ["web"] * len(texts) if sources is None else list(sources),
        [None if text is None else len(text) for text in texts],
    ]
    return pa.table(columns, schema=DOCUMENTS_SCHEMA)


def documents(spark, texts, ids=None, sources=None):
    return spark.createDataFrame(make_documents_table(texts, ids, sources))


def write_tables(directory: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def read_sample_texts(sample_dir: str) -> list[str]:
    return pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()


def collect_sorted(df, sort_column: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_column).to_pylist()
