"""Byte-level BPE encoding and decoding in SQL, using one in-memory DuckDB database per task.

Each task splits its texts into words and passes the uncached ones to a recursive query, with one
row per byte. Each iteration joins the rows to the merge table and merges the leftmost lowest-rank
pair in every word, until no mergeable pairs remain. No shuffle is required.
"""

import base64
from collections.abc import Callable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from firstlight import files
from firstlight.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    text_slices,
)
from firstlight.llm.columns import decodable_text
from firstlight.operators.skew import unique_column_name

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_FILE_BYTES = 16 * 2**20

# Each row holds a token, its byte position, the next token, and the id of the merged pair, which
# is also the merge rank. A merge drops the left token and replaces the right one with the merged
# token, because the right row already points to the correct successor.
MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, pos, id, next_pos, next_id, merged, done) AS (
    SELECT b.word, b.pos, b.id, b.pos + 1, b.next_id, m.merged, false
    FROM bytes b LEFT JOIN merges m ON m.pair = (b.id::BIGINT << 32) + b.next_id
    UNION ALL
    (
        WITH chosen AS (
            SELECT word, min(merged) AS merged,
                   (min((merged::BIGINT << 32) + pos) & 4294967295)::INT AS left_pos,
                   (min((merged::BIGINT << 32) + next_pos) & 4294967295)::INT AS right_pos
            FROM tokens WHERE NOT done GROUP BY word
        ),
        contracted AS (
            SELECT t.word,
                   CASE WHEN t.pos = c.right_pos THEN c.left_pos ELSE t.pos END AS pos,
                   CASE WHEN t.pos = c.right_pos THEN c.merged ELSE t.id END AS id,
                   t.next_pos,
                   CASE WHEN t.next_pos = c.left_pos THEN c.merged ELSE t.next_id END AS next_id,
                   c.merged IS NULL AS done
            FROM tokens t JOIN chosen c USING (word)
            WHERE c.merged IS NULL OR t.pos <> c.left_pos
        )
        SELECT t.word, t.pos, t.id, t.next_pos, t.next_id, m.merged, t.done
        FROM contracted t LEFT JOIN merges m ON m.pair = (t.id::BIGINT << 32) + t.next_id
    )
)
SELECT word, id FROM tokens WHERE done ORDER BY pos
"""

CONCATENATE_TOKENS_SQL = """
SELECT t.doc, unhex(string_agg(v.hex, '' ORDER BY t.pos)) AS bytes, count(*) AS known
FROM ids t JOIN vocabulary v USING (id)
GROUP BY t.doc
"""

_IDS = pa.list_(pa.int32())
_TEXT_BYTES = 2**20
_QUERY_ROWS = 2**18
_REMEMBERED_BYTES = 24 * 2**20
# Each merge costs one iteration, so words longer than this are encoded in overlapping slices.
_SLICE_BYTES = 128


def load_vocabulary(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Load a rank file in which each line holds a base64 token and its rank (also its id).

    The file can be on any file system Spark supports, and executors don't need access to it. It
    must contain all 256 single-byte tokens and, since it is broadcast, fit in ``MAX_FILE_BYTES``.
    """
    if files.size(spark, path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    fields = files.read_text(spark, path).split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is no byte-level vocabulary")
    return ranks


def encode(
    docs: DataFrame, ranks: dict[bytes, int], round_trip: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``, pre-tokenized with ``SPLIT_PATTERN``.

    There are no special tokens. Null and empty texts produce an empty list, and duplicate rows
    produce identical lists. ``round_trip`` also adds ``decoded`` as ``decode`` would, without a
    second Python UDF call.
    """
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(
        build_codec_tables(ranks)
    )
    fields = (
        {"ids": "array<int>", "decoded": "binary"}
        if round_trip
        else {"ids": "array<int>"}
    )

    @arrow_udf(", ".join(map(" ".join, fields.items())))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with Codec(*broadcast_tables.value) as codec:
            for texts in batches:
                for chunk in text_slices(texts, _TEXT_BYTES):
                    ids = codec.encode(texts[chunk])
                    results = [ids, codec.decode(ids)] if round_trip else [ids]
                    yield pa.StructArray.from_arrays(results, list(fields))

    result_col = unique_column_name(docs, "encoded")
    return (
        docs.withColumn(result_col, encode_udf(decodable_text()))
        .withColumns({name: col(result_col)[name] for name in fields})
        .drop(result_col)
    )


def decode(rows: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, guaranteed UTF-8 only for complete texts.

    The result is empty for an empty list, and null if the list is null or has a null or unknown id.
    """
    broadcast_tables = rows.sparkSession.sparkContext.broadcast(
        build_codec_tables(ranks)
    )

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with Codec(*broadcast_tables.value) as codec:
            for ids in batches:
                for chunk in slice_by_weight(_list_lengths(ids), _QUERY_ROWS):
                    yield codec.decode(ids[chunk])

    return rows.withColumn("decoded", decode_udf(col("ids").cast("array<int>")))


def build_codec_tables(ranks: dict[bytes, int]) -> tuple[pa.Table, pa.Table]:
    """Build the vocabulary and merge tables. Two tokens merge if their concatenation is a token."""
    merges = {
        (ranks[token[:split_pos]] << 32) + ranks[token[split_pos:]]: rank
        for token, rank in ranks.items()
        for split_pos in range(1, len(token))
        if token[:split_pos] in ranks and token[split_pos:] in ranks
    }
    return (
        pa.table({"token": list(ranks), "id": pa.array(ranks.values(), pa.int32())}),
        pa.table(
            {
                "pair": pa.array(merges, pa.int64()),
                "merged": pa.array(merges.values(), pa.int32()),
            }
        ),
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _phrases(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into phrases, returning the phrases and each text's offset into them.

    Splits occur at spaces next to a printable ASCII character, where ``SPLIT_PATTERN`` would split
    anyway. Most phrases repeat, so the slow regex only runs on a small part of the text.
    """
    buffer = b"".join(texts.cast(pa.large_binary()).to_pylist())
    byte_values = np.frombuffer(buffer, np.uint8)
    is_printable = (byte_values > ord(" ")) & (byte_values <= ord("~"))
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[1:-2] = (byte_values[1:-1] == ord(" ")) & (
        is_printable[:-2] | is_printable[2:]
    )
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    phrases = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(buffer)
    )
    return phrases, np.searchsorted(offsets, text_starts)


class _EncodingCache:
    """Caches the encoding of each distinct text segment. Cleared when it exceeds its size limit."""

    def __init__(self, encode_fn: Callable[[pa.Array], pa.ListArray]):
        self._encode_new = encode_fn
        self._forget()

    def _forget(self) -> None:
        self._pieces, self._ids = pa.array([], pa.string()), pa.array([], _IDS)

    def encode(self, segments: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Encode ``segments``, returning one token id list per group delimited by ``offsets``."""
        if self._pieces.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        dict_encoded = segments.dictionary_encode()
        dict_indices = (
            pc.index_in(self._pieces, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(cache_misses)
        )
        self._pieces = pa.concat_arrays([self._pieces, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_new(cache_misses)])
        ids_by_segment = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return _to_list_array(
            ids_by_segment.offsets.to_numpy()[offsets], ids_by_segment.values
        )


class Codec:
    """Per-task BPE encoder and decoder, backed by DuckDB and size-bounded encoding caches."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table):
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._phrases, self._words = _EncodingCache(
            self._encode_phrases
        ), _EncodingCache(self._encode_words)
        self._tokens = vocabulary["token"].combine_chunks()
        self._ids = vocabulary["id"].combine_chunks()
        single_bytes = pa.array([bytes([byte]) for byte in range(256)])
        self._byte_ids = self._ids.take(
            pc.index_in(single_bytes, self._tokens)
        ).to_numpy()
        self._widths = np.zeros(pc.max(self._ids).as_py() + 1, np.int64)
        self._widths[self._ids.to_numpy()] = pc.binary_length(self._tokens).to_numpy()

        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        # DuckDB can't estimate recursive CTE cardinality, so pin join order and build/probe sides.
        self._database.execute(
            "SET disabled_optimizers = 'join_order,build_side_probe_side'"
        )
        self._database.from_arrow(merges).create("merges")
        self._database.from_arrow(vocabulary).select("id, hex(token) AS hex").create(
            "vocabulary"
        )

    def __enter__(self) -> "Codec":
        return self

    def __exit__(self, *error) -> None:
        """Release memory, since the Python worker outlives the task."""
        self._database.close()
        del self._phrases, self._words
        pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._phrases.encode(*_phrases(texts))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        lengths = _list_lengths(ids)
        flat_ids = ids.flatten()
        positions = np.arange(len(flat_ids), dtype=np.int32)
        rows = pa.table(
            {
                "doc": parent_indices(lengths).astype(np.int32),
                "pos": positions,
                "id": flat_ids,
            }
        )
        result = self._query(CONCATENATE_TOKENS_SQL, "ids", rows)
        result = result.take(
            pc.index_in(pa.array(range(len(ids)), pa.int32()), result["doc"])
        )
        all_ids_known = pc.equal(result["known"].fill_null(0), ids.value_lengths())
        decoded = pc.if_else(
            all_ids_known, result["bytes"].cast(pa.binary()).fill_null(b""), None
        )
        return decoded.combine_chunks()

    def _query(self, statement: str, name: str, rows: pa.Table) -> pa.Table:
        self._database.register(name, rows)
        return self._database.sql(statement).to_arrow_table()

    def _encode_phrases(self, phrases: pa.Array) -> pa.ListArray:
        word_lists = list(map(self._split, phrases.to_numpy(zero_copy_only=False)))
        words = pa.array(word_lists, pa.list_(pa.string()))
        return self._words.encode(words.values, words.offsets.to_numpy())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = words.cast(pa.binary())
        vocab_ids = self._ids.take(pc.index_in(words, self._tokens))
        is_token = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        is_long = ~is_token & (pc.binary_length(words).to_numpy() > _SLICE_BYTES)
        token_idx, short_idx, long_idx = map(
            np.flatnonzero, (is_token, ~is_token & ~is_long, is_long)
        )
        encodings = [
            _to_list_array(np.arange(len(token_idx) + 1), vocab_ids.take(token_idx)),
            self._contract(words.take(short_idx)),
            self._splice(words.take(long_idx).to_pylist()),
        ]
        return pa.concat_arrays(encodings).take(
            np.argsort(np.concatenate([token_idx, short_idx, long_idx]))
        )

    def _contract(self, words: pa.Array) -> pa.ListArray:
        results = [pa.array([], _IDS)]
        for chunk in text_slices(words, _QUERY_ROWS):
            lengths = pc.binary_length(words[chunk]).to_numpy()
            buffer = b"".join(words[chunk].to_numpy(zero_copy_only=False))
            ids = self._byte_ids[np.frombuffer(buffer, np.uint8)]
            next_ids = np.roll(ids, -1)
            next_ids[np.cumsum(lengths) - 1] = -1
            rows = {
                "word": parent_indices(lengths).astype(np.int32),
                "pos": np.arange(len(ids), dtype=np.int32),
                "id": ids,
                "next_id": next_ids,
            }
            tokens = self._query(MERGE_PAIRS_SQL, "bytes", pa.table(rows))
            counts = np.bincount(tokens["word"].to_numpy(), minlength=len(lengths))
            results.append(
                _to_list_array(
                    lengths_to_offsets(counts), tokens["id"].combine_chunks()
                )
            )
        return pa.concat_arrays(results)

    def _splice(self, words: list[bytes]) -> pa.ListArray:
        """Compute the exact encoding of long words from slices with 50% overlap."""
        segments = {
            word[start : start + _SLICE_BYTES]
            for word in words
            for start in range(0, len(word), _SLICE_BYTES // 2)
        }
        cache = dict(
            zip(segments, self._contract(pa.array(segments, pa.binary())).to_pylist())
        )
        return pa.array([self._splice_word(word, cache) for word in words], _IDS)

    def _splice_word(self, word: bytes, cache: dict[bytes, list[int]]) -> list[int]:
        """Encode a long word by splicing the encodings of its overlapping slices.

        A token sequence is a valid BPE encoding if and only if every adjacent pair is one, so two
        encodings can be spliced at any token they share at the same byte offset. If the next slice
        has no such token, retry from one of the existing token boundaries, doubling the lookback
        each time.
        """
        ids, starts, end = [], [], _SLICE_BYTES // 2
        while end < len(word):
            start = end - _SLICE_BYTES // 2
            end = end + _SLICE_BYTES // 2
            lookback = 4
            while True:
                segment = word[start:end]
                if segment not in cache:
                    cache[segment] = self._contract(pa.array([segment]))[0].as_py()
                next_ids = cache[segment]
                next_starts = (
                    start + lengths_to_offsets(self._widths[next_ids])[:-1]
                ).tolist()
                splice_point = (
                    _find_splice_point(starts, ids, next_starts, next_ids)
                    if start
                    else (0, 0)
                )
                if splice_point:
                    break
                start = starts[max(len(starts) - lookback, 0)]
                lookback = 2 * lookback
            idx, next_idx = splice_point
            ids[idx:], starts[idx:] = next_ids[next_idx:], next_starts[next_idx:]
        return ids


def _find_splice_point(
    starts: list[int], ids: list[int], next_starts: list[int], next_ids: list[int]
) -> tuple[int, int] | None:
    """Return the index of the last shared token in each of two overlapping encodings, or None."""
    next_idx_by_token = {
        token: idx for idx, token in enumerate(zip(next_starts, next_ids))
    }
    for idx in range(len(ids) - 1, -1, -1):
        if starts[idx] < next_starts[0]:
            break
        if (starts[idx], ids[idx]) in next_idx_by_token:
            return idx, next_idx_by_token[starts[idx], ids[idx]]
    return None
