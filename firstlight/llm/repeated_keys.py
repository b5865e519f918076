"""Find duplicate keys in a large collection of mostly unique keys.

Both deduplicators generate up to one key per word, and nearly all are unique. Shuffling one row per
key would move many times the corpus size, so each task packs its keys into one compressed cell per
bucket, and only repeated keys are expanded into rows.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from firstlight.llm.batches import parent_indices, run_starts, mix_hashes, text_slices
from firstlight.operators.skew import get_shuffle_partitions

Entries = dict[str, np.ndarray]

# Sentinel count for hot keys, whose entries are spread across buckets and not counted exactly.
SATURATED_COUNT = 2**31 - 1

_BUCKET_ENTRIES = 2**19
_HOT_KEY_ENTRIES = 4
_CELLS_SCHEMA = "bucket long, entries long, cell binary"


def find_repeated_keys(
    docs: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    payload: dict[str, type],
    expected_entries: float,
) -> DataFrame:
    """Return entries whose ``key`` is not unique, with their ``payload`` and the key's ``count``.

    ``docs`` must have a ``text`` column. ``extract_entries`` maps a batch of its rows to arrays of
    equal length: the payload fields and ``key``, a uint64 hash whose lowest bit is ignored.
    ``expected_entries`` only sets the number of buckets, so that each fits in memory.

    If a key is frequent within a chunk, one entry goes to the key's bucket to flag it as hot, and
    the rest are salted across buckets. All entries of a hot key get ``SATURATED_COUNT``.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_buckets = max(num_partitions, math.ceil(expected_entries / _BUCKET_ENTRIES))
    dtypes = {
        name: np.dtype(dtype) for name, dtype in {"key": np.int64, **payload}.items()
    }
    arrow_types = {name: pa.from_numpy_dtype(dtype) for name, dtype in dtypes.items()}
    schema = pa.schema({**arrow_types, "count": pa.int32()})

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                entries = extract_entries(batch[row_slice])
                if len(entries["key"]):
                    yield _pack_cells(entries, dtypes, num_buckets)

    def filter_bucket(cells: pa.Table) -> pa.Table:
        return pa.table(_filter_repeated(_unpack_cells(cells, dtypes)), schema)

    # Sort so that a retried task produces the same chunks and bucket assignments.
    cells = docs.sortWithinPartitions(*docs.columns).mapInArrow(
        pack_partition, _CELLS_SCHEMA
    )
    return cells.groupBy("bucket").applyInArrow(
        filter_bucket, from_arrow_schema(schema)
    )


def _pack_cells(
    entries: Entries, dtypes: dict[str, np.dtype], num_buckets: int
) -> pa.RecordBatch:
    order = np.argsort(entries["key"])
    keys = entries["key"][order] >> np.uint64(1)
    key_starts = run_starts(keys)
    counts = np.diff(key_starts, append=len(keys))
    is_hot = np.repeat(counts >= _HOT_KEY_ENTRIES, counts)
    is_salted = is_hot.copy()
    is_salted[key_starts] = False
    partition_keys = keys.copy()
    partition_keys[is_salted] = mix_hashes(order[is_salted].astype(np.uint64) + keys[0])
    bucket = (partition_keys % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )

    bucket_order = np.argsort(bucket, kind="stable")
    order, bucket = order[bucket_order], bucket[bucket_order]
    flagged_keys = ((keys << np.uint64(1)) | is_hot)[bucket_order]
    fields = [
        entries[name][order].astype(dtype)
        for name, dtype in dtypes.items()
        if name != "key"
    ]
    # Byte-shuffle: group the n-th byte of every value so that near-constant bytes compress well.
    planes = np.concatenate(
        [f.view(np.uint8).reshape(len(f), -1).T for f in [flagged_keys, *fields]]
    )
    starts = run_starts(bucket)
    ends = np.append(starts[1:], len(bucket))
    codec = pa.Codec("zstd", 1)
    packed = [
        codec.compress(planes[:, a:b].tobytes(), asbytes=True)
        for a, b in zip(starts, ends)
    ]
    return pa.record_batch(
        {
            "bucket": bucket[starts].astype(np.int64),
            "entries": ends - starts,
            "cell": packed,
        }
    )


def _unpack_cells(cells: pa.Table, dtypes: dict[str, np.dtype]) -> Entries:
    widths = [dtype.itemsize for dtype in dtypes.values()]
    codec = pa.Codec("zstd")
    planes = np.hstack(
        [
            np.frombuffer(
                codec.decompress(cell, count * sum(widths)), np.uint8
            ).reshape(-1, count)
            for count, cell in zip(
                cells["entries"].to_pylist(), cells["cell"].to_pylist()
            )
        ]
    )
    fields = np.split(planes, np.cumsum(widths)[:-1])
    return {
        name: np.ascontiguousarray(field.T).view(dtype).ravel()
        for (name, dtype), field in zip(dtypes.items(), fields)
    }


def _filter_repeated(entries: Entries) -> Entries:
    order = np.argsort(entries["key"])
    flagged_keys = entries["key"][order]
    key_starts = run_starts(flagged_keys >> 1)
    counts = np.diff(key_starts, append=len(flagged_keys))
    is_hot = np.maximum.reduceat(flagged_keys & 1, key_starts) > 0
    count = np.where(is_hot, SATURATED_COUNT, counts).astype(np.int32)[
        parent_indices(counts)
    ]
    repeated_idx = order[count > 1]
    repeated = {name: values[repeated_idx] for name, values in entries.items()}
    return {**repeated, "key": repeated["key"] >> 1, "count": count[count > 1]}
