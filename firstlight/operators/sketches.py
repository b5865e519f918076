"""Approximate metrics from sketches whose size is independent of the number of log lines."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    sequence,
    shiftright,
    unix_millis,
    when,
    xxhash64,
)

from firstlight.functions.clock import day_number, format_epoch_day
from firstlight.operators.engagement import MONTH_DAYS, WEEK_DAYS
from firstlight.schemas import DEVICE_DAY_KEY

# 2 ** 14 buckets give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14
# Six bits per device and four devices per 64-bit word give a false positive rate of about 0.4%.
_DEVICES_PER_WORD = 4
_BITS_PER_DEVICE = 6


def build_daily_channel_sketches(index: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of device ids per day and channel."""
    # Hash first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("mid"), SKETCH_BITS)
    return index.groupBy("dt", "ch").agg(sketch.alias("sketch"))


def estimate_rolling_actives(sketches: DataFrame) -> DataFrame:
    """Estimate rolling 7-day and 30-day active devices per channel for each day with a sketch."""

    def estimate_active_devices(days: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(when(col("age") < days, col("sketch")))
        )

    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(MONTH_DAYS - 1))))
        .withColumn("dt", format_epoch_day(day_number("dt") + col("age")))
        .groupBy("dt", "ch")
        .agg(
            estimate_active_devices(WEEK_DAYS).alias("wau_estimate"),
            estimate_active_devices(MONTH_DAYS).alias("mau_estimate"),
            F.min("age").alias("age"),
        )
        .filter(col("age") == 0)
        .drop("age")
    )


def _bloom_word_index() -> Column:
    return pmod(xxhash64(*DEVICE_DAY_KEY), col("words"))


def _bloom_bit_mask() -> Column:
    key_hash = xxhash64(lit("mask"), *DEVICE_DAY_KEY)
    positions = [
        shiftright(key_hash, 6 * n).bitwiseAND(63) for n in range(_BITS_PER_DEVICE)
    ]
    one = lit(1).cast("bigint")
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def build_bloom_filter(seen: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter per day, sized by device count, as a table of 64-bit words.

    Each device sets bits in a single word, so the filter can be built with an aggregation and
    probed with a join, and never has to fit on one machine. Only the filter sizes (one row per
    day) are broadcast.
    """
    sizes = seen.groupBy("dt").agg(ceil(count("*") / _DEVICES_PER_WORD).alias("words"))
    return (
        seen.join(broadcast(sizes), "dt")
        .groupBy("dt", "words", _bloom_word_index().alias("word"))
        .agg(bit_or(_bloom_bit_mask()).alias("bits"))
    )


def probe_bloom_filter(device_days: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add a ``maybe_seen`` flag, which can have false positives but no false negatives."""
    sizes = bloom_filter.select("dt", "words").distinct()
    has_all_bits = (
        col("bits").bitwiseAND(_bloom_bit_mask()).eqNullSafe(_bloom_bit_mask())
    )
    # Fall back to the full hash for days without a filter to avoid skew on the join key.
    word_index = coalesce(_bloom_word_index(), xxhash64(*DEVICE_DAY_KEY))
    return (
        device_days.join(broadcast(sizes), "dt", "left")
        .withColumn("word", word_index)
        .join(bloom_filter.drop("words"), ["dt", "word"], "left")
        .select(*device_days.columns, has_all_bits.alias("maybe_seen"))
    )


def find_frequent_devices(logs: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all devices that sent at least ``min_share`` of the log lines per ``ingest_dt``.

    Uses a single-pass frequent-items sketch with an error below a tenth of ``min_share``. Devices
    under the threshold may be included, but never those under half of it.
    """
    k = math.ceil(2 / min_share)
    max_tracked = math.ceil(30 / min_share)
    top_k = call_function("approx_top_k", col("mid"), lit(k), lit(max_tracked))
    return (
        logs.groupBy("ingest_dt")
        .agg(count("*").alias("lines"), top_k.alias("top"))
        .select("ingest_dt", "lines", inline("top").alias("mid", "line_estimate"))
        .filter(col("line_estimate") >= col("lines") * (0.75 * min_share))
        .drop("lines")
    )


def estimate_delay_quantiles(logs: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate percentiles of ingestion delay (arrival minus event time) per ``ingest_dt``.

    The relative rank error is 1/``accuracy``.
    """
    percentiles = (50, 95, 99)
    delay_ms = unix_millis("received_at") - col("ts")
    quantiles = percentile_approx(delay_ms, [p / 100 for p in percentiles], accuracy)
    return logs.groupBy("ingest_dt").agg(
        count("*").alias("line_count"),
        *(quantiles[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)),
    )
