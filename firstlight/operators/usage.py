"""App usage metrics: release health and funnel conversion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    collect_list,
    collect_set,
    count_if,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from firstlight.functions.json_text import get_json_field
from firstlight.operators.per_row import with_columns_computed_once
from firstlight.operators.visits import time_bucket
from firstlight.schemas import DEVICE_DAY_KEY

SLOW_LAUNCH_MS = 3000
_FUNNEL_SLOT_MS = 10_000


def compute_release_metrics(
    logs: DataFrame, slow_threshold_ms: int = SLOW_LAUNCH_MS
) -> DataFrame:
    """Aggregate startups and errors per ``ingest_dt`` and app version.

    ``logs`` must include the ``start`` and ``err`` columns.
    """
    loading_ms = when(col("is_startup"), get_json_field(col("start"), "loading_ms"))
    counts = {
        "startups": count_if("is_startup"),
        "slow_startups": count_if(loading_ms.try_cast("double") >= slow_threshold_ms),
        "errors": F.count("err"),
    }
    return (
        logs.groupBy("ingest_dt", "vc", "mid")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("ingest_dt", "vc")
        .agg(
            F.count("*").alias("devices"),
            *(F.sum(name).alias(name) for name in counts),
            (count_if(col("errors") == 0) / F.count("*")).alias("error_free_share"),
        )
    )


def compute_funnel(logs: DataFrame, pages: Sequence[str]) -> DataFrame:
    """Count the devices per day that reached each funnel ``step`` by viewing ``pages`` in order.

    ``logs`` must include the ``page`` column. To avoid sorting a device's whole day in one task,
    the views in each short time bucket are reduced to a transition table (steps completed before
    the bucket to steps completed after it). The tables are then applied in time order.
    """
    if len(set(pages)) != len(pages):
        raise ValueError("a funnel cannot have a page twice")

    def advance_step(state: Column, view: Column) -> Column:
        return when(view["step"] == state + 1, view["step"]).otherwise(state)

    page_names = lit(list(pages))
    states = lit(list(range(len(pages) + 1)))
    step = array_position(page_names, get_json_field(col("page"), "name")).cast("int")
    transitions = transform(
        states, lambda state: aggregate("views", state, advance_step)
    )
    buckets = sort_array(collect_list(struct("slot", transitions.alias("outcomes"))))
    last_step = aggregate(
        buckets, lit(0), lambda state, bucket: bucket["outcomes"][state]
    )
    return (
        with_columns_computed_once(logs, step=step)
        .filter(col("step") > 0)
        .groupBy(*DEVICE_DAY_KEY, time_bucket(_FUNNEL_SLOT_MS).alias("slot"))
        .agg(sort_array(collect_set(struct("ts", "step"))).alias("views"))
        .groupBy(*DEVICE_DAY_KEY)
        .agg(last_step.alias("reached"))
        .select(
            "dt", posexplode(F.slice(page_names, 1, "reached")).alias("place", "page")
        )
        .groupBy("dt", (col("place") + 1).alias("step"), "page")
        .agg(F.count("*").alias("devices"))
        .withColumn(
            "share", col("devices") / F.max("devices").over(Window.partitionBy("dt"))
        )
    )
