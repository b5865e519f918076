"""Identity resolution for devices that share accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    nullif,
    posexplode,
    struct,
    when,
)

from firstlight.operators.components import connected_components
from firstlight.operators.skew import join_lookup
from firstlight.workspace import materialize

# Accounts used on more devices than this are treated as public, such as a demo login.
MAX_DEVICES_PER_ACCOUNT = 5


def _with_connected_component(devices: DataFrame) -> DataFrame:
    """Add the ``component`` of each device's ``accounts``, or null if it has no accounts.

    Graph nodes are accounts, and only devices with multiple accounts contribute edges. The graph is
    therefore much smaller than the history, and an account on many devices is still a single node.
    """
    devices = devices.withColumn("node", array_min("accounts"))
    edges = devices.select(col("node").alias("a"), explode("accounts").alias("b"))
    labels = connected_components(edges.filter(col("a") != col("b")))
    labelled = join_lookup(devices, labels, ["node"], salt_by=["mid"], how="left")
    return labelled.withColumn("component", coalesce("component", "node")).drop("node")


def build_device_groups(index: DataFrame) -> DataFrame:
    """Return each device with its group's minimum device ID, device count and account count."""
    # A device has at most one account per index, which bounds the set size.
    accounts = collect_set(nullif("uid", lit(""))).alias("accounts")
    devices = _with_connected_component(materialize(index.groupBy("mid").agg(accounts)))
    groups = (
        devices.select("component", "mid", posexplode("accounts").alias("place", "uid"))
        .groupBy("component")
        .agg(
            F.min("mid").alias("group_mid"),
            count_if(col("place") == 0).alias("group_devices"),
            count_distinct("uid").alias("group_accounts"),
        )
    )
    return join_lookup(
        devices, groups, ["component"], salt_by=["mid"], how="left"
    ).select(
        "mid",
        coalesce("group_mid", "mid").alias("group_mid"),
        coalesce("group_devices", lit(1)).alias("group_devices"),
        coalesce("group_accounts", lit(0)).alias("group_accounts"),
    )


def count_daily_persons(
    index: DataFrame, max_devices: int = MAX_DEVICES_PER_ACCOUNT
) -> DataFrame:
    """Count active devices, resolved persons and first-time persons per day."""
    # Both sets hold at most one entry per index.
    devices = materialize(
        index.groupBy("mid").agg(
            collect_set(nullif("uid", lit(""))).alias("logins"),
            collect_set("dt").alias("days"),
        )
    )
    links = devices.select("mid", explode("logins").alias("uid"))
    shared_accounts = (
        links.groupBy("uid").count().filter(col("count").between(2, max_devices))
    )
    private_links = join_lookup(
        links, shared_accounts.select("uid"), ["uid"], salt_by=["mid"]
    )
    linked_devices = _with_connected_component(
        materialize(
            private_links.groupBy("mid").agg(collect_set("uid").alias("accounts"))
        )
    )
    person_key = struct(
        "component", when(col("component").isNull(), col("mid")).alias("mid")
    )
    return (
        devices.join(linked_devices, "mid", "left")
        .select(person_key.alias("person"), explode("days").alias("dt"))
        .groupBy("person", "dt")
        .count()
        .withColumn(
            "is_new", col("dt") == F.min("dt").over(Window.partitionBy("person"))
        )
        .groupBy("dt")
        .agg(
            F.sum("count").alias("devices"),
            count("*").alias("persons"),
            count_if("is_new").alias("new_persons"),
        )
    )
