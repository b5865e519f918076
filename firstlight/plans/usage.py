"""App health and usage reports, built from log fields that the DAU counts don't use."""

from pyspark.sql import DataFrame, SparkSession

from firstlight.defaults import ZONE
from firstlight.operators import usage
from firstlight.operators.logs import filter_valid
from firstlight.plans.inputs import read_parsed_logs

PURCHASE_PAGES = "home,detail,cart,checkout,paid"


def release_health(
    spark: SparkSession,
    data_dir: str,
    *,
    slow_ms: int = usage.SLOW_LAUNCH_MS,
    zone: str = ZONE
) -> DataFrame:
    """Compute daily slow-launch and error metrics per app version, to catch a bad rollout.

    Returns one row per ingest day and version, over valid log lines including resent duplicates. A
    startup is slow if ``start.loading_ms`` is at least ``slow_ms``; a line with an ``err`` field is
    an error. ``error_free_share`` is the fraction of devices with no errors.
    """
    valid_logs = filter_valid(read_parsed_logs(spark, data_dir, zone, "start", "err"))
    return usage.compute_release_metrics(valid_logs, slow_ms)


def page_funnel(
    spark: SparkSession, data_dir: str, *, pages: str = PURCHASE_PAGES, zone: str = ZONE
) -> DataFrame:
    """Compute a daily conversion funnel over a sequence of pages, showing where devices drop off.

    ``pages`` is a comma-separated list of ``page.name`` values that must be visited in event-time
    order; other pages may occur in between. Returns one row per day and ``step`` that any device
    reached, with its ``share`` of the devices that reached the first step.
    """
    return usage.compute_funnel(
        filter_valid(read_parsed_logs(spark, data_dir, zone, "page")), pages.split(",")
    )
