"""Fetcher traffic metrics: refused requests, distinct ids and hot ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelshelf.crawl.responses import is_refused
from reelshelf.functions.dates import utc_day
from reelshelf.operators.ordered import collapse_runs
from reelshelf.schemas import TITLE_KEY

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def find_refusal_streaks(log: DataFrame) -> DataFrame:
    """Return each run of consecutive refused requests per fetcher, with its recovery time."""
    requests = log.select(
        "fetcher_id", "fetched_at", "seq", is_refused().alias("refused")
    )
    runs = collapse_runs(
        requests.distinct(), ["fetcher_id"], ["fetched_at", "seq"], "refused"
    )
    return runs.filter("refused").select(
        "fetcher_id",
        F.col("first.seq").alias("first_seq"),
        F.col("first.fetched_at").alias("started_at"),
        F.col("last.fetched_at").alias("ended_at"),
        F.col("rows").alias("requests"),
        F.col("follows.fetched_at").alias("recovered_at"),
    )


def estimate_daily_distinct_ids(log: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative counts of distinct requested ids per kind and UTC day.

    Only HyperLogLog sketches are shuffled, one per task, kind and day.
    """
    daily_sketches = log.groupBy("kind", utc_day(F.col("fetched_at")).alias("day")).agg(
        F.hll_sketch_agg("id", _SKETCH_BITS).alias("sketch")
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("kind").orderBy("day")
    )
    return daily_sketches.select(
        "kind",
        "day",
        F.hll_sketch_estimate("sketch").alias("daily_ids"),
        F.hll_sketch_estimate(cumulative_sketch).alias("cumulative_ids"),
    )


def find_hot_ids(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return ids with at least `min_share` of a UTC day's requests, and their exact `requests`.

    The daily total is approximate, so the threshold is lowered by 10% (twelve standard errors) to
    avoid false negatives. Ids slightly below `min_share` may therefore be included.
    """
    requests = log.select(utc_day(F.col("fetched_at")).alias("day"), *TITLE_KEY, "seq")
    daily_total = F.hll_sketch_estimate(F.hll_sketch_agg("seq", _SKETCH_BITS))
    thresholds = requests.groupBy("day").agg(
        (daily_total * min_share * 0.9).alias("bar")
    )
    counts = requests.groupBy("day", *TITLE_KEY).agg(
        F.count_distinct("seq").alias("requests")
    )
    # The thresholds have one row per calendar day, so they are safe to broadcast.
    return (
        counts.join(F.broadcast(thresholds), "day")
        .filter("requests >= bar")
        .drop("bar")
    )
