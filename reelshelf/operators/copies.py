"""Deduplication for wide tables with few duplicate keys.

Duplicate keys are detected from the key columns alone. If Spark finds the result small enough, it
broadcasts it, which avoids shuffling the wide rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshelf.operators.ranking import first_per_key
from reelshelf.sources.scratch import materialize

# Up to this many rows per key cause negligible task skew.
_HOT_KEY_THRESHOLD = 1000


def mark_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], threshold: int = 1
) -> DataFrame:
    """Add `is_later_copy`: true for all but the first row of each key with over `threshold` rows.

    `order_by` must be unique within a key.
    """
    sort_key = F.struct(*order_by)
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(F.min(sort_key).alias("_first"), F.count("*").alias("_copies"))
        .filter(F.col("_copies") > threshold)
        .drop("_copies")
    )
    joined = df.join(materialize(duplicate_keys, "repeated-keys"), list(keys), "left")
    is_duplicate = F.coalesce(sort_key > F.col("_first"), F.lit(False))
    return joined.withColumn("is_later_copy", is_duplicate).drop("_first")


def drop_marked_duplicates(df: DataFrame) -> DataFrame:
    """Drop the rows flagged by `mark_duplicates`, along with the flag column."""
    return df.filter("NOT is_later_copy").drop("is_later_copy")


def deduplicate_and_sort(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by key, shuffling the full rows only once.

    Only hot keys are deduplicated up front. The sort's shuffle co-locates the other duplicates.
    """
    if (
        not df.groupBy(*keys)
        .count()
        .filter(F.col("count") > _HOT_KEY_THRESHOLD)
        .isEmpty()
    ):
        df = drop_marked_duplicates(
            mark_duplicates(df, keys, order_by, _HOT_KEY_THRESHOLD)
        )
    return first_per_key(
        df.repartitionByRange(*keys), keys, order_by
    ).sortWithinPartitions(*keys)
