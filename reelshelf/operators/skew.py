"""Helpers for joins with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.session import shuffle_partitions


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to a possibly skewed DataFrame.

    Adaptive query execution only splits a skewed partition if both sides come directly from a
    shuffle.
    """
    return lookup.hint("rebalance")


def salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    num_salts: Column,
) -> DataFrame:
    """Inner join, salting each key of `large_df` into `num_salts` buckets by a hash of `salt_by`.

    `num_salts` may depend on the keys. Intended for fan-out joins: Spark plans a join by its input
    size, so by default it would broadcast too much or use too few tasks.
    """
    salted_keys = [*keys, "_salt"]
    salted = large_df.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
    replicated = small_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    repartitioned = salted.repartition(
        shuffle_partitions(large_df.sparkSession), *salted_keys
    )
    return repartitioned.hint("merge").join(replicated, salted_keys).drop("_salt")
