"""Min-max scaling and volume-weighted scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.functions.numbers import exact_average
from reelshelf.sources.scratch import materialize


def min_max_scale(
    df: DataFrame, value_col: str, output_col: str, low: float = 1.0, high: float = 10.0
) -> DataFrame:
    """Add `value_col` rescaled to [`low`, `high`] as `output_col`, or `low` if it is constant."""
    bounds = df.agg(
        F.struct(F.min(value_col).alias("least"), F.max(value_col).alias("most"))
    ).scalar()
    offset = (F.col(value_col) - F.col("_bounds.least")).cast("double")
    value_range = (F.col("_bounds.most") - F.col("_bounds.least")).cast("double")
    scaled = F.when(value_range == 0, low).otherwise(
        offset / value_range * (high - low) + low
    )
    return (
        df.withColumn("_bounds", bounds).withColumn(output_col, scaled).drop("_bounds")
    )


def volume_weighted_scores(
    credits: DataFrame, key: str, count_col: str, *aggregates: Column
) -> DataFrame:
    """Score each `key` by its average `mean` times its count of scored rows, scaled to [1, 10].

    The product equals the sum of the means, so `weighted_score` holds it as an exact decimal. The
    result also has `count_col`, `average_mean`, `normalized_weighted_score` and any `aggregates`.
    """
    totals = (
        credits.filter(F.col("mean").isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias(count_col),
            exact_average("mean").alias("average_mean"),
            F.sum(F.col("mean").cast("decimal(18,2)")).alias("weighted_score"),
            *aggregates,
        )
    )
    return min_max_scale(
        materialize(totals, "score-totals"),
        "weighted_score",
        "normalized_weighted_score",
    )
