"""Reports that need document fields not stored in the catalog, or that span its tables.

All take documents with one row per (kind, id), as returned by `read_deduplicated_documents`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelshelf.catalog.normalize import get_viewer_counter, normalize_enum_value
from reelshelf.functions.lists import genre_names, studio_ids
from reelshelf.functions.numbers import exact_average, percentage
from reelshelf.operators.ranking import competition_ranks, top_per_group
from reelshelf.operators.scaling import volume_weighted_scores
from reelshelf.operators.set_similarity import nearest_by_jaccard
from reelshelf.reports.standard import DEFAULT_TOP_K
from reelshelf.schemas import TITLE_KEY
from reelshelf.session import run_concurrently
from reelshelf.sources.scratch import materialize

# Accuracy for percentile_approx: a rank error of at most 1/2000, or 0.05% of a group's rows.
_QUANTILE_ACCURACY = 2000


def genre_top_titles(titles: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` titles by mean score for each kind and genre."""
    exploded = _explode_genres(
        titles.filter(F.col("mean").isNotNull()), "id", "title", "mean"
    )
    ranked = top_per_group(exploded, ["kind", "genre_name"], [F.desc("mean"), "id"], k)
    return ranked.select("kind", "genre_name", "position", "id", "title", "mean")


def audience_quantiles(titles: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 audience size for each kind and genre."""
    audiences = _explode_genres(
        titles.filter(F.col("num_list_users").isNotNull()), "num_list_users"
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "num_list_users", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return audiences.groupBy("kind", "genre_name").agg(
        F.count("*").alias("title_count"),
        *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
    )


def fresh_ranks(titles: DataFrame) -> DataFrame:
    """Recompute score and audience ranks within each kind and compare them to the stored ranks.

    Ties share a rank and leave a gap after it, as in SQL `RANK()`.
    """
    metrics = materialize(
        titles.select(*TITLE_KEY, "mean", "num_list_users", "rank", "popularity"),
        "measures",
    )
    score_ranks, audience_ranks = run_concurrently(
        titles.sparkSession,
        [
            lambda: competition_ranks(metrics, ["kind"], "mean", "score_rank"),
            lambda: competition_ranks(
                metrics, ["kind"], "num_list_users", "audience_rank"
            ),
        ],
    )
    return (
        metrics.join(score_ranks, ["kind", "mean"], "left")
        .join(audience_ranks, ["kind", "num_list_users"], "left")
        .select(
            *TITLE_KEY,
            "score_rank",
            "audience_rank",
            (F.col("rank") - F.col("score_rank")).alias("rank_change"),
            (F.col("popularity") - F.col("audience_rank")).alias("popularity_change"),
        )
    )


def author_scores(manga: DataFrame) -> DataFrame:
    """Score authors like studios: average score times scored manga count, scaled to 1-10."""
    exploded = manga.select(*TITLE_KEY, "mean", F.explode("authors").alias("author"))
    credits = (
        exploded.filter(F.col("author.id").isNotNull())
        .groupBy(*TITLE_KEY, "mean", F.col("author.id").alias("author_id"))
        .agg(F.min("author.last_name").alias("name"))
    )
    last_name = F.min("name").alias("last_name")
    return volume_weighted_scores(
        credits, "author_id", "manga_count", last_name
    ).select(
        "author_id",
        "last_name",
        "manga_count",
        "average_mean",
        "normalized_weighted_score",
    )


def studio_genre_profile(anime: DataFrame) -> DataFrame:
    """Compute each studio's anime count, share of output and average score per genre."""
    # Add a null genre to every anime as a rollup key to get studio totals in the same pass.
    counts = (
        anime.select(
            "mean",
            genre_names().alias("names"),
            F.explode(studio_ids()).alias("studio_id"),
        )
        .withColumn("genre_name", F.explode(_append_rollup_key(F.col("names"))))
        .groupBy("studio_id", "genre_name")
        .agg(
            F.count("*").alias("anime_count"),
            exact_average("mean").alias("average_mean"),
        )
    )
    share = F.col("anime_count") / F.max("anime_count").over(
        Window.partitionBy("studio_id")
    )
    return counts.select(
        "studio_id", "genre_name", "anime_count", share.alias("share"), "average_mean"
    ).filter(F.col("genre_name").isNotNull())


def genre_pairs(titles: DataFrame) -> DataFrame:
    """Compute the co-occurrence count and `lift` of each genre pair within each kind."""
    # Pre-aggregate by genre set so pairs are generated once per distinct combination.
    combinations = materialize(
        titles.groupBy("kind", F.sort_array(genre_names()).alias("names")).count(),
        "combinations",
    )
    exploded = combinations.select(
        "*", F.posexplode("names").alias("position", "genre_a")
    )
    remaining_genres = F.slice("names", F.col("position") + 2, F.array_size("names"))

    def sum_counts(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        return df.groupBy("kind", *keys).agg(F.sum("count").alias(output_col))

    pair_counts = sum_counts(
        exploded.withColumn("genre_b", F.explode(remaining_genres)),
        "with_both",
        "genre_a",
        "genre_b",
    )
    genre_counts = sum_counts(exploded, "with_a", "genre_a")
    lift = F.expr("double(with_both) * titles / (double(with_a) * with_b)")
    return (
        pair_counts.join(genre_counts, ["kind", "genre_a"])
        .join(genre_counts.toDF("kind", "genre_b", "with_b"), ["kind", "genre_b"])
        .join(sum_counts(combinations, "titles"), "kind")
        .select(
            "kind",
            "genre_a",
            "genre_b",
            F.col("with_both").alias("title_count"),
            lift.alias("lift"),
        )
    )


def season_trend(anime: DataFrame) -> DataFrame:
    """Aggregate anime count, audience, average score and studio count by year and season.

    `count_change` is the year-over-year change in anime count for the same season.
    """
    credits = anime.select(
        "start_season.year",
        normalize_enum_value("season").alias("season"),
        "num_list_users",
        "mean",
        F.explode(_append_rollup_key(studio_ids())).alias("studio_id"),
    ).dropna(subset=["year", "season"])
    # Take each anime's metrics only from its single null-studio row to avoid double counting.
    is_title_row = F.col("studio_id").isNull()
    season_stats = credits.groupBy("year", "season").agg(
        F.count_if(is_title_row).alias("anime_count"),
        F.sum(F.when(is_title_row, F.col("num_list_users"))).alias("users_listed"),
        exact_average(F.when(is_title_row, F.col("mean"))).alias("average_mean"),
        F.count_distinct("studio_id").alias("studio_count"),
    )
    window = Window.partitionBy("season").orderBy(F.col("year").cast("long"))
    prev_year_count = F.coalesce(
        F.sum("anime_count").over(window.rangeBetween(-1, -1)), F.lit(0)
    )
    return season_stats.withColumn(
        "count_change", F.col("anime_count") - prev_year_count
    )


def completion_rates(anime: DataFrame) -> DataFrame:
    """Compute completion rates (completed vs. dropped) by media type and source, with subtotals."""
    keys = ("media_type", "source")
    viewer_counts = anime.select(
        *[
            F.coalesce(normalize_enum_value(name), F.lit("(none)")).alias(name)
            for name in keys
        ],
        get_viewer_counter("completed"),
        get_viewer_counter("dropped"),
    ).dropna()
    level = (
        F.when(F.grouping("media_type") == 1, "total")
        .when(F.grouping("source") == 1, "media_type")
        .otherwise("detail")
    )
    totals = viewer_counts.rollup(*keys).agg(
        level.alias("level"),
        F.count("*").alias("anime_count"),
        F.sum("completed").alias("completed"),
        F.sum("dropped").alias("dropped"),
    )
    rate = percentage(F.col("completed"), F.col("completed") + F.col("dropped"))
    return totals.fillna("(all)", keys).select(
        "level",
        *keys,
        "anime_count",
        "completed",
        "dropped",
        rate.alias("completion_percentage"),
    )


def similar_anime(anime: DataFrame, k: int = 5) -> DataFrame:
    """Return each anime's `k` nearest neighbors by Jaccard similarity of their genres."""
    neighbors = nearest_by_jaccard(
        anime.select("id", genre_names().alias("elements")), k
    )
    return neighbors.withColumnsRenamed({"id": "anime_id", "neighbor_id": "similar_id"})


def _explode_genres(titles: DataFrame, *columns: str) -> DataFrame:
    return titles.select("kind", F.explode(genre_names()).alias("genre_name"), *columns)


def _append_rollup_key(values: Column) -> Column:
    return F.concat(values, F.array(F.lit(None)))
