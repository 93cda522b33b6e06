"""Standard reports that run on any `Catalog`. Every sort order includes a tie-breaker."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.catalog.normalize import DATE_FIELDS
from reelshelf.catalog.tables import Catalog, PrejoinedCatalog, Selection, StoredCatalog
from reelshelf.functions.dates import duration_years
from reelshelf.functions.numbers import percentage
from reelshelf.functions.titles import longest_variant, variant_columns
from reelshelf.operators.frames import union_all
from reelshelf.operators.ranking import top_per_group
from reelshelf.operators.scaling import volume_weighted_scores
from reelshelf.schemas import KINDS
from reelshelf.sources.snapshots import Snapshot

DEFAULT_TOP_K = 10

# Default genres for the `genre_share` report.
ADULT_GENRES = (
    "Hentai",
    "Ecchi",
    "Harem",
    "Erotica",
    "Magical Sex Shift",
    "Reverse Harem",
)


def genre_counts(catalog: Catalog, kind: str) -> DataFrame:
    """Count titles in each genre used by `kind`, in descending order."""
    count_col = f"{kind}_count"
    counts = catalog.genre_sizes(kind).toDF("genre_id", "genre_name", count_col)
    return counts.orderBy(F.desc(count_col), "genre_id")


def studio_counts(catalog: Catalog) -> DataFrame:
    """Count anime per studio, in descending order. Studios with no anime get 0."""
    counts = (
        catalog.table("anime_studio")
        .groupBy("studio_id")
        .agg(F.count("*").alias("anime_count"))
    )
    studios = _read_dimension(catalog, "studio").join(counts, "studio_id", "left")
    return studios.fillna({"anime_count": 0}).orderBy(
        F.desc("anime_count"), "studio_id"
    )


def most_listed(catalog: Catalog, kind: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` titles by `users_listed`. Nulls sort first, as in PostgreSQL."""
    select_top = _top_k(k, F.desc_nulls_first("users_listed"))
    return _flatten_title_variants(
        catalog.top_titles(kind, ["users_listed"], select_top), kind
    )


def top_by_mean(catalog: Catalog, kind: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` titles by mean score, with no minimum vote count."""
    select_top = _top_k(k, F.desc("mean"))
    top_titles = catalog.top_titles(
        kind, ["mean"], lambda df: select_top(df.dropna(subset="mean"))
    )
    return _flatten_title_variants(top_titles, kind)


def highest_rated(catalog: Catalog, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Union `top_by_mean` for both kinds and add each title's position within its kind."""
    top_titles = union_all(
        top_by_mean(catalog, kind, k)
        .withColumnRenamed(f"{kind}_id", "id")
        .withColumn("kind", F.lit(kind))
        for kind in KINDS
    )
    ranked = top_per_group(top_titles, ["kind"], [F.desc("mean"), "id"], k)
    columns = [
        "kind",
        "position",
        "id",
        "original_title",
        "en_title",
        "jp_title",
        "mean",
    ]
    return ranked.select(*columns).orderBy("kind", "position").limit(k * len(KINDS))


def most_completed(catalog: Catalog, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` anime by completed count, with their other viewer counters."""
    counters = ("completed", "watching", "on_hold", "dropped", "plan_to_watch")
    select_top = _top_k(k, F.desc_nulls_last("completed"))
    return _flatten_title_variants(
        catalog.top_titles("anime", counters, select_top), "anime"
    )


def longest_running(catalog: Catalog, kind: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` titles by duration from start to end date, excluding ongoing titles."""
    finished = catalog.titles(kind, "title", *DATE_FIELDS).dropna(subset=DATE_FIELDS)
    durations = finished.withColumn(
        "duration_years", duration_years(*map(F.col, DATE_FIELDS))
    )
    return _flatten_title_variants(
        durations.transform(_top_k(k, F.desc("duration_years"))), kind
    )


def longest_titles(catalog: Catalog, kind: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` titles by length of their longest variant, identifying that variant."""
    id_col = f"{kind}_id"
    lengths = catalog.titles(kind, "title").select(
        F.col("id").alias(id_col), *longest_variant(F.col("title"))
    )
    return lengths.orderBy(F.desc_nulls_last("max_length"), id_col).limit(k)


def top_studios(catalog: Catalog, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top `k` studios by average score times scored anime count, scaled to 1-10."""
    order_by = [F.desc("weighted_score"), "studio_id"]
    scores = volume_weighted_scores(
        catalog.studio_credits(), "studio_id", "anime_count"
    )
    studios = _read_dimension(catalog, "studio").join(
        scores.orderBy(*order_by).limit(k), "studio_id"
    )
    return studios.orderBy(*order_by).limit(k).drop("weighted_score")


def genre_share(catalog: Catalog, names: Sequence[str] = ADULT_GENRES) -> DataFrame:
    """Return the percentage of anime in any of the given genres, or null if there are no anime."""
    share = percentage(F.count_if("matches"), F.count("*"))
    return catalog.genre_matches("anime", names).agg(
        share.alias("hentai_ecchi_percentage")
    )


def season_distribution(catalog: Catalog) -> DataFrame:
    """Count anime by start season across all years, in descending order."""
    seasonal = catalog.titles("anime", "season").dropna()
    counts = seasonal.groupBy("season").agg(F.count("*").alias("anime_count"))
    return counts.orderBy(F.desc("anime_count"), "season")


def all_reports(k: int = DEFAULT_TOP_K) -> dict[str, Callable[[Catalog], DataFrame]]:
    """Return all standard report functions keyed by name, with `k` bound for top-k reports."""
    reports = {
        "studio_anime_counts": studio_counts,
        "top_studios": partial(top_studios, k=k),
        "highest_rated_by_kind": partial(highest_rated, k=k),
        "most_completed_anime": partial(most_completed, k=k),
        "genre_share": genre_share,
        "season_distribution": season_distribution,
    }
    for kind in KINDS:
        reports |= {
            f"{kind}_genre_counts": partial(genre_counts, kind=kind),
            f"most_listed_{kind}": partial(most_listed, kind=kind, k=k),
            f"top_{kind}_by_mean": partial(top_by_mean, kind=kind, k=k),
            f"longest_running_{kind}": partial(longest_running, kind=kind, k=k),
            f"longest_{kind}_titles": partial(longest_titles, kind=kind, k=k),
        }
    return reports


def write_reports(
    catalog: StoredCatalog, output_path: str, k: int = DEFAULT_TOP_K
) -> Snapshot:
    """Run all reports on one catalog version and atomically replace the results in `output_path`.

    Reading a report's files in filename order preserves its sort order.
    """
    snapshot = Snapshot(catalog.snapshot.spark, output_path)
    prejoined = PrejoinedCatalog(catalog)
    snapshot.write_all(
        {name: partial(report, prejoined) for name, report in all_reports(k).items()}
    )
    return snapshot.publish(catalog_version=catalog.snapshot.version)


def _read_dimension(catalog: Catalog, name: str) -> DataFrame:
    return catalog.table(name).select("id", "name").toDF(f"{name}_id", f"{name}_name")


def _top_k(k: int, order_by: Column) -> Selection:
    return lambda titles: titles.orderBy(order_by, "id").limit(k)


def _flatten_title_variants(titles: DataFrame, kind: str) -> DataFrame:
    """Flatten `title` into one column per variant. Expects the column order (id, title, ...)."""
    title_id = F.col("id").alias(f"{kind}_id")
    return titles.select(
        title_id, *variant_columns(F.col("title")), *titles.columns[2:]
    )
