"""Load the catalog: full refreshes, individual tables, and incremental inserts of staged titles."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshelf.catalog import integrity, normalize, quality
from reelshelf.catalog.tables import RETIRED_IDS, DocumentCatalog, StoredCatalog
from reelshelf.crawl.merge import first_copies, flag_duplicates
from reelshelf.operators.copies import drop_marked_duplicates
from reelshelf.schemas import KINDS, TITLE_KEY
from reelshelf.session import run_concurrently
from reelshelf.sources.scratch import materialize_and_measure
from reelshelf.sources.snapshots import DataFrameSource, Snapshot

logger = logging.getLogger(__name__)

# Passed through statistics id assignment to avoid an extra shuffle for the bridge tables.
_LINK_FIELDS = ("genres", "studios")


def rebuild_catalog(
    documents: DataFrame,
    target: str,
    date_formats: Sequence[str] = (),
    run_id: str | None = None,
) -> StoredCatalog:
    """Replace the catalog in `target` with a full load of the anime and manga `documents`.

    Writes the ten tables plus `domains` and `quarantine`, which lists rejected data with reasons.
    Keys and domains are validated on the written files, and the catalog is published only if valid.
    """
    spark = documents.sparkSession
    snapshot = Snapshot(spark, target)
    flagged, genre = run_concurrently(
        spark,
        [
            lambda: flag_duplicates(documents),
            lambda: normalize.assign_genre_ids(
                normalize.get_distinct_genres(documents)
            ),
        ],
    )
    titles = drop_marked_duplicates(flagged)
    duplicates = flagged.filter("is_later_copy")

    def write_statistics_and_bridges() -> None:
        title_stats = normalize.assign_statistics_ids(titles, carry=_LINK_FIELDS)
        snapshot.write_all(_get_statistics_and_bridge_builders(title_stats, genre))

    studios = normalize.deduplicate_studios(documents).select("id", "name")
    other_tables = {
        "quarantine": lambda: quality.build_quarantine(
            documents, duplicates, studios, date_formats
        ),
        **_get_title_table_builders(titles, date_formats),
        "studio": studios.orderBy("id"),
        "domains": lambda: normalize.build_domain_table(documents),
        "genre": genre,
    }
    run_concurrently(
        spark, [write_statistics_and_bridges, lambda: snapshot.write_all(other_tables)]
    )

    catalog = StoredCatalog(snapshot)
    integrity.validate_catalog(catalog)
    snapshot.publish(run_id=run_id, **{RETIRED_IDS: {}})
    return catalog


def load_tables(
    documents: DataFrame, target: str, table_names: Sequence[str]
) -> StoredCatalog:
    """Write only the named tables to `target`, atomically replacing their previous versions.

    Intended for extracts. To keep a whole catalog consistent, use `rebuild_catalog`.
    """
    source_catalog = DocumentCatalog(documents)
    snapshot = Snapshot(documents.sparkSession, target)
    snapshot.write_all({name: source_catalog.table(name) for name in table_names})
    return StoredCatalog(snapshot.publish())


def load_studios(documents: DataFrame, target: str) -> Snapshot:
    """Write the `studio` table (sorted by id, including `name_count`) and `studio_conflicts`."""
    snapshot = Snapshot(documents.sparkSession, target)
    snapshot.write_all(
        {
            "studio": lambda: normalize.deduplicate_studios(documents).orderBy("id"),
            "studio_conflicts": lambda: quality.studio_conflicts(documents),
        }
    )
    return snapshot.publish()


def insert_new_titles(
    staged: DataFrame, catalog_dir: str, date_formats: Sequence[str] = ()
) -> StoredCatalog:
    """Insert `staged` titles missing from the catalog in `catalog_dir`, with their related rows.

    The load is append-only, so existing rows and ids never change. New genre and statistics ids
    continue the existing sequences. Nothing is published if there are no new titles.
    """
    spark = staged.sparkSession
    catalog = StoredCatalog.open(spark, catalog_dir)
    new_titles = first_copies(staged).join(catalog.title_keys(), TITLE_KEY, "left_anti")
    titles, title_count = materialize_and_measure(
        new_titles, "new-titles", F.count("*")
    )
    logger.info("%d staged titles are new to %s", title_count, catalog_dir)
    if not title_count:
        return catalog

    def exclude_existing(df: DataFrame, table: str, *join_keys: str) -> DataFrame:
        return df.join(catalog.table(table), list(join_keys), "left_anti")

    new_genres = exclude_existing(
        normalize.get_distinct_genres(titles), "genre", "name"
    )
    genre, title_stats = run_concurrently(
        spark,
        [
            lambda: normalize.assign_genre_ids(new_genres, catalog.last_id("genre")),
            lambda: normalize.assign_statistics_ids(
                titles, catalog.last_id("statistics"), _LINK_FIELDS
            ),
        ],
    )
    new_studios = exclude_existing(
        normalize.deduplicate_studios(titles).select("id", "name"), "studio", "id"
    )
    studios = catalog.table("studio").unionByName(new_studios)
    inserts = {
        "quarantine": lambda: quality.build_quarantine(
            titles, titles.limit(0), studios, date_formats
        ),
        **_get_title_table_builders(titles, date_formats),
        "studio": new_studios,
        "domains": exclude_existing(
            normalize.build_domain_table(titles), "domains", "domain", "value"
        ),
        **_get_statistics_and_bridge_builders(
            title_stats, catalog.table("genre").unionByName(genre)
        ),
        "genre": genre,
    }
    catalog.snapshot.write_all(inserts, append=True)
    catalog.snapshot.publish()
    return catalog


def _get_title_table_builders(
    titles: DataFrame, date_formats: Sequence[str]
) -> dict[str, DataFrameSource]:
    return {
        kind: partial(normalize.title_table, titles, kind, date_formats)
        for kind in KINDS
    }


def _get_statistics_and_bridge_builders(
    title_stats: DataFrame, genre: DataFrame
) -> dict[str, DataFrameSource]:
    return {
        **{
            f"{k}_genre": partial(normalize.genre_links, title_stats, genre, k)
            for k in KINDS
        },
        **{
            f"{k}_statistics": partial(normalize.statistics_links, title_stats, k)
            for k in KINDS
        },
        "anime_studio": partial(normalize.studio_links, title_stats),
        "statistics": partial(normalize.statistics_table, title_stats),
    }
