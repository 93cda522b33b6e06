"""Access to the catalog's tables, whether published or derived from documents on the fly."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshelf.catalog import model, normalize
from reelshelf.crawl.merge import first_copies, deduplicate_full_documents
from reelshelf.functions.lists import genre_names, studio_ids
from reelshelf.functions.titles import variant_columns
from reelshelf.operators.frames import row_counts, union_all
from reelshelf.schemas import KINDS, check_kind
from reelshelf.session import run_concurrently
from reelshelf.sources.scratch import materialize
from reelshelf.sources.snapshots import Snapshot

Selection = Callable[[DataFrame], DataFrame]

# Snapshot metadata key under which deletions record each table's max id, to prevent id reuse.
RETIRED_IDS = "retired_ids"


class Catalog(ABC):
    """Access by name to the ten tables and the `domains` table, plus joins shared by reports."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """Return the catalog table with the given name."""

    def titles(self, kind: str, *columns: str) -> DataFrame:
        """Return each title's `id` with the requested title and measure columns."""
        if set(columns) <= set(model.TITLE_COLUMNS[check_kind(kind)]):
            df = self.table(kind)
        elif set(columns) <= set(model.MEASURES):
            df = self._measures(kind)
        else:
            df = self.table(kind).join(self._measures(kind), "id")
        return df.select("id", *columns)

    def flat_titles(self, kind: str) -> DataFrame:
        """Flatten a title table and drop its placeholder columns. `synonyms` is pipe-delimited."""
        flattened = {
            "title": variant_columns(F.col("title")),
            "alternative_titles": [
                F.array_join("alternative_titles", "|").alias("synonyms")
            ],
            **dict.fromkeys(model.JSON_PLACEHOLDERS, []),
        }
        df = self.table(kind)
        return df.select(
            *[column for name in df.columns for column in flattened.get(name, [name])]
        )

    def genre_sizes(self, kind: str) -> DataFrame:
        """Count titles of the given kind per genre, as (id, name, count). Omits unused genres."""
        counts = (
            self.table(f"{kind}_genre").groupBy(F.col("genre_id").alias("id")).count()
        )
        return self.table("genre").join(counts, "id")

    def top_titles(
        self, kind: str, measures: Sequence[str], selector: Selection
    ) -> DataFrame:
        """Return the top titles (id, title, `measures`) that `selector` selects by id and measures.

        The selector is applied before the join, so only the selected titles' names are looked up.
        """
        return selector(
            self.titles(kind, "title").join(
                selector(self.titles(kind, *measures)), "id"
            )
        )

    def studio_credits(self) -> DataFrame:
        """Return one row (studio_id, mean) per studio-anime pair."""
        links = self.table("anime_studio").withColumnRenamed("anime_id", "id")
        return links.join(self._measures("anime"), "id").select("studio_id", "mean")

    def genre_matches(self, kind: str, names: Sequence[str]) -> DataFrame:
        """Return one row (id, matches) per title, flagging those with any of the given genres."""
        selected_genres = self.table("genre").filter(F.col("name").isin(*names))
        matching_titles = (
            self.table(f"{kind}_genre")
            .join(
                selected_genres.select(F.col("id").alias("genre_id")),
                "genre_id",
                "left_semi",
            )
            .select(F.col(f"{kind}_id").alias("id"), F.lit(True).alias("matches"))
            .distinct()
        )
        return (
            self.table(kind)
            .select("id")
            .join(matching_titles, "id", "left")
            .fillna(False)
        )

    def title_keys(self) -> DataFrame:
        """Return the kind and id of every title."""
        return union_all(
            self.table(kind).select(F.lit(kind).alias("kind"), "id") for kind in KINDS
        )

    def row_counts(self) -> DataFrame:
        """Return the `row_count` of each of the ten tables, by `table_name`."""
        return row_counts(
            {name: self.table(name) for name in model.TABLES}, "table_name"
        )

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name, for use in `spark.sql`."""
        for name in (*model.TABLES, "domains"):
            self.table(name).createOrReplaceTempView(name)

    def _measures(self, kind: str) -> DataFrame:
        statistics = self.table("statistics").withColumnRenamed("id", "statistics_id")
        joined = self.table(f"{kind}_statistics").join(statistics, "statistics_id")
        return joined.select(F.col(f"{kind}_id").alias("id"), *model.MEASURES)


class StoredCatalog(Catalog):
    """A persisted catalog pinned to one snapshot version, even if newer ones are published."""

    def __init__(self, snapshot: Snapshot):
        self.snapshot = snapshot

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "StoredCatalog":
        """Open the latest catalog published in `folder`."""
        snapshot = Snapshot(spark, folder)
        if not snapshot.version:
            raise FileNotFoundError(f"no catalog is published in {folder}")
        return cls(snapshot)

    def table(self, name: str) -> DataFrame:
        return self.snapshot.read(name)

    def last_id(self, table: str) -> int:
        """Return the highest id ever assigned in `table`, including ids of deleted rows."""
        max_id = self.table(table).agg(F.max("id")).first()[0]
        return max(max_id or 0, self.snapshot.notes.get(RETIRED_IDS, {}).get(table, 0))


class PrejoinedCatalog(Catalog):
    """A catalog wrapper that materializes the title-statistics joins for reuse across reports."""

    def __init__(self, catalog: Catalog):
        self._tables = cache(catalog.table)
        joins = [catalog.titles(kind, *model.MEASURES) for kind in KINDS]
        materialized = run_concurrently(
            joins[0].sparkSession, [partial(materialize, df, "joined") for df in joins]
        )
        self._joined = dict(zip(KINDS, materialized))

    def table(self, name: str) -> DataFrame:
        return self._tables(name)

    def _measures(self, kind: str) -> DataFrame:
        return self._joined[kind]


class DocumentCatalog(Catalog):
    """The catalog that loading `documents` would produce, derived without writing it.

    Documents embed their measures and links, so the shared report queries can skip those joins.
    """

    def __init__(self, documents: DataFrame, date_formats: Sequence[str] = ()):
        self.documents = documents
        self._first_copies = first_copies(documents)
        self.date_formats = date_formats

    def table(self, name: str) -> DataFrame:
        kind, _, entity = name.partition("_")
        if name in KINDS:
            return normalize.title_table(self._whole_titles, name, self.date_formats)
        if name == "genre":
            return self._genre
        if name == "studio":
            return normalize.deduplicate_studios(self.documents).select("id", "name")
        if name == "statistics":
            return normalize.statistics_table(self._numbered)
        if name == "domains":
            return normalize.build_domain_table(self.documents)
        if name not in model.BRIDGE_TABLES:
            raise ValueError(f"the catalog has no table {name!r}")
        if entity == "genre":
            return normalize.genre_links(self._first_copies, self._genre, kind)
        if entity == "studio":
            return normalize.studio_links(self._first_copies)
        return normalize.statistics_links(self._numbered, kind)

    def titles(self, kind: str, *columns: str) -> DataFrame:
        derived_columns = [
            (
                normalize.measure_column(name, kind)
                if name in model.MEASURES
                else normalize.build_title_column(name, self.date_formats)
            )
            for name in columns
        ]
        return normalize.filter_by_kind(self._first_copies, check_kind(kind)).select(
            "id", *derived_columns
        )

    def genre_sizes(self, kind: str) -> DataFrame:
        titles = normalize.filter_by_kind(self._first_copies, check_kind(kind))
        counts = (
            titles.select(F.explode(genre_names()).alias("name"))
            .groupBy("name")
            .count()
        )
        return self._genre.join(counts, "name").select("id", "name", "count")

    def top_titles(
        self, kind: str, measures: Sequence[str], selector: Selection
    ) -> DataFrame:
        return selector(self.titles(kind, "title", *measures))

    def studio_credits(self) -> DataFrame:
        anime = normalize.filter_by_kind(self._first_copies, "anime")
        return anime.select(F.explode(studio_ids()).alias("studio_id"), "mean")

    def genre_matches(self, kind: str, names: Sequence[str]) -> DataFrame:
        matches = F.arrays_overlap(
            genre_names(), F.lit(list(names)).cast("array<string>")
        )
        return normalize.filter_by_kind(self._first_copies, kind).select(
            "id", matches.alias("matches")
        )

    @cached_property
    def _whole_titles(self) -> DataFrame:
        return deduplicate_full_documents(self.documents)

    @cached_property
    def _genre(self) -> DataFrame:
        return normalize.assign_genre_ids(normalize.get_distinct_genres(self.documents))

    @cached_property
    def _numbered(self) -> DataFrame:
        return normalize.assign_statistics_ids(self._first_copies)
