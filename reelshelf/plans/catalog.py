"""Queries that load, update and validate the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshelf.catalog import deletion, load, measures, model, normalize, quality
from reelshelf.catalog.bulk_export import BulkExport, export_catalog
from reelshelf.catalog.database import load_database
from reelshelf.catalog.tables import Catalog, DocumentCatalog, StoredCatalog
from reelshelf.crawl.merge import first_copies, flag_duplicates
from reelshelf.functions import titles
from reelshelf.functions.copy_text import decode_copy_field
from reelshelf.functions.free_dates import FIRST_YEAR
from reelshelf.operators.frames import union_all
from reelshelf.refresh import Refresh
from reelshelf.reports.standard import ADULT_GENRES
from reelshelf.schemas import KINDS, TITLE_KEY
from reelshelf.sources.crawl_folder import CrawlFolder
from reelshelf.sources.jdbc import Database, embedded_database
from reelshelf.sources.scratch import materialize, new_scratch_path
from reelshelf.sources.snapshots import publish_table


def rebuild_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full catalog and return row counts for its ten tables and six domains."""
    catalog = _publish_catalog(spark, data_dir)
    domain_sizes = catalog.table("domains").agg(
        *[F.count_if(F.col("domain") == name).alias(name) for name in model.DOMAINS]
    )
    domains = domain_sizes.unpivot([], list(model.DOMAINS), "object_name", "row_count")
    return catalog.row_counts().toDF(*domains.columns).unionByName(domains)


def catalog_database_load(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Load the catalog into the database at `url`, then read back a summary of each title.

    If no URL is given, use an embedded database, which is only accessible from a local session.
    """
    catalog = DocumentCatalog(CrawlFolder(spark, data_dir).documents())
    if url:
        return _summarize_titles(load_database(catalog, Database(spark, url)))
    with embedded_database(spark) as database:
        return materialize(
            _summarize_titles(load_database(catalog, database)), "database-titles"
        )


def catalog_bulk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as PostgreSQL bulk-load files, then read back a summary of each title.

    `original_title` is decoded; the other text fields are returned as written, still escaped.
    """
    export = export_catalog(
        _publish_catalog(spark, data_dir), new_scratch_path(spark, "bulk-export")
    )
    return union_all(_read_exported_titles(export, kind) for kind in KINDS)


def crawl_to_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored, staged and fetched documents, publish the catalog and report on its genres."""
    refresh = Refresh(CrawlFolder(spark, data_dir), new_scratch_path(spark, "refresh"))
    refresh.run()
    return refresh.genre_report()


def catalog_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged titles into a published catalog and return existing and new surrogate keys."""
    before = _publish_catalog(spark, data_dir)
    after = load.insert_new_titles(
        CrawlFolder(spark, data_dir).staged(), before.snapshot.folder
    )
    last_ids = {table: before.last_id(table) for table in model.SURROGATE_KEY_TABLES}

    def get_key_mapping(
        entity: str, table: str, key_col: str, id_col: str, last_id: int
    ) -> DataFrame:
        return after.table(table).select(
            F.lit(entity).alias("entity"),
            F.col(key_col).cast("string").alias("natural_key"),
            F.col(id_col).cast("long").alias("assigned_id"),
            (F.col(id_col) > last_id).alias("added"),
        )

    title_mappings = [
        get_key_mapping(
            kind,
            f"{kind}_statistics",
            f"{kind}_id",
            "statistics_id",
            last_ids["statistics"],
        )
        for kind in KINDS
    ]
    return union_all(
        [
            get_key_mapping("genre", "genre", "name", "id", last_ids["genre"]),
            *title_mappings,
        ]
    )


def load_anime_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `anime` table and return it with nested columns flattened."""
    return _load_selected_tables(spark, data_dir, ["anime"], "anime").flat_titles(
        "anime"
    )


def load_manga_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `manga` table and return it with nested columns flattened."""
    return _load_selected_tables(spark, data_dir, ["manga"], "manga").flat_titles(
        "manga"
    )


def load_genre_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `genre` table, with a surrogate key for each distinct anime or manga genre name."""
    return _load_selected_tables(spark, data_dir, ["genre"]).table("genre")


def load_studio_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `studio` table, resolving ids that have conflicting names."""
    anime = CrawlFolder(spark, data_dir).documents("anime")
    return load.load_studios(anime, new_scratch_path(spark, "studios")).read("studio")


def load_statistics_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `statistics` and its two bridge tables, and return each row with its title key."""
    catalog = _load_selected_tables(
        spark, data_dir, ["statistics", "anime_statistics", "manga_statistics"]
    )
    statistics = catalog.table("statistics").withColumnRenamed("id", "statistics_id")
    return _union_bridge_tables(catalog, "statistics").join(statistics, "statistics_id")


def load_genre_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `anime_genre` and `manga_genre` bridge tables."""
    return _union_bridge_tables(
        _load_selected_tables(spark, data_dir, ["anime_genre", "manga_genre"]), "genre"
    )


def load_studio_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the `anime_studio` bridge table."""
    return _load_selected_tables(spark, data_dir, ["anime_studio"], "anime").table(
        "anime_studio"
    )


def enum_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the allowed values of the six enum types."""
    return _load_selected_tables(spark, data_dir, ["domains"]).table("domains")


def title_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each title to the legacy JSON format and parse its variants back out."""
    encoded = first_copies(CrawlFolder(spark, data_dir).documents()).select(
        *TITLE_KEY, titles.title_to_json(titles.document_title()).alias("title_json")
    )
    return encoded.select(
        "*", *titles.variant_columns(titles.title_from_json(F.col("title_json")))
    )


def date_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partial or malformed date with the value it is loaded as."""
    return quality.find_date_repairs(CrawlFolder(spark, data_dir).documents())


def free_text_dates(
    spark: SparkSession, data_dir: str, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Return each stored or manually entered start and end date with its leniently parsed value.

    Two-digit years resolve to the 100-year window starting at `first_year`.
    """
    data = CrawlFolder(spark, data_dir)
    stored = {f"{kind}_docs": data.documents(kind) for kind in KINDS}
    return quality.parse_free_text_dates(
        {**stored, "title_dates": data.title_dates()}, first_year
    )


def agreed_title_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each title's start and end date by majority vote over the manually entered dates."""
    return quality.resolve_dates_by_vote(CrawlFolder(spark, data_dir).title_dates())


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents as accepted or rejected and return one row per rejection reason."""
    documents = CrawlFolder(spark, data_dir).documents()
    validated = quality.write_validated_documents(
        documents, new_scratch_path(spark, "screened")
    )
    rejected = validated.filter(F.col("verdict") == "rejected")
    return rejected.select("kind", "seq", F.explode("reasons").alias("reason"), "id")


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records and values that a load drops or sets to null, with the reason."""
    documents = CrawlFolder(spark, data_dir).documents()
    duplicates = flag_duplicates(documents).filter("is_later_copy")
    return quality.build_quarantine(
        documents, duplicates, normalize.deduplicate_studios(documents)
    )


def studio_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return studio ids with conflicting names and studio entries without an id."""
    return quality.studio_conflicts(CrawlFolder(spark, data_dir).documents("anime"))


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps and viewer counters that fail to cast."""
    return quality.find_cast_failures(CrawlFolder(spark, data_dir).documents())


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate primary keys that the raw documents would produce."""
    return quality.find_key_violations(CrawlFolder(spark, data_dir).documents())


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored or staged enum values outside the domains built from the stored documents."""
    data = CrawlFolder(spark, data_dir)
    stored = data.documents()
    violations = quality.find_domain_violations(
        union_all([stored, data.staged()]), normalize.build_domain_table(stored)
    )
    suffix = F.when(F.col("origin") == "main", "docs").otherwise("staged")
    return violations.select(
        F.concat_ws("_", "kind", suffix).alias("table_name"),
        "seq",
        "field",
        "id",
        "value",
    )


def staged_orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links in staged documents whose parent rows are not yet in the catalog."""
    data = CrawlFolder(spark, data_dir)
    return quality.find_orphan_links(data.staged(), data.documents())


def cascade_delete_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete tombstoned titles and return each table's row count before and after."""
    before = _publish_catalog(spark, data_dir)
    tombstones = CrawlFolder(spark, data_dir).tombstones()
    after = deletion.delete_titles(spark, before.snapshot.folder, tombstones)
    return (
        before.row_counts()
        .toDF("table_name", "rows_before")
        .join(after.row_counts().toDF("table_name", "rows_after"), "table_name")
    )


def cascade_delete_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the adult genres and summarize each title's genre links before and after."""
    before = _load_selected_tables(
        spark, data_dir, ["genre", "anime_genre", "manga_genre", *KINDS]
    )
    after = deletion.delete_genres(spark, before.snapshot.folder, ADULT_GENRES)
    rows = union_all(
        [
            after.title_keys(),
            _union_bridge_tables(before, "genre").toDF(*TITLE_KEY, "linked"),
            _union_bridge_tables(after, "genre").toDF(*TITLE_KEY, "kept"),
        ]
    )
    remaining_genre_ids = F.sort_array(F.collect_list("kept")).cast("array<string>")
    return rows.groupBy(*TITLE_KEY).agg(
        F.count("linked").alias("links_before"),
        F.count("kept").alias("links_after"),
        F.array_join(remaining_genre_ids, ",").alias("genre_ids"),
    )


def statistics_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scores and audience counts from each title's latest successful response."""
    data = CrawlFolder(spark, data_dir)
    target = new_scratch_path(spark, "measures")
    table = measures.upsert_measures(data.documents(), data.fetch_log(), target)
    return table.select(
        *TITLE_KEY, "mean", "users_listed", "users_scored", "action", "as_of"
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each title's score history as validity intervals."""
    history = measures.build_score_history(CrawlFolder(spark, data_dir).fetch_log())
    return publish_table(history, new_scratch_path(spark, "history"), "score_history")


def _publish_catalog(spark: SparkSession, data_dir: str) -> StoredCatalog:
    documents = CrawlFolder(spark, data_dir).documents()
    return load.rebuild_catalog(documents, new_scratch_path(spark, "catalog"))


def _load_selected_tables(
    spark: SparkSession, data_dir: str, names: list[str], *kinds: str
) -> StoredCatalog:
    documents = CrawlFolder(spark, data_dir).documents(*kinds)
    return load.load_tables(documents, new_scratch_path(spark, "extract"), names)


def _union_bridge_tables(catalog: Catalog, entity: str) -> DataFrame:
    return union_all(
        catalog.table(f"{kind}_{entity}").select(
            F.lit(kind).alias("kind"),
            F.col(f"{kind}_id").alias("title_id"),
            f"{entity}_id",
        )
        for kind in KINDS
    )


def _summarize_titles(catalog: Catalog) -> DataFrame:
    columns = ("title", "synopsis", "mean", "users_listed")
    title_stats = union_all(
        catalog.titles(kind, *columns).withColumn("kind", F.lit(kind)) for kind in KINDS
    ).withColumn("title", F.col("title.original"))
    studios = catalog.table("anime_studio").select(F.lit("anime"), "*")
    links = union_all(
        [
            _union_bridge_tables(catalog, "genre").toDF(*TITLE_KEY, "genre_id"),
            studios.toDF(*TITLE_KEY, "studio_id"),
        ]
    )
    counts = links.groupBy(*TITLE_KEY).agg(
        F.count("genre_id").alias("genre_count"),
        F.count("studio_id").alias("studio_count"),
    )
    return title_stats.join(counts, TITLE_KEY, "left").fillna(
        0, ["genre_count", "studio_count"]
    )


def _read_exported_titles(export: BulkExport, kind: str) -> DataFrame:
    def read_bridge_table(entity: str) -> DataFrame:
        return export.fields(f"{kind}_{entity}").withColumnRenamed(f"{kind}_id", "id")

    means = export.fields("statistics").selectExpr("id AS statistics_id", "mean")
    links = [
        read_bridge_table("statistics").join(means, "statistics_id"),
        read_bridge_table("genre").withColumn("studio_id", F.lit(None).cast("string")),
        *([read_bridge_table("studio")] if kind == "anime" else []),
    ]
    link_summary = (
        union_all(links)
        .groupBy("id")
        .agg(
            F.max("mean").alias("mean"),
            F.count("genre_id").alias("genre_links"),
            F.count("studio_id").alias("studio_links"),
        )
    )
    title = titles.title_from_json(decode_copy_field(F.col("title")))
    return (
        export.fields(kind)
        .join(link_summary, "id")
        .select(
            F.lit(kind).alias("kind"),
            F.col("id").cast("long"),
            title["original"].alias("original_title"),
            *("synopsis", "alternative_titles", "start_date", "updated_at"),
            *("mean", "genre_links", "studio_links"),
        )
    )
