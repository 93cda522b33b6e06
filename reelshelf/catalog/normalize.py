"""Normalize nested documents into catalog tables.

Functions that take `titles` expect one document per kind and id. Those that take `documents` also
process duplicates. Invalid values become null and never cause a title's row to be dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.catalog import model
from reelshelf.functions.dates import parse_date, parse_timestamp
from reelshelf.functions.lists import genre_names, studio_ids
from reelshelf.functions.numbers import parse_counter
from reelshelf.functions.titles import document_title
from reelshelf.operators.frames import unpivot_fields
from reelshelf.operators.ordered import add_row_numbers
from reelshelf.schemas import COUNTERS, TITLE_KEY

DATE_FIELDS = ("start_date", "end_date")
TIMESTAMP_FIELDS = ("created_at", "updated_at")

# Maps catalog columns to their source document fields, where the names differ.
_SOURCE_FIELDS = {
    "cover": "main_picture.large",
    "alternative_titles": "alternative_titles.synonyms",
    "season": "start_season.season",
    "episodes": "num_episodes",
    "volumes": "num_volumes",
    "chapters": "num_chapters",
    "users_listed": "num_list_users",
    "users_scored": "num_scoring_users",
    **{name: f"statistics.status.{name}" for name in COUNTERS},
}


def get_source_field(column: str) -> Column:
    """Return the raw document field for a catalog column."""
    return F.col(_SOURCE_FIELDS.get(column, column))


def unpivot_source_fields(
    documents: DataFrame, id_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot the source fields of `columns` to (`id_columns`, field, value) rows, dropping nulls.

    Catalog columns that don't exist for this kind of document are skipped.
    """
    available_columns = set(documents.columns)
    paths = {name: _SOURCE_FIELDS.get(name, name) for name in columns}
    return unpivot_fields(
        documents,
        id_columns,
        {
            name: path
            for name, path in paths.items()
            if path.split(".")[0] in available_columns
        },
    )


def normalize_enum_value(domain: str) -> Column:
    """Return the enum value, or null if it is empty or outside a fixed domain."""
    value = get_source_field(domain)
    allowed_values = model.FIXED_DOMAINS.get(domain)
    return F.when(value.isin(*allowed_values) if allowed_values else value != "", value)


def get_viewer_counter(name: str) -> Column:
    """Parse one of an anime's five viewer counters as a number."""
    return parse_counter(get_source_field(name)).alias(name)


def build_title_column(name: str, date_formats: Sequence[str] = ()) -> Column:
    """Build the expression that derives an `anime` or `manga` column from a document."""
    if name == "title":
        value = document_title()
    elif name in DATE_FIELDS:
        value = parse_date(F.col(name), date_formats)
    elif name in TIMESTAMP_FIELDS:
        value = parse_timestamp(F.col(name))
    elif name in model.DOMAINS:
        value = normalize_enum_value(name)
    elif name in model.JSON_PLACEHOLDERS:
        value = F.lit("null")
    else:
        value = get_source_field(name)
    return value.alias(name)


def measure_column(name: str, kind: str | None = None) -> Column:
    """Derive a `statistics` measure from a document. Viewer counters are null for manga."""
    if name not in COUNTERS:
        return get_source_field(name).alias(name)
    return (
        F.lit(None).cast("int").alias(name)
        if kind == "manga"
        else get_viewer_counter(name)
    )


def filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.filter(F.col("kind") == kind)


def title_table(
    titles: DataFrame, kind: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Build the `anime` or `manga` table."""
    columns = [
        build_title_column(name, date_formats) for name in model.TITLE_COLUMNS[kind]
    ]
    return filter_by_kind(titles, kind).select(*columns)


def get_distinct_genres(documents: DataFrame) -> DataFrame:
    """Return each distinct, non-null genre `name` in `documents`."""
    names = documents.select(F.explode("genres.name").alias("name"))
    return names.filter(F.col("name").isNotNull()).distinct()


def assign_genre_ids(names: DataFrame, offset: int = 0) -> DataFrame:
    """Build the `genre` table. Ids follow the names' code point order, regardless of input order."""
    return add_row_numbers(names, ["name"], "id", offset).select(
        F.col("id").cast("int"), "name"
    )


def genre_links(titles: DataFrame, genre: DataFrame, kind: str) -> DataFrame:
    """Build the `anime_genre` or `manga_genre` bridge table by joining on the exact genre name."""
    title_genres = filter_by_kind(titles, kind).select(
        F.col("id").alias(f"{kind}_id"), F.explode(genre_names()).alias("name")
    )
    return title_genres.join(genre, "name").select(
        f"{kind}_id", F.col("id").alias("genre_id")
    )


def explode_studios(documents: DataFrame) -> DataFrame:
    """Return one row (seq, anime_id, id, name) per non-null element of an anime's studio array."""
    exploded = filter_by_kind(documents, "anime").select(
        "seq", F.col("id").alias("anime_id"), F.explode("studios").alias("studio")
    )
    return exploded.filter(F.col("studio").isNotNull()).select(
        "seq", "anime_id", "studio.*"
    )


def deduplicate_studios(documents: DataFrame) -> DataFrame:
    """Return each studio `id` with its minimum name and number of distinct names (`name_count`)."""
    studio_names = (
        explode_studios(documents).filter(F.col("id").isNotNull()).select("id", "name")
    )
    return (
        studio_names.distinct()
        .groupBy("id")
        .agg(F.min("name").alias("name"), F.count("name").alias("name_count"))
    )


def studio_links(titles: DataFrame) -> DataFrame:
    """Build the `anime_studio` bridge table."""
    return filter_by_kind(titles, "anime").select(
        F.col("id").alias("anime_id"), F.explode(studio_ids()).alias("studio_id")
    )


def assign_statistics_ids(
    titles: DataFrame, offset: int = 0, carry: Sequence[str] = ()
) -> DataFrame:
    """Select each title's measures and `carry` columns, and assign a sequential `statistics_id`.

    Both kinds share one gapless sequence: anime first, then manga, each ordered by id.
    """
    measures = titles.select(*TITLE_KEY, *map(measure_column, model.MEASURES), *carry)
    return add_row_numbers(measures, TITLE_KEY, "statistics_id", offset)


def statistics_table(numbered: DataFrame) -> DataFrame:
    """Build the `statistics` table from the output of `assign_statistics_ids`."""
    return numbered.select(F.col("statistics_id").alias("id"), *model.MEASURES)


def statistics_links(numbered: DataFrame, kind: str) -> DataFrame:
    """Build the `<kind>_statistics` bridge table from the output of `assign_statistics_ids`."""
    return filter_by_kind(numbered, kind).select(
        F.col("id").alias(f"{kind}_id"), "statistics_id"
    )


def build_domain_table(documents: DataFrame) -> DataFrame:
    """Return the allowed (domain, value) pairs of all six enum types, using a single scan."""
    derived_df = unpivot_source_fields(documents, [], model.DERIVED_DOMAINS).filter(
        "value != ''"
    )
    fixed_values = [
        F.struct(F.lit(domain).alias("field"), F.lit(value).alias("value"))
        for domain, values in model.FIXED_DOMAINS.items()
        for value in values
    ]
    fixed_df = documents.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*fixed_values))
    )
    return (
        derived_df.distinct().unionByName(fixed_df).withColumnRenamed("field", "domain")
    )
