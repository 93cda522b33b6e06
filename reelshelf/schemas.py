"""Schemas for raw crawl data: documents, tombstones, the fetch log and listing pages."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KINDS = ("anime", "manga")

# Composite key: anime and manga ids overlap, so an id alone is not unique.
TITLE_KEY = ["kind", "id"]

# Per-anime viewer counters, which the API returns as either strings or numbers.
COUNTERS = ("watching", "completed", "on_hold", "dropped", "plan_to_watch")

SCORE_TYPE = DecimalType(4, 2)
_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _struct_array(**fields: DataType) -> ArrayType:
    return ArrayType(_struct(**fields))


_SHARED_FIELDS = {
    "title": _TEXT,
    "main_picture": _struct(large=_TEXT),
    "alternative_titles": _struct(synonyms=ArrayType(_TEXT), en=_TEXT, ja=_TEXT),
    "start_date": _TEXT,
    "end_date": _TEXT,
    "start_season": _struct(year=_INT, season=_TEXT),
    "synopsis": _TEXT,
    "mean": SCORE_TYPE,
    "rank": _INT,
    "popularity": _INT,
    "num_list_users": _INT,
    "num_scoring_users": _INT,
    "nsfw": _TEXT,
    "created_at": _TEXT,
    "updated_at": _TEXT,
    "media_type": _TEXT,
    "status": _TEXT,
    "genres": _struct_array(name=_TEXT),
    "related_anime": _struct_array(id=_LONG, relation_type=_TEXT),
    "related_manga": _struct_array(id=_LONG, relation_type=_TEXT),
    "recommendations": _struct_array(id=_LONG, num_recommendations=_INT),
}

# Document fields for each kind, excluding the id.
DOCUMENT_FIELDS: dict[str, dict[str, DataType]] = {
    "anime": {
        **_SHARED_FIELDS,
        "rating": _TEXT,
        "source": _TEXT,
        "num_episodes": _INT,
        "average_episode_duration": _INT,
        "studios": _struct_array(id=_LONG, name=_TEXT),
        "statistics": _struct(status=_struct(**dict.fromkeys(COUNTERS, _TEXT))),
    },
    "manga": {
        **_SHARED_FIELDS,
        "num_volumes": _INT,
        "num_chapters": _INT,
        "authors": _struct_array(
            id=_LONG, first_name=_TEXT, last_name=_TEXT, role=_TEXT
        ),
        "serialization": _struct_array(name=_TEXT),
    },
}
ALL_DOCUMENT_FIELDS = DOCUMENT_FIELDS["anime"] | DOCUMENT_FIELDS["manga"]

TOMBSTONES_SCHEMA = _struct(kind=_TEXT, id=_LONG)

FETCH_LOG_SCHEMA = _struct(
    seq=_LONG,
    kind=_TEXT,
    id=_LONG,
    fetcher_id=_LONG,
    fetched_at=TimestampType(),
    status_code=_INT,
    body=_TEXT,
)

LISTING_PAGES_SCHEMA = _struct(
    seq=_LONG,
    walk_id=_LONG,
    year=_INT,
    season=_TEXT,
    page_no=_INT,
    status_code=_INT,
    body=_TEXT,
)

# Title start and end dates as raw, user-entered strings.
TITLE_DATES_SCHEMA = _struct(
    seq=_LONG, kind=_TEXT, id=_LONG, start_date=_TEXT, end_date=_TEXT
)


def check_kind(kind: str) -> str:
    """Return `kind`, or raise `ValueError` if it is neither anime nor manga."""
    if kind not in KINDS:
        raise ValueError(f"kind must be one of {KINDS}, not {kind!r}")
    return kind


def document_schema(kind: str) -> StructType:
    """Return the schema of a stored collection.

    `seq` is a document's position, so among duplicates the lowest `seq` is the first occurrence.
    `body` is the raw JSON, populated only for documents ingested as JSON.
    """
    return _struct(seq=_LONG, id=_LONG, **DOCUMENT_FIELDS[check_kind(kind)], body=_TEXT)


def collection_schema(kind: str | None = None) -> StructType:
    """Return the merged collection schema, including `origin`, for `kind` (default: all kinds)."""
    fields = DOCUMENT_FIELDS[check_kind(kind)] if kind else ALL_DOCUMENT_FIELDS
    return _struct(kind=_TEXT, origin=_TEXT, seq=_LONG, id=_LONG, **fields, body=_TEXT)
