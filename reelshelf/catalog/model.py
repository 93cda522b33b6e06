"""The catalog's tables, keys and value domains."""

from dataclasses import dataclass, field

from reelshelf.schemas import COUNTERS


@dataclass(frozen=True)
class TableSpec:
    """A table's keys. `foreign_keys` maps a column to the parent table whose `id` it references."""

    primary_key: tuple[str, ...] = ("id",)
    foreign_keys: dict[str, str] = field(default_factory=dict)


def _make_bridge_spec(*parents: str) -> TableSpec:
    foreign_keys = {f"{parent}_id": parent for parent in parents}
    return TableSpec(tuple(foreign_keys), foreign_keys)


# In dependency order: parent tables come before the bridge tables that reference them.
TABLES = {
    "anime": TableSpec(),
    "manga": TableSpec(),
    "genre": TableSpec(),
    "studio": TableSpec(),
    "statistics": TableSpec(),
    "anime_genre": _make_bridge_spec("anime", "genre"),
    "manga_genre": _make_bridge_spec("manga", "genre"),
    "anime_studio": _make_bridge_spec("anime", "studio"),
    "anime_statistics": _make_bridge_spec("anime", "statistics"),
    "manga_statistics": _make_bridge_spec("manga", "statistics"),
}
PARENT_TABLES = tuple(name for name, spec in TABLES.items() if not spec.foreign_keys)
BRIDGE_TABLES = tuple(name for name, spec in TABLES.items() if spec.foreign_keys)

# Tables whose ids are generated during the load rather than provided by the source service.
SURROGATE_KEY_TABLES = ("genre", "statistics")

MEASURES = ("mean", "rank", "popularity", "users_listed", "users_scored", *COUNTERS)

# Enum types. Two have fixed values; the others derive their values from the documents.
FIXED_DOMAINS = {
    "nsfw": ("white", "gray", "black"),
    "season": ("winter", "spring", "summer", "fall"),
}
DERIVED_DOMAINS = ("media_type", "rating", "status", "source")
DOMAINS = (*FIXED_DOMAINS, *DERIVED_DOMAINS)

# Columns of each title table that are constrained to the domain of the same name.
ENUM_COLUMNS = {
    "anime": ("nsfw", "media_type", "rating", "status", "season"),
    "manga": ("nsfw", "media_type", "status", "season"),
}

# Columns reserved for relations and authors. They currently hold the JSON literal `null`.
JSON_PLACEHOLDERS = ("authors", "related_anime", "related_manga")

# The columns of the two title tables, in order.
TITLE_COLUMNS = {
    "anime": (
        "id",
        "title",
        "cover",
        "alternative_titles",
        "start_date",
        "end_date",
        "synopsis",
        "nsfw",
        "created_at",
        "updated_at",
        "media_type",
        "rating",
        "related_anime",
        "related_manga",
        "status",
        "episodes",
        "season",
    ),
    "manga": (
        "id",
        "title",
        "cover",
        "alternative_titles",
        "start_date",
        "end_date",
        "synopsis",
        "nsfw",
        "created_at",
        "updated_at",
        "media_type",
        "status",
        "authors",
        "related_anime",
        "related_manga",
        "volumes",
        "chapters",
        "season",
    ),
}
