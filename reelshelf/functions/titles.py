"""Helpers for the three title variants: original, English and Japanese."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant order and missing-value placeholder used by the legacy JSON format.
TITLE_VARIANTS = ("original", "en", "jp")
LEGACY_MISSING = "None"


def document_title(missing: str | None = None) -> Column:
    """Return a document's title variants as a struct, filling nulls with `missing`."""
    source_cols = ("title", "alternative_titles.en", "alternative_titles.ja")
    return F.struct(
        *[
            _coalesce_to_default(F.col(source_col), missing).alias(variant)
            for variant, source_col in zip(TITLE_VARIANTS, source_cols)
        ]
    )


def variant_columns(title: Column) -> list[Column]:
    """Flatten a title struct into `original_title`, `en_title` and `jp_title` columns."""
    return [title[variant].alias(f"{variant}_title") for variant in TITLE_VARIANTS]


def title_to_json(title: Column, missing: str | None = LEGACY_MISSING) -> Column:
    """Serialize to the legacy array of three single-key objects that existing SQL reads by index."""
    entries = [
        F.create_map(F.lit(name), _coalesce_to_default(title[name], missing))
        for name in TITLE_VARIANTS
    ]
    return F.to_json(F.array(*entries))


def title_from_json(text: Column) -> Column:
    """Parse the legacy JSON format into a title struct."""
    entries = F.from_json(text, "array<map<string, string>>")
    return F.struct(
        *[
            F.get(entries, index)[name].alias(name)
            for index, name in enumerate(TITLE_VARIANTS)
        ]
    )


def longest_variant(title: Column) -> list[Column]:
    """Return the `title`, `title_version` and `max_length` columns for the longest variant.

    Length is measured in code points. Ties go to the earlier variant. If all variants are null,
    the title and length are null and the version is `jp`.
    """
    max_length = F.greatest(*[F.length(title[name]) for name in TITLE_VARIANTS])
    is_original, is_english = (
        F.length(title[name]) == max_length for name in ("original", "en")
    )
    text = F.when(is_original, title["original"]).when(is_english, title["en"])
    version = F.when(is_original, "original").when(is_english, "en")
    return [
        text.otherwise(title["jp"]).alias("title"),
        version.otherwise("jp").alias("title_version"),
        max_length.alias("max_length"),
    ]


def _coalesce_to_default(text: Column, default: str | None) -> Column:
    return text if default is None else F.coalesce(text, F.lit(default))
