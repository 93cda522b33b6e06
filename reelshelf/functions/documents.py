"""Extract typed document fields from a parsed JSON object."""

from collections.abc import Iterable

from pyspark.sql import Column

from reelshelf.functions.json_values import extract_typed
from reelshelf.schemas import ALL_DOCUMENT_FIELDS


def extract_document_columns(parsed_column: str, fields: Iterable[str]) -> list[Column]:
    """Extract `fields` from a `with_json_object` column, typed by the stored document schema.

    The service sends viewer counts as either strings or numbers; both are normalized to strings.
    """

    def extract_field(name: str) -> Column:
        is_statistics = name == "statistics"
        return extract_typed(
            f"{parsed_column}.{name}",
            ALL_DOCUMENT_FIELDS[name],
            digits_as_text=is_statistics,
        )

    return [extract_field(name).alias(name) for name in fields]
