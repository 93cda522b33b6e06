"""Helpers for a document's array fields, which may be null or contain nulls and duplicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelshelf.schemas import KINDS


def coalesce_to_empty(values: Column) -> Column:
    return F.coalesce(values, F.array())


def distinct_values(values: Column) -> Column:
    """Return an array's distinct non-null elements, or an empty array if it is null."""
    return coalesce_to_empty(F.array_except(values, F.array(F.lit(None))))


def genre_names() -> Column:
    """Return a document's distinct genre names, compared exactly. Empty strings are kept."""
    return distinct_values(F.col("genres.name"))


def studio_ids() -> Column:
    """Return an anime document's distinct studio ids."""
    return distinct_values(F.col("studios.id"))


def related_ids(relations: Column, relation_type: str) -> Column:
    """Return the distinct ids of the related titles that match `relation_type` exactly."""
    matching = F.filter(
        relations, lambda relation: relation["relation_type"] == relation_type
    )
    return distinct_values(matching["id"])


def title_keys(kind: Column, ids: Column) -> Column:
    """Convert an array of ids to an array of distinct (kind, id) structs."""
    return F.transform(
        distinct_values(ids),
        lambda title_id: F.struct(kind.alias("kind"), title_id.alias("id")),
    )


def linked_titles(with_recommended: bool = False) -> Column:
    """Return the distinct (kind, id) keys of a document's related titles, of any relation type.

    Ids are deduplicated before building structs, because Spark deduplicates structs pairwise.
    """

    def get_linked_keys(kind: str) -> Column:
        ids = coalesce_to_empty(F.col(f"related_{kind}.id"))
        if with_recommended:
            recommended_ids = F.when(F.col("kind") == kind, F.col("recommendations.id"))
            ids = F.concat(ids, coalesce_to_empty(recommended_ids))
        return title_keys(F.lit(kind), ids)

    return F.concat(*map(get_linked_keys, KINDS))
