"""Library-wide deduplication and merge rule: keep the first record for each title.

A stored document is never updated, even by a duplicate with a newer `updated_at`, and fields from
different records are never combined.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshelf.functions.dates import parse_timestamp
from reelshelf.operators import copies
from reelshelf.operators.frames import union_all
from reelshelf.operators.ranking import first_per_key
from reelshelf.schemas import TITLE_KEY
from reelshelf.sources.scratch import materialize


def first_copies(documents: DataFrame) -> DataFrame:
    """Return the lowest-`seq` row per kind and id, with one shuffle of only the columns in use."""
    return first_per_key(documents, TITLE_KEY, ["seq"])


def flag_duplicates(documents: DataFrame) -> DataFrame:
    """Add `is_later_copy`, which is true if the same title also occurs with a lower `seq`."""
    return copies.mark_duplicates(documents, TITLE_KEY, ["seq"])


def deduplicate_full_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate like `first_copies`, scanning ids first to avoid shuffling large text columns."""
    return copies.drop_marked_duplicates(flag_duplicates(documents))


def merge_collections(*collections: DataFrame) -> DataFrame:
    """Merge into one row per kind and id, sorted, preferring earlier collections, then lower seq."""
    merged = copies.deduplicate_and_sort(
        _union_with_priority(*collections), TITLE_KEY, ["_priority", "seq"]
    )
    return merged.drop("_priority")


def count_copies(*collections: DataFrame) -> DataFrame:
    """Count the rows per kind and id across all collections, as `copies`."""
    keys = union_all(collection.select(*TITLE_KEY) for collection in collections)
    return keys.groupBy(*TITLE_KEY).agg(F.count("*").alias("copies"))


def find_discarded_duplicates(*collections: DataFrame) -> DataFrame:
    """Return each row that `merge_collections` would drop, paired with the row it would retain.

    `differs` compares `title`, `mean` and `num_list_users`. `newer` compares the `updated_at`
    values as timestamps and is null if either cannot be parsed.
    """
    documents = _union_with_priority(*collections).select(
        *TITLE_KEY,
        "_priority",
        "origin",
        "seq",
        F.struct("title", "mean", "num_list_users").alias("content"),
        parse_timestamp(F.col("updated_at")).alias("updated"),
    )
    retained_row = F.min_by(
        F.struct("origin", "seq", "content", "updated"), F.struct("_priority", "seq")
    )
    duplicate_ids = (
        documents.groupBy(*TITLE_KEY)
        .agg(retained_row.alias("winner"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        documents.join(materialize(duplicate_ids, "contested-ids"), TITLE_KEY)
        .filter(
            (F.col("origin") != F.col("winner.origin"))
            | (F.col("seq") != F.col("winner.seq"))
        )
        .select(
            "kind",
            "origin",
            "seq",
            "id",
            F.col("winner.origin").alias("winner_origin"),
            F.col("winner.seq").alias("winner_seq"),
            (F.col("content") != F.col("winner.content")).alias("differs"),
            (F.col("updated") > F.col("winner.updated")).alias("newer"),
        )
    )


def _union_with_priority(*collections: DataFrame) -> DataFrame:
    return union_all(
        collection.withColumn("_priority", F.lit(priority))
        for priority, collection in enumerate(collections)
    )
