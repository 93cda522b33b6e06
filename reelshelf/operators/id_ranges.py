"""Operations on id ranges. Cost scales with the number of existing ids, not the span they cover."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelshelf.operators.frames import union_all
from reelshelf.operators.ordered import add_running_total

MAX_ID = 2**63 - 1

# Ids are packed into 64-bit bitmaps, which are compared within successively larger blocks of the id
# space. Each level is 2**19 times the previous one, which caps window partitions at 2**19 rows.
_WORD_BITS = 6
_BLOCK_BITS = 19

_IDS_PER_CHUNK = 10_000


def find_missing_ranges(
    known_ids: DataFrame, key: str, max_id: int = MAX_ID
) -> DataFrame:
    """Return the maximal gaps (`key`, first_id, last_id) in `known_ids` (`key`, id) up to `max_id`.

    Duplicate ids are allowed and negative ids are ignored. Gaps start above the key's smallest id.
    """
    words = (
        known_ids.filter(F.col("id").between(0, max_id))
        .groupBy(key, F.expr("id & ~63 AS base"))
        .agg(F.expr("bit_or(shiftleft(1L, int(id & 63))) AS bits"))
        .selectExpr(
            key,
            "filter(sequence(base, base + 63), (_, i) -> bit_get(bits, i) = 1) AS ids",
        )
    )
    # Pair each known id (`below`) with the next one (`above`), if it is in the same word or block.
    adjacent_ids = [
        words.selectExpr(
            key, "inline(arrays_zip(ids, slice(ids, 2, 64))) AS (below, above)"
        )
    ]
    spans = words.selectExpr(key, "array_min(ids) AS low", "array_max(ids) AS below")
    for bits in count(_WORD_BITS + _BLOCK_BITS, _BLOCK_BITS):
        block_id = F.shiftright("low", bits)
        next_id = F.lead("low").over(Window.partitionBy(key, block_id).orderBy("low"))
        is_last_level = max_id >> bits == 0
        end = F.lit(max_id if is_last_level else None).cast("long")
        adjacent_ids.append(
            spans.select(key, "below", next_id.alias("above"), end.alias("end"))
        )
        if is_last_level:
            break
        spans = spans.groupBy(key, block_id).agg(
            F.expr("min(low) low"), F.expr("max(below) below")
        )

    return (
        union_all(adjacent_ids)
        .selectExpr(
            key, "try_add(below, 1) AS first_id", "coalesce(above - 1, end) AS last_id"
        )
        .filter("first_id <= last_id")
    )


def take_smallest_ids(ranges: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the `limit` smallest ids in each key's ranges, as (`key`, id, 1-based position)."""
    range_size = F.least(F.col("last_id") - F.col("first_id") + 1, F.lit(limit))
    selected_ranges = (
        add_running_total(ranges, [key], ["first_id"], range_size, "before")
        .filter(F.col("before") < limit)
        .withColumn("last_step", F.least(range_size, limit - F.col("before")) - 1)
    )
    # One range may hold most of the ids, so chunk and repartition before exploding to avoid skew.
    chunks = selected_ranges.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), "last_step", F.lit(_IDS_PER_CHUNK)))
    ).repartition(key, "first_id", "chunk")
    offsets = F.sequence(
        "chunk", F.least("last_step", F.col("chunk") + _IDS_PER_CHUNK - 1)
    )
    return chunks.withColumn("step", F.explode(offsets)).select(
        key,
        (F.col("first_id") + F.col("step")).alias("id"),
        (F.col("before") + F.col("step") + 1).alias("position"),
    )
