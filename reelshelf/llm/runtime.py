"""Spark helpers for corpus operators: batching, staging, size-checked broadcasts and tiling."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import wraps
from itertools import islice

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelshelf.operators.skew import salted_join
from reelshelf.sources.scratch import materialize, materialize_and_measure

# Maximum number of narrow rows to broadcast, giving a hash table of a few tens of megabytes.
BROADCAST_ROWS = 500_000

_ROWS_PER_BATCH = 4096
_ROWS_PER_SALT = 10_000
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_STAGE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Once a table is staged, its upstream shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def normalize_text(column: str = "text") -> Column:
    """Cast `column` to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def use_small_batches(spark: SparkSession) -> None:
    """Default Arrow batches to 4 MB, since text takes many times its size in Python memory."""
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, str(4 << 20))


def make_batch_udf(
    spark: SparkSession, function: Callable[..., pa.Array], returns: str
):
    """Create a UDF that applies `function` to small batches of Arrow arrays."""
    use_small_batches(spark)
    return F.arrow_udf(_with_memory_release(function), returns)


def map_batches(
    frame: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each small Arrow batch to any number of rows. `function` returns a dict of columns."""
    use_small_batches(frame.sparkSession)
    convert = _with_memory_release(function)
    return frame.mapInArrow(
        lambda batches: map(pa.record_batch, map(convert, batches)), schema
    )


def map_rows(
    frame: DataFrame,
    function: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows through `function`, which should yield narrow rows."""
    use_small_batches(frame.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = function(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return frame.mapInArrow(map_partition, schema)


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def stage(frame: DataFrame, label: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `frame` to shared storage to survive executor loss, and free shuffle files."""
    with stage_settings(frame.sparkSession):
        return materialize(frame, label, partition_by)


def stage_and_measure(frame: DataFrame, label: str, measure: str = "count(*)"):
    """Like `stage`, but also return the SQL aggregate `measure`, or 0 if it is null."""
    with stage_settings(frame.sparkSession):
        staged_df, metric = materialize_and_measure(frame, label, F.expr(measure))
    return staged_df, metric or 0


@contextmanager
def stage_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable zstd Parquet compression and eager shuffle file cleanup."""
    previous_settings = {name: spark.conf.get(name) for name in _STAGE_SETTINGS}
    try:
        for name, value in _STAGE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast `value` via cloudpickle so executors do not need to import this package."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if `row_count` is at most `BROADCAST_ROWS`."""
    return F.broadcast(table) if row_count <= BROADCAST_ROWS else table


def materialize_lookup(frame: DataFrame, label: str) -> DataFrame:
    """Stage a narrow lookup table and broadcast it if small, to avoid shuffling the other side."""
    return broadcast_if_small(*stage_and_measure(frame, label))


def skew_safe_join(
    skewed: DataFrame, lookup: DataFrame, n_lookup_rows: int, key: str, salt_by: str
) -> DataFrame:
    """Inner join `skewed` to a narrow `lookup` table, where one `key` value may dominate `skewed`.

    If `n_lookup_rows` exceeds the broadcast limit, the matching lookup rows are shuffled and each
    hot key is salted by `salt_by` to spread it across tasks.
    """
    if n_lookup_rows <= BROADCAST_ROWS:
        return skewed.join(F.broadcast(lookup), key)
    skewed = stage(skewed, "unjoined")
    salts = skewed.groupBy(key).agg(
        F.ceil(F.count("*") / _ROWS_PER_SALT).alias("salts")
    )
    key_counts_expr = "array(count(*), count_if(salts > 1))"
    salts, (n_keys, n_hot_keys) = stage_and_measure(salts, "salts", key_counts_expr)
    skewed = skewed.join(
        broadcast_if_small(salts.where("salts > 1"), n_hot_keys), key, "left"
    )
    join_sides = skewed.fillna({"salts": 1}), lookup.join(
        broadcast_if_small(salts, n_keys), key
    )
    return salted_join(*join_sides, [key, "salts"], salt_by, F.col("salts")).drop(
        "salts"
    )


def frequency_tier(count: Column) -> Column:
    """Map a word's `count` to one of 256 log-scale tiers. Counts below 1 give a negative tier."""
    return F.floor(4 * F.log2(count))


def find_tier_cutoff(words: DataFrame, capacity: int, places: Column) -> int:
    """Return the lowest `tier` of `words` that fits in `capacity` together with all higher tiers.

    `places` is the amount of capacity each row uses.
    """
    tier_sizes = words.where("tier >= 0").groupBy("tier").agg(F.sum(places)).collect()
    for tier, size in sorted(tier_sizes, reverse=True):
        capacity -= size
        if capacity < 0:
            return tier + 1
    return 0


def assign_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    block_fraction: Column,
) -> DataFrame:
    """Union both sides and add `is_left` and `tile`, for comparing row pairs with matching `keys`.

    Each side of a key group is split into blocks, with each row filling `block_fraction` of one.
    A tile pairs one left block with one right block, so every row pair appears in exactly one tile
    of bounded size.
    """
    is_left = F.col("is_left")
    combined = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False)), allowMissingColumns=True
    )
    grids = combined.groupBy(*keys).agg(
        F.ceil(F.sum(F.when(is_left, block_fraction))).alias("height"),
        F.ceil(F.sum(F.when(~is_left, block_fraction))).alias("width"),
    )
    height = F.col("height")
    width = F.col("width")
    salt = F.xxhash64(salt_by)
    row_start = F.pmod(salt, height) * width
    tiles = F.when(is_left, F.sequence(row_start, row_start + width - 1)).otherwise(
        F.sequence(F.pmod(salt, width), height * width - 1, width)
    )
    joined = combined.join(
        materialize_lookup(grids.dropna(subset=["height", "width"]), "grids"),
        list(keys),
    )
    return joined.withColumn("tile", F.explode(tiles)).drop("height", "width")


def _with_memory_release(function: Callable) -> Callable:
    """Wrap `function` to release unused Arrow memory after each batch.

    A reused worker would otherwise hold on to its peak allocation.
    """

    @wraps(function)
    def wrapper(*args):
        result = function(*args)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return result

    return wrapper
