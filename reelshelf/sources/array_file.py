"""Parallel reader for a single, possibly truncated, JSON array file of any size and formatting.

A block's entry state (nesting depth and whether it starts inside a string) depends on earlier
blocks, so a first pass summarizes each block for both string states. Running totals over these
summaries give each block's actual entry state and the number of preceding elements, and a second
pass extracts the elements. File contents are never shuffled, and a task holds only one block in
memory, plus the element that extends past its end.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelshelf.operators.frames import empty_frame
from reelshelf.sources import array_bytes, files
from reelshelf.sources.scratch import materialize_and_measure

BLOCK_BYTES = 8 << 20

_TASK_BYTES = 128 << 20
_ELEMENTS_PER_BATCH = 4096
_SCAN_STATE_SCHEMA = "struct<rise long, floor long, commas long>"
_SUMMARY_SCHEMA = f"low long, high long, quotes long, outside {_SCAN_STATE_SCHEMA}, inside {_SCAN_STATE_SCHEMA}"
_ELEMENT_SCHEMA = (
    "block long, position long, offset long, bytes binary, is_complete boolean"
)


class ArrayFile:
    """A read-only JSON array file. A missing (`size` is None) or empty file has no elements.

    `is_closed` is true if the closing bracket is present. `block_bytes` does not affect results.
    """

    def __init__(self, spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES):
        self.spark = spark
        self.path = path
        self._block_bytes = block_bytes
        self.size = (
            files.size_in_bytes(spark, path) if files.exists(spark, path) else None
        )
        self.is_closed = False
        if self.size:
            self._location = files.resolve_arrow_path(spark, path)
            self._blocks, final_depth = materialize_and_measure(
                _add_entry_states(self._summaries()), "array-blocks", F.sum("way.rise")
            )
            self.is_closed = final_depth == 0 and self._last_mark() == b"]"

    def elements(self, first_block: int = 0) -> DataFrame:
        """Return one row per complete or partial element, in file order, from `first_block` on.

        `position` is 1-based and `offset` is the element's starting byte offset. `is_complete` is
        false if the last element is unterminated: it lacks a closing brace, bracket or quote, or
        is a number ending at EOF. Content before or after the array raises an error.
        """
        schema = StructType.fromDDL(_ELEMENT_SCHEMA)
        start = first_block * self._block_bytes
        if start >= (self.size or 0):
            return empty_frame(self.spark, schema)
        (arrow_fs, path), block_bytes = self._location, self._block_bytes
        arrow_schema = to_arrow_schema(schema)

        def read_block(file: pa.NativeFile, block: dict) -> Iterator[pa.RecordBatch]:
            first_position = block.pop("first")
            block_id = block["low"] // block_bytes
            indexed = enumerate(array_bytes.elements(file, **block), first_position)
            while rows := [
                (block_id, n, *row) for n, row in islice(indexed, _ELEMENTS_PER_BATCH)
            ]:
                yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

        def extract_elements(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with arrow_fs.open_input_file(path) as file:
                for block in (
                    block for batch in batches for block in batch.to_pylist()
                ):
                    try:
                        yield from read_block(file, block)
                    except ValueError as exc:
                        raise ValueError(f"{path} is no JSON array: {exc}") from exc

        # Element 1 follows the opening bracket, and element n + 1 follows the nth top-level comma.
        blocks = self._blocks.where(F.col("low") >= start).selectExpr(
            "low",
            "high",
            "in_string",
            "depth",
            "if(depth = 0, 1, commas_before + 2) AS first",
        )
        ordered = blocks.repartitionByRange(
            self._tasks(start), "low"
        ).sortWithinPartitions("low")
        return ordered.mapInArrow(extract_elements, schema)

    def _summaries(self) -> DataFrame:
        (arrow_fs, path), size, block_bytes = (
            self._location,
            self.size,
            self._block_bytes,
        )
        arrow_schema = to_arrow_schema(StructType.fromDDL(_SUMMARY_SCHEMA))

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with arrow_fs.open_input_file(path) as file:
                for low in (
                    low for batch in batches for low in batch["id"].to_pylist()
                ):
                    high = min(low + block_bytes, size)
                    summary = {
                        "low": low,
                        "high": high,
                        **array_bytes.summarize_block(file, low, high),
                    }
                    yield pa.RecordBatch.from_pylist([summary], arrow_schema)

        block_offsets = self.spark.range(0, size, block_bytes, self._tasks(0))
        return block_offsets.mapInArrow(summarize, _SUMMARY_SCHEMA)

    def _tasks(self, start: int) -> int:
        num_tasks = max(
            (self.size - start) // _TASK_BYTES,
            self.spark.sparkContext.defaultParallelism,
        )
        return min(num_tasks, len(range(start, self.size, self._block_bytes)))

    def _last_mark(self) -> bytes:
        """Return the last non-whitespace byte of the file."""
        arrow_fs, path = self._location
        with arrow_fs.open_input_file(path) as file:
            for offset in reversed(range(0, self.size, 4096)):
                if tail := file.read_at(4096, offset).rstrip():
                    return tail[-1:]
        return b""


def _add_entry_states(summaries: DataFrame) -> DataFrame:
    """Add each block's entry state: `in_string`, `depth` and the top-level `commas_before`.

    The window uses a single partition, with one narrow row per block (about 130,000 per terabyte).
    """
    preceding_blocks = Window.orderBy("low").rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(expr: str) -> Column:
        return F.coalesce(F.sum(F.expr(expr)).over(preceding_blocks), F.lit(0))

    return (
        summaries.withColumn("in_string", sum_preceding("quotes") % 2 == 1)
        .withColumn("way", F.expr("if(in_string, inside, outside)"))
        .withColumn("depth", sum_preceding("way.rise"))
        .withColumn(
            "commas_before", sum_preceding("if(depth + way.floor = 1, way.commas, 0)")
        )
    )
