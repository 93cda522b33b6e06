"""Write web pages to WARC 1.1 archives, and read archives as raw byte ranges.

Spark's built-in readers decompress data, strip byte order marks and skip empty and hidden files,
any of which could mask corruption. Tasks therefore stream files through Arrow filesystems, which
support shared mounts, HDFS, S3, GCS and Azure. Each task buffers only a few megabytes, regardless
of file or record size.
"""

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelshelf.llm.runtime import (
    ddl_to_arrow_schema,
    materialize_lookup,
    map_rows,
    stage,
)
from reelshelf.llm.warc_ranges import BLANK_LINE, GZIP_WINDOW, scan_extent
from reelshelf.sources.files import resolve_arrow_path

# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 1 << 20
_HEADER_TEMPLATE = "\r\n".join(
    [
        "WARC/1.1",
        "WARC-Type: resource",
        "WARC-Record-ID: <%s>",
        "WARC-Date: %s",
        "WARC-Target-URI: %s",
        "WARC-Block-Digest: sha256:%s",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: %s",
    ]
)
_INDEX_SCHEMA = "record_id string, file string, offset long, length long"
_RANGES_SCHEMA = """
    file string, extent long, offset long, length long, record_id string, digest binary,
    fault string
"""


def build_page_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a WARC record (page_id, record_id, record) per row of `pages` (page_id, url, html).

    A null `html` becomes an empty string, and a null `url` becomes `about:blank`. Line breaks in
    URLs are percent-encoded. Record IDs are deterministic, so duplicate rows produce identical
    records. Other columns are ignored.
    """
    url = F.coalesce("url", F.lit("about:blank"))
    url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    blocks = pages.select(
        "page_id", url.alias("url"), F.coalesce("html", F.lit("")).alias("block")
    )
    name_hash = F.md5(F.concat_ws(" ", "page_id", "url", "digest"))
    record_id = F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    date = F.lit(captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    header = F.format_string(
        _HEADER_TEMPLATE, "record_id", date, "url", "digest", F.octet_length("block")
    )
    record = F.concat(header, F.lit(BLANK_LINE.decode()), "block").alias("record")
    blocks_with_ids = blocks.withColumn("digest", F.sha2("block", 256)).withColumn(
        "record_id", record_id
    )
    return blocks_with_ids.select("page_id", "record_id", record)


def write_archives(
    records: DataFrame,
    folder: str,
    compress: bool = True,
    records_per_file: int = 50_000,
) -> DataFrame:
    """Write `records` (record_id, record) to a new folder, as files `<task>-<number>.warc[.gz]`.

    Returns an index (record_id, file, offset, length) for random access. In compressed files, each
    record is a separate gzip member. Null records are skipped, and empty input produces an empty
    folder. No shuffle is needed. Each file is written to a temporary path and renamed once
    complete, so retried tasks leave no partial files.
    """
    filesystem, root = resolve_arrow_path(records.sparkSession, folder)
    if filesystem.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    temp_dir = f"{root}/_drafts-{uuid.uuid4().hex}"
    filesystem.create_dir(temp_dir)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        task = TaskContext.get()
        for file_number, first_row in enumerate(rows):
            file_name = (
                f"{task.partitionId():05}-{file_number:03}.warc{'.gz' * compress}"
            )
            temp_path = f"{temp_dir}/{task.taskAttemptId()}"
            with filesystem.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                for record_id, record in chain(
                    [first_row], islice(rows, records_per_file - 1)
                ):
                    record_bytes = record + BLANK_LINE
                    record_bytes = (
                        _gzip_member(record_bytes) if compress else record_bytes
                    )
                    yield record_id, file_name, stream.tell(), stream.write(
                        record_bytes
                    )
            filesystem.move(temp_path, f"{root}/{file_name}")

    rows = records.filter("record IS NOT NULL").selectExpr(
        "record_id", "binary(record) AS record"
    )
    try:
        return stage(map_rows(rows, write_partition, _INDEX_SCHEMA), "archive-index")
    finally:
        filesystem.delete_dir(temp_dir)


def read_ranges(
    spark: SparkSession, folder: str, extent_bytes: int = 128 << 20
) -> DataFrame:
    """Read all bytes under `folder` as ranges (file, offset, length, record_id, digest, fault).

    `file` is relative to `folder`. Offsets refer to the bytes as stored, and `digest` is their
    SHA-256. In a `.warc` or `.warc.gz` file, each range is one record. Unparseable data becomes a
    range that ends at the next record, with the reason in `fault`, so corruption doesn't affect
    other records. Ranges that hit an I/O error have a fault and no digest. Other files, including
    hidden ones, are split into fixed-size blocks. An empty file produces one empty range, and an
    empty folder produces none.

    Large files are split across tasks in extents of `extent_bytes`, which doesn't affect the
    ranges of a valid file.
    """
    filesystem, root = resolve_arrow_path(spark, folder)

    def scan_partition(extents: Iterator[tuple]) -> Iterator[tuple]:
        for file, extent_start, extent_end in extents:
            for byte_range in scan_extent(
                filesystem, f"{root}/{file}", extent_start, extent_end
            ):
                yield file, extent_start, *byte_range

    ranges = stage(
        map_rows(
            _list_extents(spark, filesystem, root, extent_bytes),
            scan_partition,
            _RANGES_SCHEMA,
        ),
        "ranges",
    )
    # An extent that starts mid-record mistakes records embedded in the payload for top-level ones,
    # so drop ranges that an earlier extent already covers.
    extent_window = Window.partitionBy("file").orderBy("extent")
    preceding_window = extent_window.rowsBetween(Window.unboundedPreceding, -1)
    end_offsets = ranges.groupBy("file", "extent").agg(
        F.expr("max(offset + length) AS end")
    )
    covered_offsets = end_offsets.select(
        "file", "extent", F.max("end").over(preceding_window).alias("covered")
    )
    return (
        ranges.join(materialize_lookup(covered_offsets, "extents"), ["file", "extent"])
        .filter("covered IS NULL OR offset + length > covered")
        .drop("extent", "covered")
    )


def _gzip_member(record: bytes) -> bytes:
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=GZIP_WINDOW)
    return compressor.compress(record) + compressor.flush()


def _list_extents(
    spark: SparkSession, filesystem: fs.FileSystem, root: str, extent_bytes: int
) -> DataFrame:
    """Split the files under `root` into extents (file, low, high), roughly one per task."""
    file_sizes = {
        entry.path.removeprefix(f"{root}/"): entry.size or 0
        for entry in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if entry.type != fs.FileType.Directory
    }
    listing = pa.table(
        [list(file_sizes), list(file_sizes.values())],
        ddl_to_arrow_schema("file string, size long"),
    )
    total_cost_bytes = sum(file_sizes.values()) + len(file_sizes) * min(
        _FILE_OPEN_COST_BYTES, extent_bytes
    )
    start_offsets_expr = (
        f"explode(sequence(0L, greatest(size - 1, 0), {extent_bytes})) AS low"
    )
    return (
        spark.createDataFrame(listing)
        .selectExpr("*", start_offsets_expr)
        .selectExpr("file", "low", f"least(low + {extent_bytes}, size) AS high")
        .repartition(
            max(total_cost_bytes // extent_bytes, spark.sparkContext.defaultParallelism)
        )
    )
