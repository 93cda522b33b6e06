"""Recover crawl state from the files of a single-machine crawler that crashed mid-write.

The crawler rewrites each collection as one JSON array, so a crash leaves a truncated file that is
invalid JSON even though only its last element is corrupt.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelshelf.crawl.store import CrawlStore
from reelshelf.functions.documents import extract_document_columns
from reelshelf.operators.frames import union_all
from reelshelf.schemas import DOCUMENT_FIELDS
from reelshelf.session import run_concurrently
from reelshelf.sources.array_file import BLOCK_BYTES, ArrayFile
from reelshelf.sources.json_files import parse_documents

logger = logging.getLogger(__name__)

# The crawler's file name template for each state table, formatted with the kind.
FILE_NAMES = {
    "main": "db_{}.json",
    "staged": "503_{}.json",
    "tombstones": "404_{}.json",
}

_INTEGER_PATTERN = r"\A-?(0|[1-9][0-9]*)\z"


def recover_crawl_state(
    spark: SparkSession,
    folder: str,
    kind: str,
    target: str,
    block_bytes: int = BLOCK_BYTES,
) -> CrawlStore:
    """Overwrite a kind's state in the `target` store with the intact records in `folder`.

    Order and duplicates are preserved: an element's position in its file becomes a document's
    `seq` or a tombstone's `position`. A missing or empty file yields an empty collection, and
    source files are never modified. A non-array file raises an error, and nothing is published.

    Two audit tables are published in the same step. `recovered_files` has each file's `status`
    (whole, cut_off, empty or missing) and its `recovered` and `quarantined` element counts.
    `quarantine` has the `bytes` and `offset` of each element that is truncated (`cut_off`) or
    cannot be parsed as a document with an id or as a bare id (`unreadable`).
    """
    store = CrawlStore(spark, target, kind)

    def recover_table(table: str) -> tuple[DataFrame, DataFrame]:
        path = f"{folder.rstrip('/')}/{FILE_NAMES[table].format(kind)}"
        results = _recover_file(store, table, ArrayFile(spark, path, block_bytes))
        source_columns = F.lit(table).alias("collection"), F.lit(path).alias("file")
        return tuple(df.select(*source_columns, "*") for df in results)

    reports, quarantined = zip(
        *run_concurrently(
            spark, [partial(recover_table, table) for table in FILE_NAMES]
        )
    )
    audit_tables = {
        "recovered_files": union_all(reports).coalesce(1),
        "quarantine": union_all(quarantined),
    }
    store.snapshot.write_all(audit_tables)
    store.publish(run_id=None)
    return store


def _recover_file(
    store: CrawlStore, table: str, file: ArrayFile
) -> tuple[DataFrame, DataFrame]:
    """Write the file's valid elements to `table` and return a report and the invalid elements."""
    validate = partial(_validate_elements, kind=store.kind, table=table)
    observation = Observation()
    validated = validate(file.elements()).observe(
        observation,
        F.expr("count_if(reason IS NULL) AS recovered"),
        F.expr("count(reason) AS quarantined"),
        F.expr("min(if(reason IS NULL, NULL, block)) AS first_faulty_block"),
    )
    store.restore(table, validated.filter("reason IS NULL"))
    metrics = dict(observation.get)
    # Usually only the last block needs to be reread.
    first_invalid_block = metrics.pop("first_faulty_block")
    candidates = (
        file.elements().limit(0)
        if first_invalid_block is None
        else file.elements(first_invalid_block)
    )
    quarantined = validate(candidates).filter("reason IS NOT NULL")

    status = {None: "missing", 0: "empty"}.get(
        file.size, "whole" if file.is_closed else "cut_off"
    )
    if status == "cut_off":
        logger.warning(
            "%s never closes; %d elements recovered", file.path, metrics["recovered"]
        )
    report = store.spark.range(1, numPartitions=1).select(
        F.lit(status).alias("status"),
        *[F.lit(count).cast("long").alias(name) for name, count in metrics.items()],
    )
    return report, quarantined.select("position", "offset", "reason", "bytes")


def _validate_elements(elements: DataFrame, kind: str, table: str) -> DataFrame:
    """Parse elements into the columns of `table` and add a rejection `reason`, null if valid."""
    text = F.when(
        F.col("is_complete"), F.try_validate_utf8(F.col("bytes").cast("string"))
    )
    df = elements.withColumns({"kind": F.lit(kind), "body": text})
    if table == "tombstones":
        body = F.col("body")
        df = df.withColumn(
            "id", F.when(body.rlike(_INTEGER_PATTERN), body.try_cast("long"))
        )
    else:
        df = parse_documents(df, kind).select(
            "*",
            F.lit(table).alias("origin"),
            F.col("position").alias("seq"),
            *extract_document_columns("_parsed", DOCUMENT_FIELDS[kind]),
        )
    reason = F.when(~F.col("is_complete"), "cut_off").when(
        F.col("id").isNull(), "unreadable"
    )
    return df.withColumn("reason", reason)
