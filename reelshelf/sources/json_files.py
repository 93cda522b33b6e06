"""Read and write collections as JSON arrays (the single-machine crawler format) and JSON Lines."""

import secrets
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelshelf.functions.documents import extract_document_columns
from reelshelf.functions.json_values import (
    STRICT_JSON_OPTIONS,
    WRAPPER_KEY,
    to_single_line_json,
    extract_typed,
    with_json_object,
)
from reelshelf.operators.frames import empty_frame, union_all
from reelshelf.operators.ordered import add_row_numbers, add_running_total
from reelshelf.operators.ranking import first_per_key
from reelshelf.schemas import (
    DOCUMENT_FIELDS,
    KINDS,
    TITLE_KEY,
    TOMBSTONES_SCHEMA,
    check_kind,
)
from reelshelf.session import run_concurrently
from reelshelf.sources import files
from reelshelf.sources.crawl_folder import CrawlState
from reelshelf.sources.scratch import materialize, release_scratch_tables
from reelshelf.sources.snapshots import Snapshot

# Appended after each file's content as a single-element array, to verify that the file holds
# exactly one array. Random so that input data cannot spoof it.
_END_SENTINEL = secrets.randbits(63)

_EMPTY_OBJECT_PATTERN = r"\A[ \t\r]*\{[ \t\r]*\}[ \t\r]*\z"

# A serialized id is roughly 1/100 the size of a document.
_IDS_PER_DOCUMENT = 100


def read_document_arrays(
    spark: SparkSession, paths: Sequence[str], kind: str
) -> DataFrame:
    """Read typed documents from files, or folders of files, that each contain one JSON array.

    `seq` numbers the documents from 1 across files in natural sort order (2 before 10). `body`
    preserves each document's JSON, including fields outside the schema. Fails if a file is
    missing or malformed, or if an entry is not an object with an integer id.
    """
    parsed = parse_documents(read_array_entries(spark, paths), kind)
    title_id = _require_non_null(F.col("id"), "a document has no id in")
    return _select_typed_documents(parsed.withColumn("id", title_id), kind)


def read_array_entries(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one (file, seq, body) row per JSON array entry, numbered across all files.

    Each file is parsed by a single task and must fit in its memory, which suits many small files.
    Use `ArrayFile` to read a single large file in parallel.
    """
    entries = _explode_json_arrays(spark, paths, "string")
    return _assign_sequence_numbers(
        entries.selectExpr("file", "0L AS split", "index", "entry AS body")
    )


def import_document_arrays(
    spark: SparkSession, paths: Sequence[str], kind: str, table_path: str
) -> DataFrame:
    """Convert JSON array files into a new Parquet table of documents, and return it."""
    documents = read_document_arrays(spark, paths, kind)
    documents.write.parquet(table_path)
    return spark.read.schema(documents.schema).parquet(table_path)


def import_json_lines(
    spark: SparkSession,
    paths: Sequence[str],
    kind: str,
    table_path: str,
    quarantine_path: str,
    strict: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Convert plain JSON Lines files into new Parquet tables and return (documents, quarantine).

    The documents table holds the typed documents, including duplicates, with the line number as
    `seq` and the raw line as `body`. Lines are numbered from 1 across files in natural sort order.
    The quarantine table holds the `line_no`, `text` and `reason` of each invalid line: `malformed`,
    or `no_id` if it has no top-level integer id. Blank lines are skipped. If `strict` is set, an
    invalid line raises an error and nothing is written.

    Large files are split across tasks. Fails if a file is missing.
    """
    lines = spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("index"),
        F.rtrim("value", F.lit("\r")).alias("body"),
    )
    parsed = parse_documents(
        _assign_sequence_numbers(lines).filter(F.col("body").rlike("[^ \t]")), kind
    )
    is_object = F.col("_parsed").isNotNull() | F.col("body").rlike(
        _EMPTY_OBJECT_PATTERN
    )
    invalid_lines = parsed.filter(F.col("id").isNull()).select(
        F.col("seq").alias("line_no"),
        F.col("body").alias("text"),
        F.when(is_object, "no_id").otherwise("malformed").alias("reason"),
    )
    if strict and (
        first_invalid := invalid_lines.orderBy("line_no").drop("text").first()
    ):
        raise ValueError(
            f"line {first_invalid.line_no} is no document: {first_invalid.reason}"
        )
    tables = {
        table_path: _select_typed_documents(
            parsed.filter(F.col("id").isNotNull()), kind
        ),
        quarantine_path: invalid_lines,
    }
    for path, df in reversed(tables.items()):
        df.write.parquet(path)
    return tuple(
        spark.read.schema(df.schema).parquet(path) for path, df in tables.items()
    )


def read_json_lines(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read typed documents of one kind from the `write_json_lines` export in `folder`.

    Ids come from the export's index, regardless of any id in the body. Exports hold one row per
    title and are sorted by id, so the id also serves as `seq`.
    """
    export = Snapshot(spark, folder)
    lines, index = (
        export.read(t).filter(F.col("kind") == kind) for t in ("documents", "index")
    )
    bodies = lines.select(line_digest(F.col("value")), F.col("value").alias("body"))
    exported_ids = index.selectExpr("digest", "id AS seq")
    joined = first_per_key(bodies, ["digest"], ["digest"]).join(exported_ids, "digest")
    parsed = parse_documents(joined, kind).withColumn("id", F.col("seq"))
    return _select_typed_documents(parsed, kind).withColumn("kind", F.lit(kind))


def read_tombstone_lists(
    spark: SparkSession, paths: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read (kind, id) tombstones from each kind's JSON arrays of ids, keeping duplicates.

    Missing files are treated as empty. Fails if a file is malformed.
    """
    tombstone_dfs = [empty_frame(spark, TOMBSTONES_SCHEMA)]
    for kind, candidate_paths in paths.items():
        existing_paths = [path for path in candidate_paths if files.exists(spark, path)]
        if existing_paths:
            entries = _explode_json_arrays(spark, existing_paths, "bigint")
            title_id = _require_non_null(F.col("entry"), "an id is null in")
            tombstone_dfs.append(
                entries.select(F.lit(kind).alias("kind"), title_id.alias("id"))
            )
    return union_all(tombstone_dfs)


def serialize_documents(documents: DataFrame) -> DataFrame:
    """Return (kind, id, body) rows, using the raw body or else the typed fields as JSON."""
    columns = set(documents.columns)
    json_columns = [
        F.when(
            F.col("kind") == kind,
            F.to_json(
                F.struct(
                    "id", *[name for name in DOCUMENT_FIELDS[kind] if name in columns]
                )
            ),
        )
        for kind in KINDS
    ]
    raw_columns = ["body"] if "body" in columns else []
    return documents.select(
        *TITLE_KEY, F.coalesce(*raw_columns, *json_columns).alias("body")
    )


def write_json_lines(bodies: DataFrame, target: str) -> Snapshot:
    """Replace the export in `target` with one line of JSON per (kind, id, body).

    The `documents` table consists of text files partitioned by kind and sorted by id, with
    non-ASCII text unescaped. A body may not contain the id it was fetched under, so the `index`
    table maps each (kind, id) to the `line_digest` of its line.
    """
    lines = materialize(
        bodies.select(*TITLE_KEY, to_single_line_json(F.col("body")).alias("value")),
        "lines",
    )
    snapshot = Snapshot(bodies.sparkSession, target)
    sorted_lines = lines.orderBy(*TITLE_KEY).select("kind", "value")
    snapshot.write("documents", sorted_lines, partition_by=["kind"], file_format="text")
    snapshot.write("index", lines.select(*TITLE_KEY, line_digest(F.col("value"))))
    return snapshot.publish()


def write_crawl_state(
    state: CrawlState, kind: str, target: str, documents_per_file: int = 10_000
) -> Snapshot:
    """Replace the export in `target` with one kind's state in the crawler's JSON array format.

    The `main` and `staged` tables hold all documents in `seq` order, and `dead` holds all tombstone
    ids in ascending order. Each table is partitioned into `file=<number>` folders containing one
    complete array each (`[]` for an empty table). Null fields are omitted, and non-ASCII text is
    not escaped.
    """
    kind_filter = F.col("kind") == check_kind(kind)
    # Number the duplicates so that even a single skewed id can be spread across tasks.
    tombstones = state.tombstones.filter(kind_filter).groupBy("id").count()
    blocks = tombstones.selectExpr("*", "explode(sequence(0, count - 1, 4096)) AS low")
    tombstones = blocks.selectExpr(
        "id",
        "explode(sequence(low, least(low + 4096, count) - 1)) AS copy",
        "string(id) AS entry",
    )
    tables = {
        "main": (
            _serialize_array_entries(state.main.filter(kind_filter), kind),
            documents_per_file,
        ),
        "staged": (
            _serialize_array_entries(state.staged.filter(kind_filter), kind),
            documents_per_file,
        ),
        "dead": (tombstones, documents_per_file * _IDS_PER_DOCUMENT),
    }
    snapshot = Snapshot(state.main.sparkSession, target)
    writes = [
        partial(_write_arrays, snapshot, name, *args) for name, args in tables.items()
    ]
    run_concurrently(snapshot.spark, writes)
    return snapshot.publish()


def line_digest(line: Column) -> Column:
    return F.unhex(F.sha2(line, 256)).alias("digest")


def parse_documents(df: DataFrame, kind: str) -> DataFrame:
    """Parse `body` into a `_parsed` column and extract its `id`."""
    fields = ["id", *DOCUMENT_FIELDS[check_kind(kind)]]
    parsed = with_json_object(df, "_parsed", F.col("body"), fields)
    return parsed.withColumn("id", extract_typed("_parsed.id", LongType()))


def _explode_json_arrays(
    spark: SparkSession, paths: Sequence[str], entry_type: str
) -> DataFrame:
    """Explode each file's JSON array into (file, index, entry) rows."""
    empty_files = [
        name for path in paths for name in files.find_empty_files(spark, path)
    ]
    if empty_files:
        raise ValueError(f"not one whole JSON array: {empty_files[0]}")
    raw_df = spark.read.text(list(paths), wholetext=True, recursiveFileLookup=True)
    wrapped = F.concat(
        F.lit(f'{{"{WRAPPER_KEY}":['), "value", F.lit(f",[{_END_SENTINEL}]]}}")
    )
    # The parser's error would include the whole file, so capture corrupt records and report
    # only the file name.
    parse_result = F.from_json(
        wrapped,
        f"{WRAPPER_KEY} array<array<{entry_type}>>, fault string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )
    parsed = raw_df.select(
        F.col("_metadata.file_path").alias("file"), F.inline(F.array(parse_result))
    )
    is_single_array = f"size({WRAPPER_KEY}) = 2 AND string(get(get({WRAPPER_KEY}, 1), 0)) = '{_END_SENTINEL}'"
    valid_array = F.expr(
        f"if(fault IS NULL AND {is_single_array}, get({WRAPPER_KEY}, 0), NULL)"
    )
    entries = _require_non_null(valid_array, "not one whole JSON array:")
    return parsed.select("file", F.posexplode(entries).alias("index", "entry"))


def _assign_sequence_numbers(df: DataFrame) -> DataFrame:
    """Return numbered (file, seq, body) rows. `index` must be contiguous per (file, split)."""
    df = materialize(df, "json-entries")
    split_sizes = df.groupBy("file", "split").agg(
        F.count("*").alias("size"), F.expr("min(index) low")
    )
    keyed_splits = split_sizes.withColumns(
        {"all": F.lit(0), "place": _natural_sort_key(F.col("file"))}
    )
    offsets = add_running_total(
        keyed_splits, ["all"], ["place", "file", "split"], F.col("size"), "before"
    )
    with_offsets = df.join(materialize(offsets, "file-offsets"), ["file", "split"])
    return with_offsets.selectExpr("file", "before + index - low + 1 AS seq", "body")


def _select_typed_documents(parsed: DataFrame, kind: str) -> DataFrame:
    return parsed.select(
        "seq", "id", *extract_document_columns("_parsed", DOCUMENT_FIELDS[kind]), "body"
    )


def _serialize_array_entries(documents: DataFrame, kind: str) -> DataFrame:
    """Return (seq, entry) rows, appending the id to raw bodies where it is missing or differs."""
    parsed = with_json_object(documents, "_parsed", F.col("body"), ["id"])
    id_suffix = F.concat(F.lit(',"id":'), "id", F.lit("}"))
    body = F.when(
        extract_typed("_parsed.id", LongType()) == F.col("id"), F.col("body")
    ).otherwise(F.regexp_replace("body", F.lit(r"\}\s*\z"), id_suffix))
    fallback_json = F.to_json(
        F.struct("id", *DOCUMENT_FIELDS[kind]), {"ignoreNullFields": "true"}
    )
    return parsed.select(
        "seq", F.coalesce(to_single_line_json(body), fallback_json).alias("entry")
    )


def _write_arrays(
    snapshot: Snapshot, table: str, entries: DataFrame, per_file: int
) -> None:
    """Write JSON arrays with one `entry` per line, sorted by the columns preceding `entry`."""
    numbered = add_row_numbers(entries, entries.columns[:-1], "n", after=-1)
    if row_count := numbered.count():
        prefix = f"if(n % {per_file} = 0, '[', '')"
        suffix = f"if((n + 1) % {per_file} = 0 OR n + 1 = {row_count}, ']', ',')"
        lines = (
            numbered.selectExpr(f"n DIV {per_file} AS file", "*")
            .repartition("file")
            .sortWithinPartitions("file", "n")
            .selectExpr("file", f"{prefix} || entry || {suffix} AS value")
        )
    else:
        lines = snapshot.spark.sql("SELECT 0L AS file, '[]' AS value")
    snapshot.write(table, lines, partition_by=["file"], file_format="text")
    release_scratch_tables(numbered)


def _require_non_null(value: Column, error_message: str) -> Column:
    return F.coalesce(
        value, F.raise_error(F.concat_ws(" ", F.lit(error_message), "file"))
    )


def _natural_sort_key(name: Column) -> Column:
    """Build a natural sort key by zero-padding each run of digits to the same width."""
    padded = F.regexp_replace(name, "([0-9]+)", "0" * 20 + "$1")
    return F.regexp_replace(padded, "0*([0-9]{20,})", "$1")
