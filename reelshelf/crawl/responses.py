"""Classify the responses in the fetch log and parse their documents.

A response is a `document` (a hit) if its status is 200 and its body is a valid, non-empty JSON
object. A 404 is a `tombstone`. Anything else is classified as `retry`.
The log may deliver a response more than once; such duplicates share the same `seq`.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.functions.documents import extract_document_columns
from reelshelf.functions.json_values import json_type, with_json_object
from reelshelf.operators.ranking import first_per_key
from reelshelf.schemas import (
    ALL_DOCUMENT_FIELDS,
    DOCUMENT_FIELDS,
    TITLE_KEY,
    check_kind,
)
from reelshelf.sources.scratch import (
    materialize,
    materialize_and_measure,
    release_scratch_tables,
)
from reelshelf.sources.snapshots import publish_table

OK, NOT_FOUND = 200, 404
DOCUMENT = "document"
TOMBSTONE = "tombstone"
RETRY = "retry"

# Broadcast threshold: a hash table of this many ids takes about 64 MB.
_BROADCAST_IDS = 2_000_000


def has_status(status_code: int) -> Column:
    """Return whether the response has this status; false, not null, if there was no response."""
    return F.col("status_code").eqNullSafe(status_code)


def is_refused() -> Column:
    """Return whether the request got neither a 200 nor a 404, e.g. due to rate limiting."""
    return ~(has_status(OK) | has_status(NOT_FOUND))


def is_outcome(outcome: str) -> Column:
    return F.col("outcome") == outcome


def request_order() -> Column:
    """Return a sort key that orders responses by request time, breaking ties by arrival order."""
    return F.struct("fetched_at", "seq")


@contextmanager
def delivered_once(log: DataFrame) -> Iterator[DataFrame]:
    """Yield the log without duplicate deliveries, valid only inside the `with` block.

    Duplicates are detected from `seq` alone. If Spark finds the list of duplicates small enough,
    it is broadcast, and no other rows are shuffled.
    """
    duplicate_seqs = materialize(
        log.groupBy("seq").count().filter("count > 1"), "repeated-deliveries"
    )
    duplicates = log.join(duplicate_seqs, "seq", "left_semi")
    try:
        yield log.join(duplicate_seqs, "seq", "left_anti").union(
            first_per_key(duplicates, ["seq"], ["seq"])
        )
    finally:
        release_scratch_tables(duplicate_seqs)


def classify_responses(log: DataFrame, fields: Collection[str] = ()) -> DataFrame:
    """Add each response's `outcome` and, for hits, the requested typed document `fields`."""
    parsed = with_json_object(
        log, "_parsed", F.when(has_status(OK), F.col("body")), fields
    )
    outcome = (
        F.when(F.col("_parsed").isNotNull(), DOCUMENT)
        .when(has_status(NOT_FOUND), TOMBSTONE)
        .otherwise(RETRY)
    )
    return parsed.select(
        *log.columns,
        outcome.alias("outcome"),
        *extract_document_columns("_parsed", fields),
    )


def get_definitive_responses(log: DataFrame) -> DataFrame:
    """Return the responses that need no retry (hits and 404s), with their `outcome`."""
    return classify_responses(
        log.filter(F.col("status_code").isin(OK, NOT_FOUND))
    ).filter(~is_outcome(RETRY))


def get_first_new_responses(log: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return the first definitive response for each id that is not in `known_ids`.

    Both DataFrames must hold the same single kind. New ids are found without reading the bodies.
    If they are few enough to broadcast, only their bodies are parsed and shuffled. Otherwise each
    task shuffles one body per id, regardless of how often it was fetched.
    """
    new_ids = (
        log.select("id").distinct().join(known_ids.select("id"), "id", "left_anti")
    )
    new_ids, id_count = materialize_and_measure(new_ids, "unknown-ids", F.count("*"))
    if id_count <= _BROADCAST_IDS:
        return first_per_key(
            get_definitive_responses(log.join(F.broadcast(new_ids), "id")),
            ["id"],
            ["seq"],
        )
    return first_per_key(get_definitive_responses(log), ["id"], ["seq"]).join(
        new_ids, "id"
    )


def get_hits(log: DataFrame, fields: Collection[str] = ()) -> DataFrame:
    """Return the responses that contain a document, with the requested typed `fields`."""
    classified = classify_responses(log.filter(F.col("status_code") == OK), fields)
    return classified.filter(is_outcome(DOCUMENT)).drop("outcome")


def get_first_hits(log: DataFrame, fields: Collection[str] = ()) -> DataFrame:
    """Return the first hit to arrive for each kind and id."""
    return first_per_key(get_hits(log, fields), TITLE_KEY, ["seq"])


def to_documents(
    responses: DataFrame, origin: str, kind: str | None = None
) -> DataFrame:
    """Parse hits into documents with the same field types as stored ones, plus the raw `body`.

    Each document is keyed by the requested id and has the fields of `kind`, or of both kinds if
    none is given. The raw body preserves any fields that are not in the schema.
    """
    fields = DOCUMENT_FIELDS[check_kind(kind)] if kind else ALL_DOCUMENT_FIELDS
    parsed = with_json_object(responses, "_parsed", F.col("body"), fields)
    return parsed.filter(F.col("_parsed").isNotNull()).select(
        "kind",
        F.lit(origin).alias("origin"),
        "seq",
        "id",
        *extract_document_columns("_parsed", fields),
        "body",
    )


def write_responses_by_outcome(log: DataFrame, target: str) -> DataFrame:
    """Write deduplicated responses, partitioned by outcome. Only documents keep their body."""
    with delivered_once(log) as deduplicated:
        classified = classify_responses(deduplicated).withColumn(
            "body", F.when(is_outcome(DOCUMENT), F.col("body"))
        )
        return publish_table(classified, target, "responses", partition_by=["outcome"])


def write_parsed_documents(log: DataFrame, kind: str, target: str) -> DataFrame:
    """Write one kind's hits, deduplicated by `seq`, as typed documents with their raw bodies."""
    ok_responses = log.filter((F.col("kind") == kind) & (F.col("status_code") == OK))
    with delivered_once(ok_responses) as deduplicated:
        documents = to_documents(deduplicated, "fetched", kind)
        return publish_table(
            documents.drop("kind", "origin"), target, f"{kind}_fetched"
        )


def profile_fields(log: DataFrame) -> DataFrame:
    """Profile the top-level fields of each kind's hits: JSON type, frequency, first and last seen.

    No schema is assumed, so schema drift can be detected before it breaks a load.
    """
    entries = F.map_entries(F.parse_json("body").cast("map<string, variant>"))
    body_schema = F.transform(
        entries,
        lambda entry: F.struct(
            entry["key"].alias("field"), json_type(entry["value"]).alias("json_type")
        ),
    )
    # There are few distinct body schemas, so aggregate by schema before exploding into fields.
    schema_stats = materialize(
        get_hits(log)
        .select("seq", "kind", "fetched_at", body_schema.alias("shape"))
        .distinct()
        .groupBy("kind", "shape")
        .agg(
            F.count("*").alias("hits"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        ),
        "body-shapes",
    )
    totals = schema_stats.groupBy("kind").agg(F.sum("hits").alias("kind_hits"))
    field_stats = (
        schema_stats.select("*", F.inline("shape"))
        .groupBy("kind", "field", "json_type")
        .agg(
            F.sum("hits").alias("hits"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    share = (F.col("hits") / F.col("kind_hits")).alias("share")
    return field_stats.join(totals, "kind").select(
        "kind", "field", "json_type", "hits", share, "first_seen", "last_seen"
    )
