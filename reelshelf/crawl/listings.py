"""Parse the service's paginated seasonal listings.

A walk is one pagination pass over a listing. It reads consecutive pages from page 0 and stops
before a missing page (`waiting`) or an invalid one (`failed`), or after a page with no next link
(`complete`). A valid page has status 200 and a JSON object body whose `data` is an array.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from reelshelf.crawl.audits import count_rows_per_id, is_present_in
from reelshelf.crawl.responses import OK, has_status
from reelshelf.functions.json_values import (
    END_MARKER,
    quote_inexact_numbers,
    extract_typed,
    unquote_numbers,
    with_json_object,
)
from reelshelf.operators.ranking import first_per_key
from reelshelf.operators.skew import prepare_for_skew_join
from reelshelf.session import run_concurrently, shuffle_partitions
from reelshelf.sources.crawl_folder import CrawlState
from reelshelf.sources.scratch import materialize
from reelshelf.sources.snapshots import Snapshot

PAGE_KEY = ["walk_id", "page_no"]

_ENTRIES_SCHEMA = "array<variant>"
_EMPTY_JSON = ("null", '""', "[]", "{}")


def parse_next_offset(url: Column) -> Column:
    """Extract the integer after the first `offset=` in a URL, or null if absent or invalid."""
    return F.regexp_extract(url, "offset=([0-9]*)", 1).try_cast("int")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add the `entries` (variants), `item_count`, `next_url` and `is_last` columns.

    `item_count` is null for invalid pages. `is_last` is true if the next link is missing, null or
    empty. A malformed link, such as a number, still indicates that more pages follow.
    """
    body = F.when(has_status(OK), F.col("body"))
    parsed = with_json_object(pages, "_parsed", body, ["data", "paging"])
    next_link = extract_typed("_parsed.paging", StringType(), "$.next")
    next_link_json = F.to_json(F.try_variant_get("_parsed.paging", "$.next", "variant"))
    return parsed.select(
        *pages.columns,
        F.coalesce(next_link_json.isin(*_EMPTY_JSON), F.lit(True)).alias("is_last"),
        F.try_variant_get("_parsed.data", "$", _ENTRIES_SCHEMA).alias("entries"),
        F.nullif(next_link, F.lit("")).alias("next_url"),
    ).withColumn("item_count", F.array_size("entries"))


def page_summaries(pages: DataFrame) -> DataFrame:
    """Return the page metadata needed to determine a walk's state, without the bodies."""
    return parse_pages(pages).select(
        *PAGE_KEY, "seq", "status_code", "item_count", "is_last"
    )


def first_fetches(pages: DataFrame) -> DataFrame:
    """Deduplicate fetches by walk and page number, keeping the first to arrive."""
    return first_per_key(pages, PAGE_KEY, ["seq"])


def get_page_cursors(pages: DataFrame) -> DataFrame:
    """Return each valid page's item count, next link and the offset to resume from."""
    parsed = parse_pages(pages.filter(F.col("status_code") == OK))
    cursors = parsed.select("seq", *PAGE_KEY, "item_count", "next_url").distinct()
    valid_cursors = cursors.filter(F.col("item_count").isNotNull())
    return valid_cursors.withColumn("next_offset", parse_next_offset(F.col("next_url")))


def find_walk_ends(fetches: DataFrame) -> DataFrame:
    """Return each walk's end `state`, `page_count` and the `status_code` of any failed page.

    `fetches` must have one parsed row per page. Each page also emits slots for the next page and
    page 0, so the end is found with a min aggregation instead of sorting a walk in a single task.
    """
    page_no = F.col("page_no").cast("long")
    page_status = F.struct(
        F.col("item_count").isNotNull().alias("good"), "is_last", "status_code"
    )
    candidate_slots = F.array(page_no, page_no + 1, F.lit(0))
    slots = (
        fetches.select("*", F.posexplode(candidate_slots).alias("role", "slot"))
        .filter(F.col("slot") >= 0)
        .groupBy("walk_id", "slot")
        .agg(F.max(F.when(F.col("role") == 0, page_status)).alias("page"))
    )
    state = (
        F.when(F.col("page").isNull(), "waiting")
        .when(~F.col("page.good"), "failed")
        .when(F.col("page.is_last"), "complete")
    )
    walk_end = F.struct(
        "state",
        (F.col("slot") + (F.col("state") == "complete").cast("long")).alias(
            "page_count"
        ),
        F.when(F.col("state") == "failed", F.col("page.status_code")).alias(
            "status_code"
        ),
    )
    return (
        slots.withColumn("state", state)
        .filter(F.col("state").isNotNull())
        .groupBy("walk_id")
        .agg(F.min_by(walk_end, "slot").alias("stop"))
        .select("walk_id", "stop.*")
    )


def failed_walks(walk_ends: DataFrame) -> DataFrame:
    """Filter `find_walk_ends` output to failed walks, with the page to retry and its status."""
    failed = walk_ends.filter(F.col("state") == "failed")
    return failed.select("walk_id", F.col("page_count").alias("page_no"), "status_code")


def walk_progress(fetches: DataFrame) -> DataFrame:
    """Return each walk's `state`, with the `page_count` and `item_count` accepted so far."""
    walk_ends = prepare_for_skew_join(find_walk_ends(fetches).drop("status_code"))
    accepted_pages = _get_accepted_pages(fetches, walk_ends).select(
        "walk_id", "item_count"
    )
    return (
        walk_ends.unionByName(accepted_pages, allowMissingColumns=True)
        .groupBy("walk_id")
        .agg(
            F.max("state").alias("state"),
            F.max("page_count").alias("page_count"),
            F.coalesce(F.sum("item_count"), F.lit(0)).alias("item_count"),
        )
    )


def write_listings(pages: DataFrame, target: str) -> Snapshot:
    """Publish the `items` table, partitioned by year and season, and the `failed_walks` table.

    `items` holds every entry of the accepted pages, including those before a walk's failure.
    Entries are not deduplicated. Each is stored as a full JSON string with its anime id and title.
    """
    spark = pages.sparkSession
    fetches = materialize(first_fetches(page_summaries(pages)), "listing-pages")
    walk_ends = find_walk_ends(fetches)
    accepted_seqs = materialize(
        _get_accepted_pages(fetches, prepare_for_skew_join(walk_ends)).select("seq"),
        "taken-pages",
    )

    # Shuffle the bodies only once. Range partitioning limits the files per season, still spreads a
    # large season over many tasks, and co-locates duplicate deliveries of a page.
    keys = ["year", "season", *PAGE_KEY]
    accepted_pages = pages.join(accepted_seqs, "seq", "left_semi").select(*keys, "body")
    unique_pages = first_per_key(
        accepted_pages.repartitionByRange(shuffle_partitions(spark), *keys), keys, keys
    )
    entries = F.variant_get(
        F.parse_json(quote_inexact_numbers(F.col("body"))), "$.data", _ENTRIES_SCHEMA
    )
    title = extract_typed("entry", StringType(), "$.node.title")
    items = unique_pages.select(
        *keys, F.posexplode(entries).alias("pos", "entry")
    ).select(
        *PAGE_KEY,
        "pos",
        "year",
        "season",
        extract_typed("entry", LongType(), "$.node.id").alias("anime_id"),
        F.when(~title.startswith(END_MARKER), title).alias("title"),
        unquote_numbers(F.to_json("entry")).alias("item"),
    )

    snapshot = Snapshot(spark, target)
    run_concurrently(
        spark,
        [
            lambda: snapshot.write("items", items, partition_by=["year", "season"]),
            lambda: snapshot.write("failed_walks", failed_walks(walk_ends)),
        ],
    )
    return snapshot.publish()


def find_missing_listed_titles(pages: DataFrame, state: CrawlState) -> DataFrame:
    """Return anime that appear on a valid page but are neither stored nor staged."""
    listed_titles = (
        _explode_entries(pages.filter(F.col("status_code") == OK))
        .filter(F.col("anime_id").isNotNull())
        .groupBy("anime_id")
        .agg(
            F.count_distinct("walk_id").alias("walks"),
            F.min("year").alias("first_year"),
            F.min("title").alias("title"),
        )
    )
    known_ids = (
        count_rows_per_id(state)
        .filter(F.col("kind") == "anime")
        .withColumnRenamed("id", "anime_id")
    )
    return (
        listed_titles.join(known_ids, "anime_id", "left")
        .filter(~is_present_in("main") & ~is_present_in("staged"))
        .select(*listed_titles.columns, is_present_in("tombstone").alias("tombstoned"))
    )


def _get_accepted_pages(fetches: DataFrame, walk_ends: DataFrame) -> DataFrame:
    with_page_count = fetches.join(walk_ends.select("walk_id", "page_count"), "walk_id")
    return with_page_count.filter(F.col("page_no").between(0, F.col("page_count") - 1))


def _explode_entries(pages: DataFrame) -> DataFrame:
    entries = parse_pages(pages).select(
        *pages.columns, F.posexplode("entries").alias("pos", "entry")
    )
    return entries.withColumns(
        {
            "anime_id": extract_typed("entry", LongType(), "$.node.id"),
            "title": extract_typed("entry", StringType(), "$.node.title"),
        }
    )
