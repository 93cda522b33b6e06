"""Queries for crawl jobs, responses, the frontier and audits."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from reelshelf.catalog.normalize import get_viewer_counter
from reelshelf.crawl import audits, frontier, jobs, listings, merge, responses, traffic
from reelshelf.crawl.frontier import DEFAULT_LIMIT, Sweep
from reelshelf.crawl.store import CrawlStore
from reelshelf.functions.json_values import extract_typed, with_json_object
from reelshelf.operators.frames import union_all
from reelshelf.schemas import KINDS, SCORE_TYPE, TITLE_KEY
from reelshelf.session import run_concurrently
from reelshelf.sources import json_files
from reelshelf.sources.crawl_folder import CrawlFolder, CrawlState
from reelshelf.sources.scratch import new_scratch_path


def crawl_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume both crawls after their highest stored id and return the merged collections."""
    data = CrawlFolder(spark, data_dir)
    state = _run_crawl_job(data, partial(jobs.resume_crawl, log=data.fetch_log()))
    return state.main.select(*TITLE_KEY, "origin", "seq", "title")


def gap_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ids each crawl missed and return all stored or tombstoned ids."""
    data = CrawlFolder(spark, data_dir)
    state = _run_crawl_job(data, partial(jobs.fill_gaps, log=data.fetch_log()))
    origin = F.when(F.col("seq").isNull(), "old_tombstone").otherwise("new_tombstone")
    tombstones = state.tombstones.select(*TITLE_KEY, origin.alias("origin")).distinct()
    stored = state.main.select(*TITLE_KEY, "origin", "seq", "title")
    return union_all([stored, tombstones.join(stored, TITLE_KEY, "left_anti")])


def compact_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into both collections and return each retained record with its copy count."""
    data = CrawlFolder(spark, data_dir)
    before = data.state()
    after = _run_crawl_job(data, jobs.compact)
    deduplicated = after.main.select(
        *TITLE_KEY, "origin", "seq", "title", "updated_at", "mean", "num_list_users"
    )
    return deduplicated.join(merge.count_copies(before.main, before.staged), TITLE_KEY)


def tombstone_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the fetch log's 404s to the tombstones and count total and new entries per id."""
    data = CrawlFolder(spark, data_dir)
    target = new_scratch_path(spark, "tombstones")
    tombstones = jobs.append_tombstones(data.tombstones(), data.fetch_log(), target)
    return tombstones.groupBy(*TITLE_KEY).agg(
        F.count("*").alias("entries"), F.count("seq").alias("added_entries")
    )


def seasonal_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine listing pages into one items table, up to where each pagination run stops."""
    pages = CrawlFolder(spark, data_dir).listing_pages()
    return listings.write_listings(pages, new_scratch_path(spark, "listings")).read(
        "items"
    )


def failed_listing_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pagination runs that failed, with the failing page and its status."""
    pages = listings.parse_pages(CrawlFolder(spark, data_dir).listing_pages())
    return listings.failed_walks(listings.find_walk_ends(listings.first_fetches(pages)))


def collection_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored titles as JSON Lines and return the re-imported records."""
    titles = merge.deduplicate_full_documents(CrawlFolder(spark, data_dir).documents())
    export = json_files.write_json_lines(
        json_files.serialize_documents(titles), new_scratch_path(spark, "export")
    )
    restored = union_all(
        json_files.read_json_lines(spark, export.folder, kind) for kind in KINDS
    )
    genres = F.array_join("genres.name", "|").alias("genres")
    return restored.select(*TITLE_KEY, "title", "synopsis", "mean", genres)


def json_lines_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each title's first successful response as JSON Lines and summarize each line."""
    first_hits = responses.get_first_hits(CrawlFolder(spark, data_dir).fetch_log())
    export = json_files.write_json_lines(first_hits, new_scratch_path(spark, "export"))
    line = F.col("value")
    lines = with_json_object(
        export.read("documents"), "doc", line, ["title", "alternative_titles"]
    )
    line_summaries = lines.select(
        json_files.line_digest(line),
        extract_typed("doc.title", StringType()).alias("title"),
        extract_typed("doc.alternative_titles", StringType(), "$.ja").alias("jp_title"),
        F.array_size(F.array_distinct(F.json_object_keys(line))).alias("member_count"),
    )
    return export.read("index").join(line_summaries.distinct(), "digest").drop("digest")


def crawl_state_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents and tombstoned ids as JSON arrays, then read back each entry."""
    state = CrawlFolder(spark, data_dir).state()
    folder = new_scratch_path(spark, "state")
    writes = [
        partial(json_files.write_crawl_state, state, k, f"{folder}/{k}") for k in KINDS
    ]
    exports = dict(zip(KINDS, run_concurrently(spark, writes)))

    def read_export(kind: str, table: str) -> DataFrame:
        paths = [exports[kind].path(table, part) for part in exports[kind].parts(table)]
        entries = json_files.read_array_entries(spark, paths)
        return entries.selectExpr(
            f"'{kind}' kind", f"'{table}' collection", "seq", "body"
        )

    reads = [
        partial(read_export, kind, table)
        for kind in KINDS
        for table in exports[kind].tables()
    ]
    fields = ["id", "title", "alternative_titles", "mean"]
    entries = with_json_object(
        union_all(run_concurrently(spark, reads)), "doc", F.col("body"), fields
    )
    return entries.select(
        "kind",
        "collection",
        F.col("seq").alias("position"),
        F.coalesce(
            extract_typed("doc.id", LongType()), F.col("body").try_cast("long")
        ).alias("id"),
        extract_typed("doc.title", StringType()).alias("title"),
        extract_typed("doc.alternative_titles", StringType(), "$.ja").alias("jp_title"),
        extract_typed("doc.mean", SCORE_TYPE).alias("mean"),
        F.array_size(F.array_distinct(F.json_object_keys("body"))).alias(
            "member_count"
        ),
    )


def route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as a document, tombstone or retry."""
    log = CrawlFolder(spark, data_dir).fetch_log()
    routed = responses.write_responses_by_outcome(
        log, new_scratch_path(spark, "routed")
    )
    return routed.select("seq", *TITLE_KEY, "status_code", "outcome")


def parse_anime_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful anime responses into typed documents and return their main fields."""
    return _parsed(spark, data_dir, "anime").select(
        "seq",
        "id",
        "title",
        F.col("alternative_titles.en").alias("en_title"),
        "start_date",
        "start_season.season",
        "media_type",
        "mean",
        "num_list_users",
        "num_episodes",
        F.array_size("genres").alias("genre_entries"),
        F.array_size("studios").alias("studio_entries"),
        get_viewer_counter("completed"),
    )


def parse_manga_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse successful manga responses into typed documents and return their main fields."""
    return _parsed(spark, data_dir, "manga").select(
        "seq",
        "id",
        "title",
        F.col("alternative_titles.ja").alias("jp_title"),
        F.col("main_picture.large").alias("cover"),
        "start_date",
        "status",
        "mean",
        "num_list_users",
        "num_volumes",
        "num_chapters",
        F.array_size("genres").alias("genre_entries"),
        F.array_size("authors").alias("author_entries"),
        F.get("authors", 0)["last_name"].alias("first_author"),
    )


def response_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields observed in responses, with their types and when they were first seen."""
    return responses.profile_fields(CrawlFolder(spark, data_dir).fetch_log())


def page_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pagination cursor of each valid listing page."""
    return listings.get_page_cursors(CrawlFolder(spark, data_dir).listing_pages())


def crawl_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest stored id and the collection sizes for each kind."""
    return audits.summarize_state(CrawlFolder(spark, data_dir).state())


def resume_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id ranges left to crawl, both after the highest stored id and from id 1.

    The upper bound is the greater of the default limit and the highest id seen.
    """
    data = CrawlFolder(spark, data_dir)
    state = data.state()
    max_stored = frontier.get_max_ids(state.main)
    max_requested = frontier.get_max_ids(
        state.tombstones, data.fetch_log(), at_least=DEFAULT_LIMIT
    )
    sweeps = [
        Sweep(kind, start, max(max_stored[kind], max_requested[kind]), rule)
        for kind in KINDS
        for rule, start in (("resume", max_stored[kind] + 1), ("from_one", 1))
    ]
    return frontier.get_resume_frontier(state, sweeps).withColumnRenamed(
        "label", "start_rule"
    )


def gap_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all id gaps up to the greater of the default limit and the highest known id."""
    state = CrawlFolder(spark, data_dir).state()
    limits = frontier.get_max_ids(
        state.main, state.staged, state.tombstones, at_least=DEFAULT_LIMIT
    )
    sweeps = [Sweep(kind, limit=limit) for kind, limit in limits.items()]
    return frontier.get_gap_frontier(state, sweeps).drop("label")


def fetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fetchers' next worklist: the lowest unknown ids of each kind, in batches."""
    state = CrawlFolder(spark, data_dir).state()
    return frontier.write_worklist(state, new_scratch_path(spark, "worklist"))


def id_space_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored, staged, tombstoned and unknown ids per block of 1,000."""
    return audits.compute_id_coverage(CrawlFolder(spark, data_dir).state())


def retry_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that were requested but never resolved."""
    data = CrawlFolder(spark, data_dir)
    return audits.get_retry_backlog(data.state(), data.fetch_log())


def rate_limit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetcher's streaks of rate-limited requests, with the time of recovery."""
    return traffic.find_refusal_streaks(CrawlFolder(spark, data_dir).fetch_log())


def approx_crawl_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct ids requested."""
    return traffic.estimate_daily_distinct_ids(CrawlFolder(spark, data_dir).fetch_log())


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that account for at least 1% of a day's requests."""
    return traffic.find_hot_ids(CrawlFolder(spark, data_dir).fetch_log())


def merge_discards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicates a merge would drop, flagging those that are newer or different."""
    state = CrawlFolder(spark, data_dir).state()
    return merge.find_discarded_duplicates(state.main, state.staged)


def tombstone_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that have both a tombstone and a document."""
    data = CrawlFolder(spark, data_dir)
    return audits.find_tombstone_conflicts(data.state(), data.fetch_log())


def seasonal_missing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anime that appear in listings but are missing from the collections."""
    data = CrawlFolder(spark, data_dir)
    return listings.find_missing_listed_titles(
        data.listing_pages(), data.state("anime")
    )


def missing_related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles referenced by stored documents but missing from the main collections."""
    return audits.find_missing_link_targets(CrawlFolder(spark, data_dir).state())


def _run_crawl_job(data: CrawlFolder, job: Callable[[CrawlStore], None]) -> CrawlState:
    """Run a job for each kind on a new store initialized from the crawl folder's state."""
    folder = new_scratch_path(data.spark, "crawl")
    stores = [CrawlStore(data.spark, folder, kind, data.state(kind)) for kind in KINDS]
    run_concurrently(data.spark, [partial(job, store) for store in stores])
    return CrawlState.combine(store.state() for store in stores)


def _parsed(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    log = CrawlFolder(spark, data_dir).fetch_log()
    return responses.write_parsed_documents(
        log, kind, new_scratch_path(spark, "parsed")
    )
