"""Command-line interface. Each command is a function whose parameters define its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelshelf.catalog import (
    changes,
    database,
    deletion,
    integrity,
    load,
    measures,
    quality,
)
from reelshelf.catalog.bulk_export import export_catalog
from reelshelf.catalog.tables import StoredCatalog
from reelshelf.crawl import frontier, jobs, listings
from reelshelf.crawl.merge import deduplicate_full_documents
from reelshelf.crawl.recovery import recover_crawl_state
from reelshelf.crawl.store import CrawlStore
from reelshelf.functions.free_dates import FIRST_YEAR
from reelshelf.operators.frames import union_all
from reelshelf.operators.id_ranges import MAX_ID
from reelshelf.plans import named_queries
from reelshelf.refresh import STAGES, Refresh
from reelshelf.reports import standard
from reelshelf.schemas import KINDS
from reelshelf.session import build_session
from reelshelf.sources import json_files
from reelshelf.sources.crawl_folder import CrawlFolder, CrawlState
from reelshelf.sources.jdbc import Database
from reelshelf.sources.snapshots import Snapshot
from reelshelf.streaming.jobs import STREAM_JOBS

_OPTIONS = {
    "data": {"help": "folder of raw crawl tables"},
    "folder": {
        "help": "folder in which a single-machine crawler saves its JSON arrays"
    },
    "store": {"help": "folder of the crawl state that the crawl jobs keep"},
    "catalog": {"help": "folder of the published catalog"},
    "target": {"help": "where the output goes"},
    "kind": {"choices": KINDS},
    "start": {
        "type": int,
        "help": "first id; by default just above the highest stored one",
    },
    "limit": {"type": int, "help": "last id; by default there is none"},
    "size": {"type": int, "help": "ids per kind"},
    "files": {"nargs": "+", "help": "JSON files, or folders of them"},
    "date_formats": {"nargs": "+", "help": "further Spark datetime patterns to accept"},
    "free_dates": {
        "action": "store_true",
        "help": "also accept dates such as 'Apr 3rd, 1999'",
    },
    "first_year": {
        "type": int,
        "help": "the earliest year that two digits can stand for",
    },
    "strict": {
        "action": "store_true",
        "help": "publish nothing if any document is rejected",
    },
    "quarantine": {"help": "where the lines that are no documents go"},
    "old_catalog": {"help": "folder of the published catalog to compare with"},
    "native_enums": {
        "action": "store_true",
        "help": "PostgreSQL enums instead of lookup tables",
    },
    "names": {"nargs": "+", "help": "exact genre names"},
    "url": {"help": "JDBC address"},
    "missing_title": {"help": "text to store for a missing title variant"},
    "top": {"type": int, "help": "rows in each top list"},
    "stages": {"nargs": "+", "choices": STAGES},
    "run_id": {"help": "lets a restart skip the stages that this run has finished"},
    "job": {"choices": list(STREAM_JOBS)},
    "interval": {
        "help": "such as '1 minute'; without it, the stream ends once it has caught up"
    },
    "statement": {"help": "Spark SQL over the catalog's tables"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
}

_COMMANDS: list[Callable[..., None]] = []


def _command(function: Callable[..., None]) -> Callable[..., None]:
    _COMMANDS.append(function)
    return function


@_command
def import_documents(
    spark: SparkSession, kind: str, files: list[str], target: str
) -> None:
    """Convert JSON array files of documents into a new Parquet table."""
    json_files.import_document_arrays(spark, files, kind, target)


@_command
def import_lines(
    spark: SparkSession,
    kind: str,
    files: list[str],
    target: str,
    quarantine: str,
    strict: bool = False,
) -> None:
    """Convert JSON Lines documents into a new Parquet table, quarantining invalid lines."""
    json_files.import_json_lines(spark, files, kind, target, quarantine, strict)


@_command
def import_tombstones(
    spark: SparkSession, kind: str, files: list[str], target: str
) -> None:
    """Append JSON arrays of tombstoned ids to a Parquet table."""
    json_files.read_tombstone_lists(spark, {kind: files}).write.parquet(
        target, mode="append"
    )


@_command
def export_documents(
    spark: SparkSession, data: str, target: str, store: str | None = None
) -> None:
    """Write the main collections as JSON Lines."""
    titles = deduplicate_full_documents(_documents(spark, data, store))
    json_files.write_json_lines(json_files.serialize_documents(titles), target)


@_command
def export_state(
    spark: SparkSession, data: str, kind: str, target: str, store: str | None = None
) -> None:
    """Write a kind's main documents, staged documents and tombstones as JSON arrays."""
    json_files.write_crawl_state(
        _load_crawl_state(CrawlFolder(spark, data), store), kind, target
    )


@_command
def recover(spark: SparkSession, folder: str, kind: str, store: str) -> None:
    """Rebuild a kind's crawl state from complete or truncated JSON array files of any size."""
    recovered = recover_crawl_state(spark, folder, kind, store)
    recovered.snapshot.read("recovered_files").show(truncate=False)


@_command
def resume(
    spark: SparkSession,
    data: str,
    store: str,
    kind: str,
    start: int | None = None,
    limit: int = MAX_ID,
) -> None:
    """Ingest responses for ids above the highest stored id, and merge the staged documents."""
    folder = CrawlFolder(spark, data)
    jobs.resume_crawl(_store(folder, store, kind), folder.fetch_log(), start, limit)


@_command
def fill_gaps(
    spark: SparkSession, data: str, store: str, kind: str, limit: int = MAX_ID
) -> None:
    """Backfill responses for ids that earlier crawls missed, and merge the staged documents."""
    folder = CrawlFolder(spark, data)
    jobs.fill_gaps(_store(folder, store, kind), folder.fetch_log(), limit)


@_command
def compact(spark: SparkSession, data: str, store: str, kind: str) -> None:
    """Merge the staged documents into the main collection."""
    jobs.compact(_store(CrawlFolder(spark, data), store, kind))


@_command
def worklist(
    spark: SparkSession,
    data: str,
    target: str,
    store: str | None = None,
    size: int = frontier.DEFAULT_LIMIT,
) -> None:
    """Write a worklist of the lowest unknown ids for the fetchers."""
    frontier.write_worklist(
        _load_crawl_state(CrawlFolder(spark, data), store), target, size
    )


@_command
def gather_listings(spark: SparkSession, data: str, target: str) -> None:
    """Extract items from the seasonal listing pages, and show the failed pagination walks."""
    written = listings.write_listings(CrawlFolder(spark, data).listing_pages(), target)
    written.read("failed_walks").show()


@_command
def screen(
    spark: SparkSession,
    data: str,
    target: str,
    store: str | None = None,
    strict: bool = False,
) -> None:
    """Validate the documents and partition them by whether a strict load would accept them."""
    quality.write_validated_documents(_documents(spark, data, store), target, strict)


@_command
def rebuild(
    spark: SparkSession,
    data: str,
    catalog: str,
    store: str | None = None,
    date_formats: Sequence[str] = (),
    free_dates: bool = False,
    first_year: int = FIRST_YEAR,
) -> None:
    """Replace the catalog with a full load of the main collections."""
    documents = _documents(spark, data, store)
    if free_dates:
        documents = quality.standardize_dates(documents, date_formats, first_year)
    load.rebuild_catalog(documents, catalog, date_formats).row_counts().show()


@_command
def add_staged(
    spark: SparkSession, data: str, catalog: str, date_formats: Sequence[str] = ()
) -> None:
    """Insert the staged titles that aren't in the catalog yet."""
    load.insert_new_titles(CrawlFolder(spark, data).staged(), catalog, date_formats)


@_command
def delete_dead(
    spark: SparkSession, data: str, catalog: str, store: str | None = None
) -> None:
    """Remove tombstoned titles from the catalog."""
    deletion.delete_titles(
        spark, catalog, _load_crawl_state(CrawlFolder(spark, data), store).tombstones
    )


@_command
def delete_genres(spark: SparkSession, catalog: str, names: list[str]) -> None:
    """Remove genres and their links from the catalog."""
    deletion.delete_genres(spark, catalog, names)


@_command
def check(spark: SparkSession, catalog: str) -> None:
    """Fail if the catalog violates a key or domain constraint."""
    integrity.validate_catalog(StoredCatalog.open(spark, catalog))


@_command
def diff(spark: SparkSession, old_catalog: str, catalog: str, target: str) -> None:
    """List the records that were added, removed or changed between two catalogs."""
    old, new = (StoredCatalog.open(spark, folder) for folder in (old_catalog, catalog))
    changes.write_catalog_changes(old, new, target).groupBy(
        "table_name", "change"
    ).count().show(30)


@_command
def load_database(
    spark: SparkSession,
    catalog: str,
    url: str,
    missing_title: str | None = None,
    native_enums: bool = False,
) -> None:
    """Drop, recreate and populate the catalog's tables in a database."""
    published = StoredCatalog.open(spark, catalog)
    database.load_database(published, Database(spark, url), missing_title, native_enums)


@_command
def bulk_export(spark: SparkSession, catalog: str, target: str) -> None:
    """Write the catalog as PostgreSQL bulk-load files, and print the path of the load script."""
    print(export_catalog(StoredCatalog.open(spark, catalog), target).script_path)


@_command
def update_measures(spark: SparkSession, data: str, target: str) -> None:
    """Upsert scores and audience counts from the latest responses."""
    folder = CrawlFolder(spark, data)
    measures.upsert_measures(folder.documents(), folder.fetch_log(), target)


@_command
def reports(
    spark: SparkSession, catalog: str, target: str, top: int = standard.DEFAULT_TOP_K
) -> None:
    """Write all standard reports."""
    standard.write_reports(StoredCatalog.open(spark, catalog), target, top)


@_command
def refresh(
    spark: SparkSession,
    data: str,
    target: str,
    stages: Sequence[str] = STAGES,
    run_id: str | None = None,
) -> None:
    """Merge, load and report in one run."""
    Refresh(CrawlFolder(spark, data), target, run_id).run(stages)


@_command
def stream(
    spark: SparkSession, job: str, data: str, target: str, interval: str | None = None
) -> None:
    """Start or resume a streaming job."""
    STREAM_JOBS[job].start(
        CrawlFolder(spark, data), target, interval
    ).awaitTermination()


@_command
def show_stream(spark: SparkSession, job: str, target: str) -> None:
    """Show the first rows of a streaming job's current output."""
    STREAM_JOBS[job].read(spark, target).show()


@_command
def sql(
    spark: SparkSession, catalog: str, statement: str, target: str | None = None
) -> None:
    """Run a SQL statement on the catalog, and show the first rows or write the full result."""
    StoredCatalog.open(spark, catalog).register_views()
    _write_or_show(spark.sql(statement), target)


@_command
def query(spark: SparkSession, name: str, data: str, target: str | None = None) -> None:
    """Run a named query, and show the first rows or write the full result."""
    _write_or_show(named_queries()[name](spark, data), target)


@_command
def unused_folders(spark: SparkSession, target: str) -> None:
    """Print the folders that the latest version of an output no longer uses."""
    for folder in Snapshot(spark, target).unused_folders():
        print(folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelshelf")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in _COMMANDS:
        name = function.__name__.replace("_", "-")
        help_text = function.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(run=function)
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reelshelf").setLevel(logging.INFO)
    options.pop("run")(build_session(), **options)


def _store(data: CrawlFolder, store: str, kind: str) -> CrawlStore:
    return CrawlStore(data.spark, store, kind, data.state(kind))


def _load_crawl_state(data: CrawlFolder, store: str | None) -> CrawlState:
    """Load the latest crawl state from `store`, falling back to the state in `data`."""
    if store is None:
        return data.state()
    return CrawlState.combine(_store(data, store, kind).state() for kind in KINDS)


def _documents(spark: SparkSession, data: str, store: str | None) -> DataFrame:
    """Read both main collections. Raise if either is missing from both `store` and `data`."""
    folder = CrawlFolder(spark, data)
    if store is None:
        return folder.documents()
    stores = [CrawlStore(spark, store, kind) for kind in KINDS]
    return union_all(
        s.main() if "main" in s.snapshot else folder.documents(s.kind) for s in stores
    )


def _write_or_show(df: DataFrame, target: str | None) -> None:
    if target:
        df.write.parquet(target)
    else:
        df.show(truncate=60)
