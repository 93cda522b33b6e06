"""Readers for the raw Parquet tables in a crawl folder."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelshelf import schemas
from reelshelf.operators.frames import empty_frame, union_all
from reelshelf.sources import files


@dataclass(frozen=True)
class CrawlState:
    """The state of a crawl. All three DataFrames have `kind` and `id` columns.

    `main` holds the stored documents, `staged` holds recovered documents not yet merged, and
    `tombstones` holds one row per "not found" API response.
    """

    main: DataFrame
    staged: DataFrame
    tombstones: DataFrame

    @classmethod
    def combine(cls, states: Iterable["CrawlState"]) -> "CrawlState":
        """Union the states of several kinds into one."""
        tables = zip(
            *[(state.main, state.staged, state.tombstones) for state in states]
        )
        return cls(*map(union_all, tables))


@dataclass(frozen=True)
class CrawlFolder:
    """A folder of tables named `<table>.parquet`, each a single file or a folder of files.

    The tables are `anime_docs`, `manga_docs`, `anime_staged`, `manga_staged`, `dead_ids`,
    `fetch_log`, `season_pages` and `title_dates`. Methods that take `kinds` default to both kinds.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def documents(self, *kinds: str, missing_ok: bool = False) -> DataFrame:
        """Read the main collections, including duplicates, and add `kind` and `origin`."""
        return self._collections(kinds, "docs", "main", missing_ok)

    def staged(self, *kinds: str) -> DataFrame:
        """Read staged documents and add `kind` and `origin`. A missing table reads as empty."""
        return self._collections(kinds, "staged", "staged", missing_ok=True)

    def tombstones(self) -> DataFrame:
        """Read all tombstones, including duplicates. A missing table reads as empty."""
        return self._read("dead_ids", schemas.TOMBSTONES_SCHEMA, missing_ok=True)

    def state(self, *kinds: str) -> CrawlState:
        """Load the saved state. Missing tables (e.g. before the first crawl) read as empty."""
        tombstones = self.tombstones()
        return CrawlState(
            self.documents(*kinds, missing_ok=True),
            self.staged(*kinds),
            tombstones.filter(F.col("kind").isin(*kinds)) if kinds else tombstones,
        )

    def fetch_log(self) -> DataFrame:
        return self._read("fetch_log", schemas.FETCH_LOG_SCHEMA)

    def listing_pages(self) -> DataFrame:
        return self._read("season_pages", schemas.LISTING_PAGES_SCHEMA)

    def title_dates(self) -> DataFrame:
        return self._read("title_dates", schemas.TITLE_DATES_SCHEMA, missing_ok=True)

    def fetch_log_stream(self, **options: str) -> DataFrame:
        """Read the fetch log as a stream. `options` are passed to Spark's file source."""
        return self._stream("fetch_log", schemas.FETCH_LOG_SCHEMA, options)

    def listing_pages_stream(self, **options: str) -> DataFrame:
        """Read the listing pages as a stream. `options` are passed to Spark's file source."""
        return self._stream("season_pages", schemas.LISTING_PAGES_SCHEMA, options)

    def _collections(
        self, kinds: tuple[str, ...], suffix: str, origin: str, missing_ok: bool
    ) -> DataFrame:
        def read_collection(kind: str) -> DataFrame:
            df = self._read(
                f"{kind}_{suffix}", schemas.document_schema(kind), missing_ok
            )
            return df.selectExpr(f"'{kind}' AS kind", f"'{origin}' AS origin", "*")

        return union_all(map(read_collection, kinds or schemas.KINDS))

    def _read(
        self, table: str, schema: StructType, missing_ok: bool = False
    ) -> DataFrame:
        if missing_ok and not files.exists(self.spark, self.path(table)):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def _stream(
        self, table: str, schema: StructType, options: dict[str, str]
    ) -> DataFrame:
        if not files.exists(self.spark, self.path(table)):
            raise FileNotFoundError(self.path(table))
        # By default, Spark skips files more than a week older than the newest one it has seen.
        options = {"maxFileAge": "36500d", **options}
        if "maxFilesPerTrigger" not in options:
            # Split a large backlog into micro-batches so a restart redoes at most one of them.
            options = {"maxBytesPerTrigger": str(256 << 30), **options}
        # The file source requires a directory or a glob; a glob also works for a single file.
        pattern = f"{self.folder.rstrip('/')}/{{{table}.parquet}}"
        return self.spark.readStream.schema(schema).options(**options).parquet(pattern)
