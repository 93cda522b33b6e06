"""Test helpers and small corpora. All texts are synthetic."""

import random
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "a",
    "12 345 !!",
    "It's  we'll   THEY'RE\n\n end \r\n",
    "naïve Ærø straße İstanbul e\u0301 \u00a0wide\u3000gap\u2028line\x85next\x1cunit",
    "漢字かな、混じり。文 😀👩\u200d👧 \U00031350x \U0001e4d0, y",
    "before<|endoftext|>after  <|endoftext|> \n <|endoftext|><|endoftext|>.",
    "nul\x00byte \ufeffmark \ufffd",
    "x" * 5000,
    "word " * 30_000,
]


def create_df(spark, rows, schema: str = "doc_id long, text string"):
    """Create a DataFrame from `rows` via Arrow, so reading it needs no Python worker."""
    names = [column.split()[0] for column in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names), schema
    ).coalesce(3)


def make_edge_case_rows() -> list[tuple]:
    """Return the edge-case texts with ids, plus a duplicate row, a duplicate id and a null id."""
    extra_rows = [
        (100, "told twice"),
        (100, "told twice"),
        (100, "and once more"),
        (None, "no id"),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows]


def with_conflicting_columns(documents, *names: str):
    """Add columns to `documents` whose names may collide with those an operator uses."""
    return documents.selectExpr("*", *[f"'mine' AS `{name}`" for name in names])


def generate_words(
    seed: int, length: int, syllables: str = "ka ri to mu sen lo vi pa ne zu"
) -> list[str]:
    rng = random.Random(seed)
    parts = syllables.split()
    return ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(length)]


def assert_equals_sql(result_df, data_dir: str, query: str) -> None:
    """Assert that a DataFrame's columns and rows match a DuckDB query over the corpus tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "conversations"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").to_view(table)
        expected = connection.sql(query)
        assert result_df.columns == expected.columns
        assert Counter(map(tuple, result_df.collect())) == Counter(expected.fetchall())


def write_edge_case_corpus(data_dir: Path) -> str:
    """Write corpus tables with nulls in every column, duplicate rows and keys, and valid rows."""
    item = " ".join(generate_words(1, 30))
    text = " ".join(generate_words(2, 100))
    texts = [
        f"{text} {item}",
        text,
        f"{text} more",
        "CC BY, all rights reservd",
        "a ▁ b",
    ]
    texts = [*EDGE_CASE_TEXTS[:-1], "word " * 3000, *texts]
    documents = [(n, text, ["aa", "bb", None][n % 3]) for n, text in enumerate(texts)]
    documents += [
        documents[-3],
        (100, "one", "aa"),
        (100, "another", "bb"),
        (None, "no id", "aa"),
    ]
    turns = [
        (n, turn, "user", texts[(n // 4 + turn) % 9])
        for n in range(12)
        for turn in range(n % 5)
    ]
    turns += [
        turns[0],
        (None, 0, "user", "no id"),
        (1, None, None, "first"),
        (2, 0, "bot", "tie"),
    ]
    vectors = [
        (0, [1.0, 2.0], 1),
        (0, [1.0, 2.0], 1),
        (None, [1.0, 2.1], 1),
        (3, None, 1),
    ]
    vectors += [(4, [1.0, None], 1), (5, [1.0, 2.0], None)]
    edits = [(4, None, None, None, " cat")] * 2 + [(None, 1, 0, 1, None)]
    tables = {
        "documents": (documents, "doc_id text lang"),
        "benchmark": (
            [(1, item), (1, item), (None, item), (2, None), (3, "")],
            "item_id text",
        ),
        "conversations": (turns, "conv_id turn role text"),
        "embeddings": (vectors, "vec_id embedding label"),
        "edits": (edits, "doc_id seq start deleted inserted"),
    }
    for name, (rows, columns) in tables.items():
        table = pa.table(list(map(list, zip(*rows))), columns.split())
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def brute_force_connected_components(ids, has_edge) -> dict:
    """Map each id to the minimum id in its connected component by checking all pairs."""
    component_ids = {left: left for left in ids}
    for left in ids:
        for right in ids:
            if (
                left < right
                and component_ids[left] != component_ids[right]
                and has_edge(left, right)
            ):
                low, high = sorted((component_ids[left], component_ids[right]))
                component_ids = {
                    key: low if value == high else value
                    for key, value in component_ids.items()
                }
    return component_ids


@contextmanager
def shuffled_bytes(spark):
    """Yield a function that returns the total shuffle write bytes of jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def get_shuffle_bytes() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = {
            stage
            for job in jobs
            for stage in job.stageIds
            if tracker.getStageInfo(stage)
        }
        return sum(
            store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
        )

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield get_shuffle_bytes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
