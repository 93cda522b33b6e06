"""Tests for crawl jobs and frontiers: parameters, outputs and restart behavior."""

import json

import pytest

from reelshelf.crawl import audits, frontier, jobs, listings, responses
from reelshelf.crawl.frontier import Sweep
from reelshelf.crawl.store import CrawlStore
from reelshelf.schemas import document_schema
from reelshelf.sources.crawl_folder import CrawlFolder
from reelshelf.sources.snapshots import Snapshot
from tests.support.comparison import collect_sorted_tuples, collect_tuples, values
from tests.support.sessions import stopped_at_publish
from tests.support.tables import (
    list_data_files,
    documents,
    make_listing_page,
    make_response,
    read_rows_in_file_order,
)

FETCH_LOG = [
    make_response(1, 8, 503),
    make_response(2, 8, members={"unknown": [1]}),
    make_response(3, 8),
    make_response(4, 9),
    make_response(5, 10, 404),
    make_response(5, 10, 404),
    make_response(6, 10),
    make_response(7, 4),
    make_response(8, 6),
    make_response(9, 12),
]
EXPECTED_MERGED_TITLES = {
    1: "stored 1",
    2: "stored 2",
    4: "staged 2",
    5: "stored 3",
    7: "stored 4",
}


@pytest.fixture
def data(crawl):
    return crawl(
        anime_docs=documents(1, 2, 5, 7),
        anime_staged=documents(5, 4, 4, label="staged"),
        dead_ids=[{"kind": "anime", "id": title_id} for title_id in (3, 3, 9)],
        fetch_log=FETCH_LOG,
    )


@pytest.fixture
def store(data, target):
    """Return a factory that reopens the store to simulate a new process."""
    return lambda: CrawlStore(data.spark, target, "anime", data.state())


def read_store_state(store: CrawlStore) -> tuple[dict, int, list]:
    titles = collect_sorted_tuples(store.main(), "id", "title")
    assert len(dict(titles)) == len(titles)
    return (
        dict(titles),
        store.staged().count(),
        sorted(values(store.tombstones(), "id")),
    )


def test_frontiers(data):
    state = data.state()
    assert frontier.get_max_ids(state.main) == {"anime": 7, "manga": 0}
    sweeps = [Sweep("anime", start, 10, f"from {start}") for start in (1, 8, 11)]
    assert collect_sorted_tuples(
        frontier.get_resume_frontier(state, sweeps), "label", "first_id"
    ) == [
        *[("from 1", first_id) for first_id in (4, 6, 8, 10)],
        *[("from 8", first_id) for first_id in (8, 10)],
    ]
    gaps_df = frontier.get_gap_frontier(
        state, [Sweep("anime", limit=11), Sweep("manga", 3, 5)]
    )
    assert collect_sorted_tuples(gaps_df, "kind", "first_id", "last_id") == [
        ("anime", 6, 6),
        ("anime", 8, 8),
        ("anime", 10, 11),
        ("manga", 3, 5),
    ]


def test_worklist_is_partitioned_by_kind_and_sorted_by_id(data, target, spread_out):
    frontier.write_worklist(data.state(), target, size=5, batch=2)
    rows = read_rows_in_file_order(
        Snapshot(data.spark, target), "worklist", "kind=anime"
    )
    assert [(row["id"], row["batch_no"]) for row in rows] == [
        (6, 1),
        (8, 1),
        (10, 2),
        (11, 2),
        (12, 3),
    ]


def test_compaction_sorts_and_is_idempotent(store, spread_out):
    jobs.compact(store())
    jobs.compact(store())
    assert read_store_state(store()) == (EXPECTED_MERGED_TITLES, 0, [3, 3, 9])
    assert [
        row["id"] for row in read_rows_in_file_order(store().snapshot, "main")
    ] == sorted(EXPECTED_MERGED_TITLES)


def test_resume_recovers_from_interruption_and_preserves_unknown_fields(data, store):
    initial_state = read_store_state(store())
    with stopped_at_publish():
        jobs.resume_crawl(store(), data.fetch_log())
    assert read_store_state(store()) == initial_state

    for _ in range(2):
        jobs.resume_crawl(store(), data.fetch_log())
        assert read_store_state(store()) == (
            EXPECTED_MERGED_TITLES | {8: "fetched 2", 12: "fetched 9"},
            0,
            [3, 3, 9, 10],
        )
    assert json.loads(store().main().filter("id = 8").first().body)["unknown"] == [1]


def test_resume_with_explicit_start_prefers_fetched_over_staged(data, store):
    jobs.resume_crawl(store(), data.fetch_log(), start=1, limit=6)
    assert read_store_state(store()) == (
        EXPECTED_MERGED_TITLES | {4: "fetched 7", 6: "fetched 8"},
        0,
        [3, 3, 9],
    )


def test_resume_allows_start_up_to_limit_plus_one(data, store):
    with pytest.raises(ValueError, match="beyond limit"):
        jobs.resume_crawl(store(), data.fetch_log(), start=12, limit=10)
    jobs.resume_crawl(store(), data.fetch_log(), start=11, limit=10)
    assert read_store_state(store()) == (EXPECTED_MERGED_TITLES, 0, [3, 3, 9])


@pytest.mark.parametrize("steps_done, staged", [(0, 3), (1, 5)])
def test_fill_gaps_recovers_from_interruption_at_either_step(
    data, store, steps_done, staged
):
    with stopped_at_publish(lambda snapshot: snapshot.version == steps_done):
        jobs.fill_gaps(store(), data.fetch_log(), limit=10)
    assert (store().main().count(), store().staged().count()) == (4, staged)

    jobs.fill_gaps(store(), data.fetch_log(), limit=10)
    assert read_store_state(store()) == (
        EXPECTED_MERGED_TITLES | {6: "fetched 8", 8: "fetched 2"},
        0,
        [3, 3, 9, 10],
    )


def test_missing_state_is_treated_as_empty(spark, data, tmp_path, target):
    empty_state = CrawlFolder(spark, str(tmp_path / "absent")).state()
    assert collect_sorted_tuples(audits.summarize_state(empty_state)) == [
        ("anime", *[0] * 8),
        ("manga", *[0] * 8),
    ]
    store = CrawlStore(spark, target, "anime", empty_state)
    jobs.resume_crawl(store, data.fetch_log(), limit=6)
    assert read_store_state(store) == ({4: "fetched 7", 6: "fetched 8"}, 0, [])


def test_tombstones_are_appended_once_per_response(data, crawl, target):
    first_df = jobs.append_tombstones(data.tombstones(), data.fetch_log(), target)
    extended_log_df = crawl(
        fetch_log=[*FETCH_LOG, make_response(20, 10, 404)]
    ).fetch_log()
    second_df = jobs.append_tombstones(data.tombstones(), extended_log_df, target)
    assert sorted(values(second_df, "id")) == [3, 3, 9, 10, 10]
    assert set(first_df.inputFiles()) < set(second_df.inputFiles())


def test_responses_are_partitioned_by_outcome(data, target):
    responses.write_responses_by_outcome(data.fetch_log(), target)
    snapshot = Snapshot(data.spark, target)
    actual = {
        outcome: {
            row["seq"]: row["body"]
            for row in read_rows_in_file_order(
                snapshot, "responses", f"outcome={outcome}"
            )
        }
        for outcome in ("document", "tombstone", "retry")
    }
    bodies = {row["seq"]: row["body"] for row in FETCH_LOG if row["body"]}
    assert actual == {"document": bodies, "tombstone": {5: None}, "retry": {1: None}}


def test_parsed_responses_match_document_schema(data, target):
    parsed_df = responses.write_parsed_documents(data.fetch_log(), "anime", target)
    assert parsed_df.schema.simpleString() == document_schema("anime").simpleString()


def test_field_profile_uses_last_value_of_duplicate_key(crawl):
    data = crawl(
        fetch_log=[
            make_response(1, 1, body='{"a": 1, "b": {"c": 1, "c": 2}, "a": "x"}')
        ]
    )
    profile_df = responses.profile_fields(data.fetch_log())
    assert collect_sorted_tuples(profile_df, "field", "json_type") == [
        ("a", "string"),
        ("b", "object"),
    ]


def test_walk_completes_only_when_next_link_is_missing_null_or_empty(crawl):
    links = ["null", '""', "[]", '" "', "7"]
    pages = [
        make_listing_page(
            walk_id,
            walk_id,
            0,
            [],
            True,
            body=f'{{"data": [], "paging": {{"next": {link}}}}}',
        )
        for walk_id, link in enumerate(links)
    ]
    walk_ends_df = listings.find_walk_ends(
        listings.parse_pages(crawl(season_pages=pages).listing_pages())
    )
    assert values(walk_ends_df.orderBy("walk_id"), "state") == [
        *["complete"] * 3,
        *["waiting"] * 2,
    ]


def test_failed_walk_retains_earlier_pages_and_is_reported(crawl, target):
    pages = [
        make_listing_page(1, walk_id=1, page_no=0, ids=[11, 12], more=True),
        make_listing_page(2, walk_id=1, page_no=1, ids=[13], more=False),
        make_listing_page(
            3, walk_id=2, page_no=0, ids=[21, 22], more=True, season="fall"
        ),
        make_listing_page(4, walk_id=2, page_no=1, ids=[], more=True, status_code=503),
        make_listing_page(5, walk_id=2, page_no=2, ids=[23], more=False),
    ]
    snapshot = listings.write_listings(
        crawl(season_pages=pages).listing_pages(), target
    )
    assert sorted(values(snapshot.read("items"), "anime_id")) == [11, 12, 13, 21, 22]
    assert collect_tuples(snapshot.read("failed_walks")) == [(2, 1, 503)]
    assert list_data_files(snapshot, "items", "year=2025/season=fall")


def test_compaction_skips_already_merged_collection(store):
    jobs.compact(store())
    jobs.compact(store())
    assert store().snapshot.version == 1


def test_fill_gaps_gives_same_result_without_broadcast(data, store, monkeypatch):
    monkeypatch.setattr("reelshelf.crawl.responses._BROADCAST_IDS", 0)
    jobs.fill_gaps(store(), data.fetch_log(), limit=10)
    assert read_store_state(store()) == (
        EXPECTED_MERGED_TITLES | {6: "fetched 8", 8: "fetched 2"},
        0,
        [3, 3, 9, 10],
    )


def test_listing_items_preserve_numeric_precision(crawl, target):
    items = [
        f'{{"node":{{"id":7,"title":1e400}},"x":[{"1234567" * 6},-0.{"3" * 50},2.5,true]}}',
        r'{"node":{"id":1E+2,"title":"\"1e400\\"}}',
        "-1e-400",
    ]
    pages = [
        make_listing_page(1, 1, 0, [], False, body=f'{{"data": [{", ".join(items)}]}}')
    ] * 2
    snapshot = listings.write_listings(
        crawl(season_pages=pages).listing_pages(), target
    )
    assert collect_sorted_tuples(
        snapshot.read("items"), "pos", "anime_id", "title", "item"
    ) == [
        (0, 7, None, items[0]),
        (1, None, '"1e400\\', items[1]),
        (2, None, None, items[2]),
    ]
