"""Tests for publishing, updating and validating the catalog."""

from pathlib import Path

import pytest

from reelshelf.catalog import deletion, integrity, load, quality
from reelshelf.catalog.changes import write_catalog_changes
from reelshelf.catalog.measures import upsert_measures
from reelshelf.catalog.tables import DocumentCatalog, StoredCatalog
from reelshelf.refresh import Refresh
from reelshelf.reports.standard import studio_counts
from reelshelf.sources.crawl_folder import CrawlFolder
from reelshelf.sources.snapshots import Snapshot
from tests.support.comparison import collect_sorted_tuples, collect_tuples, values
from tests.support.sessions import stopped_at_publish
from tests.support.tables import documents, make_response, read_rows_in_file_order

NEW_DOCUMENT = {
    "seq": 1,
    "id": 3,
    "media_type": "ova",
    "genres": [{"name": "Action"}, {"name": "Alchemy"}],
    "studios": [{"id": 10, "name": "Renamed"}, {"id": 50, "name": "Centre"}],
}


@pytest.fixture
def catalog(golden_data, target):
    return load.rebuild_catalog(golden_data.documents(), target)


def read_all_tables(catalog: StoredCatalog) -> dict[str, list[str]]:
    snapshot = catalog.snapshot
    return {
        name: sorted(map(str, read_rows_in_file_order(snapshot, name)))
        for name in snapshot.tables()
    }


def test_rebuild_replaces_catalog_only_when_complete_and_valid(
    catalog, golden_data, crawl, target
):
    with stopped_at_publish():
        load.rebuild_catalog(crawl(anime_docs=documents(99)).documents(), target)
    with pytest.raises(integrity.IntegrityError, match="primary_key"):
        load.rebuild_catalog(crawl(anime_docs=documents(None)).documents(), target)
    assert read_all_tables(
        StoredCatalog.open(golden_data.spark, target)
    ) == read_all_tables(catalog)
    assert read_all_tables(
        load.rebuild_catalog(golden_data.documents(), target)
    ) == read_all_tables(catalog)


def test_missing_or_malformed_collection_raises(spark, crawl, tmp_path, target):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        CrawlFolder(spark, str(tmp_path)).documents()
    data = crawl()
    Path(data.path("manga_docs"), "bad.parquet").write_text(
        "made up for the test: not Parquet"
    )
    with pytest.raises(Exception, match="bad.parquet"):
        load.rebuild_catalog(data.documents(), target)
    with pytest.raises(FileNotFoundError):
        StoredCatalog.open(spark, target)


def test_integrity_checks_detect_each_violation_type(spark, catalog):
    snapshot = catalog.snapshot
    invalid_df = spark.createDataFrame(
        [(1, 1), (99, 1)], catalog.table("anime_genre").schema
    )
    snapshot.append("anime_genre", invalid_df)
    snapshot.write(
        "anime", catalog.table("anime").replace("spring", "autumn", ["season"])
    )
    assert [collect_tuples(check(catalog)) for check in integrity.INTEGRITY_CHECKS] == [
        [("primary_key", "anime_genre", "[1, 1]", 2)],
        [("foreign_key", "anime", "99", 1)],
        [("domain", "season", "autumn", 1)],
    ]


def test_insert_new_titles_preserves_existing_rows(spark, catalog, crawl, target):
    staged_df = crawl(
        anime_staged=[NEW_DOCUMENT, {"seq": 2, "id": 1, "title": "ignored"}]
    ).staged()
    before = read_all_tables(catalog)
    with stopped_at_publish():
        load.insert_new_titles(staged_df, target)
    assert read_all_tables(StoredCatalog.open(spark, target)) == before

    updated = load.insert_new_titles(staged_df, target)
    integrity.validate_catalog(updated)
    after = read_all_tables(updated)
    assert all(set(before[name]) <= set(after[name]) for name in before)
    assert collect_tuples(updated.table("genre").filter("id > 5")) == [(6, "Alchemy")]
    assert collect_sorted_tuples(
        updated.table("anime_genre").filter("anime_id = 3")
    ) == [(3, 1), (3, 6)]
    assert collect_sorted_tuples(
        updated.table("anime_studio").filter("anime_id = 3")
    ) == [(3, 10), (3, 50)]
    assert collect_tuples(updated.table("anime_statistics").filter("anime_id = 3")) == [
        (3, 7)
    ]
    assert (
        load.insert_new_titles(staged_df, target).snapshot.version
        == updated.snapshot.version
    )


def test_delete_titles_preserves_studios_and_other_kinds(spark, catalog, target):
    delete_keys_df = spark.createDataFrame(
        [("anime", 5), ("anime", 5), ("manga", 7)], "kind string, id long"
    )
    with stopped_at_publish():
        deletion.delete_titles(spark, target, delete_keys_df)
    assert read_all_tables(StoredCatalog.open(spark, target)) == read_all_tables(
        catalog
    )

    remaining = deletion.delete_titles(spark, target, delete_keys_df)
    assert sorted(values(remaining.table("anime"), "id")) == [1, 2, 7]
    assert collect_tuples(studio_counts(remaining))[-1] == (30, "East", 0)
    assert remaining.snapshot.parts("statistics") == catalog.snapshot.parts(
        "statistics"
    )


def test_deleted_genre_id_is_not_reused(spark, catalog, crawl, target):
    remaining = deletion.delete_genres(spark, target, ["Romance"])
    assert collect_sorted_tuples(remaining.table("manga_genre")) == [(1, 1)]
    updated = load.insert_new_titles(
        crawl(anime_staged=[NEW_DOCUMENT]).staged(), target
    )
    assert collect_tuples(updated.table("genre").filter("id > 4")) == [(6, "Alchemy")]


def test_validation_rejects_duplicate_ids_and_raises_in_strict_mode(
    spark, crawl, golden_data, target
):
    data = crawl(
        manga_docs=[
            row | {"alternative_titles": {"synonyms": []}} for row in documents(1, 1, 2)
        ]
    )
    with pytest.raises(integrity.IntegrityError, match="repeated_id"):
        quality.write_validated_documents(data.documents(), target, strict=True)
    assert Snapshot(spark, target).tables() == []

    assert collect_sorted_tuples(
        quality.write_validated_documents(data.documents(), target), "title", "verdict"
    ) == [
        ("stored 1", "accepted"),
        ("stored 2", "rejected"),
        ("stored 3", "accepted"),
    ]
    assert (
        quality.write_validated_documents(
            golden_data.documents(), target, strict=True
        ).count()
        == 6
    )


def test_standardizes_free_text_dates(crawl):
    data = crawl(
        anime_docs=[
            {"seq": 1, "id": 1, "start_date": "Apr 3rd, 1999", "end_date": "soon"}
        ]
    )
    standardized_df = quality.standardize_dates(data.documents())
    assert collect_tuples(standardized_df, "start_date", "end_date") == [
        ("1999-04-03", "soon")
    ]


def test_studio_conflicts_are_reported(crawl, target):
    studios = [
        {"id": 1, "name": "B"},
        {"id": 1, "name": "A"},
        {"id": 2, "name": "C"},
        {"name": "D"},
    ]
    anime_df = crawl(anime_docs=[{"seq": 1, "id": 1, "studios": studios}]).documents(
        "anime"
    )
    snapshot = load.load_studios(anime_df, target)
    assert collect_tuples(snapshot.read("studio")) == [(1, "A", 2), (2, "C", 1)]
    assert collect_sorted_tuples(
        snapshot.read("studio_conflicts"), "problem", "id", "name"
    ) == [
        ("no_id", None, "D"),
        ("several_names", 1, "A"),
        ("several_names", 1, "B"),
    ]


def test_upsert_measures_applies_only_newer_responses(golden_data, crawl, target):
    def run_upsert(seq: int, second: int, users: int) -> list[tuple]:
        data = crawl(
            fetch_log=[
                make_response(seq, 1, second=second, members={"num_list_users": users})
            ]
        )
        measures_df = upsert_measures(
            golden_data.documents("anime"), data.fetch_log(), target
        )
        return collect_tuples(measures_df.filter("id = 1"), "users_listed", "action")

    assert run_upsert(seq=1, second=50, users=7) == [(7, "updated")]
    assert run_upsert(seq=1, second=50, users=7) == [(7, "updated")]
    assert run_upsert(seq=2, second=10, users=8) == [(7, "updated")]
    assert run_upsert(seq=3, second=60, users=7) == [(7, "unchanged")]


def test_restarted_refresh_skips_completed_stages(spark, crawl, target):
    response = make_response(1, 9, members={"genres": [{"name": "Action"}], "mean": 8})
    refresh = Refresh(
        crawl(anime_docs=[NEW_DOCUMENT], fetch_log=[response]), target, run_id="nightly"
    )
    with pytest.raises(FileNotFoundError):
        refresh.run(["load"])
    with stopped_at_publish(lambda snapshot: snapshot.folder.endswith("report")):
        refresh.run()
    refresh.run()

    outputs = ("collections/anime", "collections/manga", "catalog", "report")
    assert [Snapshot(spark, f"{target}/{name}").version for name in outputs] == [1] * 4
    assert collect_sorted_tuples(refresh.genre_report()) == [
        ("anime", "Action", 2, 1, 1, 8.0),
        ("anime", "Alchemy", 1, 0, 0, None),
    ]


def test_every_list_entry_is_loaded_or_quarantined(crawl, target):
    genres = [{"name": "Drama"}, {"name": None}, None, {"name": "Drama"}, {"name": ""}]
    studios = [(1, "Bee"), (1, "Ant"), (None, "Nobody"), (2, None)]
    array_fields = {
        "genres": genres,
        "studios": [{"id": n, "name": name} for n, name in studios],
    }
    data = crawl(anime_docs=[{"seq": 1, "id": 7, **array_fields}])
    loaded = load.rebuild_catalog(data.documents(), target)
    assert collect_sorted_tuples(loaded.table("genre"), "name") == [("",), ("Drama",)]
    assert collect_sorted_tuples(loaded.table("studio")) == [(1, "Ant"), (2, None)]
    assert collect_sorted_tuples(
        loaded.table("quarantine"), "field", "position", "reason", "value"
    ) == [
        ("genres", 2, "genre_without_name", None),
        ("genres", 3, "genre_without_name", None),
        ("genres", 4, "repeated_genre", "Drama"),
        ("studios", 1, "discarded_studio_name", "1 Bee"),
        ("studios", 2, "repeated_studio", "1 Ant"),
        ("studios", 3, "studio_without_id", "Nobody"),
    ]


def test_catalog_diff_ignores_reassigned_surrogate_keys(crawl, target):
    def make_anime(title_id: int, genre: str, studio: tuple, **fields) -> dict:
        array_fields = {
            "genres": [{"name": genre}],
            "studios": [dict(zip(("id", "name"), studio))],
        }
        return {"seq": title_id, "id": title_id, **array_fields, **fields}

    before = [
        make_anime(5, "Drama", (1, "Bee")),
        make_anime(6, "Noir", (2, "Old"), rank=3, synopsis=""),
    ]
    after = [
        make_anime(4, "Action", (1, "Bee")),
        before[0],
        make_anime(6, "Drama", (2, "New"), title=""),
    ]
    old = DocumentCatalog(
        crawl(anime_docs=before, manga_docs=[{"seq": 1, "id": 5}]).documents()
    )
    new = DocumentCatalog(crawl(anime_docs=after).documents())
    assert collect_sorted_tuples(write_catalog_changes(old, new, target)) == [
        ("anime", 4, None, "added", None),
        ("anime", 6, None, "changed", "original_title,synopsis"),
        ("anime_genre", 4, "Action", "added", None),
        ("anime_genre", 6, "Drama", "added", None),
        ("anime_genre", 6, "Noir", "removed", None),
        ("anime_statistics", 4, None, "added", None),
        ("anime_statistics", 6, None, "changed", "rank"),
        ("anime_studio", 4, "1", "added", None),
        ("genre", None, "Action", "added", None),
        ("genre", None, "Noir", "removed", None),
        ("manga", 5, None, "removed", None),
        ("manga_statistics", 5, None, "removed", None),
        ("studio", None, "2", "changed", "name"),
    ]
