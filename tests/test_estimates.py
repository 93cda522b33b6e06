"""Test approximate queries against exact results computed in plain Python."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from reelshelf.crawl import traffic
from reelshelf.plans import catalog, crawl, reports
from reelshelf.schemas import KINDS
from tests.support.comparison import collect_tuples
from tests.support.tables import read_deduplicated_documents, get_genre_names, read_rows


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_distinct_requests(data_dir: str) -> list[tuple]:
    """Return (day, kind, id) for each request, deduplicated by seq."""
    requests_by_seq = {row["seq"]: row for row in read_rows(data_dir, "fetch_log")}
    return [
        (row["fetched_at"].date(), row["kind"], row["id"])
        for row in requests_by_seq.values()
    ]


def test_crawl_reach(spark, data_dir):
    requests = set(read_distinct_requests(data_dir))
    actual = collect_tuples(crawl.approx_crawl_reach(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        {(kind, day) for day, kind, _ in requests}
    )
    for kind, day, daily, cumulative in actual:
        daily_ids = {title_id for d, k, title_id in requests if k == kind and d == day}
        cumulative_ids = {
            title_id for d, k, title_id in requests if k == kind and d <= day
        }
        assert [daily, cumulative] == pytest.approx(
            [len(daily_ids), len(cumulative_ids)], rel=0.05, abs=2
        )


def test_crawl_reach_at_high_cardinality(spark):
    log_df = spark.range(600_000).selectExpr(
        "'anime' AS kind",
        "id % 400000 AS id",
        "timestamp_seconds(id div 300000 * 86400) AS fetched_at",
    )
    actual = collect_tuples(
        traffic.estimate_daily_distinct_ids(log_df).orderBy("day"),
        "daily_ids",
        "cumulative_ids",
    )
    assert [*actual[0], *actual[1]] == pytest.approx(
        [300_000, 300_000, 300_000, 400_000], rel=0.03
    )


def test_hot_ids(spark, data_dir):
    counts = Counter(read_distinct_requests(data_dir))
    daily_totals = Counter(day for day, _, _ in counts.elements())
    actual = {
        row[:3]: row[3] for row in collect_tuples(crawl.approx_hot_ids(spark, data_dir))
    }

    def find_heavy_hitters(min_share: float) -> set[tuple]:
        return {
            (key, count)
            for key, count in counts.items()
            if count >= min_share * daily_totals[key[0]]
        }

    assert find_heavy_hitters(0.01) <= set(actual.items()) <= find_heavy_hitters(0.008)


def test_audience_quantiles(spark, data_dir):
    audience_sizes = defaultdict(list)
    for kind in KINDS:
        for document in read_deduplicated_documents(data_dir, kind).values():
            for genre in (
                get_genre_names(document)
                if document["num_list_users"] is not None
                else ()
            ):
                audience_sizes[kind, genre].append(document["num_list_users"])
    actual = collect_tuples(reports.approx_audience_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(group) for key, group in audience_sizes.items()
    }
    for kind, genre, count, *estimates in actual:
        sorted_sizes = sorted(audience_sizes[kind, genre])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in sorted_sizes[max(min_rank, 1) - 1 : max_rank]


def test_similar_anime(spark, data_dir):
    genres_by_id = {
        title_id: get_genre_names(document)
        for title_id, document in read_deduplicated_documents(data_dir, "anime").items()
    }
    expected = {}
    for title_id, genres in genres_by_id.items():
        jaccard_scores = [
            len(genres & other_genres) / len(genres | other_genres)
            for other_id, other_genres in genres_by_id.items()
            if other_id != title_id and genres & other_genres
        ]
        expected |= {
            (title_id, rank): score
            for rank, score in enumerate(sorted(jaccard_scores)[:-6:-1], start=1)
        }
    actual = collect_tuples(reports.approx_similar_anime(spark, data_dir))
    assert {(title_id, rank): score for title_id, rank, _, score in actual} == expected


def test_free_text_parser_agrees_on_all_strictly_parsed_dates(spark, data_dir):
    columns = ("kind", "seq", "field", "parsed_date")
    strict_dates = {
        row[:3]: row[3]
        for row in collect_tuples(catalog.date_repairs(spark, data_dir), *columns)
    }
    document_dates_df = catalog.free_text_dates(spark, data_dir).filter(
        "source != 'title_dates'"
    )
    free_text_dates = {
        row[:3]: row[3] for row in collect_tuples(document_dates_df, *columns)
    }
    assert {
        key: day and free_text_dates[key] for key, day in strict_dates.items()
    } == strict_dates


def test_conflicting_title_dates_are_resolved_by_vote(spark, crawl):
    texts = [
        "soon",
        "Spring 1999",
        "1999",
        "3 April 1999",
        "'99",
        "030499",
        "4 April 1999",
    ]
    entries = [
        {"seq": n, "kind": "anime", "id": 1, "start_date": t}
        for n, t in enumerate(texts)
    ]
    data = crawl(
        title_dates=[*entries, {"seq": 9, "kind": "manga", "id": 1, "end_date": "?"}]
    )
    assert sorted(collect_tuples(catalog.agreed_title_dates(spark, data.folder))) == [
        ("anime", 1, "start_date", date(1999, 4, 3), "day", 2, 7, 1),
        ("manga", 1, "end_date", None, None, 0, 1, 1),
    ]
