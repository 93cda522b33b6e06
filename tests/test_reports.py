"""Test the catalog and its reports against hand-computed results, regardless of table storage."""

import pytest
from reelshelf.catalog.load import rebuild_catalog
from reelshelf.reports import standard
from tests.support.comparison import values
from tests.support.tables import read_rows_in_file_order


@pytest.fixture(scope="module")
def published(golden_data, tmp_path_factory):
    return rebuild_catalog(
        golden_data.documents(), str(tmp_path_factory.mktemp("catalog"))
    )


def test_write_reports_sorts_rows_and_overwrites_previous_output(
    published, target, spread_out
):
    standard.write_reports(published, target)
    snapshot = standard.write_reports(published, target, k=2)
    assert len(snapshot.tables()) == 16
    assert [
        row["anime_id"]
        for row in read_rows_in_file_order(snapshot, "most_listed_anime")
    ] == [5, 1]
    studios = read_rows_in_file_order(snapshot, "studio_anime_counts")
    assert [row["studio_id"] for row in studios] == [10, 20, 30, 40]
