"""Test the physical plan properties that queries need to scale to large datasets."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from reelshelf.catalog.tables import DocumentCatalog
from reelshelf.crawl import jobs, listings, merge, responses
from reelshelf.crawl.store import CrawlStore
from reelshelf.plans import reports
from reelshelf.sources.crawl_folder import CrawlFolder
from tests.support.sessions import MULTI_PARTITION_CONF, settings

# Lower the AQE thresholds so that a few thousand rows with the same key count as skew.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch):
    """Capture every DataFrame written, including outputs and intermediate tables."""
    dfs = []

    def spy_on(write):
        return lambda writer, *args, **options: (
            dfs.append(writer._df) or write(writer, *args, **options)
        )

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return dfs


def find_body_shuffles(dfs) -> list[str]:
    """Return the plan subtree of each shuffle that includes the `body` column."""
    shuffles = []
    for df in dfs:
        nodes = [df._jdf.queryExecution().executedPlan()]
        for node in nodes:
            if node.nodeName() == "AdaptiveSparkPlan":
                nodes.append(node.executedPlan())
            if node.nodeName() == "Exchange" and "body" in node.schema().fieldNames():
                shuffles.append(node.toString())
            nodes += map(node.children().apply, range(node.children().size()))
    return shuffles


def test_top_k_prunes_columns_and_limits_before_single_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(reports.most_listed_anime(spark, sample_dir))
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "TakeOrderedAndProject" in after_shuffle
    assert re.search(r"WindowGroupLimit .*Partial", before_shuffle)
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<seq:bigint,id:bigint,title:string,"
        "alternative_titles:struct<en:string,ja:string>,num_list_users:int>"
    ]


def test_body_is_parsed_once_after_status_filter(golden_data, plan_of):
    plan = plan_of(
        responses.get_hits(golden_data.fetch_log(), ["title", "mean"]).filter(
            "mean > 5"
        )
    )
    assert plan.count("from_json") == 1
    assert "EqualTo(status_code,200)" in plan


def test_loading_title_table_does_not_shuffle(golden_data, plan_of):
    plan = plan_of(DocumentCatalog(golden_data.documents()).table("anime"))
    assert not re.search(r"\bExchange", plan)


def test_merge_shuffles_documents_once(golden_data, plan_of):
    plan = plan_of(
        merge.merge_collections(
            golden_data.documents("anime"), golden_data.staged("anime")
        )
    )
    assert re.findall(r"\bExchange (\w+)", plan) == ["rangepartitioning"]


def test_hot_key_uses_skew_join_when_broadcast_is_disabled(spark, plan_of):
    documents_df = spark.range(30_000, numPartitions=8).selectExpr(
        "'anime' AS kind", "if(id % 2 = 0, 7, id) AS id", "id AS seq"
    )
    with settings(spark, MULTI_PARTITION_CONF | LOW_SKEW_THRESHOLD_CONF):
        titles_df = merge.deduplicate_full_documents(documents_df)
        assert len(titles_df.collect()) == 15_000
        assert "skew=true" in plan_of(titles_df)


def test_routing_shuffles_only_duplicate_responses(spark, messy_dir, written, target):
    responses.write_responses_by_outcome(
        CrawlFolder(spark, messy_dir).fetch_log(), target
    )
    (shuffle,) = find_body_shuffles(written)
    assert re.search(r"BroadcastHashJoin .*LeftSemi", shuffle)


def test_stage_gaps_shuffles_only_bodies_of_unknown_ids(
    spark, messy_dir, written, target
):
    data = CrawlFolder(spark, messy_dir)
    jobs.stage_gaps(CrawlStore(spark, target, "anime", data.state()), data.fetch_log())
    (shuffle,) = find_body_shuffles(written)
    assert re.search(r"(?s)from_json.*BroadcastHashJoin", shuffle)


def test_listing_pages_are_shuffled_once(spark, messy_dir, written, target):
    listings.write_listings(CrawlFolder(spark, messy_dir).listing_pages(), target)
    assert len(find_body_shuffles(written)) == 1
    assert not any("body" in df.columns for df in written)


@pytest.mark.parametrize(
    "query",
    [
        *(reports.top_studios, reports.score_ranking, reports.genre_pairs),
        *(
            reports.anime_genre_counts,
            reports.approx_similar_anime,
            reports.franchise_groups,
        ),
    ],
)
def test_plans_avoid_cross_joins_python_udfs_and_single_partition_sorts(
    spark, golden_data, plan_of, written, query
):
    written.append(query(spark, golden_data.folder))
    for plan in map(plan_of, written):
        assert not re.search(
            r"Cartesian|NestedLoop|Python|Sort .*\n.*Exchange SingleP", plan
        )
