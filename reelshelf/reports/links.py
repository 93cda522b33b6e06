"""Reports on relationships between titles: adaptations, franchises, series and recommendations.

All take `titles`: documents with one row per (kind, id). Links to titles missing from the input
are ignored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelshelf.functions.lists import linked_titles, related_ids, title_keys
from reelshelf.operators.graphs import connected_components, nearest_sources, page_rank
from reelshelf.schemas import KINDS, TITLE_KEY
from reelshelf.sources.scratch import materialize

DAMPING = 0.85


def adaptation_scores(titles: DataFrame) -> DataFrame:
    """Compare the scores of anime-manga pairs where either lists the other as an adaptation."""
    cross_kind_links = _by_kind(
        anime=F.col("related_manga"), manga=F.col("related_anime")
    )
    scored = materialize(
        titles.select(
            *TITLE_KEY,
            "mean",
            related_ids(cross_kind_links, "adaptation").alias("partners"),
        ),
        "adaptations",
    )
    is_anime = F.col("kind") == "anime"
    listed_by = (
        F.when(F.every(is_anime), "anime")
        .when(F.some(is_anime), "both")
        .otherwise("manga")
    )
    pairs = (
        scored.withColumn("partner", F.explode("partners"))
        .groupBy(
            _by_kind(anime=F.col("id"), manga=F.col("partner")).alias("anime_id"),
            _by_kind(anime=F.col("partner"), manga=F.col("id")).alias("manga_id"),
        )
        .agg(listed_by.alias("listed_by"))
    )
    for kind in KINDS:
        means = scored.filter(F.col("kind") == kind).select("id", "mean")
        pairs = pairs.join(means.toDF(f"{kind}_id", f"{kind}_mean"), f"{kind}_id")
    difference = (F.col("anime_mean") - F.col("manga_mean")).alias("mean_difference")
    return pairs.select(
        "anime_id", "manga_id", "listed_by", "anime_mean", "manga_mean", difference
    )


def franchises(titles: DataFrame) -> DataFrame:
    """Assign each title a franchise: its connected component, keyed by the minimum (kind, id)."""
    nodes = _build_nodes(titles, linked_titles())
    components = connected_components(_build_edges(nodes))
    members = materialize(
        nodes.join(components, "node", "left").select(
            *TITLE_KEY, F.coalesce("component", "node").alias("component")
        ),
        "members",
    )
    component_stats = members.groupBy("component").agg(
        F.min(F.struct(*TITLE_KEY)).alias("first"), F.count("*").alias("franchise_size")
    )
    return members.join(materialize(component_stats, "franchises"), "component").select(
        *TITLE_KEY,
        F.col("first.kind").alias("franchise_kind"),
        F.col("first.id").alias("franchise_id"),
        "franchise_size",
    )


def sequel_order(titles: DataFrame) -> DataFrame:
    """Find each title's nearest root in the sequel graph (`start_id`) and its distance (`depth`).

    A root is a title with no prequel. Both columns are null in a cycle unreachable from any root.
    """
    same_kind_links = _by_kind(
        anime=F.col("related_anime"), manga=F.col("related_manga")
    )

    def get_links(relation: str) -> Column:
        keys = title_keys(F.col("kind"), related_ids(same_kind_links, relation))
        return F.transform(
            keys, lambda key: key.withField("is_sequel", F.lit(relation == "sequel"))
        )

    nodes = _build_nodes(titles, F.concat(get_links("sequel"), get_links("prequel")))
    is_sequel = F.col("is_sequel")
    edges = materialize(
        _build_edges(nodes)
        .select(
            F.when(is_sequel, F.col("src")).otherwise(F.col("dst")).alias("src"),
            F.when(is_sequel, F.col("dst")).otherwise(F.col("src")).alias("dst"),
        )
        .distinct(),
        "sequels",
    )
    sequel_nodes = edges.select(F.col("dst").alias("node")).distinct()
    roots = nodes.join(sequel_nodes, "node", "left_anti").select(
        "node", F.col("id").alias("label")
    )
    return nodes.join(nearest_sources(edges, roots), "node", "left").select(
        *TITLE_KEY,
        F.col("label").alias("start_id"),
        F.col("steps").cast("int").alias("depth"),
    )


def recommendation_rank(titles: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute PageRank within each kind, using recommendations as edges weighted by votes."""
    links = F.filter("recommendations", lambda link: link["num_recommendations"] >= 1)
    nodes = _build_nodes(
        titles, F.transform(links, lambda link: link.withField("kind", F.col("kind")))
    )
    # A title's outgoing edges all come from one document, so they fit in one partition.
    weights = (
        _build_edges(nodes)
        .repartition("src")
        .groupBy("src", "dst")
        .agg(F.max("num_recommendations").alias("weight"))
    )
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("src"))
    scores = page_rank(
        weights.select("src", "dst", share.alias("share")), DAMPING, tolerance
    )
    return nodes.join(scores, "node", "left").select(
        *TITLE_KEY, F.coalesce("score", F.lit(1 - DAMPING)).alias("score")
    )


def _by_kind(anime: Column, manga: Column) -> Column:
    return F.when(F.col("kind") == "anime", anime).otherwise(manga)


def _build_nodes(titles: DataFrame, links: Column) -> DataFrame:
    """Materialize title keys with their `links` and a `node` id that is unique across kinds.

    A link is a struct with the `kind` and `id` of its target.
    """
    node_id = F.monotonically_increasing_id().alias("node")
    return materialize(
        titles.select(*TITLE_KEY, node_id, links.alias("links")), "nodes"
    )


def _build_edges(nodes: DataFrame) -> DataFrame:
    """Resolve links to (src, dst) edges, keeping extra link fields and dropping self-loops."""
    links = nodes.select(F.col("node").alias("src"), F.inline("links"))
    resolved = links.join(
        nodes.select(*TITLE_KEY, F.col("node").alias("dst")), TITLE_KEY
    )
    return resolved.filter(F.col("src") != F.col("dst")).drop(*TITLE_KEY)
