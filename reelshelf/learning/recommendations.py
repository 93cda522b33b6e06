"""Item-to-item recommendations for every title, including cold-start titles with no votes.

The model is a two-step choice: a user picks one of the title's topics, then a title for that topic.
Topics are the listed genres, the genre predicted from the synopsis, and a catch-all topic that
gives every title some candidates. P(title | topic) is estimated from the votes on all titles with
that topic, and smoothed towards the title's popularity (`appeal`) if it has the topic itself.
Each candidate is scored by its most probable route, whose topic also explains the recommendation.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.functions.lists import genre_names, coalesce_to_empty
from reelshelf.learning import holdout
from reelshelf.learning.genres import tokenize_synopsis, train_genre_model
from reelshelf.operators.frames import union_all
from reelshelf.operators.ordered import add_running_total
from reelshelf.operators.ranking import top_per_group
from reelshelf.operators.skew import salted_join, prepare_for_skew_join
from reelshelf.schemas import TITLE_KEY
from reelshelf.session import run_concurrently, shuffle_partitions
from reelshelf.sources.scratch import materialize

# Weights of listed, predicted and catch-all topics, before normalizing to sum to 1 per title.
_LISTED_WEIGHT = 1.0
_SYNOPSIS_WEIGHT = 0.3
_ANYTHING_WEIGHT = 0.3

# Audience size equivalent to one incoming recommendation. Square-root scaled: 4x counts as two.
_AUDIENCE_PER_VOTE = 2500

# Weight of a title's overall popularity relative to the votes it received from one topic.
_APPEAL_WEIGHT = 2.0

_TOPIC_KEY = ["kind", "topic"]
_PAIR_KEY = [*TITLE_KEY, "recommended_id"]


def extract_recommendation_votes(titles: DataFrame) -> DataFrame:
    """Return user recommendations between catalog titles as (kind, id, recommended_id, strength)."""
    entries = titles.select(
        *TITLE_KEY, F.inline("recommendations").alias("recommended_id", "votes")
    )
    catalog_keys = prepare_for_skew_join(
        titles.select("kind", F.col("id").alias("recommended_id"))
    )
    return (
        entries.filter((F.col("votes") >= 1) & (F.col("id") != F.col("recommended_id")))
        .groupBy(*_PAIR_KEY)
        .agg(F.log2(F.max("votes") + 1.0).alias("strength"))
        .join(catalog_keys, catalog_keys.columns, "left_semi")
    )


def recommend(titles: DataFrame, votes: DataFrame, k: int = 10) -> DataFrame:
    """Return each title's top `k` recommendations of the same kind, excluding pairs in `votes`.

    Columns: kind, id, position, recommended_id, score, and `genre`, the source topic (null for the
    catch-all). The top `k` is exact for the model: each topic's ranking is read deep enough to
    allow for excluding the title itself and its existing recommendations.
    """
    features, votes = run_concurrently(
        titles.sparkSession,
        [
            partial(_extract_title_features, titles),
            partial(materialize, votes, "votes"),
        ],
    )
    profiles = _build_title_profiles(features, votes)
    search_depth = (F.array_size("given") + 1 + k).alias("reach")
    title_topics = profiles.select(
        *TITLE_KEY, "appeal", search_depth, F.inline("topics")
    )
    routes = _build_candidate_routes(title_topics, votes, page_size=k + 1)

    candidate_ids = F.col("routes.recommended_id")
    top_k_ids = F.slice(
        F.array_except(candidate_ids, F.array_append("given", F.col("id"))), 1, k
    )
    best_route = F.get(
        "routes", F.array_position(candidate_ids, F.col("col")).cast("int") - 1
    )
    return (
        routes.join(profiles, TITLE_KEY)
        .select("*", F.posexplode(top_k_ids))
        .select(
            *TITLE_KEY, (F.col("pos") + 1).alias("position"), best_route.alias("route")
        )
        .select(
            *TITLE_KEY, "position", "route.recommended_id", "route.score", "route.genre"
        )
    )


def compute_holdout_hit_rates(titles: DataFrame, k: int = 10) -> DataFrame:
    """Compute the fraction of held-out votes that `recommend` retrieves, per kind.

    The popularity baseline always suggests the `k` most frequently recommended titles.
    """
    votes = materialize(extract_recommendation_votes(titles), "all-votes")
    votes = votes.withColumn(
        "role", holdout.role(votes, _PAIR_KEY, F.lit(True), holdout.TRAIN)
    )
    train, test = (
        votes.filter(holdout.has_role(role)) for role in (holdout.TRAIN, holdout.TEST)
    )
    predictions = recommend(titles, train, k).select(
        *_PAIR_KEY, F.col("position").alias("found")
    )
    incoming_counts = train.groupBy("kind", "recommended_id").count()
    popular_titles = top_per_group(
        incoming_counts, ["kind"], [F.desc("count"), "recommended_id"], k, "popular"
    )
    return (
        test.join(predictions, _PAIR_KEY, "left")
        .join(
            materialize(popular_titles, "popular"), ["kind", "recommended_id"], "left"
        )
        .groupBy("kind")
        .agg(
            F.count("*").alias("test_votes"),
            (F.count("found") / F.count("*")).alias("hit_rate"),
            (F.count("popular") / F.count("*")).alias("baseline_hit_rate"),
        )
    )


def _extract_title_features(titles: DataFrame) -> DataFrame:
    """Return each title's audience size, genre `names` and synopsis-based `suggested_genre`."""
    synopses = materialize(
        titles.select(
            *TITLE_KEY,
            "num_list_users",
            genre_names().alias("names"),
            tokenize_synopsis().alias("words"),
        ),
        "synopses",
    )
    model = train_genre_model(
        synopses.filter("array_size(names) > 0 AND array_size(words) > 0")
    )
    return synopses.join(model.best_genres(synopses), TITLE_KEY, "left").drop("words")


def _build_title_profiles(features: DataFrame, votes: DataFrame) -> DataFrame:
    """Return each title's weighted `topics`, `appeal` and already recommended ids (`given`)."""
    # A title's votes all come from one document, so that document's size bounds the collected list.
    existing_recommendations = votes.groupBy(*TITLE_KEY).agg(
        F.collect_list("recommended_id").alias("given")
    )
    incoming_counts = votes.groupBy("kind", F.col("recommended_id").alias("id")).count()
    audience_score = F.sqrt(
        (F.greatest("num_list_users", F.lit(0)) + 1.0) / _AUDIENCE_PER_VOTE
    )
    profiles = (
        features.join(existing_recommendations, TITLE_KEY, "left")
        .join(incoming_counts, TITLE_KEY, "left")
        .select(
            *TITLE_KEY,
            _build_weighted_topics().alias("topics"),
            (F.coalesce("count", F.lit(0)) + audience_score).alias("appeal"),
            coalesce_to_empty(F.col("given")).alias("given"),
        )
    )
    return materialize(profiles, "profiles")


def _build_weighted_topics() -> Column:
    """Build a (topic, weight) array. Genres are wrapped in structs so that nulls match in joins."""
    suggested_genre = F.col("suggested_genre")
    total_weight = (
        F.array_size("names") * _LISTED_WEIGHT
        + suggested_genre.isNotNull().cast("int") * _SYNOPSIS_WEIGHT
        + _ANYTHING_WEIGHT
    )

    def to_weighted_topic(genre: Column) -> Column:
        weight = F.when(genre.isNull(), _ANYTHING_WEIGHT).otherwise(
            F.array_contains("names", genre).cast("int") * _LISTED_WEIGHT
            + genre.eqNullSafe(suggested_genre).cast("int") * _SYNOPSIS_WEIGHT
        )
        topic = F.struct(genre.alias("genre"))
        return F.struct(topic.alias("topic"), (weight / total_weight).alias("weight"))

    return F.transform(
        F.array_union("names", F.array(suggested_genre, F.lit(None))), to_weighted_topic
    )


def _build_candidate_routes(
    title_topics: DataFrame, votes: DataFrame, page_size: int
) -> DataFrame:
    """Build each title's `routes` to the top `reach` titles per topic, by descending score."""
    pages = F.sequence(F.lit(0), F.floor((F.col("reach") - 1) / page_size))
    routes = F.transform(
        "entries",
        lambda entry: F.struct(
            (F.col("weight") * entry["pull"] / F.col("total")).alias("score"),
            entry["recommended_id"].alias("recommended_id"),
            F.col("topic.genre").alias("genre"),
        ),
    )
    required_pages = title_topics.withColumn("page", F.explode(pages))
    rankings = _rank_titles_by_topic(title_topics, votes, page_size)
    # Every title joins to its topics' first pages. Later pages are less skewed and need fewer salts.
    num_salts = F.ceil(
        shuffle_partitions(votes.sparkSession) / (F.col("page") + 1)
    ).cast("int")
    return (
        salted_join(required_pages, rankings, [*_TOPIC_KEY, "page"], "id", num_salts)
        .groupBy(*TITLE_KEY)
        .agg(F.sort_array(F.flatten(F.collect_list(routes)), asc=False).alias("routes"))
    )


def _rank_titles_by_topic(
    title_topics: DataFrame, votes: DataFrame, page_size: int
) -> DataFrame:
    """Paginate each topic's titles by descending affinity (`pull`). Probability is `pull / total`."""
    vote_scores = title_topics.join(votes.hint("merge"), TITLE_KEY).select(
        *_TOPIC_KEY,
        "recommended_id",
        (F.col("weight") * F.col("strength")).alias("pull"),
    )
    popularity_scores = title_topics.select(
        *_TOPIC_KEY,
        F.col("id").alias("recommended_id"),
        (F.col("weight") * F.col("appeal") * _APPEAL_WEIGHT).alias("pull"),
    )
    # Decimal sums don't depend on summation order, which keeps the ranking deterministic.
    affinity = F.sum(F.col("pull").cast("decimal(24,9)")).alias("pull")
    affinities = (
        union_all([vote_scores, popularity_scores])
        .groupBy(*_TOPIC_KEY, "recommended_id")
        .agg(affinity)
    )
    sort_order = [F.desc("pull"), F.desc("recommended_id")]
    ranked = add_running_total(affinities, _TOPIC_KEY, sort_order, F.lit(1), "place")
    totals = ranked.groupBy(*_TOPIC_KEY).agg(
        F.sum("pull").cast("double").alias("total")
    )
    entry = F.struct("recommended_id", F.col("pull").cast("double").alias("pull"))
    pages = ranked.groupBy(
        *_TOPIC_KEY, F.floor(F.col("place") / page_size).alias("page")
    ).agg(F.collect_list(entry).alias("entries"))
    return materialize(
        pages.join(prepare_for_skew_join(totals), _TOPIC_KEY), "topic-rankings"
    )
