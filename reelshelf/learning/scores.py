"""Ridge regression for predicting an anime's mean score from its other fields."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.catalog.normalize import get_viewer_counter
from reelshelf.functions.lists import genre_names, studio_ids
from reelshelf.learning import holdout
from reelshelf.operators.skew import prepare_for_skew_join
from reelshelf.schemas import COUNTERS
from reelshelf.sources.scratch import materialize
from reelshelf.sources.snapshots import Snapshot

LOWEST_SCORE, HIGHEST_SCORE = 1.0, 10.0

_CATEGORICAL_FIELDS = ("media_type", "source", "rating", "status", "nsfw")
_NUMERIC_FIELDS = (
    "num_list_users",
    "num_scoring_users",
    "num_episodes",
    "average_episode_duration",
)

# Genres and categories are hashed into this many buckets, few enough to solve in a single pass.
_NUM_HASH_BUCKETS = 1024

# Shrinkage pseudo-count: a genre or studio with this many anime keeps half its observed effect.
_PRIOR_STRENGTH = 3.0

_EFFECT_GROUPS_SQL = """concat(
    transform(studios, id -> named_struct('cause', 'studio=' || id, 'is_studio', true)),
    transform(labels, label -> named_struct('cause', label, 'is_studio', false))
)"""


def predict_scores(anime: DataFrame) -> DataFrame:
    """Return each anime's id, mean, `role` (train, test or unscored) and `predicted_mean`.

    The features are genres, categories, audience sizes and viewer shares. The mean and the rank
    derived from it are excluded to avoid target leakage. Each studio, genre and category then gets
    an effect equal to its shrunken mean residual, regardless of cardinality. This also separates
    categories that collide in a hash bucket. Values unseen in training get an effect of 0.
    """
    numeric_features = _build_numeric_features()
    features = materialize(
        anime.select(
            "id",
            "mean",
            studio_ids().alias("studios"),
            _build_categorical_features(numeric_features).alias("labels"),
            *[
                F.coalesce(value, F.lit(0.0)).alias(name)
                for name, value in numeric_features.items()
            ],
        ),
        "score-features",
    )
    role = holdout.role(features, ["id"], F.col("mean").isNotNull(), "unscored")
    ridge_predictions = _fit_predict_ridge(
        features.withColumn("role", role), list(numeric_features)
    )
    exploded_predictions = materialize(
        ridge_predictions.select(
            "id",
            "mean",
            "role",
            "prediction",
            F.inline_outer(F.expr(_EFFECT_GROUPS_SQL)),
        ),
        "score-estimates",
    )

    residual_sum = F.sum((F.col("mean") - F.col("prediction")).cast("decimal(18,9)"))
    effects = (
        exploded_predictions.filter(holdout.has_role(holdout.TRAIN))
        .groupBy("cause")
        .agg((residual_sum / (F.count("*") + _PRIOR_STRENGTH)).alias("effect"))
    )
    studio_effect = F.expr("nvl(avg(effect) FILTER (WHERE is_studio), 0)")
    category_effect = F.expr("nvl(sum(effect) FILTER (WHERE NOT is_studio), 0)")
    adjusted_score = F.round(F.max("prediction") + studio_effect + category_effect, 4)
    clamped_score = F.least(
        F.greatest(adjusted_score, F.lit(LOWEST_SCORE)), F.lit(HIGHEST_SCORE)
    )
    return (
        exploded_predictions.join(prepare_for_skew_join(effects), "cause", "left")
        .groupBy("id", "mean", "role")
        .agg(clamped_score.alias("predicted_mean"))
    )


def score_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the test RMSE of the model and of a training-mean baseline."""
    actual_score = F.col("mean").cast("double")
    train_mean = (
        predictions.filter(holdout.has_role(holdout.TRAIN))
        .agg(F.avg(actual_score))
        .scalar()
    )

    def compute_rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg((F.col(prediction_col) - actual_score) ** 2))

    test_predictions = predictions.filter(holdout.has_role(holdout.TEST)).withColumn(
        "baseline", train_mean
    )
    return test_predictions.agg(
        F.count("*").alias("test_rows"),
        compute_rmse("predicted_mean").alias("test_rmse"),
        compute_rmse("baseline").alias("baseline_rmse"),
    )


def write_score_predictions(anime: DataFrame, output_path: str) -> Snapshot:
    """Publish `predictions` together with their `evaluation`."""
    return holdout.publish_with_evaluation(
        predict_scores(anime), score_errors, output_path
    )


def _fit_predict_ridge(df: DataFrame, numeric_cols: list[str]) -> DataFrame:
    """Fit a ridge regression on the training rows and add a `prediction` to every row."""
    is_train = holdout.has_role(holdout.TRAIN)
    train_count, min_score, max_score = (
        df.filter(is_train).agg(F.count("*"), F.min("mean"), F.max("mean")).first()
    )
    if min_score == max_score:
        constant_score = (
            (LOWEST_SCORE + HIGHEST_SCORE) / 2
            if min_score is None
            else float(min_score)
        )
        return df.withColumn("prediction", F.lit(constant_score))
    buckets_sql = (
        f"transform(labels, label -> string(pmod(hash(label), {_NUM_HASH_BUCKETS})))"
    )
    df = df.withColumn("buckets", F.expr(buckets_sql))
    encoder = CountVectorizer(inputCol="buckets", outputCol="flags")
    assembler = VectorAssembler(
        inputCols=["flags", *numeric_cols], outputCol="features"
    )
    ridge = LinearRegression(
        labelCol="mean",
        regParam=_PRIOR_STRENGTH / train_count,
        standardization=False,
        solver="normal",
    )
    return (
        Pipeline(stages=[encoder, assembler, ridge])
        .fit(df.filter(is_train))
        .transform(df)
    )


def _build_numeric_features() -> dict[str, Column]:
    """Build the numeric features, null where missing. Heavy-tailed fields are log-transformed."""
    total_viewers = sum(get_viewer_counter(name).cast("long") for name in COUNTERS)
    return {
        **{
            f"log_{name}": F.log1p(F.when(F.col(name) >= 0, F.col(name)))
            for name in _NUMERIC_FIELDS
        },
        **{
            f"{name}_share": F.try_divide(get_viewer_counter(name), total_viewers)
            for name in COUNTERS
        },
    }


def _build_categorical_features(numeric_features: dict[str, Column]) -> Column:
    """Build an array of categorical tokens, with an indicator for each missing numeric feature."""

    def format_token(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}="), value)

    return F.array_compact(
        F.concat(
            F.transform(genre_names(), lambda name: format_token("genre", name)),
            F.array(*[format_token(name, F.col(name)) for name in _CATEGORICAL_FIELDS]),
            F.array(
                *[
                    F.when(value.isNull(), f"no {name}")
                    for name, value in numeric_features.items()
                ]
            ),
        )
    )
