"""Genre prediction from the words in a title's synopsis.

The model is a table of keywords (`cues`). Each keyword maps to the genre whose probability it
increases most, weighted by that increase. Training and prediction use joins and aggregations, so
neither the vocabulary nor the genre list has to fit in memory. Common words predict no genre and
are filtered out, which also keeps the hottest join keys out of the model.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelshelf.functions.lists import genre_names
from reelshelf.learning import holdout
from reelshelf.schemas import TITLE_KEY
from reelshelf.sources.scratch import materialize
from reelshelf.sources.snapshots import Snapshot

# Minimum co-occurrence z-score and minimum increase in genre probability for a keyword.
_MIN_Z_SCORE = 3.0
_MIN_RISE = 0.1

# Minimum number of titles in which a keyword must co-occur with its genre.
_MIN_SUPPORT = 2

# Pseudo-count added to each word, distributed according to the overall genre frequencies.
_SMOOTHING = 3.0


@dataclass(frozen=True)
class GenreModel:
    """A keyword table, `cues` (word, genre, weight), with the `commonest` genre as a fallback."""

    cues: DataFrame
    commonest: str | None

    def best_genres(self, synopses: DataFrame) -> DataFrame:
        """Return the top `suggested_genre` for each (kind, id, words) row containing a keyword."""
        scores = (
            synopses.select(*TITLE_KEY, F.explode("words").alias("word"))
            .join(self.cues, "word")
            .groupBy(*TITLE_KEY, "genre")
            .agg(F.sum("weight").alias("score"))
        )
        top_genre = F.min(F.struct(-F.col("score"), "genre"))["genre"]
        return scores.groupBy(*TITLE_KEY).agg(top_genre.alias("suggested_genre"))


def tokenize_synopsis() -> Column:
    """Return the distinct lowercase words in a document's full synopsis."""
    words = F.regexp_extract_all(F.lower("synopsis"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_distinct(words)


def train_genre_model(labeled_titles: DataFrame) -> GenreModel:
    """Train a model on titles with `words` and genre `names` columns."""
    # Also count every title under a null genre to compute the totals in the same pass.
    title_genres = labeled_titles.withColumn(
        "genre", F.explode(F.concat("names", F.array(F.lit(None))))
    )
    genre_counts = materialize(
        title_genres.groupBy("genre").agg(F.count("*").alias("size")), "genre-sizes"
    )
    top_rows = genre_counts.orderBy(F.desc("size"), F.asc_nulls_first("genre")).take(2)
    title_count, most_common_genre = (
        (top_rows[0]["size"], top_rows[-1]["genre"]) if top_rows else (1, None)
    )

    expected_count = F.col("with_word") / title_count * F.col("size")
    excess_count = F.col("count") - expected_count
    probability_gain = excess_count / (F.col("with_word") + _SMOOTHING)
    # Store weights as integer thousandths so that sums don't depend on summation order.
    top_association = F.max(
        F.struct(F.floor(probability_gain * 1000).alias("weight"), "genre")
    ).alias("cue")
    keywords = (
        title_genres.select("genre", F.explode("words").alias("word"))
        .groupBy("word", "genre")
        .count()
        .filter(F.col("count") >= _MIN_SUPPORT)
        .withColumn("with_word", F.max("count").over(Window.partitionBy("word")))
        .join(genre_counts, "genre")
        .filter(
            (excess_count > _MIN_Z_SCORE * F.sqrt(expected_count))
            & (probability_gain >= _MIN_RISE)
        )
        .groupBy("word")
        .agg(top_association)
        .select("word", "cue.*")
    )
    return GenreModel(materialize(keywords, "genre-cues"), most_common_genre)


def suggest_genres(titles: DataFrame) -> DataFrame:
    """Predict a `suggested_genre` for every title with a synopsis, fitting on `train` rows only.

    The result also includes the title's `role` (train, test or unlabeled), its genre `names`, and
    `baseline_genre`, the most common genre in the training set.
    """
    synopses = materialize(
        titles.filter(F.col("synopsis") != "").select(
            *TITLE_KEY, genre_names().alias("names"), tokenize_synopsis().alias("words")
        ),
        "synopses",
    )
    is_labeled = F.array_size("names") > 0
    synopses = synopses.withColumn(
        "role", holdout.role(synopses, TITLE_KEY, is_labeled, "unlabeled")
    )
    model = train_genre_model(synopses.filter(holdout.has_role(holdout.TRAIN)))
    baseline = F.lit(model.commonest).cast("string")
    return synopses.join(model.best_genres(synopses), TITLE_KEY, "left").select(
        *TITLE_KEY,
        "names",
        "role",
        F.coalesce("suggested_genre", baseline).alias("suggested_genre"),
        baseline.alias("baseline_genre"),
    )


def suggestion_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with model and baseline test accuracy. Any listed genre counts as correct."""

    def compute_accuracy(prediction_col: str) -> Column:
        return F.avg(F.array_contains("names", F.col(prediction_col)).cast("double"))

    return suggestions.filter(holdout.has_role(holdout.TEST)).agg(
        F.count("*").alias("test_rows"),
        compute_accuracy("suggested_genre").alias("test_share"),
        compute_accuracy("baseline_genre").alias("baseline_share"),
    )


def write_genre_suggestions(titles: DataFrame, output_path: str) -> Snapshot:
    """Publish the suggestions as `predictions`, together with their `evaluation`."""
    return holdout.publish_with_evaluation(
        suggest_genres(titles), suggestion_accuracy, output_path
    )
