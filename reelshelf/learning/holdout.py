"""Train/test splitting for evaluating a model against a baseline."""

import logging
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelshelf.sources.snapshots import Snapshot

logger = logging.getLogger(__name__)

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2
_NUM_BINS = 4096


def role(
    df: DataFrame, key_cols: Sequence[str], is_labeled: Column, unlabeled_role: str
) -> Column:
    """Assign labeled rows to `train` or `test`, and unlabeled rows to `unlabeled_role`.

    The split uses a hash of `key_cols`, so it is deterministic and independent of label values.
    The cutoff comes from the hash histogram, so even small tables hold out about `TEST_FRACTION`.
    """
    hash_bin = F.pmod(F.xxhash64(*key_cols), F.lit(_NUM_BINS))
    histogram = sorted(df.filter(is_labeled).groupBy(hash_bin).count().collect())
    bin_counts = [count for _, count in histogram]
    target_test_size = TEST_FRACTION * sum(bin_counts)
    test_bins = [
        row[0]
        for row, running_total in zip(histogram, accumulate(bin_counts))
        if running_total <= target_test_size
    ]
    is_test = hash_bin <= max(test_bins, default=-1)
    return F.when(~is_labeled, unlabeled_role).when(is_test, TEST).otherwise(TRAIN)


def has_role(name: str) -> Column:
    return F.col("role") == name


def publish_with_evaluation(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output_path: str
) -> Snapshot:
    """Publish `predictions` with a one-row `evaluation` of the written data, and log the metrics."""
    snapshot = Snapshot(predictions.sparkSession, output_path)
    snapshot.write("predictions", predictions)
    snapshot.write("evaluation", evaluate(snapshot.read("predictions")))
    logger.info("%s: %s", output_path, snapshot.read("evaluation").first().asDict())
    return snapshot.publish()
