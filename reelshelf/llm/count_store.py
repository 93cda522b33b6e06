"""Persistent store of token-count trees, where an edit batch rewrites only edited documents."""

from pyspark.sql import DataFrame, SparkSession

from reelshelf.llm.key_filter import exclude_ids
from reelshelf.llm.runtime import stage
from reelshelf.llm.token_counts import apply_edits, build_count_trees
from reelshelf.sources.scratch import release_scratch_tables
from reelshelf.sources.snapshots import Snapshot


class CountStore:
    """A merge-on-read store: trees in the small `edited` table override those in `base`.

    Once `edited` holds more than `compaction_ratio` of all trees, both are compacted into a new
    base. Every change is published atomically, so an interrupted job can safely be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ranks_file: str,
        compaction_ratio: float = 0.2,
    ):
        self._spark, self._folder = spark, folder
        self._ranks_file = ranks_file
        self._fold_share = compaction_ratio

    def load(self, documents: DataFrame) -> None:
        """Overwrite the store with trees built from `documents` (doc_id, text)."""
        snapshot = Snapshot(self._spark, self._folder)
        _replace_base(snapshot, build_count_trees(documents, self._ranks_file))
        snapshot.publish(last_batch=None)

    def edit(self, edits: DataFrame, batch_id: int) -> None:
        """Apply `edits` with `apply_edits`, unless this or a later batch was already committed."""
        snapshot = Snapshot(self._spark, self._folder)
        previously_edited = snapshot.read("edited")
        last_batch_id = snapshot.notes["last_batch"]
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        updated_trees = apply_edits(
            _read_merged_trees(snapshot), edits, self._ranks_file
        )
        changed_trees = stage(updated_trees.filter("n_edits > 0"), "changed-trees")
        snapshot.write(
            "edited", exclude_ids(previously_edited, changed_trees).union(changed_trees)
        )
        if (
            snapshot.read("edited").count()
            > self._fold_share * snapshot.read("base").count()
        ):
            _replace_base(snapshot, _read_merged_trees(snapshot))
        snapshot.publish(last_batch=batch_id)
        release_scratch_tables(changed_trees)

    def trees(self) -> DataFrame:
        """Return all current trees, each with the metrics from its most recent update."""
        return _read_merged_trees(Snapshot(self._spark, self._folder))


def _read_merged_trees(snapshot: Snapshot) -> DataFrame:
    edited = snapshot.read("edited")
    return exclude_ids(snapshot.read("base"), edited).union(edited)


def _replace_base(snapshot: Snapshot, trees: DataFrame) -> None:
    snapshot.write("base", trees)
    snapshot.truncate("edited", trees.schema)
