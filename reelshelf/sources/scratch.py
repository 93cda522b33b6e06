"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names."""

import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelshelf.sources import files

_lock = threading.Lock()
_application_folders: dict[tuple[str, str], str] = {}
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Local mode defaults to the warehouse directory."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder and not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return folder or spark.conf.get("spark.sql.warehouse.dir")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared storage whose contents are kept until the application ends."""
    with _lock:
        parent = get_shared_folder(spark)
        key = (spark.sparkContext.applicationId, parent)
        if key not in _application_folders:
            _application_folders[key] = files.create_temporary_folder(
                spark, parent, "reelshelf"
            )
    return f"{_application_folders[key]}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    frame: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `frame` to a scratch table and return a DataFrame that reads from it.

    The table survives executor loss, truncates the lineage and has a known size. The size matters
    on the lookup side of a join: Spark broadcasts the table only if it is actually small, and
    otherwise shuffles both sides, the only plan in which adaptive query execution can split a
    skewed key.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    frame.write.options(**files.NO_SUCCESS_MARKER_OPTIONS).parquet(
        path, partitionBy=list(partition_by) or None
    )
    table = spark.read.schema(frame.schema).parquet(path)
    with _lock:
        _table_paths[table] = path
    return table


def materialize_and_measure(frame: DataFrame, label: str, measure: Column):
    """Materialize `frame` and return it with the aggregate `measure`, observed during the write."""
    observation = Observation()
    table = materialize(frame.observe(observation, measure.alias("measure")), label)
    return table, observation.get["measure"]


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that will not be read again.

    Applies only to the exact DataFrame objects returned by `materialize`; others are ignored.
    """
    for table in tables:
        with _lock:
            path = _table_paths.pop(table, None)
        if path:
            file_system, hadoop_path = files.resolve_hadoop_path(
                table.sparkSession, path
            )
            file_system.delete(hadoop_path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of a `with` block. Lost partitions are recomputed.

    Use this in long-running streams, where a scratch table per micro-batch would accumulate.
    """
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
