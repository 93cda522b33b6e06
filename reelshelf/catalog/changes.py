"""Diff two catalogs, for example before and after a full refresh.

A refresh reassigns genre and statistics ids, so records are matched on their natural keys: title
id, genre name and studio id. Surrogate keys are never compared.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelshelf.catalog import model
from reelshelf.catalog.tables import Catalog
from reelshelf.operators.frames import union_all
from reelshelf.schemas import KINDS
from reelshelf.sources.snapshots import publish_table

_CHANGE_KEY = ["title_id", "linked_key"]


def diff_catalogs(old: Catalog, new: Catalog) -> DataFrame:
    """Return (table_name, title_id, linked_key, change, changed_columns) for each differing record.

    `linked_key` is a genre name or a studio id. Key columns that don't apply to a table are null.
    `change` is added, removed or changed. Changed records list their differing columns, sorted.
    """
    before = _get_comparable_records(old)
    after = _get_comparable_records(new)
    changes = union_all(
        _diff_table(before[name], after[name]).withColumn("table_name", F.lit(name))
        for name in before
    )
    return changes.select("table_name", *_CHANGE_KEY, "change", "changed_columns")


def write_catalog_changes(old: Catalog, new: Catalog, target: str) -> DataFrame:
    """Publish `diff_catalogs` as the `changes` table and return it. Neither catalog is modified."""
    return publish_table(diff_catalogs(old, new), target, "changes")


def _get_comparable_records(catalog: Catalog) -> dict[str, DataFrame]:
    """Map each table name to a DataFrame of its natural key and the columns to compare."""
    genres = catalog.table("genre").selectExpr("id AS genre_id", "name AS linked_key")
    tables = {
        "genre": genres.select("linked_key"),
        "studio": catalog.table("studio").selectExpr(
            "string(id) AS linked_key", "name"
        ),
        "anime_studio": catalog.table("anime_studio").selectExpr(
            "anime_id AS title_id", "string(studio_id) AS linked_key"
        ),
    }
    for kind in KINDS:
        # Synopses account for most of a catalog's size, so hash them before the shuffle.
        titles = catalog.flat_titles(kind).withColumn(
            "synopsis", F.sha2("synopsis", 256)
        )
        measures = catalog.titles(kind, *model.MEASURES)
        title_genres = catalog.table(f"{kind}_genre").join(genres, "genre_id")
        tables[kind] = titles.withColumnRenamed("id", "title_id")
        tables[f"{kind}_statistics"] = measures.withColumnRenamed("id", "title_id")
        tables[f"{kind}_genre"] = title_genres.selectExpr(
            f"{kind}_id AS title_id", "linked_key"
        )
    return tables


def _diff_table(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    join_keys = [name for name in _CHANGE_KEY if name in old_df.columns]
    value_columns = sorted(set(old_df.columns) - set(join_keys))
    record = F.struct(F.lit(True).alias("exists"), *value_columns)
    joined = old_df.select(*join_keys, record.alias("old")).join(
        new_df.select(*join_keys, record.alias("new")), join_keys, "full"
    )
    change_type = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    column_diffs = [
        F.expr(f"if(old.{name} <=> new.{name}, NULL, '{name}')")
        for name in value_columns
    ]
    changed_columns = F.when(
        F.col("change") == "changed", F.concat_ws(",", *column_diffs)
    )
    changes = joined.filter("NOT old <=> new").withColumn("change", F.expr(change_type))
    return changes.select(
        *join_keys, "change", changed_columns.alias("changed_columns")
    )
