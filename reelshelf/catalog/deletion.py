"""Delete rows from the catalog with ON DELETE CASCADE semantics."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshelf.catalog import integrity, model
from reelshelf.catalog.normalize import filter_by_kind
from reelshelf.catalog.tables import RETIRED_IDS, StoredCatalog
from reelshelf.schemas import KINDS
from reelshelf.session import run_concurrently
from reelshelf.sources.scratch import materialize


def cascade_delete(catalog: StoredCatalog, **ids_to_delete: DataFrame) -> StoredCatalog:
    """Delete the given `id`s from each named parent table, cascade to bridge tables, and publish.

    A bridge table's other parent is unaffected. Unknown and duplicate ids are ignored. Only the
    affected tables are rewritten.
    """
    if invalid_tables := set(ids_to_delete) - set(model.PARENT_TABLES):
        raise ValueError(
            f"can only delete from {model.PARENT_TABLES}, not from {sorted(invalid_tables)}"
        )
    snapshot = catalog.snapshot
    materialized_ids = run_concurrently(
        snapshot.spark,
        [
            partial(materialize, ids.select("id").distinct(), "doomed")
            for ids in ids_to_delete.values()
        ],
    )
    ids_by_parent = dict(zip(ids_to_delete, materialized_ids))
    last_ids = {
        name: catalog.last_id(name)
        for name in ids_to_delete
        if name in model.SURROGATE_KEY_TABLES
    }

    updated_tables = {}
    for name, spec in model.TABLES.items():
        for column, parent in (spec.foreign_keys or {"id": name}).items():
            if parent in ids_by_parent:
                df = updated_tables.get(name, catalog.table(name))
                remaining_df = df.join(
                    ids_by_parent[parent].toDF(column), column, "left_anti"
                )
                updated_tables[name] = remaining_df.select(*df.columns)
    snapshot.write_all(updated_tables)

    bridges = [name for name in model.BRIDGE_TABLES if name in snapshot]
    integrity.raise_on_violations(
        integrity.foreign_key_faults(catalog, bridges), "orphans would be left"
    )
    snapshot.publish(**{RETIRED_IDS: snapshot.notes.get(RETIRED_IDS, {}) | last_ids})
    return catalog


def delete_titles(
    spark: SparkSession, catalog_dir: str, titles: DataFrame
) -> StoredCatalog:
    """Delete the given (kind, id) titles from the catalog in `catalog_dir`."""
    catalog = StoredCatalog.open(spark, catalog_dir)
    return cascade_delete(
        catalog, **{kind: filter_by_kind(titles, kind) for kind in KINDS}
    )


def delete_genres(
    spark: SparkSession, catalog_dir: str, names: Sequence[str]
) -> StoredCatalog:
    """Delete genres by exact name from the catalog in `catalog_dir`."""
    catalog = StoredCatalog.open(spark, catalog_dir)
    return cascade_delete(
        catalog, genre=catalog.table("genre").filter(F.col("name").isin(*names))
    )
