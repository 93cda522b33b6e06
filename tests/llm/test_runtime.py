import subprocess
import sys
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F

from reelshelf.llm import key_filter, runtime
from reelshelf.llm.key_filter import KeyFilter
from reelshelf.llm.piece_lattice import PieceTrie


def test_hot_key_is_split_into_small_tiles_covering_each_pair_once(spark):
    left_df = spark.range(60).selectExpr("id", "if(id < 55, 0, id) AS key")
    right_df = spark.range(90).selectExpr("id", "if(id < 88, 0, 56) AS key")
    tiles = defaultdict(lambda: ([], []))
    for row in runtime.assign_tiles(
        left_df, right_df, ["key"], "id", F.lit(0.1)
    ).collect():
        tiles[row.key, row.tile][not row.is_left].append(row.id)
    pair_counts = Counter(pair for sides in tiles.values() for pair in product(*sides))
    assert pair_counts == Counter([*product(range(55), range(88)), (56, 88), (56, 89)])
    assert max(len(side) for sides in tiles.values() for side in sides) <= 20


def test_broadcasts_only_when_row_count_is_within_threshold(spark):
    df = spark.range(3)
    assert runtime.broadcast_if_small(df, runtime.BROADCAST_ROWS + 1) is df
    assert runtime.broadcast_if_small(df, runtime.BROADCAST_ROWS) is not df


def test_broadcast_object_unpickles_without_package_installed(spark):
    broadcast_trie = runtime.broadcast_with_code(spark, PieceTrie([b"a", b"ab"]))
    script = "import pickle, sys; sys.modules['reelshelf'] = None; "
    script += "print(pickle.load(open(sys.argv[1], 'rb')).size)"
    assert (
        subprocess.check_output([sys.executable, "-c", script, broadcast_trie._path])
        == b"2\n"
    )


def test_shuffle_join_salts_hot_key_across_partitions(spark, spread_out, monkeypatch):
    monkeypatch.setattr(runtime, "_ROWS_PER_SALT", 50)
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2000, 0, id % 50) AS key")
    lookup_df = spark.range(40).toDF("key")
    joined_df = runtime.skew_safe_join(
        skewed_df, lookup_df, runtime.BROADCAST_ROWS + 1, "key", "id"
    )
    rows = joined_df.selectExpr("id", "spark_partition_id() AS task").collect()
    assert sorted(row.id for row in rows) == [
        n for n in range(3000) if n < 2000 or n % 50 < 40
    ]
    assert max(Counter(row.task for row in rows).values()) < 1200


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    def count_matches(num_keys: int) -> tuple[int, int]:
        membership_filter = KeyFilter.of(
            spark.range(num_keys), F.xxhash64("id"), num_keys
        )
        matched_df = spark.range(200_000).filter(
            membership_filter.admits(F.xxhash64("id"))
        )
        return tuple(
            matched_df.selectExpr(
                f"count_if(id < {num_keys})", f"count_if(id >= {num_keys})"
            ).first()
        )

    true_positives, false_positives = count_matches(20_000)
    assert true_positives == 20_000 and false_positives < 200
    assert count_matches(0) == (0, 0)
    monkeypatch.setattr(key_filter, "MOST_WORDS", 100)
    assert count_matches(20_000)[0] == 20_000


def test_staging_preserves_session_config(spark):
    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    assert runtime.stage_and_measure(spark.range(0), "nothing", "sum(id)")[1] == 0
    assert spark.conf.get("spark.sql.parquet.compression.codec") == codec


def test_normalize_text_replaces_invalid_utf8(spark):
    texts_df = spark.sql("SELECT string(x'61ff62') AS text")
    assert texts_df.select(runtime.normalize_text()).first()[0] == "a\ufffdb"
