"""Update token counts incrementally after edits, without re-encoding entire texts.

Each text is split into leaves of whole pre-tokens, and a segment tree sums their character and
token counts. An edit locates the affected leaves, re-encodes them and updates their ancestors.

Leaves end only where two adjacent characters guarantee a token boundary. An edit therefore needs
just one character of context on each side, and counts always stay exact.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import add, itemgetter

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshelf.llm.key_filter import KeyFilter
from reelshelf.llm.runtime import (
    ddl_to_arrow_schema,
    make_batch_udf,
    stage_and_measure,
    normalize_text,
    use_small_batches,
)
from reelshelf.llm.vocabularies import read_ranks

# Pre-tokenizer regex of the public byte-level vocabularies, written to avoid backtracking.
PRE_TOKENIZER_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
LEAF_CHARS = 256

_TOKEN_BOUNDARY = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[,.，、。])")
# The tokenizer's regex engine can't scan a very long whitespace run to find its last character.
_SPACE = r"[^\S\x1c-\x1f]"
_BEFORE_LAST_SPACE = re.compile(rf"(?={_SPACE}(?!{_SPACE}|\Z))")
_EDIT_METRICS = ("n_edits", "token_change", "encoded_chars")
_SUMS_SCHEMA = """
    n_tokens long, char_sums array<int>, token_sums array<int>,
    n_edits long, token_change long, encoded_chars long
"""
_TREES_SCHEMA = f"doc_id long, text string, {_SUMS_SCHEMA}"
_CHARS_PER_BATCH = 1 << 20


def build_count_trees(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Build the segment tree state to persist for each row of `documents` (doc_id, text).

    The output has `doc_id`, `text`, `n_tokens`, the tree's `char_sums` and `token_sums`, and
    metrics for the latest update: `n_edits`, `token_change` and `encoded_chars`. Null text is
    treated as empty, and special token strings as ordinary text. Runtime is linear in text
    length. Other columns are ignored, and empty input produces empty output.
    """
    count_tokens = _make_token_counter(documents.sparkSession, ranks_path)
    sums_schema = ddl_to_arrow_schema(_SUMS_SCHEMA)

    def build_tree(text: str) -> dict:
        tree = CountTree(count_tokens)
        tree.replace(0, 0, text)
        return tree.as_row(None, n_edits=0)

    def build_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(build_tree, texts.to_pylist()), pa.struct(sums_schema))

    texts = documents.select(
        F.col("doc_id").cast("long"), normalize_text().alias("text")
    )
    trees = texts.withColumn(
        "tree",
        make_batch_udf(documents.sparkSession, build_batch, _SUMS_SCHEMA)("text"),
    )
    return trees.select("doc_id", "text", "tree.*")


def apply_edits(trees: DataFrame, edits: DataFrame, ranks_path: str) -> DataFrame:
    """Apply `edits` (doc_id, seq, start, deleted, inserted) and return all `trees`.

    An edit replaces `deleted` characters at `start` with the text `inserted`. Offsets are
    zero-based code point positions in the text after earlier edits, clamped to its bounds. Edits
    are ordered by `seq` and then by their other columns, nulls first; duplicates apply once. A
    null `start` appends, a null `deleted` is 0 and a null `inserted` is empty. Edits with a null
    or unmatched `doc_id` are ignored, and trees that share an ID each receive all of its edits.

    A key filter on the edited IDs lets other trees skip the shuffle and the Python UDF. Edits
    are streamed, so a document's edits never have to fit in memory at once.
    """
    order_cols = ["seq", "start", "deleted", "inserted"]
    changes = edits.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), *order_cols
    )
    changes = changes.withColumn("inserted", normalize_text("inserted"))
    changes, n_changes = stage_and_measure(changes, "edits")
    key = F.xxhash64("doc_id")
    may_change = KeyFilter.of(changes, key, n_changes).admits(key)
    trees_and_edits = (
        trees.filter(may_change)
        .select("doc_id", "text", "char_sums", "token_sums")
        .unionByName(changes, allowMissingColumns=True)
        .repartition(F.coalesce("doc_id", F.xxhash64("text")))
        .sortWithinPartitions("doc_id", F.col("inserted").isNotNull(), *order_cols)
    )
    count_tokens = _make_token_counter(trees.sparkSession, ranks_path)
    schema = ddl_to_arrow_schema(_TREES_SCHEMA)

    def apply_partition_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for doc_id, doc_rows in groupby(rows, itemgetter("doc_id")):
            doc_trees, n_edits, previous_edit = [], 0, None
            for row in doc_rows:
                if row["inserted"] is None:
                    sums = row["char_sums"], row["token_sums"]
                    doc_trees.append(CountTree(count_tokens, row["text"], *sums))
                    if doc_id is None:
                        yield doc_trees.pop().as_row(doc_id, n_edits)
                elif row != previous_edit:
                    n_edits, previous_edit = n_edits + 1, row
                    for tree in doc_trees:
                        tree.replace(row["start"], row["deleted"] or 0, row["inserted"])
            yield from (tree.as_row(doc_id, n_edits) for tree in doc_trees)

    use_small_batches(trees.sparkSession)
    edited_df = trees_and_edits.mapInArrow(
        lambda batches: _to_record_batches(apply_partition_edits(batches), schema),
        _TREES_SCHEMA,
    )
    unchanged_df = trees.filter(~may_change).withColumns(
        dict.fromkeys(_EDIT_METRICS, F.lit(0))
    )
    return edited_df.union(unchanged_df.select(edited_df.columns))


class CountTree:
    """Segment tree of a text's character and token counts.

    Node 1 is the root, and node n has children 2n and 2n + 1.
    """

    def __init__(
        self,
        count_tokens: Callable[[str], int],
        text: str = "",
        char_sums: Iterable[int] = (0, 0),
        token_sums: Iterable[int] = (0, 0),
    ):
        self.text, self._count = text, count_tokens
        self._chars = list(char_sums)
        self._tokens = list(token_sums)
        self._tokens_before = self._tokens[1]
        self._encoded_chars = 0

    def replace(self, start: int | None, n_deleted: int, inserted: str) -> None:
        length = len(self.text)
        start = length if start is None else min(max(start, 0), length)
        end = min(start + max(n_deleted, 0), length)
        first_leaf, first_start = self._leaf_at(max(start - 1, 0))
        last_leaf, last_start = self._leaf_at(max(min(end, length - 1), 0))
        region = (
            self.text[first_start:start]
            + inserted
            + self.text[end : last_start + self._chars[last_leaf]]
        )
        self.text = self.text[:start] + inserted + self.text[end:]
        self._encoded_chars += len(region)

        # Let leaves grow to twice the target size before adding more to the tree.
        n_slots = last_leaf - first_leaf + 1
        chars_per_leaf = len(region) // n_slots + 1
        leaves = _split_into_leaves(
            region, chars_per_leaf if chars_per_leaf <= 2 * LEAF_CHARS else LEAF_CHARS
        )
        _set_leaves(self._chars, first_leaf, last_leaf, list(map(len, leaves)))
        _set_leaves(self._tokens, first_leaf, last_leaf, list(map(self._count, leaves)))

    def as_row(self, doc_id: int | None, n_edits: int) -> dict:
        return {
            "doc_id": doc_id,
            "text": self.text,
            "n_tokens": self._tokens[1],
            "char_sums": self._chars,
            "token_sums": self._tokens,
            "n_edits": n_edits,
            "token_change": self._tokens[1] - self._tokens_before,
            "encoded_chars": self._encoded_chars,
        }

    def _leaf_at(self, offset: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at `offset`."""
        node, start = 1, 0
        while 2 * node < len(self._chars):
            node *= 2
            if offset >= start + self._chars[node]:
                node, start = node + 1, start + self._chars[node]
        return node, start


def _set_leaves(sums: list[int], first: int, last: int, values: list[int]) -> None:
    """Replace leaves `first` through `last` with `values` and recompute their ancestors' sums."""
    free_slots = last - first + 1 - len(values)
    if free_slots >= 0:
        sums[first : last + 1] = values + [0] * free_slots
    else:
        leaves = list(
            filter(None, sums[len(sums) // 2 : first] + values + sums[last + 1 :])
        )
        width = 1 << (len(leaves) - 1).bit_length()
        sums[:] = [0] * width + leaves + [0] * (width - len(leaves))
        first, last = width, 2 * width - 1
    while first > 1:
        first, last = first // 2, last // 2
        children = sums[2 * first : 2 * last + 2]
        sums[first : last + 1] = map(add, children[::2], children[1::2])


def _split_into_leaves(text: str, min_chars: int) -> list[str]:
    """Split `text` into leaves at the first guaranteed token boundary after `min_chars` characters.

    The last leaf holds the remainder and may be shorter.
    """
    leaves, start = [], 0
    while start < len(text):
        boundary = _TOKEN_BOUNDARY.search(text, start + min_chars)
        end = boundary.start() if boundary else len(text)
        leaves.append(text[start:end])
        start = end
    return leaves


def _make_token_counter(spark: SparkSession, ranks_path: str) -> Callable[[str], int]:
    encoding = spark.sparkContext.broadcast(
        tiktoken.Encoding(
            "ranks",
            pat_str=PRE_TOKENIZER_PATTERN,
            mergeable_ranks=read_ranks(ranks_path),
            special_tokens={},
        )
    )

    def count_tokens(leaf: str) -> int:
        encode = encoding.value.encode_ordinary
        if len(leaf) < 16 * LEAF_CHARS:
            return len(encode(leaf))
        return sum(len(encode(part)) for part in _BEFORE_LAST_SPACE.split(leaf))

    return count_tokens


def _to_record_batches(
    trees: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_chars = [], 0
    for tree in trees:
        batch.append(tree)
        batch_chars += len(tree["text"]) + LEAF_CHARS
        if batch_chars > _CHARS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_chars = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
