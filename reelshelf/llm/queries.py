"""Predefined corpus queries. Each takes a session and a data directory and returns a DataFrame.

The tables are `documents` (doc_id, text, lang), `benchmark` (item_id, text), `embeddings` (vec_id,
embedding, label), `conversations` (conv_id, turn, role, text) and `edits` (doc_id, seq, start,
deleted, inserted), each stored as `<name>.parquet`. Vocabularies are loaded from TOKENIZER_DIR.
The SQL next to a query is a DuckDB reference implementation that tests compare it against.
"""

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshelf.llm import (
    bpe,
    decontamination,
    fixity,
    jaccard,
    language_id,
    licenses,
    pair_index,
    pseudo_likelihood,
    quality_rules,
    token_counts,
    warc,
)
from reelshelf.llm.arrays import flatten_lists
from reelshelf.llm.prefix_trie import (
    PrefixTrie,
    build_conversation_paths,
    build_prefix_trie,
)
from reelshelf.llm.runtime import make_batch_udf, map_rows, stage
from reelshelf.llm.sharding import assign_shards
from reelshelf.llm.vector_dedup import find_near_duplicate_vectors
from reelshelf.llm.vocabularies import vocabulary_file

BPE_TOKENIZER = "byte_bpe_50k.json"
BPE_RANKS = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
TRAINING_SHARDS = 40


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text.

    The IDs are hashed as little-endian unsigned 32-bit integers.
    """

    def hash_ids(token_ids: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(token_ids)
        ids = ids.astype("<u4")
        return pa.array(
            [hashlib.sha256(ids[a:b]).hexdigest() for a, b in pairwise(offsets)]
        )

    tokenizer = vocabulary_file(BPE_TOKENIZER)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        make_batch_udf(spark, hash_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and report the best match for each."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contamination(documents, benchmark).drop("text")


# Only valid for writing systems that separate words with spaces.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, row_number() OVER () AS line, unnest(words) AS word,
        unnest(range(len(words))) AS position
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents)
), items AS (
    SELECT item_id, hash(words) AS item_key, ceil(least(len(words), 16) * 13 / 16)::INT AS needed,
        unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (
        SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
        FROM benchmark
    )
), agreeing AS (
    SELECT doc_id, line, item_id, item_key, position - place AS shift, needed,
        row_number() OVER beside AS n, lead(place, needed - 1) OVER beside - place < 16 AS opens
    FROM texts JOIN items USING (word)
    WINDOW beside AS (PARTITION BY line, item_id, item_key, position - place ORDER BY place)
), passages AS (
    SELECT doc_id, item_id, max(n) - min(n) + needed AS matched
    FROM agreeing WHERE opens GROUP BY doc_id, line, item_id, item_key, shift, needed
), verdicts AS (
    SELECT doc_id, count(DISTINCT [item_id]) AS n_items, max(matched) AS matched,
        first(item_id ORDER BY matched DESC, item_id NULLS FIRST) AS item_id
    FROM passages GROUP BY doc_id
)
SELECT documents.doc_id, n_items IS NOT NULL AS contaminated, coalesce(n_items, 0) AS n_items,
    coalesce(matched, 0) AS matched_words, item_id
FROM documents LEFT JOIN verdicts ON documents.doc_id IS NOT DISTINCT FROM verdicts.doc_id
"""


def is_held_out() -> Column:
    """Return a predicate for the one third of documents held out from language ID training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_language_id_model(documents: DataFrame) -> language_id.LanguageModel:
    """Fit a language identification model on the documents that are not held out."""
    train_df = documents.filter(~is_held_out())
    return language_id.fit_language_model(train_df, vocabulary_file(MULTILINGUAL_RANKS))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its probability and a held-out flag."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language_id.identify_languages(
        documents, fit_language_id_model(documents)
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate vectors within each label at a cosine similarity threshold of 0.98.

    Returns each vector's edges and connected component, along with the recall.
    """
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard >= 0.8 on five-word shingles."""
    return jaccard.find_similarity_components(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_TEXTS_SQL = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS line, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT line, unnest(
        [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, line, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (line) GROUP BY ALL
), shared AS (
    SELECT a.line AS src, b.line AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT src, dst FROM shared JOIN sizes a ON a.line = src JOIN sizes b ON b.line = dst
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)
), reached AS (
    SELECT line, doc_id AS other_id FROM texts
    UNION
    SELECT dst, other_id FROM reached JOIN links ON src = line
)
SELECT doc_id, n_shingles, min(other_id) AS component_id
FROM sizes JOIN reached USING (line) GROUP BY doc_id, line, n_shingles
"""


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards whose row counts differ by at most one.

    `law` names that balancing guarantee. `size` is the text's byte length plus 16 bytes of framing.
    `grown_shard` is null: with bounded loads, the key alone does not determine a document's shard
    after another shard is added.
    """
    text_bytes = F.col("text").cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.length(text_bytes), F.lit(0)).cast("long") + 16).alias("size"),
        F.crc32(F.coalesce(text_bytes, F.lit(b""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    assignments = assign_shards(manifest, "doc_id", TRAINING_SHARDS)
    return assignments.withColumn("grown_shard", F.lit(None).cast("int"))


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood under a masked model trained on all documents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = pseudo_likelihood.fit_masked_model(documents)
    return pseudo_likelihood.score_documents(documents, model).drop("text")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices found in each document.

    `n_base`, `first_word`, `last_word` and `base_labels` describe exact matches of the three base
    phrases. `labels` covers all matches, and `score` is the fraction of matching characters in the
    best match, or 0 if there is none. `notices` lists the matches with edit distances and spans.
    """

    def join_labels(notices_col: str) -> Column:
        return F.array_join(
            F.array_sort(F.array_distinct(F.col(notices_col)["label"])), ","
        )

    def is_exact_base_match(notice: Column) -> Column:
        return (notice["edits"] == 0) & notice["phrase"].isin(*licenses.BASE_NOTICES)

    similarities = F.transform(
        "notices", lambda n: 1 - n["edits"] / F.length(n["phrase"])
    )
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn("base", F.filter("notices", is_exact_base_match)).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        join_labels("base").alias("base_labels"),
        join_labels("notices").alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        "notices",
    )


def edited_token_counts(
    spark: SparkSession, data_dir: str, edits: DataFrame | None = None
) -> DataFrame:
    """Return each document's token count before and after `edits`, and the re-encoding cost."""
    ranks = vocabulary_file(BPE_RANKS)
    trees = token_counts.build_count_trees(
        read_table(spark, data_dir, "documents"), ranks
    )
    edits = read_table(spark, data_dir, "edits") if edits is None else edits
    return token_counts.apply_edits(trees, edits, ranks).selectExpr(
        "doc_id",
        "n_tokens - token_change AS n_tokens",
        "n_edits",
        "n_tokens AS n_tokens_edited",
        "encoded_chars AS reencoded_chars",
    )


def replica_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched or unreadable records in the `primary` and `replica` archive directories."""
    ranges = (
        warc.read_ranges(spark, f"{data_dir}/{site}") for site in ("primary", "replica")
    )
    return fixity.locate_corruption(*map(fixity.merkle_trees, ranges))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its members and the savings from sharing it."""
    paths = build_conversation_paths(read_table(spark, data_dir, "conversations"))
    return describe_trie(build_prefix_trie(paths))


def describe_trie(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a digest of the sorted, comma-joined IDs ending at each.

    A node's ID lists are hashed incrementally, so they never all need to be in memory at once.
    """

    def hash_terminal_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
        for node_key, node_rows in groupby(rows, itemgetter(0, 1)):
            digest = hashlib.sha256(next(node_rows)[2].encode())
            for *_, ids in node_rows:
                digest.update(f",{ids}".encode())
            yield *node_key, digest.hexdigest()

    key_cols = ["conv_id", "depth"]
    sorted_df = trie.endings.repartition(*key_cols).sortWithinPartitions(
        *key_cols, "ends"
    )
    ids_df = sorted_df.selectExpr(
        *key_cols, "array_join(CAST(ends AS array<string>), ',') AS ids"
    )
    digests = map_rows(
        ids_df, hash_terminal_ids, "conv_id long, depth long, ends_sha256 string"
    )
    return trie.nodes.join(digests, key_cols, "left").fillna(
        hashlib.sha256().hexdigest()
    )


# Must follow a `paths` CTE (conv_id, turns), where turns is a list of (role, text).
PREFIX_TRIE_SQL = """
, members AS (
    SELECT conv_id, depth, turns[1:depth] AS prefix, depth = len(turns) AS is_end
    FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM paths)
), nodes AS (
    SELECT prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
        (count(*) - 1) * coalesce(strlen(prefix[-1].text), 0) AS saved,
        string_agg(conv_id, ',' ORDER BY conv_id) FILTER (is_end) AS ends
    FROM members GROUP BY prefix, depth
), linked AS (
    SELECT node.*, count(child.depth) AS n_children
    FROM nodes node LEFT JOIN (FROM nodes WHERE depth > 0) child
        ON child.prefix[1:child.depth - 1] = node.prefix
    GROUP BY ALL
), subtrees AS (
    SELECT prefix[1:top] AS top_prefix, count_if(n_children = 0) AS n_leaves, sum(saved) AS saved
    FROM (SELECT *, unnest(range(depth + 1)) AS top FROM linked) GROUP BY ALL
)
SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs, n_children,
    n_leaves::BIGINT AS n_leaves, subtrees.saved::BIGINT AS saved_tokens,
    sha256(coalesce(node.ends, '')) AS ends_sha256
FROM linked node JOIN subtrees ON top_prefix = node.prefix
LEFT JOIN nodes parent
    ON parent.depth = node.depth - 1 AND parent.prefix = node.prefix[1:node.depth - 1]
"""
CONVERSATIONS_SQL = """
SELECT conv_id, list(
    {'role': coalesce(role, ''), 'text': coalesce(text, '')}
    ORDER BY turn NULLS FIRST, coalesce(role, ''), coalesce(text, '')
) AS turns
FROM conversations WHERE conv_id IS NOT NULL GROUP BY conv_id
"""
CONVERSATION_PREFIXES_SQL = f"WITH paths AS ({CONVERSATIONS_SQL}){PREFIX_TRIE_SQL}"


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score how typical its links are of the corpus.

    `groups_sha256` is the digest of the document's alignment groups, or empty if it has no tokens.
    """

    def hash_groups(groups: pa.Array) -> pa.Array:
        buffers = (text.as_buffer() for text in groups)
        return pa.array(
            [hashlib.sha256(buf).hexdigest() if buf else "" for buf in buffers]
        )

    documents = read_table(spark, data_dir, "documents")
    tokenizers = map(vocabulary_file, (BPE_TOKENIZER, PIECE_MODEL))
    index = pair_index.index_pairs(documents, *tokenizers, condense=hash_groups)
    scored = pair_index.score_documents(index, pair_index.count_pairs(index))
    count_cols = scored.drop("groups", "document_sum").columns
    return scored.selectExpr(*count_cols, "groups AS groups_sha256", "document_sum")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics and results under the first and latest policies.

    When a single rule causes a document's rejection, `n_rescued` is the number of rejected
    documents across the corpus that would be kept without that rule.
    """
    ledger = stage(
        quality_rules.build_rule_ledger(read_table(spark, data_dir, "documents")),
        "ledger",
    )
    ablations = quality_rules.compute_rule_ablations(ledger).withColumnRenamed(
        "rule", "decisive_rule"
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = ~quality_rules.POLICIES[1].keeps(F.col("failures"))
    return (
        quality_rules.apply_policy(ledger)
        .join(F.broadcast(ablations), "decisive_rule", "left")
        .select(
            "doc_id",
            *metric_cols,
            base_failed.alias("base_failed"),
            "kept",
            "failures",
            F.array_join("failed_rules", ",").alias("failed_rules"),
            "decisive_rule",
            "n_rescued",
        )
    )


DOCUMENT_QUALITY_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS line, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(content, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
), words AS (
    SELECT line, unnest(words) AS word, unnest(range(len(words))) AS n FROM texts
), runs AS (
    SELECT line, n, list(word) OVER (PARTITION BY line ORDER BY n ROWS 7 PRECEDING) AS run
    FROM words
), repeats AS (
    SELECT line, count(DISTINCT n - back) AS n_repeat_words
    FROM (FROM runs WHERE n >= 7 QUALIFY count(*) OVER (PARTITION BY line, run) > 1),
        range(8) steps(back)
    GROUP BY line
), top_words AS (
    SELECT line, max(times) AS n_top_word
    FROM (SELECT line, count(*) AS times FROM words GROUP BY line, word) GROUP BY line
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        len(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS repeated,
        [
            n_words < 20,
            100 * repeated > 30 * n_words,
            10 * n_symbols > n_words,
            2 * len([w FOR w IN words IF regexp_full_match(w, '\P{Ll}*\p{Lu}\P{Ll}*')]) > n_words,
            100 * n_dup_lines > 30 * len(lines),
            100 * coalesce(n_top_word, 0) > 30 * n_words,
            100 * len([w FOR w IN words IF regexp_matches(w, '\pL')]) < 80 * n_words,
            word_chars NOT BETWEEN 3 * n_words AND 10 * n_words,
            10 * len(regexp_extract_all(content, '(?m)^[ \t\v\f\r]*[-*•‣◦▪–]')) > 9 * len(lines),
            10 * len(regexp_extract_all(content, '(?m)(\.\.\.|…)[ \t\v\f\r]*$')) > 3 * len(lines)
        ] AS fails
    FROM texts LEFT JOIN repeats USING (line) LEFT JOIN top_words USING (line)
), judged AS (
    SELECT *, [n FOR n IN range(1, 11) IF fails[n]] AS failed,
        list_select([
            'few_words', 'repeated_passages', 'symbols', 'shouting', 'duplicate_lines',
            'dominant_word', 'few_letters', 'word_length', 'bullets', 'ellipses'
        ], failed) AS names
    FROM measured
), excess AS (
    -- The first four rules are fatal, and one failure among the others is forgiven.
    SELECT *, len(failed) - list_bool_or(fails[5:])::INT AS too_many,
        CASE WHEN too_many = 1 THEN names[1] END AS decisive_rule
    FROM judged
), rescued AS (
    SELECT rule AS decisive_rule, count(*) AS n_rescued
    FROM (SELECT unnest(if(failed[1] < 5, names[:1], names)) AS rule FROM excess WHERE too_many = 1)
    GROUP BY rule
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, repeated AS n_repeat_words,
    fails[1] OR fails[2] AS base_failed, too_many = 0 AS kept,
    coalesce(list_sum([1 << (n - 1) FOR n IN failed]), 0)::BIGINT AS failures,
    coalesce(array_to_string(names, ','), '') AS failed_rules, decisive_rule, n_rescued
FROM excess LEFT JOIN rescued USING (decisive_rule)
"""


def quality_rule_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many documents fail each quality rule and how many disabling it would recover."""
    ledger = quality_rules.build_rule_ledger(read_table(spark, data_dir, "documents"))
    return quality_rules.compute_rule_ablations(ledger)
