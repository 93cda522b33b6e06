"""Text corpus pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output, and the directory of input tables.
The first three only filter rows and leave all columns unchanged. Every stage processes the full
text without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelshelf.llm import bpe, decontamination, jaccard, language_id, queries
from reelshelf.llm.runtime import stage
from reelshelf.llm.vocabularies import vocabulary_file
from reelshelf.sources.scratch import release_scratch_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language with probability over 0.5.

    The model is trained on the documents' own labels, so all rows are dropped if none is labeled.
    Texts tied between two languages are also dropped. Duplicate rows are kept or dropped together.
    """
    return language_id.filter_by_language_score(
        docs, queries.fit_language_id_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per group of exact or near duplicates. Drop null ids."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match.

    Rows with the same id, including null, are dropped together. An empty benchmark drops nothing.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its doc_id, `token_ids`, decoded `text` and `n_tokens`.

    Null or empty text yields no tokens and decodes to an empty string. Every row is encoded,
    including duplicate rows and rows with a null or duplicate id. All other columns are dropped.
    """
    tokenizer = vocabulary_file(queries.BPE_TOKENIZER)
    decoded = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    return decoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing the output of each stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        previous_docs = docs
        docs = stage(stage_fn(spark, docs, sf_dir), name)
        release_scratch_tables(previous_docs)
    return docs
