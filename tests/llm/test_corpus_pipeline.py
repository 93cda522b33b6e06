import corpus_pipeline
from tests.llm.support import create_df, generate_words, with_conflicting_columns
from tests.llm.test_bpe import TOKENIZER
from tests.llm.test_language_id import LABELLED_SCHEMA, SYLLABLES, make_labelled_rows

BENCHMARK_ITEM = " ".join(generate_words(999, 30, SYLLABLES["aa"]))


def write_corpus(spark, rows: list[tuple], data_dir: str) -> str:
    documents = with_conflicting_columns(
        create_df(spark, rows, LABELLED_SCHEMA), "score", "component_id", "n_tokens"
    )
    documents.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_df(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


def test_pipeline_applies_each_filter_and_encodes_clean_documents(spark, target):
    clean_rows = make_labelled_rows(0, 10, 80) + make_labelled_rows(50, 1, 30_000)
    clean_rows += [(60, " ".join(generate_words(60, 50, SYLLABLES["bb"])), None)]
    no_language_rows = [(100, None, "aa"), (101, "", "aa"), (102, "123 ... 456", "bb")]
    duplicate_rows = [
        clean_rows[0],
        (103, *clean_rows[1][1:]),
        (104, clean_rows[2][1] + " ми", "cc"),
        (None, "ta", "aa"),
    ]
    contaminated_rows = [
        (
            105,
            " ".join([*generate_words(105, 60, SYLLABLES["aa"]), BENCHMARK_ITEM]),
            "aa",
        )
    ]
    data_dir = write_corpus(
        spark,
        clean_rows + no_language_rows + duplicate_rows + contaminated_rows,
        target,
    )

    encoded = sorted(corpus_pipeline.run(spark, data_dir).collect())
    assert [(row.doc_id, row.text) for row in encoded] == [
        row[:2] for row in clean_rows
    ]
    for row in encoded:
        assert row.token_ids == TOKENIZER.encode(row.text).ids
        assert row.n_tokens == len(row.token_ids)


def test_filter_stages_preserve_schema_on_empty_input(spark, target):
    data_dir = write_corpus(spark, [], target)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filtered_dfs, encoded_df = (
        stage(spark, documents, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == documents.dtypes and not df.count() for df in filtered_dfs)
    assert encoded_df.collect() == []
