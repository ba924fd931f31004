"""Pipeline tests on a synthetic corpus with low-quality text, duplicates and a fake credential."""

from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from ebbline.llm.jobs import packing_layout
from ebbline.sources.literals import literal_table
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows


def test_stages_remove_low_quality_text_duplicates_and_secrets(
    spark, make_corpus, tmp_path
):
    clean_texts = [generate_text(seed, 300) for seed in range(20)]
    text_with_secret = f"{generate_text(20, 300)} password=made-up-value"
    duplicates = [
        clean_texts[0],
        replace_random_words(clean_texts[1], 1, 2),
        replace_random_words(text_with_secret, 2, 1),
    ]
    low_quality_texts = [
        generate_text(seed, 5_000).replace(" ", "### ") for seed in range(30, 34)
    ]
    data_dir = make_corpus(
        documents=make_edge_case_rows(
            *clean_texts, text_with_secret, *duplicates, *low_quality_texts
        ),
        labels=[(doc_id, 1, 0) for doc_id in range(2, 14)],
    )
    layout_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/out")
    filtered_df, deduplicated_df, redacted_df = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    assert_same_rows(filtered_df.select("doc_id"), zip([*range(24), 0, None]))
    assert_same_rows(deduplicated_df.select("doc_id"), zip([*range(21), None]))
    redacted_text = text_with_secret.replace("made-up-value", "[REDACTED]")
    expected_df = documents(
        spark, [*enumerate([*clean_texts, redacted_text]), (None, clean_texts[0])]
    )
    assert (
        filtered_df.columns
        == deduplicated_df.columns
        == redacted_df.columns
        == expected_df.columns
    )
    assert_same_rows(redacted_df, expected_df)
    assert_same_rows(layout_df, packing_layout(expected_df))


def test_recomputes_n_chars_only_for_redacted_text(spark):
    rows = [(1, "token=made-up-but-long-enough", 29), (2, "plain", None), (3, None, 7)]
    docs_df = literal_table(spark, rows, "doc_id long, text string, n_chars long")
    redacted_df = corpus_pipeline.remove_secrets(spark, docs_df, "")
    assert redacted_df.dtypes == docs_df.dtypes
    assert_same_rows(redacted_df, [(1, "token=[REDACTED]", 16), *rows[1:]])


def test_all_stages_handle_invalid_utf8(spark, make_corpus):
    data_dir = make_corpus(documents=[], labels=[])
    text = concat(lit(generate_text(1, 50)), lit(b"\xff").cast("string"))
    docs_df = spark.range(1).select(col("id").alias("doc_id"), text.alias("text"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df, data_dir).count() == 1


def test_empty_input_returns_no_sequences(spark, make_corpus):
    assert (
        corpus_pipeline.run(spark, make_corpus(documents=[], labels=[])).collect() == []
    )
