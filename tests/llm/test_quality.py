"""Tests for quality metrics against plain Python, and likelihood-ratio scores on held-out labels."""

import re
from collections import Counter

import numpy as np
import pytest

from ebbline.llm.jobs import quality_verdicts, trusted_documents
from ebbline.llm.quality import fit_log_ratios, score_quality, filter_by_quality
from ebbline.llm.tables import read_corpus_table
from tests.llm.corpus import (
    make_edge_case_rows,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows


def reference_quality_metrics(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    text = text or ""
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_metrics_match_full_text_reference(spark, small_dir, make_corpus, tables):
    nine_words = "a b c d e f g h i"
    edge_case_rows = make_edge_case_rows(
        f"{nine_words} {generate_text(1, 42)} {nine_words}",
        f"{nine_words} {generate_text(1, 41)} {nine_words}",
        nine_words,
        nine_words,
        "x " * 9,
        "#a\n\n \n \n#a\n#a\r\n<|>é",
        generate_text(2, 19),
        generate_text(2, 20),
    )
    rows = {"odd": edge_case_rows, "empty": []}.get(tables)
    data_dir = (
        small_dir
        if rows is None
        else make_corpus(documents=rows, labels=[(0, None, None)])
    )
    verdicts = quality_verdicts(spark, data_dir).collect()
    doc_rows = read_sample_rows(data_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [row[:7] for row in verdicts],
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in doc_rows],
    )
    assert not any(row.kept and row.base_failed for row in verdicts)
    if rows is not None:
        assert all(row.score == 0 and row.kept != row.base_failed for row in verdicts)


def test_separates_high_and_low_quality_held_out_documents(spark, small_dir):
    docs_df = read_corpus_table(spark, small_dir, "documents")
    log_ratios = fit_log_ratios(
        docs_df, trusted_documents(spark, small_dir).where("doc_id % 2 = 0")
    )
    labels_df = read_corpus_table(spark, small_dir, "labels").where("doc_id % 2 = 1")
    scored_docs = (
        score_quality(docs_df, log_ratios)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    pass_rates = scored_docs.groupby("quality").kept.mean()
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1


def test_scores_are_independent_of_length_and_partitioning(spark):
    clean_rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(30)]
    low_quality_rows = [
        (doc_id, generate_text(doc_id, 200).upper().replace(" ", "!! "))
        for doc_id in range(30, 40)
    ]
    docs_df = documents(spark, clean_rows + low_quality_rows)
    trusted_df = documents(spark, clean_rows[:15])
    log_ratios = fit_log_ratios(docs_df, trusted_df)
    assert np.array_equal(
        log_ratios, fit_log_ratios(docs_df.coalesce(1), trusted_df.repartition(3))
    )
    assert_same_rows(
        filter_by_quality(docs_df, log_ratios), documents(spark, clean_rows)
    )

    short_and_long_df = documents(
        spark,
        [(1, low_quality_rows[0][1]), (2, " ".join([low_quality_rows[0][1]] * 9))],
    )
    short_score, long_score = (
        row.score for row in score_quality(short_and_long_df, log_ratios).collect()
    )
    assert short_score == pytest.approx(long_score, rel=0.01)


def test_keeps_high_quality_text_with_many_duplicates(spark):
    clean_rows = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(30)]
    docs_df = documents(
        spark, clean_rows + [(100 + i, clean_rows[-1][1]) for i in range(500)]
    )
    log_ratios = fit_log_ratios(
        docs_df, documents(spark, clean_rows[:15]), prior_count=1
    )
    assert filter_by_quality(docs_df, log_ratios).count() == 530


def test_counts_duplicates_once_regardless_of_corpus_size(spark):
    rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(6)]
    trusted_df = documents(spark, rows[:2])
    empty_texts_df = spark.range(2_000_000).selectExpr("'' AS text")
    large_corpus_df = (
        documents(spark, rows + rows[3:] + rows[5:])
        .select("text")
        .union(empty_texts_df)
    )
    expected = fit_log_ratios(documents(spark, rows), trusted_df)
    assert np.array_equal(fit_log_ratios(large_corpus_df, trusted_df), expected)


def test_broadcast_and_shuffle_both_count_each_text_once(spark, monkeypatch):
    rows = [(0, None), *((doc_id, generate_text(doc_id, 50)) for doc_id in range(1, 8))]
    expected = fit_log_ratios(documents(spark, rows[:6]), documents(spark, rows[4:]))
    corpus_df = documents(spark, rows[:6] + rows[:3] + [rows[5]] * 300)
    trusted_df = documents(spark, rows[4:] + rows[5:])
    assert np.array_equal(fit_log_ratios(corpus_df, trusted_df), expected)
    monkeypatch.setattr("ebbline.llm.quality.MAX_BROADCAST_IDS", 0)
    assert np.array_equal(fit_log_ratios(corpus_df, trusted_df), expected)
