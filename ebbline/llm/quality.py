"""Quality filtering using heuristic text metrics and an n-gram likelihood ratio.

One multinomial over hashed n-grams is fitted to trusted documents and another to the whole corpus.
A document's score is the mean log ratio of the two over its n-grams, so it is length-normalised and
a single fixed threshold applies. There is no sampling: identical texts get identical results on
any cluster.

The features are unigrams and bigrams of words and of word shapes. A shape collapses each run of
uppercase letters, other letters, digits or a repeated symbol, so "Buy!!" becomes "Aa!". Shapes
catch junk made of unique words, whose signal would otherwise be lost in hash collisions.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from ebbline.llm.arrays import (
    binary_array,
    byte_view,
    combine_hashes,
    hash_strings,
    lengths_to_offsets,
    row_numbers,
    row_sums,
    struct_array,
)
from ebbline.llm.joins import MAX_BROADCAST_IDS
from ebbline.llm.tasks import (
    map_batches,
    sanitise_text,
    make_text_udf,
    text_slices,
    expand_struct,
)
from ebbline.llm.words import Words, hash_ngrams, split_words
from ebbline.sources.workspace import checkpoint

SYMBOLS = "#*$%&|<>"

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_VERDICT_SCHEMA = "".join(f"{name} long, " for name in _METRIC_COLUMNS) + (
    "base_failed boolean, kept boolean, score double"
)
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text fails if it is too short or too many of its words fall in repeated windows. Otherwise it
    is kept if its score is at least ``min_score``. A score of 0 means its n-grams are as likely in
    trusted text as in the corpus; -0.2 means each is on average 18% less likely.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_score: float = -0.2


def fit_log_ratios(
    corpus: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 1 << 18,
    prior_count: float = 10.0,
    text_col: str = "text",
) -> np.ndarray:
    """Return the log ratio of each hash bucket's probability in ``trusted`` to that in ``corpus``.

    Both inputs are deduplicated first, regardless of their size or the number of duplicates.
    Otherwise a heavily duplicated good text would score as junk and every copy would be dropped.
    ``prior_count`` smooths both a bucket's trusted count and the count expected from the corpus,
    so rare n-grams carry little weight. If there are no trusted words, all log ratios are 0 and
    only the heuristic rules reject documents.
    """
    corpus_counts, trusted_counts = (
        _count_ngrams(_distinct_texts(docs, text_col), n_buckets)
        for docs in (corpus, trusted)
    )
    expected_counts = corpus_counts * (
        trusted_counts.sum() / max(corpus_counts.sum(), 1)
    )
    return np.log((trusted_counts + prior_count) / (expected_counts + prior_count))


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, metrics, ``base_failed``, ``kept`` and ``score`` for each row of ``docs``.

    ``word_chars`` counts code points in words, and ``n_symbols`` counts those in :data:`SYMBOLS`.
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words in windows that occur more than once in the text. A null text is treated as empty: its
    metrics and score are 0, and it fails. Null and duplicate ids pass through; other columns are
    ignored.
    """
    return expand_struct(
        docs, [id_col], _verdict_column(docs, log_ratios, rules, text_col)
    )


def filter_by_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as kept, unchanged and without a shuffle."""
    return docs.filter(_verdict_column(docs, log_ratios, rules, text_col)["kept"])


def _verdict_column(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules, text_col: str
) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        hashes = hash_strings(words.distinct)[words.codes]
        metrics = _compute_metrics(texts, words, hashes, rules.repeat_window)
        n_words = metrics["n_words"]
        n_repeats = metrics["n_repeat_words"]
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeats > rules.max_repeat_percent * n_words
        )
        features, rows = _ngram_buckets(words, hashes, len(log_ratios))
        n_features = np.bincount(rows, minlength=len(texts))
        score = np.bincount(rows, log_ratios[features], len(texts)) / np.maximum(
            n_features, 1
        )
        is_kept = ~base_failed & (score >= rules.min_score)
        return struct_array(
            **metrics, base_failed=base_failed, kept=is_kept, score=score
        )

    return make_text_udf(docs.sparkSession, score_batch, _VERDICT_SCHEMA)(text_col)


def _distinct_texts(docs: DataFrame, text_col: str) -> DataFrame:
    """Deduplicate texts, shuffling only the duplicated ones if their keys can be broadcast.

    Map-side deduplication means each task emits even a heavily duplicated text only once.
    """
    texts = docs.select(
        sanitise_text(text_col).alias("text"), xxhash64(text_col).alias("key")
    )
    dup_keys = checkpoint(
        texts.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    if dup_keys.count() > MAX_BROADCAST_IDS:
        return texts.distinct().select("text")
    deduplicated = texts.join(broadcast(dup_keys), "key", "left_semi").distinct()
    return (
        texts.join(broadcast(dup_keys), "key", "left_anti")
        .union(deduplicated)
        .select("text")
    )


def _count_ngrams(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket.

    Counts are pre-aggregated per partition, so each task's output and the collected result both
    have at most ``n_buckets`` rows.
    """

    def count_partition(batches):
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for words in map(split_words, text_slices(batch["text"])):
                hashes = hash_strings(words.distinct)[words.codes]
                counts += np.bincount(
                    _ngram_buckets(words, hashes, n_buckets)[0], minlength=n_buckets
                )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    totals = (
        map_batches(texts, count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(n_buckets)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _ngram_buckets(
    words: Words, hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and row index of every n-gram.

    A shape bigram also encodes whether its two words are identical.
    """
    shapes = _shape_hashes(words.distinct)[words.codes]
    bigrams, bigram_rows, starts = hash_ngrams(hashes, words.offsets, 2)
    is_repeated_word = hashes[starts] == hashes[starts + 1]
    shape_bigrams = combine_hashes(
        shapes[starts], shapes[starts + 1] + is_repeated_word
    )
    features = np.concatenate([hashes, shapes, bigrams, shape_bigrams]) % np.uint64(
        n_buckets
    )
    rows = row_numbers(words.offsets)
    return features.view(np.int64), np.concatenate(
        [rows, rows, bigram_rows, bigram_rows]
    )


def _shape_hashes(words: pa.Array) -> np.ndarray:
    data, offsets = byte_view(words)
    classes = _SHAPE_OF_BYTE[data]
    is_run_start = classes != np.roll(classes, 1)
    is_run_start[offsets[:-1]] = True
    shapes = binary_array(
        classes[is_run_start], lengths_to_offsets(is_run_start)[offsets]
    ).dictionary_encode()
    # Invert the bits so that the shape "a" does not collide with the word "a".
    return ~hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]


def _compute_metrics(
    texts: pa.Array, words: Words, hashes: np.ndarray, window_size: int
) -> dict:
    data, offsets = byte_view(words.distinct)
    symbol_counts = row_sums(_IS_SYMBOL[data], offsets)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": row_sums(word_lengths[words.codes], words.offsets),
        "n_symbols": row_sums(symbol_counts[words.codes], words.offsets),
        "n_dup_lines": [
            _count_duplicate_lines(t) for t in texts.cast(pa.large_binary()).to_pylist()
        ],
        "n_repeat_words": row_sums(
            _repeated_window_mask(hashes, words.offsets, window_size), words.offsets
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(
    hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a mask of the words covered by a window that is repeated within the same text."""
    window_hashes, rows, starts = hash_ngrams(hashes, offsets, window_size)
    keys = combine_hashes(window_hashes, rows.view(np.uint64))
    sorted_keys = np.sort(keys)
    dup_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    starts = starts[np.asarray(pc.is_in(keys, dup_keys), bool)]
    mask = np.zeros(len(hashes), bool)
    for shift in range(window_size):
        mask[starts + shift] = True
    return mask
