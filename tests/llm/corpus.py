"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ebbline.sources.literals import literal_table

# Names the operators use for their own output and intermediate columns.
CLASHING_COLUMNS = (
    "id row rank result kept score key name host path rule verdict blocks ids length piece offset "
    "sequence_id class_id n_links fingerprint block bands secrets notices names n_words vector "
    "hash is_bad _salt"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "\x00nul\x1c\x85\xa0\u2003 É é e\u0301 İ ΑΣ 漢字 \U0001f600\u200d\U0001f525 \ufffd",
    "It's <|endoftext|>  <|endoftext|>\n\n<|startoftext|>'LL 're.'s x\n y \n\nz 12,5 ",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate multiline text with ``n_words`` words built from random syllables."""
    rng = random.Random(seed)
    syllables = "ta ne ri mo lu ka se vi do pé".split()
    punctuation = ["", "", "", "", "", "", ",", ".", ".\n"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(punctuation)
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns to expose column name collisions."""
    return with_clashing_columns(literal_table(spark, rows, "doc_id long, text string"))


def make_edge_case_rows(*texts: str) -> list[tuple]:
    """Build (doc_id, text) rows from ``texts``, the edge-case texts and a 3 MB document.

    Also appends a duplicate row and a row with a null ID.
    """
    rows = list(
        enumerate(
            [*texts, *EDGE_CASE_TEXTS, generate_text(99, 20_000) * 25 + " ".join(texts)]
        )
    )
    return [*rows, rows[0], (None, rows[0][1])]


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))
