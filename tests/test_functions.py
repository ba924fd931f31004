"""Tests for column expressions against plain Python. The malformed strings are synthetic."""

import csv
import hashlib
import math
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ebbline.functions.numbers import (
    band,
    decimal_places,
    parse_decimal,
    parse_double,
    parse_integer,
)
from ebbline.functions.outcomes import margin_log_loss
from ebbline.functions.splits import assign_fold, keyed_side, assign_split
from ebbline.plans.features import random_split
from ebbline.plans.shared_sql import billed
from ebbline.sources.literals import literal_table
from tests.support import assert_matches_sql, assert_same_rows, settings

NON_NUMERIC_STRINGS = [
    None,
    "",
    " ",
    ".",
    "+",
    "1e",
    "1.2.3",
    "1 2",
    "NaN",
    "1d",
    "\t5",
    "5\n",
    "٥",
    "1,5",
]


def evaluate(spark, column_fn, values, data_type="string"):
    df = literal_table(spark, zip(values), f"value {data_type}")
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def generate_numeric_strings() -> list[str]:
    rng = random.Random(1)
    return [
        rng.choice(["", "-", "+", " "])
        + f"{rng.uniform(0, 10 ** rng.randrange(6)):.{rng.randrange(5)}f}"
        + rng.choice(["", "", " ", "e1", "E-2"])
        for _ in range(300)
    ] + [
        "9999.994",
        "9999.995",
        "-9999.995",
        "1.005",
        "-1.005",
        ".005",
        "5.",
        "0.00",
        "5e-3",
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimals_round_half_up_and_overflow_to_null(spark, ansi):
    def parse_in_python(text: str) -> Decimal | None:
        rounded = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return rounded if abs(rounded) < 10_000 else None

    inputs = generate_numeric_strings()
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate(
            spark, lambda col: parse_decimal(col, DecimalType(6, 2)), inputs
        )
    assert parsed == list(map(parse_in_python, inputs))


def test_parse_decimal_handles_extreme_exponents_without_hanging(spark):
    inputs = ["1e-999999999", "1e999999999", "0e99999999999"]
    parsed = evaluate(spark, lambda col: parse_decimal(col, DecimalType(6, 2)), inputs)
    assert parsed == [0, None, 0]


@pytest.mark.parametrize(
    "parse",
    [parse_double, parse_integer, lambda col: parse_decimal(col, DecimalType(6, 2))],
)
def test_non_numeric_strings_parse_to_null(spark, parse):
    assert set(evaluate(spark, parse, NON_NUMERIC_STRINGS)) == {None}


def test_parse_integer_accepts_only_unpadded_int32(spark):
    inputs = ["+7", "007", "-2147483648", "2147483648", " 1", "1.0"]
    assert evaluate(spark, parse_integer, inputs) == [7, 7, -(2**31), None, None, None]


def test_decimal_places_ignore_trailing_zeros(spark):
    inputs = generate_numeric_strings()
    expected = [
        max(0, -Decimal(text).normalize().as_tuple().exponent) for text in inputs
    ]
    assert evaluate(spark, decimal_places, inputs) == expected


@pytest.mark.parametrize("width", [10, 12, 500])
def test_bands_are_exact_near_boundaries(spark, width):
    edges = [float(width * step) for step in (*range(-30, 30), 10**12 + 1)]
    values = [
        math.nextafter(edge, target)
        for edge in edges
        for target in (-math.inf, edge, math.inf)
    ]
    bands = evaluate(spark, lambda col: band(col, width), [*values, math.nan], "double")
    assert bands == [*(Fraction(value) // width * width for value in values), None]


def test_log_loss_is_finite_for_extreme_margins(spark):
    losses = evaluate(spark, margin_log_loss, [-1000.0, 0.0, 1000.0], "double")
    assert losses == pytest.approx([2000, math.log(2), 0])


def test_hash_splits_and_folds_are_reproducible_outside_spark(spark):
    keys = ["", " a", "é", *map(str, range(100))]
    digests = [int(hashlib.md5(key.encode()).hexdigest()[:4], 16) for key in keys]
    expected_splits = ["test" if digest % 10 >= 7 else "train" for digest in digests]
    assert evaluate(spark, keyed_side, [*keys, None]) == [*expected_splits, "train"]
    folds = evaluate(spark, lambda key: assign_fold(key, 3), [*keys, None])
    assert folds == [*(digest % 3 for digest in digests), 0]


def test_assign_split_depends_on_seed_but_not_partitioning(spark):
    def build_splits(num_partitions: int, **options):
        df = spark.range(0, 500, numPartitions=num_partitions)
        return df.select("id", assign_split(F.col("id"), **options))

    assert_same_rows(build_splits(1), build_splits(7))
    assert build_splits(1).collect() != build_splits(1, seed=1).collect()


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_random_split_preserves_rows_and_matches_train_ratio(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    split_df = random_split(spark, data_dir)
    expected_sql = f"SELECT row_id, churn FROM {billed('subscribers')}"
    assert_matches_sql(split_df.drop("side"), expected_sql, data_dir)

    pdf = split_df.orderBy("row_id").toPandas()
    half = len(pdf) // 2
    for subset in (
        pdf,
        pdf[:half],
        pdf[half:],
        *(group for _, group in pdf.groupby("churn")),
    ):
        assert abs((subset.side == "train").sum() - 0.7 * len(subset)) <= 2 * math.sqrt(
            len(subset)
        )
