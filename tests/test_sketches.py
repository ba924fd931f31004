"""Test that approximate profiles stay within their error bounds relative to exact results."""

import math

import pytest

from ebbline.operators.sketches import distinct_counts
from ebbline.plans.monitoring import approx_distinct_values, approx_frequent_values
from ebbline.plans.profiling import PERCENTILES, approx_charge_quantiles
from ebbline.plans.shared_sql import (
    KNOWN_OUTCOMES,
    cleaned,
    finite_or_null,
    unpivot,
    union_all,
)
from ebbline.schema import AMOUNT_FIELDS, RECORD_FIELDS
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = union_all(
        f"""SELECT churn, '{name}', list({finite_or_null(name)} ORDER BY {name})
        FROM {cleaned(KNOWN_OUTCOMES)} WHERE {finite_or_null(name)} IS NOT NULL GROUP BY churn"""
        for name in AMOUNT_FIELDS
    )
    exact = {(churn, name): values for churn, name, values in run_sql(sql, data_dir)[1]}
    result = approx_charge_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in result) == sorted(
        (*k, p) for k in exact for p in PERCENTILES
    )
    for churn, name, pct, count, quantile in result:
        values = exact[churn, name]
        ranks = [
            rank for rank, value in enumerate(values, start=1) if value == quantile
        ]
        assert count == len(values)
        assert min(abs(rank - count * pct / 100) for rank in ranks) <= 0.001 * count + 1


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = union_all(
        f"""SELECT '{name}', date_trunc('month', as_of)::DATE AS month_start,
            count({name}), count(DISTINCT {name})
        FROM subscriber_updates GROUP BY ROLLUP (month_start)"""
        for name in RECORD_FIELDS
    )
    exact = {row[:2]: row[2:] for row in run_sql(sql, data_dir)[1]}
    result = {
        row[:2]: row[2:] for row in approx_distinct_values(spark, data_dir).collect()
    }
    assert result.keys() == exact.keys()
    for key, (count, distinct_count) in exact.items():
        assert result[key][0] == count
        assert result[key][1] == pytest.approx(
            distinct_count, rel=0.05, abs=min(count, 2)
        )


def test_high_cardinality_sketch_is_within_tolerance_and_ignores_duplicates(spark):
    df = spark.range(200_000).selectExpr("id", "id % 2 AS period")
    baseline = distinct_counts(df, ["id"], "period")
    with_duplicates = distinct_counts(df.union(df).repartition(5), ["id"], "period")
    assert_same_rows(baseline.drop("value_count"), with_duplicates.drop("value_count"))
    for row in baseline.collect():
        assert math.isclose(row.distinct_estimate, row.value_count, rel_tol=0.05)


def test_approx_frequent_values_finds_all_heavy_hitters_and_no_rare_values(
    spark, data_dir
):
    fields = [name for name in RECORD_FIELDS if name != "monthly_charges"]
    sql = f"""SELECT field_name, field_value, count(*)
        FROM {unpivot("subscriber_updates", fields)} WHERE field_value IS NOT NULL GROUP BY ALL"""
    exact = {(name, value): count for name, value, count in run_sql(sql, data_dir)[1]}
    [(row_count,)] = run_sql("SELECT count(*) FROM subscriber_updates", data_dir)[1]
    result = {
        row[:2]: row[2] for row in approx_frequent_values(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.01 * row_count
    } <= result.keys()
    for key, estimate in result.items():
        assert exact[key] >= 0.005 * row_count
        assert abs(estimate - exact[key]) <= 0.005 * row_count
