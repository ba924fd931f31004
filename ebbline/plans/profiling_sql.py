"""DuckDB reference queries for the profiling jobs that produce exact results."""

from itertools import combinations

from ebbline.plans.shared_sql import (
    CHURN_COUNTS,
    OUTCOME_COUNT_COLUMNS,
    TYPED_TOTAL,
    billed,
    cleaned,
    finite_or_null,
    unpivot,
    number,
    union_all,
)
from ebbline.schema import (
    ADD_ON_FIELDS,
    CATEGORY_FIELDS,
    CHARGE_FIELDS,
    OUTCOMES,
    PROFILE_FIELDS,
    RECORD_SCHEMA,
)

_CLEANED_CTE = f"WITH cleaned AS {cleaned('subscribers')}\n"


def _summary_sql(label_expr: str, value_expr: str, is_text: bool) -> str:
    return f"""
    SELECT {label_expr}, count(v) AS value_count, avg(n) AS mean, stddev_samp(n) AS stddev,
        min(n) AS min_number, max(n) AS max_number, min(t) AS min_text, max(t) AS max_text
    FROM (SELECT {value_expr} AS v, {finite_or_null(number("v") if is_text else "v")} AS n,
        {"v" if is_text else "NULL::VARCHAR"} AS t FROM subscribers)"""


def _correlation_sql(a: str, b: str) -> str:
    finite_filter = f"FILTER (isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE))"
    return f"""'{a}' AS field_a, '{b}' AS field_b, count(*) {finite_filter} AS pair_count,
        CASE WHEN count(DISTINCT {a}) {finite_filter} > 1 AND count(DISTINCT {b}) {finite_filter} > 1
            THEN corr({finite_or_null(a)}, {finite_or_null(b)}) END AS correlation"""


OUTCOME_COUNTS = f"""
SELECT churn, count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share
FROM {billed("subscribers")} GROUP BY churn
"""

DESCRIBE_ALL_FIELDS = union_all(
    _summary_sql(
        f"'{field.name}' AS field_name",
        field.name,
        field.dataType.typeName() == "string",
    )
    for field in RECORD_SCHEMA
)

DESCRIBE_TOTAL_CHARGES = union_all(
    [
        _summary_sql("'raw' AS stage", "total_charges", True),
        _summary_sql("'blanked'", "nullif(total_charges, ' ')", True),
        _summary_sql("'typed'", TYPED_TOTAL, False),
    ]
)

CHARGES_BY_OUTCOME = _CLEANED_CTE + union_all(
    f"""SELECT '{outcome}' AS churn, '{name}' AS field_name, count(v) AS value_count,
        avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value, max(v) AS max_value
    FROM (SELECT {finite_or_null(name)} AS v FROM cleaned WHERE churn = '{outcome}')"""
    for outcome in OUTCOMES
    for name in CHARGE_FIELDS
)

DISTINCT_SERVICE_COMBINATIONS = f"""
SELECT DISTINCT {", ".join(ADD_ON_FIELDS)}, churn FROM {billed("subscribers")}
"""

CHURN_CROSSTABS = f"""
SELECT field_name, field_value, {OUTCOME_COUNT_COLUMNS}
FROM {unpivot(cleaned("subscribers"), PROFILE_FIELDS)} GROUP BY field_name, field_value
"""

FIELD_PAIR_CROSSTABS = _CLEANED_CTE + union_all(
    f"""SELECT '{a}' AS field_a, '{b}' AS field_b, {a}::VARCHAR AS value_a, {b}::VARCHAR AS value_b,
        {CHURN_COUNTS} FROM cleaned GROUP BY {a}, {b}"""
    for a, b in combinations(sorted(CATEGORY_FIELDS), 2)
)

CHARGE_CORRELATIONS = _CLEANED_CTE + union_all(
    f"SELECT {_correlation_sql(a, b)} FROM cleaned"
    for a, b in combinations(("senior_citizen", *CHARGE_FIELDS), 2)
)

_CORRELATION_MATRIX = union_all(
    f"SELECT contract, {_correlation_sql(a, b)} FROM numbers GROUP BY contract"
    for a, b in combinations(
        ("churn", "monthly_charges", "senior_citizen", "tenure", "total_charges"), 2
    )
)
CORRELATION_MATRIX_BY_CONTRACT = f"""
WITH numbers AS (
    SELECT * REPLACE (CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn)
    FROM {cleaned("subscribers")})
SELECT * REPLACE (CASE WHEN abs(correlation) < 1e-9 THEN 0 ELSE correlation END AS correlation)
FROM ({_CORRELATION_MATRIX})
"""

ATTRITION_PROFILE_REPORT = f"""
WITH used AS {cleaned("subscribers")}
SELECT o.churn, 'churn' AS field_name, NULL::VARCHAR AS field_value, 'rows' AS measure,
    (SELECT count(*) FROM used WHERE used.churn = o.churn)::DOUBLE AS amount
FROM (VALUES ('No'), ('Yes')) o(churn)
UNION ALL
SELECT churn, field_name, field_value, 'rows', count(*)
FROM {unpivot("used", PROFILE_FIELDS)} WHERE churn IN ('No', 'Yes')
GROUP BY churn, field_name, field_value
UNION ALL
SELECT churn, field_name, NULL, unnest(['count', 'mean', 'stddev', 'min', 'max']),
    unnest([value_count, mean, stddev, min_value, max_value])
FROM ({CHARGES_BY_OUTCOME})
UNION ALL
SELECT NULL, field_a, field_b, 'corr', correlation FROM ({CHARGE_CORRELATIONS})
"""
