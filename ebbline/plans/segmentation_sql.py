"""DuckDB reference queries for the segmentation jobs."""

from ebbline.plans.shared_sql import (
    CHURN_COUNTS,
    LABELLED_EXAMPLES,
    KNOWN_OUTCOMES,
    finite_or_null,
    unpivot,
)
from ebbline.schema import CATEGORY_FIELDS

CHURN_DRIVER_RANKING = f"""
WITH cells AS {unpivot(KNOWN_OUTCOMES, CATEGORY_FIELDS)},
    levels AS (
        SELECT field_name, {CHURN_COUNTS},
            sum(row_count) OVER field AS n, sum(churned) OVER field / n AS rate
        FROM cells GROUP BY field_name, field_value WINDOW field AS (PARTITION BY field_name)),
    fields AS (
        SELECT field_name, count(row_count) AS level_count, coalesce(max(n), 1) AS used_rows,
            coalesce(sum(
                pow(churned - row_count * rate, 2) / (row_count * rate)
                + pow(churned - row_count * rate, 2) / (row_count * (1 - rate))
            ) FILTER (rate > 0 AND rate < 1), 0) AS chi_square
        FROM (SELECT unnest({list(CATEGORY_FIELDS)}) AS field_name)
        LEFT JOIN levels USING (field_name) GROUP BY field_name)
SELECT field_name, level_count, chi_square, sqrt(chi_square / used_rows) AS cramers_v,
    row_number() OVER (ORDER BY round(chi_square, 9) DESC, field_name)::INT AS driver_rank
FROM fields
"""

# 1.9599... is the 97.5th percentile of the standard normal distribution.
CHURN_RATE_INTERVALS = f"""
SELECT * EXCLUDE (k, spread), (churn_rate + k / 2 - spread) / (1 + k) AS rate_low,
    (churn_rate + k / 2 + spread) / (1 + k) AS rate_high
FROM (
    SELECT field_name, field_value, {CHURN_COUNTS}, churned / row_count AS churn_rate,
        pow(1.959963984540054, 2) / row_count AS k,
        sqrt(k * churn_rate * (1 - churn_rate) + k * k / 4) AS spread
    FROM {unpivot(KNOWN_OUTCOMES, CATEGORY_FIELDS)} GROUP BY field_name, field_value)
"""

SEGMENT_CHURN_CUBE = f"""
SELECT grouping(contract, internet_service, payment_method)::INT AS rolled_up,
    contract, internet_service, payment_method, {CHURN_COUNTS}, churned / row_count AS churn_rate,
    coalesce(sum({finite_or_null("monthly_charges")}), 0) AS monthly_revenue,
    coalesce(sum({finite_or_null("monthly_charges")}) FILTER (churn = 'Yes'), 0) AS lost_revenue
FROM {KNOWN_OUTCOMES}
GROUP BY CUBE (contract, internet_service, payment_method) HAVING count(*) > 0
"""

RISKIEST_SEGMENTS = f"""
WITH one AS (
        SELECT row_id, churn, field_name, field_name || '=' || field_value AS segment
        FROM {unpivot(KNOWN_OUTCOMES, CATEGORY_FIELDS)} WHERE field_value IS NOT NULL),
    two AS (
        SELECT a.row_id, a.churn, b.field_name, a.segment || ' & ' || b.segment AS segment
        FROM one a JOIN one b ON a.row_id = b.row_id AND a.field_name < b.field_name),
    three AS (
        SELECT a.row_id, a.churn, b.field_name, a.segment || ' & ' || b.segment AS segment
        FROM two a JOIN one b ON a.row_id = b.row_id AND a.field_name < b.field_name),
    segments AS (
        SELECT segment, {CHURN_COUNTS}, churned / row_count AS churn_rate
        FROM (FROM one UNION ALL FROM two UNION ALL FROM three)
        GROUP BY segment HAVING count(*) * 100 >= (SELECT count(*) FROM {KNOWN_OUTCOMES}))
SELECT row_number() OVER (ORDER BY churn_rate DESC, row_count DESC, segment)::INT AS segment_rank, *
FROM segments QUALIFY segment_rank <= 20
"""

CHARGE_BAND_CHURN = f"""
SELECT (floor(floor(monthly_charges) / 10) * 10)::BIGINT AS monthly_band,
    (floor(floor(total_charges) / 500) * 500)::BIGINT AS total_band,
    {CHURN_COUNTS}, churned / row_count AS churn_rate
FROM {LABELLED_EXAMPLES} GROUP BY monthly_band, total_band
"""

TENURE_RETENTION_CURVE = f"""
WITH months AS (
    SELECT contract, tenure, {CHURN_COUNTS},
        sum(row_count) OVER (PARTITION BY contract ORDER BY tenure DESC)::BIGINT AS at_risk
    FROM {KNOWN_OUTCOMES} WHERE tenure >= 0 GROUP BY contract, tenure)
SELECT contract, tenure, at_risk, churned, row_count - churned AS still_active,
    product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM months
"""


def _tree_level_sql(level: int) -> str:
    return f"""
    sides_{level} AS (
        SELECT node_no, split_field, threshold,
            sum(count(*)) OVER below AS n1, sum(sum(label)) OVER below AS c1,
            sum(count(*)) OVER field - n1 AS n2, sum(sum(label)) OVER field - c1 AS c2
        FROM (
            SELECT node_no, label, unnest(['monthly_charges', 'total_charges']) AS split_field,
                unnest([monthly, total]) AS threshold
            FROM rows_{level})
        GROUP BY node_no, split_field, threshold
        WINDOW field AS (PARTITION BY node_no, split_field),
            below AS (PARTITION BY node_no, split_field ORDER BY threshold)),
    splits_{level} AS (
        SELECT node_no, split_field, threshold, c1 * (n1 - c1) * n2 + c2 * (n2 - c2) * n1 AS top
        FROM sides_{level}
        WHERE top * (n1 + n2) < (c1 + c2) * (n1 + n2 - c1 - c2) * n1 * n2
        QUALIFY row_number() OVER (
            PARTITION BY node_no
            ORDER BY top * 1000000000000000000 // (n1 * n2), split_field, threshold) = 1),
    rows_{level + 1} AS (
        SELECT 2 * node_no + (if(split_field = 'monthly_charges', monthly, total) > threshold)::INT
            AS node_no, monthly, total, label
        FROM rows_{level} JOIN splits_{level} USING (node_no))"""


SEGMENT_TREE = f"""
WITH rows_0 AS (
    SELECT 1 AS node_no, monthly_charges AS monthly, total_charges::DOUBLE AS total,
        label::INT AS label
    FROM {LABELLED_EXAMPLES}),
    {", ".join(map(_tree_level_sql, range(3)))},
    nodes AS (
        SELECT node_no, count(label) AS row_count, count(*) FILTER (label = 1) AS churned
        FROM (
            FROM rows_0 UNION ALL FROM rows_1 UNION ALL FROM rows_2 UNION ALL FROM rows_3
            UNION ALL SELECT 1, NULL, NULL, NULL)
        GROUP BY node_no)
SELECT node_no, row_count, churned, split_field, threshold
FROM nodes LEFT JOIN (FROM splits_0 UNION ALL FROM splits_1 UNION ALL FROM splits_2) USING (node_no)
"""
