"""DuckDB reference queries for the monitoring jobs that produce exact results."""

from ebbline.plans.shared_sql import finite_or_null, latest, unpivot, typed
from ebbline.schema import CUSTOMER_FIELDS

MONTHLY_CHURN_TREND = f"""
WITH months AS (
    SELECT date_trunc('month', as_of)::DATE AS month_start, contract, count(*) AS customers,
        count(*) FILTER (churn = 'Yes') AS churned, churned / customers AS churn_rate
    FROM {latest("subscriber_updates", per="customer_id, date_trunc('month', as_of)")}
    GROUP BY month_start, contract)
SELECT this.*, before.churn_rate AS previous_rate
FROM months this LEFT JOIN months before
    ON before.contract IS NOT DISTINCT FROM this.contract
    AND before.month_start + INTERVAL 1 MONTH = this.month_start
"""


def _history_sql(period: str) -> str:
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY as_of) AS step,
        TRY_CAST(monthly_charges AS DECIMAL(12, 2)) AS price
    FROM {latest("subscriber_updates", per=f"customer_id, {period}")})"""


_MONTH_END_HISTORY = _history_sql("date_trunc('month', as_of)")
_CONSECUTIVE_RECORDS_JOIN = (
    "history a JOIN history b ON a.customer_id = b.customer_id AND b.step = a.step + 1"
)

CONTRACT_TRANSITIONS = f"""
WITH history AS {_history_sql("as_of")}
SELECT a.contract AS from_contract, b.contract AS to_contract, count(*) AS transitions,
    count(*) FILTER (b.churn = 'Yes') AS churned
FROM {_CONSECUTIVE_RECORDS_JOIN} GROUP BY a.contract, b.contract
"""

PRICE_CHANGE_CHURN = f"""
WITH history AS {_MONTH_END_HISTORY}
SELECT ['down', 'unchanged', 'up'][sign(b.price - a.price)::INT + 2] AS direction,
    (floor(floor(b.price - a.price) / 5) * 5)::BIGINT AS band, count(*) AS row_count,
    count(*) FILTER (b.churn = 'Yes') AS churned, churned / row_count AS churn_rate
FROM {_CONSECUTIVE_RECORDS_JOIN}
WHERE a.churn = 'No' AND b.churn IN ('No', 'Yes') AND b.price - a.price IS NOT NULL
GROUP BY direction, band
"""

CUSTOMER_COMEBACKS = f"""
WITH history AS {_history_sql("as_of")},
returners AS (
    SELECT date_trunc('month', b.as_of)::DATE AS month_start, b.contract,
        avg(b.as_of::DATE - a.as_of::DATE) AS days_away
    FROM {_CONSECUTIVE_RECORDS_JOIN} WHERE a.churn = 'Yes' AND b.churn = 'No'
    GROUP BY month_start, b.contract, b.customer_id)
SELECT month_start, contract, count(*) AS comebacks, avg(days_away) AS mean_days_away
FROM returners GROUP BY month_start, contract
"""


def _binned_values_sql(table: str) -> str:
    binned = f"""(
        SELECT * REPLACE (
            floor(tenure / 12) + 0 AS tenure,
            floor(floor({finite_or_null("monthly_charges")}) / 10)::HUGEINT AS monthly_charges,
            floor(floor(total_charges) / 500)::BIGINT AS total_charges)
        FROM {typed(table)})"""
    unpivoted = unpivot(binned, CUSTOMER_FIELDS)
    return f"SELECT field_name, field_value, '{table}' AS origin FROM {unpivoted}"


POPULATION_DRIFT = f"""
WITH bins AS (
    SELECT field_name, count(*) FILTER (origin = 'subscribers') AS known,
        count(*) FILTER (origin = 'open_accounts') AS scored
    FROM ({_binned_values_sql("subscribers")} UNION ALL {_binned_values_sql("open_accounts")})
    GROUP BY field_name, field_value)
SELECT field_name, count(known) AS bin_count,
    sum(abs(known / (SELECT nullif(count(*), 0) FROM subscribers)
        - scored / (SELECT nullif(count(*), 0) FROM open_accounts))) / 2 AS distance,
    coalesce(sum(scored) FILTER (known = 0), 0)::BIGINT AS unseen_rows
FROM (SELECT unnest({list(CUSTOMER_FIELDS)}) AS field_name) LEFT JOIN bins USING (field_name)
GROUP BY field_name
"""
