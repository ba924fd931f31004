"""DuckDB reference queries for the lifecycle jobs."""

from ebbline.plans.shared_sql import KNOWN_OUTCOMES, finite_or_null, latest
from ebbline.schema import RECORD_FIELDS

_FIELDS = ", ".join(RECORD_FIELDS)
_DEDUPLICATED_UPDATES = latest("subscriber_updates", per="customer_id, as_of")
_RECORDS = f"""(
    SELECT {_FIELDS}, as_of FROM {_DEDUPLICATED_UPDATES} UNION ALL
    SELECT {_FIELDS}, NULL FROM {latest("subscribers", order="row_id DESC")})"""

SUBSCRIBER_HISTORY = f"""
WITH changes AS (
    FROM {_RECORDS} QUALIFY ({_FIELDS}) IS DISTINCT FROM
        lag(({_FIELDS})) OVER (PARTITION BY customer_id ORDER BY as_of NULLS FIRST))
SELECT {_FIELDS}, row_number() OVER history AS version_no, as_of AS valid_from,
    lead(as_of) OVER history AS valid_to
FROM changes WINDOW history AS (PARTITION BY customer_id ORDER BY as_of NULLS FIRST)
"""

CHURN_TRAINING_SNAPSHOTS = f"""
WITH feed AS (FROM subscriber_updates WHERE customer_id IS NOT NULL),
snapshots AS (
    SELECT DISTINCT date_trunc('month', as_of) AS snapshot FROM feed
    WHERE date_trunc('month', as_of) + INTERVAL 90 DAY <= (SELECT max(as_of) FROM feed)),
sent AS (FROM snapshots JOIN feed ON as_of < snapshot AND sent_at < snapshot),
known AS (
    SELECT *, count(*) OVER (PARTITION BY snapshot, customer_id) AS known_records,
        lead(monthly_charges) OVER newest AS previous_monthly
    FROM {latest("sent", per="snapshot, customer_id, as_of")}
    WINDOW newest AS (PARTITION BY snapshot, customer_id ORDER BY as_of DESC)
    QUALIFY row_number() OVER newest = 1)
SELECT snapshot::DATE AS snapshot_date, customer_id, update_id, contract, tenure, monthly_charges,
    total_charges, snapshot::DATE - as_of::DATE AS days_silent, known_records, previous_monthly,
    EXISTS (
        FROM {_DEDUPLICATED_UPDATES} c WHERE c.customer_id = known.customer_id AND c.churn = 'Yes'
            AND c.as_of >= snapshot AND c.as_of < snapshot + INTERVAL 90 DAY)::INT::DOUBLE AS label
FROM known WHERE churn = 'No'
"""

MONTHLY_REVENUE_BRIDGE = f"""
WITH months AS (
    SELECT DISTINCT date_trunc('month', as_of) AS month_start
    FROM subscriber_updates WHERE customer_id IS NOT NULL),
states AS (
    SELECT customer_id, coalesce(as_of, '-infinity') AS since,
        churn IS DISTINCT FROM 'Yes' AS active,
        if(active, coalesce(TRY_CAST(monthly_charges::VARCHAR AS DECIMAL(6, 2)), 0), 0) AS revenue
    FROM {_RECORDS}),
customers AS (
    SELECT month_start, arg_max(active, since) FILTER (since < month_start) AS was_active,
        coalesce(arg_max(revenue, since) FILTER (since < month_start), 0) AS opening,
        arg_max(active, since) AS is_active, arg_max(revenue, since) AS closing
    FROM months JOIN states ON since < month_start + INTERVAL 1 MONTH
    GROUP BY month_start, customer_id)
SELECT month_start::DATE AS month_start, sum(opening) AS opening_revenue,
    sum(if(is_active AND was_active IS NULL, closing, 0)) AS new_revenue,
    sum(if(is_active AND NOT was_active, closing, 0)) AS returned_revenue,
    sum(if(is_active AND was_active, greatest(closing - opening, 0), 0)) AS expansion,
    sum(if(is_active AND was_active, least(closing - opening, 0), 0)) AS contraction,
    sum(if(was_active AND NOT is_active, -opening, 0)) AS churned_revenue,
    sum(closing) AS closing_revenue
FROM customers GROUP BY month_start
"""

RETENTION_OFFER_EFFECTS = f"""
WITH outcomes AS (
    SELECT *, EXISTS (
        FROM {_DEDUPLICATED_UPDATES} c WHERE c.customer_id = o.customer_id AND churn = 'Yes'
            AND offered_at < as_of AND as_of <= offered_at + INTERVAL 90 DAY) AS has_left
    FROM {latest("retention_offers", order="offered_at, offer_id")} o),
totals AS (
    SELECT offer, count(*) AS customers, count(*) FILTER (accepted) AS acceptances,
        count(*) FILTER (has_left) AS churned, churned / customers AS churn_rate,
        coalesce(sum(cost), 0) AS spend
    FROM outcomes GROUP BY offer)
SELECT * EXCLUDE (q), 1 - churn_rate / nullif(q, 0) AS saved_share,
    if(q > churn_rate, spend::DOUBLE / ((q - churn_rate) * customers), NULL) AS cost_per_save
FROM (SELECT *, (SELECT churn_rate FROM totals WHERE offer = 'Holdout') AS q FROM totals)
"""

CUSTOMER_LIFETIME_VALUE = f"""
WITH hazards AS (
    SELECT contract, t, coalesce(count(*) FILTER (churn = 'Yes' AND tenure = t)
        / nullif(count(*) FILTER (tenure >= t), 0), 0) AS hazard
    FROM {KNOWN_OUTCOMES}, range(61) months(t) WHERE tenure >= 0 GROUP BY contract, t),
accounts AS {latest("open_accounts", order="row_id DESC")},
chances AS (
    SELECT customer_id, product(1 - hazard) OVER (PARTITION BY customer_id ORDER BY k) AS chance
    FROM accounts a, range(1, 37) ahead(k), hazards h
    WHERE a.contract IS NOT DISTINCT FROM h.contract AND t = least(tenure + k, 60) AND tenure >= 0)
SELECT customer_id, contract, tenure, monthly_charges, expected_months,
    expected_months * {finite_or_null("monthly_charges")} AS lifetime_value
FROM accounts LEFT JOIN (SELECT customer_id, sum(chance) AS expected_months FROM chances GROUP BY 1)
    USING (customer_id)
"""
