"""DuckDB reference queries for the deployed model jobs."""

from ebbline.plans.shared_sql import (
    CONFUSION_MATRIX_COLUMNS,
    LABELLED_EXAMPLES,
    latest,
    unpivot,
    with_model_scores,
    typed,
)
from ebbline.schema import PROFILE_FIELDS

_SCORED_CUSTOMERS = with_model_scores(
    typed(latest("open_accounts", order="row_id DESC"))
)

DEPLOYED_MODEL_SCORES = f"""
SELECT row_id, customer_id, margin, probability, (margin > 0)::INT::DOUBLE AS prediction
FROM {with_model_scores(typed("open_accounts"))}
"""

PREDICTED_CHURNER_CALL_LIST = f"""
SELECT customer_id, contract, monthly_charges, probability,
    row_number() OVER (ORDER BY margin DESC, monthly_charges DESC, customer_id) AS call_rank
FROM {_SCORED_CUSTOMERS} WHERE margin > 0
"""

REVENUE_AT_RISK = f"""
SELECT contract, internet_service, count(*) AS accounts, count(margin) AS scored_accounts,
    coalesce(sum(probability), 0) AS expected_churners,
    coalesce(sum(probability * monthly_charges), 0) AS expected_monthly_loss
FROM {_SCORED_CUSTOMERS} GROUP BY contract, internet_service
"""

DEPLOYED_MODEL_CONFUSION = f"""
SELECT label, (margin > 0)::INT::DOUBLE AS prediction, count(*) AS row_count
FROM {with_model_scores(LABELLED_EXAMPLES)} GROUP BY label, prediction
"""

DEPLOYED_MODEL_METRICS = f"""
WITH scored AS {with_model_scores(LABELLED_EXAMPLES)}
SELECT count(*) AS row_count,
    avg(((margin > 0) = (label = 1))::INT) AS accuracy,
    greatest(avg(label), 1 - avg(label)) AS majority_accuracy,
    avg(label) FILTER (margin > 0) AS churn_precision,
    avg((margin > 0)::INT) FILTER (label = 1) AS churn_recall,
    (SELECT avg((sign(a.margin - b.margin) + 1) / 2) FROM scored a, scored b
        WHERE a.label = 1 AND b.label = 0) AS roc_auc,
    avg(ln(1 + exp(if(label = 1, -2, 2) * margin::DOUBLE))) AS log_loss
FROM scored
"""

DEPLOYED_MODEL_THRESHOLD_SWEEP = f"""
WITH scored AS {with_model_scores(LABELLED_EXAMPLES)}
SELECT cutoff,
    count(*) FILTER (margin >= cutoff AND label = 1) AS true_positives,
    count(*) FILTER (margin >= cutoff AND label = 0) AS false_positives,
    count(*) FILTER (margin < cutoff AND label = 1) AS false_negatives,
    count(*) FILTER (margin < cutoff AND label = 0) AS true_negatives
FROM (SELECT DISTINCT margin AS cutoff FROM scored), scored GROUP BY cutoff
"""

DEPLOYED_MODEL_LIFT = f"""
WITH placed AS (
    SELECT *, (1 + 10 * (row_number() OVER (ORDER BY margin DESC, row_id) - 1)
        // count(*) OVER ())::INT AS decile
    FROM {with_model_scores(LABELLED_EXAMPLES)})
SELECT decile, count(*) AS row_count, sum(label)::BIGINT AS churned,
    avg(probability) AS mean_probability,
    avg(label) / (SELECT nullif(avg(label), 0) FROM placed) AS lift,
    sum(sum(label)) OVER (ORDER BY decile) / (SELECT nullif(sum(label), 0) FROM placed)
        AS captured_share
FROM placed GROUP BY decile
"""

DEPLOYED_MODEL_SEGMENT_ERRORS = f"""
SELECT field_name, field_value, {CONFUSION_MATRIX_COLUMNS}
FROM {unpivot(with_model_scores(LABELLED_EXAMPLES), PROFILE_FIELDS)} GROUP BY field_name, field_value
"""

RETENTION_CAMPAIGN_CUTOFFS = f"""
WITH campaigns AS (
    SELECT DISTINCT margin AS cutoff, count(*) OVER flagged AS offers,
        (sum(label) OVER flagged)::BIGINT AS churners_reached,
        sum(label::INT * TRY_CAST(monthly_charges AS DECIMAL(12, 2))) OVER flagged AS bills
    FROM {with_model_scores(LABELLED_EXAMPLES)} WINDOW flagged AS (ORDER BY margin DESC)
    UNION ALL SELECT NULL, 0, 0, 0)
SELECT offer_cost, (3 * bills - offers * offer_cost)::DECIMAL(24, 2) AS net_gain,
    cutoff, offers, churners_reached
FROM (SELECT *, unnest([10, 25, 50, 75, 100]) AS offer_cost FROM campaigns)
QUALIFY row_number() OVER (PARTITION BY offer_cost ORDER BY net_gain DESC, offers) = 1
"""

# Isotonic regression by the max-min formula: the fit at a margin is the maximum, over interval
# starts at or below it, of the minimum churn rate over interval ends at or above it.
DEPLOYED_MODEL_CALIBRATION = f"""
WITH margins AS (
    SELECT margin, count(*) AS n, sum(label) AS churned, sum(count(*)) OVER so_far AS n_so_far,
        sum(sum(label)) OVER so_far AS churned_so_far
    FROM {with_model_scores(LABELLED_EXAMPLES)} GROUP BY margin WINDOW so_far AS (ORDER BY margin)),
runs AS (
    SELECT b.margin, min((b.churned_so_far - a.churned_so_far + a.churned)
        / (b.n_so_far - a.n_so_far + a.n))
        OVER (PARTITION BY a.margin ORDER BY b.margin DESC) AS rate
    FROM margins a JOIN margins b ON a.margin <= b.margin),
fitted AS (SELECT margin, max(rate) AS rate FROM runs GROUP BY margin)
SELECT row_id, customer_id, a.margin,
    if(a.margin IS NULL, NULL, coalesce(rate, (SELECT min(rate) FROM fitted)))
        AS calibrated_probability
FROM {with_model_scores(typed("open_accounts"))} a ASOF LEFT JOIN fitted f ON a.margin >= f.margin
"""
