"""DuckDB SQL equivalents of the final output of the streaming monitors."""

from ebbline.plans.shared_sql import (
    CONFUSION_MATRIX_COLUMNS,
    finite_or_null,
    with_model_scores,
    typed,
)

_UPDATES = "(SELECT DISTINCT * FROM subscriber_updates)"

STREAM_DAILY_CHARGES = f"""
SELECT as_of::DATE AS as_of_date, if(churn IN ('No', 'Yes'), churn, 'other') AS outcome,
    count(*) AS update_count,
    count(*) FILTER (sent_at > as_of + INTERVAL 24 HOUR) AS late_count,
    avg(monthly) AS mean_monthly, stddev_samp(monthly) AS stddev_monthly,
    min(monthly) AS min_monthly, max(monthly) AS max_monthly
FROM (SELECT *, {finite_or_null("monthly_charges")} AS monthly FROM {_UPDATES})
GROUP BY as_of_date, outcome
"""

STREAM_MONTHLY_ACCURACY = f"""
SELECT date_trunc('month', as_of)::DATE AS month_start, {CONFUSION_MATRIX_COLUMNS}
FROM {with_model_scores(typed(_UPDATES))} WHERE churn IN ('No', 'Yes') AND margin IS NOT NULL
GROUP BY month_start
"""

STREAM_CHURN_ALERTS = f"""
SELECT update_id, customer_id, as_of, probability
FROM {with_model_scores(typed(_UPDATES))}
WHERE customer_id IS NOT NULL AND churn IS DISTINCT FROM 'Yes' AND margin > 0
"""
