"""DuckDB SQL equivalents of the final output of the current-record streaming jobs."""

from ebbline.plans.shared_sql import OUTCOME_COUNT_COLUMNS, cleaned, latest, unpivot
from ebbline.schema import PROFILE_FIELDS, RECORD_FIELDS

STREAM_CURRENT_SUBSCRIBERS = f"""
SELECT {", ".join(RECORD_FIELDS)}, update_id, as_of, first_as_of
FROM {latest("subscriber_updates")}
JOIN (SELECT customer_id, min(as_of) AS first_as_of FROM subscriber_updates GROUP BY customer_id)
    USING (customer_id)
"""

STREAM_CHURN_CROSSTABS = f"""
SELECT field_name, field_value, {OUTCOME_COUNT_COLUMNS}
FROM {unpivot(cleaned(latest("subscriber_updates")), PROFILE_FIELDS)}
GROUP BY field_name, field_value
"""
