"""DuckDB reference queries for the browsing jobs."""

from ebbline.plans.shared_sql import KNOWN_OUTCOMES, cleaned, union_all
from ebbline.schema import PROFILE_FIELDS

_PROFILE_COLUMNS = ", ".join(PROFILE_FIELDS)

PREVIEW_FIRST_ROWS = union_all(
    f"SELECT '{listing}' AS listing, row_id, customer_id, {_PROFILE_COLUMNS}, churn "
    f"FROM {source} ORDER BY row_id LIMIT {limit}"
    for listing, source, limit in (
        ("loaded", "subscribers", 5),
        ("retained", f"{cleaned('subscribers')} WHERE churn = 'No'", 20),
        ("churned", f"{cleaned('subscribers')} WHERE churn = 'Yes'", 20),
    )
)

OUTCOME_SLICES = f"""
SELECT row_id, {_PROFILE_COLUMNS}, monthly_charges, total_charges, churn FROM {cleaned(KNOWN_OUTCOMES)}
"""
