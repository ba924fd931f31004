"""DuckDB reference queries for the feature jobs that do not use random sampling."""

from ebbline.plans.shared_sql import IS_SCORABLE, billed, cleaned, unpivot, typed
from ebbline.schema import CATEGORY_FIELDS


def _index(source: str, fields: tuple[str, ...]) -> str:
    return f"""
    SELECT field_name, field_value, count(*) AS row_count,
        (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, field_value) - 1)::INT
            AS value_index
    FROM {unpivot(source, fields)} WHERE field_value IS NOT NULL
    GROUP BY field_name, field_value"""


LABELLED_FEATURE_VECTORS = f"""
WITH used AS (FROM {typed("subscribers")} WHERE {IS_SCORABLE}),
    numbering AS ({_index("used", ("churn",))})
SELECT row_id, churn, [monthly_charges, total_charges::DOUBLE] AS features,
    coalesce(value_index, (SELECT count(*) FROM numbering))::DOUBLE AS label
FROM used LEFT JOIN numbering ON churn = field_value
"""

CATEGORY_INDEXES = _index(cleaned("subscribers"), ("churn", *CATEGORY_FIELDS))

ENCODE_OPEN_ACCOUNTS = f"""
WITH numbering AS ({_index("subscribers", CATEGORY_FIELDS)}),
    sizes AS (SELECT field_name, count(*) AS size FROM numbering GROUP BY field_name)
SELECT row_id,
    list(coalesce(value_index, size, 0)::DOUBLE
        ORDER BY list_position({list(CATEGORY_FIELDS)}, field_name)) AS features,
    count(*) FILTER (value_index IS NULL)::INT AS unknown_fields
FROM {unpivot("open_accounts", CATEGORY_FIELDS)}
LEFT JOIN numbering USING (field_name, field_value) LEFT JOIN sizes USING (field_name)
GROUP BY row_id
"""

KEYED_SPLIT = f"""
SELECT row_id, customer_id,
    if(('0x' || left(md5(customer_id), 4))::INT % 10 >= 7, 'test', 'train') AS side
FROM {billed("subscribers")}
"""
