"""DuckDB reference queries for the cleaning jobs."""

from ebbline.plans.shared_sql import (
    TYPED_TOTAL,
    billed,
    cleaned,
    folded,
    is_number,
    unpivot,
    number,
    typed,
    union_all,
)
from ebbline.schema import ADD_ON_FIELDS, CATEGORY_FIELDS, RECORD_FIELDS

CLEAN_SUBSCRIBERS = f"SELECT * FROM {cleaned('subscribers')}"

CLEANING_AUDIT = f"""
WITH blanked AS (SELECT nullif(total_charges, ' ') AS total_charges FROM subscribers),
    kept AS (FROM blanked WHERE total_charges IS NOT NULL)
SELECT
    (SELECT count(*) FROM subscribers) AS loaded_rows,
    (SELECT count(*) FROM subscribers WHERE total_charges = ' ') AS blank_rows,
    (SELECT count(*) FROM blanked WHERE coalesce(total_charges, '') = '') AS missing_before_drop,
    (SELECT count(*) FROM kept) AS kept_rows,
    (SELECT count(*) FROM kept WHERE total_charges = '') AS missing_after_drop,
    (SELECT count(*) FROM kept WHERE {TYPED_TOTAL} IS NULL) AS lost_in_conversion
"""

STAGE_SCHEMAS = f"WITH raw AS (FROM subscribers), typed AS {typed(billed('raw'))}\n" + union_all(
    f"""SELECT '{stage}' AS stage, {field_no} AS field_no, '{name}' AS field_name,
        replace(replace(lower(typeof(min({name}))), 'varchar', 'string'), 'integer', 'int')
            AS data_type,
        count(*) - count({name}) AS null_count FROM {stage}"""
    for stage in ("raw", "typed")
    for field_no, name in enumerate(RECORD_FIELDS, start=1)
)

DECIMAL_CAST_LOSSES = f"""
SELECT * FROM (
    SELECT row_id, customer_id, total_charges, {TYPED_TOTAL} AS converted, CASE
        WHEN NOT {is_number("total_charges")} THEN 'not_a_number'
        WHEN converted IS NULL THEN 'too_large'
        WHEN converted::DOUBLE <> {number("total_charges")} THEN 'rounded'
        WHEN converted <> TRY_CAST(total_charges AS DECIMAL(38, 30)) THEN 'rounded' END AS problem
    FROM {billed("subscribers")})
WHERE problem IS NOT NULL
"""

RECODE_SERVICE_FLAGS = f"""
SELECT row_id, {", ".join(map(folded, ADD_ON_FIELDS))},
    len(list_filter([{", ".join(ADD_ON_FIELDS)}], lambda v: v = 'No internet service'))::INT
        AS changed_fields
FROM subscribers
"""

FIELD_VALIDATION = f"""
WITH verdicts AS (
    SELECT field_name, CASE
        WHEN field_value IS NULL THEN 'null'
        WHEN trim(field_value, ' ') = '' THEN 'blank'
        WHEN field_name IN (SELECT field_name FROM field_domains) AND NOT EXISTS (
            FROM field_domains d
            WHERE d.field_name = v.field_name AND d.allowed_value = v.field_value) THEN 'invalid'
        WHEN field_name = 'tenure' AND tenure < 0 THEN 'invalid'
        WHEN field_name = 'monthly_charges'
            AND (monthly_charges < 0 OR NOT isfinite(monthly_charges)) THEN 'invalid'
        WHEN field_name = 'total_charges' AND {TYPED_TOTAL} IS NULL THEN 'invalid'
        ELSE 'valid' END AS verdict
    FROM {unpivot("subscriber_updates", RECORD_FIELDS)} v)
SELECT field_name,
    count(*) FILTER (verdict = 'null') AS null_count,
    count(*) FILTER (verdict = 'blank') AS blank_count,
    count(*) FILTER (verdict = 'invalid') AS invalid_count,
    count(*) FILTER (verdict = 'valid') AS valid_count
FROM (SELECT unnest({list(RECORD_FIELDS)}) AS field_name) LEFT JOIN verdicts USING (field_name)
GROUP BY field_name
"""

REPEATED_CUSTOMERS = f"""
SELECT customer_id, count(*) AS row_count,
    count(DISTINCT ({", ".join(RECORD_FIELDS)})) AS distinct_records,
    count(DISTINCT churn) FILTER (churn IN ('No', 'Yes')) = 2 AS outcome_conflict,
    max(row_id) AS last_row_id
FROM subscribers WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) > 1
"""

SUGGESTED_REPAIRS = rf"""
WITH counted AS (
    SELECT field_name, field_value, count(*) AS row_count
    FROM {unpivot("subscribers", [*CATEGORY_FIELDS, "churn", "total_charges"])}
    GROUP BY field_name, field_value)
SELECT field_name, field_value, row_count, min(allowed_value) AS repaired_value
FROM counted JOIN field_domains USING (field_name)
WHERE field_name <> 'total_charges'
    AND regexp_extract_all(lower(field_value), '[^\t\p{{Zs}}]+')
        = regexp_extract_all(lower(allowed_value), '[^\t\p{{Zs}}]+')
GROUP BY field_name, field_value, row_count
HAVING count(*) = 1 AND repaired_value <> field_value
UNION ALL
SELECT *, translate(field_value, '$, ', '') FROM counted
WHERE field_name = 'total_charges' AND NOT {is_number("field_value")}
    AND regexp_full_match(field_value, ' *-?\$?(\d{{1,3}}(,\d{{3}})+|\d+)(\.\d+)? *')
"""
