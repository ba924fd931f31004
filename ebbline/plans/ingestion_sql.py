"""DuckDB reference queries for the ingestion jobs."""

from ebbline.plans.shared_sql import (
    PARSED_LINES,
    SPLIT_LINES,
    parse_integer,
    is_number,
    latest,
)
from ebbline.schema import RECORD_FIELDS

CSV_QUARANTINE = f"""
SELECT line_id, file_name, line_no, raw_line, field_count, bad_field
FROM {PARSED_LINES} WHERE NOT well_formed
"""

INFER_CSV_SCHEMA = f"""
WITH cells AS (
    SELECT file_name, line_no, len(fields) AS width,
        generate_subscripts(fields, 1)::INT AS field_no, unnest(fields) AS cell
    FROM {SPLIT_LINES} WHERE raw_line <> '')
SELECT h.file_name, h.field_no, h.cell AS field_name, CASE
    WHEN count(v.cell) = 0 THEN 'string'
    WHEN count({parse_integer("v.cell")}) = count(v.cell) THEN 'int'
    WHEN count({parse_integer("v.cell", "BIGINT")}) = count(v.cell) THEN 'bigint'
    WHEN bool_and({is_number("v.cell")}) THEN 'double'
    ELSE 'string' END AS inferred_type
FROM (FROM cells WHERE line_no = 1) h
LEFT JOIN (FROM cells WHERE line_no > 1 AND cell <> '') v USING (file_name, width, field_no)
GROUP BY h.file_name, h.field_no, h.cell
"""

RESENT_EXPORTS = """
SELECT file_name, min(file_name) OVER (PARTITION BY records) AS original,
    len(records) AS record_count
FROM (
    SELECT file_name, list((line_no, raw_line) ORDER BY line_no) AS records
    FROM subscriber_lines WHERE line_no > 1 AND trim(raw_line, ' ') <> '' GROUP BY file_name)
QUALIFY file_name <> original
"""

MERGE_SUBSCRIBER_UPDATES = f"""
WITH winners AS {latest("subscriber_updates")}
SELECT {", ".join(RECORD_FIELDS)}, update_id, as_of FROM winners
UNION ALL
SELECT {", ".join(RECORD_FIELDS)}, NULL, NULL
FROM {latest("subscribers", order="row_id DESC")}
WHERE customer_id NOT IN (SELECT customer_id FROM winners)
"""
