"""DuckDB SQL equivalent of the final output of the CSV cleaning stream."""

from ebbline.plans.shared_sql import PARSED_LINES, cleaned
from ebbline.schema import RECORD_FIELDS

STREAM_CSV_CLEAN = f"""
WITH records AS (FROM {PARSED_LINES} WHERE well_formed)
SELECT line_id, {", ".join(RECORD_FIELDS)} FROM {cleaned("records")}
"""
