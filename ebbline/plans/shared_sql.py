"""DuckDB SQL fragments shared by the ``*_sql`` modules.

The reference queries independently validate the distributed jobs. They favour simplicity, using
whole-table windows and inequality joins, and are intended for small tables only.
"""

from collections.abc import Iterable

from ebbline.schema import RECORD_FIELDS


def is_number(expr: str) -> str:
    """Return a SQL predicate that checks whether a string expression is a valid number."""
    return rf"regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def number(expr: str) -> str:
    """Return SQL that parses a string expression as a double, or null if invalid."""
    return f"CASE WHEN {is_number(expr)} THEN TRY_CAST(trim({expr}, ' ') AS DOUBLE) END"


def parse_integer(expr: str, data_type: str = "INT") -> str:
    """Return SQL that parses a string expression as an integer, or null if invalid or space-padded."""
    is_integer = f"regexp_full_match({expr}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({expr} AS {data_type}) END"


def finite_or_null(expr: str) -> str:
    """Return SQL that casts a numeric expression to a double, or null if it is not finite."""
    return f"CASE WHEN isfinite(({expr})::DOUBLE) THEN ({expr})::DOUBLE END"


def union_all(queries: Iterable[str]) -> str:
    """Combine the queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def unpivot(source: str, fields: Iterable[str]) -> str:
    """Return SQL that unpivots fields to ``field_name`` and ``field_value``, keeping all columns."""
    field_queries = (
        f"SELECT *, '{name}' AS field_name, {name}::VARCHAR AS field_value FROM wide"
        for name in fields
    )
    return f"(WITH wide AS (FROM {source}) {union_all(field_queries)})"


def typed(source: str) -> str:
    """Return a subquery that casts ``total_charges`` to a decimal."""
    return f"(SELECT * REPLACE ({TYPED_TOTAL} AS total_charges) FROM {source})"


def billed(source: str) -> str:
    """Return a subquery that drops rows where ``total_charges`` is null or a single space."""
    return f"(FROM {source} WHERE total_charges IS NOT NULL AND total_charges <> ' ')"


def folded(name: str) -> str:
    """An add-on field with "No internet service" as "No"."""
    return (
        f"CASE WHEN {name} = 'No internet service' THEN 'No' ELSE {name} END AS {name}"
    )


def cleaned(source: str) -> str:
    """Return a subquery that applies all cleaning steps to the source."""
    recoded = f"{folded('online_security')}, {folded('tech_support')}"
    return f"(SELECT * REPLACE ({recoded}) FROM {typed(billed(source))})"


def latest(
    source: str, per: str = "customer_id", order: str = "as_of DESC, update_id DESC"
) -> str:
    """Return SQL for the first row by ``order`` in each partition, excluding null customer IDs."""
    is_first_row = f"row_number() OVER (PARTITION BY {per} ORDER BY {order}) = 1"
    return f"(FROM {source} WHERE customer_id IS NOT NULL QUALIFY {is_first_row})"


def with_model_scores(source: str) -> str:
    """Return a subquery that adds the deployed model's ``margin`` and ``probability``.

    The source's charge columns must already be numeric.
    """
    return f"""(
    SELECT *, 1 / (1 + exp(-2 * margin::DOUBLE)) AS probability
    FROM (
        SELECT r.*, CASE WHEN {IS_SCORABLE} THEN (
            SELECT coalesce(sum(leaf_value), 0) FROM model_leaves
            WHERE monthly_low < r.monthly_charges AND r.monthly_charges <= monthly_high
              AND total_low < r.total_charges::DOUBLE AND r.total_charges::DOUBLE <= total_high
        ) END::DECIMAL(18, 6) AS margin
        FROM {source} r))"""


_DECIMAL_TOTAL = "TRY_CAST(trim(total_charges, ' ') AS DECIMAL(18, 2))"
TYPED_TOTAL = f"""CASE
    WHEN abs({number("total_charges")}) < 0.001 THEN 0
    WHEN {is_number("total_charges")} AND abs({_DECIMAL_TOTAL}) < 10000 THEN {_DECIMAL_TOTAL}
END::DECIMAL(6, 2)"""

IS_SCORABLE = "isfinite(monthly_charges) AND total_charges IS NOT NULL"
KNOWN_OUTCOMES = "(FROM subscribers WHERE churn IN ('No', 'Yes'))"
LABELLED_EXAMPLES = (
    f"(SELECT *, (churn = 'Yes')::INT::DOUBLE AS label FROM {typed(KNOWN_OUTCOMES)} "
    f"WHERE {IS_SCORABLE})"
)

CHURN_COUNTS = "count(*) AS row_count, count(*) FILTER (churn = 'Yes') AS churned"
OUTCOME_COUNT_COLUMNS = """
    count(*) FILTER (churn = 'No') AS no_count,
    count(*) FILTER (churn = 'Yes') AS yes_count,
    count(*) FILTER (churn IS NULL OR churn NOT IN ('No', 'Yes')) AS other_count"""
CONFUSION_MATRIX_COLUMNS = """
    count(*) FILTER (margin > 0 AND churn = 'Yes') AS true_positives,
    count(*) FILTER (margin > 0 AND churn = 'No') AS false_positives,
    count(*) FILTER (margin <= 0 AND churn = 'Yes') AS false_negatives,
    count(*) FILTER (margin <= 0 AND churn = 'No') AS true_negatives,
    avg(((margin > 0) = (churn = 'Yes'))::INT) AS accuracy"""

SPLIT_LINES = """(
    SELECT *, list_transform(
        regexp_extract_all(raw_line || ',', '("[^"]*"|[^,]*),', 1),
        lambda field: regexp_replace(field, '^"([^"]*)"$', '\\1')) AS fields
    FROM subscriber_lines)"""

_TEXT_COLUMNS = ", ".join(
    f"nullif(fields[{position}], '') AS {name}"
    for position, name in enumerate(RECORD_FIELDS, start=1)
)
PARSED_LINES = f"""(
    SELECT * REPLACE (
            {parse_integer("senior_citizen")} AS senior_citizen,
            {parse_integer("tenure")} AS tenure,
            {number("monthly_charges")} AS monthly_charges),
        field_count = 21 AND bad_field IS NULL AS well_formed
    FROM (
        SELECT *, CASE
            WHEN field_count <> 21 THEN NULL
            WHEN senior_citizen IS NOT NULL AND {parse_integer("senior_citizen")} IS NULL
                THEN 'senior_citizen'
            WHEN tenure IS NOT NULL AND {parse_integer("tenure")} IS NULL THEN 'tenure'
            WHEN NOT {is_number("monthly_charges")} THEN 'monthly_charges'
        END AS bad_field
        FROM (
            SELECT * EXCLUDE (fields), len(fields)::INT AS field_count, {_TEXT_COLUMNS}
            FROM {SPLIT_LINES} WHERE line_no > 1 AND trim(raw_line, ' ') <> '')))"""
