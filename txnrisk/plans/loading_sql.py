"""DuckDB SQL equivalents of the loading jobs."""

from txnrisk.sources.layouts import LAYOUTS, TRANSACTIONS, USERS, FieldSpec, TableLayout

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?"

_SPLIT_LINES = f"""
SELECT batch_id, table_name, line_no,
       CASE WHEN regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN
           [CASE WHEN raw LIKE '"%' THEN replace(raw[2:-3], '""', '"') ELSE nullif(raw[:-2], '') END
            FOR raw IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},')]
       END AS fields
FROM csv_lines
"""


def _build_cast_sql(field: FieldSpec, expr: str) -> str:
    return {
        "string": expr,
        "uuid": f"CASE WHEN regexp_full_match({expr}, '[[:xdigit:]]{{8}}(-[[:xdigit:]]{{4}}){{3}}-[[:xdigit:]]{{12}}') "
        f"THEN lower({expr}) END",
        "int": rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS INTEGER) END",
        "bigint": rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN try_cast({expr} AS BIGINT) END",
        "boolean": f"CASE WHEN lower({expr}) IN ('true', 't', 'yes', 'y', '1') THEN true "
        f"WHEN lower({expr}) IN ('false', 'f', 'no', 'n', '0') THEN false END",
        "date": f"CASE WHEN regexp_full_match({expr}, '{_DATE_PATTERN}') AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END",
        "timestamp_ntz": f"CASE WHEN regexp_full_match({expr}, '{_DATE_PATTERN}[ T]{_TIME_PATTERN}') "
        f"AND {expr} >= '0001' THEN try_cast({expr} AS TIMESTAMP) END",
    }[field.kind]


def _build_validation_sql(layout: TableLayout) -> str:
    """Build a query that returns each record's typed columns, its key as a string, and its validation errors."""
    cast_exprs, error_exprs = [], []
    for position, field in enumerate(layout.fields, 1):
        raw_expr = f"fields[{position}]"
        cast_exprs.append(f'{_build_cast_sql(field, raw_expr)} AS "{field.name}"')
        error_exprs.append(f"""{{'column_name': '{field.name}', 'fault': CASE
            WHEN {raw_expr} IS NULL THEN CASE WHEN {field.required} THEN 'not_null' END
            WHEN length({raw_expr}) > {field.max_length or 'NULL'} THEN 'too_long'
            WHEN "{field.name}" IS NULL THEN 'bad_type' END}}""")
    return f"""
    SELECT *, {layout.key or 'NULL'}::VARCHAR AS key_value, '{layout.key}' AS key_column,
           CASE WHEN len(fields) = {len(layout.fields)} THEN [f FOR f IN [{', '.join(error_exprs)}] IF f.fault IS NOT NULL]
                ELSE [{{'column_name': '*', 'fault': 'malformed'}}] END AS faults
    FROM (SELECT *, {', '.join(cast_exprs)} FROM ({_SPLIT_LINES}) WHERE table_name = '{layout.name}' AND line_no > 1)
    """


def _build_accepted_sql(layout: TableLayout) -> str:
    return f"""
    SELECT {', '.join(layout.columns)}, batch_id, line_no FROM ({_build_validation_sql(layout)}) WHERE len(faults) = 0
    QUALIFY row_number() OVER (PARTITION BY key_value ORDER BY batch_id, line_no) = 1
    """


VALIDATED_TRANSACTIONS = _build_validation_sql(TRANSACTIONS)
VALIDATED_USERS = _build_validation_sql(USERS)
ACCEPTED_TRANSACTIONS = _build_accepted_sql(TRANSACTIONS)
ACCEPTED_USERS = _build_accepted_sql(USERS)

_ALL_VALIDATED = " UNION ALL ".join(
    f"SELECT batch_id, table_name, line_no, key_column, key_value, faults FROM ({_build_validation_sql(layout)})"
    for layout in LAYOUTS
)

FILE_STATUSES = f"""
WITH checked AS MATERIALIZED ({_ALL_VALIDATED}),
files AS (
    SELECT batch_id, table_name, count(line_no) AS records, count(*) FILTER (len(faults) > 0) AS bad_records,
           count(key_value) > count(DISTINCT key_value) OR bad_records > 0 AS invalid
    FROM (SELECT DISTINCT batch_id, table_name FROM csv_lines
          WHERE table_name IN {tuple(layout.name for layout in LAYOUTS)})
    LEFT JOIN checked USING (batch_id, table_name)
    GROUP BY batch_id, table_name),
valid AS (
    SELECT batch_id, table_name, key_value FROM checked JOIN files USING (batch_id, table_name) WHERE NOT invalid),
conflicts AS (
    SELECT DISTINCT later.batch_id, table_name, true AS clashes
    FROM valid later JOIN valid earlier USING (table_name, key_value) WHERE earlier.batch_id < later.batch_id)
SELECT batch_id, table_name, records, bad_records,
       CASE WHEN invalid THEN 'invalid' WHEN clashes THEN 'conflict' ELSE 'loaded' END AS status,
       CASE WHEN status = 'loaded' THEN records ELSE 0 END AS rows_loaded
FROM files LEFT JOIN conflicts USING (batch_id, table_name)
"""

CONSTRAINT_VIOLATIONS = f"""
WITH checked AS MATERIALIZED ({_ALL_VALIDATED})
SELECT table_name, column_name, fault, count(*) AS violations, count(DISTINCT batch_id) AS batches
FROM (SELECT batch_id, table_name, unnest(faults, recursive := true) FROM checked
      UNION ALL
      SELECT batch_id, table_name, key_column, 'duplicate_key' FROM checked
      WHERE len(faults) = 0 AND key_value IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY table_name, key_value ORDER BY batch_id, line_no) > 1)
GROUP BY ALL
"""

INFERRED_COLUMNS = rf"""
WITH lines AS MATERIALIZED ({_SPLIT_LINES}),
cells AS (
    SELECT batch_id, table_name, line_no, len(fields) AS width, unnest(fields) AS cell,
           generate_subscripts(fields, 1)::INTEGER AS ordinal
    FROM lines)
SELECT batch_id, table_name, ordinal, header.cell AS column_name,
       CASE WHEN count(content) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(content, '[+-]?\d+'))
                 AND count(try_cast(content AS BIGINT)) = count(content) THEN 'bigint'
            WHEN bool_and(regexp_full_match(content, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
            WHEN bool_and(lower(content) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
       count(content) AS present_values, count(body.line_no) - count(content) AS missing_values
FROM (SELECT * FROM cells WHERE line_no = 1) header
LEFT JOIN (SELECT *, nullif(cell, '') AS content FROM cells WHERE line_no > 1) body
     USING (batch_id, table_name, width, ordinal)
GROUP BY batch_id, table_name, ordinal, header.cell
"""

APPENDED_TRANSACTIONS = f"""
SELECT *, NULL::BIGINT AS batch_id FROM transactions
UNION ALL BY NAME
SELECT * EXCLUDE (line_no) FROM ({ACCEPTED_TRANSACTIONS}) WHERE id NOT IN (SELECT id FROM transactions)
"""

COMPLETE_MESSAGES = f"""
SELECT DISTINCT * EXCLUDE (sent_at) FROM transaction_feed
WHERE {' AND '.join(f'{name} IS NOT NULL' for name in TRANSACTIONS.required)}
"""

LATEST_MESSAGES = f"""
SELECT * FROM ({COMPLETE_MESSAGES}) QUALIFY message_id = max(message_id) OVER (PARTITION BY id)
"""

MERGED_TRANSACTIONS = f"""
WITH winners AS ({LATEST_MESSAGES})
SELECT *, NULL::BIGINT AS message_id, 'kept' AS change_kind FROM transactions WHERE id NOT IN (SELECT id FROM winners)
UNION ALL BY NAME
SELECT *, CASE WHEN id IN (SELECT id FROM transactions) THEN 'updated' ELSE 'inserted' END AS change_kind FROM winners
"""
