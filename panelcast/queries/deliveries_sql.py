"""DuckDB SQL reference queries for the CSV jobs."""

from panelcast.sources.csv_inputs import CSV_COLUMNS

_FIELD_PATTERN = """(?:"(?:[^"]|"")*"|[^",]*)"""
_NULL_TOKENS = "('', 'NA', 'N/A', 'NaN', 'null')"
# Cast expression for each SQL type; {0} is the placeholder for the string to parse.
_CAST_TEMPLATES = {
    "bigint": "CASE WHEN {0} SIMILAR TO '[+-]?[0-9]+' THEN try_cast({0} AS BIGINT) END",
    "int": "CASE WHEN {0} SIMILAR TO '[+-]?[0-9]+' THEN try_cast({0} AS INT) END",
    "double": (
        "CASE WHEN {0} SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?' "
        "AND isfinite(try_cast({0} AS DOUBLE)) THEN try_cast({0} AS DOUBLE) END"
    ),
    "boolean": "CASE lower({0}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    "date": (
        "CASE WHEN {0} SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T].*)?' "
        "AND {0} NOT LIKE '0000%' THEN try_cast({0}[:10] AS DATE) END"
    ),
    "string": "{0}",
}
_TEXT_COLUMNS = ", ".join(
    f"fields[list_position(header, '{header_name}')] AS {column}_text"
    for header_name, (column, _) in CSV_COLUMNS.items()
)
_TYPED_COLUMNS = ", ".join(
    f"CASE WHEN {column}_text NOT IN {_NULL_TOKENS} "
    f"THEN {_CAST_TEMPLATES[sql_type].format(column + '_text')} END AS {column}"
    for column, sql_type in CSV_COLUMNS.values()
)
_IS_PARSEABLE = " AND ".join(
    f"({column} IS NOT NULL OR coalesce({column}_text, '') IN {_NULL_TOKENS})"
    for column, _ in CSV_COLUMNS.values()
)

PARSED_LINES_CTE = rf"""
files AS (
    SELECT file_id, file_kind,
           regexp_extract_all(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '[^\r\n]+') AS lines
    FROM csv_files
), split AS (
    SELECT file_id, file_kind, line_no,
           CASE WHEN line SIMILAR TO '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*' THEN list_transform(
               regexp_extract_all(line || ',', '({_FIELD_PATTERN}),', 1),
               lambda f: trim(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, ' ')
           ) END AS fields
    FROM (SELECT file_id, file_kind, unnest(lines) AS line, unnest(range(len(lines))) AS line_no
          FROM files)
), headers AS (
    SELECT file_id, coalesce(fields, []) AS header FROM split WHERE line_no = 0
), texts AS (
    SELECT file_id, file_kind, coalesce(len(fields) <= len(header), false) AS fits, {_TEXT_COLUMNS}
    FROM split JOIN headers USING (file_id) WHERE line_no > 0
), parsed AS (
    SELECT *, fits AND {_IS_PARSEABLE} AS accepted FROM (SELECT *, {_TYPED_COLUMNS} FROM texts)
)"""

CSV_LOAD_INPUTS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_id, file_kind, store_id, dept_id, week_date, is_holiday, weekly_sales, temperature,
       fuel_price, cpi, unemployment, store_type, store_size
FROM parsed WHERE accepted
"""

_NARROWEST_TYPE = """
CASE WHEN sum(n_values) OVER {0} = 0 THEN 'empty'
     WHEN bool_and(n_bigints = n_values) OVER {0} THEN 'bigint'
     WHEN bool_and(n_doubles = n_values) OVER {0} THEN 'double'
     WHEN bool_and(n_booleans = n_values) OVER {0} THEN 'boolean' ELSE 'string' END"""

_CELLS_CTE = f"""
{PARSED_LINES_CTE}, listed AS (
    SELECT file_id, unnest(header) AS column_name, unnest(range(1, len(header) + 1)) AS column_no
    FROM headers
), accepted AS (
    SELECT file_id, fields FROM split JOIN headers USING (file_id)
    WHERE line_no > 0 AND len(fields) <= len(header)
), cells AS (
    SELECT listed.*, fields IS NOT NULL AS is_line,
           CASE WHEN fields[column_no] NOT IN {_NULL_TOKENS} THEN fields[column_no] END AS cell
    FROM listed LEFT JOIN accepted USING (file_id)
)"""

CSV_LOAD_INFERRED_SQL = f"""
WITH {_CELLS_CTE}, measured AS (
    SELECT file_id, column_no, column_name, count(cell) AS n_values,
           count(*) FILTER (is_line AND cell IS NULL) AS n_nulls,
           count(whole) AS n_bigints, count(amount) AS n_doubles, count(flag) AS n_booleans,
           sum(whole) AS whole_total, sum(amount) AS amount_total,
           count(*) FILTER (flag) AS n_true, sum(length(cell)) AS n_chars
    FROM (SELECT *, {_CAST_TEMPLATES["bigint"].format("cell")} AS whole,
                 {_CAST_TEMPLATES["double"].format("cell")} AS amount,
                 {_CAST_TEMPLATES["boolean"].format("cell")} AS flag FROM cells)
    GROUP BY ALL
), typed AS (
    SELECT measured.*, file_kind, {_NARROWEST_TYPE.format("own")} AS file_type,
           {_NARROWEST_TYPE.format("namesakes")} AS table_type
    FROM measured JOIN csv_files USING (file_id)
    WINDOW own AS (PARTITION BY file_id, column_no),
           namesakes AS (PARTITION BY file_kind, column_name)
)
SELECT file_id, file_kind, column_no::INT AS column_no, column_name, file_type, table_type,
       n_values, n_nulls,
       CASE file_type WHEN 'bigint' THEN whole_total::DOUBLE WHEN 'double' THEN amount_total
            WHEN 'boolean' THEN n_true WHEN 'string' THEN n_chars::DOUBLE END AS control_total
FROM typed
"""

CSV_STRAY_VALUES_SQL = f"""
WITH {_CELLS_CTE}, natures AS (
    SELECT cells.*, file_kind,
           CASE WHEN {_CAST_TEMPLATES["double"].format("cell")} IS NOT NULL THEN 'number'
                WHEN {_CAST_TEMPLATES["boolean"].format("cell")} IS NOT NULL THEN 'flag'
                ELSE 'word' END AS nature
    FROM cells JOIN csv_files USING (file_id) WHERE cell IS NOT NULL
), usual AS (
    SELECT file_kind, column_name, nature AS expected FROM natures
    GROUP BY file_kind, column_name, nature
    QUALIFY 100 * count(*) >= 90 * sum(count(*)) OVER (PARTITION BY file_kind, column_name)
)
SELECT file_id, file_kind, column_no::INT AS column_no, column_name, expected, cell AS "value",
       count(*) AS n_lines
FROM natures JOIN usual USING (file_kind, column_name)
WHERE expected NOT IN ('word', nature) GROUP BY ALL
"""

CSV_FILE_AUDIT_SQL = f"""
WITH {PARSED_LINES_CTE}, counts AS (
    SELECT file_id, count(accepted) AS n_lines, count(*) FILTER (accepted) AS n_accepted,
           count(*) FILTER (NOT accepted) AS n_rejected
    FROM csv_files LEFT JOIN parsed USING (file_id) GROUP BY file_id
), expected (file_kind, wanted) AS (
    VALUES ('train', ['Store', 'Dept', 'Date', 'Weekly_Sales', 'IsHoliday']),
           ('test', ['Store', 'Dept', 'Date', 'IsHoliday']),
           ('features',
            ['Store', 'Date', 'Temperature', 'Fuel_Price', 'CPI', 'Unemployment', 'IsHoliday']),
           ('stores', ['Store', 'Type', 'Size'])
)
SELECT file_id, file_kind, n_lines, n_accepted, n_rejected,
       coalesce(array_to_string(
           list_filter(wanted, lambda w: list_contains(header, w) IS NOT TRUE), ','), ''
       ) AS missing_columns,
       CASE WHEN csv_text <> ''
            THEN nullif(min(file_id) OVER (PARTITION BY file_kind, csv_text), file_id)
       END AS copy_of
FROM csv_files JOIN counts USING (file_id)
LEFT JOIN headers USING (file_id) LEFT JOIN expected USING (file_kind)
"""

PARSE_DATES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT week_date_text AS date_text,
       CASE WHEN week_date_text IN {_NULL_TOKENS} THEN 'missing'
            WHEN week_date IS NULL THEN 'invalid' ELSE 'parsed' END AS outcome,
       week_date AS parsed_date, count(*) AS n_lines, count(DISTINCT file_id) AS n_files
FROM parsed WHERE week_date_text IS NOT NULL GROUP BY ALL
"""

CSV_WRITE_PREDICTIONS_SQL = """
SELECT issued_on, store_id, dept_id, week_date, is_holiday,
       CASE WHEN isfinite(pred_depthwise) AND isfinite(pred_leaf_budget)
            THEN (pred_depthwise + pred_leaf_budget) / 2 END AS prediction
FROM issued_forecasts
"""
