"""DuckDB SQL stating what the drop-file queries return, used to test them.

The SQL runs over views named after the tables (drop_files, drop_lines, ...).
It follows the same reading rules as the Spark jobs, written independently:
one ordered window per file instead of block-wise ranking, list functions
instead of maps.
"""

NULL_TOKENS_SQL = ("('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
                   "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')")
NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
REQUIRED_SQL = "['user_id', 'order_dow', 'order_hour_of_day', 'days_since_prior']"


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}, ' '), '{NUMBER_RE}') THEN TRY_CAST(trim({x}, ' ') AS DOUBLE) END)"


def _unquote(x: str) -> str:
    return (f"(CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
            f"THEN replace(substr({x}, 2, length({x}) - 2), '\"\"', '\"') ELSE {x} END)")


# Parsed drops: manifest (one row per .csv file) and parsed (one row per data row).
PARSED_CTE = f"""
lines AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 AND starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END AS text
  FROM (SELECT file_name, line_no,
               CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t
        FROM drop_lines WHERE ends_with(file_name, '.csv'))
),
nonblank AS (
  SELECT file_name, line_no,
         row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS pos,
         regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw
  FROM lines WHERE trim(text, ' ') <> ''
),
heads AS (
  SELECT file_name, list_transform(raw, lambda x: {_unquote('x')}) AS header FROM nonblank WHERE pos = 0
),
widths AS (SELECT file_name, max(len(raw)) AS max_width, count(*) - 1 AS data_rows FROM nonblank GROUP BY file_name),
files AS (
  SELECT f.file_name,
         l.file_name IS NOT NULL AND coalesce(w.max_width <= len(h.header), true) AS readable,
         h.header, w.data_rows
  FROM (SELECT file_name FROM drop_files WHERE ends_with(file_name, '.csv')) f
  LEFT JOIN (SELECT DISTINCT file_name FROM drop_lines) l USING (file_name)
  LEFT JOIN heads h USING (file_name)
  LEFT JOIN widths w USING (file_name)
),
manifest AS (
  SELECT file_name, readable,
         CASE WHEN readable THEN header END AS header,
         CAST(CASE WHEN readable THEN coalesce(data_rows, 0) ELSE 0 END AS BIGINT) AS row_count,
         CASE WHEN readable AND header IS NOT NULL
              THEN list_filter({REQUIRED_SQL}, lambda c: NOT list_contains(header, c))
              ELSE {REQUIRED_SQL} END AS missing_columns
  FROM files
),
parsed AS (
  SELECT n.file_name, CAST(n.pos - 1 AS BIGINT) AS row_idx, h.header,
         list_transform(list_transform(range(len(h.header)), lambda i: {_unquote('n.raw[i + 1]')}),
                        lambda u: CASE WHEN u IN {NULL_TOKENS_SQL} THEN NULL ELSE u END) AS vals
  FROM nonblank n JOIN heads h USING (file_name) JOIN files f USING (file_name)
  WHERE n.pos >= 1 AND f.readable
),
cellv AS (
  SELECT *,
         list_contains(header, 'user_id') AS p_user, vals[list_position(header, 'user_id')] AS v_user,
         list_contains(header, 'order_dow') AS p_dow, vals[list_position(header, 'order_dow')] AS v_dow,
         list_contains(header, 'order_hour_of_day') AS p_hour, vals[list_position(header, 'order_hour_of_day')] AS v_hour,
         list_contains(header, 'days_since_prior') AS p_gap, vals[list_position(header, 'days_since_prior')] AS v_gap,
         row_number() OVER (PARTITION BY file_name, list_transform(vals, lambda v:
             coalesce('n:' || CAST({_num('v')} + 0.0 AS VARCHAR), 't:' || v, 'null')) ORDER BY row_idx) > 1 AS dup
  FROM parsed
),
flags AS (
  SELECT file_name, row_idx, header, vals,
         list_filter([
           CASE WHEN NOT list_has_all(header, {REQUIRED_SQL}) THEN 'missing_column' END,
           CASE WHEN (p_user AND v_user IS NULL) OR (p_dow AND v_dow IS NULL) OR (p_hour AND v_hour IS NULL)
                     OR (p_gap AND v_gap IS NULL) THEN 'null' END,
           CASE WHEN (v_dow IS NOT NULL AND {_num('v_dow')} IS NULL) OR (v_hour IS NOT NULL AND {_num('v_hour')} IS NULL)
                     OR (v_gap IS NOT NULL AND {_num('v_gap')} IS NULL) THEN 'not_numeric' END,
           CASE WHEN coalesce(NOT ({_num('v_dow')} BETWEEN 0 AND 6), false)
                     OR coalesce(NOT ({_num('v_hour')} BETWEEN 0 AND 23), false)
                     OR coalesce(NOT ({_num('v_gap')} BETWEEN 0 AND 30), false) THEN 'out_of_range' END,
           CASE WHEN dup THEN 'duplicate' END], lambda r: r IS NOT NULL) AS reasons
  FROM cellv
),
stats AS (
  SELECT m.file_name, m.row_count AS rows_total,
         CAST(coalesce(b.bad, 0) AS BIGINT) AS rows_invalid,
         len(m.missing_columns) > 0 AS missing_column
  FROM manifest m LEFT JOIN (SELECT file_name, count(*) FILTER (WHERE len(reasons) > 0) AS bad
                             FROM flags GROUP BY file_name) b USING (file_name)
),
graded AS (
  SELECT *, rows_total - rows_invalid AS rows_valid,
         CASE WHEN missing_column OR rows_invalid * 2 > rows_total THEN 'High'
              WHEN rows_invalid > 0 AND rows_invalid * 10 >= rows_total THEN 'Medium'
              WHEN rows_invalid > 0 THEN 'Low' ELSE 'None' END AS criticality,
         CASE WHEN rows_total = 0 OR rows_invalid >= rows_total THEN 'bad'
              WHEN rows_invalid = 0 THEN 'good' ELSE 'split' END AS route
  FROM stats
)
"""


def _with(tail: str) -> str:
    return f"WITH {PARSED_CTE}\n{tail}"


PARSE_DROP_FILES_SQL = _with("SELECT file_name, row_idx, map(header, vals) AS cells FROM parsed")
DROP_FILE_MANIFEST_SQL = _with(
    "SELECT file_name, readable, header, row_count, missing_columns, len(missing_columns) > 0 AS missing_column "
    "FROM manifest")
MISSING_REQUIRED_COLUMNS_SQL = _with(
    "SELECT file_name, missing_columns AS missing, len(missing_columns) > 0 AS missing_column, "
    "CAST(CASE WHEN len(missing_columns) > 0 THEN row_count ELSE 0 END AS BIGINT) AS rows_marked_bad FROM manifest")
REQUIRE_FEATURE_COLUMNS_SQL = _with(
    "SELECT file_name, m AS missing, len(m) = 0 AS ok FROM (SELECT file_name, "
    "CASE WHEN readable AND header IS NOT NULL THEN list_filter(['order_dow', 'order_hour_of_day', "
    "'days_since_prior'], lambda c: NOT list_contains(header, c)) ELSE ['order_dow', 'order_hour_of_day', "
    "'days_since_prior'] END AS m FROM manifest)")
NULL_REQUIRED_CELLS_SQL = _with("""
SELECT file_name, row_idx, column_name FROM (
  SELECT file_name, row_idx, 'user_id' AS column_name FROM cellv WHERE p_user AND v_user IS NULL
  UNION ALL SELECT file_name, row_idx, 'order_dow' FROM cellv WHERE p_dow AND v_dow IS NULL
  UNION ALL SELECT file_name, row_idx, 'order_hour_of_day' FROM cellv WHERE p_hour AND v_hour IS NULL
  UNION ALL SELECT file_name, row_idx, 'days_since_prior' FROM cellv WHERE p_gap AND v_gap IS NULL)""")
_FEATURE_CELLS = """
feature_cells AS (
  SELECT file_name, row_idx, 'order_dow' AS column_name, v_dow AS value, 0 AS lo, 6 AS hi FROM cellv WHERE v_dow IS NOT NULL
  UNION ALL SELECT file_name, row_idx, 'order_hour_of_day', v_hour, 0, 23 FROM cellv WHERE v_hour IS NOT NULL
  UNION ALL SELECT file_name, row_idx, 'days_since_prior', v_gap, 0, 30 FROM cellv WHERE v_gap IS NOT NULL)"""
NON_NUMERIC_CELLS_SQL = f"WITH {PARSED_CTE}, {_FEATURE_CELLS}\n" \
    f"SELECT file_name, row_idx, column_name, value FROM feature_cells WHERE {_num('value')} IS NULL"
OUT_OF_RANGE_CELLS_SQL = f"WITH {PARSED_CTE}, {_FEATURE_CELLS}\n" \
    f"SELECT file_name, row_idx, column_name, {_num('value')} AS value FROM feature_cells " \
    f"WHERE {_num('value')} IS NOT NULL AND NOT ({_num('value')} BETWEEN lo AND hi)"
DUPLICATE_ROWS_IN_FILE_SQL = _with(f"""
SELECT file_name, row_idx, first_row_idx FROM (
  SELECT file_name, row_idx, min(row_idx) OVER (PARTITION BY file_name, k) AS first_row_idx
  FROM (SELECT file_name, row_idx, list_transform(vals, lambda v:
          coalesce('n:' || CAST({_num('v')} + 0.0 AS VARCHAR), 't:' || v, 'null')) AS k FROM parsed))
WHERE row_idx > first_row_idx""")
FLAG_BAD_ROWS_SQL = _with("SELECT file_name, row_idx, reasons, len(reasons) > 0 AS is_bad FROM flags")
FILE_QUALITY_STATS_SQL = _with(
    "SELECT file_name, rows_total, rows_valid, rows_invalid, "
    "CASE WHEN rows_total > 0 THEN 100.0 * rows_invalid / rows_total ELSE 0.0 END AS invalid_pct FROM graded")
FILE_CRITICALITY_SQL = _with("SELECT file_name, missing_column, rows_total, rows_invalid, criticality FROM graded")
QUALITY_ALERTS_SQL = _with("""
SELECT criticality, file_name, rows_invalid AS bad, rows_total AS total,
       CASE WHEN rows_total = 0 THEN '0.0' ELSE
         CAST(t // 10 AS VARCHAR) || '.' || CAST(t % 10 AS VARCHAR) END AS pct,
       missing_column
FROM (SELECT *, CASE WHEN rows_total = 0 THEN 0 ELSE
        CASE WHEN 2 * ((1000 * rows_invalid) % rows_total) > rows_total THEN (1000 * rows_invalid) // rows_total + 1
             WHEN 2 * ((1000 * rows_invalid) % rows_total) = rows_total
               THEN (1000 * rows_invalid) // rows_total + ((1000 * rows_invalid) // rows_total) % 2
             ELSE (1000 * rows_invalid) // rows_total END END AS t
      FROM graded WHERE criticality IN ('Medium', 'High'))""")
INGEST_DROPS_SQL = _with(
    "SELECT file_name, rows_total, rows_valid, rows_invalid, missing_column, criticality, route FROM graded")
ROUTE_DROP_ROWS_SQL = _with("""
SELECT f.file_name, f.row_idx,
       CASE WHEN g.route = 'split' THEN CASE WHEN len(f.reasons) > 0 THEN 'bad' ELSE 'good' END ELSE g.route END AS zone,
       CASE WHEN g.route = 'split' THEN (CASE WHEN len(f.reasons) > 0 THEN 'bad_' ELSE 'good_' END) || f.file_name
            ELSE f.file_name END AS output_name
FROM flags f JOIN graded g USING (file_name)""")
_GOOD_NAMES = """
good_names AS (SELECT DISTINCT CASE WHEN g.route = 'split' THEN 'good_' || f.file_name ELSE f.file_name END AS file_name
               FROM flags f JOIN graded g USING (file_name)
               WHERE g.route = 'good' OR (g.route = 'split' AND len(f.reasons) = 0)),
ledger AS (SELECT DISTINCT trim(line, ' ') AS file_name FROM ledger_lines WHERE trim(line, ' ') <> '')"""
UNSCORED_FILES_SQL = f"WITH {PARSED_CTE}, {_GOOD_NAMES}\n" \
    "SELECT file_name, CAST(row_number() OVER (ORDER BY file_name) AS INTEGER) AS position " \
    "FROM good_names WHERE file_name NOT IN (SELECT file_name FROM ledger)"
MARK_SCORED_SQL = f"WITH {PARSED_CTE}, {_GOOD_NAMES}\n" \
    "SELECT file_name FROM ledger UNION SELECT file_name FROM good_names"
