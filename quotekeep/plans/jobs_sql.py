"""DuckDB reference SQL defining the expected output of the batch jobs."""

from quotekeep.plans import common_sql as sql
from quotekeep.schema import FIGURES, KEY, PRICES

_LOAD_TIME = "TIMESTAMP '2024-06-03 09:00:00'"
_RUN_RECORDS = "raw_quotes JOIN load_runs USING (run_id)"

_RAW_LINES = f"""(
    SELECT file_id, {", ".join(f"fields[list_position(header, '{name}')] AS {name}" for name in (*KEY, *FIGURES))}
    FROM (SELECT file_id, list_transform(records[1], lambda name: lower(name)) AS header, unnest(records[2:]) AS fields
          FROM ({sql.csv_rows("raw_files", "(?s).*[.]csv")}))
    WHERE list_has_all(header, {[*KEY, *FIGURES]}) AND len(fields) = len(header))"""


def _parse_market_time(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9:.]+(Z|[+-][0-9:]+)"
    return sql.parse_if_matches(
        expr,
        pattern,
        "make_timestamp(epoch_us(TRY_CAST({} AS TIMESTAMPTZ))) + INTERVAL 9 HOUR",
    )


_PARSED_COLUMNS = {
    "itmsnm": "nullif(fields[1], '')",
    "mrktctg": "nullif(fields[2], '')",
    **{
        name: sql.figure(name, f"fields[{position}]")
        for position, name in enumerate(FIGURES, 3)
    },
    "update_ts": _parse_market_time("fields[13]"),
    "modified": _parse_market_time("fields[14]"),
    "basdt": sql.parse_if_matches(
        "fields[15]", "[0-9]{4}-[0-9]{2}-[0-9]{2}", "TRY_CAST({} AS DATE)"
    ),
}
_TRANSFORMED_PATH_PATTERN = "transformed/[^/]*/[^/]*[.]csv"


def _parse_staged_lines(files_query: str) -> str:
    return f"""
    SELECT file_id, {sql.COLUMNS}
    FROM (SELECT file_id, fields, {", ".join(f"{expr} AS {name}" for name, expr in _PARSED_COLUMNS.items())}
          FROM (SELECT file_id, unnest(records[2:]) AS fields FROM ({files_query})))
    WHERE len(fields) = 15
      AND {" AND ".join(f"(fields[{n}] = '' OR {name} IS NOT NULL)" for n, name in enumerate(_PARSED_COLUMNS, 1))}"""


DAILY_QUOTES_JOB = sql.winners(
    sql.HISTORY, sql.typed(f"({sql.PAYLOAD_RECORDS})", "fetched_at")
)

EXTRACT_PAYLOADS_TO_CSV = f"""
    SELECT request_date, nullif(COLUMNS(* EXCLUDE (payload_id, request_date, fetched_at)), '') AS "\\0"
    FROM ({sql.PAYLOAD_RECORDS})"""

TRANSFORM_RAW_FILES = sql.typed(_RAW_LINES, _LOAD_TIME)

AGGREGATE_RAW_FILES = f"""
    SELECT basdt, {sql.PRICE_SUMS}, {_LOAD_TIME} AS update_ts, '' AS modified
    FROM (SELECT nullif(mrktctg, '') AS mrktctg,
                 {", ".join(f"{sql.integer(name)} AS {name}" for name in ("basdt", *PRICES))}
          FROM {_RAW_LINES})
    GROUP BY mrktctg, basdt"""

LOAD_STAGED_FILES = f"""
    {sql.HISTORY} UNION ALL SELECT {sql.COLUMNS} FROM ({_parse_staged_lines(sql.csv_rows("staged_files", _TRANSFORMED_PATH_PATTERN))})"""

RELOAD_FROM_STAGED_FILES = sql.winners(LOAD_STAGED_FILES)

# Every line break ends a record, and a line with an unclosed quote parses to an empty field list.
_ONE_RECORD_PER_LINE = rf"""
    SELECT file_id, [
        CASE WHEN regexp_matches(replace(line, '""', ''), '^(("[^"]*"|[^",][^,]*)?,)*"[^"]*$') THEN []
             ELSE [CASE WHEN cell LIKE ',"%"' THEN replace(cell[3:-2], '""', '"') ELSE cell[2:] END
                   FOR cell IN regexp_extract_all(',' || line, ',(("[^"]*")+|[^,]*)')] END
        FOR line IN regexp_extract_all(body, '[^\r\n]+')] AS records
    FROM staged_files WHERE regexp_full_match(file_path, '{_TRANSFORMED_PATH_PATTERN}')"""

BULK_LOAD_WITH_RECEIPTS = f"""
    WITH files AS ({_ONE_RECORD_PER_LINE}),
    accepted AS ({_parse_staged_lines("FROM files")}),
    merged AS ({sql.winners(sql.HISTORY, f"SELECT {sql.COLUMNS} FROM accepted")}),
    marked AS (
        SELECT file_id, wins FROM accepted a
        LEFT JOIN (SELECT *, true AS wins FROM merged) m ON {sql.null_safe_equals(sql.COLUMNS, "a", "m")})
    SELECT files.file_id, count(marked.file_id) AS accepted_lines,
           any_value(len(records[2:])) - count(marked.file_id) AS rejected_lines, count(wins) AS winning_lines
    FROM files LEFT JOIN marked ON files.file_id = marked.file_id GROUP BY files.file_id"""

REBUILD_FROM_LANDED_FILES = sql.winners(
    sql.typed(f"({sql.PAYLOAD_RECORDS})", "fetched_at"),
    sql.typed(
        f"{_RAW_LINES} JOIN (SELECT file_id, landed_at FROM raw_files) USING (file_id)",
        "landed_at",
    ),
)

SINGLE_DAY_RUN = sql.winners(
    sql.HISTORY,
    sql.typed(f"{_RUN_RECORDS} WHERE run_date = DATE '2023-09-14'", "started_at"),
)

BACKFILL_REPLAY = sql.winners(
    sql.HISTORY, sql.typed(f"{_RUN_RECORDS} WHERE run_kind = 'backfill'", "started_at")
)

CATCH_UP_WITH_RESUME = sql.winners(sql.HISTORY, sql.typed(_RUN_RECORDS, "started_at"))

RUN_LOG_APPEND = f"""
    SELECT log_year, num_of_rows FROM run_log
    UNION ALL
    SELECT year(started_at)::INTEGER, count(*) FROM {_RUN_RECORDS}
    WHERE run_mode = 'add_log' GROUP BY run_id, started_at"""

TYPED_PROJECTION = sql.typed(
    "raw_quotes LEFT JOIN load_runs USING (run_id)", "started_at"
)

_INVALID_FIGURE_CHECKS = ", ".join(
    f"CASE WHEN trim({name}, ' ') <> '' AND {sql.figure(name, name)} IS NULL THEN '{name}' END"
    for name in FIGURES
)
RAW_QUOTE_QUARANTINE = f"""
    SELECT * FROM (
        SELECT *, concat_ws(',',
            CASE WHEN {sql.parse_compact_date("basdt")} IS NULL THEN 'basdt' END,
            CASE WHEN coalesce(trim(itmsnm, ' '), '') = '' THEN 'itmsnm' END,
            CASE WHEN coalesce(trim(mrktctg, ' '), '') = '' THEN 'mrktctg' END,
            {_INVALID_FIGURE_CHECKS}) AS bad_fields
        FROM raw_quotes)
    WHERE bad_fields <> ''"""
