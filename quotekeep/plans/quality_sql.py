"""DuckDB reference queries that define the expected output of the data quality reports."""

from quotekeep.plans import common_sql as sql
from quotekeep.schema import FIGURES, RAW_COLUMNS

_RAW_FILES = sql.csv_rows("raw_files", "(?s).*[.]csv")
_CODE_OBSERVATIONS = f"""
    SELECT * FROM (SELECT srtncd, {sql.ITEM}, {sql.parse_compact_date("basdt")} AS basdt FROM raw_quotes)
    WHERE srtncd <> '' AND itmsnm <> '' AND mrktctg <> '' AND basdt IS NOT NULL"""

PAYLOAD_GATE_REPORT = f"""
    SELECT payload_id, request_date,
           CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN json_type(doc, '$.response.body') IS DISTINCT FROM 'OBJECT' THEN 'no_body'
                WHEN len(records) = 0 THEN 'empty' ELSE 'ok' END AS status,
           json_extract_string(doc, '$.response.header.resultCode') AS result_code,
           len(records) AS record_count,
           len(list_filter(records, lambda r:
               json_extract_string(r, '$.basDt') IS DISTINCT FROM strftime(request_date, '%Y%m%d')
           )) AS off_date_count
    FROM ({sql.PAYLOADS})"""

PAYLOAD_PAGING_CHECK = f"""
    WITH paged AS (
        SELECT fetch_id, fetched_at, payload_id, len(records) AS n,
               {sql.integer("json_extract(doc, '$.response.body.pageNo')::VARCHAR")} AS page_no,
               {sql.integer("json_extract(doc, '$.response.body.totalCount')::VARCHAR")} AS total
        FROM ({sql.PAYLOADS})),
    counting AS (
        SELECT * FROM paged WHERE page_no IS NOT NULL AND total IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY fetch_id, page_no ORDER BY fetched_at DESC, payload_id DESC) = 1)
    SELECT p.fetch_id, count(*) AS payload_count, count(c.n) AS page_count,
           coalesce(sum(c.n), 0)::BIGINT AS received, max(c.total) AS announced,
           coalesce(sum(c.n) = max(c.total), false) AS is_complete
    FROM api_payloads p LEFT JOIN counting c USING (payload_id) GROUP BY p.fetch_id"""

RUN_ROW_COUNT_GATE = """
    SELECT *, row_count > 0 AS passed, bool_or(row_count > 0) OVER (PARTITION BY run_date) AS date_loaded
    FROM (SELECT run_id, run_date, attempt,
                 (SELECT count(*) FROM raw_quotes q WHERE q.run_id = r.run_id) AS row_count
          FROM load_runs r)"""

RAW_FILE_LAYOUT_CHECK = f"""
    SELECT file_id,
           coalesce(array_to_string(list_filter(expected, lambda n: n NOT IN header), ','), '') AS missing_columns,
           coalesce(array_to_string(list_filter(header, lambda n: n NOT IN expected), ','), '') AS extra_columns,
           places <> list_sort(places) AS reordered,
           len(records[2:]) AS data_lines,
           len(list_filter(records[2:], lambda fields: len(fields) <> len(header))) AS bad_lines
    FROM (SELECT *, {list(RAW_COLUMNS)} AS expected,
                 list_transform(coalesce(records[1], []), lambda n: lower(n)) AS header,
                 list_filter(list_transform(expected, lambda n: list_position(header, n)), lambda p: p > 0) AS places
          FROM ({_RAW_FILES}))"""

RAW_FILE_TYPE_INFERENCE = f"""
    WITH files AS ({_RAW_FILES}),
    names AS (
        SELECT file_id, generate_subscripts(records[1], 1) AS column_no, unnest(records[1]) AS column_name
        FROM files),
    cells AS (
        SELECT file_id, generate_subscripts(fields, 1) AS column_no, nullif(trim(unnest(fields), ' '), '') AS v
        FROM (SELECT file_id, len(records[1]) AS width, unnest(records[2:]) AS fields FROM files)
        WHERE len(fields) = width)
    SELECT file_id, column_no::INTEGER AS column_no, column_name, count(v) AS value_count,
           CASE WHEN count(v) = 0 THEN 'STRING'
                WHEN count({sql.integer("v")}) = count(v) THEN 'INTEGER'
                WHEN count({sql.parse_decimal("v")}) = count(v) THEN 'FLOAT'
                ELSE 'STRING' END AS inferred_type,
           inferred_type = 'INTEGER' AND bool_or(regexp_matches(v, '^0[0-9]')) AS loses_zeros
    FROM names LEFT JOIN cells USING (file_id, column_no) GROUP BY file_id, column_no, column_name"""

DESCRIPTOR_CONFORMANCE = f"""
    WITH lists AS (
        SELECT descriptor_name, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS list
        FROM schema_descriptors),
    entries AS (
        SELECT descriptor_name, field_no, json_extract_string(entry, '$.name') AS field_name,
               json_extract_string(entry, '$.type') AS field_type, json_extract_string(entry, '$.mode') AS mode
        FROM (SELECT descriptor_name, generate_subscripts(list, 1)::INTEGER AS field_no, unnest(list) AS entry
              FROM lists WHERE len(list_filter(list, lambda e: json_type(e) <> 'OBJECT')) = 0)),
    cells AS (
        SELECT name, trim(v, ' ') AS v
        FROM raw_quotes UNPIVOT (v FOR name IN ({", ".join(RAW_COLUMNS)})) WHERE trim(v, ' ') <> '')
    SELECT descriptor_name, field_no, field_name, field_type,
           any_value(total) - count(v) AS null_count,
           count(v) FILTER (WHERE NOT CASE field_type
               WHEN 'STRING' THEN true
               WHEN 'INTEGER' THEN {sql.integer("v")} IS NOT NULL
               WHEN 'FLOAT' THEN {sql.parse_decimal("v")} IS NOT NULL
               WHEN 'DATE' THEN {sql.parse_compact_date("v")} IS NOT NULL
               WHEN 'TIMESTAMP' THEN v LIKE '____-__-__T__:__%' AND TRY_CAST(v AS TIMESTAMP) IS NOT NULL
               ELSE false END) AS bad_count,
           bad_count = 0 AND (mode IS DISTINCT FROM 'REQUIRED' OR null_count = 0) AS passed
    FROM (SELECT *, (SELECT count(*) FROM raw_quotes) AS total FROM entries)
    LEFT JOIN cells ON name = lower(field_name)
    GROUP BY descriptor_name, field_no, field_name, field_type, mode"""

QUOTE_RULE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT {sql.KEY}, '{rule}' AS rule_name FROM quote_history WHERE {violation_condition}"
    for rule, violation_condition in {
        "null_key": f"NOT ({sql.HAS_KEY})",
        "null_figure": " OR ".join(f"{name} IS NULL" for name in FIGURES),
        "close_not_positive": "clpr <= 0",
        "negative_volume": "trqu < 0",
        "high_below_low": "hipr < lopr",
        "outside_range": "trqu > 0 AND (least(clpr, mkp) < lopr OR greatest(clpr, mkp) > hipr)",
        "sign_mismatch": "isfinite(fltrt) AND (vs > 0 AND fltrt < 0 OR vs < 0 AND fltrt > 0)",
        "market_value": "mrkttotamt <> clpr::HUGEINT * lstgstcnt",
    }.items()
)

PRIOR_CLOSE_BREAKS = f"""
    WITH days AS (SELECT * FROM ({sql.PRICED_QUOTES}) JOIN ({sql.CALENDAR}) USING (basdt))
    SELECT q.basdt, q.itmsnm, q.mrktctg, p.basdt AS previous_date, p.clpr AS stored_close,
           q.clpr - q.vs AS implied_close, coalesce(q.lstgstcnt <> p.lstgstcnt, false) AS shares_changed
    FROM days q JOIN days p ON {sql.null_safe_equals(sql.ITEM, "q", "p")} AND q.day_no = p.day_no + 1
    WHERE q.clpr - q.vs <> p.clpr"""

ITEM_QUOTE_GAPS = f"""
    SELECT {sql.ITEM}, min(c.basdt) AS gap_start, max(c.basdt) AS gap_end, count(*) AS missing_days
    FROM (SELECT {sql.KEY}, lag(basdt) OVER ({sql.ITEM_DATE_WINDOW}) AS earlier FROM quote_history WHERE {sql.HAS_KEY}) q
    JOIN ({sql.CALENDAR}) c ON c.basdt > q.earlier AND c.basdt < q.basdt
    GROUP BY {sql.ITEM}, q.basdt"""

BACKFILL_PLAN = """
    WITH loaded AS (
        SELECT mrktctg, basdt, count(*) AS n FROM quote_history
        WHERE mrktctg IS NOT NULL AND basdt IS NOT NULL GROUP BY mrktctg, basdt),
    expected AS (
        SELECT mrktctg, usual_count, unnest(days)::DATE AS basdt
        FROM (SELECT mrktctg, median(n) AS usual_count,
                     (SELECT generate_series(min(basdt), max(basdt), INTERVAL 1 DAY) FROM loaded) AS days
              FROM loaded GROUP BY mrktctg))
    SELECT mrktctg, basdt, coalesce(n, 0) AS row_count, usual_count,
           CASE WHEN n IS NULL THEN 'missing' ELSE 'thin' END AS status
    FROM expected LEFT JOIN loaded USING (mrktctg, basdt)
    WHERE isodow(basdt) <= 5 AND coalesce(n, 0) < usual_count / 2"""

RAW_WAREHOUSE_RECONCILE = f"""
    WITH r AS (
        SELECT *, true AS found
        FROM ({sql.winners(sql.typed("raw_quotes JOIN load_runs USING (run_id)", "started_at"))})),
    h AS (SELECT *, true AS found FROM quote_history)
    SELECT coalesce(r.basdt, h.basdt) AS basdt, coalesce(r.mrktctg, h.mrktctg) AS mrktctg,
           count(*) FILTER (WHERE r.found AND h.found AND {sql.null_safe_equals(sql.FIGURE_LIST, "r", "h")}) AS matching,
           count(*) FILTER (WHERE r.found AND h.found) - matching AS differing,
           count(*) FILTER (WHERE h.found IS NULL) AS only_raw,
           count(*) FILTER (WHERE r.found IS NULL) AS only_stored
    FROM r FULL JOIN h ON {sql.null_safe_equals(sql.KEY, "r", "h")}
    WHERE coalesce(r.basdt, h.basdt) IN (SELECT basdt FROM r INTERSECT SELECT basdt FROM h)
    GROUP BY 1, 2"""

LOAD_LATENESS = f"""
    SELECT batch_id, count(*) AS row_count, count(DISTINCT basdt) AS date_count,
           max(delay)::INTEGER AS max_delay_days, count(*) FILTER (WHERE delay > 1) AS late_rows,
           count(*) FILTER (WHERE outdated) AS outdated_rows
    FROM (SELECT *, update_ts::DATE - basdt AS delay,
                 update_ts < max(update_ts) OVER earlier AS outdated
          FROM staged_quotes
          WINDOW earlier AS (PARTITION BY {sql.KEY} ORDER BY batch_id
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    GROUP BY batch_id"""

MERGE_KEY_COLLISIONS = f"""
    SELECT {sql.KEY}, count(DISTINCT srtncd) AS code_count,
           string_agg(DISTINCT srtncd, ',' ORDER BY srtncd) AS codes, count(*) AS row_count
    FROM ({_CODE_OBSERVATIONS}) GROUP BY {sql.KEY} HAVING code_count > 1"""

ITEM_LISTING_PERIODS = f"""
    WITH days AS (
        SELECT srtncd, {sql.KEY} FROM ({_CODE_OBSERVATIONS}) GROUP BY srtncd, {sql.KEY}
        QUALIFY row_number() OVER (PARTITION BY srtncd, basdt ORDER BY count(*) DESC, {sql.ITEM}) = 1)
    SELECT srtncd, {sql.ITEM}, min(basdt) AS first_date, max(basdt) AS last_date,
           count(*) AS day_count, max(basdt) = max(final_date) AS is_latest
    FROM (SELECT *, max(basdt) OVER (PARTITION BY srtncd) AS final_date,
                 row_number() OVER (PARTITION BY srtncd ORDER BY basdt)
                 - row_number() OVER (PARTITION BY srtncd, {sql.ITEM} ORDER BY basdt) AS island
          FROM days)
    GROUP BY srtncd, {sql.ITEM}, island"""

NAME_SPELLING_VARIANTS = """
    SELECT itmsnm, row_count, count(*) OVER (PARTITION BY folded) AS spelling_count,
           first_value(itmsnm) OVER (PARTITION BY folded ORDER BY row_count DESC, itmsnm) AS preferred_name
    FROM (SELECT itmsnm, count(*) AS row_count, lower(trim(nfc_normalize(itmsnm), ' ')) AS folded
          FROM quote_history WHERE itmsnm IS NOT NULL GROUP BY itmsnm)
    QUALIFY spelling_count > 1"""

ISSUER_IDENTITY_GROUPS = """
    WITH RECURSIVE links AS (
        SELECT DISTINCT srtncd, itmsnm FROM raw_quotes WHERE srtncd <> '' AND itmsnm <> ''),
    reached AS (
        SELECT srtncd AS origin, srtncd, itmsnm FROM links
        UNION
        SELECT origin, c.srtncd, c.itmsnm
        FROM reached a JOIN links b ON a.itmsnm = b.itmsnm JOIN links c ON b.srtncd = c.srtncd)
    SELECT origin AS srtncd, min(reached.srtncd) AS group_code,
           count(DISTINCT reached.srtncd) AS code_count, count(DISTINCT itmsnm) AS name_count
    FROM reached GROUP BY origin"""
