"""DuckDB reference queries that define the expected output of the warehouse queries."""

from quotekeep.plans import common_sql as sql
from quotekeep.schema import FIGURES

MERGE_LATEST_QUOTES = sql.MERGED

AUDIT_THEN_PUBLISH = f"""
    WITH tested AS (FROM ({sql.MERGED}) m SEMI JOIN staged_quotes s ON {sql.null_safe_equals("basdt", "m", "s")}),
    audit AS (
        SELECT basdt, count(*) AS tested_rows, sum(clpr) AS new_sum,
               count(*) FILTER (NOT ({sql.HAS_KEY}) OR clpr IS NULL OR clpr <= 0 OR trqu < 0 OR hipr < lopr) AS faulty,
               200 * faulty <= tested_rows AS passes
        FROM tested GROUP BY basdt),
    old AS (SELECT basdt, count(*) AS old_rows, sum(clpr) AS old_sum FROM quote_history GROUP BY basdt)
    SELECT coalesce(audit.basdt, old.basdt) AS basdt,
           CASE passes WHEN true THEN 'published' WHEN false THEN 'held' ELSE 'untouched' END AS status,
           coalesce(tested_rows, 0) AS tested_rows, coalesce(faulty, 0) AS faulty_rows,
           CASE WHEN passes THEN tested_rows ELSE coalesce(old_rows, 0) END AS row_count,
           CASE WHEN passes THEN new_sum ELSE old_sum END::BIGINT AS clpr_sum
    FROM audit FULL JOIN old ON {sql.null_safe_equals("basdt", "audit", "old")}"""

MERGE_RESTART_AFTER_STOP = f"""
    SELECT basdt, mrktctg, count(*) AS row_count, sum(clpr)::BIGINT AS clpr_sum,
           sum(trqu)::BIGINT AS trqu_sum, max(update_ts) AS newest_update
    FROM ({sql.MERGED}) GROUP BY basdt, mrktctg"""

UPSERT_TOUCHED_DATES = f"""
    SELECT basdt,
           EXISTS (FROM staged_quotes s WHERE s.basdt IS NOT DISTINCT FROM m.basdt) AS touched,
           (SELECT count(*) FROM quote_history h WHERE h.basdt IS NOT DISTINCT FROM m.basdt) AS rows_before,
           rows_after, clpr_sum, newest_update
    FROM (SELECT basdt, count(*) AS rows_after, sum(clpr)::BIGINT AS clpr_sum, max(update_ts) AS newest_update
          FROM ({sql.MERGED}) GROUP BY basdt) m"""

UPSERT_ANY_TABLE = """
    SELECT user_id, event_type, event_id, ts, value, props, ts::DATE AS event_date FROM events
    QUALIFY row_number() OVER (
        PARTITION BY user_id, event_type
        ORDER BY ts DESC NULLS LAST, event_id DESC, value DESC NULLS LAST, props DESC NULLS LAST) = 1"""

_NO_HISTORY = "NOT EXISTS (FROM quote_history)"
LOAD_WRITE_MODES = " UNION ALL ".join(
    f"""
    SELECT '{mode}' AS write_mode, '{target_state}' AS target_state, {loaded} AS loaded,
           count(*) AS row_count, sum(clpr)::BIGINT AS clpr_sum
    FROM ({expected_rows_sql})"""
    for mode, target_state, loaded, expected_rows_sql in (
        ("append", "absent", True, sql.STAGED),
        ("append", "filled", True, sql.VERSIONS),
        ("overwrite", "absent", True, sql.STAGED),
        ("overwrite", "filled", True, sql.STAGED),
        ("empty_only", "absent", True, sql.STAGED),
        ("empty_only", "filled", _NO_HISTORY, f"{sql.VERSIONS} WHERE {_NO_HISTORY}"),
    )
)

COMPACT_TO_LATEST = f"""
    SELECT {sql.COLUMNS}, count(*) OVER (PARTITION BY {sql.KEY}) AS version_count FROM staged_quotes
    QUALIFY row_number() OVER (PARTITION BY {sql.KEY} ORDER BY {sql.NEWEST_FIRST}) = 1"""

DATE_PARTITIONED_LAYOUT = """
    SELECT basdt, mrktctg, count(*) AS row_count, min(itmsnm) AS first_item, max(itmsnm) AS last_item,
           sum(clpr)::BIGINT AS clpr_sum
    FROM quote_history GROUP BY basdt, mrktctg"""

MARKET_RANGE_EXTRACT = f"""
    {sql.HISTORY} WHERE mrktctg = 'GROWTH' AND basdt BETWEEN DATE '2023-07-01' AND DATE '2023-09-30'"""

MARKET_DAY_SUMS = f"""
    SELECT mrktctg, basdt, count(*) AS row_count, {sql.PRICE_SUMS}
    FROM ({sql.typed("raw_quotes", "NULL")}) GROUP BY mrktctg, basdt"""

MARKET_SUMS_REFRESH = f"""
    SELECT mrktctg, basdt, count(*) AS row_count, {sql.PRICE_SUMS}
    FROM ({sql.MERGED}) GROUP BY mrktctg, basdt"""

RANK_VERSIONS = f"""
    SELECT *, row_number() OVER (PARTITION BY {sql.KEY} ORDER BY {sql.NEWEST_FIRST}) AS version_no
    FROM ({sql.VERSIONS})"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN w.{name} IS DISTINCT FROM h.{name} THEN '{name}' END"
    for name in FIGURES
)
MERGE_CHANGE_FEED = f"""
    SELECT w.basdt, w.itmsnm, w.mrktctg,
           CASE WHEN h.found IS NULL THEN 'insert'
                WHEN concat_ws(',', {_CHANGED_COLUMNS}) <> '' THEN 'update'
                WHEN NOT ({sql.null_safe_equals("update_ts, modified", "w", "h")}) THEN 'restamp'
                ELSE 'none' END AS change_kind,
           CASE WHEN h.found THEN concat_ws(',', {_CHANGED_COLUMNS}) ELSE '' END AS changed_columns,
           h.clpr AS old_clpr, w.clpr AS new_clpr, w.update_ts
    FROM ({sql.MERGED}) w
    LEFT JOIN (SELECT *, true AS found FROM quote_history) h ON {sql.null_safe_equals(sql.KEY, "w", "h")}
    WHERE EXISTS (FROM staged_quotes s WHERE {sql.null_safe_equals(sql.KEY, "w", "s")})"""

QUOTE_REVISION_INTERVALS = f"""
    WITH loads AS (
        SELECT * FROM ({sql.VERSIONS}) WHERE update_ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {sql.KEY}, update_ts ORDER BY {sql.NEWEST_FIRST}) = 1),
    revisions AS (
        SELECT * FROM loads WINDOW w AS (PARTITION BY {sql.KEY} ORDER BY update_ts)
        QUALIFY row_number() OVER w = 1
             OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in FIGURES)})
    SELECT {sql.KEY}, row_number() OVER w AS revision_no, {sql.FIGURE_LIST},
           update_ts AS valid_from, lead(update_ts) OVER w AS valid_to
    FROM revisions WINDOW w AS (PARTITION BY {sql.KEY} ORDER BY update_ts)"""

WAREHOUSE_AS_OF = sql.winners(
    f"SELECT * FROM ({sql.VERSIONS}) WHERE update_ts <= TIMESTAMP '2023-11-15 12:00:00'"
)

_VALID_LOADS = f"{sql.STAGED} WHERE update_ts::DATE IS DISTINCT FROM DATE '2023-11-04'"
ROLLBACK_BAD_LOAD = f"""
    SELECT m.basdt, m.itmsnm, m.mrktctg, CASE WHEN r.found THEN 'restored' ELSE 'removed' END AS outcome,
           m.clpr AS withdrawn_clpr, r.clpr, r.update_ts
    FROM ({sql.MERGED}) m
    LEFT JOIN (SELECT *, true AS found FROM ({sql.winners(sql.HISTORY, _VALID_LOADS)})) r
           ON {sql.null_safe_equals(sql.KEY, "m", "r")}
    WHERE r.found IS NULL OR NOT ({sql.null_safe_equals(sql.COLUMNS, "m", "r")})"""
