"""DuckDB reference queries that define the expected final output of the streaming jobs."""

from quotekeep.plans import common_sql as sql

STREAM_PAYLOAD_INGEST = sql.typed(
    f"({sql.PAYLOAD_RECORDS})", "fetched_at", carried="payload_id,"
)

STREAM_UPSERT_LATEST = sql.MERGED

STREAM_DROP_REDELIVERIES = f"SELECT DISTINCT {sql.COLUMNS} FROM staged_quotes"

STREAM_MARKET_DAY_SUMS = f"""
    SELECT mrktctg, basdt, count(*) AS row_count, {sql.PRICE_SUMS}
    FROM ({sql.winners(sql.STAGED)}) GROUP BY mrktctg, basdt"""

STREAM_ITEM_SNAPSHOT = f"""
    SELECT {sql.ITEM}, basdt, clpr, trqu, update_ts,
           (count(*) OVER recent)::INTEGER AS recent_days, avg(clpr) OVER recent AS recent_mean
    FROM ({sql.winners(sql.STAGED)}) WHERE {sql.HAS_KEY}
    WINDOW recent AS ({sql.ITEM_DATE_WINDOW} ROWS 4 PRECEDING)
    QUALIFY basdt = max(basdt) OVER (PARTITION BY {sql.ITEM})"""

STREAM_LOAD_MONITOR = f"""
    SELECT date_trunc('hour', update_ts) AS hour_start, mrktctg, count(*) AS row_count,
           count(*) FILTER (WHERE update_ts::DATE - basdt >= 2) AS late_rows,
           count(*) FILTER (WHERE NOT ({sql.HAS_KEY}) OR clpr IS NULL) AS incomplete_rows
    FROM staged_quotes WHERE update_ts IS NOT NULL GROUP BY 1, 2"""

STREAM_PRICE_ALERTS = f"""
    SELECT DISTINCT {sql.KEY}, clpr, vs, (r - mean) / deviation AS z_score
    FROM ({sql.daily_returns("staged_quotes")})
    JOIN (SELECT {sql.ITEM}, avg(r) AS mean, stddev_samp(r) AS deviation FROM ({sql.daily_returns()})
          GROUP BY {sql.ITEM} HAVING count(*) >= 20 AND min(r) < max(r)) USING ({sql.ITEM})
    WHERE abs((r - mean) / deviation) > 3"""
