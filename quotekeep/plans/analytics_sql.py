"""DuckDB reference SQL defining the expected results of the exact analytics queries."""

from quotekeep.plans import common_sql as sql

ITEM_SERIES_EXTRACT = f"""
    SELECT {sql.ITEM}, min(basdt) AS first_date, max(basdt) AS last_date, count(*) AS quote_count,
           list(basdt ORDER BY basdt) AS dates, list(clpr ORDER BY basdt) AS closes,
           list(trqu ORDER BY basdt) AS volumes
    FROM ({sql.PRICED_QUOTES}) GROUP BY {sql.ITEM}"""

PERIOD_BARS = " UNION ALL ".join(
    f"""
    SELECT {sql.ITEM}, '{period}' AS period_kind, date_trunc('{period}', basdt)::DATE AS period_start,
           count(*) AS day_count, arg_min(mkp, basdt) FILTER (WHERE mkp > 0) AS open_price,
           max(hipr) FILTER (WHERE hipr > 0) AS high_price, min(lopr) FILTER (WHERE lopr > 0) AS low_price,
           arg_max(clpr, basdt) AS close_price, sum(trqu)::BIGINT AS volume,
           sum(trprc)::BIGINT AS traded_value
    FROM ({sql.PRICED_QUOTES}) GROUP BY {sql.ITEM}, period_start"""
    for period in ("week", "month")
)

SPLIT_ADJUSTED_CLOSE = f"""
    WITH counted AS (
        SELECT *, CASE WHEN lstgstcnt > 0 THEN lstgstcnt::HUGEINT END AS shares FROM ({sql.PRICED_QUOTES})),
    compared AS (SELECT *, lag(shares IGNORE NULLS) OVER ({sql.ITEM_DATE_WINDOW}) AS earlier FROM counted),
    marked AS (
        SELECT *, coalesce(shares >= 2 * earlier OR 2 * shares <= earlier, false) AS is_split FROM compared)
    SELECT {sql.KEY}, clpr, is_split,
           coalesce(product(CASE WHEN is_split THEN earlier / shares END) OVER (
               {sql.ITEM_DATE_WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor,
           clpr * factor AS adjusted_close
    FROM marked"""

FILLED_DAILY_SERIES = f"""
    SELECT c.basdt, {sql.ITEM}, q.basdt AS quoted_on, clpr,
           CASE WHEN c.basdt = q.basdt THEN trqu ELSE 0 END AS trqu, c.basdt > q.basdt AS is_filled
    FROM (SELECT *, coalesce(lead(basdt) OVER ({sql.ITEM_DATE_WINDOW}), basdt + 1) AS until FROM ({sql.PRICED_QUOTES})) q
    JOIN ({sql.CALENDAR}) c ON c.basdt >= q.basdt AND c.basdt < q.until"""

_ROLLING_SUMS = ", ".join(
    f"""CASE WHEN row_number() OVER ({sql.ITEM_DATE_WINDOW}) >= {window_size}
             THEN sum(clpr) OVER ({sql.ITEM_DATE_WINDOW} ROWS {window_size - 1} PRECEDING) END AS sum_{window_size}"""
    for window_size in (5, 20, 60)
)
MOVING_AVERAGES = f"""
    SELECT {sql.KEY}, clpr, sum_5 / 5 AS ma_5, sum_20 / 20 AS ma_20, sum_60 / 60 AS ma_60,
           CASE WHEN 4 * sum_5 > sum_20 AND lag(4 * sum_5 <= sum_20) OVER w THEN 'up'
                WHEN 4 * sum_5 < sum_20 AND lag(4 * sum_5 >= sum_20) OVER w THEN 'down'
                ELSE 'none' END AS crossing
    FROM (SELECT *, {_ROLLING_SUMS} FROM ({sql.PRICED_QUOTES})) WINDOW w AS ({sql.ITEM_DATE_WINDOW})"""

ROLLING_VOLATILITY = f"""
    SELECT {sql.KEY}, r AS daily_return,
           CASE WHEN count(*) OVER w = 20 THEN stddev_samp(r) OVER w * sqrt(252) END AS volatility
    FROM ({sql.daily_returns()}) WINDOW w AS ({sql.ITEM_DATE_WINDOW} ROWS 19 PRECEDING)"""

MAX_DRAWDOWN = f"""
    WITH grown AS (SELECT *, product(1 + r) OVER ({sql.ITEM_DATE_WINDOW}) AS wealth FROM ({sql.daily_returns()}))
    SELECT {sql.ITEM}, count(*) AS day_count, arg_max(wealth, basdt) AS growth,
           max(1 - wealth / peak) AS max_drawdown
    FROM (SELECT *, greatest(1, max(wealth) OVER ({sql.ITEM_DATE_WINDOW})) AS peak FROM grown)
    GROUP BY {sql.ITEM}"""


def _ema(expr: str, alpha: str) -> str:
    return f"list_reduce(list({expr}) OVER w, lambda s, x: {alpha} * x + (1 - {alpha}) * s)"


EXPONENTIAL_AVERAGES = f"""
    SELECT {sql.KEY}, {_ema("clpr::DOUBLE", "2 / 13")} AS ema_12,
           {_ema("clpr::DOUBLE", "2 / 27")} AS ema_26,
           sqrt({_ema("r * r", "0.06")}) AS smoothed_volatility
    FROM ({sql.daily_returns()}) WINDOW w AS ({sql.ITEM_DATE_WINDOW})"""

MARKET_TURNOVER_ROLLUP = f"""
    SELECT ['market_month', 'market', 'month', 'total'][grouping(mrktctg, month_start) + 1] AS grain,
           mrktctg, month_start, count(*) AS quote_count, count(DISTINCT itmsnm) AS name_count,
           sum(trqu)::DECIMAL(38, 0) AS volume, sum(trprc)::DECIMAL(38, 0) AS traded_value
    FROM (SELECT *, {sql.MONTH} AS month_start FROM quote_history) GROUP BY CUBE (mrktctg, month_start)"""

MARKET_CAP_INDEX = f"""
    SELECT *, 1000 * product(day_ratio) OVER (PARTITION BY mrktctg ORDER BY basdt) AS index_level
    FROM (SELECT mrktctg, basdt, count(*) AS member_count,
                 sum(clpr::HUGEINT * lstgstcnt) / sum((clpr::HUGEINT - vs) * lstgstcnt) AS day_ratio
          FROM ({sql.daily_returns()}) WHERE lstgstcnt > 0 GROUP BY mrktctg, basdt)"""

MARKET_BREADTH = f"""
    WITH days AS (
        SELECT mrktctg, basdt, count(*) FILTER (WHERE vs > 0) AS advancers,
               count(*) FILTER (WHERE vs < 0) AS decliners, count(*) FILTER (WHERE vs = 0) AS unchanged,
               count(*) FILTER (WHERE trqu = 0) AS halted, count(*) FILTER (WHERE is_high) AS new_highs
        FROM (SELECT *, count(*) OVER w = 60 AND clpr > max(clpr) OVER w AS is_high FROM ({sql.PRICED_QUOTES})
              WINDOW w AS ({sql.ITEM_DATE_WINDOW} ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
        GROUP BY mrktctg, basdt)
    SELECT *, (sum(advancers - decliners) OVER (PARTITION BY mrktctg ORDER BY basdt))::BIGINT
              AS advance_decline_line
    FROM days"""

DAILY_TOP_MOVERS = " UNION ALL ".join(
    f"""
    SELECT basdt, mrktctg, '{list_name}' AS list_name,
           (row_number() OVER (PARTITION BY basdt, mrktctg ORDER BY {order_by}, itmsnm))::INTEGER AS place,
           itmsnm, fltrt, trprc
    FROM quote_history WHERE {sql.HAS_KEY} AND {predicate} QUALIFY place <= 10"""
    for list_name, predicate, order_by in (
        ("gainers", "isfinite(fltrt) AND fltrt > 0", "fltrt DESC"),
        ("losers", "isfinite(fltrt) AND fltrt < 0", "fltrt"),
        ("most_traded", "trprc > 0", "trprc DESC"),
    )
)

MARKET_BETA = f"""
    SELECT {sql.ITEM}, count(*) AS day_count,
           CASE WHEN min(m) < max(m) THEN covar_samp(r, m) / var_samp(m) END AS beta,
           CASE WHEN min(m) < max(m) AND min(r) < max(r) THEN corr(r, m) END AS correlation
    FROM (SELECT *, avg(r) OVER (PARTITION BY mrktctg, basdt) AS m FROM ({sql.daily_returns()}))
    GROUP BY {sql.ITEM} HAVING count(*) >= 30"""

MOMENTUM_PORTFOLIO_BACKTEST = f"""
    WITH months AS (
        SELECT {sql.ITEM}, {sql.MONTH} AS month_start, product(clpr / (clpr::HUGEINT - vs)) AS ratio
        FROM ({sql.daily_returns()}) GROUP BY ALL),
    held AS (
        SELECT {sql.ITEM}, (months.month_start + INTERVAL 1 MONTH)::DATE AS month_start,
               (1 + 10 * (row_number() OVER (market ORDER BY round(ratio, 9), itmsnm) - 1)
                    // count(*) OVER market)::INTEGER AS portfolio_no
        FROM months WINDOW market AS (PARTITION BY mrktctg, months.month_start)),
    held_before AS (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start), 1 AS stays FROM held)
    SELECT mrktctg, month_start, portfolio_no, count(*) AS member_count, count(*) - count(stays) AS entrant_count,
           avg(coalesce(ratio, 1)) AS month_ratio,
           product(month_ratio) OVER (PARTITION BY mrktctg, portfolio_no ORDER BY month_start) AS growth
    FROM (FROM held SEMI JOIN months USING (mrktctg, month_start))
    LEFT JOIN months USING ({sql.ITEM}, month_start)
    LEFT JOIN held_before USING ({sql.ITEM}, month_start, portfolio_no)
    GROUP BY mrktctg, month_start, portfolio_no"""

MOST_TRADED_CORRELATIONS = f"""
    WITH used AS ({sql.daily_returns()}),
    leaders AS (
        SELECT {sql.ITEM} FROM used GROUP BY {sql.ITEM}
        ORDER BY coalesce(sum(trprc), 0) DESC, {sql.ITEM} LIMIT 200),
    chosen AS (SELECT {sql.KEY}, r FROM used JOIN leaders USING ({sql.ITEM}))
    SELECT a.itmsnm AS itmsnm_a, a.mrktctg AS mrktctg_a, b.itmsnm AS itmsnm_b, b.mrktctg AS mrktctg_b,
           count(*) AS common_days,
           CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
    FROM chosen a JOIN chosen b ON a.basdt = b.basdt AND (a.itmsnm, a.mrktctg) < (b.itmsnm, b.mrktctg)
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= 30"""
