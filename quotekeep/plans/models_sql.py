"""DuckDB reference SQL defining the expected results of the closed-form models."""

from quotekeep.plans import common_sql as sql

_LAGGED_RETURNS = f"""
    SELECT *, {sql.MONTH} AS month_start, lag(r) OVER ({sql.ITEM_DATE_WINDOW}) AS x FROM ({sql.daily_returns()})
    QUALIFY x IS NOT NULL"""

ITEM_AUTOREGRESSION = f"""
    SELECT {sql.ITEM}, count(*) AS pair_count, regr_intercept(r, x) AS intercept,
           regr_slope(r, x) AS slope, max(basdt) AS last_date,
           arg_max(clpr, basdt) * (1 + intercept + slope * arg_max(r, basdt)) AS next_close
    FROM ({_LAGGED_RETURNS}) GROUP BY {sql.ITEM} HAVING count(*) >= 30 AND min(x) < max(x)"""

FORECAST_WALK_FORWARD = f"""
    WITH pairs AS ({_LAGGED_RETURNS}),
    fits AS (
        SELECT m.mrktctg, m.month_start, count(*) AS train_pairs,
               regr_slope(r, x) AS slope, regr_intercept(r, x) AS intercept
        FROM (SELECT DISTINCT mrktctg, month_start FROM pairs) m
        JOIN pairs p ON p.mrktctg = m.mrktctg AND p.basdt < m.month_start
        GROUP BY 1, 2 HAVING count(*) >= 30 AND min(x) < max(x))
    SELECT mrktctg, month_start, train_pairs, count(*) AS test_pairs, slope,
           sqrt(avg((r - intercept - slope * x) ** 2)) AS model_rmse, sqrt(avg(r * r)) AS naive_rmse
    FROM fits JOIN pairs USING (mrktctg, month_start)
    GROUP BY mrktctg, month_start, train_pairs, slope"""

# Squared Mahalanobis distance: regress each feature on the preceding ones and sum the squared standardised residuals.
MULTIVARIATE_ANOMALIES = f"""
    WITH features AS (
        SELECT {sql.KEY}, r, ln(hipr / lopr) AS s, ln(trqu / lstgstcnt) AS t FROM ({sql.daily_returns()})
        WHERE hipr >= lopr AND lopr > 0 AND trqu > 0 AND lstgstcnt > 0),
    without_return AS (
        SELECT {sql.KEY}, r - avg(r) OVER m AS a,
               s - regr_intercept(s, r) OVER m - regr_slope(s, r) OVER m * r AS b,
               t - regr_intercept(t, r) OVER m - regr_slope(t, r) OVER m * r AS u
        FROM features WINDOW m AS (PARTITION BY mrktctg)
        QUALIFY count(*) OVER m >= 30 AND min(r) OVER m < max(r) OVER m),
    residuals AS (
        SELECT *, u - regr_slope(u, b) OVER m * b AS c FROM without_return
        WINDOW m AS (PARTITION BY mrktctg) QUALIFY var_samp(b) OVER m > 1e-20)
    SELECT {sql.KEY},
           a * a / var_samp(a) OVER m + b * b / var_samp(b) OVER m + c * c / var_samp(c) OVER m AS distance
    FROM residuals WINDOW m AS (PARTITION BY mrktctg)
    QUALIFY var_samp(c) OVER m > 1e-20 AND distance > 16.27"""

INPUT_DRIFT_MONITOR = f"""
    WITH shares AS (
        SELECT mrktctg, CASE WHEN basdt >= DATE '2023-09-01' THEN {sql.MONTH} END AS month_start, bin,
               count(*) AS n, (count(*) FILTER (WHERE own_bin = bin) + 1) / (count(*) + 8) AS share
        FROM (SELECT mrktctg, basdt, unnest(range(8)) AS bin,
                     len(list_filter([-5, -2, -1, 0, 1, 2, 5], lambda cut: fltrt >= cut)) AS own_bin
              FROM ({sql.QUOTES_WITH_CHANGE_RATE}))
        GROUP BY 1, 2, 3)
    SELECT mrktctg, m.month_start, b.n AS baseline_rows, m.n AS month_rows,
           sum((m.share - b.share) * ln(m.share / b.share)) AS psi, psi > 0.1 AS drifted
    FROM shares m JOIN shares b USING (mrktctg, bin)
    WHERE m.month_start IS NOT NULL AND b.month_start IS NULL GROUP BY 1, 2, 3, 4"""
