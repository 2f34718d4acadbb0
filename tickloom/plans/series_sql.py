"""SQL equivalents of the queries in :mod:`tickloom.plans.series`."""

from tickloom.plans.common_sql import BARS, CLOSES, HISTORY_WINDOW, RETURNS

WEEKLY_MONTHLY_BARS = f"""
WITH {BARS}
SELECT period, symbol, date_trunc(period, trade_date)::DATE AS period_start,
    arg_min(open, trade_date) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, trade_date) AS close, coalesce(sum(volume), 0)::BIGINT AS volume,
    count(*) AS n_days
FROM (SELECT *, unnest(['week', 'month']) AS period FROM bars) GROUP BY ALL
"""

ALIGNED_BARS = f"""
WITH {BARS}
SELECT symbol, trade_date, open, high, low, close, coalesce(volume, 0) AS volume, false AS filled
FROM bars
UNION ALL
SELECT b.symbol, cal_date, b.close, b.close, b.close, b.close, 0, true
FROM bars b JOIN bars later ON later.symbol = b.symbol AND later.n = b.n + 1
JOIN trade_calendar ON is_open AND cal_date > b.trade_date AND cal_date < later.trade_date
"""

TRADING_HALTS = f"""
WITH {CLOSES}
SELECT c.symbol, min(cal_date) AS first_missed, max(cal_date) AS last_missed, count(*) AS n_days,
    later.trade_date AS resumed_on, later.close / c.close - 1 AS gap_return
FROM closes c JOIN closes later ON later.symbol = c.symbol AND later.n = c.n + 1
JOIN trade_calendar ON is_open AND cal_date > c.trade_date AND cal_date < later.trade_date
GROUP BY ALL
"""

ADJUSTED_CLOSES = f"""
WITH {CLOSES},
notices AS (
    SELECT DISTINCT action_id, symbol, ex_date, coalesce(cash_per_share, 0) AS cash,
        coalesce(bonus_ratio, 0) AS bonus
    FROM corporate_actions WHERE stage = 'done' AND ex_date IS NOT NULL
),
paid AS (
    SELECT symbol, ex_date, sum(cash) AS cash, sum(bonus) AS bonus FROM notices
    WHERE isfinite(cash) AND isfinite(bonus) AND cash >= 0 AND bonus >= 0 GROUP BY ALL
),
ratios AS (
    SELECT e.symbol, ex_date, if(close > cash, (close - cash) / (close * (1 + bonus)), 1) AS ratio
    FROM paid e ASOF JOIN closes c ON c.symbol = e.symbol AND e.ex_date > c.trade_date
)
SELECT c.symbol, trade_date, close, coalesce(product(ratio), 1) AS factor,
    close * factor AS adj_close
FROM closes c LEFT JOIN ratios r ON r.symbol = c.symbol AND ex_date > trade_date
GROUP BY c.symbol, trade_date, close
"""

PERIOD_RETURNS = f"""
WITH {CLOSES}
SELECT symbol, trade_date, close,
    close / lag(close, 1) OVER history - 1 AS simple_1,
    ln(close / lag(close, 1) OVER history) AS log_1,
    close / lag(close, 5) OVER history - 1 AS simple_5,
    ln(close / lag(close, 5) OVER history) AS log_5,
    close / lag(close, 20) OVER history - 1 AS simple_20,
    ln(close / lag(close, 20) OVER history) AS log_20
FROM closes WINDOW {HISTORY_WINDOW}
"""

ROLLING_CLOSE_STATS = f"""
WITH {CLOSES},
spans AS (
    SELECT *, if(n >= 20, list(close) OVER (history ROWS 19 PRECEDING), NULL) AS span
    FROM closes WINDOW {HISTORY_WINDOW}
)
SELECT symbol, trade_date, close, list_avg(span) AS mean_20, list_stddev_samp(span) AS stddev_20,
    list_min(span) AS min_20, list_max(span) AS max_20
FROM spans
"""

TRUNCATED_EWMA = f"""
WITH {CLOSES}
SELECT c.symbol, c.trade_date, c.close,
    sum(p.close * pow(0.9, c.n - p.n)) / sum(pow(0.9, c.n - p.n)) AS ewma, count(*)::INT AS n_used
FROM closes c JOIN closes p ON p.symbol = c.symbol AND c.n - p.n BETWEEN 0 AND 29
GROUP BY ALL
"""

MACD_LINES = f"""
WITH RECURSIVE {CLOSES},
lines AS (
    SELECT symbol, trade_date, n, close AS ema_12, close AS ema_26, 0::DOUBLE AS signal_line
    FROM closes WHERE n = 1
    UNION ALL
    SELECT c.symbol, c.trade_date, c.n, ema_12 + (close - ema_12) * 2 / 13 AS fast,
        ema_26 + (close - ema_26) * 2 / 27 AS slow,
        signal_line + (fast - slow - signal_line) * 2 / 10
    FROM lines l JOIN closes c ON c.symbol = l.symbol AND c.n = l.n + 1
)
SELECT symbol, trade_date, ema_12, ema_26, ema_12 - ema_26 AS macd, signal_line FROM lines
"""

RELATIVE_STRENGTH = f"""
WITH RECURSIVE {CLOSES},
moves AS (
    SELECT *, greatest(close - lag(close) OVER history, 0) AS gain,
        greatest(lag(close) OVER history - close, 0) AS loss
    FROM closes WINDOW {HISTORY_WINDOW}
),
averages AS (
    SELECT symbol, max(n) AS n, avg(gain) AS avg_gain, avg(loss) AS avg_loss
    FROM moves WHERE n BETWEEN 2 AND 15 GROUP BY symbol HAVING count(*) = 14
    UNION ALL
    SELECT m.symbol, m.n, (13 * avg_gain + gain) / 14, (13 * avg_loss + loss) / 14
    FROM averages a JOIN moves m ON m.symbol = a.symbol AND m.n = a.n + 1
)
SELECT symbol, trade_date, avg_gain, avg_loss,
    100 * avg_gain / nullif(avg_gain + avg_loss, 0) AS rsi
FROM closes LEFT JOIN averages USING (symbol, n)
"""

MOVING_AVERAGE_CROSSINGS = f"""
WITH {CLOSES},
sums AS (
    SELECT *, sum(close::VARCHAR::DECIMAL(24, 2)) OVER (history ROWS 4 PRECEDING) AS last_5,
        sum(close::VARCHAR::DECIMAL(24, 2)) OVER (history ROWS 19 PRECEDING) AS last_20
    FROM closes WINDOW {HISTORY_WINDOW}
),
sides AS (SELECT *, 4 * last_5 > last_20 AS above FROM sums WHERE n >= 20)
SELECT symbol, trade_date, if(above, 'up', 'down') AS direction, last_5::DOUBLE / 5 AS fast,
    last_20::DOUBLE / 20 AS slow
FROM sides WINDOW {HISTORY_WINDOW} QUALIFY above <> lag(above) OVER history
"""

RUNNING_DRAWDOWN = f"""
WITH {CLOSES},
peaks AS (SELECT *, max(close) OVER history AS peak FROM closes WINDOW {HISTORY_WINDOW})
SELECT symbol, trade_date, close, peak,
    min(trade_date) OVER (PARTITION BY symbol, peak) AS peak_date, close / peak - 1 AS drawdown,
    min(close / peak - 1) OVER history AS max_drawdown
FROM peaks WINDOW {HISTORY_WINDOW}
"""

RISK_ADJUSTED_RETURNS = f"""
WITH moves AS (
    SELECT symbol, adj_close / lag(adj_close) OVER history - 1 AS move,
        adj_close / max(adj_close) OVER history - 1 AS drawdown
    FROM ({ADJUSTED_CLOSES}) WINDOW {HISTORY_WINDOW}
)
SELECT symbol, count(*) AS n_days, 252 * avg(move) AS annual_return,
    sqrt(252 * var_samp(move)) AS annual_volatility,
    annual_return / nullif(annual_volatility, 0) AS sharpe,
    annual_return / nullif(sqrt(252 * avg(pow(least(move, 0), 2))), 0) AS sortino,
    min(drawdown) AS max_drawdown
FROM moves WHERE move IS NOT NULL GROUP BY symbol
"""

ROLLING_VALUE_AT_RISK = f"""
WITH {RETURNS},
sorted AS (
    SELECT *,
        list_sort(list(daily_return) OVER (history ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING))
            AS earlier
    FROM returns WINDOW {HISTORY_WINDOW}
)
SELECT symbol, trade_date, daily_return, 0 - earlier[5] AS value_at_risk,
    0 - list_avg(earlier[1:5]) AS shortfall, daily_return < earlier[5] AS breached
FROM sorted WHERE n > 100
"""

MARKET_BETA = f"""
WITH {RETURNS}
SELECT symbol, count(*) AS n_days,
    if(min(market) < max(market), regr_slope(daily_return, market), NULL) AS beta,
    if(min(market) < max(market), regr_intercept(daily_return, market), NULL) AS alpha
FROM returns GROUP BY ALL
"""

ROLLING_BETA = f"""
WITH {RETURNS}
SELECT c.symbol, c.trade_date,
    if(min(p.market) < max(p.market), regr_slope(p.daily_return, p.market), NULL) AS beta,
    CASE WHEN min(p.market) < max(p.market) AND min(p.daily_return) < max(p.daily_return)
        THEN corr(p.daily_return, p.market) END AS r
FROM returns c JOIN returns p ON p.symbol = c.symbol AND c.n - p.n BETWEEN 0 AND 59
WHERE c.n >= 60 GROUP BY ALL
"""

LAG_FEATURES = f"""
WITH {CLOSES}
SELECT symbol, trade_date,
    [close, lag(close, 1) OVER history, lag(close, 2) OVER history, lag(close, 5) OVER history,
        volume, lag(volume, 1) OVER history, lag(volume, 2) OVER history,
        lag(volume, 5) OVER history] AS features,
    lead(close, 5) OVER history AS label, lead(trade_date, 5) OVER history AS label_date
FROM closes WINDOW {HISTORY_WINDOW} QUALIFY list_count(features) = 8 AND label IS NOT NULL
"""

SEQUENCE_WINDOWS = f"""
WITH {CLOSES}
SELECT symbol, trade_date, list(close) OVER (history ROWS 19 PRECEDING) AS closes,
    lead(close) OVER history AS label, lead(trade_date) OVER history AS label_date
FROM closes WINDOW {HISTORY_WINDOW} QUALIFY n >= 20 AND label IS NOT NULL
"""

TIME_SPLIT = f"""
WITH {CLOSES}
SELECT c.symbol, c.trade_date, later.close AS label, later.trade_date AS label_date,
    if(c.trade_date >= '2024-01-01', 'test', 'train') AS split
FROM closes c JOIN closes later ON later.symbol = c.symbol AND later.n = c.n + 5
WHERE later.trade_date < '2024-01-01' OR c.trade_date >= '2024-01-01'
"""

NAIVE_FORECAST_ERRORS = f"""
WITH {CLOSES}
SELECT c.symbol, count(*) AS n_labels, avg(abs(c.close - p.close)) AS mae,
    sqrt(avg(pow(c.close - p.close, 2))) AS rmse,
    CASE WHEN min(c.close) < max(c.close)
        THEN 1 - avg(pow(c.close - p.close, 2)) / var_pop(c.close) END AS r2
FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.n = c.n - 1
GROUP BY ALL
"""

PRICES = f"""open_days AS (
    SELECT cal_date AS trade_date, lead(cal_date) OVER (ORDER BY cal_date) AS next_open
    FROM trade_calendar WHERE is_open
),
prices AS (
    SELECT symbol, trade_date, next_open, adj_close AS price
    FROM ({ADJUSTED_CLOSES}) JOIN open_days USING (trade_date)
)"""
