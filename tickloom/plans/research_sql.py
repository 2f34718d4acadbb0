"""Reference SQL for the queries in :mod:`tickloom.plans.research` that SQL can express."""

from tickloom.plans.common_sql import CLOSES, HISTORY_WINDOW, RETURNS
from tickloom.plans.series_sql import PRICES

DAILY_RETURN_RANKS = f"""
WITH {RETURNS}
SELECT trade_date, symbol, daily_return, row_number() OVER best AS return_rank,
    (ntile(10) OVER best)::INT AS decile
FROM returns WINDOW best AS (PARTITION BY trade_date ORDER BY daily_return DESC, symbol)
"""

RETURN_DECILE_BACKTEST = f"""
WITH {PRICES},
moves AS (
    SELECT symbol, trade_date AS bought_on, price / lag(price) OVER history - 1 AS move,
        lead(price) OVER history / price - 1 AS outcome, lead(trade_date) OVER history AS sold_on
    FROM prices WINDOW {HISTORY_WINDOW} QUALIFY move IS NOT NULL
),
purchases AS (
    SELECT *, (ntile(10) OVER (PARTITION BY bought_on ORDER BY move DESC, symbol))::INT AS decile
    FROM moves WHERE bought_on < (SELECT max(bought_on) FROM moves)
),
picks AS (
    SELECT decile, trade_date, symbol, if(next_open = sold_on, outcome, 0) AS earned,
        1 / count(*) OVER (PARTITION BY decile, trade_date) AS weight,
        dense_rank() OVER (PARTITION BY decile ORDER BY trade_date) AS step
    FROM purchases
    JOIN open_days ON bought_on <= trade_date AND trade_date < coalesce(sold_on, bought_on + 1)
),
orders AS (
    SELECT decile, step, abs(sum(weight)) AS traded
    FROM (
        SELECT decile, step, symbol, weight FROM picks
        UNION ALL SELECT decile, step + 1, symbol, -weight FROM picks
    )
    GROUP BY decile, step, symbol
),
daily AS (
    SELECT decile, step, trade_date, count(*) AS n_held, avg(earned) AS gross_return
    FROM picks GROUP BY ALL
)
SELECT decile, trade_date, n_held, gross_return, turnover,
    gross_return - 0.001 * turnover AS net_return,
    product(1 + net_return) OVER (PARTITION BY decile ORDER BY trade_date) AS equity
FROM daily JOIN (SELECT decile, step, sum(traded) AS turnover FROM orders GROUP BY ALL)
    USING (decile, step)
"""

MOMENTUM_BUCKET_RETURNS = f"""
WITH {CLOSES},
months AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
        arg_max(close, trade_date) AS close
    FROM closes GROUP BY ALL
),
sorted AS (
    SELECT m.month_start, m.close / p.close - 1 AS outcome,
        ntile(5) OVER (PARTITION BY m.month_start ORDER BY p.close / b.close - 1 DESC, m.symbol)
            AS bucket
    FROM months m
    JOIN months p ON p.symbol = m.symbol AND p.month_start = m.month_start - INTERVAL 1 MONTH
    JOIN months b ON b.symbol = m.symbol AND b.month_start = m.month_start - INTERVAL 4 MONTH
)
SELECT month_start, bucket::INT AS bucket, count(*) AS n_symbols, avg(outcome) AS mean_return,
    product(1 + avg(outcome)) OVER (PARTITION BY bucket ORDER BY month_start) AS compounded
FROM sorted GROUP BY month_start, bucket
"""

FACTOR_RANK_CORRELATION = f"""
WITH {CLOSES},
pairs AS (
    SELECT lookback, c.trade_date, c.close / p.close - 1 AS factor,
        later.close / c.close - 1 AS outcome
    FROM (SELECT *, unnest([1, 5, 20]) AS lookback FROM closes) c
    JOIN closes p ON p.symbol = c.symbol AND p.n = c.n - lookback
    JOIN closes later ON later.symbol = c.symbol AND later.n = c.n + 1
),
ranks AS (
    SELECT lookback, trade_date, (rank() OVER x + count(*) OVER x) / 2 AS a,
        (rank() OVER y + count(*) OVER y) / 2 AS b
    FROM pairs
    WINDOW x AS (PARTITION BY lookback, trade_date ORDER BY factor),
        y AS (PARTITION BY lookback, trade_date ORDER BY outcome)
)
SELECT lookback, trade_date, count(*) AS n_symbols,
    if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS rank_correlation
FROM ranks GROUP BY ALL
"""

SECTOR_NEUTRAL_SCORES = f"""
WITH {CLOSES},
moved AS (
    SELECT c.symbol, c.trade_date, sector, c.close / p.close - 1 AS momentum
    FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.n = c.n - 20
    LEFT JOIN instruments i ON i.symbol = c.symbol
),
bounds AS (SELECT trade_date, quantile_cont(momentum, [0.01, 0.99]) AS q FROM moved GROUP BY ALL),
limited AS (
    SELECT moved.*, least(greatest(momentum, q[1]), q[2]) AS clipped
    FROM moved JOIN bounds USING (trade_date)
)
SELECT *, CASE WHEN min(clipped) OVER peers = max(clipped) OVER peers THEN 0
    ELSE (clipped - avg(clipped) OVER peers) / stddev_samp(clipped) OVER peers END AS score
FROM limited WINDOW peers AS (PARTITION BY trade_date, sector)
"""

MARKET_BREADTH = f"""
WITH {CLOSES},
compared AS (
    SELECT *, lag(close) OVER history AS previous,
        max(close) OVER (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS highest,
        min(close) OVER (history ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS lowest
    FROM closes WINDOW {HISTORY_WINDOW}
),
daily AS (
    SELECT sector, trade_date, count(*) FILTER (close > previous) AS n_up,
        count(*) FILTER (close < previous) AS n_down, count(*) FILTER (close = previous) AS n_flat,
        count(*) FILTER (n > 20 AND close > highest) AS n_new_highs,
        count(*) FILTER (n > 20 AND close < lowest) AS n_new_lows
    FROM compared LEFT JOIN instruments USING (symbol) WHERE n > 1 GROUP BY ALL
)
SELECT *,
    (sum(n_up - n_down) OVER (PARTITION BY sector ORDER BY trade_date))::BIGINT AS advance_line
FROM daily
"""

INDEX_LEVELS = f"""
WITH {RETURNS},
daily AS (
    SELECT index_code, trade_date, count(*) AS n_members,
        sum(weight * daily_return) / sum(weight) AS index_return
    FROM returns r JOIN (SELECT DISTINCT * FROM index_weights) w USING (symbol)
    WHERE isfinite(weight) AND weight > 0 AND effective_on = (
        SELECT max(effective_on) FROM index_weights l
        WHERE l.index_code = w.index_code AND l.effective_on <= r.trade_date
    )
    GROUP BY ALL
)
SELECT *, 1000 * product(1 + index_return) OVER (PARTITION BY index_code ORDER BY trade_date)
    AS index_level
FROM daily
"""

_PAIRS = f"""{RETURNS},
members AS (SELECT returns.*, industry FROM returns JOIN instruments USING (symbol)),
pairs AS (
    SELECT a.symbol, b.symbol AS peer, count(*) AS n_days,
        corr(a.daily_return, b.daily_return) AS r
    FROM members a JOIN members b USING (industry, trade_date) WHERE a.symbol <> b.symbol
    GROUP BY ALL
    HAVING count(*) >= 60 AND min(a.daily_return) < max(a.daily_return)
        AND min(b.daily_return) < max(b.daily_return)
)"""

CORRELATED_PEERS = f"""
WITH {_PAIRS}
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY r DESC, peer)::INT AS place, peer,
    n_days, r
FROM pairs QUALIFY place <= 5
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {_PAIRS},
links AS (SELECT symbol, peer FROM pairs WHERE r >= 0.5),
reach AS (
    SELECT symbol, symbol AS member FROM closes
    UNION
    SELECT reach.symbol, peer FROM reach JOIN links ON links.symbol = reach.member
)
SELECT symbol, min(member) AS group_symbol, count(DISTINCT member) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS n_links
FROM reach GROUP BY symbol
"""

_LATEST = """latest AS (
    SELECT symbol, period_end, report_id, announced_on, revenue, net_profit, balance,
        count(DISTINCT report_id) OVER (PARTITION BY symbol, period_end) AS n_versions
    FROM financial_reports
    QUALIFY row_number() OVER (
        PARTITION BY symbol, period_end ORDER BY announced_on DESC NULLS LAST, report_id DESC
    ) = 1
)"""

LATEST_REPORTS = f"WITH {_LATEST} SELECT * FROM latest"

TRAILING_YEAR_FINANCIALS = f"""
WITH {_LATEST},
totals AS (
    SELECT symbol, period_end, revenue, year(period_end) AS y, quarter(period_end) AS q
    FROM latest WHERE period_end + 1 = date_trunc('quarter', period_end + 1)
),
quarters AS (
    SELECT t.*, if(t.q = 1, t.revenue, t.revenue::DECIMAL(20, 2) - p.revenue) AS own
    FROM totals t LEFT JOIN totals p ON (p.symbol, p.y, p.q) = (t.symbol, t.y, t.q - 1)
)
SELECT t.symbol, t.period_end, t.own::DECIMAL(20, 2) AS quarter_revenue,
    if(t.q = 4, t.revenue, t.revenue::DECIMAL(20, 2) + f.revenue - s.revenue)::DECIMAL(20, 2)
        AS trailing_revenue,
    if(s.own > 0, t.own::DOUBLE / s.own::DOUBLE - 1, NULL) AS yearly_growth
FROM quarters t
LEFT JOIN quarters f ON (f.symbol, f.y, f.q) = (t.symbol, t.y - 1, 4)
LEFT JOIN quarters s ON (s.symbol, s.y, s.q) = (t.symbol, t.y - 1, t.q)
"""

POINT_IN_TIME_VALUATION = f"""
WITH {CLOSES}
SELECT c.symbol, trade_date, close, report_id, period_end,
    if(balance.shares > 0, close * balance.shares, NULL) AS market_cap,
    if(isfinite(balance.equity), balance.equity / market_cap, NULL) AS book_to_price
FROM closes c LEFT JOIN financial_reports r ON r.symbol = c.symbol AND announced_on < trade_date
QUALIFY row_number() OVER (
    PARTITION BY c.symbol, trade_date ORDER BY period_end DESC, announced_on DESC, report_id DESC
) = 1
"""

ANNOUNCEMENT_RETURNS = f"""
WITH {RETURNS},
announced AS (
    SELECT symbol, period_end, min(announced_on) AS announced_on FROM financial_reports
    WHERE announced_on IS NOT NULL GROUP BY ALL
),
nearby AS (
    SELECT a.*,
        list(daily_return - market ORDER BY trade_date DESC) FILTER (trade_date <= announced_on)
            AS earlier,
        list(daily_return - market ORDER BY trade_date) FILTER (trade_date > announced_on) AS later
    FROM announced a
    LEFT JOIN returns r ON r.symbol = a.symbol AND abs(trade_date - announced_on) <= 30
    GROUP BY ALL
)
SELECT symbol, period_end, announced_on,
    if(len(earlier) >= 5, list_sum(earlier[1:5]), NULL) AS excess_before,
    if(len(later) >= 5, list_sum(later[1:5]), NULL) AS excess_after
FROM nearby
"""
