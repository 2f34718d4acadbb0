"""SQL equivalents of the exact (non-approximate) queries in :mod:`tickloom.plans.trading`."""

from tickloom.plans.common_sql import BAR_AGGREGATES, HISTORY_WINDOW, QUOTES, TICKS

DAILY_BARS = f"""
WITH {TICKS}, bars AS (SELECT symbol, trade_date, {BAR_AGGREGATES} FROM ticks GROUP BY ALL)
SELECT *, close / lag(close) OVER history - 1 AS daily_return,
    CASE WHEN row_number() OVER history >= 5 THEN avg(close) OVER (history ROWS 4 PRECEDING) END
        AS avg_close_5
FROM bars WINDOW {HISTORY_WINDOW}
"""

DELIVERED_BARS = f"""
WITH {TICKS}
SELECT symbol, trade_date, {BAR_AGGREGATES}, count(DISTINCT received_at::DATE) AS n_deliveries,
    max(received_at::DATE) AS last_delivery
FROM ticks GROUP BY ALL
"""

INTRADAY_BARS = f"""
WITH {TICKS}
SELECT bar_minutes, symbol, time_bucket(to_minutes(bar_minutes), ts) AS ts, {BAR_AGGREGATES},
    sum(price * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0) AS vwap
FROM (SELECT *, unnest([1, 5, 30, 60]) AS bar_minutes FROM ticks) ticks
GROUP BY 1, 2, 3
"""

VOLUME_BARS = f"""
WITH {TICKS}
SELECT symbol, trade_date, (10 * (reached - volume) // whole + 1)::INT AS bar,
    min(ts) AS first_ts, max(ts) AS last_ts, {BAR_AGGREGATES}
FROM (
    SELECT *, sum(volume) OVER (PARTITION BY symbol, trade_date ORDER BY ts, seq) AS reached,
        sum(volume) OVER (PARTITION BY symbol, trade_date) AS whole
    FROM ticks WHERE volume > 0
) ticks
GROUP BY 1, 2, 3
"""

HOURLY_TOP_MOVERS = f"""
WITH {TICKS},
bars AS (
    SELECT symbol, date_trunc('hour', ts) AS hour_start, {BAR_AGGREGATES} FROM ticks GROUP BY ALL
),
moves AS (SELECT *, close / open - 1 AS move, if(move > 0, 'up', 'down') AS direction FROM bars)
SELECT hour_start, direction,
    row_number() OVER (PARTITION BY hour_start, direction ORDER BY abs(move) DESC, symbol)::INT
        AS place,
    symbol, move, n_ticks
FROM moves WHERE move <> 0 QUALIFY place <= 10
"""

REALIZED_VOLATILITY = f"""
WITH {TICKS},
bars AS (
    SELECT symbol, trade_date, time_bucket(INTERVAL 5 MINUTE, ts) AS slot, {BAR_AGGREGATES}
    FROM ticks GROUP BY ALL
),
moves AS (
    SELECT *, ln(close / lag(close) OVER (PARTITION BY symbol, trade_date ORDER BY slot)) AS move
    FROM bars
)
SELECT symbol, trade_date, count(move) AS n_returns, sqrt(sum(move * move)) AS volatility,
    max(abs(move)) AS largest_move
FROM moves GROUP BY ALL
"""

_MATCHED = f"""{TICKS}, {QUOTES}, matches AS (
    SELECT t.seq, q.quote_id, q.ts AS quote_ts, q.bid, q.ask
    FROM ticks t ASOF JOIN quotes q ON t.symbol = q.symbol AND t.ts >= q.ts
), matched AS (
    SELECT t.*, m.* EXCLUDE (seq)
    FROM ticks t LEFT JOIN matches m ON m.seq = t.seq AND m.quote_ts >= t.ts - INTERVAL 5 MINUTE
)"""

TRADES_WITH_QUOTES = f"""
WITH {_MATCHED} SELECT seq, symbol, ts, price, quote_id, quote_ts, bid, ask FROM matched
"""

EFFECTIVE_SPREADS = f"""
WITH {_MATCHED}
SELECT symbol, trade_date, count(*) AS n_ticks, count(mid) AS n_matched,
    sum(volume * 10000 * (ask - bid) / mid) / sum(volume) FILTER (mid > 0) AS quoted_bp,
    sum(volume * 20000 * abs(price - mid) / mid) / sum(volume) FILTER (mid > 0) AS effective_bp,
    sum(CASE side WHEN 'B' THEN volume WHEN 'S' THEN -volume ELSE 0 END)::BIGINT AS net_volume
FROM (SELECT *, (bid + ask) / 2 AS mid FROM matched WHERE volume > 0) GROUP BY ALL
"""

TIME_WEIGHTED_SPREADS = f"""
WITH {QUOTES},
lives AS (
    SELECT *,
        least(epoch_us(lead(ts) OVER (PARTITION BY symbol ORDER BY ts)) - epoch_us(ts), 300e6) / 1e6
            AS life
    FROM quotes
)
SELECT symbol, ts::DATE AS trade_date, count(*) AS n_quotes, sum(life) AS quoted_seconds,
    sum(life * 20000 * (ask - bid) / (ask + bid)) / sum(life) AS spread_bp
FROM lives GROUP BY ALL
"""

TRAILING_VWAP = f"""
WITH {TICKS}
SELECT seq, symbol, ts, price, count(*) OVER span AS n_ticks,
    (sum(volume) OVER span)::BIGINT AS span_volume,
    sum(price * volume) OVER span / sum(volume) OVER span AS vwap
FROM ticks WHERE volume > 0
WINDOW span AS (PARTITION BY symbol ORDER BY ts RANGE INTERVAL 5 MINUTE PRECEDING)
"""

TICK_QUALITY = """
WITH messages AS (
    SELECT *, count(*) AS copies, received_at::DATE AS received_on,
        CASE WHEN symbol IS NULL OR ts IS NULL THEN 'no_key'
            WHEN isfinite(price) AND price > 0 THEN 'clean' ELSE 'bad_price' END AS class
    FROM trade_ticks GROUP BY ALL
)
SELECT received_on, sum(copies)::BIGINT AS n_rows, sum(copies - 1)::BIGINT AS n_replays,
    count(*) FILTER (class = 'no_key') AS n_no_key,
    count(*) FILTER (class = 'bad_price') AS n_bad_price,
    count(*) FILTER (class = 'clean') AS n_clean,
    count(*) FILTER (class = 'clean' AND i.symbol IS NULL) AS n_unknown_symbol,
    count(*) FILTER (class = 'clean' AND coalesce(volume, 0) <= 0) AS n_bad_volume,
    count(*) FILTER (class = 'clean' AND ts::DATE < received_on) AS n_earlier_day
FROM messages m LEFT JOIN instruments i ON i.symbol = m.symbol GROUP BY ALL
"""

LATE_TICKS = f"""
WITH {TICKS},
fronts AS (
    SELECT *, date_trunc('minute', ts) AS bar,
        max(ts) OVER (ORDER BY received_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS front
    FROM ticks
)
SELECT wait_seconds, (SELECT count(*) FROM ticks) AS n_ticks, count(seq) AS n_late,
    coalesce(sum(volume), 0)::BIGINT AS late_volume,
    count(DISTINCT (symbol, bar)) FILTER (seq IS NOT NULL) AS n_bars
FROM unnest([0, 10, 60, 600, 3600, 86400]) waits(wait_seconds)
LEFT JOIN fronts ON bar + INTERVAL 1 MINUTE <= front - to_seconds(wait_seconds)
GROUP BY wait_seconds
"""

PRICE_SPIKES = f"""
WITH {TICKS}
SELECT seq, symbol, ts, price,
    CASE WHEN count(*) OVER daily >= 5 THEN median(price) OVER daily
        WHEN count(*) OVER overall >= 5 THEN median(price) OVER overall END AS median_price
FROM ticks WINDOW daily AS (PARTITION BY symbol, trade_date), overall AS (PARTITION BY symbol)
QUALIFY price >= 3 * median_price OR 3 * price <= median_price
"""

TURNOVER_ROLLUP = f"""
WITH {TICKS}
SELECT grouping(trade_date, venue, sector)::INT AS subtotal_id, trade_date, venue, sector,
    count(*) AS n_ticks, count(DISTINCT symbol) AS n_symbols,
    coalesce(sum(volume), 0)::BIGINT AS volume, coalesce(sum(price * volume), 0) AS turnover
FROM ticks LEFT JOIN instruments USING (symbol)
GROUP BY ROLLUP (trade_date, venue, sector) HAVING count(*) > 0
"""

VOLUME_BY_HOUR = f"""
WITH {TICKS}
SELECT symbol, trade_date,
    (sum(volume) FILTER (hour(ts) = 9))::BIGINT AS h09,
    (sum(volume) FILTER (hour(ts) = 10))::BIGINT AS h10,
    (sum(volume) FILTER (hour(ts) = 11))::BIGINT AS h11,
    (sum(volume) FILTER (hour(ts) = 13))::BIGINT AS h13,
    (sum(volume) FILTER (hour(ts) = 14))::BIGINT AS h14,
    (sum(volume) FILTER (hour(ts) = 15))::BIGINT AS h15
FROM ticks GROUP BY ALL
"""

TRADE_VALUE_HISTOGRAM = f"""
WITH {TICKS},
bins AS (
    SELECT i::INT AS bin, if(i > 0, (i - 1) * 5000, NULL)::DOUBLE AS lower_edge,
        if(i < 41, i * 5000, NULL)::DOUBLE AS upper_edge
    FROM range(42) r(i)
)
SELECT bins.*, count(seq) AS n_ticks
FROM bins LEFT JOIN ticks ON (lower_edge IS NULL OR price * volume >= lower_edge)
    AND (upper_edge IS NULL OR price * volume < upper_edge)
GROUP BY ALL
"""

CLIPPED_TRADE_SIZES = f"""
WITH {TICKS},
bounds AS (
    SELECT symbol, quantile_cont(volume::DOUBLE, 0.01) AS low,
        quantile_cont(volume::DOUBLE, 0.99) AS high
    FROM ticks GROUP BY ALL
)
SELECT seq, symbol, volume,
    CASE WHEN volume < low THEN low WHEN volume > high THEN high ELSE volume END AS clipped
FROM ticks JOIN bounds USING (symbol)
"""

EVENTS_AS_TICKS = """
SELECT event_type AS symbol, ts, event_id AS seq, value AS price,
    CASE WHEN regexp_full_match(k, '[+-]?[0-9]+') THEN try_cast(k AS BIGINT) END AS volume
FROM (SELECT *, CASE WHEN json_valid(props) THEN props ->> '$.k' END AS k FROM events)
WHERE event_type IS NOT NULL AND ts IS NOT NULL AND event_id IS NOT NULL
    AND isfinite(value) AND value > 0
"""
