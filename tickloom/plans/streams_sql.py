"""SQL queries for the expected final output of the streams in :mod:`tickloom.plans.streams`."""

from tickloom.plans.common_sql import BAR_AGGREGATES, CLOSES, QUOTES, TICKS

FINISHED_MINUTE_BARS = f"""
WITH {TICKS}
SELECT symbol, date_trunc('minute', ts) AS ts, {BAR_AGGREGATES} FROM ticks
WHERE date_trunc('minute', ts) + INTERVAL 61 MINUTE <= (SELECT max(ts) FROM ticks)
GROUP BY 1, 2
"""

FINISHED_SLIDING_STATS = f"""
WITH {TICKS},
spans AS (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) - to_minutes(unnest([0, 10, 20])) AS span_start
    FROM ticks
)
SELECT symbol, span_start, count(*) AS n_ticks, coalesce(sum(volume), 0)::BIGINT AS volume,
    avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price,
    stddev_samp(price) AS stddev_price
FROM spans WHERE span_start + INTERVAL 90 MINUTE <= (SELECT max(ts) FROM ticks) GROUP BY ALL
"""

TICK_ARCHIVE = (
    f"WITH {TICKS} SELECT seq, symbol, ts, price, volume, trade_date FROM ticks"
)

LATEST_QUOTES = f"""
WITH {QUOTES}
SELECT symbol, quote_id, ts, bid, ask, bid_size, ask_size FROM quotes
QUALIFY ts = max(ts) OVER (PARTITION BY symbol)
"""

PRICE_ALERTS = f"""
WITH {TICKS}, {CLOSES},
breaches AS (
    SELECT *, CASE WHEN price / reference_close >= 1.1::DOUBLE THEN 'up'
        WHEN price / reference_close <= 0.9::DOUBLE THEN 'down' END AS direction
    FROM ticks
    JOIN (SELECT symbol, arg_max(close, trade_date) AS reference_close FROM closes GROUP BY ALL)
        USING (symbol)
)
SELECT symbol, trade_date, direction, reference_close, min(ts) AS first_ts,
    first(seq ORDER BY ts, seq) AS first_seq, first(price ORDER BY ts, seq) AS first_price,
    if(direction = 'up', max(price), min(price)) AS extreme_price
FROM breaches WHERE direction IS NOT NULL GROUP BY symbol, trade_date, direction, reference_close
"""

TRADES_OUTSIDE_QUOTE = f"""
WITH {TICKS}, {QUOTES},
matched AS (
    SELECT seq, t.symbol, t.ts, price, quote_id, bid, ask
    FROM ticks t
    JOIN quotes q ON q.symbol = t.symbol AND q.ts BETWEEN t.ts - INTERVAL 1 MINUTE AND t.ts
    QUALIFY q.ts = max(q.ts) OVER (PARTITION BY seq)
)
SELECT *, if(price < bid, 'below', 'above') AS breach FROM matched
WHERE price NOT BETWEEN bid AND ask
    AND ts + INTERVAL 1 HOUR < (SELECT max(ts) FROM ticks)
    AND ts + INTERVAL 1 HOUR < (SELECT max(ts) FROM quotes)
"""

FINISHED_BURSTS = f"""
WITH {TICKS},
marked AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY symbol ORDER BY ts, seq) > INTERVAL 1 MINUTE AS is_new
    FROM ticks
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY symbol ORDER BY ts, seq) AS number
    FROM marked
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts,
    first(price ORDER BY ts, seq) AS first_price, last(price ORDER BY ts, seq) AS last_price,
    count(*) AS n_ticks, coalesce(sum(volume), 0)::BIGINT AS volume
FROM numbered GROUP BY symbol, number
HAVING max(ts) + INTERVAL 61 MINUTE <= (SELECT max(ts) FROM ticks)
"""
