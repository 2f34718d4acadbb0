"""Common table expressions shared by the reference SQL queries (DuckDB dialect)."""

TICKS = """ticks AS (
    SELECT DISTINCT *, ts::DATE AS trade_date FROM trade_ticks
    WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0
)"""

QUOTES = """quotes AS (
    SELECT * FROM book_quotes
    WHERE symbol IS NOT NULL AND ts IS NOT NULL
        AND isfinite(bid) AND isfinite(ask) AND 0 < bid AND bid <= ask
    QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY quote_id DESC) = 1
)"""

BAR_AGGREGATES = """
    first(price ORDER BY ticks.ts, seq) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ticks.ts, seq) AS close, coalesce(sum(volume), 0)::BIGINT AS volume,
    count(*) AS n_ticks"""

DOWNLOADS = """downloads AS (
    SELECT symbol, trade_date, open_px AS open, high_px AS high, low_px AS low, close_px AS close,
        volume
    FROM daily_prices
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY record_id DESC) = 1
)"""

BARS = f"""{DOWNLOADS}, bars AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n FROM downloads
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
        AND least(open, high, low, close) > 0
)"""

CLOSES = f"""{DOWNLOADS}, closes AS (
    SELECT symbol, trade_date, close, volume,
        row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS n
    FROM downloads WHERE isfinite(close) AND close > 0
)"""

RETURNS = f"""{CLOSES}, returns AS (
    SELECT c.symbol, c.trade_date, p.n, c.close / p.close - 1 AS daily_return,
        avg(c.close / p.close - 1) OVER (PARTITION BY c.trade_date) AS market
    FROM closes c JOIN closes p ON p.symbol = c.symbol AND p.n = c.n - 1
)"""

HISTORY_WINDOW = "history AS (PARTITION BY symbol ORDER BY trade_date)"
