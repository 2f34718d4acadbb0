"""Reference SQL for the queries in :mod:`tickloom.plans.loading`."""

from tickloom.plans.common_sql import DOWNLOADS

_LINES = r"""fields AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(raw_text, ',')] AS f FROM export_lines
    WHERE trim(raw_text, ' ') <> '' AND NOT starts_with(raw_text, 'symbol,')
), typed AS (
    SELECT *, upper(f[1]) AS symbol,
        CASE WHEN regexp_full_match(f[2], '[0-9]{8}') AND f[2] >= '0001'
            THEN try_cast(concat_ws('-', f[2][1:4], f[2][5:6], f[2][7:8]) AS DATE)
        END AS trade_date,
        [try_cast(x AS DOUBLE) FOR x IN f[3:6] IF regexp_full_match(x, '[0-9]+(\.[0-9]+)?')] AS p,
        if(regexp_full_match(f[7], '[0-9]{1,15}'), try_cast(f[7] AS BIGINT), NULL) AS volume
    FROM fields
), lines AS (
    SELECT *, p[1] AS open, p[2] AS high, p[3] AS low, p[4] AS close,
        CASE WHEN len(f) <> 7 THEN 'fields'
            WHEN symbol = '' THEN 'symbol'
            WHEN trade_date IS NULL THEN 'date'
            WHEN len(p) < 4 OR list_min(p) <= 0 OR isinf(list_max(p)) THEN 'price'
            WHEN list_min(p) < p[3] OR list_max(p) > p[2] THEN 'range'
            WHEN volume IS NULL THEN 'volume' ELSE 'ok' END AS verdict
    FROM typed
)"""

EXPORT_FILE_REPORT = f"""
WITH {_LINES}
SELECT e.file_name, count(verdict) AS n_records, count(*) FILTER (verdict <> 'ok') AS n_bad,
    min(e.line_no) FILTER (verdict <> 'ok') AS first_bad_line, n_bad = 0 AS loaded,
    if(loaded, coalesce(sum(volume), 0), NULL)::BIGINT AS loaded_volume
FROM export_lines e LEFT JOIN lines USING (line_id) GROUP BY e.file_name
"""

EXPORT_LINE_VERDICTS = f"""
WITH {_LINES}
SELECT line_id, verdict, symbol, trade_date, open, high, low, close, volume
FROM lines WHERE verdict = 'ok'
UNION ALL BY NAME
SELECT line_id, verdict FROM lines WHERE verdict <> 'ok'
"""

MERGED_PRICE_HISTORY = f"""
WITH {DOWNLOADS}, {_LINES},
exported AS (
    SELECT symbol, trade_date, open, high, low, close, volume FROM lines WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY line_id DESC) = 1
)
SELECT e.*, if(d.symbol IS NULL, 'inserted', 'replaced') AS origin
FROM exported e LEFT JOIN downloads d ON d.symbol = e.symbol AND d.trade_date = e.trade_date
UNION ALL
SELECT *, 'kept' FROM downloads ANTI JOIN exported USING (symbol, trade_date)
"""

RESPONSE_CLOSES = """
WITH answers AS (
    SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body FROM saved_responses
),
usable AS (
    SELECT response_id, fetched_at, body ->> '$.data.fields[*]' AS names,
        json_extract(body, '$.data.items[*]') AS items
    FROM answers WHERE json_extract(body, '$.code')::VARCHAR = '0'
),
items AS (
    SELECT response_id, fetched_at, names, unnest(items) ->> '$[*]' AS item,
        generate_subscripts(items, 1) AS place
    FROM usable
),
named AS (
    SELECT *, item[list_position(names, 'symbol')] AS symbol,
        item[list_position(names, 'trade_date')] AS day_text,
        try_strptime(day_text, '%Y%m%d')::DATE AS trade_date,
        try_cast(item[list_position(names, 'close')] AS DOUBLE) AS number,
        item[list_position(names, 'volume')] AS volume_text
    FROM items
)
SELECT symbol, trade_date, if(isfinite(number), number, NULL) AS close,
    if(regexp_full_match(volume_text, '[+-]?[0-9]+'), try_cast(volume_text AS BIGINT), NULL)
        AS volume,
    response_id
FROM named
WHERE symbol <> '' AND regexp_full_match(day_text, '[0-9]{8}') AND year(trade_date) > 0
QUALIFY row_number() OVER (
    PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, response_id DESC, place DESC
) = 1
"""

INSTRUMENTS_PER_FORMAT = """
SELECT unnest(['parquet', 'csv', 'json']) AS file_format, * FROM instruments
"""

CHECKED_PRICES = """
WITH open_days AS (
    SELECT cal_date, lag(cal_date) OVER (ORDER BY cal_date) AS day_before
    FROM trade_calendar WHERE is_open
),
bars AS (
    SELECT p.*, day_before,
        i.symbol IS NULL OR (trade_date < listed_on OR trade_date >= delisted_on) IS TRUE
            AS bad_listing,
        cal_date IS NULL AS bad_date,
        (low_px > 0 AND isfinite(high_px) AND open_px BETWEEN low_px AND high_px
            AND close_px BETWEEN low_px AND high_px) IS NOT TRUE AS bad_prices,
        NOT (bad_listing OR bad_date OR bad_prices) AS sound
    FROM daily_prices p
    LEFT JOIN instruments i ON i.symbol = p.symbol
    LEFT JOIN open_days ON cal_date = trade_date
    QUALIFY record_id = max(record_id) OVER (PARTITION BY p.symbol, trade_date)
),
jumps AS (
    SELECT b.record_id, true AS jumps
    FROM bars b JOIN bars e ON e.symbol = b.symbol AND e.trade_date = b.day_before
    WHERE b.sound AND e.sound AND b.close_px / e.close_px NOT BETWEEN 0.89::DOUBLE AND 1.11::DOUBLE
        AND NOT EXISTS (
            SELECT 1 FROM corporate_actions a
            WHERE a.symbol = b.symbol AND stage = 'done'
                AND ex_date > e.trade_date AND ex_date <= b.trade_date
        )
)
SELECT symbol, trade_date, record_id, bad_listing, bad_date, bad_prices,
    jumps IS TRUE AS unexplained_jump, sound AND jumps IS NULL AS published
FROM bars LEFT JOIN jumps USING (record_id)
"""

INDEX_STAYS = """
WITH lists AS (
    SELECT *, row_number() OVER dates AS n, lead(effective_on) OVER dates AS next_on
    FROM (SELECT DISTINCT index_code, effective_on FROM index_weights)
    WINDOW dates AS (PARTITION BY index_code ORDER BY effective_on)
),
members AS (
    SELECT *, n - row_number() OVER (PARTITION BY index_code, symbol ORDER BY n) AS run
    FROM (SELECT DISTINCT * FROM index_weights) JOIN lists USING (index_code, effective_on)
)
SELECT index_code, symbol, min(effective_on) AS valid_from, last(next_on ORDER BY n) AS valid_to,
    count(*) AS n_lists,
    last(if(isfinite(weight) AND weight > 0, weight, NULL) ORDER BY n) AS last_weight
FROM members GROUP BY index_code, symbol, run
"""
