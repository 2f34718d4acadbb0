"""Generate a small synthetic market dataset with frequent edge cases.

The data includes tied and boundary timestamps, skew towards one symbol, negative and very large
IDs, and deliberately malformed export lines and JSON responses.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.building import INF, NAN, nth_day

# The last two sort differently by code point than by UTF-16 code unit.
SYMBOLS = [
    "HOT",
    "A",
    "a",
    " A",
    "",
    "FLAT",
    "GAPPY",
    "ONCE",
    "LATE",
    "Ａ",
    "\U0001f4c8",
]
BAD_NUMBERS = [None, NAN, INF, -INF]
BAD_PRICES = [*BAD_NUMBERS, 0.0, -0.0, -1.0]
EDGE_CASE_TEXTS = [
    None,
    "",
    "NULL",
    " x ",
    'a,"b"\\',
    "a\r\nb\n\r\t",
    "#\x00",
    "\xe9",
    "e\u0301",
    "综合",
]
# Daylight saving time skips the hour starting here in New York, the test session's time zone.
DST_START = datetime(2024, 3, 10, 2)


class _MarketRandom(random.Random):
    def spoil(self, value, replacements=(None,), rate=0.06):
        """Return a random replacement with probability `rate`, otherwise `value`."""
        return self.choice(replacements) if self.random() < rate else value

    def ids(self, n):
        """Return `n` unique, unsorted IDs."""
        return self.sample(range(-(2**40), 2**62), n - 2) + [0, -7]

    def with_copies(self, rows):
        """Return the rows plus some exact duplicates, in random order."""
        rows = rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def traded_symbol(self):
        return self.spoil(self.choice(["HOT"] * 8 + SYMBOLS), [None, "UNKNOWN"])

    def moment(self):
        minutes = self.choice(
            [0, 0, 7 * 60, 9 * 60, 21 * 60 + 50, 35 * 60]
        ) + self.randrange(20)
        offset = self.choice([0, 0, 1, -1, 30_000_000])
        return self.spoil(
            DST_START + timedelta(minutes=minutes, microseconds=offset),
            [DST_START],
            0.2,
        )


def _generate_ticks(rng):
    rows = []
    for seq in rng.ids(1000):
        burst = [
            ("HOT", DST_START),
            ("HOT", DST_START + timedelta(seconds=rng.randrange(0, 330, 30))),
        ]
        symbol, ts = rng.spoil((rng.traded_symbol(), rng.moment()), burst, 0.3)
        delay = timedelta(seconds=rng.spoil(0, [-5, 60, 70, 660, 4000, 200_000], 0.3))
        price = rng.spoil(
            rng.randrange(880, 1121, 10) / 100, [*BAD_PRICES, 1.0, 100.0], 0.1
        )
        volume = rng.spoil(
            rng.choice([100, 500, 700, 20_000]), [None, 0, -100, 3 * 10**9], 0.2
        )
        side = rng.choice(["B", "S", "N", "b", None])
        rows.append((seq, symbol, rng.spoil(ts), price, volume, side, ts + delay))
    return rng.with_copies(rows)


def _generate_quotes(rng):
    rows = []
    for quote_id in rng.ids(400):
        bid_cents = rng.randrange(950, 1020, 10)
        bid_ask_cents = [bid_cents, bid_cents + rng.choice([-10, 0, 20, 50])]
        bid, ask = (rng.spoil(cents / 100, BAD_PRICES) for cents in bid_ask_cents)
        sizes = [rng.spoil(rng.randrange(1, 50) * 100, rate=0.2) for _ in bid_ask_cents]
        rows.append(
            (quote_id, rng.traded_symbol(), rng.spoil(rng.moment()), bid, ask, *sizes)
        )
    return rng.with_copies(rows)


def _generate_daily_prices(rng):
    days = range(-130, 50)
    market_returns = {n: rng.gauss(0, 0.02) for n in days}
    listed_days = {
        "ONCE": [3],
        "LATE": range(-20, 50),
        "GAPPY": [*range(-130, -70), *range(-25, 40)],
    }
    bars = []
    for symbol in SYMBOLS:
        close, beta = 10.0, rng.uniform(0.3, 1.5)
        for n in listed_days.get(symbol, days):
            if symbol != "FLAT" and rng.random() > 0.1:
                close = round(
                    close * (1 + beta * market_returns[n] + rng.gauss(0, 0.015)), 3
                )
            for _ in range(rng.spoil(1, [0, 2, 3], 0.1)):
                prices = [
                    close + offset for offset in (0.1, 0.3, rng.spoil(-0.2, [0.5]), 0)
                ]
                prices = [rng.spoil(price, BAD_PRICES, 0.02) for price in prices]
                bars.append(
                    (symbol, nth_day(n), *prices, rng.spoil(rng.randrange(10**6)))
                )
    return [(record_id, *bar) for record_id, bar in zip(rng.ids(len(bars)), bars)]


def _generate_export_lines(rng):
    edge_case_prices = [
        "",
        "0",
        "0.00",
        "-1",
        "1e1",
        "NaN",
        "10.",
        ".5",
        "１０",
        "10\n",
        "9" * 400,
        "99",
    ]
    edge_case_fields = [
        ["", "  ", " hot ", '"A"', "né"],
        [
            "20230230",
            "2024011",
            "2024-01-05",
            "00000101",
            " 20240229 ",
            "２０２４０１０５",
        ],
        *[edge_case_prices + [" 010.0 "]] * 4,
        ["", "-1", "+1", "1.0", "9" * 15, "9" * 16, "\t5"],
    ]
    edge_case_lines = [
        None,
        "",
        "   ",
        "\t",
        "symbol,trade_date",
        " symbol,x",
        "<p>busy</p>",
        ",,,,,,,",
    ]
    rows = [(1, "headers.csv", 1, "symbol,trade_date"), (2, "nothing.csv", 1, None)]
    for i, line_id in enumerate(rng.ids(400)):
        trade_date = f"{nth_day(rng.randrange(40, 70)):%Y%m%d}"
        fields = [
            rng.choice(SYMBOLS[:4]),
            trade_date,
            "10",
            "10.5",
            "9.50",
            "10.5",
            str(i),
        ]
        text = ",".join(
            rng.spoil(field, replacements)
            for field, replacements in zip(fields, edge_case_fields)
        )
        rows.append(
            (line_id, f"{i // 3}.csv", i % 3 + 1, rng.spoil(text, edge_case_lines))
        )
    return rows


def _generate_responses(rng):
    choices = {
        "symbol": ["A", "a", " A", "", None],
        "trade_date": [
            "20240102",
            "20240103",
            20240104,
            "20240230",
            "2024-01-02",
            None,
        ],
        "close": [9.5, 7, -1e-3, "8.25", "1e2", "--", "NaN", "1e999", None, True, [1]],
        "volume": [1200, "34", -5, 2**63 - 1, 2**63, 1.5, "--", None, {"k": 1}],
        "remark": ['"a", [b]'],
    }
    rows = []
    for response_id in rng.ids(80):
        fields = rng.sample(sorted(choices), rng.choice([4, 5, 5])) + rng.spoil(
            [], [["close"]]
        )
        items = [
            [rng.choice(choices[name]) for name in fields]
            for _ in range(rng.randrange(6))
        ]
        data = {
            "fields": fields,
            "items": [rng.spoil(item, [item[:2], None]) for item in items],
        }
        code = rng.spoil(0, [429, None])
        text = json.dumps({"code": code, "data": rng.spoil(data, [None, {}])})
        malformed = [
            None,
            "",
            text[:-1],
            text[:-9],
            text + "x",
            f"[{text}]",
            text.replace('"', "'"),
        ]
        fetched_at = DST_START + timedelta(hours=rng.randrange(4))
        rows.append((response_id, fetched_at, rng.spoil(text, malformed, 0.3)))
    return rows


def _generate_instruments(rng):
    return [
        (
            symbol,
            text,
            "stock",
            rng.choice(["NV", "S V", "007", "a/b=c"]),
            rng.choice(["banks", "Banks", "", None]),
            None if symbol == "a" else "G1",
            rng.spoil(nth_day(-900), rate=0.3),
            None,
            rng.spoil(rng.choice(EDGE_CASE_TEXTS), ['long "text",\n' * 5000], 0.3),
        )
        for symbol, text in zip(
            [symbol for symbol in SYMBOLS if symbol != " A"], EDGE_CASE_TEXTS
        )
    ]


def _generate_corporate_actions(rng):
    rows = [
        (
            action_id,
            rng.choice(SYMBOLS),
            rng.spoil("done", ["proposed", "Done", None], 0.2),
            rng.spoil(nth_day(rng.choice([-200, -130, -60, -50, 0, 1, 90]))),
            rng.spoil(0.2, [*BAD_PRICES, 500.0], 0.3),
            rng.spoil(0.5, BAD_PRICES, 0.3),
        )
        for action_id in rng.ids(90)
    ]
    return rng.with_copies(rows)


def _generate_reports(rng):
    period_ends = [(3, 31), (6, 30), (9, 30), (12, 31), (12, 30), (5, 31)]
    rows = []
    for report_id in rng.ids(260):
        amounts = [Decimal(rng.randrange(-(10**9), 10**11)) / 100 for _ in range(2)]
        edge_case_amounts = [None, Decimal(0), Decimal("9999999999999999.99")]
        balance = (
            1e9,
            rng.spoil(4e8, BAD_PRICES, 0.3),
            rng.spoil(10**7, [None, 0, -1], 0.3),
        )
        rows.append(
            (
                report_id,
                rng.choice([*SYMBOLS, "UNKNOWN"]),
                date(rng.choice([2022, 2023]), *rng.choice(period_ends)),
                rng.spoil(nth_day(rng.randrange(-140, 70, 7)), rate=0.15),
                *[rng.spoil(amount, edge_case_amounts, 0.15) for amount in amounts],
                rng.spoil(balance, [None, (None, None, None)], 0.2),
            )
        )
    return rng.with_copies(rows)


def _generate_index_weights(rng):
    rows = [
        (
            index_code,
            nth_day(start),
            symbol,
            rng.spoil(rng.uniform(0.1, 3), BAD_PRICES, 0.2),
        )
        for index_code in ("IX", "ix")
        for start in (-100, -30, 20)
        for symbol in rng.sample(SYMBOLS, 6)
    ]
    return rng.with_copies([*rows, ("IX", nth_day(0), "A", None)])


def _generate_credit_reviews(rng):
    rows = []
    for review_id in rng.ids(400):
        sector = rng.choice(["banks", "Banks", "mining", "mining", "", None])
        leverage = round(rng.random(), 1)
        ratios = [
            leverage,
            None if sector == "banks" else rng.lognormvariate(0, 1),
            rng.choice([0.0, -0.0, 0.1, rng.gauss(0, 1)]),
            1e4 + rng.random(),
            float(rng.randrange(30)),
            0.1,
        ]
        arrears = [
            rng.spoil(float(rng.randrange(30)), BAD_NUMBERS, 0.03) for _ in range(6)
        ]
        rows.append(
            (
                review_id,
                rng.choice(["HOT"] * 5 + SYMBOLS),
                nth_day(rng.choice([-400, -300, -184, -100, -1, 0, 40])),
                sector,
                rng.spoil(rng.choice(EDGE_CASE_TEXTS), [f"new {review_id}"]),
                *[rng.spoil(ratio, BAD_NUMBERS) for ratio in ratios],
                rng.spoil(arrears, [None, [], arrears[:5], arrears + [1.0]], 0.15),
                rng.choice(["A", "B", "NR", None]),
                rng.spoil("AaB"[int(leverage * 2.9)], [None, ""]),
                rng.spoil(int(rng.random() < leverage), [None, 2, -1]),
                rng.spoil(100 + 300 * leverage, BAD_NUMBERS),
            )
        )
    return rows


def _generate_events(rng):
    props = [
        '{"k": 7}',
        '{"k": "-7"}',
        '{"k": 7.0}',
        '{"k": 7e0}',
        '{"k": " 7"}',
        '{"K": 7}',
    ]
    props += [
        '{"a": {"k": 7}}',
        '[{"k": 7}]',
        '{"k": 7',
        '{"k": 7} x',
        "{'k': 7}",
        "7",
        "",
        None,
    ]
    props += [f'{{"k": {2**63 - 1}}}', f'{{"k": {2**63}}}', '{"k": null}', '{"k": [7]}']
    rows = []
    for i, text in enumerate(props * 4):
        ts = rng.spoil(rng.moment())
        value = rng.spoil(1.5, BAD_PRICES)
        rows.append((i // 2, ts, 1, rng.traded_symbol(), value, text))
    return rng.with_copies(rows)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = _MarketRandom(seed)
    return {
        "trade_ticks": _generate_ticks(rng),
        "book_quotes": _generate_quotes(rng),
        "daily_prices": _generate_daily_prices(rng),
        "export_lines": _generate_export_lines(rng),
        "saved_responses": _generate_responses(rng),
        "instruments": _generate_instruments(rng),
        "trade_calendar": [
            (nth_day(n), nth_day(n).weekday() < 5) for n in range(-120, 45)
        ],
        "corporate_actions": _generate_corporate_actions(rng),
        "financial_reports": _generate_reports(rng),
        "index_weights": _generate_index_weights(rng),
        "credit_reviews": _generate_credit_reviews(rng),
        "events": _generate_events(rng),
    }
