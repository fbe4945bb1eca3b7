"""Small input tables of edge-case rows, skewed so that one hot key holds a third of each table.

All names, URLs and malformed files are synthetic test data.
"""

import json
import math
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

ASSETS = [
    *(
        "Acme",
        "acme",
        " Acme\t",
        "Acme ",
        "Bolt",
        "Blot",
        "Crux S.A.",
        "Crüx S.A.",
        "Crüx S.A.",
    ),
    *("Dune", "Echo", "Fern", "Gale", "Halo", "Iris", "資源", "Ｚeta", "𝒵eta", "", " "),
]
SYMBOLS = [
    "ACM",
    "BLT",
    "CRX",
    "DUN",
    "ECH",
    "FRN",
    "GAL",
    "HAL",
    "FLAT",
    "Acme",
    "OLD",
]
METALS = {
    "gold": "GC=F",
    "silver": "SI=F",
    "copper": "HG=F",
    "tin": "SN=F",
    "white gold": "GC=F",
    "zinc": "ZN=F",
}
INVALID_PRICES = [None, math.nan, 0.0, -3.5]
LAST_DAY = date(2024, 2, 2)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    divisors = [1.0, 1.0, 14.5833, 32.1507, 2.0, 0.0]
    return {
        "buys": _ledger(rng, 900),
        "sells": _ledger(rng, 330),
        "trade_imports": _uploads(rng),
        "tickers": _tickers(rng),
        "excluded_assets": [
            {"asset": name} for name in ("Gale ", "Gale", "halo", " ", "Nobody")
        ],
        "mapping_files": _mapping_files(rng),
        "share_quotes": _share_quotes(rng),
        "bar_downloads": _downloads(rng),
        "instruments": [
            {"metal": metal, "ticker": ticker, "unit_divisor": divisor}
            for (metal, ticker), divisor in zip(METALS.items(), divisors)
        ],
        "metal_quotes": _quotes(
            rng,
            "ticker",
            "close_price",
            {"GC=F": 1150, "HG=F": 500, "SN=F": 40, "ZN=F": 130},
        ),
        "fx_rates": _quotes(
            rng,
            "pair",
            "rate",
            {"EURUSD=X": 1150, "EURGBP=X": 90, "EUREUR=X": 9, "USDJPY=X": 9},
        ),
        "metal_prices": [
            {
                "quote_date": LAST_DAY - timedelta(days_ago),
                "metal": metal,
                "price": rng.choice([0.0, -1.0, 12.5, 1700.25]),
                "currency": rng.choice(["EUR", "eur"]),
                "unit": rng.choice(["oz_troy", "oz"]),
                "load_date": date(2023, 6, 1),
            }
            for metal in ("gold", "silver", "zinc", "retired", "Gold")
            for days_ago in rng.sample(range(1200), 25)
        ],
        "corporate_actions": _corporate_actions(rng),
    }


def _ledger(rng: Random, n_rows: int) -> list[dict]:
    rows = []
    for trade_id in rng.sample(range(-50, 5000), n_rows):
        day = LAST_DAY - timedelta(
            rng.choice([rng.randrange(80), rng.randrange(500), rng.randrange(1200)])
        )
        trade_ts = datetime.combine(
            day, rng.choice([time(), time(), time(9, 30), time(23, 59, 59, 999999)])
        )
        row = {
            "account_id": rng.choice([1, *range(-1, 14)]),
            "asset": rng.choice([None, *ASSETS]),
            "trade_ts": rng.choice([None, *[trade_ts] * 12]),
            "quantity": _decimal(
                rng,
                "0",
                "-4",
                "0.1",
                "0.2",
                "0.3",
                "0.000001",
                "1",
                "5",
                "5",
                "10",
                "10",
                "40",
            ),
            "unit_price": _decimal(
                rng, "0", "9.999999", "48", "50.5", "52", "61.25", "5000"
            ),
            "fee": _decimal(rng, "0", "1", "2.95", "-0.5"),
            "booked_on": rng.choice(
                [None, day, day, day, day - timedelta(1), day + timedelta(45)]
            ),
            "note": rng.choice(
                [None, None, None, "", " ", "two\nlines 'quoted' ", "ñ" * 40_000]
            ),
        }
        if rng.random() < 1 / 3:
            row |= {"account_id": 1, "asset": "Acme"}
            row["trade_ts"] = rng.choice([row["trade_ts"], datetime(2023, 9, 3)])
        if rows and rng.random() < 0.08:
            row = dict(rng.choice(rows))
        rows.append(row | {"trade_id": trade_id})
    return rows


def _decimal(rng: Random, *choices: str) -> Decimal | None:
    return rng.choice([None, *map(Decimal, choices)])


def _uploads(rng: Random) -> list[dict]:
    numbers = [
        "5",
        "5",
        "12",
        ".5",
        "8.",
        "+3",
        "-4",
        "0",
        " 7.25\t",
        "1e2",
        "2.5E-1",
        "0.1234565",
        "0.0000004",
    ]
    numbers += [
        None,
        "",
        "1,5",
        "NaN",
        "inf",
        "5d",
        "1e",
        ".",
        "١٢",
        "1e12",
        "999999999999.9999995",
    ]
    timestamps = [
        "2024-01-05",
        " 2024-02-29 ",
        "2023-09-03 00:30:00",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 24:00:00",
    ]
    rows = [
        {
            "import_id": import_id,
            "account_id": rng.choice([None, 1, 1, 2, 3]),
            "side": rng.choice([None, "", "buy", "buy", " SELL ", "sell", "dividend"]),
            "asset": rng.choice([None, *ASSETS]),
            "trade_time": rng.choice([None, "", "2024-01-05T10:00:00", *timestamps]),
            **{name: rng.choice(numbers) for name in ("quantity", "unit_price", "fee")},
        }
        for import_id in range(150)
    ]
    return rows + rng.choices(rows, k=20) + [rows[0]] * 80


def _tickers(rng: Random) -> list[dict]:
    tickers = [None, "", " ", " ACM ", "acm", "NONE", *SYMBOLS]
    entries = [
        (rng.choice([None, *ASSETS[8:]]), rng.choice(tickers)) for _ in range(14)
    ]
    entries += [
        ("Acme", rng.choice(["ACM", " ACM", "OLD", None, ""])) for _ in range(40)
    ]
    entries += [(f"Link {step // 2}", f"L{(step + 1) // 2}") for step in range(40)]
    rng.shuffle(entries)
    entries += zip(
        ["Acme", "Bolt", "Crüx S.A.", "Dune", "Echo", "Fern"],
        ["ACM\t", "BLT", "CRX", "BLT", "FLAT", "FRN"],
    )
    return [
        {"seq": seq, "asset": asset, "ticker": ticker}
        for seq, (asset, ticker) in enumerate(entries)
    ]


def _mapping_files(rng: Random) -> list[dict]:
    companies = [
        "Acme",
        " Acme ",
        "acme",
        '"Bolt"',
        '"Crux; ""X"" SA"',
        '""',
        "",
        "#Dune",
        "資源",
    ]
    urls = [
        "",
        ";",
        ";https://example.com/a",
        ";\thttps://example.com/b ",
        ';"https://example.com/c;d"',
        ';""',
    ]
    files = []
    for _ in range(12):
        lines = [rng.choice(companies) + rng.choice(urls) for _ in range(6)]
        header = rng.choice(["a;b", '\ufeff"a;x";b', "\n;"])
        files.append((".csv", rng.choice(["\n", "\r\n"]).join([header, *lines])))
        pairs = [
            (rng.choice(ASSETS), rng.choice([None, " ", *SYMBOLS])) for _ in range(6)
        ]
        files.append(
            (
                ".json",
                "{"
                + ",\n".join(": ".join(map(json.dumps, pair)) for pair in pairs)
                + "}",
            )
        )
    files += [
        (".csv", text)
        for text in (
            None,
            "",
            "\ufeff\r\n",
            "a\nAcme",
            "a;b;c\nAcme;x",
            "a;b\nAcme;x\nBolt;y;",
        )
    ]
    files += [
        (".json", text)
        for text in (
            None,
            "",
            "{}",
            "null",
            '[{"Acme": "X"}]',
            '{"Acme": "X"',
            "{'Acme': 'X'}",
        )
    ]
    files += [
        (".json", '{"Acme": "X"}' + suffix) for suffix in (" x", "{}", "]", ",0]")
    ] + [(".CSV", "a;b\nAcme;x")]
    return [
        {
            "file_id": file_id,
            "file_name": f"file{file_id}{extension}",
            "file_text": text,
        }
        for file_id, (extension, text) in enumerate(files)
    ]


def _quotes(
    rng: Random, symbol_column: str, value_column: str, days_per_symbol: dict[str, int]
) -> list[dict]:
    """Generate random-walk quotes with gaps, invalid values, revisions, duplicates and one heavily revised date."""
    rows = []
    for symbol, n_days in days_per_symbol.items():
        value = 50.0
        for days_ago in reversed(range(n_days)):
            day = LAST_DAY - timedelta(days_ago + 200 * (symbol == "OLD"))
            value *= 1 if symbol == "FLAT" else math.exp(rng.gauss(0, 0.04))
            if day.weekday() < 5 and rng.random() > 0.04 and not 150 < days_ago < 162:
                for _ in range(rng.choice([1, 1, 1, 2])):
                    quoted_value = (
                        value
                        if rng.random() > 0.06
                        else rng.choice([*INVALID_PRICES, 100 * value])
                    )
                    quoted_value = value if symbol == "FLAT" else quoted_value
                    rows.append(
                        {
                            symbol_column: symbol,
                            "quote_date": day,
                            value_column: quoted_value,
                        }
                    )
    hot_key = {
        symbol_column: next(iter(days_per_symbol)),
        "quote_date": date(2024, 1, 29),
    }
    rows += [
        hot_key | {value_column: rng.choice([None, 49.0, 51.0])}
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return [
        row | {"seq": seq}
        for seq, row in enumerate(rows)
        for _ in range(rng.choice([1, 1, 1, 1, 2]))
    ]


def _share_quotes(rng: Random) -> list[dict]:
    rows = _quotes(
        rng,
        "ticker",
        "close_price",
        dict(zip(SYMBOLS, [1150, 420, 420, *[110] * 6, 12, 60])),
    )
    for row in rows:
        row_rng = Random(row["seq"])
        for name in ("open_price", "high_price", "low_price"):
            row[name] = row_rng.choice(
                [*INVALID_PRICES, math.inf, *[row_rng.uniform(40, 60)] * 6]
            )
        row["volume"] = row_rng.choice([None, 0, -5, 100, 2500])
        row["currency"] = row_rng.choice(
            [None, "EUR", "USD", "USD", "GBP", "NZD", "usd"]
        )
    return rows


def _corporate_actions(rng: Random) -> list[dict]:
    ex_dates = [
        None,
        date(2023, 9, 3),
        *(LAST_DAY - timedelta(days_ago) for days_ago in (0, 3, 20, 45, 70, 300, 700)),
    ]
    rows = [
        {
            "seq": seq,
            "ticker": rng.choice(["ACM", "ACM", "BLT", "CRX", "FRN", " ACM", "NONE"]),
            "ex_date": rng.choice(ex_dates),
            "kind": rng.choice([None, "Split", *["split", "dividend"] * 4]),
            "new_shares": rng.choice([None, 0, -2, 1, 1, 3, 3, 7]),
            "old_shares": rng.choice([None, 0, 1, 1, 3, 3, 7]),
            "dividend_per_share": _decimal(
                rng, "0", "-1", "0.25", "0.25", "1.333333", "2"
            ),
            "currency": rng.choice([None, "EUR", "USD"]),
        }
        for seq in range(240)
    ]
    return rows + rng.choices(rows, k=30)


def _downloads(rng: Random) -> list[dict]:
    timestamps = [
        None,
        *(
            datetime(2024, 1, day, hour)
            for day in (26, 27, 29, 30)
            for hour in (0, 0, 15)
        ),
    ]

    def maybe_null_or_empty(values: list) -> list | None:
        return rng.choice([None, [], *[values] * 8])

    def make_series() -> dict | None:
        entry = {
            "ticker": rng.choice([None, "ACM", "ACM", " ACM", "NEW"]),
            "field_name": rng.choice(
                [None, "Close", "Close", "Close", "close", "Open"]
            ),
            "cells": maybe_null_or_empty(
                [
                    rng.choice([*INVALID_PRICES, *[rng.random()] * 5])
                    for _ in range(rng.randint(3, 6))
                ]
            ),
        }
        return rng.choice([None, *[entry] * 9])

    return [
        {
            "download_id": download_id,
            "fetched_at": datetime(2024, 1, 30, rng.randint(17, 19)),
            "bar_times": maybe_null_or_empty(rng.choices(timestamps, k=5)),
            "series": maybe_null_or_empty([make_series() for _ in range(6)]),
        }
        for download_id in range(24)
    ]
