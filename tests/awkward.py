"""Edge-case market data for tests. All symbols, prices and malformed payloads are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from quotemill.operators.responses import ENTRY_FIELDS, SERIES_FIELD
from quotemill.sources.datasets import TABLE_SCHEMAS

SYMBOLS = [
    "AAA",
    "aaa",
    "AAA ",
    "B/C.D",
    "株式会社株式会社😀😀",
    "ELEVENCHARS",
    "",
    "x' OR '1'='1",
    "Ａ",
    "😀",
]
EDGE_CASE_PRICES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -3.5,
    1.00005,
    -2.00015,
    1e14,
]
EDGE_CASE_VOLUMES = [None, math.nan, math.inf, 0.0, -1.5, 0.5, 2.5]
BEFORE_1970 = datetime(1969, 12, 31, 20, 2, tzinfo=UTC)
LOOKBACK_START = datetime(2024, 1, 6, tzinfo=UTC)
AS_OF = datetime(2024, 2, 5, tzinfo=UTC)
MINUTE = timedelta(minutes=1)
MICROSECOND = timedelta(microseconds=1)

# Timestamps cluster around the lookback boundaries, a day boundary and the point where the tick feed stalls.
ANCHOR_TIMESTAMPS = [
    LOOKBACK_START,
    datetime(2024, 1, 22, tzinfo=UTC),
    datetime(2024, 2, 2, 12, tzinfo=UTC),
    AS_OF,
]

MALFORMED_JSON = [
    "",
    " ",
    "<html>",
    '{"a": 1',
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
]
MALFORMED_JSON += ['{"a": "\t"}', '{"a": 01}', '{"a": {"b": [1,]}}', '{"a": "\\x"}']
UNEXPECTED_JSON = [
    "{}",
    " {}\n",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"price": 1}]',
    '{"a": 1, "a": 2}',
    '{"株": "😀"}',
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a directory of two Parquet files. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(2):
            table = pa.Table.from_pylist(rows[part::2], to_arrow_schema(schema))
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


def generate_market_data(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    windows = rng.stored_windows()
    ticks = rng.numbered([rng.tick() for _ in range(900)])
    watchlists = [
        ",".join(SYMBOLS),
        "AAA,,AAA, AAA",
        "",
        None,
        ",",
        "UNKNOWN,aaa",
        "TWIN1,TWIN2",
        "TWIN2,TWIN3,FLAT",
    ]
    return {
        "watchlists": rng.numbered([(symbols,) for symbols in watchlists]),
        "intraday_responses": rng.responses(
            [*MALFORMED_JSON, *UNEXPECTED_JSON, None, *rng.series_bodies()]
        ),
        "chart_responses": rng.responses(
            2
            * [
                *MALFORMED_JSON,
                *UNEXPECTED_JSON,
                None,
                json.dumps({"chart": "é" * 70_000}),
            ]
        ),
        "topic_messages": rng.numbered(
            [(rng.time(), value) for value in rng.message_values()]
        ),
        "ticks": ticks + rng.choices(ticks, k=150),
        "stored_bars": rng.stored_bars(),
        "incoming_bars": rng.numbered(
            [(*rng.loose_key(), *rng.bar_values()) for _ in range(700)]
        ),
        "stored_windows": windows,
        "relational_windows": rng.relational_windows(windows),
        "incoming_windows": rng.numbered(
            [rng.window(*rng.loose_key(), rng.volume()) for _ in range(400)]
        ),
        "history_requests": rng.numbered(
            2 * [rng.history_request() for _ in range(80)]
        ),
        "predict_requests": rng.numbered(
            2 * [rng.predict_request() for _ in range(80)]
        ),
    }


class _RandomDataGenerator(random.Random):
    def sometimes(self, edge_cases: list, default, probability: float = 0.12):
        return self.choice(edge_cases) if self.random() < probability else default

    def numbered(self, rows: list[tuple]) -> list[tuple]:
        ids = self.sample(range(-(2**61), 2**61), len(rows))
        return [(row_id, *row) for row_id, row in zip(ids, rows)]

    def price(self, edge_case_probability: float = 0.12) -> float | None:
        return self.sometimes(
            EDGE_CASE_PRICES, round(self.uniform(90, 110), 2), edge_case_probability
        )

    def volume(self) -> float | None:
        return self.sometimes(EDGE_CASE_VOLUMES, float(self.randrange(1, 900)), 0.3)

    def whole_volume(self) -> int | None:
        return self.sometimes([None, 0, -1, 2**54 + 1], self.randrange(1, 900), 0.08)

    def time(self, max_steps: int = 6) -> datetime:
        jitter = self.sometimes(
            [MICROSECOND, -MICROSECOND, MINUTE, 2 * MINUTE], timedelta(), 0.3
        )
        return (
            self.choice(ANCHOR_TIMESTAMPS)
            + 5 * MINUTE * self.randint(-max_steps, max_steps)
            + jitter
        )

    def loose_key(self) -> tuple[str | None, datetime | None]:
        return self.choice([*SYMBOLS, "NEW", None]), self.sometimes(
            [None], self.time(), 0.05
        )

    def tick(self) -> tuple:
        symbol, timestamp = self.loose_key()
        timestamp = self.sometimes([BEFORE_1970], timestamp, 0.01)
        received_at = (timestamp or self.time()) + MINUTE * self.choice(
            [0, 0, 0, -2, 5, 6, 7, 65, 70, 50_000]
        )
        return (
            symbol,
            timestamp,
            self.price(),
            self.volume(),
            self.price(),
            self.price(),
            received_at,
        )

    def bar_values(self) -> tuple:
        random_values = (*(self.price() for _ in range(4)), self.whole_volume())
        return self.sometimes(
            [(10.0, 11.0, 9.0, 10.0, 5), (10.0, 11.0, 9.0, None, 5)], random_values, 0.3
        )

    def stored_bars(self) -> list[tuple]:
        keys = sorted({(self.choice(SYMBOLS), self.time()) for _ in range(900)})
        bars = [(*key, *self.bar_values()) for key in keys]
        for step in range(12):
            timestamp, close = AS_OF + 5 * MINUTE * step, 100.0 + step % 5
            bars += [
                (f"TWIN{n}", timestamp, 100.0, 120.0, 90.0, close + self.random(), 1)
                for n in (1, 2, 3)
            ]
            bars.append(("FLAT", timestamp, 3.0, 4.0, 3.0, 3.1, 1))
        return bars

    def window(self, symbol: str | None, start: datetime | None, volume) -> tuple:
        duration = self.sometimes(
            [None, 15 * MINUTE, -timedelta(days=3), timedelta(days=3)], 5 * MINUTE
        )
        end = start + duration if start and duration else None
        return (
            symbol,
            start,
            end,
            self.price(0.06),
            volume,
            self.price(0.03),
            self.price(0.03),
        )

    def stored_windows(self) -> list[tuple]:
        keys = sorted(
            {(self.choice(SYMBOLS[:5] + SYMBOLS), self.time(60)) for _ in range(1400)}
        )
        rows = [self.window(*key, self.whole_volume()) for key in keys]

        def make_regular_windows(
            symbol: str, count: int, values_fn, first_start: datetime = LOOKBACK_START
        ) -> list[tuple]:
            starts = (first_start + timedelta(hours=7 * step) for step in range(count))
            return [
                (symbol, start, start + 5 * MINUTE, *values_fn(step), 9.0, 1.0)
                for step, start in enumerate(starts)
            ]

        return [
            *rows,
            *make_regular_windows("N99", 99, lambda step: (5.0 + step % 3, 10 + step)),
            *make_regular_windows(
                "N100", 100, lambda step: (5.0 + step % 3, 10 + step)
            ),
            *make_regular_windows("FLAT", 110, lambda step: (0.1, 10 + step)),
            *make_regular_windows("IDLE", 110, lambda step: (5.0 + step, 0)),
            *make_regular_windows("BLANK", 110, lambda step: (None, None)),
            *make_regular_windows(
                "ONEROW", 110, lambda step: (5.0 + step if step > 106 else None, 10)
            ),
            *make_regular_windows(
                "TWOROWS", 110, lambda step: (5.0 + step if step > 105 else None, 10)
            ),
            *make_regular_windows("OLD", 3, lambda step: (5.0, 10), BEFORE_1970),
        ]

    def relational_windows(self, windows: list[tuple]) -> list[tuple]:
        def to_db_price(price: float | None) -> Decimal | None:
            price = self.sometimes([None, 1.0], price, 0.05)
            if price is None or not abs(price) < 1e14:
                return None
            return Decimal(repr(price)).quantize(Decimal("0.0001"), ROUND_HALF_UP)

        extra_windows = [
            self.window("EXTRA", AS_OF - 5 * MINUTE * step, 1) for step in range(3)
        ]
        return [
            (
                symbol,
                start,
                end,
                to_db_price(price),
                self.sometimes([None, 7], volume, 0.05),
                to_db_price(high),
                to_db_price(low),
            )
            for symbol, start, end, price, volume, high, low in windows + extra_windows
            if len(symbol) <= 10 and self.random() < 0.9
        ]

    def history_request(self) -> tuple:
        edge_case_bounds = [
            None,
            datetime(1900, 1, 1, tzinfo=UTC),
            datetime(9000, 1, 1, tzinfo=UTC),
        ]
        symbol = self.choice([*SYMBOLS, None, "UNKNOWN", "OLD", "N100"])
        return (
            symbol,
            self.sometimes(edge_case_bounds, self.time(60)),
            self.sometimes(edge_case_bounds, self.time(60)),
        )

    def predict_request(self) -> tuple:
        features = [self.price(0.05) for _ in range(5)]
        symbol = self.choice([*SYMBOLS, None, "UNKNOWN", "FLAT", "ONEROW", "TWOROWS"])
        return symbol, self.sometimes(
            [None, [], features[:4], [*features, 1.0]], features, 0.2
        )

    def responses(self, bodies: list[str | None]) -> list[tuple]:
        statuses = [self.sometimes([None, 203, 500], 200) for _ in bodies]
        polls = [
            (self.choice(SYMBOLS[:7]), self.choice(ANCHOR_TIMESTAMPS), *response)
            for response in zip(statuses, bodies)
        ]
        return self.numbered(polls)

    def series_bodies(self) -> list[str]:
        edge_case_keys = [
            "2024-02-30 09:30:00",
            "2024-02-01 24:00:00",
            "2024-2-1 09:30:00",
            "2024-02-01T09:30:00",
            "",
        ]
        edge_case_keys += [
            "2024-02-01 09:30:00 ",
            "2024-03-10 02:30:00",
            "2023-11-05 01:30:00",
            "2024-02-02 12:01:30",
        ]
        edge_case_values = [
            None,
            "",
            "n/a",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            "0x10",
            True,
            [1],
            {},
            "12.5",
            12.5,
        ]
        edge_case_values += [
            " 7 ",
            "+7",
            "-7",
            7,
            "9223372036854775808",
            "1e1",
            ".5",
            "10.00",
        ]

        def make_entry() -> str:
            key = self.sometimes(
                edge_case_keys,
                f"{self.choice(ANCHOR_TIMESTAMPS) + 5 * MINUTE * self.randint(-1, 1):%F %T}",
                0.2,
            )
            fields = {
                label: self.sometimes(edge_case_values, "10", 0.08)
                for label in ENTRY_FIELDS.values()
            }
            return f"{json.dumps(key)}: {json.dumps(self.sometimes([None, 3, 'text', [fields], {}], fields))}"

        series = [
            "{" + ", ".join(make_entry() for _ in range(12)) + "}" for _ in range(90)
        ]
        bodies = [
            f'{{"symbol": "OTHER", "{SERIES_FIELD}": {text}}}'
            for text in [*series, *UNEXPECTED_JSON, *MALFORMED_JSON]
        ]
        return [
            *bodies,
            bodies[0] + " x",
            bodies[1][:-1],
            f"[{bodies[2]}]",
            f"\n{bodies[3]}\n",
        ]

    def message_values(self) -> list[bytes | None]:
        def make_message() -> str:
            timestamp = self.time()
            ist_timestamp = (
                f"{timestamp + timedelta(hours=5, minutes=30):%FT%T.%f}+05:30"
            )
            timestamp_variants = [
                f"{timestamp:%F %T}",
                f"{timestamp:%FT%T.%f}Z",
                f"{timestamp:%FT%T.%f}",
                ist_timestamp,
                f"{timestamp:%FT%R}Z",
                f"{timestamp:%F}",
            ]
            fields = {
                "symbol": self.choice(SYMBOLS),
                "timestamp": self.choice(timestamp_variants),
                "volume": self.randrange(40) / 4,
            }
            for name in ("close", "high", "low"):
                fields[name] = self.sometimes([0, -1, 1e14], self.randrange(90, 110))
            fields |= self.choice(
                [{}, {"price": self.uniform(1, 2)}, {"Price": 1, "venue": {"price": 2}}]
            )
            edge_case_values = [None, "1.5", "NaN", "", True, 2024, [1, 2], {"high": 1}]
            corrupted_fields = {
                name: self.sometimes(edge_case_values, value, 0.06)
                for name, value in fields.items()
            }
            return json.dumps(corrupted_fields, ensure_ascii=False)

        messages = [make_message() for _ in range(700)]
        invalid_messages = [
            messages[0] + " x",
            messages[1][:-1],
            f"[{messages[2]}]",
            '{"price": 1e999, "close": 2}',
            '{"chart": {}}',
        ]
        invalid_utf8 = [
            b"\xff\xfe{}",
            b'{"symbol": "\xff", "price": 1}',
            b"\xed\xa0\x80",
        ]
        return [
            text.encode()
            for text in [
                *messages,
                *messages[:50],
                *invalid_messages,
                *MALFORMED_JSON,
                *UNEXPECTED_JSON,
            ]
        ] + [*invalid_utf8, None]
