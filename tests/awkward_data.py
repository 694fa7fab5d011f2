"""Small raw tables with frequent dirty and edge-case values. All data, including corrupt text, is synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

# The second and fifth dates are daylight saving transitions in many time zones.
_ORDER_DAYS = [
    date(2023, 2, 28),
    date(2023, 3, 12),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(2024, 11, 3),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2024, 12, 5),
]
_CLOCK_TIMES = ["0:00", "00:10", "1:30", "2:00", "2:30", "03:01", "3:31", "23:45"]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2/30/2023 9:05",
    "3/7/2023 24:00",
    " 3/7/2023 9:05",
    "3/7/2023 9:5",
    "3/7/23 9:05",
    "soon",
]
_STATUSES = (
    ["paid"] * 5 + ["shipped"] * 5 + ["created", "cancelled", "canceled", "on hold"]
)
_CURRENCIES = ["USD", "Yen", "crown"]

_CATEGORIES = [
    (1, "Sweet", " ALL "),
    (2, " toffee", f"Sweet{NO_BREAK_SPACE}"),
    (3, "brittle", "toffee"),
    (3, "brittle", "nuts"),
    (4, None, "Sweet"),
    (5, "mints", "sweet"),
    (6, "hen", "egg"),
    (7, "egg", "hen"),
    (8, "loop", "loop"),
    (9, "stray", ""),
    (10, " ", "all"),
    (None, "seasonal", "brittle"),
]


class _DirtyDataGenerator(random.Random):
    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.1 else default

    def spelling(self, text):
        variant = self.choice(
            [
                text,
                text,
                text.upper(),
                f"\t{text} ",
                f"{WIDE_SPACE}{text}{NO_BREAK_SPACE}",
            ]
        )
        return self.rarely(variant, None, "", " ")

    def order_row(self, order):
        day = _ORDER_DAYS[order % len(_ORDER_DAYS)]
        date_variants = [f"{day.month}/{day.day}/{day.year}", f"{day:%m/%d/%Y}"]
        time_of_day = self.rarely(
            _CLOCK_TIMES[order // 8 % len(_CLOCK_TIMES)], *_CLOCK_TIMES
        )
        order_id = self.choice([f"A-{order}", f"A-{order:03d}", f" A-0000{order}"])
        return (
            self.rarely(
                order_id,
                None,
                "",
                " ",
                f"a-{order}",
                "A-",
                "A-1000",
                "A-" + "9" * 25,
                'say "A-7", twice',
            ),
            self.rarely(order % 7 + 1, None, 99, 8, 9),
            self.rarely(
                f"{self.choice(date_variants)} {time_of_day}", *_INVALID_TIMESTAMPS
            ),
            self.rarely(
                self.choice([1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12]), None, 99
            ),
            self.rarely(
                self.choice([1.0, 1.0, 2.0, 3.0]), None, 0.0, -1.0, 0.5, 900.0, 1e9
            ),
            self.spelling(self.rarely(_STATUSES[order % len(_STATUSES)], *_STATUSES)),
        )

    def snapshot(self):
        day = self.choice(
            [
                "1/5/2022",
                "03/12/2023",
                "3/1/2024",
                "7/1/2024",
                "10/1/2024",
                "11/4/2024",
                "12/1/2024",
            ]
        )
        return (
            self.rarely(self.randint(1, 14), None),
            self.rarely(day, None, "", "13/45/2023", "2023-06-07", "1/1/0000"),
            self.spelling(self.choice(["xa", "NA"])),
            self.spelling(
                self.choice(
                    ["north", "s\N{LATIN SMALL LETTER U WITH DIAERESIS}d", "null"]
                )
            ),
            self.spelling(self.choice(["kiosk", "household"])),
            self.rarely("00501", None, "", " 7-b "),
            self.spelling(self.choice(["y", "y", "n", "yes"])),
        )

    def product(self, prod_id):
        name = self.spelling(
            self.choice(
                ["fudge, dark", '"extra" nuts', "\N{CANDY} mix", "back\\slash", "# one"]
            )
        )
        price = self.rarely(self.choice([2.5, 0.0625, 19.99]), None, 0.0, -4.0)
        return (
            prod_id,
            self.rarely(self.randint(1, 10), None, 77),
            name,
            price,
            self.spelling(self.choice(_CURRENCIES)),
        )

    def quote(self):
        day = self.choice(_ORDER_DAYS[1:]) - timedelta(days=self.randint(0, 6))
        return (
            self.rarely(day.isoformat(), None, "", "2023-3-7", "2023-02-30"),
            self.spelling(self.choice(_CURRENCIES)),
            self.rarely(self.choice([0.5, 1.0085, 0.009594, 2.0]), None),
        )

    def delivery(self, delivery_id):
        changed_at = datetime(2025, 2, 26, 2, 30) + timedelta(
            hours=self.choice([0, 1, 72, 73, 96, 144, 264])
        )
        delivered_at = changed_at + timedelta(hours=self.choice([0, 3.5, 24, 25]))
        order_id, cust_id, order_date, _, quantity, _ = self.order_row(
            self.choice([1, 2, 3, 4, 101, 102])
        )
        return (
            delivery_id,
            delivered_at,
            self.rarely(changed_at, None, changed_at + timedelta(microseconds=1)),
            order_id,
            cust_id,
            self.rarely(order_date, "1/2/2025 8:00"),
            self.rarely(self.randint(1, 4), None, 99),
            quantity,
            self.spelling(self.choice(_STATUSES)),
        )

    def order_file(self):
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=self.choice(["\n", "\r\n"])
        )
        writer.writerow(
            ["order_id", "cust_id", "order date", "prod_id", "quantity", "status"]
        )
        for _ in range(self.randint(0, 20)):
            row = self.order_row(self.randint(200, 220))
            dirty_id_rows = [(row[0], cust_id, *row[2:]) for cust_id in ("3.0", "12x")]
            writer.writerow(
                self.rarely(row, (), row[:3], (*row, "rush"), *dirty_id_rows)
            )
        return buffer.getvalue()

    def rate_file(self):
        quotes = [
            dict(zip(["date", "currency", "conversion"], self.quote(), strict=True))
            for _ in range(8)
        ]
        dirty_quotes = [
            self.rarely(quote, {**quote, "conversion": "1.5"}, {"note": {"date": 1}})
            for quote in quotes
        ]
        return json.dumps(dirty_quotes, indent=self.choice([None, 2]))

    def landed(self, bodies):
        self.shuffle(bodies)
        return [
            (
                file_id,
                f"file_{file_id % 5}",
                datetime(2025, 1, self.randint(1, 3)),
                body,
            )
            for file_id, body in enumerate(bodies, start=1)
        ]


def generate_dirty_tables(seed=7):
    """Generate row tuples for every raw table, keyed by table name."""
    generator = _DirtyDataGenerator(seed)
    orders = [generator.order_row(generator.randint(1, 90)) for _ in range(700)]
    snapshots = [generator.snapshot() for _ in range(60)]
    order_bodies = [generator.order_file() for _ in range(10)]
    rate_bodies = [generator.rate_file() for _ in range(6)]
    return {
        "raw_orders": orders + generator.choices(orders, k=60),
        "raw_customers": snapshots + snapshots[:5],
        "raw_products": [
            generator.product(prod_id) for prod_id in [*range(1, 16), 2, 5, None]
        ],
        "raw_categories": _CATEGORIES,
        "raw_rates": [
            (position, *generator.quote())
            for position in generator.sample(range(500), 60)
        ],
        "order_deliveries": [
            generator.delivery(delivery_id)
            for delivery_id in generator.sample(range(900), 200)
        ],
        "order_files": generator.landed([*order_bodies, *order_bodies[:3], None, ""]),
        "rate_files": generator.landed(
            [
                *rate_bodies,
                rate_bodies[0],
                rate_bodies[1][:-9],
                "[]",
                '{"error": 1}',
                None,
            ]
        ),
        "customer_deliveries": [
            (
                delivery_id,
                datetime(2025, generator.randint(1, 2), generator.randint(1, 28)),
                *snapshot,
            )
            for delivery_id, snapshot in enumerate(
                [*[generator.snapshot() for _ in range(40)], *snapshots[3:8]]
            )
        ],
    }
