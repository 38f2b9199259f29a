"""Edge-case tables with nulls, duplicates, ties, key skew, and unusual strings and timestamps.

All data is synthetic, including the names, email addresses and malformed lines.
"""

import random
from datetime import datetime, timedelta

from holdfast.sources.schemas import EVENTS, ORDERS, USERS
from tests.inputs import parse_timestamp, format_csv_line, make_csv_file_rows

SKEWED_USER_ID = "kiosk"

# IDs that differ only in case, whitespace or Unicode normalization, or sort differently in UTF-16.
_EDGE_CASE_IDS = ["", " ", "u1 ", "U1", "ü", "ü", "～", "\U0001f600"]
_KNOWN_USER_IDS = [SKEWED_USER_ID, *_EDGE_CASE_IDS, *(f"u{i}" for i in range(70))]
_LATE_ARRIVING_USER_IDS = ["late1", "late2", "late3"]

# Pre-epoch, the Unix epoch, a leap day, and a time in New York's daylight saving time (DST) gap.
_EDGE_CASE_TIMESTAMPS = [
    "1969-12-31 23:59:59",
    "1970-01-01",
    "2024-02-29 23:59:59",
    "2025-03-09 02:30:00",
]

_SQL_STATEMENTS = [
    "SELECT * FROM stock_v2 WHERE id = 17",
    "select  *\r\nFROM stock_v2\tWHERE id = 4.50 -- it's 'open",
    "SELECT '--' /* don't */ , 'it''s', x1, 1x, 1.2.3, .5, 5. FROM t",
    "DELETE FROM t WHERE a IN (1, 2,3 , 'x') AND b IN ( ? ) AND c IN () AND d IN (1,)",
    "SELECT 'never closed",
    "SELECT 1 /*/ never closed",
    "SELECT a/**/1, 'a'/**/'b', 'a'2, ÄİK7, 8-9, 6/3",
    "INSERT INTO t VALUES (" + ", ".join(["12"] * 6000) + ")",
    "",
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    users = [generator.user(user_id) for user_id in _KNOWN_USER_IDS]
    orders = [generator.order(f"o{i}") for i in range(500)]
    events = [generator.event(f"e{i}", orders) for i in range(1200)]
    return {
        "users_raw": generator.with_copies(users),
        "orders_raw": generator.with_copies(orders),
        "events_raw": generator.with_copies(events),
        "query_log": generator.with_copies(generator.log()),
        **generator.deliveries(users, orders),
        "campaign_contacts": generator.with_copies(
            [generator.contact(i) for i in range(150)]
        ),
    }


class _EdgeCaseGenerator(random.Random):
    def pick(self, *values):
        return self.choice(values)

    def with_nulls(self, row: dict, *required_cols: str) -> dict:
        return {
            k: v if k in required_cols or self.random() > 0.07 else None
            for k, v in row.items()
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        duplicated = [
            *rows,
            *self.choices(rows, k=len(rows) // 10),
            *[rows[3]] * (len(rows) // 2),
        ]
        return self.sample(duplicated, len(duplicated))

    def moment(self, start_date: str = "2023-09-01", days: int = 660) -> datetime:
        if self.random() < 0.02:
            return parse_timestamp(self.choice(_EDGE_CASE_TIMESTAMPS))
        return parse_timestamp(start_date) + timedelta(
            days=self.randrange(days), minutes=10 * self.randrange(144)
        )

    def someone(self) -> str:
        return (
            SKEWED_USER_ID
            if self.random() < 0.33
            else self.pick(*_KNOWN_USER_IDS[:-5], *_LATE_ARRIVING_USER_IDS, "gone")
        )

    def user(self, user_id: str) -> dict:
        email = f"p{self.randrange(150)}@example.com"
        row = {
            "user_id": user_id,
            "email": self.pick(*[email] * 5, f" {email.upper()}", "", " ", "nobody"),
            "name": self.pick(
                'Doe, "Jo"', " Al ", "back\\slash", "Zoë", "a\r\nb\nc", ""
            ),
            "country": self.pick(
                "Peru", "Peru", "peru", "", "a/b=c%20", "Unknown", "007"
            ),
            "plan": self.pick("Free", "Pro", "pro", ""),
            "channel": self.pick("ads", "friend"),
            "age": self.pick(-1, 30, 2**40),
            "created_at": self.moment(days=200),
            "last_login_at": self.moment(),
            "is_active": self.pick(0, 1, 1, 2),
            "lifetime_value": self.randrange(-500, 900_000) / 100,
        }
        return self.with_nulls(row, "user_id")

    def order(
        self, order_id: str, start_date: str = "2023-09-01", days: int = 660
    ) -> dict:
        row = {
            "order_id": order_id,
            "user_id": self.someone(),
            "category": self.pick("books", "tools", ""),
            "status": self.pick(
                *["completed"] * 6, "returned", "cancelled", " Completed", "open"
            ),
            "amount": 1.0,
            "net_amount": self.pick(
                5000.0, 10_000.0, 0.0, -20.05, self.randrange(10**6) / 100
            ),
            "quantity": 1,
            "discount_pct": 0.0,
            "created_at": self.moment(start_date, days),
            "payment_method": "card",
        }
        return self.with_nulls(row, "order_id")

    def event(self, event_id: str, orders: list[dict]) -> dict:
        """Generate an event near a random order's timestamp, often exactly on a window boundary."""
        order = self.choice(orders)
        offset = timedelta(
            seconds=self.pick(0, 0, 60, -60, 600, -600, 601, 1200, -86_400, -86_401)
        )
        event_ts = (order["created_at"] or self.moment()) + offset
        session_id = f"s-{order['order_id']}"
        row = {
            "event_id": event_id,
            "user_id": order["user_id"] if self.random() < 0.98 else self.someone(),
            "event_type": self.pick(
                *["page_view", "add_to_cart", "purchase"] * 3, "Purchase ", ""
            ),
            "session_id": self.pick(
                session_id, session_id, f"all-{order['user_id']}", None, ""
            ),
            "platform": self.pick("web", "kiosk", ""),
            "page": "/",
            "event_ts": event_ts,
            "duration_sec": self.pick(-1.0, 0.125, 30.0),
            "received_at": event_ts + timedelta(seconds=self.pick(1, -5, 200_000)),
        }
        return self.with_nulls(row, "event_id", "received_at")

    def contact(self, contact_id: int) -> dict:
        row = {
            "contact_id": contact_id,
            "user_id": self.someone(),
            "action": self.pick("Retain", "retain ", "WIN_BACK", ""),
            "contacted_at": self.moment("2025-07-01", 40),
            "is_holdout": self.random() < 0.3,
        }
        return self.with_nulls(row, "contact_id")

    def deliveries(
        self, users: list[dict], orders: list[dict]
    ) -> dict[str, list[dict]]:
        feeds = {table.deliveries_name: [] for table in (USERS, ORDERS, EVENTS)}
        for batch_id, late_user_id in enumerate(_LATE_ARRIVING_USER_IDS):
            batch_users = [
                self.user(user_id)
                for user_id in [late_user_id, *self.choices(_KNOWN_USER_IDS, k=15)]
            ]
            order_numbers = self.choices(range(440, 560), k=60)
            batch_orders = [
                self.order(f"o{n}", "2025-06-01", 90) for n in order_numbers
            ]
            batch_events = [
                self.event(f"e{n}", batch_orders)
                for n in self.choices(range(1150, 1400), k=150)
            ]
            for table, rows in (
                (USERS, batch_users + self.choices(users, k=5)),
                (ORDERS, batch_orders + self.choices(orders, k=5)),
                (EVENTS, batch_events),
            ):
                lines = [
                    line
                    for row in rows
                    if "\n" not in (line := format_csv_line(row, table))
                ]
                lines += self.broken(self.choice(lines))
                self.shuffle(lines)
                feeds[table.deliveries_name] += make_csv_file_rows(
                    f"{table.feed}_{batch_id}.csv", table, lines
                )
        feeds["orders_csv"] += make_csv_file_rows(
            "orders_9_only_a_header.csv", ORDERS, []
        )
        return feeds

    @staticmethod
    def broken(line: str) -> list[str]:
        without_key = line[line.index(",") :]
        return [
            *(
                "",
                line[:9],
                f'"{line}',
                f"{line},extra",
                f'x"y{without_key}',
                without_key,
            ),
            *(
                f'""{without_key}',
                line.replace(":", ".", 1),
                line.replace(".0", "e0", 1),
            ),
        ]

    def log(self) -> list[dict]:
        """Generate a ten-day query log spanning a DST transition.

        Includes bursts of repeated queries, blocking chains and blocking cycles.
        """
        rows = []
        started_at = parse_timestamp("2025-03-02")
        for query_id in range(1500):
            in_burst = query_id % 100 < 25
            gaps_ms = (0, 400, 1000) if in_burst else (0, 1001, 900_000, 2_400_000)
            started_at += timedelta(milliseconds=self.choice(gaps_ms))
            if query_id % 100 == 99:
                started_at = started_at.replace(minute=59, second=55, microsecond=0)
            old_fingerprints = ["fading"] * (query_id < 500)
            new_fingerprints = ["rising"] * (query_id > 1200)
            row = {
                "query_id": query_id - 5,
                "started_at": started_at,
                "logged_at": started_at
                + timedelta(minutes=self.pick(0, 0, 10, 70, 3000)),
                "db_name": self.pick("shop", "shop", "Shop", ""),
                "connection_id": 1 if in_burst else self.randrange(5),
                "fingerprint": (
                    "loop"
                    if in_burst
                    else self.pick("a", "", *old_fingerprints, *new_fingerprints)
                ),
                "sql_text": self.choice(_SQL_STATEMENTS),
                "table_names": self.pick(
                    [], ["a"], ["a", "a", "b"], [None], ["b", None, ""]
                ),
                "latency_ms": self.pick(
                    0.0, -1.0, 5000.0, *[self.randrange(9000) / 100] * 40, 8e6
                ),
                "rows_scanned": self.pick(0, -1, 10, 2**50),
                "error_code": self.pick(*[None] * 12, "", "timeout", "deadlock"),
                "blocked_by": self.pick(
                    None, None, query_id - 6, query_id - 6, query_id - 4, 9999
                ),
            }
            rows.append(self.with_nulls(row, "query_id", "logged_at"))
        return rows
