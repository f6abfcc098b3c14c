"""Small synthetic datasets covering the edge cases that the schemas allow."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table
from vaultloom.network.inputs import SCHEMAS

HOT_KEY = 1
USER_IDS = [*range(2, 40), 0, -7, 2**53 + 1, 2**63 - 1, -(2**63)]
GROUP_IDS = [*range(2, 14), 0, -7, 2**53 + 1]
EVENTS = [
    *["add"] * 14,
    *["leave"] * 6,
    "CREATE",
    "create ",
    "",
    "выход",
    "😀" * 50,
    None,
]

# Boundaries used by the jobs, DST gaps and overlaps, and timestamps from misconfigured clocks.
TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2022, 12, 20),
    datetime(2023, 1, 1),
    datetime(2023, 1, 10),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 1),
    datetime(2024, 2, 1),
    datetime(2024, 3, 10, 2),
    datetime(2024, 4, 20),
    datetime(2024, 5, 1),
    datetime(2024, 5, 10, 12),
    datetime(2024, 6, 1),
    datetime(2030, 1, 1),
]
DURATIONS = [
    timedelta(0),
    timedelta(minutes=10),
    timedelta(minutes=15),
    timedelta(minutes=30),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(days=7),
    timedelta(days=30),
]
ONE_MICROSECOND = timedelta(microseconds=1)

# Deliberately malformed lines, plus valid lines that only look malformed.
EDGE_CASE_LINES = [
    "",
    "group_id,user_id,user_id_from,event,datetime",
    "\ufeff1,2,,add,2024-01-01 00:00:00",
    "1;2;;add;2024-01-01 00:00:00",
    "1,2,,add",
    "1,2,,add,2024-01-01 00:00:00,",
    ",,,,",
    "1,,,,",
    "+3,-0,007,add,0001-01-01 00:00:00",
    "3,9223372036854775808,,add,",
    "3,٤,,add,",
    "3,4.0,,add,",
    "3,4,,add,2023-02-29 00:00:00",
    "3,4,,add,2024-01-01 24:00:00",
    "3,4,,add,2024-01-01 23:59:60",
    "3,4,,add,0000-01-01 00:00:00",
    "3,4,,add,2024-01-01 00:00:00.1234567",
    "3,4,,add,2024-01-01T00:00:00",
    "3,4,,add,2024-01-01 00:00:00Z",
    "3,4,,add,9999-12-31 23:59:59.999999",
    "3,4,,add,1582-10-10 00:00:00",
    ' 3 ,"4",NULL,"add",\\N',
    '"NULL",4,,add,',
    '3,4,, "add" ,',
    f"3,4,,{'x' * 51},",
    f'3,4,,"{"x" * 50}",',
]


class _RandomDataGenerator(random.Random):
    """Samples small domains so ties and matches are common. About a third of ids are `HOT_KEY`."""

    def maybe(self, value, null_rate: float = 0.06):
        return None if self.random() < null_rate else value

    def skewed(self, values: Sequence[int]) -> int:
        return HOT_KEY if self.random() < 0.35 else self.choice(values)

    def user(self, null_rate: float = 0.06) -> int | None:
        return self.maybe(self.skewed(USER_IDS), null_rate)

    def span(self) -> timedelta:
        return self.choice(DURATIONS) + self.choice(
            [
                -ONE_MICROSECOND,
                0 * ONE_MICROSECOND,
                0 * ONE_MICROSECOND,
                ONE_MICROSECOND,
            ]
        )

    def time(self) -> datetime:
        return self.choice(TIMESTAMPS) + self.span()

    def event(self, create_rate: float) -> tuple:
        event_type = "create" if self.random() < create_rate else self.choice(EVENTS)
        return (
            self.skewed(GROUP_IDS),
            self.user(),
            self.user(0.4),
            event_type,
            self.maybe(self.time()),
        )

    def load(self) -> tuple:
        return self.maybe(self.choice(TIMESTAMPS)), self.maybe(
            self.choice(["s3", "S3", "b" * 21])
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = [
            *rows,
            *self.sample(rows, len(rows) // 10),
            *[rows[0]] * (len(rows) // 8),
        ]
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every dataset with nulls, duplicates, ties, boundary times and hot keys."""
    rng = _RandomDataGenerator(seed)
    add_burst = [
        (2, user_id, None, "add", datetime(1969, 7, 1) + user_id * ONE_MICROSECOND)
        for user_id in range(2, 14)
    ]
    invite_chain = [
        (HOT_KEY, 100 + n, 99 + n, "add", TIMESTAMPS[2] + n * ONE_MICROSECOND)
        for n in range(20)
    ]
    isolated_component = [
        (500 + n // 2, 500 + (n + 1) // 2, None, None, None) for n in range(12)
    ]
    group_log = rng.with_copies(
        [
            *(rng.event(0.02) for _ in range(900)),
            *add_burst,
            *invite_chain,
            *isolated_component,
        ]
    )
    return {
        "group_log": group_log,
        "group_log_feed": _generate_feed(rng, group_log),
        "landing_lines": _generate_landing_lines(rng),
        "dialogs": _generate_dialogs(rng),
        **_generate_profiles(rng),
        **_generate_legacy_vault(rng),
        "landing_snapshots": _generate_landing_snapshots(rng),
    }


def write_tables(output_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write every dataset to `output_dir`. Datasets missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_feed(rng: _RandomDataGenerator, group_log: list[tuple]) -> list[tuple]:
    rows = []
    for _ in range(300):
        batch = rng.choice([-1, 2, 9])
        landed_at = datetime(2024, 3, 8 + batch) + timedelta(
            minutes=15 * rng.randrange(16)
        )
        group_id, *payload, _ = rng.event(0.08)
        new_event = (rng.maybe(group_id), *payload, rng.maybe(landed_at - rng.span()))
        oversized_event = (group_id, HOT_KEY, None, "é" * 51, landed_at)
        resent_event = rng.choice(rows or group_log)[:5]
        event = rng.choice(
            [
                *[new_event] * 12,
                oversized_event,
                resent_event,
                resent_event,
                rng.choice(group_log),
            ]
        )
        rows.append((*event, landed_at, batch))
    return rng.with_copies(rows)


def _generate_landing_lines(rng: _RandomDataGenerator) -> list[tuple]:
    events = [rng.event(0.04) for _ in range(250)]
    valid_lines = [
        ",".join("" if value is None else str(value) for value in row) for row in events
    ]
    lines = [
        ("group_log.csv", rng.choice([1, 3]), line)
        for line in [*valid_lines, *EDGE_CASE_LINES]
    ]
    lines += [
        ("group_log.csv", 4, valid_lines[0]),
        ("users.csv", 1, ""),
        ("dialogs.csv", 2, 'a,"b" 😀'),
    ]
    lines += [("group_log.csv.tmp", 1, valid_lines[1]), ("other/users.csv", 1, "x")]
    return [(line_id, *line) for line_id, line in enumerate(rng.with_copies(lines))]


def _generate_landing_snapshots(rng: _RandomDataGenerator) -> list[tuple]:
    """Generate snapshots with deleted and reinserted lines. One contains only an empty line."""
    source_lines = [(key, line) for _, key, _, line in _generate_landing_lines(rng)]
    lines = [
        (key, delivery, line)
        for delivery in (-1, 2, 7)
        for key, line in source_lines
        if rng.random() < 0.7
    ]
    return [
        (line_id, *line)
        for line_id, line in enumerate([*lines, ("group_log.csv", 5, "")])
    ]


def _generate_dialogs(rng: _RandomDataGenerator) -> list[tuple]:
    rows = [
        (
            rng.maybe(rng.skewed(range(2, 200))),
            rng.maybe(rng.time()),
            rng.choice([*[rng.user()] * 9, 999]),
            rng.user(0.7),
            rng.maybe(rng.skewed(GROUP_IDS), 0.2),
            rng.choice(["hi", "Hi", "", 'a,"b"\n😀', None]),
        )
        for _ in range(500)
    ]
    return rng.with_copies(rows)


def _generate_profiles(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    users = [
        (
            rng.user(),
            rng.time(),
            rng.choice(["ann", "ann", "", None]),
            rng.choice(["Peru", "Peru", "peru ", None]),
            rng.maybe(30),
            rng.choice([False, False, True, None]),
        )
        for _ in range(200)
    ]
    groups = [
        (
            rng.maybe(rng.skewed(GROUP_IDS)),
            rng.time(),
            rng.user(0.2),
            rng.choice(["club", "", None]),
            rng.choice([False, True, None]),
        )
        for _ in range(200)
    ]
    return {
        name: [
            (line_id, *row)
            for line_id, row in enumerate(rng.with_copies(rows), start=-5)
        ]
        for name, rows in {"user_profiles": users, "group_profiles": groups}.items()
    }


def _generate_legacy_vault(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def generate_hub_keys(hub_key: int, business_keys: Sequence[int]) -> tuple:
        return hub_key, rng.choice([*[hub_key] * 12, rng.choice(business_keys), None])

    users = [generate_hub_keys(rng.skewed(range(2, 40)), USER_IDS) for _ in range(130)]
    groups = [
        (*generate_hub_keys(rng.skewed(range(2, 14)), GROUP_IDS), rng.maybe(rng.time()))
        for _ in range(40)
    ]
    links = [
        (rng.skewed(range(2, 150)), rng.skewed(range(2, 42)), rng.skewed(range(2, 15)))
        for _ in range(160)
    ]
    history = [(rng.skewed(range(2, 150)), *rng.event(0.02)[2:]) for _ in range(300)]
    tables = {
        "wh_h_users": users,
        "wh_h_groups": groups,
        "wh_l_user_group_activity": links,
        "wh_s_auth_history": history,
    }
    return {
        name: rng.with_copies([(*row, *rng.load()) for row in rows])
        for name, rows in tables.items()
    }
