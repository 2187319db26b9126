"""Small edge-case input tables that meet only the guarantees of the real ones. Corrupt values are synthetic and intentional."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.support import (
    EDGE_CASE_PAGE_IDS,
    LONG_MAX,
    LONG_MIN,
    REGISTRY_ROWS,
    avro,
    encode_frame,
    write_rows,
)

USERS = ["crawler"] * 4 + ["", " u", "U", "u", "\xdc", "U\u0308", 'q\t"\\\U0001f331']
KEYS = [None, b"\xff", b"\xfe", *[user.encode() for user in USERS]]
NUMBERS = [
    0,
    1,
    -1,
    64,
    LONG_MIN,
    LONG_MAX,
    1740960000000,
    1740959999000,
    1740959998999,
]

# Cutoff times (month, day, hour) used by the query plans, and small deltas around them.
BOUNDARY_TIMES = [
    (2, 10, 5),
    (2, 24, 0),
    (3, 3, 0),
    (3, 4, 0),
    (3, 8, 0),
    (3, 10, 0),
    (3, 10, 12),
    (3, 13, 0),
]
TIME_DELTAS_MS = [
    -1_800_001,
    -600_001,
    -600_000,
    -1,
    0,
    0,
    1,
    300_000,
    1_800_000,
    3_600_001,
]

# Starting offsets per partition: negative, zero, just below an offset block boundary and just below 2**32.
FIRST_OFFSETS = {0: -70, 1: 0, 2: 65_500, 4: 2**32 - 30}

JSON_VALUES = [
    None,
    "",
    "null",
    "[]",
    '{"viewtime":1,"userid":"u","pageid":"p"}',
    ' { "pageid" : "", "more" : {"userid": 1}, "userid" : "\\u00e9\\n", "viewtime" : -9223372036854775808 } ',
    '{"viewtime":9223372036854775808,"userid":"u","pageid":"p"}',
    '{"viewtime":1.0,"userid":"u","pageid":"p"}',
    '{"viewtime":1e3,"userid":"u","pageid":"p"}',
    '{"viewtime":01,"userid":"u","pageid":"p"}',
    '{"viewtime":"1","userid":"u","pageid":"p"}',
    '{"viewtime":2,"userid":7,"pageid":"p"}',
    '{"viewtime":3,"userid":"u","pageid":null}',
    '{"viewtime":4,"userid":"u","pageid":["p"]}',
    '{"viewtime":5,"UserId":"u","pageid":"p"}',
    '{"viewtime":6,"userid":"u","pageid":"p"',
    '{"viewtime":7,"userid":"u","pageid":"p"} trailing',
    '{"viewtime":8,"userid":"u","pageid":"p"}]',
    '{"viewtime":9,"userid":"u","pageid":"p"},{}',
    '[{"viewtime":10,"userid":"u","pageid":"p"}]',
    "{'viewtime':11,'userid':'u','pageid':'p'}",
    '{"viewtime":12,"userid":"raw\ttab","pageid":"p"}',
    '{"viewtime":13,"userid":"null","pageid":"a/b=%"}',
]
TEXT_LINES = [
    "",
    " ",
    "   ",
    "a",
    " a",
    "a  b  ",
    "a\tb",
    "a\xa0b A",
    "\xe9 e\u0301",
    "b b b",
]
KEYED_LINES = [
    "",
    ":",
    "k:",
    ":v",
    "k:v",
    "k: ",
    " k:v",
    "no colon",
    "k:a:b",
    "\xdc:\U0001f331",
    "k::",
]


def write_edge_case_tables(data_dir: Path) -> None:
    rng = random.Random(7)
    choice = rng.choice

    def random_timestamp(progress: float) -> datetime:
        boundary = (
            choice(BOUNDARY_TIMES)
            if rng.random() < 0.05
            else BOUNDARY_TIMES[int(progress * len(BOUNDARY_TIMES))]
        )
        return datetime(2025, *boundary, tzinfo=UTC) + timedelta(
            milliseconds=choice(TIME_DELTAS_MS)
        )

    def random_pageview() -> tuple:
        return (
            choice(NUMBERS),
            choice([*USERS, b"cut\xe2\x82"]),
            choice(EDGE_CASE_PAGE_IDS),
        )

    def maybe_corrupt(value: bytes) -> bytes | None:
        corrupt_values = [
            None,
            b"",
            value[:3],
            value[:-1],
            value + b"\0",
            b"\1" + value[1:],
            value[:5] + b"\xff" * 11,
        ]
        return choice(corrupt_values) if rng.random() < 0.25 else value

    def random_framed_value() -> bytes | None:
        viewtime, user, page = random_pageview()
        dwell = choice([(0,), (1, 250), (2,)])
        frames = [
            encode_frame(1, viewtime, user, page),
            encode_frame(1, 1, "u", "a"),
            encode_frame(2, viewtime, user, page, choice(["", "r" * 300])),
            encode_frame(-7, page, 0, *dwell, user, viewtime),
            encode_frame(300, viewtime, user, page, "r", *dwell),
            encode_frame(41, viewtime, user, page, "tablet"),
            choice(
                [encode_frame(512, page, 5), encode_frame(9001, viewtime, user, page)]
            ),
        ]
        return maybe_corrupt(choice(frames))

    def random_plain_value() -> bytes | None:
        return choice(
            [
                maybe_corrupt(avro(*random_pageview())),
                maybe_corrupt(avro(*random_pageview())),
                avro(1, "u", "a"),
                random_framed_value(),
            ]
        )

    def make_topic_rows(
        name: str, value_fn, key_fn=lambda: choice(KEYS), per_partition: int = 50
    ) -> list[tuple]:
        rows = []
        for partition, offset in FIRST_OFFSETS.items():
            for i in range(per_partition):
                row = (
                    key_fn(),
                    value_fn(),
                    name,
                    partition,
                    offset,
                    random_timestamp(i / per_partition),
                    choice([0, 1]),
                )
                rows += [row] * choice([1, 1, 1, 3])
                offset += choice([1, 1, 1, 1, 2, 64]) if i != 40 else 200_000
        return rows

    def maybe_null(value):
        return None if rng.random() < 0.05 else value

    landed_rows = make_topic_rows(
        "pageviews",
        lambda: choice(JSON_VALUES),
        lambda: maybe_null(choice(USERS)),
        per_partition=45,
    )
    landed_rows += [
        ("k", "{}", *row[2:5], random_timestamp(0), 0) for row in landed_rows[::9]
    ]
    landed_rows += [
        ("k", JSON_VALUES[4], name, 3, -1, random_timestamp(0.3), 0)
        for name in ("pageviews", "other")
    ]
    tables = {
        "framed_log": [
            *make_topic_rows("pageviews", random_framed_value),
            *make_topic_rows("pageviews-mobile", random_framed_value, per_partition=15),
            *make_topic_rows("unregistered", random_framed_value, per_partition=3),
        ],
        "plain_log": make_topic_rows("pageviews-plain", random_plain_value)
        + make_topic_rows("other", random_plain_value, per_partition=3),
        "keyed_log": [
            *make_topic_rows(
                "pageviews-compacted",
                lambda: choice([None, b"", b"a", b"a", b"b", b"gr\xfcl", b"gr\xfdl"]),
            ),
            *make_topic_rows(
                "other-compacted", lambda: choice([None, b"x"]), per_partition=8
            ),
        ],
        "schema_registry": REGISTRY_ROWS,
        "saved_offsets": [
            *[
                ("ingest-pageviews", "pageviews", *partition_offset)
                for partition_offset in ((0, -3), (2, 10**12), (4, 2**32), (7, 5))
            ],
            ("ingest-pageviews", "pageviews-mobile", 1, 10**12),
            ("audit", "pageviews", 0, 40),
            ("audit", "retired", 0, 5),
        ],
        "landed_records": landed_rows,
        "pageview_history": [
            tuple(
                map(
                    maybe_null,
                    (
                        choice(NUMBERS),
                        choice(USERS),
                        choice(EDGE_CASE_PAGE_IDS),
                        random_timestamp(rng.random()),
                    ),
                )
            )
            for _ in range(400)
        ],
        "text_lines": [
            (random_timestamp(rng.random() / 4), choice(TEXT_LINES)) for _ in range(80)
        ],
        "keyed_lines": [(i * 9001 - 100_000, choice(KEYED_LINES)) for i in range(80)],
    }
    tables["pageview_history"] += tables["pageview_history"][:40]
    deliveries = [
        (*row, row[5], (2, 2, 5, 9)[i % 4])
        for i, row in enumerate(tables["framed_log"])
    ]
    tables["delivered_log"] = [
        row for row in deliveries if row[5].month == 2 or row[5].day <= row[8] * 2
    ]
    for name, rows in tables.items():
        shuffled = rng.sample(rows, len(rows))
        for file_rows in (shuffled[::2], shuffled[1::2]):
            write_rows(data_dir / f"{name}.parquet", name, file_rows)
