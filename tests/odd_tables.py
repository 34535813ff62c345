"""Small edge-case tables with nulls, duplicates, ties and skewed keys.

All values, including the malformed text, are synthetic test data.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import records, utc
from tunemill import schemas

NAMES = [None, "", "None", "Echo", " echo ", "ECHO"]
NAMES += ["a, b", 'The "Waltz"', "two\nlines", "cr\r\nlf", "Ｋiln", "🎵", "back\\"]

VALUES = {
    "user_id": [None, 1, 1, 1, 1, 2, 3, 4, 5, 0, -6, 2**40],
    "id": [None, 1, 1, 2, 3, 9, 10, 0],
    "track_id": [
        None,
        "hit",
        "hit",
        "hit",
        "hit",
        "Hit",
        "hit ",
        "",
        "t1",
        "t2",
        "t3",
        "t4",
        "t5",
    ],
    "user_name": NAMES[:4],
    "user_age": [None, -1, 0, 9, 25, 119, 120],
    "user_country": [None, "NA", "na", "Isles, The"],
    "created_at": [
        None,
        date(2025, 1, 5),
        date(2025, 1, 6),
        date(2025, 3, 16),
        date(2025, 3, 18),
    ],
    "artists": [None, "", "Ann", "ann ", "Ann; Bo;;Ann", "Cy"],
    "album_name": NAMES,
    "track_name": NAMES,
    "popularity": [None, 0, 50, 100],
    "duration_ms": [None, None, -1, 0, 1001, 180_000, 36_000_000],
    "explicit": [None, True, False],
    "track_genre": [None, "pop", "Pop", "pop ", "rock", "r&b", "jazz", "a/b=c", ""],
}

# Timestamps cluster around session, day, week and month boundaries, the Unix epoch and the models' cutoff.
BASE_TIMESTAMPS = [
    utc(day)
    for day in (
        "1970-01-01",
        "2025-01-06",
        "2025-02-01",
        "2025-03-09",
        "2025-03-10",
        "2025-03-17",
    )
]
OFFSETS = [
    timedelta(minutes=30 * step, microseconds=jitter)
    for step in range(-3, 4)
    for jitter in (0, 0, 0, 1, -1)
]

TIMESTAMP_STRINGS = [
    None,
    "2025-01-06",
    "2025-01-06 23:59:59",
    "2025-03-09T02:30:00",
    "2025-03-16",
    "2025-03-16",
]
TIMESTAMP_STRINGS += [
    "2025-02-30",
    "2025-1-6",
    " 2025-01-06",
    "2025-01-06 24:00:00",
    "2025-01-06 10:00:00Z",
]
TIMESTAMP_STRINGS += ["0000-01-01", "2025-01-06\n"]
NUMERIC_STRINGS = [
    "1.0",
    "1.5",
    "1.00",
    " 1",
    "+1",
    "007",
    "n/a",
    "99999999999",
    "9" * 20,
]

PAYLOADS = [
    (
        200,
        '{"number": 2, "people": [{"name": " Zo\\u00eb ", "craft": "A", "days": 3}]}',
    ),
    (200, '{"number": 2, "people": [{"name": "Bo"}, {"craft": null}]}'),
    (399, '{"people": [], "number": 0, "meta": {}}\n'),
    (
        600,
        '{"number": -5000000000, "people": [{"name": "Bo", "craft": "A"}, {"name": "Bo", "craft": "A"}]}',
    ),
    *((status, '{"number": 0, "people": []}') for status in (None, 400, 599)),
    *((200, body) for body in (None, "", "null", "<html>")),
    *(
        (200, body)
        for body in ('[{"number": 0, "people": []}]', '{"number": 0, "people": [')
    ),
    *(
        (200, '{"number": 0, "people": []}' + suffix)
        for suffix in (" x", "]", ", null", ", {}", ",null] junk")
    ),
    *(
        (200, f'{{"number": {number}, "people": []}}')
        for number in ('"1"', "1.0", "true", "null")
    ),
    *(
        (200, f'{{"number": 1, "people": {people}}}')
        for people in ("null", "{}", "[null]", "[1]", '[{}, "x"]', "[[]]")
    ),
    (200, '{"Number": 0, "people": []}'),
    (200, "{'number': 0, 'people': []}"),
]

EDGE_CASE_BATCHES = {"By hand: 50%/a": 4, "": 2}

STORED_ITEMS = [
    ("2025-01-06", "pop", 5, 2, 3000, Decimal("1.5"), "Echo", "pop"),
    ("2025-01-06", "retired", 1, 2, 3000, Decimal("1.500999"), "", "rock"),
    ("2025-01-06", "rock", 1, 0, 3000, Decimal("3.001001"), "Echo", None),
    ("2025-02-30", "pop", None, None, 5, Decimal(9), None, "pop"),
    ("2025-01-06 10:00:00", "pop", 1, -1, -1, None, "Echo", "pop"),
    ("None", "pop", 1, 1, 1000, Decimal(1), "Echo", "pop"),
    ("", "", 1, 1, 1000, Decimal(1), "Echo", "pop"),
    ("a/b:%2F", "pop", 1, 1, 1000, Decimal(1), "Echo", "pop"),
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every table, keyed by table name."""
    choice = random.Random(seed).choice

    def random_timestamp():
        return choice(BASE_TIMESTAMPS) + choice(OFFSETS)

    def random_row(columns):
        return {name: choice(VALUES[name]) for name in columns if name in VALUES}

    def make_ingested_rows(columns, num_rows, **excluded_values):
        rows = [
            {
                **random_row(columns),
                "source_file": choice("abc"),
                "landed_at": random_timestamp(),
            }
            for _ in range(num_rows)
        ]
        return [
            row
            for row in rows + rows[:3]
            if all(
                row[column] not in values for column, values in excluded_values.items()
            )
        ]

    def make_batch_rows(**batch_sizes):
        return [
            {**row, "batch_file": name}
            for name, size in batch_sizes.items()
            for row in enriched_plays[:size]
        ]

    enriched_plays = [
        {
            **random_row(schemas.ENRICHED_PLAY_SCHEMA),
            "listen_time": choice(TIMESTAMP_STRINGS),
            "created_at": choice(TIMESTAMP_STRINGS),
        }
        for _ in range(60)
    ]
    enriched_plays = [{}, *enriched_plays[:5], *enriched_plays]
    plays = [
        {**row, "listen_time": choice([None, *(random_timestamp() for _ in range(9))])}
        for row in make_ingested_rows(schemas.PLAY_SCHEMA, 400)
    ]
    plays += [
        *({**row, "landed_at": random_timestamp()} for row in plays[:40]),
        {"landed_at": utc("2025-04-01")},
    ]
    redeliveries = {
        "first": plays[:9],
        "again": plays[8::-1],
        "doubled": plays[:8] + plays[:1],
    }
    return {
        "plays": plays
        + [
            {**row, "source_file": name}
            for name, rows in redeliveries.items()
            for row in rows
        ],
        "listeners": make_ingested_rows(schemas.LISTENER_SCHEMA, 70, user_id=[4, 5]),
        "songs": make_ingested_rows(schemas.SONG_SCHEMA, 30, track_id=["t5", "Hit"]),
        "staged_plays": make_batch_rows(
            processed_data_2=20,
            processed_data_3=40,
            processed_data_4=66,
            **EDGE_CASE_BATCHES,
        ),
        "archived_plays": make_batch_rows(
            processed_data_1=30,
            processed_data_2=20,
            processed_data_3=45,
            Processed_data_0=2,
        ),
        "kpi_store": records(" ".join(schemas.SERVED_KPI_SCHEMA), *STORED_ITEMS),
        "crew_payloads": records(
            "payload_id http_status body",
            *((i, *payload) for i, payload in enumerate(PAYLOADS)),
        ),
        "landing_files": _make_landing_files(choice),
    }


def _make_landing_files(choice) -> list[dict]:
    def random_field(column):
        if column in ("listen_time", "created_at"):
            return choice(TIMESTAMP_STRINGS)
        if column == "explicit":
            return choice([None, "True", "FALSE", "yes", "1"])
        value = choice(VALUES.get(column, NAMES))
        return (
            choice([value, value, value, choice(NUMERIC_STRINGS)])
            if isinstance(value, int)
            else value
        )

    def make_csv(header, num_rows, line_ending="\n", quoting=csv.QUOTE_MINIMAL):
        csv_rows = [
            [*map(random_field, header), "surplus"][
                : len(header) + choice([0, 0, 0, 0, -1, 1])
            ]
            for _ in range(num_rows)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_ending, quoting=quoting).writerows(
            [header, *csv_rows[:2], [], *csv_rows[2:]]
        )
        return buffer.getvalue()

    play_cols, listener_cols, song_cols = (
        list(columns) for columns in schemas.FEED_SCHEMAS.values()
    )
    lf_terminated_lines = "1,t1,2025-01-06\nUser_ID,track_id,listen_time\n,,\n"
    edge_case_cols = ["", "a.b `c`", 'say "hi",\nthere', "batch_file"]
    files = {
        "streams/a.csv": make_csv(play_cols, 40),
        "users/a.csv": make_csv([*listener_cols, "origin"], 15),
        "songs/early.csv": make_csv(song_cols[:2] + song_cols[3:], 8),
        "songs/a.csv": "\ufeff"
        + make_csv(["Origin", *song_cols[::-1]], 15, "\r\n", csv.QUOTE_ALL),
        "streams/day=1/deep/b (1)+[x]%20é.csv": "\n\r\n"
        + make_csv(["device", *play_cols[::-1]], 20).rstrip("\n"),
        "streams/cased.csv": make_csv(["User_ID", *play_cols[1:]], 5, "\r\n")
        + lf_terminated_lines,
        "streams/narrow.csv": make_csv(play_cols[:2], 9),
        "streams/names.csv": make_csv(
            [*edge_case_cols, *play_cols, "track_id", "track_genre"], 5
        ),
        "streams/header.csv": ",".join(play_cols),
        "streams/empty.csv": "",
        "streams/blank.csv": "\n\n",
        "users/late.csv": make_csv(listener_cols[:2] + listener_cols[3:], 8),
        "streams/_late/at 10:00+%3A.csv": make_csv(play_cols[::-1], 3),
        "songs/.hidden.csv": make_csv(song_cols, 3),
        "streams/": "",
        "streams/marker/": "",
        "streams/loud.CSV": make_csv(play_cols, 2),
        "streams/half.csv.tmp": make_csv(play_cols, 2),
        "streams/_SUCCESS": "",
        "Streams/a.csv": make_csv(play_cols, 2),
        "streams_old/a.csv": make_csv(play_cols, 2),
        "stray.csv": make_csv(play_cols, 2),
    }
    landing_times = (
        [utc("2025-03-01")] * 3
        + [utc("2025-03-20")] * 4
        + [utc("2025-04-20")] * len(files)
    )
    rows = [
        (f"ingestion_folder/{path}", content, landed_at)
        for (path, content), landed_at in zip(files.items(), landing_times)
    ]
    return records(
        "file_path content landed_at",
        *rows,
        ("scratch/streams/a.csv", make_csv(play_cols, 2), landing_times[0]),
    )
