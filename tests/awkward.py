"""A synthetic export of edge cases: hot keys, ties, nulls, boundary values and malformed text.

All names and corrupted lines are synthetic test data.
"""

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import HEADER, timestamp_at

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_OBJECT_FIELDS = {
    "object_key": pa.string(),
    "last_modified": _TIMESTAMP_TYPE,
    "content": pa.string(),
}
SCHEMAS = {
    "app_logs": {
        "log_id": pa.string(),
        "timestamp": _TIMESTAMP_TYPE,
        "user_id": pa.string(),
        "action": pa.string(),
        "status_code": pa.int32(),
        "source_key": pa.string(),
        "landed_at": _TIMESTAMP_TYPE,
    },
    "landing_objects": _OBJECT_FIELDS,
    "archive_objects": _OBJECT_FIELDS,
    "source_files": {
        "source_path": pa.string(),
        "modified_at": _TIMESTAMP_TYPE,
        "content": pa.string(),
    },
    "landing_listings": {
        "poll_id": pa.int64(),
        "object_key": pa.string(),
        "size_bytes": pa.int64(),
        "last_modified": _TIMESTAMP_TYPE,
        "etag": pa.string(),
    },
    "poll_runs": {
        "poll_id": pa.int64(),
        "polled_at": _TIMESTAMP_TYPE,
        "exit_code": pa.int32(),
    },
}

USERS = [
    None,
    "",
    " ",
    "NULL",
    "Ann",
    "ann",
    "ann ",
    "żółć",
    "😀",
    *(f"u{n}" for n in range(25)),
]
ACTIONS = [None, "", " view", "a,b", "ÜBER", "検索"]
ACTIONS += ["LOGIN", "login", "add_to_cart", "Buy", "view"] * 3
STATUSES = [None, -1, 399, 400, 403, 500, 599, 600, *[200, 200, 401] * 3]
FILE_NAMES = [
    "feed_a_20240101_000000.csv",
    "a b (1).csv",
    "a%20b+c.csv",
    "relatório.csv",
    "at 10:30.csv",
    "[x]{y}*?#.csv",
    "it's ${x}.csv",
    "_hidden.csv",
    "_k=v.csv",
    ".dot.csv",
    "UPPER.CSV",
    "late.csv.tmp",
    "retry/again.csv",
    "dt=2024-01-15/part.csv",
    "_staging/early.csv",
    "_k=v/early.csv",
    "raw/logs/twice.csv",
    *(f"plain{n}.csv" for n in range(25)),
]
HEADERS = [
    *[HEADER] * 5,
    '"LOG_ID", Timestamp ,user_id,action,status_code',
    "log_id,timestamp,action,user_id,status_code",
    "log_id,log_id,zone,user_id",
    HEADER + ",zone",
    "id,when,who,what,code",
    "h1,2024-01-10,ann,view,200",
]
TIMESTAMP_STRINGS = [
    *["2024-01-10", "2024-01-12 23:59:59.999999", "2024-01-13T00:00:00Z"] * 2,
    *[
        "2024-01-09T21:00:00-03:00",
        "2024-01-11T05:30:00.5+05:30",
        '"2024-01-02 03:04:05"',
    ],
    *["", '""', "n/a", "2024-02-30 10:00:00", "10/01/2024 10:00:00", "1704880800"],
]
STATUS_STRINGS = ['"500"', "+201", "-1", "", "OK", "200.0", " 200", "2147483648"]
STATUS_STRINGS += ["200", "404", "503"] * 3


def write_export(output_dir: Path, **tables: list[tuple]) -> str:
    """Write an export as Parquet files. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_edge_case_export(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    arrival_times = [timestamp_at(days=1), timestamp_at(days=20), timestamp_at(days=22)]
    landing = [
        (f"raw/logs/{name}", rng.choice(arrival_times), generate_dirty_csv(rng))
        for name in FILE_NAMES
    ]
    landing += [
        (key, timestamp_at(), generate_dirty_csv(rng))
        for key in ("raw/logs_old/a.csv", "tmp/raw/logs/a.csv")
    ]
    archive = [
        (
            "archive" + key[3:],
            modified_at,
            rng.choice([content, generate_dirty_csv(rng)]),
        )
        for key, modified_at, content in landing[:-2]
        if rng.random() < 0.5
    ]
    archive.append(
        (
            "archive/logs/plain0_20240201_030405.csv",
            timestamp_at(),
            generate_dirty_csv(rng),
        )
    )
    contents = [None, "", *(content for _, _, content in landing[:3])]
    sources = [
        (
            f"{host}/data/{name}",
            timestamp_at(),
            rng.choice([generate_dirty_csv(rng)] * 3 + [rng.choice(contents)]),
        )
        for host in ("h1", "h 2", ".h3", "deep/h4")
        for name in [*FILE_NAMES, "plain", "a.v2.csv", "..csv", "trailing."]
        if rng.random() < 0.5
    ]
    logs = generate_edge_case_logs(rng, 6000)
    for key, modified_at, _ in rng.sample(landing, 20):
        logs.append(
            (
                "id1",
                timestamp_at(days=9),
                rng.choice([None, "ann"]),
                "view",
                200,
                key,
                modified_at,
            )
        )
    polls = [
        (n, timestamp_at(hours=rng.randrange(12)), rng.choice([0, 0, 1, None]))
        for n in range(20)
    ]
    return write_export(
        output_dir,
        app_logs=logs,
        landing_objects=landing,
        archive_objects=archive,
        source_files=sources,
        landing_listings=_generate_listings(rng),
        poll_runs=polls,
    )


def generate_edge_case_logs(rng: random.Random, num_rows: int) -> list[tuple]:
    """Generate skewed logs where one user, one file and one log ID each cover a third of the rows."""
    rows = []
    while len(rows) < num_rows:
        timestamp = _generate_timestamp(rng)
        delay = timedelta(
            hours=rng.choice([0, 0, 1, 24, 30, -3]), microseconds=rng.randint(-1, 1)
        )
        feed = rng.choice(["a_b.c", "x/gateway", "gateway", ""])
        key = f"raw/logs/{feed}_20240101_{rng.randrange(400):06}.csv"
        row = (
            rng.choice(
                [
                    "0000",
                    f"id{rng.randrange(num_rows)}",
                    rng.choice([None, f"id{len(rows)}"]),
                ]
            ),
            timestamp,
            rng.choice(["hot", rng.choice(USERS), rng.choice(USERS)]),
            rng.choice(ACTIONS),
            rng.choice(STATUSES),
            rng.choice(["raw/logs/bulk.csv", key, key]),
            (timestamp or timestamp_at()) + delay,
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_timestamp(rng: random.Random) -> datetime | None:
    """Generate a timestamp, usually on a five-minute grid +/- 1 microsecond so gaps hit every threshold."""
    if rng.random() < 0.05:
        outlier_times = [
            datetime(1969, 12, 31, 23, 59, 59, 500000),
            datetime(2038, 1, 19),
        ]
        return rng.choice(
            [None, *(time.replace(tzinfo=timezone.utc) for time in outlier_times)]
        )
    day = rng.choice([-17, -16, -1, 0, 0, 0, 1, 6, 7, 9, 11, 12])
    minutes = 5 * rng.choice([rng.randrange(-12, 12), rng.randrange(288)])
    return timestamp_at(
        days=day, minutes=minutes, microseconds=rng.choice([0, 0, 0, 1, -1])
    )


def generate_dirty_csv(rng: random.Random) -> str:
    """Generate CSV log content with a random mix of data quality issues."""
    if rng.random() < 0.15:
        return rng.choice(["", " \n\t\n", HEADER])
    header = rng.choice(HEADERS)
    lines = rng.choice(
        [[header], [header], ["\N{BYTE ORDER MARK}" + header], ["", "  ", header]]
    )
    for _ in range(rng.randrange(1, 40)):
        fields = [
            rng.choice(["", "#1", *[f"id{rng.randrange(300)}"] * 6]),
            rng.choice(TIMESTAMP_STRINGS),
            rng.choice(["ann", "bob", "żółć", "", '""', " ", "NULL"]),
            rng.choice(
                ["VIEW", "login", "AÇÃO", "", '"a, b"', r'"C:\\logs\"', " padded "]
            ),
            rng.choice(STATUS_STRINGS),
            "extra",
        ]
        line = ",".join(fields[: rng.choice([5] * 9 + [1, 3, 6])])
        lines += rng.choice([[line]] * 12 + [[line, line], [""], [" \t"], [HEADER]])
    line_ending = rng.choice(["\n", "\r\n", "\r"])
    return line_ending.join(lines) + rng.choice(["", line_ending])


def _generate_listings(rng: random.Random) -> list[tuple]:
    timestamps = [
        timestamp_at(minutes=rng.choice([10 * n, 10 * n, n * n])) for n in range(40)
    ]
    feeds = ["a_b", "x/a_b", "c.d", ""]
    keys = {
        f"raw/logs/{rng.choice(feeds)}_{timestamp:%Y%m%d_%H%M%S}.csv"
        for timestamp in timestamps
    }
    keys |= {"raw/logs/a_b_20240230_000000.csv", "raw/logs/a_b_20240101_250000.csv"}
    keys |= {"raw/logs/sub/", "raw/logs/notes.json", "raw/logs_old/a.csv"}
    sizes = [0, 5, 5, 5]
    modified_times = [timestamp_at(), timestamp_at(), timestamp_at(seconds=0.5)]
    return [
        (
            poll_id,
            key,
            rng.choice(sizes),
            rng.choice(modified_times),
            rng.choice("aaab"),
        )
        for poll_id in [*range(17), 99]
        for key in sorted(keys)
        if rng.random() < 0.6
    ]
