"""Generators for small input tables that cover many edge cases.

All data is synthetic, including the malformed payloads.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import parse_utc

VIDEOS = ["hot1", "aaa1", "bbb2", "ccc3", "0012", "ddd4", "eee5", "bc1", "fff6", "ggg7"]
EDGE_CASE_IDS = [None, "", "AAA1", " aaa1", "vidé", "\U0001f3ac", "Ａ"]
ASSET_TYPES = [
    "Mp4VideoFile",
    "HdMp4VideoFile",
    "OriginalFile",
    "mp4videofile",
    "Still",
    None,
]
CHANNELS = ["Social", "social", "Social ", "", "Kurzfilme ü", None]
VIEWED_FRACTIONS = [None, 0.0, 0.125, 0.25, 0.5, 0.5, 0.75, 0.875, 1.0, 1.5, -0.25]
UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "2025-02-30T10:00:00Z",
    "0000-00-00T00:00:00Z",
    "2025-4-7",
    "14/04/2025",
]
SENTINEL_TIMESTAMPS = [
    "0001-01-01T01:00:00Z",
    "1582-10-10T00:00:00Z",
    "9999-12-31T23:59:59Z",
]
INVALID_BODIES = [
    "",
    " ",
    "null",
    "17",
    '"text"',
    "{}",
    "{ }",
    "[]",
    "[ ]",
    "<html>",
    '{"a": 1',
    '[{"a": 1}',
    '{"a": 1} trailing',
    '{"a": 1}{"a": 2}',
    '{"a": 1}]',
    '[{"a": 1}],',
    "{'a': 1}",
    '[{"a": 1}, null]',
    '[{"a": 1}, "x"]',
    "[[]]",
    '[{"a": 1}]',
    '{"error": "later"}',
]
URLS = [
    None,
    "",
    "ftp://files.example/a?utm_source=ftp",
    "HTTPS://Tube.Example:8443/x?a=1&utm_source=Mail%20out&utm_source=second#utm_source=no",
    "http://tube.example?xutm_source=no&utm_source=",
    "https://tube.example#part?utm_source=no",
    "https://BÜCHER.Example/é ü?q=a?utm_source=no",
    "https:///path?utm_source=a=b",
    " https://padded.example/",
]
GATEWAY_IP = "198.51.100.1"
CREATION_TIMES = [
    "2025-03-09T23:00:00-05:00",
    "2025-04-10",
    "2025-01-01T00:00:00Z",
    "spring",
    None,
]
BOUNDARY_COUNTS = [0, 2**31 - 1, 2**31, 2**53 + 1]
UNEXPECTED_FOLDERS = [
    "raw/events/",
    "raw/media_stats/old/",
    "raw/Media_Stats/",
    "raw//",
    "raw/a b=c%/",
    "raw/",
    "",
    "cold/events/",
]
WRONG_TYPE_VALUES = dict.fromkeys(
    ["id", "play_count", "play_rate", "engagement", "percent_viewed"],
    ["n/a", "1", "NaN", 2.5, 3, True, [1]],
)
WRONG_TYPE_VALUES["engagement_data"] = ["[1]", [1, "x"], [1.5], {"a": 1}]

FIRST_DAY = parse_utc("2025-03-03T00:00:00")
CAPTURE_DAY = parse_utc("2025-06-02T23:50:00")


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table. Deterministic for a given ``seed``."""
    rng = random.Random(seed)
    polls = [
        (rng.choice(VIDEOS + VIDEOS + ["Abc1", "X", "x-hot1"]), _random_poll_time(rng))
        for _ in range(90)
    ]
    runs = [
        {
            "run_id": 5_000_000_000 + n,
            "started_at": CAPTURE_DAY + timedelta(minutes=n // 2),
            "media_ids": rng.choice(
                ["", "aaa1", "aaa1,,bbb2, aaa1,aaa1,", "hot1,Abc1,new9,100%s"]
            ),
        }
        for n in range(16)
    ]
    return {
        "view_events": _generate_view_events(rng),
        "media_metadata": _generate_snapshots(rng, polls, "media_metadata"),
        "media_stats": _generate_snapshots(rng, polls, "media_stats"),
        "media_engagement": _generate_snapshots(
            rng, polls, "media_engagement", delays=(0, 1, 60, 61, -1)
        ),
        "raw_files": _generate_raw_files(rng, polls),
        "poll_runs": runs[:-2],
        "api_responses": _generate_responses(rng, runs),
        "event_pages": _generate_pages(rng, runs),
    }


def _weighted_choice(rng: random.Random, *options: tuple):
    """Pick a random value from ``(weight, value)`` pairs."""
    weights, values = zip(*options)
    return rng.choices(values, weights)[0]


def _format_file_name(label: str, timestamp: datetime) -> str:
    return f"{label}_{timestamp:%Y-%m-%dT%H-%M-%S}.json"


def _random_poll_time(rng: random.Random) -> datetime:
    day = rng.randrange(0, 91, 6)
    second = rng.choice([0, 9000, 9030, 86370])
    return FIRST_DAY + timedelta(days=day, seconds=second)


def _format_timestamp_randomly(rng: random.Random, timestamp: datetime) -> str | None:
    """Return ``timestamp`` in a random API format, or occasionally an invalid or sentinel value."""
    return _weighted_choice(
        rng,
        (20, f"{timestamp:%Y-%m-%dT%H:%M:%S.%f}Z"),
        (3, f"{timestamp:%Y-%m-%dT%H:%M:%S}"),
        (3, f"{timestamp - timedelta(hours=5):%Y-%m-%dT%H:%M:%S}-05:00"),
        (3, f"{timestamp + timedelta(hours=5.5):%Y-%m-%dT%H:%M}+0530"),
        (1, f"{timestamp:%Y-%m-%d}"),
        (1, f"{timestamp:%Y-%m-%d}T25:00:00Z"),
        (2, rng.choice(UNPARSEABLE_TIMESTAMPS + SENTINEL_TIMESTAMPS)),
    )


def _generate_event(
    rng: random.Random, visitor_key: str | None, event_time: datetime
) -> dict:
    event_key = f"e{rng.randrange(10**6)}"
    home_ip = f"192.0.2.{rng.randrange(250)}"
    return {
        "event_key": _weighted_choice(
            rng, (30, event_key), (2, "shared"), (1, ""), (2, None)
        ),
        "media_id": _weighted_choice(
            rng, (5, rng.choice(VIDEOS)), (3, "hot1"), (1, rng.choice(EDGE_CASE_IDS))
        ),
        "visitor_key": visitor_key,
        "received_at": _format_timestamp_randomly(rng, event_time),
        "percent_viewed": rng.choice(VIEWED_FRACTIONS),
        "ip": rng.choice([home_ip, GATEWAY_IP, GATEWAY_IP, "", None]),
        "country": rng.choice(["US", "us", "DE", "", None, None]),
        "embed_url": rng.choice(URLS),
    }


def _generate_view_events(rng: random.Random) -> list[dict]:
    """Generate events spaced at and around the session gap, with duplicates and late arrivals."""
    gap_seconds = [0, 1, 600, 1799, 1800, 1800, 1800.000001, 1801]
    rows = []
    for _ in range(170):
        regular_key = f"v{rng.randrange(70)}"
        visitor_key = _weighted_choice(
            rng, (6, regular_key), (3, "kiosk"), (1, rng.choice(EDGE_CASE_IDS))
        )
        day = rng.choice([6, 35, 38, 41, 42, 76, 77, 84, rng.randrange(91)])
        event_time = FIRST_DAY + timedelta(
            days=day, minutes=rng.choice([0, 150, 225, 1410])
        )
        for _ in range(rng.choice([1, 2, 5, 12])):
            event_time += timedelta(seconds=rng.choice(gap_seconds))
            event = _generate_event(rng, visitor_key, event_time)
            for _ in range(rng.choice([1, 1, 1, 3])):
                poll_time = event_time + timedelta(
                    hours=rng.choice([1, 1, 24, 25, 168, 169])
                )
                file_name = _weighted_choice(
                    rng,
                    (30, _format_file_name("all_events", poll_time)),
                    (1, "export.json"),
                )
                rows.append({**event, "source_file": file_name})
                event["percent_viewed"] = rng.choice(
                    [event["percent_viewed"], rng.choice(VIEWED_FRACTIONS)]
                )
    return rows + rng.sample(rows, 40)


def _metadata(rng: random.Random, label: str) -> dict:
    """Generate a metadata payload. ``ggg7`` never has a ``hashed_id``; ``fff6`` has no assets."""

    def generate_asset() -> dict | None:
        url = rng.choice([None, f"u{rng.randrange(99)}"])
        return _weighted_choice(
            rng, (9, {"type": rng.choice(ASSET_TYPES), "url": url}), (1, None)
        )

    assets = [generate_asset() for _ in range(rng.choice([0, 1, 2, 4]))]
    return {
        "hashed_id": (
            None if label == "ggg7" else _weighted_choice(rng, (9, label), (1, None))
        ),
        "id": rng.choice([None, 7_000_000_001]),
        "name": rng.choice(["Intro", "Intro", "intro", 'Tōkyō "cut"\n', None]),
        "created": rng.choice(CREATION_TIMES),
        "duration": rng.choice([None, 0.0, -5.0, 60.0, 90.5]),
        "project": rng.choice(
            [None, {"name": "Social"}, {"name": rng.choice(CHANNELS)}]
        ),
        "assets": (
            [] if label == "fff6" else _weighted_choice(rng, (9, assets), (1, None))
        ),
    }


def _generate_stats(rng: random.Random, label: str) -> dict:
    def random_count() -> int | None:
        return _weighted_choice(
            rng, (1, None), (2, rng.randrange(500)), (4, rng.choice(BOUNDARY_COUNTS))
        )

    def random_rate() -> float | None:
        return rng.choice([None, 0.0, rng.random(), 1e-7, 12345678.9])

    return {
        "load_count": random_count(),
        "play_count": random_count(),
        "play_rate": random_rate(),
        "hours_watched": random_rate(),
        "engagement": random_rate(),
        "visitors": random_count(),
    }


def _generate_engagement(rng: random.Random, label: str) -> dict:
    curve = [
        rng.choice([None, 0, 4, 5, 9, 9, 10])
        for _ in range(rng.choice([0, 1, 2, 2, 6]))
    ]
    return {
        "engagement": rng.choice([None, rng.random()]),
        "engagement_data": rng.choice([curve, curve, None]),
    }


_PAYLOAD_GENERATORS = {
    "media_metadata": _metadata,
    "media_stats": _generate_stats,
    "media_engagement": _generate_engagement,
}


def _generate_snapshots(
    rng: random.Random, polls: list, feed: str, delays=(0,)
) -> list[dict]:
    """Generate a feed's snapshots, some with invalid file names. ``eee5`` never has statistics."""
    rows = {}
    for label, poll_time in polls + polls[:20]:
        if (label, feed) != ("eee5", "media_stats"):
            file_name = _format_file_name(
                label, poll_time + timedelta(seconds=rng.choice(delays))
            )
            invalid_name = rng.choice(
                [f"{label}_2025-13-01T00-00-00.json", f"{label}.json"]
            )
            file_name = _weighted_choice(
                rng, (20, file_name), (3, f"{file_name}.bak"), (2, invalid_name)
            )
            rows[file_name] = {
                "source_file": file_name,
                **_PAYLOAD_GENERATORS[feed](rng, label),
            }
    return list(rows.values())


def _add_schema_drift(rng: random.Random, record: dict) -> dict:
    """Copy ``record``, simulating API schema drift with missing, unknown or mistyped fields."""
    payload = {key: value for key, value in record.items() if rng.random() < 0.9}
    for key in payload:
        if key in WRONG_TYPE_VALUES and rng.random() < 0.2:
            payload[key] = rng.choice(WRONG_TYPE_VALUES[key])
    return (
        {**payload, "Extra": {"nested": [1, '"]']}} if rng.random() < 0.3 else payload
    )


def _generate_snapshot_body(rng: random.Random, feed: str, label: str) -> str:
    if rng.random() < 0.25:
        return rng.choice(INVALID_BODIES)
    return json.dumps(
        _add_schema_drift(rng, _PAYLOAD_GENERATORS[feed](rng, label)),
        ensure_ascii=rng.random() < 0.5,
    )


def _generate_batch_body(rng: random.Random, n_events: int) -> str:
    visitor_keys = rng.choices(["v1", "v2", "v3", "", None], k=n_events)
    return json.dumps(
        [
            _add_schema_drift(rng, _generate_event(rng, key, _random_poll_time(rng)))
            for key in visitor_keys
        ]
    )


def _generate_raw_files(rng: random.Random, polls: list) -> list[dict]:
    files = {"raw/media_stats/aaa1_2025-02-30T00-00-00.json": '{"play_count": 1}'}
    for label, poll_time in polls[:50]:
        for feed in _PAYLOAD_GENERATORS:
            file_name = _format_file_name(label, poll_time) + _weighted_choice(
                rng, (9, ""), (1, ".bak")
            )
            files[f"raw/{feed}/{file_name}"] = _generate_snapshot_body(rng, feed, label)
    batches = [_generate_batch_body(rng, n_events) for n_events in (1, 30, 60)]
    for hour, body in enumerate(INVALID_BODIES + batches):
        files[
            f"raw/events/{_format_file_name('all_events', FIRST_DAY + timedelta(hours=hour))}"
        ] = body
    for folder in UNEXPECTED_FOLDERS:
        files[folder + _format_file_name("aaa1", FIRST_DAY)] = _generate_batch_body(
            rng, 2
        )
    return [{"path": path, "body": body} for path, body in files.items()]


def _generate_responses(rng: random.Random, runs: list[dict]) -> list[dict]:
    """Generate responses for most requests and one unrequested video, many in the same second."""
    rows = {}
    for run in runs:
        for media_id in [*run["media_ids"].split(","), "ccc3"]:
            for feed in rng.sample(list(_PAYLOAD_GENERATORS), rng.choice([2, 3])):
                delay = timedelta(seconds=rng.choice([0, 0.5, 0.999999, 600]))
                rows[run["run_id"], feed, media_id, delay] = {
                    "run_id": run["run_id"],
                    "feed": feed,
                    "media_id": media_id,
                    "fetched_at": run["started_at"] + delay,
                    "status": _weighted_choice(
                        rng, (3, 200), (1, rng.choice([None, 404, 429, 503]))
                    ),
                    "body": _weighted_choice(
                        rng,
                        (20, _generate_snapshot_body(rng, feed, media_id)),
                        (1, None),
                    ),
                }
    return [*rows.values(), *rng.sample(list(rows.values()), 20)]


def _generate_pages(rng: random.Random, runs: list[dict]) -> list[dict]:
    def make_valid_page(n_events: int) -> dict:
        return {"status": 200, "body": _generate_batch_body(rng, n_events)}

    def make_page_with_body(body: str) -> dict:
        return {"status": 200, "body": body}

    def make_failed_page(status: int | None) -> dict:
        return {"status": status, "body": _generate_batch_body(rng, 3)}

    pages_by_run = [
        {
            1: make_valid_page(40),
            2: make_valid_page(40),
            3: make_valid_page(40),
            4: make_valid_page(40),
        },
        {1: make_valid_page(60), 2: make_valid_page(40), 3: make_page_with_body("[]")},
        {1: make_valid_page(3), 3: make_valid_page(5)},
        {1: make_valid_page(3), 2: make_page_with_body("[]"), 3: make_valid_page(5)},
        {0: make_valid_page(2), 2: make_valid_page(4)},
        {
            1: make_valid_page(2),
            2: make_page_with_body('[{"a": 1}, 2]'),
            3: make_valid_page(5),
        },
        {1: make_valid_page(7), 2: make_failed_page(500), 3: make_valid_page(5)},
        {1: make_failed_page(None), 2: make_valid_page(5)},
        {},
        {1: make_valid_page(130)},
        {
            0: make_valid_page(2),
            1: make_valid_page(1),
            2: make_valid_page(1),
            3: make_valid_page(1),
        },
        {1: make_valid_page(5), 2: make_page_with_body('{"a": 1}')},
        {1: make_page_with_body("[ ]")},
        {1: make_valid_page(99), 2: make_page_with_body("[{"), 3: make_valid_page(1)},
        {1: make_valid_page(2)},
        {1: make_valid_page(4)},
    ]
    rows = []
    for run, pages in zip(runs, pages_by_run):
        for page_number, page in pages.items():
            fetched_at = run["started_at"] + timedelta(seconds=rng.random())
            rows.append(
                {
                    "run_id": run["run_id"],
                    "page": page_number,
                    "fetched_at": fetched_at,
                    **page,
                }
            )
    return rows + rng.sample(rows, 10)
