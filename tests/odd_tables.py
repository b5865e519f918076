"""Generate small synthetic input tables consisting mostly of edge cases.

Low-cardinality values and coarse timestamps make ties and exact boundary values common.
"""

import json
import random

from tests.support import COLUMNS, add_file, timestamp_at, day, millis_at, make_dau_row

ACTOR = "zeph oru tallo"
MIDS = ["hot"] * 6 + ["m1", "M1", "m1 ", "café", "café", "null", "设备", "😀", "￮", 77]
MIDS += [f"d{n}" for n in range(12)]
CHANNELS = ["web", "web", "Web", "", None, "商店", 'a"b\\c\n']
VERSIONS = ["v2.9.4", "v2.10.0", "v2.10.0-beta", "v02.10.0", "v2.10", "2.1.0", "", None]
STARTS = [{"loading_ms": 2999}, {"loading_ms": 3000}, {"loading_ms": "slow"}] * 2
STARTS += [{}, [], False, 0, " ", "null", "", None]
PAGES = [
    {"name": name}
    for name in ("home", "home", "detail", "cart", "checkout", "paid", "Home")
]
PAGES += ["home", None]
MALFORMED_LINES = [
    None,
    "",
    " ",
    "\n",
    "plain text",
    "null",
    "[1]",
    '"text"',
    "{}",
    '{"common":{"mid":"cut',
    '{"common":{"mid":"x"},"ts":1} trailing',
    '{"common":{"mid":"x"},"ts":1}{"ts":2}',
    "{'common':{'mid':'x'},'ts':1}",
    '{"common":"x","start":1,"ts":1}',
    '{"common":[{"mid":"x"}],"ts":1}',
    '{"common":{"mid":""},"start":1,"ts":1}',
    '{"common":{"Mid":"x"},"Start":1,"ts":1}',
    '{"common":{"mid":"x","ts":1,"start":1}}',
    '{"common":{"mid":"x"},"start":1,"ts":"1,234"}',
    '{"common":{"mid":"x"},"start":1,"ts":-1}',
    '{"common":{"mid":"hot"},"start":1,"ts":"1,710,000,000,000"}',
    '{"common":{"mid":"hot"},"start":1,"ts":1710000000000999}',
    '{"common":{"mid":"x"},"start":1,"ts":10000000000000}',
    '{"common":{"mid":"x"},"start":1,"ts":true}',
]


def _random_line(rng: random.Random, hours: float) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_LINES)
    clock_skew_hours = rng.choice([0] * 8 + [-0.5, -1, -24, -72, 24, 48, 8760])
    ts = millis_at(hours + clock_skew_hours) + rng.choice(
        [0, 0, 0, 1, -1, 59_999, 60_000, 60_001]
    )
    ts = rng.choice([ts] * 20 + [0, 9_999_999_999_999])
    common = {
        "mid": rng.choice(MIDS),
        "uid": rng.choice(["u1", "", None, 12]),
        "ar": rng.choice(["007", True]),
        "ch": rng.choice(CHANNELS),
        "vc": rng.choice(VERSIONS),
    }
    payload = {
        "common": common,
        "ts": rng.choice([ts, ts, str(ts), ts + 0.5, f"{ts}e0"]),
    }
    if rng.random() < 0.6:
        payload["start"] = rng.choice(STARTS)
    if rng.random() < 0.8:
        payload["page"] = rng.choice(PAGES)
    if rng.random() < 0.25:
        extra_field = rng.choice(["dt", "hr", "err", "a.b", "é", ""])
        payload[extra_field] = rng.choice([None, 1.5, [{"ts": 1}]])
    text = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None] * 9 + [1])
    )
    return rng.choice([text] * 8 + [f" {text}\r\n", f"{text}\t"])


def _random_logs_and_records(rng: random.Random) -> tuple[list, list]:
    # Include gaps just under, equal to and just over the seen-set TTL.
    hours = [n / 2 for n in range(0, 60, 3)] + [
        52.5,
        53,
        76.999,
        101,
        101.25,
        101.5,
        130,
    ]
    messages = sorted(
        ((h, _random_line(rng, h)) for h in rng.choices(hours, k=700)),
        key=lambda pair: pair[0],
    )
    messages += [(130, body) for _, body in rng.sample(messages, 40)]
    log_ids = rng.sample(range(10_000), len(messages))
    logs = [
        (log_id, timestamp_at(h), rng.randrange(4), body)
        for log_id, (h, body) in zip(log_ids, messages)
    ]
    logs.append((10_000, timestamp_at(131, microseconds=1500), 9, messages[0][1]))
    last_offsets = {
        (topic, n): n * 2**32 for topic in ("STARTUP", "EVENT") for n in range(4)
    }
    records = []
    for h, body in messages:
        topic_partition = rng.choice(["STARTUP", "STARTUP", "EVENT"]), rng.randrange(
            4 if h > 110 else 3
        )
        last_offsets[topic_partition] += rng.choice([1] * 9 + [40])
        records.append(
            (
                *topic_partition,
                last_offsets[topic_partition],
                timestamp_at(h),
                rng.choice([None, "k"]),
                body,
            )
        )
    return logs, records


def _random_ledger(rng: random.Random) -> list:
    rows = []
    subscriptions = [
        ("STARTUP", "DAU_GROUP"),
        ("STARTUP", "REPORT_GROUP"),
        ("EVENT", "a:b"),
        ("GONE", ""),
    ]
    for topic, group in subscriptions:
        for partition in (0, 1, 3, 9):
            until_offset = partition * 2**32
            for batch_id in sorted(
                rng.sample(range(300_000), 12 if partition < 3 else 1)
            ):
                from_offset = max(until_offset + rng.choice([0, 0, 0, 0, -45, 5]), 0)
                until_offset = from_offset + (
                    rng.choice([0, 1, 7, 40, 70]) if partition < 3 else 0
                )
                saved_at = timestamp_at(
                    batch_id // 5000 * 1.5, seconds=rng.choice([0, 5, 5.001])
                )
                rows.append(
                    (
                        topic,
                        group,
                        partition,
                        batch_id,
                        from_offset,
                        until_offset,
                        saved_at,
                    )
                )
    return [*rows, ("EVENT", "a:b", 2, 1, 0, 2**62, timestamp_at(20))]


def _random_index(rng: random.Random) -> list:
    mids = sorted({str(mid) for mid in MIDS[:-5]} | {""})
    return [
        make_dau_row(
            mid,
            index_day + rng.choice([0] * 8 + [-1, -1, -3, 1, -9000, 365]),
            index_day,
            uid=rng.choice(
                [None, "", f"u{n // 3}", f"u{n // 2}" if n < 8 else "public"]
            ),
            ch=rng.choice(CHANNELS),
            vc=rng.choice(VERSIONS),
            hr=f"{rng.choice([0, 7, 12, 23]):02d}",
        )
        for n, mid in enumerate(mids)
        for index_day in range(-45, 2)
        if index_day != -20 and rng.random() < (n + 2) / 25
    ]


def _random_movie(rng: random.Random) -> dict:
    words = ["Red", "RED:", "red_line", "Redolent", "Réd", "operation", "night"]
    words += ["红海", "2", "-"]
    actor_names = [ACTOR, ACTOR, ACTOR.title(), f"{ACTOR} ", "ana", "", None]
    actors = [
        rng.choice(
            [None]
            + [{"id": rng.choice([1, None]), "name": rng.choice(actor_names)}] * 5
        )
        for _ in range(rng.randrange(4))
    ]
    return {
        "id": rng.choice([1, 1, 2, 2**63 - 1, None]),
        "name": rng.choice(
            [None] + [" ".join(rng.choices(words, k=rng.randrange(5)))] * 9
        ),
        "score": rng.choice([None, 7.0, 7.0, 8.25, 0.15, 0.0, -3.5, 10.0, 12345678.0]),
        "actorList": rng.choice([None] + [actors] * 9),
    }


def _to_movie_row(doc_id: str, movie: dict) -> tuple:
    actors = movie["actorList"] and [
        actor and {"actor_id": actor["id"], "actor_name": actor["name"]}
        for actor in movie["actorList"]
    ]
    return doc_id, movie["id"], movie["name"], movie["score"], actors


def _write(rng: random.Random, write_id: int) -> tuple:
    mutations = [
        {"id": "1"},
        {"id": 1.5},
        {"id": 2**63},
        {"name": 2},
        {"name": ["red"]},
    ]
    mutations += [
        {"score": "7"},
        {"score": True},
        {"score": 7},
        {"note": {}},
        {"actorList": {}},
    ]
    mutations += [
        {"actorList": [1, {"name": ACTOR}]},
        {"actorList": [{"id": "x", "name": "ana"}]},
    ]
    doc = json.dumps(_random_movie(rng) | rng.choice([{}] * 20 + mutations))
    doc = rng.choice(
        [doc] * 20 + [None, "", doc[:-1], f"[{doc}]", f"{doc}x", "{}", f" {doc} "]
    )
    doc_id = rng.choice(
        [str(rng.randrange(130, 170))] * 8 + ["1", "1", "01", "1 ", "", None]
    )
    index_name = rng.choice(
        ["movie_index"] * 6 + ["movie_test_20240310", "a/b=c %41*", ""]
    )
    return write_id, write_id // 5, timestamp_at(write_id // 5), index_name, doc_id, doc


def _random_request(rng: random.Random, request_id: int) -> tuple:
    return (
        request_id,
        rng.choice([None, "red", "Night RED red operation", "红海 2", "?!", ""]),
        rng.choice([None, None, None, 1]),
        rng.choice([None, None, None, ACTOR, ""]),
        rng.choice([None, 0, 0, 3, 140, -1, 2**31 - 1]),
        rng.choice([None, 5, 5, 0, -1, 2**31 - 1]),
    )


def build(seed: int = 1) -> dict[str, list]:
    rng = random.Random(seed)
    logs, records = _random_logs_and_records(rng)
    ledger = _random_ledger(rng)
    writes = [_write(rng, n) for n in range(300)]
    seen_devices = sorted({(day(rng.randrange(-3, 3)), str(mid)) for mid in MIDS * 2})
    tables = {
        "app_logs": logs,
        "topic_records": records + rng.sample(records, 80),
        "offset_ledger": ledger + rng.sample(ledger, 20),
        "seen_devices": seen_devices + rng.sample(seen_devices, 20),
        "dau_index": _random_index(rng),
        "movies": [_to_movie_row(str(n), _random_movie(rng)) for n in range(150)],
        "doc_writes": writes + rng.sample(writes, 40),
        "search_requests": [_random_request(rng, n) for n in range(120)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write(data_dir, tables: dict[str, list]) -> str:
    for table_name in COLUMNS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)
