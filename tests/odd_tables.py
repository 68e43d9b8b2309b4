"""Small synthetic tables of edge cases. All data, including the malformed text, is test data.

Each table is skewed, with one hot key holding about a third of the rows. Timestamps are coarse so
that ties and exact boundaries are common, and they cross New York's daylight saving time gap.
"""

import itertools
import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import append_table_file

START = datetime(2024, 3, 10, 1, 58)
NOT_FINITE = [None, math.nan, math.inf, -math.inf]
AIRPORTS = ["QXH", "QXH", "QXH", "AAA", "BBB", "CCC", "aaa", "A-B", "É"]
CARRIERS = [
    "C0",
    "C0",
    "C0",
    "C0",
    "B1",
    "B1",
    "c0",
    " C0 ",
    "",
    "\\N",
    'a,"b"\n',
    "😀",
]
USERS = [42, 42, 42, 7, 3_000_000_001, 3_000_000_002, 3_000_000_003, 99, None]
WORDS = "a b the The of good bad great awful gate, Gate café ÉTÉ 😀 x1 hello lounge queue".split()


def write_edge_case_tables(data_dir: Path) -> None:
    """Write each table to ``data_dir`` as two Parquet files with rows in random order."""
    builders = [
        flights,
        flight_updates,
        flight_lines,
        route_distances,
        prediction_requests,
        page_views,
        session_events,
        access_log,
        travelers,
        followers,
        reviews,
        lexicon,
        documents,
        embeddings,
    ]
    for builder in builders:
        random = Random(builder.__name__)
        rows = builder(random)
        random.shuffle(rows)
        append_table_file(data_dir, builder.__name__, rows[::2])
        append_table_file(data_dir, builder.__name__, rows[1::2])


def _corrupt_row(
    random: Random, row: dict, *protected_cols: str, rate: float = 0.03
) -> dict:
    def corrupt_value(value: object) -> object:
        return random.choice(NOT_FINITE) if isinstance(value, float) else None

    return {
        k: corrupt_value(v) if k not in protected_cols and random.random() < rate else v
        for k, v in row.items()
    }


def flights(random: Random) -> list[dict]:
    rows = []
    for i in range(900):
        day_offset = random.choice(
            [0, 0, 0, 1, -10, -69, 22, 113, 296, random.randrange(40)]
        )
        departure = START + timedelta(
            days=day_offset, minutes=15 * random.randrange(24)
        )
        delay = random.choice(
            [-15.0, 0.0, 0.0, 30.0, round(random.expovariate(1 / 90) - 20, 1)]
        )
        row = {
            "flight_id": 5_000_000_000 + i,
            "flight_date": departure.date(),
            "carrier": random.choice(CARRIERS),
            "flight_num": str(random.randrange(5)),
            "tail_num": random.choice(["HOT", f"T{i % 30}", f"T{i % 30}"]),
            "origin": random.choice(AIRPORTS),
            "dest": random.choice(AIRPORTS),
            "sched_dep": departure
            + timedelta(microseconds=random.choice([0, 0, 0, 1])),
            "sched_arr": departure
            + timedelta(minutes=random.choice([-180, -60, -45, 30, 90])),
            "dep_delay": delay,
            "arr_delay": delay + random.choice([0, random.randrange(-25, 25)]),
            "distance": random.choice(
                [0.0, 250.0, 250.0, float(random.randrange(100, 2000))]
            ),
            "cancelled": random.random() < 0.05,
        }
        rows.append(_corrupt_row(random, row, "flight_id"))
    constant_delay_row = {
        **rows[0],
        "carrier": "ONE",
        "origin": "A",
        "dest": "B-AAA",
        "arr_delay": 0.1,
    }
    rows += [{**constant_delay_row, "flight_id": -i} for i in range(7)]
    return [*rows, {"flight_id": 1}, *rows[:20], *[rows[5]] * 450]


def flight_updates(random: Random) -> list[dict]:
    values_by_column = {
        "flight_date": [date(2023, 12, 31), date(2024, 3, 10), date(2024, 7, 1)],
        "carrier": CARRIERS,
        "origin": AIRPORTS,
        "dest": AIRPORTS,
        "tail_num": ["HOT", ""],
        "dep_delay": [0.0, math.nan],
        "arr_delay": [0.0, 30.0, math.nan, math.inf],
    }
    rows = [
        {
            "update_id": i,
            "flight_id": random.choice(
                [5_000_000_005, 1, 5_000_000_000 + random.randrange(1100)]
            ),
            "issued_at": START + timedelta(hours=random.randrange(3)),
            **{
                name: random.choice(values)
                for name, values in values_by_column.items()
                if random.random() < 0.3
            },
        }
        for i in range(200)
    ]
    return rows + rows[:10]


def flight_lines(_: Random) -> list[dict]:
    csv_lines = [
        "FlightDate,Carrier,FlightNum,Origin,Dest,DepDelay,ArrDelay,Distance",
        "",
        " ",
        "2025-01-02,C0,1,QXH,AAA,5,-3.5,250",
        "2025-01-02,C0,1,QXH,AAA,5,-3.5,250",
        "2025-01-03,C0,,QXH,BBB,45,50,.5e3",
        '"2025-01-02"," C0 ","a,""b""","QXH","É","","",""',
        "1499-12-31,B1,#2,\\N,null,,,",
        "2025-01-02,C0,1,QXH,AAA,5,3",
        "2025-01-02,C0,1,QXH,AAA,5,3,250,",
        '2025-01-02,C0,1,QXH,AAA,5,3,"25',
        "2025-01-02,,1,QXH,AAA,5,3,250",
        f"2025-01-02,C0,{'9' * 30_000},QXH,AAA,5,3,250",
        *(
            f"{day},C0,1,QXH,AAA,5,3,250"
            for day in ["2025-02-29", "2025-1-2", "02/01/2025", ""]
        ),
        *(
            f"2025-01-02,C0,1,QXH,AAA,{n},3,250"
            for n in ["NaN", "inf", "1e999", "5d", " 5", "--"]
        ),
    ]
    valid_record = {
        "FlightDate": "2025-01-04",
        "Carrier": "B1",
        "Origin": "AAA",
        "Dest": "QXH",
    }
    overrides = [
        {"DepDelay": -20, "ArrDelay": -25.0, "Distance": 250, "TailNum": {"a": [1]}},
        *({"DepDelay": value} for value in [None, "", "5", True, [5]]),
        *({"Carrier": value} for value in [None, "", 7, {}]),
        {"FlightNum": 12},
    ]
    valid_json = json.dumps(valid_record)
    json_lines = [json.dumps(valid_record | override) for override in overrides]
    json_lines += [
        valid_json[:-1],
        valid_json + "x",
        valid_json * 2,
        f"[{valid_json}]",
        valid_json.lower(),
        "null",
        csv_lines[3],
    ]
    lines_by_file = {
        "2025/a b+.csv": [*csv_lines, valid_json],
        "2025/01/b.jsonl": json_lines,
        "c.csv.tmp": csv_lines,
        "d.CSV": csv_lines,
    }
    line_ids = itertools.count()
    return [
        {"line_id": next(line_ids), "file_name": file_name, "line": line}
        for file_name, lines in lines_by_file.items()
        for line in lines
    ]


def route_distances(random: Random) -> list[dict]:
    rows = [
        {"origin": origin, "dest": dest, "distance": random.choice([250.0, 900.0])}
        for origin, dest in itertools.product([*AIRPORTS[:-2], "NEW"], repeat=2)
    ]
    return [_corrupt_row(random, row, rate=0.1) for row in rows]


def prediction_requests(random: Random) -> list[dict]:
    def make_request() -> dict:
        return {
            "RequestId": random.choice(
                ["hot", f"r{random.randrange(99)}", f"r{random.randrange(99)}"]
            ),
            "FlightDate": random.choice(["2024-03-10", "2024-03-11", "2024-02-29"]),
            "Carrier": random.choice([*CARRIERS, "??"]),
            "Origin": random.choice([*AIRPORTS, "NEW"]),
            "Dest": random.choice(AIRPORTS),
            "DepDelay": random.choice([-15, -3.5, 0, 45, 1e2]),
        }

    overrides = [
        *({"DepDelay": value} for value in [None, "5", True, [5], {}]),
        *(
            {"FlightDate": day}
            for day in ["2023-02-29", "2024-3-1", "2024-03-10\n", 20240310]
        ),
        *({"Origin": value} for value in [None, 5]),
        {
            "Client": {"App": "web", "Screen": {"Size": [1], "Dark": False}},
            "Client.App": "x",
        },
    ]
    valid_json = json.dumps(make_request())
    payloads = [
        json.dumps(make_request() | override) for override in [*overrides, *[{}] * 200]
    ]
    payloads += [
        None,
        "",
        "null",
        "{}",
        "[]",
        valid_json[:-1],
        valid_json + " x",
        f"[{valid_json}]",
        f" {valid_json} ",
    ]
    payloads += [valid_json.replace('"', "'"), valid_json.lower(), *[valid_json] * 100]
    return [
        {
            "message_id": i,
            "received_at": START
            + timedelta(days=random.choice([0, 0, -17]), minutes=7.5 * (i % 50)),
            "payload": payload,
        }
        for i, payload in enumerate(payloads)
    ]


def _random_timestamps(random: Random, event_time_col: str) -> dict:
    event_time = START + timedelta(
        seconds=random.randrange(240), microseconds=random.choice([0, 0, 1500])
    )
    lag = random.choice([0, 0, 1, 1, 3, 9.999999, 10, 45, -5])
    return {
        event_time_col: event_time,
        "received_at": event_time + timedelta(seconds=lag),
    }


def page_views(random: Random) -> list[dict]:
    rows = [
        {
            "view_id": i,
            **_random_timestamps(random, "viewed_at"),
            "url": random.choice(["/", "/", "/", "/a", "/a", f"/é{i % 40}"]),
            "status": random.choice([200, 200, 404]),
            "zip_code": random.choice([1, 1, 2]),
            "user_id": random.choice([*USERS, *[1000 + i % 50] * 3]),
            "new_layout": i % 2 == 0,
            "load_ms": random.gauss(300 + 12 * (i % 2), 50),
        }
        for i in range(600)
    ]
    return [_corrupt_row(random, row, "view_id", "received_at") for row in rows]


def session_events(random: Random) -> list[dict]:
    rows = [
        {
            **_random_timestamps(random, "event_time"),
            "user_id": random.choice(USERS),
            "event_type": random.choice(
                ["NEW_EVENT"] * 4 + ["CLOSE_SESSION"] * 2 + ["new_event"]
            ),
        }
        for _ in range(600)
    ]
    timestamps = (START + timedelta(seconds=second) for second in range(0, 200, 4))
    continuous_session = [
        {"event_time": ts, "received_at": ts, "user_id": 5, "event_type": "NEW_EVENT"}
        for ts in timestamps
    ]
    rows = [
        _corrupt_row(random, row, "received_at") for row in rows + rows[:60]
    ] + continuous_session
    return [{"session_event_id": i, **row} for i, row in enumerate(rows)]


def access_log(random: Random) -> list[dict]:
    def make_log_line() -> str:
        field_choices = [
            [
                "10.0.15.255",
                "10.0.15.255",
                "10.0.16.0",
                "010.0.016.00",
                "10.0.0.256",
                "1.2.3",
                "::1",
            ],
            ["-"],
            ['"-"', '"ana"', '"ana"', "-"],
            ["[10/Mar/2024:02:30:00", "[29/Feb/2024:23:59:59", "[30/Feb/2024:10:00:00"],
            ["+0530]", "-0500]"],
            ['"GET /weather HTTP/1.1"', '"GET /"The" 200 é"', '""'],
            ["200", "404", "20"],
            ["-", "17", "5000000000", "1" * 19],
            ['"-" "agent"', '"-" "agent" more', '"-" "cut'],
        ]
        return " ".join(map(random.choice, field_choices))

    lines = ["", "the the", *(make_log_line() for _ in range(400))]
    return [
        {
            "log_id": i,
            "server_name": f"web{i % 4}",
            "line": line,
            **_random_timestamps(random, "at"),
        }
        for i, line in enumerate(lines)
    ]


def travelers(random: Random) -> list[dict]:
    names = [None, "", " \t", "ana  MARÍA-luz", "élan vital", "Bo"]
    birth_dates = [
        None,
        date(1970, 1, 1),
        date(1970, 1, 1),
        date(1955, 5, 5),
        date(2001, 2, 3),
    ]
    return [
        {
            "user_id": user_id,
            "handle": random.choice(["ana_07", "bo"]),
            "full_name": "Hub" if user_id == 42 else random.choice(names),
            "birth_date": (
                date(1990, 1, 1) if user_id == 42 else random.choice(birth_dates)
            ),
            "watched": user_id == 42 or random.choice([True, False, None]),
        }
        for user_id in [*range(2, 70), 3_000_000_001, 3_000_000_002]
    ]


def followers(random: Random) -> list[dict]:
    edges = [
        (random.randrange(50), random.choice([42, i % 50, i % 9])) for i in range(200)
    ]
    edges += [(42, dst) for dst in range(0, 50, 2)]
    edges += [
        *itertools.pairwise([65, *range(200, 230), -3]),
        (60, 61),
        (61, 60),
        (62, 62),
    ]
    weights = [0.0, 0.25, 1.0, 1.0, 2.5, 20.0, -1.0]
    rows = [
        {"src": a, "dst": b, "weight": random.choice(weights)}
        for a, b in edges + edges[:30]
    ]
    return [_corrupt_row(random, row, "src", "dst", rate=0.1) for row in rows]


def _text(random: Random) -> str | None:
    separators = [" "] * 6 + ["  ", "\t", "\n", " ", "\r\n"]
    text = "".join(
        random.choice(WORDS) + random.choice(separators)
        for _ in range(random.randrange(14))
    )
    return random.choice([None, "the good gate", text, text, text.strip()])


def reviews(random: Random) -> list[dict]:
    rows = [
        {
            "review_id": i,
            "received_at": _random_timestamps(random, "at")["received_at"],
            "rated_at": START - timedelta(days=random.randrange(2)),
            "user_id": random.choice([42, i % 40, i % 40]),
            "airport": random.choice([*AIRPORTS, *"KLMNOPQR"]),
            "rating": random.choice([1.0, 2.5, 3.0, 5.0]),
            "body": _text(random),
        }
        for i in range(300)
    ]
    rows = [_corrupt_row(random, row, "review_id", "received_at") for row in rows]
    return rows + rows[:25]


def lexicon(_: Random) -> list[dict]:
    weights = {
        "good": 2,
        "great": 2,
        "bad": -2,
        "awful": -5,
        "café": 1,
        "queue": 0,
        "a b": 5,
    }
    return [{"word": word, "weight": weight} for word, weight in weights.items()]


def documents(random: Random) -> list[dict]:
    return [{"doc_id": i, "text": _text(random)} for i in range(60)]


def embeddings(random: Random) -> list[dict]:
    vectors = [[random.gauss(i % 3, 1) for _ in range(64)] for i in range(90)]
    labelled_vectors = [(vector, i % 3) for i, vector in enumerate(vectors)]
    labelled_vectors += [(vectors[0], 0)] * 45 + [([0.0] * 64, 9), (vectors[1], None)]
    labelled_vectors += [
        (None, 1),
        ([], 1),
        ([1.0] * 63, 1),
        *(([1.0] * 63 + [x], 1) for x in NOT_FINITE),
    ]
    return [
        {"vec_id": i, "embedding": vector, "label": label}
        for i, (vector, label) in enumerate(labelled_vectors)
    ]
