"""Small edge-case tables: tied times and positions, hot keys, boundary values, nulls, duplicates and malformed JSON.

All users, chat messages and corrupted payloads are synthetic test data.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.support import at

# Bursts of activity, in seconds from the start: exactly 2, 24 and 48 hours apart, across midnight, and inside the
# European daylight saving time gap on 30 March 2025.
_BURST_STARTS_S = [0, 300, 600, 900, 7_200, 86_390, 86_400, 172_800, 259_200 + 8_990]
_OFFSETS_S = [0, 0, 0, 0.000001, 1, 2.5, 4.999999, 5, 5, 7, 10, 12, 16, 60, 65, 300]
_USERS = [
    *(f"user-{number}" for number in range(14)),
    "User-1",
    "user-1 ",
    "é",
    "é",
    "￿",
    "😀",
    'a"\\\n',
    "17",
]
_BIKES = [*range(24), 2**53 + 1, 2**63 - 1]
_ROOMS = ["a", "A", "b", "c", "d", "user-1", "", None]
_EXTREME_POSITIONS = [
    (0.0, 0.0),
    (0.001, 44.0),
    (90.0, 180.0),
    (-90.0, -180.0),
    (10.0, 179.999),
    (10.0, -179.999),
]
_INVALID_POSITIONS = [
    (None, 1.0),
    (1.0, None),
    (math.nan, 0.0),
    (0.0, math.inf),
    (90.5, 0.0),
    (0.0, -999.0),
]

_EDGE_CASE_IDS = [
    '"7"',
    '" 7 "',
    '"007"',
    "0",
    "-1",
    "1.0",
    "1.5",
    '"1.5"',
    "1e2",
    "true",
    '"true"',
    "null",
    '""',
    '"  "',
    '"\\t7"',
    '"7\\n"',
    '"٧"',
    '"~7"',
    "[7]",
    '{"id": 7}',
    "9223372036854775808",
    "9" * 45,
]
_EDGE_CASE_NUMBERS = [
    '"44.001"',
    '" 44.001 "',
    "4.4e1",
    '"4E1"',
    "90",
    "-0.0",
    "90.0000001",
    "181",
    "1e999",
    '"1e999"',
    '"NaN"',
    '"Infinity"',
    "NaN",
    '"44,5"',
    '"+44"',
    '".5"',
    '"44."',
    '"044"',
    '"44d"',
    '""',
    "null",
    "true",
    "[44]",
]
_EDGE_CASE_TIMESTAMPS = [
    "0",
    "-1",
    "4102444800",
    "4102444801",
    "1743033600.0004",
    "1743033600.9996",
    '"1743033600"',
    "null",
    "1e30",
]
_EDGE_CASE_TEXTS = [None, "", " ", "null", "[17, 4]", '"text"', "{}", "17"]


class _EdgeCaseGenerator(random.Random):
    def hot(self, values: list):
        """Simulate a hot key: return the first value a third of the time, otherwise a random one."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def rarely(self, edge_cases: list, default):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def time(self) -> datetime:
        return at(self.choice(_BURST_STARTS_S) + self.choice(_OFFSETS_S))

    def place(self) -> tuple[float, float]:
        step = self.choice([0.0005, 0.001, 0.005])
        return self.rarely(
            _EXTREME_POSITIONS,
            (44 + step * self.randint(-2, 2), step * self.randint(-2, 2)),
        )

    def log(self, count: int, make_fields) -> list[dict]:
        rows = [
            {"seq": seq, "ts": self.time()}
            for seq in self.sample(range(10 * count), count)
        ]
        return self.redeliver([row | make_fields(row["ts"]) for row in rows])

    def redeliver(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 20
        return self.sample(rows, len(rows))

    def sighting(self, ts: datetime, riders: float) -> dict:
        lat, lon = self.rarely(_INVALID_POSITIONS, self.place())
        sent_ts = ts - timedelta(
            seconds=self.choice([0, 1, 600, 600.000001, 90_000, -5])
        )
        # Most bikes stop reporting early and stay idle.
        bike_ids = _BIKES if ts < at(90_000) else _BIKES[::3]
        return {
            "bike_id": self.rarely([None], self.hot([5, *bike_ids])),
            "user_id": self.hot([*_USERS, ""]) if self.random() < riders else None,
            "lat": lat,
            "lon": lon,
            "sent_ts": self.rarely(
                [None, datetime(1970, 1, 1), datetime(1969, 5, 1)], sent_ts
            ),
        }

    def presence(self, _: datetime) -> dict:
        edge_cases = [
            None,
            [],
            ["44"],
            [" 44.001", "0.001 ", "x"],
            ["NaN", "0"],
            ["44,5", "0"],
            ["91", "0"],
            [None, "0"],
            ["+44.", ".001"],
            ["44d", "0"],
            ["", ""],
        ]
        return {
            "user_id": self.hot(_USERS),
            "kind": self.choice(
                ["connect", "connect", "login", "login", "disconnect", "Login"]
            ),
            "user_name": self.choice([None, "", " Kim ", "Kim", "金"]),
            "avatar": self.choice([None, "male", "female"]),
            "coordinate": self.choice(
                [self.choice(edge_cases), *[list(map(str, self.place()))] * 2]
            ),
        }

    def room_event(self, _: datetime) -> dict:
        edge_cases = [
            *_EDGE_CASE_TEXTS,
            "[44,",
            "[44]",
            '["44", 0]',
            "[91, 0]",
            "[44, 0] x",
            '[44, 0], "to": [1, 1]',
            "[1, 2, {}]",
        ]
        return {
            "user_id": self.hot(_USERS),
            "kind": self.choice(
                ["create", "invite", "answer", "event", "event", "Create"]
            ),
            "room_id": self.rarely([f"own-{self.random()}"], self.hot(_ROOMS)),
            "target_id": self.rarely([None, "nobody"], self.hot(_USERS)),
            "status": self.choice([1, 1, 0, None]),
            "event_type": self.choice(
                ["travel", "travel", "travel", "bounds", "streetview", "travel ", None]
            ),
            "payload": self.choice(
                [self.choice(edge_cases), *[json.dumps(self.place())] * 2]
            ),
        }

    def chat(self, _: datetime) -> dict:
        return {
            "user_id": self.hot(_USERS),
            "room_id": self.hot(_ROOMS[::-1]),
            "user_name": self.choice([None, "", "Kim"]),
            "message": self.choice(
                [None, "", " hi ", "<b>two\nlines</b>", "🚲" * 3_000]
            ),
        }

    def numbers(self) -> list[str]:
        return [
            self.rarely(_EDGE_CASE_NUMBERS, str(degrees)) for degrees in self.place()
        ]

    def pair(self) -> str:
        edge_cases = [
            "[]",
            "[44]",
            "null",
            '"[44, 0]"',
            '{"0": 44, "1": 0}',
            '[44, 0, {"a": 1, "a": "x"}]',
        ]
        return self.rarely(edge_cases, f"[{', '.join(self.numbers())}]")

    def damaged(self, text: str) -> str | None:
        mutations = [
            text[:-3],
            text.replace('"', "'"),
            text.upper(),
            text + " x",
            text + "," + text,
            text[:-1] + ",}",
            f"[{text}]",
            f" {text}\n",
            text + ',{"end":1}]',
            json.dumps(text),
        ]
        return self.rarely([*_EDGE_CASE_TEXTS, *mutations], text)

    def record(self, topic: str) -> str:
        bike_id = self.rarely(_EDGE_CASE_IDS, str(self.hot(_BIKES[::-1])))
        user_id = self.rarely(_EDGE_CASE_IDS, json.dumps(self.hot(_USERS)))
        if topic == "bikes-locations":
            fields = list(
                zip(["id", "latitude", "longitude"], [bike_id, *self.numbers()])
            )
        elif topic == "bike-request":
            fields = [("id", user_id), ("coordinate", self.pair())]
        else:
            ts = self.choice([*_EDGE_CASE_TIMESTAMPS, *["1743033600.123"] * 5])
            fields = [
                ("user_id", user_id),
                ("bike_id", bike_id),
                ("bike_coordinate", self.pair()),
                ("timestamp", ts),
            ]
        extras = [
            ("id", "3"),
            ("id", "null"),
            ("end", "1"),
            ("debug", '{"id": 1, "id": "\\"}"}'),
            ("\\u0069d", "4"),
        ]
        fields += self.rarely([[extra] for extra in extras], [])
        return (
            "{"
            + ", ".join(
                f'"{name}": {value}' for name, value in self.sample(fields, len(fields))
            )
            + "}"
        )

    def topic_message(self, offset: int) -> dict:
        known_topics = [
            *["bikes-locations", "bike-request"] * 4,
            *["bike-requested"] * 3,
        ]
        topic = self.choice([*known_topics, "Bike-Request", "a/b=c", ""])
        payload = self.damaged(self.record(topic))
        metadata = {
            "topic": topic,
            "partition_no": offset % 2,
            "offset_no": offset // 2,
        }
        return metadata | {"ts": self.time(), "payload": payload}

    def press(self, _: datetime) -> dict:
        kind = self.choice(["bike_request", "bike_return", "bike_return", "ping"])
        payload = self.damaged(
            self.record("bike-request" if kind == "bike_request" else "bikes-locations")
        )
        return {"user_id": self.hot(_USERS), "kind": kind, "payload": payload}

    def feed_file(self, file_id: int) -> dict:
        feed, topic = self.choice(
            [("locations", "bikes-locations"), ("requests", "bike-request")]
        )
        records = [self.record(topic) for _ in range(self.randrange(9))]
        records = [
            self.rarely(["null", "7", json.dumps(record), f"[{record}]"], record)
            for record in records
        ]
        root_key = self.rarely(
            ['"records"', '"bike-location": 1, "bike-location"'], '"bike-location"'
        )
        body = self.damaged("{" + root_key + ": [\n" + ",\n".join(records) + "]}")
        return {
            "file_id": file_id,
            "ts": self.time(),
            "feed": self.rarely(["other"], feed),
            "body": body,
        }

    def inventory_file(self, file_id: int) -> dict:
        keys = [
            self.rarely([" 7", "07", "x", "", "-1"], self.choice([*_BIKES, 99]))
            for _ in range(self.randrange(9))
        ]
        body = self.damaged(
            "{" + ", ".join(f'"{key}": {self.pair()}' for key in keys) + "}"
        )
        return {"file_id": file_id, "ts": at(-3_600 * self.randint(1, 3)), "body": body}

    def arrivals(self, messages: list[dict]) -> list[dict]:
        """Add delivery numbers and arrival times: most within seconds, some minutes or a day late, a few a day early."""
        delivery_numbers = self.sample(range(10 * len(messages)), len(messages))
        lags = [0, 0, 0, 2.5, 5, 300, 86_400]
        return [
            row
            | {
                "delivery_no": delivery_no,
                "arrived_ts": row["ts"] + timedelta(seconds=lag),
            }
            for row, delivery_no in zip(messages, delivery_numbers)
            for lag in [self.rarely([-86_400, *lags], self.choice(lags))]
        ]

    def streets(self) -> dict[str, list[dict]]:
        """Generate a street grid with tied shortest paths, one-way and invalid edges, and isolated and remote nodes."""
        positions = [
            (44 + 0.002 * (n // 11 - 5), 0.002 * (n % 11 - 5)) for n in range(121)
        ]
        positions += [*_EXTREME_POSITIONS, (44.0, 0.0), *_INVALID_POSITIONS]
        ids = [*self.sample(range(-500, 500), len(positions)), 777, None]
        edges = [
            (n, m)
            for n in range(121)
            for m in (n + 1, n + 11)
            if m < 121 and (m % 11 or m == n + 11)
        ]
        edges = (
            self.sample(edges, 190)
            + self.sample(edges, 30)
            + [(0, 121), (121, 122), (122, 120), (125, 126)] * 2
        )
        edges += [(60, 60), *((61, n) for n in range(127, len(ids)))]
        segments = [
            dict(zip(["from_id", "to_id"], self.sample([ids[a], ids[b]], 2)))
            | {
                "segment_id": segment_id,
                "length_m": self.rarely(
                    [None, 0, -5, 1, 2**31 - 1], self.choice([200, 200, 400])
                ),
            }
            | {
                "walkable": self.rarely([False, None], True),
                "one_way": self.choice([True, False, False, False, None]),
            }
            for segment_id, (a, b) in zip(
                self.sample(range(-500, 500), len(edges)), edges
            )
        ]
        junctions = [
            {"junction_id": id_, "lat": lat, "lon": lon}
            for id_, (lat, lon) in zip(ids, positions)
        ]
        return {"street_junctions": junctions, "street_segments": segments}


def tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    rows_by_table = {
        "bike_locations": generator.log(
            450, lambda ts: generator.sighting(ts, riders=0.4)
        ),
        "bike_requests": generator.log(
            400, lambda ts: generator.sighting(ts, riders=0.95)
        ),
        "match_notices": generator.log(
            220, lambda ts: generator.sighting(ts, riders=0.9)
        ),
        "presence_events": generator.log(260, generator.presence),
        "room_events": generator.log(500, generator.room_event),
        "chat_messages": generator.log(200, generator.chat),
        "ui_messages": generator.log(200, generator.press),
        "topic_messages": generator.redeliver(
            [generator.topic_message(offset) for offset in range(-100, 1_400)]
        ),
        "feed_files": [generator.feed_file(file_id) for file_id in range(-2, 50)],
        "inventory_files": [generator.inventory_file(file_id) for file_id in range(20)],
    }
    return (
        rows_by_table
        | {"topic_arrivals": generator.arrivals(rows_by_table["topic_messages"])}
        | generator.streets()
    )
