"""In-memory reference implementations of the jobs, used to verify the distributed results."""

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

EPOCH = datetime(1970, 1, 1)
RECORD_TYPE_BY_TOPIC = {
    "bikes-locations": "location",
    "bike-request": "request",
    "bike-requested": "match",
}
NO_BIKE_RESULT = {"status": "no_bike"} | dict.fromkeys(
    ["bike_id", "bike_lat", "bike_lon", "distance", "waited_batches"]
)


class RawJsonNumber(str):
    """The original text of an unquoted JSON number."""


class JsonObjectPairs(list):
    """A JSON object stored as key-value pairs to preserve duplicate keys."""


def _reject_json_constant(word):
    raise ValueError(word)


def parse_json(text):
    try:
        return json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=_reject_json_constant,
            object_pairs_hook=JsonObjectPairs,
        )
    except (ValueError, TypeError):
        return None


def bike_id(value):
    if (
        isinstance(value, str)
        and re.fullmatch("[0-9]+", value.strip(" "))
        and int(value) < 2**63
    ):
        return int(value)
    return None


def user_id(value):
    if isinstance(value, RawJsonNumber):
        return str(value) if value.isdigit() else None
    return value if isinstance(value, str) and value.strip(" ") else None


def number(value):
    pattern = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    return (
        float(value)
        if isinstance(value, str) and re.fullmatch(pattern, value.strip(" "))
        else None
    )


def pair(value):
    return (
        (number(value[0]), number(value[1]))
        if type(value) is list and len(value) > 1
        else (None, None)
    )


def is_valid_coordinate(lat, lon) -> bool:
    return lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180


def decode(document, record_type: str) -> dict:
    if not isinstance(document, JsonObjectPairs):
        return {"record": record_type, "reason": "malformed"}
    fields = defaultdict(lambda: None, document)
    if record_type == "location":
        ids, (lat, lon) = {"bike_id": bike_id(fields["id"])}, pair(
            [fields["latitude"], fields["longitude"]]
        )
    elif record_type == "request":
        ids, (lat, lon) = {"user_id": user_id(fields["id"])}, pair(fields["coordinate"])
    else:
        ids = {
            "user_id": user_id(fields["user_id"]),
            "bike_id": bike_id(fields["bike_id"]),
        }
        lat, lon = pair(fields["bike_coordinate"])
    matched_at = None
    if (
        isinstance(fields["timestamp"], RawJsonNumber)
        and 0 <= float(fields["timestamp"]) <= 4102444800
    ):
        millis = (Decimal(fields["timestamp"]) * 1000).to_integral_value(ROUND_HALF_UP)
        matched_at = EPOCH + timedelta(milliseconds=int(millis))
    error_flags = {
        "bad_id": None in ids.values(),
        "bad_position": None in (lat, lon),
        "out_of_range": not is_valid_coordinate(lat, lon),
    }
    reason = next((name for name, failed in error_flags.items() if failed), None)
    return ids | {
        "record": record_type,
        "lat": lat,
        "lon": lon,
        "matched_at": matched_at,
        "reason": reason,
    }


def filter_valid_records(records: list[dict], record_type: str) -> list[dict]:
    return [
        row for row in records if row["record"] == record_type and row["reason"] is None
    ]


def once(rows: list[dict], *dedup_keys: str) -> list[dict]:
    return list(
        {
            tuple(row[column] for column in dedup_keys or ["seq"]): row for row in rows
        }.values()
    )


def get_valid_rows(dataset, table_name: str, id_column: str) -> list[dict]:
    return [
        row
        for row in once(dataset.table(table_name))
        if row[id_column] is not None and is_valid_coordinate(row["lat"], row["lon"])
    ]


def decode_topic_records(dataset) -> list[dict]:
    messages = once(
        dataset.table("topic_messages"), "topic", "partition_no", "offset_no"
    )
    messages.sort(
        key=lambda row: (
            row["ts"],
            row["topic"] == "bike-requested",
            row["partition_no"],
            row["offset_no"],
        )
    )
    supported_messages = (
        row for row in messages if row["topic"] in RECORD_TYPE_BY_TOPIC
    )
    return [
        row | decode(parse_json(row["payload"]), RECORD_TYPE_BY_TOPIC[row["topic"]])
        for row in supported_messages
    ]


def presses(dataset) -> list[dict]:
    topic_by_kind = {"bike_request": "bike-request", "bike_return": "bikes-locations"}
    validated_messages = []
    for row in once(dataset.table("ui_messages")):
        if topic := topic_by_kind.get(row["kind"]):
            record = decode(parse_json(row["payload"]), RECORD_TYPE_BY_TOPIC[topic])
            status = (
                "invalid"
                if record["reason"]
                else "no_bike_held" if record.get("bike_id") == 0 else "published"
            )
            validated_messages.append(
                row | {"topic": topic, "status": status, "decoded": record}
            )
    return validated_messages


def decode_feed_records(dataset) -> list[dict]:
    records = []
    for file in dataset.table("feed_files"):
        document = parse_json(file["body"])
        record_type = {"locations": "location", "requests": "request"}.get(file["feed"])
        entries = (
            dict(document).get("bike-location")
            if record_type and isinstance(document, JsonObjectPairs)
            else None
        )
        for record_no, entry in enumerate(entries if type(entries) is list else []):
            sent_ts = file["ts"] + timedelta(seconds=5 * record_no)
            records.append(
                {"file_id": file["file_id"], "record_no": record_no, "ts": sent_ts}
                | decode(entry, record_type)
            )
    return records


def get_saved_inventory(dataset) -> dict[int, dict]:
    bikes = {}
    for file in sorted(
        dataset.table("inventory_files"), key=lambda file: (file["ts"], file["file_id"])
    ):
        document = parse_json(file["body"])
        for key, value in document if isinstance(document, JsonObjectPairs) else []:
            lat, lon = pair(value)
            bikes[bike_id(key)] = {
                "lat": lat,
                "lon": lon,
                "file_id": file["file_id"],
                "saved_ts": file["ts"],
            }
    valid_bikes = {
        bike: row
        for bike, row in bikes.items()
        if bike is not None and is_valid_coordinate(row["lat"], row["lon"])
    }
    return {bike: row | {"bike_id": bike} for bike, row in valid_bikes.items()}


def batch_of(ts: datetime) -> int:
    return (ts - EPOCH) // timedelta(seconds=5)


def region_of(row: dict) -> tuple[int, int]:
    return math.floor(row["lat"]), math.floor(row["lon"])


def degrees(row: dict, lat, lon):
    return np.sqrt(
        (lat - row["lat"]) * (lat - row["lat"])
        + (lon - row["lon"]) * (lon - row["lon"])
    )


def metres(row: dict, lat, lon):
    sin_half_dlat = np.sin(np.radians(lat - row["lat"]) / 2)
    sin_half_dlon = np.sin(np.radians(lon - row["lon"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + np.cos(np.radians(row["lat"]))
        * np.cos(np.radians(lat))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


class FleetState:
    """Track the location and availability of each bike."""

    def __init__(self, bike_ids):
        self.ids = sorted(set(bike_ids))
        self._index = {bike: index for index, bike in enumerate(self.ids)}
        self.lat, self.lon = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        self.free = np.zeros(len(self.ids), dtype=bool)

    def put(self, row: dict, is_free: bool = True) -> None:
        index = self._index[row["bike_id"]]
        self.lat[index], self.lon[index], self.free[index] = (
            row["lat"],
            row["lon"],
            is_free,
        )

    def distances(
        self, request: dict, measure=degrees, reach=math.inf, by_region=False
    ) -> np.ndarray:
        """Return the distance from the request to each bike in ID order, with infinity for ineligible bikes."""
        distance = measure(request, self.lat, self.lon)
        eligible = self.free & (distance <= reach)
        if by_region:
            eligible &= (np.floor(self.lat) == region_of(request)[0]) & (
                np.floor(self.lon) == region_of(request)[1]
            )
        return np.where(eligible, distance, np.inf)

    def take_nearest(self, request: dict, **distance_options) -> dict | None:
        distance = self.distances(request, **distance_options)
        if not np.isfinite(distance).any():
            return None
        index = distance.argmin()
        self.free[index] = False
        match_fields = {
            "bike_lat": self.lat[index],
            "bike_lon": self.lon[index],
            "distance": distance[index],
        }
        return {"status": "matched", "bike_id": self.ids[index]} | match_fields

    def bikes(self) -> list[dict]:
        rows = zip(self.ids, self.lat, self.lon, self.free.tolist())
        return [dict(zip(["bike_id", "lat", "lon", "is_free"], bike)) for bike in rows]


def match(
    locations,
    requests,
    order=("ts", "seq"),
    saved_inventory=(),
    tick=batch_of,
    patience=0,
    **distance_options,
):
    """Run the matcher batch by batch and return each request with its match result, plus the final fleet state."""
    fleet = FleetState(row["bike_id"] for row in [*saved_inventory, *locations])
    for row in saved_inventory:
        fleet.put(row)
    batches = defaultdict(lambda: ([], []))
    for stream_index, rows in enumerate([locations, requests]):
        for row in sorted(rows, key=lambda row: [row[column] for column in order]):
            batches[tick(row["ts"])][stream_index].append(row)
    results, queue = [], []
    for batch_id, (batch_locations, batch_requests) in sorted(batches.items()):
        for row in batch_locations:
            fleet.put(row)
        new_requests = [
            row | NO_BIKE_RESULT | {"batch_id": batch_id} for row in batch_requests
        ]
        results += new_requests
        unmatched_requests = (row for row in queue if row["bike_id"] is None)
        queue = [
            row
            for row in unmatched_requests
            if patience and batch_id - row["batch_id"] <= patience
        ] + new_requests
        for row in queue:
            if match_result := fleet.take_nearest(row, **distance_options):
                row.update(match_result, waited_batches=batch_id - row["batch_id"])
    return results, fleet


def replay_fleet_states(dataset, timestamps):
    """Yield each timestamp in ascending order with the fleet state after all locations and match notices up to it."""
    event_tables = [("bike_locations", True), ("match_notices", False)]
    events = [
        (row, is_free)
        for table_name, is_free in event_tables
        for row in get_valid_rows(dataset, table_name, "bike_id")
    ]
    events.sort(
        key=lambda event: (event[0]["ts"], not event[1], event[0]["seq"]), reverse=True
    )
    fleet = FleetState(row["bike_id"] for row, _ in events)
    for as_of_ts in sorted(set(timestamps)):
        while events and events[-1][0]["ts"] <= as_of_ts:
            fleet.put(*events.pop())
        yield as_of_ts, fleet


def min_assignment_cost(cost: np.ndarray) -> float:
    """Return the minimum cost of assigning every row (or every column, if fewer), using Bellman-Ford augmenting paths."""
    cost = cost if cost.shape[0] <= cost.shape[1] else cost.T
    assigned_row = np.full(cost.shape[1], -1)
    for row in range(cost.shape[0]):
        path_cost = cost[row].copy()
        predecessor = np.full(cost.shape[1], -1)
        changed = True
        while changed:
            changed = False
            for column in np.flatnonzero(assigned_row >= 0):
                candidate_cost = (
                    path_cost[column]
                    - cost[assigned_row[column], column]
                    + cost[assigned_row[column]]
                )
                if (improved := candidate_cost < path_cost - 1e-12).any():
                    path_cost[improved], predecessor[improved], changed = (
                        candidate_cost[improved],
                        column,
                        True,
                    )
        column = np.where(assigned_row < 0, path_cost, np.inf).argmin()
        while predecessor[column] >= 0:
            assigned_row[column], column = (
                assigned_row[predecessor[column]],
                predecessor[column],
            )
        assigned_row[column] = row
    return sum(cost[row, column] for column, row in enumerate(assigned_row) if row >= 0)


def group_by(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups
