"""Wire format: encoders and decoders for the JSON records on the three topics.

Decoders append the record's typed columns and a ``reason`` column, which is null for valid records:

=================  ====================================================================
``malformed``      the payload is null or not a strict JSON object
``bad_id``         a bike id or user id is missing or has an invalid format
``bad_position``   latitude or longitude is missing or not numeric
``out_of_range``   latitude is outside [-90, 90] or longitude is outside [-180, 180]
=================  ====================================================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalgrid.functions import clock, geo
from pedalgrid.functions import strict_json as js

LOCATION_TOPIC = "bikes-locations"
REQUEST_TOPIC = "bike-request"
RESULT_TOPIC = "bike-requested"

LOCATION = "location"
REQUEST = "request"
MATCH = "match"
RECORD_TYPE_BY_TOPIC = {
    LOCATION_TOPIC: LOCATION,
    REQUEST_TOPIC: REQUEST,
    RESULT_TOPIC: MATCH,
}

# JSON field names used by location, request and match records.
_FIELDS = [
    "id",
    "latitude",
    "longitude",
    "coordinate",
    "user_id",
    "bike_id",
    "bike_coordinate",
    "timestamp",
]
_YEAR_2100 = 4_102_444_800


def bike_id(value: Column) -> Column:
    """Parse a bike id: quoted or unquoted digits that fit in a bigint."""
    return js.digits_or_null(F.coalesce(F.trim(js.string(value)), value)).try_cast(
        "bigint"
    )


def user_id(value: Column) -> Column:
    """Parse a user id: either a connection id (any non-blank string) or an account number."""
    return F.when(F.trim(js.string(value)) != "", js.string(value)).otherwise(
        js.digits_or_null(value)
    )


def translate(column: str, mapping: dict[str, str]) -> Column:
    """Look up a column's value in a small dictionary, returning null for missing keys."""
    return F.try_element_at(
        F.create_map(*(F.lit(text) for pair in mapping.items() for text in pair)),
        F.col(column),
    )


def decode(messages: DataFrame, record_type: Column) -> DataFrame:
    """Decode each row's ``payload`` according to ``record_type``, dropping rows where the type is null.

    Adds ``record``, ``user_id``, ``bike_id``, ``lat``, ``lon``, ``matched_at`` and ``reason``.
    """
    parsed_df = js.with_json_fields(
        messages.withColumn("record", record_type).filter("record IS NOT NULL"),
        "payload",
        _FIELDS,
    )
    fields = {name: js.field(name) for name in _FIELDS}
    is_location, is_request, is_match = (
        F.col("record") == type_name for type_name in (LOCATION, REQUEST, MATCH)
    )

    coordinates = js.elements(
        F.when(is_request, fields["coordinate"]).otherwise(fields["bike_coordinate"])
    )
    extracted_df = js.with_expensive_columns(
        parsed_df,
        _user=F.when(is_request, fields["id"]).when(is_match, fields["user_id"]),
        _bike=F.when(is_location, fields["id"]).when(is_match, fields["bike_id"]),
        _position=F.when(
            is_location, F.array(fields["latitude"], fields["longitude"])
        ).otherwise(coordinates),
        _seconds=F.when(is_match, js.parse_unquoted_number(fields["timestamp"])),
    )
    rounded_micros = F.expr(
        "bigint(round(CAST(_seconds AS decimal(30, 15)) * 1000)) * 1000"
    )
    typed_df = js.with_expensive_columns(
        extracted_df,
        user_id=user_id(F.col("_user")),
        bike_id=bike_id(F.col("_bike")),
        lat=js.number(F.get("_position", 0)),
        lon=js.number(F.get("_position", 1)),
        matched_at=F.when(
            F.col("_seconds").between(0, _YEAR_2100), clock.from_micros(rounded_micros)
        ),
    )
    reason = (
        F.when(F.col("document").isNull(), "malformed")
        .when(
            (~is_location & F.col("user_id").isNull())
            | (~is_request & F.col("bike_id").isNull()),
            "bad_id",
        )
        .when(F.col("lat").isNull() | F.col("lon").isNull(), "bad_position")
        .when(~geo.is_valid_coordinate(), "out_of_range")
    )
    return typed_df.withColumn("reason", reason).drop(
        "document", "_user", "_bike", "_position", "_seconds"
    )


def decode_topics(
    messages: DataFrame, record_type_by_topic: dict[str, str] = RECORD_TYPE_BY_TOPIC
) -> DataFrame:
    """Decode messages from the given topics using each topic's record type."""
    return decode(
        messages.filter(F.col("topic").isin(*record_type_by_topic)),
        translate("topic", record_type_by_topic),
    )


def filter_valid_records(
    decoded_df: DataFrame, record_type: str | None = None
) -> DataFrame:
    """Return the valid records, optionally filtered to one ``record_type``."""
    valid_df = decoded_df.filter(F.col("reason").isNull())
    return (
        valid_df
        if record_type is None
        else valid_df.filter(F.col("record") == record_type)
    )


def invalid(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid records to quarantine."""
    return decoded_df.filter(F.col("reason").isNotNull())


def rejected_payload() -> Column:
    """Return the raw payload for invalid records, and null for valid ones, which don't need it downstream."""
    return F.when(F.col("reason").isNotNull(), F.col("payload"))


def location_message() -> Column:
    """Encode ``bike_id``, ``lat`` and ``lon`` as a JSON message for the location topic."""
    return F.to_json(
        F.struct(
            F.col("bike_id").alias("id"),
            F.col("lat").alias("latitude"),
            F.col("lon").alias("longitude"),
        )
    )


def request_message() -> Column:
    """Encode ``user_id``, ``lat`` and ``lon`` as a JSON message for the request topic."""
    return F.to_json(
        F.struct(
            F.col("user_id").alias("id"), F.array("lat", "lon").alias("coordinate")
        )
    )


def encode_match_message(lat: str = "bike_lat", lon: str = "bike_lon") -> Column:
    """Encode ``user_id``, ``bike_id``, the bike's position and ``ts`` as a JSON message for the result topic."""
    return F.to_json(
        F.struct(
            "user_id",
            F.col("bike_id").cast("string").alias("bike_id"),
            F.array(lat, lon).alias("bike_coordinate"),
            (clock.to_epoch_micros("ts").cast("decimal(20,0)") / clock.SECOND)
            .cast("decimal(18,6)")
            .alias("timestamp"),
        )
    )
