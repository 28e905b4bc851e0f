"""Declared schemas and table rules of the operational extract and the warehouse.

Parquet and the session catalog do not enforce keys, NOT NULL or VARCHAR
limits, so the rules are data here and the quality operators check them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

DEC = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


NEIGHBORHOODS = _schema(
    ("neighborhood_id", T.LongType()),
    ("neighborhood_name", T.StringType()),
    ("district", T.StringType()),
)
SUBSCRIBERS = _schema(
    ("subscriber_id", T.LongType()),
    ("full_name", T.StringType()),
    ("address", T.StringType()),
    ("neighborhood_id", T.LongType()),
    ("tariff", T.StringType()),
    ("subscribed_on", T.DateType()),
    ("phone", T.StringType()),
)
METERS = _schema(
    ("meter_id", T.LongType()),
    ("subscriber_id", T.LongType()),
    ("meter_type", T.StringType()),
    ("installed_on", T.DateType()),
)
READINGS = _schema(
    ("reading_id", T.LongType()),
    ("meter_id", T.LongType()),
    ("read_on", T.DateType()),
    ("register_value", DEC),
    ("consumption", DEC),
)
FAULTS = _schema(
    ("fault_id", T.LongType()),
    ("neighborhood_id", T.LongType()),
    ("fault_type", T.StringType()),
    ("started_at", T.TimestampNTZType()),
    ("ended_at", T.TimestampNTZType()),
    ("status", T.StringType()),
    ("description", T.StringType()),
)

DIM_DATE = _schema(
    ("date_id", T.LongType()),
    ("date", T.DateType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("month_name", T.StringType()),
    ("quarter", T.IntegerType()),
    ("season", T.StringType()),
)
DIM_NEIGHBORHOOD = NEIGHBORHOODS
DIM_SUBSCRIBER = _schema(
    ("subscriber_id", T.LongType()),
    ("full_name", T.StringType()),
    ("tariff", T.StringType()),
    ("neighborhood_id", T.LongType()),
    ("subscription_year", T.IntegerType()),
)
FACT_CONSUMPTION = _schema(
    ("fact_id", T.LongType()),
    ("reading_id", T.LongType()),
    ("date_id", T.LongType()),
    ("subscriber_id", T.LongType()),
    ("neighborhood_id", T.LongType()),
    ("consumption", DEC),
)
FACT_FAULT = _schema(
    ("fact_id", T.LongType()),
    ("fault_id", T.LongType()),
    ("date_id", T.LongType()),
    ("neighborhood_id", T.LongType()),
    ("fault_type", T.StringType()),
    ("duration_hours", DEC),
)
ANOMALIES = _schema(
    ("anomaly_id", T.LongType()),
    ("reading_id", T.LongType()),
    ("subscriber_id", T.LongType()),
    ("neighborhood_id", T.LongType()),
    ("date_id", T.LongType()),
    ("consumption", DEC),
    ("subscriber_mean", DEC),
    ("subscriber_std", DEC),
    ("z_score", DEC),
    ("anomaly_type", T.StringType()),
    ("detected_at", T.TimestampNTZType()),
)


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableRule:
    """What a stored table declares: key, NOT NULL columns, text limits, references."""

    name: str
    schema: T.StructType
    key: str
    not_null: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    defaults: dict[str, object] = field(default_factory=dict)


OPERATIONAL_RULES: dict[str, TableRule] = {
    "neighborhoods": TableRule(
        "neighborhoods", NEIGHBORHOODS, "neighborhood_id",
        ("neighborhood_id", "neighborhood_name", "district"),
        {"neighborhood_name": 100, "district": 100},
    ),
    "subscribers": TableRule(
        "subscribers", SUBSCRIBERS, "subscriber_id",
        ("subscriber_id", "full_name", "neighborhood_id", "tariff", "subscribed_on"),
        {"full_name": 150, "address": 255, "tariff": 50, "phone": 50},
        (ForeignKey("neighborhood_id", "neighborhoods", "neighborhood_id"),),
    ),
    "meters": TableRule(
        "meters", METERS, "meter_id",
        ("meter_id", "subscriber_id", "installed_on"),
        {"meter_type": 50},
        (ForeignKey("subscriber_id", "subscribers", "subscriber_id"),),
    ),
    "readings": TableRule(
        "readings", READINGS, "reading_id",
        ("reading_id", "meter_id", "read_on", "register_value"),
        {},
        (ForeignKey("meter_id", "meters", "meter_id"),),
    ),
    "faults": TableRule(
        "faults", FAULTS, "fault_id",
        ("fault_id", "neighborhood_id", "started_at"),
        {"fault_type": 100, "status": 30},
        (ForeignKey("neighborhood_id", "neighborhoods", "neighborhood_id"),),
        {"status": "Açık"},
    ),
}

OPERATIONAL_TABLES = tuple(OPERATIONAL_RULES)

# Columns the warehouse requires to be filled, including the consumption that facts need.
WAREHOUSE_REQUIRED = {
    "neighborhoods": ("neighborhood_id", "neighborhood_name", "district"),
    "subscribers": ("subscriber_id", "full_name", "neighborhood_id", "tariff", "subscribed_on"),
    "meters": ("meter_id", "subscriber_id", "installed_on"),
    "readings": ("reading_id", "meter_id", "read_on", "register_value", "consumption"),
    "faults": ("fault_id", "neighborhood_id", "started_at"),
}
