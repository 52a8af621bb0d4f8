"""Declared shape of the lodging database.

Every table of the database, plus the availability requests and the
reservation feed, is described once here: its columns and Spark types, the
maximum lengths of its text columns, its key column and the foreign keys
between tables.  Readers, integrity checks and streaming jobs all work from
these declarations so that a change of schema happens in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(8, 2)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str = "id"
    # Declared maximum length, in characters, of text columns.
    max_lengths: dict[str, int] = field(default_factory=dict)
    # Text columns that must hold a strict YYYY-MM-DD calendar date.
    date_texts: tuple[str, ...] = ()

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]


GUEST = TableSpec(
    "guest",
    (("id", T.LongType()), ("name", T.StringType()), ("email", T.StringType()),
     ("phone", T.StringType())),
    max_lengths={"name": 255, "email": 255, "phone": 20},
)
ROOM = TableSpec(
    "room",
    (("id", T.LongType()), ("room_number", T.IntegerType()), ("type", T.StringType()),
     ("price", MONEY)),
    max_lengths={"type": 50},
)
RESERVATION = TableSpec(
    "reservation",
    (("id", T.LongType()), ("customer_id", T.LongType()), ("room_id", T.LongType()),
     ("start_date", T.DateType()), ("end_date", T.DateType())),
)
HOTELFACILITY = TableSpec(
    "hotelfacility",
    (("id", T.LongType()), ("name", T.StringType())),
    max_lengths={"name": 255},
)
FACILITYRESERVATION = TableSpec(
    "facilityreservation",
    (("id", T.LongType()), ("reservation_id", T.LongType()), ("facility_id", T.LongType())),
)
RESERVATIONDETAIL = TableSpec(
    "reservationdetail",
    (("id", T.LongType()), ("facility_reservation_id", T.LongType()),
     ("hotel_facility_id", T.LongType())),
)
TRANSAKSI = TableSpec(
    "transaksi",
    (("id", T.LongType()), ("reservation_id", T.LongType()), ("facility_id", T.LongType()),
     ("room_price", MONEY)),
)
PAYMENT = TableSpec(
    "payment",
    (("id", T.LongType()), ("reservation_id", T.LongType()), ("amount", T.DecimalType(10, 2)),
     ("payment_date", T.TimestampType())),
)
ROOM_REQUEST = TableSpec(
    "room_request",
    (("request_id", T.LongType()), ("room", T.LongType()), ("start_date", T.DateType()),
     ("end_date", T.DateType())),
    key="request_id",
)
RESERVATION_FEED = TableSpec(
    "reservation_feed",
    (("event_id", T.LongType()), ("id", T.LongType()), ("customer_id", T.LongType()),
     ("room_id", T.LongType()), ("start_date", T.StringType()), ("end_date", T.StringType()),
     ("booked_at", T.TimestampType()), ("arrived_at", T.TimestampType())),
    key="event_id",
    date_texts=("start_date", "end_date"),
)

# The seven tables of the database, in load order (parents before children).
DATABASE_TABLES: tuple[TableSpec, ...] = (
    GUEST, ROOM, RESERVATION, HOTELFACILITY, FACILITYRESERVATION, RESERVATIONDETAIL, TRANSAKSI,
)

TABLES: dict[str, TableSpec] = {
    spec.name: spec for spec in DATABASE_TABLES + (PAYMENT, ROOM_REQUEST, RESERVATION_FEED)
}


@dataclass(frozen=True)
class ForeignKey:
    name: str
    child: str
    column: str
    parent: str


# The eight declared foreign keys: constraint name, child table, child column, parent table.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("fk_customer", "reservation", "customer_id", "guest"),
    ForeignKey("fk_room", "reservation", "room_id", "room"),
    ForeignKey("fk_reservation", "facilityreservation", "reservation_id", "reservation"),
    ForeignKey("fk_facility", "facilityreservation", "facility_id", "hotelfacility"),
    ForeignKey("fk_facility_reservation", "reservationdetail", "facility_reservation_id",
               "facilityreservation"),
    ForeignKey("fk_hotel_facility", "reservationdetail", "hotel_facility_id", "hotelfacility"),
    ForeignKey("fk_trans_reserv", "transaksi", "reservation_id", "reservation"),
    ForeignKey("fk_trans_facility", "transaksi", "facility_id", "hotelfacility"),
)

PAYMENT_SCHEMA = T.StructType([
    T.StructField("reservation_id", T.LongType(), True),
    T.StructField("amount", T.DecimalType(10, 2), True),
    T.StructField("payment_date", T.TimestampType(), True),
])
