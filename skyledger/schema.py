"""Declared schema of the booking data.

The raw export holds twelve tables; five of them carry their child rows as
nested lists (an airline's price lists, a passenger's credit accounts, a
booking's payments and cancellations, a leg's extra baggage, a traveller's
services, meals and tickets).  Everything that needs to know about a table -
loading, the normalised layout, audits and cascades - reads it from here, so
the declarations exist once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()


def dec(p: int, s: int) -> T.DecimalType:
    """Decimal type of precision ``p`` and scale ``s``."""
    return T.DecimalType(p, s)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _list(*fields: tuple[str, T.DataType]) -> T.ArrayType:
    return T.ArrayType(_struct(*fields), True)


# Raw tables exactly as the booking system exports them.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "age_category": _struct(("id", LONG), ("category_name", STR), ("min_age", INT), ("max_age", INT)),
    "cabin_class": _struct(("id", LONG), ("name", STR), ("description", STR)),
    "service": _struct(("id", LONG), ("name", STR), ("description", STR)),
    "airline": _struct(
        ("id", LONG),
        ("name", STR),
        ("country", STR),
        ("restrict_under12_travel_alone", BOOL),
        ("max_passengers_per_booking", INT),
        ("fares", _list(("id", LONG), ("class_id", LONG), ("price", dec(10, 2)),
                        ("carry_on_weight_limit", dec(5, 2)), ("checked_weight_limit", dec(5, 2)))),
        ("meals", _list(("id", LONG), ("name", STR), ("meal_type", STR), ("price", dec(10, 2)),
                        ("vegetarian", BOOL))),
        ("services", _list(("id", LONG), ("service_id", LONG), ("price", dec(10, 2)))),
        ("age_prices", _list(("id", LONG), ("category_id", LONG), ("price", dec(7, 2)))),
        ("baggage_options", _list(("id", LONG), ("baggage_limit", dec(5, 2)), ("price", dec(7, 2)))),
    ),
    "aircraft": _struct(
        ("id", LONG), ("airline_id", LONG), ("code", STR), ("total_seats", INT),
        ("first_class_seats", INT), ("business_class_seats", INT), ("economy_class_seats", INT),
    ),
    "city_code": _struct(("code", STR), ("city_name", STR), ("country", STR)),
    "flight": _struct(
        ("id", LONG), ("aircraft_id", LONG), ("flight_number", STR), ("departure_city_code", STR),
        ("arrival_city_code", STR), ("departure_date_time", TS), ("arrival_date_time", TS),
        ("duration", INT), ("available_seats", INT),
    ),
    "passenger": _struct(
        ("id", LONG), ("first_name", STR), ("last_name", STR), ("date_of_birth", DATE),
        ("passport_number", STR), ("email", STR), ("age_category_id", LONG),
        ("credit_accounts", _list(("id", LONG), ("balance", dec(12, 2)))),
    ),
    "reservation": _struct(
        ("id", LONG), ("reservation_date", TS), ("status", STR), ("trip_type", STR),
        ("reservation_made_by", LONG), ("number_of_passengers", INT),
        ("payments", _list(("id", LONG), ("amount", dec(10, 2)), ("payment_date", TS))),
        ("cancellations", _list(
            ("id", LONG), ("cancellation_date", TS),
            ("refunds", _list(("id", LONG), ("passenger_id", LONG), ("amount", dec(10, 2)),
                              ("expiration_date", DATE))),
        )),
    ),
    "reservation_flight": _struct(
        ("id", LONG), ("reservation_id", LONG), ("flight_id", LONG),
        ("baggage", _list(("id", LONG), ("additional_baggage_id", LONG))),
    ),
    "reservation_passenger": _struct(
        ("id", LONG), ("reservation_flight_id", LONG), ("passenger_id", LONG), ("class_id", LONG),
        ("travel_type", STR),
        ("services", _list(("id", LONG), ("service_id", LONG))),
        ("meals", _list(("id", LONG), ("meal_id", LONG))),
        ("tickets", _list(("id", LONG), ("check_in_status", BOOL), ("seat_number", STR))),
    ),
    "booking_request": _struct(
        ("request_id", LONG), ("kind", STR), ("reservation_id", LONG), ("reservation_flight_id", LONG),
        ("flight_id", LONG), ("amount", dec(10, 2)), ("old_status", STR), ("new_status", STR),
("requested_at", TS), ("received_at", TS),
    ),
    "new_booking": _struct(
        ("order_id", LONG), ("ordered_at", TS), ("trip_type", STR), ("booked_by", LONG), ("number_of_passengers", INT),
        ("legs", _list(("flight_id", LONG))),
        ("travellers", _list(("passenger_id", LONG), ("class_id", LONG), ("travel_type", STR))),
    ),
    "flight_change": _struct(
        ("change_id", LONG), ("operation", STR), ("flight_id", LONG), ("aircraft_id", LONG), ("flight_number", STR),
        ("departure_city_code", STR), ("arrival_city_code", STR), ("departure_date_time", TS),
        ("arrival_date_time", TS), ("duration", INT), ("available_seats", INT), ("changed_at", TS),
    ),
    "delete_request": _struct(
        ("request_id", LONG), ("airline_id", LONG), ("aircraft_id", LONG), ("flight_id", LONG), ("passenger_id", LONG), ("reservation_id", LONG),
    ),
    "passenger_key_change": _struct(("change_id", LONG), ("passenger_id", LONG), ("new_passenger_id", LONG)),
}

BOOKING_TABLES = [
    "age_category", "cabin_class", "service", "airline", "aircraft", "city_code", "flight",
    "passenger", "reservation", "reservation_flight", "reservation_passenger",
]
RAW_TABLES = BOOKING_TABLES + ["booking_request"]
# Deliveries that change the booking tables; an export may lack them.
DELIVERY_TABLES = ["new_booking", "flight_change", "delete_request", "passenger_key_change"]


@dataclass(frozen=True)
class Child:
    """A nested list stored inside a parent table, normalised into its own table."""

    name: str          # normalised table name
    parent: str        # table (or child table) holding the list
    list_field: str    # name of the list column in the parent
    parent_key: str    # column that carries the parent's id in the child table
    grandparent: str | None = None  # set when the parent is itself a nested list


CHILDREN: list[Child] = [
    Child("airline_class", "airline", "fares", "airline_id"),
    Child("airline_meal", "airline", "meals", "airline_id"),
    Child("airline_service", "airline", "services", "airline_id"),
    Child("airline_age_category", "airline", "age_prices", "airline_id"),
    Child("additional_checked_baggage", "airline", "baggage_options", "airline_id"),
    Child("credit_account", "passenger", "credit_accounts", "passenger_id"),
    Child("payment", "reservation", "payments", "reservation_id"),
    Child("cancellation", "reservation", "cancellations", "reservation_id"),
    Child("cancellation_refund", "cancellation", "refunds", "cancellation_id", grandparent="reservation"),
    Child("reservation_additional_baggage", "reservation_flight", "baggage", "reservation_flight_id"),
    Child("reservation_service", "reservation_passenger", "services", "reservation_passenger_id"),
    Child("reservation_meal", "reservation_passenger", "meals", "reservation_passenger_id"),
    Child("ticket", "reservation_passenger", "tickets", "reservation_passenger_id"),
]
CHILD_BY_NAME = {c.name: c for c in CHILDREN}

# Primary key of every table, raw and normalised.  city_code is keyed by its text code.
PRIMARY_KEYS: dict[str, str] = {name: "id" for name in BOOKING_TABLES}
PRIMARY_KEYS["city_code"] = "code"
PRIMARY_KEYS.update({c.name: "id" for c in CHILDREN})


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``table.column`` to ``parent``'s primary key.

    ``action`` is what deleting the parent does to the child row:
    C cascades, N sets the reference to NULL, R restricts (refuses).
    """

    table: str
    column: str
    parent: str
    action: str


# Delete actions as the booking schema declares them.
FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("passenger", "age_category_id", "age_category", "N"),
    ForeignKey("aircraft", "airline_id", "airline", "C"),
    ForeignKey("flight", "aircraft_id", "aircraft", "C"),
    ForeignKey("flight", "departure_city_code", "city_code", "R"),
    ForeignKey("flight", "arrival_city_code", "city_code", "R"),
    ForeignKey("airline_class", "airline_id", "airline", "C"),
    ForeignKey("airline_class", "class_id", "cabin_class", "C"),
    ForeignKey("airline_meal", "airline_id", "airline", "C"),
    ForeignKey("airline_service", "airline_id", "airline", "C"),
    ForeignKey("airline_service", "service_id", "service", "C"),
    ForeignKey("airline_age_category", "airline_id", "airline", "C"),
    ForeignKey("airline_age_category", "category_id", "age_category", "C"),
    ForeignKey("additional_checked_baggage", "airline_id", "airline", "R"),
    ForeignKey("reservation", "reservation_made_by", "passenger", "R"),
    ForeignKey("reservation_flight", "reservation_id", "reservation", "C"),
    ForeignKey("reservation_flight", "flight_id", "flight", "C"),
    ForeignKey("reservation_passenger", "reservation_flight_id", "reservation_flight", "C"),
    ForeignKey("reservation_passenger", "passenger_id", "passenger", "C"),
    ForeignKey("reservation_passenger", "class_id", "cabin_class", "C"),
    ForeignKey("reservation_service", "reservation_passenger_id", "reservation_passenger", "C"),
    ForeignKey("reservation_service", "service_id", "service", "C"),
    ForeignKey("reservation_meal", "reservation_passenger_id", "reservation_passenger", "C"),
    ForeignKey("reservation_meal", "meal_id", "airline_meal", "R"),
    ForeignKey("reservation_additional_baggage", "reservation_flight_id", "reservation_flight", "C"),
    ForeignKey("reservation_additional_baggage", "additional_baggage_id", "additional_checked_baggage", "C"),
    ForeignKey("ticket", "reservation_passenger_id", "reservation_passenger", "C"),
    ForeignKey("payment", "reservation_id", "reservation", "C"),
    ForeignKey("cancellation", "reservation_id", "reservation", "C"),
    ForeignKey("cancellation_refund", "cancellation_id", "cancellation", "C"),
    ForeignKey("cancellation_refund", "passenger_id", "passenger", "N"),
    ForeignKey("credit_account", "passenger_id", "passenger", "C"),
]

# Maximum string lengths in characters, per (table, column).
MAX_LENGTHS: dict[tuple[str, str], int] = {
    ("age_category", "category_name"): 10,
    ("passenger", "first_name"): 50,
    ("passenger", "last_name"): 50,
    ("passenger", "passport_number"): 20,
    ("passenger", "email"): 100,
    ("airline", "name"): 100,
    ("airline", "country"): 50,
    ("aircraft", "code"): 50,
    ("city_code", "code"): 10,
    ("city_code", "city_name"): 50,
    ("city_code", "country"): 50,
    ("flight", "flight_number"): 20,
    ("flight", "departure_city_code"): 10,
    ("flight", "arrival_city_code"): 10,
    ("cabin_class", "name"): 20,
    ("airline_meal", "name"): 50,
    ("airline_meal", "meal_type"): 15,
    ("service", "name"): 50,
    ("reservation", "status"): 10,
    ("reservation", "trip_type"): 10,
    ("reservation_passenger", "travel_type"): 10,
    ("ticket", "seat_number"): 15,
}

# Decimal columns and the exclusive upper bound of their absolute value.
MAX_DECIMALS: dict[tuple[str, str], int] = {
    ("airline_class", "price"): 100_000_000,
    ("airline_class", "carry_on_weight_limit"): 1000,
    ("airline_class", "checked_weight_limit"): 1000,
    ("airline_meal", "price"): 100_000_000,
    ("airline_service", "price"): 100_000_000,
    ("airline_age_category", "price"): 100_000,
    ("additional_checked_baggage", "baggage_limit"): 1000,
    ("additional_checked_baggage", "price"): 100_000,
    ("credit_account", "balance"): 100_000_000,
    ("payment", "amount"): 100_000_000,
    ("cancellation_refund", "amount"): 100_000_000,
}

# Columns that may be NULL, besides foreign keys.
OPTIONAL_COLUMNS: set[tuple[str, str]] = {
    ("age_category", "max_age"),
    ("cabin_class", "description"),
    ("service", "description"),
    ("airline", "max_passengers_per_booking"),
}


def is_foreign_key(table: str, column: str) -> bool:
    """Foreign keys are the *_id columns, the booker and the flight's two city codes."""
    if column == "id":
        return False
    if column.endswith("_id") or column == "reservation_made_by":
        return True
    return table == "flight" and column in ("departure_city_code", "arrival_city_code")


def flat_columns(raw_schema: T.StructType) -> list[str]:
    """Columns of a raw table that are not nested lists."""
    return [f.name for f in raw_schema.fields if not isinstance(f.dataType, T.ArrayType)]


def required_columns(table: str, columns: list[str]) -> list[str]:
    """Columns declared NOT NULL: everything except foreign keys and optional columns.

    ``credit_account.passenger_id`` is the one foreign key that is required.
    """
    out = []
    for c in columns:
        if (table, c) in OPTIONAL_COLUMNS:
            continue
        if is_foreign_key(table, c) and not (table == "credit_account" and c == "passenger_id"):
            continue
        out.append(c)
    return out
