"""A tiny hand-checked booking data set in the raw nested layout.

Two airlines, four flights, two bookings and three travellers; every table has
its own id range so a join on the wrong key finds nothing.  Names, passports
and e-mails are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from skyledger.schema import RAW_SCHEMAS

TS = dt.datetime


def micro_rows() -> dict[str, list[tuple]]:
    return {
        "age_category": [(1, "Infant", 0, 1), (2, "Child", 2, 12), (3, "Adult", 13, 64), (4, "Senior", 65, None)],
        "cabin_class": [(1, "First Class", "front"), (2, "Economy", None), (3, "Business", "middle")],
        "service": [(31, "Child care", None), (32, "Wheelchair assistance", None),
                    (33, "Unaccompanied Minor Service", None)],
        "airline": [
            (11, "Atlantic Air", "USA", True, 5,
             [(201, 1, D("299.99"), D("7"), D("23")), (202, 2, D("599.99"), D("7"), D("23")),
              (203, 3, D("999.99"), D("7"), D("23"))],
             [(301, "Pasta", "Single meal", D("25.00"), False), (302, "Salad", "Single meal", D("30.00"), True)],
             [(401, 31, D("10.50")), (402, 32, D("12.50")), (403, 33, D("11.50"))],
             [(501, 1, D("150")), (502, 2, D("180")), (503, 3, D("200")), (504, 4, D("220"))],
             [(601, D("10"), D("50"))]),
            (12, "Thames Air", "UK", True, 4,
             [(204, 1, D("249.99"), D("7"), D("23")), (205, 2, D("549.99"), D("7"), D("23")),
              (206, 3, D("899.99"), D("7"), D("23"))],
             [(303, "Stew", "Single meal", D("28.00"), False), (304, "Curry", "Single meal", D("32.00"), True)],
             [(404, 31, D("9.50")), (405, 32, D("8.50")), (406, 33, D("7.50"))],
             [(505, 1, D("140")), (506, 2, D("170")), (507, 3, D("190")), (508, 4, D("210"))],
             [(602, D("15"), D("70"))]),
        ],
        "aircraft": [(21, 11, "B737", 150, 10, 20, 120), (22, 12, "A320", 200, 20, 30, 150)],
        "city_code": [("NYC", "New York", "USA"), ("LON", "London", "UK")],
        "flight": [
            (1001, 21, "AF100", "NYC", "LON", TS(2023, 7, 15, 8), TS(2023, 7, 15, 20), 720, 150),
            (1002, 22, "ST200", "LON", "NYC", TS(2023, 7, 16, 9), TS(2023, 7, 16, 21), 720, 200),
            (1003, 21, "AF100", "NYC", "LON", TS(2023, 7, 17, 8), TS(2023, 7, 18, 20), 2160, 250),
            (1004, 22, "AF100", "NYC", "LON", TS(2023, 7, 18, 8), TS(2023, 7, 19, 20), 2160, 250),
        ],
        "passenger": [
            (101, "Ann", "Adult", dt.date(1990, 1, 1), "X100", "ann@example.test", 3, [(901, D("100.00"))]),
            (102, "Cid", "Child", dt.date(2010, 5, 15), "X200", "cid@example.test", 2, [(902, D("150.50"))]),
        ],
        "reservation": [
            (3001, TS(2023, 7, 15, 10), "Confirmed", "One-Way", 101, 2,
             [(7001, D("300.00"), TS(2023, 7, 15, 12))], []),
            (3002, TS(2023, 7, 16, 10), "Cancelled", "One-Way", 102, 1,
             [(7002, D("300.00"), TS(2023, 7, 15, 12))],
             [(8001, TS(2023, 7, 16, 12), [(8101, 102, D("300.00"), dt.date(2024, 7, 16))])]),
        ],
        "reservation_flight": [(4001, 3001, 1001, [(6001, 601)]), (4002, 3002, 1002, [])],
        "reservation_passenger": [
            (5001, 4001, 101, 1, "InSeat", [(7101, 33), (7102, 31)], [(7201, 302), (7202, 301)],
             [(7301, True, "12C")]),
            (5002, 4001, 102, 1, "InSeat", [(7103, 31)], [(7203, 301)], []),
            (5003, 4002, 101, 1, "InSeat", [], [], []),
        ],
        "booking_request": [],
    }


def write_tables(spark: SparkSession, rows: dict[str, list[tuple]], folder: str) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its declared schema."""
    for name, data in rows.items():
        spark.createDataFrame(data, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def request(request_id, kind, reservation_id=None, leg_id=None, flight_id=None, amount=None,
            old_status=None, new_status=None, requested_at=TS(2023, 6, 15, 8)):
    """One booking_request row; received one minute after it was requested."""
    return (request_id, kind, reservation_id, leg_id, flight_id, amount, old_status, new_status,
            requested_at, requested_at + dt.timedelta(minutes=1))


def micro_with_requests() -> dict[str, list[tuple]]:
    """The micro data plus two pending bookings (parties of 5 and 6) and a request feed
    covering acceptance, every refusal, a replayed row and a repeated booking."""
    rows = micro_rows()
    rows["reservation"] += [
        (3003, TS(2023, 7, 1, 9), "Pending", "One-Way", 101, 5, [], []),
        (3004, TS(2023, 7, 1, 9), "Pending", "One-Way", 102, 6, [], []),
    ]
    rows["booking_request"] = [
        request(1, "payment", 3001, amount=D("100.00")),
        request(2, "payment", 3003, amount=D("50.00")),
        request(2, "payment", 3003, amount=D("50.00")),
        request(3, "payment", 3003, amount=D("50.00")),
        request(10, "cancel", 3001),
        request(11, "cancel", 3001, requested_at=TS(2023, 6, 16, 8)),
        request(12, "cancel", 3002),
        request(13, "cancel", 9999),
        request(20, "rebook", leg_id=4001, flight_id=1003),
        request(21, "rebook", leg_id=4001, flight_id=1002),
        request(22, "rebook", leg_id=9999, flight_id=1003),
        request(30, "new_leg", 3003, flight_id=1001),
        request(31, "new_leg", 3004, flight_id=1001),
        request(32, "new_leg", 3003, flight_id=9999),
        request(40, "status_change", 3001, old_status="Confirmed", new_status="Cancelled"),
        request(41, "status_change", 3001, old_status="Confirmed", new_status="Cancelled"),
        request(42, "status_change", 3002, old_status="Cancelled", new_status="Cancelled"),
        request(50, "unknown_kind", 3001),
    ]
    return rows
