"""Booking prices against plain-Python brute force on randomised small bookings.

The brute force evaluates each formula literally, row product and all, on the
nested rows the test builds: the corrected price (every item priced once,
lowest price-list entry per item, unpriced items counted) and the original
single-booking formula (inner joins, one kept row per traveller and service
order, ties to the lowest meal-order id, then the dearest bag, then the lowest
price-list entry).  Names and values are made up for the tests.
"""

from __future__ import annotations

import tempfile
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger.operators import pricing
from skyledger.sources.tables import load_tables
from tests.micro import micro_rows, write_tables

SERVICE_CHOICES = [31, 32, 33, 99]        # 99 names no service
MEAL_CHOICES = [301, 302, 303, 304, 399]  # 399 names no meal
BAG_CHOICES = [601, 602, 603, 699]        # 603 is a second option of airline 11, 699 none
CLASS_CHOICES = [1, 2, 3, 9]              # 9 names no cabin


def _by_id(rows, i):
    return [r for r in rows if r[0] == i]


def corrected_prices(rows) -> dict[int, D]:
    airlines = {a[0]: a for a in rows["airline"]}
    aircraft = {a[0]: a for a in rows["aircraft"]}
    flights = {f[0]: f for f in rows["flight"]}
    people = {p[0]: p for p in rows["passenger"]}
    menu = {}
    for a in sorted(rows["airline"], key=lambda a: a[0]):
        for m in a[6]:
            menu.setdefault(m[0], m[3])

    def lowest(entries, item_pos, item, price_pos):
        hits = sorted((e for e in entries if e[item_pos] == item), key=lambda e: e[0])
        return hits[0][price_pos] if hits else None

    totals = {r[0]: D("0.00") for r in rows["reservation"]}
    seen = set()
    for leg in rows["reservation_flight"]:
        if leg[1] not in totals:
            continue
        flight = flights.get(leg[2])
        ac = aircraft.get(flight[1]) if flight else None
        airline = airlines.get(ac[1]) if ac else None
        bag_prices = [lowest(airline[9], 0, b[1], 2) if airline else None for b in leg[3]]
        totals[leg[1]] += max([p for p in bag_prices if p is not None], default=D(0))
        for trav in rows["reservation_passenger"]:
            if trav[1] != leg[0] or trav[0] in seen:
                continue
            seen.add(trav[0])
            person = people.get(trav[2])
            band = person[6] if person else None
            parts = [
                lowest(airline[8], 1, band, 2) if airline else None,
                lowest(airline[5], 1, trav[3], 2) if airline else None,
                *[lowest(airline[7], 1, s[1], 2) if airline else None for s in trav[5]],
                *[menu.get(m[1]) for m in trav[6]],
            ]
            totals[leg[1]] += sum((p for p in parts if p is not None), D(0))
    return totals


def original_prices(rows) -> dict[int, D | None]:
    airlines = {a[0]: a for a in rows["airline"]}
    aircraft = {a[0]: a for a in rows["aircraft"]}
    flights = {f[0]: f for f in rows["flight"]}
    people = {p[0]: p for p in rows["passenger"]}
    bands = {c[0] for c in rows["age_category"]}
    cabins = {c[0] for c in rows["cabin_class"]}
    services = {s[0] for s in rows["service"]}
    menu_entries = [(a[0], m) for a in rows["airline"] for m in a[6]]
    travellers = {t[0]: t for t in rows["reservation_passenger"]}.values()

    def total_or_none(values):
        values = [v for v in values if v is not None]
        return sum(values, D(0)) if values else None

    out = {}
    for booking in rows["reservation"]:
        leg_totals = []
        for leg in (x for x in rows["reservation_flight"] if x[1] == booking[0]):
            flight = flights.get(leg[2])
            ac = aircraft.get(flight[1]) if flight else None
            airline = airlines.get(ac[1]) if ac else None
            if airline is None:
                continue
            bags = [o for b in leg[3] for o in airline[9] if o[0] == b[1]]
            per_traveller = []
            for trav in (t for t in travellers if t[1] == leg[0]):
                person = people.get(trav[2])
                if person is None or person[6] not in bands or trav[3] not in cabins:
                    continue
                ages = [e for e in airline[8] if e[1] == person[6]]
                fares = [e for e in airline[5] if e[1] == trav[3]]
                meals = [(m, [e for e in menu_entries if e[1][0] == m[1]] or [None]) for m in trav[6]] or [(None, [None])]
                svcs = [(s, [e for e in airline[7] if e[1] == s[1]] if s[1] in services else [None] or [None])
                        for s in trav[5]] or [(None, [None])]
                product = [
                    (bag, age, fare, s, sp, m, me)
                    for bag in bags for age in ages for fare in fares
                    for m, menu in meals for me in menu
                    for s, svc_prices in svcs for sp in (svc_prices or [None])
                ]
                if not product:
                    continue
                kept = {}
                for row in sorted(product, key=lambda r: (
                        r[5][0] if r[5] else 0, -r[0][2], r[1][0], r[2][0],
                        r[4][0] if r[4] else 0, r[6][0] if r[6] else 0)):
                    kept.setdefault(row[3][0] if row[3] else None, row)
                rows_kept = list(kept.values())
                per_traveller.append((
                    sum({r[1][2] for r in rows_kept}, D(0)),
                    sum({r[2][2] for r in rows_kept}, D(0)),
                    total_or_none([r[4][2] if r[4] else None for r in rows_kept]),
                    total_or_none([r[6][1][3] if r[6] else None for r in rows_kept]),
                    max(r[0][2] for r in rows_kept),
                ))
            if not per_traveller:
                continue
            sums = [total_or_none([p[i] for p in per_traveller]) for i in range(4)]
            if any(s is None for s in sums):
                leg_totals.append(None)
            else:
                leg_totals.append(sum(sums, D(0)) + max(p[4] for p in per_traveller))
        out[booking[0]] = total_or_none(leg_totals)
    return out


traveller_orders = st.fixed_dictionaries({
    "services": st.lists(st.sampled_from(SERVICE_CHOICES), max_size=3),
    "meals": st.lists(st.sampled_from(MEAL_CHOICES), max_size=3),
    "cabin": st.sampled_from(CLASS_CHOICES),
})


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=st.lists(traveller_orders, min_size=3, max_size=3),
       bags=st.lists(st.lists(st.sampled_from(BAG_CHOICES), max_size=3), min_size=2, max_size=2),
       second_fare=st.booleans(), child_band=st.sampled_from([2, 7, None]))
def test_prices_equal_brute_force(spark, orders, bags, second_fare, child_band):
    rows = micro_rows()
    airline = list(rows["airline"][0])
    airline[9] = airline[9] + [(603, D("20"), D("65"))]            # a second, dearer allowance
    if second_fare:
        airline[5] = airline[5] + [(207, 1, D("111.11"), D("7"), D("23"))]  # a later, second First Class fare
    rows["airline"][0] = tuple(airline)
    child = list(rows["passenger"][1])
    child[6] = child_band                                             # 7 names no band
    rows["passenger"][1] = tuple(child)
    order_id = iter(range(70000, 80000))
    for i, o in enumerate(orders):
        trav = list(rows["reservation_passenger"][i])
        trav[3] = o["cabin"]
        trav[5] = [(next(order_id), s) for s in o["services"]]
        trav[6] = [(next(order_id), m) for m in o["meals"]]
        rows["reservation_passenger"][i] = tuple(trav)
    for i, leg_bags in enumerate(bags):
        leg = list(rows["reservation_flight"][i])
        leg[3] = [(next(order_id), b) for b in leg_bags]
        rows["reservation_flight"][i] = tuple(leg)
    t = load_tables(spark, write_tables(spark, rows, tempfile.mkdtemp(prefix="prices-")))

    got = {r.reservation_id: r.total_price for r in pricing.reservation_prices(t).collect()}
    assert got == corrected_prices(rows)
    got = {r.reservation_id: r.total_price for r in pricing.reservation_prices_as_written(t).collect()}
    assert got == original_prices(rows)


def test_brute_force_agrees_with_hand_totals():
    rows = micro_rows()
    assert corrected_prices(rows) == {3001: D("1142.48"), 3002: D("439.99")}
    assert original_prices(rows) == {3001: D("1147.48"), 3002: None}
