from decimal import Decimal as D

from skyledger.operators import pricing


def _by_id(df):
    return {r["reservation_id"]: r for r in df.collect()}


def test_reservation_prices_micro(micro):
    rows = _by_id(pricing.reservation_prices(micro))
    b1 = rows[3001]
    assert (b1.age_total, b1.fare_total, b1.service_total, b1.meal_total, b1.baggage_total) == (
        D("380.00"), D("599.98"), D("32.50"), D("80.00"), D("50.00"))
    assert b1.total_price == D("1142.48")
    assert b1.unpriced_items == 0
    assert rows[3002].total_price == D("439.99")


def test_prices_as_written_micro(micro):
    rows = _by_id(pricing.reservation_prices_as_written(micro))
    assert rows[3001].total_price == D("1147.48")
    assert rows[3002].total_price is None


def test_price_reconciliation_micro(micro):
    rows = _by_id(pricing.price_reconciliation(micro))
    assert rows[3001].paid_amount == D("300.00")
    assert rows[3001].balance_due == D("842.48")
    assert rows[3002].status == "Cancelled"
