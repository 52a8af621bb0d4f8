from __future__ import annotations

from decimal import Decimal

from stay_analytics.plans.payments import payment_reconciliation


def test_each_status(spark):
    money = "id long, reservation_id long, {} decimal(10,2)"
    rows = lambda name, values: spark.createDataFrame(
        [(i, r, None if a is None else Decimal(a)) for i, r, a in values], money.format(name))
    payment = rows("amount", [(1, 1, "100"), (1, 1, "100"), (2, 2, "50"), (3, 3, "80"), (4, 9, "5"),
                              (5, 4, None)])
    new = rows("amount", [(0, 2, "10")]).drop("id")
    charges = rows("room_price", [(1, 1, "60"), (2, 1, "40"), (2, 1, "40"), (3, 2, "61"),
                                  (4, 3, "90"), (5, 3, "-20"), (6, 5, None)])
    stays = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "id long")
    got = {r.reservation_id: (r.status, float(r.difference))
           for r in payment_reconciliation(payment, new, charges, stays).collect()}
    assert got == {1: ("settled", 0), 2: ("unpaid", -1), 3: ("overpaid", 10), 4: ("uncharged", 0),
                   5: ("settled", 0), 9: ("uncharged", 5)}
