"""Payments received, compared with what was charged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stay_analytics.functions.columns import CHARGE_SUM_TYPE


def payment_reconciliation(payment: DataFrame, new_payments: DataFrame, transaksi: DataFrame,
                           reservation: DataFrame) -> DataFrame:
    """Paid and charged sums of every reservation id, their difference and a status.

    Ids come from reservations, charges and payments alike, so money booked on unknown
    reservations shows up.  Repeated rows count once, a null amount counts as nothing, and
    a reservation is ``uncharged`` if it has no charge row at all.  Each table is summed
    per reservation before the sums meet.
    """
    once = lambda df: df.repartition("reservation_id").distinct()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(CHARGE_SUM_TYPE)
    paid = once(payment).select("reservation_id", "amount").unionByName(
        new_payments.select("reservation_id", "amount"))
    sides = [
        paid.groupBy("reservation_id").agg(total("amount").alias("paid")).select(
            "reservation_id", "paid", F.lit(0).cast(CHARGE_SUM_TYPE).alias("charged"),
            F.lit(0).alias("charges")),
        once(transaksi).groupBy("reservation_id").agg(
            total("room_price").alias("charged"), F.lit(1).alias("charges")).select(
            "reservation_id", F.lit(0).cast(CHARGE_SUM_TYPE).alias("paid"), "charged", "charges"),
        reservation.select(F.col("id").alias("reservation_id")).distinct().select(
            "reservation_id", F.lit(0).cast(CHARGE_SUM_TYPE).alias("paid"),
            F.lit(0).cast(CHARGE_SUM_TYPE).alias("charged"), F.lit(0).alias("charges")),
    ]
    sums = sides[0].unionByName(sides[1]).unionByName(sides[2]).where(
        F.col("reservation_id").isNotNull()).groupBy("reservation_id").agg(
        total("paid").alias("paid"), total("charged").alias("charged"),
        F.max("charges").alias("charges"))
    status = (F.when(F.col("charges") == 0, "uncharged")
              .when(F.col("paid") < F.col("charged"), "unpaid")
              .when(F.col("paid") > F.col("charged"), "overpaid").otherwise("settled"))
    return sums.select("reservation_id", "paid", "charged",
                       (F.col("paid") - F.col("charged")).cast("decimal(31,2)").alias("difference"),
                       status.alias("status"))
