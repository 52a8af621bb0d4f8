"""Guest analytics: spending, ranks, repeat stays, cohorts and namesakes.

Guest 1 can be a travel-desk account holding a large share of all stays, so
nothing here gathers one guest's rows in one task: per-guest figures are
hash aggregates with map-side partial aggregation, ranks are computed over
distinct totals with the distributed ordered scan, and top-k per room type
is taken in two rounds over salted sub-groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stay_analytics.functions.columns import (
    CHARGE_SUM_TYPE,
    REVENUE_SUM_TYPE,
    charge_sum,
    name_group_key,
    nights,
    room_type_key,
)
from stay_analytics.operators.graph import component_labels
from stay_analytics.operators.joins import broadcast_if_small
from stay_analytics.operators.ordered_scan import running_aggregates
from stay_analytics.plans.availability import distinct_reservations

# Sub-groups per room type for the first top-k round.
TOP_K_SALT = 64


def _charges_once(transaksi: DataFrame) -> DataFrame:
    return transaksi.dropDuplicates(["id"]).groupBy("reservation_id").agg(
        charge_sum("room_price").alias("charged"))


def top_k_per_group(df: DataFrame, group: str, order: list, k: int,
                    salt_column: str, salts: int = TOP_K_SALT) -> DataFrame:
    """Rows ranked 1..k within ``group`` by ``order`` (which must be a total order).

    Round one ranks within ``(group, hash(salt_column) % salts)`` and keeps k
    rows per sub-group; round two ranks the at most ``k * salts`` survivors of
    each group.  No group is ever sorted whole in one task.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(salt_column), F.lit(salts)))
    first = Window.partitionBy(group, "_salt").orderBy(*order)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    second = Window.partitionBy(group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(second).cast("int")) \
        .where(F.col("rank") <= k).drop("_salt", "_r")


def top_spenders_by_room_type(room: DataFrame, reservation: DataFrame, transaksi: DataFrame,
                              k: int = 3) -> DataFrame:
    """The ``k`` guests with the largest summed charges within each room type."""
    once = distinct_reservations(reservation)
    rooms = broadcast_if_small(
        room.select(F.col("id").alias("rid"), room_type_key("type").alias("room_type")))
    charged = _charges_once(transaksi)
    spend = (once.join(charged, once["id"] == charged["reservation_id"], "inner")
             .join(rooms, once["room_id"] == rooms["rid"], "inner")
             .groupBy("room_type", "customer_id")
             .agg(F.sum("charged").cast(CHARGE_SUM_TYPE).alias("total_spent"))
             .where(F.col("total_spent").isNotNull()))
    ranked = top_k_per_group(spend, "room_type",
                             [F.desc("total_spent"), F.asc_nulls_last("customer_id")], k,
                             "customer_id")
    return ranked.select("room_type", "rank", "customer_id", "total_spent")


TOP_SPENDERS_BY_ROOM_TYPE_SQL = """
WITH once AS (SELECT DISTINCT * FROM reservation),
     ch AS (SELECT DISTINCT * FROM transaksi),
     spend AS (
       SELECT lower(trim(m.type)) AS room_type, o.customer_id,
              CAST(SUM(c.room_price) AS DECIMAL(30,2)) AS total_spent
       FROM ch c JOIN once o ON c.reservation_id = o.id JOIN room m ON o.room_id = m.id
       GROUP BY 1, 2 HAVING SUM(c.room_price) IS NOT NULL),
     ranked AS (
       SELECT room_type, CAST(row_number() OVER (PARTITION BY room_type
                  ORDER BY total_spent DESC, customer_id ASC NULLS LAST) AS INTEGER) AS rank,
              customer_id, total_spent FROM spend)
SELECT * FROM ranked WHERE rank <= 3
"""


def guest_totals(reservation: DataFrame, transaksi: DataFrame) -> DataFrame:
    """``(customer_id, total_spent)`` for guests with at least one non-null charge."""
    once = distinct_reservations(reservation).where(F.col("customer_id").isNotNull())
    charged = _charges_once(transaksi)
    return (once.join(charged, once["id"] == charged["reservation_id"], "inner")
            .groupBy("customer_id").agg(F.sum("charged").cast(CHARGE_SUM_TYPE).alias("total_spent"))
            .where(F.col("total_spent").isNotNull()))


def guest_spend_rank(reservation: DataFrame, transaksi: DataFrame) -> DataFrame:
    """Every guest id with its total, dense rank by total (largest first) and share of all."""
    # Read three times (distinct totals, grand total, final rows): saved once.
    totals = guest_totals(reservation, transaksi).checkpoint(eager=True)
    # Dense rank = position of the guest's total among distinct totals, largest
    # first: a running count over the distinct totals in descending order.
    distinct_totals = totals.select("total_spent").distinct() \
        .withColumn("_desc", -F.col("total_spent")).withColumn("_one", F.lit(1))
    ranks = running_aggregates(distinct_totals, "_desc", sums={"spend_rank": "_one"}) \
        .select("total_spent", F.col("spend_rank").cast("int").alias("spend_rank"))
    grand = totals.agg(F.sum("total_spent")).first()[0]
    share = F.col("total_spent").cast("double") / F.lit(float(grand) if grand else None)
    return totals.join(ranks, "total_spent", "inner").select(
        "customer_id", "total_spent", "spend_rank", share.alias("share"))


GUEST_SPEND_RANK_SQL = """
WITH once AS (SELECT DISTINCT * FROM reservation WHERE customer_id IS NOT NULL),
     ch AS (SELECT DISTINCT * FROM transaksi),
     totals AS (
       SELECT o.customer_id, CAST(SUM(c.room_price) AS DECIMAL(30,2)) AS total_spent
       FROM ch c JOIN once o ON c.reservation_id = o.id
       GROUP BY o.customer_id HAVING SUM(c.room_price) IS NOT NULL)
SELECT customer_id, total_spent,
       CAST(dense_rank() OVER (ORDER BY total_spent DESC) AS INTEGER) AS spend_rank,
       CAST(total_spent AS DOUBLE) / CAST(SUM(total_spent) OVER () AS DOUBLE) AS share
FROM totals
"""


def guest_spending(guest: DataFrame, reservation: DataFrame, transaksi: DataFrame) -> DataFrame:
    """Per distinct guest id: stays, nights, charged amount and stay revenue (zeros if none)."""
    once = distinct_reservations(reservation).where(F.col("customer_id").isNotNull())
    charged = _charges_once(transaksi)
    per_stay = once.join(charged, once["id"] == charged["reservation_id"], "left").select(
        "customer_id", "id", nights().alias("stay_nights"), "charged",
        (F.col("charged") * nights()).cast(REVENUE_SUM_TYPE).alias("revenue"))
    per_guest = per_stay.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("stay_nights").alias("nights"),
        F.sum("charged").alias("charged"),
        F.sum("revenue").alias("revenue"))
    guests = guest.select(F.col("id").alias("customer_id")).where(
        F.col("customer_id").isNotNull()).distinct()
    zero = F.lit(0)
    return guests.join(per_guest, "customer_id", "left").select(
        "customer_id",
        F.coalesce("stays", zero).cast("bigint").alias("stays"),
        F.coalesce("nights", zero).cast("bigint").alias("nights"),
        F.coalesce("charged", zero).cast(CHARGE_SUM_TYPE).alias("charged"),
        F.coalesce("revenue", zero).cast(REVENUE_SUM_TYPE).alias("revenue"))


GUEST_SPENDING_SQL = """
WITH once AS (SELECT DISTINCT * FROM reservation),
     ch AS (SELECT DISTINCT * FROM transaksi),
     stays AS (
       SELECT customer_id, COUNT(*) AS stays,
              SUM(date_diff('day', start_date, end_date)) AS nights
       FROM once GROUP BY customer_id),
     money AS (
       SELECT o.customer_id, SUM(c.room_price) AS charged,
              SUM(c.room_price * date_diff('day', o.start_date, o.end_date)) AS revenue
       FROM ch c JOIN once o ON c.reservation_id = o.id GROUP BY o.customer_id)
SELECT g.id AS customer_id, COALESCE(s.stays, 0) AS stays,
       CAST(COALESCE(s.nights, 0) AS BIGINT) AS nights,
       CAST(COALESCE(m.charged, 0) AS DECIMAL(30,2)) AS charged,
       CAST(COALESCE(m.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT id FROM guest) g
LEFT JOIN stays s ON s.customer_id = g.id LEFT JOIN money m ON m.customer_id = g.id
"""


def repeat_guests(reservation: DataFrame) -> DataFrame:
    """Guests with two or more stays, with first and last start dates and the span."""
    once = distinct_reservations(reservation).where(F.col("customer_id").isNotNull())
    per_guest = once.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"))
    return per_guest.where(F.col("stays") >= 2).select(
        "customer_id", "stays", "first_start", "last_start",
        F.datediff("last_start", "first_start").alias("span_days"))


REPEAT_GUESTS_SQL = """
SELECT customer_id, COUNT(*) AS stays, min(start_date) AS first_start, max(start_date) AS last_start,
       CAST(date_diff('day', min(start_date), max(start_date)) AS INTEGER) AS span_days
FROM (SELECT DISTINCT * FROM reservation WHERE customer_id IS NOT NULL)
GROUP BY customer_id HAVING COUNT(*) >= 2
"""


def guest_cohorts(reservation: DataFrame) -> DataFrame:
    """Guests by month of first stay, and how many of each cohort stay in each later month."""
    once = distinct_reservations(reservation).where(
        F.col("customer_id").isNotNull() & F.col("start_date").isNotNull())
    months = once.select("customer_id", F.trunc("start_date", "month").alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    return (months.join(cohorts, "customer_id", "inner")
            .groupBy("cohort_month", since.cast("int").alias("months_since"))
            .agg(F.count(F.lit(1)).alias("guests")))


GUEST_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', start_date) AS DATE) AS month
           FROM reservation WHERE customer_id IS NOT NULL AND start_date IS NOT NULL),
     c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY customer_id)
SELECT c.cohort_month,
       CAST((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month)
            AS INTEGER) AS months_since,
       COUNT(*) AS guests
FROM m JOIN c USING (customer_id) GROUP BY 1, 2
"""


def guest_namesake_groups(guest: DataFrame) -> DataFrame:
    """Name groups (case, accents and trailing spaces ignored) holding two or more guest ids."""
    named = guest.where(F.col("name").isNotNull()).select("id", "name").distinct()
    groups = named.groupBy(name_group_key("name").alias("_key")).agg(
        F.min("name").alias("name"),
        F.countDistinct("id").alias("guests"),
        F.countDistinct(F.col("name")).alias("spellings"))
    return groups.where(F.col("guests") >= 2).select("name", "guests", "spellings")


GUEST_NAMESAKE_GROUPS_SQL = """
SELECT min(name) AS name, COUNT(DISTINCT id) AS guests, COUNT(DISTINCT name) AS spellings
FROM guest WHERE name IS NOT NULL
GROUP BY lower(strip_accents(rtrim(name, ' ')))
HAVING COUNT(DISTINCT id) >= 2
"""


# Shortest phone number (in digits) that identifies a person.
MIN_PHONE_DIGITS = 7


def identity_keys(guest: DataFrame) -> DataFrame:
    """``(node, key)``: every contact key of every guest row.

    Emails are trimmed and lower-cased (empty ones give no key); phones keep
    their decimal digits and count only with at least ``MIN_PHONE_DIGITS``.
    """
    email = F.lower(F.trim(F.col("email")))
    phone = F.regexp_replace(F.col("phone"), "[^0-9]", "")
    keys = F.array_compact(F.array(
        F.when(email != "", F.concat(F.lit("e:"), email)),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, F.concat(F.lit("p:"), phone))))
    return guest.where(F.col("id").isNotNull()).select(
        F.col("id").alias("node"), F.explode(keys).alias("key"))


def guest_identity_clusters(guest: DataFrame) -> DataFrame:
    """Guest ids linked (directly or through a chain) by a shared email or phone."""
    nodes = guest.where(F.col("id").isNotNull()).select(F.col("id").alias("node"))
    labels = component_labels(nodes, identity_keys(guest))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("guest_id"), F.col("label").alias("cluster_id"), "cluster_size")


def merged_reservations(reservation: DataFrame, clusters: DataFrame) -> DataFrame:
    """Reservation rows with each ``customer_id`` replaced by the smallest id of its person.

    Null and unknown ids, repeated rows and all other columns stay as they are.  Only ids that
    change are looked up, so a guest with very many stays moves only if they are a duplicate.
    """
    moved = clusters.where(F.col("guest_id") != F.col("cluster_id")).select(
        F.col("guest_id").alias("customer_id"), "cluster_id")
    return reservation.join(broadcast_if_small(moved), "customer_id", "left") \
        .withColumn("customer_id", F.coalesce("cluster_id", "customer_id")) \
        .select(*reservation.columns)


def merged_profiles(guest: DataFrame, clusters: DataFrame, merged: DataFrame) -> DataFrame:
    """One profile per person: the ids, names, emails and phones of all their guest rows.

    ``merged`` holds the reservations after the merge; stays count once per reservation id.
    Lists are sorted, by code point if text, and hold each stored spelling once.
    """
    values = lambda column: F.array_sort(F.collect_set(column))
    profiles = guest.join(clusters, guest["id"] == clusters["guest_id"]).groupBy("cluster_id").agg(
        values("id").alias("merged_ids"), values("name").alias("names"),
        values("email").alias("emails"), values("phone").alias("phones"))
    stays = merged.select("customer_id", "id").distinct().groupBy("customer_id") \
        .agg(F.count("id").alias("stays"))
    return profiles.join(stays, F.col("cluster_id") == F.col("customer_id"), "left").select(
        F.col("cluster_id").alias("guest_id"), "merged_ids", "names", "emails", "phones",
        F.coalesce("stays", F.lit(0)).cast("bigint").alias("stays"))
