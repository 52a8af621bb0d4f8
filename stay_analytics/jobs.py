"""Runnable jobs: one function per query, taking ``(spark, data_dir)``.

``data_dir`` holds one Parquet file per table (``<data_dir>/<table>.parquet``).
Each job reads the tables it needs with their declared schemas, runs the
corresponding plan and returns the result as a lazy DataFrame.  Jobs that
write (stores, quarantines, streams) do so under a fresh folder inside the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stay_analytics.plans import (
    alternatives,
    approximate,
    availability,
    booking,
    catalog,
    charge_model,
    demand,
    facilities,
    forecast,
    guests,
    ingest,
    integrity,
    invoices,
    loading,
    occupancy,
    payments,
    pricing,
    rebooking,
    relational,
    reports,
    revenue,
    schedule,
)
from stay_analytics.schema import PAYMENT_SCHEMA
from stay_analytics.session import apply_runtime_settings, new_work_dir
from stay_analytics.sources.store import VersionedStore
from stay_analytics.sources.table_set import TableSet
from stay_analytics.sources.tables import load_tables, stream_path, table_path
from stay_analytics.sources.tables import typed_table_scan as read_typed
from stay_analytics.streaming import aggregates as stream_aggregates
from stay_analytics.streaming import feed as feed_stream

def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    apply_runtime_settings(spark)
    loaded = load_tables(spark, data_dir, names)
    return [loaded[n] for n in names]


def total_money_gained(spark: SparkSession, data_dir: str) -> DataFrame:
    transaksi, reservation = _tables(spark, data_dir, "transaksi", "reservation")
    return reports.total_money_gained(transaksi, reservation)


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_spenders(*_tables(spark, data_dir, "guest", "reservation", "transaksi"))


def collated_grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.collated_grouped_sum(
        *_tables(spark, data_dir, "guest", "reservation", "transaksi"))


def high_value_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_value_reservations(
        *_tables(spark, data_dir, "reservation", "guest", "transaksi"))


def reservations_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reservations_by_date(*_tables(spark, data_dir, "reservation", "guest"))


def room_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_availability(*_tables(spark, data_dir, "room", "reservation"))


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_report(*_tables(spark, data_dir, "reservation", "guest", "transaksi"))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_revenue(*_tables(spark, data_dir, "reservation", "guest", "transaksi"))


def check_room_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.check_room_availability(
        *_tables(spark, data_dir, "room_request", "reservation"))


def check_room_availability_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.check_room_availability_dump(
        *_tables(spark, data_dir, "room_request", "reservation"))


def interval_overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.interval_overlap_join(
        *_tables(spark, data_dir, "room_request", "reservation"))


def filter_date_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    (reservation,) = _tables(spark, data_dir, "reservation")
    return availability.filter_date_overlap(reservation, *availability.FILTER_RANGE)


def available_rooms_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    room, reservation = _tables(spark, data_dir, "room", "reservation")
    return availability.available_rooms_in_range(room, reservation,
                                                 *availability.FREE_ROOM_RANGE)


def request_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    return alternatives.request_alternatives(
        *_tables(spark, data_dir, "room_request", "room", "reservation"))


def double_booking_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return availability.double_booking_pairs(*_tables(spark, data_dir, "reservation"))


def reservation_total_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.reservation_total_price(*_tables(spark, data_dir, "reservation", "room"))


def list_vs_charged_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return pricing.list_vs_charged_price(
        *_tables(spark, data_dir, "reservation", "room", "transaksi"))


# Integrity checks over the seven database tables.

def _database(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> dict:
    names = integrity.DATABASE_TABLE_NAMES + extra
    return dict(zip(names, _tables(spark, data_dir, *names)))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.not_null_violations(_database(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.primary_key_violations(_database(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.foreign_key_violations(_database(spark, data_dir))


def type_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.type_domain_violations(_database(spark, data_dir, ("reservation_feed",)))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = new_work_dir(spark, "quarantine")
    return loading.quarantine_bad_rows(_database(spark, data_dir), out_dir)


def snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    store = VersionedStore(spark, new_work_dir(spark, "snapshot"))
    return loading.snapshot_restore(spark, _database(spark, data_dir), store)


# Inserting feed rows into the reservation table.

def _writable_reservations(spark: SparkSession, reservation: DataFrame) -> str:
    """A writable copy of the stored reservation table, for jobs that append to it."""
    path = f"{new_work_dir(spark, 'reservations')}/reservation"
    reservation.write.mode("errorifexists").parquet(path)
    return path


def bulk_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    reservation, feed = _tables(spark, data_dir, "reservation", "reservation_feed")
    return loading.bulk_insert(spark, _writable_reservations(spark, reservation), feed)


def validated_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    guest, room, reservation, feed = _tables(spark, data_dir, "guest", "room", "reservation",
                                             "reservation_feed")
    path = _writable_reservations(spark, reservation)
    report = f"{new_work_dir(spark, 'validated-insert')}/offences"
    return loading.validated_insert(spark, path, feed, guest, room, report)


def auto_increment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.auto_increment_ids(*_tables(spark, data_dir, "reservation", "reservation_feed"))


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    room, feed = _tables(spark, data_dir, "room", "reservation_feed")
    store = VersionedStore(spark, new_work_dir(spark, "rooms"))
    return loading.write_room_version(store, ingest.flag_rooms(room, feed.select("room_id")))


def _accepted(spark: SparkSession, data_dir: str):
    guest, room, reservation, feed = _tables(spark, data_dir, "guest", "room", "reservation",
                                             "reservation_feed")
    decisions = ingest.decide(feed, guest, room, reservation)
    return room, reservation, ingest.accepted_reservations(decisions)


def process_payment(spark: SparkSession, data_dir: str, now: dt.datetime | None = None
                    ) -> DataFrame:
    """Payments of the accepted feed rows, dated ``now`` or else when the job runs."""
    room, _, accepted = _accepted(spark, data_dir)
    path = f"{new_work_dir(spark, 'payments')}/payment"
    loading.append_rows_typed(path, ingest.process_payment(accepted, room, now))
    return spark.read.schema(PAYMENT_SCHEMA).parquet(path)


def reservation_overlap_count(spark: SparkSession, data_dir: str) -> DataFrame:
    _, reservation, accepted = _accepted(spark, data_dir)
    return ingest.reservation_overlap_count(accepted, reservation) \
        .select("reservation_id", "room_id", "overlap_count")


def update_room_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    room, reservation, accepted = _accepted(spark, data_dir)
    counts = ingest.reservation_overlap_count(accepted, reservation)
    store = VersionedStore(spark, new_work_dir(spark, "rooms"))
    return loading.write_room_version(store, ingest.update_room_availability(room, counts))


def _bookable(spark: SparkSession, data_dir: str) -> TableSet:
    """The stored tables that bookings change; their files stay where they are."""
    names = ("reservation", "payment", "room")
    _tables(spark, data_dir, *names)  # Rejects files without the declared columns.
    tables = booking.booking_tables(spark, new_work_dir(spark, "bookings"))
    tables.commit(tables.snapshot(), replace={n: table_path(data_dir, n) for n in names})
    return tables


def commit_reservation_feed(spark: SparkSession, data_dir: str, now: dt.datetime | None = None
                            ) -> DataFrame:
    """Reservations, payments and room flags of the whole feed, published together."""
    feed, guest = _tables(spark, data_dir, "reservation_feed", "guest")
    return booking.commit_reservation_feed(_bookable(spark, data_dir), feed, guest, now)


def merge_duplicate_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of merged guests, after their reservations were published under one id each."""
    guest, reservation = _tables(spark, data_dir, "guest", "reservation")
    tables = _bookable(spark, data_dir)
    clusters = guests.guest_identity_clusters(guest).checkpoint()
    before = tables.snapshot()
    after = tables.commit(before, replace={"reservation": tables.write_part(
        "reservation", guests.merged_reservations(reservation, clusters))})
    return guests.merged_profiles(guest, clusters, tables.read("reservation", after))


# Occupancy, revenue, guest and amenity analytics.

def room_occupancy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.room_occupancy_by_day(*_tables(spark, data_dir, "reservation"))


def room_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.room_utilization(*_tables(spark, data_dir, "room", "reservation"))


def room_type_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.room_type_shortage(*_tables(spark, data_dir, "room", "reservation"))


def revenue_per_available_room(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.revenue_per_available_room(
        *_tables(spark, data_dir, "room", "reservation", "transaksi"))


def stay_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.stay_length_distribution(*_tables(spark, data_dir, "reservation"))


def cumulative_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.cumulative_daily_revenue(*_tables(spark, data_dir, "transaksi", "reservation"))


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_month(*_tables(spark, data_dir, "transaksi", "reservation"))


def revenue_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_room_type(
        *_tables(spark, data_dir, "room", "reservation", "transaksi"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_rollup(*_tables(spark, data_dir, "transaksi", "reservation", "room"))


def top_rooms_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.top_rooms_by_revenue(
        *_tables(spark, data_dir, "transaksi", "reservation", "room"))


def top_spenders_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return guests.top_spenders_by_room_type(
        *_tables(spark, data_dir, "room", "reservation", "transaksi"))


def guest_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return guests.guest_spend_rank(*_tables(spark, data_dir, "reservation", "transaksi"))


def guest_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return guests.guest_spending(*_tables(spark, data_dir, "guest", "reservation", "transaksi"))


def repeat_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    return guests.repeat_guests(*_tables(spark, data_dir, "reservation"))


def guest_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return guests.guest_cohorts(*_tables(spark, data_dir, "reservation"))


def guest_namesake_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return guests.guest_namesake_groups(*_tables(spark, data_dir, "guest"))


def facility_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.facility_usage(
        *_tables(spark, data_dir, "hotelfacility", "facilityreservation", "reservationdetail"))


def facility_charge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.facility_charge_totals(*_tables(spark, data_dir, "transaksi", "hotelfacility"))


def facility_detail_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.facility_detail_mismatch(
        *_tables(spark, data_dir, "reservationdetail", "facilityreservation"))


def uncharged_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.uncharged_reservations(*_tables(spark, data_dir, "reservation", "transaksi"))


# Streams over the reservation feed and the charges table.  Each run reads the
# table file as a stream until no input is left, in a fresh store and checkpoint.

def _run_feed_stream(spark: SparkSession, data_dir: str, sinks: feed_stream.FeedSinks):
    guest, room, reservation = _tables(spark, data_dir, "guest", "room", "reservation")
    work = new_work_dir(spark, "feed-stream")
    store = feed_stream.FeedStore(spark, f"{work}/store")
    handler = feed_stream.FeedBatchHandler(store, reservation, guest, room, sinks)
    source = feed_stream.read_feed_stream(spark, stream_path(data_dir, "reservation_feed"), "*")
    feed_stream.start_feed_stream(source, handler, f"{work}/checkpoint").awaitTermination()
    return store, room


def stream_reservation_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = _run_feed_stream(spark, data_dir, feed_stream.FeedSinks())
    return feed_stream.ingest_statuses(store)


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money received next to money charged, with the feed's own payments included."""
    payment, transaksi = _tables(spark, data_dir, "payment", "transaksi")
    room, reservation, accepted = _accepted(spark, data_dir)
    new = ingest.process_payment(accepted, room)
    return payments.payment_reconciliation(payment, new, transaksi, reservation)


def reservation_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    bills = invoices.reservation_invoices(*_tables(
        spark, data_dir, "reservation", "guest", "room", "transaksi", "hotelfacility", "payment"))
    return invoices.write_invoices(bills, f"{new_work_dir(spark, 'invoices')}/bills")


def stream_process_payment(spark: SparkSession, data_dir: str, now: dt.datetime | None = None
                           ) -> DataFrame:
    """The same payments from the stream, dated ``now`` or else when each batch is processed."""
    sinks = feed_stream.FeedSinks(payments=True, payment_time=now)
    store, _ = _run_feed_stream(spark, data_dir, sinks)
    return feed_stream.payments(store)


def stream_update_room_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    store, room = _run_feed_stream(spark, data_dir, feed_stream.FeedSinks(rooms=True))
    return feed_stream.current_rooms(store, room)


def stream_double_booking_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    store, _ = _run_feed_stream(spark, data_dir, feed_stream.FeedSinks(alerts=True))
    return feed_stream.alerts(store)


def stream_hourly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_runtime_settings(spark)
    work = new_work_dir(spark, "hourly-bookings")
    source = feed_stream.read_feed_stream(spark, stream_path(data_dir, "reservation_feed"), "*")
    updates = stream_aggregates.hourly_booking_updates(source)
    table = f"{work}/hourly"
    stream_aggregates.start_upsert_stream(updates, table, f"{work}/checkpoint").awaitTermination()
    return stream_aggregates.hourly_bookings(spark, table)


def stream_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    reservation, guest = _tables(spark, data_dir, "reservation", "guest")
    work = new_work_dir(spark, "revenue-stream")
    charges = stream_aggregates.read_charge_stream(spark, stream_path(data_dir, "transaksi"), "*")
    table = f"{work}/charge_totals"
    stream_aggregates.start_upsert_stream(stream_aggregates.charge_total_updates(charges), table,
                                          f"{work}/checkpoint").awaitTermination()
    return stream_aggregates.revenue_table(spark, table, reservation, guest)


# Schedules, identities, approximate figures and the SQL catalog.

def booking_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.booking_islands(*_tables(spark, data_dir, "reservation"))


def room_free_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.room_free_gaps(*_tables(spark, data_dir, "reservation"))


def guest_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return guests.guest_identity_clusters(*_tables(spark, data_dir, "guest"))


def approx_distinct_guests_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_guests_by_month(*_tables(spark, data_dir, "reservation"))


def approx_daily_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_daily_occupancy(*_tables(spark, data_dir, "reservation"))


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_stay_quantiles(*_tables(spark, data_dir, "reservation", "transaksi"))


def approx_busy_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_busy_rooms(*_tables(spark, data_dir, "reservation"))


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("guest", "room", "reservation", "transaksi")
    catalog.register_views(spark, dict(zip(names, _tables(spark, data_dir, *names))))
    return spark.sql(catalog.VIEW_ROW_COUNTS_SQL)


def register_routines(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ("room", "reservation")
    catalog.register_routines(spark, dict(zip(names, _tables(spark, data_dir, *names))))
    return spark.sql(catalog.PRICE_ALL_RESERVATIONS_SQL)


# Reading a stored table with its declared schema.

def typed_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_runtime_settings(spark)
    return read_typed(spark, table_path(data_dir, "transaksi"), "transaksi")


# Relational building blocks, one construct each.

def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.project_alias(*_tables(spark, data_dir, "reservation"))


def derived_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.derived_table(*_tables(spark, data_dir, "transaksi", "reservation"))


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.filter_equals(*_tables(spark, data_dir, "reservation"))


def case_when_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.case_when_label(*_tables(spark, data_dir, "room"))


def having_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.having_filter(*_tables(spark, data_dir, "transaksi"))


def inner_equi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.inner_equi_join(*_tables(spark, data_dir, "reservation", "guest"))


def three_way_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.three_way_join(*_tables(spark, data_dir, "guest", "reservation", "transaksi"))


def in_subquery_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.in_subquery_flag(*_tables(spark, data_dir, "room", "reservation"))


def scalar_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, reservation, room = _tables(spark, data_dir, "reservation_feed", "reservation", "room")
    ids = feed.where(feed["id"].isNotNull()).select("id")
    return relational.scalar_lookup(ids, reservation, room)


def global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.global_sum(*_tables(spark, data_dir, "transaksi"))


def grouped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.grouped_sum(*_tables(spark, data_dir, "reservation", "transaksi"))


def filtered_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.filtered_count(*_tables(spark, data_dir, "reservation"))


def order_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.order_by_date(*_tables(spark, data_dir, "reservation"))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.top_k(*_tables(spark, data_dir, "transaksi"))


def date_diff_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.date_diff_days(*_tables(spark, data_dir, "reservation"))


def to_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.to_days(*_tables(spark, data_dir, "reservation"))


def decimal_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.decimal_arithmetic(*_tables(spark, data_dir, "reservation", "room"))


def concat_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return relational.concat_message(*_tables(spark, data_dir, "room"))


def now_timestamp(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    return relational.now_timestamp(*_tables(spark, data_dir, "reservation"), now=now)


# Forecasting and modelling.

def occupancy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.occupancy_forecast(*_tables(spark, data_dir, "reservation"))


def charge_amount_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return charge_model.charge_amount_model(
        *_tables(spark, data_dir, "transaksi", "reservation", "room"))


def rebook_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rebooking.rebook_conflicts(*_tables(spark, data_dir, "reservation", "room"))
