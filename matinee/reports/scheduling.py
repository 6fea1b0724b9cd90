"""Scheduling reports: oversold shows, screen conflicts, slot and theater occupancy, and booking lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull

from matinee.functions.money import from_cents, percentage, sum_cents
from matinee.functions.sales import IS_NOT_CANCELLED, IS_PAID
from matinee.functions.times import month_start
from matinee.operators.frames import summarize, sum_measures
from matinee.operators.intervals import find_overlapping_pairs
from matinee.operators.ordered import OrderedGroups, group_sum, rank, running_sum
from matinee.plans.gold import show_sales
from matinee.operators.skew import join_lookup
from matinee.plans.lakehouse import Lakehouse
from matinee.sources.scratch import materialize


def oversold_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shows whose paid tickets exceed capacity, with the first booking that went over the limit.

    Tickets are first summed per show, so only the bookings of the few oversold shows need to be sorted.
    """
    lakehouse = Lakehouse.open(spark, data_dir)
    show_cols = ["show_id", "show_date", "theater_name", "show_capacity"]
    paid_df = (
        lakehouse["silver_bookings"]
        .filter(IS_PAID)
        .select(*show_cols, "booking_id", "booked_at", "tickets_count")
    )
    paid_df = (
        paid_df
        if lakehouse.is_stored("silver_bookings")
        else materialize(paid_df, "paid")
    )
    oversold_flags_df = summarize(
        paid_df, ["show_id"], is_oversold="sum(tickets_count) > max(show_capacity)"
    )
    hot_show_keys = lakehouse.hot_keys("bronze_bookings", "show_id")
    oversold_bookings_df = join_lookup(
        paid_df,
        oversold_flags_df.filter("is_oversold"),
        "show_id",
        "inner",
        hot_show_keys,
        "booking_id",
    )
    oversold_bookings_df = oversold_bookings_df.withColumn(
        "is_undated", isnull("booked_at")
    )
    ordered_bookings = OrderedGroups.of(
        oversold_bookings_df,
        ["show_id"],
        ["is_undated", "booked_at", "booking_id"],
        hot_show_keys,
    )
    return summarize(
        ordered_bookings.with_columns(
            seats_taken=running_sum("tickets_count")
        ).rows.filter("seats_taken > show_capacity"),
        show_cols,
        seats_sold="max(seats_taken)",
        first_excess_booking_id="min_by(booking_id, seats_taken)",
        oversold_at="min_by(booked_at, seats_taken)",
        excess_bookings="count(1)",
    )


def screen_schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of non-cancelled shows that overlap in time on the same screen."""
    lakehouse = Lakehouse.open(spark, data_dir)
    screen_cols = ["theater_id", "screen_id"]
    shows_df = lakehouse["silver_shows"].filter(
        f"screen_id IS NOT NULL AND {IS_NOT_CANCELLED}"
    )
    intervals_df = shows_df.selectExpr(
        *screen_cols, "show_id AS id", "show_start_ts AS start", "show_end_ts AS end"
    )
    return find_overlapping_pairs(
        intervals_df, screen_cols, lakehouse.hot_keys("bronze_shows", *screen_cols)
    ).selectExpr(
        "least(earlier_id, later_id) AS show_id_a",
        "greatest(earlier_id, later_id) AS show_id_b",
        *screen_cols,
        "start AS overlap_start",
        "end AS overlap_end",
    )


def theater_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics per theater, with its revenue rank within the city and the city's overall occupancy."""
    lakehouse = Lakehouse.open(spark, data_dir)
    group_cols = ["month_start", "theater_id", "theater_name", "city"]
    show_count_cols = ["total_shows", "cancelled_shows", "shows_without_bookings"]
    monthly_df = summarize(
        lakehouse["gold_operational_health_daily"].withColumn(
            "month_start", month_start("show_date")
        ),
        group_cols,
        **sum_measures(*show_count_cols, "booked_seats", "total_capacity"),
        revenue_cents=sum_cents("realized_revenue"),
    )
    ordered_theaters = OrderedGroups.of(
        monthly_df.withColumn("highest_first", -col("revenue_cents")),
        ["city"],
        ["highest_first"],
        lakehouse.hot_keys("bronze_theaters", "city"),
        within=["month_start"],
    )
    ordered_theaters = ordered_theaters.with_columns(
        city_rank=rank(),
        city_seats=group_sum("booked_seats"),
        city_capacity=group_sum("total_capacity"),
    )
    return ordered_theaters.rows.select(
        *group_cols,
        *show_count_cols,
        from_cents("revenue_cents").alias("realized_revenue"),
        percentage("booked_seats", "total_capacity").alias("occupancy_pct"),
        percentage("city_seats", "city_capacity").alias("city_occupancy_pct"),
        col("city_rank").cast("int"),
    )


def occupancy_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall and median occupancy by city segment, weekend flag, day part and show format.

    A single slot can contain a large share of all shows, so the exact median is computed from an occupancy histogram.
    The histogram's size depends on the number of distinct occupancy values, not on the number of shows.
    """
    lakehouse = Lakehouse.open(spark, data_dir)
    slot_cols = ["city_segment", "is_weekend_show", "day_part", "show_format"]
    show_sales_df = show_sales(
        lakehouse["silver_shows"].filter(IS_NOT_CANCELLED), lakehouse["silver_bookings"]
    )
    histogram_df = summarize(
        show_sales_df.withColumn(
            "occupancy", percentage("booked_seats", "available_seats")
        ),
        [*slot_cols, "occupancy"],
        show_count="count(1)",
        empty_shows="count_if(booked_seats = 0)",
        full_shows="count_if(booked_seats >= available_seats)",
        **sum_measures("booked_seats", "available_seats"),
    )
    slot_window = Window.partitionBy(*slot_cols)
    cumulative_count = F.sum("show_count").over(slot_window.orderBy("occupancy"))
    total_count = F.sum("show_count").over(slot_window)
    is_median_bin = (2 * cumulative_count >= total_count) & (
        2 * (cumulative_count - col("show_count")) <= total_count
    )
    return summarize(
        histogram_df.withColumn("holds_middle", is_median_bin),
        slot_cols,
        **sum_measures("show_count", "empty_shows", "full_shows"),
        occupancy_pct=percentage(F.sum("booked_seats"), F.sum("available_seats")),
        median_occupancy_pct="avg(occupancy) FILTER (WHERE holds_middle)",
    )


def advance_booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tickets sold by lead time in days, and the share sold at least that early, per content segment and day part."""
    group_cols = ["content_segment", "day_part"]
    bookings_df = Lakehouse.open(spark, data_dir)["silver_bookings"].filter(
        "booking_date IS NOT NULL"
    )
    bookings_df = bookings_df.withColumn(
        "days_ahead", expr("greatest(datediff(show_date, booking_date), 0)")
    )
    lead_time_sales_df = summarize(
        bookings_df.filter(IS_PAID),
        [*group_cols, "days_ahead"],
        bookings_count="count(1)",
        tickets_sold="sum(tickets_count)",
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_tickets = F.sum("tickets_sold").over(
        group_window.orderBy(desc("days_ahead"))
    )
    return lead_time_sales_df.withColumn(
        "cumulative_share",
        cumulative_tickets / F.sum("tickets_sold").over(group_window),
    )
