"""Revenue reports for management: rollups, trends, box-office rankings, movie runs and coupons.

Window functions run over rows pre-aggregated by day, week or movie, so partition sizes are bounded by the date
range and the movie catalog, regardless of booking volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    row_number,
    try_divide,
    unix_date,
    zeroifnull,
)

from matinee.functions.money import from_cents, percentage, ratio, sum_cents, sum_money
from matinee.functions.sales import (
    IS_LEAD,
    IS_PAID,
    active_customers,
    count_if,
    normalized_coupon,
    value_or_zero,
    tickets_sold,
)
from matinee.functions.times import month_start, week_start
from matinee.operators.frames import summarize, sum_measures, union_all
from matinee.plans.lakehouse import Lakehouse
from matinee.sources.scratch import materialize

CHART_TOP_N = 5


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month, state and city, with subtotals and a grand total. ``level`` gives each row's grain."""
    rollup_cols = ["month_start", "state", "city"]
    # The rollup duplicates each row once per level, so pre-aggregate by the rollup columns and customer.
    customer_sales_df = summarize(
        Lakehouse.open(spark, data_dir)["silver_bookings"].withColumn(
            "month_start", month_start("booking_date")
        ),
        [*rollup_cols, "customer_id"],
        bookings=count_if(IS_LEAD),
        tickets=tickets_sold(),
        cents=sum_cents("realized_revenue"),
        is_successful_booking="max(is_successful_booking)",
    )
    rollup_df = customer_sales_df.rollup(*rollup_cols).agg(
        expr(
            "elt(bit_count(grouping_id()) + 1, 'city', 'state', 'month', 'total') AS level"
        ),
        F.sum("bookings").alias("bookings_count"),
        F.sum("tickets").alias("tickets_sold"),
        active_customers().alias("active_customers"),
        from_cents(F.sum("cents")).alias("realized_revenue"),
    )
    return rollup_df.select(
        "level",
        *rollup_cols,
        "bookings_count",
        "tickets_sold",
        "active_customers",
        "realized_revenue",
    )


def city_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily revenue with rolling 7-day, prior 7-day and month-to-date totals."""
    revenue_df = Lakehouse.open(spark, data_dir)["gold_revenue_daily"].filter(
        "booking_date IS NOT NULL"
    )
    daily_df = summarize(
        revenue_df, ["city", "booking_date"], cents=sum_cents("realized_revenue")
    )

    def rolling_revenue(start_offset: int, end_offset: int) -> Column:
        date_window = Window.partitionBy("city").orderBy(unix_date("booking_date"))
        return from_cents(
            zeroifnull(
                F.sum("cents").over(date_window.rangeBetween(start_offset, end_offset))
            )
        )

    month_to_date_window = Window.partitionBy(
        "city", month_start("booking_date")
    ).orderBy("booking_date")
    trend_cols = {
        "realized_revenue": from_cents("cents"),
        "revenue_7d": rolling_revenue(-6, 0),
        "revenue_prior_7d": rolling_revenue(-13, -7),
        "revenue_month_to_date": from_cents(F.sum("cents").over(month_to_date_window)),
    }
    growth_ratio = try_divide("revenue_7d", "revenue_prior_7d")
    return (
        daily_df.withColumns(trend_cols)
        .withColumn("growth_ratio", growth_ratio)
        .drop("cents")
    )


def top_movies_by_city_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top movies by revenue per city and week, with each movie's share of the city's weekly revenue."""
    movie_sales_df = summarize(
        Lakehouse.open(spark, data_dir)["gold_occupancy_daily"].withColumn(
            "week_start", week_start("show_date")
        ),
        ["week_start", "city", "movie_id", "movie_title"],
        **sum_measures("shows_scheduled", "booked_seats"),
        cents=sum_cents("realized_revenue"),
    )
    city_week_window = Window.partitionBy("week_start", "city")
    return movie_sales_df.select(
        "week_start",
        "city",
        row_number()
        .over(city_week_window.orderBy(desc("cents"), "movie_id"))
        .alias("chart_position"),
        "movie_id",
        "movie_title",
        "shows_scheduled",
        "booked_seats",
        from_cents("cents").alias("realized_revenue"),
        ratio("cents", F.sum("cents").over(city_week_window)).alias("revenue_share"),
    ).filter(f"chart_position <= {CHART_TOP_N}")


def movie_run_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's performance by week since release, with the week-over-week revenue ratio (``hold_ratio``).

    Shows before the release date count as week 0.
    """
    lakehouse = Lakehouse.open(spark, data_dir)
    volume_measures = sum_measures("shows_scheduled", "booked_seats", "total_capacity")
    daily_df = summarize(
        lakehouse["gold_occupancy_daily"],
        ["movie_id", "movie_title", "show_date"],
        **volume_measures,
        cents=sum_cents("realized_revenue"),
    )
    daily_df = daily_df.join(
        lakehouse["silver_movies"].select("movie_id", "release_date"), "movie_id"
    )
    run_week = expr(
        "int(if(show_date < release_date, 0, datediff(show_date, release_date) DIV 7 + 1))"
    )
    weekly_df = summarize(
        daily_df.withColumn("run_week", run_week),
        ["movie_id", "run_week", "movie_title"],
        **volume_measures,
        **sum_measures("cents"),
    )
    movie_window = Window.partitionBy("movie_id").orderBy("run_week")
    return weekly_df.withColumns(
        {
            "occupancy_pct": percentage("booked_seats", "total_capacity"),
            "realized_revenue": from_cents("cents"),
            "cumulative_revenue": from_cents(F.sum("cents").over(movie_window)),
            "hold_ratio": ratio(
                "cents", F.sum("cents").over(movie_window.rangeBetween(-1, -1))
            ),
        }
    ).drop("total_capacity", "cents")


def coupon_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bookings, paid bookings, first purchases, discounts and revenue by coupon."""
    fact_df = Lakehouse.open(spark, data_dir)["silver_bookings"].withColumns(
        {"coupon": normalized_coupon(), "paid": expr(IS_PAID)}
    )
    amount_cols = ["gross_amount", "discount_amount", "realized_revenue"]
    bookings_df = fact_df.select(
        "coupon",
        IS_LEAD,
        "paid",
        "customer_id",
        "booked_at",
        "booking_id",
        *amount_cols,
    )
    bookings_df = materialize(bookings_df, "coupons")
    first_purchases_df = summarize(
        bookings_df.filter("paid"),
        ["customer_id"],
        coupon="min_by(coupon, struct(booked_at IS NULL, booked_at, booking_id))",
        is_first="true",
    )
    return summarize(
        union_all([bookings_df, first_purchases_df]),
        ["coupon"],
        bookings_count=count_if(IS_LEAD),
        paid_bookings=count_if("paid"),
        first_purchases=count_if("is_first"),
        gross_amount=zeroifnull(sum_money(value_or_zero("paid", "gross_amount"))),
        discount_amount=zeroifnull(sum_money(value_or_zero("paid", "discount_amount"))),
        realized_revenue=sum_money("realized_revenue"),
    )
