"""Marketing reports: segmentation, customer value, cohort retention, audience overlap and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, desc, expr, row_number, try_divide

from matinee.functions.money import from_cents, sum_cents, sum_money
from matinee.functions.sales import (
    IS_LEAD,
    IS_PAID,
    IS_SOLD,
    active_customers,
    count_if,
    value_or_zero,
    tickets_sold,
)
from matinee.functions.times import week_start
from matinee.operators.components import connected_components
from matinee.operators.cooccurrence import count_cooccurrences
from matinee.operators.frames import summarize, sum_measures
from matinee.operators.skew import find_hot_keys, join_lookup
from matinee.plans.lakehouse import Lakehouse
from matinee.plans.views import get_paid_bookings
from matinee.sources.scratch import materialize

OVERLAP_TOP_N = 10
OVERLAP_MIN_CUSTOMERS = 3


def audience_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by loyalty tier, age band and genre. A ``genre_index`` above 1 means the segment favors the genre."""
    segment_sales_df = summarize(
        Lakehouse.open(spark, data_dir)["silver_bookings"],
        ["loyalty_tier", "age_band", "genre"],
        active_customers=active_customers(),
        tickets_sold=tickets_sold(),
        realized_revenue=sum_money("realized_revenue"),
    )
    segment_sales_df = materialize(segment_sales_df, "segments")
    ticket_sum = F.sum("tickets_sold")
    segment_share = try_divide(
        "tickets_sold", ticket_sum.over(Window.partitionBy("loyalty_tier", "age_band"))
    )
    overall_share = try_divide(
        ticket_sum.over(Window.partitionBy("genre")),
        segment_sales_df.agg(ticket_sum).scalar(),
    )
    return segment_sales_df.withColumn(
        "genre_index", try_divide(segment_share, overall_share)
    )


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency, monetary value (RFM) and favorite genre for every valid customer.

    Recency is measured from the latest booking date in the data, so reruns give the same result.
    """
    lakehouse = Lakehouse.open(spark, data_dir)
    count_measures = {
        "bookings_count": count_if(IS_LEAD),
        "paid_bookings": count_if(IS_PAID),
        "tickets_bought": F.sum(value_or_zero(IS_PAID, "tickets_count")),
    }
    customer_genres_df = summarize(
        lakehouse["silver_bookings"],
        ["customer_id", "genre"],
        **count_measures,
        cents=sum_cents("realized_revenue"),
        last_paid_date=f"max(booking_date) FILTER (WHERE {IS_PAID})",
        last_date="max(booking_date)",
    )
    customer_totals_df = summarize(
        customer_genres_df,
        ["customer_id"],
        **sum_measures(*count_measures),
        realized_revenue=from_cents(F.sum("cents")),
        last_paid_date="max(last_paid_date)",
        last_date="max(last_date)",
        favorite="min(struct(-tickets_bought, genre)) FILTER (WHERE genre IS NOT NULL AND tickets_bought > 0)",
    )
    customer_totals_df = materialize(customer_totals_df, "buyers")
    as_of_date = customer_totals_df.agg(F.max("last_date")).scalar()
    customers_df = lakehouse["silver_customers"].join(
        customer_totals_df, "customer_id", "left"
    )
    return customers_df.fillna(0, [*count_measures, "realized_revenue"]).select(
        "customer_id",
        "loyalty_tier",
        "marketing_opt_in",
        *count_measures,
        "realized_revenue",
        "last_paid_date",
        datediff(as_of_date, "last_paid_date").alias("recency_days"),
        col("favorite.genre").alias("favorite_genre"),
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of first purchase."""
    sales_df = Lakehouse.open(spark, data_dir)["silver_bookings"].filter(
        f"{IS_SOLD} AND booking_date IS NOT NULL"
    )
    sales_df = sales_df.withColumn("week", week_start("booking_date"))
    # Pre-aggregate by customer and week, so the number of weeks bounds even the busiest customer's window partition.
    customer_weeks_df = summarize(
        sales_df, ["customer_id", "week"], cents=sum_cents("realized_revenue")
    )
    customer_weeks_df = customer_weeks_df.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
    )
    cohort_weeks_df = summarize(
        customer_weeks_df,
        ["cohort_week", "week"],
        active_customers="count(1)",
        cents="sum(cents)",
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_week"))
    return cohort_weeks_df.withColumn("cohort_size", cohort_size).select(
        "cohort_week",
        expr("int(datediff(week, cohort_week) DIV 7) AS week_offset"),
        "cohort_size",
        "active_customers",
        expr("active_customers / cohort_size AS retention_rate"),
        from_cents("cents").alias("realized_revenue"),
    )


def movie_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most similar movies for each movie, ranked by the exact Jaccard similarity of their audiences."""
    cooccurrences_df = materialize(
        count_cooccurrences(
            get_paid_bookings(Lakehouse.open(spark, data_dir)),
            "customer_id",
            "movie_id",
        ),
        "overlap",
    )
    audience_sizes_df = cooccurrences_df.filter("item = other_item").select(
        "item", "shared"
    )
    pairs_df = (
        cooccurrences_df.filter(
            f"item != other_item AND shared >= {OVERLAP_MIN_CUSTOMERS}"
        )
        .join(audience_sizes_df.toDF("item", "audience"), "item")
        .join(audience_sizes_df.toDF("other_item", "other_audience"), "other_item")
        .withColumn("similarity", expr("shared / (audience + other_audience - shared)"))
    )
    similarity_window = Window.partitionBy("item").orderBy(
        desc("similarity"), "other_item"
    )
    ranked_df = pairs_df.withColumn(
        "overlap_rank", row_number().over(similarity_window)
    )
    return ranked_df.filter(f"overlap_rank <= {OVERLAP_TOP_N}").selectExpr(
        "item AS movie_id",
        "overlap_rank",
        "other_item AS other_movie_id",
        "shared AS shared_customers",
        "similarity",
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared email or phone, so distinct people can be counted."""
    return cluster_accounts(Lakehouse.open(spark, data_dir)["silver_customers"])


def cluster_accounts(customers_df: DataFrame) -> DataFrame:
    """Return each account with its cluster ID (the smallest customer ID in the cluster) and cluster size.

    Phone numbers made of one repeated character are placeholders and are ignored. Accounts that share a contact
    are each linked to the one with the smallest ID, which needs one edge per account instead of one per pair.
    """
    accounts_df = customers_df.selectExpr(
        "customer_id",
        "concat('email:', trim(email)) AS email",
        "if(phone = repeat(left(phone, 1), length(phone)), NULL, concat('phone:', phone)) AS phone",
    )
    accounts_df = materialize(accounts_df, "accounts")
    contacts_df = accounts_df.selectExpr(
        "customer_id", "explode(array(email, phone)) AS contact"
    ).dropna()
    contact_stats_df = summarize(
        contacts_df, ["contact"], first_account="min(customer_id)", accounts="count(1)"
    )
    [hot_keys] = find_hot_keys(contacts_df, "contact")
    edges_df = join_lookup(
        contacts_df,
        contact_stats_df.filter("accounts > 1"),
        "contact",
        "inner",
        hot_keys,
        "customer_id",
    )
    edges_df = edges_df.filter("customer_id != first_account").selectExpr(
        "first_account AS a", "customer_id AS b"
    )
    clusters_df = connected_components(edges_df).withColumnRenamed(
        "node", "customer_id"
    )
    return accounts_df.join(clusters_df, "customer_id", "left").selectExpr(
        "customer_id",
        "ifnull(component, customer_id) AS cluster_id",
        "ifnull(component_size, 1) AS cluster_size",
    )
