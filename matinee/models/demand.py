"""Demand models: theater and movie demand factors, and a seat sales forecast for each upcoming show."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit

from matinee import settings
from matinee.functions.sales import IS_NOT_CANCELLED
from matinee.models.rates import new_model_path, log_model_metrics, train_and_predict
from matinee.operators.frames import summarize, sum_measures, union_all
from matinee.operators.skew import find_hot_keys, join_lookup
from matinee.plans.gold import show_sales
from matinee.plans.lakehouse import Lakehouse
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

FACTOR_ITERATIONS = 10
SHOW_FEATURES = "day_part is_weekend_show city_segment hall_class price_class rating_class age_class".split()
# Smoothing prior: added to both actual and predicted seats to shrink each theater's correction factor toward 1.
THEATER_PRIOR_SEATS = 100


def theater_movie_demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand factors that separate each theater's effect from the effect of the movies it screens."""
    return fit_demand_factors(Lakehouse.open(spark, data_dir)["gold_occupancy_daily"])


def fit_demand_factors(
    occupancy: DataFrame, iterations: int = FACTOR_ITERATIONS
) -> DataFrame:
    """Fit ``booked_seats = total_capacity * movie factor * theater factor`` by alternating updates.

    The input is pre-aggregated to one row per theater and movie. Each iteration materializes its movie factors,
    which truncates the lineage and gives the optimizer accurate size statistics for this small table.
    """
    seat_aggs = sum_measures("total_capacity", "booked_seats")
    pair_totals = materialize(
        summarize(occupancy, ["movie_id", "theater_id"], **seat_aggs), "cells"
    )

    def fit_factors(key: str, weighted_totals: DataFrame) -> DataFrame:
        factor = (
            "ifnull(try_divide(sum(booked_seats), sum(total_capacity * factor)), 0)"
        )
        return summarize(weighted_totals, [key], **seat_aggs, factor=factor)

    weighted = pair_totals.withColumn("factor", lit(1.0))
    for _ in range(iterations):
        movie_factors = materialize(fit_factors("movie_id", weighted), "factors")
        theater_factors = fit_factors(
            "theater_id",
            pair_totals.join(movie_factors.select("movie_id", "factor"), "movie_id"),
        )
        weighted = pair_totals.join(
            theater_factors.select("theater_id", "factor"), "theater_id"
        )
    return union_all(
        factors.selectExpr(
            f"'{entity}' AS entity_type",
            f"{entity}_id AS entity_id",
            *seat_aggs,
            "factor",
        )
        for entity, factors in {
            "movie": movie_factors,
            "theater": theater_factors,
        }.items()
    )


def show_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the predicted seat sales for each show on or after the cutoff date.

    A logistic regression predicts occupancy from the show's time slot, hall, price and movie attributes, so it
    also covers new movies. Predictions are then scaled by each theater's historical ratio of actual to predicted sales.
    """
    warehouse = Warehouse.for_output(spark, output_dir)
    shows = materialize(build_show_features(Lakehouse.open(spark, data_dir)), "shows")
    is_past = col("show_date") < settings.get_cutoff_date(spark)
    path = new_model_path(warehouse, "show_demand")
    empty_seats = "greatest(available_seats - booked_seats, 0)"
    scored = train_and_predict(
        shows, is_past, SHOW_FEATURES, "booked_seats", empty_seats, path, "occupancy"
    )

    actual = F.sum("booked_seats")
    expected = expr("sum(occupancy * available_seats)")
    correction = (actual + THEATER_PRIOR_SEATS) / (expected + THEATER_PRIOR_SEATS)
    corrections = summarize(
        scored.filter(is_past), ["theater_id"], correction=correction
    )
    corrections = warehouse.replace(
        "show_demand_theater_corrections", corrections, model_path=path
    )
    [hot_theaters] = find_hot_keys(shows, "theater_id")
    upcoming = join_lookup(
        scored.filter(~is_past),
        corrections,
        "theater_id",
        "left",
        hot_theaters,
        "show_id",
    ).selectExpr(
        "show_id",
        "show_date",
        "available_seats",
        "booked_seats",
        "least(occupancy * ifnull(correction, 1), 1) * available_seats AS predicted_seats",
    )
    forecast = warehouse.replace("show_demand_forecast", upcoming)

    past_mean = shows.filter(is_past).agg(avg("booked_seats")).scalar()
    metrics = summarize(
        forecast.withColumn("past_mean", past_mean),
        [],
        scored_rows="count(1)",
        mean_absolute_error="avg(abs(predicted_seats - booked_seats))",
        baseline_absolute_error="avg(abs(past_mean - booked_seats))",
    )
    log_model_metrics(warehouse, "show_demand", path, metrics)
    return forecast


def build_show_features(lakehouse: Lakehouse) -> DataFrame:
    """Return non-cancelled shows with their sales and the features known at scheduling time."""
    shows = show_sales(
        lakehouse["silver_shows"].filter(IS_NOT_CANCELLED), lakehouse["silver_bookings"]
    )
    shows = shows.join(
        lakehouse["silver_movies"].select("movie_id", "release_date", "imdb_rating"),
        "movie_id",
    )
    binned_features = {
        "hall_class": expr("floor(2 * log2(available_seats))"),
        "price_class": expr("floor(2 * log2(base_price))"),
        "rating_class": expr("floor(imdb_rating)"),
        "age_class": expr(
            "least(floor(2 * log2(1 + greatest(datediff(show_date, release_date), 0) / 7)), 8)"
        ),
    }
    base_columns = [
        "show_id",
        "show_date",
        "theater_id",
        "available_seats",
        "booked_seats",
    ]
    return shows.withColumns(binned_features).select(*base_columns, *SHOW_FEATURES)
