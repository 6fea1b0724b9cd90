"""Movie recommendations based on each customer's genre affinity and the schedule in their home city.

A movie's score is its share of upcoming seats in the customer's home city, or its down-weighted national share
if that is higher, boosted by the genre's share of the customer's history. This also ranks the many cold-start
movies that are scheduled but have no viewers yet, which collaborative filtering cannot score.

Customers are never cross joined with the full catalog. Within a candidate list (one per market and genre), the
ranking is the same for every customer, so the exact top N is always among the first unseen movies of a few lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number

from matinee import settings
from matinee.functions.sales import IS_NOT_CANCELLED
from matinee.models.rates import log_model_metrics
from matinee.operators.frames import summarize
from matinee.plans.lakehouse import Lakehouse
from matinee.plans.views import get_paid_bookings
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

RECOMMENDATIONS = "movie_recommendations"
NUM_RECOMMENDATIONS = 10
# Weight of the national seat share relative to the home city share, and the maximum boost from genre affinity.
NATIONAL_WEIGHT = 0.25
GENRE_AFFINITY_WEIGHT = 8

_NATIONAL = "'national'"
_HOME = "concat('city:', city)"
_ANY_GENRE = "'any'"
_OWN_GENRE = "concat('genre:', genre)"


def movie_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the top ten unseen movies scheduled on or after the cutoff date for each customer with earlier visits."""
    warehouse = Warehouse.for_output(spark, output_dir)
    lakehouse = Lakehouse.open(spark, data_dir)
    cutoff = settings.get_cutoff_date(spark)
    bookings = get_paid_bookings(lakehouse).withColumn(
        "is_history", col("booking_date") < cutoff
    )
    visits = materialize(
        bookings.select(
            "customer_id", "movie_id", "genre", "city", "is_history"
        ).distinct(),
        "visits",
    )
    upcoming = lakehouse["silver_shows"].filter(col("show_date") >= cutoff)
    recommendations = warehouse.replace(
        RECOMMENDATIONS, recommend(visits.filter("is_history"), upcoming)
    )

    holdout = (
        visits.filter("NOT is_history")
        .selectExpr("customer_id", "movie_id", "true AS is_hit")
        .distinct()
    )
    metrics = summarize(
        recommendations.join(holdout, ["customer_id", "movie_id"], "left"),
        [],
        scored_rows="count(1)",
        hits="count(is_hit)",
        hit_rate="try_divide(count(is_hit), count(1))",
    )
    log_model_metrics(
        warehouse, RECOMMENDATIONS, warehouse.folder(RECOMMENDATIONS), metrics
    )
    return recommendations


def recommend(
    history: DataFrame, upcoming_shows: DataFrame, length: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return the top unseen scheduled movies for each customer in ``history`` (visits with movie, genre and city)."""
    # The collected set is bounded by the catalog size, regardless of how many visits the account has.
    profiles = summarize(
        history,
        ["customer_id"],
        seen=f"collect_set(struct(movie_id, {_OWN_GENRE} AS section))",
        home=f"mode({_HOME}, true)",
    )
    genre_seen_count = "size(seen) - size(array_remove(seen.section, section))"
    candidate_lists = (
        profiles.selectExpr(
            "*", f"explode(array_union(array({_ANY_GENRE}), seen.section)) AS section"
        )
        .selectExpr(
            "customer_id",
            "section",
            "seen.movie_id AS seen",
            f"1 + {GENRE_AFFINITY_WEIGHT} * ({genre_seen_count}) / (size(seen) + 2) AS taste",
            f"stack(2, home, 1D, {_NATIONAL}, {NATIONAL_WEIGHT}D) AS (market, nearness)",
        )
        .join(
            materialize(_rank_candidate_movies(upcoming_shows), "shelves"),
            ["market", "section"],
        )
    )
    unseen = f"filter(slice(movies, 1, {length} + size(seen)), m -> NOT array_contains(seen, m.movie_id))"
    candidates = candidate_lists.selectExpr(
        "customer_id",
        "taste * nearness AS weight",
        f"inline(slice({unseen}, 1, {length}))",
    )
    scored = summarize(
        candidates, ["customer_id", "movie_id"], score="max(weight * share)"
    )
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "movie_id")
    rank = row_number().over(rank_window).alias("recommendation_rank")
    return scored.select("customer_id", rank, "movie_id", "score").filter(
        f"recommendation_rank <= {length}"
    )


def _rank_candidate_movies(upcoming_shows: DataFrame) -> DataFrame:
    """Return the scheduled movies per market and genre (``section``), sorted by descending share of market seats."""
    market_seats = summarize(
        upcoming_shows.selectExpr(
            "*", f"explode(array({_NATIONAL}, {_HOME})) AS market"
        ),
        ["market", "movie_id", "genre"],
        seats=f"1 + sum(if({IS_NOT_CANCELLED}, double(available_seats), 0))",
    )
    shares = market_seats.withColumn(
        "share", col("seats") / F.sum("seats").over(Window.partitionBy("market"))
    )
    return summarize(
        shares.selectExpr(
            "*", f"explode(array({_ANY_GENRE}, {_OWN_GENRE})) AS section"
        ),
        ["market", "section"],
        movies="sort_array(collect_list(struct(-share AS descending, movie_id, share)))",
    )
