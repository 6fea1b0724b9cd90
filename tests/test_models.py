"""Tests for model quality on a holdout period and for handling of sparse or malformed training data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from matinee.models import abuse, demand, recommendations, risk, segmentation
from matinee.models.rates import MODEL_QUALITY
from matinee.sources.warehouse import Warehouse
from tests.builders import (
    booking,
    make_df,
    make_lakehouse,
    movie,
    make_empty_feeds,
    payment,
    show,
    theater,
    write_extracts,
)
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    collect_dicts,
    to_arrow_table,
)

CUTOFF = date(2025, 2, 1)


def read_model_metrics(warehouse: Warehouse) -> dict:
    return collect_by_key(warehouse.read(MODEL_QUALITY), "measure", "value")


@pytest.mark.parametrize(
    "job", [risk.payment_failure_model, risk.booking_cancellation_model]
)
def test_classifiers_meet_auc_and_calibration_targets_on_holdout(
    spark, large_sample_dir, warehouse, job
):
    scores = to_arrow_table(job(spark, large_sample_dir, warehouse.root)).to_pandas()
    keys, labels, probabilities = (scores[name] for name in scores.columns)
    assert keys.is_unique and probabilities.between(0, 1).all()
    num_positives = labels.sum()
    auc = (probabilities.rank()[labels == 1].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )
    assert auc >= 0.65
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.03)
    assert read_model_metrics(warehouse)["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_gateway_failure_rates_are_learned_from_training_period_only(spark, tmp_path):
    def make_attempts(day: str, gateway: str | None, num_failures: int) -> list[dict]:
        statuses = ["FAILED"] * num_failures + ["SUCCESS"] * (100 - num_failures)
        overrides = {"payment_ts": day, "gateway_name": gateway, "payment_method": None}
        ids = (f"{day}/{gateway}/{i}" for i in range(100))
        return [
            payment(id_, booking_id=id_, payment_status=status, **overrides)
            for id_, status in zip(ids, statuses)
        ]

    failures = {"Flaky": 60, "Solid": 5, None: 25}
    train_rows = [
        row
        for gateway, count in failures.items()
        for row in make_attempts("2025-01-06", gateway, count)
    ]
    holdout_rows = [
        row
        for gateway in (*failures, "New")
        for row in make_attempts("2025-02-03", gateway, 100)
    ]
    scores = risk.payment_failure_model(
        spark, write_extracts(tmp_path, payments=[*train_rows, *holdout_rows])
    )
    probabilities = collect_by_key(scores, "payment_id", "failure_probability")
    assert len(probabilities) == len(holdout_rows)
    for gateway, count in failures.items():
        assert probabilities[f"2025-02-03/{gateway}/0"] == pytest.approx(
            count / 100, abs=0.02
        )
    assert 0.05 < probabilities["2025-02-03/New/0"] < 0.6


@pytest.mark.parametrize(
    ("history", "expected"),
    [([], 0.0), (["SUCCESS", "REFUNDED"], 0.0), (["FAILED"], 1.0)],
)
def test_predicts_base_rate_when_training_data_lacks_a_class(
    spark, tmp_path, history, expected
):
    unseen = payment(
        "later", payment_ts="2025-02-01", gateway_name=None, payment_method="barter"
    )
    pending = payment("pending", payment_ts="2025-02-01", payment_status="PENDING")
    train_rows = [payment(status, payment_status=status) for status in history]
    scores = risk.payment_failure_model(
        spark, write_extracts(tmp_path, payments=[*train_rows, unseen, pending])
    )
    assert collect_by_key(scores, "payment_id", "failure_probability") == {
        "later": expected
    }


def test_payment_features_have_no_target_leakage(spark):
    outcome = {
        "payment_status": "FAILED",
        "gateway_latency_ms": 9_000,
        "retry_count": 3,
        "updated_at": "2025-01-09",
    }
    succeeded_df, failed_df = (
        risk.build_payment_features(
            make_lakehouse(spark, payments=[attempt]).payment_attempts()
        ).drop("is_failed_payment")
        for attempt in (payment(), payment(**outcome))
    )
    assert_same_rows(failed_df, succeeded_df)


def test_every_holdout_booking_is_scored_once_on_messy_data(spark, messy_dir):
    expected = {
        row["booking_id"]: int(row["booking_status"] == "CANCELLED")
        for row in collect_dicts(run_sql_definition("silver_bookings", messy_dir))
        if row["booking_status"] in ("CONFIRMED", "CANCELLED")
        and (row["booking_date"] or date.min) >= CUTOFF
    }
    scores = risk.booking_cancellation_model(spark, messy_dir)
    assert (
        collect_by_key(
            scores.where("cancel_probability BETWEEN 0 AND 1"),
            "booking_id",
            "is_cancelled",
        )
        == expected
    )


def test_demand_forecast_beats_historical_mean_baseline(
    spark, large_sample_dir, warehouse
):
    forecast = to_arrow_table(
        demand.show_demand_forecast(spark, large_sample_dir, warehouse.root)
    ).to_pandas()
    assert forecast.predicted_seats.between(0, forecast.available_seats).all()
    shows = (
        to_arrow_table(run_sql_definition("show_sales", large_sample_dir))
        .to_pandas()
        .query("show_status != 'CANCELLED'")
    )
    assert sorted(forecast.show_id) == sorted(shows[shows.show_date >= CUTOFF].show_id)
    train_mean = shows[shows.show_date < CUTOFF].seats.astype(float).mean()
    february = forecast[forecast.show_date < date(2025, 3, 1)]
    mae, baseline_mae = (
        (pred - february.booked_seats).abs().mean()
        for pred in (february.predicted_seats, train_mean)
    )
    assert mae <= 0.85 * baseline_mae
    assert (
        read_model_metrics(warehouse)["mean_absolute_error"]
        < read_model_metrics(warehouse)["baseline_absolute_error"]
    )


def test_forecast_applies_time_slot_effect_to_unseen_movie_and_theater(spark, tmp_path):
    seats_by_hour = {"09": 1, "18": 8}
    train_shows = [(f"{hour}/{i}", hour) for hour in seats_by_hour for i in range(20)]
    unseen = {"show_date": "2025-02-01", "theater_id": "T2", "movie_id": "M2"}
    data_dir = write_extracts(
        tmp_path,
        theaters=[theater(), theater("T2", city=None)],
        movies=[movie(), movie("M2", genre=None, release_date="2025-01-24")],
        shows=[
            *(
                show(
                    show_id,
                    show_start_ts=f"2025-01-11T{hour}:00:00",
                    available_seats=10,
                )
                for show_id, hour in train_shows
            ),
            *(
                show(
                    hour,
                    show_start_ts=f"2025-01-11T{hour}:00:00",
                    available_seats=10,
                    **unseen,
                )
                for hour in seats_by_hour
            ),
        ],
        bookings=[
            booking(show_id, show_id=show_id, tickets_count=seats_by_hour[hour])
            for show_id, hour in train_shows
        ],
        payments=[payment(show_id, booking_id=show_id) for show_id, _ in train_shows],
    )
    forecast = demand.show_demand_forecast(spark, data_dir)
    assert collect_by_key(forecast, "show_id", "predicted_seats") == pytest.approx(
        seats_by_hour, abs=0.2
    )


def test_forecast_is_zero_without_training_data(spark, tmp_path):
    data_dir = write_extracts(
        tmp_path,
        shows=[show(show_date="2025-02-01", base_price=None, show_status=None)],
    )
    forecast = demand.show_demand_forecast(spark, data_dir)
    assert collect_by_key(forecast, "show_id", "booked_seats", "predicted_seats") == {
        "S1": (2, 0.0)
    }


def load_watched_and_scheduled_movies(data_dir: str) -> tuple[dict, dict, set]:
    """Return each customer's movies booked before and since the cutoff date, and the movies scheduled since then."""
    shows = collect_by_key(
        run_sql_definition("silver_shows", data_dir), "show_id", "movie_id", "show_date"
    )
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in collect_dicts(
        run_sql_definition("sales", data_dir).select(
            ["is_sold", "booking_date", "customer_id", "show_id"]
        )
    ):
        if row["is_sold"] and row["booking_date"]:
            (train if row["booking_date"] < CUTOFF else holdout)[
                row["customer_id"]
            ].add(shows[row["show_id"]][0])
    return (
        train,
        holdout,
        {movie_id for movie_id, show_date in shows.values() if show_date >= CUTOFF},
    )


def test_each_customer_gets_a_ranked_list_of_unseen_scheduled_movies(spark, messy_dir):
    train, _, scheduled = load_watched_and_scheduled_movies(messy_dir)
    recs_by_customer = defaultdict(list)
    for row in (
        recommendations.movie_recommendations(spark, messy_dir)
        .orderBy("recommendation_rank")
        .collect()
    ):
        recs_by_customer[row.customer_id].append(row)
    assert recs_by_customer.keys() <= train.keys()
    for customer_id, watched in train.items():
        rows, candidates = recs_by_customer[customer_id], scheduled - watched
        assert [row.recommendation_rank for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.movie_id for row in rows} & candidates) == len(rows)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.movie_id))


def test_candidate_pruning_matches_brute_force_scoring(spark):
    rng = random.Random(6)
    genres = {f"M{i:02d}": rng.choice(["Drama", "Action", "", None]) for i in range(30)}
    schedule = [
        (movie_id, rng.choice(["Pune", "Kochi", None]), rng.randint(1, 4))
        for movie_id in [*genres] * 2
    ]
    home_cities = ["Pune", "Goa", None]
    profiles = {
        f"C{size}": (rng.choice(home_cities), rng.sample([*genres], size))
        for size in range(1, 31)
    }

    def compute_seat_shares(shows: list[tuple]) -> Counter:
        seats = Counter(dict.fromkeys((movie_id for movie_id, _, _ in shows), 1))
        for movie_id, _, count in shows:
            seats[movie_id] += count
        return Counter(
            {movie_id: count / seats.total() for movie_id, count in seats.items()}
        )

    def get_top_movies(city: str | None, watched: list[str]) -> list[str]:
        local = compute_seat_shares(
            [row for row in schedule if city and row[1] == city]
        )
        national = compute_seat_shares(schedule)
        genre_counts = Counter(
            genres[movie_id] for movie_id in watched if genres[movie_id] is not None
        )

        def score(movie_id: str) -> float:
            affinity = 1 + recommendations.GENRE_AFFINITY_WEIGHT * genre_counts[
                genres[movie_id]
            ] / (len(watched) + 2)
            return affinity * max(
                local[movie_id], recommendations.NATIONAL_WEIGHT * national[movie_id]
            )

        return sorted(
            genres.keys() - set(watched),
            key=lambda movie_id: (-score(movie_id), movie_id),
        )[:3]

    history = [
        (id_, movie_id, genres[movie_id], city)
        for id_, (city, watched) in profiles.items()
        for movie_id in watched
    ]
    shows = [(*row, genres[row[0]], None) for row in schedule]
    recommended = recommendations.recommend(
        make_df(
            spark,
            "customer_id string, movie_id string, genre string, city string",
            history * 2,
        ),
        make_df(
            spark,
            "movie_id string, city string, available_seats bigint, genre string, show_status string",
            shows,
        ),
        length=3,
    )
    expected = [
        (id_, *rec)
        for id_, profile in profiles.items()
        for rec in enumerate(get_top_movies(*profile), start=1)
    ]
    assert sorted(row[:3] for row in recommended.collect()) == sorted(expected)


def test_recommendation_hit_rate_is_at_least_twice_random_baseline(
    spark, large_sample_dir, warehouse
):
    train, holdout, scheduled = load_watched_and_scheduled_movies(large_sample_dir)
    recommended = collect_dicts(
        recommendations.movie_recommendations(spark, large_sample_dir, warehouse.root)
    )
    hits = sum(row["movie_id"] in holdout[row["customer_id"]] for row in recommended)
    baseline_hits = sum(
        num_recs
        * len(holdout[customer_id] & (scheduled - train[customer_id]))
        / len(scheduled - train[customer_id])
        for customer_id, num_recs in Counter(
            row["customer_id"] for row in recommended
        ).items()
    )
    assert read_model_metrics(warehouse)["hits"] == hits >= 2 * baseline_hits


def test_customer_segments_are_compact_and_reproducible_from_saved_model(
    spark, large_sample_dir, warehouse
):
    published_df = segmentation.customer_behavior_segments(
        spark, large_sample_dir, warehouse.root
    )
    customers = to_arrow_table(published_df).to_pandas()
    log_features = np.log1p(customers[list(segmentation.RFM_FEATURES)].to_numpy(float))
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    segments = customers.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == segments).mean() >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.3 * (points**2).sum()
    model_path = warehouse.notes("customer_segments")["model_path"]
    assert_same_rows(
        segmentation.assign_segments(published_df.drop("segment"), model_path),
        published_df,
    )


def test_segmentation_recovers_five_synthetic_clusters(spark, tmp_path):
    rfm_by_kind = {
        "new": (0, 1, 200),
        "lapsed": (90, 1, 200),
        "regular": (0, 40, 9_000),
        "lost": (90, 40, 9_000),
    }
    rows = [
        (kind, *rfm[:2], rfm[2] + offset / 2)
        for kind, rfm in rfm_by_kind.items()
        for offset in range(30)
    ]
    schema = (
        "kind string, recency_days int, paid_bookings bigint, realized_revenue double"
    )
    customers = make_df(spark, schema, [*rows, *[("free", 10, 6, 0.0)] * 30])
    segmentation.train_segments(customers).save(str(tmp_path / "model"))
    assigned = (
        segmentation.assign_segments(customers, str(tmp_path / "model"))
        .select("kind", "segment")
        .distinct()
    )
    assert sorted(collect_by_key(assigned, "kind", "segment").values()) == list(
        range(5)
    )


def test_segmentation_handles_single_customer(spark, tmp_path):
    segments = segmentation.customer_behavior_segments(spark, write_extracts(tmp_path))
    assert collect_by_key(segments, "customer_id", "segment") == {"C1": 0}


def test_abusive_accounts_outrank_high_volume_legitimate_account(spark):
    def make_bookings(customer_id: str, count: int, **overrides) -> list[dict]:
        return [
            booking(f"{customer_id}/{i}", customer_id=customer_id, **overrides)
            for i in range(count)
        ]

    walk_in = [
        *make_bookings("walk-in", 300),
        booking("group", customer_id="walk-in", tickets_count=9),
    ]
    abusive = [
        *make_bookings("tout", 12, tickets_count=10),
        *make_bookings("clipper", 12, coupon_code="ONCE"),
        *make_bookings("tester", 1),
    ]
    attempts = [payment(f"P{i}", booking_id=f"walk-in/{i}") for i in range(300)]
    attempts += [
        payment(f"F{i}", booking_id="tester/0", payment_status="FAILED")
        for i in range(25)
    ]
    lakehouse = make_lakehouse(
        spark,
        bookings=[*walk_in, *abusive, *make_bookings("casual", 2)],
        payments=attempts,
    )
    assert collect_by_key(
        abuse.score_accounts(lakehouse["silver_bookings"]),
        "customer_id",
        "review_rank",
        "main_sign",
    ) == {
        "tester": (1, "card_testing"),
        "tout": (2, "touting"),
        "clipper": (3, "coupon_abuse"),
        "walk-in": (4, None),
        "casual": (4, None),
    }


@pytest.mark.parametrize(
    "job",
    [
        risk.payment_failure_model,
        risk.booking_cancellation_model,
        demand.show_demand_forecast,
        recommendations.movie_recommendations,
        segmentation.customer_behavior_segments,
        abuse.booking_abuse_scores,
    ],
)
def test_empty_input_produces_no_scores(spark, tmp_path, job):
    assert job(spark, write_extracts(tmp_path, **make_empty_feeds())).isEmpty()
