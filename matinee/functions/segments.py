"""Business segments for cities, movies, customers and show times."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when


@dataclass(frozen=True)
class Bucketizer:
    """Maps numeric values to bucket labels. Thresholds are checked in order and the first match is used."""

    comparison: str
    limits: dict[str, float]
    otherwise: str

    def label(self, column: str) -> Column:
        """Return the bucket label for a column. Nulls match no threshold and get the ``otherwise`` label."""
        branches = " ".join(
            f"WHEN {column} {self.comparison} {threshold} THEN '{label}'"
            for label, threshold in self.limits.items()
        )
        return expr(f"CASE {branches} ELSE '{self.otherwise}' END")


# Age in years, rating out of ten, days since release, and UTC hour of the show's start.
AGE_BUCKETS = Bucketizer(
    "<", {"18_to_24": 25, "25_to_34": 35, "35_to_44": 45}, "45_plus"
)
CONTENT_SEGMENTS = Bucketizer(">=", {"high_acclaim": 8.0, "mass_market": 6.5}, "niche")
RELEASE_WINDOWS = Bucketizer(
    "<=", {"new_release": 30, "recent_release": 120}, "catalog_title"
)
DAY_PARTS = Bucketizer(
    "<", {"morning": 12, "afternoon": 17, "prime_time": 21}, "late_night"
)

# Cities classified as metro markets, spelled exactly as in the theater feed.
METRO_CITIES = ("Mumbai", "Delhi", "Bengaluru", "Hyderabad", "Chennai", "Kolkata")


def city_segment(column: str) -> Column:
    """Return ``metro`` for metro cities and ``growth_market`` for all other values, including null."""
    return when(col(column).isin(*METRO_CITIES), "metro").otherwise("growth_market")


def is_weekend(column: str) -> Column:
    """Return whether a date is a Saturday or Sunday. Null dates return false."""
    return expr(f"(weekday({column}) >= 5) IS TRUE")
