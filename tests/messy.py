"""Small synthetic feeds with a high rate of edge cases that are rare in real data.

Keys have multiple versions, often with tied timestamps. The data is skewed: a single customer, show, booking, theater
and city each account for a third of the related rows. Any value may be null, malformed, out of range or unparseable.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta

from tests.builders import booking, customer, movie, payment, show, theater

_START_TIME = datetime(2024, 12, 29, 23, 0)
_UNPARSEABLE_TIMESTAMPS = (
    "",
    "n/a",
    "31/01/2025",
    "1736942400",
    "2025-02-30",
    "2025-01-31T25:00:00",
    "18:30:00",
)
_DELIVERY_DATES = (
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 31),
    date(2025, 2, 1),
    date(2025, 2, 20),
)


def generate_messy_feeds(seed: int = 7) -> dict[str, list[dict]]:
    """Generate shuffled records for the six feeds, keyed by feed name."""
    generator = _MessyRecordGenerator(seed)
    return {
        "theaters": generator.versions(generator.theater, 60),
        "movies": generator.versions(generator.movie, 20),
        "customers": generator.versions(generator.customer, 40),
        "shows": generator.versions(generator.show, 200),
        "bookings": generator.versions(generator.booking, 900),
        "payments": generator.versions(generator.payment, 1_500),
    }


class _MessyRecordGenerator(random.Random):
    def versions(self, make_record: Callable[[int], dict], n_keys: int) -> list[dict]:
        """Generate versions of ``n_keys`` entities. Entity 0 is a hot key with a third of them; its latest version is valid."""
        records = [
            {
                **make_record(0),
                "updated_at": "2025-02-19T00:00:00",
                "delivery_date": _DELIVERY_DATES[0],
            }
        ]
        for number in [*range(1, n_keys), *[0] * (n_keys // 2)]:
            base_record = make_record(number)
            for _ in range(self.randint(1, 3)):
                field, value = self.choice(list(make_record(number).items()))
                updated_at = self.time_text(
                    self.moment() if number == 0 else _START_TIME + self.days(0, 9, 40)
                )
                record = self.damaged(
                    {**base_record, field: value, "updated_at": updated_at}
                )
                records += [
                    {**record, "delivery_date": self.choice(_DELIVERY_DATES)}
                ] * self.choice((1, 1, 1, 2))
        self.shuffle(records)
        return records

    def damaged(self, record: dict) -> dict:
        return {
            name: self.spoil(value) if self.random() < 0.03 else value
            for name, value in record.items()
        }

    def spoil(self, value):
        if isinstance(value, str):
            is_timestamp = value.startswith("202")
            return self.choice(
                [
                    None,
                    *(
                        _UNPARSEABLE_TIMESTAMPS
                        if is_timestamp
                        else ("", value.swapcase(), f"{value} ", "é'\"😀")
                    ),
                ]
            )
        return (
            self.choice([None, -value, 0 * value, 50 * value])
            if type(value) in (int, float)
            else None
        )

    def key(self, prefix: str, n_keys: int) -> str:
        return f"{prefix}{0 if self.random() < 1 / 3 else self.randrange(n_keys + 1)}"

    def days(self, *choices: int) -> timedelta:
        return timedelta(days=self.choice(choices))

    def moment(self) -> datetime:
        """Pick a timestamp from a small set, many of which fall near a week or month boundary."""
        return (
            _START_TIME
            + self.days(0, 1, 2, 7, 8, 14, 33, 35, 42)
            + timedelta(minutes=10 * self.randrange(14))
        )

    def time_text(self, timestamp: datetime) -> str:
        ist_timestamp = timestamp + timedelta(hours=5, minutes=30)
        return self.choice(
            [
                timestamp.isoformat(),
                f"{timestamp}.000",
                f"{timestamp.isoformat()}Z",
                f"{ist_timestamp}+05:30",
            ]
        )

    def theater(self, number: int) -> dict:
        city = "Mumbai" if number % 3 == 0 else self.choice(("Pune", "Kochi", None))
        return theater(
            f"T{number}",
            city=city,
            screens_count=self.randint(1, 9),
            seat_capacity=self.randint(1, 999),
        )

    def movie(self, number: int) -> dict:
        return movie(
            f"M{number}",
            genre=self.choice(("Drama", "Action", "Écran", None)),
            release_date=str(self.moment().date()),
            imdb_rating=self.choice((3.0, 6.5, 8.0)),
        )

    def customer(self, number: int) -> dict:
        return customer(
            f"C{number}",
            email=f"{self.key('person', 60)}@example.com",
            phone=self.choice(("0000000000", f"555000{self.randrange(30):04d}")),
            loyalty_tier=self.choice(("Bronze", "Gold", None)),
            birth_year=self.randint(1970, 2010),
        )

    def show(self, number: int) -> dict:
        start = self.moment() + timedelta(hours=self.choice((0, 14, 19)))
        return show(
            f"S{number}",
            theater_id=self.key("T", 60) if number else "T0",
            screen_id=self.choice("AAB"),
            movie_id=self.key("M", 20) if number else "M0",
            show_date=str(start.date()),
            show_start_ts=self.time_text(start),
            show_end_ts=self.time_text(
                start + timedelta(minutes=self.choice((10, 60, 120, 20_000)))
            ),
            available_seats=self.choice((3, 8, 16, 800)),
            show_status=self.choice(("SCHEDULED", "COMPLETED", "CANCELLED")),
        )

    def booking(self, number: int) -> dict:
        return booking(
            f"B{number}",
            customer_id=self.key("C", 40),
            show_id=self.key("S", 200) if number else "S0",
            booked_at=self.time_text(
                _MessyRecordGenerator(number).moment() if number else self.moment()
            ),
            tickets_count=self.randint(1, 10),
            discount_amount=self.choice((0.0, 0.07, 20.0)),
            net_amount=self.choice((210.0, 1.01, 99.99)),
            booking_status=(
                self.choice(("CONFIRMED", "CONFIRMED", "PENDING", "CANCELLED"))
                if number
                else "CONFIRMED"
            ),
            coupon_code=self.choice((None, None, "SAVE", " save ", "été")),
        )

    def payment(self, number: int) -> dict:
        booking_id = self.key("B", 900)
        delay = timedelta(seconds=self.choice((-1, 0, 300, 1_200, 1_201)))
        gateway, failure_weight = self.choice(
            (("North", 1), ("North", 1), ("South", 6))
        )
        return payment(
            f"P{number}",
            booking_id=booking_id,
            payment_ts=self.time_text(
                _MessyRecordGenerator(int(booking_id[1:])).moment() + delay
            ),
            gateway_name=gateway,
            payment_status=self.choice(
                ["SUCCESS"] * 4 + ["FAILED"] * failure_weight + ["REFUNDED", "PENDING"]
            ),
            transaction_amount=self.choice((210.0, 1.01, 99.99)),
            refund_amount=self.choice((0.0, 0.0, 0.1, 210.0, None)),
            gateway_latency_ms=self.randint(1, 3_000),
            retry_count=self.randrange(3),
        )
