"""Business definitions of sales and revenue.

A *payment* is successful when its status is SUCCESS. A *booking* is successful when it is CONFIRMED and has a
successful payment; only then do its tickets count as sold. Revenue is derived from payments, regardless of the
booking status. Statuses must match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

# SQL predicates on a booking fact row and on a show, respectively.
IS_SOLD = "is_successful_booking = 1"
IS_NOT_CANCELLED = "show_status IS DISTINCT FROM 'CANCELLED'"

# The fact table repeats a booking for each payment and flags one row as the lead, preferring a successful one.
# Counting lead rows counts each booking once without shuffling the booking ids.
IS_LEAD = "_is_lead"
IS_PAID = f"{IS_LEAD} AND {IS_SOLD}"


def flag(condition: str) -> Column:
    """Return 1 where a SQL condition is true and 0 where it is false or null."""
    return expr(f"int(({condition}) IS TRUE)")


def net_collected_amount() -> Column:
    """Return the amount the gateway collected for a payment, net of refunds.

    The result is negative if the refund exceeds the payment, and null if the refund amount is unknown.
    """
    return expr("""CASE payment_status
            WHEN 'SUCCESS' THEN transaction_amount
            WHEN 'REFUNDED' THEN transaction_amount - refund_amount
            ELSE 0 END""")


def realized_revenue() -> Column:
    """Return the revenue earned from a payment. Unlike the net collected amount, it is never negative or null."""
    return expr(
        "if(payment_status IN ('SUCCESS', 'REFUNDED'),"
        " greatest(transaction_amount - ifnull(refund_amount, 0), 0), 0)"
    )


def value_or_zero(condition: str, column: str) -> Column:
    """Return the column's value where a SQL condition is true, and 0 otherwise."""
    return expr(f"if({condition}, {column}, 0)")


def count_if(condition: str) -> Column:
    """Aggregate: count the rows that satisfy a SQL condition."""
    return expr(f"count_if({condition})")


def tickets_sold() -> Column:
    """Aggregate: sum the tickets of successful rows in the booking fact table."""
    return F.sum(value_or_zero(IS_SOLD, "tickets_count"))


def active_customers() -> Column:
    """Aggregate: count the distinct customers of successful rows in the booking fact table."""
    return expr(f"count(DISTINCT if({IS_SOLD}, customer_id, NULL))")


def normalized_coupon() -> Column:
    """Return the booking's coupon code trimmed and uppercased, or null if it is missing or blank."""
    return expr("nullif(upper(trim(coupon_code)), '')")
