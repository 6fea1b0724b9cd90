"""Parse and deduplicate the raw record versions of a feed.

Versions are ordered by the parsed ``updated_at`` (unparseable values lowest), then by delivery date, and then
by their raw values in field order. This is a total order, so deduplication is deterministic regardless of
row order or how the rows were split across files and runs.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from matinee.functions.times import parse_date, parse_time
from matinee.operators.versions import latest_by_key
from matinee.sources.feeds import Feed

PARSED_UPDATED_AT = "parsed_updated_at"


def truncate_feed_fields(feed: Feed, last_field: str) -> Feed:
    """Return a copy of the feed without the fields after ``last_field``, for jobs that do not read them.

    Those fields only break ties between versions that match on all earlier fields. Dropping them does not
    change the result, and keeps them out of the scan and the shuffle.
    """
    field_names = list(feed.fields)
    fields = {
        name: feed.fields[name]
        for name in field_names[: field_names.index(last_field) + 1]
    }
    timestamp_fields, date_fields = (
        tuple(name for name in names if name in fields)
        for names in (feed.times, feed.dates)
    )
    return replace(feed, fields=fields, times=timestamp_fields, dates=date_fields)


def get_version_order_columns(feed: Feed) -> list[str]:
    """Return the ``parse_versions`` output columns that order the versions of a key."""
    return [PARSED_UPDATED_AT, "delivery_date", *list(feed.fields)[1:]]


def parse_versions(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Select a feed's raw fields and delivery date, adding a ``parsed_`` column per date or timestamp string."""
    return _with_parsed_fields(_select_ranking_columns(raw_df, feed), feed)


def to_typed_records(versions_df: DataFrame, feed: Feed) -> DataFrame:
    """Replace the date and timestamp strings in ``parse_versions`` output with their parsed values."""
    temporal_fields = (*feed.times, *feed.dates, "updated_at")
    return versions_df.drop(*temporal_fields).withColumnsRenamed(
        {f"parsed_{name}": name for name in temporal_fields}
    )


def get_latest_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest version of each key, valid or not, with dates and timestamps parsed.

    Fields are compared as raw strings and parsed after deduplication, to avoid shuffling both representations.
    """
    latest_df = latest_by_key(
        _select_ranking_columns(raw_df, feed),
        [feed.key],
        get_version_order_columns(feed),
    )
    return to_typed_records(_with_parsed_fields(latest_df, feed), feed)


def get_version_history(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each entity's change history, with one version per key and parseable ``updated_at``."""
    timestamped_df = parse_versions(raw_df, feed).filter(
        f"{PARSED_UPDATED_AT} IS NOT NULL"
    )
    return to_typed_records(
        latest_by_key(
            timestamped_df,
            [feed.key, PARSED_UPDATED_AT],
            get_version_order_columns(feed)[1:],
        ),
        feed,
    )


def _select_ranking_columns(raw_df: DataFrame, feed: Feed) -> DataFrame:
    return raw_df.select(
        *feed.fields, "delivery_date", parse_time("updated_at").alias(PARSED_UPDATED_AT)
    )


def _with_parsed_fields(versions_df: DataFrame, feed: Feed) -> DataFrame:
    timestamp_columns = [
        parse_time(name).alias(f"parsed_{name}") for name in feed.times
    ]
    date_columns = [parse_date(name).alias(f"parsed_{name}") for name in feed.dates]
    return versions_df.select(
        *feed.fields,
        "delivery_date",
        *timestamp_columns,
        PARSED_UPDATED_AT,
        *date_columns,
    )
