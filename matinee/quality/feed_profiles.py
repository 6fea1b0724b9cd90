"""Profile raw feed data before validation: column values, timestamps, record versions and delivery lag."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from matinee.functions.times import parse_date, parse_time, utc_date, utc_midnight
from matinee.operators.frames import summarize, union_all
from matinee.plans.lakehouse import Lakehouse
from matinee.sources.feeds import FEEDS, Feed

# A record delivered more than this many days after its updated_at date counts as late.
MAX_ON_TIME_DELAY_DAYS = 1


def parse_feed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null, unparseable and parsed counts and the value range of each date and timestamp column."""

    def build_timestamp_structs(feed: Feed) -> dict[str, Column]:
        parsed = {name: parse_time(name) for name in (*feed.times, "updated_at")}
        parsed |= {name: utc_midnight(parse_date(name)) for name in feed.dates}
        return {
            name: struct(isnull(name).alias("missing"), parsed[name].alias("instant"))
            for name in parsed
        }

    return _profile_columns(
        Lakehouse.open(spark, data_dir),
        build_timestamp_structs,
        null_count="sum(if(missing, occurrences, 0))",
        unreadable_count="sum(if(NOT missing AND instant IS NULL, occurrences, 0))",
        parsed_count="sum(if(instant IS NULL, 0, occurrences))",
        distinct_values="count(instant)",
        earliest="min(instant)",
        latest="max(instant)",
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, exact cardinality and range of every feed column, as a basis for writing rules."""

    def build_value_structs(feed: Feed) -> dict[str, Column]:
        field_by_type = {
            "string": "text",
            "bigint": "whole",
            "double": "fraction",
            "boolean": "truth",
        }

        def to_value_struct(name: str, column_type: str) -> Column:
            field_exprs = (
                f"CAST({name if field_type == column_type else 'NULL'} AS {field_type}) AS {field}"
                for field_type, field in field_by_type.items()
            )
            return expr(f"struct({', '.join(field_exprs)})")

        return {
            name: to_value_struct(name, column_type)
            for name, column_type in feed.record_types.items()
        }

    is_null = "text IS NULL AND whole IS NULL AND fraction IS NULL AND truth IS NULL"
    return _profile_columns(
        Lakehouse.open(spark, data_dir),
        build_value_structs,
        row_count="sum(occurrences)",
        null_count=f"sum(if({is_null}, occurrences, 0))",
        distinct_count=f"count_if(NOT ({is_null}))",
        blank_count="if(column_type = 'string', sum(if(trim(text) = '', occurrences, 0)), NULL)",
        max_length="max(length(text))",
        min_value="min(coalesce(fraction, double(whole)))",
        max_value="max(coalesce(fraction, double(whole)))",
    )


def latest_record_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest update time and delivery date, version count and tie count for every key of every feed.

    ``tied_versions`` above 1 means that distinct rows share the latest update time and delivery date, so their
    field values break the tie. Duplicates, ties and versions are each counted by a distributed aggregation,
    never in a single task.
    """
    lakehouse = Lakehouse.open(spark, data_dir)

    def count_row_duplicates(feed: Feed) -> DataFrame:
        distinct_df = summarize(
            lakehouse[f"bronze_{feed.name}"], list(feed.column_types), copies="count(1)"
        )
        key_columns = [lit(feed.name).alias("feed"), col(feed.key).alias("record_key")]
        return distinct_df.select(
            *key_columns,
            parse_time("updated_at").alias("updated_at"),
            "delivery_date",
            "copies",
        )

    version_counts_df = summarize(
        union_all(map(count_row_duplicates, FEEDS)),
        ["feed", "record_key", "updated_at", "delivery_date"],
        versions="sum(copies)",
        tied_versions="count(1)",
    )
    key_summary_df = summarize(
        version_counts_df,
        ["feed", "record_key"],
        latest="max(struct(updated_at, delivery_date, tied_versions))",
        version_count="sum(versions)",
    )
    return key_summary_df.select(
        "feed",
        "record_key",
        "latest.updated_at",
        "latest.delivery_date",
        "version_count",
        "latest.tied_versions",
    )


def feed_delivery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row volume, new keys, and resent, late and undated rows per feed and delivery date."""
    lakehouse = Lakehouse.open(spark, data_dir)
    records, new_record_dfs = [], []
    for feed in FEEDS:
        raw_df = lakehouse.delivered(feed).withColumn("feed", lit(feed.name))
        changed_at = parse_time("updated_at").alias("changed_at")
        records.append(
            raw_df.select(
                "feed", "delivery_date", col(feed.key).alias("key"), changed_at
            )
        )
        new_record_dfs.append(
            _mark_first_deliveries(raw_df, list(feed.record_types), "is_new_record")
        )
    records = union_all(records)
    new_keys_df = _mark_first_deliveries(
        records.filter("key IS NOT NULL"), ["key"], "is_new_key"
    )
    lag_df = records.withColumns(
        {"is_row": lit(True), "lag": datediff("delivery_date", utc_date("changed_at"))}
    )
    return summarize(
        union_all([lag_df, new_keys_df, *new_record_dfs]),
        ["feed", "delivery_date"],
        row_count="count(is_row)",
        new_keys="count(is_new_key)",
        resent_rows="count(is_row) - count(is_new_record)",
        late_rows=f"count_if(lag > {MAX_ON_TIME_DELAY_DAYS})",
        undated_rows="count(is_row) - count(lag)",
        max_lag_days="max(lag)",
    )


def _mark_first_deliveries(
    df: DataFrame, key_columns: list[str], flag_column: str
) -> DataFrame:
    """Return one flagged row per feed and distinct value of ``key_columns``, with its earliest delivery date."""
    first_seen_df = summarize(
        df, ["feed", *key_columns], delivery_date="min(delivery_date)"
    )
    return first_seen_df.selectExpr("feed", "delivery_date", f"true AS {flag_column}")


def _profile_columns(
    lakehouse: Lakehouse,
    build_structs: Callable[[Feed], dict[str, Column]],
    **aggregations: str,
) -> DataFrame:
    """Compute ``aggregations`` per feed and column, over the column's distinct values and their ``occurrences``.

    ``build_structs`` returns one struct per profiled column, all with the same schema. All feeds are scanned once and
    share one shuffle, with each (feed, column) pair encoded as an integer. Empty feeds are included in the output.
    """
    label_exprs, unpivoted = [], []
    for feed in FEEDS:
        indexed_structs = []
        for name, value_struct in build_structs(feed).items():
            indexed_structs.append(
                value_struct.withField("column_no", lit(len(label_exprs)))
            )
            label_exprs.append(
                f"struct('{feed.name}', '{name}', '{feed.column_types[name]}')"
            )
        unpivoted.append(
            lakehouse.delivered(feed).select(inline(array(*indexed_structs)))
        )
    unpivoted = union_all(unpivoted)
    value_counts_df = summarize(unpivoted, unpivoted.columns, occurrences="count(1)")
    zero_counts_df = lakehouse.spark.range(0, len(label_exprs), 1, 1).selectExpr(
        "int(id) AS column_no", "0L AS occurrences"
    )
    group_columns = ["feed", "column_name", "column_type"]
    label_lookup_expr = f"inline(slice(array({', '.join(label_exprs)}), column_no + 1, 1)) AS ({', '.join(group_columns)})"
    return summarize(
        union_all([value_counts_df, zero_counts_df]).selectExpr("*", label_lookup_expr),
        group_columns,
        **aggregations,
    ).drop("column_type")
