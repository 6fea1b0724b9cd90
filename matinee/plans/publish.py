"""Jobs that publish a single silver or gold table.

Each job reads ``data_dir``, overwrites its table and the table's rule counts in ``output_dir``, and
returns the stored rows. ``matinee.plans.refresh`` publishes all tables at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.plans.gold import FACT_COLUMNS
from matinee.plans.lakehouse import Lakehouse
from matinee.plans.silver import SHOW_COLUMNS
from matinee.plans.tables import GOLD_TABLES, TABLES
from matinee.sources.warehouse import Warehouse


def publish_table(
    spark: SparkSession, table_name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one table from its inputs, apply its data quality rules, and store it with its rule counts."""
    lakehouse = Lakehouse.open(spark, data_dir)
    lakehouse.publish(Warehouse.for_output(spark, output_dir), [table_name])
    return lakehouse[table_name].drop(*TABLES[table_name].internal)


def publish_gold(spark: SparkSession, data_dir: str, warehouse: Warehouse) -> Lakehouse:
    """Open ``data_dir``, publish any missing gold tables to ``warehouse``, and return the lakehouse."""
    lakehouse = Lakehouse.open(spark, data_dir)
    lakehouse.compute_once("silver_shows", SHOW_COLUMNS)
    lakehouse.compute_once("silver_bookings", FACT_COLUMNS)
    lakehouse.publish(
        warehouse,
        [table.name for table in GOLD_TABLES if not lakehouse.is_stored(table.name)],
    )
    return lakehouse


def silver_theaters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the theater dimension."""
    return publish_table(spark, "silver_theaters", data_dir, output_dir)


def silver_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the movie dimension."""
    return publish_table(spark, "silver_movies", data_dir, output_dir)


def silver_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the customer dimension."""
    return publish_table(spark, "silver_customers", data_dir, output_dir)


def silver_shows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the show schedule."""
    return publish_table(spark, "silver_shows", data_dir, output_dir)


def silver_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the payment fact table."""
    return publish_table(spark, "silver_payments", data_dir, output_dir)


def silver_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the booking fact table."""
    return publish_table(spark, "silver_bookings", data_dir, output_dir)


def gold_executive_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the single-row executive KPI snapshot."""
    return publish_table(spark, "gold_executive_kpis", data_dir, output_dir)


def gold_revenue_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily revenue by city, genre, language and channel."""
    return publish_table(spark, "gold_revenue_daily", data_dir, output_dir)


def gold_payment_performance_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily payment outcomes by gateway and method."""
    return publish_table(spark, "gold_payment_performance_daily", data_dir, output_dir)


def gold_occupancy_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily occupancy by theater, movie and day part."""
    return publish_table(spark, "gold_occupancy_daily", data_dir, output_dir)


def gold_operational_health_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily operational health metrics by theater."""
    return publish_table(spark, "gold_operational_health_daily", data_dir, output_dir)
