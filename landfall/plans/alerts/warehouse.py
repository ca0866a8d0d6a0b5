"""Register the alert table and its two views in the catalog for SQL access."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.numbers import fahrenheit
from landfall.functions.sql import Sql, literal, literals
from landfall.functions.times import utc_now
from landfall.operators.quality import labelled_union
from landfall.plans.alerts.reports import IS_TEMPERATURE, RECENT_COLUMNS, RECENT_DAYS
from landfall.plans.alerts.table import alert_table, catalog_name
from landfall.schemas import NETWORK_ALERTS
from landfall.sources.catalog import create_external_table, sync_live_loads
from landfall.sources.workspace import Workspace

CATALOG_OBJECTS = ("alerts", "recent_alerts", "temperature_alerts")


def register_table_and_views(work: Workspace, now: datetime | None) -> Sql:
    """Register the alert table in the catalog if missing, and create or replace both views.

    The table and views reflect all subsequent loads. The recent alerts view looks back from
    ``now``, or from query time if ``now`` is None. Returns the schema name.
    """
    spark = work.spark
    schema = work.create_schema()
    table_name = catalog_name(work)
    work.folder.make_folder("catalog/no_alerts")
    create_external_table(
        spark, table_name, NETWORK_ALERTS, f"{work.folder.uri}/catalog/no_alerts"
    )
    sync_live_loads(alert_table(work), table_name)

    spark.sql(f"""
        CREATE OR REPLACE VIEW {schema}.recent_alerts AS
        SELECT {", ".join(RECENT_COLUMNS)}
        FROM {table_name}
        WHERE occurred_at >= {literal(now) if now else utc_now()} - INTERVAL {RECENT_DAYS} DAYS
    """)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {schema}.temperature_alerts AS
        SELECT device_name, network_name,
               trigger_sensor_value AS temperature_celsius,
               {fahrenheit("trigger_sensor_value")} AS temperature_fahrenheit,
               occurred_at, alert_config_name, started_alerting
        FROM {table_name}
        WHERE {IS_TEMPERATURE}
    """)
    return schema


def describe_catalog_objects(spark: SparkSession, schema: Sql) -> DataFrame:
    """Return the object type, column names and row count of the registered table and views."""

    def describe_object(name: Sql) -> DataFrame:
        df = spark.table(name)
        object_type = (
            "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
        )
        return df.selectExpr(
            f"'{object_type}' AS kind",
            f"array({literals(df.columns)}) AS column_names",
            "count(*) AS row_count",
        )

    return labelled_union(
        {name: describe_object(f"{schema}.{name}") for name in CATALOG_OBJECTS},
        "object_name",
    )


def get_summary_metrics(spark: SparkSession, schema: Sql) -> DataFrame:
    """Return one row with the current table and view row counts and the average temperature."""
    return spark.sql(f"""
        SELECT (SELECT count(*) FROM {schema}.alerts) AS total_records,
               (SELECT count(*) FROM {schema}.recent_alerts) AS recent_rows, *
        FROM (SELECT count(*) AS temperature_rows, avg(temperature_celsius) AS avg_celsius
              FROM {schema}.temperature_alerts)
    """)
