"""Publish the current warehouse tables as catalog views for SQL users."""

from pyspark.sql import SparkSession

from tillwise.plans.etl import derive_tables
from tillwise.sources.shop import SourceTables
from tillwise.sources.warehouse import Warehouse


def publish_warehouse(
    sources: SourceTables,
    warehouse_folder: str,
    database: str,
    drop_superseded: bool = False,
) -> None:
    """Write the eight warehouse tables and register them as views in `database`.

    With `drop_superseded`, older builds written by this run are then deleted.
    """
    spark = sources.purchases.sparkSession
    warehouse = Warehouse(spark, warehouse_folder)
    warehouse.replace(derive_tables(sources))
    register_views(spark, warehouse_folder, database)
    if drop_superseded:
        warehouse.drop_own_superseded()


def register_views(
    spark: SparkSession, warehouse_folder: str, database: str
) -> dict[str, str]:
    """Create or update a view in `database` for each current table, and return each view's query.

    Segments and recommendations are included if they exist. Each view is updated atomically, so
    after a failure it points to either the old or the new table. With a metastore, the views are
    visible to every application that shares it; without one, to every session of this application.
    """
    schema = _quote_identifier(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    paths = Warehouse(spark, warehouse_folder).current_paths()
    views = {
        name: f"SELECT * FROM parquet.{_quote_identifier(path)}"
        for name, path in paths.items()
    }
    for name, query in views.items():
        ddl_command = (
            "ALTER" if spark.catalog.tableExists(f"{schema}.{name}") else "CREATE"
        )
        spark.sql(f"{ddl_command} VIEW {schema}.{name} AS {query}")
    return views


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
