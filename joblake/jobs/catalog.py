"""Expose warehouse tables under stable SQL names, such as `silver.silver_job_postings` and `gold.dim_job`.

The catalog is stored in the warehouse. Any session can register its entries as views over the currently published
files, so nothing is rebuilt and no metastore is needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from joblake.concurrency import run_concurrently
from joblake.jobs.gold import open_star
from joblake.operators.frames import create_local_df, union_all
from joblake.plans.gold import STORED_MODELS, gold_models
from joblake.schemas import DIMENSIONS, LAYER_TABLES, LINKS
from joblake.warehouse import Warehouse

# Star schema models that are not plain copies of a silver table. They are materialized for the catalog.
_DERIVED_MODELS = ("dim_date", "dim_job", "fct_job_postings")

# Maps each database and view name to its source table and the warehouse layers that store its rows.
_NAMES = {
    database: {
        f"{database}_{'bridge_' if table in LINKS else ''}{table}": [table, *layers]
        for table in LAYER_TABLES
    }
    for database, layers in (("bronze", ["history", "bronze"]), ("silver", ["silver"]))
} | {
    "gold": {model: [model, "catalog"] for model in _DERIVED_MODELS}
    | {
        f"dim_{dimension.table}": [dimension.table, "silver"]
        for dimension in DIMENSIONS
    }
    | {f"fct_{link}": [link, "silver"] for link in LINKS}
    | {model: [model, "gold"] for model in STORED_MODELS}
}


def publish(warehouse: Warehouse) -> None:
    """Publish the catalog entries and derived models, unless they already match the current silver version."""
    version = warehouse.silver.manifest.version
    if warehouse.catalog.progress.get("silver_version") != version:
        staged = warehouse.catalog.stage(
            gold_models(open_star(warehouse), _DERIVED_MODELS)
        )
        warehouse.catalog.replace_all(staged, names=_NAMES, silver_version=version)


def attach(warehouse: Warehouse, prefix: str = "") -> list[tuple[str, str]]:
    """Register SQL views over the current warehouse snapshot and return their (database, name) pairs.

    `prefix` is prepended to each database name, so one session can attach several warehouses. Tables that were
    never built are skipped.
    """
    publish(warehouse)
    spark = warehouse.spark
    entries = warehouse.catalog.progress["names"]
    for database in entries:
        location = f"{warehouse.catalog.root}/{database}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {prefix}{database} LOCATION '{location}'"
        )

    views = {
        (database, name): select_sql
        for database in entries
        for name, (table, *layers) in entries[database].items()
        if (select_sql := _build_select_sql(warehouse, table, layers))
    }
    run_concurrently(
        spark,
        lambda view: spark.sql(
            f"CREATE OR REPLACE VIEW {prefix}{'.'.join(view)} AS {views[view]}"
        ),
        views,
    )
    return list(views)


def catalog_report(warehouse: Warehouse, prefix: str = "") -> DataFrame:
    """Query each catalog view for its row count and latest load or update date."""

    def select_report_columns(view: tuple[str, str]) -> DataFrame:
        df = warehouse.spark.table(prefix + ".".join(view))
        date_col = next(
            (
                column
                for column in ("load_date", "last_updated_date")
                if column in df.columns
            ),
            "date(NULL)",
        )
        return df.selectExpr(
            f"'{view[0]}' AS layer",
            f"'{view[1]}' AS table_name",
            "1 AS found",
            f"{date_col} AS day",
        )

    views = attach(warehouse, prefix)
    views_df = create_local_df(
        warehouse.spark, views, "layer string, table_name string"
    )
    union_df = union_all(
        [
            views_df,
            *run_concurrently(warehouse.spark, select_report_columns, views).values(),
        ],
        fill_missing=True,
    )
    return union_df.groupBy(views_df.columns).agg(
        expr("count(found) AS row_count"), expr("max(day) AS newest_date")
    )


def _build_select_sql(warehouse: Warehouse, table: str, layer_names: list[str]) -> str:
    """Build SQL that selects a table's published rows from the given layers. Return '' if no layer has the table."""
    selects = []
    for layer in (getattr(warehouse, name) for name in layer_names):
        if table in layer.manifest.folders:
            schema, folders = (
                StructType.fromDDL(layer.manifest.schemas[table]),
                layer.manifest.folders[table],
            )
            if folders:
                path_glob = f"{layer.root}/{{{','.join(folders)}}}".replace("`", "``")
                selects.append(
                    f"SELECT {', '.join(schema.names)} FROM parquet.`{path_glob}/*.parquet`"
                )
            else:
                null_columns = (
                    f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                    for field in schema
                )
                selects.append(f"SELECT {', '.join(null_columns)} WHERE false")
    return " UNION ALL ".join(selects)
