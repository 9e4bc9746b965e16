"""Export the materialized marts as CSV, one directory per dashboard tab."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from joblake.concurrency import run_concurrently
from joblake.errors import ExportFailed
from joblake.operators.frames import union_all
from joblake.sources.csv_files import read_csv, write_csv
from joblake.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Maps each mart to its dashboard tab.
TABS = {
    "mart_kpis_over_time": "KPIs Over Time",
    "mart_skills_deep_dive": "Skills Analysis",
    "mart_locations_analysis": "Locations Analysis",
    "mart_industries_analysis": "Industries Analysis",
    "mart_job_functions_analysis": "Job Functions Analysis",
    "mart_benefits_analysis": "Benefits Analysis",
}


def export_marts(warehouse: Warehouse, export_dir: str) -> None:
    """Create or overwrite each tab's CSV directory under `export_dir`.

    Every export is attempted; if any fail, ExportFailed is raised afterwards with the names of the failed marts.
    """
    marts = warehouse.gold.tables()

    def try_export_mart(mart: str) -> Exception | None:
        try:
            write_csv(marts[mart], f"{export_dir}/{TABS[mart]}")
        except Exception as error:
            logger.exception("Could not export %s", mart)
            return error
        return None

    errors = {
        mart: error
        for mart, error in run_concurrently(
            warehouse.spark, try_export_mart, TABS
        ).items()
        if error
    }
    if errors:
        raise ExportFailed(f"Could not export {', '.join(errors)}") from next(
            iter(errors.values())
        )


def export_report(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Read back the exported files and return each tab's column count, row count and total postings."""
    marts = warehouse.gold.tables()

    def summarize_export(mart: str) -> DataFrame:
        exported_df = read_csv(
            warehouse.spark, f"{export_dir}/{TABS[mart]}", marts[mart].schema
        )
        return exported_df.select(
            lit(TABS[mart]).alias("tab_name"),
            lit(mart).alias("mart_name"),
            lit(len(exported_df.columns)).alias("column_count"),
            expr("count(*) AS row_count"),
            expr("coalesce(sum(job_postings_count), 0) AS postings_total"),
        )

    return union_all(map(summarize_export, TABS))
