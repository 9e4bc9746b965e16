"""Convert crawled search pages into thirteen CSV datasets in the landing area, with one folder per day."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_replace

from joblake.concurrency import run_concurrently
from joblake.operators.frames import create_local_df, union_all
from joblake.plans.landing import landing_sets
from joblake.schemas import LANDING_HEADERS, text_schema
from joblake.sources.csv_files import read_csv, write_csv
from joblake.sources.pages import (
    as_crawled_items,
    job_groups,
    page_entries,
    page_postings,
    parse_pages,
)
from joblake.storage.files import HadoopFileSystem
from joblake.storage.scratch import materialize
from joblake.tables import Tables

logger = logging.getLogger(__name__)


def day_folder(day: date) -> str:
    return f"{day:%d-%m-}{day.year:04d}"


def set_path(root: str, day: date, table: str) -> str:
    """Return a CSV dataset's path, `<root>/<dd-MM-yyyy>/<table>.csv`: a folder of part files or a single file."""
    return f"{root}/{day_folder(day)}/{table}.csv"


def crawl_date_from_path(column: str) -> Column:
    """Extract the crawl date from a landing file's path."""
    path_pattern = r"(?s).*/([0-9]{2})-([0-9]{2})-([0-9]{4})/[^/]+\.csv(?:/[^/]+)?"
    return regexp_replace(column, path_pattern, "$3-$2-$1").cast("date")


def is_landed(fs: HadoopFileSystem, path: str) -> bool:
    """Return whether a CSV dataset is complete. A folder without `_SUCCESS` indicates an interrupted write."""
    return fs.exists(f"{path}/_SUCCESS") or fs.is_file(path)


def crawl_days(pages_df: DataFrame) -> list[date]:
    """Return the distinct crawl dates of the saved pages in ascending order."""
    return sorted(day for (day,) in pages_df.select("crawl_date").distinct().collect())


def read_postings(
    pages_df: DataFrame, taxonomy_df: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Parse postings from saved pages, materialized once for downstream steps. Log and skip unreadable pages."""
    entries_df = materialize(
        page_entries(parse_pages(pages_df), job_groups(taxonomy_df)), partition_by
    )
    unreadable_df = (
        entries_df.filter("NOT readable")
        .groupBy("crawl_date")
        .agg(F.count("*"), F.min("page_id"))
    )
    for day, count, first_page in sorted(unreadable_df.collect()):
        logger.warning(
            "Crawl of %s: skipped %d unreadable page(s), the first being page %d",
            day,
            count,
            first_page,
        )
    return page_postings(entries_df)


def write_landing(
    spark: SparkSession, datasets: Tables, root: str, days: Collection[date]
) -> None:
    """Write or overwrite all thirteen datasets for the given days, including empty ones. Other days are unchanged."""

    def write_dataset(target: tuple[date, str]) -> None:
        day, table = target
        df = datasets[table].filter(f"crawl_date = DATE '{day}'")
        if table == "cities":
            df = df.orderBy("city_id")
        header_exprs = [
            f"{column} AS {name}" for column, name in LANDING_HEADERS[table].items()
        ]
        write_csv(df.selectExpr(*header_exprs), set_path(root, day, table))

    run_concurrently(
        spark, write_dataset, [(day, table) for day in days for table in datasets]
    )


def land_crawl(
    pages_df: DataFrame,
    taxonomy_df: DataFrame,
    root: str,
    days: Collection[date] | None = None,
    stable_city_ids: bool = False,
) -> list[date]:
    """Land the given crawl days (all by default) and return the days written. Days with no saved pages are skipped."""
    if days is not None:
        pages_df = pages_df.filter(col("crawl_date").isin(list(days)))
    landed_days = crawl_days(pages_df)
    if landed_days:
        items_df = as_crawled_items(
            read_postings(pages_df, taxonomy_df, partition_by="crawl_date")
        )
        write_landing(
            pages_df.sparkSession,
            landing_sets(items_df, stable_city_ids),
            root,
            landed_days,
        )
    return landed_days


def count_landed(spark: SparkSession, root: str, days: Collection[date]) -> DataFrame:
    """Read back the landing files for the given days and count the records in each dataset."""

    def read_records(table: str) -> DataFrame:
        df = read_csv(
            spark, [set_path(root, day, table) for day in days], text_schema(table)
        )
        return df.selectExpr(f"'{table}' AS table", "_metadata.file_path")

    counts = {}
    if days:
        file_counts_df = (
            union_all(map(read_records, LANDING_HEADERS))
            .groupBy("table", "file_path")
            .count()
        )
        dataset_counts_df = file_counts_df.groupBy(
            crawl_date_from_path("file_path"), "table"
        ).sum("count")
        counts = {
            (day, table): count for day, table, count in dataset_counts_df.collect()
        }
    report = [
        (day, f"{table}.csv", counts.get((day, table), 0))
        for day in days
        for table in LANDING_HEADERS
    ]
    return create_local_df(
        spark, report, "crawl_date date, file_name string, row_count bigint"
    )
