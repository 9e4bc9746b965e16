"""Load landing files into the bronze layer, an append-only history that stores every source field as a string.

Each crawl date is loaded atomically and exactly once: its rows in all twelve tables, its rejected records and its
load metadata are published in one commit. Each date has its own directories, and `row_id` increases across loads.
"""

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from joblake.concurrency import run_concurrently
from joblake.errors import MissingLandingFiles
from joblake.jobs.land import day_folder, crawl_date_from_path, is_landed, set_path
from joblake.operators.frames import create_local_df
from joblake.schemas import LANDING_HEADERS, LAYER_TABLES, LINKS, bronze_schema
from joblake.sources.csv_files import parse_landing_records, read_landing_set
from joblake.storage.files import HadoopFileSystem
from joblake.storage.layer import Layer, StagedTable
from joblake.tables import LazyTables, Tables

logger = logging.getLogger(__name__)

# Quarantine table for records with more fields than their header.
REJECTED_TABLE = "rejected_records"

# The origin of a bronze row. Row ids increase within each origin; APPEND_ORDER orders rows across both.
OLDER_HISTORY, LOADED_HERE = range(2)
APPEND_ORDER = "struct<origin: int, row_id: bigint>"

_REJECTS = "rejected"
_REJECTED_SCHEMA = "table_name string, row_id bigint, csv_text string, load_date date"
# A wider range of record ids would exhaust the row id space, so such records are renumbered.
_MAX_ID_SPAN = 2**44
_REPORT_SCHEMA = "crawl_date date, file_name string, status string, rows_appended bigint, rows_rejected bigint, null_cells bigint"

# Reads one table's landing records for the given dates: zero-based row_id, string fields, load_date, rejected_record.
RecordReader = Callable[[str, list[date]], DataFrame]


def loaded_days(layer: Layer) -> set[date]:
    """Return the dates already loaded into the layer."""
    return set(map(date.fromisoformat, layer.progress.get("loads", {})))


def read_loaded_tables(layer: Layer, days: Collection[date] | None = None) -> Tables:
    """Return the layer's tables, optionally filtered to the given load dates."""
    tables = layer.tables()
    if days is None:
        return tables
    return LazyTables(
        tables, lambda table: tables[table].filter(col("load_date").isin(list(days)))
    )


def loaded_folders(layer: Layer, landing_dir: str) -> list[str]:
    """Return the landing directories that are already loaded into the layer and so no longer needed."""
    dir_names = set(HadoopFileSystem(layer.spark, landing_dir).names(landing_dir))
    return [
        f"{landing_dir}/{day_folder(day)}"
        for day in sorted(loaded_days(layer))
        if day_folder(day) in dir_names
    ]


def load_landing_records(layer: Layer, records_df: DataFrame) -> DataFrame:
    """Load the complete crawl dates from a DataFrame of CSV records, and return a report per date and required file.

    A file's status is 'loaded', 'missing', or 'blocked' if another file is missing for the same date.
    """
    table_by_file = {f"{table}.csv": table for table in LAYER_TABLES}
    required_file = when(col("file_name").isin(list(table_by_file)), col("file_name"))
    id_range = F.min("record_id"), F.max("record_id")
    daily_stats = (
        records_df.groupBy("crawl_date")
        .agg(collect_set(required_file), *id_range)
        .collect()
    )
    tables_by_day = {
        day: {table_by_file[name] for name in file_names}
        for day, file_names, *_ in daily_stats
    }

    def read_records(table: str, days: list[date]) -> DataFrame:
        id_bounds = [
            record_id
            for day, _, *bounds in daily_stats
            if day in days
            for record_id in bounds
        ]
        parsed_df = parse_landing_records(
            records_df.filter(col("crawl_date").isin(days)), table
        )
        row_id = col("record_id") - min(id_bounds)
        if max(id_bounds) - min(id_bounds) > _MAX_ID_SPAN:
            parsed_df = parsed_df.orderBy("record_id")
            row_id = monotonically_increasing_id()
        return parsed_df.withColumns({"row_id": row_id, "load_date": col("crawl_date")})

    return _load(layer, tables_by_day, read_records)


def load_landing_folders(
    layer: Layer, landing_dir: str, days: Collection[date], **progress: Any
) -> DataFrame:
    """Load the given crawl dates from the landing area.

    If any date is missing a required file, the complete dates are loaded and then MissingLandingFiles is raised.
    """
    fs = HadoopFileSystem(layer.spark, landing_dir)
    tables_by_day = {
        day: {
            table
            for table in LAYER_TABLES
            if is_landed(fs, set_path(landing_dir, day, table))
        }
        for day in days
    }

    def read_records(table: str, new_days: list[date]) -> DataFrame:
        df = read_landing_set(
            layer.spark, [set_path(landing_dir, day, table) for day in new_days], table
        )
        return df.withColumns(
            {
                "row_id": monotonically_increasing_id(),
                "load_date": crawl_date_from_path("file_path"),
            }
        )

    report_df = _load(layer, tables_by_day, read_records, **progress)
    if incomplete_days := sorted(set(days) - loaded_days(layer)):
        raise MissingLandingFiles(
            f"Required files are missing for {', '.join(map(str, incomplete_days))}"
        )
    return report_df


def _load(
    layer: Layer,
    tables_by_day: Mapping[date, set[str]],
    reader: RecordReader,
    **progress: Any,
) -> DataFrame:
    new_days = []
    for day in sorted(set(tables_by_day) - loaded_days(layer)):
        if missing_tables := [
            table for table in LAYER_TABLES if table not in tables_by_day[day]
        ]:
            logger.warning(
                "Not loading %s, which lacks %s", day, ", ".join(missing_tables)
            )
        else:
            new_days.append(day)
    if new_days:
        _append(
            layer,
            LazyTables(LAYER_TABLES, lambda table: reader(table, new_days)),
            new_days,
            **progress,
        )
    return _build_load_report(layer, tables_by_day)


def _build_load_report(
    layer: Layer, tables_by_day: Mapping[date, set[str]]
) -> DataFrame:
    loads = layer.progress.get("loads", {})

    def get_load_status(day: date, table: str) -> tuple[str, int, int, int]:
        if str(day) in loads:
            return ("loaded", *loads[str(day)].get(table, (0, 0, 0)))
        return ("blocked" if table in tables_by_day[day] else "missing", 0, 0, 0)

    rows = [
        (day, f"{table}.csv", *get_load_status(day, table))
        for day in sorted(tables_by_day)
        for table in LAYER_TABLES
    ]
    return create_local_df(layer.spark, rows, _REPORT_SCHEMA)


def _append(
    layer: Layer, source_tables: Tables, days: list[date], **progress: Any
) -> None:
    """Append the given dates to the layer, parsing each record only once.

    A single write per table partitions the rows by date, routes rejects to their own partition and collects metrics.
    """
    first_row_id = layer.progress.get("next_row_id", 0)

    def stage_table(table: str) -> tuple[dict[str, str], dict[str, Any]]:
        df = source_tables[table].selectExpr(
            f"row_id + {first_row_id}L AS row_id",
            *LANDING_HEADERS[table],
            "load_date",
            f"'{table}' AS table_name",
            "rejected_record AS csv_text",
        )
        observation = Observation()
        df = df.observe(
            observation,
            expr("max(row_id) AS last_row_id"),
            *(_day_counts(table, day) for day in days),
        )
        partition_key = expr(
            f"if(csv_text IS NULL, CAST(load_date AS STRING), '{_REJECTS}')"
        )
        return layer.stage_parts(table, df, partition_key), observation.get

    results = run_concurrently(layer.spark, stage_table, LAYER_TABLES)
    reject_folders = [
        folders.pop(_REJECTS) for folders, _ in results.values() if _REJECTS in folders
    ]
    staged = {
        table: StagedTable([*folders.values()], bronze_schema(table))
        for table, (folders, _) in results.items()
    }
    loads = {
        str(day): {table: metrics[str(day)] for table, (_, metrics) in results.items()}
        for day in days
    }
    layer.append(
        staged | {REJECTED_TABLE: StagedTable(reject_folders, _REJECTED_SCHEMA)},
        loads=layer.progress.get("loads", {}) | loads,
        next_row_id=1
        + max(
            metrics["last_row_id"] or first_row_id for _, metrics in results.values()
        ),
        **progress,
    )


def _day_counts(table: str, day: date) -> Column:
    """Build an aggregate that counts one date's appended rows, rejected records and nulls in the appended rows."""
    null_count = " + ".join(
        f"if({column} IS NULL, 1, 0)" for column in LANDING_HEADERS[table]
    )
    is_valid, is_rejected = (
        f"load_date = DATE '{day}' AND csv_text IS {check}"
        for check in ("NULL", "NOT NULL")
    )
    counts_sql = f"array(count_if({is_valid}), count_if({is_rejected}), coalesce(sum(if({is_valid}, {null_count}, 0)), 0))"
    return expr(counts_sql).alias(str(day))


def tag_row_origin(rows: DataFrame, origin: int) -> DataFrame:
    """Wrap `row_id` in an APPEND_ORDER struct so rows can be ordered across origins. No-op if already a struct."""
    if isinstance(rows.schema["row_id"].dataType, StructType):
        return rows
    return rows.withColumn("row_id", expr(f"struct({origin} AS origin, row_id)"))


def union_history(history: Tables, appended: Tables) -> Tables:
    """Lazily union the base history with the rows loaded since, without copying any data.

    Within a load date, the appended rows are treated as newer.
    """

    def union_table(table: str) -> DataFrame:
        if table not in appended:
            return history[table]
        if table in LINKS:
            return history[table].unionByName(appended[table])
        return tag_row_origin(history[table], OLDER_HISTORY).unionByName(
            tag_row_origin(appended[table], LOADED_HERE)
        )

    return LazyTables(LAYER_TABLES, union_table)
