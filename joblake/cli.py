"""Command-line interface with one subcommand per job, for use with any scheduler."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from joblake.errors import JobFailed
from joblake.jobs import (
    bronze,
    catalog,
    daily,
    export,
    gold,
    land,
    merge,
    purge,
    refresh,
    silver,
    upsert,
)
from joblake.queries.catalog import all_queries
from joblake.session import build_session
from joblake.sources.pages import read_page_files, read_taxonomy_files
from joblake.storage.manifest import ManifestFolder
from joblake.streaming.catalog import STREAMS
from joblake.warehouse import Warehouse

logger = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """take saved search pages through landing, bronze, silver and gold"""
    daily.run_daily(
        spark, args.input, args.warehouse, args.days, args.strict, args.stable_city_ids
    )


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """turn search pages saved as JSON files into the landing CSV sets"""
    pages = read_page_files(spark, args.pages)
    taxonomy = read_taxonomy_files(spark, args.taxonomy)
    land.land_crawl(
        pages,
        taxonomy,
        Warehouse(spark, args.warehouse).landing,
        args.days,
        args.stable_city_ids,
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """append landed days (default: today) to the bronze history"""
    warehouse = Warehouse(spark, args.warehouse)
    bronze.load_landing_folders(
        warehouse.bronze, warehouse.landing, args.days or [date.today()]
    )


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """rebuild and check the silver layer"""
    warehouse = Warehouse(spark, args.warehouse)
    history = daily.full_history(warehouse, args.history)
    silver.rebuild_silver(warehouse, history, args.strict)
    silver.silver_report(warehouse, history).show(truncate=False)


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """test the star schema and build the marts and the training table"""
    warehouse = Warehouse(spark, args.warehouse)
    gold.gold_report(warehouse, gold.build_gold(warehouse, args.strict)).show(
        truncate=False
    )


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """copy the bronze history of an input folder into the warehouse"""
    daily.adopt_history(Warehouse(spark, args.warehouse), args.input)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge newly loaded days into silver and update the marts, without a full rebuild"""
    warehouse = Warehouse(spark, args.warehouse)
    merge.merge_loaded_days(warehouse, args.history)
    merge.merge_report(warehouse).orderBy("load_date", ascending=False).show(
        truncate=False
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """write the stored marts as CSV, one folder per dashboard tab"""
    export.export_marts(Warehouse(spark, args.warehouse), args.target)


def _purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """delete companies that no recent load has seen from the silver layer"""
    purge.purge_stale_companies(Warehouse(spark, args.warehouse).silver, args.idle_days)


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """merge new rows of the posting history into a stored table of current postings"""
    upsert.PostingsTable(spark, args.table).follow(
        Warehouse(spark, args.warehouse), args.history
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """bring a stored industries mart up to date, rewriting only the affected months"""
    history = daily.full_history(Warehouse(spark, args.warehouse), args.history)
    months = refresh.IndustriesMart(spark, args.table).refresh(history)
    logger.info("Months rewritten: %s", ", ".join(sorted(months)) or "none")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a streaming job on input tables that are folders of arriving files"""
    STREAMS[args.job].follow(
        spark, args.input, args.table, args.interval
    ).awaitTermination()


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """run a SQL statement over bronze.*, silver.* and gold.*, and show or save its result"""
    warehouse = Warehouse(spark, args.warehouse)
    catalog.attach(warehouse)
    gold.register_views(gold.open_gold(warehouse))
    _write_or_show(spark.sql(args.statement), args.save)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """run one query on an input folder, and show or save its result"""
    _write_or_show(all_queries()[args.name](spark, args.input), args.save)


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """list the superseded folders of a layer or stored table, or a warehouse's loaded landing days; deletes nothing"""
    warehouse = Warehouse(spark, args.folder)
    loaded_folders = bronze.loaded_folders(warehouse.bronze, warehouse.landing)
    for folder in [
        *ManifestFolder(spark, args.folder).unused_folders(),
        *loaded_folders,
    ]:
        print(folder)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=40)


_ARGUMENTS = {
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": list(STREAMS), "metavar": "JOB", "help": "one of: %(choices)s"},
    "statement": {
        "help": "Spark SQL, such as 'SELECT * FROM gold.mart_kpis_over_time'"
    },
    "folder": {
        "help": "a warehouse, or a folder with manifests such as <warehouse>/silver"
    },
    "--input": {"required": True, "help": "folder of the input tables"},
    "--warehouse": {"required": True, "help": "folder that holds the layers"},
    "--history": {"help": "input folder with an older bronze history to build on"},
    "--pages": {
        "required": True,
        "help": "folder of crawl_date=<day>/group_id=<id>/<page_id>-<page_no>.json",
    },
    "--taxonomy": {"required": True, "help": "JSON file of the job groups"},
    "--table": {
        "required": True,
        "help": "folder of the stored table, created by the first run",
    },
    "--target": {"required": True, "help": "folder to export to"},
    "--days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "crawl days to take",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at a failed check instead of only recording it",
    },
    "--stable-city-ids": {
        "action": "store_true",
        "help": "derive city ids from names; use from the first load on",
    },
    "--interval": {
        "help": "keep running, with a batch this often ('5 minutes'); by default stop when caught up"
    },
    "--idle-days": {
        "type": int,
        "default": purge.MAX_IDLE_DAYS,
        "help": "days unseen after which a company goes",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write all rows as Parquet to this new folder",
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "daily": (
        _daily,
        ["--input", "--warehouse", "--days", "--strict", "--stable-city-ids"],
    ),
    "land": (
        _land,
        ["--pages", "--taxonomy", "--warehouse", "--days", "--stable-city-ids"],
    ),
    "load": (_load, ["--warehouse", "--days"]),
    "silver": (_silver, ["--warehouse", "--history", "--strict"]),
    "gold": (_gold, ["--warehouse", "--strict"]),
    "adopt": (_adopt, ["--input", "--warehouse"]),
    "merge": (_merge, ["--warehouse", "--history"]),
    "export": (_export, ["--warehouse", "--target"]),
    "purge": (_purge, ["--warehouse", "--idle-days"]),
    "upsert": (_upsert, ["--warehouse", "--history", "--table"]),
    "refresh": (_refresh, ["--warehouse", "--history", "--table"]),
    "stream": (_stream, ["job", "--input", "--table", "--interval"]),
    "sql": (_sql, ["statement", "--warehouse", "--save"]),
    "query": (_query, ["name", "--input", "--save"]),
    "unused": (_list_unused, ["folder"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="joblake", description="Job-market analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 if it raises JobFailed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("joblake").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except JobFailed as error:
        logger.error("%s", error)
        return 1
    return 0
