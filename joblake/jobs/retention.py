"""Load landed records into bronze via CSV files, and delete each day's files once that day is safely stored.

The job deletes files only from a landing area it created itself. After an interruption, the next run creates a new
landing area and loads only the days missing from bronze.
"""

import logging
from contextlib import suppress
from datetime import date
from hashlib import sha256

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    monotonically_increasing_id,
    when,
)

from joblake.concurrency import run_concurrently
from joblake.errors import MissingLandingFiles
from joblake.jobs import bronze
from joblake.jobs.land import day_folder
from joblake.operators.frames import row_counts, create_local_df
from joblake.schemas import LANDING_HEADERS, LAYER_TABLES
from joblake.sources.csv_files import read_csv
from joblake.storage.files import TempFolder
from joblake.storage.layer import Layer
from joblake.storage.scratch import shared_folder

logger = logging.getLogger(__name__)

_IS_RECORD = "record_no <> 0 AND csv_text <> ''"
_TABLES = {f"{table}.csv": table for table in LANDING_HEADERS}
_REPORT_SCHEMA = """
    crawl_date date, file_name string, records_landed bigint, deleted boolean,
    records_left bigint, rows_in_bronze bigint, rows_quarantined bigint"""


class LandingArea:
    """A temporary landing area built from CSV records, with one folder per day and one dataset per file name."""

    def __init__(self, records_df: DataFrame):
        self._spark = records_df.sparkSession
        self.folder = TempFolder(self._spark, shared_folder(self._spark), "landing")
        counts_df = records_df.groupBy("crawl_date", "file_name").agg(
            expr(f"count_if({_IS_RECORD})")
        )
        self._landed = {(day, name): count for day, name, count in counts_df.collect()}
        self._days = sorted({day for day, _ in self._landed})
        run_concurrently(
            self._spark, lambda file: self._write(records_df, *file), self._landed
        )

    def load_into(self, layer: Layer) -> None:
        """Append complete days to bronze. Incomplete days are logged and remain in the landing area."""
        with suppress(MissingLandingFiles):
            bronze.load_landing_folders(layer, self.folder.root, self._days)

    def clean_up(self, layer: Layer) -> None:
        """Delete the folders of days already loaded into bronze. A failed deletion only logs a warning.

        A day is retained if the record counts of its required files do not reconcile with bronze plus quarantine.
        """
        required_files = [
            file for file in self._landed if _TABLES.get(file[1]) in LAYER_TABLES
        ]
        unreconciled_days = {
            file[0]
            for file in required_files
            if sum(_stored(layer, *file)) != self._landed[file]
        }
        for day in sorted(bronze.loaded_days(layer).intersection(self._days)):
            if day in unreconciled_days:
                logger.warning(
                    "The landing files of %s stay, as bronze holds other records for that day",
                    day,
                )
                continue
            try:
                self.folder.remove(day_folder(day))
            except (OSError, Py4JJavaError) as error:
                logger.warning(
                    "The landing files of %s stay, although the day is loaded: %s",
                    day,
                    error,
                )

    def report(self, layer: Layer) -> DataFrame:
        """Report the deletion status and landed, remaining, loaded and quarantined record counts per day and file."""
        remaining_paths = {
            self._path(*file)
            for file in self._landed
            if self.folder.exists(self._path(*file))
        }
        remaining_counts = row_counts(
            {
                path: read_csv(self._spark, path, "cell string")
                for path in sorted(remaining_paths)
            }
        )
        rows = []
        for (day, name), landed_count in sorted(self._landed.items()):
            path = self._path(day, name)
            rows.append(
                (
                    day,
                    name,
                    landed_count,
                    path not in remaining_paths,
                    remaining_counts.get(path, 0),
                    *_stored(layer, day, name),
                )
            )
        return create_local_df(self._spark, rows, _REPORT_SCHEMA)

    def _path(self, day: date, file_name: str) -> str:
        """Return a file's landing path. Unknown names are untrusted input and are hashed to prevent path traversal."""
        safe_name = (
            file_name
            if file_name in _TABLES
            else f"other-{sha256(file_name.encode()).hexdigest()}.csv"
        )
        return f"{self.folder.root}/{day_folder(day)}/{safe_name}"

    def _write(self, records_df: DataFrame, day: date, file_name: str) -> None:
        header = (
            ",".join(LANDING_HEADERS[_TABLES[file_name]].values())
            if file_name in _TABLES
            else "text"
        )
        file_df = records_df.filter(
            (col("crawl_date") == day) & (col("file_name") == file_name)
        ).filter(_IS_RECORD)
        # Each part file needs a header. The id's low 33 bits are the row index within a task, and so within its file.
        is_first_row = monotonically_increasing_id() % 2**33 == 0
        file_df.select(
            concat_ws("\n", when(is_first_row, header), "csv_text")
        ).write.text(self._path(day, file_name))


def _stored(layer: Layer, day: date, file_name: str) -> list[int]:
    """Return a file's bronze and quarantined record counts."""
    return (
        layer.progress.get("loads", {})
        .get(str(day), {})
        .get(_TABLES.get(file_name), [0, 0])[:2]
    )
