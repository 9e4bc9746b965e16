"""Incrementally upsert new bronze rows into the silver postings, without rereading the full history."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from joblake.functions.dates import month_key
from joblake.jobs.bronze import APPEND_ORDER, LOADED_HERE, OLDER_HISTORY, tag_row_origin
from joblake.jobs.daily import read_base_history
from joblake.operators.dedup import last_by_key
from joblake.plans import silver
from joblake.storage.partitioned import PartitionedTable
from joblake.warehouse import Warehouse


class PostingsTable:
    """The current postings, partitioned by the month in which each was last seen.

    Delisted postings stay in old partitions, which later batches do not touch. The amount of text a batch rewrites
    therefore scales with the number of active postings, not the size of the history.
    """

    def __init__(self, spark: SparkSession, root: str):
        schema = f"{silver.POSTING_SCHEMA}, row_id {APPEND_ORDER}"
        self.table = PartitionedTable(
            spark, root, schema, month_key("last_updated_date"), "job_id"
        )

    def last_row_id(self, origin: int = OLDER_HISTORY) -> int | None:
        """Return an origin's high-water mark: the bronze row id up to which all rows have been merged."""
        return self.table.progress.get("last_row_ids", {}).get(str(origin))

    def read(self) -> DataFrame:
        return self.table.read().drop("row_id")

    def follow(self, warehouse: Warehouse, input_dir: str | None = None) -> None:
        """Upsert new rows from both the base history and the days loaded by the warehouse."""
        sources = {
            OLDER_HISTORY: read_base_history(warehouse, input_dir),
            LOADED_HERE: warehouse.bronze.tables(),
        }
        for origin, tables in sources.items():
            if tables:
                self.catch_up(tables["job_postings"], origin=origin)

    def apply(
        self, history_df: DataFrame, up_to_row_id: int, origin: int = OLDER_HISTORY
    ) -> None:
        """Upsert bronze rows after `last_row_id` through `up_to_row_id`. Previously applied batches are skipped.

        A row replaces an existing posting only if it is newer, so late-arriving rows never overwrite newer data.
        """
        if (
            watermark := self.last_row_id(origin)
        ) is not None and up_to_row_id <= watermark:
            return
        batch_df = self._unapplied(history_df, origin).filter(
            col("row_id") <= up_to_row_id
        )
        self.table.merge(
            silver.job_postings(tag_row_origin(batch_df, origin), keep=["row_id"]),
            lambda df: last_by_key(df, ["job_id"], ["last_updated_date", "row_id"]),
            last_row_ids=self.table.progress.get("last_row_ids", {})
            | {str(origin): up_to_row_id},
        )

    def catch_up(
        self, history_df: DataFrame, batches: int = 1, origin: int = OLDER_HISTORY
    ) -> None:
        """Upsert all unapplied rows. More batches mean less lost work if a long backfill is interrupted."""
        min_row_id, max_row_id = (
            self._unapplied(history_df, origin)
            .agg(F.min("row_id"), F.max("row_id"))
            .first()
        )
        if min_row_id is None:
            return
        batch_size = math.ceil((max_row_id - min_row_id + 1) / batches)
        for start in range(min_row_id, max_row_id + 1, batch_size):
            self.apply(history_df, min(start + batch_size - 1, max_row_id), origin)

    def _unapplied(self, history_df: DataFrame, origin: int) -> DataFrame:
        watermark = self.last_row_id(origin)
        return (
            history_df
            if watermark is None
            else history_df.filter(col("row_id") > watermark)
        )
