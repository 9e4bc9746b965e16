"""Skill tables maintained incrementally from the stream of job-skill links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, date_add, explode, expr, lit, trunc
from pyspark.sql.streaming import DataStreamWriter

from joblake.functions.dates import week_start
from joblake.operators.joins import join_large
from joblake.plans.silver import current_dimension, with_valid_ids
from joblake.schemas import SKILLS
from joblake.storage.partitioned import PartitionedTable
from joblake.storage.scratch import materialize
from joblake.streaming.job import StreamJob

WINDOW_WEEKS = 4


class NewSkillLinks(StreamJob):
    """Deduplicates job-skill pairs across micro-batches, appending only the first occurrence of each.

    The output table doubles as the deduplication state, so replaying a micro-batch is idempotent.
    The anti join reads only earlier batches with overlapping job ID ranges, and the table is append-only.
    """

    _PAIR = ["job_id", "skill_id"]
    _SCHEMA = "job_id bigint, skill_id bigint, skill_name string"

    def __init__(self, spark: SparkSession, root: str, skill_history: DataFrame):
        super().__init__(spark, root)
        self._skill_history = skill_history
        self.table = PartitionedTable(
            spark, f"{root}/links", self._SCHEMA, lit(None), "job_id"
        )

    def writer(self, links: DataFrame) -> DataStreamWriter:
        names = materialize(current_dimension(self._skill_history, SKILLS))
        pairs = with_valid_ids(links, *self._PAIR).select(self._PAIR)
        return pairs.writeStream.foreachBatch(
            lambda batch, _: self._append(batch, names)
        )

    def _append(self, pairs: DataFrame, names: DataFrame) -> None:
        pairs = materialize(pairs.distinct())
        new_pairs = join_large(
            pairs, self.table.read_near(pairs), self._PAIR, "left_anti"
        )
        self.table.write(
            new_pairs.join(names, "skill_id", "left").select(*self._PAIR, "skill_name")
        )

    def read(self) -> DataFrame:
        return self.table.read()


class SkillDemandWindows(StreamJob):
    """Computes exact distinct job counts per skill over four-week sliding windows that start every Monday.

    Distinct counts are not additive, so a state table tracks the counted jobs: one row per month, skill and job, with
    a bitmask of the days in that month on which one of the job's windows starts. Each micro-batch ORs in its bits and
    recomputes the counts for the affected months.
    """

    _KEY = ("month", "skill_id", "job_id")
    _SIGHTINGS = "month date, skill_id bigint, job_id bigint, start_days int"
    _COUNTS = "window_start date, skill_id bigint, window_end date, job_count bigint"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.sightings = PartitionedTable(
            spark, f"{root}/sightings", self._SIGHTINGS, col("month")
        )
        self.counts = PartitionedTable(
            spark, f"{root}/counts", self._COUNTS, trunc("window_start", "month")
        )

    def writer(self, links: DataFrame) -> DataStreamWriter:
        window_starts = array(
            *(
                week_start("load_date") - 7 * week_offset
                for week_offset in range(WINDOW_WEEKS)
            )
        )
        updates = (
            with_valid_ids(links, "job_id", "skill_id")
            .withColumn("start", explode(window_starts))
            .withColumns(
                {
                    "month": trunc("start", "month"),
                    "start_days": expr("shiftleft(1, day(start) - 1)"),
                }
            )
        )
        return updates.select(*self._KEY, "start_days").writeStream.foreachBatch(
            lambda batch, _: self._apply(batch)
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._KEY).agg(expr("bit_or(start_days) AS start_days"))

    def _apply(self, batch: DataFrame) -> None:
        months = self.sightings.merge(batch, self._combine)
        monday_offsets = "sequence(pmod(-weekday(month), 7), 30, 7)"
        counts = (
            self.sightings.read(months)
            .selectExpr("*", f"explode({monday_offsets}) AS days_in")
            .filter("bit_get(start_days, days_in) = 1")
            .groupBy(expr("date_add(month, days_in) AS window_start"), "skill_id")
            .agg(expr("count(*) AS job_count"))
        )
        self.counts.write(
            counts.withColumn("window_end", date_add("window_start", 7 * WINDOW_WEEKS)),
            months,
        )

    def read(self) -> DataFrame:
        return self.counts.read()
