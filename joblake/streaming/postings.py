"""Posting tables maintained incrementally from bronze streams.

Every merge is a max or a set union, so it is idempotent when Spark replays a micro-batch after a restart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, struct
from pyspark.sql.streaming import DataStreamWriter

from joblake.functions.dates import month_key, split_month_key
from joblake.functions.levels import classify
from joblake.operators.dedup import last_by_key
from joblake.operators.frames import union_all
from joblake.operators.joins import filter_with_parent
from joblake.plans.marts import MONTH, postings_count
from joblake.plans.silver import (
    HISTORY_ORDER,
    job_ids,
    parse_dates,
    cast_postings,
    with_valid_ids,
)
from joblake.plans.star import lifespan_days, plausible_salary, reported_month
from joblake.storage.partitioned import PartitionedTable
from joblake.storage.scratch import materialize
from joblake.streaming.job import StreamJob

MAX_SPELL_GAP_DAYS = 14


class CurrentPostings(StreamJob):
    """Upserts each job's latest title, level, company and salary, and tracks its first load date and load count."""

    _NEWEST = (
        "last_updated_date",
        "row_id",
        "title",
        "job_level",
        "company_id",
        "salary_max",
        "salary_min",
    )
    _SCHEMA = """
        job_id bigint, last_updated_date date, row_id bigint, title string, job_level string,
        company_id bigint, salary_max double, salary_min double, load_dates array<date>"""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = PartitionedTable(
            spark,
            f"{root}/postings",
            self._SCHEMA,
            month_key("last_updated_date"),
            "job_id",
        )

    def writer(self, postings: DataFrame) -> DataStreamWriter:
        typed = cast_postings(with_valid_ids(postings, "job_id")).withColumn(
            "lower_title", lower("title")
        )
        classified = typed.withColumns(
            {
                "job_level": classify("lower_title"),
                "last_updated_date": col("load_date"),
            }
        )
        updates = classified.selectExpr(
            "job_id", *self._NEWEST, "array(load_date) AS load_dates"
        )
        return updates.writeStream.foreachBatch(
            lambda batch, _: self.table.merge(batch, self._combine)
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        merged = (
            df.selectExpr("*", "explode(load_dates) AS load_date")
            .groupBy("job_id")
            .agg(
                F.max(struct(*self._NEWEST)).alias("newest"),
                expr("collect_set(load_date) AS load_dates"),
            )
        )
        return merged.select("job_id", "newest.*", "load_dates")

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "job_id",
            "title",
            "job_level",
            "company_id",
            "salary_max",
            "salary_min",
            "last_updated_date",
            "array_min(load_dates) AS first_load_date",
            "CAST(size(load_dates) AS BIGINT) AS load_count",
        )


class MonthlyPostings(StreamJob):
    """Counts postings per month from the timelife stream. A newer row can change a job's month or exclude the job.

    Counts are stored per partition of the jobs table, so a micro-batch recomputes only the partitions it rewrote.
    """

    _SCHEMA = "job_id bigint, load_date date, row_id bigint, month_key int"
    _COUNTS = "load_month int, month_key int, job_postings_count bigint"

    def __init__(self, spark: SparkSession, root: str, posting_history: DataFrame):
        super().__init__(spark, root)
        self._posting_history = posting_history
        self.jobs = PartitionedTable(
            spark, f"{root}/jobs", self._SCHEMA, month_key("load_date"), "job_id"
        )
        self.counts = PartitionedTable(
            spark, f"{root}/counts", self._COUNTS, col("load_month")
        )

    def writer(self, timelife: DataFrame) -> DataStreamWriter:
        known_job_ids = materialize(job_ids(self._posting_history))
        parsed = parse_dates(with_valid_ids(timelife, "job_id"))
        updates = parsed.select(
            "job_id", *HISTORY_ORDER, reported_month().alias("month_key")
        )
        return updates.writeStream.foreachBatch(
            lambda batch, _: self._apply(batch, known_job_ids)
        )

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        return last_by_key(df, ["job_id"], HISTORY_ORDER)

    def _apply(self, batch: DataFrame, known_job_ids: DataFrame) -> None:
        self.jobs.merge(
            filter_with_parent(self._newest(batch), known_job_ids, "job_id"),
            self._newest,
        )
        stale_partitions = self.jobs.rewritten_since(
            self.counts.progress.get("job_folders", {})
        )
        eligible_jobs = self.jobs.read(stale_partitions).filter("month_key IS NOT NULL")
        counts = eligible_jobs.groupBy(
            month_key("load_date").alias("load_month"), "month_key"
        ).agg(postings_count())
        self.counts.write(
            counts, stale_partitions, job_folders=self.jobs.manifest.folders
        )

    def read(self) -> DataFrame:
        by_month = (
            self.counts.read().withColumns(split_month_key("month_key")).groupBy(*MONTH)
        )
        return by_month.agg(expr("sum(job_postings_count) AS job_postings_count"))


class PostingSnapshots(StreamJob):
    """Builds one fact row per job and load date from the postings and timelife streams, in either arrival order.

    A stream-stream outer join would require a watermark and could not retract a superseded row.
    Instead, each stream upserts its own struct column in the same stored row.
    """

    _KEY = ("job_id", "load_date")
    _SCHEMA = """
        job_id bigint, load_date date,
        posting struct<row_id: bigint, company_id: bigint, salary_max: double>,
        dates struct<row_id: bigint, posted_date: date, job_lifespan_days: int>"""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = PartitionedTable(
            spark, f"{root}/snapshots", self._SCHEMA, month_key("load_date")
        )

    def writer(self, postings: DataFrame, timelife: DataFrame) -> DataStreamWriter:
        posting_struct = struct(
            "row_id", "company_id", plausible_salary("salary_max").alias("salary_max")
        )
        dates_struct = struct(
            "row_id", "posted_date", lifespan_days().alias("job_lifespan_days")
        )
        streams = [
            cast_postings(with_valid_ids(postings, "job_id")).select(
                *self._KEY, posting_struct.alias("posting")
            ),
            parse_dates(with_valid_ids(timelife, "job_id")).select(
                *self._KEY, dates_struct.alias("dates")
            ),
        ]
        updates = union_all(streams, fill_missing=True)
        return updates.writeStream.foreachBatch(
            lambda batch, _: self.table.merge(batch, self._combine)
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._KEY).agg(
            expr("max(posting) AS posting"), expr("max(dates) AS dates")
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .filter("posting IS NOT NULL")
            .selectExpr(
                *self._KEY,
                "posting.company_id",
                "posting.salary_max",
                "dates IS NOT NULL AS has_dates",
                "dates.posted_date",
                "dates.job_lifespan_days",
            )
        )


class ListingSpells(StreamJob):
    """Sessionizes each job's load dates into listing spells, retaining the dates so late data can merge two spells."""

    _SCHEMA = "job_id bigint, last_seen date, load_dates array<date>"

    def __init__(
        self, spark: SparkSession, root: str, max_gap_days: int = MAX_SPELL_GAP_DAYS
    ):
        super().__init__(spark, root)
        self._max_gap_days = max_gap_days
        self.table = PartitionedTable(
            spark, f"{root}/spells", self._SCHEMA, month_key("last_seen"), "job_id"
        )

    def writer(self, postings: DataFrame) -> DataStreamWriter:
        updates = with_valid_ids(postings, "job_id").selectExpr(
            "job_id", "load_date AS last_seen", "array(load_date) AS load_dates"
        )
        return updates.writeStream.foreachBatch(
            lambda batch, _: self.table.merge(batch, self._combine)
        )

    def _combine(self, spells: DataFrame) -> DataFrame:
        over_clause = "OVER (PARTITION BY job_id ORDER BY day)"
        return (
            spells.selectExpr("job_id", "explode(load_dates) AS day")
            .groupBy("job_id")
            .agg(expr("collect_set(day) AS days"))
            .selectExpr("job_id", "explode(days) AS day")
            .selectExpr(
                "*",
                f"datediff(day, lag(day) {over_clause}) > {self._max_gap_days} AS after_gap",
            )
            .selectExpr("*", f"count_if(after_gap) {over_clause} AS spell")
            .groupBy("job_id", "spell")
            .agg(expr("max(day) AS last_seen"), expr("collect_list(day) AS load_dates"))
            .drop("spell")
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "job_id",
            "array_min(load_dates) AS first_seen",
            "last_seen",
            "CAST(size(load_dates) AS BIGINT) AS load_count",
            "datediff(last_seen, first_seen) + 1 AS days_listed",
        )
