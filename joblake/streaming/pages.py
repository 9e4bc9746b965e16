"""Streaming ingestion of search pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from joblake.operators.frames import create_local_df
from joblake.plans.landing import with_valid_integer, with_plain_text
from joblake.schemas import INPUT_SCHEMAS
from joblake.sources.pages import job_groups, page_entries, page_postings, parse_pages
from joblake.storage.layer import Layer
from joblake.streaming.job import StreamJob
from joblake.tables import Tables


class PageIngest(StreamJob):
    """Appends postings from a stream of search pages to a raw history table and quarantines malformed pages.

    Both tables are committed together with the batch ID, so replayed micro-batches are skipped.
    """

    def __init__(self, spark: SparkSession, root: str, taxonomy: DataFrame):
        super().__init__(spark, root)
        self._groups = job_groups(taxonomy)
        self._layer = Layer(spark, f"{root}/tables")

    def writer(self, pages: DataFrame) -> DataStreamWriter:
        malformed_text = expr("if(postings IS NULL, response_text, NULL)")
        return (
            parse_pages(pages)
            .withColumn("response_text", malformed_text)
            .writeStream.foreachBatch(self._append)
        )

    def _append(self, parsed_pages: DataFrame, batch_id: int) -> None:
        if batch_id <= self._layer.progress.get("batch_id", -1):
            return
        parsed_pages.persist()
        try:
            self._layer.append(
                self._layer.stage(self._split(parsed_pages)), batch_id=batch_id
            )
        finally:
            parsed_pages.unpersist()

    def read(self) -> DataFrame:
        return self._stored()["postings"]

    def quarantine(self) -> DataFrame:
        """Return the raw pages that failed to parse."""
        return self._stored()["unreadable_pages"]

    def _stored(self) -> Tables:
        return self._layer.tables() or self._split(
            parse_pages(create_local_df(self.spark, [], INPUT_SCHEMAS["search_pages"]))
        )

    def _split(self, parsed_pages: DataFrame) -> Tables:
        postings = with_valid_integer(
            page_postings(page_entries(parsed_pages, self._groups)), "job_id"
        ).selectExpr(
            "page_id",
            "item_no",
            "crawl_date AS load_date",
            "CAST(job_id AS STRING) AS job_id",
            "title",
            "job_description",
            "job_requirement",
            "salary_max",
            "salary_min",
            "salary_currency",
            "company_id",
            "job_url",
            "group_job_function_id",
        )
        malformed_pages = parsed_pages.filter("postings IS NULL").drop("postings")
        return {
            "postings": with_plain_text(postings),
            "unreadable_pages": malformed_pages,
        }
