"""Registry of streaming jobs and their input tables, keyed by job name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from joblake.sources.inputs import input_path, read_input
from joblake.streaming.arrivals import read_input_stream
from joblake.streaming.job import StreamJob
from joblake.streaming.pages import PageIngest
from joblake.streaming.postings import (
    CurrentPostings,
    ListingSpells,
    MonthlyPostings,
    PostingSnapshots,
)
from joblake.streaming.skills import NewSkillLinks, SkillDemandWindows


class Stream(NamedTuple):
    """A job definition with its streaming inputs and the static inputs it reads once at startup."""

    job: Callable[..., StreamJob]
    streamed: tuple[str, ...]
    static: tuple[str, ...] = ()

    def open(self, spark: SparkSession, data_dir: str, root: str) -> StreamJob:
        """Create the job, with its output and checkpoint stored under `root`."""
        return self.job(
            spark, root, *(read_input(spark, data_dir, name) for name in self.static)
        )

    def follow(
        self, spark: SparkSession, data_dir: str, root: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the job, reading each streaming input's directory under `data_dir` as a file source."""
        streams = [
            read_input_stream(spark, input_path(data_dir, name), name)
            for name in self.streamed
        ]
        return self.open(spark, data_dir, root).start(*streams, interval=interval)


STREAMS = {
    "pages_to_bronze": Stream(PageIngest, ("search_pages",), ("group_taxonomy",)),
    "current_postings": Stream(CurrentPostings, ("bronze_job_postings",)),
    "monthly_postings": Stream(
        MonthlyPostings, ("bronze_job_timelife",), ("bronze_job_postings",)
    ),
    "postings_with_dates": Stream(
        PostingSnapshots, ("bronze_job_postings", "bronze_job_timelife")
    ),
    "listing_spells": Stream(ListingSpells, ("bronze_job_postings",)),
    "new_skill_links": Stream(
        NewSkillLinks, ("bronze_job_skills",), ("bronze_skills",)
    ),
    "skill_demand_windows": Stream(SkillDemandWindows, ("bronze_job_skills",)),
}
