"""Estimate distinct jobs per skill for any period from compact stored sketches, without scanning the link history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from joblake.functions.dates import month_key
from joblake.plans.silver import with_valid_ids
from joblake.storage.layer import Layer

# 2^13 registers: at most 8 KB per sketch, and a standard error of about 1.2%.
SKETCH_BITS = 13


class SkillReach:
    """HyperLogLog sketches of job ids per skill and load. Sketch unions are idempotent, so re-adding rows is safe."""

    def __init__(self, spark: SparkSession, root: str):
        self._layer = Layer(spark, root)

    def add(self, links_df: DataFrame) -> None:
        """Build and append sketches from bronze skill link rows, such as those of a new load."""
        valid_df = with_valid_ids(links_df, "job_id", "skill_id")
        sketches_df = valid_df.groupBy("skill_id", "load_date").agg(
            hll_sketch_agg("job_id", SKETCH_BITS).alias("jobs")
        )
        self._layer.append(self._layer.stage({"sketches": sketches_df}))

    def sketches(self) -> DataFrame:
        """Return the stored sketches, which can be merged with `hll_union_agg` over any subset of loads."""
        return self._layer.tables()["sketches"]

    def estimates(self) -> DataFrame:
        """Return approximate distinct job counts per skill and `load_month`. Month 0 covers the full history."""
        periods_df = self.sketches().withColumn(
            "load_month", explode(array(month_key("load_date"), lit(0)))
        )
        approx_jobs = hll_sketch_estimate(hll_union_agg("jobs"))
        return periods_df.groupBy("skill_id", "load_month").agg(
            approx_jobs.alias("approx_jobs")
        )
