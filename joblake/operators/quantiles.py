"""Exact per-group quantiles that avoid collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

# Values are bucketed on a logarithmic scale, with each bucket about 0.1% wide.
_BUCKETS_PER_LOG_UNIT = 1024


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return each group's `value_count` and one linearly interpolated quantile column per named probability.

    Spark's `percentile` holds all distinct values of a group in the memory of one task. This instead uses a
    histogram to find the few narrow buckets containing the target ranks and sorts only those. Null group keys form
    their own group; null values are ignored.
    """
    frequencies_df = (
        df.filter(f"{column} IS NOT NULL")
        .groupBy(*groups, col(column).alias("value"))
        .count()
        .selectExpr(
            f"struct({', '.join(groups)}) AS group",
            f"floor(asinh(value) * {_BUCKETS_PER_LOG_UNIT}) AS range",
            "value",
            "count",
        )
    )
    histogram_df = (
        frequencies_df.groupBy("group", "range")
        .agg(expr("sum(count) AS size"))
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY group ORDER BY range) - size AS smaller",
            "sum(size) OVER (PARTITION BY group) AS value_count",
        )
    )
    ranks = {name: f"({p}D * (value_count - 1))" for name, p in probabilities.items()}
    bucket_filter = " OR ".join(
        f"ceil({rank}) >= smaller AND floor({rank}) < smaller + size"
        for rank in ranks.values()
    )
    ranked_df = frequencies_df.join(
        histogram_df.filter(bucket_filter), ["group", "range"]
    ).withColumn(
        "rank",
        expr(
            "smaller + sum(count) OVER (PARTITION BY group, range ORDER BY value) - count"
        ),
    )

    def build_interpolation_sql(rank: str) -> str:
        lower, upper = (
            f"max(if(rank <= {round_fn}({rank}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"

    quantiles = [
        expr(build_interpolation_sql(rank)).alias(name) for name, rank in ranks.items()
    ]
    return (
        ranked_df.groupBy("group", "value_count")
        .agg(*quantiles)
        .select("group.*", "value_count", *probabilities)
    )
