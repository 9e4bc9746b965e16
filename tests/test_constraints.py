"""Test key constraint checks on tables that are too large for a single task."""

import pytest

from joblake.operators import constraints
from joblake.operators.frames import create_local_df
from joblake.queries.silver import silver_key_checks
from joblake.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    duck,
    get_physical_plan,
    count_shuffled_rows,
    fetch_sql_rows,
)


def test_key_check_partition_count_scales_with_table_size(spark, tmp_path, monkeypatch):
    links_dir = tmp_path / "all links"
    spark.range(0, 3000, numPartitions=1).selectExpr(
        "id % 2990 AS job", "7 AS skill"
    ).write.parquet(str(links_dir))
    (parquet_file,) = links_dir.glob("*.parquet")
    tables = {"links": spark.read.parquet(str(links_dir)), "jobs": spark.range(2900)}
    checks = [
        constraints.primary_key("links", "job", "skill"),
        constraints.foreign_key("links", "job", "jobs", "id"),
    ]

    for num_partitions in (3, 30):
        monkeypatch.setattr(
            constraints,
            "FILE_BYTES_PER_TASK",
            parquet_file.stat().st_size // num_partitions + 1,
            raising=False,
        )
        report_df = constraints.run_checks(spark, tables, checks)
        assert f", {num_partitions}), REPARTITION_BY_NUM" in get_physical_plan(
            report_df
        )
        assert [row.violations for row in report_df.collect()] == [20, 90]


def test_links_with_valid_primary_keys_are_shuffled_once(spark, monkeypatch):
    monkeypatch.setattr(constraints, "FILE_BYTES_PER_TASK", 256)
    links_df = spark.range(0, 5000, numPartitions=1).selectExpr(
        "id DIV 50 AS job", "CAST(id % 50 AS INT) AS skill"
    )
    checks = [
        constraints.primary_key("links", "job", "skill"),
        constraints.foreign_key("links", "job", "jobs", "id"),
    ]
    report_df = constraints.run_checks(
        spark, {"links": materialize(links_df), "jobs": spark.range(99)}, checks
    )

    assert [row.violations for row in report_df.collect()] == [0, 50]
    assert 5000 <= count_shuffled_rows(report_df) < 5500


@pytest.mark.parametrize("bytes_per_task", [128, constraints.FILE_BYTES_PER_TASK])
def test_counts_duplicate_and_null_keys_regardless_of_partitioning(
    spark, monkeypatch, bytes_per_task
):
    monkeypatch.setattr(constraints, "FILE_BYTES_PER_TASK", bytes_per_task)
    valid_rows = [(1, 2), (1, -2), (1, 2**63 - 1), (2, -(2**63))]
    invalid_rows = [
        (1, 1),
        (1, 1),
        (1, 1),
        (3, 2**40),
        (3, 2**40),
        (2, None),
        (None, 2),
        (None, None),
        (None, None),
    ]
    links_df = materialize(
        create_local_df(
            spark, valid_rows + invalid_rows, "job bigint, skill bigint"
        ).coalesce(1)
    )
    tables = {
        "links": links_df,
        "dates": links_df,
        "both": links_df,
        "none": links_df.limit(0),
        "jobs": spark.range(3),
    }
    expected = {
        constraints.primary_key("links", "job", "skill"): 9,
        constraints.foreign_key("links", "job", "jobs", "id"): 2,
        constraints.primary_key("dates", "skill"): 10,
        constraints.foreign_key("dates", "skill", "jobs", "id"): 5,
        constraints.unique("both", "job"): 3,
        constraints.not_null("both", "skill"): 3,
        constraints.primary_key("none", "job", "skill"): 0,
    }
    report_df = constraints.run_checks(spark, tables, list(expected))
    assert [row.violations for row in report_df.collect()] == list(expected.values())


def test_repartitioned_silver_key_checks_match_reference_sql(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(constraints, "FILE_BYTES_PER_TASK", 2048)
    report_df = silver_key_checks(spark, odd_dir)
    assert_same_rows(report_df, fetch_sql_rows(duck(odd_dir), "silver_key_checks"))
    assert "REPARTITION_BY_NUM" in get_physical_plan(report_df)
