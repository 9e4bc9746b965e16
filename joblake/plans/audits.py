"""Data quality reports covering crawl completeness, load profiles and the effects of the cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from joblake.functions.numbers import to_amount, to_id, to_integer
from joblake.functions.salary import (
    SALARY_FLOOR,
    is_mislabelled,
    convert_to_usd,
    convert_mislabelled_vnd,
)
from joblake.operators.frames import eval_once, union_all
from joblake.operators.joins import join_dimension, find_orphans
from joblake.plans.silver import CHILD_TABLES, job_ids, get_latest_rows
from joblake.schemas import COMPANIES, DIMENSIONS, DIRECT_DIMENSIONS, LINKS, SKILLS
from joblake.sources.pages import PAGE_SIZE
from joblake.tables import Tables

# Incrementally loaded bronze tables, mapped to their key columns.
INCREMENTAL_TABLES = {
    "job_postings": ("job_id",),
    "job_timelife": ("job_id",),
    COMPANIES.table: (COMPANIES.key,),
    SKILLS.table: (SKILLS.key,),
    **{link: ("job_id", dimension.key) for link, dimension in LINKS.items()},
}


def page_audit(parsed_pages_df: DataFrame) -> DataFrame:
    """Report saved, unreadable and lost pages, posting counts and pagination status per crawl date and group.

    A page is lost if it has no readable copy. Pagination is finished if no page is lost and the last one is not full.
    """
    # Emit one row for the page and one for each job on it, so that the JSON is parsed only once.
    exploded_df = parsed_pages_df.selectExpr(
        "crawl_date",
        "group_id",
        "page_no",
        "array_size(postings) AS listed",
        "posexplode(array_prepend(coalesce(postings.job_id, array()), NULL)) AS (position, job_id)",
    ).withColumns(
        {
            "page_no": expr("if(position = 0, page_no, NULL)"),
            "job_id": to_integer("job_id"),
        }
    )
    page_and_job_counts_df = exploded_df.groupBy(
        "crawl_date", "group_id", "page_no", "job_id"
    ).agg(
        expr("count_if(position = 0) AS copies"),
        expr("count_if(listed IS NULL) AS unreadable"),
        expr("count_if(position > 0) AS postings"),
        expr("min(listed) AS fewest_listed"),
    )
    lost_pages_sql = "count_if(fewest_listed IS NULL)"
    return page_and_job_counts_df.groupBy("crawl_date", "group_id").agg(
        expr("sum(copies) AS page_count"),
        expr("sum(unreadable) AS unreadable_pages"),
        expr(f"{lost_pages_sql} AS lost_pages"),
        expr("sum(postings) AS posting_count"),
        expr("count(job_id) AS distinct_jobs"),
        expr(
            f"{lost_pages_sql} = 0 AND max_by(fewest_listed, page_no) < {PAGE_SIZE} AS finished"
        ),
    )


def _with_parsed_keys(bronze: Tables, table: str, *extra_exprs: str) -> DataFrame:
    """Project an incremental table onto a common schema, with its key parsed into `id` and `linked_id`."""
    id_col, *linked_id_cols = INCREMENTAL_TABLES[table]
    return bronze[table].select(
        expr(f"'bronze_{table}' AS table_name"),
        expr(f"{table in CHILD_TABLES} AS needs_parent"),
        "load_date",
        eval_once(to_id(id_col)).alias("id"),
        (to_id(*linked_id_cols) if linked_id_cols else expr("0L")).alias("linked_id"),
        *map(expr, extra_exprs),
    )


def _union_keyed_rows(bronze: Tables) -> DataFrame:
    return union_all(_with_parsed_keys(bronze, table) for table in INCREMENTAL_TABLES)


def load_profile(bronze: Tables) -> DataFrame:
    """Count rows, invalid keys and duplicates per incremental table and load.

    `is_thin` flags loads with fewer than half as many distinct keys as the previous load.
    """
    key_counts_df = (
        _union_keyed_rows(bronze)
        .groupBy("table_name", "load_date", "id", "linked_id")
        .count()
    )
    invalid_key_sql = "(id IS NULL OR linked_id IS NULL)"
    load_stats_df = key_counts_df.groupBy("table_name", "load_date").agg(
        expr("sum(count) AS row_count"),
        expr(f"sum(if({invalid_key_sql}, count, 0)) AS bad_key_rows"),
        expr(f"count_if(NOT {invalid_key_sql}) AS distinct_keys"),
    )
    return load_stats_df.selectExpr(
        "*",
        "row_count - bad_key_rows - distinct_keys AS repeated_rows",
        "2 * distinct_keys < lag(distinct_keys, 1, 0) OVER (PARTITION BY table_name ORDER BY load_date) AS is_thin",
    )


def _with_drop_reason(keyed_df: DataFrame, job_ids_df: DataFrame) -> DataFrame:
    """Add the `reason` a key is dropped from silver: 'bad_key', 'no_parent', or null if it is retained."""
    flagged_df = join_dimension(
        keyed_df, job_ids_df.selectExpr("job_id AS id", "true AS is_job"), "id", "left"
    )
    reason_sql = "CASE WHEN id IS NULL THEN 'bad_key' WHEN needs_parent AND is_job IS NULL THEN 'no_parent' END"
    return flagged_df.withColumn("reason", expr(reason_sql))


def find_dropped_rows(bronze: Tables) -> DataFrame:
    """Return bronze rows dropped from silver for an invalid key or missing posting, as JSON with the drop reason."""
    job_ids_df = job_ids(bronze["job_postings"])

    def get_dropped_rows(table: str) -> DataFrame:
        dropped_df = _with_drop_reason(
            _with_parsed_keys(bronze, table, "struct(*) AS record"), job_ids_df
        ).filter("reason IS NOT NULL")
        return dropped_df.selectExpr(
            "table_name", "reason", "load_date", "to_json(record) AS record"
        )

    return union_all(map(get_dropped_rows, INCREMENTAL_TABLES))


def reconcile_row_counts(bronze: Tables) -> DataFrame:
    """Count each incremental table's rows by outcome in silver: 'kept', 'superseded', 'bad_key' or 'no_parent'."""
    key_counts_df = (
        _union_keyed_rows(bronze)
        .groupBy("table_name", "needs_parent", "id", "linked_id")
        .count()
    )
    outcomes_df = _with_drop_reason(
        key_counts_df, job_ids(bronze["job_postings"])
    ).selectExpr(
        "table_name",
        "stack(2, coalesce(reason, 'kept'), 1L, coalesce(reason, 'superseded'), count - 1) AS (fate, rows)",
    )
    return (
        outcomes_df.filter("rows > 0")
        .groupBy("table_name", "fate")
        .agg(expr("sum(rows) AS row_count"))
    )


def orphan_keys(silver: Tables) -> DataFrame:
    """Report silver foreign keys missing from their dimension, with the child row count and lowest job ID of each."""
    dims_by_table = {"job_postings": DIRECT_DIMENSIONS} | {
        link: (dimension,) for link, dimension in LINKS.items()
    }

    def unpivot_foreign_keys(table: str) -> DataFrame:
        stack_args = ", ".join(
            f"'{dimension.key}', {dimension.key}" for dimension in dims_by_table[table]
        )
        unpivot_sql = f"stack({len(dims_by_table[table])}, {stack_args}) AS (column_name, missing_id)"
        return silver[table].selectExpr(
            f"'{table}' AS table_name", unpivot_sql, "job_id"
        )

    foreign_keys_df = (
        union_all(map(unpivot_foreign_keys, dims_by_table))
        .groupBy("table_name", "column_name", "missing_id")
        .agg(expr("count(*) AS child_rows"), expr("min(job_id) AS first_job_id"))
    )
    dim_keys_df = union_all(
        silver[dimension.table].selectExpr(
            f"'{dimension.key}' AS column_name", f"{dimension.key} AS missing_id"
        )
        for dimension in DIMENSIONS
    )
    return find_orphans(foreign_keys_df, dim_keys_df, ["column_name", "missing_id"])


def salary_repairs(posting_history_df: DataFrame) -> DataFrame:
    """Count the latest maximum salaries that were rescaled, missing or below the floor, per raw currency label."""
    salaries_df = get_latest_rows(posting_history_df, "job_id").select(
        col("salary_currency").alias("raw_currency"),
        to_amount("salary_max").isNull().alias("missing"),
        convert_to_usd("salary_max", "salary_currency").alias("labelled"),
    )
    repaired_df = salaries_df.withColumns(
        {
            "rescaled": is_mislabelled(col("labelled")),
            "salary": convert_mislabelled_vnd(col("labelled")),
        }
    )
    outcome_sql = f"CASE WHEN missing THEN 'missing' WHEN salary < {SALARY_FLOOR} THEN 'below_floor' ELSE 'usable' END"
    return repaired_df.groupBy(
        "raw_currency", "rescaled", expr(outcome_sql).alias("outcome")
    ).agg(
        expr("count(*) AS job_postings_count"),
        expr("min(salary) AS lowest"),
        expr("max(salary) AS highest"),
    )


def arrival_delays(arrivals_df: DataFrame) -> DataFrame:
    """Count rows per bronze table and arrival delay in days, with the coverage of a lookback window of that length.

    Rows without an arrival time have a null delay and are excluded from both `rows_missed` and `covered_share`.
    """
    by_delay = arrivals_df.groupBy(
        "table_name",
        expr("datediff(CAST(arrived_at AS DATE), load_date) AS delay_days"),
    )
    counts_df = by_delay.agg(
        expr("count(*) AS row_count"), expr("count(DISTINCT load_date) AS load_count")
    )
    window_sum_template = (
        "sum(if(delay_days IS NULL, NULL, row_count)) OVER (PARTITION BY table_name{})"
    )
    covered = window_sum_template.format(" ORDER BY delay_days NULLS FIRST")
    total = window_sum_template.format("")
    return counts_df.selectExpr(
        "*",
        f"{total} - {covered} AS rows_missed",
        f"{covered} / {total} AS covered_share",
    )
