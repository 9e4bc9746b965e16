"""Delete companies that have not appeared in any recent load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from joblake.operators.joins import nullify_deleted_references, join_dimension
from joblake.storage.layer import Layer
from joblake.tables import Tables

MAX_IDLE_DAYS = 60


def purge_stale_companies(silver: Layer, max_idle_days: int = MAX_IDLE_DAYS) -> None:
    """Delete companies last seen more than `max_idle_days` before the latest company update.

    Their postings get a null `company_id`. Both tables are replaced atomically, so no posting ever references a
    deleted company. If no company is stale, nothing is written.
    """
    tables = silver.tables()
    companies_df = tables["companies"]
    min_date, max_date = companies_df.agg(
        F.min("last_updated_date"), F.max("last_updated_date")
    ).first()
    if max_date is None or (max_date - min_date).days <= max_idle_days:
        return
    is_stale = expr(f"datediff(DATE '{max_date}', last_updated_date) > {max_idle_days}")
    postings_df = nullify_deleted_references(
        tables["job_postings"], companies_df.filter(is_stale), "company_id"
    )
    silver.replace(
        silver.stage(
            {"companies": companies_df.filter(~is_stale), "job_postings": postings_df}
        )
    )


def purge_report(before: Tables, after: Tables) -> DataFrame:
    """Report each posting's company after a purge. `detached` flags postings whose company key was set to null."""
    previous_df = before["job_postings"].selectExpr(
        "job_id", "company_id IS NOT NULL AS had_company"
    )
    postings_df = (
        after["job_postings"].select("job_id", "company_id").join(previous_df, "job_id")
    )
    joined_df = join_dimension(postings_df, after["companies"], "company_id", "left")
    return joined_df.selectExpr(
        "job_id",
        "company_id",
        "company_name",
        "had_company AND company_id IS NULL AS detached",
    )
