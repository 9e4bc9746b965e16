"""Employer analysis: hiring concentration by industry and entity resolution of company ids."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from joblake.functions.text import clean_text
from joblake.operators.components import components_by_shared_values
from joblake.operators.joins import join_dimension
from joblake.plans.silver import with_valid_ids
from joblake.plans.star import REPORTING_FLOOR, Star
from joblake.storage.scratch import materialize


def concentration(star: Star, floor: date = REPORTING_FLOOR) -> DataFrame:
    """Compute the top employer's share of postings and the Herfindahl-Hirschman index per month and industry."""
    valid_facts = star.reported_facts(floor).dropna(
        subset=["industry_id", "company_id"]
    )
    per_company = valid_facts.groupBy("month_key", "industry_id", "company_id").count()
    return per_company.groupBy("month_key", "industry_id").agg(
        expr("sum(count) AS job_postings_count"),
        expr("count(*) AS company_count"),
        expr("min(struct(-count, company_id)).company_id AS top_company_id"),
        expr("max(count) / sum(count) AS top_share"),
        expr("sum(pow(count, 2)) / pow(sum(count), 2) AS concentration"),
    )


def alias_groups(company_history: DataFrame, postings: DataFrame) -> DataFrame:
    """Map each company to an `employer_id`: the smallest company id in its connected component.

    Companies are connected when they share a current or historical name.
    """
    raw_names = (
        with_valid_ids(company_history, "company_id")
        .select("company_id", "company_name")
        .distinct()
    )
    names = materialize(
        raw_names.select("company_id", clean_text("company_name").alias("name"))
    )
    components = components_by_shared_values(
        names.filter("name <> ''"), "company_id", "name"
    )
    companies = (
        names.select("company_id")
        .distinct()
        .join(components, "company_id", "left")
        .join(postings.groupBy("company_id").count(), "company_id", "left")
        .selectExpr(
            "company_id",
            "coalesce(component, company_id) AS employer_id",
            "coalesce(count, 0) AS postings",
        )
    )
    employers = companies.groupBy("employer_id").agg(
        expr("count(*) AS member_count"), expr("sum(postings) AS employer_postings")
    )
    return join_dimension(companies, employers, "employer_id").select(
        "company_id", *employers.columns
    )
