"""Skill demand and co-occurrence analysis. A posting's skills are its distinct, non-empty linked skill names."""

import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from joblake.concurrency import run_concurrently
from joblake.operators import network
from joblake.operators.baskets import Baskets, frequent_itemsets, frequent_pairs
from joblake.operators.communities import detect_communities
from joblake.operators.dedup import top_by_key
from joblake.operators.frames import select_once
from joblake.operators.joins import join_dimension
from joblake.operators.phrases import count_phrases
from joblake.operators.similarity import most_similar
from joblake.plans.marts import postings_count
from joblake.plans.star import REPORTING_FLOOR, Star
from joblake.storage.scratch import materialize
from joblake.tables import Tables


class SkillSets(NamedTuple):
    """One skill basket per posting. Each item is the minimum ID for a skill name; `names` maps it to `skill_name`."""

    baskets: Baskets
    names: DataFrame


def named_skills(silver: Tables) -> DataFrame:
    """Return the ID and name of each skill with a non-empty cleaned name."""
    return select_once(silver["skills"], "skill_id", "skill_name").filter(
        "skill_name <> ''"
    )


def skill_sets(silver: Tables) -> SkillSets:
    """Build a skill basket per posting, using integer IDs to keep strings out of the large shuffles."""
    skills = named_skills(silver)
    items = skills.groupBy("skill_name").agg(expr("min(skill_id) AS item"))
    item_lookup = materialize(join_dimension(skills, items, "skill_name"))
    basket_items = (
        silver["job_skills"]
        .join(item_lookup, "skill_id")
        .selectExpr("job_id AS basket", "item")
        .distinct()
    )
    return SkillSets(
        Baskets(basket_items),
        item_lookup.filter("skill_id = item").select("item", "skill_name"),
    )


def skill_id_baskets(silver: Tables) -> Baskets:
    """Build a basket of skill IDs per posting, including IDs missing from the skills table."""
    job_skills = silver["job_skills"].filter("skill_id IS NOT NULL")
    return Baskets(job_skills.selectExpr("job_id AS basket", "skill_id AS item"))


def skill_names_for_join(star: Star) -> DataFrame:
    """Return distinct pairs of job ID and non-empty skill name for joining to postings."""
    return star.linked_names("job_skills").filter("skill_name <> ''")


def top_skills_by_function(star: Star, limit: int = 10) -> DataFrame:
    """Return the most requested skills per job function, with their share of that function's postings."""
    jobs = select_once(star.jobs, "job_function_id", keep=["job_id"])
    grouped = jobs.join(skill_names_for_join(star), "job_id").groupBy(
        "job_function_id", "skill_name"
    )
    order_by = ["job_postings_count DESC", "skill_name"]
    top_skills = top_by_key(
        grouped.agg(postings_count()),
        ["job_function_id"],
        order_by,
        limit,
        "skill_rank",
    )
    return top_skills.join(
        jobs.groupBy("job_function_id").count(), "job_function_id"
    ).selectExpr(
        "job_function_id",
        "skill_rank",
        "skill_name",
        "job_postings_count",
        "job_postings_count / count AS share",
    )


def demand_trend(star: Star, floor: date = REPORTING_FLOOR) -> DataFrame:
    """Compute each skill's monthly share of postings, demand rank and month-over-month share ratio."""
    facts = select_once(star.reported_facts(floor), "month_key", keep=["job_id"])
    counts = (
        facts.join(skill_names_for_join(star), "job_id")
        .groupBy("month_key", "skill_name")
        .agg(postings_count())
    )

    def previous_month_expr(column: str, window: str) -> str:
        previous_key = "if(month_key % 100 = 1, month_key - 100 + 11, month_key - 1)"
        return f"if(lag(month_key) OVER ({window}) = {previous_key}, lag({column}) OVER ({window}), NULL)"

    totals = facts.groupBy("month_key").agg(expr("count(*) AS total"))
    totals = totals.selectExpr(
        "*", f"{previous_month_expr('total', 'ORDER BY month_key')} AS total_before"
    )
    # Derive ranks from a histogram of the counts to avoid sorting all of a month's skills in a single task.
    rank_window = "PARTITION BY month_key ORDER BY job_postings_count DESC"
    ranks = counts.groupBy("month_key", "job_postings_count").count()
    ranks = ranks.selectExpr(
        "*", f"sum(count) OVER ({rank_window}) - count + 1 AS demand_rank"
    )

    previous_count = previous_month_expr(
        "job_postings_count", "PARTITION BY skill_name ORDER BY month_key"
    )
    trend = counts.selectExpr("*", f"coalesce({previous_count}, 0) AS count_before")
    return join_dimension(
        trend, ranks.join(totals, "month_key"), ["month_key", "job_postings_count"]
    ).selectExpr(
        "month_key",
        "skill_name",
        "job_postings_count",
        "job_postings_count / total AS share",
        "demand_rank",
        "count_before / total_before AS previous_share",
        "try_divide(share, previous_share) AS share_ratio",
    )


def skill_pairs(sets: SkillSets, min_postings: int = 5) -> DataFrame:
    """Return skill pairs that co-occur in at least `min_postings` postings, with lift (observed / expected count)."""
    total_postings = sets.baskets.sizes.count()
    skills = sets.names.join(sets.baskets.items(), "item")
    pairs = frequent_pairs(sets.baskets, min_postings)
    for side in ("a", "b"):
        skill_lookup = skills.selectExpr(
            f"item AS item_{side}", f"struct(skill_name, total) AS {side}"
        )
        pairs = join_dimension(pairs, skill_lookup, f"item_{side}")
    return pairs.selectExpr(
        "least(a, b) AS first", "greatest(a, b) AS second", "basket_count"
    ).selectExpr(
        "first.skill_name AS skill_a",
        "second.skill_name AS skill_b",
        "basket_count AS pair_count",
        "first.total AS count_a",
        "second.total AS count_b",
        f"basket_count * {total_postings}D / (CAST(first.total AS DOUBLE) * second.total) AS lift",
    )


def skill_bundles(
    sets: SkillSets,
    max_size: int = 4,
    min_postings: int = 5,
    support_divisor: int = 5000,
) -> DataFrame:
    """Find frequent skill itemsets with at least `min_postings` postings and support >= 1 / `support_divisor`."""
    total_postings = sets.baskets.sizes.count()
    itemsets = frequent_itemsets(
        sets.baskets,
        max(min_postings, math.ceil(total_postings / support_divisor)),
        max_size,
    )
    itemset_skills = itemsets.selectExpr("*", "explode(items) AS item").join(
        sets.names, "item"
    )
    bundles = itemset_skills.groupBy("items", "basket_count").agg(
        expr("array_join(sort_array(collect_list(skill_name)), ', ') AS bundle")
    )
    return bundles.selectExpr(
        "bundle",
        "size(items) AS bundle_size",
        "basket_count AS job_postings_count",
        f"basket_count / {total_postings} AS support",
    )


def skill_centrality(sets: SkillSets, iterations: int = 20) -> DataFrame:
    """Compute each skill's PageRank and degree in the skill co-occurrence graph."""
    tasks = [
        lambda: network.page_rank(sets.baskets, iterations),
        lambda: materialize(network.neighbour_counts(sets.baskets)),
    ]
    scores, degrees = run_concurrently(
        sets.names.sparkSession, lambda task: task(), tasks
    ).values()
    return (
        scores.join(degrees, "item")
        .join(sets.names, "item")
        .select("skill_name", "neighbour_count", "score")
    )


def skill_communities(sets: SkillSets) -> DataFrame:
    """Detect communities of co-occurring skills, naming each after its alphabetically first skill."""
    labelled = detect_communities(sets.baskets).join(sets.names, "item")
    names = labelled.groupBy("label").agg(expr("min(skill_name) AS community"))
    return join_dimension(labelled, names, "label").selectExpr(
        "skill_name", "strength AS edge_weight", "community"
    )


def similar_postings(
    silver: Tables, limit: int = 5, threshold: float = 0.5, min_skills: int = 3
) -> DataFrame:
    """Return the most similar postings for each posting, based on skill ID overlap."""
    return most_similar(
        skill_id_baskets(silver), limit, threshold, min_skills
    ).selectExpr(
        "basket AS job_id",
        "other AS similar_job_id",
        "shared AS shared_skills",
        "similarity",
    )


def untagged_mentions(star: Star) -> DataFrame:
    """Count mentions of known skills in each posting's requirements, excluding skills it is already tagged with."""
    phrases = named_skills(star.silver).selectExpr("skill_name AS phrase").distinct()
    texts = star.silver["job_postings"].selectExpr(
        "job_id AS id", "job_requirement AS text"
    )
    counts = count_phrases(texts, phrases).selectExpr(
        "id AS job_id", "phrase AS skill_name", "count AS mention_count"
    )
    return counts.join(
        skill_names_for_join(star), ["job_id", "skill_name"], "left_anti"
    )
