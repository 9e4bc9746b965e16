"""Job title reports for maintaining the seniority level keywords."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower

from joblake.functions.levels import LEVEL_KEYWORDS, KeywordRules, classify
from joblake.functions.text import clean_text
from joblake.operators.frames import eval_once


def keyword_audit(
    postings: DataFrame, rules: KeywordRules = LEVEL_KEYWORDS
) -> DataFrame:
    """Count the postings classified by each keyword, and how many of them match only inside a longer word.

    Partial-word matches are likely false positives, such as "cto" in "factory". `commonest_misread` is the most
    frequent title with such a match.
    """
    level_by_keyword = {
        keyword: level
        for level, keywords in reversed(rules.items())
        for keyword in keywords
    }
    by_keyword = {
        keyword: (keyword,) for keywords in rules.values() for keyword in keywords
    }
    titles = postings.groupBy(lower("title").alias("title")).count()
    matched = titles.withColumn(
        "keyword", eval_once(classify("title", by_keyword, default=""))
    ).filter("keyword <> ''")
    is_whole_word = (
        r"title RLIKE r'(?<![\p{L}\p{N}])\Q' || keyword || r'\E(?![\p{L}\p{N}])'"
    )
    keyword_stats = (
        matched.withColumn("inside_word", ~expr(is_whole_word))
        .groupBy("keyword")
        .agg(
            expr("sum(count) AS job_postings_count"),
            expr("sum(if(inside_word, count, 0)) AS inside_word_count"),
            expr(
                "min(if(inside_word, struct(-count, title), NULL)).title AS commonest_misread"
            ),
        )
    )
    return keyword_stats.selectExpr("keyword AS job_level", "*").replace(
        level_by_keyword, subset="job_level"
    )


def frequent_titles(postings: DataFrame, support_divisor: int = 1000) -> DataFrame:
    """Return counts for cleaned titles that make up at least 1 / `support_divisor` of postings with a title.

    Raw titles are pre-aggregated map-side, so each distinct title is cleaned only once. This makes exact counts as
    cheap as an approximate frequency sketch.
    """
    raw_counts = (
        postings.groupBy("title")
        .count()
        .withColumn("clean_title", eval_once(clean_text("title")))
    )
    titles = (
        raw_counts.filter("clean_title <> ''")
        .groupBy("clean_title")
        .agg(expr("sum(count) AS approx_count"))
    )
    total = titles.agg(F.sum("approx_count")).scalar()
    return titles.filter(col("approx_count") * support_divisor >= total)
