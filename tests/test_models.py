"""Evaluate ML models and approximate queries against exact results, held-out data and simple baselines.

Exact properties are also checked on the edge-case tables. That data is random, so models cannot beat their baselines on it.
"""

import math
import random
import re
import statistics
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import combinations, permutations

import numpy as np
import pytest

from joblake.functions.levels import LEVEL_KEYWORDS
from joblake.learning import classify, forecast, salary, segments, synonyms, topics
from joblake.operators.baskets import Baskets
from joblake.operators.frames import create_local_df
from joblake.plans.star import Star
from joblake.plans.titles import keyword_audit
from joblake.queries.catalog import all_queries
from tests.support import (
    DEFAULT_LOAD_DATE,
    assert_same_rows,
    create_bronze_tables,
    duck,
    fetch_sql_rows,
    write_inputs,
)

EVALUATED_MODELS = [
    *(
        "predict_job_group",
        "predict_job_level",
        "predict_salary",
        "suggest_skills",
        "posting_segments",
    ),
    *(
        "forecast_weekly_demand",
        "skill_communities",
        "skill_centrality",
        "similar_postings",
    ),
    *(
        "approx_skill_reach",
        "approx_salary_quantiles",
        "skill_synonyms",
        "kpis_by_merged_skill",
    ),
    *("level_keyword_audit", "requirement_topics"),
]


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def is_learnable(data_dir, sample_dir):
    return data_dir == sample_dir


@pytest.fixture(scope="module")
def result(spark, data_dir):
    """Run the queries concurrently and yield a function that returns a query's rows by name."""
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(
                lambda n: all_queries()[n](spark, data_dir).collect(), name
            )
            for name in EVALUATED_MODELS
        }
        yield lambda name: futures[name].result()


@pytest.fixture(scope="module")
def tables(data_dir):
    return duck(data_dir)


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


@pytest.fixture(scope="module")
def skill_names(tables):
    return group_by_key(fetch_sql_rows(tables, "posting_skills"))


@pytest.fixture(scope="module")
def skill_ids(tables):
    links = fetch_sql_rows(tables, "silver_bridges")
    return group_by_key(
        (job, skill)
        for kind, job, skill in links
        if kind == "skill" and skill is not None
    )


@pytest.fixture(scope="module")
def job_groups(tables):
    return dict(
        fetch_sql_rows(
            tables, "silver_job_postings", "job_id, coalesce(group_job_function_id, -1)"
        )
    )


def compute_accuracy_and_baseline(rows):
    majority_class = statistics.mode(
        actual for _, held_out, actual, _ in rows if not held_out
    )
    test_rows = [row for row in rows if row.held_out]
    return np.mean([row[2] == row[3] for row in test_rows]), np.mean(
        [row[2] == majority_class for row in test_rows]
    )


def test_job_group_classifier_halves_baseline_error(result, tables, is_learnable):
    rows = result("predict_job_group")
    accuracy, baseline = compute_accuracy_and_baseline(rows)
    assert {row.predicted_group for row in rows} <= {
        row.actual_group for row in rows if not row.held_out
    }
    if is_learnable:
        assert 1 - accuracy <= (1 - baseline) / 2
    labelled_rows = fetch_sql_rows(
        tables, "ml_training_dataset", "job_id, job_id % 5 = 0, group_job_function_name"
    )
    assert_same_rows([row[:3] for row in rows], labelled_rows)


def test_job_level_classifier_beats_baseline_accuracy(result, is_learnable):
    rows = result("predict_job_level")
    accuracy, baseline = compute_accuracy_and_baseline(rows)
    assert {row.predicted_level for row in rows} <= {
        row.actual_level for row in rows if not row.held_out
    }
    if is_learnable:
        assert accuracy >= baseline + 0.2


def test_classifier_excludes_held_out_rows_from_training(spark, tmp_path):
    schema = "job_id bigint, team string, job_description string, job_requirement string, all_skills string"
    rows = [(1, "a", "ledger", "", ""), (2, "b", "truck", "", "")]
    rows += [(5, "held", "truck", "", ""), (10, "held", "", "", "")]
    scored_df = classify.train_and_evaluate(
        create_local_df(spark, rows, schema), "team", str(tmp_path)
    )
    predictions = dict(scored_df.select("job_id", "predicted").collect())
    assert [predictions[job] for job in (1, 2, 5)] == ["a", "b", "b"] and predictions[
        10
    ] in ("a", "b")


def test_salary_model_beats_median_baseline(result, job_groups, is_learnable):
    rows = result("predict_salary")
    median = statistics.median(
        row.actual_salary for row in rows if row.row_role == "train"
    )
    test_rows = [row for row in rows if row.row_role == "test"]
    error = sum(
        abs(math.log(row.predicted_salary / row.actual_salary)) for row in test_rows
    )

    if is_learnable:
        assert error <= 0.75 * sum(
            abs(math.log(median / row.actual_salary)) for row in test_rows
        )
    assert len(rows) == len(job_groups) and all(
        0 < row.predicted_salary < math.inf for row in rows
    )


def test_salary_model_trains_on_single_row_and_excludes_held_out_rows(spark, tmp_path):
    postings = [
        {"job_id": "1", "salary_max": "900"},
        {"job_id": "2"},
        {"job_id": "5", "salary_max": "90000"},
    ]
    star = Star.from_bronze(create_bronze_tables(spark, job_postings=postings))
    assert_same_rows(
        salary.train_and_evaluate(star, f"{tmp_path}/model"),
        [
            (1, "train", 900.0, 900.0),
            (2, "unknown", None, 900.0),
            (5, "test", 90000.0, 900.0),
        ],
    )


def test_suggestions_double_hit_rate_of_popularity_baseline(
    result, skill_ids, is_learnable
):
    held_out = {
        job: sorted(ids)[abs(job) // 5 % len(ids)]
        for job, ids in skill_ids.items()
        if job % 5 == 0 and len(ids) >= 3
    }
    observed = {job: ids - {held_out.get(job)} for job, ids in skill_ids.items()}
    popular = [
        skill
        for skill, _ in Counter(
            skill for ids in observed.values() for skill in ids
        ).most_common()
    ]
    rows = result("suggest_skills")

    assert_same_rows(
        [row[:2] for row in rows], [(job, held_out.get(job)) for job in skill_ids]
    )
    for job, _, suggested in rows:
        assert (
            len(suggested) == len(set(suggested) & set(popular) - observed[job]) <= 10
        )
    by_popularity = {
        job: [skill for skill in popular if skill not in observed[job]][:10]
        for job in held_out
    }
    baseline_hits = sum(skill in by_popularity[job] for job, skill in held_out.items())
    if is_learnable:
        assert (
            sum(skill in suggested for _, skill, suggested in rows) >= 2 * baseline_hits
        )


def test_suggestions_are_ranked_by_total_rule_score(result, skill_ids):
    rows = result("suggest_skills")
    observed = {job: skill_ids[job] - {held_out} for job, held_out, _ in rows}
    skill_counts = Counter(skill for ids in observed.values() for skill in ids)
    rules = defaultdict(Counter)
    for (skill, other), count in Counter(
        pair for ids in observed.values() for pair in permutations(ids, 2)
    ).items():
        if count > 1:
            rules[skill][other] = int(1e9 * count / (skill_counts[skill] + 5))
    for job, _, suggested in rows:
        scores = sum((rules[skill] for skill in observed[job]), Counter())
        top_skills = sorted(
            scores.keys() - observed[job], key=lambda skill: (-scores[skill], skill)
        )[:10]
        assert suggested[: len(top_skills)] == top_skills


@pytest.mark.parametrize("skill_count", [10, 30])
def test_segments_recover_twenty_groups_with_disjoint_skills(spark, skill_count):
    rng = random.Random(1)
    links = [
        (job, job % 20 * 100 + skill)
        for job in range(2000)
        for skill in rng.sample(range(skill_count), 5)
    ]
    segments_df = segments.posting_segments(
        Baskets(create_local_df(spark, links, "basket bigint, item bigint"))
    )
    assert segments_df.selectExpr(
        "count(DISTINCT segment)", "count(DISTINCT segment, job_id % 20)"
    ).first() == (20, 20)


def test_segments_have_exact_distances_and_inertia_comparable_to_job_groups(
    result, skill_names, job_groups
):
    rows = result("posting_segments")
    names = sorted(set.union(*skill_names.values()))
    vectors = np.array(
        [[name in skill_names[row.job_id] for name in names] for row in rows],
        dtype=float,
    )
    assert_same_rows(
        [row[:2] for row in rows],
        [(job, len(skills)) for job, skills in skill_names.items()],
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)

    def compute_centroid_distances(labels):
        labels = np.unique(labels, return_inverse=True)[1]
        centroids = [
            vectors[labels == label].mean(axis=0) for label in range(labels.max() + 1)
        ]
        distances = np.array(
            [((vectors - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        return distances[labels, np.arange(len(labels))], distances.min(axis=0)

    assigned_dist, nearest_dist = compute_centroid_distances(
        [row.segment for row in rows]
    )
    assert np.allclose(assigned_dist, [row.squared_distance for row in rows])
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
    assert (
        assigned_dist.sum()
        <= 1.02
        * compute_centroid_distances([job_groups[row.job_id] for row in rows])[0].sum()
    )


def test_skill_communities_have_modularity_comparable_to_job_groups(
    result, skill_names, job_groups
):
    strengths = Counter()
    group_votes = defaultdict(list)
    for job, skills in skill_names.items():
        for skill in skills:
            strengths[skill] += len(skills) - 1
            group_votes[skill].append(job_groups[job])

    def compute_modularity(labels):
        internal_weight = sum(
            n * (n - 1)
            for skills in skill_names.values()
            for n in Counter(map(labels.get, skills)).values()
        )
        volumes = Counter()
        for skill, strength in strengths.items():
            volumes[labels.get(skill)] += strength
        return internal_weight / strengths.total() - sum(
            (volume / strengths.total()) ** 2 for volume in volumes.values()
        )

    rows = result("skill_communities")
    assert_same_rows([row[:2] for row in rows], list((+strengths).items()))
    assert all(
        name == min(skills)
        for name, skills in group_by_key(
            (row.community, row.skill_name) for row in rows
        ).items()
    )
    baseline = compute_modularity(
        {
            skill: min(statistics.multimode(groups))
            for skill, groups in group_votes.items()
        }
    )
    assert (
        compute_modularity({row.skill_name: row.community for row in rows})
        >= baseline - 0.05
    )


def test_centrality_matches_twenty_pagerank_iterations(result, skill_names):
    names = sorted(
        {name for skills in skill_names.values() if len(skills) > 1 for name in skills}
    )
    incidence = np.array(
        [[name in skills for name in names] for skills in skill_names.values()],
        dtype=float,
    )
    weights = incidence.T @ incidence
    np.fill_diagonal(weights, 0)
    scores = np.full(len(names), 1 / len(names))
    for _ in range(20):
        scores = 0.15 / len(names) + 0.85 * weights @ (scores / weights.sum(axis=1))
    assert_same_rows(
        result("skill_centrality"),
        list(zip(names, (weights > 0).sum(axis=1).tolist(), scores.tolist())),
    )


def test_total_posting_similarity_matches_brute_force_jaccard(result, skill_ids):
    skill_sets = {job: ids for job, ids in skill_ids.items() if len(ids) >= 3}
    expected_total = 0
    for job, skills in skill_sets.items():
        similarities = [
            len(skills & ids) / len(skills | ids)
            for other, ids in skill_sets.items()
            if other != job
        ]
        expected_total += sum(
            value for value in sorted(similarities)[-5:] if value >= 0.5
        )
    assert sum(row.similarity for row in result("similar_postings")) == pytest.approx(
        expected_total
    )


def test_approx_skill_reach_is_close_to_exact_distinct_counts(result, tables):
    links = fetch_sql_rows(tables, "skill_link_rows")
    jobs = group_by_key(
        ((skill, month), job)
        for job, skill, day in links
        for month in (0, day.year * 100 + day.month)
    )
    estimates = {
        (skill, month): estimate
        for skill, month, estimate in result("approx_skill_reach")
    }
    assert estimates.keys() == jobs.keys()
    assert all(
        abs(estimates[key] - len(ids)) <= max(2, 0.05 * len(ids))
        for key, ids in jobs.items()
    )


def test_approx_salary_quantiles_are_within_one_percent_rank_error(result, tables):
    salaries = defaultdict(list)
    for month, industry, amount in fetch_sql_rows(
        tables, "monthly_facts", "month_key, industry_id, salary_max"
    ):
        if amount and month and month >= 202509:
            salaries[month, industry].append(amount)
    rows = result("approx_salary_quantiles")
    assert_same_rows(
        [row[:3] for row in rows],
        [(*group, len(amounts)) for group, amounts in salaries.items()],
    )
    for month, industry, count, *estimates in rows:
        amounts = sorted(salaries[month, industry])
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            max_rank = math.ceil((quantile + 0.01) * count)
            assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


def test_forecast_error_is_comparable_to_eight_week_mean_baseline(result, tables):
    counts = Counter()
    for group, date_key in fetch_sql_rows(
        tables, "fct_job_postings", "group_job_function_id, posted_date_key"
    ):
        if date_key:
            day = datetime.strptime(str(date_key), "%Y%m%d").date()
            counts[group, day - timedelta(day.weekday())] += 1
    rows = result("forecast_weekly_demand")
    test_start = min(row.week_start for row in rows)
    means = {
        row[0]: sum(
            counts[row[0], test_start - timedelta(weeks=lag)] for lag in range(1, 9)
        )
        / 8
        for row in rows
    }

    assert all(actual == counts[group, week] for group, week, actual, _ in rows)
    error = sum(abs(actual - predicted) for _, _, actual, predicted in rows)
    assert error <= 1.25 * sum(
        abs(actual - means[group]) for group, _, actual, _ in rows
    )


def test_forecast_trains_only_on_complete_weeks_before_test_period(spark):
    mondays = [date(2025, 9, 1) + timedelta(weeks=week) for week in range(8)]
    postings = [("1", day) for day in [*mondays[:4], mondays[3], mondays[7]]] + [
        ("2", mondays[4]),
        (None, mondays[0]),
    ]
    bronze = create_bronze_tables(
        spark,
        job_postings=[
            {"job_id": str(job), "group_job_function_id": group}
            for job, (group, _) in enumerate(postings)
        ],
        job_timelife=[
            {"job_id": str(n), "created_on_date_key": f"{day:%Y%m%d}"}
            for n, (_, day) in enumerate(postings)
        ],
    )
    backtest_df = forecast.backtest_weekly_demand(
        Star.from_bronze(bronze), as_of=mondays[7] + timedelta(6)
    )
    assert_same_rows(
        backtest_df,
        [
            (1, monday, actual, 1.0)
            for monday, actual in zip(mondays[3:7], (2, 0, 0, 0))
        ],
    )


def test_topic_model_separates_unrelated_requirements(spark):
    themes = [
        f"{word} care {word} work"
        for word in map("".join, zip("abcdefghijklmnopqrstuvwx", "ếz" * 12))
    ]
    texts = [*(themes * 5), None, "unique words only"]
    bronze = create_bronze_tables(
        spark,
        job_postings=[
            {"job_id": str(job), "job_requirement": text}
            for job, text in enumerate(texts)
        ],
        job_timelife=[
            {
                "job_id": str(job),
                "created_on_date_key": "20251101" if text == themes[0] else "20251001",
            }
            for job, text in enumerate(texts)
        ],
    )
    rows = topics.monthly_topics(Star.from_bronze(bronze), topic_count=4).collect()

    assert sum(row.job_postings_count for row in rows) == len(texts)
    assert [row.job_postings_count for row in rows if row.topic is None] == [2]
    assert [row.share for row in rows if row.month_key == 202511] == [1.0]
    assert len({row.top_terms for row in rows if row.topic is not None}) > 1


def test_topic_model_recovers_five_balanced_topics(spark):
    themes = [
        "ledger tax audit invoice",
        "truck route depot cargo",
        "lập trình dữ liệu",
        "ward nurse dose chart",
    ]
    themes, rng = [*themes, "menu chef oven sauce"], random.Random(1)
    texts = [
        "years of work with " + " ".join(rng.choices(themes[job % 5].split(), k=8))
        for job in range(300)
    ]
    bronze = create_bronze_tables(
        spark,
        job_postings=[
            {"job_id": str(job), "job_requirement": text}
            for job, text in enumerate(texts)
        ],
        job_timelife=[
            {"job_id": str(job), "created_on_date_key": f"20260{job % 5 + 1}01"}
            for job in range(300)
        ],
    )
    rows = sorted(topics.monthly_topics(Star.from_bronze(bronze)).collect())

    assert [row.share for row in rows] == [1.0] * 5 and len(
        {row.topic for row in rows}
    ) == 5
    assert all(
        set(theme.split()) & set(re.findall(r"\w+", row.top_terms))
        for theme, row in zip(themes, rows)
    )


@pytest.mark.parametrize("topic_count", [topics.TOPIC_COUNT, 7])
def test_topic_model_recovers_rare_topics_missing_from_initial_sample(
    spark, topic_count
):
    themes = [
        "ledger tax audit invoice",
        "truck route depot cargo",
        "lập trình dữ liệu",
        "ward nurse dose chart",
    ]
    themes += ["menu chef oven sauce", "reef diver tank buoy", "violin tempo score bow"]
    # Initialization samples the postings with the smallest hashes, so assign the rare themes to the largest.
    jobs = [
        row.id for row in spark.sql("FROM range(5000) ORDER BY xxhash64(id)").collect()
    ]
    rng = random.Random(1)
    true_labels = dict(
        zip(jobs, [i % 5 for i in range(4980)] + [5] * 12 + [6] * 8, strict=True)
    )
    texts = {
        job: " ".join(rng.choices(themes[label].split(), k=8))
        for job, label in true_labels.items()
    }
    bronze = create_bronze_tables(
        spark,
        job_postings=[
            {"job_id": str(job), "job_requirement": f"years of work with {texts[job]}"}
            for job in jobs
        ],
        job_timelife=[
            {
                "job_id": str(job),
                "created_on_date_key": f"20260{true_labels[job] + 1}01",
            }
            for job in jobs
        ],
    )
    rows = sorted(
        topics.monthly_topics(Star.from_bronze(bronze), topic_count).collect()
    )

    assert [row.job_postings_count for row in rows] == [996] * 5 + [12, 8] and len(
        {row.topic for row in rows}
    ) == 7
    assert all(
        set(theme.split()) & set(re.findall(r"\w+", row.top_terms))
        for theme, row in zip(themes, rows)
    )


def test_topic_counts_match_monthly_kpis_and_no_topic_dominates(
    result, tables, is_learnable
):
    rows = result("requirement_topics")
    by_month = Counter()
    by_topic = Counter()
    for row in rows:
        by_month[row.month_key] += row.job_postings_count
        by_topic[row.top_terms] += row.job_postings_count
    assert by_month == {
        100 * year + month: count
        for year, month, count in fetch_sql_rows(tables, "mart_kpis_over_time")
    }
    if is_learnable:
        assert len(by_topic) >= 6 and max(by_topic.values()) < 0.4 * by_topic.total()
        assert by_topic[None] < 0.1 * by_topic.total()


def test_labelled_synonyms_are_merged_and_aggregated_without_false_positives(
    spark, tmp_path
):
    # Each entry holds a synonym group and its co-occurring skills. Postings span four job functions.
    labelled_groups = [
        (["giao tiếp", "Giao Tiep", "Kỹ năng giao tiếp", "communication"], "crm phone"),
        (["đàm phán", "negotiation"], "tender incoterms"),
        (["làm việc nhóm", "teamwork", "Teamwork skills"], "scrum jira"),
        (["cắt may", "tailoring"], "denim overlock"),
        (["cắt máy"], "cnc laser"),
        (["bơi", "swimming"], "lifeguard cpr"),
        (["bói"], "tarot"),
        (["cat may"], "misc"),
        (["bán hàng", "ban hang"], "pos"),
        (["bàn hàng"], "joinery"),
        (["hàn", "welding"], "steel argon"),
        (["grinding"], "steel argon"),
    ]
    jobs = [
        [name, *context.split()]
        for names, context in labelled_groups
        for name in names
        for _ in range(4)
    ]
    ids = {
        name: str(key)
        for key, name in enumerate(
            dict.fromkeys(name for names in jobs for name in names)
        )
    }
    rows_by_table = {
        "bronze_skills": [
            {"skill_id": key, "skill_name": name} for name, key in ids.items()
        ],
        "bronze_job_postings": [
            {"job_id": str(job), "job_function_id": str(job % 4)}
            for job in range(len(jobs))
        ],
        "bronze_job_timelife": [
            {"job_id": str(job), "created_on_date_key": "20251001"}
            for job in range(len(jobs))
        ],
        "bronze_job_skills": [
            {"job_id": str(n), "skill_id": ids[name]}
            for n, skills in enumerate(jobs)
            for name in skills
        ],
    }
    inputs = {
        table: [row | {"row_id": 1, "load_date": DEFAULT_LOAD_DATE} for row in rows]
        for table, rows in rows_by_table.items()
    }
    input_dir = write_inputs(tmp_path, inputs)

    synonym_rows = all_queries()["skill_synonyms"](spark, input_dir).collect()
    groups = group_by_key(
        (row.canonical_name, str(row.skill_id)) for row in synonym_rows
    )
    predicted_pairs = {
        pair for members in groups.values() for pair in combinations(sorted(members), 2)
    }
    true_pairs = {
        pair
        for names, _ in labelled_groups
        for pair in combinations(sorted(map(ids.get, names)), 2)
    }
    assert predicted_pairs <= true_pairs and len(predicted_pairs) >= 0.85 * len(
        true_pairs
    )

    counts_df = all_queries()["kpis_by_merged_skill"](spark, input_dir).select(
        "canonical_name", "job_postings_count"
    )
    expected = {
        name: sum(bool(members & {*map(ids.get, skills)}) for skills in jobs)
        for name, members in groups.items()
    }
    assert (
        dict(counts_df.collect()) == expected
        and expected["cắt máy"] == expected["bói"] == 4
    )


def test_detects_synonyms_by_spelling_rename_and_translation(spark):
    names = [
        "Kế toán",
        "ke toan",
        "Ke\u0302\u0301 toa\u0301n",
        "PowerBI",
        "Sử dụng Power BI",
        "Sheets Pro",
        "Sheets",
    ]
    names += ["Tuyển dụng", "Recruiting", "Excel", "???"]
    skills = [
        {"skill_id": str(key), "skill_name": name} for key, name in enumerate(names)
    ]
    skills.append(
        {
            "skill_id": "5",
            "skill_name": "Sheets",
            "load_date": DEFAULT_LOAD_DATE - timedelta(9),
        }
    )
    jobs = (
        [("Chuyên viên tuyển dụng", "7")] * 3
        + [("Recruiting Lead", "8")] * 4
        + [("Clerk", "0")]
    )
    bronze = create_bronze_tables(
        spark,
        skills=skills,
        job_postings=[
            {"job_id": str(n), "title": title, "job_function_id": "1"}
            for n, (title, _) in enumerate(jobs)
        ],
        job_skills=[
            {"job_id": str(job), "skill_id": key}
            for job, (_, skill_id) in enumerate(jobs)
            for key in (skill_id, "9")
        ],
    )
    canonical = [
        row.canonical_name
        for row in synonyms.skill_synonyms(bronze).orderBy("skill_id").collect()
    ]
    assert canonical == [
        *["kế toán"] * 3,
        *["powerbi"] * 2,
        *["sheets"] * 2,
        *["recruiting"] * 2,
        "excel",
    ]


def test_merged_skill_kpis_count_distinct_postings(result, tables, skill_ids):
    canonical = {row.skill_id: row.canonical_name for row in result("skill_synonyms")}
    counts = Counter(
        (month // 100, month % 100, name, level)
        for job, month, level in fetch_sql_rows(
            tables, "monthly_facts", "job_id, month_key, job_level"
        )
        if month and month >= 202509
        for name in {
            canonical[skill] for skill in skill_ids.get(job, ()) if skill in canonical
        }
    )
    assert_same_rows(
        [row[:5] for row in result("kpis_by_merged_skill")],
        [(*key, n) for key, n in counts.items()],
    )


def test_keyword_audit_reports_partial_word_matches(spark):
    titles = [
        "CTO",
        "Factory Hand",
        "factory hand",
        "Doctor",
        "Thực Tập (Lead)",
        "Clerk",
        None,
    ]
    assert_same_rows(
        keyword_audit(
            create_local_df(spark, [(title,) for title in titles], "title string")
        ),
        [("C-Level", "cto", 4, 3, "factory hand"), ("Lead", "lead", 1, 0, None)],
    )


def test_keyword_audit_matches_brute_force_title_search(result, tables):
    keywords = [
        keyword
        for level_keywords in LEVEL_KEYWORDS.values()
        for keyword in level_keywords
    ]
    matched_titles = defaultdict(list)
    for title, level in fetch_sql_rows(tables, "dim_job", "title, job_level"):
        if level != "Staff":
            matched_titles[
                level, next(keyword for keyword in keywords if keyword in title)
            ].append(title)

    expected = []
    for (level, keyword), titles in matched_titles.items():
        partial_matches = [
            title
            for title in titles
            if not re.search(rf"(?<![^\W_]){keyword}(?![^\W_])", title)
        ]
        expected.append(
            (
                level,
                keyword,
                len(titles),
                len(partial_matches),
                min(statistics.multimode(partial_matches), default=None),
            )
        )
    assert_same_rows(result("level_keyword_audit"), expected)
