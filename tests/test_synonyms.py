"""Tests for finding translation pairs among many skills with overlapping context features."""

import math
import random
from collections import Counter, defaultdict
from itertools import permutations

from pyspark.sql import DataFrameWriter

from joblake.learning import synonyms
from joblake.operators.frames import create_local_df
from joblake.queries.models import kpis_by_merged_skill
from tests.support import DEFAULT_LOAD_DATE, assert_same_rows, write_inputs


def test_similar_pairs_across_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(synonyms, "FEATURES_PER_BLOCK", 150, raising=False)
    rng = random.Random(1)
    jobs = [
        [0, *(1 + job % 4 * 8 + skill for skill in rng.sample(range(10), 2))]
        for job in range(160)
    ]
    posting_counts = Counter(skill for skills in jobs for skill in skills)
    cooccurrences = defaultdict(Counter)
    for job, skills in enumerate(jobs):
        for skill, feature in permutations([*skills, f"function {job % 4}"], 2):
            cooccurrences[skill][feature] += 1

    expected = []
    for left, right in permutations(posting_counts, 2):
        dot_product = sum(
            math.sqrt(count * cooccurrences[right][feature])
            for feature, count in cooccurrences[left].items()
        )
        overlap = round(
            dot_product
            / math.sqrt(cooccurrences[left].total() * cooccurrences[right].total()),
            9,
        )
        rarely_cooccur = cooccurrences[left][
            right
        ] <= synonyms.MAX_SHARED_POSTINGS * min(
            posting_counts[left], posting_counts[right]
        )
        is_candidate = (
            left % 2 < right % 2
            and (left > 24) == (right > 24)
            and (left > 24 or rarely_cooccur)
        )
        if is_candidate and overlap >= synonyms.MIN_OVERLAP - synonyms.MIN_MARGIN:
            expected.append((left, right, overlap))

    job_concepts = [
        (job, job % 4, skill) for job, skills in enumerate(jobs) for skill in skills
    ]
    concepts = [
        (skill, count, skill % 2 == 0, skill > 24)
        for skill, count in posting_counts.items()
    ]
    contexts_df = synonyms._count_context_features(
        create_local_df(
            spark, job_concepts, "job_id bigint, job_function_id bigint, concept bigint"
        ),
        create_local_df(
            spark,
            concepts,
            "concept bigint, postings bigint, is_vietnamese boolean, is_trade boolean",
        ),
    )
    assert expected
    assert_same_rows(
        synonyms._similar_pairs(contexts_df).select("vietnamese", "english", "overlap"),
        expected,
    )


def test_merged_kpis_prune_skill_pairs_that_only_share_a_cooccurring_skill(
    spark, tmp_path, monkeypatch
):
    jobs = [["giao tiếp", "crm", "phone"], ["communication", "crm", "phone"]] * 4
    jobs += [
        [f"tool {n}", f"method {n}", ("crm", "phone")[n % 2]] for n in range(6)
    ] * 3
    skill_ids = {
        name: str(key)
        for key, name in enumerate(
            dict.fromkeys(name for skills in jobs for name in skills)
        )
    }
    tables = {
        "bronze_skills": [
            {"skill_id": key, "skill_name": name} for name, key in skill_ids.items()
        ],
        "bronze_job_postings": [
            {"job_id": str(job), "job_function_id": str(job // 8)}
            for job in range(len(jobs))
        ],
        "bronze_job_timelife": [
            {"job_id": str(job), "created_on_date_key": "20251001"}
            for job in range(len(jobs))
        ],
        "bronze_job_skills": [
            {"job_id": str(job), "skill_id": skill_ids[name]}
            for job, skills in enumerate(jobs)
            for name in skills
        ],
    }
    inputs = {
        table: [row | {"row_id": 1, "load_date": DEFAULT_LOAD_DATE} for row in rows]
        for table, rows in tables.items()
    }
    pair_dfs = []
    original_similar_pairs = synonyms._similar_pairs

    def spy_similar_pairs(contexts):
        pair_dfs.append(original_similar_pairs(contexts))
        return pair_dfs[-1]

    monkeypatch.setattr(synonyms, "_similar_pairs", spy_similar_pairs)
    kpis_df = kpis_by_merged_skill(spark, write_inputs(tmp_path, inputs))
    counts = dict(kpis_df.select("canonical_name", "job_postings_count").collect())
    assert (
        counts["giao tiếp"] == 8
        and "communication" not in counts
        and pair_dfs[0].count() == 1
    )


def test_context_counts_for_skewed_skill_are_summed_across_shards(spark, monkeypatch):
    monkeypatch.setattr(synonyms, "POSTINGS_PER_SHARD", 10)
    job_concepts = [
        (job, job % 3 or None, skill) for job in range(60) for skill in (0, 1 + job % 6)
    ]
    concepts = [(skill, 10 if skill else 60, False, False) for skill in range(7)]
    contexts_df = synonyms._count_context_features(
        create_local_df(
            spark,
            [*job_concepts, (0, None, 99)],
            "job_id bigint, job_function_id bigint, concept bigint",
        ),
        create_local_df(
            spark,
            concepts,
            "concept bigint, postings bigint, is_vietnamese boolean, is_trade boolean",
        ),
    )
    expected = Counter(
        (skill, True, function_id)
        for _, function_id, skill in job_concepts
        if function_id
    )
    expected.update(
        (skill, False, 0 if skill else 1 + job % 6) for job, _, skill in job_concepts
    )
    counts_df = contexts_df.select("concept", "is_function", "feature", "count")
    assert_same_rows(counts_df, [(*key, count) for key, count in expected.items()])


def test_merged_kpis_scan_each_bronze_table_in_only_one_step(
    spark, tmp_path, monkeypatch
):
    tables = {
        "bronze_skills": [
            {"skill_id": "1", "skill_name": "Excel"},
            {"skill_id": "2", "skill_name": "Using Excel"},
        ],
        "bronze_job_postings": [{"job_id": job} for job in "12"],
        "bronze_job_timelife": [
            {"job_id": job, "created_on_date_key": "20251001"} for job in "12"
        ],
        "bronze_job_skills": [
            {"job_id": job, "skill_id": skill}
            for job, skill in ("11", "21", "22", "82", "92")
        ],
    }
    inputs = {
        table: [row | {"row_id": 1, "load_date": DEFAULT_LOAD_DATE} for row in rows]
        for table, rows in tables.items()
    }
    input_dir = write_inputs(tmp_path, inputs)
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    kpis_df = kpis_by_merged_skill(spark, input_dir)
    paths_per_step = [" ".join(df.inputFiles()) for df in (*written_dfs, kpis_df)]
    assert {
        table: sum(f"/{table}.parquet" in paths for paths in paths_per_step)
        for table in tables
    } == dict.fromkeys(tables, 1)
    assert_same_rows(
        kpis_df.select("canonical_name", "job_postings_count"), [("excel", 2)]
    )
