import random

import pytest

from joblake.llm import queries
from joblake.llm.importance import (
    ResamplingConfig,
    kth_largest,
    score_documents,
    select_documents,
)
from joblake.operators.frames import create_local_df
from tests.llm.support import (
    make_documents,
    clashing_columns_preserved,
    generate_text,
    read_parquet_rows,
    sorted_tuples,
    with_clashing_columns,
)


def make_labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def corpus():
    """Corpus in which every fifth text is corrupted with symbols, all caps or repeated words."""
    corruptions = [
        lambda text: text.replace(" ", "### "),
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: " ".join(word for word in text.split()[:10] for _ in range(15)),
    ]
    texts = (generate_text(doc_id, 150) for doc_id in range(300))
    return [
        (doc_id, text if doc_id % 5 else corruptions[doc_id % 3](text))
        for doc_id, text in enumerate(texts)
    ]


def test_quality_selection_generalizes_to_unlabelled_documents(spark, corpus):
    labels = make_labels(
        spark, [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(150)]
    )
    selected = select_documents(
        with_clashing_columns(make_documents(spark, corpus)), labels
    ).collect()
    assert sorted_tuples(row[:2] for row in selected) == sorted_tuples(
        row for row in corpus if row[0] % 5
    )
    assert clashing_columns_preserved(selected)


def test_edge_case_scores_are_independent_of_row_order_and_partitioning(spark, corpus):
    rows = corpus[:60] + [
        (400, None),
        (401, ""),
        (None, corpus[1][1]),
        corpus[2],
        (402, generate_text("long", 250_000)),
    ]
    labels = make_labels(
        spark,
        [
            *((n, int(n % 5 > 0)) for n in range(60)),
            (None, 1),
            (400, None),
            (5, 1),
            (999, 0),
        ],
    )
    scores = score_documents(make_documents(spark, rows), labels).collect()

    assert len(scores) == len(rows)
    assert [row.log_weight for row in scores if row.doc_id in (400, 401)] == [0, 0]
    assert len({row for row in scores if row.doc_id == 2}) == 1
    repartitioned = make_documents(spark, rows[::-1]).repartition(2)
    assert sorted_tuples(
        score_documents(repartitioned, labels).collect()
    ) == sorted_tuples(scores)


def test_equal_weight_sampling_is_uniform_and_varies_by_seed(spark):
    docs = make_documents(spark, [(doc_id, "the same text") for doc_id in range(1000)])
    labels = make_labels(spark, [(0, 1)])
    samples = [
        {
            row.doc_id
            for row in select_documents(
                docs, labels, ResamplingConfig(keep_share=0.3, seed=seed)
            ).collect()
        }
        for seed in (1, 2)
    ]
    assert [len(sample) for sample in samples] == [300, 300]
    assert (
        60 < len(samples[0] & samples[1]) < 120
        and 120 < sum(doc_id < 500 for doc_id in samples[0]) < 180
    )


def test_selects_all_documents_when_labels_are_empty(spark, corpus):
    assert (
        select_documents(
            make_documents(spark, corpus[:20]), make_labels(spark, [])
        ).count()
        == 20
    )


@pytest.mark.parametrize("k", [1, 700, 2000])
def test_kth_largest_is_exact_with_ties(spark, k):
    rng = random.Random(k)
    values = [
        rng.choice([7, rng.randint(-50, 50), rng.randint(-(2**55), 2**55)])
        for _ in range(2000)
    ]
    assert (
        kth_largest(
            create_local_df(spark, [(value,) for value in values], "value long"), k
        )
        == sorted(values)[-k]
    )


def test_predicts_held_out_labels(spark, sample_dir):
    train_labels = queries.read_labels(spark, sample_dir).filter("doc_id % 3 > 0")
    scores = score_documents(
        queries.read_table(spark, sample_dir, "documents"), train_labels
    )
    predictions = dict(scores.select("doc_id", "kept").collect())
    labels = read_parquet_rows(sample_dir, "labels", "doc_id", "quality")
    correct = [
        predictions[doc_id] == bool(quality)
        for doc_id, quality in labels
        if doc_id % 3 == 0
    ]
    assert sum(correct) >= 0.95 * len(correct)
