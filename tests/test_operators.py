"""Test the generic operators against brute-force results and check that their plans handle data skew."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, regexp_substr

from joblake.operators import constraints, dedup, joins
from joblake.operators.components import connected_components
from joblake.operators.frames import row_counts, create_local_df, with_non_null_column
from joblake.operators.phrases import count_phrases
from joblake.operators.quantiles import exact_quantiles
from tests.support import assert_same_rows, get_physical_plan, count_shuffled_rows


def test_dedup_keeps_entire_first_or_last_row_per_key(spark):
    df = create_local_df(
        spark,
        [(1, 1, "a"), (1, 2, None), (None, 3, "b")],
        "key int, seen int, name string",
    )
    assert_same_rows(
        dedup.first_by_key(df, ["key"], ["seen"]), [(1, 1, "a"), (None, 3, "b")]
    )
    assert_same_rows(
        dedup.last_by_key(df, ["key"], ["seen"]), [(1, 2, None), (None, 3, "b")]
    )


def test_dedup_reduces_hot_keys_before_shuffle(spark):
    plan = get_physical_plan(
        dedup.last_by_key(
            spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], ["id"]
        )
    )
    assert "Partial" in plan.split("Exchange")[1]


def test_with_non_null_column_evaluates_expression_once(spark):
    parsed_df = with_non_null_column(
        spark.range(9).selectExpr("string(id) AS text"),
        "text",
        regexp_substr("text", lit("1")),
    )
    assert get_physical_plan(parsed_df).count("Filter isnotnull(text#") == 1
    assert parsed_df.collect() == [("1",)]


def test_uses_skew_join_when_dimension_is_too_large_to_broadcast(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    fact_df = spark.range(0, 40_000, 1, 8).selectExpr(
        "xxhash64(id) AS payload", "if(id % 2 = 0, 0, id % 1000) AS key"
    )
    dimension_df = dedup.last_by_key(
        spark.range(2000).selectExpr("id % 1000 AS key", "id"), ["key"], ["id"]
    )
    joined_df = joins.join_dimension(fact_df, dimension_df, "key")

    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_broadcast_hint_applies_only_to_small_tables(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for row_count, is_broadcast in [
        (joins.MAX_BROADCAST_ROWS, True),
        (joins.MAX_BROADCAST_ROWS + 1, False),
    ]:
        joined_df = spark.range(9).join(
            joins.broadcast_if_small(spark.range(5), row_count), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


def test_handles_references_to_missing_and_deleted_parents(spark):
    child_df = create_local_df(
        spark, [("a", 1), ("b", 2), ("c", None)], "name string, key int"
    )
    parent_df = create_local_df(spark, [(1,)], "key int")
    assert_same_rows(
        joins.filter_with_parent(child_df, parent_df, "key").select("name"), [("a",)]
    )
    assert_same_rows(
        joins.find_orphans(child_df, parent_df, ["key"]).select("name"), [("b",)]
    )
    assert_same_rows(
        joins.nullify_deleted_references(child_df, parent_df, "key"),
        [("a", None), ("b", 2), ("c", None)],
    )


def test_counts_violations_for_each_constraint_type(spark, caplog):
    tables = {
        "parent": create_local_df(
            spark, [(1,), (1,), (1,), (2,), (None,), (None,)], "id int"
        ),
        "child": create_local_df(
            spark,
            [(1, 1), (1, 1), (2, None), (3, 1), (3, 2), (None, 1)],
            "ref bigint, other int",
        ),
    }
    checks = [
        constraints.primary_key("parent", "id"),
        constraints.unique("parent", "id"),
        constraints.not_null("parent", "id"),
        constraints.primary_key("child", "ref", "other"),
        constraints.foreign_key("child", "ref", "parent", "id"),
        constraints.relationship("child", "other", "parent", "id"),
        constraints.foreign_key("child", "other", "absent"),
    ]
    assert_same_rows(
        constraints.run_checks(spark, tables, checks),
        [
            ("parent", "primary_key", "id", 5, False),
            ("parent", "unique", "id", 1, False),
            ("parent", "not_null", "id", 2, False),
            ("child", "primary_key", "ref,other", 4, False),
            ("child", "foreign_key", "ref", 2, False),
            ("child", "relationships", "other", 0, True),
            ("child", "foreign_key", "other", None, None),
        ],
    )
    assert "Table absent is missing" in caplog.text


def test_row_counts_include_empty_tables(spark):
    assert row_counts({"some": spark.range(3), "none": spark.range(0)}) == {
        "some": 3,
        "none": 0,
    }


def test_exact_quantiles_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        None: [rng.gauss(0, 1000) for _ in range(501)],
        "narrow": [1000 + rng.random() / 10 for _ in range(200)],
        "repeats": [float(rng.randrange(3)) for _ in range(100)],
        "far apart": [1.0, 1e300],
        "single": [7.0],
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"least": 0.0, "low": 0.1, "middle": 0.5, "most": 1.0}
    assert_same_rows(
        exact_quantiles(
            create_local_df(spark, rows, "name string, amount double"),
            ["name"],
            "amount",
            quantiles,
        ),
        [
            (group, len(values), *np.quantile(values, list(quantiles.values())))
            for group, values in groups.items()
        ],
    )


def test_phrase_counts_include_overlapping_matches(spark):
    rng = random.Random(1)
    texts = {text_id: rng.choices("abc", k=rng.randrange(40)) for text_id in range(30)}
    phrases = {" ".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(30)} | {
        " ".join(texts[1])
    }
    expected = Counter(
        (text_id, phrase)
        for text_id, words in texts.items()
        for start in range(len(words))
        for phrase in phrases
        if words[start : start + len(phrase.split())] == phrase.split()
    )
    counts_df = count_phrases(
        create_local_df(
            spark,
            [(text_id, " ".join(words)) for text_id, words in texts.items()],
            "id bigint, text string",
        ),
        create_local_df(spark, [(phrase,) for phrase in phrases], "phrase string"),
    )
    assert_same_rows(
        counts_df.select("id", "phrase", "count"),
        [(*key, count) for key, count in expected.items()],
    )


@pytest.mark.parametrize("common_words", [0, 1, 2, 100])
def test_phrase_counts_are_independent_of_common_word_limit(
    spark, monkeypatch, common_words
):
    monkeypatch.setattr(
        "joblake.operators.phrases.COMMON_WORDS", common_words, raising=False
    )
    long_word = "z" * 99
    texts = [
        (1, "a a a b c"),
        (2, f"{long_word} a b"),
        (3, ""),
        (4, None),
        (None, "a b"),
        (5, "c b"),
        (5, "c b"),
    ]
    phrases = ["a", "a a", "a b c", "b c", "c b", "c d", f"{long_word} a", None]
    counts_df = count_phrases(
        create_local_df(spark, texts, "id bigint, text string"),
        create_local_df(spark, [(phrase,) for phrase in phrases], "phrase string"),
    )
    expected = [
        (1, "a", 3),
        (1, "a a", 2),
        (1, "a b c", 1),
        (1, "b c", 1),
        (2, "a", 1),
        (2, f"{long_word} a", 1),
    ]
    # The duplicate id fans out: each of its two texts joins to the spans from both.
    assert_same_rows(
        counts_df.select("id", "phrase", "count"), [*expected, (5, "c b", 4)]
    )


def test_common_words_are_not_shuffled_when_dictionary_is_too_large_to_broadcast(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("joblake.operators.phrases.COMMON_WORDS", 3, raising=False)
    texts_df = spark.range(100).selectExpr(
        "id", "concat(repeat('and so ', 50), 'team tool', id) AS text"
    )
    phrases_df = create_local_df(spark, [("team tool1",), ("tool2",)], "phrase string")
    counts_df = count_phrases(texts_df, phrases_df).select("id", "phrase", "count")

    assert_same_rows(counts_df, [(1, "team tool1", 1), (2, "tool2", 1)])
    assert count_shuffled_rows(counts_df) < 1000


def test_connected_components_handles_long_chain_hub_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(800, 1000)),
        (5000, 5000),
        (-1, -2),
        (-2, -1),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))

    assert_same_rows(
        connected_components(create_local_df(spark, edges, "one bigint, other bigint")),
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )
