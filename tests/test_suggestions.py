"""Test suggestions for skills with far more association rules than the top-k limit."""

import random
from collections import Counter, defaultdict

from joblake.learning import suggestions
from joblake.operators.baskets import Baskets
from joblake.operators.frames import create_local_df
from joblake.storage.layer import Layer


def train_model(spark, model_dir, itemsets):
    links = [(basket, item) for basket, items in enumerate(itemsets) for item in items]
    baskets = Baskets(create_local_df(spark, links, "basket bigint, item bigint"))
    model = Layer(spark, str(model_dir))
    suggestions.train_suggestions(baskets, model)
    return baskets, model


def test_scored_candidate_count_is_bounded_for_popular_skills(spark, tmp_path):
    itemsets = [[0, 1, 2 + job // 2] for job in range(600)] + [
        [0, 1, 2 + job % 12] for job in range(120)
    ]
    baskets, model = train_model(spark, tmp_path, itemsets)
    assert suggestions._score_suggestions(
        baskets, model.tables()["rules"]
    ).count() <= 12 * len(itemsets)


def test_top_k_is_exact_when_lower_ranked_rules_affect_ranking(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(suggestions, "RULES_PER_PIECE", 4)
    monkeypatch.setattr(suggestions, "PROPOSALS_PER_BLOCK", 8000)
    rng = random.Random(1)
    itemsets = [
        {int(200 * rng.random() ** 3) - 5 for _ in range(rng.randint(1, 9))}
        for _ in range(500)
    ]
    baskets, model = train_model(spark, tmp_path, itemsets)
    rules = defaultdict(Counter)
    for rule in model.tables()["rules"].collect():
        rules[rule.item][rule.suggestion] = rule.score

    actual = dict(suggestions.suggest(baskets, model).collect())
    for basket, items in enumerate(itemsets):
        scores = sum((rules[item] for item in items), Counter())
        expected = sorted(
            scores.keys() - items, key=lambda item: (-scores[item], item)
        )[:10]
        assert actual[basket][: len(expected)] == expected
