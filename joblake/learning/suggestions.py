"""Suggest additional skills for a posting, based on skill co-occurrence in other postings.

The model is a table of association rules between pairs of skills. A suggestion's score is the sum of the scores of
all rules that lead to it from the posting's skills.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, col, collect_set, desc, expr, lit, when

from joblake.learning.holdout import HOLDOUT_MODULUS, is_held_out
from joblake.operators.baskets import Baskets, frequent_pairs
from joblake.operators.dedup import with_row_number, top_by_key
from joblake.operators.frames import (
    block_count,
    hash_block_id,
    group_by_block,
    union_all,
)
from joblake.operators.joins import join_dimension, join_large
from joblake.storage.layer import Layer
from joblake.storage.scratch import materialize, release_shuffles

SUGGESTION_COUNT = 10
# Smoothing term added to a skill's posting count, so that rules for rare skills aren't overconfident.
_PRIOR_POSTINGS = 5
# Rules are shuffled in chunks of this size, highest score first. Each skill's first chunk resolves most postings.
RULES_PER_PIECE = 64
PROPOSALS_PER_BLOCK = 1_500_000


def train_suggestions(baskets: Baskets, model: Layer) -> None:
    """Save the `rules` for all pairs seen at least twice, and the most `popular` skills, used to pad short lists.

    A rule's `score` is its confidence scaled by 1e9. Integer sums are order-independent, so ties are deterministic.
    """
    items = baskets.items()
    directed_pairs = frequent_pairs(baskets, min_count=2).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item, suggestion)", "basket_count"
    )
    rules = join_dimension(directed_pairs, items, "item").selectExpr(
        "item",
        "suggestion",
        f"CAST(1e9 * basket_count / (total + {_PRIOR_POSTINGS}) AS BIGINT) AS score",
    )
    ranked = with_row_number(rules, ["item"], ["score DESC", "suggestion"], "place")
    popular = (
        items.orderBy(desc("total"), "item")
        .limit(2 * SUGGESTION_COUNT)
        .select("item", "total")
    )
    model.replace_all(model.stage({"rules": ranked, "popular": popular}))


def suggest(baskets: Baskets, model: Layer) -> DataFrame:
    """Return the `suggested_skill_ids` for each `basket`, best first."""
    tables = model.tables()
    popular = [
        row.item
        for row in sorted(
            tables["popular"].collect(), key=lambda row: (-row.total, row.item)
        )
    ]
    best = top_by_key(
        _score_suggestions(baskets, tables["rules"]),
        ["basket"],
        ["score DESC", "suggestion"],
        SUGGESTION_COUNT,
    )
    ranked = best.groupBy("basket").agg(
        expr("sort_array(collect_list(struct(rank, suggestion))).suggestion AS best")
    )

    popular_in_basket = collect_set(when(col("item").isin(popular), col("item")))
    fallbacks = array_except(
        lit(popular).cast("array<bigint>"), popular_in_basket
    ).alias("fillers")
    padded_expr = f"slice(array_union(coalesce(best, array()), fillers), 1, {SUGGESTION_COUNT}) AS suggested_skill_ids"
    return (
        baskets.members.groupBy("basket")
        .agg(fallbacks)
        .join(ranked, "basket", "left")
        .selectExpr("basket", padded_expr)
    )


def _score_suggestions(baskets: Baskets, rules: DataFrame) -> DataFrame:
    """Compute the exact score of every suggestion that is not in the basket and could rank in its top k.

    A popular skill has a rule for nearly every other skill, so candidates come only from each skill's top rules. The
    last rule read bounds the scores of the rest (the threshold algorithm of Fagin, Lotem and Naor, 2001). Baskets where
    this bound cannot rule out all unseen candidates are rescanned at a greater depth.
    """
    spark = rules.sparkSession
    rule_counts = rules.groupBy("item").agg(expr("count(*) AS length"))
    chunks = rules.groupBy(
        "item", expr(f"(place - 1) DIV {RULES_PER_PIECE}").alias("piece")
    )
    chunks = chunks.agg(
        expr("sort_array(collect_list(struct(place, suggestion, score))) AS listed")
    )
    chunks = materialize(
        chunks.selectExpr(
            "item", "piece", "listed.suggestion AS targets", "listed.score AS scores"
        )
    )
    links = materialize(
        join_dimension(baskets.members, rule_counts, "item", "left").fillna(
            0, ["length"]
        )
    )

    partial_scores, depth = [], RULES_PER_PIECE
    while True:
        (candidate_count,) = links.selectExpr(
            f"coalesce(sum(1 + least(length, {depth})), 0)"
        ).first()
        release_shuffles(spark)
        num_blocks = block_count(spark, candidate_count, PROPOSALS_PER_BLOCK)
        # Prefetch more rules for skills that appear in many of a block's baskets. This avoids most later lookups.
        block_items = links.groupBy(
            hash_block_id("basket", num_blocks), "item", "length"
        ).count()
        last_chunk = (
            f"(least(length, {depth} * ceil(count / 4)) - 1) DIV {RULES_PER_PIECE}"
        )
        chunk_keys = block_items.filter("length > 0").selectExpr(
            "block", "item", f"explode(sequence(0L, {last_chunk})) AS piece"
        )
        blocks = group_by_block(
            links.select("*", hash_block_id("basket", num_blocks)), num_blocks
        )
        blocks = blocks.cogroup(
            group_by_block(
                join_large(chunk_keys, chunks, ["item", "piece"]), num_blocks
            )
        )
        schema = "basket bigint, suggestion bigint, score bigint, item bigint"
        results = materialize(
            blocks.applyInArrow(_make_candidate_scorer(depth), schema)
        )

        lookups = results.filter("item IS NOT NULL").drop("score")
        lookup_scores = join_large(
            lookups, rules.filter(f"place > {depth}"), ["item", "suggestion"]
        )
        partial_scores += [
            df.select("basket", "suggestion", "score")
            for df in (results.filter("score IS NOT NULL"), lookup_scores)
        ]
        unresolved = results.filter("suggestion IS NULL").select("basket")
        if unresolved.isEmpty():
            release_shuffles(spark)
            scores = (
                union_all(partial_scores)
                .repartition("basket")
                .groupBy("basket", "suggestion")
            )
            return scores.agg(expr("sum(score) AS score"))
        links = materialize(join_large(links, unresolved, "basket", "left_semi"))
        depth = 8 * depth


def _make_candidate_scorer(depth: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a function that scores a block of baskets using each skill's top `depth` rules. It is pickled by value.

    For each `basket` and candidate `suggestion`, it emits one row with the partial `score` and one lookup row for each
    `item` whose rule, if any, was not prefetched. An unresolved basket gets a single row with a null suggestion.
    """
    top_k = SUGGESTION_COUNT

    def expand_ranges(
        starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range index and absolute position of every element in the given ranges."""
        range_idx = np.repeat(np.arange(len(sizes)), sizes)
        return range_idx, (starts + sizes - np.cumsum(sizes))[range_idx] + np.arange(
            len(range_idx)
        )

    def get_kth_score(
        basket: np.ndarray, scores: np.ndarray, num_baskets: int
    ) -> np.ndarray:
        """Return each basket's k-th highest score, or zero if it has fewer than k scores."""
        sizes = np.bincount(basket, minlength=num_baskets)
        kth_scores = np.zeros(num_baskets)
        kth_idx = (np.cumsum(sizes) - sizes + top_k - 1)[sizes >= top_k]
        kth_scores[sizes >= top_k] = scores[np.lexsort((-scores, basket))[kth_idx]]
        return kth_scores

    def score_candidates(links: pa.Table, chunks: pa.Table) -> pa.Table:
        links, chunks = links.sort_by("basket"), chunks.sort_by(
            [("item", "ascending"), ("piece", "ascending")]
        )
        basket_ids, link_basket = np.unique(
            links["basket"].to_numpy(), return_inverse=True
        )
        targets, score = (
            pc.list_flatten(chunks[name]).to_numpy() for name in ("targets", "scores")
        )
        ids, codes = np.unique(
            np.concatenate([links["item"].to_numpy(), targets]), return_inverse=True
        )
        item = codes[: len(link_basket)]
        target = codes[len(link_basket) :]
        num_rules = links["length"].to_numpy()
        num_baskets = len(basket_ids)
        source = np.searchsorted(ids, chunks["item"].to_numpy())
        source = np.repeat(source, pc.list_value_length(chunks["scores"]).to_numpy())
        start = np.searchsorted(source, item)
        end = np.searchsorted(source, item, "right")

        # An unseen candidate scores at most `threshold`. If it scores exactly that, its id is greater than `cutoff_id`.
        truncated = np.flatnonzero(num_rules > depth)
        cutoff_score = np.zeros(len(item))
        cutoff_id = np.zeros(num_baskets, int)
        cutoff_score[truncated] = score[start[truncated] + depth - 1]
        np.maximum.at(
            cutoff_id, link_basket[truncated], target[start[truncated] + depth - 1]
        )
        threshold = np.bincount(link_basket, cutoff_score)
        num_truncated = np.bincount(link_basket[truncated], minlength=num_baskets)

        link_idx, rule_idx = expand_ranges(start, np.minimum(num_rules, depth))
        keys, candidate_idx = np.unique(
            link_basket[link_idx] * len(ids) + target[rule_idx], return_inverse=True
        )
        basket, suggestion = np.divmod(keys, len(ids))
        lower = np.bincount(candidate_idx, score[rule_idx])
        upper = (
            lower
            + threshold[basket]
            - np.bincount(candidate_idx, cutoff_score[link_idx])
        )
        is_new = ~pc.is_in(keys, pa.array(link_basket * len(ids) + item)).to_numpy(
            zero_copy_only=False
        )
        beats_unseen = is_new & (
            (lower > threshold[basket])
            | ((lower == threshold[basket]) & (suggestion <= cutoff_id[basket]))
        )
        is_resolved = (num_truncated == 0) | (
            np.bincount(basket[beats_unseen], minlength=num_baskets) >= top_k
        )
        is_viable = (
            is_new
            & is_resolved[basket]
            & (
                upper
                >= get_kth_score(
                    basket[beats_unseen], lower[beats_unseen], num_baskets
                )[basket]
            )
        )
        basket = basket[is_viable]
        suggestion = suggestion[is_viable]
        lower = lower[is_viable]

        candidate_idx, positions = expand_ranges(
            (np.cumsum(num_truncated) - num_truncated)[basket], num_truncated[basket]
        )
        link_idx = truncated[positions]
        rule_idx = pc.index_in(
            item[link_idx] * len(ids) + suggestion[candidate_idx],
            pa.array(source * len(ids) + target),
        )
        rule_idx = rule_idx.fill_null(-1).to_numpy()
        needs_lookup = (rule_idx < 0) & (end - start < num_rules)[link_idx]
        lower = lower + np.bincount(
            candidate_idx,
            score[rule_idx] * (rule_idx >= start[link_idx] + depth),
            len(lower),
        )
        upper = lower + np.bincount(
            candidate_idx, score[end[link_idx] - 1] * needs_lookup, len(lower)
        )
        is_viable = upper >= get_kth_score(basket, lower, num_baskets)[basket]
        needs_lookup &= is_viable[candidate_idx]

        pairs = pa.table({"basket": basket_ids[basket], "suggestion": ids[suggestion]})
        scored = pairs.append_column("score", pa.array(lower.astype(np.int64))).filter(
            is_viable
        )
        lookups = pairs.take(candidate_idx[needs_lookup]).append_column(
            "item", pa.array(ids[item[link_idx[needs_lookup]]])
        )
        return pa.concat_tables(
            [scored, lookups, pa.table({"basket": basket_ids[~is_resolved]})],
            promote_options="default",
        )

    return score_candidates


def train_and_evaluate(job_skills: DataFrame, model: Layer) -> DataFrame:
    """Train the model and suggest skills for every posting.

    For leave-one-out evaluation, one skill is hidden from each held-out posting that has at least three.
    """
    links = materialize(job_skills.filter("skill_id IS NOT NULL"))
    holdout_skills = (
        links.filter(is_held_out())
        .groupBy("job_id")
        .agg(expr("sort_array(collect_list(skill_id)) AS ids"))
    )
    hidden_skill_expr = (
        f"ids[CAST(abs(job_id DIV {HOLDOUT_MODULUS}) % size(ids) AS INT)] AS skill_id"
    )
    hidden = materialize(
        holdout_skills.filter("size(ids) >= 3").selectExpr("job_id", hidden_skill_expr)
    )

    train_baskets = Baskets(
        links.join(hidden, ["job_id", "skill_id"], "left_anti").toDF("basket", "item")
    )
    train_suggestions(train_baskets, model)
    suggestions = (
        suggest(train_baskets, model)
        .withColumnRenamed("basket", "job_id")
        .join(hidden, "job_id", "left")
    )
    return suggestions.selectExpr(
        "job_id", "skill_id AS hidden_skill_id", "suggested_skill_ids"
    )
