"""Extract topics from job requirement texts with spherical k-means on their TF-IDF vectors.

The fit uses every text and every term that appears in more than one. Common terms are down-weighted, not removed.
Topics are initialized from a small sample, then the full corpus is searched for topics that the sample missed.
"""

from collections.abc import Iterable
from itertools import permutations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, get, lit, xxhash64

from joblake.operators.clustering import settle
from joblake.operators.dedup import top_by_key
from joblake.operators.frames import ensure_parallelism, create_local_df
from joblake.operators.joins import join_large
from joblake.operators.vectors import Vectors
from joblake.plans.star import Star
from joblake.storage.scratch import materialize, temporary

TOPIC_COUNT = 40
TERMS_PER_TOPIC = 10
# Two clusters count as the same topic if their centroids have at least this cosine similarity.
THEME_SIMILARITY_THRESHOLD = 0.5

# Number of texts sampled to compute the initial centroids.
_INIT_SAMPLE_SIZE = 400
_SUBCLUSTER_KEY = ["cluster", "mark"]


def monthly_topics(star: Star, topic_count: int = TOPIC_COUNT) -> DataFrame:
    """Return the top terms, posting count and posting share per month and topic, using each posting's main topic.

    There are at most `topic_count` topics. Postings that share no term with any other are counted under a null topic,
    so each month's shares sum to one.
    """
    texts = materialize(
        star.reported_facts().selectExpr(
            "job_id AS basket", "month_key", "job_requirement"
        )
    )
    vectors = _vectorize_texts(texts)
    assignments = _cluster_texts(vectors, topic_count).select("basket", "cluster")
    clusters = settle(vectors, assignments, by_angle=True, each_cluster=True)
    topics = clusters.selectExpr("basket", "cluster AS topic")
    return _compute_topic_shares(
        join_large(texts, topics, "basket", "left"),
        _names(vectors, topics, topic_count),
    )


def _vectorize_texts(texts: DataFrame) -> Vectors:
    """Build TF-IDF vectors of unigrams and bigrams, since most Vietnamese words are two space-separated syllables."""
    unigrams = r"regexp_extract_all(job_requirement, r'(?<![^ ])(\p{L}++)(?![^ ])')"
    bigrams = r"regexp_extract_all(job_requirement, r'(?<![^ ])(?=(\p{L}++ \p{L}++)(?![^ ]))')"
    term_lists = materialize(
        ensure_parallelism(texts, "basket").selectExpr(
            "basket", f"array_union({unigrams}, {bigrams}) AS items"
        )
    )
    idf = expr(f"ln({texts.count() + 1} / count(*)) AS weight")
    terms = (
        term_lists.selectExpr("explode(items) AS item")
        .groupBy("item")
        .agg(idf, expr("count(*) > 1 AS recurs"))
    )
    return Vectors(term_lists, terms.filter("recurs"))


def _cluster_texts(vectors: Vectors, topic_count: int) -> DataFrame:
    """Assign each text a `cluster`, iterating until no cluster needs to be split or merged.

    Each iteration splits off dissimilar subclusters and regroups them with the remainder of every cluster. A missed
    topic takes an unused cluster id, or else that of a topic which is cheaper to merge. The loop terminates because each
    term can seed a topic only once, and once all ids are in use it continues only while total squared distance falls.
    """
    assignments = _init_clusters(vectors, topic_count)
    used_terms = set()
    cost_at_capacity = np.inf
    while True:
        clusters = settle(vectors, assignments, by_angle=True)
        num_clusters, cost = clusters.selectExpr(
            "count(DISTINCT cluster)", "round(sum(squared_distance), 6)"
        ).first()
        if num_clusters == topic_count:
            if cost >= cost_at_capacity:
                return clusters
            cost_at_capacity = cost
        subclusters = _parts(vectors, clusters, used_terms, topic_count)
        counts = sorted(subclusters.groupBy("cluster", "mark").count().collect())
        keys, sizes = [row[:2] for row in counts], np.array(
            [row["count"] for row in counts], dtype=float
        )
        gram = _gram_matrix(
            vectors, _relabel_clusters(subclusters, keys, range(len(keys))), len(keys)
        )
        labels = _ward_clustering(gram, sizes, topic_count).tolist()

        label_by_cluster = {}
        for (cluster, _), label in zip(keys, labels, strict=True):
            label_by_cluster.setdefault(cluster, label)
        seed_terms = {
            term
            for (_, term), label in zip(keys, labels, strict=True)
            if label not in label_by_cluster.values()
        }
        if not seed_terms and len(set(label_by_cluster.values())) == len(
            label_by_cluster
        ):
            return clusters
        assignments = _relabel_clusters(subclusters, keys, labels)
        used_terms = used_terms | seed_terms


def _init_clusters(vectors: Vectors, topic_count: int) -> DataFrame:
    sample = (
        vectors.baskets().orderBy(xxhash64("basket"), "basket").take(_INIT_SAMPLE_SIZE)
    )
    basket_ids = sorted(row.basket for row in sample)
    singletons = create_local_df(
        vectors.spark, enumerate(basket_ids), "cluster int, basket bigint"
    )
    labels = _ward_clustering(
        _gram_matrix(vectors, singletons, len(basket_ids)),
        np.ones(len(basket_ids)),
        topic_count,
    )
    return create_local_df(
        vectors.spark,
        zip(basket_ids, labels.tolist(), strict=True),
        "basket bigint, cluster int",
    )


def _parts(
    vectors: Vectors, clusters: DataFrame, used_terms: set[str], max_splits: int
) -> DataFrame:
    """Return each text's `cluster` and subcluster term (`mark`), which is empty unless the subcluster is split off.

    Each text is keyed by the term that most separates it from its centroid, and each multi-text subcluster is compared
    with the rest of its cluster. The top `max_splits` by gain are split off; the others are left for a later call.
    """
    mean_distances = clusters.groupBy("cluster").agg(
        expr("avg(squared_distance) AS usual")
    )
    deviations = clusters.join(broadcast(mean_distances), "cluster").withColumn(
        "pull", expr("squared_distance - usual")
    )
    with temporary(vectors.sums(deviations, ["cluster"], ["pull"])) as cluster_sums:
        subclusters = materialize(_assign_subclusters(vectors, clusters, cluster_sums))
        splits = (
            _find_split_candidates(vectors, subclusters, cluster_sums, used_terms)
            .orderBy(desc("gain"), *_SUBCLUSTER_KEY)
            .take(max_splits)
        )
    rows = [(row.cluster, row.mark, True) for row in splits]
    splits_df = create_local_df(
        vectors.spark, rows, "cluster int, mark string, leaves boolean"
    )
    flagged = subclusters.join(broadcast(splits_df), _SUBCLUSTER_KEY, "left")
    return flagged.selectExpr("basket", "cluster", "if(leaves, mark, '') AS mark")


def _assign_subclusters(
    vectors: Vectors, clusters: DataFrame, cluster_sums: DataFrame
) -> DataFrame:
    """Return each text's `cluster` and `mark`, its term with the highest weighted deviation (`pull`) in that cluster.

    Ties are broken by highest term weight, then by term order.
    """

    def select_terms(
        block: SimpleNamespace, assignments: pa.Table, deviations: pa.Table
    ) -> pa.Table:
        index_keys = (
            deviations["cluster"].to_numpy().astype(np.int64) * len(block.items)
            + deviations["place"].to_numpy()
        )
        lookup_keys = (
            assignments["cluster"].to_numpy().astype(np.int64)[block.owner]
            * len(block.items)
            + block.place
        )
        deviation = (
            deviations["pull"]
            .take(pc.index_in(pa.array(lookup_keys), pa.array(index_keys)))
            .to_numpy()
        )
        order = np.lexsort(
            (
                block.place,
                -block.value,
                -np.rint(1e6 * block.value * deviation),
                block.owner,
            )
        )
        term_idx = block.place[order[np.cumsum(block.sizes) - block.sizes]]
        return assignments.append_column("mark", block.items.take(term_idx))

    schema = "basket bigint, cluster int, mark string"
    return vectors.map_blocks(
        select_terms,
        schema,
        clusters.select("basket", "cluster"),
        cluster_sums.drop("total"),
    )


def _find_split_candidates(
    vectors: Vectors,
    subclusters: DataFrame,
    cluster_sums: DataFrame,
    used_terms: set[str],
) -> DataFrame:
    """Return the multi-text subclusters that are dissimilar to the rest of their cluster, with their split `gain`."""
    non_singletons = subclusters.groupBy(_SUBCLUSTER_KEY).count().filter("count > 1")
    sums = vectors.sums(
        join_large(subclusters, non_singletons, _SUBCLUSTER_KEY), _SUBCLUSTER_KEY
    ).withColumnRenamed("total", "inside")
    products = join_large(sums, cluster_sums, ["item", "cluster"]).groupBy(
        _SUBCLUSTER_KEY
    )
    products = products.agg(
        expr("sum(inside * inside) AS own"),
        expr("sum(inside * (total - inside)) AS shared"),
    )
    squared_norms = cluster_sums.groupBy("cluster").agg(
        expr("sum(total * total) AS whole")
    )
    return (
        products.join(broadcast(squared_norms), "cluster")
        .withColumn("rest", expr("greatest(0D, whole - own - 2 * shared)"))
        .withColumn("gain", expr("round(sqrt(own) + sqrt(rest) - sqrt(whole), 6)"))
        # Even a single remaining text has a squared norm of one, so only an empty remainder rounds to zero.
        .filter(
            f"rint(rest) > 0 AND shared < {THEME_SIMILARITY_THRESHOLD} * sqrt(own * rest)"
        )
        .filter(~col("mark").isin(sorted(used_terms)))
    )


def _relabel_clusters(
    subclusters: DataFrame, keys: list[tuple[int, str]], labels: Iterable[int]
) -> DataFrame:
    """Set each text's `cluster` to the label given for its subcluster key."""
    rows = [(*key, label) for key, label in zip(keys, labels, strict=True)]
    label_mapping = create_local_df(
        subclusters.sparkSession, rows, "cluster int, mark string, number int"
    )
    return subclusters.join(broadcast(label_mapping), _SUBCLUSTER_KEY).selectExpr(
        "basket", "number AS cluster"
    )


def _gram_matrix(
    vectors: Vectors, assignments: DataFrame, num_clusters: int
) -> np.ndarray:
    """Compute the pairwise inner products of the clusters' vector sums. Clusters must be numbered from 0."""
    with temporary(vectors.sums(assignments, ["cluster"])) as cluster_sums:
        pairs = join_large(
            cluster_sums,
            cluster_sums.selectExpr("item", "cluster AS other", "total AS other_total"),
            "item",
        )
        products = pairs.groupBy("cluster", "other").agg(
            expr("round(sum(total * other_total), 9)")
        )
        cluster, other_cluster, product = (
            column.to_numpy() for column in products.toArrow().columns
        )
    gram = np.zeros((num_clusters, num_clusters))
    gram[cluster, other_cluster] = product
    return gram


def _ward_clustering(
    gram: np.ndarray, sizes: np.ndarray, max_clusters: int
) -> np.ndarray:
    """Merge clusters by Ward linkage, given their `sizes` and the Gram matrix of their sums, and return the labels.

    Each step merges the pair that adds the least squared distance. Once at most `max_clusters` remain, only pairs that
    reach THEME_SIMILARITY_THRESHOLD are merged.
    """
    labels = np.arange(len(gram))
    while len(sizes) > 1:
        products = gram / np.outer(sizes, sizes)
        squared_norms = products.diagonal()
        costs = (squared_norms[:, None] + squared_norms - 2 * products) / (
            1 / sizes[:, None] + 1 / sizes
        )
        can_merge = (len(sizes) > max_clusters) | (
            products
            >= THEME_SIMILARITY_THRESHOLD
            * np.sqrt(np.outer(squared_norms, squared_norms))
        )
        costs[~np.triu(can_merge, 1)] = np.inf
        target, source = np.unravel_index(costs.argmin(), costs.shape)
        if costs[target, source] == np.inf:
            break
        gram[target] += gram[source]
        gram[:, target] += gram[:, source]
        sizes[target] += sizes[source]
        gram = np.delete(np.delete(gram, source, 0), source, 1)
        sizes = np.delete(sizes, source)
        labels = np.where(labels == source, target, labels - (labels > source))
    return labels


def _names(vectors: Vectors, topics: DataFrame, topic_count: int) -> list[str]:
    """Name each topic after the terms with high weight in it and low weight in the others, preferring bigrams."""
    weights = vectors.sums(topics, ["topic"]).withColumnRenamed("total", "weight")
    scored_terms = weights.selectExpr(
        "*", "round(weight * weight / sum(weight) OVER (PARTITION BY item), 6) AS score"
    )
    top_terms = top_by_key(
        scored_terms,
        ["topic"],
        ["contains(item, ' ') DESC", "score DESC", "item"],
        TERMS_PER_TOPIC,
    )
    ranked = sorted(top_terms.select("rank", "topic", "item").collect())
    return [
        _format_phrases([row.item for row in ranked if row.topic == topic])
        for topic in range(topic_count)
    ]


def _format_phrases(bigrams: list[str]) -> str:
    """Merge overlapping bigrams, such as "work assigned" and "assigned shifts", into comma-separated phrases.

    An unmerged bigram usually spans a sentence boundary, so it is included only if there is no longer phrase.
    """
    phrases = [bigram.split() for bigram in bigrams]
    while overlapping := next(
        ((a, b) for a, b in permutations(phrases, 2) if a[-1] == b[0]), None
    ):
        left, right = overlapping
        phrases.remove(right)
        left.extend(right[1:])
    return ", ".join(
        map(" ".join, [phrase for phrase in phrases if len(phrase) > 2] or phrases)
    )


def _compute_topic_shares(postings: DataFrame, topic_names: list[str]) -> DataFrame:
    counts = postings.groupBy("month_key", "topic").count()
    return counts.select(
        "month_key",
        "topic",
        get(lit(topic_names).cast("array<string>"), col("topic")).alias("top_terms"),
        col("count").alias("job_postings_count"),
        expr("count / sum(count) OVER (PARTITION BY month_key) AS share"),
    )
