"""Detect skill name synonyms using three signals: spelling, rename history and translation.

Vietnamese accents carry meaning: "bơi" is swimming and "bói" fortune-telling. Names with different accents therefore
never match on spelling, and an unaccented name matches an accented one only if there is exactly one candidate.
"""

import math
import operator
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    length,
    octet_length,
    regexp_replace,
    split,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from joblake.concurrency import run_concurrently
from joblake.functions.text import clean_text, normalize_nfc
from joblake.operators.components import (
    connected_components,
    components_by_shared_values,
)
from joblake.operators.dedup import with_row_number, top_by_key
from joblake.operators.frames import (
    block_count,
    hash_block_id,
    group_by_block,
    eval_once,
)
from joblake.operators.joins import join_dimension, join_large
from joblake.plans.silver import HISTORY_ORDER, get_latest_rows
from joblake.plans.star import Star
from joblake.storage.scratch import materialize, release_shuffles
from joblake.tables import Tables

# Filler phrases to strip from skill names ("use of", "skill in", "proficient in"), with spaces removed.
FILLER_PREFIXES = "sửdụng kỹnăng thànhthạo sudung kynang thanhthao using knowledgeof proficientin".split()
FILLER_SUFFIXES = ("skills", "skill")

# Translation match thresholds: postings per concept, context overlap, and margin over the second-best candidate.
MIN_POSTINGS = 3
MIN_OVERLAP = 0.65
MIN_MARGIN = 0.03
# Employers rarely list a skill in two languages at once, so skills that co-occur more often are related, not synonyms.
MAX_SHARED_POSTINGS = 0.25
# A skill is treated as an occupation if at least this share of its postings have one of its words in their title.
OCCUPATION_TITLE_MATCH_SHARE = 0.2
# Approximate total number of context features per language in each comparison task.
FEATURES_PER_BLOCK = 2_000_000
# Approximate number of concept usages per co-occurrence counting task. Frequent concepts are sharded by posting.
USES_PER_BLOCK = 100_000
POSTINGS_PER_SHARD = 20_000

# Maps accented Latin letters, including Vietnamese, to their unaccented equivalents.
_UNACCENTED_LETTERS = {"đ": "d"} | {
    letter: plain
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def spelling(name: Column | str) -> Column:
    """Strip spaces, underscores and filler prefixes and suffixes from a cleaned name."""
    filler_pattern = rf"\A(?:{'|'.join(FILLER_PREFIXES)})(?=...)|(?<=...)(?:{'|'.join(FILLER_SUFFIXES)})\z"
    return regexp_replace(translate(name, " _", ""), filler_pattern, "")


def skill_synonyms(bronze: Tables, star: Star | None = None) -> DataFrame:
    """Map each named skill id to a `canonical_name`, the most frequently used name in its synonym group.

    Ids belong to the same concept if any of their current or historical names have the same normalized spelling. A
    Vietnamese and an English concept are merged if they are unambiguous mutual best matches by co-occurrence context.

    Jobs that also read the postings and their skills can pass in a `star` built from the same history to reuse it.
    """
    star, spark = star or Star.from_bronze(bronze), bronze["skills"].sparkSession
    loaders = (
        lambda: materialize(_build_concepts(bronze["skills"])),
        lambda: star.silver["job_postings"],
        lambda: star.links_for_join("job_skills"),
    )
    skills, postings, links = run_concurrently(spark, operator.call, loaders).values()
    usages = materialize(_get_concept_usages(skills, postings, links))

    job_skills = usages.selectExpr("job_id", "explode(names) AS skill_name")
    steps = (
        lambda: connected_components(_match_translations(usages)).withColumnRenamed(
            "node", "concept"
        ),
        lambda: materialize(
            job_skills.groupBy("skill_name").agg(
                expr("count(DISTINCT job_id) AS postings")
            )
        ),
    )
    translation_components, posting_counts = run_concurrently(
        spark, operator.call, steps
    ).values()
    members = materialize(
        join_dimension(skills, posting_counts, "skill_name", "left")
        .join(translation_components, "concept", "left")
        .selectExpr(
            "skill_id",
            "skill_name",
            "coalesce(component, concept) AS synonym_group_id",
            "coalesce(postings, 0) AS job_postings_count",
        )
    )
    canonical_names = members.groupBy("synonym_group_id").agg(
        expr(
            "min(struct(-job_postings_count, length(skill_name), skill_name)).skill_name AS canonical_name"
        )
    )
    return join_dimension(members, canonical_names, "synonym_group_id").select(
        "skill_id",
        "skill_name",
        "synonym_group_id",
        "canonical_name",
        "job_postings_count",
    )


def _build_concepts(history: DataFrame) -> DataFrame:
    """Return each named skill's current name, `is_accented` flag and `concept` (the smallest id linked by spelling)."""
    unaccented = translate(
        "spelling", "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    is_ascii = octet_length("spelling") == length("spelling")
    versions = get_latest_rows(history, "skill_id", within=["skill_name"])
    names = materialize(
        with_row_number(
            versions,
            ["skill_id"],
            [f"{column} DESC" for column in HISTORY_ORDER],
            "age",
        )
        .selectExpr("skill_id", "skill_name", "age = 1 AS is_current")
        .withColumns(
            {
                "composed": normalize_nfc("skill_name"),
                "skill_name": clean_text("skill_name"),
            }
        )
        .select(
            "skill_id",
            "skill_name",
            "is_current",
            eval_once(spelling(clean_text("composed"))).alias("spelling"),
        )
        .withColumn("plain", when(is_ascii, col("spelling")).otherwise(unaccented))
    )
    accented = names.where("spelling <> plain").groupBy("plain")
    variants = accented.agg(
        expr("min(spelling) AS reading"),
        expr("min(spelling) < max(spelling) AS is_ambiguous"),
    )
    # Ambiguous historical names get no match key, since they could link two differently accented names.
    match_key_expr = """CASE WHEN spelling <> plain OR reading IS NULL THEN spelling
                   WHEN NOT is_ambiguous THEN reading
                   WHEN is_current THEN spelling END AS clue"""
    match_keys = (
        join_dimension(names, variants, "plain", "left")
        .selectExpr("skill_id", match_key_expr)
        .where("clue <> ''")
    )
    current = names.where("is_current AND skill_name <> ''")
    return current.join(
        components_by_shared_values(materialize(match_keys), "skill_id", "clue"),
        "skill_id",
        "left",
    ).selectExpr(
        "skill_id",
        "skill_name",
        "coalesce(component, skill_id) AS concept",
        "spelling <> plain AS is_accented",
    )


def _get_concept_usages(
    skills: DataFrame, postings: DataFrame, links: DataFrame
) -> DataFrame:
    """Return the skill `names` per posting and concept, and whether any shares a word with the title (`echo`)."""
    title_words = eval_once(split(clean_text("title"), " ")).alias("title_words")
    job_skills = join_dimension(links, skills, "skill_id")
    return (
        join_large(
            postings.select("job_id", "job_function_id", title_words),
            job_skills,
            "job_id",
        )
        .groupBy("job_id", "job_function_id", "concept")
        .agg(
            expr("any(is_accented) AS is_accented"),
            expr("any(arrays_overlap(split(skill_name, ' '), title_words)) AS echo"),
            expr("collect_list(skill_name) AS names"),
        )
    )


def _match_translations(usages: DataFrame) -> DataFrame:
    """Return the pairs of `vietnamese` and `english` concepts that are mutual best matches."""
    concepts = usages.groupBy("concept").agg(
        expr("count(*) AS postings"),
        expr("any(is_accented) AS is_vietnamese"),
        expr(
            f"count_if(echo) >= {OCCUPATION_TITLE_MATCH_SHARE} * count(*) AS is_trade"
        ),
    )
    concepts = materialize(concepts.where(f"postings >= {MIN_POSTINGS}"))
    pairs = materialize(_similar_pairs(_count_context_features(usages, concepts)))

    def get_best_matches(language_col: str) -> DataFrame:
        top_two = top_by_key(
            pairs, [language_col], ["overlap DESC", "vietnamese", "english"], 2
        )
        margin = f"overlap - lead(overlap, 1, 0D) OVER (PARTITION BY {language_col} ORDER BY rank) AS lead"
        matches = top_two.selectExpr("*", margin).where(
            f"rank = 1 AND overlap >= {MIN_OVERLAP} AND lead >= {MIN_MARGIN}"
        )
        return matches.select("vietnamese", "english")

    return get_best_matches("vietnamese").intersect(get_best_matches("english"))


def _count_context_features(usages: DataFrame, concepts: DataFrame) -> DataFrame:
    """Return the co-occurrence `count` per concept and `feature` (a job function or another skill in its postings).

    Skill features are limited to `concepts`, since rarer skills are too sparse to indicate similarity.

    A posting's concepts are sent as one array to the task that aggregates each of them, which avoids shuffling pairs.
    Only concepts with multiple shards need a second aggregation.
    """
    spark = usages.sparkSession
    keys = [*concepts.columns, "is_function", "feature"]
    num_blocks = block_count(
        spark,
        concepts.selectExpr("coalesce(sum(postings), 0)").first()[0],
        USES_PER_BLOCK,
    )
    concept_lists = join_dimension(
        usages.select("job_id", "job_function_id", "concept"), concepts, "concept"
    ).selectExpr(
        *concepts.columns,
        "job_function_id",
        "collect_list(concept) OVER (PARTITION BY job_id) AS company",
        f"pmod(xxhash64(job_id), ceil(postings / {POSTINGS_PER_SHARD})) AS shard",
    )
    # A concept is not part of its own context, so its array element is reused for the job function feature.
    cooccurrences = (
        concept_lists.repartition(num_blocks, "concept", "shard")
        .withColumn("other", explode("company"))
        .selectExpr(
            "*",
            "other = concept AS is_function",
            "if(other = concept, job_function_id, other) AS feature",
        )
        .where("feature IS NOT NULL")
    )
    release_shuffles(spark)
    counts = materialize(cooccurrences.groupBy(*keys, "shard").count().drop("shard"))
    is_sharded = col("postings") > POSTINGS_PER_SHARD
    merged_counts = materialize(
        counts.where(is_sharded).groupBy(keys).agg(F.sum("count").alias("count"))
    )
    return counts.where(~is_sharded).unionByName(merged_counts)


def _similar_pairs(contexts: DataFrame) -> DataFrame:
    """Return candidate translation pairs whose `overlap` is high enough to affect matching.

    The overlap is the Bhattacharyya coefficient, the sum of sqrt(p q) over features. Either both concepts in a pair
    are occupations or neither is.

    Each combination of a Vietnamese and an English block is compared in its own task. A task emits only pairs that
    reach t, the lowest overlap at which a runner-up matters, so the many pairs that merely share a feature are never
    shuffled. Contexts are shuffled as serialized Arrow batches, since copying and sorting them row by row would cost
    more than comparing them.

    Candidates are generated with lossless prefix filtering. Features that make up a share s of a concept's context add
    at most sqrt(s) to an overlap, so its most common features are skipped during the lookup and scored only for
    candidates that can still reach t.
    """
    # The epsilon keeps pairs that only reach the threshold after rounding.
    threshold = MIN_OVERLAP - MIN_MARGIN - 1e-8
    schema = "vietnamese bigint, english bigint, is_trade boolean, overlap double, together bigint, postings bigint"
    empty_result = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
    context_schema = to_arrow_schema(contexts.schema)

    # These functions are nested so that they are pickled by value and executors don't need this package installed.
    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids, sizes = np.unique(batch["lot"].to_numpy(), return_counts=True)
            sorted_batch = batch.sort_by("lot").select(context_schema.names)
            chunks = map(sorted_batch.slice, np.cumsum(sizes) - sizes, sizes)
            payloads = pa.array(
                [chunk.serialize().to_pybytes() for chunk in chunks], pa.binary()
            )
            yield pa.record_batch([block_ids, payloads], ["lot", "parcel"])

    def score_pairs(payloads: pa.Table) -> pa.Table:
        chunks = [
            pa.ipc.read_record_batch(payload.as_buffer(), context_schema)
            for payload in payloads["parcel"]
        ]
        tile = pa.Table.from_batches(chunks)
        encoded = tile["feature"].combine_chunks().dictionary_encode()
        feature_ids = encoded.dictionary.to_numpy()
        feature = 2 * encoded.indices.to_numpy() + tile["is_function"].to_numpy()
        concept, count, postings = (
            tile[name].to_numpy() for name in ("concept", "count", "postings")
        )
        is_vietnamese = tile["is_vietnamese"].to_numpy()
        is_occupation = tile["is_trade"].to_numpy()
        vi_rows = np.flatnonzero(is_vietnamese)
        en_rows = np.flatnonzero(~is_vietnamese)
        if not len(vi_rows) or not len(en_rows):
            return empty_result

        en_concepts, first_idx, en_idx = np.unique(
            concept[en_rows], return_index=True, return_inverse=True
        )
        en_is_occupation = is_occupation[en_rows[first_idx]]
        index_keys = feature[en_rows].astype(np.int64) * len(en_concepts) + en_idx
        en_weights = np.sqrt(
            count[en_rows] / np.bincount(en_idx, count[en_rows])[en_idx]
        )
        order = np.argsort(index_keys)
        index_keys = index_keys[order]
        en_idx = en_idx[order]
        en_weights = en_weights[order]
        feature_freq = np.bincount(feature[en_rows], minlength=2 * len(feature_ids))
        end_offsets = np.cumsum(feature_freq)

        results = [empty_result]
        vi_rows = vi_rows[
            np.lexsort((-feature_freq[feature[vi_rows]], concept[vi_rows]))
        ]
        for rows in np.split(vi_rows, np.flatnonzero(np.diff(concept[vi_rows])) + 1):
            vi_features = feature[rows].astype(np.int64)
            probs = count[rows] / count[rows].sum()
            num_common = np.searchsorted(np.cumsum(probs), threshold**2 / 2)
            sizes = feature_freq[vi_features[num_common:]]
            positions = np.repeat(
                end_offsets[vi_features[num_common:]] - np.cumsum(sizes), sizes
            ) + np.arange(sizes.sum())
            partial_overlap = np.bincount(
                en_idx[positions],
                en_weights[positions] * np.repeat(np.sqrt(probs[num_common:]), sizes),
                len(en_concepts),
            )
            candidates = np.flatnonzero(
                (partial_overlap >= threshold - np.sqrt(probs[:num_common].sum()))
                & (en_is_occupation == is_occupation[rows[0]])
            )
            overlap = partial_overlap[candidates].astype(float)
            for code, prob in zip(
                vi_features[:num_common], probs[:num_common], strict=True
            ):
                lookup_keys = code * len(en_concepts) + candidates
                positions = np.minimum(
                    np.searchsorted(index_keys, lookup_keys), len(index_keys) - 1
                )
                overlap += (
                    np.sqrt(prob)
                    * en_weights[positions]
                    * (index_keys[positions] == lookup_keys)
                )
            candidates = candidates[overlap >= threshold]
            overlap = overlap[overlap >= threshold]
            if len(candidates):
                candidate_ids = en_concepts[candidates]
                skill_rows = rows[vi_features % 2 == 0]
                repeated_row = np.full(len(candidates), rows[0])
                shared_postings = pa.array(count[skill_rows]).take(
                    pc.index_in(
                        candidate_ids, pa.array(feature_ids[feature[skill_rows] // 2])
                    )
                )
                min_postings = np.minimum(
                    postings[repeated_row], postings[en_rows[first_idx[candidates]]]
                )
                columns = [
                    concept[repeated_row],
                    candidate_ids,
                    is_occupation[repeated_row],
                    overlap,
                    shared_postings.fill_null(0),
                    min_postings,
                ]
                results.append(pa.table(columns, schema=empty_result.schema))
        return pa.concat_tables(results).combine_chunks()

    spark = contexts.sparkSession
    row_counts = dict(contexts.groupBy("is_vietnamese").count().collect())
    release_shuffles(spark)
    num_vi_blocks = math.ceil(row_counts.get(True, 1) / FEATURES_PER_BLOCK)
    num_en_blocks = block_count(spark, row_counts.get(False, 0), FEATURES_PER_BLOCK)
    # Vietnamese block ids start after the English ones.
    block_id = when(
        col("is_vietnamese"), num_en_blocks + hash_block_id("concept", num_vi_blocks)
    ).otherwise(hash_block_id("concept", num_en_blocks))
    serialized = contexts.withColumn("lot", block_id).mapInArrow(
        serialize_blocks, "lot int, parcel binary"
    )
    replicated = serialized.selectExpr(
        "*",
        f"explode(sequence(0, if(lot < {num_en_blocks}, {num_vi_blocks}, {num_en_blocks}) - 1)) AS other",
    )
    tile_id_expr = f"if(lot < {num_en_blocks}, other * {num_en_blocks} + lot, (lot - {num_en_blocks}) * {num_en_blocks} + other) AS block"
    tiles = replicated.selectExpr("parcel", tile_id_expr)
    return (
        group_by_block(tiles, num_vi_blocks * num_en_blocks)
        .applyInArrow(score_pairs, schema)
        .withColumn("overlap", F.round("overlap", 9))
        .where(f"is_trade OR together <= {MAX_SHARED_POSTINGS} * postings")
    )
