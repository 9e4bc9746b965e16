"""Test the pipeline stages on a synthetic corpus with known cases, and every report on empty tables."""

import zlib

import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from joblake.llm import queries
from joblake.llm.corpus import materialize
from joblake.operators.frames import create_local_df
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    clashing_columns_preserved,
    generate_text,
    sorted_tuples,
    with_clashing_columns,
)
from tests.support import get_physical_plan

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
REPORTS = [
    *(
        queries.byte_bpe,
        queries.quality_rules,
        queries.quality_classifier,
        queries.simhash_dedup,
    ),
    *(
        queries.sequence_packing,
        queries.substring_dedup,
        queries.exact_top_k,
        queries.html_extraction,
    ),
    *(queries.suffix_array_dedup, queries.secret_scan),
]


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for table_name, schema in SCHEMAS.items():
        create_local_df(spark, [], schema).write.parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("report", [*REPORTS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, no_rows, report):
    assert report(spark, no_rows).collect() == []


@pytest.mark.parametrize("report", [queries.quality_rules, queries.secret_scan])
def test_quality_rules_and_secret_scan_use_no_python_udfs(spark, no_rows, report):
    plan = get_physical_plan(report(spark, no_rows))
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "ExistingRDD", "NestedLoop")
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 60_000)
    # The password is fake, and the low-quality documents are intentionally corrupted.
    clean = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(60)] + [
        (60, long_text),
        (None, generate_text("no id", 200)),
    ]
    clean += [(61, f"{generate_text(61, 200)} {passage}"), (62, None)]
    low_quality = [
        (100 + i, generate_text(100 + i, 200).replace(" ", "### ")) for i in range(15)
    ]
    duplicates = [
        (200, clean[0][1]),
        (201, clean[1][1].replace(" ", "\n")),
        (202, long_text + " ka"),
        (203, ""),
        clean[2],
    ]
    with_repeats = [(300, f"{generate_text(300, 200)} lo {passage}"), (301, passage)]
    with_secrets = [(400, f"{generate_text(400, 400)} password=madeup123 ka")]
    labels = [(doc_id, 1, 0) for doc_id in range(62)] + [
        (doc_id, 0, 0) for doc_id, _ in low_quality
    ]
    create_local_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in clean
        + low_quality
        + duplicates
        + with_repeats
        + with_secrets
    ]
    docs_df = input_df = with_clashing_columns(
        create_local_df(spark, rows, DOCUMENT_SCHEMA).selectExpr("*", "7 AS n_removed")
    )

    deduplicated = [(300, f"{generate_text(300, 200)} lo")]
    redacted = [(400, f"{generate_text(400, 400)} [SECRET] ka")]
    expected_by_stage = [
        clean + duplicates + with_repeats + with_secrets,
        clean + with_repeats + with_secrets,
        clean + deduplicated + with_secrets,
        clean + deduplicated + redacted,
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        result = docs_df.collect()
        assert (
            docs_df.dtypes == input_df.dtypes
            and clashing_columns_preserved(result)
            and result[0].n_removed == 7
        )
        assert sorted_tuples(row[:2] for row in result) == sorted_tuples(expected)
    assert all(row.n_chars == len(row.text) for row in result if row.text)

    first_chunks_df = corpus_pipeline.STAGES[-1][1](
        spark, docs_df, str(tmp_path)
    ).where("start = 0")
    assert sorted_tuples(first_chunks_df.select("doc_id").collect()) == sorted_tuples(
        row[:1] for row in expected_by_stage[-1]
    )


def test_full_pipeline_retains_most_documents_and_packs_efficiently(spark, sample_dir):
    agg_exprs = (
        "count(DISTINCT doc_id)",
        "sum(length) / count(DISTINCT sequence_id) / 4096",
    )
    doc_count, fill_ratio = (
        corpus_pipeline.run(spark, sample_dir).selectExpr(*agg_exprs).first()
    )
    assert 700 < doc_count < 860 and 0.98 < fill_ratio <= 1


def test_written_sequences_contain_each_chunk_at_its_assigned_offset(
    spark, sample_dir, tmp_path
):
    corpus_pipeline.write_training_set(spark, sample_dir, str(tmp_path))
    chunks = spark.read.parquet(f"{tmp_path}/sequence_packing").collect()
    sequences = {
        row.sequence_id: row
        for row in spark.read.parquet(f"{tmp_path}/sequences").collect()
    }

    assert chunks and {len(sequence.ids) for sequence in sequences.values()} == {
        4 * 4096
    }
    assert sum(len(sequence.lengths) for sequence in sequences.values()) == len(chunks)
    for chunk in chunks:
        ids = sequences[chunk.sequence_id].ids[
            4 * chunk.offset : 4 * (chunk.offset + chunk.length)
        ]
        assert zlib.crc32(ids) == chunk.ids_crc32
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.write_training_set(spark, sample_dir, str(tmp_path))
