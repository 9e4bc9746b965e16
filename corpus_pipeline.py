"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. Every stage but the
last returns the retained documents with the input columns, and recomputes `n_chars` if it modifies the text. See
each stage's operator for its handling of nulls, long texts, ties, duplicate rows and extra columns. Empty input
produces empty output.

`run` returns the packing manifest. To write the sequences with their token ids:

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from joblake.llm.corpus import materialize
from joblake.llm.importance import select_documents
from joblake.llm.queries import (
    packed_sequences,
    packing_manifest,
    read_labels,
    read_table,
)
from joblake.llm.secret_scan import redact_secrets
from joblake.llm.simhash import drop_near_duplicates
from joblake.llm.suffix_trees import remove_repeated_passages
from joblake.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, using those labelled high quality as the target distribution."""
    return select_documents(docs, read_labels(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the earliest in each near-duplicate cluster.

    Duplicate rows form a cluster, as do all texts without words.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages of 20 or more words, and drop documents whose words are all removed."""
    deduped_df = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("rest"))
    )
    columns = (
        col("text") if name == "text" else col("rest").getField(name).alias(name)
        for name in docs.columns
    )
    return _recompute_n_chars(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words").select(*columns)
    )


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder. No documents are dropped."""
    return _recompute_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a 4,096-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", hide_secrets),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def write_training_set(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write each stage's output to a directory named after it, and the sequences with their token ids to `sequences`.

    The last stage's output maps each document to its position in `sequences`. Fails rather than overwriting an
    existing directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        input_df = docs
        output_df = stage(spark, docs, sf_dir)
        path = f"{output_dir}/{name}"
        output_df.write.parquet(path, compression="zstd")
        docs = spark.read.schema(output_df.schema).parquet(path)
    packed_sequences(input_df).write.parquet(
        f"{output_dir}/sequences", compression="zstd"
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean and deduplicate documents, and pack them into sequences."
    )
    parser.add_argument(
        "input", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the result of each stage and the sequences"
    )
    args = parser.parse_args()
    write_training_set(build_session(), args.input, args.output)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


if __name__ == "__main__":
    main()
