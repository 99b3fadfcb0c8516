"""Filter, deduplicate and pack raw documents into training sequences.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus directory contains `documents.parquet` and `labels.parquet`. Each stage takes the session,
the previous stage's output, and that directory. All stages but the last preserve their input columns.
Both quality filters train on the original corpus, because the negative examples they need have
already been removed from a later stage's input.

Edge cases follow the operators in `macropanel.llm`: null or empty text fails the minimum word count,
rows with a null id are never treated as duplicates, and rows that share an id are kept or dropped together.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.names import as_columns
from macropanel.llm import corpus
from macropanel.llm.near_duplicates import drop_near_duplicates
from macropanel.llm.packing import pack_sequences
from macropanel.llm.quality_classifier import grade_documents
from macropanel.llm.quality_rules import apply_quality_rules
from macropanel.llm.repeated_passages import remove_repeated_passages
from macropanel.llm.vocabularies import BYTE_BPE_FILE, vocabulary_path
from macropanel.runtime import (
    build_session,
    discard_materialized,
    materialize,
    temporary_tables,
)


def keep_well_graded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely junk or toxic than clean. Keep all documents if there are no labels."""
    graded_df = grade_documents(
        _pack_non_text_columns(docs),
        corpus.train_quality_model(spark, sf_dir),
        corpus.CLEAN,
    )
    return _unpack_non_text_columns(graded_df.filter("kept"), docs)


def keep_passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by a learned rule."""
    return _unpack_non_text_columns(
        apply_quality_rules(
            _pack_non_text_columns(docs), corpus.train_quality_rules(spark, sf_dir)
        ).filter("kept"),
        docs,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap, applied transitively)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words found in an earlier document, and update `n_chars` on changed rows."""
    deduped_df = remove_repeated_passages(_pack_non_text_columns(docs), min_words=50)
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, text_length).otherwise(
            F.col("others.n_chars")
        )
        deduped_df = deduped_df.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return _unpack_non_text_columns(deduped_df, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment with its token ids and their checksum."""
    return pack_sequences(docs, vocabulary_path(BYTE_BPE_FILE)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", keep_well_graded),
    ("quality_rules", keep_passing_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output to shared storage."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = corpus.read_documents(spark, sf_dir)
    with temporary_tables(spark) as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _pack_non_text_columns(docs: DataFrame) -> DataFrame:
    """Nest all non-text columns in a struct so that operator output columns cannot overwrite them."""
    non_text_columns = [name for name in docs.columns if name != "text"]
    return docs.select(
        "doc_id", "text", F.struct(*as_columns(non_text_columns)).alias("others")
    )


def _unpack_non_text_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select("text", "others.*").select(*as_columns(docs.columns))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session()
    try:
        run(spark, args.corpus).write.parquet(args.output)
    finally:
        discard_materialized(spark)


if __name__ == "__main__":
    main()
