"""Report jobs that run each operator on a full corpus table with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm import corpus
from macropanel.llm.fingerprints import with_fingerprint
from macropanel.llm.main_text import extract_main_text
from macropanel.llm.near_duplicates import find_near_duplicate_groups
from macropanel.llm.packing import SplitRules, pack_sequences
from macropanel.llm.quality_classifier import grade_documents
from macropanel.llm.quality_rules import apply_quality_rules
from macropanel.llm.repeated_passages import remove_repeated_passages
from macropanel.llm.sentence_pieces import encode_pieces
from macropanel.llm.token_counts import count_tokens
from macropanel.llm.token_files import read_token_files, write_token_files
from macropanel.llm.vocabularies import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    vocabulary_path,
)
from macropanel.llm.words import WORD_PATTERN
from macropanel.runtime import fresh_folder

CONTEXT_LENGTH = 1024


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(_texts(spark, folder), vocabulary_path(BYTE_BPE_FILE))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LENGTH)


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, and report whether it round-trips."""
    encoded = encode_pieces(
        _texts(spark, folder),
        vocabulary_path(SENTENCEPIECE_FILE),
        dropout=0.1,
        verify=True,
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_pieces"), "lossless", "ids"
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text from each web page, with boilerplate removed."""
    articles = extract_main_text(
        corpus.read_pages(spark, folder).select("page_id", "url", "html")
    )
    return articles.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a fingerprint of each document's paragraphs that is independent of their order."""
    return with_fingerprint(_texts(spark, folder)).drop("text")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files, read them back, and report each document's offset and checksum."""
    output_dir = fresh_folder(spark)
    write_token_files(_texts(spark, folder), output_dir, vocabulary_path(BYTE_BPE_FILE))
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's expected grade, its probability of being clean, and whether it passes the filter."""
    return grade_documents(
        _texts(spark, folder), corpus.train_quality_model(spark, folder), corpus.CLEAN
    ).drop("text")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's statistics and the results of the fixed and learned quality rules."""
    evaluated = apply_quality_rules(
        _texts(spark, folder), corpus.train_quality_rules(spark, folder)
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *stat_cols, "base_failed", "kept", "failed_rule")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles, and flag the one to keep in each group."""
    return find_near_duplicate_groups(_texts(spark, folder), shingle_words=2)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into training sequences, and report each chunk's position and token id checksum."""
    chunks = pack_sequences(
        _texts(spark, folder),
        vocabulary_path(BYTE_BPE_FILE),
        SplitRules(CONTEXT_LENGTH),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def passage_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen in earlier documents, and report word counts and a digest of the remaining words."""
    remaining_words = F.array_join(
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), " "
    )
    deduplicated = remove_repeated_passages(_texts(spark, folder))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_words, 256).alias("kept_sha256"),
    )


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.read_documents(spark, folder).select("doc_id", "text")


JOBS = (
    page_articles,
    quality_grades,
    rule_verdicts,
    document_fingerprints,
    near_duplicate_components,
    passage_removals,
    document_token_counts,
    sampled_segmentations,
    stored_token_ids,
    packed_pieces,
)
