"""Document quality filtering with interpretable rules: two fixed rules and a decision list learned from labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.decision_list import DecisionList, learn_decision_list
from macropanel.llm.labelled import sample_labelled_docs
from macropanel.llm.text_statistics import with_statistics

BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Metrics available to learned rules, as SQL expressions over the columns added by `with_statistics`.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    min_precision: float = 0.9,
) -> DecisionList:
    """Learn rules to reject documents that pass the fixed rules but have `quality` 0 in `labels`.

    The `MEASURES` of at most `max_examples` documents are collected to the driver. See `sample_labelled_docs` for
    how null and duplicate labels are handled. Examples are deduplicated to avoid fitting a rule to a single text.
    """
    examples = (
        with_statistics(sample_labelled_docs(docs, labels, "quality", max_examples))
        .where(f"NOT ({BASE_FAILURE_CONDITION})")
        .selectExpr(
            "doc_id", "label", *(f"{sql} AS {name}" for name, sql in MEASURES.items())
        )
    )
    train_pdf = (
        examples.toArrow()
        .sort_by("doc_id")
        .drop_columns("doc_id")
        .to_pandas()
        .drop_duplicates()
    )
    return learn_decision_list(
        train_pdf[list(MEASURES)],
        train_pdf["label"].to_numpy() == 0,
        min_precision=min_precision,
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add statistics of `text`, `base_failed`, `failed_rule` (the first matching learned rule, or null) and `kept`.

    Rows are evaluated independently, and other columns are preserved. A null or empty text fails the minimum word count.
    """
    rule_columns = {
        "base_failed": F.expr(BASE_FAILURE_CONDITION),
        "failed_rule": rules.to_column(MEASURES),
    }
    evaluated = with_statistics(docs).withColumns(rule_columns)
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & F.col("failed_rule").isNull()
    )
