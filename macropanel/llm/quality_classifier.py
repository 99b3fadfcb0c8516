"""Document quality scoring with an ordinal regression model trained on graded ratings."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm import cumulative_link
from macropanel.llm.batches import BatchColumns, map_batches, with_batch_columns
from macropanel.llm.labelled import sample_labelled_docs
from macropanel.llm.ragged import as_lists
from macropanel.llm.text_features import extract_hashed_features
from macropanel.runtime import temporary_tables

MIN_DOCS_PER_FEATURE = 3


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with one weight per hashed feature and one threshold between each pair of adjacent grades."""

    grades: list[int]
    thresholds: list[float]
    features: list[int]
    weights: list[float]

    def to_json(self) -> str:
        """Serialize the model to a JSON string that `from_json` can load."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> QualityModel:
        """Load a model serialized with `to_json`."""
        return cls(**json.loads(text))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_examples: int = 20_000,
    max_features: int = 1_000,
    l1: float = 0.02,
    l2: float = 0.001,
) -> QualityModel:
    """Train on the `text` of documents whose `doc_id` has an integer `grade` in `ratings` (higher is better).

    Feature selection runs on the cluster and picks the `max_features` most informative features from at most
    `max_examples` documents. Only that bounded matrix is collected to the driver for fitting. See
    `sample_labelled_docs` for how null and duplicate ratings are handled.
    """
    with temporary_tables(docs.sparkSession) as store:
        examples = store(sample_labelled_docs(docs, ratings, "grade", max_examples))
        label_counts = dict(examples.groupBy("label").count().collect())
        if len(label_counts) < 2:
            return QualityModel(list(label_counts), [], [], [])
        vocabulary = _select_top_features(examples, label_counts, max_features)
        labels, matrix = _collect_training_matrix(examples, vocabulary)
    grades, levels = np.unique(labels, return_inverse=True)
    weights, thresholds = cumulative_link.fit(matrix, levels, l1, l2)
    return QualityModel(
        grades.tolist(), thresholds.tolist(), vocabulary.tolist(), weights.tolist()
    )


def grade_documents(
    docs: DataFrame,
    model: QualityModel,
    min_grade: int,
    *,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `expected_grade`, the `tail_probability` of a grade of at least `min_grade`, and the resulting `kept` flag.

    Each row is scored on its `text` alone, and other columns are preserved. A null or empty text has no
    features, so its score is 0. A model trained on no ratings predicts a null grade and keeps every row.
    """
    vocabulary = pd.Index(model.features, np.int64)
    weights = np.array(model.weights)
    grades = np.array(model.grades)
    thresholds = np.array(model.thresholds)

    def predict_batch(texts: pa.Array) -> BatchColumns:
        if not model.grades:
            return [pa.nulls(len(texts)), np.ones(len(texts))]
        features = extract_hashed_features(texts, vocabulary)
        scores = np.bincount(
            features.texts, features.values * weights[features.keys], len(texts)
        )
        tail_probs = cumulative_link.tail_probabilities(scores, thresholds)
        grade_probs = -np.diff(tail_probs, prepend=1, append=0)
        return [
            (grade_probs * grades).sum(axis=1),
            grade_probs[:, grades >= min_grade].sum(axis=1).clip(0, 1),
        ]

    graded = with_batch_columns(
        docs, predict_batch, "expected_grade double, tail_probability double"
    )
    return graded.withColumn("kept", F.col("tail_probability") >= min_probability)


def _select_top_features(
    examples: DataFrame, label_counts: dict[int, int], max_features: int
) -> pd.Index:
    """Select the features whose presence is most strongly associated with the grade, ranked by G statistic."""

    def extract_occurrences(batch: pa.RecordBatch) -> BatchColumns:
        features = extract_hashed_features(batch["text"])
        return [features.keys, batch["label"].take(features.texts)]

    total = sum(label_counts.values())
    doc_freq = F.count("*")
    cells = []
    for grade, n_docs in sorted(label_counts.items()):
        n_present = F.count_if(F.col("label") == grade)
        cells += [
            (n_present, doc_freq * n_docs / total),
            (n_docs - n_present, (total - doc_freq) * n_docs / total),
        ]
    g_score = sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in cells
    )
    ranked = (
        map_batches(examples, extract_occurrences, "feature long, label int")
        .groupBy("feature")
        .agg(g_score.alias("evidence"), doc_freq.alias("docs"))
        .where(F.col("docs") >= MIN_DOCS_PER_FEATURE)
        .orderBy(F.desc("evidence"), "feature")
    )
    return pd.Index(
        [row.feature for row in ranked.limit(max_features).collect()], np.int64
    )


def _collect_training_matrix(
    examples: DataFrame, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the labels and feature matrix to the driver, ordered by `doc_id`."""

    def build_sparse_rows(batch: pa.RecordBatch) -> BatchColumns:
        features = extract_hashed_features(batch["text"], vocabulary)
        offsets = np.searchsorted(features.texts, np.arange(len(batch) + 1))
        return [
            batch["doc_id"],
            batch["label"],
            as_lists(features.keys, offsets),
            as_lists(features.values, offsets),
        ]

    sparse_rows = map_batches(
        examples,
        build_sparse_rows,
        "doc_id long, label int, keys array<int>, values array<float>",
    )
    table = sparse_rows.toArrow()
    doc_ids, order = np.unique(table["doc_id"].to_numpy(), return_index=True)
    matrix = np.zeros((len(table), len(vocabulary)), np.float32)
    for batch in table.to_batches(cumulative_link.MATMUL_CHUNK_ROWS):
        row_indices = np.repeat(
            np.searchsorted(doc_ids, batch["doc_id"]), batch["keys"].value_lengths()
        )
        matrix[row_indices, batch["keys"].flatten().to_numpy()] = (
            batch["values"].flatten().to_numpy()
        )
    return table["label"].to_numpy()[order], matrix
