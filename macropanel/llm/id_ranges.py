"""Deterministic range partitioning by doc id, for jobs that must process a corpus in id order.

`repartitionByRange` samples different bounds on every run. These bounds depend only on the ids, so
rerunning a job, even on another cluster, produces the same files and sequences.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.search import with_insertion_points

MAX_RANGES = 100_000
SAMPLES_PER_RANGE = 16


def compute_range_bounds(docs: DataFrame, docs_per_range: int) -> list[int]:
    """Return the sorted upper bounds of the id ranges, widening ranges to cap their count at about `MAX_RANGES`."""
    ids = docs.select("doc_id")
    range_size = max(docs_per_range, ids.count() // MAX_RANGES)
    samples_per_range = min(SAMPLES_PER_RANGE, range_size)
    sample = (
        ids.dropna()
        .filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(range_size // samples_per_range)) == 0
        )
        .distinct()
    )
    sorted_ids = F.sort_array(F.collect_list("doc_id"))
    return sample.select(
        F.filter(
            sorted_ids, lambda _, i: i % samples_per_range == samples_per_range - 1
        )
    ).first()[0]


def with_id_range(docs: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Add `id_range`, the number of bounds below `doc_id`, without a shuffle. Null ids map to range 0."""
    # Serialize the bounds as one JSON string to send them to the JVM in a single call.
    bounds_df = docs.sparkSession.range(0, 1, 1, 1).select(
        F.from_json(F.lit(json.dumps(list(bounds))), "array<bigint>")
    )
    docs_with_bounds = docs.withColumn("_cuts", bounds_df.scalar())
    return with_insertion_points(
        docs_with_bounds, {"id_range": ("_cuts", "doc_id")}, len(bounds)
    ).drop("_cuts")
