"""Check that operators that salt or redistribute rows return the same result after partial shuffle output loss."""

from collections import Counter

import pytest

from macropanel import operators
from macropanel.runtime import overridden


def _next_shuffle_id(spark) -> int:
    return spark.sparkContext._jsc.sc().newShuffleId()


def _count_available_map_outputs(spark, shuffle_ids: range) -> dict[int, int]:
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    return {
        shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
        for shuffle_id in shuffle_ids
    }


def _simulate_executor_loss(spark, map_output_counts: dict[int, int]) -> None:
    """Simulate executor loss by unregistering every other map output of each shuffle."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    for shuffle_id, num_outputs in map_output_counts.items():
        for map_index in range(0, num_outputs, 2):
            spark_env.mapOutputTracker().unregisterMapOutput(
                shuffle_id, map_index, shuffle_server_id
            )


@pytest.mark.usefixtures("large_data")
@pytest.mark.parametrize(
    "operator",
    [
        lambda df: operators.join_skewed(df, df.select("key").distinct(), ["key"]),
        lambda df: operators.percent_ranks(df, ["key"], ["value"]),
        lambda df: operators.with_neighbour(df, [], ["value"], "next"),
        lambda df: operators.repeat_rows(df.distinct(), "key", "copy"),
    ],
    ids=["join", "ranks", "neighbours", "repeats"],
)
def test_recomputed_tasks_partition_rows_deterministically(spark, operator):
    df = spark.range(3000, numPartitions=8).selectExpr(
        "id", "id % 3 AS key", "greatest(id, 1500) AS value"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = operator(df).selectExpr("*", "spark_partition_id() AS task")
        first_shuffle_id = _next_shuffle_id(spark)
        baseline_rows = result_df.collect()
        shuffle_ids = range(first_shuffle_id, _next_shuffle_id(spark))
        _simulate_executor_loss(spark, _count_available_map_outputs(spark, shuffle_ids))
        counts_after_loss = _count_available_map_outputs(spark, shuffle_ids)
        assert Counter(result_df.collect()) == Counter(baseline_rows)
    assert (
        _count_available_map_outputs(spark, shuffle_ids) != counts_after_loss
    ), "Nothing was recomputed."
