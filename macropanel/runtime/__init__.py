"""Spark runtime utilities: session setup, shared scratch storage, size estimation and concurrent actions."""

from macropanel.runtime.buckets import materialize_bucketed
from macropanel.runtime.parallel import concurrently, side_by_side
from macropanel.runtime.scratch import (
    Store,
    discard_materialized,
    fresh_folder,
    materialize,
    materialized,
    temporary_tables,
)
from macropanel.runtime.session import build_session, overridden, small_frame
from macropanel.runtime.sizing import (
    estimated_bytes,
    input_bytes,
    is_small,
    materialize_if_large,
    shuffle_partitions,
    spread,
)
from macropanel.runtime.tasks import (
    fits_one_task,
    in_small_partitions,
    in_small_tasks,
    small_tasks,
)

__all__ = [
    "Store",
    "build_session",
    "concurrently",
    "discard_materialized",
    "estimated_bytes",
    "fits_one_task",
    "fresh_folder",
    "in_small_partitions",
    "in_small_tasks",
    "input_bytes",
    "is_small",
    "materialize",
    "materialize_bucketed",
    "materialize_if_large",
    "materialized",
    "overridden",
    "shuffle_partitions",
    "side_by_side",
    "small_frame",
    "small_tasks",
    "spread",
    "temporary_tables",
]
