"""Reusable DataFrame operators with no country- or indicator-specific logic."""

from macropanel.operators.columns import all_except, empty_to_null, slugify_columns
from macropanel.operators.joins import join_skewed, with_known_key, with_unknown_key
from macropanel.operators.keyed import deduplicate, merge_actions
from macropanel.operators.lookups import column_values, single_value, top_values
from macropanel.operators.nearest import nearest_neighbours
from macropanel.operators.neighbours import with_neighbour
from macropanel.operators.percentiles import approx_percent_ranks, percent_ranks
from macropanel.operators.periods import with_lags, with_next
from macropanel.operators.profiles import describe_values
from macropanel.operators.ranks import exact_median, with_rows_before
from macropanel.operators.reshape import (
    group_by_leading,
    pivot,
    pivot_columns,
    to_wide,
    unpivot,
)
from macropanel.operators.series import (
    date_spine,
    expand_periods,
    generate_series,
    repeat_rows,
)
from macropanel.operators.snapshots import (
    first_snapshot,
    last_two_snapshots,
    latest_snapshot,
    revisions,
    with_adjacent_loads,
)
from macropanel.operators.stacking import labelled, stack, union_all
from macropanel.operators.statistics import approx_distinct_counts, correlations

__all__ = [
    "all_except",
    "approx_distinct_counts",
    "approx_percent_ranks",
    "column_values",
    "correlations",
    "date_spine",
    "deduplicate",
    "describe_values",
    "empty_to_null",
    "exact_median",
    "expand_periods",
    "first_snapshot",
    "generate_series",
    "group_by_leading",
    "join_skewed",
    "labelled",
    "last_two_snapshots",
    "latest_snapshot",
    "merge_actions",
    "nearest_neighbours",
    "percent_ranks",
    "pivot",
    "pivot_columns",
    "repeat_rows",
    "revisions",
    "single_value",
    "slugify_columns",
    "stack",
    "to_wide",
    "top_values",
    "union_all",
    "unpivot",
    "with_adjacent_loads",
    "with_known_key",
    "with_lags",
    "with_neighbour",
    "with_next",
    "with_rows_before",
    "with_unknown_key",
]
