"""Binary search in sorted arrays."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.names import quote


def with_insertion_points(
    df: DataFrame,
    searches: Mapping[str, tuple[str, str]],
    max_size: int,
    *,
    descending: bool = False,
) -> DataFrame:
    """For each `name: (array, value)`, add a column counting the elements that sort strictly before the value.

    Arrays must be sorted and have at most `max_size` elements; a null array is treated as empty.
    Each search step is a separate projection, because a lambda function would be interpreted.
    Whole-stage codegen fuses the steps into one loop that never copies an array, provided rows stay
    within its 100-field limit.
    """
    comparison_op = ">" if descending else "<"

    def build_step_expr(name: str, array: str, value: str, stride: int) -> str:
        return f"{name} + if(get({array}, {name} + {stride - 1}) {comparison_op} {value}, {stride}, 0) AS {name}"

    quoted_searches = [
        tuple(map(quote, (name, *columns))) for name, columns in searches.items()
    ]
    passthrough_expr = f"* EXCEPT ({', '.join(map(quote, searches))})"
    result = df.withColumns(dict.fromkeys(searches, F.lit(0)))
    for bit in reversed(range(max(max_size.bit_length(), 1))):
        result = result.selectExpr(
            passthrough_expr,
            *(build_step_expr(*names, 2**bit) for names in quoted_searches),
        )
    return result
