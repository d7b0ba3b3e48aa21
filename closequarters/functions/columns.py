"""Helpers for building column expressions."""

from collections.abc import Callable, Mapping
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.utils import get_active_spark_context

Operand = Column | str | float


def as_column(operand: Operand) -> Column:
    """Convert an operand to a Column, treating strings as column names and numbers as literals."""
    if isinstance(operand, Column):
        return operand
    return F.col(operand) if isinstance(operand, str) else F.lit(operand)


def reusable[**Arguments, Built](
    build: Callable[Arguments, Built],
) -> Callable[Arguments, Built]:
    """Memoize an expression builder per SparkContext. Calls with a Column argument bypass the cache.

    Each Column operator makes several JVM calls, which adds up to most of a second per query or
    micro-batch. Columns are immutable and not bound to a DataFrame, so they are safe to reuse.
    """
    cached_build = lru_cache(typed=True)(
        lambda spark_context, *args, **kwargs: build(*args, **kwargs)
    )

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Built:
        if any(isinstance(arg, Column) for arg in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return cached_build(get_active_spark_context(), *args, **kwargs)

    return wrapper


def evaluate_once(**columns: Column) -> Column:
    """Project expensive expressions as columns so that downstream filters do not recompute them.

    Predicate pushdown through a projection inlines the expression into every comparison that
    references it. Wrapping the expressions in a single-row generator blocks that pushdown.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def first_failed_check[Label: (str, int)](
    checks: Mapping[Label, Column], default: Label
) -> Column:
    """Return the label of each row's first failed check, or `default` if all pass. Null counts as a failure."""
    result = F.lit(default)
    for label, condition in reversed(checks.items()):
        result = F.when(condition, result).otherwise(label)
    return result
