"""Let-bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once per row.

    This holds however often `body` references it and however the optimizer rewrites the plan.
    """
    return F.transform(F.array(value), body)[0]
