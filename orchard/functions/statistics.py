"""Column expressions for statistics that must hold up on constant or missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation as an aggregate over the rows where both sides are non-null.

    NULL with fewer than two such rows or when either side is constant.  Constancy is read
    from the smallest and largest value: rounding can leave a constant side with a tiny
    variance, and the quotient would then be noise.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    varies = (F.min(xs) < F.max(xs)) & (F.min(ys) < F.max(ys))
    return F.when(varies, F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys)))
