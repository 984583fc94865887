"""Order-independent sums and means of speeds.

A plain ``sum`` of doubles depends on the order rows arrive in, so ties between
sums or means (which the range queries report) would depend on partitioning.
Speeds are therefore summed as decimals, exactly, and rounded once to double.

Values are held as ``DECIMAL(30, 18)``: eighteen decimals and magnitudes below 1e12.
Finite values beyond that are added as doubles, so none is lost. NaN and infinities
take no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_TYPE = "decimal(30,18)"


def exact_value(c: Column | str) -> Column:
    """The value as an exact decimal; null when not finite or out of range."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(EXACT_TYPE)


def beyond_exact(c: Column | str) -> Column:
    """The finite values that ``exact_value`` can't hold."""
    c = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(exact_value(c).isNull() & ~F.isnan(c) & (F.abs(c) < float("inf")), c)


def joined_sum(exact: Column, rest: Column) -> Column:
    """The sum as a double, from the sums of exact values and of those beyond them; null if there are none."""
    return F.when(rest.isNull(), exact.cast("double")).otherwise(F.coalesce(exact.cast("double"), F.lit(0.0)) + rest)


def exact_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of the finite values, rounded once; null if none."""
    return joined_sum(F.sum(exact_value(c)), F.sum(beyond_exact(c)))


def exact_mean(c: Column | str) -> Column:
    """Aggregate: exact mean of the finite values, rounded once; null if none.

    The decimal quotient keeps 18 decimals, so rounding it to double matches
    rounding the exact rational mean.
    """
    exact, large = exact_value(c), beyond_exact(c)
    count = F.count(exact) + F.count(large)
    return F.when(F.count(large) == 0, F.try_divide(F.sum(exact), F.count(exact)).cast("double")).otherwise(
        F.try_divide(exact_sum(c), count.cast("double")))


def speed_parts(c: Column | str = "speed") -> list[Column]:
    """Aggregates from which means can be merged later: ``speed_sum``, ``speed_rest`` and ``speed_count``.

    They are the sums of exact values and of those beyond them, and the number of both.
    """
    exact, large = exact_value(c), beyond_exact(c)
    return [F.sum(exact).alias("speed_sum"), F.sum(large).alias("speed_rest"), (F.count(exact) + F.count(large)).alias("speed_count")]


def mean_from_parts(total: Column, rest: Column, count: Column) -> Column:
    """Mean from sums and a count kept separately (e.g. in state); null without finite values.

    The total has the type of a sum of exact values, so the quotient keeps 18 decimals.
    """
    exact = F.try_divide(total.try_cast("decimal(38,18)"), count).cast("double")
    return F.when(rest.isNull(), exact).otherwise(F.try_divide(joined_sum(total, rest), count.cast("double")))


def merged_mean() -> Column:
    """Aggregate: the mean over several rows of ``speed_parts``."""
    return mean_from_parts(F.sum("speed_sum"), F.sum("speed_rest"), F.sum("speed_count"))
