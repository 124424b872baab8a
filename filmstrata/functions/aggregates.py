"""Aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, nullifzero, signum, when


def row_count(name: str) -> Column:
    """Count the rows in a group and alias the result as `name`."""
    return F.count(lit(1)).alias(name)


def rounded_mean(column: Column) -> Column:
    """Average the non-null values at six decimal places, rounding the result half up to two.

    A floating-point mean on a rounding boundary depends on summation order. Decimal sums and
    integer division make the result deterministic regardless of partitioning. This covers the
    full bigint range; only groups containing a non-finite double or a magnitude of 10^19 or more
    fall back to floating point.
    """
    decimal_col = column.try_cast("decimal(25, 6)")
    total, count = F.sum(decimal_col), F.count(column)
    dividend = F.abs(total) * 200 + count
    divisor = nullifzero(count) * 2
    hundredths = (dividend - dividend % divisor) / divisor
    exact_mean = (signum(total).cast("int") * hundredths / 100).cast("double")
    return when(F.count(decimal_col) == count, exact_mean).otherwise(
        F.round(avg(column), 2)
    )
