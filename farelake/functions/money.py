"""Price statistics computed from exact sums, so results are independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt, try_divide

MONEY_TYPE = "decimal(10,2)"
MONEY_TOTAL_TYPE = "decimal(20,2)"
_WIDE_INTEGER_TYPE = "decimal(38,0)"


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded once to cents, half away from zero."""
    return try_divide(total.cast(MONEY_TOTAL_TYPE), count).cast(MONEY_TYPE)


def mean_price(price: Column | str = "price_usd") -> Column:
    """Aggregate prices to their mean, rounded once to cents.

    ``avg`` first rounds a decimal mean to six places, which would turn 1.00499975 into 1.01.
    """
    return rounded_mean(F.sum(price), F.count(price))


def cents(price: Column) -> Column:
    """Convert a price to integer cents."""
    return (price * 100).cast("bigint")


def exact_sum(x: Column, y: Column | None = None) -> Column:
    """Sum the integers ``x``, or the products ``x * y``, across rows with 38 digits of precision."""
    term = x if y is None else x.cast("decimal(18,0)") * y.cast("decimal(18,0)")
    return F.sum(term.cast(_WIDE_INTEGER_TYPE))


def co_moment(n: Column, sum_x: Column, sum_y: Column, sum_xy: Column) -> Column:
    """Compute ``n * sum_xy - sum_x * sum_y`` as a double from exact integer sums.

    Both variables are first centred on integers near their means, using exact arithmetic. This keeps
    the products within 38 digits and avoids catastrophic cancellation, so constant input gives exactly 0.
    """
    centre_x, centre_y = ((total / n).cast("decimal(18,0)") for total in (sum_x, sum_y))
    residual_x = sum_x - centre_x * n
    residual_y = sum_y - centre_y * n
    centred_sum_xy = sum_xy - centre_x * sum_y - centre_y * residual_x
    return n * centred_sum_xy.cast("double") - residual_x.cast(
        "double"
    ) * residual_y.cast("double")


def sample_stddev(n: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation from exact integer sums. Returns null for a single value."""
    denominator = n.cast("double") * (n - 1)
    return sqrt(try_divide(co_moment(n, total, total, sum_squares), denominator))
