"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first, last) -> Column:
    """First name, one space, last name, as stored; a NULL part is skipped."""
    return F.concat_ws("", col(first), F.lit(" "), col(last))


def line_amount(quantity="quantity", price="list_price", discount="discount") -> Column:
    """Exact line amount quantity * price * (1 - discount), as decimal(27,4)."""
    return col(quantity) * col(price) * (F.lit(1) - col(discount))


def line_revenue(quantity="quantity", price="list_price", discount="discount") -> Column:
    """Line revenue rounded to cents, halves away from zero: decimal(26,2)."""
    return F.round(line_amount(quantity, price, discount), 2)


def round_cents(total: Column) -> Column:
    """Round an exact sum once to cents and widen it to decimal(38,2)."""
    return F.round(total, 2).cast("decimal(38,2)")


def money_sum(c) -> Column:
    """Exact decimal sum of a money column as decimal(38,2)."""
    return F.sum(col(c)).cast("decimal(38,2)")


def exact_mean(c, scale: int = 0) -> Column:
    """Mean of a column with ``scale`` decimal places as one double division.

    The sum is taken exactly as an integer count of the smallest unit, so the
    result is the exact ratio rounded once to double: equal ratios give equal
    doubles whatever the partitioning or order of rows.
    """
    unit = 10 ** scale
    units = F.sum((col(c) * F.lit(unit)).cast("bigint")) if scale else F.sum(col(c).cast("bigint"))
    return F.try_divide(units.cast("double"), (F.count(col(c)) * F.lit(unit)).cast("double"))


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text as a date; text that does not parse becomes NULL."""
    return F.try_to_date(col(c), fmt)


def day_of_week(c) -> Column:
    """Day of week with Monday 0 to Sunday 6."""
    return F.weekday(col(c))


def calendar_columns(date="order_date") -> dict[str, Column]:
    """Month, quarter, day of week (Monday 0) and year of a date column."""
    d = col(date)
    return {
        "month": F.month(d),
        "quarter": F.quarter(d),
        "day_of_week": F.weekday(d),
        "year": F.year(d),
    }


def days_since(snapshot, date) -> Column:
    """Whole days from ``date`` to ``snapshot``."""
    return F.datediff(col(snapshot), col(date))


def mode_or(c, default) -> Column:
    """Most frequent non-null value, ties to the smallest, else ``default``."""
    return F.coalesce(F.mode(col(c), True), F.lit(default))


def risk_band(p) -> Column:
    """Right-closed churn-risk bands: (0, .33] Low, (.33, .66] Medium, (.66, 1] High.

    Probability 0 (and anything outside (0, 1]) gets no band.
    """
    p = col(p)
    return (F.when((p > 0.66) & (p <= 1.0), F.lit("High"))
            .when((p > 0.33) & (p <= 0.66), F.lit("Medium"))
            .when((p > 0.0) & (p <= 0.33), F.lit("Low")))
