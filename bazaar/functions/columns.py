"""Column expressions shared by the cleaning, fact and mart jobs.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Order statuses that do not count as sales ("live" means any other non-null status).
DEAD_STATUSES = ("canceled", "unavailable")

# Accepted values of the normalised enumerations.
ORDER_STATUSES = (
    "delivered", "shipped", "canceled", "unavailable",
    "invoiced", "processing", "created", "approved",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
CUSTOMER_SEGMENTS = ("gold", "silver", "repeat", "lapsed", "standard")

EARTH_RADIUS_KM = 6371.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zip5(c: str | Column) -> Column:
    """Zip prefix left-padded with zeros to five characters; longer text keeps its first five."""
    return F.lpad(col(c), 5, "0")


def trimmed(c: str | Column) -> Column:
    """Strip leading and trailing ASCII spaces only (tabs and no-break spaces stay)."""
    return F.trim(col(c))


def lower_trim(c: str | Column) -> Column:
    return F.lower(trimmed(c))


def upper_trim(c: str | Column) -> Column:
    return F.upper(trimmed(c))


def money(c: str | Column) -> Column:
    """Exact two-place money; a value that does not parse, or has a third decimal, fails the job."""
    exact = col(c).cast("decimal(38,18)")
    rounded = exact.cast(MONEY)
    wrong = F.raise_error(F.concat(F.lit("amount with more than two decimals: "), col(c).cast("string"))).cast(MONEY)
    return F.when(exact != rounded, wrong).otherwise(rounded)


def ts(c: str | Column) -> Column:
    """Zone-less timestamp from ``yyyy-MM-dd HH:mm:ss`` text."""
    return col(c).cast("timestamp_ntz")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Calendar days from ``start`` to ``end`` (midnights crossed); negative allowed, null-safe."""
    return F.datediff(col(end).cast("date"), col(start).cast("date"))


def elapsed_days(start: str | Column, end: str | Column) -> Column:
    """Days from ``start`` to ``end`` with their fraction, by the clock and free of time zones."""
    clock = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return days_between(start, end) + (clock(col(end)) - clock(col(start))) / 86_400


def month_start(c: str | Column) -> Column:
    return F.trunc(col(c).cast("date"), "month")


def is_live(status: str | Column = "order_status") -> Column:
    """A sale counts unless its status is null, canceled or unavailable."""
    s = col(status)
    return s.isNotNull() & ~s.isin(*DEAD_STATUSES)


def is_delivered(status: str | Column = "order_status") -> Column:
    return col(status) == F.lit("delivered")


def is_completed(status: str | Column = "order_status",
                 delivered_at: str | Column = "delivered_to_customer_at") -> Column:
    """Delivered with a customer delivery timestamp."""
    return is_delivered(status) & col(delivered_at).isNotNull()


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values as a double: exact sum first, then one division.

    Used for money so the mean does not depend on partitioning; null when no value.
    """
    c = col(c)
    return F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double"))


def mean(c: str | Column) -> Column:
    """Mean of non-null values as a double (null when there are none)."""
    return F.avg(col(c).cast("double"))


def share_true(c: str | Column) -> Column:
    """Rows where ``c`` is true over all rows, as a double."""
    return F.try_divide(F.count_if(col(c)).cast("double"), F.count(F.lit(1)).cast("double"))


def money_sum(c: str | Column) -> Column:
    return F.sum(col(c)).cast(MONEY)


def haversine_km(lat1: str | Column, lng1: str | Column,
                 lat2: str | Column, lng2: str | Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, by the haversine formula."""
    p1, p2 = F.radians(col(lat1)), F.radians(col(lat2))
    dp = p2 - p1
    dl = F.radians(col(lng2)) - F.radians(col(lng1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
