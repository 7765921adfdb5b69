"""Row-level event predicates. Strings are compared exactly, without trimming or case folding."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Match rows where all the given columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def is_non_empty(column: str) -> Column:
    """Match rows where the column is neither null nor empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def is_view() -> Column:
    return F.col("behavior") == "pv"


def is_cart() -> Column:
    return F.col("behavior") == "cart"


def is_favourite() -> Column:
    return F.col("behavior") == "fav"


def is_purchase() -> Column:
    """Match any behavior containing ``buy``, including ``rebuy`` and ``buy_now``."""
    return F.col("behavior").contains("buy")


def is_promotion() -> Column:
    """Match every app event except uninstalls, including events with a null behavior."""
    return ~F.col("behavior").eqNullSafe("UNINSTALL")


def is_failure() -> Column:
    """Match failed logins. Null-safe: a null event type evaluates to false."""
    return F.col("event_type").eqNullSafe("fail")


def is_success() -> Column:
    return F.col("event_type") == "success"


def is_create() -> Column:
    return F.col("event_type") == "create"


def is_pay() -> Column:
    return F.col("event_type") == "pay"
