"""Column expressions that use only Spark's built-in functions and run inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Return the top-level column with this exact name, escaping any dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` reuses it."""
    return F.transform(F.array(value), func)[0]
