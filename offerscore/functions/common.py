"""Column expression and SQL helpers shared across jobs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat_ws, expr, lit, when


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float) -> str:
    """Format a finite number as an SQL literal that round-trips to exactly the same double."""
    return f"{float(value)!r}D"


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinite values with null."""
    double_sql = f"double({quoted(name)})"
    return expr(f"if(abs({double_sql}) < double('Infinity'), {double_sql}, NULL)")


def ratio_or_zero(numerator: Column, divisor: Column) -> Column:
    """Return the quotient, or 0 when the divisor is 0. Otherwise, a null operand gives null."""
    return when(divisor == 0, 0.0).otherwise(numerator / divisor)


def integer_divide(numerator: Column, divisor: Column | int) -> Column:
    """Perform integer division without losing precision on large operands."""
    return call_function("div", numerator, lit(divisor))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order; empty if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def is_late(event_time_col: str, arrival_time_col: str, hours: int = 24) -> Column:
    """Return whether a record arrived more than ``hours`` after its event time; null if either timestamp is null."""
    return expr(
        f"{quoted(arrival_time_col)} - {quoted(event_time_col)} > INTERVAL {int(hours)} HOURS"
    )
