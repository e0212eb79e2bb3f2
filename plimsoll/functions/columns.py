"""Small helpers for working with columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    struct,
)

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def named(**columns: Column) -> list[Column]:
    """Alias each column with its keyword, for use in `select`, `groupBy` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def is_true(condition: Column) -> Column:
    """Treat a null condition as false, so that it can be negated safely."""
    return condition.eqNullSafe(True)


def floor_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers and round down, like Python's `//`. The result is exact for any bigint."""
    dividend = as_column(dividend)
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive `select` expression so that a downstream filter does not re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expression into it. Filters
    on a generator's output are not pushed down.
    """
    return explode(array(expr))


def add_filter_barrier(df: DataFrame, expensive_cols: Sequence[str]) -> DataFrame:
    """Like `with_pushdown_barrier`, but for existing columns, which move to the end of the schema."""
    other_cols = (quoted(name) for name in df.columns if name not in expensive_cols)
    return df.select(*other_cols, inline(array(struct(*map(quoted, expensive_cols)))))


def isolate_codegen(expr: Column) -> Column:
    """Force a large expression into its own generated method without changing its value.

    Whole-stage codegen fuses a stage into one Java method, and the JVM does not JIT-compile methods
    above 8 kB, making them ten times slower. Repeating the expression triggers subexpression
    elimination, which extracts it and evaluates it once.
    """
    return greatest(expr, expr)
