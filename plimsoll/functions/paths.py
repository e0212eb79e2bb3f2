"""Column expressions for file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring_index

from plimsoll.functions.columns import ColumnOrName, as_column


def format_numbered_path(pattern: str, number: ColumnOrName) -> Column:
    """Replace the single `%s` in the pattern with the unpadded number. Any other `%` is literal."""
    if pattern.count("%s") != 1:
        raise ValueError(f"A file pattern needs exactly one %s: {pattern!r}")
    prefix, suffix = pattern.split("%s")
    return concat(lit(prefix), as_column(number).cast("string"), lit(suffix))


def base_name(path: ColumnOrName) -> Column:
    """Return the last component of a path."""
    return substring_index(path, "/", -1)
