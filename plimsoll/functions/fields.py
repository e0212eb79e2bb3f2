"""Presence and validity checks for message fields."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_remove,
    array_union,
    exists,
    expr,
    isnotnull,
    lit,
    nvl2,
    size,
    sort_array,
    when,
)

from plimsoll.functions.columns import ColumnOrName, as_column, is_true, quoted


def has_keys(*names: str) -> Column:
    """True if the message contains all these keys. A key with a nil value counts as present."""
    conditions = (
        isnotnull(quoted(name)) | is_true(array_contains("nil_keys", name))
        for name in names
    )
    return reduce(and_, conditions) if names else lit(True)


def present_keys(names: Iterable[str]) -> Column:
    """Return an array of the `names` present in the message, in code point order."""
    non_null_keys, nil_keys = _get_non_null_and_nil_keys(names)
    has_nil = exists("nil_keys", isnotnull)
    return when(has_nil, sort_array(array_union(non_null_keys, nil_keys))).otherwise(
        non_null_keys
    )


def nil_fields(names: Iterable[str]) -> Column:
    """Return an array of the `names` present in the message with a nil value, in code point order."""
    non_null_keys, nil_keys = _get_non_null_and_nil_keys(names)
    return when(size("nil_keys") > 0, array_except(nil_keys, non_null_keys)).otherwise(
        array()
    )


def has_valid_position() -> Column:
    """True if `lat` and `lon` are in range; transponders send 91 and 181 for "not available"."""
    return expr("lat >= -90 AND lat <= 90 AND lon >= -180 AND lon <= 180")


def has_valid_speed() -> Column:
    """True if `speed` is in range; 102.3 knots is the sentinel for "not available"."""
    return expr("speed >= 0 AND speed < 102.3")


def has_valid_course() -> Column:
    """True if `course` is in range; 360 degrees is the sentinel for "not available"."""
    return expr("course >= 0 AND course < 360")


def is_stationary() -> Column:
    """True for a valid speed below half a knot."""
    return expr("speed >= 0 AND speed < 0.5")


def is_under_way() -> Column:
    """True for a valid speed of at least one knot."""
    return expr("speed >= 1 AND speed < 102.3")


def is_positive_finite(col: ColumnOrName) -> Column:
    """True for a finite value above zero; transponders send zero for "not available"."""
    col = as_column(col)
    return (col > 0) & (col < math.inf)


def positive_or_null(col: ColumnOrName) -> Column:
    """Return the value if it is positive and finite, otherwise null."""
    col = as_column(col)
    return when(is_positive_finite(col), col)


def finite_or_null(col: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    col = as_column(col)
    return when(F.abs(col) < math.inf, col)


def is_digits(text: ColumnOrName, length: int) -> Column:
    """True if the text is exactly `length` ASCII digits."""
    return as_column(text).rlike(rf"\A[0-9]{{{length}}}\z")


def _get_non_null_and_nil_keys(names: Iterable[str]) -> tuple[Column, Column]:
    """Return two sorted arrays: the `names` with non-null values, and those listed in `nil_keys`."""
    literals = {name: lit(name) for name in sorted(names)}
    blank = lit("")
    names_or_blanks = array(
        *(nvl2(quoted(name), literal, blank) for name, literal in literals.items())
    )
    return array_remove(names_or_blanks, blank), array_intersect(
        array(*literals.values()), "nil_keys"
    )
