"""Parse numbers from text and check that narrowing casts are lossless."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, IntegralType, LongType, ShortType

# Stricter than Spark's cast, which also accepts '5d', '0x1p3', 'inf' and 'NaN'.
_DECIMAL_NOTATION = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"

_INTEGER_BITS = {ByteType(): 8, ShortType(): 16, IntegerType(): 32, LongType(): 64}


def parse_number(text: Column) -> Column:
    """Parse decimal ``text`` as a finite double, returning null on failure. Surrounding whitespace is ignored."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_NOTATION) & is_finite(value), value)


def is_finite(value: Column) -> Column:
    """Check whether ``value`` is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def integer_cast_error(value: Column, target_type: IntegralType) -> Column:
    """Return 'out_of_range' or 'fraction' if ``value`` cannot be cast losslessly to ``target_type``, else null."""
    max_value = 2 ** (_INTEGER_BITS[target_type] - 1) - 1
    return F.when(~value.between(-max_value - 1, max_value), "out_of_range").when(
        value % 1 != 0, "fraction"
    )
