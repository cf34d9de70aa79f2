"""JSON as the standard has it, where Spark's own functions are lenient."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A string with its quotes: no raw control characters, and every quote inside escaped.
_STRING = r'"[^"\\\x00-\x1F]*+(?:\\.[^"\\\x00-\x1F]*+)*+"'


def is_one_value(text: Column) -> Column:
    """Whether a text is a single JSON value without anything behind it; false for null.

    Spark's functions stop at the first value's end and accept single quotes
    and raw tabs. As the only element of an array, a value can't be followed by
    anything; and without its strings, no quote may be left.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(alone & ~F.regexp_replace(text, _STRING, "").rlike("[\'\"]"), F.lit(False))
