"""Column expressions on text shared by the operators that stay in Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, as a regular expression's class and as plain characters.
BLANK = r"[\x20\x09-\x0D]"
BLANKS = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often the body uses it, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and nothing else; the slow character map runs only on texts with other capitals."""
    return F.when(F.rlike(text, F.lit(r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]")), F.translate(text, _UPPER, _LOWER)).otherwise(F.lower(text))


def trimmed(text: Column) -> Column:
    """Without ASCII white space at both ends."""
    return F.btrim(text, F.lit(BLANKS))
