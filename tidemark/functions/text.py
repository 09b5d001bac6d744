"""Text helpers: space splitting, code suffixes and two-decimal formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_spaces(line: Column) -> Column:
    """Tokens of a line split at every single space, as a JVM ``String.split(" ")`` does.

    Leading and inner empty tokens are kept and trailing ones dropped: ``"a  b "`` gives
    ``[a, "", b]``, ``" a"`` gives ``["", a]``, an empty line gives ``[""]`` and a line of spaces
    gives ``[]``.
    """
    trimmed = F.rtrim(line)
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def drop_empty_tokens(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def short_code(code: Column) -> Column:
    """Stock code without its exchange suffix: the text before the last dot (``A.B.C`` -> ``A.B``)."""
    return F.regexp_extract(code, r"^(.*)\.[^.]*$", 1)


def two_decimals(num: Column) -> Column:
    """Number printed with exactly two decimals, rounded half up; -0 prints 0.00; null prints ''."""
    return F.coalesce(num.try_cast("decimal(18,2)").cast("string"), F.lit(""))


def round_half_up_2(num: Column) -> Column:
    return num.try_cast("decimal(18,2)")
