"""Typed reads of JSON fields that may hold bare or quoted values.

Messages are parsed once into a VARIANT (``try_parse_json``).  Each leaf is read back as text and
cast with ``try_cast``, so ``9.5`` and ``"9.5"`` give the same number and bad text gives null rather
than failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(col: Column | str) -> Column:
    """VARIANT of a JSON text, null when the text is not valid JSON."""
    return F.try_parse_json(col)


def parse_object(col: Column | str) -> Column:
    """VARIANT of a text that is one whole JSON object, else null.

    The parser stops after the first value and ignores what follows.  So the text is parsed as the only
    element of an array and as the only field of an object: nothing after it fits into both.
    """
    text = F.col(col) if isinstance(col, str) else col
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    doc = F.try_variant_get(named, "$.value", "variant")
    alone = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    return F.when(alone & is_object(doc), doc)


# An element of a JSON array as it is written; brackets may be nested four deep.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NESTED = r"(?!)"
for _ in range(4):
    _NESTED = rf'[\[{{](?:[^\[\]{{}}"]++|{_STRING}|{_NESTED})*+[\]}}]'
ELEMENT = rf'\G\s*({_STRING}|{_NESTED}|[^\[\]{{}}",\s]++)\s*(?:,|$)'


def element_texts(array_text: Column, doc: Column) -> Column:
    """The texts of an array's elements just as written; ``doc`` is the parsed array.

    Deeper nested elements than the pattern knows come back as the parser prints them.
    """
    inner = F.regexp_extract(array_text, r"(?s)^\s*\[(.*)\]\s*$", 1)
    written = F.regexp_extract_all(inner, F.lit(ELEMENT), F.lit(1))
    return F.when(F.size(written) == F.size(doc), written).otherwise(F.transform(doc, lambda x: F.to_json(x)))


def as_array(doc: Column) -> Column:
    """``array<variant>`` when the document is a JSON array, else null."""
    return F.try_variant_get(doc, "$", "array<variant>")


def is_object(doc: Column) -> Column:
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def field(doc: Column, *names: str) -> Column:
    """The first of ``names`` present in the object (present includes an explicit JSON null)."""
    out = None
    for name in reversed(names):
        value = F.try_variant_get(doc, f"$.{name}", "variant")
        out = value if out is None else F.when(value.isNotNull(), value).otherwise(out)
    return out


def text(value: Column) -> Column:
    """Leaf as text; null when absent or JSON null. Objects and arrays come back as JSON text."""
    return F.try_variant_get(value, "$", "string")


def is_string(value: Column) -> Column:
    return F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(False))


def finite_double(txt: Column) -> Column:
    """Double of the text when it is a finite number, else null (NaN and infinities are rejected)."""
    num = txt.try_cast("double")
    return F.when(num.isNotNull() & ~F.isnan(num) & (F.abs(num) != F.lit(float("inf"))), num)


def integer(txt: Column, dtype: str = "bigint") -> Column:
    """Integer of the text, null when it is not an integer of that width."""
    return txt.try_cast(dtype)


def keep_if(predicate: Column, ts: str = "ts") -> Column:
    """``predicate`` tied to the event-time column.

    In a stream the optimizer pushes filters that do not mention the event-time column below the
    watermark, so records they drop would no longer move event time; this form stays in place.
    Rows without a time are dropped.
    """
    return F.when(F.col(ts).isNotNull(), predicate).otherwise(F.lit(False))
