"""Find credentials in texts by fixed patterns and by what literals are assigned to."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Kinds of span, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")
NAMED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
NAMED_HINTS = ("passw", "secret", "token", "api")

# Words of a name that say its value is to be kept secret, and how surely.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "token": 0.9, "credential": 0.9,
    "credentials": 0.9, "apikey": 1.0, "privatekey": 1.0, "accesskey": 0.9, "auth": 0.7, "key": 0.6,
}
# One of these is in every text with such a name, once all that can separate a name's words is taken out.
SEPARATORS = re.compile(r"[^A-Za-z0-9]+")
HINTS = ("passw", "passphr", "pwd", "secret", "token", "credential", "auth", "key")
PLACEHOLDER = re.compile(r"example|changeme|placeholder|your|dummy", re.IGNORECASE)
OVERLAP = len("placeholder") - 1

# Taken once for each run of name characters, however long, from its first letter on.
NAME = r"[A-Za-z_][\w.-]*+"
LEAD = r"(?<![\w.-])(?:(?![A-Za-z_])[\w.-])*+"
PART = r""""[^"\n]*"|'[^'\n]*'|[^\s"'+,;(){}\[\]]+"""
PAIR = re.compile(rf"""{LEAD}(?P<name>{NAME})["']?[ \t]*(?::=|=>|=|:)[ \t]*(?P<value>(?:{PART})(?:[ \t]*\+[ \t]*(?:{PART}))*)""")
PARTS = re.compile(PART)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")

Span = tuple[str, int, int]


def name_score(name: str) -> float:
    """How surely a name, in camel case or with separators, holds a secret."""
    words = [word.lower() for word in WORDS.findall(name)]
    pairs = [a + b for a, b in zip(words, words[1:], strict=False)]
    return max((SENSITIVE.get(word, 0.0) for word in [*words, *pairs]), default=0.0)


class Value:
    """What a name stands for: a literal at its place, or several values joined.

    A value's characters are counted once, from the counts of what it joins.  So a secret that is
    built piece by piece takes time in line with the number of its pieces.
    """

    __slots__ = ("counts", "head", "literal", "parts", "placeholder", "start", "tail")

    def __init__(self, literal: str = "", start: int = 0, parts: tuple[Value, ...] = ()):
        self.literal, self.start, self.parts, self.counts = literal, start, parts, None

    def count(self) -> None:
        todo = [self]
        while todo:
            value = todo[-1]
            missing = [part for part in value.parts if part.counts is None]
            if missing:
                todo += missing
                continue
            todo.pop()
            if value.counts is None:
                value.join()

    def join(self) -> None:
        """Counts, both ends and whether there is a placeholder's word, also one across the parts."""
        text = self.literal
        self.counts, self.placeholder = Counter(text), bool(PLACEHOLDER.search(text))
        self.head, self.tail = text[:OVERLAP], text[-OVERLAP:]
        for part in self.parts:
            self.counts.update(part.counts)
            self.placeholder |= part.placeholder or bool(PLACEHOLDER.search(self.tail + part.head))
            self.head, self.tail = (self.head + part.head)[:OVERLAP], (self.tail + part.tail)[-OVERLAP:]

    def score(self) -> float:
        """How much it looks drawn at random: 0 for words and placeholders, near 1 for long mixed ones."""
        self.count()
        size = self.counts.total()
        if size < 8 or self.placeholder or self.head[0] in "<{$%" or len({x.lower() for x in self.counts}) == 1:
            return 0.0
        if not any(x.isdecimal() for x in self.counts) or any(x.isspace() for x in self.counts):
            return 0.0
        return min(1.0, -sum(k / size * math.log2(k / size) for k in self.counts.values() if k / size) / 3.5)

    def places(self) -> Iterator[tuple[int, int]]:
        """Where its literals begin and end, without those of values that were asked before."""
        todo = [self]
        while todo:
            value = todo.pop()
            if value.literal:
                yield value.start, value.start + len(value.literal)
            todo += value.parts
            value.parts = ()


def assigned_secrets(text: str, least: float = 0.5) -> list[Span]:
    """Places of literals that reach a sensitively named target.

    The text is read as source or configuration: pairs of a name and a value, where a value is a
    literal, another name, or several joined by ``+``.  A name stands for the literals last assigned
    to it, so a secret that takes a detour over harmless names is found where it is written.
    """
    known: dict[str, Value] = {}
    found = set()
    for pair in PAIR.finditer(text):
        parts = []
        for part in PARTS.finditer(text, pair.start("value"), pair.end("value")):
            value, start = part[0], part.start()
            if value[0] in "\"'":
                parts.append(Value(value[1:-1], start + 1))
            else:
                parts.append(known.get(value) or Value(value, start))
        whole = known[pair["name"]] = parts[0] if len(parts) == 1 else Value(parts=tuple(parts))
        sure = name_score(pair["name"])
        if sure and sure * whole.score() >= least:
            found |= {("literal", *place) for place in whole.places()}
    return sorted(found, key=lambda span: span[1])


def is_covered(start: int, end: int, spans: list[tuple[int, int]]) -> bool:
    """Whether the sorted spans together cover everything from ``start`` to ``end``."""
    for a, b in spans:
        if a > start or start >= end:
            break
        start = max(start, b)
    return start >= end


def text_secrets(text: str) -> list[Span]:
    """All spans ``(kind, start, end)`` in code points, by start and then by kind.

    A literal's span is left out where spans of patterns cover all of it.
    """
    low = text.lower()
    spans = []
    if any(hint in low for hint in NAMED_HINTS):
        spans += [("assign", *x.span()) for x in NAMED.finditer(text) if len(x[1]) >= 8]
    if "AKIA" in text:
        spans += [("access", *x.span()) for x in ACCESS.finditer(text)]
    spans += [("hex", *x.span()) for x in HEX.finditer(text)]
    joined = SEPARATORS.sub("", text).lower() if "=" in text or ":" in text else ""
    if any(hint in joined for hint in HINTS):
        patterns = sorted((start, end) for _, start, end in spans)
        spans += [x for x in assigned_secrets(text) if not is_covered(x[1], x[2], patterns)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def redact(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with a mark in place of each secret; overlapping spans get one mark."""
    if text is None:
        return None
    kept, at = [], 0
    for _, start, end in text_secrets(text):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def find_secrets(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns and the ``spans`` (``kind``, ``start``, ``end``) of secrets in each whole ``text``.

    A null text counts as empty and has none.  Repeated rows are searched each for itself.
    """
    found = StructType.fromDDL("spans array<struct<kind:string,start:int,end:int>>")
    schema = StructType([*docs.select(*keep).schema.fields, *found.fields])
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_secrets(text or "") for text in batch.column(len(keep)).to_pylist()]
            places = pa.array([[dict(zip(("kind", "start", "end"), x, strict=True)) for x in row] for row in rows], spans)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], places], names=schema.names)

    return docs.select(*keep, F.col("text").alias("text_to_search")).mapInArrow(search, schema)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all other columns stay."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(map(redact, batch.column(at).to_pylist()), batch.schema.types[at]))

    return docs.mapInArrow(clean, docs.schema)
