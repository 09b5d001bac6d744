"""Fingerprint documents by the chains of content words that follow common words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.quality import let

# Anchors: all words of at most three letters, and these longer common words of English, German, French and Spanish.
COMMON = (
    "that this with from have were been they their which would there will what when your "
    "eine einen einer nicht sich auch dass oder aber sind wird werden haben nach "
    "dans pour avec sont elle cette mais nous vous plus comme "
    "para como pero esta este entre cuando sobre todo"
).split()
BETWEEN = " \t\n\x0b\f\r.,;:!?\"'()[]{}<>|*#$%&/\\=+-\x01"
MARK = "\x01"
MOST_RANGES = 100_000
PIECES = 64
# One in so many different words starts a signature wherever it stands.
STARTERS = 4


def signatures(text: Column) -> Column:
    """Sorted different signatures of a text, as 32-bit numbers; at least one for every text.

    A signature is the chain of five words from the first content word after an anchor on, in which
    all anchors count as the same word.  The beginning of the text counts as an anchor.  Content words
    whose hash falls in a fixed class start a chain, too, so that lists, tables and other texts
    without common words have signatures all along.  A text without content words has one signature
    for all of it.
    """
    plain = F.concat(F.lit(" "), F.translate(F.lower(text), BETWEEN, " " * len(BETWEEN)), F.lit(" "))
    anchor = rf" (?:\p{{L}}{{1,3}}|{'|'.join(COMMON)})(?= )"
    marked = F.concat(F.lit(MARK), F.regexp_replace(plain, anchor, f" {MARK}"))

    def chain(words: Column, word: Column, i: Column) -> Column:
        starts = (i > 0) & (word != MARK) & ((F.get(words, i - 1) == MARK) | (F.pmod(F.hash(word), F.lit(STARTERS)) == 0))
        return F.when(starts, F.hash(word, *[F.get(words, i + k) for k in range(1, 5)]))

    chains = lambda words: F.array_distinct(F.array_compact(F.transform(words, lambda word, i: chain(words, word, i))))
    found = let(F.array_remove(F.split(marked, " "), ""), chains)
    return let(F.sort_array(found), lambda s: F.when(F.size(s) > 0, s).otherwise(F.array(F.hash(plain))))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 where it is under ``least``.

    It can't exceed the smaller size over the larger, so sets of too different sizes are not compared.
    """
    bound = F.least(F.size(a), F.size(b)) / F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    found = shared / (F.size(a) + F.size(b) - shared)
    return F.when((bound >= least) & (found >= least), found).otherwise(0.0)


def as_text(signatures: Column) -> Column:
    """The fingerprint as text: the signatures in order."""
    return F.array_join(signatures.cast("array<string>"), " ")


def id_range(docs: DataFrame, per_range: int) -> Column:
    """A number for each ``doc_id`` that never falls as ids rise, shared by about ``per_range`` documents.

    Quantiles cut the ids into pieces with about as many documents each, and each piece is cut into parts of
    equal width.  So ids may lie anywhere, far outliers too.  Widths are floating-point numbers, in which the
    distance of two ids can't overflow.
    """
    shares = [i / PIECES for i in range(PIECES + 1)]
    found, count = docs.agg(F.percentile_approx("doc_id", shares), F.count("*")).first()
    limits = sorted(set(found or [0]))
    parts = max(1, min(MOST_RANGES, count // per_range) // len(limits))
    widths = [float(max(high - low, 1)) / parts for low, high in zip(limits, [*limits[1:], limits[-1] + 1], strict=True)]
    doc_id, piece = F.col("doc_id"), F.greatest(F.size(F.filter(F.lit(limits), lambda limit: limit <= F.col("doc_id"))), F.lit(1))
    low, width = F.element_at(F.lit(limits), piece), F.element_at(F.lit(widths), piece)
    part = F.floor((doc_id.cast("double") - low.cast("double")) / width)
    return F.coalesce(piece * parts + F.greatest(F.least(part, F.lit(parts - 1)), F.lit(0)), F.lit(-1))


def with_next(docs: DataFrame, columns: tuple[str, ...], per_range: int = 1000) -> DataFrame:
    """Add ``next``, a struct of the ``columns`` of the document after this one in descending ``doc_id``.

    The first document follows the last.  The ids are cut into ranges of about ``per_range`` documents.
    Each range also gets a copy of the first document of the range below it, so that it has all it needs.
    """
    ranged = docs.withColumn("range", F.when(F.col("doc_id").isNull(), -1).otherwise(id_range(docs, per_range)))
    down = W.orderBy(F.desc("range"))
    heads = ranged.groupBy("range").agg(F.max("doc_id").alias("head"), F.count("*").alias("docs"))
    top = F.first("head").over(down.rowsBetween(W.unboundedPreceding, W.unboundedFollowing))
    last = F.row_number().over(W.orderBy("range")) == 1
    wanted = heads.select("range", F.when(last, top).otherwise(F.lead("head").over(down)).alias("wanted"))
    guests = docs.join(F.broadcast(wanted), F.col("doc_id").eqNullSafe(F.col("wanted"))).drop("wanted")
    both = ranged.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    order = W.partitionBy("range").orderBy("guest", F.desc("doc_id"), F.xxhash64(*columns))
    return both.withColumn("next", F.lead(F.struct(*columns)).over(order)).filter("not guest").drop("range", "guest")


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How far fingerprints follow an edit: each text against an edited form of it and the next text.

    The edited text has its last half, rounded down, replaced by as many of the first code points
    of the next document in descending ``doc_id``, or all if that has fewer.  Returns ``doc_id``,
    ``n_chars``, ``edited`` (the text), ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    A null text counts as empty.  Documents without an id stand last.  Repeated rows follow each other.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(texts.withColumn("signs", signatures(F.col("text"))), ("text", "signs"))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.char_length("text") - half), F.substr("next.text", F.lit(1), half))
    return (
        paired.withColumn("edited", edited)
        .withColumn("edited_signs", signatures(F.col("edited")))
        .select(
            "doc_id",
            F.char_length("text").cast("long").alias("n_chars"),
            "edited",
            as_text(F.col("signs")).alias("fingerprint"),
            as_text(F.col("edited_signs")).alias("edited_fingerprint"),
            likeness(F.col("signs"), F.col("edited_signs")).alias("near_edited"),
            likeness(F.col("signs"), F.col("next.signs")).alias("near_next"),
        )
    )
