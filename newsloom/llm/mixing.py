"""Mixing sources to target weights by hash thresholds.

Each source gets a word budget. Which documents fill it is decided by a hash
of the document, not by sorting: words are summed by source and leading hash
bits, the bucket in which a budget ends is found, and only that bucket is
split further. A document is taken if its hash lies under its source's
threshold, so a larger budget always takes all that a smaller one takes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.operators.rows import dense_positions
from newsloom.session import checkpoint_root

WEIGHTS = (1, 2, 3)
# No document is repeated more often than this.
MOST_REPEATS = 3
# Each of the three histograms splits a bucket by so many further hash bits.
LEVEL_BITS, LEVELS = 12, 3
# A table of sources up to this size is sent to every executor instead of shuffling the documents.
BROADCAST_BYTES = 16 << 20

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The number of words between ASCII white space; null: 0."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _source_key(source: Column) -> Column:
    # Null is a source of its own.
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _place(docs: DataFrame) -> Column:
    """The leading hash bits of a document, as a number from 0."""
    return F.shiftrightunsigned(F.xxhash64(docs["doc_id"], docs["text"]), 64 - LEVEL_BITS * LEVELS)


def _with_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join ``sources`` on ``source_key``; broadcast only if it was measured to be small."""
    n, chars = sources.agg(F.count(F.lit(1)), F.sum(F.octet_length("source_key"))).first()
    return rows.join(F.broadcast(sources) if n * 64 + (chars or 0) <= BROADCAST_BYTES else sources, "source_key")


def targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """Share the sum of all ``source_size`` by weight, none above ``most`` times its own size.

    ``sources`` has a row per source with ``source_key``, ``source`` and
    ``source_size``. In the order of their names, null last, sources get the
    weights in turn. What a source can't take is shared among the others by
    weight again, until none is above its limit.
    """
    ordered = dense_positions(sources.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"], "rank")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("rank") % len(weights) + 1).cast("int"))
    weighted = ordered.select(
        "source_key", "source_size", turn.alias("weight"), (F.col("source_size") * most).cast("double").alias("limit")
    ).checkpoint()
    share, full = 0.0, -1
    while True:
        # Sources whose share would be above their limit take the limit; their number only grows.
        over = F.col("weight") * share > F.col("limit")
        now, size, limits, rest = weighted.agg(
            F.count_if(over), F.sum("source_size"), F.sum(F.when(over, F.col("limit")).otherwise(0.0)),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))),
        ).first()
        if now == full or not rest:
            break
        share, full = (size - limits) / rest, now
    return weighted.select("source_key", "source_size", F.least(F.col("weight") * share, "limit").alias("target"))


def thresholds(placed: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, how often all its documents are taken, and the hash under which they are taken once more.

    ``placed`` has ``source_key``, ``size`` and ``place`` per document.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    # ``budget``: what is left to fill from the bucket that begins at ``bucket``.
    open_ = targets.select(
        "*", whole.alias("repeats"), (F.col("target") - whole * F.col("source_size")).alias("budget"),
        F.lit(0).cast("long").alias("bucket"),
    )
    for level in range(LEVELS):
        rest = LEVEL_BITS * (LEVELS - level - 1)
        parent = F.shiftright("place", rest + LEVEL_BITS)
        within = placed if level == 0 else _with_sources(
            placed, open_.select("source_key", F.col("bucket").alias("_open"))
        ).where(parent == F.col("_open"))
        sums = within.groupBy("source_key", F.shiftright("place", rest).alias("part")).agg(F.sum("size").alias("words"))
        # At most 2 ** LEVEL_BITS rows of a source.
        so_far = F.sum("words").over(Window.partitionBy("source_key").orderBy("part"))
        filled = sums.select("source_key", "part", "words", so_far.alias("after"))
        joined = filled.join(open_.select("source_key", "budget"), "source_key")
        # The first bucket with which the words reach the budget; if none does, the end of the last one.
        reaches = joined.where(F.col("after") >= F.col("budget"))
        first = reaches.groupBy("source_key").agg(F.min_by(F.struct("part", "words", "after"), "part").alias("at"))
        open_ = open_.join(first, "source_key", "left").select(
            "source_key", "source_size", "target", "repeats",
            F.coalesce(F.col("budget") - F.col("at.after") + F.col("at.words"), "budget").alias("budget"),
            F.coalesce(F.col("at.part"), (F.col("bucket") + 1) * 2**LEVEL_BITS - 1).alias("bucket"),
            F.col("at.words").alias("words"),
        ).checkpoint()
    # The last bucket is taken if that comes nearer to the budget than leaving it.
    take = F.coalesce(F.col("words"), F.lit(0)) < 2 * F.col("budget")
    return open_.select(
        "source_key", "source_size", "target", "repeats", (F.col("bucket") + take.cast("long")).alias("threshold")
    )


def plan(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and places, without texts, and the sources' budgets and thresholds."""
    checkpoint_root(docs.sparkSession)
    placed = docs.select(
        "doc_id", "source", _source_key(F.col("source")).alias("source_key"), words(F.col("text")).alias("size"),
        _place(docs).alias("place"),
    ).checkpoint()
    sources = placed.groupBy("source_key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    return placed, thresholds(placed, targets(sources, weights, most))


def _times() -> Column:
    return F.col("repeats") + (F.col("place") < F.col("threshold")).cast("long")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """How often each document is taken: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``, ``times``.

    ``size`` counts words, ``taken`` the words taken with repeats. ``docs``
    needs ``doc_id``, ``source`` and ``text``; other columns are ignored. A null
    source is a source, a null text has no words, rows that repeat id and text
    are taken alike, and an empty table gives an empty result. The same rows
    give the same mix in any order and partitioning.
    """
    placed, sources = plan(docs, weights, most)
    return _with_sources(placed, sources).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * _times()).alias("taken"),
        _times().alias("times"),
    )


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_REPEATS) -> DataFrame:
    """The mixed documents themselves: every row of ``docs`` as often as it is taken."""
    sources = plan(docs, weights, most)[1].select("source_key", "repeats", "threshold")
    keyed = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), _source_key(docs["source"]).alias("source_key"),
        _place(docs).alias("place"),
    )
    taken = _with_sources(keyed, sources).where(_times() > 0)
    return taken.select("doc", F.explode(F.sequence(F.lit(1), _times().cast("int")))).select("doc.*")
