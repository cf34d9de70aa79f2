"""Quality rules that judge documents by the company they keep on their host.

Each document is measured against a few rules. The share of a host's documents
that break one tells more than a single document does, but little on a host
with few documents. Such shares are therefore drawn towards the overall share,
as far as the spread between hosts suggests (an empirical beta prior). Hosts
whose share stays high are rejected with all their documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.operators.rows import fits_broadcast
from newsloom.session import checkpoint_root

SPACE, WORD, SYMBOL = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]+", r"[#*$%&|<>]"
# Words in a window that counts as a repeat.
REPEATED = 3

# Base rules: a document that breaks one is dropped whatever its host.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
# Further rules count for the host only: symbols per word, and repeated lines per line with words.
MOST_SYMBOLS, MOST_REPEATED_LINES = 0.1, 0.3
# A host is rejected if more than this share of its documents breaks a rule.
MOST_FAILED = 0.5


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of ``REPEATED`` words that occurs more than once; windows are told apart by 64-bit hashes."""
    window = lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, REPEATED)])
    windows = F.slice(F.transform(words, window), F.lit(1), F.greatest(F.size(words) - REPEATED + 1, F.lit(0)))

    def covered(places: Column) -> Column:
        # Up to the next window's first word.
        own = lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(REPEATED)), F.lit(REPEATED))
        return F.aggregate(F.transform(places, own), F.lit(0), lambda total, n: total + n)

    def places(hashes: Column) -> Column:
        def repeats(ordered: Column) -> Column:
            same = lambda w, i: (w["hash"] == F.get(ordered, i + 1)["hash"]) | (i > 0) & (
                w["hash"] == F.get(ordered, i - 1)["hash"])
            return F.sort_array(F.filter(ordered, lambda w, i: F.coalesce(same(w, i), F.lit(False)))["at"])

        return _let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))), repeats)

    # Most texts repeat nothing, and need no order.
    return _let(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
        _let(places(hashes), covered)))


def measures(text: Column) -> dict[str, Column]:
    """What the rules look at, by name; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "n_words": F.regexp_count(text, F.lit(WORD)).cast("long"),
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long"),
        "n_repeat_words": _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), _repeated_words).cast("long"),
    }


def host_verdicts(judged: DataFrame, most_failed: float = MOST_FAILED) -> DataFrame:
    """Per ``host``: documents, how many ``failed``, their share drawn towards the overall one, and whether to reject it."""
    hosts = judged.groupBy("host").agg(
        F.count(F.lit(1)).alias("host_docs"), F.count_if("failed").alias("host_failed")).checkpoint()
    rate, docs = F.col("host_failed") / F.col("host_docs"), F.sum("host_docs")
    mean, square = hosts.agg(F.sum("host_failed") / docs, F.sum(rate * rate * F.col("host_docs")) / docs).first()
    mean = mean or 0.0
    spread = (square or 0.0) - mean * mean
    # The prior weighs as much as so many documents. Without any spread hosts don't differ, and it outweighs all of them.
    weight = max(mean * (1 - mean) / spread - 1, 0.0) if spread > 1e-12 else 1e12
    share = (F.col("host_failed") + mean * weight) / (F.col("host_docs") + weight)
    return hosts.withColumn("host_share", share).withColumn("host_rejected", F.col("host_share") > most_failed)


def judge(docs: DataFrame, host: Column, most_failed: float = MOST_FAILED) -> DataFrame:
    """Decide by rules which documents to keep.

    ``docs`` needs ``doc_id`` and ``text``; ``host`` tells where each document
    comes from, null being a host of its own. One row per row of ``docs``:
    ``doc_id``, the measures of its text, ``base_failed`` (it breaks a rule that
    drops it by itself), ``failed`` (it breaks any rule), ``host``, the host's
    share of such documents, whether the host is rejected, and ``kept``. A null
    or empty text has no words and fails; repeated rows count each; an empty
    table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    measured = docs.select("doc_id", host.alias("host"), *[c.alias(name) for name, c in measures(docs["text"]).items()])
    words = F.col("n_words")
    base = (words < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * words)
    noisy = (F.col("n_symbols") > MOST_SYMBOLS * words) | (F.col("n_dup_lines") > MOST_REPEATED_LINES * F.col("n_lines"))
    # Without texts, and read twice.
    judged = measured.withColumn("base_failed", base).withColumn("failed", base | noisy).checkpoint()
    hosts = host_verdicts(judged, most_failed).select(F.col("host").alias("_host"), "host_share", "host_rejected")
    if fits_broadcast(hosts, "_host"):
        hosts = F.broadcast(hosts)
    return judged.join(hosts, judged["host"].eqNullSafe(hosts["_host"])).drop("_host").withColumn(
        "kept", ~F.col("base_failed") & ~F.col("host_rejected"))
