"""SimHash near-duplicates: fingerprints by hashed shingles, linked through covering masks.

Covering locality-sensitive hashing (Pagh, "Locality-sensitive Hashing without
False Negatives", SODA 2016): every bit position gets a non-zero vector of
``radius + 1`` bits, and every non-zero vector ``v`` gives one mask, the
positions whose vector has an odd product with ``v``. However a pair's
``radius`` differing bits lie, some mask avoids them all, so the pair agrees
under it: no pair is missed, unlike with random masks.

Inside a bucket the pairs are not listed. Two fingerprints differ in at most
``radius`` bits exactly if both can reach one value by flipping at most half as
many, so each member offers the values around it and those that share one are
linked to its smallest. A value has few members by construction, however many
fingerprints a bucket holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.texts import small_batches, utf8, word_runs
from newsloom.operators.components import components
from newsloom.session import checkpoint_root

BITS = 64
SEED = 42
# Shingle hashes that are counted bit by bit at once.
HASHES_AT_ONCE = 1 << 15


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included.

    A bit is set if it is set in over half the shingles' hashes. A text with
    fewer words than a shingle is one shingle; a text without words gives 0.
    """
    ones, total, kept = np.zeros(BITS, np.int64), 0, []
    for words in word_runs(text or b""):
        words = kept + words
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], np.uint64)
        for start in range(0, len(hashes), HASHES_AT_ONCE):
            part = hashes[start:start + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, BITS // 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
        kept = words[max(0, len(words) - shingle + 1):]
    if not total and kept:
        return xxhash.xxh64_intdigest(b" ".join(kept), SEED)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint) per row; the fingerprint is a signed 64-bit integer."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            prints = np.array([fingerprint(t, shingle) for t in utf8(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"],
            )

    narrow = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    return narrow.mapInArrow(of_batches, "doc_id long, text_hash long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Masks of which at least one avoids any ``radius`` bit positions."""
    vectors = 2 ** (radius + 1) - 1
    of_bit = [1 + i % vectors for i in range(BITS)]
    return [
        sum(1 << i for i, m in enumerate(of_bit) if (m & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Edges (src, dst) that connect distinct ``fingerprint`` values differing in at most ``radius`` bits.

    Each edge is such a pair, and any such pair is connected by edges.
    """
    if radius < 2 or radius % 2:
        raise ValueError("radius must be even and at least 2")
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(_signed(m)).alias("mask")) for t, m in enumerate(masks)])
    keys = prints.select("fingerprint", F.explode(tables).alias("m")).select(
        "fingerprint", F.col("m.t").alias("t"), F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("bucket")
    )
    shared = (
        keys.groupBy("t", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        # A fresh key, so that the join exchanges both sides and a hot bucket can be split.
        .select(F.when(F.col("n") > 1, F.col("t")).alias("t"), "bucket")
    )
    # What a member may flip: up to half the radius among the bits that its mask leaves free.
    flips = []
    for mask in masks:
        free = [1 << i for i in range(BITS) if not mask >> i & 1]
        near = [sum(bits) for n in range(radius // 2 + 1) for bits in combinations(free, n)]
        flips.append(F.array(*[F.lit(_signed(x)) for x in near]))
    offered = keys.join(shared, ["t", "bucket"], "left_semi").select(
        "fingerprint", F.explode(F.element_at(F.array(*flips), F.col("t") + 1)).alias("flip")
    )
    met = offered.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("value")).agg(
        F.collect_set("fingerprint").alias("members")
    )
    return (
        met.where(F.size("members") > 1)
        .select(F.explode("members").alias("src"), F.array_min("members").alias("dst"))
        .where("src != dst")
        .distinct()
    )


def _hex(column: str) -> Column:
    return F.lpad(F.lower(F.hex(column)), 16, "0")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose SimHashes are linked by at most ``radius`` differing bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. One row
    per row of ``docs``: ``doc_id``, ``text_hash`` (tells rows with one id
    apart), ``fingerprint`` (16 hex digits), ``group_id`` (16 hex digits, the
    same within a group only) and ``component_id`` (the group's smallest id;
    null if all its ids are null). Null and blank texts have fingerprint zero
    and are linked like any other; repeated rows fall into one group; an empty
    table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    rows = with_fingerprints(docs, shingle).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")).checkpoint()
    linked = components(near_links(prints, radius)).withColumnRenamed("node", "fingerprint")
    grouped = prints.join(linked, "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    by_print = grouped.join(least, "root").select(
        # A fresh key: the join below may then split the partition of a fingerprint that many rows share.
        F.when(F.col("root").isNotNull(), F.col("fingerprint")).alias("fingerprint"), "root", "component_id"
    )
    return rows.join(by_print, "fingerprint").select(
        "doc_id", _hex("fingerprint").alias("fingerprint"), "component_id", _hex("root").alias("group_id"), "text_hash"
    )


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: of each group the row with the smallest id stays, whole.

    Of rows that repeat both id and text, one stays.
    """
    found = near_duplicates(docs, shingle, radius)
    first = found.groupBy("group_id").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
    keep = first.select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash"))
    keyed = docs.withColumn("_text_hash", F.xxhash64("text"))
    stays = keyed.join(
        keep, keyed["doc_id"].cast("long").eqNullSafe(keep["_id"]) & (keyed["_text_hash"] == keep["_hash"]), "left_semi"
    )
    return stays.dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")
