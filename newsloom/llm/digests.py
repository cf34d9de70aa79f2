"""Document digests that stay alike when a text is edited, from quartiles of byte-triplet counts.

As in TLSH (Oliver, Cheng and Chen, "TLSH: A Locality Sensitive Hash", CTC
2013), triplets out of every five bytes are hashed into buckets, and each
bucket keeps two bits: the quarter of all buckets in which its count lies. The
text's length is added on a logarithmic scale.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsloom.session import checkpoint_root

BUCKETS = 256
# The first byte of five, with each pair of the others.
TRIPLETS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4))
BYTES_AT_ONCE = 1 << 16
# What two buckets differ by, from the distance of their quarters; unrelated buckets differ by 1.625 on average.
PENALTIES = np.array([0, 1, 2, 6])
UNRELATED = 1.625 * BUCKETS
LENGTH_STEPS = 8

FIELDS = "doc_id long, n_chars long, edited_sha256 binary, digest binary, edited_digest binary"


def digest(text: bytes) -> bytes:
    """64 bytes of quarters and one of length; texts under five bytes have no triplets and differ by length only."""
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, len(text) - 4, BYTES_AT_ONCE):
        part = np.frombuffer(text[start:start + BYTES_AT_ONCE + 4], np.uint8).astype(np.uint32)
        size = len(part) - 4
        for i, (a, b) in enumerate(TRIPLETS):
            triplet = part[:size] + (part[a:a + size] << np.uint32(8)) + (part[b:b + size] << np.uint32(16))
            triplet += np.uint32(i << 24)
            triplet *= np.uint32(2654435761)
            counts += np.bincount(triplet >> np.uint32(24), minlength=BUCKETS)
    quarters = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
    codes = (counts[:, None] > quarters).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return packed.tobytes() + bytes([min(255, round(LENGTH_STEPS * math.log2(len(text) + 1)))])


def likeness(one: bytes, other: bytes) -> float:
    """1 for equal digests, 0 from the difference of unrelated ones on; in between by the buckets' and lengths' distance."""
    codes = np.frombuffer(one + other, np.uint8).reshape(2, -1)
    quarters = codes[:, :-1, None] >> np.array([0, 2, 4, 6], np.uint8) & 3
    apart = np.abs(quarters[0].astype(np.int8) - quarters[1].astype(np.int8))
    return max(0.0, 1 - (PENALTIES[apart].sum() + abs(one[-1] - other[-1])) / UNRELATED)


def edited(text: str, following: str) -> bytes:
    """``text`` with its second half, rounded down, replaced by the beginning of ``following``."""
    half = len(text) // 2
    return (text[:len(text) - half] + following[:half]).encode()


def _row(doc_id: int | None, text: str, own: bytes, following: str) -> tuple:
    changed = edited(text, following)
    return doc_id, len(text), hashlib.sha256(changed).digest(), own, digest(changed)


def _hex(column: str) -> Column:
    return F.lower(F.hex(column))


def digests(docs: DataFrame) -> DataFrame:
    """Digest each text, its edited version, and compare both with the text's own digest.

    The edited version has its second half replaced by the beginning of the
    next document's text, in the order of ``doc_id`` (null first; rows that
    repeat an id in the order of their texts; after the last document comes the
    first). One row per row of ``docs``: ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited``, ``near_next``. A null text is an empty one; a single
    document follows itself; an empty table gives an empty result.

    Texts are exchanged once, by ranges of ids. A partition's last document
    lacks its successor, so each partition passes its first and last text on,
    and these few are completed afterwards.
    """
    checkpoint_root(docs.sparkSession)
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    fields = f"{FIELDS}, next_digest binary, part int, first_text string, last_text string"
    names = [f.split()[0] for f in fields.split(", ")]
    types = [pa.int64(), pa.int64(), *[pa.binary()] * 4, pa.int32(), pa.string(), pa.string()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, first = TaskContext.get().partitionId(), None, None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                own = before[2] if before and before[1] == text else digest(text.encode())
                if before:
                    rows.append((*_row(*before, text), own, part, first, None))
                    first = None
                else:
                    first = text
                before = doc_id, text, own
            yield batch_of(rows)
        if before:
            yield batch_of([(before[0], None, None, before[2], None, None, part, first, before[1])])

    found = ordered.mapInArrow(of_partition, fields).checkpoint()

    # One row per partition: the text that follows its last one begins the next partition, or the first.
    firsts = found.where("first_text is not null").select("part", F.col("first_text").alias("following"))
    parts = firsts.select("part")
    after = parts.select(
        F.col("part").alias("last_part"), F.lead("part").over(Window.orderBy("part")).alias("next_part"),
        F.min("part").over(Window.partitionBy(F.lit(0))).alias("least"),
    ).select("last_part", F.coalesce("next_part", "least").alias("part"))
    open_rows = found.where("last_text is not null").select("doc_id", "last_text", "digest", F.col("part").alias("last_part"))
    ends = open_rows.join(after, "last_part").join(firsts, "part").select("doc_id", "last_text", "digest", "following")

    def of_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [tuple(r.values()) for r in batch.to_pylist()]
            yield batch_of([(*_row(*r), digest(r[3].encode()), None, None, None) for r in rows])

    complete = found.where("last_text is null").unionByName(ends.mapInArrow(of_ends, fields))

    @F.arrow_udf("double")
    def alike(one: pa.Array, other: pa.Array) -> pa.Array:
        return pa.array([likeness(a, b) for a, b in zip(one.to_pylist(), other.to_pylist())], pa.float64())

    return complete.select(
        "doc_id", "n_chars", _hex("edited_sha256").alias("edited_sha256"), _hex("digest").alias("fingerprint"),
        _hex("edited_digest").alias("edited_fingerprint"), alike("digest", "edited_digest").alias("near_edited"),
        alike("digest", "next_digest").alias("near_next"),
    )
