"""Near-duplicate embeddings by NN-descent.

Every vector keeps a short list of its nearest neighbours so far. The lists
start from small blocks of vectors on the same side of random planes, and
improve because a neighbour's neighbours are likely neighbours too (Dong,
Moses and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures", WWW 2011): each vector introduces those in its list, and
those that list it, to each other. Where links are few and the other vectors
don't cluster, a neighbour's neighbours lead nowhere; so every round also adds
blocks from newly drawn planes. An audit compares a sample with all vectors and
asks for more rounds until the lists are good. The sample grows until it has
enough links to judge by; where they are so few that it takes in all vectors,
the comparison has found every link itself.

Pairs over the threshold are links. Where a vector's whole list is over it, the
list may have been too short: such vectors get further lists, of neighbours
outside the group they were found in, until these bring no more links.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from newsloom.operators.components import components
from newsloom.session import checkpoint_root

LIST = 8
# Vectors per block, and how often all are put into blocks in a round.
BLOCK, TREES = 512, 3
# An audit's first draw of vectors, the most that are compared with all others at once, the linked vectors
# that it needs, and the share of their links that the lists must hold.
AUDITED, AUDITED_AT_ONCE, LINKED, RECALL = 1024, 8192, 256, 0.99
HUBS_AT_ONCE = 64

PAIRS = "id long, other long, cosine double"


def _units(column: pa.ChunkedArray | pa.Array, kind: str) -> np.ndarray:
    """Vectors as rows of length one, in double precision."""
    rows = column.to_pylist()
    vectors = np.frombuffer(b"".join(rows), kind).reshape(len(rows), -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pair_table(ids: list[np.ndarray], others: list[np.ndarray], cosines: list[np.ndarray]) -> pa.Table:
    join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
    return pa.table({"id": join(ids, np.int64), "other": join(others, np.int64), "cosine": join(cosines, np.float64)})


def _valid(vectors: DataFrame) -> DataFrame:
    """The rows that can have links, with the vector's numbers as bytes; ``space``: what may be compared."""
    single = isinstance(vectors.schema["embedding"].dataType.elementType, FloatType)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, label, values in zip(*(batch.column(c).to_pylist() for c in ("id", "label", "embedding"))):
                vector = np.array([np.nan if v is None else v for v in values], "<f4" if single else "<f8")
                if len(vector) and np.isfinite(vector).all() and vector.any():
                    out.append({"id": row, "space": f"{len(vector)}:{label}", "vector": vector.tobytes()})
            yield pa.RecordBatch.from_pylist(
                out, pa.schema([("id", pa.int64()), ("space", pa.string()), ("vector", pa.binary())])
            )

    present = vectors.where("label is not null and embedding is not null")
    narrow = present.select("id", F.col("label").cast("string").alias("label"), "embedding")
    return narrow.mapInArrow(of_batches, "id long, space string, vector binary")


def _nearest(pairs: DataFrame) -> DataFrame:
    """The nearest ``LIST`` others of each vector; a vector meets few candidates in a round."""
    once = pairs.repartition("id").groupBy("id", "other").agg(F.max("cosine").alias("cosine"))
    ranked = once.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("cosine", "other")), asc=False).alias("near"))
    return ranked.select("id", F.explode(F.slice("near", 1, LIST)).alias("n")).select("id", "n.other", "n.cosine")


def _block_lists(points: DataFrame, n_points: int, kind: str, turn: int) -> DataFrame:
    """Compare vectors within blocks: those on the same side of the round's random planes, ``BLOCK`` at a time."""
    planes = max(0, (2 * n_points // BLOCK).bit_length() - 1)

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            codes = np.zeros((len(vectors), TREES), np.int64)
            for length in {len(v) for v in vectors}:
                own = [i for i, v in enumerate(vectors) if len(v) == length]
                units = _units(pa.array([vectors[i] for i in own]), kind)
                normals = np.random.default_rng([length, turn]).standard_normal((units.shape[1], TREES, planes))
                above = np.einsum("nd,dtp->ntp", units, normals) > 0
                codes[own] = above @ (1 << np.arange(planes, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(codes.tolist(), pa.list_(pa.int64()))], [*batch.schema.names, "codes"]
            )

    coded = points.mapInArrow(sides, "id long, space string, vector binary, group long, codes array<long>")
    placed = coded.select("*", F.posexplode("codes").alias("tree", "code")).drop("codes").checkpoint()
    key = ["space", "tree", "code"]
    # A block that copies have filled is dealt out at random into blocks of the usual size.
    parts = placed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    dealt = placed.join(parts.select(*key[:2], F.when(F.col("parts") > 0, F.col("code")).alias("code"), "parts"), key)

    def compare(block: pa.Table) -> pa.Table:
        ids, groups = block["id"].to_numpy(), block["group"].to_numpy()
        cosines = _units(block["vector"], kind)
        cosines = cosines @ cosines.T
        cosines[groups[:, None] == groups] = -2
        near = np.argsort(-cosines, axis=1)[:, :LIST]
        found = np.take_along_axis(cosines, near, axis=1)
        real = found > -2
        return _pair_table([np.repeat(ids, near.shape[1])[real.ravel()]], [ids[near][real]], [found[real]])

    part = F.pmod(F.xxhash64("id", "tree", F.lit(turn)), F.col("parts"))
    return _nearest(dealt.groupBy(*key, part.alias("part")).applyInArrow(compare, PAIRS))


def _introduce(points: DataFrame, lists: DataFrame, n_points: int, kind: str, turn: int) -> DataFrame:
    """One round: every vector introduces the members of its list, and some that list it, to each other."""
    few = Window.partitionBy("hub").orderBy(F.xxhash64("id", F.lit(turn)))
    back = lists.select(F.col("other").alias("hub"), "id").withColumn("rank", F.row_number().over(few))
    met = (
        lists.select(F.col("id").alias("hub"), F.col("other").alias("id"))
        .unionByName(back.where(F.col("rank") <= LIST).drop("rank"))
        .unionByName(points.select(F.col("id").alias("hub"), "id")).distinct()
    )
    # What a vector's list already offers: only nearer ones are worth passing on.
    worst = lists.groupBy("id").agg(F.when(F.count(F.lit(1)) >= LIST, F.min("cosine")).otherwise(-2.0).alias("worst"))
    known = points.join(worst, "id", "left").select("id", "group", "vector", F.coalesce("worst", F.lit(-2.0)).alias("worst"))

    def compare(batch: pa.Table) -> pa.Table:
        hubs = batch["hub"].to_numpy()
        order = np.argsort(hubs, kind="stable")
        ids, groups, worst = (batch[c].to_numpy()[order] for c in ("id", "group", "worst"))
        vectors = batch["vector"].take(pa.array(order))
        out: tuple[list, list, list] = ([], [], [])
        for own in np.split(np.arange(len(order)), np.flatnonzero(np.diff(hubs[order])) + 1):
            units = _units(vectors.slice(own[0], len(own)), kind)
            cosines = units @ units.T
            better = (cosines > worst[own][:, None]) & (groups[own][:, None] != groups[own])
            a, b = np.nonzero(better)
            for column, values in zip(out, (ids[own][a], ids[own][b], cosines[a, b])):
                column.append(values)
        return _pair_table(*out)

    batch = F.pmod(F.xxhash64("hub"), F.lit(max(1, n_points // HUBS_AT_ONCE)))
    found = met.join(known, "id").groupBy(batch.alias("batch")).applyInArrow(compare, PAIRS)
    return _nearest(lists.unionByName(found))


def _links_of(points: DataFrame, n_points: int, kind: str, threshold: float, start: int, stop: int) -> DataFrame:
    """The nearest links of the vectors that a hash puts from ``start`` to ``stop`` of ``n_points``, by comparing with all."""
    place = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(n_points))
    drawn = points.where((place >= start) & (place < stop)).toArrow()
    samples, drawn_spaces = [], np.array(drawn["space"].to_pylist(), object)
    for space in set(drawn_spaces):
        rows = drawn.take(pa.array(np.flatnonzero(drawn_spaces == space)))
        samples.append((space, rows["id"].to_numpy(), rows["group"].to_numpy(), rows["vector"].combine_chunks()))
    shared = points.sparkSession.sparkContext.broadcast(samples)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = [(space, ids, groups, _units(vectors, kind)) for space, ids, groups, vectors in shared.value]
        for batch in batches:
            for part in (batch.slice(i, BLOCK) for i in range(0, len(batch), BLOCK)):
                spaces = np.array(part.column("space").to_pylist(), object)
                others, other_groups = part.column("id").to_numpy(), part.column("group").to_numpy()
                for space, ids, groups, units in samples:
                    own = np.flatnonzero(spaces == space)
                    if not len(own):
                        continue
                    cosines = units @ _units(part.column("vector").take(pa.array(own)), kind).T
                    cosines[groups[:, None] == other_groups[own]] = -2
                    linked = np.flatnonzero(cosines.max(axis=1) >= threshold)
                    near = np.argsort(-cosines[linked], axis=1)[:, :LIST]
                    found = np.take_along_axis(cosines[linked], near, axis=1)
                    a, b = np.nonzero(found >= threshold)
                    yield from _pair_table([ids[linked][a]], [others[own][near[a, b]]], [found[a, b]]).to_batches()

    return _nearest(points.select("id", "space", "vector", "group").mapInArrow(of_batches, PAIRS))


def _audit(points: DataFrame, n_points: int, kind: str, threshold: float) -> tuple[DataFrame, bool]:
    """The links of enough vectors to judge lists by, and whether these are the links of all vectors."""
    links, start, stop = None, 0, AUDITED
    while True:
        new = _links_of(points, n_points, kind, threshold, start, stop).checkpoint()
        links = new if links is None else links.unionByName(new)
        if stop >= n_points:
            return links, True
        if links.select("id").distinct().count() >= LINKED:
            return links, False
        start, stop = stop, stop + min(2 * (stop - start), AUDITED_AT_ONCE)


def _recall(links: DataFrame, lists: DataFrame, threshold: float) -> float:
    """The share of the audited vectors' links that the lists hold; a full list has as many as it can."""
    total = links.groupBy("id").agg(F.count(F.lit(1)).alias("total"))
    found = lists.where(F.col("cosine") >= threshold).groupBy("id").agg(F.count(F.lit(1)).alias("found"))
    held = F.least("total", F.coalesce("found", F.lit(0)))
    right, all_links = total.join(found, "id", "left").agg(F.sum(held), F.sum("total")).first()
    return right / all_links


def neighbour_lists(points: DataFrame, kind: str, threshold: float) -> DataFrame:
    """The nearest others of each vector that are in its ``space`` but not in its ``group``.

    Those under the threshold may be left out.
    """
    n_points = points.count()
    audited, complete = _audit(points, n_points, kind, threshold)
    if complete:
        return audited
    lists = _block_lists(points, n_points, kind, 0).checkpoint()
    for turn in count(1):
        lists = _introduce(points, lists, n_points, kind, turn).checkpoint()
        if _recall(audited, lists, threshold) >= RECALL:
            return lists
        if turn * TREES * BLOCK >= n_points:
            # By now, comparing all vectors costs no more than the draws did.
            steps = range(0, n_points, AUDITED_AT_ONCE)
            parts = [_links_of(points, n_points, kind, threshold, i, i + AUDITED_AT_ONCE).checkpoint() for i in steps]
            return reduce(DataFrame.unionByName, parts)
        lists = _nearest(lists.unionByName(_block_lists(points, n_points, kind, turn))).checkpoint()


def _count_links(members: DataFrame, kind: str, threshold: float) -> DataFrame:
    """Each vector's links within its group, counted between blocks of the group's members."""
    blocks = max(1, members.count() // BLOCK)
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("parts"))
    sized = members.join(sizes.select(F.when(F.col("parts") > 0, F.col("group")).alias("group"), "parts"), "group")
    # A pair of blocks meets once; each member goes to all pairs that its block is part of.
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    paired = sized.withColumn("part", part).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # Groups of a single block share one with others.
    met = paired.select(
        "id", "group", "vector", "part", F.least("part", "with").alias("a"), F.greatest("part", "with").alias("b"),
        F.when(F.col("parts") > 1, F.col("group")).otherwise(-1 - F.pmod(F.xxhash64("group"), F.lit(blocks))).alias("block"),
    )

    def count_block(block: pa.Table) -> pa.Table:
        ids, groups, part = (block[c].to_numpy() for c in ("id", "group", "part"))
        n = np.zeros(len(ids), np.int64)
        lengths = np.array([len(v) for v in block["vector"].to_pylist()])
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            units = _units(block["vector"].take(pa.array(own)), kind)
            links = (units @ units.T >= threshold) & (groups[own][:, None] == groups[own])
            np.fill_diagonal(links, False)
            if part.min() != part.max():
                links &= part[own][:, None] != part[own]
            n[own] = links.sum(axis=1)
        return pa.table({"id": ids, "n": n})

    return met.groupBy("block", "a", "b").applyInArrow(count_block, "id long, n long").groupBy("id").agg(F.sum("n").alias("n_links"))


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is at least ``threshold``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. One row per row of ``vectors``: ``vec_id``, ``n_links`` (others
    linked directly), ``component_id`` (the smallest id reachable by links) and
    ``kept`` (whether that is the vector's own). Rows with a null label, or a
    vector that is null, empty, zero or not finite throughout, link with
    nothing, nor do vectors of different lengths. Repeated rows link with each
    other; an empty table gives an empty result.
    """
    checkpoint_root(vectors.sparkSession)
    kind = "<f4" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "<f8"
    rows = vectors.select(
        F.monotonically_increasing_id().alias("id"), F.col("vec_id").cast("long"), "embedding", "label"
    ).checkpoint()
    points = _valid(rows).checkpoint()
    todo, links = points.withColumn("group", F.col("id")), None
    while True:
        lists = neighbour_lists(todo, kind, threshold)
        found = lists.where(F.col("cosine") >= threshold)
        new = found.select(F.col("id").alias("src"), F.col("other").alias("dst"))
        links = new if links is None else links.unionByName(new)
        groups = components(links).withColumnRenamed("node", "id").withColumnRenamed("root", "group").checkpoint()
        # Vectors whose whole list is linked may have further links outside the group.
        full = found.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LIST).select("id")
        todo = points.join(full, "id").join(groups, "id").select("id", "space", "vector", "group").checkpoint()
        if todo.isEmpty():
            break
    counts = _count_links(points.join(groups, "id"), kind, threshold)
    grouped = rows.select("id", "vec_id").join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    least = grouped.groupBy("group").agg(F.min("vec_id").alias("component_id"))
    least = least.select(F.when(F.col("group").isNotNull(), F.col("group")).alias("group"), "component_id")
    return grouped.join(least, "group").join(counts, "id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )
