"""The tree of beginnings that conversations share.

A node stands for a distinct sequence of first turns.  Its totals cover all
longer sequences that begin with it, for example the words that need no second
pass through a model if common beginnings are computed once.

Totals are added up by centroid decomposition.  A component of the forest of
parent edges is split at its centroid, the deepest node that holds more than
half of it, and its parts are split in the same way.  On the way back, each
centroid's total is added to the nodes on the path from it to its component's
top.  Splitting halves the parts, so that a chain of turns costs no more than
a balanced tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parity.llm.running import running_totals
from parity.llm.storage import stored

# Odd factors that turn running totals into fingerprints of sequences.
_BASES = {"a": 0x9E3779B97F4A7C15, "b": 0xD6E8FEB86659FD93}
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, " \
        "a long, b long, a_before long, b_before long"


def centroid_splits(parent: list[int]) -> list[tuple[int, int, list[int]]]:
    """Split a forest until nothing is left: the centroid, the top of its
    component and the tops of the components below the centroid, outer
    components before their parts.

    ``parent[v]`` is less than ``v``, or -1 for the top of a tree."""
    size, children, gone = [1] * len(parent), [[] for _ in parent], bytearray(len(parent))
    for v in range(len(parent) - 1, -1, -1):
        if parent[v] >= 0:
            size[parent[v]] += size[v]
            children[parent[v]].append(v)
    splits, todo = [], [v for v, p in enumerate(parent) if p < 0]
    while todo:
        top = centroid = todo.pop()
        heavy = top
        while heavy is not None:
            centroid = heavy
            heavy = next((u for u in children[centroid] if 2 * size[u] > size[top] and not gone[u]), None)
        gone[centroid] = 1
        below = [u for u in children[centroid] if not gone[u]]
        splits.append((centroid, top, below))
        todo += below
        if centroid != top:
            v = centroid
            while v != top:
                v = parent[v]
                size[v] -= size[centroid]
            todo.append(top)
    return splits


def subtree_totals(parent: list[int], splits: list[tuple[int, int, list[int]]], values: list[int]) -> list[int]:
    """The sum of ``values`` over the subtree of every node."""
    total = list(values)
    for centroid, top, below in reversed(splits):  # the innermost components first
        total[centroid] += sum(total[u] for u in below)
        v = centroid
        while v != top:
            v = parent[v]
            total[v] += total[centroid]
    return total


def _places(a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> np.ndarray:
    """The row of each pair (to_a, to_b) among the pairs (a, b), -1 if none."""
    rank = [np.unique(np.concatenate(x), return_inverse=True)[1] for x in ((a, to_a), (b, to_b))]
    key = rank[0] * (2 * len(a)) + rank[1]
    own, wanted = key[:len(a)], key[len(a):]
    by = np.argsort(own)
    at = by[np.minimum(np.searchsorted(own[by], wanted), len(a) - 1)]
    return np.where(own[at] == wanted, at, -1)


def _whole_pieces(batches: Iterator[pa.RecordBatch], least: int = 1 << 16) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``least`` rows or one piece, none cut."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(b.num_rows for b in waiting) < least:
            continue
        table = pa.Table.from_batches(waiting)
        x, y = table["piece_a"].to_numpy(), table["piece_b"].to_numpy()
        cut = np.flatnonzero((x != x[-1]) | (y != y[-1]))
        if len(cut):
            yield table.slice(0, cut[-1] + 1)
            waiting = table.slice(cut[-1] + 1).combine_chunks().to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)


def _roll_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _whole_pieces(batches):
        if not table.num_rows:
            continue
        column = {c: table[c].to_numpy() for c in table.column_names}
        above = _places(column["a"], column["b"], column["a_before"], column["b_before"])
        parent = above.tolist()
        children = np.bincount(above[above >= 0], minlength=len(above))
        splits = centroid_splits(parent)
        leaves, saved = (subtree_totals(parent, splits, v.tolist()) for v in ((children == 0).astype(int), column["saved"]))
        owner = pa.array(column["conv_id"][above], mask=above < 0)
        yield pa.record_batch([*map(pa.array, (column["conv_id"], column["depth"])), owner, pa.array(column["n_convs"]), pa.array(children),
                               pa.array(leaves, pa.int64()), pa.array(saved, pa.int64()), *(pa.array(column[c]) for c in ("a", "b", "a_before", "b_before"))],
                              names=[f.split()[0] for f in _NODE.split(", ")])


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of sorted ids that end at the same node, each as one text."""
    for batch in batches:
        a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
        if len(a):
            first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])))
            texts = [",".join(map(str, x.tolist())) for x in np.split(ids, first[1:])]
            yield pa.record_batch([pa.array(x) for x in (a[first], b[first], ids[first], texts)], names=["a", "b", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of all ids of a node, read piece by piece."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if node == (a, b):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), r)) for r in rows],
                                      pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))


def conversation_trie(turns: DataFrame, members: DataFrame | None = None, piece: int = 1 << 18) -> DataFrame:
    """One row per distinct sequence of first turns (role, text) in
    ``turns(conv_id, turn, role, text)``, the empty one included.

    conv_id is the smallest conversation that begins with the sequence and,
    with depth (its number of turns), identifies the node; parent_conv_id
    identifies the node one turn shorter.  n_convs counts the conversations,
    n_children the next longer nodes.  n_leaves (nodes without children) and
    saved_tokens cover the whole subtree; a node saves the words of its last
    text for every conversation but one.  ends_sha256 is the digest of the
    sorted, comma-joined ids of the conversations that end here.

    ``members(conv_id)`` names conversations that may have no turns; without
    it all have some.  Turns are ordered by ``turn``, null first, and in an
    order fixed by their contents where it repeats.  A null role or text
    counts as empty and rows without conv_id are left out.  Other columns are
    ignored, and without conversations the result is empty.

    Subtrees of up to ``piece`` turns are added up in one task each.  The nodes
    above them are few or lie on long conversations: they get the totals of
    finished subtrees along the conversations that lead there.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    path = stored(running_totals(rows, "conv_id", ["turn", "a", "b"], _BASES).withColumnRenamed("position", "depth"), "conversation-paths")
    last = stored(path.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv_id", "end.*"), "conversation-ends")
    ends = last
    if members is not None:
        ids = members.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        ends = stored(last.select("conv_id").union(ids).distinct().join(last, "conv_id", "left").fillna(0), "conversation-ends")
    n_convs, smallest = ends.agg(F.count("*"), F.min("conv_id")).first()
    if not n_convs:
        return spark.createDataFrame([], _NODE).select(*[f.split()[0] for f in _NODE.split(", ")[:7]], F.lit("").alias("ends_sha256"))

    nodes = stored(path.join(last.select("conv_id", F.col("depth").alias("length")), "conv_id").groupBy("a", "b", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("a_before").alias("a_before"), F.first("b_before").alias("b_before"),
        ((F.count("*") - 1) * F.first("words")).alias("saved"), F.sum(F.col("length") - F.col("depth") + 1).alias("turns")), "trie-nodes")
    large = nodes.where(F.col("turns") > piece)

    # Where each conversation leaves the large subtrees, a piece begins.
    passed = path.select("conv_id", "depth", "a", "b").join(large.select("a", "b", F.col("conv_id").alias("owner"), "saved"), ["a", "b"])
    left = passed.groupBy("conv_id").agg(F.max("depth").alias("left"))
    begins = path.join(left, "conv_id", "left").where(F.col("depth") == F.coalesce("left", F.lit(0)) + 1).select(
        "conv_id", F.col("depth").alias("begin"), F.col("a").alias("piece_a"), F.col("b").alias("piece_b"))
    pieces = nodes.join(begins, "conv_id").where(F.col("depth") >= F.col("begin"))
    order = ["piece_a", "piece_b"]
    small = stored(pieces.repartition(*order).sortWithinPartitions(*order, "depth").mapInArrow(_roll_up, _NODE), "trie-pieces")

    # Every large node gets its own values and the totals of the pieces below.
    children = nodes.groupBy(F.col("a_before").alias("a"), F.col("b_before").alias("b")).agg(F.count("*").alias("n_children"))
    steps = passed.select("conv_id", (-F.col("depth")).alias("up"), "a", "b", F.lit(0).cast("long").alias("leaves"),
                          F.when(F.col("owner") == F.col("conv_id"), F.col("saved")).otherwise(0).alias("saved"))
    tops = small.where("parent_conv_id is null")
    totals = tops.select("conv_id", (-F.col("depth")).alias("up"), F.lit(None).cast("long").alias("a"), F.lit(None).cast("long").alias("b"),
                         F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"))
    childless = large.join(children, ["a", "b"], "left_anti").select("conv_id", (-F.col("depth")).alias("up"), F.lit(None).cast("long").alias("a"),
                                                                     F.lit(None).cast("long").alias("b"), F.lit(1).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    # A childless node's own row comes before its step, as nulls come first.
    added = running_totals(steps.union(totals).union(childless), "conv_id", ["up", "a"], {"leaves": 1, "saved": 1})
    above = added.where("a is not null").groupBy("a", "b").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    owners = large.select(F.col("a").alias("a_before"), F.col("b").alias("b_before"), F.col("conv_id").alias("owner"))
    named = [f.split()[0] for f in _NODE.split(", ")]
    upper = large.join(above, ["a", "b"]).join(children, ["a", "b"], "left").fillna(0, ["n_children"]).withColumn("parent_conv_id", F.lit(None).cast("long"))
    found = stored(small.select(*named).union(upper.select(*named)), "trie-totals")

    top = found.where("depth = 1").agg(F.count("*"), F.sum("n_leaves"), F.sum("saved_tokens")).first()
    root = spark.createDataFrame([(smallest, 0, None, n_convs, top[0], top[1] or 1, top[2] or 0, 0, 0, None, None)], _NODE)
    known = found.where("depth = 1 or parent_conv_id is not null").withColumn("parent_conv_id", F.coalesce("parent_conv_id", F.lit(smallest)))
    joined = found.where("depth > 1 and parent_conv_id is null").join(owners, ["a_before", "b_before"]).withColumn("parent_conv_id", F.col("owner"))
    runs = ends.repartitionByRange("a", "b", "conv_id").sortWithinPartitions("a", "b", "conv_id").mapInArrow(_joined_ids, "a long, b long, first long, ids string")
    digests = runs.repartition("a", "b").sortWithinPartitions("a", "b", "first").mapInArrow(_digests, "a long, b long, ends_sha256 string")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    return known.select(*named).union(joined.select(*named)).union(root).join(digests, ["a", "b"], "left").select(
        *named[:7], F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
