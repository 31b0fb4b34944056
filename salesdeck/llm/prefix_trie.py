"""The trie of conversation prefixes, with counts and savings of each node.

A node is a distinct sequence of first turns. Each conversation's prefixes get
128-bit digests, and Spark counts the conversations of each digest. Nodes of one
conversation alone need no more: nothing branches below them. All others go to
shards that hold whole subtrees. A shard gives its digests the slots of a minimal
perfect hash table, scatters the counts into flat arrays and adds them up through
the slots of the parents, deepest nodes first. Nodes above the subtrees, those of
more than ``SHARD`` conversations, follow as one small shard of their own.

Defined results: null roles and texts are empty, null turns come first, turns of one
number follow each other by role and by how their texts begin, repeated turns are
turns of their own, rows without ``conv_id`` are left out, and an empty table has no
node. A conversation's turns are read one after the other in one task, in
batches; nothing else grows with a conversation, a prefix or a group of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesdeck.llm.stored import stored

SHARD = 10_000  # conversations in the largest subtree that stays whole
BATCH = 500_000  # nodes that a shard collects before it builds its table

PREFIXES = "conv_id bigint, depth int, a bigint, b bigint, pa bigint, pb bigint, chars bigint, last boolean"
NODES = "a bigint, b bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
_STEP = np.uint64(0x9E3779B97F4A7C15)
NO_PARENT = -1


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SlotTable:
    """A minimal perfect hash of distinct 128-bit digests: each gets a slot of its
    own below their number.

    Digests that share a place at one level are placed anew at the next, so the
    memory is a few bits for each digest. A look-up compares the digest in the
    slot, so strangers are told apart.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.slots = np.empty(len(digests), np.int64)
        left, taken = np.arange(len(digests)), 0
        while len(left):
            place = self._places(digests[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            rank = np.cumsum(alone) - 1 + taken
            self.levels.append((alone, rank))
            fits = alone[place]
            self.slots[left[fits]] = rank[place[fits]]
            taken += int(fits.sum())
            left = left[~fits]
        self.digests = np.empty_like(digests)
        self.digests[self.slots] = digests

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64((level + 1) * int(_STEP) % 2**64)
        return (_mix(digests[:, 0] ^ _mix(digests[:, 1] + salt)) % np.uint64(size)).astype(np.int64)

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for those that have none."""
        found = np.full(len(digests), -1, np.int64)
        left = np.arange(len(digests))
        for level, (alone, rank) in enumerate(self.levels):
            place = self._places(digests[left], level, len(alone))
            fits = alone[place]
            found[left[fits]] = rank[place[fits]]
            left = left[~fits]
        right = found >= 0
        right[right] = (self.digests[found[right]] == digests[right]).all(1)
        return np.where(right, found, -1)


def subtree_sums(digests: np.ndarray, parents: np.ndarray, depth: np.ndarray, children: np.ndarray,
                 leaves: np.ndarray, saved: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Children, leaves and savings of each node with those of all nodes below it
    added. The given numbers are a node's own and those of parts added up before."""
    table = SlotTable(digests)
    slot, parent = table.slots, np.empty(len(digests), np.int64)
    parent[slot] = table.find(parents)
    sums = np.zeros((len(digests), 3), np.int64)
    sums[slot] = np.stack([children, leaves, saved], 1)
    order = slot[np.argsort(-depth, kind="stable")]
    cuts = np.flatnonzero(np.diff(np.sort(-depth))) + 1
    for level in np.split(order, cuts):
        sums[level, 1] += sums[level, 0] == 0  # a childless node is a leaf
        inside = level[parent[level] >= 0]
        np.add.at(sums, parent[inside], np.stack([np.ones(len(inside), np.int64), sums[inside, 1], sums[inside, 2]], 1))
    return tuple(sums[slot].T)


def _digest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefixes of conversations, whose rows follow each other: a start row
    without a turn, then the turns in order. A prefix's digest is the sum of its
    turns' digests, each mixed with its place."""
    def rows(block: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(block[:, i]) for i in range(7)]
        columns[1] = columns[1].cast(pa.int32())
        return pa.RecordBatch.from_arrays([*columns, pa.array(last)],
                                          names=["conv_id", "depth", "a", "b", "pa", "pb", "chars", "last"])

    held = np.zeros((0, 7), np.int64)  # the newest row: only the next one tells if it ends its conversation
    for batch in batches:
        if not len(batch):
            continue
        conv, start, chars = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 4))
        before = held[0] if len(held) else np.zeros(7, np.int64)
        at = np.arange(len(conv))
        first = np.maximum.accumulate(np.where(start, at, -1))
        goes_on = first < 0  # its start row lay in an earlier batch
        depth = np.where(goes_on, before[1] + 1 + at, at - first)
        digests, parents = [], []
        for lane in (2, 3):
            turn = _mix(batch.column(lane).to_numpy().view(np.uint64) + depth.astype(np.uint64) * _STEP)
            turn[start] = 0
            total = np.cumsum(turn, dtype=np.uint64)
            digest = total - np.where(goes_on, np.uint64(0), total[first]) + np.where(
                goes_on, before[lane:lane + 1].view(np.uint64), np.uint64(0))
            digests.append(digest.view(np.int64))
            parents.append(np.where(start, NO_PARENT, (digest - turn).view(np.int64)))
        block = np.concatenate([held, np.stack([conv, depth, *digests, *parents, chars], 1)])
        yield rows(block[:-1], start if len(held) else start[1:])
        held = block[-1:]
    if len(held):
        yield rows(held, np.array([True]))


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each conversation and depth, the textless root included."""
    turns = turns.where("conv_id IS NOT NULL")
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select("conv_id", F.lit(False).alias("start"), F.xxhash64(role, text).alias("x"),
                        F.xxhash64(text, F.lit(1), role).alias("y"), F.length(text).cast("bigint").alias("chars"),
                        "turn", F.substr(role, F.lit(1), F.lit(32)).alias("role"),
                        F.substr(text, F.lit(1), F.lit(32)).alias("begins"))
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.select("conv_id"))).distinct()
    zero = F.lit(0).cast("bigint")
    starts = ids.select("conv_id", F.lit(True).alias("start"), zero.alias("x"), zero.alias("y"), zero.alias("chars"))
    ordered = (said.unionByName(starts, allowMissingColumns=True).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.desc("start"), "turn", "role", "begins", "x"))
    return ordered.select("conv_id", "start", "x", "y", "chars").mapInArrow(_digest_rows, PREFIXES)


def _shard_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solves whole subtrees, whose rows follow each other, many at once."""
    def solved(table: pa.Table) -> pa.RecordBatch:
        column = {name: table[name].to_numpy() for name in table.column_names}
        digests, parents = (np.stack([column[x], column[y]], 1).view(np.uint64) for x, y in (("a", "b"), ("pa", "pb")))
        sums = subtree_sums(digests, parents, column["depth"], column["children"], column["leaves"], column["saved"])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (column["a"], column["b"], *sums)],
                                          names=["a", "b", "n_children", "n_leaves", "saved_tokens"])

    kept = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        kept = rows if kept is None else pa.concat_tables([kept, rows])
        if len(kept) > BATCH:
            # The newest subtree may go on in the next batch.
            whole = int(np.searchsorted(kept["shard"].to_numpy(), kept["shard"][-1].as_py()))
            if whole:
                yield solved(kept.slice(0, whole))
                kept = kept.slice(whole)
    if kept is not None and len(kept):
        yield solved(kept)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                shard_conversations: int = SHARD) -> tuple[DataFrame, DataFrame]:
    """The nodes of all prefixes of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``)
    and the conversations that end in them.

    Nodes: the digest (``a``, ``b``), ``conv_id`` (the smallest of the node's
    conversations), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens``, what a cache of the subtree's turns saves in
    characters. Ends: ``a``, ``b`` and ``conv_id``. ``conversations`` names further
    ones (``conv_id``), which may have no turn.
    """
    prefixes = stored(_prefixes(turns, conversations))
    counts = prefixes.groupBy("a", "b").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("owner"))
    # Along each conversation: the first node whose conversations fit in one shard
    # names the shard, and the parent's numbers stand one row above.
    path = "PARTITION BY conv_id ORDER BY depth"
    light = f"n_convs <= {shard_conversations}"
    seen = prefixes.join(counts, ["a", "b"]).selectExpr(
        "*", f"lag(owner) OVER ({path}) AS parent_conv_id", f"coalesce(lag(n_convs) OVER ({path}), 2) AS parent_convs",
        f"first(IF({light}, xxhash64(a, b), NULL), true) OVER ({path} ROWS UNBOUNDED PRECEDING) AS shard")
    nodes = stored(seen.where("conv_id = owner").drop("owner"))

    own = ["a", "b", "pa", "pb", "depth", "CAST(n_convs = 1 AND NOT last AS BIGINT) AS children",
           "CAST(n_convs = 1 AND NOT last AS BIGINT) AS leaves", "(n_convs - 1) * chars AS saved"]
    shared = nodes.where("parent_convs > 1")
    below = stored(shared.where("shard IS NOT NULL").selectExpr("shard", *own).repartition("shard")
                   .sortWithinPartitions("shard").mapInArrow(_shard_sums, NODES))
    # What whole subtrees hand to the nodes above them.
    handed = (below.join(shared.where("shard = xxhash64(a, b)").select("a", "b", "pa", "pb"), ["a", "b"])
              .groupBy(F.col("pa").alias("a"), F.col("pb").alias("b"))
              .agg(F.count("*").alias("n"), F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s")))
    top = (shared.where("shard IS NULL").selectExpr("0L AS shard", *own).join(handed, ["a", "b"], "left")
           .selectExpr("shard", "a", "b", "pa", "pb", "depth", "children + coalesce(n, 0) AS children",
                       "leaves + coalesce(l, 0) AS leaves", "saved + coalesce(s, 0) AS saved")
           .repartition(1).mapInArrow(_shard_sums, NODES))
    alone = nodes.where("parent_convs = 1").selectExpr(
        "a", "b", "CAST(NOT last AS BIGINT) AS n_children", "1L AS n_leaves", "0L AS saved_tokens")
    sums = below.unionByName(top).unionByName(alone)
    columns = ["a", "b", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return nodes.join(sums, ["a", "b"]).select(*columns), prefixes.where("last").select("a", "b", "conv_id")


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, whose rows follow each other."""
    node, digest = None, None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()], 1)
        ids = pc.cast(batch.column(2), pa.string()).to_pylist()
        starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1))).tolist()
        done = []
        for low, high in zip(starts, [*starts[1:], len(ids)]):
            here = (int(keys[low, 0]), int(keys[low, 1]))
            if here == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = here, hashlib.sha256()
            digest.update(",".join(ids[low:high]).encode())
        yield _digest_batch(done)
    if node is not None:
        yield _digest_batch([(*node, digest.hexdigest())])


def _digest_batch(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digests = zip(*done) if done else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())],
                                      names=["a", "b", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node: of its ``conv_id`` in decimal, ascending and
    comma-joined. The ids stream through the digest, so a node may have any number."""
    return (ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
            .select("a", "b", "conv_id").mapInArrow(_list_digests, "a bigint, b bigint, ends_sha256 string"))


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, each with the digest of the conversations that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    none = hashlib.sha256().hexdigest()
    return nodes.join(end_digests(ends), ["a", "b"], "left").select(
        "conv_id", F.col("depth").cast("bigint").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
