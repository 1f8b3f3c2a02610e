"""Build the trie of all conversation beginnings, to show what prompt caching would save.

Conversations that begin with the same turns share a path from the root.  Each
different conversation is sorted by its turns, so those that share a beginning
are neighbours.  Within a partition the longest beginnings that neighbours
share are edges, taken in descending depth: union-find joins the two sides of
an edge, and every joining of components makes a branching node.

The first and the last conversation of a partition may share beginnings with
other partitions.  Their paths stay open: what hangs from them is finished and
contracted into sums by depth.  The open paths of many partitions are then
sorted and joined in the same way, level by level, until one task holds the
few that are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.tables import store
from roadstar.operators.joins import lookup_join

FAN_IN = 64
"""Partitions whose open paths are joined by one task of the next level."""


@dataclass
class Sums:
    """What is known of a node: its conversations, their smallest id, and sums over its finished children."""

    n: int = 0
    least: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0

    def add(self, other: Sums) -> None:
        self.n += other.n
        self.least = min((x for x in (self.least, other.least) if x is not None), default=None)
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved


@dataclass
class Path:
    """The turns of a conversation: their digests and sizes in bytes, and the sums known at each depth from 0."""

    turns: list[bytes]
    sizes: list[int]
    sums: dict[int, Sums]
    _names: list[str] = field(default_factory=list)

    def name(self, depth: int) -> str:
        """Digest of the first ``depth`` turns."""
        if not self._names:
            running = hashlib.md5()
            self._names.append(running.hexdigest())
            for turn in self.turns:
                running.update(turn)
                self._names.append(running.hexdigest())
        return self._names[depth]


@dataclass
class Component:
    """Joined neighbours: the node on top, its finished children, and what is known further up."""

    path: Path
    depth: int
    sums: Sums
    above: dict[int, Sums]
    children: list[dict] = field(default_factory=list)
    open_path: int | None = None


def shared_turns(a: list[bytes], b: list[bytes]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def join_paths(paths: list[Path], whole: bool) -> tuple[list[dict], list[Path]]:
    """Finished nodes of sorted, different paths, and the paths that stay open.

    ``whole`` says that there are no other paths, so that nothing stays open.
    """
    nodes: list[dict] = []
    ends = () if whole else {0, len(paths) - 1}
    still_open = {i: Path(paths[i].turns, paths[i].sizes, {}) for i in sorted(ends)}
    parts = []
    for i, path in enumerate(paths):
        above, depth = dict(path.sums), len(path.turns)
        parts.append(Component(path, depth, above.pop(depth, Sums()), above, open_path=i if i in ends else None))

    def rise(part: Component, depth: int) -> None:
        """Finish the nodes of a component from its top down to below ``depth``."""
        while part.depth > depth:
            above = part.above.pop(part.depth - 1, Sums())
            finish(part)
            if part.open_path is None:
                done = part.children[0]
                above.add(Sums(done["n_convs"], done["conv_id"], 1, done["n_leaves"], done["saved_bytes"]))
            part.depth, part.sums = part.depth - 1, above

    def finish(part: Component) -> None:
        name, own = part.path.name(part.depth), part.sums
        for child in part.children:
            child["parent"] = name
            child["parent_conv_id"] = own.least if part.open_path is None else None
        part.children = []
        if part.open_path is not None:
            still_open[part.open_path].sums[part.depth] = own
            return
        size = part.path.sizes[part.depth - 1] if part.depth else 0
        node = {"node": name, "depth": part.depth, "conv_id": own.least, "parent": None, "parent_conv_id": None, "n_convs": own.n,
                "n_children": own.children, "n_leaves": own.leaves or 1, "saved_bytes": own.saved + (own.n - 1) * size}
        nodes.append(node)
        part.children = [node]

    root = list(range(len(paths)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    edges = sorted(((shared_turns(a.turns, b.turns), i) for i, (a, b) in enumerate(zip(paths, paths[1:]))), key=lambda e: (-e[0], e[1]))
    for depth, i in edges:
        kept, other = find(i), find(i + 1)
        if len(parts[kept].children) + len(parts[kept].above) < len(parts[other].children) + len(parts[other].above):
            kept, other = other, kept
        a, b = parts[kept], parts[other]
        rise(a, depth)
        rise(b, depth)
        a.sums.add(b.sums)
        a.children += b.children
        for at, sums in b.above.items():
            a.above.setdefault(at, Sums()).add(sums)
        a.open_path = min((x for x in (a.open_path, b.open_path) if x is not None), default=None)
        root[other], parts[other] = kept, None
    if paths:
        top = parts[find(0)]
        rise(top, 0)
        finish(top)
    return nodes, list(still_open.values())


_SUMS = ("n", "least", "children", "leaves", "saved")
_NODE = "node string, depth long, conv_id long, parent string, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long"
_PATH = "part long, turns array<binary>, sizes array<long>, at array<long>, " + ", ".join(f"{c} array<long>" for c in _SUMS)
_ARROW = {"node": pa.string(), "parent": pa.string(), "turns": pa.list_(pa.binary()), **dict.fromkeys(("sizes", "at", *_SUMS), pa.list_(pa.int64()))}


def _join_partition(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """Nodes and open paths of one partition, whose rows are sorted paths."""
    paths = []
    for batch in batches:
        for turns, sizes, at, *sums in zip(*(batch.column(c).to_pylist() for c in ("turns", "sizes", "at", *_SUMS))):
            paths.append(Path(turns, sizes, {d: Sums(*s) for d, *s in zip(at, *sums)}))
    if not paths:
        return
    part = TaskContext.get().partitionId()
    nodes, still_open = join_paths(paths, whole)
    rows = nodes + [{"part": part, "turns": p.turns, "sizes": p.sizes, "at": list(p.sums), **{c: [getattr(s, c) for s in p.sums.values()] for c in _SUMS}} for p in still_open]
    names = [c.split()[0] for c in f"{_NODE}, {_PATH}".split(", ")]
    for i in range(0, len(rows), 10_000):
        yield pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows[i : i + 10_000]], _ARROW.get(c, pa.int64())) for c in names], names=names)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns, sizes, node): each conversation's turns in order, and the node where it ends.

    See :func:`prefix_trie` for the input.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id is not null").select("conv_id", F.struct("turn", role.alias("role"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select("conv_id").distinct(), allowMissingColumns=True)
    paths = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turn"))
    paths = paths.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn.digest").alias("turns"), F.col("turn.size").alias("sizes"))
    joined = F.aggregate("turns", F.lit("").cast("binary"), lambda all_turns, turn: F.concat(all_turns, turn))
    return paths.withColumn("node", F.md5(joined))


def prefix_trie(paths: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """One row for each different beginning of the conversations in ``paths``.

    ``paths`` comes from :func:`conversation_paths`, whose first table has a
    row for each turn (conv_id, turn, role, text) and whose second may name
    conversations without turns.  A null role or text is empty; turns of equal
    number follow the order of role and text digest, null numbers first; rows
    without a conv_id belong to no conversation.

    ``node`` is a digest of the beginning and ``depth`` its number of turns;
    the root has none.  ``conv_id`` is the smallest conversation that begins
    so, ``parent`` and ``parent_conv_id`` are those of the beginning without
    its last turn.  ``n_convs`` counts the conversations, ``n_children`` the
    nodes one turn longer, ``n_leaves`` the subtree's nodes without any.
    ``saved_bytes`` is the text that need not be read again if every node's
    last turn is kept from its first conversation for the others, summed over
    the subtree.  Without conversations there is no node.
    """
    one, zero = F.array(F.lit(1).cast("long")), F.array(F.lit(0).cast("long"))
    different = paths.groupBy("turns").agg(F.first("sizes").alias("sizes"), F.count("*").alias("copies"), F.min("conv_id").alias("first"))
    rows = different.select("turns", "sizes", F.array(F.size("turns").cast("long")).alias("at"), F.array("copies").alias("n"), F.array("first").alias("least"), *[zero.alias(c) for c in _SUMS[2:]])
    ranged = rows.repartitionByRange("turns").sortWithinPartitions("turns")
    level = store(ranged.mapInArrow(partial(_join_partition, whole=False), f"{_NODE}, {_PATH}"), "trie")
    nodes, once_open = level.where("node is not null"), None
    while True:
        still_open = level.where("turns is not null").withColumn("part", F.floor(F.col("part") / fan_in).cast("long"))
        whole = still_open.select("part").distinct().count() <= 1
        # A run of neighbouring partitions goes to one task; its number keeps their order.
        rows = still_open.repartition("part") if whole else still_open.repartitionByRange("part")
        level = store(rows.sortWithinPartitions("turns").mapInArrow(partial(_join_partition, whole=whole), f"{_NODE}, {_PATH}"), "trie")
        found = level.where("node is not null")
        once_open = found if once_open is None else once_open.unionByName(found)
        if whole:
            break
    names = _NODE.replace(" string", "").replace(" long", "").split(", ")
    nodes = nodes.unionByName(once_open).select(*names)
    known = nodes.where("parent is null or parent_conv_id is not null")
    hanging = nodes.where("parent is not null and parent_conv_id is null").drop("parent_conv_id")
    parents = once_open.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return known.unionByName(lookup_join(hanging, parents, ["parent"]))
