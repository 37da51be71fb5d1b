"""Shared beginnings of conversations: one node for each distinct sequence of first turns.

A turn has an id of 16 bytes, so a conversation is a string of bytes, and conversations that begin
alike share a prefix. Sorted, they are dealt to tasks in ranges, each of which goes into adaptive
radix trees. All figures of a node add up over the trees that have a part of it, but for what two
neighbouring trees both count as their own. That only happens along the prefix that the last
conversation of one tree shares with the first of the next, so only nodes at the edge of a
tree are put together afterwards, and all others are complete when they leave their task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skewaudit.llm.storage import stored

#: A turn's id: 12 bytes of a hash of its role and text, and the number of characters of the text; both big-endian.
WIDTH, LENGTH_BYTES = 16, 4
#: A tree is put out when its conversations have this many bytes, which keeps the memory of a task within bounds.
TREE_BYTES = 8_000_000
#: Members that are joined into one string before a node's members are hashed in a row.
BLOCK_ROWS = 5000

NO_MEMBERS = sha256(b"").hexdigest()
NODE_COLUMNS = {
    "node": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
    "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "edge": pa.bool_(),
    "first": pa.binary(), "last": pa.binary(),
}
NODES = (
    "node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, edge boolean, first binary, last binary"
)


class Small:
    """Up to ``room`` children (4, then 16), found by looking through their bytes."""

    def __init__(self, room: int = 4):
        self.room, self.keys, self.children = room, bytearray(), []

    def get(self, byte: int):
        at = self.keys.find(byte)
        return None if at < 0 else self.children[at]

    def put(self, byte: int, child: TreeNode):
        """Add or replace a child; returns the layout that holds the children from now on."""
        at = self.keys.find(byte)
        if at >= 0:
            self.children[at] = child
        elif len(self.keys) < self.room:
            self.keys.append(byte)
            self.children.append(child)
        else:
            larger = Small(16) if self.room == 4 else Indexed()
            for key, old in zip(self.keys, self.children):
                larger.put(key, old)
            return larger.put(byte, child)
        return self


class Indexed:
    """Up to 48 children, with an index of 256 bytes that says where each one is."""

    def __init__(self):
        self.index, self.children = bytearray(256), []

    def get(self, byte: int):
        at = self.index[byte]
        return self.children[at - 1] if at else None

    def put(self, byte: int, child: TreeNode):
        if at := self.index[byte]:
            self.children[at - 1] = child
        elif len(self.children) < 48:
            self.children.append(child)
            self.index[byte] = len(self.children)
        else:
            return Full(self).put(byte, child)
        return self


class Full:
    """A place for each of the 256 bytes."""

    def __init__(self, old: Indexed):
        self.places = [old.get(byte) for byte in range(256)]

    @property
    def children(self) -> list[TreeNode]:
        return [child for child in self.places if child]

    def get(self, byte: int):
        return self.places[byte]

    def put(self, byte: int, child: TreeNode):
        self.places[byte] = child
        return self


class TreeNode:
    """A node of the radix tree: the bytes that lead to it from its parent, and the members that end here."""

    __slots__ = ("prefix", "layout", "end")

    def __init__(self, prefix: bytes, end: tuple[int, int, str] | None = None):
        self.prefix, self.layout, self.end = prefix, Small(), end


def common_length(one: bytes, other: bytes) -> int:
    """How many bytes two strings have in common at their beginning."""
    size = min(len(one), len(other))
    difference = int.from_bytes(one[:size], "big") ^ int.from_bytes(other[:size], "big")
    return size - (difference.bit_length() + 7) // 8


def insert(root: TreeNode, key: bytes, end: tuple[int, int, str]) -> None:
    """Add a key that the tree doesn't hold yet. ``end``: its smallest member, their number and their hash."""
    node, at = root, 0
    while at < len(key):
        child = node.layout.get(key[at])
        if child is None:
            node.layout = node.layout.put(key[at], TreeNode(key[at:], end))
            return
        shared = common_length(child.prefix, key[at : at + len(child.prefix)])
        if shared < len(child.prefix):
            upper = TreeNode(child.prefix[:shared])
            child.prefix = child.prefix[shared:]
            upper.layout.put(child.prefix[0], child)
            node.layout = node.layout.put(key[at], upper)
            child = upper
        node, at = child, at + shared
    node.end = end


def prefix_ids(key: bytes, hasher=None) -> Iterator[tuple[bytes, int]]:
    """An id for each sequence of first turns of ``key``, and the length of its last text. ``hasher`` has the turns before ``key``."""
    hasher = hasher or xxhash.xxh3_128()
    for end in range(WIDTH, len(key) + 1, WIDTH):
        hasher.update(key[end - WIDTH : end])
        yield hasher.digest(), int.from_bytes(key[end - LENGTH_BYTES : end], "big")


ROOT = xxhash.xxh3_128().digest()


def tree_rows(root: TreeNode, first: bytes, last: bytes) -> Iterator[dict]:
    """The nodes of a radix tree whose lowest and highest keys are ``first`` and ``last``, each behind those below it.

    Only places where a whole turn ends are nodes, at the end of a radix node's bytes or amid them.
    """
    edges = {ROOT, *(node for node, _ in prefix_ids(first)), *(node for node, _ in prefix_ids(last))}
    sums: dict[TreeNode, tuple] = {}
    # Radix nodes to visit, with the bytes since the last whole turn, the hash of all turns before, and the node there with its depth.
    stack = [(root, b"", xxhash.xxh3_128(), ROOT, 0, None)]
    while stack:
        radix, rest, hasher, above, depth, chain = stack.pop()
        if chain is None:
            path = rest + radix.prefix
            whole = len(path) - len(path) % WIDTH
            chain = [(ROOT, None, 0, 0)] if radix is root else []
            for node, length in prefix_ids(path[:whole], hasher):
                depth += 1
                chain.append((node, above, depth, length))
                above = node
            stack.append((radix, b"", None, above, depth, chain))
            stack.extend((child, path[whole:], hasher.copy(), above, depth, None) for child in radix.layout.children)
            continue
        # All below is done, and adds up.
        below = [sums.pop(child) for child in radix.layout.children]
        conv_id, n_convs, digest = radix.end or (None, 0, NO_MEMBERS)
        conv_id = min([part[0] for part in below] + ([] if conv_id is None else [conv_id]))
        n_convs += sum(part[1] for part in below)
        n_children, n_leaves, saved = (sum(part[k] for part in below) for k in (2, 3, 4))
        n_leaves = n_leaves if below else 1
        waiting = [row for part in below for row in part[5]]  # for the smallest member of the node above them
        for node, parent, level, length in reversed(chain):
            saved += (n_convs - 1) * length
            for row in waiting:
                yield row | {"parent_conv_id": None if node in edges else conv_id}
            waiting = [
                {
                    "node": node, "parent": parent, "depth": level, "conv_id": conv_id, "n_convs": n_convs, "n_children": n_children,
                    "n_leaves": n_leaves, "saved_tokens": saved, "ends_sha256": digest, "edge": node in edges,
                }
            ]
            n_children, digest = 1, NO_MEMBERS
        sums[radix] = conv_id, n_convs, n_children, n_leaves, saved, waiting
    yield from sums[root][5]


def _batches(rows: Iterator[dict], size: int = 20_000) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array([row.get(name) for row in held], kind) for name, kind in NODE_COLUMNS.items()], list(NODE_COLUMNS))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations that are equal, some thousand at a time: their path, smallest id, number and ids in one string."""
    rows = ((path, conv_id) for batch in batches for path, conv_id in zip(*(column.to_pylist() for column in batch.columns)))
    found = []
    for path, group in groupby(rows, itemgetter(0)):
        while ids := [conv_id for _, conv_id in islice(group, BLOCK_ROWS)]:
            found.append((path, ids[0], len(ids), ",".join(map(str, ids))))
            if len(found) == 5000:
                yield _member_batch(found)
                found = []
    if found:
        yield _member_batch(found)


def _member_batch(found: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.binary(), pa.int64(), pa.int64(), pa.string()))], ["path", "conv_id", "n", "members"])


def _trees(batches: Iterator[pa.RecordBatch], tree_bytes: int) -> Iterator[pa.RecordBatch]:
    """The nodes of the trees that hold a task's paths, and for each tree a row with its first and last path only."""
    blocks = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    root, first, last, held = TreeNode(b""), None, b"", 0
    for path, group in groupby(blocks, itemgetter(0)):
        conv_id, n_convs, digest = None, 0, sha256()
        for _, smallest, n, members in group:
            digest.update((members if conv_id is None else f",{members}").encode())
            conv_id = smallest if conv_id is None else conv_id
            n_convs += n
        insert(root, path, (conv_id, n_convs, digest.hexdigest()))
        first, last, held = path if first is None else first, path, held + len(path) + WIDTH
        if held >= tree_bytes:
            yield from _batches(chain(tree_rows(root, first, last), [{"first": first, "last": last}]))
            root, first, held = TreeNode(b""), None, 0
    if first is not None:
        yield from _batches(chain(tree_rows(root, first, last), [{"first": first, "last": last}]))


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What to add to the nodes that a tree shares with the next one, given the last path of the one and the first of the other."""

    def rows() -> Iterator[dict]:
        for batch in batches:
            for last, following in zip(*(column.to_pylist() for column in batch.columns)):
                shared = common_length(last, following) // WIDTH
                nodes = [(ROOT, 0), *prefix_ids(last[: shared * WIDTH])]
                saved = sum(length for _, length in nodes)
                for depth, (node, length) in enumerate(nodes):
                    # Each tree took one conversation off for every node, and counted the child that leads on. The last path is no leaf if the next goes on from it.
                    yield {
                        "node": node, "depth": depth, "n_convs": 0, "n_children": -int(depth < shared), "n_leaves": -int(shared * WIDTH == len(last)),
                        "saved_tokens": saved, "ends_sha256": NO_MEMBERS, "edge": True,
                    }
                    saved -= length

    yield from _batches(rows())


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id and path (the ids of its turns in order, as bytes) of each conversation. The texts themselves are not shuffled."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.substring(F.md5(F.concat_ws(":", F.octet_length(role), role, text)), 1, 2 * (WIDTH - LENGTH_BYTES))
    turn = F.struct("turn", F.concat(digest, F.lpad(F.hex(F.char_length(text)), 2 * LENGTH_BYTES, "0")).alias("id"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct(), allowMissingColumns=True)
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda turn: turn["id"]), "")).alias("path"))


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, tree_bytes: int = TREE_BYTES) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are in order of ``turn``, null first; those with the same number are in order of a hash of
    theirs, the same in every conversation. A null role or text counts as empty. Rows without a
    conv_id belong to no conversation. ``conversations`` (conv_id) may name some without turns.

    Returns conv_id (the smallest of the conversations that begin so), depth (number of turns),
    parent_conv_id (conv_id of the node with one turn less; null for the root, which has none),
    n_convs, n_children, n_leaves (nodes without children, this one and those below), saved_tokens
    (characters that need not be repeated if each node here and below is stored once) and
    ends_sha256 (of the ids of the conversations that end here, ascending, with commas).
    An empty table gives no rows. A conversation must fit in memory with 16 bytes for each turn.
    """
    paths = stored(conversation_paths(turns, conversations), "paths")
    members = paths.select("path", "conv_id").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    members = stored(members.mapInArrow(_members, "path binary, conv_id long, n long, members string"), "members")
    made = stored(members.repartitionByRange("path").sortWithinPartitions("path", "conv_id").mapInArrow(partial(_trees, tree_bytes=tree_bytes), NODES), "nodes")

    # One row for each tree.
    trees = made.where("first is not null").select("last", F.lead("first").over(Window.orderBy("first")).alias("following"))
    nodes = made.where("node is not null").drop("first", "last")
    shared = nodes.where("edge").unionByName(trees.where("following is not null").mapInArrow(_counted_twice, NODES).drop("first", "last"))
    edges = shared.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_MEMBERS, F.col("ends_sha256"))), F.lit(NO_MEMBERS)).alias("ends_sha256"),
    )
    edges = stored(edges, "edges")
    every = nodes.where("not edge").drop("edge").unionByName(edges)
    # A node whose parent is at an edge gets the parent's smallest member from there.
    above = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("found"))
    known = every.where("parent_conv_id is not null or parent is null").withColumn("found", F.lit(None).cast("long"))
    asked = every.where("parent_conv_id is null and parent is not null").join(above, "parent")
    return known.unionByName(asked).select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "found").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
