"""A prefix trie over conversations: shared openings, and the text a prompt cache saves.

A node is a distinct sequence of first turns.  The trie is built by peeling:
starting at the deepest node, conversations that end there are merged with
what is left of longer ones, the node's figures are final, its last turn is
stripped, and what it gathered moves on to the node before it.

Each conversation is a path, a string of one fixed-size entry per turn that
names the whole opening up to that turn.  Sorted paths keep every branch
together, so a task peels a branch as soon as the next path leaves it and
holds one path at a time, however deep it is and however many conversations
share an opening.  Only nodes on the first and the last path of a task may
have members elsewhere; they are merged in a second, small step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.joins import join_small
from marketbars.session import new_work_dir

#: Bytes per turn in a path: 16 name the opening up to the turn, 8 hold the size of the turn's text.
ENTRY = 24
#: Children of one node that wait for its name at a time.
WAITING = 10_000
_FIELDS = {"key": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "size": pa.int64(), "conv_id": pa.int64(),
           "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(),
           "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "state": pa.string()}
_NODES = ", ".join(f"{n} {({pa.binary(): 'binary', pa.int64(): 'bigint', pa.string(): 'string'})[t]}" for n, t in _FIELDS.items())
_NO_ENDS = hashlib.sha256().hexdigest()


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and turns, an array of (digest, size).

    Turns are ordered by ``turn``, null first; turns of the same number by
    their digest.  A null role or text counts as empty, and repeated rows are
    turns of their own.  Rows without a conv_id are left out.  Equal digests
    mean equal role and text; ``size`` is the text's length in UTF-8 bytes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.struct(F.col("turn"), digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size")).alias("_turn"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
    return ordered.select("conv_id", F.transform("_turns", lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns"))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """conv_id and path of each sequence of turns."""
    for batch in batches:
        paths = []
        for turns in batch.column(1):
            key, entries = b"", []
            for turn in turns.values or [] if turns.is_valid else []:
                key = hashlib.blake2b(key + turn["digest"].as_py(), digest_size=16).digest()
                entries.append(key + turn["size"].as_py().to_bytes(8, "big"))
            paths.append(b"".join(entries))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.binary())], names=["conv_id", "path"])


def _same_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge neighbouring conversations of equal path: the path, its least conv_id, their number and listed ids."""
    for batch in batches:
        merged: list[list] = []
        for conv, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if not merged or merged[-1][0] != path:
                merged.append([path, conv, []])
            merged[-1][2].append(str(conv))
        yield pa.RecordBatch.from_arrays([
            pa.array([m[0] for m in merged], pa.binary()), pa.array([m[1] for m in merged], pa.int64()),
            pa.array([len(m[2]) for m in merged], pa.int64()), pa.array([",".join(m[2]) for m in merged], pa.string()),
        ], names=["path", "conv_id", "n", "ids"])


class _Node:
    """A node on the path that is being peeled, with what it has gathered so far."""

    __slots__ = ("key", "parent", "depth", "size", "conv", "convs", "children", "leaves", "saved", "ends", "waiting", "shared", "named")

    def __init__(self, key: bytes, parent: bytes | None, depth: int, size: int, shared: bool):
        self.key, self.parent, self.depth, self.size, self.shared = key, parent, depth, size, shared
        self.conv, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends, self.waiting, self.named = None, [], False

    def end(self, conv: int, n: int, ids: str) -> None:
        """Merge ``n`` conversations that end here; later calls bring larger ids."""
        if self.ends is None:
            self.ends = hashlib.sha256(ids.encode())
        else:
            self.ends.update(b"," + ids.encode())
        self.meet(conv, n)

    def meet(self, conv: int, n: int) -> None:
        self.conv = conv if self.conv is None else min(self.conv, conv)
        self.convs += n

    def settle(self) -> None:
        """Complete the figures once all members are known."""
        self.leaves = self.leaves if self.children else 1
        self.saved += (self.convs - 1) * self.size

    def gather(self, child: _Node) -> None:
        """Take over a finished child, whose last turn is stripped."""
        self.meet(child.conv, child.convs)
        self.children += 1
        self.leaves += child.leaves
        self.saved += child.saved

    def row(self, state: str, parent_conv: int | None = None) -> tuple:
        ends = self.ends if isinstance(self.ends, str | None) else self.ends.hexdigest()
        return (self.key, self.parent, self.depth, self.size, self.conv, parent_conv, self.convs,
                self.children, self.leaves, self.saved, ends or _NO_ENDS, state)


def _strip(stack: list[_Node]) -> Iterator[tuple]:
    """Finish the deepest node of ``stack`` and strip its last turn.

    Rows are ``done``, ``unnamed`` (the parent's conv_id is still to be looked
    up), ``name`` (a node that others look up) or ``shared`` (figures of one task).
    """
    node = stack.pop()
    if node.shared:
        yield from (child.row("unnamed") for child in node.waiting)
        yield node.row("shared")
        return
    node.settle()
    yield from (child.row("done", node.conv) for child in node.waiting)
    if node.named:
        yield node.row("name")
    node.waiting, parent = [], stack[-1]
    parent.gather(node)
    if parent.shared:
        yield node.row("unnamed")
    else:
        parent.waiting.append(node)
        if len(parent.waiting) == WAITING:
            yield from (child.row("unnamed") for child in parent.waiting)
            parent.waiting, parent.named = [], True


def peel(sequences: Iterator[tuple[bytes, int, int, str]]) -> Iterator[tuple]:
    """Rows of all nodes on sorted (path, conv_id, number, ids)."""
    stack, last = [], None
    for path, conv, n, ids in sequences:
        if last is None:
            stack.append(_Node(b"", None, 0, 0, True))
        common = 0
        while common < min(len(path), len(last or b"")) and path[common:common + ENTRY] == last[common:common + ENTRY]:
            common += ENTRY
        while len(stack) > common // ENTRY + 1:
            yield from _strip(stack)
        for at in range(common, len(path), ENTRY):
            entry = path[at:at + ENTRY]
            stack.append(_Node(entry, stack[-1].key, len(stack), int.from_bytes(entry[16:], "big"), last is None))
        stack[-1].end(conv, n, ids)
        last = path
    for node in stack:
        node.shared = True
    while stack:
        yield from _strip(stack)


def _batches(rows: Iterator[tuple], size: int = 5_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), _FIELDS.values())], names=list(_FIELDS))
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), _FIELDS.values())], names=list(_FIELDS))


def _peel_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches(peel(row for batch in batches for row in zip(*[c.to_pylist() for c in batch.columns])))


def _merge_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Peel the nodes that several tasks have figures of, from the deepest up."""
    nodes: dict[bytes, _Node] = {}
    for batch in batches:
        for r in batch.to_pylist():
            node = nodes.get(r["key"])
            if node is None:
                node = nodes[r["key"]] = _Node(r["key"], r["parent"], r["depth"], r["size"], False)
            if r["n_convs"]:
                node.meet(r["conv_id"], r["n_convs"])
            node.children += r["n_children"]
            node.leaves += r["n_leaves"]
            node.saved += r["saved_tokens"]
            if r["ends_sha256"] != _NO_ENDS:
                node.ends = r["ends_sha256"]
    ordered = sorted(nodes.values(), key=lambda node: -node.depth)
    for node in ordered:
        node.settle()
        if node.depth:
            nodes[node.parent].gather(node)
    return _batches(node.row("done", nodes[node.parent].conv if node.depth else None) for node in ordered)


def build_trie(sequences: DataFrame) -> DataFrame:
    """One row per node of the trie over ``sequences`` (conv_id, turns as ``turn_sequences`` gives them).

    A conversation belongs to every node whose turns it starts with, and all
    belong to the root, which has no turns.  Columns: conv_id (least member),
    depth (turns), parent_conv_id (null for the root), n_convs (members),
    n_children, n_leaves (nodes without children in the subtree),
    saved_tokens (text bytes that need not be processed again if each node's
    last text is processed once, summed over the subtree) and ends_sha256
    (digest of the comma-joined ids that end at the node, in ascending order).
    Empty and null ``turns`` end at the root.  Without conversations there are
    no nodes.
    """
    spark = sequences.sparkSession

    def stored(df: DataFrame, purpose: str) -> DataFrame:
        path = new_work_dir(spark, purpose)
        df.write.parquet(path)
        return spark.read.parquet(path)

    paths = stored(sequences.select("conv_id", "turns").mapInArrow(_paths, "conv_id bigint, path binary"), "conversation-paths")
    # Copies of one conversation are spread over tasks and reach the next step as a few rows.
    merged = stored(paths.orderBy("path", "conv_id").mapInArrow(_same_paths, "path binary, conv_id bigint, n bigint, ids string"), "merged-paths")
    nodes = stored(merged.repartitionByRange("path").sortWithinPartitions("path", "conv_id").mapInArrow(_peel_task, _NODES), "trie-nodes")
    # Two paths per task at most.
    shared = stored(nodes.filter("state = 'shared'").coalesce(1).mapInArrow(_merge_shared, _NODES), "shared-nodes")

    names = shared.union(nodes.filter("state = 'name'")).select(F.col("key").alias("parent"), F.col("conv_id").alias("_parent_conv"))
    named = join_small(nodes.filter("state = 'unnamed'"), names, "parent").withColumn("parent_conv_id", F.col("_parent_conv"))
    every = shared.unionByName(nodes.filter("state = 'done'")).unionByName(named.drop("_parent_conv"))
    return every.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
