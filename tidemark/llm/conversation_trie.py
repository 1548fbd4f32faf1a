"""The prefix trie of conversations, built in sorted shards.

A conversation is a path of turns, and a node of the trie is a distinct sequence
of first turns. Conversations that share a node also share the work of reading
it, which is what the counts are for: they show how much of a chat corpus is
repeated openings.

Paths are sorted and cut into shards of similar size. The trie of the paths at
which they are cut, the skeleton, holds every node that can reach into several
shards; it is small and known to all tasks. Each task goes through its sorted
shard once and finishes all other nodes alone. For skeleton nodes it gives
partial counts, which are then added up. A group of equal conversations can be
cut between any two ids, so no shard depends on how often a conversation repeats.

Turns are compared by 128 bits of a SHA-256 hash and their length. A null role or
text is the same as an empty one. Null turn numbers come first, and turns with
equal numbers are ordered by that hash. Turns without a ``conv_id`` belong to no
conversation. Without any conversation there is no node, not even the root.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.catalog import materialize

# A step of a path: 16 bytes of hash, 4 bytes for the length of the text.
STEP = 20
TURNS_PER_SHARD = 20_000
MOST_SHARDS = 10_000
SAMPLES_PER_SHARD = 20

_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, node long, parent_node long, shard long, ends string")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, the steps of its turns in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    step = F.concat(F.substring(said, 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn"), step.alias("step")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    steps = F.transform(F.sort_array(F.collect_list("at")), lambda at: at["step"])
    return (rows.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
            .agg(F.unhex(F.array_join(steps, "")).alias("path")))


def shared_steps(a: bytes, b: bytes) -> int:
    """The number of first steps that two paths share."""
    low, high = 0, min(len(a), len(b)) // STEP
    while low < high:  # a binary search, since slices compare fast
        middle = (low + high + 1) // 2
        if a[:middle * STEP] == b[:middle * STEP]:
            low = middle
        else:
            high = middle - 1
    return low


def choose_cuts(sample: list[tuple[bytes, int]], n_shards: int) -> list[tuple[bytes, int]]:
    """Up to ``n_shards - 1`` cuts (path, conv_id) at equal distances in the
    sample. Each path is cut after the first step that separates it from the one
    before; only among equal paths does the id matter."""
    sample = sorted(sample)
    places = sorted({len(sample) * k // n_shards for k in range(1, n_shards)} - {0})
    cuts = []
    for k in places:
        (before, _), (path, conv_id) = sample[k - 1], sample[k]
        cuts.append((path, conv_id) if path == before
                    else (path[:(shared_steps(before, path) + 1) * STEP], -(1 << 63)))
    return cuts


class Skeleton:
    """The trie of the cuts' paths. Node 0 is the root; a child's number is
    greater than its parent's."""

    def __init__(self, cuts: list[tuple[bytes, int]]):
        self.children: list[dict[bytes, int]] = [{}]
        self.parent, self.depth, self.text_bytes = [-1], [0], [0]
        for path, _ in cuts:
            node = 0
            for k in range(0, len(path), STEP):
                step = path[k:k + STEP]
                if step not in self.children[node]:
                    self.children[node][step] = len(self.children)
                    self.children.append({})
                    self.parent.append(node)
                    self.depth.append(self.depth[node] + 1)
                    self.text_bytes.append(int.from_bytes(step[16:], "big"))
                node = self.children[node][step]

    def combine(self, partial: dict[int, tuple], ends: dict[int, str]) -> list[tuple]:
        """Finished rows of the skeleton nodes. ``partial`` holds for each node
        its smallest member, members, and the children, leaves and saved tokens
        of the subtrees that shards finished."""
        n = len(self.parent)
        first, members, children, leaves, saved = (list(c) for c in zip(*(partial[k] for k in range(n))))
        for k in range(n - 1, -1, -1):
            leaves[k] = leaves[k] if children[k] else 1
            saved[k] += (members[k] - 1) * self.text_bytes[k]
            if k:
                p = self.parent[k]
                children[p] += 1
                leaves[p] += leaves[k]
                saved[p] += saved[k]
        none = hashlib.sha256().hexdigest()
        return [(k, first[k], self.depth[k], first[self.parent[k]] if k else None, members[k], children[k], leaves[k],
                 saved[k], ends.get(k, none)) for k in range(n)]


class _Open:
    """A node whose subtree is being read."""

    __slots__ = ("node", "text_bytes", "first", "members", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, node: int | None, text_bytes: int):
        self.node, self.text_bytes = node, text_bytes
        self.first, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends: list[str] = []
        self.waiting: list[list] = []  # rows of finished children, which lack the parent's conv_id


def shard_nodes(rows: Iterator[tuple[int, bytes, int]], skeleton: Skeleton) -> Iterator[list]:
    """Nodes of the sorted (shard, path, conv_id) ``rows`` in the order of ``_NODES``."""
    stack: list[_Open] = []
    shard, last = None, b""

    def close() -> Iterator[list]:
        top, depth = stack.pop(), len(stack)
        ends = ",".join(top.ends)
        parent = stack[-1] if stack else None
        if parent is not None:
            parent.members += top.members
            parent.first = top.first if parent.first is None else min(parent.first, top.first)
        if top.node is not None:
            yield [top.first, depth, None, top.members, top.children, top.leaves, top.saved, None, top.node, None,
                   shard, ends]
            return
        leaves = top.leaves if top.children else 1
        saved = top.saved + (top.members - 1) * top.text_bytes
        row = [top.first, depth, None, top.members, top.children, leaves, saved,
               hashlib.sha256(ends.encode()).hexdigest(), None, parent.node, shard, None]
        parent.children += 1
        parent.leaves += leaves
        parent.saved += saved
        for child in top.waiting:
            child[2] = top.first
            yield child
        if parent.node is None:
            parent.waiting.append(row)
        else:
            yield row

    for at, path, conv_id in rows:
        if at != shard:
            while stack:
                yield from close()
            shard, last, stack = at, b"", [_Open(0, 0)]
        shared = shared_steps(last, path)
        while len(stack) > shared + 1:
            yield from close()
        for k in range(shared * STEP, len(path), STEP):
            parent = stack[-1].node
            node = None if parent is None else skeleton.children[parent].get(path[k:k + STEP])
            stack.append(_Open(node, int.from_bytes(path[k + 16:k + STEP], "big")))
        top = stack[-1]
        top.members += 1
        top.first = conv_id if top.first is None else min(top.first, conv_id)
        top.ends.append(str(conv_id))
        last = path
    while stack:
        yield from close()


def _batches(rows: Iterator[list], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    part: list[list] = []
    for row in rows:
        part.append(row)
        if len(part) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
            part = []
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` can name conversations without any turn, which end at the
    root. A node's members are the conversations that start with it: ``conv_id``
    is the smallest, ``n_convs`` their number, and ``ends_sha256`` the hash of the
    ids, ascending and joined by commas, of those that end there. ``depth`` is the
    number of turns, ``parent_conv_id`` the parent's ``conv_id``, ``n_children`` the
    number of longer nodes right below and ``n_leaves`` that of the childless nodes
    in its subtree. ``saved_tokens`` counts the text bytes in the subtree that need
    not be read again if each node is read once.
    """
    spark = turns.sparkSession
    paths = materialize(spark, conversation_paths(turns, conversations), "conversation-paths")
    n_convs, n_turns = paths.select(F.count("*"), F.sum(F.expr(f"octet_length(path) div {STEP}"))).first()
    n_shards = min(MOST_SHARDS, (n_turns or 0) // TURNS_PER_SHARD + 1)
    # A sample of bounded size: SAMPLES_PER_SHARD conversations a shard on average.
    one_in = max(1, n_convs // (n_shards * SAMPLES_PER_SHARD))
    sample = paths.where(F.pmod(F.xxhash64("conv_id"), F.lit(one_in)) == 0) if n_shards > 1 else paths.limit(0)
    cuts = choose_cuts([(bytes(r["path"]), r["conv_id"]) for r in sample.collect()], n_shards)
    skeleton = Skeleton(cuts)
    shared = spark.sparkContext.broadcast((cuts, skeleton))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column(1).to_pylist(), batch.column(0).to_pylist())
            shard = pa.array([bisect_right(shared.value[0], key) for key in keys], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, shard], names=["conv_id", "path", "shard"])

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in
                zip(*(batch.column(c).to_pylist() for c in ("shard", "path", "conv_id"))))
        yield from _batches(shard_nodes(rows, shared.value[1]), schema)

    def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, seen = None, None
        for batch in batches:
            for k, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if k != node:
                    if seen is not None:
                        yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": seen.hexdigest()}])
                    node, seen = k, hashlib.sha256(ends.encode())
                else:
                    seen.update(b"," + ends.encode())
        if seen is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": seen.hexdigest()}])

    schema = to_arrow_schema(StructType.fromDDL(_NODES))
    nodes = materialize(spark, paths.mapInArrow(deal, "conv_id long, path binary, shard int")
                        .repartitionById(len(cuts) + 1, F.col("shard")).sortWithinPartitions("shard", "path", "conv_id")
                        .mapInArrow(read_shards, _NODES), "conversation-nodes")

    # The skeleton has a row per node of a trie that the driver holds already.
    parts = nodes.where(F.col("node").isNotNull())
    partial = {r[0]: tuple(r)[1:] for r in parts.groupBy("node").agg(
        F.min("conv_id"), F.sum("n_convs"), F.sum("n_children"), F.sum("n_leaves"), F.sum("saved_tokens")).collect()}
    # Ids are hashed one after another, as the hash demands, but never held together.
    ends = dict(map(tuple, parts.where("ends <> ''").select("node", "ends", "shard").repartition("node")
                    .sortWithinPartitions("node", "shard").select("node", "ends")
                    .mapInArrow(hash_ends, "node long, ends_sha256 string").collect()))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    top = spark.createDataFrame(skeleton.combine(partial, ends) if partial else [],
                                "node long, conv_id long, depth long, parent_conv_id long, n_convs long, "
                                "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    parents = top.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent"))
    below = (nodes.where(F.col("node").isNull()).join(F.broadcast(parents), "parent_node", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "parent")))
    return below.select(columns).unionByName(top.select(columns))
