"""The tree of openings that conversations share, and the text that sharing them saves.

Conversations that start with the same turns run through the same nodes. Distinct conversations are
sorted and written as balanced parentheses, one pair for each node, in shards of bounded size. The
closing parenthesis of a node delimits its subtree; counts and sums up to either end then give leaves,
members and savings without walking the tree. Nodes above the shards, which many shards share, take
their sums from the shards below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldvalue.llm.common import cut
from fieldvalue.session import ship_library

#: Turns that the distinct conversations of one shard hold together, at most; one longer conversation is a shard.
SHARD_TURNS = 200_000
#: Conversation ids that are joined into one piece of text at most, when the ids that end at a node are hashed.
PIECE_IDS = 50_000
ROOT = b"\0" * 16
ROWS_AT_ONCE = 500


class Parentheses:
    """A balanced sequence of parentheses with the least excess of each block, and of each pair of blocks above."""

    BLOCK = 64

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        self.excess = np.cumsum(np.where(opens, 1, -1))
        blocks = 1 << max(0, int(np.ceil(np.log2(max(1, len(opens)) / self.BLOCK))))
        padded = np.full(blocks * self.BLOCK, len(opens) + 1)
        padded[:len(opens)] = self.excess
        self.padded = padded.reshape(blocks, self.BLOCK)
        levels = [self.padded.min(1)]
        while len(levels[-1]) > 1:
            levels.append(levels[-1].reshape(-1, 2).min(1))
        self.levels = levels

    def find_close(self, at: np.ndarray) -> np.ndarray:
        """Where the parentheses that open at `at` close: the next place with less excess."""
        goal, block = self.excess[at] - 1, at // self.BLOCK
        inside = (self.padded[block] <= goal[:, None]) & (np.arange(self.BLOCK) > (at % self.BLOCK)[:, None])
        close = np.where(inside.any(1), block * self.BLOCK + inside.argmax(1), -1)
        rest = np.flatnonzero(close < 0)
        node, level, goal = block[rest], np.zeros(len(rest), np.int64), goal[rest]
        seek = np.ones(len(rest), bool)  # climb until a block to the right goes low enough
        while seek.any():
            for i, least in enumerate(self.levels):
                here = np.flatnonzero(seek & (level == i))
                right = node[here] + 1
                hit = (node[here] % 2 == 0) & (right < len(least))
                hit[hit] = least[right[hit]] <= goal[here[hit]]
                node[here] = np.where(hit, right, node[here] // 2)
                level[here] += ~hit
                seek[here[hit]] = False
        for i in range(len(self.levels) - 1, 0, -1):  # and back down to the first such block
            here = np.flatnonzero(level == i)
            left = node[here] * 2
            node[here] = left + (self.levels[i - 1][left] > goal[here])
            level[here] = i - 1
        close[rest] = node * self.BLOCK + (self.padded[node] <= goal[:, None]).argmax(1)
        return close


def _least_in(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The least of `values` in each range, from the least of all runs whose length is a power of two."""
    runs = [values]
    while 2 << (len(runs) - 1) <= len(values):
        half = 1 << (len(runs) - 1)
        runs.append(np.minimum(runs[-1][:-half], runs[-1][half:]))
    power = np.frexp(stop - start)[1] - 1
    out = np.empty(len(start), values.dtype)
    for k in np.unique(power):
        at = np.flatnonzero(power == k)
        out[at] = np.minimum(runs[k][start[at]], runs[k][stop[at] - (1 << int(k))])
    return out


def tree_nodes(paths: list[list[bytes]], chars: list[list[int]], members: list[int], ids: list[int], above: int) -> dict[str, np.ndarray]:
    """The nodes below depth `above` of the conversations `paths`, which are distinct and sorted.

    A path lists a conversation's nodes from the root on; all share their first `above` nodes (at least
    the root) and go deeper.
    """
    opens: list[bool] = []
    node, parent, depth, size, at_end, least = [], [], [], [], [], []
    before: list[bytes] = paths[0][:above]
    for path, sizes, many, first in zip(paths, chars, members, ids):
        shared = above
        while shared < len(before) and shared < len(path) and before[shared] == path[shared]:
            shared += 1
        opens += [False] * (len(before) - shared) + [True] * (len(path) - shared)
        node += path[shared:]
        parent += path[shared - 1:-1]
        depth += range(shared, len(path))
        size += sizes[shared:]
        at_end += [0] * (len(path) - shared)
        least += [np.iinfo(np.int64).max] * (len(path) - shared)
        at_end[-1], least[-1] = many, first
        before = path
    opens += [False] * (len(before) - above)

    tree = Parentheses(np.array(opens))
    at = np.flatnonzero(tree.opens)
    close = tree.find_close(at)
    rank = np.concatenate(([0], np.cumsum(tree.opens)))  # opening parentheses before each place
    first, last = rank[at], rank[close]

    def within(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[last] - sums[first]

    leaf = ~tree.opens[at + 1]
    # A node's children close where the excess is back at the node's own.
    level = tree.excess * len(opens) + np.arange(len(opens))
    closing = np.sort(level[~tree.opens])
    children = np.searchsorted(closing, tree.excess[at] * len(opens) + close) - np.searchsorted(closing, tree.excess[at] * len(opens) + at)
    convs = within(np.array(at_end))
    return {"node": np.array(node, object), "parent": np.array(parent, object), "depth": np.array(depth),
            "conv_id": _least_in(np.array(least), first, last), "n_convs": convs, "n_children": children,
            "n_leaves": within(leaf), "saved_tokens": within((convs - 1) * np.array(size))}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, of which only a few are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield from zip(*(c.to_pylist() for c in batch.slice(start, ROWS_AT_ONCE).columns))


def _batched(rows: Iterator[tuple], columns: list[tuple[str, pa.DataType]]) -> Iterator[pa.RecordBatch]:
    names, kinds = zip(*columns)
    while part := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.record_batch([pa.array(v, k) for v, k in zip(zip(*part), kinds)], list(names))


def _path_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key of each node that a conversation runs through; a key stands for all turns up to there."""
    def path(turns: list[bytes]) -> list[bytes]:
        return list(accumulate(turns, lambda key, turn: hashlib.blake2b(key + turn, digest_size=16).digest(), initial=ROOT))

    paths = ((conv, path(turns), [0, *chars]) for conv, turns, chars in _rows(batches))
    yield from _batched(paths, [("conv_id", pa.int64()), ("path", pa.list_(pa.binary())), ("chars", pa.list_(pa.int64()))])


def _shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of each shard, one shard after the other. The topmost ones list the nodes above them."""
    for _, members in groupby(_rows(batches), lambda row: row[0]):
        rows = sorted(members, key=lambda row: row[1])
        _, paths, chars, many, ids, above = zip(*rows)
        found = tree_nodes(paths, chars, many, ids, above[0])
        over = [paths[0][:above[0]] if depth == above[0] else None for depth in found["depth"]]
        yield pa.record_batch(
            [pa.array(v.tolist(), pa.binary() if v.dtype == object else pa.int64()) for v in found.values()]
            + [pa.array(over, pa.list_(pa.binary()))], [*found, "over"])


def _piece_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of conversations that end at the same node, joined to texts of limited length; rows come sorted."""
    def pieces() -> Iterator[tuple]:
        for end, rows in groupby(_rows(batches), lambda row: row[0]):
            while part := [conv for _, conv in islice(rows, PIECE_IDS)]:
                yield end, part[0], ",".join(map(str, part))

    yield from _batched(pieces(), [("node", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])


def _hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One hash over all pieces of each node, read in order and never held together."""
    def hashes() -> Iterator[tuple]:
        for end, rows in groupby(_rows(batches), lambda row: row[0]):
            state = hashlib.sha256(next(rows)[2].encode())
            for _, _, ids in rows:
                state.update(b"," + ids.encode())
            yield end, state.hexdigest()

    yield from _batched(hashes(), [("node", pa.binary()), ("ends_sha256", pa.string())])


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path (its nodes from the root on) and chars (of each node's last turn)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"),
                    F.unhex(F.left(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), F.lit(32))).alias("key"),
                    F.length(text).cast("long").alias("chars"))
    told = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    if ids is not None:
        told = told.join(ids.select("conv_id").filter("conv_id is not null").distinct(), "conv_id", "full")
    listed = told.select(F.col("conv_id").cast("long"), F.coalesce("turns.key", F.array().cast("array<binary>")).alias("keys"),
                         F.coalesce("turns.chars", F.array().cast("array<long>")).alias("chars"))
    return listed.mapInArrow(_path_batches, "conv_id long, path array<binary>, chars array<long>")


def _with_depth_above(paths: DataFrame, shard_turns: int) -> DataFrame:
    """`paths` with the number of first nodes (`above`) whose subtrees are too large for one shard; the root always is."""
    below = paths.select(F.explode(F.expr("slice(path, 2, size(path))")).alias("node"), F.size("path").alias("turns"), "path")
    large = below.groupBy("node").agg(F.sum("turns").alias("turns"), F.count("*").alias("paths")).filter(
        (F.col("turns") > shard_turns) & (F.col("paths") > 1)).select("node")
    above = below.join(large, "node").groupBy(F.col("path")).agg(F.count("*").alias("more"))
    return paths.join(above, "path", "left").withColumn("above", (1 + F.coalesce("more", F.lit(0))).cast("int")).drop("more")


def _upper_nodes(paths: DataFrame, lower: DataFrame) -> DataFrame:
    """The nodes above all shards, with sums over the topmost nodes of the shards and over one another."""
    reached = paths.select("members", "conv_id", "path", "chars", F.explode(F.sequence(F.lit(1), "above")).alias("i"))
    nodes = reached.groupBy(F.expr("slice(path, 1, i)").alias("over"), F.expr("chars[i - 1]").alias("size")).agg(
        F.sum("members").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    nodes = cut(nodes.withColumn("own", (F.col("n_convs") - 1) * F.col("size")).withColumn("node", F.element_at("over", -1)))
    given = lower.filter("over is not null").select("over", F.size("over").alias("parent_at"), "n_leaves", "saved_tokens").unionByName(
        nodes.select("over", (F.size("over") - 1).alias("parent_at"), F.lit(0).alias("n_leaves"), F.col("own").alias("saved_tokens")))
    sums = given.select(F.posexplode("over").alias("i", "node"), "parent_at", "n_leaves", "saved_tokens").groupBy("node").agg(
        F.sum((F.col("i") + 1 == F.col("parent_at")).cast("long")).alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    return nodes.join(sums, "node").select(
        "node", F.get("over", F.size("over") - 2).alias("parent"), (F.size("over") - 1).cast("long").alias("depth"), "conv_id",
        "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens")


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct opening (node) of the conversations in `turns` (conv_id, turn, role, text).

    Gives node and parent (keys), conv_id (the smallest that starts so), parent_conv_id, depth in turns, n_convs,
    n_children, n_leaves (openings below or here that no conversation continues), saved_tokens (characters
    that are stored once instead of once per conversation, here and below) and ends_sha256, a hash over the
    ids of the conversations that end here. Ids are whole numbers; `ids` may name conversations
    without turns. Null turns come first, and rows with equal turns keep a fixed order; null roles and texts count
    as empty; repeated rows are turns of their own; rows without an id are left out. Texts may be of any length, but
    the keys of one conversation's turns must fit in a task. Other columns are ignored. No conversations, no nodes.
    """
    ship_library(turns.sparkSession)
    conversations = cut(conversation_paths(turns, ids))
    distinct = conversations.groupBy("path", "chars").agg(F.count("*").alias("members"), F.min("conv_id").alias("conv_id"))
    paths = cut(_with_depth_above(distinct, shard_turns))
    shards = paths.filter("size(path) > above").select(
        F.expr("path[above]").alias("shard"), "path", "chars", "members", "conv_id", "above")
    lower = cut(shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        _shard_batches, "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, "
                        "n_leaves long, saved_tokens long, over array<binary>"))
    ends = conversations.select(F.element_at("path", -1).alias("node"), "conv_id")
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        _piece_batches, "node binary, first long, ids string")
    hashes = pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hash_batches, "node binary, ends_sha256 string")
    nodes = lower.drop("over").unionByName(_upper_nodes(paths, lower))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").join(hashes, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
