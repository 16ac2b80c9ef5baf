"""The tree of shared conversation beginnings, as needed to train on each beginning only once.

A node stands for all conversations that start with the same turns.
Conversations are cut into shards of neighbouring ids. In a shard, each turn at
each position has a bitmap of the conversations that have it there. Walking down
from the root, the bitmap of a node and that of a next turn intersect in a
child; its bits count its conversations, and those without a next turn end
there. Nodes of different shards are the same if their turns are.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.common import stored

# Conversations and turns after which a shard is full; one conversation is never split.
SHARD_CONVERSATIONS = 1024
SHARD_TURNS = 100_000

NODES = (
    "shard long, place int, parent int, depth int, path binary, words long, conv_id long, n_convs long, "
    "inner boolean, ends string"
)
PARTIAL = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, shard long, ends string"
)
RESULT = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)


def bits(bitmap: int) -> Iterator[int]:
    """The places of the ones in a bitmap, ascending."""
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> list[tuple]:
    """The nodes of one shard, parents before children, in the columns of NODES.

    ``ids`` ascend; ``turns`` holds the (digest, words) of each conversation's turns.
    """
    having: dict[tuple[int, bytes], int] = defaultdict(int)
    longer: dict[int, int] = defaultdict(int)
    for i, conversation in enumerate(turns):
        for position, (turn, _) in enumerate(conversation):
            having[position, turn] |= 1 << i
            longer[position] |= 1 << i
    nodes: list[tuple] = []
    stack = [(b"", 0, -1, (1 << len(ids)) - 1, 0)]
    while stack:
        path, depth, parent, members, words = stack.pop()
        going_on = members & longer[depth]
        ends = ",".join(str(ids[i]) for i in bits(members ^ going_on))
        place = len(nodes)
        least = ids[next(bits(members))]
        nodes.append((ids[0], place, parent, depth, path, words, least, members.bit_count(), going_on > 0, ends))
        while going_on:
            turn, words = turns[next(bits(going_on))][depth]
            child = members & having[depth, turn]
            going_on ^= child
            stack.append((xxhash.xxh3_128_digest(path + turn), depth + 1, place, child, words))
    return nodes


def _all_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of every shard, from turns sorted by conversation and position."""
    kinds = (
        pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(),
        pa.string(),
    )
    names = [c.split()[0] for c in NODES.split(", ")]

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*shard_nodes(ids, turns)), kinds)], names
        )

    ids: list[int] = []
    turns: list[list[tuple[bytes, int]]] = []
    held = 0
    for batch in batches:
        for conv_id, turn, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "words"))):
            if not ids or conv_id != ids[-1]:
                if len(ids) >= SHARD_CONVERSATIONS or held >= SHARD_TURNS:
                    yield packed()
                    ids, turns, held = [], [], 0
                ids.append(conv_id)
                turns.append([])
            if turn is not None:
                turns[-1].append((turn, words))
                held += 1
    if ids:
        yield packed()


def _subtrees(nodes: pd.DataFrame) -> pd.DataFrame:
    """Sums over the subtrees of one shard.

    Every node of the whole tree counts in one shard only, that of its smallest
    conversation, where all nodes above it are present too.
    """
    nodes = nodes.sort_values("place")
    parent = nodes["parent"].tolist()
    own = (nodes["least"] == nodes["conv_id"]).to_numpy()
    children = [0] * len(parent)
    leaves = (own & ~nodes["inner"].to_numpy(bool)).astype(int).tolist()
    saved = (own * (nodes["n_convs"] - 1) * nodes["words"]).tolist()
    for i in range(len(parent) - 1, 0, -1):
        up = parent[i]
        children[up] += int(own[i])
        leaves[up] += leaves[i]
        saved[up] += saved[i]
    least = nodes["conv_id"].to_numpy()
    return pd.DataFrame(
        {
            "conv_id": least,
            "depth": nodes["depth"].to_numpy(),
            "parent_conv_id": pd.array([None, *least[parent[1:]]], "Int64"),
            "n_convs": nodes["n_convs"].to_numpy(),
            "n_children": children,
            "n_leaves": leaves,
            "saved_tokens": saved,
            "shard": nodes["shard"].to_numpy(),
            "ends": nodes["ends"].to_numpy(),
        }
    )


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node from its rows of all shards, sorted by node and shard; lists of ends are only streamed."""
    names = [c.split()[0] for c in RESULT.split(", ")]

    def packed(rows: list[list]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 7 + [pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    node, digest, empty = None, None, True
    for batch in batches:
        done = []
        for *row, _, ends in zip(*(c.to_pylist() for c in batch.columns)):
            if node is None or node[:2] != row[:2]:
                if node is not None:
                    done.append([*node, digest.hexdigest()])
                node, digest, empty = row, hashlib.sha256(), True
            else:
                node[4:] = [a + b for a, b in zip(node[4:], row[4:])]
            if ends:
                digest.update(ends.encode() if empty else b"," + ends.encode())
                empty = False
        if done:
            yield packed(done)
    if node is not None:
        yield packed([[*node, digest.hexdigest()]])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, ties by a digest of their
    contents; null role and text count as empty. ``conversations`` may name
    further conv_ids, which have no turns. Rows without a conv_id are left out,
    other columns are not read. Without conversations there are no nodes.

    Returns one row per node: conv_id (its smallest conversation), depth (number
    of turns; the root has none), parent_conv_id, n_convs, n_children, n_leaves
    (in its subtree), saved_tokens (words of the subtree that need no second
    reading because conversations share them) and ends_sha256 (of the
    comma-joined ids of the conversations that end there).

    A turn that a third of all conversations share is one row per shard. The
    turns of a single conversation must fit into a task's memory as digests.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    if conversations is not None:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))
        rows = rows.unionByName(named, allowMissingColumns=True)

    nodes = stored(
        rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "digest").mapInArrow(_all_nodes, NODES),
        "prefix-nodes",
    )
    same = Window.partitionBy("path")
    known = nodes.select(
        "shard", "place", "parent", "depth", "words", "ends",
        F.col("conv_id").alias("least"),
        F.min("conv_id").over(same).alias("conv_id"),
        F.sum("n_convs").over(same).alias("n_convs"),
        F.max("inner").over(same).alias("inner"),
    )
    return (
        known.groupBy("shard")
        .applyInPandas(_subtrees, PARTIAL)
        .repartition("conv_id", "depth")
        .sortWithinPartitions("conv_id", "depth", "shard")
        .mapInArrow(_merged, RESULT)
    )
