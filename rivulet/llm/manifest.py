"""Merkle manifest of a dataset: one root digest, and a proof for every record.

Records of one partition value are the leaves of a tree in which every ``FAN`` neighbours
have a common parent; the roots of these trees are the leaves of a last one. A record and the
digests beside its way up are enough to check it against the root.

Trees are worked by time-forward processing. Spark's sorted shuffle holds the queue of
messages outside memory: it deals each tree in pieces of ``PIECE`` neighbours, complete
subtrees of bounded size. Inside a piece a priority queue, ordered by node label, delivers child
digests to parents. Pieces send their own digest on to the next round. A sweep in reversed
order then delivers what lies beside each node down to the leaves.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.operators.relational import assign_dense_ids
from rivulet.session import run_dir

FAN = 8
PIECE_LEVELS = 4
PIECE = FAN**PIECE_LEVELS
NODE = "tree long, place long, size long, digest string"
STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
MESSAGE = ("tree", "place", "path", "root", "subroot")


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def record_digest(values: Iterable[Column | str]) -> Column:
    """SHA-256, in lowercase hexadecimal, of a record's values.

    Each value goes in as its length in UTF-8 bytes, a colon and the value, or as ``-`` if
    it is NULL, so no two different records are written alike.
    """
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a record's digest and what lies beside its way up."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def levels_above(size: int) -> int:
    """Levels that a piece has over its nodes, in a tree with ``size`` nodes on this level."""
    if size > PIECE:
        return PIECE_LEVELS
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN), levels + 1
    return levels


def swept_up(leaves: list[str], levels: int) -> list[list[str]]:
    """Digests on each level of a piece, from its lowest nodes to its root.

    The queue holds messages (label of the receiver, place of the sender, digest). Labels
    rise level by level, so all children of a node have arrived when its label comes up.
    """
    found = [leaves, *([] for _ in range(levels))]
    queue = [((1, at // FAN), at, leaf) for at, leaf in enumerate(leaves)] if levels else []
    while queue:
        label, children = queue[0][0], []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        level, at = label
        found[level].append(digest(*children))
        if level < levels:
            heappush(queue, ((level + 1, at // FAN), at, found[level][-1]))
    return found


def swept_down(found: list[list[str]], path: list[dict]) -> list[list[dict]]:
    """The way of each lowest node of a piece: what lies beside it on each level up to the top.

    Levels are met in reversed order, so a node's parent has its way before the node;
    ``path`` is the way of the piece's root.
    """
    ways = [path]
    for level in reversed(found[:-1]):
        ways = [
            [{"before": "".join(level[at - at % FAN : at]), "after": "".join(level[at + 1 : at - at % FAN + FAN])},
             *ways[at // FAN]]
            for at in range(len(level))
        ]
    return ways


def piece_root(nodes: pa.Table) -> pa.Table:
    """The root of one piece, as a node of the next round."""
    nodes = nodes.sort_by("place").select(["tree", "place", "size", "digest"])
    place, size = nodes.column("place")[0].as_py(), nodes.column("size")[0].as_py()
    top = swept_up(nodes.column("digest").to_pylist(), levels_above(size))[-1]
    return pa.table([nodes.column("tree").slice(0, 1), [place // PIECE], [-(-size // PIECE)], top], nodes.column_names)


def delivered(rows: pa.Table) -> pa.Table:
    """The ways of all nodes of one piece. Its first row is the message that its root received."""
    rows = rows.sort_by("place")
    message, nodes = rows.slice(0, 1), rows.slice(1)
    found = swept_up(nodes.column("digest").to_pylist(), levels_above(nodes.column("size")[0].as_py()))
    ways = swept_down(found, message.column("path")[0].as_py())
    told = [pa.array([message.column(name)[0].as_py()] * len(nodes), pa.string()) for name in ("root", "subroot")]
    return pa.table(
        [nodes.column("tree"), nodes.column("place"), pa.array(ways, pa.list_(STEP)), *told, nodes.column("record")],
        ["tree", "place", "path", "root", "subroot", "record"],
    )


def descended(rounds: list[DataFrame], messages: DataFrame) -> DataFrame:
    """Ways of all nodes of the first round, from ``messages`` to the nodes of the last one."""
    for nodes in reversed(rounds[:-1]):
        if "record" not in nodes.columns:
            nodes = nodes.withColumn("record", F.lit(None).cast("string"))
        schema = StructType([*messages.select(*MESSAGE).schema, nodes.schema["record"]])
        heads = messages.select(*MESSAGE, F.col("place").alias("piece")).withColumn("place", F.lit(-1).cast("long"))
        both = nodes.withColumn("piece", F.floor(F.col("place") / PIECE)).unionByName(heads, allowMissingColumns=True)
        messages = both.groupBy("tree", "piece").applyInArrow(delivered, schema)
    return messages


def with_proofs(records: DataFrame, key: str = "doc_id", part: str = "lang", leaf: str = "leaf") -> DataFrame:
    """Add subroot, root and path to every row of ``records``.

    ``leaf`` names the column with the record's digest. Leaves of one value of ``part``
    ascend by ``key``, NULL first, and equal keys by digest. While a level has several nodes,
    every ``FAN`` of them get a parent, the digest of theirs one after another; the last run
    may be shorter. ``subroot`` is the top of that tree. The subroots, ordered by ``part``,
    NULL first, lead to ``root`` in the same way. ``path`` holds, level by level up to the
    root, the concatenated digests before and after the record's own side; ``folded`` checks
    a record with it. Other columns pass through, repeated rows all stay, and columns named
    like the new ones are replaced. No piece of work holds more than ``PIECE`` records.
    """
    spark, path = records.sparkSession, run_dir(records.sparkSession, "manifest")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    def placed(rows: DataFrame, name: str) -> DataFrame:
        """Leaves of one tree for each part: its first row's number names the tree."""
        numbered = assign_dense_ids(rows, "number", ["part", "key", "digest"], f"{path}/{name}-numbered", start=0)
        trees = written(
            numbered.groupBy("part").agg(F.min("number").alias("tree"), F.count("*").alias("size")), f"{name}-trees"
        )
        same = numbered["part"].eqNullSafe(trees["part"])
        return numbered.join(trees, same).select(
            "tree", (F.col("number") - F.col("tree")).alias("place"), "size", "digest", "record"
        )

    def climbed(leaves: DataFrame, name: str) -> list[DataFrame]:
        """Rounds of nodes, each the roots of the pieces of the one before, up to one node a tree."""
        rounds = [leaves]
        while len(rounds) == 1 or (rounds[-1].agg(F.max("size")).first()[0] or 0) > 1:
            nodes = rounds[-1].select("tree", "place", "size", "digest", F.floor(F.col("place") / PIECE).alias("piece"))
            rounds.append(written(nodes.groupBy("tree", "piece").applyInArrow(piece_root, NODE), f"{name}-{len(rounds)}"))
        return rounds

    kept = [c for c in records.columns if c not in ("subroot", "root", "path")]
    leaves = records.select(
        F.col(part).alias("part"), F.col(key).alias("key"), F.col(leaf).alias("digest"), F.struct(*kept).alias("record")
    )
    trees = climbed(placed(written(leaves, "leaves"), "leaves"), "leaves")
    subroots = trees[-1].select(
        F.lit(0).alias("part"), F.col("tree").alias("key"), "digest", F.struct("tree", "digest").alias("record")
    )
    crown = climbed(placed(subroots, "subroots"), "subroots")
    nothing = F.from_json(F.lit("[]"), "array<struct<before:string,after:string>>")
    top = crown[-1].select("tree", "place", nothing.alias("path"), F.col("digest").alias("root"), F.lit("").alias("subroot"))
    told = descended(crown, top).select(
        F.col("record.tree").alias("tree"), F.lit(0).cast("long").alias("place"), "path", "root",
        F.col("record.digest").alias("subroot"),
    )
    return descended(trees, told).select(*[F.col("record")[c].alias(c) for c in kept], "subroot", "root", "path")
