"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Each row's digest is a leaf. The leaves of one source, in order, form a tree in which
every ``RUN`` nodes in a row have one parent, whose digest is that of theirs; the trees'
tops form the tree of the whole dataset. A manifest record holds a parent's digest and
its children's. A request for a row descends from the top: the digits of the row's rank
name the child to follow, and the others are collected. In reverse they are the row's
proof, from which anyone who holds the row can work out the root again.

Trees are built and read in subtrees of ``RUN ** LEVELS`` leaves, so no task holds more,
however many rows a source has. Only subtrees' tops go on to the next tier.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logtally.session import shared_root

RUN, LEVELS = 3, 7
#: One level of a proof: what is hashed before and after the digest that comes from below.
PROOF = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """The SHA-256 of values that can't be shifted into each other: each with its length in bytes, null as ``-``."""
    text = [v.cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in text]
    return F.sha2(F.concat(*marked), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda below, level: F.sha2(F.concat(level.before, below, level.after), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of all digests of a proof, in its order."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level.before, level.after)), ""), 256)


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their rank in their ``tree``, by one sort over all tasks.

    Each sorted partition's rows of a tree are counted; the partitions before it tell
    where its ranks begin. So a tree may be of any size.
    """
    shared_root(rows.sparkSession)
    key = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    rows = rows.repartitionByRange(*key).sortWithinPartitions(*key)
    placed = rows.withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)).checkpoint()
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("start"), F.count("*").alias("size"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(F.col("tree").alias("_tree"), F.col("part").alias("_part"), (F.coalesce(F.sum("size").over(earlier), F.lit(0)) - F.col("start")).alias("shift"))
    joined = placed.join(runs, (F.col("part") == F.col("_part")) & F.col("tree").eqNullSafe(F.col("_tree")))
    return joined.select(*rows.columns, (F.col("place") + F.col("shift")).alias("rank"))


def _levels(group: int, size: int, most: int) -> int:
    """Levels above the leaves of a subtree. Only a tree's sole subtree can have fewer than ``most``."""
    levels = 0
    while RUN**levels < size:
        levels += 1
    return most if group else levels


def build_subtree(leaves: list[str], levels: int) -> tuple[str, dict[str, list[str]]]:
    """The digest on top of the leaves, and the records that lead down to them."""
    records: dict[str, list[str]] = {}
    for _ in range(levels):
        runs = [leaves[i : i + RUN] for i in range(0, len(leaves), RUN)]
        leaves = [sha256("".join(run).encode()).hexdigest() for run in runs]
        records.update(zip(leaves, runs))
    return leaves[0], records


def descend(top: str, records: dict[str, list[str]], levels: int, rank: int) -> list[tuple[str, str]]:
    """The proof of the leaf with this rank, from the leaf up to ``top``."""
    path = []
    for level in reversed(range(levels)):
        digit = rank // RUN**level % RUN
        children = records[top]
        path.append(("".join(children[:digit]), "".join(children[digit + 1 :])))
        top = children[digit]
    return path[::-1]


def _in_subtrees(nodes: DataFrame) -> GroupedData:
    return nodes.withColumn("subtree", F.floor(F.col("rank") / F.lit(RUN**LEVELS)).cast("long")).groupBy("tree", "subtree")


def _tiers(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the tops of their subtrees, the tops of these and so on, up to one node a tree."""
    most = LEVELS

    def top(key: tuple[pa.Scalar, ...], nodes: pa.Table) -> pa.Table:
        digests = nodes.sort_by("rank")["digest"].to_pylist()
        digest, _ = build_subtree(digests, _levels(key[1].as_py(), len(digests), most))
        return pa.table({"tree": pa.array([key[0].as_py()], nodes["tree"].type), "rank": [key[1].as_py()], "digest": [digest]})

    tiers = [leaves]
    while tiers[-1].agg(F.max("rank")).first()[0]:
        schema = StructType([leaves.schema["tree"], *StructType.fromDDL("rank long, digest string")])
        tiers.append(_in_subtrees(tiers[-1]).applyInArrow(top, schema).checkpoint())
    return tiers


def _prove(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their proof, and with the tops that it passes.

    ``above`` has one row for each tree: ``tree``, ``rank`` 0, ``tops`` and the ``proof`` of its top.
    """
    most = LEVELS

    def prove(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, group, onwards = nodes.sort_by("rank"), nodes["subtree"][0].as_py(), above["proof"][0].as_py()
        levels = _levels(group, len(nodes), most)
        top, records = build_subtree(nodes["digest"].to_pylist(), levels)
        proofs = [descend(top, records, levels, rank) for rank in range(len(nodes))]
        proofs = [[{"before": b, "after": a} for b, a in proof] + onwards for proof in proofs]
        nodes = nodes.drop_columns("subtree").append_column("tops", pa.array([above["tops"][0].as_py()] * len(nodes), pa.list_(pa.string())))
        return nodes.append_column("proof", pa.array(proofs, pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))))

    for nodes in reversed(tiers):
        schema = StructType([*nodes.schema, *StructType.fromDDL(f"tops array<string>, proof {PROOF}")])
        above = _in_subtrees(nodes).cogroup(above.groupBy("tree", "rank")).applyInArrow(prove, schema)
    return above


def prove_rows(rows: DataFrame, digest: Column, source: str, order: str) -> DataFrame:
    """``rows`` with ``merkle``: their digest, their source's, the dataset's, and the proof that links them.

    ``digest`` is each row's own digest, such as :func:`row_digest` of its columns. Rows of
    one source are in the order of ``order``, rows that tie there in that of their digests.
    Sources follow each other by name. Null is a value like any other and comes first;
    equal rows are leaves of their own. An empty table gives no rows.
    """
    leaves = rows.select(F.col(source).alias("tree"), digest.alias("digest"), F.col(order).alias("key"), F.struct(*rows.columns).alias("row"))
    tiers = _tiers(_ranked(leaves, ["key", "digest"]).drop("key"))
    sources = tiers[-1].select(F.lit(0).alias("tree"), "digest", F.col("tree").alias("name"))
    over_sources = _tiers(_ranked(sources, ["name"]))
    root = over_sources[-1].select(F.lit(0).alias("tree"), F.lit(0).cast("long").alias("rank"), F.array("digest").alias("tops"), F.array().cast(PROOF).alias("proof"))
    above = _prove(over_sources, root).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("rank"), F.concat(F.array("digest"), "tops").alias("tops"), "proof"
    )
    proven = _prove(tiers, above)
    merkle = F.struct(F.col("digest").alias("leaf"), F.col("tops")[0].alias("subroot"), F.col("tops")[1].alias("root"), "proof")
    return proven.select(*(F.col("row").getField(c).alias(c) for c in rows.columns), merkle.alias("merkle"))
