"""A Merkle manifest of a document table: a digest for the whole, and a witness for every row.

Each row is a leaf.  The leaves of a source form a tree in which every three
neighbours become one node, and the roots of all sources form a tree above them.
A row's witness holds the siblings on the way from its leaf to the root, so the
row can be verified later without any other row.

Trees grow by appends.  A complete subtree waits for its siblings and carries
partial witnesses, which each later sibling extends.  Large trees are cut into
aligned blocks that tasks grow side by side; the roots of the blocks are then
appended to a further tree in the same way.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from clickpulse.config import bounded_broadcast, ship_package
from clickpulse.llm.components import stored
from clickpulse.operators.ranking import number_within_groups

FAN_OUT = 3
# A block is a complete subtree of so many levels, unless it is the last one of its tree.
BLOCK_LEVELS = 7

_WITNESS = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column | str) -> Column:
    """The leaf of a row: the digest of its values, each after its length in bytes; ``-`` stands for null."""
    def marked(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[marked(F.col(c) if isinstance(c, str) else c) for c in columns]).cast("binary"), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda node, siblings: F.sha2(
        F.concat(siblings["before"], node, siblings["after"]).cast("binary"), 256))


def witness_digest(witness: Column) -> Column:
    """A digest of all siblings of a witness, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.concat(s["before"], s["after"])), "").cast("binary"), 256)


@dataclass
class Subtree:
    """A complete subtree: its root, its first leaf, and the siblings that its leaves' witnesses lack so far."""

    root: str
    first: int
    before: str = ""
    after: list[str] = field(default_factory=list)


class GrowingTree:
    """A tree that takes leaves in order and keeps a witness for each."""

    def __init__(self):
        self.waiting: list[list[Subtree]] = [[]]
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, leaf: str) -> None:
        self.witnesses.append([])
        self._wait(0, leaf, len(self.witnesses) - 1)

    def finish(self, levels: int | None) -> str:
        """Close what is still open, up to the given level or else to a single node, and return that node."""
        level = 0
        while level < levels if levels is not None else len(self.waiting[level]) > 1 or any(self.waiting[level + 1 :]):
            if self.waiting[level]:
                self._close(level)
            level += 1
        return self.waiting[level][0].root

    def _wait(self, level: int, root: str, first: int) -> None:
        if level == len(self.waiting):
            self.waiting.append([])
        siblings = self.waiting[level]
        for sibling in siblings:
            sibling.after.append(root)
        siblings.append(Subtree(root, first, "".join(sibling.root for sibling in siblings)))
        if len(siblings) == FAN_OUT:
            self._close(level)

    def _close(self, level: int) -> None:
        siblings, self.waiting[level] = self.waiting[level], []
        ends = [*(sibling.first for sibling in siblings[1:]), len(self.witnesses)]
        for sibling, end in zip(siblings, ends, strict=True):
            step = (sibling.before, "".join(sibling.after))
            for witness in self.witnesses[sibling.first : end]:
                witness.append(step)
        whole = hashlib.sha256("".join(sibling.root for sibling in siblings).encode()).hexdigest()
        self._wait(level + 1, whole, siblings[0].first)


def _grow_block(nodes: pa.Table, levels: int, witness_type: pa.DataType) -> pa.Table:
    """Grow one block; its rows get their witnesses within the block and the block's root."""
    nodes = nodes.sort_by("_place")
    tree = GrowingTree()
    for node in nodes["_node"].to_pylist():
        tree.append(node)
    # A tree of one block ends with its single node, any other block on the level of its neighbours.
    size = FAN_OUT**levels
    root = tree.finish(levels if nodes["_block"][0].as_py() or len(nodes) == size else None)
    steps = [step for witness in tree.witnesses for step in witness]
    ends = [0]
    for witness in tree.witnesses:
        ends.append(ends[-1] + len(witness))
    siblings = pa.StructArray.from_arrays([pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)],
                                          fields=list(witness_type.value_type))
    witnesses = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), siblings, type=witness_type)
    return nodes.append_column("_witness", witnesses).append_column("_root", pa.array([root] * len(nodes), pa.string()))


def grow_trees(nodes: DataFrame, keys: list[str], levels: int) -> DataFrame:
    """Add ``_witness`` and ``_root`` to nodes that have a ``_place``, from 0 on, in the tree of their ``keys``."""
    placed = nodes.withColumn("_block", F.floor(F.col("_place") / FAN_OUT**levels))
    schema = placed.withColumn("_witness", F.lit(None).cast(_WITNESS)).withColumn("_root", F.lit(None).cast("string")).schema
    witness_type = to_arrow_schema(schema).field("_witness").type
    blocks = stored(
        placed.groupBy(*keys, "_block").applyInArrow(lambda own: _grow_block(own, levels, witness_type), schema), "tree_blocks")
    if blocks.where("_block > 0").isEmpty():
        return blocks.drop("_block")
    roots = blocks.where(F.col("_place") % FAN_OUT**levels == 0).select(
        *keys, F.col("_block").alias("_place"), F.col("_root").alias("_node"))
    upper = grow_trees(roots, keys, levels).select(
        *[F.col(key).alias(f"_of_{key}") for key in keys], F.col("_place").alias("_of_block"),
        F.col("_witness").alias("_above"), F.col("_root").alias("_top"))
    same = [F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in keys]
    return blocks.join(bounded_broadcast(upper), [F.col("_block") == F.col("_of_block"), *same]).select(
        *nodes.columns, F.concat("_witness", "_above").alias("_witness"), F.col("_top").alias("_root"))


def build_manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The rows of ``leaves`` with the ``subroot`` of their source, the ``root`` and their ``witness``.

    ``leaves`` holds ``doc_id``, ``source``, ``leaf`` (see ``row_digest``) and any
    other columns, which are kept; those named like a new one are replaced.
    Leaves ascend by ``doc_id``, rows that share one by their digest, nulls first.
    Sources ascend by their bytes, and rows without a source form one of their
    own.  A tree of a single leaf has that leaf as its root.  ``block_levels``
    sets how much one task grows at a time; it doesn't change the result.
    """
    ship_package(leaves.sparkSession)
    kept = [c for c in leaves.columns if c.lower() not in ("subroot", "root", "witness")]
    rows = stored(leaves.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_columns")), "leaves").select(
        "_columns", F.col("_columns.source").alias("_source"), F.col("_columns.leaf").alias("_node"))
    places = number_within_groups(rows, ["_source"], [F.col("_columns.doc_id").asc(), F.col("_node").asc()], "_place")
    lower = grow_trees(places.withColumn("_place", F.col("_place") - 1), ["_source"], block_levels)
    subroots = lower.where("_place = 0").select("_source", F.col("_root").alias("_node"))
    ordered = number_within_groups(subroots, [], [F.col("_source").asc()], "_place")
    upper = grow_trees(ordered.withColumn("_place", F.col("_place") - 1), [], block_levels).select(
        F.col("_source").alias("_of_source"), F.col("_witness").alias("_above"), F.col("_root").alias("_top"))
    return lower.join(bounded_broadcast(upper), F.col("_source").eqNullSafe(F.col("_of_source"))).select(
        "_columns.*", F.col("_root").alias("subroot"), F.col("_top").alias("root"), F.concat("_witness", "_above").alias("witness"))
