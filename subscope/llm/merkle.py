"""Merkle manifest of a dataset, with nested-interval labels.

Documents are the leaves of one tree per source, and the roots of these trees the
leaves of one tree above them.  Every node carries the interval of leaf ranks that it
covers.  A node's ancestor so many levels up is the one whose interval holds its own;
as intervals of a level have a fixed width, rank div width names the bucket in which
the two meet, an equality join.  A node's siblings are what its parent's interval
holds besides its own.

Passes up and down the tree take ``BAND`` levels at a time, a bucket per task, so the
number of jobs is small and a bucket has at most ``ARITY ** BAND`` leaves.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from subscope.llm.frames import arrow_table, written

ARITY = 3
BAND = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# The tree above those of the sources, whose names begin with "s" or are empty.
ABOVE = "above"
_NODE = pa.schema({"tree": pa.string(), "height": pa.int32(), "level": pa.int32(), "first": pa.int64(), "last": pa.int64(),
                   "digest": pa.string(), "member": pa.string(), "received": pa.string()})
_PROOF = pa.schema({"tree": pa.string(), "first": pa.int64(), "subroot": pa.string(), "proof": pa.string(),
                    "member": pa.string(), "leaf": pa.string(), "received": pa.string(), "folded": pa.string()})


def digest(*columns: Column) -> Column:
    """SHA-256 in hexadecimal of a row: each value as its length in bytes, ":" and itself, or "-" for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts)), 256)


def join_digests(digests: str) -> str:
    """The digest of a node from those of its children, one after the other."""
    return sha256(digests.encode()).hexdigest()


def fold(leaf: str, proof: str) -> str:
    """The root that a leaf leads to.

    ``proof`` has a step per level, from the leaf upwards: the digests to the left of
    the node, ":", those to its right, ";".
    """
    for step in proof.split(";")[:-1]:
        left, right = step.split(":")
        leaf = join_digests(left + leaf + right)
    return leaf


@dataclass
class Manifest:
    """The nodes of all trees, with the interval of leaf ranks that each covers, and the root of all."""

    sources: DataFrame
    above: DataFrame
    root: str | None

    def nodes(self) -> DataFrame:
        """Every node: ``tree``, ``level`` (0 for leaves), ``first``, ``last``, ``digest``; leaves with ``member``."""
        return self.sources.unionByName(self.above).drop("height", "received")


def _ranked(leaves: DataFrame, *order: str) -> DataFrame:
    """Leaves (tree, digest, member, received) with their rank in their tree; no task sorts a whole tree."""
    place = F.monotonically_increasing_id()
    dealt = written(
        leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .select("*", F.shiftright(place, 33).alias("task"), place.bitwiseAND((1 << 33) - 1).alias("place")), "ranked")
    runs = dealt.groupBy("tree", "task").agg(F.min("place").alias("begin"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    starts = written(runs.select(
        "tree", "task", F.expr(f"size(filter(sequence(0, 33), k -> pow({ARITY}, k) < sum(n) over (partition by tree)))")
        .alias("height"),
        (F.sum("n").over(tree.orderBy("task")) - F.col("n") - F.col("begin")).alias("shift")), "runs")
    rank = F.col("place") + F.col("shift")
    return dealt.join(starts, ["tree", "task"]).select(
        "tree", "height", F.lit(0).alias("level"), rank.alias("first"), rank.alias("last"), "digest", "member", "received")


def _climb(leaves: DataFrame) -> DataFrame:
    """All nodes of the trees, from their leaves."""
    top = nodes = written(leaves, "leaves")
    for base in range(0, top.agg(F.max("height")).first()[0] or 0, BAND):
        def build(group: pa.Table) -> pa.Table:
            tree, height = group.column("tree")[0].as_py(), group.column("height")[0].as_py()
            level_nodes = sorted(zip(*(group.column(c).to_pylist() for c in ("first", "last", "digest")), strict=True))
            found = []
            for level in range(base + 1, min(base + BAND, height) + 1):
                runs = [level_nodes[k:k + ARITY] for k in range(0, len(level_nodes), ARITY)]
                level_nodes = [(run[0][0], run[-1][1], join_digests("".join(n[2] for n in run))) for run in runs]
                found += [(tree, height, level, *node, None, None) for node in level_nodes]
            return arrow_table(found, _NODE)

        top = written(top.where((F.col("level") == base) & (F.col("height") > base))
                      .groupBy("tree", F.expr(f"first div {ARITY ** (base + BAND)}")).applyInArrow(build, from_arrow_schema(_NODE)), "nodes")
        nodes = nodes.unionByName(top)
    return nodes


def _below(nodes: list[tuple], parents: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """First rank, last rank and proof of a level's nodes, from those of the level above; both by rank."""
    nodes = deque(nodes)
    for _, end, proof in parents:
        inside = []
        while nodes and nodes[0][1] <= end:
            inside.append(nodes.popleft())
        for first, last, *_ in inside:
            left = "".join(n[2] for n in inside if n[1] < first)
            right = "".join(n[2] for n in inside if n[0] > last)
            yield first, last, f"{left}:{right};{proof}"


def _descend(nodes: DataFrame, proofs: DataFrame) -> DataFrame:
    """Proofs of all leaves, from those of the trees' roots (tree, first, subroot, proof)."""
    for base in reversed(range(0, max(1, nodes.agg(F.max("height")).first()[0] or 0), BAND)):
        def attach(below: pa.Table, above: pa.Table) -> pa.Table:
            subroot, proof = above.column("subroot")[0].as_py(), above.column("proof")[0].as_py()
            if not below.num_rows:  # a tree that ends further down
                return arrow_table([(above.column("tree")[0].as_py(), 0, subroot, proof, None, None, None, None)], _PROOF)
            tree, height = below.column("tree")[0].as_py(), below.column("height")[0].as_py()
            levels = defaultdict(list)
            for level, *node in sorted(zip(*(below.column(c).to_pylist() for c in (
                    "level", "first", "last", "digest", "member", "received")), strict=True), key=lambda n: n[:2]):
                levels[level].append(node)
            reached = [(levels[base][0][0], levels[base][-1][1], proof)]
            for level in range(min(base + BAND, height) - 1, base - 1, -1):
                reached = list(_below(levels[level], reached))
            return arrow_table(
                [(tree, first, subroot, path, member, own, received, received and fold(received, path))
                 for (first, _, own, member, received), (_, _, path) in zip(levels[base], reached, strict=True)], _PROOF)

        bucket = F.expr(f"first div {ARITY ** (base + BAND)}")
        proofs = (nodes.where(F.col("level").between(base, base + BAND - 1)).groupBy("tree", bucket)
                  .cogroup(proofs.groupBy("tree", bucket)).applyInArrow(attach, from_arrow_schema(_PROOF)))
    return proofs


def build_manifest(docs: DataFrame, received: Column | None = None) -> Manifest:
    """The trees over ``docs``, which needs the columns ``FIELDS``; others are ignored.

    A source's leaves are in the order of ``doc_id`` (null first), repeated ids in
    that of their digests.  Every ``ARITY`` nodes in a row, at the end also fewer, become one until one is left.
    Documents without a source have a tree of their own, the first.  An empty table
    has no nodes and no root.  ``received`` is the text in a copy of the dataset to
    be checked, by default the same.
    """
    own = [F.col(name) for name in FIELDS]
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("s"), "source"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
        digest(*own).alias("digest"), digest(*own[:-1], own[-1] if received is None else received).alias("received"))
    leaves = written(leaves.withColumn("member", F.col("doc_id").cast("string")), "digests")
    sources = _climb(_ranked(leaves, "doc_id", "digest"))
    subroots = sources.where("level = height").select(
        F.lit(ABOVE).alias("tree"), "digest", F.col("tree").alias("member"), F.lit(None).cast("string").alias("received"))
    above = _climb(_ranked(subroots, "member"))
    root = above.where("level = height").first()
    return Manifest(sources, above, root and root.digest)


def check_members(manifest: Manifest) -> DataFrame:
    """Whether each document of a manifest, as received, leads to the manifest's root.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``, ``proof`` (see
    :func:`fold`), ``folded_root`` (from the received document) and ``verified``.
    """
    start = manifest.above.where("level = height").select(
        "tree", "first", F.lit("").alias("subroot"), F.lit("").alias("proof"))
    subroots = written(_descend(manifest.above, start), "subroots").select(
        F.col("member").alias("tree"), F.lit(0).cast("long").alias("first"), F.col("leaf").alias("subroot"), "proof")
    return _descend(manifest.sources, subroots).select(
        F.col("member").cast("long").alias("doc_id"), "leaf", "subroot", F.lit(manifest.root).cast("string").alias("root"),
        "proof", F.col("folded").alias("folded_root"), (F.col("folded") == F.lit(manifest.root)).alias("verified"))
