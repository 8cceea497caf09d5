"""Merkle manifest of a dataset: one root digest for all rows, and a proof for each.

Every row is a leaf, the digest of its columns. The leaves of a group stand in a fixed
order; runs of ``RUN`` consecutive nodes are hashed to one node of the next level, until
one is left. The groups' roots are hashed to the root of the dataset likewise.

Only every ``STORED``-th level is kept. Nodes between stored levels belong to subtrees of
``RUN ** STORED`` stored nodes each. To extract proofs, the missing nodes of a subtree are
computed again from the stored ones below it, handed out as siblings, and dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spindex.sources.scratch import materialize

RUN = 8
STORED = 3  # levels of a subtree
SUBTREE = RUN**STORED


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's columns: ``-`` for null, else the length in bytes, ``:`` and the value."""
    values = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """leaves with ``place``, from 0 in each tree, and ``width``, the number of leaves of the tree.

    Rows are sorted across all tasks; only one count for each tree and task is summed up.
    """
    by = ["tree", *order]
    ranged = leaves.repartitionByRange(*by).sortWithinPartitions(*by)
    numbered = materialize(ranged.withColumn("at", F.monotonically_increasing_id()))
    task = F.shiftright("at", 33).alias("task")  # the upper bits of the number
    counts = numbered.groupBy("tree", task).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    all_of_tree = Window.partitionBy("tree")
    starts = counts.select(
        "tree", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(all_of_tree).alias("width"),
    )
    return (
        numbered.withColumn("task", task)
        .join(starts, ["tree", "task"])
        .withColumn("place", F.col("at") + F.col("shift"))
        .drop("task", "at", "shift")
    )


def hash_runs(nodes: Column) -> Column:
    """The next level above an array of nodes."""
    starts = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / RUN).cast("int"))
    return F.transform(starts, lambda i: F.sha2(F.array_join(F.slice(nodes, i * RUN + 1, F.lit(RUN)), ""), 256))


def subtrees(level: DataFrame, *extra: str) -> DataFrame:
    """The subtrees above a stored level, with their inner nodes in level1, level2, ...

    ``height`` is how many levels a subtree has: fewer than ``STORED`` only where the tree
    ends, none for a tree of one node.
    """
    height = F.lit(0)
    for k in range(STORED):
        height = height + (F.col("width") > RUN**k).cast("int")
    nodes = (
        level.groupBy("tree", "width", F.floor(F.col("place") / SUBTREE).alias("above"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "digest", *extra))).alias("nodes"))
        .withColumn("height", height)
        .withColumn("level0", F.col("nodes.digest"))
    )
    for k in range(STORED):
        nodes = nodes.withColumn(f"level{k + 1}", hash_runs(F.col(f"level{k}")))
    return nodes


@dataclass
class Forest:
    """The stored levels of many trees, leaves first; nodes are (tree, place, width, digest)."""

    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        """(tree, digest) of every tree."""
        tops = [level.where("width = 1").select("tree", "digest") for level in self.levels]
        found = tops[0]
        for top in tops[1:]:
            found = found.unionByName(top)
        return found


def grow(leaves: DataFrame) -> Forest:
    """Hash placed leaves (tree, place, width, digest) up to one root for each tree."""
    levels = [leaves]
    widest = leaves.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        top = F.element_at(F.array(*[F.col(f"level{k}")[0] for k in range(STORED + 1)]), F.col("height") + 1)
        width = F.ceil(F.col("width") / SUBTREE)
        below = levels[-1].where("width > 1").select("tree", "place", "width", "digest")
        nodes = subtrees(below).select("tree", F.col("above").alias("place"), width.alias("width"), top.alias("digest"))
        levels.append(materialize(nodes))
        widest = -(-widest // SUBTREE)
    return Forest(levels)


def siblings(level: Column, at: Column) -> Column:
    """The digests before and after a node in its run, each as one string."""
    first = at - at % RUN
    return F.struct(
        F.array_join(F.slice(level, first + 1, at % RUN), "").alias("before"),
        F.array_join(F.slice(level, at + 2, RUN - 1 - at % RUN), "").alias("after"),
    )


def prove(forest: Forest, above: DataFrame, extra: list[str]) -> DataFrame:
    """Every leaf with its tree's columns of ``above`` (tree, proof, ...) and its own proof.

    Proofs are extended downwards from the roots, a stored level at a time, so what all
    leaves of a subtree have in common is built once.
    """
    passed = [c for c in above.columns if c not in ("tree", "proof")]
    lower = None
    for depth in range(len(forest.levels) - 1, -1, -1):
        level, more = forest.levels[depth], extra if depth == 0 else []
        own = level.where("width = 1").select("tree", "place", "digest", *more).join(above, "tree")
        if lower is not None:
            trees = subtrees(level.where("width > 1"), *more)
            known = lower.select("tree", F.col("place").alias("above"), "proof", *passed)

            def extended(node: Column) -> Column:
                at = (node["place"] % SUBTREE).cast("int")
                steps = [siblings(F.col(f"level{k}"), F.floor(at / RUN**k).cast("int")) for k in range(STORED)]
                proof = F.concat(F.slice(F.array(*steps), F.lit(1), F.col("height")), F.col("proof"))
                fields = [node[c].alias(c) for c in ("place", "digest", *more)]
                return F.struct(*fields, proof.alias("proof"))

            below = (
                trees.join(known, ["tree", "above"])
                .select("tree", *passed, F.explode(F.transform("nodes", extended)).alias("node"))
                .select("tree", *passed, "node.*")
            )
            own = own.select(below.columns).unionByName(below)
        lower = materialize(own) if depth else own
    return lower


def fold_proof(leaf: str, proof: str) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, F.col(leaf), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def manifest_proofs(leaves: DataFrame, group: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """leaves with ``subroot`` of their group, ``root`` of the dataset and their ``proof``.

    leaves holds a digest for each row, the column of its group and those that order the
    rows of a group; others pass through. Rows that agree in the order columns are
    ordered by their digest, so equal rows are leaves of their own. Null is a group of its
    own and comes first, also in the order of rows. An empty table has no proofs.

    A proof is an array of steps from the leaf to the root, each with the siblings
    ``before`` and ``after`` the node on the way; a node without siblings has an empty step.
    """
    named = {c: f"__{k}" for k, c in enumerate(leaves.columns)}
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(digest).alias("digest"), *[F.col(c).alias(n) for c, n in named.items()])
    forest = grow(materialize(placed(materialize(rows), [*(named[c] for c in order), "digest"])))
    tops = forest.roots().select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group"))
    crown = grow(materialize(placed(tops, ["group"])))
    root = crown.roots().select("tree", F.col("digest").alias("root"), F.array().cast(STEPS).alias("proof"))
    groups = prove(crown, root, ["group"]).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"
    )
    proved = prove(forest, materialize(groups), list(named.values()))
    return proved.select(*[F.col(n).alias(c) for c, n in named.items()], "subroot", "root", "proof")


STEPS = "array<struct<before: string, after: string>>"
