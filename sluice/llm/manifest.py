"""Sign a dataset with a Merkle tree, so that any row can be checked against one short root.

Every row is a leaf.  The leaves of a source, in order of their ids, are
hashed in runs of three, the results again, until one node is left; the nodes
of all sources are joined to the root in the same way.  A node is labelled
with the interval of leaf ranks that it covers.  Ancestors are found by joining
intervals to those that contain them, level by level, and the siblings of a
node are what is left of its parent's interval.  No join or group holds more
than three nodes of a key, however the rows are spread over sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.common import saved

#: Nodes hashed together.
ARITY = 3
#: The columns that a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of all parts end to end, in lower-case hex."""
    return F.sha2(F.concat(*parts), 256)


def leaf(*fields: Column) -> Column:
    """Digest of a row: each field as its length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``tree``, a number that ascends with ``group``, ``rank`` in the group from 0 and its ``leaves``.

    The rows are sorted over all tasks; only the number of rows per task and
    group, few as a task holds neighbours, are added up to find the ranks.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = saved(ordered.withColumn("_at", F.monotonically_increasing_id()), "manifest-leaves")
    task = F.shiftright("_at", 33)
    runs = ordered.groupBy(group, task.alias("_task")).agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("_rows").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(group, "_task", F.min("_first").over(whole).alias("tree"), (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("leaves"))
    runs = saved(runs, "manifest-runs")
    same = F.col(f"o.{group}").eqNullSafe(F.col(f"r.{group}")) & (task == F.col("r._task"))
    return ordered.alias("o").join(runs.alias("r"), same).select("o.*", "tree", (F.col("_at") + F.col("_shift")).alias("rank"), "leaves").drop("_at")


def levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels of the trees over ``nodes`` (``tree, leaves, low, high, digest``), the nodes themselves first.

    A node also has the ``children`` that it was made of.  A tree that is down
    to one node stays as it is on the levels above, so the last has one node
    of each tree.
    """
    found, width = [nodes], 1
    most = nodes.agg(F.max("leaves")).first()[0] or 0
    while width < most:
        width *= ARITY
        runs = found[-1].groupBy("tree", "leaves", (F.col("low") - F.col("low") % width).alias("slot"))
        parents = runs.agg(F.array_sort(F.collect_list(F.struct("low", "high", "digest"))).alias("children"))
        joined = digest(F.array_join("children.digest", ""))
        parents = parents.select(
            "tree", "leaves", F.col("slot").alias("low"), F.array_max("children.high").alias("high"),
            F.when(F.col("leaves") > width // ARITY, joined).otherwise(F.col("children")[0]["digest"]).alias("digest"), "children",
        )
        found.append(saved(parents, "manifest-level"))
    return found


def with_paths(trees: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest nodes with ``path``, the siblings to hash with on each level up, and what ``tops`` has for their tree.

    ``tops`` has ``tree``, ``path`` and more columns.  A step of the path is a
    struct of what comes before and after the node, as text.
    """
    above = trees[-1].join(tops, "tree")
    for level in range(len(trees) - 1, 0, -1):
        width = ARITY**level
        node, parent = trees[level - 1].alias("n"), above.alias("p")
        # Intervals of this level begin at multiples of its width, so the one around a node is found by equality.
        inside = (F.col("p.low") == F.col("n.low") - F.col("n.low") % width) & (F.col("n.high") <= F.col("p.high"))
        others = lambda outside: F.array_join(F.transform(F.filter("p.children", outside), lambda c: c["digest"]), "")
        step = F.struct(others(lambda c: c["high"] <= F.col("n.low")).alias("before"), others(lambda c: c["low"] >= F.col("n.high")).alias("after"))
        path = F.when(F.col("p.leaves") > width // ARITY, F.concat(F.array(step), "p.path")).otherwise(F.col("p.path"))
        carried = [F.col(f"p.{c}") for c in tops.columns if c not in ("tree", "path")]
        above = node.join(parent, (F.col("n.tree") == F.col("p.tree")) & inside).select("n.*", path.alias("path"), *carried)
    return above


def folded(start: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, start, lambda node, step: digest(step["before"], node, step["after"]))


def manifest(docs: DataFrame, received_text: str = "text") -> DataFrame:
    """Place of every row in the tree, and whether the row as received still belongs to it.

    Returns ``doc_id, leaf, subroot, root, path, folded_root, verified``:
    ``subroot`` is the node of the row's source, ``path`` its proof, and
    ``folded_root`` what the proof gives for the row with the text in the
    column ``received_text``.  Sources ascend by their bytes, null first, and
    so do ids.  Rows that share source and id are leaves in order of their
    digests; equal rows have proofs of their own.  An empty table has no rows.
    """
    sign = lambda text: leaf(*(F.col(name) for name in FIELDS[:-1]), F.col(text))
    rows = docs.select("doc_id", "source", sign("text").alias("digest"), sign(received_text).alias("received"))
    rows = ranked(rows, "source", ["doc_id", "digest"])
    leaves = rows.select("tree", "leaves", F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"), "digest", "doc_id", "received")
    sources = levels(leaves)
    # Trees are numbered by the place of their first leaf, so their order is that of the sources.
    nodes = sources[-1].select(F.lit(0).alias("all"), F.col("tree").alias("source"), "digest")
    nodes = ranked(nodes, "all", ["source"])
    tops = levels(nodes.select("tree", "leaves", F.col("rank").alias("low"), (F.col("rank") + 1).alias("high"), "digest", "source"))
    root = tops[-1].select("digest").first()
    ends = tops[-1].select("tree", F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    subroots = saved(with_paths(tops, ends).select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "path"), "manifest-subroots")
    found = with_paths(sources, subroots).withColumn("folded_root", folded(F.col("received"), F.col("path")))
    root = F.lit(root and root["digest"]).cast("string")
    return found.select("doc_id", F.col("digest").alias("leaf"), "subroot", root.alias("root"), "path", "folded_root", (F.col("folded_root") == root).alias("verified"))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings in a path, from the leaf up and left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))
