"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it is among them.

Rows are leaves, in order within their group (such as a source). Every ``FAN_OUT``
neighbours become the digest of their digests, level by level, until one is left
for the group; the groups' digests become the root in the same way.

A proof is the digests beside a row and beside each node above it. Nodes first hold
the segment of their proof that leads to their parent. Joining the nodes with
themselves then appends to each segment that of the node it leads to, which doubles
the distance it spans, so a few joins bring every node to the root. The rows of a
run share the proof of the node above them and are joined with it as a run.

``prove_rows`` makes proofs; ``fold`` recomputes the root from a row's digest and proof.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercash.llm.store import broadcast_if_small
from ordercash.sources.working import materialise

#: Neighbours that share a parent.
FAN_OUT = 16
#: The tree over the groups. Others are called "=" and their group, or "-" without one, which sorts NULL first.
TOP = ""
#: Most nodes sent to every executor, with a segment of up to some kilobytes each.
BROADCAST_NODES = 5_000


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 over the columns' values, each with its bytes in front: ``4:text``, or ``-`` for NULL."""

    def written(column: Column | str) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, columns)), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from the digest of a row and its ``path``."""
    return F.aggregate(path, leaf, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all digests of a path, from the row to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place from 0 in their ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted in ranges, one for each task, and numbered there. What the ranges before hold of a
    tree, a number for each range and tree, is added afterwards; so no task needs a whole tree.
    """
    sort = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    placed = rows.repartitionByRange(*sort).sortWithinPartitions(*sort).withColumn("place", F.monotonically_increasing_id())
    placed = materialise(placed.withColumn("range", F.spark_partition_id()), "leaves")
    ranges = placed.groupBy("tree", "range").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(
        "tree", "range", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size")
    )
    joined = placed.join(broadcast_if_small(ranges), ["tree", "range"])
    return joined.withColumn("at", F.col("place") + F.col("shift")).drop("place", "range", "shift")


def _runs(nodes: DataFrame, level: int, *more: str) -> DataFrame:
    """``nodes`` in runs of neighbours, as ``run``, with the ``digest`` and name (``node``) of the node above each."""
    child = F.struct("at", "digest", *more)
    above = (F.col("at") / FAN_OUT).cast("long").alias("at")
    runs = nodes.groupBy("tree", above, F.col("size").alias("below")).agg(F.sort_array(F.collect_list(child)).alias("run"))
    digests = F.col("run.digest")
    return runs.select(
        "tree",
        "at",
        F.ceil(F.col("below") / FAN_OUT).alias("size"),
        # A row that is alone in its group is passed on as it is.
        F.when(F.col("below") == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256)).alias("digest"),
        F.concat_ws(" ", F.lit(level), "at", "tree").alias("node"),
        F.lit(level).alias("level"),
        (F.col("below") == 1).alias("alone"),
        "run",
    )


def _beside(run: Column, place: Column) -> Column:
    """The digests before and behind one place of a run: a step of a path."""
    left, right = F.slice(run["digest"], F.lit(1), place), F.slice(run["digest"], place + 2, F.lit(FAN_OUT))
    return F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))


def _climb(nodes: DataFrame, widest: int, level: int) -> tuple[list[DataFrame], DataFrame]:
    """Build the trees above ``nodes``, of which the widest tree has ``widest``.

    Returns the segments from the nodes of each level to their parents, and the last node of every tree.
    """
    segments, last = [], [nodes.filter("size = 1")]
    while widest > 1:
        widest, level = -(-widest // FAN_OUT), level + 1
        above = materialise(_runs(nodes.filter("size > 1"), level, "node", "level").drop("alone"), "nodes")
        children = above.select(F.col("node").alias("to"), "tree", "run", F.posexplode("run").alias("place", "child"))
        segments.append(
            children.select(
                "child.node",
                "child.level",
                "to",
                F.array(_beside(F.col("run"), F.col("place"))).alias("path"),
                F.when((F.col("tree") == TOP) & F.lit(not segments), F.col("child.digest")).alias("subroot"),
            )
        )
        nodes = above.drop("run")
        last.append(nodes.filter("size = 1"))
    return segments, reduce(DataFrame.unionByName, last)


def _jump(segments: list[DataFrame]) -> DataFrame:
    """Join the segments until each leads to the root: ``node``, ``path`` and ``subroot``."""
    reach, nodes = 1, materialise(reduce(DataFrame.unionByName, segments), "segments")
    while reach < len(segments):
        # Segments of this reach lead to nodes so high that there are few of them, each with many below.
        ends = nodes.filter(F.col("level") > reach).select(*(F.col(c).alias(f"next_{c}") for c in ("node", "to", "path", "subroot")))
        joined = nodes.join(broadcast_if_small(ends, BROADCAST_NODES), F.col("to") == F.col("next_node"), "left")
        none = F.array().cast(nodes.schema["path"].dataType)
        nodes = materialise(
            joined.select(
                "node",
                "level",
                F.coalesce("next_to", "to").alias("to"),
                F.concat("path", F.coalesce("next_path", none)).alias("path"),
                F.coalesce("subroot", "next_subroot").alias("subroot"),
            ),
            "segments",
        )
        reach *= 2
    return nodes.select("node", "path", "subroot")


def prove_rows(
    rows: DataFrame, columns: Sequence[str], group: str = "source", order: str = "doc_id", keep: Sequence[str] = ()
) -> DataFrame:
    """Each row's ``leaf`` digest over ``columns``, ``subroot`` of its group, ``root`` of all rows, and ``path``.

    ``path`` has a step for each level, from the row to the root: the digests to the ``left`` and
    ``right``. The columns to ``keep`` stay beside them, and must not have these names.

    Groups are in order of their text, NULL first, and so are rows by ``order``. Repeated rows are leaves of
    their own; rows with the same ``order`` follow by digest. An empty table gives an empty result.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group)), F.lit("-"))
    leaves = rows.select(
        tree.alias("tree"), F.col(order).alias("key"), row_digest(*columns).alias("digest"), F.struct(F.lit(0).alias("_"), *keep).alias("kept")
    )
    runs = materialise(_runs(_numbered(leaves, "key", "digest"), 1, "kept"), "runs")
    widest, groups = runs.agg(F.max("size"), F.count(F.when(F.col("at") == 0, 1))).first()
    lower, subroots = _climb(runs.drop("run", "alone"), widest or 0, 1)
    subroots = _numbered(subroots.drop("at", "size").withColumnsRenamed({"tree": "name"}).withColumn("tree", F.lit(TOP)), "name")
    upper, top = _climb(subroots.drop("name"), groups, 1 + len(lower))
    root = top.first()

    none = F.array().cast("array<struct<left:string,right:string>>")
    if lower or upper:
        proofs = _jump(lower + upper)
        runs = runs.join(broadcast_if_small(proofs, BROADCAST_NODES), "node", "left")
    else:
        runs = runs.withColumns({"path": none, "subroot": F.lit(None).cast("string")})
    own = F.when(~F.col("alone"), F.array(_beside(F.col("run"), F.col("place"))))
    root = F.lit(root["digest"] if root else None).cast("string")
    return runs.select("path", "subroot", "run", "alone", F.posexplode("run").alias("place", "child")).select(
        *(F.col(f"child.kept.{c}").alias(c) for c in keep),
        F.col("child.digest").alias("leaf"),
        F.coalesce("subroot", root).alias("subroot"),
        root.alias("root"),
        F.concat(F.coalesce(own, none), F.coalesce("path", none)).alias("path"),
    )
