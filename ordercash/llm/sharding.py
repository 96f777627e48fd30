"""Sharding by sampled splitters: shards of nearly equal bytes.

Documents are ordered by a hash of their text. Splitters, taken as quantiles of
a sample in which a key counts by its bytes, cut that order into ranges; ranges
that turn out overfull are subdivided, by text and then by document, so that
one text shared by very many documents doesn't fill a task. Exact running totals
over the ranges then give every document its place, and the places are cut into
shards of equal bytes.

Documents so large that they would unbalance a shard are dealt out first, largest
to the emptiest shard; there are at most ``shards * GRAIN`` of them.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordercash.llm.store import broadcast_if_small
from ordercash.sources.working import materialise

#: A document over 1/GRAIN of a shard counts as large.
GRAIN = 50
#: Ranges for each shard, and sampled keys for each range.
RANGES, SAMPLES = 4, 20
#: Rows from which a range is subdivided.
RANGE_ROWS = 1_000_000


def splitters(rows: DataFrame, total: int, ranges: int) -> list[int]:
    """Boundaries of ``ranges`` key ranges of about equal bytes, from a sample weighted by size."""
    expected = F.col("size") * float(ranges * SAMPLES) / float(max(total, 1))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(5)), 11).cast("double") / float(1 << 53)
    sample = rows.filter(draw < expected).select("key", F.greatest(F.ceil(expected), F.lit(1)).cast("long").alias("times"))
    at = [i / ranges for i in range(1, ranges)]
    found = sample.agg(F.percentile("key", at, F.col("times"))).first()[0] or []
    return sorted({int(x) for x in found})


def subdivide(rows: DataFrame, by: Column, most_bytes: int) -> DataFrame:
    """Split each part that has over ``most_bytes`` or ``RANGE_ROWS`` into as many as needed, by a hash."""
    pieces = F.greatest(F.ceil(F.sum("size") / most_bytes), F.ceil(F.count(F.lit(1)) / RANGE_ROWS))
    full = rows.groupBy("part").agg(pieces.alias("pieces")).filter("pieces > 1")
    split = F.concat("part", F.array(F.pmod(F.xxhash64(by), F.coalesce("pieces", F.lit(1)))))
    return rows.join(broadcast_if_small(full), "part", "left").withColumn("part", split).drop("pieces")


def running(parts: DataFrame, *sums: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Totals of the parts before each part; ``parts`` has a row for each part."""
    before = Window.partitionBy(*within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select(*within, "part", *(F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in sums))


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 in a shard).

    ``size`` is the text's bytes in UTF-8 plus 8; a NULL text has none. Rows with the same id and text
    each get a slot of their own. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialise(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("key"),
        ),
        "sizes",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    large_from = max(total // (shards * GRAIN), 1)
    dealt, room = _deal_large(rows.filter(F.col("size") > large_from), total, shards)

    bounds = F.array(*map(F.lit, splitters(rows, total, shards * RANGES))).cast("array<bigint>")
    ranged = rows.filter(F.col("size") <= large_from).withColumn(
        "part", F.array(F.size(F.filter(bounds, lambda b: b <= F.col("key"))).cast("long"))
    )
    most = max(2 * total // (shards * RANGES), 1)
    ranged = materialise(subdivide(subdivide(ranged, F.col("key"), most), F.col("doc_id"), most), "ranges")
    offsets = running(ranged.groupBy("part").agg(F.sum("size").alias("bytes")), "bytes")
    before = Window.partitionBy("part").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.col("bytes_before") + F.coalesce(F.sum("size").over(before), F.lit(0)) + F.col("size") / 2
    edges = F.array(*map(F.lit, room)).cast("array<double>")
    placed = ranged.join(broadcast_if_small(offsets), "part").withColumn(
        "shard", F.least(F.size(F.filter(edges, lambda e: e <= middle)), F.lit(shards - 1))
    )
    columns = ["doc_id", "size", "text_crc32", "key", "part", "shard"]
    placed = materialise(placed.select(*columns).unionByName(dealt.select(*columns)), "placed")

    counts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("rows"))
    slot = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "doc_id")) - 1
    return (
        placed.join(broadcast_if_small(running(counts, "rows", within=("shard",))), ["shard", "part"])
        .withColumn("slot", (F.col("rows_before") + slot).cast("long"))
        .select("doc_id", "size", "text_crc32", "shard", "slot")
    )


def _deal_large(large: DataFrame, total: int, shards: int) -> tuple[DataFrame, list[float]]:
    """Give each large document a shard, and the running room that is left for the others.

    At most ``shards * GRAIN`` sizes are over the limit, so this list is bounded for any input. It is
    dealt by distinct (size, key, id): repeated rows go together.
    """
    filled = [(0, shard) for shard in range(shards)]
    spark, deals = large.sparkSession, []
    groups = large.groupBy("size", "key", "doc_id").count().orderBy(F.desc("size"), "key", "doc_id")
    for row in groups.collect():
        full, shard = heapq.heappop(filled)
        heapq.heappush(filled, (full + row["size"] * row["count"], shard))
        deals.append((row["key"], row["doc_id"], shard))
    left = [max(total / shards - full, 0.0) for full, _ in sorted(filled, key=lambda x: x[1])]
    scale = (total - sum(full for full, _ in filled)) / (sum(left) or 1.0)
    room = [scale * sum(left[: i + 1]) for i in range(shards - 1)]
    kind = large.schema["doc_id"].dataType.simpleString()
    table = spark.createDataFrame(deals, f"key bigint, doc_id {kind}, shard int")
    same = large["key"].eqNullSafe(table["key"]) & large["doc_id"].eqNullSafe(table["doc_id"])
    dealt = large.join(F.broadcast(table), same).select(large["*"], table["shard"])
    return dealt.withColumn("part", F.array(F.lit(-1).cast("long"))), room
