"""Mixing sources to target weights by Poisson replication.

Every source has a target share of the mixed corpus, which sets how often its
documents should appear on average: its rate. Each document draws its number of
copies from a Poisson distribution with that mean, by inverting the distribution
at a number that is a hash of the document and a seed. So the draw needs no
counting across documents, is the same in every run, and a source of any size is
spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordercash.llm.store import broadcast_if_small, let, numbered
from ordercash.sources.working import materialise

#: Larger means are drawn as a sum of Poisson numbers with at most this mean.
PIECE = 8.0
#: Entries of the distribution's table; beyond it lies less than 1e-30 of a piece.
TABLE = 64


def source_rates(
    docs: DataFrame,
    source_col: str = "source",
    weights: Mapping[str, float] | None = None,
    flatten: float = 0.7,
    epochs: float = 1.0,
) -> DataFrame:
    """``source``, ``n_docs`` and ``rate``, the mean number of copies of each of its documents.

    ``weights`` gives each source's share of the mix; sources without a weight are left out. Without
    weights, a source weighs its size to the power ``flatten``, which lifts small sources. NULL is a
    source of its own. The mix has ``epochs`` times as many documents as the input, on average.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n_docs"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow(F.col("n_docs").cast("double"), F.lit(flatten)))
    else:
        given = [x for key, value in weights.items() for x in (F.lit(key), F.lit(float(value)))]
        table = F.create_map(*given) if given else F.create_map().cast("map<string,double>")
        weighted = sizes.withColumn("weight", F.coalesce(F.try_element_at(table, F.col("source").cast("string")), F.lit(0.0)))
    weighted = materialise(weighted, "sources")
    total = weighted.agg(F.sum("n_docs"), F.sum("weight")).first()
    scale = epochs * (total[0] or 0) / total[1] if total[1] else 0.0
    return weighted.select("source", "n_docs", (F.col("weight") * scale / F.col("n_docs")).alias("rate"))


def poisson_table(mean: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... for ``mean``."""
    start = F.struct(F.exp(-mean).alias("term"), F.array(F.exp(-mean)).alias("sums"))

    def step(acc: Column, k: Column) -> Column:
        term = acc["term"] * mean / k
        return F.struct(term.alias("term"), F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + term)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(TABLE)), start, step, lambda acc: acc["sums"])


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) from a hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") / float(1 << 53)


def poisson_mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: Mapping[str, float] | None = None,
    flatten: float = 0.7,
    epochs: float = 1.0,
    seed: int = 17,
) -> DataFrame:
    """The mixed corpus in random order: the columns of ``docs``, ``copy_no`` (from 1) and ``copy_rate``.

    Documents that draw 0 are left out. Rows equal in id and source draw the same number. Columns of
    ``docs`` that are already called ``copy_no`` or ``copy_rate`` are replaced.
    """
    docs = docs.drop("copy_no", "copy_rate")
    rows, key = numbered(docs, id_col, source_col)
    pieces = F.greatest(F.ceil(F.col("rate") / PIECE), F.lit(1)).cast("int")
    rates = source_rates(rows.select(key[1].alias("source")), "source", weights, flatten, epochs).select(
        F.col("source").alias("_source"),
        F.col("rate").alias("copy_rate"),
        pieces.alias("_pieces"),
        poisson_table(F.col("rate") / pieces).alias("_table"),
    )
    rates = broadcast_if_small(materialise(rates, "rates"))

    def draw(piece: Column) -> Column:
        return let(uniform(*key, piece, F.lit(seed)), lambda u: F.size(F.filter(F.col("_table"), lambda p: p <= u)))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_pieces")), F.lit(0), lambda n, piece: n + draw(piece))
    mixed = (
        rows.join(rates, key[1].eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .filter("_copies > 0")
        .withColumn("copy_no", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("_order", F.xxhash64(*key, "copy_no", F.lit(seed + 1)))
    )
    shuffled = mixed.repartition("_order").sortWithinPartitions("_order").select(*rows.columns, "copy_no", "copy_rate")
    return shuffled.toDF(*docs.columns, "copy_no", "copy_rate")
