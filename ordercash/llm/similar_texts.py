"""Near-duplicate texts: an exact Jaccard join on word n-grams with adaptive prefixes.

A text is the set of its runs of five words. If two sets overlap enough, they share
an n-gram among the first few of each, when all sets are put in the same order, rare
n-grams first. These prefixes are exchanged by n-gram, not the texts.

One shared n-gram is weak evidence where texts quote the same passages. So a text
whose candidates are estimated to be costly gets a longer prefix, and correspondingly
more n-grams of two prefixes must be shared before the pair is verified. Frequent
n-grams are those that texts read by one task share: the more texts have an n-gram, the
surer it is found, in a table of any size.

Candidate pairs join texts into clusters. Each text goes to its cluster once, large
clusters in blocks, and tasks compare the whole sets there and report only the links
that connect texts. Very frequent n-grams make no pairs, they put texts of similar
size that have little else into one cluster. Texts with equal sets count as one from the start.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordercash.llm.store import broadcast_if_small, join_few, numbered, one_row_each
from ordercash.operators.components import components
from ordercash.sources.working import materialise

WORDS, PERCENT = 5, 80
#: N-grams among which a task looks for repeated ones at a time, and the most frequent ones that are told to all tasks.
HELD, COMMON = 3_000_000, 1_000_000
#: A prefix is longer by one n-gram for so many in the text, and by more where they are frequent.
STRETCH = 32
#: N-grams that more texts have in their prefixes make no pairs.
FREQUENT = 40
#: N-grams that a task compares at once.
BLOCK = 800_000

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_MIX = np.uint64(0xBF58476D1CE4E5B9)
# A random number for each place in a word and byte; capitals A-Z have those of small letters.
_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, (64, 256), dtype=np.uint64)
_LETTERS[:, 65:91] = _LETTERS[:, 97:123]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each word of a text in UTF-8, and its hash."""
    inside = ~_SPACE[data]
    first = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    at = np.flatnonzero(inside)
    if not len(at):
        return first, np.zeros(0, np.uint64)
    lengths = np.diff(np.append(np.searchsorted(at, first), len(at)))
    place = at - np.repeat(first, lengths)
    letters = _LETTERS[place & 63, data[at]] * ((place >> 6).astype(np.uint64) * np.uint64(2) + np.uint64(1))
    return first, _mix(np.add.reduceat(letters, np.cumsum(lengths) - lengths))


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    """The sorted distinct n-grams of each text; a text with fewer words has one of all its words, or none."""
    # Texts are hashed together: a byte of white space keeps their words apart.
    raw = [t.encode() if isinstance(t, str) else b"" for t in texts]
    ends = np.cumsum([len(t) + 1 for t in raw])
    first, words = word_hashes(np.frombuffer(b" ".join(raw) + b" ", np.uint8))
    grams = np.full(max(len(words) - WORDS + 1, 0), WORDS, np.uint64)
    for k in range(WORDS):
        grams = _mix(grams) + words[k : k + len(grams)]
    grams = _mix(grams)
    stops = np.searchsorted(first, ends)
    begin = 0
    for stop in stops.tolist():
        n = stop - begin
        if n >= WORDS:
            yield np.unique(grams[begin : stop - WORDS + 1])
        elif n:
            whole = np.full(1, n, np.uint64)
            for word in words[begin:stop]:
                whole = _mix(whole) + word
            yield _mix(whole)
        else:
            yield np.zeros(0, np.uint64)
        begin = stop


def _set_id(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def _batches(parts: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    for part in parts:
        for i in range(0, len(part), rows):
            yield part.iloc[i : i + rows]


def repeated_grams(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that several of ``sets`` have, and in how many they are."""
    grams = np.sort(np.concatenate(sets))
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    texts = np.diff(np.append(first, len(grams)))
    return grams[first[texts > 1]], texts[texts > 1]


def describe_sets(docs: DataFrame) -> DataFrame:
    """For ``doc_id`` and ``text``: ``n_shingles`` and ``set_id``; and rows of n-grams that texts near each other share.

    These rows have ``gram`` and ``texts``, the number of texts with it. Equal sets count once.
    """

    def repeated(sets: dict[int, np.ndarray]) -> pd.DataFrame:
        grams, texts = repeated_grams(list(sets.values()))
        return pd.DataFrame({"doc_id": None, "n_shingles": None, "set_id": None, "gram": grams.view(np.int64), "texts": texts})

    def describe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = {}, 0
        for part in _batches(parts):
            sets = list(shingle_sets(part["text"]))
            ids = [_set_id(s) for s in sets]
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_shingles": [len(s) for s in sets], "set_id": ids, "gram": None, "texts": None})
            for key, grams in zip(ids, sets):
                if key not in held:
                    held[key] = grams
                    size += len(grams)
            if size > HELD:
                yield repeated(held)
                held, size = {}, 0
        if size:
            yield repeated(held)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(describe, f"doc_id {kind}, n_shingles long, set_id long, gram long, texts long")


def common_grams(repeated: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams of ``repeated``, sorted, and their number of texts; at most ``COMMON`` of them.

    They only set the order of n-grams, so that results don't depend on which are found.
    """
    total = materialise(repeated.groupBy("gram").agg(F.sum("texts").alias("texts")), "repeated")
    sizes = total.groupBy("texts").count().toPandas().sort_values("texts", ascending=False)
    enough = sizes.loc[sizes["count"].cumsum() <= COMMON, "texts"]
    top = total.filter(F.col("texts") >= int(enough.min())).toArrow() if len(enough) else total.limit(0).toArrow()
    grams, texts = top["gram"].to_numpy().view(np.uint64), top["texts"].to_numpy()
    order = np.argsort(grams)
    return grams[order], texts[order]


def prefix(grams: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, int]:
    """The prefix of a set and how many of its n-grams another prefix must share; ``texts`` is 0 for rare n-grams.

    With ``need`` = 1 a set of n has a prefix of n - ceil(0.8 n) + 1; each further one adds one n-gram.
    """
    n = len(grams)
    order = np.lexsort((grams, texts))
    short = n - -(-PERCENT * n // 100) + 1
    need = min(1 + int(n / STRETCH * (1 + math.log2(1 + texts[order[:short]].mean()))), n - short + 1)
    return grams[order[: short + need - 1]], need


def prefixes(docs: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``gram``, ``set_id``, ``n`` and ``need`` for every n-gram in the prefix of a text."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def frequencies(grams: np.ndarray) -> np.ndarray:
        known, texts = shared.value
        if not len(known):
            return np.zeros(len(grams), np.int64)
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        return np.where(known[at] == grams, texts[at], 0)

    def emit(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _batches(parts):
            sets = [s for s in shingle_sets(part["text"]) if len(s)]
            found = [prefix(s, frequencies(s)) for s in sets]
            if found:
                sizes = [len(p) for p, _ in found]
                yield pd.DataFrame(
                    {
                        "gram": np.concatenate([p for p, _ in found]).view(np.int64),
                        "set_id": np.repeat([_set_id(s) for s in sets], sizes),
                        "n": np.repeat([len(s) for s in sets], sizes),
                        "need": np.repeat([need for _, need in found], sizes),
                    }
                )

    return docs.select("text").mapInPandas(emit, "gram long, set_id long, n int, need int")


def candidate_links(postings: DataFrame) -> DataFrame:
    """Pairs of sets that share enough of their prefixes, or may do so through frequent n-grams alone.

    Prefixes are exchanged once. As every text sends many n-grams, even one that all texts have is a small
    part of the rows. Frequent n-grams make no pairs: what two sets may share of them is taken off what
    they must share of the others.
    """
    counted = postings.withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("gram")))
    shared = materialise(counted.filter("texts > 1"), "shared")
    rare, often = shared.filter(F.col("texts") <= FREQUENT), shared.filter(F.col("texts") > FREQUENT)
    frequent = materialise(often.groupBy("set_id").agg(F.count(F.lit(1)).alias("frequent")), "frequent")
    a, b = rare.alias("a"), rare.alias("b")
    close = (F.col("a.set_id") < F.col("b.set_id")) & (100 * F.least("a.n", "b.n") >= PERCENT * F.greatest("a.n", "b.n"))
    pairs = (
        a.join(b, (F.col("a.gram") == F.col("b.gram")) & close)
        .groupBy(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"))
        .agg(F.count(F.lit(1)).alias("common"), F.min(F.least("a.need", "b.need")).alias("need"))
        .join(frequent.toDF("a", "frequent_a"), "a", "left")
        .join(frequent.toDF("b", "frequent_b"), "b", "left")
        .filter(F.col("common") >= F.col("need") - F.least(F.coalesce("frequent_a", F.lit(0)), F.coalesce("frequent_b", F.lit(0))))
    )
    return pairs.select("a", "b").union(frequent_links(often.join(frequent, "set_id")))


def frequent_links(often: DataFrame) -> DataFrame:
    """Links between sets that may share enough frequent n-grams without any other.

    One of such two sets has as many frequent n-grams in its prefix as it needs, the other has no fewer than
    that, and their sizes are close. So a passage that many texts quote doesn't bring these together.
    """
    enough = F.col("frequent") >= F.col("need")
    # Sizes that differ by a quarter are at most one band apart.
    band = F.floor(F.log("n") / math.log(1.26))
    bands = F.when(enough, F.array(band - 1, band, band + 1)).otherwise(F.array(band))
    same = Window.partitionBy("gram", "band")
    met = often.withColumn("band", F.explode(bands)).withColumns(
        {"least": F.min(F.when(enough, F.col("need"))).over(same), "first": F.min(F.when(enough, F.col("set_id"))).over(same)}
    )
    return met.filter("frequent >= least").select("first", "set_id").distinct()


def links_within(part: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the similar sets of a block; ``grams`` holds whole sets."""
    part = part.drop_duplicates("set_id")
    ids = part["set_id"].tolist()
    sets = [np.frombuffer(g, np.uint64) for g in part["grams"]]
    sizes = np.array([len(s) for s in sets], np.int64)
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, number, texts = np.unique(grams, return_inverse=True, return_counts=True)
    again = texts[number] > 1
    number, owner = number[again], owner[again]
    order = np.argsort(number, kind="stable")
    sharers, start = owner[order], np.searchsorted(number[order], np.arange(len(texts)))
    bounds = np.searchsorted(owner, np.arange(len(sets) + 1))
    root = list(range(len(sets)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    for x in range(len(sets)):
        mine = number[bounds[x] : bounds[x + 1]]
        if 100 * len(mine) < PERCENT * sizes[x]:
            continue
        lengths = texts[mine]
        at = np.repeat(start[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(sharers[at], minlength=len(sets))[:x]
        for y in np.flatnonzero(100 * common >= PERCENT * (sizes[x] + sizes[:x] - common)).tolist():
            if find(x) != find(y):
                root[find(x)] = find(y)
                links.append((ids[x], ids[y]))
    return pd.DataFrame(links, columns=["a", "b"]).astype("int64")


def verify(docs: DataFrame, sets: DataFrame, clusters: DataFrame) -> DataFrame:
    """The links between similar texts of each cluster. ``sets`` gives the set of each document."""
    sized = materialise(
        sets.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n")).join(clusters, "set_id"), "clusters"
    )
    blocks = F.greatest(F.ceil(F.sum("n") / BLOCK), F.lit(1)).cast("int")
    cluster = broadcast_if_small(materialise(sized.groupBy("cluster").agg(blocks.alias("blocks")).filter("blocks > 1"), "large"))
    small = max((sized.agg(F.sum("n")).first()[0] or 0) // BLOCK, 1)
    mine = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    placed = (
        sized.join(cluster, "cluster", "left")
        .select("doc_id", "set_id", "cluster", "blocks", F.coalesce(mine, F.lit(0)).alias("mine"), other.alias("other"))
        .withColumn("group", F.when(F.col("blocks").isNull(), F.pmod(F.xxhash64("cluster"), F.lit(small))).otherwise(F.col("cluster")))
        .select("doc_id", "set_id", "group", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
    )

    def whole(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _batches(parts):
            yield part[["set_id"]].assign(grams=[s.tobytes() for s in shingle_sets(part["text"])])

    wanted = sized.select(F.col("doc_id").alias("_id"), "set_id")
    grams = join_few(docs, F.col("doc_id"), wanted, "inner").select("set_id", "text")
    full = grams.mapInPandas(whole, "set_id long, grams binary")
    return full.join(placed, "set_id").groupBy("group", "i", "j").applyInPandas(links_within, "a long, b long")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets share at least 80 % of their union; ``component_id`` is the smallest
    id that links lead to. NULL and empty texts have no n-grams and stand alone. Rows that repeat an id
    or a text are in the group of that text; ids should be unique, or rows with different texts mix.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    described = materialise(describe_sets(docs), "sets")
    common = common_grams(described.filter("gram is not null").select("gram", "texts"))
    rows = described.filter("gram is null").select("doc_id", "n_shingles", "set_id")
    sets = rows.filter("n_shingles > 0")
    first = sets.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    copies = sets.join(first, "set_id").filter("doc_id != first").select(F.col("doc_id").alias("_id"))
    single = join_few(docs, F.col("doc_id"), materialise(copies, "copies"), "left_anti")

    near = components(candidate_links(prefixes(single, common)))
    members = near.select(F.col("node").alias("set_id"), F.col("root").alias("cluster"))
    clusters = members.union(members.select(F.col("cluster").alias("set_id"), "cluster").distinct())
    groups = components(verify(docs, sets, clusters)).withColumnRenamed("node", "set_id")

    rooted = materialise(
        rows.join(groups, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root")), "rooted"
    )
    smallest = rooted.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("rows"))
    return rooted.join(smallest.filter("rows > 1"), "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one document left of each group, that with the smallest id; all columns stay.

    Rows without an id stay. Rows that repeat an id are told apart by their texts; of those with equal
    texts, one stays.
    """
    rows, (key, text) = numbered(docs, id_col, text_col)
    names = rows.columns
    counted = rows.filter(key.isNotNull()).groupBy(key.alias("_repeated")).count().filter("count > 1").select("_repeated")
    counted = materialise(counted, "repeated")
    if not counted.isEmpty():
        rows = join_few(rows, key, counted, "left")
        key = F.when(F.col("_repeated").isNull(), key).otherwise(F.xxhash64(key, text))
    groups = materialise(similar_groups(rows.select(key.alias("doc_id"), text.alias("text"))).select("doc_id", "component_id"), "groups")
    others = materialise(groups.filter("doc_id != component_id").select(F.col("doc_id").alias("_id")).distinct(), "others")
    kept = join_few(rows, key, others, "left_anti")
    repeated = groups.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    return one_row_each(kept, key, repeated).select(*names).toDF(*docs.columns)
