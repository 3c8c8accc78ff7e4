"""Search for benchmark passages in training texts, tolerant of replaced words.

A seed is a hash of five words picked by a fixed mask; the masks skip different
positions, so a replaced word spoils only some of the seeds around it. Seeds of
the benchmark and of the documents are joined; a hit tells how an item would lie
on a text. Only then are the words of both fetched, once for each such place, and
compared one by one. A part of an item counts as well, as a text may have lost or
never held the rest. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.sinks.storage import materialize

# Offsets of the words that a seed takes.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 4, 6), (0, 2, 3, 5, 6))


def _words(text: Column) -> Column:
    """Hashes of the lower-cased words."""
    return F.transform(F.split(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), " "), lambda w: F.xxhash64(w))


def _seeds(words: Column, at: Column) -> Column:
    """The seeds of all masks that begin at word ``at``; one that passes the end takes fewer words."""
    return F.array(
        *(F.xxhash64(F.lit(m), *(F.get(words, at + k) for k in mask)) for m, mask in enumerate(MASKS))
    )


def _positions(words: Column, last: int) -> Column:
    return F.explode_outer(F.when(F.size(words) > last, F.sequence(F.lit(0), F.size(words) - 1 - last)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    similarity: float = 0.8,
    stretch: int = 10,
    slice_words: int = 250_000,
    max_documents: int = 500_000,
) -> DataFrame:
    """Benchmark items found in the documents: ``key, item, position, matched, words``.

    An item is found where at least ``similarity`` of its words, or of any
    ``stretch`` (at most 31) consecutive ones among them, stand in the text in
    their places. The best place is returned for each pair: ``position`` is that
    of the item's first word, negative if the text begins later in the item, and
    ``matched`` counts the words of the item that stand in their places. Items of
    fewer than five words are too short to tell and are never found, and neither
    are null or empty texts. Rows that repeat an id are searched, or looked for, each
    on its own, and the best place of all is returned. The benchmark's seeds are
    broadcast, in as many slices as keep each near ``slice_words`` words; every slice
    is one pass over the documents. Ids of up to ``max_documents`` documents with hits
    are broadcast as well, to fetch their words; more are joined.
    """
    items = benchmark.select(F.col(item).alias("item"), _words(F.col(item_text)).alias("item_words"))
    items = items.where(F.size("item_words") >= len(MASKS[0]))
    total = items.agg(F.coalesce(F.sum(F.size("item_words")), F.lit(0))).first()[0]
    slices = max(1, -(-total // slice_words))
    spots = docs.select(F.col(key).alias("document"), _words(F.col(text)).alias("words"))
    spots = spots.select("document", "words", _positions(F.col("words"), len(MASKS[0]) - 1).alias("at"))
    probes = spots.select("document", "at", F.explode(_seeds(F.col("words"), F.col("at"))).alias("seed"))
    own = items.select("item", "item_words", _positions(F.col("item_words"), len(MASKS[0]) - 1).alias("item_at"))
    seeds = own.select("item", "item_at", F.explode(_seeds(F.col("item_words"), F.col("item_at"))).alias("seed"))
    # A long item is spread over the slices, too.
    part = F.pmod(F.xxhash64("item", "item_at"), F.lit(slices))
    hits = [probes.join(F.broadcast(seeds.where(part == k)), "seed") for k in range(slices)]
    start = (F.col("at") - F.col("item_at")).alias("start")
    places = materialize(reduce(DataFrame.unionByName, (h.select("document", "item", start) for h in hits)).distinct())

    found = places.select("document").distinct()
    if found.count() <= max_documents:
        found = F.broadcast(found)
    texts = docs.select(F.col(key).alias("document"), F.col(text).alias("text"))
    texts = texts.join(found.withColumnRenamed("document", "id"), F.col("document").eqNullSafe(F.col("id")), "left_semi")
    texts = texts.select(F.col("document").alias("id"), _words(F.col("text")).alias("words"))
    items = items.withColumnRenamed("item", "own")
    pairs = places.join(texts, F.col("document").eqNullSafe(F.col("id"))).join(items, F.col("item").eqNullSafe(F.col("own")))
    first = F.greatest(-F.col("start"), F.lit(0))
    size = F.least(F.size("item_words") - first, F.size("words") - F.col("start") - first)
    laid = F.slice("item_words", first + 1, size), F.slice("words", F.col("start") + first + 1, size)
    same = F.zip_with(*laid, lambda x, y: F.when(x == y, 1).otherwise(0))

    def count(found: Column, same: Column) -> Column:
        """Add a word; the bits of ``last`` tell which of the last ``stretch`` words are the same."""
        last = F.shiftleft(found["last"], 1).bitwiseAND(F.lit((1 << stretch) - 1)).bitwiseOR(same)
        most = F.greatest(found["most"], F.bit_count(last))
        return F.struct((found["matched"] + same).alias("matched"), last.alias("last"), most.alias("most"))

    nothing = F.struct(*(F.lit(0).alias(c) for c in ("matched", "last", "most")))
    enough = (F.col("same.matched") >= similarity * F.col("size")) | (F.col("same.most") >= similarity * stretch)
    return (
        pairs.select("document", "item", "start", F.aggregate(same, nothing, count).alias("same"), F.size("item_words").alias("size"))
        .groupBy("document", "item")
        .agg(F.max(F.struct(enough.alias("enough"), "same.matched", (-F.col("start")).alias("place"), "size")).alias("best"))
        .where("best.enough")
        .select(
            F.col("document").alias(key),
            F.col("item").alias(item),
            (-F.col("best.place")).alias("position"),
            F.col("best.matched").alias("matched"),
            F.col("best.size").alias("words"),
        )
    )
