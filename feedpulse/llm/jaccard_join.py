"""Near-duplicate documents: an exact Jaccard join over word shingles.

Two texts can only be similar enough if they share one of their rarest shingles
(their prefixes). Documents with the same prefix and the same number of
shingles form one group, so copies count once. Groups that share a prefix
shingle are filtered by size and position; then their members are expanded and
verified on their whole sets.

Only components are asked for, so a pair whose members are already linked
through others needs no check. In each list of groups sharing a shingle, every
group is first checked against the one most of whose shingles are common (the
hub). What is then still apart is checked pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm import text as texts
from feedpulse.llm.components import connected_components
from feedpulse.llm.memory import release, released, short_batches
from feedpulse.llm.skew import join_groups
from feedpulse.sinks.storage import materialize

WIDTH = 5
SKETCH = 8


def _word_classes(docs: DataFrame, text: str, max_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most frequent words, sorted, and the binary logarithm of their document counts.

    As many words as fit into ``max_words`` are returned, all those above some
    power of two. They only order shingles from rare to common, so what is left
    out costs time, not links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for _, _, data, offsets in texts.blocks(batch.column(0)):
                starts, ends, first = texts.words(data, offsets)
                hashes = texts.word_hashes(data, starts, ends)
                rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
                order = np.lexsort((rows, hashes))
                hashes, rows = hashes[order], rows[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
                found.append(hashes[new])
            words, documents = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(documents)], ["word", "documents"])

    counts = docs.select(text).mapInArrow(released(count), "word long, documents long")
    counts = materialize(counts.groupBy("word").agg(F.sum("documents").alias("documents")).where("documents > 1"))
    level = F.floor(F.log2("documents")).cast("int")
    kept, lowest = 0, 64
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        kept += r["count"]
        if kept > max_words:
            break
        lowest = r["level"]
    table = counts.where(level >= lowest).select("word", level.alias("level")).toArrow()
    words, levels = table["word"].to_numpy().view(np.uint64), table["level"].to_numpy().astype(np.uint64)
    order = np.argsort(words)
    return words[order], levels[order]


def shingle_sets(column: pa.Array, classes: tuple[np.ndarray, np.ndarray]) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, from rare to common.

    A shingle is as rare as its rarest word: six bits hold that word's class, the
    others a hash. A text of fewer than five words is one shingle, and a text
    without words has none.
    """
    words, levels = classes
    for _, _, data, offsets in texts.blocks(column):
        starts, ends, first = texts.words(data, offsets)
        hashes = texts.word_hashes(data, starts, ends)
        level = np.zeros(len(hashes), np.uint64)
        if len(words):
            place = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
            level = np.where(words[place] == hashes, levels[place], np.uint64(0))
        size = max(0, len(hashes) - WIDTH + 1)
        rarest = level[:size]
        for k in range(1, WIDTH):
            rarest = np.minimum(rarest, level[k : k + size])
        windows = texts.shingle_hashes(hashes, WIDTH)
        windows = (rarest << np.uint64(58)) | (windows >> np.uint64(6))
        for a, b in zip(first[:-1], first[1:], strict=True):
            if b - a >= WIDTH:
                found = np.sort(windows[a : b - WIDTH + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif b > a:
                whole = texts.shingle_hashes(hashes[a:b], int(b - a)) + np.uint64(b - a)
                yield (level[a:b].min() << np.uint64(58)) | (whole >> np.uint64(6))
            else:
                yield np.zeros(0, np.uint64)


def parity(shingles: np.ndarray, words: int = SKETCH) -> np.ndarray:
    """Which of ``64 * words`` buckets hold an odd number of shingles, as 64-bit integers.

    Two sets differ in at least as many shingles as these bits do. ``words`` is a
    power of two; the exclusive or of both halves is the sketch of half the size.
    """
    odd = np.bincount((shingles % np.uint64(64 * words)).astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _lists(offsets: np.ndarray, values: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(offsets)]).astype(np.int32)), pa.array(flat))


def link_near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 80, max_words: int = 500_000, max_ids: int = 500_000
) -> DataFrame:
    """``key, n_shingles, component_id`` for every document.

    Two documents are linked when at least ``percent`` % of the shingles in
    either are in both. ``component_id`` is the smallest ``key`` that links
    reach. Null and empty texts have no shingle and are linked with nothing.
    Keys are integers; repeated rows of one key count as copies. Where up to
    ``max_ids`` documents (some 50 MB in memory) must be compared as a whole, their
    ids are broadcast, otherwise joined.
    """
    short_batches(docs)
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    classes = spark.sparkContext.broadcast(_word_classes(docs, "text", max_words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, same, prefixes, bits, sketches = [], [], [], [], [], []
            for s in shingle_sets(batch.column(1), classes.value):
                sizes.append(len(s))
                sets.append(xxhash.xxh3_128_digest(s.tobytes()))
                bits.append(parity(s))
                sketches.append(parity(s, max(SKETCH, 1 << (len(s) // 64).bit_length())))
                prefixes.append(s[: len(s) - -(-percent * len(s) // 100) + 1] if len(s) else s)
                same.append(xxhash.xxh3_128_digest(prefixes[-1].tobytes()))
            columns = [pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(same, pa.binary())]
            columns += [_lists([len(x) for x in found], found) for found in (prefixes, bits, sketches)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n", "set", "same", "prefix", "bits", "sketch"])

    lists = "prefix array<long>, bits array<long>, sketch array<long>"
    described = materialize(docs.mapInArrow(released(describe), f"id long, n long, set binary, same binary, {lists}"))
    # A node is a distinct set, a group all nodes with the same size and prefix; both are named by their smallest id.
    nodes = described.where("n > 0").groupBy("n", "same", "set", "bits", "sketch").agg(F.min("id").alias("node"))
    nodes = materialize(nodes)
    groups = nodes.groupBy("n", "same").agg(F.min("node").alias("group"), F.count("*").alias("members"))
    members = materialize(nodes.join(groups.where("members > 1"), ["n", "same"]).select("group", "node", "n"))

    leaders = described.join(groups.select(F.col("group").alias("id"), "same"), ["id", "same"], "left_semi")
    postings = leaders.select(F.col("id").alias("group"), "n", F.posexplode("prefix").alias("at", "shingle"))
    ordered = Window.partitionBy("shingle").orderBy("at", "group")
    hub = F.first(F.struct("group", "n", "at")).over(ordered)
    lists = postings.withColumn("hub", hub).where("group != hub.group")
    lists = materialize(lists.select("shingle", "group", "n", "at", "hub"))

    def possible(n, at, other_n, other_at):
        """Whether enough of both sets can still lie from the shared shingle on."""
        shared = F.least(n - at, other_n - other_at)
        return shared * 100 >= percent * (n + other_n - shared)

    def room(both, different):
        """Whether two sets of ``both`` shingles that differ in at least ``different`` can be similar enough."""
        return (both - different) * 100 >= percent * (both + different)

    def alike(x: str, y: str):
        bits = (F.bit_count(F.get(f"{x}.bits", F.lit(k)).bitwiseXOR(F.get(f"{y}.bits", F.lit(k)))) for k in range(SKETCH))
        return room(F.col(f"{x}.n") + F.col(f"{y}.n"), sum(bits))

    def sketched(pairs: DataFrame) -> DataFrame:
        """The pairs that can be similar enough by their larger sketches, the size of which follows from the text's."""
        for side in ("a", "b"):
            own = nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"))
            pairs = pairs.join(own, side)
        size = F.least(F.size("sketch_a"), F.size("sketch_b"))

        def folded(sketch: str):
            halves = F.slice(sketch, F.lit(1), size), F.slice(sketch, size + 1, size)
            return F.when(F.size(sketch) == size, F.col(sketch)).otherwise(F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y)))

        bits = F.zip_with(folded("sketch_a"), folded("sketch_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        different = F.aggregate(bits, F.lit(0), lambda total, x: total + x)
        near = F.greatest(F.size("sketch_a"), F.size("sketch_b")) <= 2 * size  # always, from 50 % on
        return pairs.where(~near | room(F.col("n_a") + F.col("n_b"), different)).select("a", "b")

    def expand(pairs: DataFrame) -> DataFrame:
        """All member pairs of the group pairs ``a, b``."""
        for side in ("a", "b"):
            own = members.select(F.col("group").alias(side), F.col("node").alias("member"))
            pairs = pairs.join(own, side, "left").withColumn(side, F.coalesce("member", side)).drop("member")
        return pairs.where("a != b").distinct()

    @F.arrow_udf("array<long>")
    def whole_set(column: pa.Array) -> pa.Array:
        found = list(shingle_sets(column, classes.value))
        found = _lists([len(s) for s in found], found)
        release()
        return found

    def sets(places: DataFrame) -> DataFrame:
        """The whole set of every ``id``, once for each of its places ``star, seat``."""
        places = materialize(places.groupBy("id").agg(F.collect_set(F.struct("star", "seat")).alias("places")))
        if places.count() <= max_ids:
            places = F.broadcast(places)
        found = docs.join(places, "id").select("id", "places", whole_set("text").alias("set"))
        return found.select("id", F.inline("places"), "set")

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs whose whole sets are similar enough.

        The pairs of one ``a`` are a star, and its members sit in rows of about
        64. So a set moves once for each pair, and that of ``a`` once for each row.
        """
        pairs = materialize(sketched(pairs))
        stars = materialize(pairs.groupBy("a").agg(F.count("*").alias("links")))
        seat = F.pmod(F.xxhash64("b"), F.ceil(F.col("links") / 64)).alias("seat")
        seated = materialize(join_groups(pairs, stars, "a", "links").select(F.col("a").alias("star"), seat, "b"))
        left = sets(seated.select(F.col("star").alias("id"), "star", "seat")).withColumnsRenamed({"id": "a", "set": "left"})
        right = sets(seated.select(F.col("b").alias("id"), "star", "seat")).withColumnsRenamed({"id": "b", "set": "right"})
        shared = F.size(F.array_intersect("left", "right"))
        similar = shared * 100 >= percent * (F.size("left") + F.size("right") - shared)
        return left.join(right, ["star", "seat"]).where(similar).select("a", "b").distinct()

    near = lists.where(possible(F.col("n"), F.col("at"), F.col("hub.n"), F.col("hub.at")))
    pairs = near.select(F.col("hub.group").alias("a"), F.col("group").alias("b")).distinct()
    inside = members.select(F.col("group").alias("a"), F.col("node").alias("b")).where("a != b")
    pairs = expand(pairs).unionByName(inside).distinct()
    links = materialize(verified(pairs))
    named = connected_components(links)

    # What is still apart in a list, or within a group, is checked pair by pair.
    hubs = lists.select("shingle", "hub.group", "hub.n", "hub.at", F.col("hub.group").alias("main")).distinct()
    everyone = lists.select("shingle", "group", "n", "at", F.col("hub.group").alias("main")).unionByName(hubs)
    everyone = everyone.join(members.select("group", "node"), "group", "left").withColumn("node", F.coalesce("node", "group"))
    inside = members.select(F.xxhash64("group").alias("shingle"), "group", "n", F.lit(0).alias("at"), F.col("group").alias("main"), "node")
    everyone = everyone.unionByName(inside).join(nodes.select("node", "bits"), "node")
    for column, name in (("node", "component"), ("main", "main")):
        found = named.select(F.col("node").alias(column), F.col("component").alias("found"))
        everyone = everyone.join(found, column, "left").withColumn(name, F.coalesce("found", column)).drop("found")
    everyone = materialize(everyone.select("shingle", "node", "n", "at", "bits", "component", "main"))
    x, y = everyone.where("component != main").alias("x"), everyone.alias("y")
    rest = x.join(
        y,
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.main")) | (F.col("x.node") < F.col("y.node")))
        & possible(F.col("x.n"), F.col("x.at"), F.col("y.n"), F.col("y.at"))
        & alike("x", "y"),
    )
    rest = rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    named = connected_components(links.unionByName(verified(rest)))

    owners = nodes.select("set", "node").join(named, "node", "left").select("set", F.coalesce("component", "node").alias("component"))
    return described.join(owners, "set", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
