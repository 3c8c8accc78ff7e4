import random

import numpy as np
from pyspark.sql import functions as F

from feedpulse.llm import decontaminate, jaccard_join, neighbours


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows):
    sets, parent = {i: _shingles(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_components_match_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    common = rng.choices(words, k=30)
    texts = [None, "", " \n", "one", "ONE", "two words", "a b c d e"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(20, 90))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append(" ".join(common + rng.choices(words, k=8)))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("clash"))
    got = {r[0]: (r[1], r[2]) for r in jaccard_join.link_near_duplicates(docs).collect()}
    assert got == _components(rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_join.link_near_duplicates(docs).count() == 0


def test_leaks_survive_replaced_words(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron".split()
    changed = [*item]
    changed[4] = changed[10] = "other"
    half = item[:7] + ["filler"] * 8
    rows = [
        (1, "before " * 9 + " ".join(item).upper() + "\nafter"),
        (2, " ".join(changed)),
        (3, " ".join(half)),
        (4, "nothing of the kind at all"),
        (5, None),
        (6, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit(0))
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.position, r.matched) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert got == {(1, 7, 9, 15), (2, 7, 0, 13)}
    sliced = decontaminate.find_leaks(docs, benchmark.withColumn("doc_id", F.lit(1)), slice_words=4)
    assert {r.doc_id for r in sliced.collect()} == {1, 2}
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_of_items_that_lost_lines(spark):
    lines = [" ".join(f"{name}{i}" for i in range(12)) for name in ("first", "second", "third")]
    changed = lines[2].replace("third3", "other").replace("third9", "other")
    rows = [
        (1, f"before\n{lines[0]}\n{lines[2]}\nafter"),
        (2, f"{changed}\nafter"),
        (3, "before " + " ".join(lines[1].split()[2:10])),
        (4, "before " + " ".join(lines[1].split()[2:9]) + " after"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "\n".join(lines))], "item_id long, text string")
    got = {(r.doc_id, r.position, r.matched, r.words) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert got == {(1, -11, 12, 36), (2, -24, 10, 36), (3, -13, 8, 36)}


def _picked(words, at, mask):
    return [words[at + k] for k in mask if at + k < len(words)]


def _plain_leaks(docs, items):
    """Every place of every item on every text, compared word by word."""
    found = {}
    for d, text in docs:
        words = (text or "").lower().split()
        for i, own in ((i, t.lower().split()) for i, t in items if t and len(t.split()) >= 5):
            for start in range(-len(own) + 1, len(words)):
                same = [0 <= start + n < len(words) and words[start + n] == w for n, w in enumerate(own)]
                spots = [(n, start + n) for n in range(len(own) - 4) if 0 <= start + n < len(words) - 4]
                seeded = any(_picked(own, a, m) == _picked(words, b, m) for a, b in spots for m in decontaminate.MASKS)
                run = max(sum(same[max(0, n - 9) : n + 1]) for n in range(len(own)))
                if seeded:
                    best = (sum(same) >= 0.8 * len(own) or run >= 8, sum(same), -start)
                    found[d, i] = max(found.get((d, i), best), best)
    return {(d, i, -place, matched) for (d, i), (enough, matched, place) in found.items() if enough}


def test_leaks_match_brute_force(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(30)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([3, 6, 12, 40])))) for i in range(12)] + [(99, None)]
    docs = [(900, None), (901, "")]
    for d in range(80):
        text = rng.choices(words, k=rng.randint(0, 30))
        own = items[rng.randrange(12)][1].split()
        part = own[rng.randrange(len(own)) :] if rng.random() < 0.5 else own
        text[5:5] = [w if rng.random() > 0.12 else "other" for w in part]
        docs.append((d, " ".join(text)))
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = _plain_leaks(docs, items)
    assert len(want) > 20
    for options in ({}, {"slice_words": 50, "max_documents": 0}):
        assert {tuple(r)[:4] for r in decontaminate.find_leaks(*frames, **options).collect()} == want


def test_leaks_of_a_long_item(spark):
    words = [f"w{i * i % 99991}" for i in range(100_000)]
    docs = [(1, " ".join(words[50_000:50_040])), (2, " ".join(words)), (3, "nothing of it")]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(words))], "item_id long, text string")
    got = {(r.doc_id, r.position, r.matched) for r in decontaminate.find_leaks(*frames).collect()}
    assert got == {(1, -50_000, 40), (2, 0, 100_000)}


def test_search_is_exact_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8))
    vectors[100:160] = vectors[100]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 8), (1040, [None] + [1.0] * 7), (1060, [float("nan")] * 8), (1080, [1.0])]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(data, F.col("vec_id") % 20 == 0, k=20, shard_rows=150, query_rows=11).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    for q in range(0, 600, 20):
        scores = np.einsum("d,nd->n", vectors[q], vectors)
        order = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:20]
        assert got.pop(q) == order
    assert not got
    assert neighbours.nearest(data.limit(0), F.lit(True)).count() == 0


def test_search_is_exact_among_many_equal_vectors(spark):
    for seed in range(4):
        rng = np.random.default_rng(seed)
        vectors = rng.normal(size=(3000, 16))
        vectors /= np.sqrt((vectors**2).sum(axis=1))[:, None]
        vectors[500:1500] = vectors[500]
        data = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        for rows in (2000, 25):  # the latter makes enough trees for a first look at some of them
            found = neighbours.nearest(data.repartition(3), F.col("vec_id") % 20 == 0, shard_rows=rows, query_rows=100).collect()
            got = {}
            for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
                got.setdefault(r.query_id, []).append(r.vec_id)
            for q in range(0, 3000, 20):
                scores = np.einsum("d,nd->n", vectors[q], vectors)
                assert got[q] == [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:20]


def test_rows_of_a_repeated_key_have_neighbours_of_their_own(spark):
    rows = [(0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [3.0, 1.0]), (2, [1.0, 3.0])]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(data, F.col("vec_id") == 0, k=1).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in found) == [(0, 1, 1, 3.0), (0, 1, 2, 3.0)]
