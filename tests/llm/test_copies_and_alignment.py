import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedpulse.llm import alignment, exact_dedup, infill, jobs

ODD = [None, "", " ", "\n", "\n\n a", "a\r\nb", "x" * 3000 + "\n" + "é漢😀\n" * 40, "<P> is taken", "<|endoftext|> <s> </s>", "▁x", "tab\there  two"]


def _documents(spark, folder, tmp_path):
    """A folder with documents of all kinds, repeated rows and a column that clashes."""
    own = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").limit(400)
    odd = spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(ODD * 2)] + [(10**9, None)], "doc_id long, text string")
    docs = own.unionByName(odd).withColumn("digest", F.lit("clash")).withColumn("infill", F.lit(1))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path), [(r.doc_id, r.text or "") for r in spark.read.parquet(str(tmp_path / "documents.parquet")).collect()]


def test_cuckoo_filter_holds_what_was_inserted():
    rng = np.random.default_rng(5)
    hashes = rng.integers(0, 2**63, 20_000).astype(np.uint64)
    hashes[:50] = hashes[0] & np.uint64(0xFFFF << 48) | np.arange(50, dtype=np.uint64) << np.uint64(20)  # same slots, same fingerprint
    small = exact_dedup.CuckooFilter.sized(1000)
    assert not small.insert(hashes)
    found = exact_dedup.CuckooFilter.of(hashes[49:])
    assert found.contains(hashes[49:]).all()
    others = rng.integers(0, 2**63, 20_000).astype(np.uint64)
    assert found.contains(others).mean() < 0.001
    found.delete(hashes[49:10_000])
    assert found.contains(hashes[10_000:]).all() and found.contains(hashes[49:10_000]).mean() < 0.001
    found.delete(hashes[10_000:])
    assert not found.cells.any()


def test_index_adds_removes_and_grows(spark):
    rng = random.Random(3)
    live = {}

    def frame(rows):
        return exact_dedup.digests(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))

    def digest(text):
        return hashlib.sha256((text or "").encode()).digest()

    index = None
    for step in range(4):
        rows = [(rng.randrange(10**6), f"text {rng.randrange(900 * (step + 1))}") for _ in range(600)] + [(step, None), (None, "no key")]
        index = exact_dedup.materialize(
            exact_dedup.update(frame(rows), index, bucket_digests=200)
        )
        for key, text in rows:
            keep, copies = live.get(digest(text), (-(2**63), 0))
            live[digest(text)] = (max(keep, exact_dedup.NO_KEY if key is None else key), copies + 1)
        gone = [(0, f"text {i}") for i in range(step, 900, 7)]
        index = exact_dedup.materialize(exact_dedup.update(frame(gone), index, remove=True))
        for _, text in gone:
            live.pop(digest(text), None)
        assert index.agg(F.sum("live")).first()[0] == len(live)
        got = {bytes(r.digest): (r.keep, r.copies) for r in exact_dedup.repeated(index).collect()}
        assert got == {k: v for k, v in live.items() if v[1] > 1}
    assert index.count() > 4


def test_the_largest_key_of_equal_texts_stays(spark, sf0001, tmp_path):
    folder, rows = _documents(spark, sf0001, tmp_path)
    groups = defaultdict(list)
    for key, text in rows:
        groups[text].append(key)
    want = Counter((k, max(groups[t]), len(groups[t]), k == max(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for k, t in rows)
    assert Counter(map(tuple, jobs.exact_duplicates(spark, folder).collect())) == want
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.find_copies(nothing).count() == 0
    lost = exact_dedup.find_copies(spark.createDataFrame([(None, "a"), (3, "a"), (None, "b")], nothing.schema)).collect()
    assert Counter((r.doc_id, r.keep_id, r.kept) for r in lost) == Counter([(None, 3, False), (3, 3, True), (None, None, True)])


@pytest.mark.parametrize("error", [1, 10, 4096])
def test_rank_index_is_exact(error):
    rng = np.random.default_rng(error)
    for steps in (rng.integers(1, 80, 5000), rng.integers(1, 3, 700), np.array([1, 10**9, 1, 1, 5]), np.ones(1, int), np.zeros(0, int)):
        offsets = np.cumsum(steps)
        index = infill.RankIndex(offsets, error)
        assert (index.offsets(np.arange(len(offsets))) == offsets).all()
        assert not len(offsets) or np.abs(index.residuals.astype(int)).max() <= error + 1


def test_infilling_texts_match_plain_cuts_and_restore(spark, sf0001, tmp_path):
    folder, rows = _documents(spark, sf0001, tmp_path)
    want = []
    for key, text in rows:
        drawn = hashlib.sha256(f"7:{key}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
        form, made, sizes = "plain", text, (None, None)
        if text and not re.search("<[PSM]>", text):
            form, sizes = "spm" if h4 % 100 < 50 else "psm", (len(prefix), len(middle))
            made = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
        want.append((key, len(units), form, *sizes, *(hashlib.sha256(x.encode()).hexdigest() for x in (made, text))))
    assert Counter(map(tuple, jobs.infilling_texts(spark, folder).collect())) == Counter(want)
    assert {r[2] for r in want} == {"plain", "psm", "spm"}
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert infill.fill_in_middle(nothing).count() == 0
    some = infill.fill_in_middle(spark.createDataFrame([(None, "a\nb"), (1, None)], nothing.schema), percent=0).select("infill.*").collect()
    assert [(r.text, r.form, r.n_lines) for r in some] == [("a\nb", "plain", 2), ("", "plain", 0)]


def _plain_alignment(rows):
    """Tokens, groups and links of every text, found with the tokenizer libraries and loops over bytes."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the vocabulary writes as themselves
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}
    found, counts = [], Counter()
    for key, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        sides = [[(i, bytes(letters[c] for c in first.id_to_token(i))) for i in a]]
        sides.append([(i, bytes([int(p[3:-1], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode()) for i, p in ((i, second.id_to_piece(i)) for i in b)])
        if not text or any(b"".join(t for _, t in side) != b" " + text.encode() for side in sides):
            found.append((key, 0, 0, "", []))
            continue
        owner = [[n for n, (_, t) in enumerate(side) for _ in t] for side in sides]
        pairs = sorted(set(zip(*owner, strict=True)))
        links = [(a[x], b[y]) for x, y in pairs]
        ends = [set(np.cumsum([len(t) for _, t in side]).tolist()) for side in sides]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(ids[n]) for n in sorted(set(own[start:end]))) for ids, own in zip((a, b), owner, strict=True)))
            start = end
        counts.update(links)
        found.append((key, len(a), len(b), ";".join(groups), links))
    best = defaultdict(int)
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    for key, a, b, groups, links in found:
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        size = groups.count(";") + 1 if groups else 0
        yield key, a, b, size, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest


def test_alignment_matches_plain_loops(spark, sf0001, tmp_path):
    folder, rows = _documents(spark, sf0001, tmp_path)
    want = Counter(_plain_alignment(rows))
    assert Counter(map(tuple, jobs.token_alignment(spark, folder).collect())) == want
    vocabularies = [open(os.path.join(os.environ["TOKENIZER_DIR"], n), "rb").read() for n in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    aligned = alignment.align(spark.read.parquet(f"{folder}/documents.parquet"), *vocabularies)
    for pairs in (1, 50):  # all or most pairs are joined instead of looked up
        got = alignment.count_links(aligned, *vocabularies, broadcast_pairs=pairs).select("doc_id", "n_best", "count_sum")
        assert Counter(map(tuple, got.collect())) == Counter((k[0], k[5], k[6]) for k in want.elements())
    assert alignment.count_links(aligned.limit(0), *vocabularies).count() == 0
