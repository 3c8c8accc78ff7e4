import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedpulse.llm import jobs, line_dedup, packing

LONG = "A line that many documents repeat"


def test_repeated_lines_stay_in_one_document(spark):
    rows = [
        (1, f"{LONG}\nown words of one"),
        (2, f"  {LONG.upper()}\t\nown words of two\n{LONG}"),
        (3, f"{LONG}\n{LONG.lower()} \nown"),
        (4, "short\nshort"),
        (5, "short"),
        (6, "short"),
        (7, None),
        (8, ""),
        (9, "twice only, so it stays\n"),
        (10, "twice only, so it stays"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("document", F.lit("clash"))
    found = line_dedup.drop_repeated_lines(docs, filter_bits=1 << 16)
    assert found.columns == ["doc_id", "text", "document", "lines"]
    got = {r.doc_id: (r.lines.text, r.lines.n_lines, r.lines.n_dropped) for r in found.collect()}
    assert got[1] == ("own words of one", 2, 1)
    assert got[2] == ("own words of two", 3, 2)
    assert got[3] == (rows[2][1], 3, 0)
    assert got[4] == ("short\nshort", 2, 0)
    assert got[7] == (None, 1, 0) and got[8] == ("", 1, 0)
    assert got[9] == (rows[8][1], 2, 0)


def test_a_full_filter_changes_nothing(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").dropDuplicates(["doc_id"])
    rows = docs.collect()
    holders = defaultdict(set)

    def keys(text):
        return [k.decode() if k is not None else None for k in line_dedup.line_keys((text or "").encode(), 20)]

    for r in rows:
        for k in keys(r.text):
            holders[k].add(r.doc_id)
    want = {}
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x, k in zip(lines, keys(r.text)) if k is None or len(holders[k]) < 3 or max(holders[k]) == r.doc_id]
        want[r.doc_id] = "\n".join(kept)
    for bits in (1 << 12, 1 << 22):
        found = line_dedup.drop_repeated_lines(docs, filter_bits=bits).select("doc_id", F.coalesce("lines.text", F.lit("")))
        assert {r[0]: r[1] for r in found.collect()} == want


def test_packing_is_complete_gapless_and_tight(spark, sf001):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(300)
    blanks = ["a" + " " * 1_000_000 + "b", " \n" * 600_000, "\n" * 1_000_000 + "<|endoftext|>\n"]
    odd = [None, "", "<|endoftext|> a  b\n\n c  <|endoftext|>", *blanks]
    docs = docs.unionByName(spark.createDataFrame([(-i - 1, t) for i, t in enumerate(odd)], docs.schema))
    docs = spark.createDataFrame(docs.collect(), docs.schema).coalesce(1)
    pieces = packing.pack(docs, jobs.byte_bpe_ranks(folder), special=jobs.BYTE_BPE_SPECIAL).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for r in docs.collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        parts = sorted(own[r.doc_id], key=lambda p: p.start)
        assert b"".join(p.ids for p in parts) == np.array(ids, "<u4").tobytes()
        assert [p.start for p in parts] == list(np.cumsum([0] + [p.length for p in parts])[:-1])
        assert {p.doc_tokens for p in parts} == {len(ids)}
    lengths = []
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == list(np.cumsum([0] + [p.length for p in parts])[:-1])
        lengths.append(sum(p.length for p in parts))
    assert max(lengths) <= 1024 and sum(n < 1024 for n in lengths) <= 1


def test_packing_of_repeated_rows_and_small_bundles(spark):
    ranks = jobs.byte_bpe_ranks()
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (2, "x")], "doc_id long, text string").coalesce(1)
    assert packing.pack(docs.limit(0), ranks).count() == 0
    for documents in (1, 2, 100):
        pieces = packing.pack(docs, ranks, bundle_documents=documents).collect()
        assert sorted((p.doc_id, p.length) for p in pieces) == [(1, 3), (1, 3), (2, 2)]
        assert len({(p.sequence_id, p.offset) for p in pieces}) == 3


@pytest.mark.parametrize("lengths", [[], [5], [700] * 50, [1000, 24, 512, 512, 300, 400, 324], list(range(1, 1024))])
def test_every_piece_is_placed_once(lengths):
    rows = packing.pack_lengths(np.array(lengths, np.int64), 1024)
    placed = defaultdict(int)
    for piece, _, length, _, _ in rows:
        placed[piece] += length
    assert placed == dict(enumerate(lengths))


def test_checksum_of_ids(spark):
    row = spark.createDataFrame([(bytearray(b"\x01\x00\x00\x00"),)], "ids binary").select(F.crc32("ids")).first()
    assert row[0] == zlib.crc32(b"\x01\x00\x00\x00") and hashlib.sha256(b"").hexdigest().startswith("e3b0")
