import os
import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "some words", None), (2, "12 34 !!", None), (3, None, None), (4, "слова", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}


def test_documents_without_id_stay_unless_copied_or_leaked(spark, tmp_path):
    text = {name: " ".join(f"{name}{i}" for i in range(20)) for name in ("known", "own", "twice", "item")}
    rows = [(1, text["known"]), (None, text["known"]), (None, text["own"]), (None, text["twice"]), (None, text["twice"])]
    docs = spark.createDataFrame([*rows, (None, text["item"]), (None, None)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, text["item"])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.one_of_each(spark, docs, str(tmp_path))
    left = [(1, text["known"]), (None, text["own"]), (None, text["twice"]), (None, None)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [*left, (None, text["item"])]))
    kept = corpus_pipeline.unseen_benchmarks(spark, kept, str(tmp_path))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, left))


def test_documents_of_repeated_lines_only_are_dropped(spark):
    line = "a line that every one of these documents holds"
    rows = [(1, f"{line}\n \t"), (2, f"{line}\nown"), (3, line), (4, "\n"), (5, None), (6, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.unrepeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(2, "own"), (3, line), (4, "\n"), (5, None), (6, "own")}
    sized = corpus_pipeline.unrepeated_lines(spark, docs.selectExpr("*", "int(length(text)) AS n_chars"), "")
    assert {(r.doc_id, r.n_chars) for r in sized.where("text is not null").collect()} == {(2, 3), (3, len(line)), (4, 1), (6, 3)}


def test_the_whole_pipeline(spark, tmp_path):
    rng = random.Random(6)
    words = {lang: [f"{lang}{rng.choice('aeiou')}{rng.randrange(300)}" for _ in range(300)] for lang in ("en", "de")}

    def prose(lang, size=60):
        return " ".join(rng.choices(words[lang], k=size))

    line = prose("en", 8)
    docs = [(i, f"{prose('en' if i % 2 else 'de')}\n{line}", "en" if i % 2 else "de") for i in range(60)]
    item = prose("en", 30)
    docs += [(100, docs[1][1] + " more", "en"), (101, prose("en") + " " + item, "en"), (102, None, None), (103, "123 456", None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {p.doc_id for p in pieces}
    assert not kept & {100, 101, 102, 103} and len(kept) > 50
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = {i: len(tokenizer.encode(t.split("\n")[0]).ids) + 1 for i, t, _ in docs[:59]}
    found = {i: sum(p.length for p in pieces if p.doc_id == i) for i in sorted(kept & set(sizes))}
    assert found == {i: sizes[i] for i in found}
    assert np.unique([p.sequence_id for p in pieces]).size <= -(-sum(found.values()) // 1024) + 8
