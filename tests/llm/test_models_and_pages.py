import hashlib
import random

import pytest
from pyspark.sql import functions as F

from feedpulse.llm import archive, jobs, language, quality, toxicity, url_filter
from feedpulse.llm.warc import SCHEMA, WarcReader


def _accuracy(df, truth, found):
    return df.agg(F.avg((F.col(truth) == F.col(found)).cast("int"))).first()[0]


@pytest.fixture(scope="module")
def larger(data_root):
    return f"{data_root}/sf0.1"


def test_language_of_held_out_documents(spark, larger):
    found = jobs.document_language(spark, larger).join(spark.read.parquet(f"{larger}/documents.parquet"), "doc_id")
    assert _accuracy(found.where("held_out and lang is not null"), "lang", "lang_pred") > 0.98
    assert found.where("accepted").count() > 0.99 * found.count()


def test_language_of_odd_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.fit(docs)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !!"), (4, "x" * 300_000)], "doc_id long, text string")
    got = {r.doc_id: r.language for r in language.predict(odd, model).collect()}
    assert [got[i].lang for i in (1, 2, 3)] == ["und"] * 3 and not got[1].accepted
    assert got[4].lang in model.languages
    assert language.fit(docs.limit(0)) is None
    assert language.predict(odd, None).where("language.lang = 'und'").count() == 4


def test_every_labelled_language_is_learned(spark):
    # Languages made up for the test: each has letters of its own, and the last five are the rarest.
    def words(i):
        return " ".join(chr(0x4E00 + 20 * i + k) * 3 for k in range(8))

    rows = [(20 * i + k, words(i), f"language {i:03}") for i in range(220) for k in range(12 if i < 215 else 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs)
    assert len(model.languages) == 220
    found = language.predict(docs.where("lang >= 'language 215'"), model)
    assert found.where("language.lang = lang").count() == 30


def test_quality_of_held_out_documents(spark, larger):
    labels = spark.read.parquet(f"{larger}/labels.parquet")
    found = jobs.document_quality(spark, larger).join(labels, "doc_id").where("held_out")
    assert _accuracy(found, "quality", "predicted") > 0.97


def test_quality_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    docs = docs.withColumn("statistics", quality.text_statistics("text")).withColumn("label", F.lit(1))
    assert quality.fit(docs, "statistics", "label", "doc_id") is None
    assert {r.score for r in quality.score(docs, None, "statistics").collect()} == {0.5}


def test_chain_finds_words_it_learned(spark):
    # Texts made up for the test: "badword" marks one category, "worseword" the other.
    rows = []
    for i in range(400):
        bad, worse = i % 4 == 0, i % 8 == 0
        rows.append((i, f"plain words number {i} here" + " badword" * bad + " worseword" * worse, int(bad), int(worse)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, bad int, worse int")
    model = toxicity.fit(docs, ["bad", "worse"])
    found = toxicity.predict(docs, model, output="found")
    assert found.where("found.is_bad != (bad = 1) or found.is_worse != (worse = 1)").count() == 0
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert toxicity.predict(odd, model).where("toxicity.is_bad").count() == 0
    assert toxicity.fit(docs.limit(0), ["bad"]) is None


def test_toxicity_of_held_out_documents_in_every_language(spark, larger):
    labels = spark.read.parquet(f"{larger}/labels.parquet")
    known = labels.groupBy("doc_id").agg((1 - F.max("quality")).alias("junk"), F.max("toxic").alias("toxic"))
    docs = spark.read.parquet(f"{larger}/documents.parquet").join(known, "doc_id")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs.where(~held_out), ["junk", "toxic"])
    found = toxicity.predict(docs.where(held_out), model, output="found").groupBy("lang").agg(
        F.avg(F.when(F.col("toxic") == 1, F.col("found.is_toxic").cast("int"))).alias("caught"),
        F.avg(F.when(F.col("toxic") == 0, F.col("found.is_toxic").cast("int"))).alias("false_alarms"),
    )
    rows = [r for r in found.collect() if r.lang]
    assert len(rows) == 4 and all(r.caught > 0.85 and r.false_alarms < 0.02 for r in rows), rows


def test_archive_round_trip(spark, tmp_path):
    page = "<p>" + "é" * 600 + "</p>\r\n\r\n"
    rows = [(1, "http://a/", page), (2, "http://b/\n x", page), (3, None, page), (4, "http://c/", "small"), (5, None, "small")]
    pages = spark.createDataFrame([*rows, (6, "http://d/", None)], "page_id long, url string, html string")
    archive.write(archive.to_records(pages), str(tmp_path / "crawl"))
    records = archive.read(spark, str(tmp_path / "crawl"))
    got = {int(r.record_id.split(":")[-1]): r for r in records.collect()}
    assert {i for i, r in got.items() if r.record_type == "revisit"} == {1, 2}
    assert got[1].refers_to == "urn:page:3" and got[1].payload is None and got[1].payload_bytes == len(page.encode())
    for i, text in ((3, page), (4, "small"), (5, "small"), (6, "")):
        assert bytes(got[i].payload).decode() == text
        assert got[i].payload_digest == "sha1:" + hashlib.sha1(text.encode()).hexdigest()
    some = archive.read(spark, str(tmp_path / "crawl"), ["record_id"]).count()
    assert some == 6 and records.where("record_type = 'revisit' and target_uri like 'http://b%'").count() == 1


def test_url_rules(spark):
    rows = [
        (1, "https://www.Example.COM/en/x?q=1"),
        (2, "https://blog.example.com/en/x"),
        (3, "http://example.com/de/"),
        (4, "http://a.net/es/1"),
        (5, "http://notexample.com/en/"),
        (6, "http://example.com"),
        (7, None),
        (8, "no scheme"),
        (9, "x://a.org/b#c://d"),
    ]
    got = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string"), jobs.URL_RULES).collect()}
    rules = ["www.example.com/en/", "example.com/en/", "com/", "net/es/", "com/", None, None, None, None]
    assert [got[i].rule for i in range(1, 10)] == rules
    assert (got[1].host, got[1].path, got[1].verdict) == ("www.example.com", "/en/x", "allow")
    assert got[2].verdict == "block" and (got[7].host, got[7].path) == ("", "") and got[9].path == "/b"
    assert all(r.verdict in ("allow", "block") for r in got.values())
    empty = spark.createDataFrame([], "page_id long, url string")
    assert url_filter.judge(empty, jobs.URL_RULES).count() == 0


def test_trees_judge_urls_that_no_rule_knows(spark):
    """Spam hosts write long paths full of digits. Rules know half of all hosts, and the trees must tell the others."""
    rng = random.Random(2)
    rows, truth, rules = [], {}, {}
    for host in range(400):
        spam, known = rng.random() < 0.5, host % 2 == 0
        name = f"site{host}.{rng.choice(['net', 'org', 'info'])}"
        if known:
            rules[f"{name}/"] = "block" if spam else "allow"
        for _ in range(4):
            words = "/".join(rng.choice(["news", "sport", "about", "garden"]) for _ in range(rng.randint(1, 3)))
            path = f"{rng.randrange(10**12)}/{rng.randrange(10**9)}?a={rng.randrange(99)}&b=1" if spam else words
            truth[len(rows)] = (known, "block" if spam else "allow")
            rows.append((len(rows), f"http://{name}/{path}"))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge(pages, rules).collect()}
    assert all(got[i].verdict == verdict and got[i].rule for i, (known, verdict) in truth.items() if known)
    unknown = [got[i].verdict == verdict for i, (known, verdict) in truth.items() if not known]
    assert len(unknown) == 800 and sum(unknown) > 0.95 * len(unknown)
    assert len(got) == len(rows) and url_filter.judge(pages.limit(0), rules).count() == 0


def _expected_archive(pages):
    """What each page becomes, from all pages with the same payload."""
    same = {}
    for page, html in pages:
        same.setdefault((html or "").encode(), []).append(page)
    for payload, ids in same.items():
        for page in ids:
            revisit = len(payload) >= 1000 and page != max(ids)
            kind = ("revisit", max(ids)) if revisit else ("response", None)
            yield page, len(payload), hashlib.sha1(payload).hexdigest(), *kind


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_archived_tables_against_all_copies(spark, request, folder, tmp_path):
    tables_dir = request.getfixturevalue(folder)
    pages = [(r.page_id, r.html) for r in spark.read.parquet(f"{tables_dir}/pages.parquet").collect()]
    found = jobs.page_archive(spark, tables_dir, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_expected_archive(pages), key=str)


def test_archives_of_made_up_pages(spark, tmp_path):
    # Made-up payloads around the size from which copies are stored once, in several alphabets and with line ends.
    texts = ["", None, "a" * 999, "a" * 1000, "é" * 500, "é" * 499, "WARC/1.1\r\n\r\n" * 100, "\r\n" * 600, "x" * 3_000_000]
    pages = [(i, f"http://a.example/{i}", texts[i % len(texts)]) for i in range(40)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    found = jobs.page_archive(spark, str(tmp_path), str(tmp_path / "out")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(_expected_archive([(p, h) for p, _, h in pages]), key=str)


def test_empty_archive(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert jobs.page_archive(spark, str(tmp_path), str(tmp_path / "out")).count() == 0


def test_archives_are_shared_out_among_tasks(spark, tmp_path):
    for i in range(16):
        (tmp_path / f"{i:02}.warc").write_bytes(b"x" * 1000)
    parts = {n: WarcReader(SCHEMA, str(tmp_path), n).partitions() for n in (1, 4, 100)}
    assert {n: len(p) for n, p in parts.items()} == {1: 1, 4: 4, 100: 16}
    assert all(sorted(path for p in ps for path in p.paths) == sorted(map(str, tmp_path.iterdir())) for ps in parts.values())
