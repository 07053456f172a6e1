"""Quality rules, URL filters and sharding against plain versions on small rows made up here."""

import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from assaylab.llm import quality, sharding, urls


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_measures_equal_brute_force(spark, tmp_path):
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "É", "x#", "<b>", "you"]) + rng.choice(["", str(rng.randrange(90))])
    texts = [None, "", " \n\n", "one", "a\x0bb\x0cc\rd", "ha " * 500, "la li " * 90]
    for _ in range(120):
        lines = [" ".join(word() for _ in range(rng.randrange(14))) for _ in range(12)]
        texts.append("\n".join(rng.choice(lines) for _ in range(rng.randrange(9))) + rng.choice(["", "\n", " \t"]))
    spark.createDataFrame(enumerate(texts), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:7] for r in quality.quality_verdicts(spark, str(tmp_path)).collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_good_documents_keeps_prose_only(spark):
    rng = random.Random(6)
    noun = lambda: "".join(rng.choice("aeioubdtn") for _ in range(6))
    prose = " ".join(f"the {noun()} of {noun()} {noun()} and {noun()}." for _ in range(20))
    rows = [(1, prose), (2, prose.replace(" ", "### ")), (3, prose.upper().replace(" ", "!! ")), (4, None), (5, "the end"), (6, "Der " * 200)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, kept int")
    assert quality.good_documents(docs).collect() == [(1, prose, 0)]
    assert quality.good_documents(docs.limit(0)).collect() == []


def test_rules_and_aliases(spark):
    pages = [(1, "http://a.example.org/es/1"), (2, "https://A.Example.ORG/en/12?x"), (3, "http://x.org/es/"), (4, "http://x.com/de/3"),
             (5, "http://x.com/en/9"), (6, "http://other.net/p"), (7, None), (8, "no scheme"), (9, "http://org"), (10, "http://xorg/es/"),
             (11, "https://y.com/fr/1#t"), (12, "http://last.net/q?a=1#x"), (5, "http://x.com/en/9"), (13, "http://free.net/")]
    links = [("http://x.com/en/9", "https://x.com/de/3"), ("http://other.net/p", "http://x.com/en/9"), ("http://last.net/q?a=1", "http://gone.com/de/"),
             ("http://y.com/fr/1", "http://gone.com/de/7"), ("http://free.net/", "http://y.com/fr/1"), (None, "http://x.com/de/3"), ("x", None)]
    got = urls.filter_urls(spark.createDataFrame([(i, u, "z") for i, u in pages], "page_id long, url string, alias string"),
                           spark.createDataFrame(links, "source string, target string")).collect()
    assert len(got) == len(pages)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("a.example.org", "/en/12", "example.org/en/1", "block"),
        3: ("x.org", "/es/", "org/", "allow"), 4: ("x.com", "/de/3", "com/de/", "block"), 5: ("x.com", "/en/9", None, "block"),
        6: ("other.net", "/p", None, "block"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("org", "", None, "allow"),
        10: ("xorg", "/es/", None, "allow"), 11: ("y.com", "/fr/1", "com/fr/", "allow"), 12: ("last.net", "/q", None, "block"),
        13: ("free.net", "/", None, "allow")}


def test_links_declared_by_pages(spark):
    rows = [("http://a.net/x/y", '<LINK href="/z" rel="canonical">'), ("http://a.net/x/y", "<link rel=canonical href=q>"),
            ("http://b.net", '<meta http-equiv="refresh" content="0; url=https://c.net/">'), ("http://d.net", '<link rel="icon" href="/i">'),
            ("http://e.net", None)]
    got = urls.page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(map(tuple, got)) == [("http://a.net/x/y", "http://a.net/x/q"), ("http://a.net/x/y", "http://a.net/z"), ("http://b.net", "https://c.net/")]


def test_links_with_character_references(spark):
    rows = [(f"http://a.net/{i}", f'<link rel="canonical" href="http://b.net/?x=1{amp}y=2">') for i, amp in enumerate(["&", "&amp;", "&#38;", "&#x26;"])]
    got = urls.page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert [r.target for r in got] == ["http://b.net/?x=1&y=2"] * 4


def test_shards_are_even_and_shuffled(spark, tmp_path):
    docs = [(i, f"text é {i}") for i in range(2000)] + [(None, None), (5, "text é 5"), (7, "")] + [(9, "hot")] * 900
    df = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, record int").repartition(7)
    out = sharding.shuffle_into_shards(df, n_shards=40, bucket_bytes=5000)
    rows = out.collect()
    assert sorted(((r.record.doc_id, r.record.text) for r in rows), key=str) == sorted(docs, key=str)
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    ids = [r.record.doc_id for r in sorted(rows, key=lambda r: (r.shard, r.slot)) if r.record.doc_id not in (None, 9)]
    assert 0.4 < sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) < 0.6
    sharding.write_shards(out, f"{tmp_path}/shards")
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(docs)
    assert sharding.shuffle_into_shards(df.limit(0)).collect() == []


def test_the_seed_fixes_the_order_of_shards(spark, tmp_path):
    spark.range(5000).selectExpr("id AS doc_id", "repeat('x', int(id % 50)) AS text", "map(1, id) AS shard").repartition(4).write.parquet(f"{tmp_path}/d")
    before = spark.conf.get("spark.sql.shuffle.partitions")

    def order(partitions, seed):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        rows = sharding.shuffle_into_shards(spark.read.parquet(f"{tmp_path}/d"), seed=seed, bucket_bytes=20_000)
        return [r.id for r in rows.select("shard", "slot", F.col("record.doc_id").alias("id")).orderBy("shard", "slot").collect()]

    try:
        first = order(8, 1)
        assert first == order(5, 1) and first != order(8, 2)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_shard_job(spark, tmp_path):
    spark.createDataFrame([(1, "é"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r["size"], r.text_crc32, r.law) for r in sharding.shard_assignment(spark, str(tmp_path)).collect()}
    assert got == {1: (18, zlib.crc32("é".encode()), "rows"), 2: (16, 0, "rows")}
