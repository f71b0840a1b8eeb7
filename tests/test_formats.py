"""Round trips through the raw formats the jobs read and write."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from strata.operators import keywords as kw
from strata.operators import retail, words
from strata.plans import corpus, housing, posts, shop, students
from strata.sources import formats, records


def _scratch(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="strata-fmt-"), name)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_customer_job_from_json(spark, odd_dir):
    out = _scratch("shop")
    customers = shop._customers(spark, odd_dir)
    orders = shop._orders(spark, odd_dir)
    formats.write_json(customers, f"{out}/customers")
    formats.write_json(orders, f"{out}/orders")
    reports = shop.run_customer_analysis(spark, f"{out}/customers", f"{out}/orders", f"{out}/report")
    assert _same(reports["summary"], shop.shop_customer_analysis(spark, odd_dir))
    assert _same(reports["top_cities"], shop.top_cities(spark, odd_dir))
    saved = formats.read_json(spark, f"{out}/report/customers_per_city")
    assert _same(saved.select("customer_city", "count"), retail.customers_per_city(customers))


def test_order_item_job_from_lines(spark, odd_dir):
    src, out = _scratch("items"), _scratch("report")
    items = shop._items(spark, odd_dir)
    records.format_order_items(items).write.text(src)
    measures = shop.run_order_item_report(spark, src, out, on_error=records.KEEP)
    expected = shop.order_item_report(spark, odd_dir).drop("lines")
    assert _same(measures.drop("lines"), expected)
    revenue = spark.read.text(f"{out}/revenue")
    first = revenue.first()["value"].split(",")
    assert len(first) == 2
    assert spark.read.json(f"{out}/line_count").first()["lines"] == items.count()


def test_malformed_item_lines_are_kept_apart(spark):
    src, out = _scratch("flagged"), _scratch("flagged-report")
    lines = [("1,2,3,4,5.00,1.25",), ("1,2,x",), ("",)]
    spark.createDataFrame(lines, "value string").write.text(src)
    measures = shop.run_order_item_report(spark, src, out, on_error=records.KEEP)
    assert [r["order_id"] for r in measures.collect()] == [2]
    assert sorted(r["value"] for r in spark.read.text(f"{out}/malformed").collect()) == ["", "1,2,x"]


def test_collection_grows_by_appending(spark):
    store = f"{_scratch('collection')}/rows"
    for n in (1, 2):
        formats.append_collection(spark.range(n), store)
    assert sorted(r["id"] for r in formats.read_collection(spark, store).collect()) == [0, 0, 1]


def test_malformed_item_line_fails(spark):
    src = _scratch("bad")
    spark.createDataFrame([("1,2,3,4,5.00,1.25",), ("1,2,x",)], "value string").write.text(src)
    try:
        records.parse_order_items(formats.read_lines(spark, src)).collect()
        raise AssertionError("a malformed line must fail the parse")
    except Exception as exc:
        assert "malformed order item line" in str(exc)


def test_word_count_lines_round_trip(spark, odd_dir):
    src, out = _scratch("text"), _scratch("counts")
    docs = corpus.corpus(spark, odd_dir)
    lines = docs.select(F.explode(words.text_lines(F.col("text"))).alias("value"))
    lines.write.text(src)
    counts = words.count_words(words.line_space_tokens(formats.read_lines(spark, src)))
    assert _same(counts, words.word_count(docs))
    formats.write_lines(counts, out, ["word", "count"])
    assert spark.read.text(out).count() == counts.count()


def test_documents_read_whole(spark, odd_dir):
    folder = _scratch("docs")
    os.makedirs(folder)
    texts = {r["path"].rsplit("/", 1)[-1]: r["text"] for r in corpus.corpus(spark, odd_dir).collect()}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    docs = formats.read_documents(spark, folder).collect()
    assert {d["path"].rsplit("/", 1)[-1]: d["text"] for d in docs} == texts


def test_keyword_job_from_csv(spark, odd_dir):
    src = _scratch("posts")
    raw = posts.posts(spark, odd_dir)
    formats.write_csv(raw, src)
    reports = posts.run_keyword_report(spark, src, posts.KEYWORDS)
    assert _same(reports["summary"], kw.keyword_day_report(raw, posts.KEYWORDS))
    assert _same(reports["length_stats"], kw.length_stats(raw, posts.KEYWORDS))


def test_student_import_from_csv(spark, odd_dir):
    src, store = _scratch("students"), _scratch("store")
    raw = students.read_table(spark, odd_dir, "student_rows")
    formats.write_csv(raw, src)
    out = students.run_import(spark, src, store)
    typed = students.typed_students(spark, odd_dir)
    ids = typed.filter("id is not null").select("id").distinct().count()
    assert out["stored"].count() == ids
    assert out["stored"].count() + out["rejected"].count() == typed.count()
    again = students.run_import(spark, src, store)
    assert again["stored"].count() == ids


def test_archive_zip_lines(spark, odd_dir):
    folder = _scratch("zip")
    os.makedirs(folder)
    rows = students.read_table(spark, odd_dir, "tweet_archive").limit(300).collect()

    def quote(v: str) -> str:
        return '"' + v.replace('"', '""') + '"'

    body = "\n".join(",".join(quote(r[c]) for c in records.TWEET_ARCHIVE_FIELDS) for r in rows)
    with zipfile.ZipFile(os.path.join(folder, "tweets.zip"), "w") as archive:
        archive.writestr("tweets.csv", body + "\n")
    parsed = records.parse_tweet_archive(formats.read_zip_lines(spark, folder)).collect()
    expected = sorted((r["id"], r["date"], r["user"], r["text"].strip()) for r in rows)
    assert sorted((p["id"], p["date"], p["user"], p["text"].strip()) for p in parsed) == expected


def test_naive_archive_split_cuts_text(spark):
    # Made-up archive line for the test.
    line = spark.createDataFrame(
        [('"0","7","Mon Apr 06 22:19:45 PDT 2009","x","kit","hello, world"',)], "value string"
    )
    assert records.parse_tweet_archive(line).first()["text"] == "hello, world"
    assert records.parse_tweet_archive(line, naive=True).first()["text"] == "hello"


def test_housing_csv_types(spark, odd_dir):
    src = _scratch("housing")
    housing.housing(spark, odd_dir).write.option("header", True).csv(src)
    raw = formats.read_csv(spark, src, infer=True)
    assert all(t in ("double", "int") for _c, t in raw.dtypes)
    assert raw.columns[-1] == "medv"


def test_post_lines_and_json_encoding(spark):
    # Made-up post lines for the test.
    lines = spark.createDataFrame(
        [('7,2024-01-01 10:00:00,"solar, wind"',), ("8,2024-01-02 09:00:00,rocket",)], "value string"
    )
    full = records.parse_post_lines(lines).orderBy("id").collect()
    assert [r["text"] for r in full] == ["solar, wind", "rocket"]
    cut = records.parse_post_lines(lines, naive=True).orderBy("id").collect()
    assert cut[0]["text"] == '"solar'
    kept = kw.with_keywords(records.parse_post_lines(lines), ["rocket"]).collect()
    assert [r["id"] for r in kept] == ["8"]
    encoded = formats.encode_json(spark.createDataFrame([(1, None, "a")], "x int, y string, z string"))
    assert encoded.first()["value"] == '{"x":1,"z":"a"}'
