"""Main text of made-up pages, and the audit of a damaged archive."""

import time

from pyspark.sql import functions as F

from chainlens.llm.fixity import audit, lay_out, warc_record
from chainlens.llm.html_text import extract_text, main_text

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, many of them.</div>
<div id=content><h1>A   title</h1><p>First, a paragraph &amp; more<br>of it.<p>Second <b>one</b>.
<div class=ad>Buy</div><form>Name</form><ul><li>item</ul></div>
<aside>Side</aside><section id="comments"><p>I, for one, agree, entirely, with all of it.</p></section>
<footer>&copy; us</footer></body></html>"""


def test_article_without_furniture():
    assert main_text(PAGE) == "A title\n\nFirst, a paragraph & more of it.\n\nSecond one.\n\nitem"


def test_all_sections_of_an_article():
    long = "Some words, and more of them, follow here. " * 9
    page = (f"<div id=top><a href=/>Home</a></div><article><section><h3>One</h3><div><p>{long}<p>{long}</div><p>Short.</section>"
            f"<section><div><p>{long}</div><table><tr><td>7</table><ul><li>item</ul></section></article>")
    text = long.strip()
    assert main_text(page) == "\n\n".join(["One", text, text, "Short.", text, "7", "item"])


def test_furniture_names_around_the_article():
    side = '<div class="sidebar"><p>Side.</p></div><ol class="comments"><li><article><p>I agree, and more so.</article></ol>'
    for start, end in [('<div class="content-sidebar-wrap"><main>', "</main>"), ('<div class="content with-sidebar">', ""),
                       ('<div class="menu-open">', ""), ('<div class="ad-free"><article>', "</article>")]:
        page = f"{start}<p>The text, with <b>bold</b> words.<span class=ad>Buy</span></p>{end}{side}</div>"
        assert main_text(page).startswith("The text, with bold words."), start
        assert not {"Buy", "Side.", "I agree, and more so."} & set(main_text(page).split("\n\n")), start


def test_unusual_parts_of_an_article():
    links = "".join(f"<li><a href=/{i}>Source number {i}</a></li>" for i in range(3))
    prose = "<p>Some words, and more of them, follow here.</p>"
    text = "Some words, and more of them, follow here."
    sources = [f"Source number {i}" for i in range(3)]
    around = f"<form action=/ id=aspnet><ul>{links}</ul><div>{prose * 3}</div><input><button>Go</button></form>"
    assert main_text(around) == "\n\n".join([text] * 3)
    assert main_text(f"<article>{prose}<ul>{links}</ul>{prose}</article>") == "\n\n".join([text, *sources, text])
    for name in ("related-work", "share-price-table", "alert-level"):
        assert main_text(f"<article>{prose}<div class={name}><p>One more.</div>{prose}</article>").split("\n\n")[1] == "One more.", name
    for name in ("reader-feedback", "related-posts", "share-buttons", "search-form"):
        assert main_text(f"<article>{prose}<section class={name}><p>One more.</section>{prose}</article>") == f"{text}\n\n{text}", name
    assert main_text(f"<div>{prose * 3}</div><form><p>Name</p><p>Mail</p></form>") == "\n\n".join([text] * 3)


def test_unclosed_tags_take_no_longer():
    began = time.process_time()
    assert main_text("<div><p>word, word" * 10_000).count("word, word") == 10_000
    assert time.process_time() - began < 3


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "no  markup"), (4, "<p>open <b>tags"), (5, "<div>" * 3000 + "deep"),
             (6, "<script>x</script>"), (7, "<p>" + "word " * 50_000)]
    rows = spark.createDataFrame(pages, "id long, text string").select("id", extract_text(F.col("text")).alias("out"))
    got = dict(rows.collect())
    assert [got[i] for i in range(1, 7)] == ["", "", "no markup", "open tags", "deep", ""]
    assert len(got[7]) == 249_999


def test_audit_finds_exactly_the_damage(spark):
    url, html = F.concat(F.lit("u"), "id"), F.when(F.col("id") % 7 > 0, F.repeat(F.lit("é"), 900))
    record = warc_record(url, html, F.col("id"))
    placed = lay_out(spark.range(1500).select("id", F.octet_length(record).cast("long").alias("length"),
                                              F.sha2(record, 256).alias("sha256")), file_records=400).cache()
    damaged = placed.where("id != 31").withColumn(
        "sha256", F.when(F.col("id").isin(5, 900), F.lit("other")).otherwise(F.col("sha256")))
    extra = placed.limit(1).select("id", F.lit(10).cast("long").alias("length"), "sha256",
                                   F.lit(77).cast("long").alias("file"), F.lit(0).cast("long").alias("offset"))
    found = audit(placed, damaged.unionByName(extra.select(damaged.columns)))
    where = {(r.file, r.offset): r.id for r in placed.collect()}
    assert {(where.get((r.file, r.offset)), r.status) for r in found.collect()} == {
        (5, "changed"), (900, "changed"), (31, "missing"), (None, "extra")}
    assert audit(placed, placed).count() == 0
    assert audit(placed.limit(0), placed.limit(0)).count() == 0
