"""WARC bundles, page text and vector search on small rows made up here."""

import time

import numpy as np
from pyspark.sql import functions as F

from welltally.llm import elias_fano, html_text, partitioned_search, warc


def test_elias_fano_round_trip():
    random = np.random.default_rng(3)
    for values in ([], [0], [5, 5, 5], np.sort(random.integers(0, 1 << 40, 3000)), np.arange(1000)):
        seq = elias_fano.EliasFano(elias_fano.encode(np.array(values, np.uint64)))
        assert seq.values().tolist() == list(values)
        assert [seq[i] for i in range(len(seq))] == list(values)


def test_warc_round_trip(spark):
    rows = [(1, "http://a/é x", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "b", None), (4, "c", ""), (5, "d", "x\r\n\r\ny" * 900)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_bundles(pages, frame_bytes=1000)
    out = {r.record_id: r for r in warc.read_bundles(spark, index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in out.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)
    }
    assert bytes(out[5].payload).decode() == rows[4][2] and out[1].payload_bytes == 11
    place = index.where("record_id = 5").first()
    headers, block = warc.Bundle(place.path).record(place.frame, place.offset)
    assert headers["WARC-Record-ID"] == "<urn:page:5>" and block.endswith(rows[4][2].encode())
    assert warc.read_bundles(spark, warc.write_bundles(pages.limit(0))).count() == 0


def test_small_frames_are_read_by_several_tasks(spark):
    pages = spark.range(60).select(F.col("id").alias("page_id"), F.lit("u").alias("url"), F.repeat(F.col("id").cast("string"), 400).alias("html"))
    read = warc.read_bundles(spark, warc.write_bundles(pages, frame_bytes=1000))
    assert read.select(F.spark_partition_id()).distinct().count() > 1 and read.count() == 60


def test_page_text_is_the_article(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header>Site</header>
    <div id="cookie-notice">We use cookies</div><div><a href=/x>Link</a> <a href=/y>Two</a></div><h1>Title &eacute;</h1>
    <div class="content"><p>First para<br>line   two<p>A &amp; <b>bold</b><div class="ad">Buy</div><p>x</p><aside>s</aside></div>
    <form><input> Search</form><section id=comments><p>Nice!</p></section><footer>(c)</footer>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "plain <"), (5, "<p>" * 3000 + "deep")], "page_id long, html string")
    out = {r.page_id: r.text for r in html_text.extract_pages(pages).collect()}
    assert out == {1: "Title é\nFirst para line two\nA & bold\nx", 2: "", 3: "", 4: "plain <", 5: "deep"}


def test_unmarked_menus_notices_and_footers_are_left_out():
    story = ["A river town", "By A. Writer", *("The river rose again in spring, and the town moved its market uphill. " * n for n in (1, 4, 2)), "It stayed."]
    story = [x.strip() for x in story]
    text = f"<h1>{story[0]}</h1><p>" + "</p><p>".join(story[1:]) + "</p>"
    around = "<div><ul><li>Home<li>Prices<li>About us</ul></div><div>This site stores settings on your device.</div>", "<div>Open daily</div><div>All rights reserved</div>"
    for page in (f"<div>{text}</div>", text, f"<div>{text}<ul><li>salt<li>flour</ul></div>"):
        found = html_text.main_text(f"<body><div>{around[0]}{page}{around[1]}</div></body>").split("\n")
        assert found == story + ["salt", "flour"] * ("salt" in page)


def test_marks_weigh_in_but_text_decides():
    story = "The mill closed in autumn, and its workers opened a bakery across the road. " * 3
    cases = {
        "<article></article><p>Words of the page around it</p>": "",
        f"<main></main><div>{story}</div>": "",
        f"<aside><article>A teaser</article></aside><div><p>{story}</p></div>": story.strip(),
        f"<article><p>By the editor</p><div><p>{story}</p></div><div>End.</div></article><div>{story}</div>": f"By the editor\n{story.strip()}\nEnd.",
        f"<article>{story}</article><article>More news</article><article>Sport</article>": story.strip(),
        f"<main><h1>The mill</h1><article>{story}</article><div>Open daily</div></main>": f"The mill\n{story.strip()}",
    }
    assert {page: html_text.main_text(page) for page in cases} == cases


def test_deeply_nested_pages_take_time_in_proportion():
    for tag in ("span", "div", "a"):
        start = time.perf_counter()
        assert html_text.main_text(f"<{tag}>" * 100_000 + "<article>deep</article>" + f"</{tag}>" * 100_000) == "deep"
        assert time.perf_counter() - start < 20  # minutes if each end tag looked through all open elements


def test_pages_keep_their_rows_and_other_columns(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>", "x", 7), (1, "<p>a</p>", "x", 7), (None, None, None, None)], "page_id long, html string, text string, n_chars int")
    assert sorted(map(str, html_text.extract_pages(pages).collect())) == sorted(
        ["Row(page_id=1, text='a', n_chars=1)"] * 2 + ["Row(page_id=None, text='', n_chars=0)"])
    assert html_text.extract_pages(pages.select("text"), "text").columns == ["text", "n_chars"]
    assert html_text.extract_pages(pages.where("false")).count() == 0


def test_nearest_vectors_recall_ties_and_odd_rows(spark):
    random = np.random.default_rng(5)
    centres = random.normal(size=(30, 16))
    vectors = centres[random.integers(0, 30, 2000)] + 0.4 * random.normal(size=(2000, 16))
    vectors[100:140] = vectors[100]  # copies tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [1.0, None] * 8), rows[7]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    out = partitioned_search.nearest(table, lambda i: i % 50 == 0, block_rows=300).orderBy("query_id", "rank").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for r in out:
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert abs(r.score - float(unit[r.query_id] @ unit[r.vec_id])) < 1e-12
    assert sorted(found) == list(range(0, 2000, 50)) and found[100] == [101, 102, 103, 104, 105]
    hits = 0
    for q, near in found.items():
        score = unit @ unit[q]
        score[q] = -2
        hits += len(set(near) & set(np.lexsort((np.arange(2000), -score.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(found)
    few = spark.createDataFrame(rows[:3], table.schema)
    assert partitioned_search.nearest(few, lambda i: i == 0).count() == 2
    assert partitioned_search.nearest(table.where(F.lit(False)), lambda i: i == 0).count() == 0
