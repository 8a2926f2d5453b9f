"""Page archives, page text and vector links, on small made-up rows with odd ones among them."""

import hashlib

import numpy as np

from starmart.llm import vectors, warc
from starmart.llm.page_text import main_text


def test_archives_keep_one_of_equal_payloads(spark):
    long, short = "<p>é" + "x" * 200, "<p>short"
    rows = [(7, "http://a", long), (3, None, long), (9, "http://c\r\nd", long), (4, "u", short), (5, "u", short), (6, "u", None),
            (8, "u", ""), (None, "u", long), (3, None, long), *((100 + i, "u", f"<p>page {i} " + "text " * i) for i in range(60))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = warc.write_and_read(pages).collect()
    assert sorted(str(r.page_id) for r in got) == sorted(str(r[0]) for r in rows)
    text = {r[0]: (r[2] or "").encode() for r in rows}
    for r in got:
        again = text[r.page_id] == long.encode() and r.page_id != 3
        assert (r.record_type, r.refers_to) == (("revisit", 3) if again else ("response", None))
        assert (r.payload_bytes, r.payload_digest) == (len(text[r.page_id]), hashlib.sha256(text[r.page_id]).hexdigest())
        assert r.payload == (None if again else text[r.page_id])
    assert warc.write_and_read(pages.limit(0)).count() == 0


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=x>Menu</a></nav>
      <div id="cookie-notice">We use cookies, ok?</div><div class=content><h1>My title</h1><p>A first paragraph, with text. It goes on.
      <p>Second &amp; last<br>line.</p><div class="ad-box">Buy, now!</div></div><aside>Other, things.</aside>
      <section id="comments"><p>Nice text, I like it. Yes.</p></section><form><p>Name</p></form><footer>&copy;</footer></body></html>"""
    assert main_text(page) == "My title\nA first paragraph, with text. It goes on.\nSecond & last line."
    assert main_text("") == main_text("<nav>x</nav>") == main_text("<p") == ""
    assert main_text("a < b") == "a < b"  # a bracket that opens no tag is text


def test_links_inside_the_article_stay():
    page = """<body><ul><li><a href=x>Menu entry</a></li></ul><article><h1><a href=x>My title</a></h1><p>A first paragraph, with text. It goes on.</p>
      <h2><a href=#s>Sources</a></h2><ul><li><a href=y>One source</a></li></ul></article><div><a href=z>Imprint</a></div></body>"""
    assert main_text(page) == "My title\nA first paragraph, with text. It goes on.\nSources\nOne source"


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    some = (centres[rng.integers(0, 40, 600)] + rng.normal(scale=0.12, size=(600, 16))).tolist()
    rows = [(i, v) for i, v in enumerate([*some, some[0], some[0], [2 * x for x in some[1]]])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16]
    table = spark.createDataFrame([*rows, *((1000 + i, v) for i, v in enumerate(odd)), (None, some[0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    units = np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    found = sum(got[i].n_links for i, _ in rows)
    assert 0.95 * linked.sum() <= found <= linked.sum()
    assert all(got[i].n_links <= linked[i].sum() for i, _ in rows)
    assert got[600].component_id == got[601].component_id == got[0].component_id and got[602].component_id == got[1].component_id
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))
    assert vectors.near_vectors(table.limit(0)).count() == 0
