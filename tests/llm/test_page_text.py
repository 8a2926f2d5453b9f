"""Extracting articles from pages built here, so that the right text is known."""

import random
import time

import pytest

from starmart.llm import page_text
from starmart.llm.page_text import main_text

PROSE = "A paragraph of prose, with commas and more words than any menu has. It goes on for a while, as articles do."


def built_page(rng, wrapper):
    """A page without helpful names, and its article: a title, paragraphs of any length, a heading and a list."""
    words = lambda low, high: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))
    sentences = lambda: " ".join(f"{words(4, 12)}, {words(3, 9)}." for _ in range(rng.randint(2, 6)))
    body = [("h1", words(3, 8))] + [("p", sentences()) for _ in range(rng.randint(3, 9))]
    body.insert(3, ("h2", words(2, 4)))
    body.insert(5, ("p", words(1, 3)))
    article = "".join(f"<{tag}>{x}</{tag}>" for tag, x in body) + f"<ul><li>{words(2, 9)}</li><li>{words(2, 9)}</li></ul>"
    text = [x for _, x in body] + [x.split("<")[0] for x in article.split("<li>")[1:]]
    around = lambda n: "".join(f"<div><span>{words(1, 4)}</span></div>" for _ in range(n))
    return f"<html><body>{around(6)}<div><{wrapper}>{article}</{wrapper}></div>{around(5)}</body></html>", "\n".join(text)


@pytest.mark.parametrize("wrapper", ["article", "div", "section"])
def test_articles_come_out_whole_and_alone(wrapper):
    rng = random.Random(6)
    pages = [built_page(rng, wrapper) for _ in range(100)]
    assert sum(main_text(html) == text for html, text in pages) >= 98


def test_path_ratios_decide(monkeypatch):
    rng = random.Random(7)
    pages = [built_page(rng, "div") for _ in range(50)]
    monkeypatch.setattr(page_text, "LEAST_RATIO", 0)  # every path holds prose now
    assert sum(main_text(html) == text for html, text in pages) == 0


@pytest.mark.parametrize("html, text", [
    (f'<div class="content-sidebar-wrap"><article><p>{PROSE}</p></article></div>', PROSE),
    (f'<div class="post has-comments"><p>{PROSE}</p></div>', PROSE),
    (f'<div class="sidebar"><p>{PROSE}</p></div>', PROSE),
    (f'<article><p>{PROSE}</p><h2 id="related-work">Related work</h2><p>{PROSE}</p></article>', f"{PROSE}\nRelated work\n{PROSE}"),
    (f"<article><p title=don't>One.</p><p>Two's.</p><p>{PROSE}</p></article>", f"One.\nTwo's.\n{PROSE}"),
    (f'<article><p class="a"">One.</p><p>{PROSE}</p></article>', f"One.\n{PROSE}"),
    (f'<article><p>{PROSE}</p><div class="comments-area"><p>{PROSE}</p></div></article>', PROSE),
    (f'<article><p>{PROSE}</p><div class="ad">Buy now.</div></article>', PROSE),
    ("", ""), ("<p>", ""), ("no markup &amp; no end <", "no markup & no end <"),
])
def test_names_and_stray_quotes(html, text):
    assert main_text(html) == text


def test_deep_nesting_takes_linear_time():
    page = lambda n: "<div>" * n + "<section>x</b></p></span>" * n + f"<p>{PROSE}</p>"
    began = time.perf_counter()
    main_text(page(2_000))
    small = time.perf_counter() - began
    main_text(page(40_000))
    assert time.perf_counter() - began < 100 * small + 1  # quadratic time would take 400 times as long
