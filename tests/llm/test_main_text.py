"""Main text of pages whose layout the model was not trained on. All pages are made up for the test."""

import time

import pytest

from adlens.llm.main_text import Page, _features, extract_main_text, fit_tree, labelled_pages, main_text

ARTICLE = "<h1>A &amp; B</h1><p>The first  paragraph\nof a story that goes on for a while.<br>More.</p>{}<p>Second one, <a href='/x'>with a link</a>.</p>"
TEXT = "A & B\nThe first paragraph of a story that goes on for a while. More.\nSecond one, with a link."
CLUTTER = "<p>Some words here that nobody came to read, dear friend.</p>"


@pytest.fixture(scope="module")
def model():
    return fit_tree(labelled_pages())


@pytest.mark.parametrize("inside", [True, False])
@pytest.mark.parametrize("part", ["div class='inline-ad'", "div class='comment-list'", "div id='cookie-banner'", "aside", "form", "footer",
                                  "div class='newsletter-box'", "nav", "script", "style", "div class='related'"])
def test_clutter_is_left_out(model, part, inside):
    clutter = f"<{part}>{CLUTTER}</{part.split()[0]}>"
    page = f"<html><body><nav><a href='/'>Home</a></nav><article>{ARTICLE.format(clutter if inside else '')}</article>{'' if inside else clutter}</body></html>"
    assert main_text(page, model) == TEXT


def test_unclosed_tags_and_cut_pages(model):
    assert main_text("<title>x</title><article><h1>Head</h1><p><b>One.<br><p>Two.", model) == "Head\nOne.\nTwo."


@pytest.mark.parametrize("start", [
    "<html><head><meta charset='utf-8'><title>x</title><body>", "<head><title>x <b> y</title><style>p {}</style>",
    "<head><noscript><img src='/x'></noscript><script>a</script><title>x</title><body>", "<head><title>x<body>", "<head><title>x</head>"])
def test_heads_without_an_end_tag(model, start):
    assert main_text(f"{start}<article>{ARTICLE.format('')}</article>", model) == TEXT


def test_text_ends_a_head():
    assert [e.blocks for e in Page("<head><title>x</title> Hello <b>there</b>").elements] == [[(0, "Hello there")]]


def test_formulas_stay_in_their_sentence(model):
    formula = ("<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>1</mn></mrow>"
               "<annotation encoding='application/x-tex'>x = 1</annotation></semantics></math>")
    page = f"<body><article><h1>Sums</h1><p>It follows that {formula} holds for all of them.</p></article>"
    assert main_text(page, model) == "Sums\nIt follows that x=1 holds for all of them."


def test_names_around_an_element_count_at_any_depth():
    inside = "<div class='comments'><div><p>Some words."
    short, long = (Page(f"<div class='{name}'>" * 40 + inside).elements[-1] for name in ("w", "w" * 100))
    assert _features(long) == _features(short) != _features(Page("<div>" * 42 + "<p>Some words.").elements[-1])


def test_odd_rows(spark, model):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<"), (4, "u", f"<article><p>{'word ' * 50_000}</p></article>"), (5, "u", "<div>" * 3000)]
    table = spark.createDataFrame(rows, "page_id int, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(table, model).collect()}
    assert found[1] == found[2] == found[5] == "" and found[4] == ("word " * 50_000).strip()
    assert extract_main_text(table.limit(0), model).count() == 0


def test_deep_pages_with_stray_end_tags_take_seconds():
    began = time.perf_counter()
    Page("<div>" * 50_000 + "text" + "</section></td>" * 50_000)
    assert time.perf_counter() - began < 20
