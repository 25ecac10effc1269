"""Decontamination, URL rules, page texts, licences and quality on rows with known answers."""

from __future__ import annotations

import random
import textwrap
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import ODD_DOCUMENTS
from tidemark.llm import contamination
from tidemark.llm import main_text as main_text_module
from tidemark.llm.contamination import find_passages, merge_spans
from tidemark.llm.fm_index import FMIndex
from tidemark.llm.licence_texts import LICENCE_TEXTS
from tidemark.llm.licences import scan_licences
from tidemark.llm.main_text import extract_main_text, main_text
from tidemark.llm.passages import FEATURES
from tidemark.llm.quality import QualityModel, fit_quality, score_quality
from tidemark.llm.url_rules import judge_urls


def test_fm_index_finds_what_a_scan_finds():
    rng = random.Random(1)
    for _ in range(100):
        symbols = np.array([0] + [rng.choice([0, 1, 1, 2, 2, 3, 5]) for _ in range(rng.randint(1, 60))])
        patterns = [tuple(rng.choice([1, 2, 3, 4, 5, 9]) for _ in range(rng.randint(1, 4))) for _ in range(10)]
        padded = np.array([(0,) * (4 - len(p)) + p for p in patterns])
        found = sorted(zip(*(x.tolist() for x in FMIndex(symbols).find(padded, np.array(list(map(len, patterns)))))))
        assert found == sorted((i, at) for i, p in enumerate(patterns) for at in range(len(symbols))
                               if tuple(symbols[at:at + len(p)]) == p)


def test_passages_and_short_items(spark, documents):
    items = [(7, "QUICK brown-fox jumps over the lazy dog near the old STONE bridge today"), (8, "same id"), (9, None),
             (10, "..."), (None, "no id here"), (8, "same id")]
    found = find_passages(documents, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    hits = sorted((str(r.doc_id), [tuple(s) for s in r.spans], r["items"]) for r in found if r.spans)
    assert hits == [("1", [(1, 14)], ["7"]), ("2", [(1, 14)], ["7"]), ("2", [(1, 14)], ["7"]), ("7", [(4, 6)], ["8"]),
                    ("None", [(0, 3)], [])]
    assert {r.doc_id: r.n_words for r in found}[3] == 0 and len(found) == len(ODD_DOCUMENTS)
    nothing = find_passages(documents, spark.createDataFrame([], "item_id bigint, text string")).collect()
    assert not any(r.spans for r in nothing)


def test_benchmark_is_cut_in_tasks_and_searched_block_by_block(spark, documents, monkeypatch):
    def refuse(*_):
        raise AssertionError("the benchmark must not pass through the driver")

    items = spark.createDataFrame([(i, f"{w} dog near the old stone") for i, w in enumerate(["lazy", "tame", "lazy"] * 5)],
                                  "item_id bigint, text string")
    whole = sorted(map(str, find_passages(documents, items).collect()))
    monkeypatch.setattr(contamination, "BLOCK_WORDS", 12)
    monkeypatch.setattr(type(items), "toLocalIterator", refuse)
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", refuse)
    found = find_passages(documents, items)
    assert sorted(map(str, found.collect())) == whole
    assert {len(r["items"]) for r in found.where("doc_id = 1").collect()} == {10}


def test_spans_merge():
    assert merge_spans([(5, 9), (0, 3), (3, 4), (6, 7)]) == [(0, 4), (5, 9)]


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/", "allow"),
                                   ("b.a.org", "/x", "block"), (None, "/", "block")], "host string, path string, verdict string")
    asked = {"http://A.org/x/1?q": "a.org/x/", "https://b.a.org/x/1": "b.a.org/x", "http://b.a.org/x1": "b.a.org/x",
             "http://xa.org/x/": "org/", "http://a.org": None, "http://a.com/": None, "a.org/x/": None, "": None, None: None,
             "http://u.org/a://b.a.org/x": "org/"}
    pages = spark.createDataFrame([(u, 1, "kept") for u in asked] * 2, "url string, rule int, head string")
    found = judge_urls(pages, rules).collect()
    assert len(found) == 2 * len(asked) and {r.url: r.rule for r in found} == asked
    assert {r.url: r.verdict for r in found}["http://A.org/x/1?q"] == "allow"
    assert {r.head for r in found} == {"kept"}


PAGE = """<html><head><title>No</title><script>var a = "</p>";</script></head><body><header>Site name</header>
<nav><a href=/a>Menu</a></nav><div class="cookie-notice">We use cookies on this long page of ours.</div>{}
<div id="comments"><p>I disagree with all of this long article and will say so at length.</p></div>
<footer>&copy; us</footer></body></html>"""


def test_main_text_of_marked_and_plain_pages():
    body = "<h1>A &amp; B</h1><p>A long\n running <b>text</b> that has many words in it.<br>More.<p>Short.<aside>Advert</aside>"
    expected = "A & B\nA long running text that has many words in it. More.\nShort."
    for around in ("<article>{}</article>", "<main>{}</main>", "<div class=content>{}</div>"):
        assert main_text(PAGE.format(around.format(body))) == expected
    assert [main_text(x) for x in (None, "", "<p>", "x < y")] == ["", "", "", "x < y"]


@pytest.mark.parametrize("aside", [
    "<script>x</script>", "<style>x</style>", "<button>x</button>", "<svg><path d='x'/><text>x</text></svg>",
    "<noscript><p>x</p></noscript>", "<span class=ad>x <span>y</span> z</span>", '<a class="share" href=/x>x</a>',
    "<select><option>x<option>y</select>", "<iframe src=x></iframe>"])
def test_excluded_parts_inside_a_line_leave_the_text_around_them(aside):
    for page in ("<article><p>Alpha beta {}gamma</p><p>Delta</p></article>", "<div><p>Alpha beta {}gamma<p>Delta</div>"):
        assert main_text(page.format(aside)) == "Alpha beta gamma\nDelta"


def test_low_density_blocks_inside_the_content_stay():
    long = "A paragraph of running text that goes on for quite a while and says many things about its subject. " * 5
    short = ["<ul>" + "<li>One</li><li>Two</li>" * 20 + "</ul>", "<table><tr><td>1<td>2<tr><td>3<td>4</table>",
             "<pre>x = 1</pre>", "<blockquote>Yes.</blockquote>", "<div><div>No.</div></div>", "<section><h2>Next</h2></section>"]
    menu = "<div>" + "<a href=/x>Some page</a> " * 9 + "</div>"
    page = f"<body>{menu}<div class=content><p>{long}</p>{''.join(short)}<p>{long}</p></div></body>"
    assert main_text(page).split() == f"{long} {'One Two ' * 20} 1 2 3 4 x = 1 Yes. No. Next {long}".split()
    # Each paragraph in a container of its own.
    page = f"<body>{menu}<div><div><p>{long}</p></div>{''.join(f'<div>{x}</div>' for x in short)}</div></body>"
    assert main_text(page).split() == f"{long} {'One Two ' * 20} 1 2 3 4 x = 1 Yes. No. Next".split()


def test_open_links_end_with_their_block():
    long = "A paragraph of running text that goes on for quite a while. " * 5
    for link in ("<a name=top>", "<a href=/x>"):
        page = f"<body><div><p>{link}Start</p><p>{long}</p></div><div><p>{long}</p></div><div><p>{long}</p></div></body>"
        assert main_text(page).split() == f"Start {long * 3}".split()


def test_names_of_wrappers_and_articles_do_not_exclude_the_page():
    for start in ('<article class="post comments-open">', '<article class="post tag-newsletter">', '<div class="layout with-sidebar">',
                  '<div class="layout with-sidebar"><article>', '<div id="page-widget"><div class=ads><main class=widget>',
                  '<div class="sidebar right"><article>'):
        assert main_text(f"<body>{start}<p>Some text</p><div class=sidebar>Beside</div>") == "Some text"
    # Made-up reader comments, each an article of its own.
    remarks = '<div id=comments><article class="comment">I disagree.</article><article>So do I.</article></div>'
    for around in ("<article>{}</article>", "<main>{}</main>", "<div>{}</div>"):
        assert main_text(f"<body>{around.format('<p>The text of the page</p>')}{remarks}</body>") == "The text of the page"
        assert main_text(f"<body>{around.format('<p>The text of the page</p>' + remarks)}</body>") == "The text of the page"


def test_main_text_column(spark):
    pages = spark.createDataFrame([(1, None, "old"), (1, "<p>new", "old")], "page_id int, html string, text string")
    assert sorted(map(tuple, extract_main_text(pages).collect())) == [(1, ""), (1, "new")]


def test_licences(spark):
    mit = next(text for spdx, _, text in LICENCE_TEXTS if spdx == "MIT")
    changed = "The MIT Licence\n\nCopyright (c) 2020 Somebody\n\n" + mit.upper().replace("\n", "\r\n   ").replace("SUBLICENSE", "SUB-LICENCE")
    rows = [(1, changed.split("\n", 2)[2]), (2, "Some text.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0."),
            (3, None), (4, ""), (5, "MIT students"), (2, "x")]
    found = scan_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.licence or "", r.named) for r in found) == [
        (1, "MIT", []), (2, "", []), (2, "", ["CC-BY-NC-4.0", "MIT"]), (3, "", []), (4, "", []), (5, "", [])]


def wrappings(text):
    """The text as it is, its paragraphs wrapped anew at several widths, and all of it as one line."""
    paragraphs = [" ".join(p.split()) for p in text.split("\n\n")]
    return [text, " ".join(text.split())] + ["\n\n".join(textwrap.fill(p, width) for p in paragraphs)
                                            for width in (50, 60, 72, 100, 120)]


def test_short_licences_in_any_wrapping(spark):
    holders = ["", "Copyright (c) 2020 Some Body and others\n\n", "© 2019-2021 A. N. Other. All rights reserved.\n\n",
               "The licence\n\nCopyright Some Company, Inc.\nCopyright (c) 2020 Some Body\n\n"]
    rows = [(spdx, wrapped) for spdx, title, text in LICENCE_TEXTS for holder in holders
            for wrapped in wrappings(holder.replace("The licence", title) + text)]
    found = scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows) and [r for r in found if r.licence != r.doc_id] == []


def test_full_texts_of_long_licences_in_any_wrapping(spark):
    folder = Path("/usr/share/common-licenses")
    files = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0",
             "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    rows = [(spdx, text) for name, spdx in files.items() if (folder / name).exists()
            for text in wrappings((folder / name).read_text())]
    if not rows:
        pytest.skip("no licence texts on this system")
    # A text that goes on after the licence, or lacks a part, is not that licence.
    rows += [("", rows[0][1] + "\nAnd some other clause."), ("", rows[0][1][:5000])]
    found = scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(rows) and [r for r in found if (r.licence or "") != r.doc_id] == []


def test_licences_of_an_empty_table_and_lines_stay_in_their_task(spark, documents):
    assert scan_licences(documents.limit(0)).collect() == []
    scanned = scan_licences(documents)
    assert scanned.count() == documents.count()
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(digest" not in plan.split("BroadcastExchange")[0]


def test_quality_on_held_out_clutter(spark, documents):
    rng = random.Random(3)
    prose = lambda: " ".join(rng.choice(["the", "river", "runs", "past", "old", "houses", "and", "fields."]) for _ in range(rng.randint(5, 300)))
    # Made-up clutter: marks after every word.
    clutter = lambda: " ".join(w + "%%% |" for w in prose().split())
    rows = [(i, clutter() if i % 4 == 0 else prose(), int(i % 4 != 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = fit_quality(table, table.where("doc_id < 300"))
    scored = score_quality(table.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.3) == bool(r.quality) for r in scored) >= 98
    odd = score_quality(documents, model).collect()
    assert len(odd) == len(ODD_DOCUMENTS) and all(0 <= r.score <= 1 for r in odd)


def test_quality_gradients_match_small_steps():
    rng = np.random.default_rng(4)
    model = QualityModel(hidden=5, attention=3)
    model.weights = {k: rng.normal(size=v.shape) * 0.5 for k, v in model.weights.items()}
    features, owner = rng.normal(size=(9, FEATURES)), np.array([0, 0, 0, 0, 1, 2, 2, 2, 2])
    labels = np.array([1.0, 0.0, 1.0])

    def loss():
        score = model.score(*model.sums(features, owner, 3))
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in model._gradients(features, owner, labels).items():
        values = model.weights[name].reshape(-1)
        for i in rng.integers(0, len(values), 6):
            kept, step = values[i], 1e-5
            values[i] = kept + step
            above = loss()
            values[i] = kept - step
            below = loss()
            values[i] = kept
            assert abs((above - below) / (2 * step) - gradient.reshape(-1)[i]) < 1e-6, name


def test_quality_learns_from_all_passages_of_whole_documents(spark, monkeypatch):
    bags = []
    monkeypatch.setattr(QualityModel, "fit", lambda self, found, labels: bags.append(sorted(map(len, found))))
    # 64 words make a passage; id 3 is there twice, and id 4 has more passages than are wanted.
    rows = [(1, "word " * 64 * 50), (2, ""), (3, "a"), (3, "a"), (4, "word " * 64 * 70), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    fit_quality(docs, labels, most_passages=60)
    fit_quality(docs, labels)
    fit_quality(docs, labels, most_documents=3)
    assert bags[:2] == [[1, 1, 1, 50], [1, 1, 1, 50, 70]] and len(bags[2]) == 3


def test_quality_without_labels_keeps_everything(documents, spark):
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id bigint, quality int")
    assert all(r.score > 0.9 for r in score_quality(documents, fit_quality(documents, labels)).collect())


@pytest.mark.parametrize("size", [1, 200_000])
def test_long_texts_score_like_their_parts(spark, documents, size):
    model = fit_quality(documents, spark.createDataFrame([(1, 1), (7, 0)], "doc_id bigint, quality int"))
    text = "some plain words of text in a row that go on and on " * 64
    table = spark.createDataFrame([(1, text * max(size // len(text), 1))], "doc_id bigint, text string")
    short = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    score = lambda t: score_quality(t, model).first().score
    assert abs(score(table) - score(short)) < 0.05


# Made-up page text.
SENTENCES = "A long sentence of running text, as articles have and menus have not. " * 4


@pytest.mark.parametrize("page, expected", [
    ("<article><p>{0}</p><![foo[b]]><p>after</p></article>", "{0}\nafter"),
    ("<article><p>{0}</p><![ x]><p>after</p></article>", "{0}\nafter"),
    ("<body><form><div><a href=x>menu</a></div><div><p>{0}</p><p>{0}</p></div><input><button>Go</button></form>", "{0}\n{0}"),
    ("<body><form><label>Search</label><input><div><p>{0}</p><p>{0}</p></div>", "{0}\n{0}"),
    ("<article><p>{0}</p><form><p>Send us your thoughts</p><input></form></article>", "{0}"),
    ("<div><p>{0}</p><p>{0}</p></div><article><p>One</p></article><article><p>Two</p></article>", "{0}\n{0}"),
    ("<div class='social-history article-body'><p>{0}</p></div>", "{0}"),
    ("<div class='comment article'><p>{0}</p></div><div><p>{0}</p></div>", "{0}"),
])
def test_main_text_of_faulty_and_unmarked_pages(page, expected):
    assert main_text(page.format(SENTENCES)) == expected.format(SENTENCES.strip())


def test_density_picks_the_content_of_unmarked_pages(monkeypatch):
    menu = "<div>" + "<p><a href=x>News</a></p>" * 9 + "</div>"
    page = f"<body>{menu}<div><p>{SENTENCES}</p><p>{SENTENCES}</p></div>"
    assert main_text(page) == "\n".join([SENTENCES.strip()] * 2)
    monkeypatch.setattr(main_text_module, "smooth", lambda ratios: ratios * 0)
    assert "News" in main_text(page)


def test_open_elements_do_not_slow_the_parser():
    started = time.process_time()
    for end in ("</span>", "</p>", "</div>"):
        main_text("<div>" * 20_000 + end * 20_000)
    assert time.process_time() - started < 20
