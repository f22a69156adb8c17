import textwrap
import time

import numpy as np

from hitlake.llm import licenses, pages
from hitlake.llm.license_texts import LICENSE_TEXTS

# Pages made up for these tests.
ARTICLE = "<article><h1>Title &amp; more</h1><p>First <b>bold</b>text\n\n here.<p>Second &eacute; part with enough words to be read.</article>"
OTHERS = """<header>Site name</header><nav><a href=/>Home</a> <a href=/x>More</a></nav><div class="cookie-notice">We use cookies.</div>
<aside class=sidebar>Links here</aside><form><label>Mail</label><input name=q></form><div id="comments"><p>A reader says something long enough here.</p></div>
<script>var a = "<p>no</p>";</script><style>p{}</style><!-- <p>no</p> --><footer>All rights</footer>"""


def test_main_text_without_everything_else(spark):
    rows = [(i, f"u{i}", f"<html><head><title>T</title></head><body>{OTHERS[:500]}{ARTICLE}{OTHERS}</body></html>", "clash") for i in range(40)]
    rows += [(100, None, None, None), (101, "", "", ""), (102, "u", "just text &amp", ""), (103, "u", ARTICLE.replace("article", "main") + "<foot", "")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    for trees in (pages.learn(frame), []):
        got = {r.page_id: r for r in pages.extract(frame, trees).collect()}
        text = "Title & more First boldtext here. Second é part with enough words to be read."
        assert len(got) == 44 and {got[i].text for i in range(40)} == {text}
        assert got[0].n_chars == len(text)
        assert got[100].text == got[101].text == ""
        assert got[103].text == text
    assert pages.extract(frame.limit(0), pages.learn(frame.limit(0))).collect() == []


def test_nothing_inside_a_dropped_node_is_kept():
    nodes = pages.parse("<div>a<section>b<p>c</p></section></div><p>d</p>")
    kept = pages.decode(nodes, np.array([1.0, 1.0, -9.0, 1.0, 1.0]))
    assert pages.main_text(nodes, kept) == "a d"


def test_licences_in_any_spelling_and_place(spark):
    mit = LICENSE_TEXTS["MIT"][0]
    rows = [
        (1, "Copyright (c) 2020 Some One\n\n" + mit.replace("license", "licence").upper()),
        (2, "Some words first.\n\n" + mit + "\n\nand more."),
        (3, "words\n  # released under the MIT Licence!\nwords"),
        (4, mit.replace("free of charge", "for a fee")),
        (5, None), (6, ""), (7, "no licence here"), (3, "words\n  # released under the MIT Licence!\nwords"), (None, "SPDX-License-Identifier: MIT"),
    ]
    frame = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, license_id string")
    got = {(r.doc_id, r.license_id, r.scope, r.whole): r.n for r in licenses.scan(frame).collect()}
    assert (1, "MIT", "text", True) in got
    assert not any(k[3] for k in got if k[0] == 4)
    assert got[(3, "MIT", "line", True)] == 2 and (None, "MIT", "text", True) in got
    assert any(k[:2] == (2, "MIT") for k in got)
    assert {k[0] for k in got} == {1, 2, 3, 4, None}
    assert licenses.scan(frame.limit(0)).count() == 0


def test_wrapped_licences(spark):
    rows, expected = [], set()
    for name, texts in LICENSE_TEXTS.items():
        for text in texts:
            for width in (20, 40, 60, 66, 72, 76, 80, 100):
                lines = ["\n".join(textwrap.wrap(part, width, break_long_words=False)) for part in text.split("\n\n")]
                expected.add((len(rows), name))
                rows.append((len(rows), "Copyright (c) 2020 Some One\nCopyright Another One\nCopyright holder: A Third\n\n" + "\n\n".join(lines)))
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.\n\n""" + LICENSE_TEXTS["ISC"][0].split("\n\n")[1]
    expected |= {(len(rows), "ISC"), (len(rows) + 1, "ISC")}
    rows += [(len(rows), isc), (len(rows) + 1, "Copyright Notice\n\n" + isc.replace("\n", "\r\n * "))]
    got = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).where("scope = 'text' and whole").collect()
    assert {(r.doc_id, r.license_id) for r in got} == expected


def test_simple_pages_keep_their_article(spark, small_dir):
    trees = pages.learn(spark.read.parquet(f"{small_dir}/pages.parquet"))
    text = "The old harbour was rebuilt after the storm, and the boats came back in spring. " * 6
    parts = f"<p>{text}</p><p>{text}</p>"
    wanted = " ".join((text * 2).split())
    nav = '<nav><a href="/">Home</a> <a href="/a">About</a> <a href="/b">Contact</a></nav>'
    shapes = [f"<html><body>{parts}", f"<html><body>{nav}{parts}<footer>All rights reserved</footer></body></html>", f"<article>{parts}</article>",
              f"{text}{text}", f"<html><body><div><div><div>{parts}</div></div></div></body></html>", f"<div><h1></h1>{parts}</div>"]
    frame = spark.createDataFrame([(i, None, page, 1) for i, page in enumerate(shapes)], "page_id long, url string, html string, text int")
    for model in (trees, []):
        got = {r.page_id: r.text for r in pages.extract(frame, model).collect()}
        assert {i for i in got if got[i] != wanted} == set()


def test_broken_markup_takes_no_longer(spark):
    broken = ["<a " * 300_000 + '"', '<a x="' * 200_000, "<" * 1_000_000, "<p>" + "&amp;" * 200_000, "<div>" * 100_000]
    start = time.monotonic()
    for page in broken:
        pages.parse(page)
    assert time.monotonic() - start < 10
