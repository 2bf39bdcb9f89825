"""Article extraction and licence scans on small pages and files made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from cohortstar.llm import html_extraction as he
from cohortstar.llm import licenses

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header><a>Home</a></header>
<nav><ul><li><a href="/a">x{0}</a></li><li><a>y</a></li></ul></nav><div class="ad">Buy {0}</div>
<article class="post"><h1>Title {0}</h1><p>One &amp; <b>two</b>
 three.<p><a title="a > b">Link</a> 1 < 2<br>end<script>if (a < b) x("</p>")</script>
<div id="comments"><div>Nice!</div> more</div><form>Mail</form></article><footer>&copy; {0}</footer>"""


def test_article_text():
    assert he.blocks(PAGE.format(7)) == ["Title 7", "One & two three.", "Link 1 < 2 end"]
    assert he.blocks("") == [] and he.blocks("plain text") == ["plain text"]
    assert he.blocks("<p>cut <b") == ["cut"]


def test_furniture_ends_where_its_end_tag_is_left_out():
    assert he.blocks('<p class="ad">Buy<p>Text</p><p>More') == ["Text", "More"]
    assert he.blocks('<ul><li class="ad">Buy <ul><li>now</ul> or never<li>One<li class="ad">Buy</ul>Two') == ["One", "Two"]
    assert he.blocks('<div><p class="share">Share <b>this</div>Text') == ["Text"]
    assert he.blocks('<dl><dt class="ad">Buy<dd>One<dd class="ad">Buy</dl><p class="ad">Buy<div>Two</div>') == ["One", "Two"]
    assert he.blocks("<head><title>T</title><body>Text") == he.blocks("<head><title>T</title><p>Text") == ["Text"]
    assert he.blocks('<datalist><option class="ad">Buy<option>One</datalist>') == ["One"]
    assert he.blocks('<table><tr><td class="menu">Home<p>Help<td>Text<tr class="ad"><td>Buy</table>End') == ["Text", "End"]
    assert he.blocks('<div class="ad"><div>Buy</div></p></b> now</div><b><div class="ad">Buy</b> it</div>Text') == ["Text"]


def test_wrapper_has_groups_options_and_slots():
    one, two = (he.page_stream(f"<ul>{'<li>a</li>' * n}</ul>{extra}<p>{n}</p><i>same</i>") for n, extra in ((3, ""), (5, "<hr>")))
    pages, items = he.align(one, two)
    assert pages == 2
    assert [x[0] for x in items] == ["<ul>", "(<li> # </li>)+", "</ul>", "<hr>", "<p>", "#", "</p>", "<i>", "#", "</i>"]
    assert [x[1] for x in items if x[0] == "#"] == [None, "same"] and [x[2] for x in items][3] == 1


def test_main_text_drops_fixed_texts_of_a_host(spark):
    plain = "<body><div>We value you</div><div>Story {0}</div></body>"
    rows = [(i, f"https://h.example.com/{i}", plain.format(i)) for i in range(8)]
    rows += [(10, "https://x.example.com/", plain.format(10)), (11, None, None), (12, "no host", PAGE.format(1)), (13, "", "")]
    pages = spark.createDataFrame([(*r, "w") for r in rows], "page_id long, url string, html string, wrapper string").repartition(3)
    got = {r.page_id: r for r in he.main_text(pages).collect()}
    assert len(got) == len(rows)
    assert all(got[i].text == f"Story {i}" for i in range(8))
    assert got[10].text == "We value you\n\nStory 10" and got[10].n_chars == 22
    assert got[11].text == got[13].text == "" and got[12].text.startswith("Title 1\n\nOne")
    assert he.main_text(pages.limit(0)).count() == 0


def test_unlabelled_furniture_goes_from_within_the_article(spark):
    page = ("<body><article><h1>Title {0}</h1><div>Join our list</div>{1}<p>Last words</p></article><p>Join our list</p></body>")
    rows = [(i, f"https://h.example.com/{i}", page.format(i, "".join(f"<p>Part {i}.{k}</p>" for k in range(3 + i % 4)))) for i in range(9)]
    # The same words elsewhere in an article are its own; copies of one article are no template.
    rows[4] = (4, rows[4][1], rows[4][2].replace("Part 4.1", "Join our list"))
    rows += [(20 + i, f"https://copies.example.com/{i}", page.format(0, "<p>Text</p>")) for i in range(9)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r.text.split("\n\n") for r in he.main_text(pages).collect()}
    assert all(got[i] == [f"Title {i}", *(f"Part {i}.{k}" for k in range(3 + i % 4))] for i in range(9) if i != 4)
    assert got[4] == ["Title 4", "Part 4.0", "Join our list", "Part 4.2"]
    assert all(got[20 + i] == ["Title 0", "Join our list", "Text", "Last words"] for i in range(9))


def test_empty_and_failed_pages_do_not_keep_furniture(spark):
    plain = "<body><div>Menu of {1}</div><h2>Story {0}</h2><div>All about us</div></body>"
    rows = [(i, f"https://h.example.com/{i}", plain.format(i, "h")) for i in range(9)]
    rows += [(20, "https://h.example.com/n", None), (21, "https://h.example.com/e", " "), (22, "https://h.example.com/c", "<p></p>"),
             (23, "https://h.example.com/404", "<h1>Not found</h1>")]
    # Half of a host's pages are too few for a template.
    rows += [(30 + i, f"https://half.example.com/{i}", plain.format(i, "half" if i % 2 else i)) for i in range(8)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r.text for r in he.main_text(pages).collect()}
    assert all(got[i] == f"Story {i}" for i in range(9))
    assert [got[i] for i in range(20, 24)] == ["", "", "", "Not found"]
    assert got[31] == "Menu of half\n\nStory 1" and got[32] == "Menu of 2\n\nStory 2"


def test_licences_are_stated_or_inherited_from_the_nearest_folder(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/x.py", "code"), ("a/b/c/y.py", None),
            ("a/b/LICENSE.txt", "head\nLicensed under the Apache License, Version 2.0."), ("a/b/z.py", ""),
            ("a/b/own.py", "x\nThis work is licensed under the GNU General Public License, version 3."), ("q/lost.py", "a license to drive"),
            ("top.py", "x"), (None, "Released under the MIT License."), ("a/x.py", "code"), ("ab/n.py", "x" * 100000)]
    files = spark.createDataFrame([(*r, "k") for r in rows], "path string, text string, license string")
    got = licenses.scan(files).collect()
    assert len(got) == len(rows)
    by = {r.path: (r.license, r.basis, r.source) for r in got}
    assert by["a/x.py"] == ("MIT", "inherited", "a/LICENSE") and by["a/b/c/y.py"] == ("Apache-2.0", "inherited", "a/b/LICENSE.txt")
    assert by["a/b/z.py"][0] == "Apache-2.0" and by["a/b/own.py"] == ("GPL-3.0", "stated", None)
    assert by["q/lost.py"] == by["top.py"] == by[None] == by["ab/n.py"] == (None, None, None)
    assert licenses.scan(files.limit(0)).count() == 0


def test_each_template_finds_itself(spark):
    files = spark.createDataFrame([(k, f"text\n{v}.\nmore") for k, v in licenses.TEMPLATES.items()], "path string, text string")
    wanted = {k: f"{k}-3.0" if k in licenses.VERSIONED else k for k in licenses.TEMPLATES}
    assert {r.path: r.license for r in licenses.stated_licenses(files).collect()} == wanted


def test_headers_full_texts_and_reserved_rights(spark):
    texts = {k.name: k.read_text("utf-8") for k in licenses.TEXTS.glob("*.txt")}
    gnu = "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as " \
          "published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n\nx = 1"
    wanted = {"a/LICENSE": ("MIT", texts["MIT@.txt"].replace("<year>", "2020")), "a/own.py": (licenses.RESERVED, "x\nAll rights reserved."),
              "a/tag.c": ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0\nint x;"), "a/gnu.py": ("GPL-3.0", gnu),
              "a/two.c": ("MIT OR Apache-2.0", "/* SPDX-License-Identifier: (MIT OR Apache-2.0) */"), "a/x.py": ("MIT", "code"),
              "b/README": ("MIT", "This project is licensed under the MIT License - see the LICENSE file for details."),
              "c/COPYING": ("GPL-3.0", texts["GPL.3@.txt"]), "d/COPYING.LESSER": ("LGPL-2.1", texts["LGPL.2.1@.txt"]),
              "f/COPYING": ("GPL-2.0", texts["GPL.2@.txt"]), "f/two.py": ("GPL-2.0", gnu.replace("version 3", "version 2")),
              "g/COPYING": ("AGPL-3.0", texts["GPL.3@.txt"].replace("GNU GENERAL", "GNU AFFERO GENERAL", 1)
                                                         .replace("GNU General Public", "GNU Affero General Public")),
              "g/h.py": ("AGPL-3.0", gnu.replace("GNU General", "GNU Affero General")), "h/LICENSE": ("ISC", texts["ISC@.txt"]),
              "h/tag.c": ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-only"), "h/tag3.c": ("AGPL-3.0", "// SPDX-License-Identifier: AGPL-3.0-or-later"),
              "e/LICENSE": ("Apache-2.0", texts["Apache-2.0@.txt"])}
    files = spark.createDataFrame([(k, text) for k, (_, text) in wanted.items()], "path string, text string")
    assert {r.path: r.license for r in licenses.scan(files).collect()} == {k: name for k, (name, _) in wanted.items()}


def plain_scores(lines: list[str]) -> dict[str, float]:
    """The best cosine of each line with any known text, by plain word weights."""
    split = lambda text: [w for w in re.split(r"(?:[^a-z\-]|-(?![a-z])|(?<![a-z])-)+", text.lower()) if w]
    spread = Counter(w for line in lines for w in set(split(line)))

    def weights(text: str) -> dict[str, float]:
        return {w: n * (math.log((len(lines) + 1) / (spread[w] + 1)) + 1) for w, n in Counter(split(text)).items()}

    def cosine(a: dict, b: dict) -> float:
        return sum(x * b.get(w, 0) for w, x in a.items()) / math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))

    known = [weights(text) for _, text in licenses.known_texts()]
    return {line: max(cosine(weights(line), k) for k in known) for line in lines}


def test_scores_equal_plain_cosines(spark):
    """Made-up statements near and far from the known ones, one to a file."""
    rng = random.Random(6)
    lines = sorted({" ".join(w for w in text.split() if rng.random() < 0.8) + rng.choice(["", " of rivers and stones", " license"])
                    for _, text in licenses.HEADERS + list(licenses.TEMPLATES.items()) for _ in range(2)})
    lines = [x for x in lines if re.search(licenses.STATEMENT, x)]
    got = {r.path: r.score for r in licenses.stated_licenses(spark.createDataFrame([(x, x) for x in lines], "path string, text string")).collect()}
    want = {x: round(s, 6) for x, s in plain_scores(lines).items() if s >= 0.6}
    assert got.keys() == want.keys() and all(abs(got[x] - want[x]) < 2e-6 for x in want) and len(want) > 20
