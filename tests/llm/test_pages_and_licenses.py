"""Page text, url filter and license scan on hand-built rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from ledgerline.llm.licenses import TEMPLATES, aligned, scan_licenses
from ledgerline.llm.pages import main_text, pages_sharing
from ledgerline.llm.urls import Rule, filter_urls

NOTE = "please accept that this shop keeps a few small files on your machine"


def test_main_text(spark):
    article = (
        "<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='cookie-notice'>ok</div><article>"
        "<h1>A &amp; B</h1><p>One <b>two</b>\n three<br>four<p>five<aside>ad</aside><div class=comments><p>me</div>"
        "</article><footer>f</footer>"
    )
    loose = "<body><script>var t='</p>';</script><div>{}</div><div>{} n{} only here</div><form>x</form></body>"
    rows = [(1, "https://a.example/1", article), (2, "https://a.example/2", article), (3, "https://a.example/3", None), (4, None, "")]
    rows += [(10 + i, f"https://b.example/{i}", loose.format(NOTE, NOTE, i)) for i in range(3)]
    rows += [(20, "https://c.example/", loose.format(NOTE, "", 7)), (20, "https://c.example/", loose.format(NOTE, "", 7))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in main_text(pages).collect()}
    assert found[1].text == found[2].text == "A & B\n\nOne two three four\n\nfive"
    assert found[1].n_chars == len(found[1].text)
    assert found[3].text == found[4].text == ""
    assert [found[10 + i].text for i in range(3)] == [f"n{i} only here" for i in range(3)]
    assert found[20].text == f"{NOTE}\n\nn7 only here"  # equal rows are one page, so nothing repeats
    assert main_text(pages).count() == len(rows)
    assert main_text(pages.limit(0)).count() == 0


def test_names_that_only_mention_other_parts(spark):
    body = "<body><div class='site-footer'>f</div><{0} class='{1}'><p>text of {1}</p></{0}></body>"
    names = ["content has-sidebar", "post no-comments", "comments", "post cookie-notice"]
    rows = [(10 * i + k, f"https://{i}{k}.example/", body.format(t, c)) for i, c in enumerate(names) for k, t in enumerate(["div", "article"])]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {10 * i + k: f"text of {c}" if i < 2 else "" for i, c in enumerate(names) for k in (0, 1)}


def test_articles_in_comments_are_not_the_main_region(spark):
    page = "<body><div><p>{}</p><p>n{} only here</p></div><div class='comments'><article>me too</article></div></body>"
    rows = [(i, f"https://b.example/{i}", page.format(NOTE, i)) for i in range(2)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "n0 only here", 1: "n1 only here"}


def test_pages_sharing_equals_comparing_all_windows():
    draw = random.Random(5)
    for run in (1, 3, 8):
        texts = [[draw.randrange(3) for _ in range(draw.choice([0, 1, 7, 60]))] for _ in range(12)]
        windows = [{tuple(t[i : i + run]) for i in range(len(t) - run + 1)} for t in texts]
        expected = [
            sum(tuple(t[i : i + run]) in w for w in windows) if i + run <= len(t) else 0 for t in texts for i in range(len(t))
        ]
        tokens = np.array([x for t in texts for x in t], np.uint64)
        page = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
        assert pages_sharing(tokens, page, run).tolist() == expected


def _prose(seed: int, n: int = 40) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


def test_template_text_inside_articles_goes_and_shared_content_stays(spark):
    """The pages, their notice and their articles are made up for the test."""
    quote = _prose(99, 12)
    page = f"<article><h1>Title {{0}}</h1><div>{NOTE}</div><p>{{1}}</p>{{2}}</article>"
    quoted = f"<p>{quote}</p>"
    rows = [(i, f"https://h.example/{i}", page.format(i, _prose(i), quoted if i % 2 else ""), i) for i in range(10)]
    rows += [(20 + i, f"https://h.example/copy{i}", rows[1][2], i) for i in range(3)]  # exact copies of one article
    edited = rows[2][2].replace(_prose(2), _prose(2) + " edited")
    rows.append((30, "https://h.example/edited", edited, 0))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")

    def expected(i: int, more: str = "") -> str:
        return f"Title {i}\n\n{_prose(i)}{more}" + (f"\n\n{quote}" if i % 2 else "")

    wanted = {i: expected(i) for i in range(10)} | {20 + i: expected(1) for i in range(3)} | {30: expected(2, " edited")}
    assert {r.page_id: r.text for r in main_text(pages).collect()} == wanted


def test_large_hosts_are_compared_in_parts(spark):
    page = f"<div>{NOTE}</div><div>{{}}</div>"
    rows = [(i, f"https://h.example/{i}", page.format(_prose(i))) for i in range(300)]
    rows.append((300, "https://h.example/long", page.format(_prose(300, 200_000))))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text(pages, part_bytes=400_000).collect()}
    assert found == {i: _prose(i, 200_000 if i == 300 else 40) for i in range(301)}


def test_names_of_page_parts(spark):
    dropped = ["reader-comments", "comment-body", "commentlist", "ad-slot", "google-ads", "main-menu", "page-header"]
    inner = "".join(f"<div class='{name}'>x</div>" for name in dropped)
    kept = "<p class='notice period'>Two weeks.</p><p class='search results'>None.</p><p>So <math><mi>a</mi></math> holds.</p>"
    pages = spark.createDataFrame([(1, "https://a.example/", f"<article>{inner}{kept}</article>")], "page_id long, url string, html string")
    assert main_text(pages).first().text == "Two weeks.\n\nNone.\n\nSo a holds."


def test_url_rules_and_reputation(spark):
    rules = [Rule("allow", "com"), Rule("block", "bad.com", "/x/"), Rule("allow", "www.bad.com", "/x/"), Rule("block", "org", "/spam/")]
    urls = [
        ("https://A.bad.com/x/1?q", "a.bad.com", "/x/1", "bad.com/x/", "block"),
        ("https://www.BAD.com/x/1#f", "www.bad.com", "/x/1", "www.bad.com/x/", "allow"),
        ("https://notbad.com/x/", "notbad.com", "/x/", "com/", "allow"),
        ("http://bad.com", "bad.com", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("no scheme", "", "", None, "allow"),
    ]
    urls += [(f"http://farm.org/spam/{i}", "farm.org", f"/spam/{i}", "org/spam/", "block") for i in range(60)]
    urls += [("http://farm.org/new", "farm.org", "/new", None, "block"), ("http://fine.org/new", "fine.org", "/new", None, "allow")]
    urls += [(f"http://fine.org/{i}", "fine.org", f"/{i}", None, "allow") for i in range(60)]
    pages = spark.createDataFrame([(i, u[0], 1) for i, u in enumerate(urls)], "page_id long, url string, host int")
    found = {r.page_id: r for r in filter_urls(pages, rules).collect()}
    assert [tuple(found[i])[1:5] for i in range(len(urls))] == [u[1:] for u in urls]
    assert filter_urls(pages.limit(0), rules).count() == 0
    assert {r.rule for r in filter_urls(pages, []).collect()} == {None}


def _slow_rates(outcomes: list[tuple[str, int | None]]) -> dict[str, float]:
    """Shares of bad pages per host, shrunk from level to level with plain loops."""
    known = [(h, y) for h, y in outcomes if y is not None]
    means = {(): (sum(y for _, y in known) + 1) / (len(known) + 2)}
    for depth in (1, 2, 3):
        level: dict[tuple, list[int]] = {}
        for h, y in outcomes:
            labels = h.split(".")
            own = (labels[-1], ".".join(labels[-2:]), h)[:depth]
            level.setdefault(own, []).extend([] if y is None else [y])
        seen = [(means[g[:-1]], ys) for g, ys in level.items() if ys]
        binomial = sum(m * (1 - m) for m, _ in seen)
        spread = sum((sum(ys) - len(ys) * m) ** 2 / len(ys) for m, ys in seen) - binomial
        room = sum(len(ys) * m * (1 - m) for m, ys in seen) - binomial
        alike = spread / room if room > 1e-9 else 0.1
        weight = 1 / min(0.99, max(0.001, alike)) - 1
        means |= {g: (sum(ys) + weight * means[g[:-1]]) / (len(ys) + weight) for g, ys in level.items()}
    return {g[2]: m for g, m in means.items() if len(g) == 3}


def test_labelled_outcomes_decide_hosts(spark):
    """The hosts and their outcomes are made up for the test."""
    draw = random.Random(3)
    hosts = {f"h{i}.site{i % 5}.{'org' if i % 2 else 'net'}": draw.choice([0.02, 0.1, 0.97]) for i in range(30)}
    rows = [(h, draw.choice([None, int(draw.random() < p)])) for h, p in hosts.items() for _ in range(draw.choice([1, 5, 90]))]
    pages = spark.createDataFrame([(i, f"https://{h}/{i}", y) for i, (h, y) in enumerate(rows)], "page_id long, url string, bad int")
    found = filter_urls(pages, [], outcome="bad").collect()
    slow = _slow_rates(rows)
    assert all(abs(r.bad_rate - slow[r.host]) < 1e-9 for r in found)
    assert {r.verdict for r in found} == {"allow", "block"}
    unknown = filter_urls(pages.withColumn("bad", F.lit(None)), [], outcome="bad").collect()
    assert {(r.verdict, r.bad_rate) for r in unknown} == {("allow", 0.5)}


def test_short_names_and_denied_licenses(spark):
    texts = {
        "SPDX-License-Identifier: MIT": {"MIT"},
        "// SPDX-License-Identifier: BSD-3-Clause": {"BSD-3-Clause"},
        "under the Apache License 2.0": {"Apache-2.0"},
        "GPLv3": {"GPL-3.0"},
        "licensed under the GNU GPL version 3": {"GPL-3.0"},
        "Released under the BSD 3-Clause License": {"BSD-3-Clause"},
        "This is not released under the MIT license": set(),
        "It isn't licensed under the GNU GPL version 3": set(),
        "Not released under the MIT License. The rest is released under the MIT License": {"MIT"},
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, license int")
    found = {i: set() for i in range(len(texts))}
    for r in scan_licenses(docs).collect():
        found[r.doc_id].add(r.license.split(" (")[0])
    assert list(found.values()) == list(texts.values())


def test_license_scan(spark):
    notice = "This tool may be used by anyone who keeps this notice with every copy of it"
    texts = [
        f"intro words {notice.upper()}! more",
        "word " * 5000 + notice.replace("anyone", "any person") + " word" * 50 + " " + notice,
        "This notice is not a copy of anything",
        None,
        "",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(docs, {"N": notice, "none": ""}).collect()}
    assert set(found) == {0, 1}
    assert (found[0].coverage, found[0].first_word, found[0].end_word) == (1.0, 2, 18)
    assert found[1].coverage == 1.0 and found[1].first_word > 5000
    assert aligned("a b c d e".split(), "a d b x c e".split()) == [(0, 0), (1, 2), (2, 4), (4, 5)]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_similar_notices_keep_their_own_names(spark):
    names = list(TEMPLATES)
    texts = [f"some words {TEMPLATES[n]} more words" for n in names]
    texts += [f"{TEMPLATES['CC-BY-NC-4.0']} {TEMPLATES['CC-BY-4.0']}", "Released under the XYZ License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [set() for _ in texts]
    for r in scan_licenses(docs).collect():
        found[r.doc_id].add(r.license.split(" (")[0])  # a notice may fit two forms of one license
    assert found == [*({n.split(" (")[0]} for n in names), {"CC-BY-NC-4.0", "CC-BY-4.0"}, set()]
