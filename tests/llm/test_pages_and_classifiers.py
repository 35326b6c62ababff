"""Page text, address rules, and held-out accuracy of the classifiers."""

import os
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporium.llm import url_trust
from emporium.llm.classifiers import keep_good_texts, score_quality, score_toxicity
from emporium.llm.factorization import LINES, FactorizationMachine, FeatureRows, fit
from emporium.llm.html_text import best_run, extract_main_text, main_text
from emporium.llm.url_trust import judge_urls, spread
from tests.conftest import data_root

PAGE = (
    "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><ul><li><a href=/a>Home page</a></li></ul></nav>"
    "<div class='cookie-notice'>We use cookies on this site</div><article><h1>Head &amp; more</h1><p>First  <b>bold</b>\n text of the page.</p>"
    "<p>Second&nbsp;one, a &lt; b.</p><form>Your name <input></form></article><div id=comments><p>I liked this article a lot</p></div><footer>Contact us</footer></body>"
)


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, "u", None), (3, "u", ""), (4, None, "just words"), (5, "u", "<p")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    text = "Head & more\n\nFirst bold text of the page.\n\nSecond one, a < b."
    assert got == {1: (text, len(text)), 2: ("", 0), 3: ("", 0), 4: ("just words", 10), 5: ("<p", 2)}


@pytest.mark.parametrize("page", [
    "<div class='content no-sidebar'><article>{}</article></div>",
    "<main><div class='content no-sidebar'><article>{}</article></div></main>",
    "<form action=/><nav>Home page</nav><div>{}</div><footer>Contact us</footer></form>",
    "<form action=/><article>{}</article></form><div id=comments><article class=comment>I liked this article</article></div>",
    "<article><div class='share-ready'>{}</div></article><aside>More to read</aside>",
    "<article>{}</article><div id=comments><p>" + "I liked it. " * 30 + "</p></div>",
])
def test_wrappers_named_like_surroundings_keep_the_article(page):
    article = "<h1>Heading of the page</h1><p>First text of the page, long enough to be its article.</p><p>Second one.</p>"
    text = "Heading of the page\n\nFirst text of the page, long enough to be its article.\n\nSecond one."
    assert main_text("<body>" + page.format(article) + "</body>", {"": -0.5}) == text


@pytest.mark.parametrize("extra", [
    "<p class='advert'>Buy now</p>", "<p class=advert>Buy now", "<span class='share'>Tell <span>all</span> friends</span>", "<button>Read more</button>",
    "<ul id=related-links><li>More to read</ul>", "<a class='btn social' href=#>Follow us</a>", "<h3 class=newsletter>Get our letter</h3>",
])
def test_extras_inside_the_article_are_left_out(extra):
    text = "First text of the page, long enough to be its article."
    page = f"<body><article><p>{text}</p>{extra}<p>{text}</p></article></body>"
    assert main_text(page, {"": -0.1}) == f"{text}\n\n{text}"


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<script ", "<p class=ad>", "<span class=ad><div>", "</div>", "<a title='", '<a "', "<!a ", "<div class=ad class=", "<b class=ad></i>"])
def test_long_broken_pages_take_time_in_proportion(piece):
    started = time.process_time()
    main_text(piece * (1_000_000 // len(piece)), {"": -1.0})
    assert time.process_time() - started < 10


def test_best_run():
    assert best_run([1, -5, 3, -1, 4, -9, 2]) == (2, 5)
    assert best_run([-1, -2]) == (0, 0) == best_run([])


def test_address_rules_and_links(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "bad.org/x/")]
    link = '<a href="https://{}/">x</a>'.format
    rows = [
        (1, "http://WWW.Example.net/en/1?q#f", ""), (2, "https://example.net/de", ""), (3, "ftp://bad.org/x/1", ""),
        (4, "http://friend.com/1", link("bad.org")), (5, "http://other.com/", ""), (6, None, None), (7, "no scheme", ""),
    ]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert got == {
        1: ("www.example.net", "/en/1", "example.net/en/", "allow"), 2: ("example.net", "/de", "net/", "block"), 3: ("bad.org", "/x/1", "bad.org/x/", "block"),
        4: ("friend.com", "/1", None, "block"), 5: ("other.com", "/", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
    }


def test_trust_against_plain_pagerank_on_a_long_chain(spark):
    """A made-up chain of 50 hosts with the trusted seed at its start and the blocked one at its end."""
    hosts = [f"h{i:02d}" for i in range(50)]
    links = [(a, b) for a, b in zip(hosts, hosts[1:])] + [(hosts[9], hosts[3])]
    seeds = [(hosts[0], 1.0, 0.0), (hosts[49], 0.0, 1.0)]
    got = {r.host: (r.trust, r.distrust) for r in spread(spark.createDataFrame(links, "src string, dst string"), spark.createDataFrame(seeds, "host string, trust double, distrust double")).collect()}

    def plain(links, seed):
        score = {seed: 1.0}
        for _ in range(600):
            new = defaultdict(float, {seed: 0.15})
            for a, b in links:
                new[b] += 0.85 * score.get(a, 0) / sum(x == a for x, _ in links)
            score = new
        return score

    trust, distrust = plain(links, hosts[0]), plain([(b, a) for a, b in links], hosts[49])
    for host in hosts:
        assert got[host] == (pytest.approx(trust[host], rel=0.05), pytest.approx(distrust[host], rel=0.05))


@pytest.mark.parametrize("label,score", [("toxic", score_toxicity), ("quality", score_quality)])
def test_held_out_accuracy(spark, label, score):
    documents, labels = (spark.read.parquet(os.path.join(data_root(), "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    held = score(documents, labels).where("held_out").join(labels, "doc_id").groupBy(label, "predicted").count().collect()
    n = {(r[label], r["predicted"]): r["count"] for r in held}
    assert n[1, 1] / (n[1, 1] + n.get((1, 0), 0)) > 0.8
    assert n[0, 0] / (n[0, 0] + n.get((0, 1), 0)) > 0.9


def test_scores_without_labels_or_texts(spark, documents):
    nothing = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    table = documents([(1, None), (1, "a b"), (None, "")])
    assert [r.score for r in score_toxicity(table, nothing).select(F.col("score")).collect()] == [0.5] * 3
    assert keep_good_texts(table, nothing).count() == 3
    assert score_quality(documents([]), nothing).count() == 0


def test_pair_term_is_the_double_sum():
    draw = np.random.default_rng(2)
    table = np.zeros((LINES, 5))
    table[:40] = draw.normal(size=(40, 5)) / 4
    entries = draw.integers(0, 60, 90)
    rows = FeatureRows(np.arange(60, dtype=np.uint64)[:, None], entries, np.array([0, 30, 30, 55, 90]))
    for row, score in enumerate(FactorizationMachine(0.3, table).scores(rows)):
        held = sorted(set(entries[rows.offsets[row] : rows.offsets[row + 1]].tolist()))
        total = 0.3 + sum(table[i, 0] for i in held) + sum(table[i, 1:] @ table[j, 1:] for i in held for j in held if i < j)
        assert score == pytest.approx(1 / (1 + np.exp(-total)))


def test_learns_terms_that_tell_nothing_alone():
    """The label is one if exactly one of lines 1 and 2 is there; either of them is there in half of both kinds."""
    draw = np.random.default_rng(1)
    rows, labels = [], []
    for _ in range(4000):
        a, b = draw.random(2) < 0.5
        rows.append(sorted({*draw.integers(10, 40, 15).tolist(), *[1] * int(a), *[2] * int(b)}))
        labels.append(float(a != b))
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    lines = np.concatenate(rows)
    model = fit(lines[: offsets[3000]], offsets[:3001], labels[:3000])
    later = FeatureRows(np.arange(40, dtype=np.uint64)[:, None], lines[offsets[3000] :], offsets[3000:] - offsets[3000])
    assert ((model.scores(later) > 0.5) == np.array(labels[3000:])).mean() > 0.9


def test_trust_is_the_same_in_one_task_and_over_many(spark, monkeypatch):
    """A made-up graph of hosts, taken as small and as large."""
    links = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("d", "a")], "src string, dst string")
    seeds = spark.createDataFrame([("a", 1.0, 0.0), ("d", 0.0, 1.0)], "host string, trust double, distrust double")
    small = spread(links, seeds)
    assert small.rdd.getNumPartitions() == 1
    monkeypatch.setattr(url_trust, "FEW_LINKS", 0)
    large = {r.host: pytest.approx((r.trust, r.distrust)) for r in spread(links, seeds).collect()}
    assert {r.host: (r.trust, r.distrust) for r in small.collect()} == large
