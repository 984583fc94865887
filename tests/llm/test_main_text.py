"""Block cutting, gradients and held-out accuracy of the page labeller; the small pages are made up for the test."""

import random
from html.parser import HTMLParser

import numpy as np

from roadflow.llm.main_text import blocks, extract_main_text, features, label, train_labeller, varied
from roadflow.llm.recurrent import BidirectionalLSTM
from roadflow.llm.table_jobs import page_main_text


class Article(HTMLParser):
    """Plain reading of pages that hold one article element: its text, cut at tags that start a new line."""

    def __init__(self, page):
        super().__init__()
        self.inside, self.lines = False, [""]
        self.feed(page)
        self.close()
        self.text = "\n".join(line for x in self.lines if (line := " ".join(x.split())))

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        self.lines += [""] * (tag in ("p", "h1"))

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        self.lines += [""] * (tag in ("p", "h1"))

    def handle_data(self, data):
        if self.inside:
            self.lines[-1] += data


def test_equals_reading_the_article_element(spark, sf01):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    rows = page_main_text(spark, sf01).collect()
    assert len(rows) == len(pages)
    for row in rows:
        assert row["text"] == Article(pages[row["page_id"]]).text and row["n_chars"] == len(row["text"])


def test_held_out_variations_of_pages(spark, sf01):
    pages = [r["html"] for r in spark.read.parquet(f"{sf01}/pages.parquet").orderBy("page_id").collect()]
    network, pick = train_labeller(pages[:150]), random.Random(5)
    cut = [varied(blocks(page), pick) for page in pages[150:]]
    together = [block for page in cut for block in page]
    found = network.chances(features(together), np.array(list(map(len, cut)))) > 0.5
    assert np.mean(found == [label(path) for _, path in together]) > 0.98


def test_gradients_equal_differences():
    pick = np.random.default_rng(3)
    inputs, lengths, labels = pick.standard_normal((9, 4)), np.array([2, 0, 4, 3]), np.array([0, 1, 1, 0, 1, 0, 0, 1, 1.0])
    network = BidirectionalLSTM(4, hidden=3)
    network.weights = {k: w.astype(float) for k, w in network.weights.items()}

    def loss():
        chances = network.chances(inputs, lengths)
        return -np.mean(np.log(np.where(labels > 0, chances, 1 - chances)))

    for name, found in network.gradients(inputs, lengths, labels).items():
        weight = network.weights[name]
        for place in list(np.ndindex(weight.shape))[::7]:
            old, values = weight[place], []
            for change in (1e-3, -1e-3):
                weight[place] = old + change
                values.append(loss())
            weight[place] = old
            assert abs((values[0] - values[1]) / 2e-3 - found[place]) < 1e-4


def test_blocks_of_untidy_markup():
    page = """<!DOCTYPE html><title>no</title><body class=x><p>One &amp; <b>two<br>three<p title="a > b">four&nbsp; five</p>
    <!-- <p>no</p> --><script>if (a < b) "<p>no</p>"</script><ul><li>six<li>se<i>v</i>en</ul>1 < 2 &eacute;<div id='Main-Text'>end"""
    assert [text for text, _ in blocks(page)] == ["One & two three", "four five", "six", "seven", "1 < 2 é", "end"]
    assert blocks(page)[-1][1] == ("body", "x", "div", "main", "text")


def test_quotes_and_formulas_stay_in_the_text():
    page = """<p title=it's>Hello, it's me</p><p title="a>b" data-x='1>"2'>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x = 2</annotation></math> holds</p><p"""
    assert [text for text, _ in blocks(page)] == ["Hello, it's me", "So x=2 holds", "<p"]


def test_odd_rows(spark):
    article = "<html><body><nav><a>menu</a></nav><article><p>text</p></article></body></html>"
    df = spark.createDataFrame([(1, article, "u"), (1, article, "u"), (2, None, "u"), (None, "", None), (3, "plain", "u")], "page_id long, html string, text string")
    got = extract_main_text(df)
    assert got.columns == ["page_id", "text"] and got.count() == 5
    assert {r["text"] for r in got.where("page_id = 2 or page_id is null").collect()} == {""}
    assert extract_main_text(df.where("false")).count() == 0
