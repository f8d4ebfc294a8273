import random
from itertools import product

import numpy as np
import pytest

from scholarlake.llm import html_text
from scholarlake.llm.dom import Page
from scholarlake.llm.layouts import KEPT, labelled_page

PAGES = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def trees(spark, sf_small):
    return html_text.train(spark.read.parquet(f"{sf_small}/pages.parquet"))


def whole(html):
    page = Page(html)
    return page.text(np.ones(len(page.tags), bool))


def test_parsing():
    assert whole("<p>a <b>b</b>c<br>d&amp;&nbsp;e<p>f<script>var t='</p>';</script>g") == "a bc d& e fg"
    assert whole("<title>no</title><ul><li>x<li>y</ul>z<!-- no --></b>") == "x y z"
    assert whole("") == ""
    page = Page("<div><p>one<p>two</div><p>three")
    assert [page.tags[p] for p in page.parents[1:]] == ["body", "div", "div", "body"]


def test_form_controls_have_no_text_and_a_word_may_break():
    assert whole("<p>one <button>Subscribe <b>now</b></button>two <textarea>a <b> c</textarea>three") == "one two three"
    assert whole("<label for=x>Name</label><input id=x><p>long<wbr>word") == "longword"
    assert whole("<div><button>never closed</div><p>text") == "text"


def test_head_and_body_tags_may_be_left_out():
    head = "<html><head><meta charset=utf-8><title>no</title><style>p {}</style><noscript><p>no</p></noscript>"
    for between in ("</head><body>", "</head>", "<body>", "", "\n"):
        assert whole(f"{head}{between}<p>one<p>two") == "one two"
        assert whole(f"{head}{between}one<img src=x>two") == "one two"
    assert whole("<head><title>no</title><img src=x>one") == "one"


def test_choice_is_the_likeliest_without_contradictions():
    rng = random.Random(3)
    for _ in range(50):
        parents = [-1] + [rng.randrange(i) for i in range(1, 8)]
        chances = np.array([rng.uniform(0.05, 0.95) for _ in parents])

        def likelihood(kept):
            asked = [i for i, p in enumerate(parents) if p < 0 or kept[p]]
            return np.prod([chances[i] if kept[i] else 1 - chances[i] for i in asked])

        valid = [k for k in product([False, True], repeat=8) if all(not k[i] or k[p] for i, p in enumerate(parents) if p >= 0)]
        best = max(map(likelihood, valid))
        assert likelihood(html_text.choose(parents, chances)) == pytest.approx(best)


def test_main_texts(spark):
    """Held-out accuracy on layouts that training did not see, and odd pages."""
    rng = random.Random(77)
    texts = [" ".join(rng.choices(["alpha", "beta,", "gamma.", "delta"], k=rng.randint(3, 70))) for _ in range(200)]
    sources = [labelled_page(rng, texts) for _ in range(80)]
    want = []
    for source in sources:
        page = Page(source.replace(KEPT, 'role="kept"'))
        want.append(page.text(np.array(["kept" in n.split() for n in page.names])))
    rows = [(i, "u", s.replace(KEPT, "")) for i, s in enumerate(sources)]
    rows += [(900, None, None), (901, "u", ""), (902, "u", "<nav><a href='/'>Home</a></nav>"), (None, "u", "<p>" * 3000)]
    frame = spark.createDataFrame(rows, PAGES).selectExpr("*", "1 as text", "2 as n_chars")
    got = {r.page_id: r for r in html_text.main_texts(frame).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].text == text for i, text in enumerate(want)) >= 0.9 * len(want)
    assert [got[i].text for i in (900, 901, 902)] == ["", "", ""]
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert html_text.main_texts(frame.where("false")).count() == 0


STORY = (
    "<p>The river rose in the night, and by morning the lower road was gone. People stood on the bridge.</p>"
    "<p>Nobody had seen the water so high before. It took two days to fall, and a week to clear the mud.</p>"
)
SIGN_UP = "<div><p>Join our letter</p><input><button>Subscribe</button></div>"


@pytest.mark.parametrize(
    "before,after",
    [
        ("<div><a href=/>Home</a> <a href=/m>More</a></div><div>", f"</div>{SIGN_UP}"),
        ("<div><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></div><div>", "</div>"),
        ("<nav><a href=/>Home</a></nav><article>", "</article><footer>Some rights reserved</footer>"),
        ("<div class=top-menu><a href=/>Home</a></div><main>", "</main><div class=cookie-notice>We use cookies</div>"),
    ],
)
def test_pages_written_by_hand(trees, before, after):
    """Made-up pages, some without a telling name."""
    page = Page(f"<html><body>{before}<h1>High water</h1>{STORY}{after}</body></html>")
    found = page.text(html_text.choose(page.parents, trees.chances(page.features(trees.odds))))
    assert found == whole(f"<h1>High water</h1>{STORY}")
