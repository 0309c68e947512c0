"""Main texts of made-up pages, learned from others in different words."""

from __future__ import annotations

import random

import pytest

from vidpulse.llm.main_text import extract_main_text, fit


def page(seed: int, marked: bool) -> tuple[str, str]:
    """A made-up page and its article. Parts stand in different orders and under different names."""
    rng = random.Random(seed)
    some = lambda n: " ".join("".join(rng.choices("abdeilmnorst", k=rng.randint(1, 9))) for _ in range(rng.randint(1, n))) + "."
    mark = lambda kind: f' data-text="{kind}"' if marked else ""
    main = [some(9), *(some(90) for _ in range(rng.randint(1, 6)))]
    inner = f'<div class="comment-list"{mark("other")}><p>{some(50)}<p>{some(50)}</div>' if seed % 3 == 0 else ""
    name = rng.choice(["article", "main", 'div class="post"', 'div class="article-text"'])
    article = (f"<{name}{mark('main')}><h1>{main[0]}</h1>" + "".join(f"<p>{t}{'</p>' if k % 3 else ''}" for k, t in enumerate(main[1:]))
               + f"{inner}</{name.split()[0]}>")
    others = [f'<nav><ul><li><a href="/">{some(3)}</a><li><a href="/x">{some(3)}</a></ul></nav>', f'<div class="ad">{some(60)}</div>',
              f'<aside class="sidebar"><p>{some(60)}</p></aside>', f'<div id="cookie-notice"><p>{some(40)}</p></div>',
              f'<form class="newsletter">{some(9)}<button>ok</button></form>']
    rng.shuffle(others)
    cut = rng.randint(0, len(others))
    return ("<html><head><title>t</title></head><body>" + "".join(others[:cut]) + article + "".join(others[cut:])
            + f"<footer>&copy; {some(30)}</footer></body></html>"), "\n".join(main)


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark.createDataFrame([(page(i, True)[0],) for i in range(300)] + [(None,), ("",)], "html string"))


def test_articles_of_unseen_pages_are_found(spark, model):
    pages = [page(i, False) for i in range(1000, 1200)]
    df = spark.createDataFrame([(i, html, "x") for i, (html, _) in enumerate(pages)], "page_id long, html string, text string")
    out = extract_main_text(df.repartition(3), model)
    assert out.columns == ["page_id", "text", "n_chars"]
    got = {r.page_id: r for r in out.collect()}
    assert sum(got[i].text == text for i, (_, text) in enumerate(pages)) >= 0.95 * len(pages)
    assert all(r.n_chars == len(r.text) for r in got.values())


def test_text_is_decoded_and_spaced(spark, model):
    long = "word " * 4000
    pages = ["<article><p> a &lt;b&gt; &amp;amp; caf&eacute;\n\t x&nbsp;y <i>i</i>j<br>k </p><script>var t='</p>';</script><p>z<!-- no --></article>",
             None, "", "no < markup", f"<article><p>{long}</p>", "</div></p><article></b><p>text<", "<script>never closed <p>x"]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)] + [(1, None)], "page_id long, html string")
    rows = extract_main_text(df, model).collect()
    got = {r.page_id: r.text for r in rows}
    assert got[0] == "a <b> &amp; café x y ij k\nz" and got[4] == long.strip()
    assert [got[i] for i in (1, 2, 6)] == ["", "", ""] and len(rows) == len(pages) + 1


def test_without_labelled_pages_nothing_is_found(spark):
    none = spark.createDataFrame([], "html string")
    assert extract_main_text(none, fit(none)).collect() == []
    assert extract_main_text(spark.createDataFrame([("<p>x",)], "html string"), fit(none)).collect() == [("", 0)]
