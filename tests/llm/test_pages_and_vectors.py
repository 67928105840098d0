"""Page texts and nearest vectors on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from dockstat.llm import page_text, vector_search

PAGES = {
    1: (
        '<html><head><title>No</title></head><body><nav><a href="/">Home</a></nav><div class="post-content"><h1>Caf&eacute;</h1>'
        "<p>One\n  <b>two</b><br>three<p>Four &lt;5</p><form><label>Name</label></form>"
        '<div class="comments"><p>I disagree.</p></div></div><script>"</p>"</script><footer>&copy; us</footer></body></html>',
        "Café\n\nOne two three\n\nFour <5",
    ),
    2: ("<article>" + "<p>word</p>" * 500 + "</article>", "\n\n".join(["word"] * 500)),
    3: (None, ""),
    4: ("", ""),
    6: ("<article>" + "<div>" * 20_000 + "deep" + "</p>" * 20_000 + "</article>", "deep"),
    7: (
        '<body><div id="wrapper"><div class="row"><nav>menu</nav><article><div class="inner"><div><p>Real</p><ul><li>One</li></ul></div></div></article></div></div>'
        '<div class="cookie-banner"><div><div><p>Accept</p></div></div></div></body>',
        "Real\n\nOne",
    ),
    8: ("<article><div class=\"x\"\"><p title='it's'>One</p><p data-a = \"a > b\" b=c>Two</p><p title=\"never closed>Three</p></div></article>", "One\n\nTwo\n\nThree"),
    9: ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p></article>", "So x=2 holds."),
    5: ("<nav>menu</nav><p>Plain text</p><p", "Plain text"),
}


def test_main_text(spark):
    rows = spark.createDataFrame([(i, "u", source, 1) for i, (source, _) in PAGES.items()], "page_id long, url string, html string, text int")
    assert {row.page_id: row.text for row in page_text.extract_main_text(rows).collect()} == {i: text for i, (_, text) in PAGES.items()}


def test_edge_messages_give_exact_marginals():
    page = page_text.parse("<article><p>a</p><nav>b</nav></article>")
    model = page_text.train()
    chances, _ = page_text._beliefs(page, model)
    total, yes = 0.0, [0.0] * len(page.parents)
    for labels in range(1 << len(page.parents)):
        bits = [labels >> i & 1 for i in range(len(page.parents))]
        score = sum(model.weights.get(name, 0.0) for names, bit in zip(page.features, bits) if bit for name in names)
        score += sum(model.edges[bits[p]][bit] for p, bit in zip(page.parents[1:], bits[1:]))
        weight = 2.718281828459045**score
        total += weight
        yes = [y + weight * bit for y, bit in zip(yes, bits)]
    assert all(abs(a - b / total) < 1e-9 for a, b in zip(chances, yes))


def test_nearest_vectors_with_ties_and_odd_rows(spark):
    rows = [(0, [0.5, 0.25]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-1.0, 0.0]), (4, None), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest(vectors, F.col("vec_id") % 2 == 0, 2).orderBy("query_id", "rank").collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 24576), (0, 2, 2, 24576), (2, 1, 1, 32768), (2, 2, 0, 24576)]
    assert vector_search.nearest(vectors.limit(0), F.lit(True), 2).isEmpty()


def test_nearest_vectors_over_several_tiles(spark):
    count = vector_search._SHARD_ROWS + 5000
    table = np.random.default_rng(4).integers(-3, 4, (count, 6)) / 4  # few values, so many ties
    rows = spark.createDataFrame(list(enumerate(table.tolist())), "vec_id long, embedding array<double>")
    got = {}
    for row in vector_search.nearest(rows, F.col("vec_id") % 4000 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append((row.vec_id, row.score))
    whole = np.floor(256 * table).astype(np.int64)
    for query in range(0, count, 4000):
        scores = whole @ whole[query]
        best = [int(i) for i in np.lexsort((np.arange(count), -scores)) if i != query][:5]
        assert got.pop(query) == [(i, int(scores[i])) for i in best]
    assert not got


def test_pages_without_rows_and_repeated_pages(spark):
    rows = spark.createDataFrame([(1, "u", "<article><p>One</p></article>")] * 2, "page_id long, url string, html string")
    assert [row.text for row in page_text.extract_main_text(rows).collect()] == ["One", "One"]
    assert page_text.extract_main_text(rows.limit(0)).isEmpty()
