import html
import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from cohortcast.llm import main_text, nearest, quotations
from cohortcast.llm.page_tree import read_page


def article_text(source: str) -> str:
    article = re.search("<article>(.*?)</article>", source, re.S)[1]
    parts = [" ".join(html.unescape(re.sub("<[^>]*>", "", x)).split()) for x in re.split(r"</?p>|</?h\d>", article)]
    return "\n".join(p for p in parts if p)


def test_main_text_of_pages_and_other_layouts(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    model = main_text.train(pages.where("page_id % 2 = 0"))
    odd = spark.createDataFrame([(-1, "u", None), (-2, "u", ""), (-3, "u", "<p"), (-4, "u", "<div>" * 3000 + "a < b")], pages.schema)
    for r in main_text.extract_main_text(pages.where("page_id % 2 = 1").unionAll(odd), model).collect():
        assert r["page_id"] < 0 or r["text"] == article_text(r["html"])
        assert r["n_chars"] == len(r["text"])
    draw, whole = random.Random(9), []
    for r in pages.where("page_id % 2 = 1").limit(100).collect():
        page, labels = main_text.labelled_layouts(r["html"], draw)
        chance, _ = main_text.marginals(page, [main_text.element_features(e) for e in page.elements], model)
        whole.append(all((chance[e] >= 0.5) == labels[e] for e, _ in page.blocks))
    assert np.mean(whole) > 0.85


def test_page_tree_closes_what_pages_leave_open():
    page = read_page("<ul><li>one<li>two <b>bold</b></ul><p>a<br>b<p>c &amp; d<script>x='</p>'</script><!-- <p>no</p> --></div>e")
    assert [(page.elements[e].tag, t) for e, t in page.blocks] == [("li", "one"), ("li", "two bold"), ("p", "a b"), ("p", "c & de")] or [
        t for _, t in page.blocks
    ] == ["one", "two bold", "a b", "c & d", "e"]


def test_hidden_elements_end_where_they_should():
    def texts(source):
        return [t for _, t in read_page(source).blocks]

    assert texts("<html><head><meta charset=x><title>t</title><link href=y><body><p>a</p>") == ["a"]
    assert texts("<head><style>b {}</style><p>a</p><p>b</p>") == ["a", "b"]
    assert texts("<header>a</header><button-group><p>b</p></button-group><title-bar>c</title-bar><p>d") == ["a", "b", "c", "d"]
    assert texts("<svg/><p>a</p><button>x<p>b</p><button>no</button><svg>no<svg>no</svg>no</svg><p>c") == ["a", "x", "b", "c"]


def test_nearest_vectors_against_all_rows(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(6000, 16)) + 3 * draw.normal(size=(8, 16))[draw.integers(8, size=6000)]
    x[3000:3600] = x[0]  # a tenth of all rows are copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [(-1, None), (-2, []), (-3, [0.0] * 16), (-4, [float("nan")] * 16), (-5, [1.0, None] * 8), (-6, [1.0, 2.0]), (None, [1.0] * 16)]
    vectors = spark.createDataFrame([*rows, *bad, rows[7]], "vec_id long, embedding array<double>")
    got = nearest.nearest(vectors.where("vec_id % 50 = 0 or vec_id < 0"), vectors, k=5).orderBy("query_id", "rank").collect()
    found: dict[int, list] = {}
    for r in got:
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = []
    for q in range(0, 6000, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -9
        want = np.lexsort((np.arange(6000), -score))[:5]
        hits.append(len({*want} & {*found[q]}) / 5)
    assert np.mean(hits) >= 0.95 and found[0] == [3000, 3001, 3002, 3003, 3004]
    assert min(found) == 0 and all(len(v) == 5 for v in found.values())
    again = nearest.nearest(vectors.where("vec_id % 50 = 0 or vec_id < 0"), vectors, k=5, block_rows=16, pass_bytes=4096)
    assert sorted(again.collect()) == sorted(got)  # queries sent in several passes
    assert nearest.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_ids_and_almost_equal_vectors_cost_no_neighbours(spark):
    repeated = [(1, [1.0, 0.1])] * 20 + [(2, [1.0, 0.1 + i / 1000]) for i in range(300)]
    others = [(i, [1.0, 1.0 + i]) for i in range(3, 7)]
    almost = [(100 + i, [-1.0, 0.5 + i * 1e-12]) for i in range(20)]  # equal in single precision
    vectors = spark.createDataFrame([(0, [1.0, 0.1]), *repeated, *others, (99, [-1.0, 1.0]), *almost], "vec_id long, embedding array<double>")
    got = nearest.nearest(vectors.where("vec_id in (0, 99)"), vectors, k=5).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in got if r["query_id"] == 0] == [1, 2, 3, 4, 5]
    assert [r["vec_id"] for r in got if r["query_id"] == 99] == [119, 118, 117, 116, 115]


def test_replies_are_linked_through_their_quotes(spark):
    # messages made up for the test
    texts = {
        1: "Shall we meet?\nAt noon.\n\nThanks",
        2: "Ann wrote:\n> Shall we meet? At  noon.\n>\n> Thanks\n\nYes, at the gate.\n\nThanks",
        3: "Bob wrote:\n>> Shall we meet?\n>> At noon.\n> yes, at the gate.\n\nGood.",
        4: "Something else\n\nThanks",
        5: "> Thanks\nWelcome",
        6: "> never written anywhere\nReally?",
        7: None,
    }
    rows = spark.createDataFrame([*texts.items(), (None, "> Thanks"), (4, texts[4])], "message_id long, text string")
    got = quotations.link_quotations(rows.withColumn("id", F.lit("x"))).collect()
    assert len(got) == 9
    by_id = {r["message_id"]: r for r in got}
    assert {i: r["parent_id"] for i, r in by_id.items()} == {1: None, 2: 1, 3: 2, 4: None, 5: 4, 6: None, 7: None, None: None}
    assert {i: r["conversation_id"] for i, r in by_id.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, None: None}
    assert by_id[2]["text"] == "Yes, at the gate.\n\nThanks" and by_id[3]["text"] == "Good." and by_id[7]["text"] == ""


def test_shared_passages_lead_to_the_latest_writer_and_rare_ones_decide(spark):
    # messages made up for the test: every conversation opens with the same long words
    opening = "Please read the terms of this list before you answer"
    texts = {}
    for i in range(0, 3000, 3):
        texts |= {i: f"{opening}\n\nNo. {i}", i + 1: f"> {opening}\n\nRead.", i + 2: f"> {opening}\n>\n> No. {i // 6 * 3}\n\nSeen."}
    rows = spark.createDataFrame([*texts.items()], "message_id long, text string").repartition(8)
    parents = {r["message_id"]: r["parent_id"] for r in quotations.link_quotations(rows).collect()}
    assert parents == {i: (None, i - 1, i // 6 * 3)[i % 3] for i in texts}
