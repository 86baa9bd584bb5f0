"""The main text of web pages, by a graphical model over the tree of page elements.

Every element is content or not. Its tag, names and text speak for one or the other, and a
potential between parent and child says how likely content stands in content. Messages passed up
and then down the tree (sum-product) give each element's exact chance of being content, so a plain
paragraph is judged by where it stands. All weights are trained on labelled pages.
"""

from __future__ import annotations

import math
import random
import re
from dataclasses import dataclass, field
from html import escape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast.llm.page_tree import Element, Page, read_page
from cohortcast.llm.rows import append_columns

#: Names and tags that mark up each part of a page, as (tag, class) of the part's outermost element.
CONTENT = [
    ("article", ""), ("main", ""), ("div", "content"), ("div", "post-content"), ("div", "entry"), ("section", "story"),
    ("div", "article-body"), ("div", "main text"), ("div", "post"), ("div", "page body"), ("div", ""), ("section", ""),
]
CHROME = {
    "links": [
        ("nav", ""), ("div", "menu"), ("ul", "navigation"), ("div", "nav-bar"), ("div", "breadcrumbs"), ("div", "tags"),
        ("div", "share social"), ("div", "pagination"), ("aside", "related"), ("div", "sidebar"), ("div", "toc"),
    ],
    "text": [
        ("header", ""), ("div", "header"), ("div", "masthead"), ("footer", ""), ("div", "footer"), ("div", "copyright"),
        ("aside", ""), ("div", "sidebar"), ("section", "widget"), ("div", "ad"), ("div", "ads"), ("div", "advert"), ("div", "advertisement"),
        ("div", "sponsored"), ("div", "banner"), ("div", "promo"), ("div", "cookie-notice"), ("div", "notice"), ("div", "alert"),
        ("div", "consent"), ("div", "popup modal"), ("form", ""), ("form", "search"), ("div", "newsletter subscribe"), ("div", "login"),
        ("div", "disclaimer"),
    ],
    "comments": [("div", "comments"), ("section", "comments"), ("ol", "comment-list"), ("div", "replies"), ("div", "discussion"), ("div", "respond")],
}

#: Other elements that articles set their text in; {0} is a paragraph, {1} its first word, {2} the rest.
_FORMS = ["<p>{0}</p>"] * 12 + [
    "<ul><li>{0}</li></ul>", "<ol><li>{1}</li><li>{2}</li></ol>", "<blockquote>{0}</blockquote>", "<h2>{1}</h2><p>{2}</p>",
    "<table><tr><td>{1}</td><td>{2}</td></tr></table>", "<pre>{0}</pre>", "<div>{0}</div>", "<figure><figcaption>{0}</figcaption></figure>",
]

_ARTICLE = re.compile(r"<article[^>]*>(.*)</article>", re.I | re.S)


@dataclass
class TreeModel:
    """Log-potentials: of features for content, and of [parent is content][child is content]."""

    features: dict[str, float] = field(default_factory=dict)
    pairs: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])


def element_features(e: Element) -> list[str]:
    out = ["tag " + e.tag, *("name " + n for n in e.names)]
    if e.chars:
        out.append(f"chars {min(8, e.chars.bit_length() // 2)}")
        out.append(f"links {4 * e.linked // e.chars}")
    return out


def marginals(page: Page, features: list[list[str]], model: TreeModel) -> tuple[list[float], list[list[float]]]:
    """Each element's chance of being content, and the expected number of each kind of pair."""
    psi = [[math.exp(v) for v in row] for row in model.pairs]
    n, elements = len(page.elements), page.elements
    yes, no, up = [1.0] * n, [1.0] * n, [(1.0, 1.0)] * n
    for i in range(n - 1, 0, -1):
        own = sum(model.features.get(f, 0.0) for f in features[i])
        y, x = yes[i] * math.exp(max(-30.0, min(30.0, own))), no[i]
        total = y + x
        yes[i], no[i] = y, x = y / total, x / total
        up[i] = (psi[0][0] * x + psi[0][1] * y, psi[1][0] * x + psi[1][1] * y)
        above = elements[i].parent
        y, x = yes[above] * up[i][1], no[above] * up[i][0]
        yes[above], no[above] = y / (y + x), x / (y + x)
    chance, expected = [0.0] * n, [[0.0, 0.0], [0.0, 0.0]]
    for i in range(1, n):
        above = chance[elements[i].parent]
        outside = ((1 - above) / up[i][0], above / up[i][1])
        joint = [[outside[a] * psi[a][b] * (no[i], yes[i])[b] for b in (0, 1)] for a in (0, 1)]
        total = sum(map(sum, joint))
        chance[i] = (joint[0][1] + joint[1][1]) / total
        for a in (0, 1):
            for b in (0, 1):
                expected[a][b] += joint[a][b] / total
    return chance, expected


def fit(pages: list[tuple[Page, list[bool]]], rounds: int = 12, rate: float = 0.2) -> TreeModel:
    """Climb the likelihood of the labels, page by page; ``pages`` have a label per element."""
    model = TreeModel()
    prepared = [(page, labels, [element_features(e) for e in page.elements]) for page, labels in pages]
    for turn in range(rounds):
        step = rate / (1 + turn / 4)
        for page, labels, features in prepared:
            chance, expected = marginals(page, features, model)
            for i in range(1, len(labels)):
                miss = step * (labels[i] - chance[i])
                if abs(miss) > 1e-4:
                    for f in features[i]:
                        model.features[f] = model.features.get(f, 0.0) + miss
                expected[labels[page.elements[i].parent]][labels[i]] -= 1
            for a in (0, 1):
                for b in (0, 1):
                    model.pairs[a][b] -= step / 4 * expected[a][b]
    return model


def labelled_layouts(source: str, draw: random.Random) -> tuple[Page, list[bool]] | None:
    """A page that marks its article, set anew in a drawn layout, with a label for each element.

    The article and the texts around it are the page's own; only the elements that hold them
    change, so the model learns from structure and names, not from one site's template.
    """
    article = _ARTICLE.search(source)
    if not article:
        return None
    texts = [t for _, t in read_page(source).blocks if len(t) > 20] or ["-"]

    def part(kind: str) -> str:
        tag, name = draw.choice(CHROME[kind])
        text = lambda: escape(draw.choice(texts)[: draw.choice([30, 120, 600])])
        if kind == "links":
            inner = "".join(f"<li><a href='/'>{text()[: draw.randint(2, 30)]}</a></li>" for _ in range(draw.randint(2, 8)))
            inner = inner if tag == "ul" else f"<ul>{inner}</ul>"
        elif kind == "comments":
            inner = "".join(f"<div class='comment'><p>{text()}</p></div>" for _ in range(draw.randint(1, 4)))
        else:
            inner = draw.choice(["{}", "<p>{}</p>", "<h3>{0}</h3><p>{0}</p>"]).format(text())
        return f"<{tag} class='{name} chromepart'>{inner}</{tag}>"

    def parts(most: int, *kinds: str) -> str:
        return "".join(part(draw.choice(kinds)) for _ in range(draw.randint(0, most)))

    tag, name = draw.choice(CONTENT)
    inner = re.sub("<p>([^<]+)</p>", lambda m: draw.choice(_FORMS).format(m[1], *m[1].partition(" ")[::2]), article[1])
    if draw.random() < 0.4:
        at = [m.end() for m in re.finditer("</p>", inner)] or [len(inner)]
        cut = draw.choice(at)
        inner = inner[:cut] + parts(2, "text", "links") + inner[cut:]
    body = f"{parts(3, 'links', 'text')}<{tag} class='{name} contentpart'>{inner}{parts(1, 'comments', 'links')}</{tag}>{parts(3, 'links', 'text', 'comments')}"
    wrapped = draw.choice(["{}", "<div class='wrapper'>{}</div>", "<div id='page'><div class='container'>{}</div></div>"]).format(body)
    page = read_page(f"<html><body>{wrapped}</body></html>")
    labels = [False]
    for e in page.elements[1:]:
        labels.append("contentpart" in e.names or labels[e.parent] and "chromepart" not in e.names)
        e.names = [n for n in e.names if n not in ("contentpart", "chromepart")]
    return page, labels


def labelled_as_is(source: str) -> tuple[Page, list[bool]]:
    """A page with the elements in its own ``article`` labelled as content."""
    page = read_page(source)
    labels = [False]
    for e in page.elements[1:]:
        labels.append(e.tag == "article" or labels[e.parent])
    return page, labels


def as_article(source: str) -> str:
    """A page that marks no article, as one that marks all of its longer texts as one."""
    texts = [text for _, text in read_page(source).blocks if len(text) > 60]
    return f"<article>{''.join(f'<p>{escape(t)}</p>' for t in texts)}</article>" if texts else ""


def training_pages(sources: list[str], layouts: int) -> list[tuple[Page, list[bool]]]:
    draw = random.Random(0)
    found = [labelled_as_is(s) for s in sources] + [labelled_layouts(s, draw) for s in sources for _ in range(layouts)]
    found = [f for f in found if f]
    draw.shuffle(found)
    return found


def train(pages: DataFrame, html_col: str = "html", id_col: str = "page_id", max_pages: int = 400, layouts: int = 3) -> TreeModel:
    """Fit to at most ``max_pages`` pages whose article is marked, drawn by a hash of their ids,
    each as it is and in ``layouts`` other layouts.

    The hash that ends the draw is found first: sorting whole pages would send the driver up to
    ``max_pages`` of them from every task. Where no page marks its article, drawn pages lend their
    texts to the layouts, which then are all the model learns from.
    """
    place = F.xxhash64(id_col)
    marked = pages.where(F.col(html_col).rlike("(?is)<article.*</article>"))
    is_marked = not marked.isEmpty()
    marked = marked if is_marked else pages.where(F.col(html_col).isNotNull())
    last = marked.select(place.alias("place")).orderBy("place").limit(max_pages).agg(F.max("place")).first()[0]
    drawn = marked.where(place <= F.lit(last).cast("long")).orderBy(place, html_col).select(html_col).limit(max_pages).collect()
    if is_marked:
        return fit(training_pages([row[0] for row in drawn], layouts))
    return fit(training_pages([s for s in (as_article(row[0]) for row in drawn) if s] or ["<article><p>-</p></article>"] * 20, layouts))


def extract(source: str, model: TreeModel) -> str:
    page = read_page(source)
    chance, _ = marginals(page, [element_features(e) for e in page.elements], model)
    return "\n".join(text for element, text in page.blocks if chance[element] >= 0.5)


def extract_main_text(pages: DataFrame, model: TreeModel, html_col: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text, and ``n_chars``, its length.

    Blocks stand on lines of their own; inside them white space is one space and character
    references are decoded. Pages that are null, empty or without content give an empty text.
    """
    fields = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])

    def start():
        def step(sources):
            texts = [extract((s or b"").decode("utf-8", "replace"), model) for s in sources]
            return texts, [len(t) for t in texts]

        return step

    return append_columns(pages, html_col, fields, start, keep)
