"""Main text of web pages by a tree-structured graphical model.

The blocks and containers of a page form a tree. Each node is content or not: features of
its own (a telling tag, words of its class and id, links) speak for one or the other, and a
potential on each edge ties a node to its parent. A plain paragraph has no features, so it
follows its container and any number of them cannot outvote it. Plain containers have none
that the model knows either, and are passed over: what they hold hangs on the next one above. Messages passed once up and once
down the tree give every node's exact marginal; blocks above one half are the main text.

Weights and edge potentials are learned from labelled pages, which ``labelled_pages`` writes
from the containers that pages usually have. Learning uses the same messages.

Defined results: a null, empty or text-free page has an empty text. Character references are
decoded, white space in a block becomes one space, and blocks are joined by a blank line.
Tags that are cut off at the end of a page are dropped. Repeated rows get equal results;
other columns are ignored.
"""

import html
import re
from collections import Counter, defaultdict
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# A quote only opens a string behind an equals sign; a stray one is part of a name.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile("[a-z]+")
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_FORMULA = frozenset("math mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
_HIDDEN = frozenset("script style noscript template title textarea select iframe svg annotation annotation-xml object".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CLOSED_BY = {"p": None, "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th", "option": "option"}
_OUTER = frozenset(("root", "html", "body"))
_TELLING = frozenset("article main nav header footer aside form h1 button dialog menu address".split())
_IN_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


class Page(NamedTuple):
    parents: list[int]  # each node's parent, which comes before it; -1 for the root
    features: list[list[str]]
    blocks: list[tuple[int, str]]  # node and text, in page order


def parse(source: str) -> Page:
    """The tree of a page's blocks and containers."""
    parents, tags, names, blocks = [-1], ["root"], [[]], []
    linked, length = [0], [0]
    stack, text, state = [0], [], {"link": 0}
    still_open = Counter()

    def flush():
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            blocks.append((stack[-1], joined))
            length[stack[-1]] += len(joined)

    def close(wanted, barrier=()):
        if not any(still_open[tag] for tag in wanted):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if tags[stack[depth]] in wanted:
                flush()
                still_open.subtract(tags[node] for node in stack[depth:])
                del stack[depth:]
                return
            if tags[stack[depth]] in barrier:
                return

    def add(piece):
        text.append(piece)
        if state["link"]:
            linked[stack[-1]] += len(piece)

    at, size = 0, len(source)
    while at < size:
        match = _MARKUP.search(source, at)
        if not match:
            add(source[at:])
            break
        add(source[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag or not match[0].endswith(">"):
            continue
        if tag in _HIDDEN:
            if not match[1] and not match[3].endswith("/"):
                end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(source, at)
                at = end.end() if end else size
        elif tag in _INLINE or tag in _FORMULA:
            text.append(" " if tag == "br" else "")
            if tag == "a":
                state["link"] = not match[1]
        elif match[1]:
            close({tag})
        else:
            if tag in _IN_P:
                close({"p"}, ("td", "th", "li", "div", "article", "section"))
            if _CLOSED_BY.get(tag):
                close(set(_CLOSED_BY[tag].split()), ("ul", "ol", "dl", "table"))
            flush()
            if tag not in _EMPTY:
                stack.append(len(parents))
                parents.append(stack[-2])
                tags.append(tag)
                still_open[tag] += 1
                names.append(sorted({word for found in _NAMES.findall(match[3]) for word in _WORD.findall("".join(found).lower())}))
                linked.append(0)
                length.append(0)
    flush()
    features = [["outermost"] if tag in _OUTER else [] for tag in tags]
    for node, (tag, words) in enumerate(zip(tags, names)):
        if tag in _TELLING:
            features[node].append(f"tag {tag}")
        elif tag not in _OUTER and not words and tags[parents[node]] in _OUTER:
            features[node].append("in the open")
        features[node] += [f"named {word}" for word in words] + ["links"] * (2 * linked[node] > length[node])
    return Page(parents, features, blocks)


class Model(NamedTuple):
    weights: dict[str, float]
    edges: np.ndarray  # by the parent's and the child's label


def _beliefs(page: Page, model: Model) -> tuple[list[float], np.ndarray]:
    """Each node's probability of content, and the expected number of edges by labels."""
    (a, b), (c, d) = np.exp(model.edges).tolist()
    count = len(page.parents)
    own = [np.exp(min(30.0, max(-30.0, sum(model.weights.get(name, 0.0) for name in names)))) for names in page.features]
    zeros, ones, sent = [1.0] * count, [float(x) for x in own], [(1.0, 1.0)] * count
    for node in range(count - 1, 0, -1):
        no, yes = zeros[node], ones[node]
        up = a * no + b * yes, c * no + d * yes
        total = up[0] + up[1]
        sent[node] = up[0] / total, up[1] / total
        parent = page.parents[node]
        zeros[parent] *= sent[node][0]
        ones[parent] *= sent[node][1]
        total = zeros[parent] + ones[parent]
        zeros[parent] /= total
        ones[parent] /= total
    chances, expected = [ones[0] / (zeros[0] + ones[0])] * count, np.zeros((2, 2))
    for node in range(1, count):
        above = chances[page.parents[node]]
        no, yes = (1 - above) / max(sent[node][0], 1e-300), above / max(sent[node][1], 1e-300)
        joint = no * a * zeros[node], no * b * ones[node], yes * c * zeros[node], yes * d * ones[node]
        total = sum(joint)
        chances[node] = (joint[1] + joint[3]) / total
        expected += np.array(joint).reshape(2, 2) / total
    return chances, expected


def labelled_pages(count: int = 160, seed: int = 11) -> list[tuple[Page, list[int]]]:
    """Made-up pages and each node's label. Content containers hold paragraphs; menus, adverts,
    comments and the like stand around or inside them."""
    draw = np.random.default_rng(seed)
    good = ["article", "main", *(f'div class="{x}"' for x in ("article body", "post content", "entry", "story text", "page content", "main"))]
    bad = ["nav", "header", "footer", "aside", "form", 'ul class="menu"', 'section class="comments"', 'div id="comments"', 'section id="related"']
    bad += [f'div class="{x}"' for x in "ad ads advert sponsored banner sidebar menu navigation cookie consent notice newsletter subscribe comment share social related promo breadcrumb login search popup footer header widget meta byline tags pagination".split()]
    words = lambda n: " ".join("x" * int(k) for k in draw.integers(2, 9, int(n)))

    def inside(mark, links):
        tags = draw.choice(["p", "p", "h2", "li", "div", "span", "blockquote"], 1 + int(draw.choice([draw.integers(5), draw.integers(80)], p=[0.85, 0.15])))
        body = "".join(f"<{t} data-{mark}>" + (f"<a>{words(2)}</a>" if links else words(draw.integers(2, 60))) + f"</{t}>" for t in tags)
        return body if draw.random() < 0.8 else words(draw.integers(3, 30))

    def box(tag, mark, extra=""):
        return f"<{tag} data-{mark}>{inside(mark, mark == 'no' and draw.random() < 0.5)}{extra}</{tag.split()[0]}>"

    out = []
    for _ in range(count):
        around = [box(str(x), "no") for x in draw.choice(bad, 4)]
        nested = box(str(draw.choice(bad)), "no") if draw.random() < 0.5 else ""
        plain = draw.random() < 0.25
        main = "".join(f"<p data-yes>{words(draw.integers(8, 60))}</p>" for _ in range(draw.integers(1, 9))) if plain else box(str(draw.choice(good)), "yes", "<h1 data-yes>" + words(6) + "</h1>" + nested)
        source = f"<html data-no><body data-no>{around[0]}{around[1]}{main}{around[2]}{around[3]}</body></html>"
        marks = re.findall(r"<(?!/)(?!a>)(?!span)[^>]*data-(yes|no)>", source)
        out.append((parse(re.sub(" data-(yes|no)", "", source)), [0, *(int(mark == "yes") for mark in marks)]))
    return out


@lru_cache(maxsize=1)
def train(rounds: int = 30) -> Model:
    """Weights and edge potentials of maximum likelihood on the labelled pages."""
    pages = labelled_pages()
    weights, edges = defaultdict(float), np.log(np.full((2, 2), 0.5))
    past, past_edges = defaultdict(lambda: 1e-6), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        slope, edge_slope = defaultdict(float), np.zeros((2, 2))
        model = Model(weights, edges)
        for page, labels in pages:
            chances, expected = _beliefs(page, model)
            for names, chance, label in zip(page.features, chances, labels):
                for name in names:
                    slope[name] += (chance - label) / len(pages)
            np.add.at(expected, ([labels[p] for p in page.parents[1:]], labels[1:]), -1)
            edge_slope += expected / len(pages)
        for name, value in slope.items():
            value += 0.001 * weights[name]
            past[name] += value**2
            weights[name] -= 0.5 * value / past[name] ** 0.5
        past_edges += edge_slope**2
        edges = edges - 0.3 * edge_slope / np.sqrt(past_edges)
        edges -= np.log(np.exp(edges).sum(axis=1, keepdims=True))
    return Model(dict(weights), edges)


def _without_plain_containers(page: Page, model: Model) -> Page:
    """Each node tied to the nearest one above with a feature that the model knows."""
    parents = page.parents.copy()
    for node in range(1, len(parents)):
        above = parents[node]
        if above and model.weights.keys().isdisjoint(page.features[above]):
            parents[node] = parents[above]
    return page._replace(parents=parents)


def main_text(source: str | None, model: Model) -> str:
    page = parse(source or "")
    if not page.blocks:
        return ""
    chances, _ = _beliefs(_without_plain_containers(page, model), model)
    return "\n\n".join(text for node, text in page.blocks if chances[node] > 0.5)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page."""
    model = train()

    def rows(batches):
        for batch in batches:
            texts = pa.array([main_text(source.as_py(), model) for source in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(rows, "page_id long, url string, text string")
