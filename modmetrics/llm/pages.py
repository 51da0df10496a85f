"""Main text of web pages, by boosted trees over the nodes of the page.

A page is parsed into a tree of elements.  Each block element is described by
its tag, the words of its class, id and role, its depth, its place among its
siblings and the text, links and paragraphs of its subtree.  Gradient-boosted
trees turn that into the log-odds that the block belongs to the article.  The
decisions of a page are taken together, from the leaves up: a subtree is either
dropped whole or its root is kept and its children decide, whichever explains
the scores better, so no block is kept inside a dropped one.

The trees are fitted on a bounded sample of the pages themselves.  Their labels
come from blocks whose tag or class names its purpose; to learn also from form
and not from names alone, sample pages are shown again under other usual names
and without any.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that hold no text of a page between their tags.
UNSEEN = frozenset("noscript template svg object select canvas".split())
#: The same for elements in which no tag counts but their own end.
RAW_ENDS = {t: re.compile(rf"</{t}\s*>", re.IGNORECASE) for t in "script style title textarea iframe".split()}
#: Without their end, these take up the rest of the page.
CODE = frozenset(("script", "style"))
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(RAW_ENDS) + r")(?=[\s/>])[^>]*>"
    r"|<(/?)([a-z][a-z0-9:._-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr "
    "math semantics maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot "
    "mrow ms mspace msqrt mstyle msub msubsup msup mtable mtext munder munderover".split()
)
#: Parts of a formula that are set apart from what is before them.
APART = frozenset("mtr mlabeledtr mtd annotation annotation-xml".split())
#: Elements that end an open one of the same group when they begin.
CLOSES = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)

#: Names by which a block says that it is part of the article, or that it is not.
ARTICLE_NAMES = "article main content post entry story body text"
OTHER_NAMES = (
    "nav menu breadcrumb header masthead footer aside sidebar widget related ad ads advert advertisement sponsored promo "
    "banner notice cookie consent popup modal alert newsletter subscribe signup form search login comment comments "
    "reply respond share social toolbar pagination copyright disclaimer"
)
#: Words that say where a block stands, not what it is.
PLACES = frozenset("site page top bottom left right inner outer wrapper wrap container box block area bar section list item panel".split())
OTHER_TAGS = "nav footer aside form button dialog menu"
KNOWN = {w: i for i, w in enumerate(f"{ARTICLE_NAMES} {OTHER_NAMES}".split())}
FIRST_OTHER = len(ARTICLE_NAMES.split())
OTHER_TAG_SET = frozenset(OTHER_TAGS.split())
TAGS = {t: i for i, t in enumerate("article main section div p h1 h2 h3 ul ol li table blockquote pre header body".split())}
TAGS |= {t: len(TAGS) + i for i, t in enumerate(OTHER_TAGS.split())}


@dataclass(slots=True)
class Block:
    """A block element; ``parts`` holds its own text and, in their order, its child blocks."""

    tag: str
    names: list[str]
    depth: int
    parts: list = field(default_factory=list)
    link_chars: int = 0

    @property
    def children(self) -> list[Block]:
        return [p for p in self.parts if isinstance(p, Block)]


def name_words(attributes: str) -> list[str]:
    """The known words of a block's names; a name with any other word in it, as form-factor, says nothing."""
    found: list[str] = []
    for m in NAMES.finditer(attributes):
        for name in (m[1] or m[2] or m[3] or "").split():
            words = [w.lower() for w in WORDS.findall(name)]
            if all(w in KNOWN or w in PLACES for w in words):
                found += [w for w in words if w in KNOWN]
    return found


def markup(html: str) -> list[tuple[int, int, re.Match | None]]:
    """Start and end of all markup in turn, and its match if it is a tag that counts.

    An unseen element is one piece from its start tag to its own end tag.  If
    that is missing, only the start tag is left out, not the text after it.
    """
    found: list[tuple[int, int, re.Match | None]] = []
    opened: dict[str, list[int]] = {tag: [] for tag in UNSEEN}
    endless: set[str] = set()
    at = 0
    while m := MARKUP.search(html, at):
        at = m.end()
        if m[1] and not m[0].endswith("/>"):
            raw = m[1].lower()
            end = None if raw in endless else RAW_ENDS[raw].search(html, at)
            if end:
                at = end.end()
            elif raw in CODE:
                at = len(html)
            else:
                endless.add(raw)
        tag = m[3].lower() if m[3] else None
        start = m.start()
        if tag in UNSEEN:
            if not m[2]:
                if not m[4].endswith("/"):
                    opened[tag].append(len(found))
            elif opened[tag]:
                first = opened[tag].pop()
                start = found[first][0]
                del found[first:]
                for places in opened.values():
                    while places and places[-1] >= first:
                        places.pop()
        found.append((start, at, m if tag and tag not in UNSEEN else None))
    return found


def parse(html: str) -> Block:
    """The tree of block elements.  Unclosed and stray tags are tolerated."""
    root = Block("body", [], 0)
    stack, links, at = [root], 0, 0

    def add(text: str) -> None:
        if text:
            text = unescape(text) if "&" in text else text
            parts = stack[-1].parts
            if parts and isinstance(parts[-1], str):
                parts[-1] += text
            else:
                parts.append(text)
            if links:
                stack[-1].link_chars += len(text)

    for start, end, m in markup(html):
        add(html[at:start])
        at = end
        if m is None:
            continue
        tag = m[3].lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if m[2] else 1
            continue
        if tag in VOID or tag in APART:
            add("\n")
            continue
        if tag in ("html", "head", "body"):
            if not m[2] and tag == "body":
                root.names += name_words(m[4])
            continue
        if m[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        ended = CLOSES.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        if stack[-1].tag in ended and len(stack) > 1:
            stack.pop()
        names = name_words(m[4]) if m[4] else []
        if tag == "header" and not any(map(says_article, stack)):
            names.append("header")  # the site's, not the article's
        block = Block(tag, names, len(stack))
        stack[-1].parts.append(block)
        if not m[4].endswith("/"):
            stack.append(block)
        links = 0
    add(html[at:])
    return root


def in_order(root: Block) -> tuple[list[Block], list[int]]:
    """All blocks, parents first, and the number of each one's parent."""
    blocks, parents = [root], [-1]
    for i, block in enumerate(blocks):
        for part in block.parts:
            if isinstance(part, Block):
                blocks.append(part)
                parents.append(i)
    return blocks, parents


def by_depth(blocks: list[Block]) -> list[np.ndarray]:
    """Numbers of the blocks of each depth, from the roots down."""
    depth = np.array([b.depth for b in blocks])
    return [np.flatnonzero(depth == d) for d in range(int(depth.max(initial=-1)) + 1)]


def features(blocks: list[Block], parents: list[int]) -> np.ndarray:
    """One row for each block of one or several pages; the parent of a page's root is -1."""
    n = len(blocks)
    levels = by_depth(blocks)
    parent = np.array(parents)
    up = np.maximum(parent, 0)
    own, stops = np.zeros(n), np.zeros(n)
    before, count = [0] * n, [0] * (n + 1)
    names = np.zeros((n, len(KNOWN)), bool)
    tags = np.zeros((n, len(TAGS)), bool)
    for i, b in enumerate(blocks):
        for part in b.parts:
            if isinstance(part, str) and not part.isspace():
                own[i] += len(part)
                stops[i] += part.count(".")
        before[i] = count[parents[i]]
        count[parents[i]] += 1
        if b.tag in TAGS:
            tags[i, TAGS[b.tag]] = True
        for w in b.names:
            names[i, KNOWN[w]] = True
    sums = np.stack([own, [b.link_chars for b in blocks], stops, [b.tag == "p" for b in blocks], np.ones(n)], axis=1)
    root = np.arange(n)
    around = np.zeros_like(names)
    # What the nearest block that says so calls itself: article (1), other (-1) or nothing (0).
    purpose = np.array([-1 if says_other(b) else int(says_article(b)) for b in blocks])
    for level in reversed(levels[1:]):
        np.add.at(sums, parent[level], sums[level])
    for level in levels[1:]:
        root[level] = root[parent[level]]
        # What an ancestor says of itself holds for what is in it.
        around[level] = around[parent[level]] | names[parent[level]]
        purpose[level] = np.where(purpose[level] == 0, purpose[parent[level]], purpose[level])
    counts = np.array(count[:n], float)
    place = np.array(before, float)
    place[parent < 0] = 0
    text, above = np.maximum(sums[:, 0], 1), np.maximum(sums[up, 0], 1)
    numbers = [
        np.log1p(sums[:, 0]),
        np.log1p(own),
        sums[:, 1] / text,
        100 * sums[:, 2] / text,
        sums[:, 3],
        sums[:, 0] / sums[:, 4],
        np.array([b.depth for b in blocks], float),
        place,
        np.where(parent < 0, 0, counts[up] - place),
        counts,
        sums[:, 0] / above,
        sums[:, 0] / np.maximum(sums[root, 0], 1),
        sums[up, 1] / above,
        purpose,
    ]
    return np.concatenate([np.stack(numbers, axis=1), tags, names, around], axis=1).astype(np.float32)


@dataclass
class BoostedTrees:
    """Complete trees of one depth: per tree the columns and limits of its inner nodes, and its leaves."""

    columns: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for columns, limits, leaves in zip(self.columns, self.limits, self.leaves, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while node[0] < len(columns) if len(node) else False:
                node = 2 * node + 1 + (x[rows, columns[node]] > limits[node])
            total += leaves[node - len(columns)]
        return total


def boost(x: np.ndarray, y: np.ndarray, trees: int = 20, depth: int = 4, rate: float = 0.4, bins: int = 8) -> BoostedTrees:
    """Trees fitted one after the other to the logistic loss, with splits at quantiles."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in x.T]
    cuts = [np.unique([*c, 0.5]) if set(np.unique(column)) <= {0, 1} else c for c, column in zip(cuts, x.T, strict=True)]
    candidates = [(j, float(c)) for j, column_cuts in enumerate(cuts) for c in column_cuts if (x[:, j] > c).any()]
    above = np.stack([x[:, j] > c for j, c in candidates], axis=1).astype(np.float32)
    inner, score = 2**depth - 1, np.zeros(len(y))
    columns, limits, leaves = (np.zeros((trees, n), kind) for n, kind in ((inner, np.int64), (inner, float), (inner + 1, float)))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, weight = (y - p).astype(np.float32), (p * (1 - p)).astype(np.float32)
        node = np.zeros(len(y), dtype=np.int64)
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            g, h = slope[rows], weight[rows]
            side = above[rows]
            right_g, right_h = g @ side, h @ side
            gain = right_g**2 / (right_h + 1) + (g.sum() - right_g) ** 2 / (h.sum() - right_h + 1)
            best = int(gain.argmax())
            columns[t, i], limits[t, i] = candidates[best]
            node[rows] = 2 * i + 1 + side[:, best].astype(np.int64)
        leaf = node - inner
        g, h = (np.bincount(leaf, v, minlength=inner + 1) for v in (slope, weight))
        leaves[t] = rate * g / (h + 1)
        score += leaves[t][leaf]
    return BoostedTrees(columns, limits, leaves)


def says_other(block: Block) -> bool:
    return block.tag in OTHER_TAG_SET or any(KNOWN[w] >= FIRST_OTHER for w in block.names)


def says_article(block: Block) -> bool:
    return block.tag in ("article", "main") or (bool(block.names) and not says_other(block))


def labels(blocks: list[Block], parents: list[int]) -> np.ndarray:
    """Whether each block is article text, as far as the page's own names tell."""
    named = [says_article(b) for b in blocks]
    inside, other = [False] * len(blocks), [False] * len(blocks)
    around = [False] * len(blocks)
    for i in range(len(blocks) - 1, -1, -1):
        around[i] = around[i] or named[i]
        if i:
            around[parents[i]] = around[parents[i]] or around[i]
    for i, b in enumerate(blocks):
        up = parents[i]
        inside[i] = named[i] or (up >= 0 and inside[up])
        other[i] = says_other(b) or (up >= 0 and other[up])
    wanted = [(i or a or not any(named)) and not o for i, a, o in zip(inside, around, other, strict=True)]
    return np.array(wanted, float)


def renamed(blocks: list[Block], parents: list[int], rng: random.Random, plain: bool) -> None:
    """Give the blocks other usual names (or, if ``plain``, none) without changing what they are."""
    for i, b in enumerate(blocks):
        up = blocks[parents[i]] if i else None
        if b.tag in ("article", "main"):
            b.tag, b.names = "div", [] if plain else [rng.choice(ARTICLE_NAMES.split())]
        elif says_other(b) and not (up and says_other(up)):
            tag = "div" if plain or rng.random() < 0.6 else rng.choice(OTHER_TAGS.split())
            b.tag, b.names = tag, [] if plain else [rng.choice(OTHER_NAMES.split())]


def practice_page(rng: random.Random) -> str:
    """A made-up page: an article with other blocks around and inside it, under usual names."""

    def prose(words: int) -> str:
        return " ".join(rng.choice(("the", "of", "a", "plan", "river", "and", "stone.", "light,")) for _ in range(words))

    def other() -> str:
        tag = rng.choice(OTHER_TAGS.split()) if rng.random() < 0.4 else rng.choice(("div", "section", "ul"))
        name = "" if tag in OTHER_TAGS.split() else f" class={rng.choice(OTHER_NAMES.split())}"
        inner = "".join(
            rng.choice((f"<p>{prose(rng.randint(1, 60))}</p>", f"<a href=/x>{prose(2)}</a>", f"<li>{prose(3)}", f"<h2>{prose(2)}</h2>"))
            for _ in range(rng.randint(1, 6))
        )
        return f"<{tag}{name}>{inner}</{tag}>"

    def text() -> str:
        words = rng.choice((2, 8, 40, 120))
        return rng.choice(("<p>{}</p>", "<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</ul>", "<blockquote><p>{}</p></blockquote>")).format(prose(words))

    tag = rng.choice(("article", "main", f"div class={rng.choice(ARTICLE_NAMES.split())}"))
    inside = "".join(other() if rng.random() < 0.25 else text() for _ in range(rng.randint(2, 12)))
    around = ["".join(other() for _ in range(rng.randint(0, 3))) for _ in range(2)]
    title = f"<h1>{prose(4)}</h1>"
    if rng.random() < 0.3:
        title = f"<header>{title}<p>{prose(6)}</p></header>"
    if rng.random() < 0.3:
        around[0] = f"<header><h2>{prose(2)}</h2><p>{prose(5)}</p></header>{around[0]}"
    return f"{around[0]}<{tag}>{title}{inside}</{tag.split()[0]}>{around[1]}"


def fit_pages(pages: list[str], practice: int = 300, seed: int = 7) -> BoostedTrees:
    """Trees for the blocks of the given pages, each under several sets of names, and of practice pages."""
    rng = random.Random(seed)
    xs, ys = [], []
    for number, html in enumerate([*pages, *(practice_page(rng) for _ in range(practice))]):
        blocks, parents = in_order(parse(html))
        truth = labels(blocks, parents)
        for version in range(3 if number < len(pages) else 1):
            if version:
                blocks, parents = in_order(parse(html))
                renamed(blocks, parents, rng, plain=version == 2)
            xs.append(features(blocks, parents))
            ys.append(truth)
    return boost(np.concatenate(xs), np.concatenate(ys))


def kept_blocks(values: list[float], parents: list[int]) -> list[bool]:
    """The joint choice with the best total value in which no kept block lies in a dropped one.

    A page's root is always kept; its children decide.
    """
    dropped, best = [-v for v in values], list(values)
    for i in range(len(parents) - 1, -1, -1):
        if parents[i] >= 0:
            dropped[parents[i]] += dropped[i]
            best[parents[i]] += max(best[i], dropped[i])
    keep = [True] * len(parents)
    for i, up in enumerate(parents):
        keep[i] = up < 0 or (keep[up] and best[i] > dropped[i])
    return keep


def block_texts(block: Block, keep: dict[int, bool]) -> Iterator[str]:
    """Texts of the kept blocks in page order, white space turned into single spaces."""
    pending = [iter([block])]
    while pending:
        part = next(pending[-1], None)
        if part is None:
            pending.pop()
        elif isinstance(part, str):
            text = " ".join(part.split())
            if text:
                yield text
        elif keep[id(part)]:
            pending.append(iter(part.parts))


def main_texts(pages: list[str], trees: BoostedTrees) -> list[str]:
    blocks: list[Block] = []
    parents: list[int] = []
    roots = []
    for html in pages:
        found, above = in_order(parse(html))
        roots.append(len(blocks))
        parents += [p + len(blocks) if p >= 0 else -1 for p in above]
        blocks += found
    if not blocks:
        return []
    scores = trees.log_odds(features(blocks, parents))
    # A block counts by its own text; the page itself is neither article nor other.
    weights = np.array([1 + sum(len(p) for p in b.parts if isinstance(p, str)) ** 0.5 for b in blocks])
    weights[roots] = 0
    keep = dict(zip(map(id, blocks), kept_blocks((scores * weights).tolist(), parents), strict=True))
    return [" ".join(block_texts(blocks[root], keep)) for root in roots]


def learn_pages(pages: DataFrame, sample: int = 40, id_col: str = "page_id", html_col: str = "html") -> BoostedTrees:
    """Trees fitted on ``sample`` pages at most, picked by a hash of their id."""
    rows = pages.where(F.col(html_col).isNotNull()).orderBy(F.xxhash64(id_col), id_col).select(html_col).limit(sample)
    return fit_pages([r[0] for r in rows.collect()])


def extract_main_text(
    pages: DataFrame, trees: BoostedTrees | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """The article of every page: ``page_id, url, text, n_chars``, a row for each input row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and comments are left out, as is what stands in for drawings, frames and
    embedded objects.  Formulas keep their text.  Character references are decoded; white space
    inside a block becomes one space, and blocks are joined by one.  The whole
    page is read and nothing is cut.  A null or empty page gives an empty text.
    Only the three named columns are read, so other names cannot clash.
    """
    trees = trees or learn_pages(pages, id_col=id_col, html_col=html_col)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts = main_texts([h.as_py() or "" for h in part.column(2)], trees)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string())], ["id", "url", "text"]
                )

    schema = rows.drop("html").schema.add("text", "string")
    return rows.mapInArrow(extract, schema).select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars")
    )
