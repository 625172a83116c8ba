"""Main text of web pages: flat text blocks, judged by a small decision tree."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Elements without text for readers, which end at their end tag only.
SILENT = set("script style noscript template title textarea select svg iframe object".split())
NAME = re.compile(r"/?([a-z][^\s/>]*)", re.I)
#: What ends an attribute's value, or the tag.  Quotes count only after an equals sign.
TAG_PART = re.compile(r""">|=\s*(["'])""")
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
HOLDERS = set("article aside body dialog div fieldset figure footer form header main menu nav ol section table ul".split())
#: Blocks that hold text, and those that each start tag ends if it is still open.  Any block ends a paragraph.
TEXTS = set("blockquote caption dd details dl dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary tbody td tfoot th thead tr".split())
ENDED = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}
BESIDES = set("aside dialog footer form header menu nav".split())
#: Words in class, id or role that name parts beside the main text; "no-sidebar" or "has-sidebar" tell of the layout instead.
BESIDES_NAMES = re.compile(
    r"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\bwithout)[_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|cookies?|footer|header|login"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|replies|respond|search"
    r"|share|sharing|sidebar|signup|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Articles with such names are comments or links to other pages, not what the page is about.
MINOR_ARTICLES = re.compile(r"comment|promo|related|sponsored|teaser", re.I)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

FEATURES = ["words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after",
            "in_article", "beside"]


def markup(html: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """The start and end of all markup, with the name of a tag (else empty), whether it closes, and its attributes.

    Reads the page once from start to end.  A quote that never ends counts
    as none; comments, silent elements and tags that never end reach to the
    end of the page.
    """
    last = {c: html.rfind(c) for c in ("\"", "'", ">", "-->")}
    ends: dict[str, int] = {}  # where the last end tag of a silent element stands
    at = html.find("<")
    while at >= 0:
        name = NAME.match(html, at + 1)
        if html.startswith("<!--", at):
            end = html.find("-->", at + 4) + 3 if last["-->"] >= at + 4 else len(html)
            yield at, end, "", False, ""
        elif name or html[at + 1:at + 2] in ("!", "?", "/", ""):
            start = end = name.end() if name else at + 1
            if last[">"] < start:
                yield at, len(html), "", False, ""
                return
            while part := TAG_PART.search(html, end):
                end = part.end()
                if not part[1]:
                    break
                if last[part[1]] >= end:
                    end = html.index(part[1], end) + 1
            else:  # all that is left stands in quotes
                end = html.index(">", start) + 1
            tag, closes = name[1].lower() if name else "", html[at + 1] == "/"
            if tag in SILENT and not closes:
                if tag not in ends:
                    ends[tag] = max((m.start() for m in re.finditer(f"</{tag}", html, re.I)), default=-1)
                stop = re.compile(f"</{tag}[^>]*>?", re.I).search(html, end) if ends[tag] >= end else None
                end = stop.end() if stop else len(html)
                yield at, end, "", False, ""
            else:
                yield at, end, tag, closes, html[start:end - 1]
        else:
            end = at + 1
        at = html.find("<", end)


def text_blocks(html: str) -> list[tuple[str, list[float]]]:
    """The page's text between block-level tags, with the features of each block and its neighbours.

    ``in_article`` is 1 inside an article or main element; ``beside`` is 1
    inside an element whose tag, class, id or role names something beside
    the main text.  A header inside an article counts as part of it.
    Names on body, main and article don't count, nor do those on elements
    around the main element or the longest article.
    """
    blocks, parts, open_, linked, in_link = [], [], [], 0, False
    article, beside = False, ()  # marks of the open elements; a mark is a list, which is empty once it no longer counts
    articles: list[list] = []  # of articles: words, the marks around it, whether it is a minor one
    within: list[list] = []

    def close() -> None:
        nonlocal linked
        words = "".join(parts).split()
        if words:
            blocks.append((" ".join(words), len(words), min(1.0, linked / len(words)), article, beside))
            for a in within:
                a[0] += len(words)
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(unescape(text))
        linked += len(parts[-1].split()) if in_link else 0

    at = 0
    for start, end, name, closes, attributes in markup(html):
        if start > at:
            add(html[at:start])
        at = end
        if not name:
            continue
        if name == "a":
            in_link = not closes
        if name == "br":
            parts.append(" ")
        if name in INLINE:
            continue
        close()
        if name not in HOLDERS and name not in TEXTS:
            continue
        if not closes:
            while open_ and (open_[-1][0] == "p" or open_[-1][0] in ENDED.get(name, ())):
                article, beside, within = open_.pop()[1:]
            open_.append((name, article, beside, within))
            # Site generators make ids of headings and sections from their titles.
            names = ["".join(n[1:]) for n in NAMED.findall(attributes) if n[0].lower() != "id" or name in HOLDERS - {"section"}]
            if name == "main":
                for mark in beside:
                    mark[:] = mark if mark == ["tag"] else []
            elif name == "article":
                articles.append([0, beside, any(map(MINOR_ARTICLES.search, names))])
                within = [*within, articles[-1]]
            elif name == "header" and article:
                pass
            elif name in BESIDES:
                beside = (*beside, ["tag"])
            elif name != "body" and any(map(BESIDES_NAMES.search, names)):
                beside = (*beside, ["name"])
            article = article or name in ("article", "main")
        else:
            # The end tag of a text block that isn't open must not end the elements around it.
            reach = open_ if name in HOLDERS else open_[next((i for i in range(len(open_), 0, -1) if open_[i - 1][0] in HOLDERS), 0):]
            if any(o[0] == name for o in reach):
                while (last := open_.pop())[0] != name:
                    pass
                article, beside, within = last[1:]
        if name in HOLDERS:
            in_link = False
    add(html[at:])
    close()

    for mark in max((a for a in articles if not a[2]), key=lambda a: a[0], default=(0, ()))[1]:
        mark[:] = mark if mark == ["tag"] else []
    blocks = [(*b[:4], any(b[4])) for b in blocks]
    ends = [("", 0, 0.0, False, False)]
    return [(text, [n, links, *before[1:3], *after[1:3], float(inside), float(out)])
            for before, (text, n, links, inside, out), after in zip(ends + blocks, blocks, blocks[1:] + ends)]


def sample_pages(count: int = 60, seed: int = 5) -> Iterator[str]:
    """Made-up pages to learn from: words of the main text are "main", all others "other"."""
    draw = random.Random(seed)
    say = lambda word, low, high: " ".join([word] * draw.randint(low, high))
    link = lambda word, high: f"<a href='#'>{say(word, 1, high)}</a>"
    for number in range(count):
        menu = "".join(f"<li>{link('other', 3)}</li>" for _ in range(draw.randint(3, 12)))
        body = [f"<h1>{say('main', 1, 14)}</h1>"]
        for _ in range(draw.randint(1, 12)):
            body.append(draw.choice([
                f"<p>{say('main', 1, 8)}</p>", f"<p>{say('main', 20, 150)}</p>", f"<p>{say('main', 5, 60)} {link('main', 4)} {say('main', 1, 40)}</p>",
                f"<h2>{say('main', 1, 7)}</h2>", f"<ul><li>{say('main', 1, 12)}</li><li>{link('main', 5)}</li></ul>",
                f"<blockquote>{say('main', 8, 50)}</blockquote>", f"<table><tr><td>{say('main', 1, 3)}</td></tr></table>"]))
        around = [
            f"<div class='ad'>{say('other', 3, 40)}</div>", f"<div id='cookie-notice'>{say('other', 6, 40)} {link('other', 2)}</div>",
            f"<aside><p>{say('other', 5, 60)}</p><ul>{menu}</ul></aside>", f"<div class='comments'><p>{say('other', 2, 90)}</p><p>{say('other', 2, 30)}</p></div>",
            f"<p class='ad'>{say('other', 3, 40)}</p>", f"<form>{say('other', 1, 6)}</form>", f"<div><ul>{menu}</ul></div>", f"<p>{say('other', 1, 6)}</p>"]
        main = "".join(body)
        if draw.random() < 0.4:  # what stands inside an article isn't all of it
            main += draw.choice(around[:6])
        # Without an article element, only long texts and their neighbours tell.
        main = f"<article>{main}</article>" if number % 4 else f"<div><p>{say('main', 30, 120)}</p>{main}<p>{say('main', 30, 120)}</p></div>"
        if number % 3 == 0:  # names that tell of the layout
            main = f"<div class='content has-sidebar'>{main}</div>"
        extra = draw.sample(around, 3)
        yield (f"<body class='{draw.choice(['single no-sidebar', 'page sidebar-right', 'home'])}'><header><p>{say('other', 1, 8)}</p></header><nav><ul>{menu}</ul></nav>{extra[0]}{main}{extra[1]}{extra[2]}"
               f"<footer><p>{say('other', 3, 30)} {link('other', 3)}</p></footer>")


#: A leaf's verdict, or (feature, threshold, tree up to it, tree above it).
Tree = bool | tuple


def train_tree(spark: SparkSession, labelled: list[tuple[list[float], bool]] | None = None, depth: int = 6) -> Tree:
    """Fit the decision tree on a small table of (features, is main text), by default that of the sample pages."""
    if labelled is None:
        labelled = [(f, text.startswith("main")) for page in sample_pages() for text, f in text_blocks(page)]
    table = spark.createDataFrame([(Vectors.dense(f), float(main)) for f, main in labelled], ["features", "label"])
    fitted = DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=4, seed=1).fit(table.coalesce(1))

    def read(lines: list[str]) -> Tree:
        line = lines.pop(0)
        if line.startswith("Predict"):
            return float(line.split()[1]) == 1.0
        feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = read(lines)
        lines.pop(0)  # Else
        return int(feature), float(threshold), low, read(lines)

    return read([line.strip().replace("Predict:", "Predict ") for line in fitted.toDebugString.splitlines()[1:] if line.strip()])


def is_main(tree: Tree, features: list[float]) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if features[feature] <= threshold else high
    return tree


def main_text(html: Column, tree: Tree) -> Column:
    """The page's main text: the blocks that ``tree`` accepts, in page order, joined by one space.

    Character references are decoded and white space within a block becomes
    one space.  Empty for null and for pages without main text.
    """
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([" ".join(t for t, f in text_blocks(p.as_py() or "") if is_main(tree, f)) for p in pages], pa.string())

    return extract(html)
