"""Extract the main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
                   "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search "
                   "section summary table tbody td tfoot th thead title tr ul".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that leave the head open; any other ends it.
IN_HEAD = frozenset("base head html link meta noscript script style template title".split())
#: Elements that never hold an article's text.
CHROME = frozenset("aside audio button canvas dialog footer head iframe menu nav noscript object script search "
                   "select style svg template textarea video".split())
#: Words in a class, id or role that mark page furniture and adverts; a widget only where a name begins so.
FURNITURE = re.compile(
    r"(?:^|[^a-z])(?:ad|ads|advert\w*|banner|breadcrumbs?|complementary|consent|contentinfo|cookies?|"
    r"footer|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|recommended|related|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar)(?:$|[^a-z])|(?<!\S)widget(?:$|[^a-z])", re.I)
#: Words that mark reader comments, which may be longer than the article.
COMMENTS = re.compile(r"(?:^|[^a-z])(?:comments?|discussion|disqus|repl(?:y|ies)|respond|responses)(?:$|[^a-z])", re.I)
#: Names that tell of the layout around an element, such as ``no-sidebar``.
LAYOUT = re.compile(r"(?<!\S)(?:has|hide|no|with|without)[-_]\S+", re.I)
#: Parts of a layout table, which hold things that needn't belong together.
CELLS = frozenset("td th tr".split())
#: An element of the key ends an open element of the value, up to the nearest of the third list.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}


class _Page(HTMLParser):
    """A page as flat lists: each element's parent comes before it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.furniture = ["html"], [0], [False]
        self.doubtful: list[int] = []  # elements that are furniture unless they hold most of the text
        self.open = [0]
        self.n_open = Counter(["html"])  # open elements by tag, so that deep pages aren't searched in vain
        self.kinds = [""]  # tag and class of each element
        self.block = 0
        self.texts: list[tuple[int, int, str]] = []  # element, block, text

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head(tag == "body")
        if tag in BLOCKS or tag == "hr":
            self.block += 1
            self._end_until({"p"}, BLOCKS - {"p"})
        if tag in ENDS:
            ended, within = ENDS[tag]
            self._end_until(set(ended.split()), set(within.split()))
        if tag == "br":
            self.texts.append((self.open[-1], self.block, " "))
        if tag == "html" and len(self.tags) > 1 and self.n_open[tag] > 1 or tag == "body" and self.n_open[tag]:
            return
        marks = LAYOUT.sub(" ", " ".join(value for name, value in attrs if name in ("class", "id", "role") and value))
        parent = self.open[-1]
        in_article = self.n_open["article"] or self.n_open["main"]
        dropped = (tag in CHROME or tag == "header" and not in_article
                   or tag not in ("html", "body", "article", "main") and bool(COMMENTS.search(marks))
                   or tag == "article" and bool(re.search(r"comment|repl(?:y|ies)", marks, re.I)))
        if not dropped and (tag == "form" or tag not in ("html", "body", "article", "main") and FURNITURE.search(marks)):
            self.doubtful.append(len(self.tags))
        self.tags.append(tag)
        self.kinds.append(f"{tag} {dict(attrs).get('class') or ''}")
        self.parents.append(parent)
        self.furniture.append(self.furniture[parent] or dropped)
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            self.n_open[tag] += 1

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Take ``<![anything]>`` for a comment, as browsers do; the parser stops at kinds it doesn't know."""
        return self.parse_bogus_comment(i)

    def _close(self, depth: int) -> None:
        self.n_open.subtract(self.tags[i] for i in self.open[depth:])
        del self.open[depth:]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        if not self.n_open[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                self._close(depth)
                return

    def _end_head(self, surely: bool) -> None:
        """Close an open head whose end tag was left out; what lies in its own elements doesn't end it."""
        if not self.n_open["head"]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == "head":
                self._close(depth)
                return
            if not surely and self.tags[self.open[depth]] in IN_HEAD:
                return

    def _end_until(self, ended: set[str], within: frozenset[str] | set[str]) -> None:
        """Close the outermost open element of ``ended`` that lies inside the nearest of ``within``."""
        if not any(self.n_open[tag] for tag in ended):
            return
        cut = None
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in within:
                break
            if tag in ended:
                cut = depth
        if cut:
            self._close(cut)

    def handle_data(self, data: str) -> None:
        if self.tags[self.open[-1]] == "head" and data.strip():
            self._end_head(True)
        self.texts.append((self.open[-1], self.block, data))

    def settle_doubtful(self) -> None:
        """Set aside the doubtful elements but those with most of the page's text, and of its articles' if it has any."""
        if not self.doubtful:
            return
        n = len(self.tags)
        chars, in_articles, inside = [0] * n, [0] * n, [False] * n
        for i in range(1, n):
            inside[i] = inside[self.parents[i]] or self.tags[i] in ("article", "main")
        for element, _, text in self.texts:
            if not self.furniture[element]:
                size = len(" ".join(text.split()))
                chars[element] += size
                in_articles[element] += size * inside[element]
        for i in range(n - 1, 0, -1):
            chars[self.parents[i]] += chars[i]
            in_articles[self.parents[i]] += in_articles[i]
        for i in self.doubtful:
            self.furniture[i] |= 2 * chars[i] <= chars[0] or 2 * in_articles[i] < in_articles[0]
        for i in range(1, n):
            self.furniture[i] |= self.furniture[self.parents[i]]


def _densities(page: _Page) -> tuple[list[float], list[int], list[int]]:
    """Link-adjusted characters per tag of every element, with its characters and those in links."""
    n = len(page.tags)
    chars, link_chars, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = in_link[page.parents[i]] or page.tags[i] == "a"
    for element, _, text in page.texts:
        if not page.furniture[element]:
            size = len(" ".join(text.split()))
            chars[element] += size
            link_chars[element] += size * in_link[element]
    for i in range(n - 1, 0, -1):
        if not page.furniture[i]:
            parent = page.parents[i]
            chars[parent] += chars[i]
            link_chars[parent] += link_chars[i]
            tags[parent] += tags[i] + 1
            link_tags[parent] += link_tags[i] + in_link[i]
    overall = link_chars[0] / max(chars[0], 1)
    density = []
    for c, lc, t, lt in zip(chars, link_chars, tags, link_tags):
        if not c:
            density.append(0.0)
            continue
        lc, t, lt = max(lc, 1), max(t, 1), max(lt, 1)
        base = math.log(c / max(c - lc, 1) * lc + overall * c + math.e)
        density.append(c / t * max(0.0, math.log(max(c / lc * t / lt, 1.0)) / math.log(max(base, 1.0001))))
    return density, chars, link_chars


def _density_sums(page: _Page, density: list[float]) -> list[float]:
    """Each element's sum of its children's densities."""
    sums = [0.0] * len(density)
    for i in range(1, len(density)):
        if not page.furniture[i]:
            sums[page.parents[i]] += density[i]
    return sums


def _bounds(page: _Page, path: list[int]) -> int | None:
    """The outermost article element of a path to the root, else the outermost main element."""
    return next((i for tag in ("article", "main") for i in reversed(path) if page.tags[i] == tag), None)


def _article_parts(page: _Page, density: list[float], link_chars: list[int], path: list[int], threshold: float) -> list[bool]:
    """Marks the elements that belong to the article whose densest element is the first of ``path``.

    An article element on the path holds all of it; so does a main element, but
    for teasers: parts with links that are not a tenth as dense as the
    threshold. Otherwise the article goes on in every other part of the page that
    is as dense as the threshold, and in shorter parts without links that are
    built like these.
    """
    n, body = len(density), set(path)
    inside = [False] * n
    outermost = _bounds(page, path)
    inside[path[0] if outermost is None else outermost] = True
    dense = [outermost is None and i not in body and density[i] >= threshold for i in range(n)]
    children: list[set[str]] = [set() for _ in range(n)]
    for i in range(1, n):
        children[page.parents[i]].add(page.tags[i])
    built = {}
    if outermost is None:
        for i in range(1, n):
            if (dense[i] or i in body) and page.tags[i] in BLOCKS - CELLS:
                built.setdefault((page.parents[i], page.kinds[i]), set()).update(children[i])
    for i in range(1, n):
        alike = not link_chars[i] and not children[i].isdisjoint(built.get((page.parents[i], page.kinds[i]), ()))
        if outermost is not None and page.tags[outermost] == "main" and i not in body and page.parents[i] in body:
            page.furniture[i] |= page.tags[i] in BLOCKS - {"p"} and link_chars[i] > 0 and 10 * density[i] < threshold
        inside[i] = inside[i] or inside[page.parents[i]] or not page.furniture[i] and i not in body and (dense[i] or alike)
    return inside


def main_text(html: str | None) -> str:
    """The page's main text: blocks in page order joined by newlines, white space within a block made single spaces.

    The element whose children's densities have the largest sum holds the
    article's text. The density of the least dense element on the path from
    there to the body tells which other parts of the page belong to it; what
    lies between them and the headings before them do too. Names of tags and
    classes only rule out page furniture, and an article or main element around
    the densest text sets its bounds. A block that is mostly links is left out if
    it is less dense than the threshold.
    """
    page = _Page()
    page.feed(html or "")
    page.close()
    page.settle_doubtful()
    density, chars, link_chars = _densities(page)
    sums = _density_sums(page, density)
    path = [max(range(len(sums)), key=sums.__getitem__)]
    while path[-1]:
        path.append(page.parents[path[-1]])
    threshold = min(density[i] for i in path)
    inside = _article_parts(page, density, link_chars, path, threshold)
    around, left_out = set(path), [False] * len(density)
    for i in range(1, len(density)):
        links = page.tags[i] in BLOCKS and 2 * link_chars[i] > chars[i] and density[i] < threshold
        left_out[i] = left_out[page.parents[i]] or page.furniture[i] or links and i not in around
    texts = [(element, block, text) for element, block, text in page.texts if not left_out[element]]
    held = [k for k, (element, _, _) in enumerate(texts) if inside[element]]
    first, end = (held[0], held[-1] + 1) if held else (0, 0)
    in_heading = [False] * len(density)
    for i in range(1, len(density)):
        in_heading[i] = in_heading[page.parents[i]] or page.tags[i] in HEADINGS
    while _bounds(page, path) is None and first and (in_heading[texts[first - 1][0]] or not texts[first - 1][2].strip()):
        first -= 1
    blocks: dict[int, list[str]] = {}
    for _, block, text in texts[first:end]:
        blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def extract_main_text(pages: DataFrame, *, html_column: str = "html", name: str = "text") -> DataFrame:
    """Add each page's main text; empty for null, empty or text-free pages.

    Every page is parsed whole and by itself, so order and repeats don't
    matter, and an empty table gives no rows. A column called ``name`` is replaced.
    """
    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py()) for html in pages], pa.string())

    return pages.withColumn(name, texts(F.col(html_column).cast("string")))
