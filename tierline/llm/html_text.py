"""Extract the main text of web pages by a minimum cut.

A page is cut into blocks of text.  Each block is a node whose capacity towards
"content" or "boilerplate" comes from a small linear classifier over its markup
and wording.  Edges tie neighbouring blocks and blocks of one parent element, so
that a short paragraph follows its surroundings.  The minimum cut is the
labelling with the least total cost.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that start and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text belongs to the page's surroundings or its controls.
OUTSIDE = frozenset("nav footer aside menu dialog search head button select".split())
# Elements skipped with all they hold.  Those of the first group run to the end of the page if nothing closes them.
_RAW = frozenset("script style textarea title".split())
_EMBEDDED = frozenset("template noscript iframe object svg annotation annotation-xml canvas audio video select button".split())
# Elements that hold a single piece of text, whose names say more about its look than about its role.
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li td th dd dt figcaption".split())
_TAG = re.compile(r"<(/?)([a-z][^\s/>]*)", re.I)
_ATTRIBUTES = re.compile(r"[^>\"']*+(?:(?:\"[^\"]*+\"|'[^']*+')[^>\"']*+)*+>")
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
# The same without names that generators derive from an article's headings.
_STYLES = re.compile(r"(?:^|\s)(?:class|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_SECTION = re.compile(r"(?:^|\s)section(?:\s|$)", re.I)
_MAIN = re.compile(r"(?:^|\s)role\s*=\s*[\"']?(?:main|article)\b", re.I)
_INPUT = re.compile(r"type\s*=\s*[\"']?hidden|(?:^|\s)disabled(?:\s|=|/|$)", re.I)  # inputs that take nothing
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
# Words in the names of elements, as their authors commonly use them.
_BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|contentinfo|consent|cookies?|disqus|footer|gdpr|"
    r"login|menu|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promos?|recommended|related|replies|respond|search|share|sharing|"
    r"sidebar|signup|social|sponsor(?:ed|s)?|subscribe|tags|toolbar|widgets?)(?:$|[\s_-])|sidebar|cookie|advert", re.I)
# Names of a page's header, unless they say that it belongs to the article.
_HEADER = re.compile(r"(?:^|[\s_-])(?<!article.)(?<!entry.)(?<!post.)(?<!story.)(?:header|masthead)(?:$|[\s_-])", re.I)
# Names that only say what stands elsewhere on the page, such as "has-sidebar".
_ELSEWHERE = re.compile(r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-][\w-]+", re.I)
_COMMENT = re.compile(r"(?:^|\s)(?:comment|reply)(?:$|[\s_-])", re.I)
# Names of what readers wrote, which reads like the text of an article.
_DISCUSSION = re.compile(r"(?:^|[\s_-])(?:comments?|disqus|replies|respond)(?:$|[\s_-])", re.I)
_CONTENT = re.compile(r"(?:^|[\s_-])(?:article|articlebody|body|content|entry|main|page|post|story|text)(?:$|[\s_-])", re.I)

#: Weights of the classifier, in units of cost; positive speaks for content.
INSIDE_ARTICLE, INSIDE_CONTENT, INSIDE_BOILERPLATE = 6.0, 1.5, -6.0
#: Characters for each control from which a form is taken for a wrapper of text, and up to which text beside a control is its label.
FORM_TEXT = 200
#: Weight of a form that holds nothing but controls; text in it takes away its share.
FORM = -12.0
#: Weight of a boilerplate name inside an article, the share of it that running text can take away, and how many characters take it all.
#: Text runs in blocks of at least LONG characters outside of links.
NAMED, OUTWEIGHED, RUNNING, LONG = -10.0, 0.7, 400, 200
#: START holds where the page marks its article elsewhere, PLAIN on pages without such a mark.
PLAIN = 0.6
START, LONG_TEXT, SENTENCE, LINKS, TITLE, LIST_ITEM = -0.6, 1.5, 0.5, -3.0, 0.8, -0.3
#: Cost of a cut between neighbours in the page, and between neighbours within one parent element.
NEXT, SIBLING = 0.4, 0.6


@dataclass(eq=False)
class Wrapper:
    """A form, or an element whose name speaks for boilerplate.  What it holds shows whether it wraps the page's own text."""

    form: bool
    outer: Wrapper | None
    in_form: bool = False
    discussion: bool = False
    in_article: bool = False
    text: int = 0
    controls: int = 0
    article: bool = False
    heading: bool = False
    structure: bool = False
    running: int = 0
    boilerplate: bool = False
    weight: float = 0.0

    def holds_page(self, page: int, articles: int) -> bool:
        """Whether this is a mere wrapper, given the characters in the page and its articles outside of boilerplate elements."""
        if self.form:
            return self.article or self.heading or self.structure or self.text >= FORM_TEXT * self.controls
        return not self.discussion and 2 * self.text >= page and (self.article or (self.heading and not articles))


@dataclass
class Element:
    """An open element: ``prior`` is what its ancestors and its own names say about text inside, unless a wrapper says otherwise."""

    tag: str
    number: int
    prior: float = 0.0
    wrapper: Wrapper | None = None


@dataclass
class Block:
    """A run of text between two block-level tags."""

    parent: Element
    place: int
    text: list[str] = field(default_factory=list)
    linked: int = 0
    control: bool = False
    named: float = 0.0


def _open(outer: Element, tag: str, number: int, attributes: str) -> Element:
    """A new element, with what it says about its text; the innermost element with an opinion decides."""
    made = Element(tag, number, outer.prior, outer.wrapper)
    if outer.prior == INSIDE_BOILERPLATE or tag in OUTSIDE or (tag == "header" and outer.prior < INSIDE_ARTICLE):
        made.prior = INSIDE_BOILERPLATE
        return made
    names = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
    if tag in ("article", "main") or (attributes and tag != "body" and _MAIN.search(attributes)):  # their names often list the article's topics
        made.prior = INSIDE_BOILERPLATE if _COMMENT.search(names) else INSIDE_ARTICLE
        if outer.wrapper:
            outer.wrapper.article |= made.prior == INSIDE_ARTICLE
        return made
    if tag == "h1" and outer.wrapper:
        outer.wrapper.heading = True
    if tag == "form":
        made.wrapper = Wrapper(True, outer.wrapper, True)
    if attributes:
        own = "" if tag in ("html", "body") else names
        if own and outer.prior >= INSIDE_ARTICLE:
            styles = " ".join(a or b or c for a, b, c in _STYLES.findall(attributes))
            if tag not in ("div", "ul", "ol") or _SECTION.search(styles):
                own = styles
        own = _ELSEWHERE.sub("", own)
        if tag not in ("html", "body") and _HIDDEN.search(attributes):
            made.prior = INSIDE_BOILERPLATE
        elif tag in _PARAGRAPHS and not any(map(_BOILERPLATE.fullmatch, own.split())):
            pass
        elif tag != "form" and (_BOILERPLATE.search(own) or (outer.prior < INSIDE_ARTICLE and _HEADER.search(own))):
            in_form = outer.wrapper is not None and outer.wrapper.in_form
            made.wrapper = Wrapper(False, outer.wrapper, in_form, _DISCUSSION.search(own) is not None, outer.prior >= INSIDE_ARTICLE)
        elif _CONTENT.search(names):
            made.prior = max(outer.prior, INSIDE_CONTENT)
    return made


def _tokens(html: str) -> Iterator[tuple[str | None, str, bool, str, bool]]:
    """A page's texts and tags: text, or else the tag's name, whether it closes, its attributes, and whether all that it holds is skipped.

    Every search that finds nothing is made once a page, so broken markup takes no longer than other text.
    """
    at, last, quoted, unclosed = 0, html.rfind(">"), True, set()
    while at < len(html):
        opened = html.find("<", at)
        if opened != at:
            opened = len(html) if opened < 0 else opened
            yield html[at:opened], "", False, "", False
            at = opened
            continue
        if html.startswith("<!--", at):
            closed = html.find("-->", at + 4)
            at = len(html) if closed < 0 else closed + 3
            continue
        if at > last:
            yield html[at:], "", False, "", False
            return
        named = _TAG.match(html, at)
        if named is None:
            if html[at + 1] in "!?/":
                at = html.index(">", at) + 1
            else:
                yield "<", "", False, "", False
                at += 1
            continue
        attributes = _ATTRIBUTES.match(html, named.end()) if quoted else None
        if attributes is None:  # from here on, quotes don't match
            quoted = False
            stop = html.find(">", named.end()) + 1
            if not stop:
                yield "<", "", False, "", False
                at += 1
                continue
        else:
            stop = attributes.end()
        closing, tag, rest = bool(named[1]), named[2].lower(), html[named.end() : stop - 1]
        at, skipped = stop, False
        if not closing and (tag in _RAW or (tag in _EMBEDDED and not rest.endswith("/"))) and tag not in unclosed:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            if end:
                at, skipped = end.end(), True
            elif tag in _RAW:
                at, skipped = len(html), True
            else:
                unclosed.add(tag)
        yield None, tag, closing, rest, skipped


def blocks(html: str) -> list[Block]:
    """The page's non-empty blocks, in order, without scripts, styles and comments."""
    stack, made = [Element("", 0)], []
    count, link, block, wrappers = 0, False, None, []
    control = False  # whether the next text stands beside a control
    formula, copy = False, 0  # just behind a formula; open spans of a formula's visual copy
    for text, tag, closing, attributes, skipped in _tokens(html):
        if text is not None:
            if copy:
                continue
            formula = False
            if block is None:
                if text.isspace():
                    continue
                grand = stack[-2] if stack[-1].tag in ("p", "li", "td", "th", "dd", "dt") or stack[-1].tag[:1] == "h" else stack[-1]
                block = Block(stack[-1], grand.number)
                made.append(block)
            block.control |= control
            control = False
            block.text.append(text)
            if link:
                block.linked += len(text)
            continue
        wrapper = stack[-1].wrapper
        if wrapper and not closing:
            counted = tag in ("select", "button", "textarea") or (tag == "input" and not _INPUT.search(attributes))
            wrapper.controls += counted
            wrapper.structure |= tag in ("nav", "header", "footer")
            if (counted and tag != "button") or tag == "label":
                control = block is None
                if block:
                    block.control = True
        if skipped:
            continue
        if tag == "a":
            link = not closing
        elif tag == "br":
            if block:
                block.text.append(" ")
        elif tag == "math":
            formula = closing
        elif tag in ("mn", "mtd"):
            if block and not closing and block.text[-1][-1:].isalnum() and (tag == "mtd" or block.text[-1][-1].isdigit()):
                block.text.append(" ")  # the parts of a fraction are two numbers
        elif tag == "span":
            if copy:
                copy += -1 if closing else 1
            elif formula and not closing and _HIDDEN.search(attributes):
                copy = 1
        elif tag in BLOCKS:
            block, link, control, formula, copy = None, False, False, False, 0
            if closing:
                at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
                if at:
                    del stack[at:]
            else:
                if stack[-1].tag == "p" or (stack[-1].tag == tag and tag in ("li", "td", "th", "tr", "dd", "dt")):
                    stack.pop()
                if tag not in VOID:
                    count += 1
                    stack.append(_open(stack[-1], tag, count, attributes))
                    if stack[-1].wrapper is not stack[-2].wrapper:
                        wrappers.append(stack[-1].wrapper)
    for b in made:
        b.text = " ".join(unescape("".join(b.text)).split())
    made = [b for b in made if b.text]
    if wrappers:
        _judge(wrappers, made)
    return made


def _judge(wrappers: list[Wrapper], found: list[Block]) -> None:
    """Settle what forms and named elements say about their text, once all that they hold is known."""
    page = articles = 0
    for b in found:
        if b.parent.prior != INSIDE_BOILERPLATE:
            page += len(b.text)
            if b.parent.wrapper:
                b.parent.wrapper.text += len(b.text)
                plain = len(b.text) - b.linked
                b.parent.wrapper.running += plain if plain >= LONG else 0
            elif b.parent.prior == INSIDE_ARTICLE:
                articles += len(b.text)
    for w in reversed(wrappers):
        if w.outer:
            w.outer.text += w.text
            w.outer.running += w.running
            w.outer.controls += w.controls
            w.outer.article |= w.article
            w.outer.heading |= w.heading
            w.outer.structure |= w.structure
    for w in wrappers:
        if w.outer:
            w.boilerplate, w.weight = w.outer.boilerplate, w.outer.weight
        if not w.holds_page(page, articles):
            if w.form:
                w.weight = min(w.weight, FORM * (1 - w.text / (FORM_TEXT * w.controls)))
            elif w.in_article and not w.discussion:
                w.weight = min(w.weight, NAMED * (1 - OUTWEIGHED * min(1.0, w.running / RUNNING)))
            else:
                w.boilerplate = True
    for b in found:
        w = b.parent.wrapper
        if w and (w.boilerplate or (w.in_form and b.control and len(b.text) < FORM_TEXT)):
            b.parent = replace(b.parent, prior=INSIDE_BOILERPLATE)
        elif w:
            b.named = w.weight


def gain(block: Block, start: float = START) -> float:
    """Cost saved by calling a block content rather than boilerplate."""
    n = len(block.text)
    score = start + block.parent.prior + block.named + LONG_TEXT * min(1.0, n / 200) + LINKS * min(1.0, block.linked / n)
    if block.text[-1] in ".!?…。":
        score += SENTENCE
    if block.parent.tag in ("h1", "h2", "h3"):
        score += TITLE
    return score + LIST_ITEM * (block.parent.tag == "li")


def minimum_cut(gains: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Which nodes are on the content side of a minimum cut.

    Node i costs ``gains[i]`` if cut from content (or ``-gains[i]`` from boilerplate),
    and an edge costs its weight if its ends are parted.  Nodes whose own capacity
    outweighs all their edges are settled first; maximum flow decides the others.
    """
    near: list[dict[int, float]] = [{} for _ in gains]
    for (i, j), w in edges.items():
        near[i][j] = near[i].get(j, 0) + w
        near[j][i] = near[j].get(i, 0) + w
    left, side, waiting = list(gains), [None] * len(gains), deque(range(len(gains)))
    while waiting:
        i = waiting.popleft()
        if side[i] is None and abs(left[i]) >= sum(near[i].values()):
            side[i] = left[i] >= 0
            for j, w in near[i].items():
                left[j] += w if side[i] else -w
                del near[j][i]
                waiting.append(j)
    open_ = [i for i, s in enumerate(side) if s is None]
    if open_:
        reached = _source_side(open_, left, near)
        for i in open_:
            side[i] = i in reached
    return side


def _source_side(nodes: list[int], gains: list[float], near: list[dict[int, float]]) -> set[int]:
    """Nodes still reachable from the source after a maximum flow, by shortest augmenting paths in phases."""
    source, sink = -1, -2
    room = {i: dict(near[i]) for i in nodes} | {source: {i: gains[i] for i in nodes if gains[i] > 0}, sink: {}}
    for i in nodes:
        if gains[i] > 0:
            room[i][source] = 0.0
        else:
            room[i][sink], room[sink][i] = -gains[i], 0.0
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for j, r in room[i].items():
                if r > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if sink not in level:
            return set(level)
        options, path = {i: iter(list(room[i])) for i in level}, [source]
        while path:
            i = path[-1]
            if i == sink:
                flow = min(room[a][b] for a, b in zip(path, path[1:]))
                for a, b in zip(path, path[1:]):
                    room[a][b] -= flow
                    room[b][a] += flow
                full = next(k for k, (a, b) in enumerate(zip(path, path[1:])) if room[a][b] <= 1e-9)
                options[path[full]] = iter(list(room[path[full]]))
                del path[full + 1 :]
                continue
            step = next((j for j in options[i] if room[i][j] > 1e-9 and level.get(j) == level[i] + 1), None)
            if step is None:
                level[i] = -1
                path.pop()
            else:
                path.append(step)


def main_text(html: str) -> str:
    """The page's content blocks, one per line."""
    found = blocks(html)
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, b in enumerate(found):
        if i:
            edges[i - 1, i] = NEXT
        if b.place in last:
            edges[last[b.place], i] = edges.get((last[b.place], i), 0) + SIBLING
        last[b.place] = i
    start = START if any(b.parent.prior == INSIDE_ARTICLE for b in found) else PLAIN
    kept = minimum_cut([gain(b, start) for b in found], edges)
    return "\n".join(b.text for b, keep in zip(found, kept, strict=True) if keep)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each whole page, and ``n_chars``, its code points.

    Every row is kept.  Null and empty pages, and pages without content, have an
    empty text.  The column ``html`` is left out, and columns of ``pages`` named
    ``text`` or ``n_chars`` are replaced.  An empty table gives an empty result.
    """
    kept = [c for c in pages.columns if c.lower() not in (html.lower(), "text", "n_chars")]
    source = "_" * max(map(len, pages.columns)) + "_html"  # longer than any other name
    shape = pages.select(*kept).schema.add("text", "string").add("n_chars", "long")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py()) for h in batch.column(source)]
            made = [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.record_batch([*(batch.column(c) for c in kept), *made], [*kept, "text", "n_chars"])

    return pages.select(*kept, F.coalesce(F.col(html), F.lit("")).alias(source)).mapInArrow(extract, shape)
