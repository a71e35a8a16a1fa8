"""Main text of web pages by wrapper induction.

Pages of one host share a template. Their block trees are aligned by simple tree
matching and merged into one tree per host, the wrapper, which counts for every
slot how many different articles it comes with and how often its text is the same.
Slots whose text never changes are template; slots that vary are content, unless they
lie in a menu, footer, advert, form or the like. A page's text is what it has in the
content slots of its host's wrapper, in page order; a page with an article element
has only what lies in it.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.sampling import free_name, stored
from bazaar.llm.url_filter import url_parts

#: Elements that begin a new block of text; all others are part of the text around them.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul""".split())
#: Elements without readable text, and elements that part the words around them.
SKIPPED = "script|style|noscript|template|svg|iframe|title|textarea|select|button|object|canvas"
SPACES = frozenset("br td th img option".split())
#: Elements, and words in a class, id or role, that mark what surrounds an article.
AROUND = frozenset("""ad ads advert advertisement advertising aside banner breadcrumb breadcrumbs comment comments consent cookie cookies
dialog disclaimer footer form gdpr login menu modal nav navbar navigation newsletter notice popup promo promotion recommended related
replies reply search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Words that say where something stands. Within an article, a name marks surroundings only if all its words are of these two kinds.
LAYOUT = frozenset("""area bar block body bottom box button buttons column container content icon icons inline item items left link links list
panel post posts right row section signup slot thread top unit wrap wrapper""".split())
#: Elements of running text. Like sections, they are often given ids made of their headings, which mark nothing.
PROSE = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Names of a header that belongs to an article and not to the page.
ENTRY = frozenset("article entry post story".split())
#: Elements that always surround an article, and those that never do, whatever their class.
SURE = frozenset("aside dialog footer menu nav".split())
PAGE = frozenset("article body html main".split())
#: An element that closes the one before it, unless one of the named lists begins in between.
CLOSES = {"li": ("ul", "ol", "menu"), "tr": ("table",), "dt": ("dl",), "dd": ("dl",)}
#: Blocks nested deeper than this are kept as blocks of their parent.
DEPTH = 60
#: Different articles whose texts in a slot are compared: all of them, or an even sample of so many on larger hosts.
ARTICLES = 64
#: Wrappers built at once in a task.
OPEN_HOSTS = 1000

_TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<svg(?:\s[^>]*)?/>|<({SKIPPED})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*>",
                  re.S | re.I)
_NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Node:
    """A block: either ``texts`` (place in the page, text) or ``children``. ``seen`` holds a
    slot's characters on pages whose text may come from it, and by article the hash of what it says there; in a
    finished wrapper, whether it lies in an article element, or None if it is no content."""

    __slots__ = ("label", "children", "texts", "seen")

    def __init__(self, label: str, children: list | None = None, texts: list | None = None,
                 seen: tuple[int, dict[int, int]] | bool | None = None) -> None:
        self.label, self.children, self.texts, self.seen = label, children or [], texts or [], seen

    def shape(self) -> str:
        return f"{self.label}({' '.join(c.shape() for c in self.children)})" if self.children else self.label

    def size(self) -> int:
        return 1 + sum(c.size() for c in self.children)

    def slots(self) -> Iterator[Node]:
        if not self.children:
            yield self
        for c in self.children:
            yield from c.slots()


def _label(tag: str, attributes: str, inside: bool) -> str:
    """Tag and first class, id or role, and a mark for what surrounds an article: ``!`` for sure, ``+`` if a
    name begins with a word for it (sidebar-left), ``?`` if one holds it (with-sidebar), ``^`` a header.
    ``inside`` an article or main element, names like social-history are taken for the article's own."""
    found = [(m[0].lower(), n) for m in _NAMED.findall(attributes) for n in "".join(m[1:]).split()] if attributes else []
    names = [n for kind, n in found if kind != "id" or not (tag in PROSE or inside and tag == "section")]
    name = re.sub(r"[\d!+?^*]+", "", names[0]) if names else ""
    label = f"{tag}.{name}" if name else tag
    if tag in SURE:
        return label + "!"
    if tag in PAGE:
        return label
    parts = [re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", n).lower()) for n in names]
    if inside:
        parts = [p for p in parts if AROUND.union(LAYOUT).issuperset(p)]
    if any(p and p[0] in AROUND - {"form"} for p in parts):
        return label + "+"
    words = {tag}.union(*parts)
    return label + ("?" if words & AROUND else "^" if words & {"header", "masthead"} and not words & ENTRY else "")


def _settle(root: Node) -> None:
    """Turn the mark of an element that is the page, rather than around it, into ``*``.

    A name that merely holds such a word counts for nothing on a main element's parents and on an element with
    most of the text. Comments or a menu can be longer than an article, so an element whose name begins with the
    word must also have all article elements, or leave hardly any text outside.
    """
    sizes: dict[int, tuple[int, int, int, int]] = {}

    def measure(node: Node) -> tuple[int, int, int, int]:
        """Characters outside of marked surroundings, all but those surely around, article and main elements."""
        parts = [measure(c) for c in node.children]
        free, size, articles, mains = map(sum, zip(*parts)) if parts else (n := sum(len(t) for _, t in node.texts), n, 0, 0)
        tag = node.label.split(".")[0]
        sizes[id(node)] = found = free, size, articles + (tag in ("article", "main")), mains + (tag == "main")
        return (0, 0, 0, 0) if node.label[-1] == "!" else (0, *found[1:]) if node.label[-1] == "+" else found

    def settle(node: Node, free: int, size: int, articles: int) -> None:
        for c in node.children:
            own_free, own_size, own_articles, mains = sizes[id(c)]
            mark = c.label[-1]
            if mark == "+" and own_size * 2 > size and (0 < articles == own_articles or own_size > 10 * free):
                c.label = c.label[:-1] + "*"
                settle(c, own_free, own_size, own_articles)
            elif mark not in "!+":
                if mark in "?^" and not c.label.startswith("header") and (own_free * 2 > free or mains):
                    c.label = c.label[:-1] + "*"
                settle(c, free, size, articles)

    measure(root)
    settle(root, *sizes[id(root)][:3])


def _joined(children: list[Node]) -> list[Node]:
    """Runs of siblings of the same kind become one slot or subtree with all their texts."""
    out: list[Node] = []
    for node in children:
        if out and out[-1].label == node.label and out[-1].shape() == node.shape():
            for a, b in zip(out[-1].slots(), node.slots()):
                a.texts += b.texts
        else:
            out.append(node)
    return out


def block_tree(html: str) -> Node:
    """The page's blocks that hold text, with character references decoded and white space joined."""
    root = Node("page")
    # Open elements, also those too deep for a block of their own, and how many there are of each kind.
    stack, tags, opened, text, place = [root], ["page"], Counter(), [], 0

    def flush() -> None:
        nonlocal place
        found = " ".join(unescape("".join(text)).split())
        text.clear()
        if found:
            stack[-1].children.append(Node("text", texts=[(place, found)]))
            place += 1

    def close(to: int) -> None:
        flush()
        while len(tags) > to:
            opened[tags.pop()] -= 1
            if len(tags) >= len(stack):
                continue
            node = stack.pop()
            node.children = _joined(node.children)
            if not node.children:
                continue
            if len(node.children) == 1 and node.children[0].label == "text":
                node = Node(node.label, texts=node.children[0].texts)
            stack[-1].children.append(node)

    at = 0
    for m in _TAG.finditer(html):
        text.append(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag in SPACES:
            text.append(" ")
        if tag not in BLOCKS:
            continue
        if m[2]:
            if opened[tag]:
                close(next(i for i in range(len(tags) - 1, 0, -1) if tags[i] == tag))
            else:
                flush()
            continue
        flush()
        if tags[-1] == "p":
            close(len(tags) - 1)
        if tag in CLOSES and (opened[tag] or opened["dt"] and tag == "dd" or opened["dd"] and tag == "dt"):
            for i in range(len(tags) - 1, 0, -1):
                if tags[i] in CLOSES[tag]:
                    break
                if tags[i] == tag or {tags[i], tag} == {"dt", "dd"}:
                    close(i)
                    break
        if tag != "hr":
            if len(stack) < DEPTH:
                stack.append(Node(_label(tag, m[4], bool(opened["article"] or opened["main"]))))
            tags.append(tag)
            opened[tag] += 1
    text.append(html[at:])
    close(1)
    root.children = _joined(root.children)
    _settle(root)
    return root


def tree_match(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: the most nodes that two trees share in the same order and nesting, and the pairs of children.

    Children that are alike at the beginning and at the end are best matched with one another, so only what
    lies between them is compared each with each.
    """
    if a.label != b.label or bool(a.children) != bool(b.children):
        return 0, []
    shapes, others = [c.shape() for c in a.children], [c.shape() for c in b.children]
    most = min(len(shapes), len(others))
    start = next((i for i in range(most) if shapes[i] != others[i]), most)
    end = next((i for i in range(most - start) if shapes[-1 - i] != others[-1 - i]), most - start)
    alike = [*zip(a.children[:start], b.children[:start])], [*zip(a.children[len(shapes) - end:], b.children[len(others) - end:])]
    left, right = a.children[start:len(shapes) - end], b.children[start:len(others) - end]
    m, n = len(left), len(right)
    score = [[0] * (n + 1) for _ in range(m + 1)]
    own = [[tree_match(x, y)[0] for y in right] for x in left]
    for i in range(m):
        for j in range(n):
            score[i + 1][j + 1] = max(score[i][j + 1], score[i + 1][j], score[i][j] + own[i][j])
    pairs, i, j = [], m, n
    while i and j:
        if own[i - 1][j - 1] and score[i][j] == score[i - 1][j - 1] + own[i - 1][j - 1]:
            i, j = i - 1, j - 1
            pairs.append((left[i], right[j]))
        elif score[i][j] == score[i - 1][j]:
            i -= 1
        else:
            j -= 1
    return score[m][n] + sum(x.size() for part in alike for x, _ in part) + 1, [*alike[0], *pairs[::-1], *alike[1]]


def align(wrapper: Node, page: Node, grow: bool) -> dict[int, Node]:
    """For the id of each of the page's slots, the wrapper's; ``grow`` adds what the wrapper lacks."""
    if not page.children:
        return {id(page): wrapper}
    out, place = {}, 0
    matched = {id(y): x for x, y in tree_match(wrapper, page)[1]}
    for child in page.children:
        twin = matched.get(id(child))
        if twin is not None:
            place = next(i for i in range(place, len(wrapper.children)) if wrapper.children[i] is twin) + 1
            out |= align(twin, child, grow)
        elif grow:
            copy = _copied(child)
            wrapper.children.insert(place, copy)
            place += 1
            out |= {id(a): b for a, b in zip(child.slots(), copy.slots())}
    return out


def _copied(node: Node) -> Node:
    return Node(node.label, [_copied(c) for c in node.children])


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=6).digest())


def _count(slot: Node, chars: int, said: dict[int, int]) -> None:
    """Add what other pages have in a slot. Copies of an article count once; the articles kept are those of the smallest hashes."""
    size, known = slot.seen or (0, {})
    for article, text in said.items():
        known[article] = min(text, known.get(article, text))
        if len(known) > ARTICLES:
            del known[max(known)]
    slot.seen = size + chars, known


def _fixed(said: dict[int, int]) -> bool:
    """Whether a slot is template: at least three articles come with it, and nine in ten agree on its text."""
    return len(said) >= 3 and max(Counter(said.values()).values()) >= 0.9 * len(said)


def _places(node: Node, inside: bool = False, around: bool = False) -> Iterator[tuple[Node, bool, bool]]:
    """Each slot, whether it lies in an article or main element, and whether in what surrounds an article."""
    inside |= node.label.split(".")[0] in ("article", "main")
    if not node.children:
        yield node, inside, around
    # What is the page on one page is not around it on a page with less text.
    whole = {c.label[:-1] for c in node.children if c.label[-1] == "*"}
    for c in node.children:
        mark = c.label[-1]
        yield from _places(c, inside, around or mark in "!+" or (mark == "?" or mark == "^" and not inside) and c.label[:-1] not in whole)


class Wrapper:
    """The merged tree of a host's pages; pages of a shape seen before are aligned without matching again."""

    def __init__(self, root: Node | None = None) -> None:
        self.root, self.known = root or Node("page"), {}

    def slots_for(self, page: Node, grow: bool) -> list[Node | None]:
        shape = page.shape()
        if shape not in self.known:
            if len(self.known) > 1000:
                self.known.clear()
            found = align(self.root, page, grow) if page.children else {}
            self.known[shape] = [found.get(id(s)) for s in page.slots()]
        return self.known[shape]

    def add(self, page: Node) -> None:
        if page.children:
            places = list(_places(page))
            article = any(inside and not around for _, inside, around in places)
            texts = ["\n".join(t for _, t in own.texts) for own, _, _ in places]
            told = _hash("\n".join(t for t, (_, inside, around) in zip(texts, places) if not around and inside == article))
            for slot, text, (_, inside, _) in zip(self.slots_for(page, True), texts, places):
                _count(slot, len(text) if inside == article else 0, {told: _hash(text)})

    def merge(self, other: Wrapper) -> None:
        if other.root.children:
            for slot, own in zip(self.slots_for(other.root, True), other.root.slots()):
                _count(slot, *own.seen)

    def dumps(self) -> str:
        def plain(n: Node) -> list:
            if n.children:
                return [n.label, [plain(c) for c in n.children]]
            return [n.label, [n.seen[0], *chain(*n.seen[1].items())] if isinstance(n.seen, tuple) else n.seen]

        return json.dumps(plain(self.root), separators=(",", ":"))

    @classmethod
    def loads(cls, text: str) -> Wrapper:
        def node(x: list) -> Node:
            if not isinstance(x[1], list):
                return Node(x[0], seen=x[1])
            if isinstance(x[1][0], list):
                return Node(x[0], [node(c) for c in x[1]])
            return Node(x[0], seen=(x[1][0], dict(zip(x[1][1::2], x[1][2::2]))))

        return cls(node(json.loads(text)))

    def finish(self) -> None:
        """Decide which slots hold articles.

        If most of the text is in template slots, the pages are nearly copies of one another, and that says
        nothing. Slots in and outside article elements are judged apart, as no page's text comes from both.
        """
        places, content = list(_places(self.root)), {}
        for kind in (True, False):
            slots = [n for n, inside, around in places if n.seen and not around and inside == kind]
            fixed = [n for n in slots if _fixed(n.seen[1])]
            # A heading that many articles share, such as that of a list of ingredients, belongs to the text that follows.
            same = {id(n) for n in fixed}
            leads = {id(n) for n, after in zip(slots, slots[1:]) if kind and n.label.split(".")[0] in HEADINGS and id(after) not in same}
            fixed = [n for n in fixed if id(n) not in leads]
            if sum(n.seen[0] for n in fixed) * 2 > sum(n.seen[0] for n in slots):
                fixed = []
            content |= {id(n): kind for n in slots} | {id(n): None for n in fixed}
        for n, _, _ in places:
            n.seen = content.get(id(n))


@lru_cache(maxsize=256)
def _loaded(wrapper: str) -> Wrapper:
    return Wrapper.loads(wrapper)


def main_text(html: str | None, wrapper: str | None) -> str:
    """What the page has in content slots: those in article or main elements if it has text there, else the others."""
    if not isinstance(html, str) or not isinstance(wrapper, str):
        return ""
    page = block_tree(html)
    texts: dict[bool, list] = {True: [], False: []}
    for slot, own in zip(_loaded(wrapper).slots_for(page, False), page.slots()):
        if slot is not None and slot.seen is not None:
            texts[slot.seen] += own.texts
    return "\n".join(t for _, t in sorted(texts[True] or texts[False]))


def _partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Wrappers of the hosts in one task's pages."""
    found: dict[str, Wrapper] = {}
    for frame in frames:
        for host, html in zip(frame["host"], frame["html"]):
            found.setdefault(host, Wrapper()).add(block_tree(html))
            if len(found) > OPEN_HOSTS:
                yield pd.DataFrame([(h, w.dumps()) for h, w in found.items()], columns=["host", "wrapper"])
                found.clear()
    yield pd.DataFrame([(h, w.dumps()) for h, w in found.items()], columns=["host", "wrapper"])


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    out = Wrapper()
    for text in rows["wrapper"].sort_values():
        out.merge(Wrapper.loads(text))
    return pd.DataFrame({"host": rows["host"].iloc[:1], "wrapper": [out.dumps()]})


def _finished(rows: pd.DataFrame) -> pd.DataFrame:
    merged = _merged(rows)
    out = Wrapper.loads(merged["wrapper"].iloc[0])
    out.finish()
    return merged.assign(wrapper=[out.dumps()])


def wrappers(pages: DataFrame, fan_in: int = 64) -> DataFrame:
    """host and wrapper of all ``pages`` (url, html). Each task merges its own pages; the parts of a
    host are merged in two steps, so that no task gets those of a very large host all at once."""
    schema = "host string, wrapper string"
    parts = pages.where(F.col("html").isNotNull()).select(url_parts(F.col("url"))[0].alias("host"), "html").mapInPandas(_partial, schema)
    few = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(fan_in))).applyInPandas(_merged, schema)
    return stored(few.groupBy("host").applyInPandas(_finished, schema), "wrappers")


def _text(html: Column, wrapper: Column) -> Column:
    def apply(pages: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, w) for h, w in zip(pages, known)], dtype=object)

    return F.pandas_udf(apply, "string")(html, wrapper)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and any others) with ``text``, the article's blocks joined by line feeds.

    Null and empty pages have an empty text. URLs without a host are pages of one nameless host.
    """
    host, wrapper = free_name(pages, "_host"), free_name(pages, "_wrapper")
    known = wrappers(pages).withColumnsRenamed({"host": host, "wrapper": wrapper})
    rows = pages.withColumn(host, url_parts(F.col("url"))[0]).join(known, host, "left")
    return rows.withColumn("text", _text(F.col("html"), F.col(wrapper))).drop(host, wrapper)
