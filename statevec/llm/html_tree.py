"""Web pages as trees of blocks, and what the trees' nodes look like."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import numpy as np

#: What parts of a page are for, with the words that their class, id or role
#: names and their tags use.
ROLES = {
    "main": "article articlebody main content post entry story body text prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pager pagination toc tabs toolbar skip",
    "head": "header masthead topbar logo brand banner",
    "foot": "footer colophon copyright legal imprint contentinfo",
    "side": "aside sidebar rail widget related recommended trending popular teaser complementary",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe paywall hidden",
    "advert": "ad ads advert advertisement sponsor sponsored promo promoted promotion adsense",
    "form": "form search login signup contact poll survey",
    "talk": "comment comments reply replies discussion disqus respond feedback",
    "share": "share sharing social follow tags byline",
}
_ROLE_OF = {word: i for i, words in enumerate(ROLES.values()) for word in words.split()}

#: Elements whose content is never text of the page.
_SKIPPED = frozenset("script style template noscript title iframe object svg math canvas audio video select textarea button".split())
#: Elements that begin and end a block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul caption".split()
)
#: Blocks that usually hold one text, as opposed to other blocks.
_TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 li dd dt pre td th figcaption caption summary address".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that end when one of the same group begins, up to the parents named.
_SIBLINGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table", "tbody", "thead", "tfoot"}),
}
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^>\"'])*+)>"
    r"|<(?P<end2>/?)(?P<tag2>[A-Za-z][^\s/>]*+)[^>]*+(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S
)
_NAMES = re.compile(r"""\b(class|id|role|itemprop|style)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)|(?<=\s)(hidden)(?=[\s/]|$)""", re.I)
_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE = re.compile(r"[.!?…。！？](?:\s|$)")


@dataclass
class Node:
    tag: str
    parent: int
    depth: int
    roles: frozenset[int] = frozenset()
    text: str = ""
    links: int = 0  # characters inside links
    breaks: int = 0


@dataclass
class Page:
    """Nodes in page order, parents first. Texts are those of nodes without
    inner blocks; a text beside inner blocks has a node of its own."""

    nodes: list[Node] = field(default_factory=list)


def _roles(tag: str, attributes: str) -> frozenset[int]:
    found = {_ROLE_OF[tag]} if tag in _ROLE_OF else set()
    for name, value, hidden in _NAMES.findall(attributes) if attributes else ():
        if hidden or (name.lower() == "style" and "display:none" in value.replace(" ", "").lower()):
            found.add(_ROLE_OF["hidden"])
        elif name.lower() != "style":
            found.update(_ROLE_OF[t] for t in map(str.lower, _TOKEN.findall(value)) if t in _ROLE_OF)
    return frozenset(found)


def parse(html: str) -> Page:
    """Read a page as browsers do where it matters: elements may lack their
    end, comments and scripts aren't text, character references are decoded."""
    page = Page([Node("body", -1, 0)])
    nodes, stack, opened = page.nodes, [0], Counter()
    pieces: list[str] = []
    linked, in_link, breaks = 0, False, 0

    def flush() -> None:
        nonlocal linked, breaks
        text = " ".join(unescape("".join(pieces)).split()) if pieces else ""
        pieces.clear()
        if text:
            owner = stack[-1]
            if nodes[owner].tag not in _TEXTS or nodes[owner].text or owner != len(nodes) - 1:
                nodes.append(Node("#text", owner, nodes[owner].depth + 1))
                owner = len(nodes) - 1
            nodes[owner].text, nodes[owner].links, nodes[owner].breaks = text, min(linked, len(text)), breaks
        linked = breaks = 0

    def close(tags: set[str], until: set[str] | frozenset[str] = frozenset()) -> None:
        """End the innermost of these elements, and all in it."""
        if not any(opened[t] for t in tags):
            return
        for k in range(len(stack) - 1, 0, -1):
            tag = nodes[stack[k]].tag
            if tag in tags:
                flush()
                for gone in stack[k:]:
                    opened[nodes[gone].tag] -= 1
                del stack[k:]
                return
            if tag in until:
                return

    at = 0
    while m := _MARKUP.search(html, at):
        if m.start() > at:
            pieces.append(html[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        tag = (m["tag"] or m["tag2"] or "").lower()
        if not tag:
            continue
        if m["end"] or m["end2"]:
            if tag == "a":
                in_link = False
            elif tag in _BLOCKS and tag != "body":
                close({tag})
        elif tag in _SKIPPED:
            end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            in_link = True
        elif tag == "br":
            pieces.append(" ")
            breaks += 1
        elif tag == "body":  # the root stands for it
            pass
        elif tag in _BLOCKS:
            flush()
            if tag in _SIBLINGS:
                close(*_SIBLINGS[tag])
            close({"p"})
            if tag != "hr":
                nodes.append(Node(tag, stack[-1], len(stack), _roles(tag, m["attributes"] or "")))
                stack.append(len(nodes) - 1)
                opened[tag] += 1
    if at < len(html):
        pieces.append(html[at:])
    flush()
    return page


#: What ``features`` says of each node, before the flags for roles and tags.
MEASURES = (
    "depth", "chars", "link_share", "chars_a_node", "chars_a_text", "sentences", "paragraphs", "items", "headings", "page_share",
    "parent_share", "begins", "place", "siblings", "alike_siblings", "sibling_chars", "before_chars", "after_chars", "breaks",
)
_KINDS = ("p", "li", "heading", "#text", "div", "section", "ul", "td", "blockquote")


def features(pages: list[Page]) -> np.ndarray:
    """A row for each node of all pages: how dense its subtree is in text and
    links, how it stands among its siblings, its depth, and the roles named by
    its own attributes, by those of its ancestors and by those below it."""
    nodes = [x for page in pages for x in page.nodes]
    n, sizes = len(nodes), np.array([len(page.nodes) for page in pages], np.int64)
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)  # each node's root
    parent = np.fromiter((x.parent for x in nodes), np.int64, n)
    root, up = parent < 0, np.maximum(parent, 0) + first
    depth = np.fromiter((x.depth for x in nodes), np.int64, n)
    tags = {}
    tag = np.fromiter((tags.setdefault("heading" if x.tag in _HEADINGS else x.tag, len(tags)) for x in nodes), np.int64, n)
    kind = tag[:, None] == np.array([tags.get(k, -1) for k in _KINDS])
    own = np.zeros((n, len(ROLES)), bool)
    for i, x in enumerate(nodes):
        for role in x.roles:
            own[i, role] = True
    chars = np.fromiter((len(x.text) for x in nodes), np.int64, n)
    sentences = np.fromiter((len(_SENTENCE.findall(x.text)) if x.text else 0 for x in nodes), np.int64, n)
    links, breaks = (np.fromiter((getattr(x, name) for x in nodes), np.int64, n) for name in ("links", "breaks"))

    # a subtree is the stretch up to the next node that is no deeper
    end = np.arange(1, n + 1).tolist()
    for i, above in zip(range(n - 1, -1, -1), up[::-1].tolist()):
        if end[i] > end[above]:
            end[above] = end[i]
    each = np.column_stack([chars, links, chars > 0, sentences, kind[:, 0] & (chars > 0), kind[:, 1], kind[:, 2], breaks, own])
    upto = np.vstack([np.zeros(each.shape[1], np.int64), np.cumsum(each, axis=0, dtype=np.int64)])
    end = np.array(end, np.int64)
    total = upto[end] - upto[:n]
    size, links, texts, sentences, paragraphs, items, headings, breaks = total[:, :8].T
    count, safe, whole = end - np.arange(n), np.maximum(size, 1), np.maximum(size[first], 1)
    inherited = own.copy()
    for level in range(1, int(depth.max(initial=0)) + 1):
        at = np.flatnonzero((depth == level) & ~root)
        inherited[at] |= inherited[up[at]]

    family = np.where(root, -1 - np.arange(n), up)
    order = np.argsort(family, kind="stable")  # siblings side by side
    new = np.append(True, family[order][1:] != family[order][:-1])[:n]
    group = np.cumsum(new) - 1
    begin, many = np.flatnonzero(new), np.bincount(group)
    siblings, place = np.ones(n), np.zeros(n)
    siblings[order], place[order] = many[group], (np.arange(n) - begin[group]) / many[group]
    around, before, after = np.zeros(n), np.zeros(n), np.zeros(n)
    own_size = size[order]
    around[order] = (np.bincount(group, own_size)[group] - own_size) / np.maximum(many[group] - 1, 1)
    before[order] = np.where(new, 0, np.append(0, own_size[:-1]))
    after[order] = np.where(np.append(new[1:], True), 0, np.append(own_size[1:], 0))
    _, same, often = np.unique(up * len(tags) + tag, return_inverse=True, return_counts=True)

    measures = np.column_stack([
        depth, np.log1p(size), links / safe, size / count, size / np.maximum(texts, 1), 100 * sentences / safe, np.log1p(paragraphs), items / count,
        headings / count, size / whole, size / np.maximum(size[up], 1), (upto[:n, 0] - upto[first, 0]) / whole, place, np.log1p(siblings),
        often[same] / siblings, np.log1p(around), np.log1p(before), np.log1p(after), breaks / np.maximum(texts, 1),
    ])
    return np.column_stack([measures, own, inherited[up] & ~root[:, None], total[:, 8:] > own, kind]).astype(np.float64)
