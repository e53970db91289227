"""A forgiving reader of HTML: elements with digests of their subtrees, and their texts."""

from __future__ import annotations

import re
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?/][^>]*>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'<>]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]++)))?""")
_OPEN_END = re.compile(r"<[a-zA-Z/!?]")

#: Elements whose content is no markup; only their end tag ends them.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block of text.
BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section select
    summary table tbody tfoot thead tr ul""".split())
#: Elements that a new element of the same kinds closes, and the elements that protect them.
_SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
             "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: End tags inside these don't close what is outside.
_WALLS = frozenset("table td th caption object template".split())


class Element(NamedTuple):
    """Parents come before their children; the first element is the whole page."""
    tag: str
    attributes: str
    parent: int


class Tree(NamedTuple):
    elements: list[Element]
    #: 63-bit digest of each element's tag, texts and children; attributes don't count.  An
    #: element that holds nothing but one other has that one's digest.
    digests: list[int]
    #: (element, text) in page order; None as the text ends a block.
    texts: list[tuple[int, str | None]]


def attributes(element: Element) -> dict[str, str]:
    return {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(element.attributes)}


def parse(html: str) -> Tree:
    """The tree of ``html``.  Unclosed, misplaced and cut tags are tolerated."""
    elements, digests, texts = [Element("", "", -1)], [0], []
    state, single = [blake2b(digest_size=8)], [b""]  # single: the only child's digest, b"" if empty, None if there is more
    open_: list[int] = [0]
    lower, at = None, 0

    def close() -> None:
        node = open_.pop()
        own = state.pop().digest()
        digest = single.pop() or own
        digests[node] = int.from_bytes(digest) >> 1
        state[-1].update(b"<" + digest)
        single[-1] = digest if single[-1] == b"" else None
        if elements[node].tag in BLOCK:
            texts.append((node, None))

    def close_through(tags: set[str] | frozenset[str], walls: set[str] | frozenset[str]) -> None:
        for depth in range(len(open_) - 1, 0, -1):
            tag = elements[open_[depth]].tag
            if tag in tags:
                while len(open_) > depth:
                    close()
                return
            if tag in walls:
                return

    def add(text: str) -> None:
        if text and not text.isspace():
            text = unescape(text)
            texts.append((open_[-1], text))
            state[-1].update(b">" + " ".join(text.split()).encode("utf-8", "replace"))
            single[-1] = None
        elif text:
            texts.append((open_[-1], " "))

    while found := _TOKEN.search(html, at):
        add(html[at: found.start()])
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            close_through({tag}, _WALLS - {tag})
            continue
        if tag in BLOCK:
            close_through({"p"}, _WALLS)
        if tag in _SIBLINGS:
            close_through(*_SIBLINGS[tag])
        if tag in VOID:
            texts.append((open_[-1], None if tag == "hr" else " " if tag == "br" else ""))
            continue
        node = len(elements)
        elements.append(Element(tag, found[3], open_[-1]))
        digests.append(0)
        if tag in BLOCK:
            texts.append((node, None))
        elif tag in ("td", "th"):
            texts.append((node, " "))
        open_.append(node)
        state.append(blake2b(tag.encode("utf-8", "replace"), digest_size=8))
        single.append(b"")
        if tag in RAW:
            lower = html.lower() if lower is None else lower
            end = lower.find(f"</{tag}", at) if len(lower) == len(html) else html.find(f"</{tag}", at)
            at = len(html) if end < 0 else end
            close_through({tag}, frozenset())
    rest = html[at:]
    cut = _OPEN_END.search(rest)
    add(rest[: cut.start()] if cut else rest)
    while len(open_) > 1:
        close()
    digests[0] = int.from_bytes(state[0].digest()) >> 1
    return Tree(elements, digests, texts)
