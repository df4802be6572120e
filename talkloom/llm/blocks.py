"""Blocks of text on a web page, in page order, with the tags around them."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

#: Tags that do not end a block of text, those of formulas included.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr picture math mfrac mi mn mo mroot mrow ms msqrt mstyle msub msubsup msup "
                   "mtext semantics".split())
EMPTY = frozenset("area base col embed hr img input link meta param source track".split())
#: Elements whose text is not read.  They do not end the block around them either.
SILENT = frozenset("head script style template noscript title iframe object svg button annotation".split())
IN_HEAD = frozenset("title meta link style script base noscript template".split())
#: A start tag that ends an open element of its own group.
ENDS = {tag: group for group in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",)) for tag in group}


#: A comment, a declaration, or a tag: slash, name and attributes.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_RAW_END = {tag: re.compile(rf"</{tag}\b", re.I) for tag in ("script", "style")}


@dataclass(slots=True)
class Block:
    text: str
    path: str
    linked: float


class PageBlocks:
    """Collects the blocks of one page.  A block's path lists the open elements, each
    with the words of its class and id."""

    def __init__(self, html: str):
        self.blocks, self.open, self.parts, self.links, self.linked = [], [("", "", False)], [], 0, 0
        at = 0
        while m := _MARKUP.search(html, at):
            self.add_text(html[at:m.start()])
            at, tag = m.end(), (m[2] or "").lower()
            if m[1]:
                self.end_tag(tag)
            elif tag:
                self.start_tag(tag, m[3])
                if tag in _RAW_END:
                    end = _RAW_END[tag].search(html, at)
                    at = end.start() if end else len(html)
        self.add_text(html[at:])
        self.end_block()

    def add_text(self, text: str):
        if text and not self.open[-1][2]:
            text = unescape(text)
            self.parts.append(text)
            if self.links:
                self.linked += len(text)

    def end_block(self):
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append(Block(text, self.open[-1][1], min(1.0, self.linked / len(text))))
            self.parts, self.linked = [], 0

    def start_tag(self, tag: str, attributes: str):
        if tag == "br":
            self.parts.append(" ")
        elif tag in INLINE:
            self.links += tag == "a"
        elif tag in EMPTY:
            if tag == "hr":
                self.end_block()
        elif tag in SILENT or self.open[-1][2] and self.open[-1][0] != "head":
            self.open.append((tag, self.open[-1][1], True))
        else:
            self.end_block()
            last = self.open[-1][0]
            if last == "p" or last == "head" and tag not in IN_HEAD or last in ENDS.get(tag, ()):
                self.open.pop()
            path = f"{self.open[-1][1]} <{tag}>"
            if attributes:
                for names in _NAMES.findall(attributes):
                    path += " " + "".join(names).lower().replace("-", " ").replace("_", " ")
            self.open.append((tag, path, False))
            self.links = 0

    def end_tag(self, tag: str):
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        matching = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), None)
        if not self.open[matching or -1][2]:
            self.end_block()
        if matching:
            del self.open[matching:]
