"""Cutting an HTML page into its text blocks, each with the path of elements around it."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>?"
    r"|<[!?][^>]*>?",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that run within a line of text; any other one begins and ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code del dfn em font i img input ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose start ends an open one of the same kind.
SIBLINGS = frozenset("p li dt dd tr td th option".split())


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: float


def blocks(html: str) -> list[Block]:
    """Text blocks in page order; white space within one is a single space.

    Broken markup is read as far as it goes: unclosed elements end with the one around them."""
    found: list[Block] = []
    path: list[str] = []
    tags: list[str] = []
    pieces: list[str] = []
    links: list[int] = [0]

    def flush() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append(Block(tuple(path), text, min(1.0, links[0] / len(text))))
        pieces.clear()
        links[0] = 0

    def close(tag: str) -> None:
        while tags:
            path.pop()
            if tags.pop() == tag:
                return

    def add(text: str) -> None:
        pieces.append(text)
        if "a" in tags:
            links[0] += len(text)

    at = 0
    for m in _MARKUP.finditer(html):
        if m.start() > at:
            add(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag in ("br", "img", "input"):
                pieces.append(" ")
            elif m[2]:
                if tag in tags:
                    close(tag)
            else:
                tags.append(tag)
                path.append(tag)
            continue
        flush()
        if m[2]:
            if tag in tags:
                close(tag)
            continue
        if tag == "body" and "head" in tags:
            close("head")
        if tag in SIBLINGS and tag in tags[-6:]:
            close(tag)
        if tag not in VOID:
            names = " ".join(x or y or z for x, y, z in _NAMES.findall(m[4]))
            tags.append(tag)
            path.append(f"{tag} {names.lower()}" if names else tag)
    if at < len(html):
        add(html[at:])
    flush()
    return found
