"""HTML pages as trees of blocks and the runs of text in them.

Only what shapes a page's blocks is kept: inline markup such as bold text or links
stays part of its run, and elements that are never shown are left out. End tags
may be missing, as browsers allow.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# A comment or declaration, else a tag; unclosed ones reach to the end. Quotes matter only after "=".
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)""", re.S
)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|itemprop|style|hidden)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=[\s/]|\Z)""", re.I)

#: Elements whose content is never text of the page. It has no markup of its own where the end tag alone ends it.
UNSEEN = {"script", "style", "template", "noscript", "title", "textarea", "svg", "math", "iframe", "object", "select", "video", "audio", "canvas"}
#: Elements inside a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike strong sub "
    "sup time tt u var wbr picture source".split()
)
VOID = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "track"}
#: Open elements that the start of another one closes, up to the element that holds them all.
CLOSED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
}


@dataclass
class Page:
    """Nodes in page order. A run of text has its text, and how many of its characters are links; a block has neither."""

    parents: list[int] = field(default_factory=list)
    tags: list[str] = field(default_factory=list)
    names: list[str] = field(default_factory=list)
    texts: list[str | None] = field(default_factory=list)
    linked: list[int] = field(default_factory=list)

    def add(self, parent: int, tag: str, names: str = "", text: str | None = None, linked: int = 0) -> int:
        self.parents.append(parent)
        self.tags.append(tag)
        self.names.append(names)
        self.texts.append(text)
        self.linked.append(linked)
        return len(self.parents) - 1


def named(attributes: str) -> str:
    """What an element is called: its class, id, role and property, and ``hidden`` where it is not shown."""
    found = []
    for name, *values in ATTRIBUTE.findall(attributes):
        value = "".join(values)
        if name.lower() == "hidden" or (name.lower() == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            found.append("hidden")
        elif name.lower() != "style":
            found.append(value)
    return " ".join(found)


def read_page(html: str) -> Page:
    """The page's tree. Its first node is the page itself."""
    page = Page()
    stack = [page.add(-1, "page")]
    open_tags = Counter()
    pieces: list[str] = []
    link, linked, at = False, 0, 0

    def end_run() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            page.add(stack[-1], "text", text=text, linked=min(linked, len(text)))
        pieces.clear()
        linked = 0

    def say(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text)
            pieces.append(text)
            linked += len(text) * link

    def close() -> None:
        open_tags[page.tags[stack.pop()]] -= 1

    while (tag := MARKUP.search(html, at)) is not None:
        say(html[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name, ends = tag[2].lower(), tag[1] == "/"
        if name in UNSEEN and not ends:
            after = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = after.end() if after else len(html)
        elif name == "a":
            link = not ends
        elif name == "br":
            pieces.append(" ")
        elif name in INLINE:
            pass
        elif ends:
            end_run()
            if open_tags[name]:
                while page.tags[stack[-1]] != name:
                    close()
                close()
        else:
            end_run()
            if page.tags[stack[-1]] == "p":
                close()
            closed, within = CLOSED_BY.get(name, ((), ()))
            if any(open_tags[c] for c in closed):
                k = len(stack) - 1
                while page.tags[stack[k]] not in closed and page.tags[stack[k]] not in within and k > 0:
                    k -= 1
                if page.tags[stack[k]] in closed:
                    while len(stack) > k:
                        close()
            if name not in VOID:
                stack.append(page.add(stack[-1], name, named(tag[3]) if tag[3] else ""))
                open_tags[name] += 1
    say(html[at:])
    end_run()
    return page
