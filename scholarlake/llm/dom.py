"""The blocks of a web page, with the figures that tell main text from the rest."""

from __future__ import annotations

from html.parser import HTMLParser

import numpy as np

SILENT = set(
    "script style head title noscript template iframe svg object select textarea button label datalist".split()
)
IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set(
    "a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var"
    " label button".split()
)
CONTROLS = {"input", "select", "textarea", "button"}
CLOSED_BY_NEXT = {"p": "p", "li": "li", "dt": "dd", "dd": "dt", "tr": "tr", "td": "td", "th": "th"}
NO_PARAGRAPH_INSIDE = set(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre"
    " section table ul".split()
)
FIGURES = 15


def tokens(tag: str, names: str) -> list[str]:
    """A block's tag, in angle brackets, and the words of its class, id and role."""
    return [f"<{tag}>", *names.lower().replace("-", " ").replace("_", " ").split()]


class Page(HTMLParser):
    """Parses a page into blocks. Text keeps page order; markup inside a block is dropped.

    Every block has its parent's number, which is smaller than its own. Text that follows
    a child block still belongs to the parent. A head without an end tag ends where the body
    starts: at its tag, or at the first element or text that can't stand in a head.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names = ["body"], [-1], [""]
        self.texts: list[tuple[int, str]] = []  # block, text
        self.links, self.controls = [0], [0]  # characters in links, form controls
        self.open, self.blocks = ["body"], [0]
        self.silent = self.in_link = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1] == "head" and tag not in IN_HEAD:
            self._close("head")
        if tag in CONTROLS:
            self.controls[self.blocks[-1]] += 1
        if tag in ("html", "body"):
            return
        if tag == "wbr":  # a place where a word may break, not its end
            return
        if tag in VOID:
            self.texts.append((self.blocks[-1], " "))
            return
        if tag in NO_PARAGRAPH_INSIDE:
            self._close("p", "td li article section div blockquote")
        if tag in CLOSED_BY_NEXT:
            self._close(tag, "ul ol dl table article section div")
            self._close(CLOSED_BY_NEXT[tag], "ul ol dl table article section div")
        self.open.append(tag)
        self.silent += tag in SILENT
        self.in_link += tag == "a"
        if tag in INLINE or self.silent:
            self.blocks.append(self.blocks[-1])
            return
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self.texts.append((self.blocks[-1], " "))
        self.parents.append(self.blocks[-1])
        self.blocks.append(len(self.tags))
        self.tags.append(tag)
        self.names.append(named)
        self.links.append(0)
        self.controls.append(0)

    def _close(self, tag: str, barriers: str = "") -> None:
        """Close the innermost open `tag` and what it holds, unless a barrier is between."""
        stop = barriers.split()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at] == tag:
                for gone in self.open[at:]:
                    self.silent -= gone in SILENT
                    self.in_link -= gone == "a"
                if self.blocks[at] != self.blocks[at - 1]:
                    self.texts.append((self.blocks[at - 1], " "))
                del self.open[at:], self.blocks[at:]
                return
            if self.open[at] in stop:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close(tag, "article main section div td" if tag in INLINE | {"p"} else "")

    def handle_data(self, data: str) -> None:
        if self.open[-1] == "head" and data.strip():
            self._close("head")
        if not self.silent:
            self.texts.append((self.blocks[-1], data))
            if self.in_link:
                self.links[self.blocks[-1]] += len(data)

    def text(self, kept: np.ndarray) -> str:
        """The text of the kept blocks, with single spaces."""
        return " ".join("".join([text if kept[block] else " " for block, text in self.texts]).split())

    def features(self, odds: dict[str, float]) -> np.ndarray:
        """One row of `FIGURES` figures for each block.

        `odds` says of tokens how much they speak for main text; others count as neutral.
        """
        count = len(self.tags)
        parents = self.parents
        own, marks = np.zeros(count), np.zeros(count)
        for block, text in self.texts:
            own[block] += len(text)
            marks[block] += text.count(". ") + text.count(", ")
        sums = np.stack([own, marks, np.array(self.links, float), np.array(self.controls, float), np.ones(count)])
        depth, children, place = np.zeros(count), np.zeros(count), np.zeros(count)
        same: dict[tuple[int, str], int] = {}
        for block in range(1, count):
            parent = parents[block]
            depth[block] = depth[parent] + 1
            place[block] = children[parent]
            children[parent] += 1
            key = (parent, self.tags[block])
            same[key] = same.get(key, 0) + 1
        for block in range(count - 1, 0, -1):  # children come after their parents
            sums[:, parents[block]] += sums[:, block]
        text, marks, links, controls, blocks = sums
        above = np.maximum(parents, 0)
        siblings = np.maximum(children[above], 1)
        known = [[odds.get(t, 0.0) for t in tokens(*block)] for block in zip(self.tags, self.names)]
        return np.stack(
            [
                depth,
                np.log1p(text),
                np.log1p(text / blocks),  # density of the subtree
                links / np.maximum(text, 1),
                marks / np.maximum(text, 1),
                text / max(text[0], 1),
                text / np.maximum(text[above], 1),
                np.log1p(controls),
                np.log1p(siblings),
                place / siblings,
                [same.get((p, t), 1) for p, t in zip(parents, self.tags)] / siblings,
                np.log1p(blocks),
                [own[0] for own in known],
                [min(own[1:], default=0.0) for own in known],
                [max(own[1:], default=0.0) for own in known],
            ],
            axis=1,
        )
