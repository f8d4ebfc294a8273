"""Strict, incremental reading of one Atom feed document.

Spark's XML reader matches elements by local name and accepts content after the root
element, so documents are read on the executors with expat, which rejects anything that is
not one well-formed document. A first pass only checks the document and counts its entries.
A second pass hands out one entry after the other, so memory holds the document and a few
entries, however many it has.
"""

import sys
from collections.abc import Iterator
from xml.parsers import expat

from pyspark import cloudpickle

ATOM_NS = "http://www.w3.org/2005/Atom"
EXT_NS = "http://example.org/schemas/atom-ext"

# Reasons a whole document is set aside, checked in this order.
EMPTY = "empty"
NOT_UTF8 = "not_utf8"
MALFORMED = "malformed"

_CHUNK = 1 << 16


def _names(*fields: str, namespace: str) -> dict[str, str]:
    """Field by the name that expat gives its element."""
    return {f"{namespace} {field}": field for field in fields}


_ENTRY, _AUTHOR, _CATEGORY = (f"{ATOM_NS} {name}" for name in ("entry", "author", "category"))
_PRIMARY = f"{EXT_NS} primary_category"
_ENTRY_TEXTS = _names("id", "title", "summary", "published", "updated", namespace=ATOM_NS) | _names(
    "doi", "journal_ref", "comment", namespace=EXT_NS
)
_AUTHOR_TEXTS = _names("name", namespace=ATOM_NS) | _names("affiliation", namespace=EXT_NS)
_STRIPPED = {"title", "summary"}


class _Reader:
    """Collects the entries of a feed from expat's events.

    The first element of a name gives a field its text, up to that element's first child.
    """

    def __init__(self, count_only: bool = False):
        self.count, self.done = 0, []
        self.depth = 0
        self.texts = self.author = self.collecting = None
        self.parser = expat.ParserCreate(namespace_separator=" ")
        self.parser.StartElementHandler = self._count if count_only else self._start
        self.parser.EndElementHandler = self._leave if count_only else self._end
        self.parser.SkippedEntityHandler = self._unknown_entity
        if not count_only:
            self.parser.buffer_text = True
            self.parser.CharacterDataHandler = self._text

    def _unknown_entity(self, name: str, is_parameter: bool) -> None:
        if not is_parameter:
            raise expat.ExpatError(f"undefined entity {name}")

    def _count(self, name: str, attributes: dict) -> None:
        self.depth += 1
        self.count += self.depth == 2 and name == _ENTRY

    def _leave(self, name: str) -> None:
        self.depth -= 1

    def _collect(self, texts: dict, field: str) -> None:
        if field not in texts:
            texts[field] = self.collecting = []

    def _start(self, name: str, attributes: dict) -> None:
        self.depth += 1
        self.collecting = None
        if self.depth == 2 and name == _ENTRY:
            self.texts, self.authors, self.terms, self.primary = {}, [], [], None
        elif self.texts is None:
            return
        elif self.depth == 3:
            if name in _ENTRY_TEXTS:
                self._collect(self.texts, _ENTRY_TEXTS[name])
            elif name == _AUTHOR:
                self.author = {}
                self.authors.append(self.author)
            elif name == _CATEGORY:
                self.terms.append(attributes.get("term"))
            elif name == _PRIMARY and self.primary is None:
                self.primary = attributes.get("term", "")
        elif self.depth == 4 and self.author is not None and name in _AUTHOR_TEXTS:
            self._collect(self.author, _AUTHOR_TEXTS[name])

    def _text(self, data: str) -> None:
        if self.collecting is not None:
            self.collecting.append(data)

    def _end(self, name: str) -> None:
        self.collecting = None
        if self.depth == 3:
            self.author = None
        elif self.depth == 2 and self.texts is not None:
            self.done.append(self._record())
            self.texts = None
        self.depth -= 1

    def _record(self) -> dict:
        record = {field: "".join(self.texts.get(field, ())) for field in _ENTRY_TEXTS.values()}
        for field in _STRIPPED:
            record[field] = record[field].strip()  # also takes U+001C to U+001F
        people = [tuple("".join(a.get(f, ())) for f in ("name", "affiliation")) for a in self.authors]
        return record | {
            "primary_category": self.primary or "",
            "authors": [name for name, _ in people if name],
            "affiliations": [place for _, place in people if place],
            "categories": [term for term in self.terms if term],
            "authorships": [{"name": n, "affiliation": place or None} for n, place in people if n],
        }

    def read(self, text: str) -> Iterator[dict]:
        for at in range(0, len(text), _CHUNK):
            self.parser.Parse(text[at : at + _CHUNK], False)
            yield from self.done
            self.done.clear()
        self.parser.Parse("", True)


def parse_feed(data: bytes | None) -> tuple[str | None, int, Iterator[dict]]:
    """(reason, number of entries, entries) of one document given as bytes.

    The reason is null for a readable document. Entries are the root's children named
    entry in the Atom namespace, in document order; nested or foreign ones are ignored.
    """
    if not data:
        return EMPTY, 0, iter(())
    try:
        text = bytes(data).decode("utf-8").removeprefix("﻿")
    except UnicodeDecodeError:
        return NOT_UTF8, 0, iter(())
    counted = _Reader(count_only=True)
    try:
        for _ in counted.read(text):
            pass
    except expat.ExpatError:
        return MALFORMED, 0, iter(())
    return None, counted.count, _Reader().read(text)


# Ship this module's code inside the serialized tasks, so executors need no
# installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
