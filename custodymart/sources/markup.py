"""Extract text from repeated elements in an HTML page. This module runs on Spark executors.

Spark's XPath functions require well-formed XML, which real pages are not. Only class selectors are
supported: ``.a.b`` is an element with both classes, and ``.a .b`` is a ``.b`` inside an ``.a``.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import pyarrow as pa

# Splitting on this pattern yields alternating text and tag tokens. Comments, scripts and styles are one tag each.
MARKUP_PATTERN = re.compile(
    r"""(<(?:
        !--.*?(?:-->|\Z)
      | script(?=[\s/>]).*?(?:</script\s*>|\Z)
      | style(?=[\s/>]).*?(?:</style\s*>|\Z)
      | /?[a-z][^>=]*(?:=\s*(?:"[^"]*"|'[^']*')?[^>=]*)*(?:>|\Z)
      | [!?][^>]*(?:>|\Z)
    ))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
TAG_NAME_PATTERN = re.compile(
    r"<(/?)(?!(?:script|style)[\s/>])([a-z][^\s/>]*)", re.IGNORECASE
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)

# The next three definitions follow the HTML standard. Void elements have no content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Block elements whose start tag implicitly closes an open paragraph.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split()
)
# Elements that prevent an enclosing list item or paragraph from being implicitly closed.
SCOPE_BOUNDARIES = {
    "li": ("ul", "ol", "menu", "table"),
    "p": ("button", "table", "td", "th"),
}

# Maximum number of pages whose records are held in memory as Python objects at once.
PAGES_PER_BATCH = 500

# The half-open range [start, end) of text token indexes that an element covers.
Span = list[int]
ClassSet = frozenset[str]


class RecordExtractor:
    """Extracts the text of the first descendant matching each selector from every ``card`` element."""

    def __init__(self, card: str, selectors: Sequence[str]):
        self._card = _parse_class_selector(card)
        self._paths = [
            [_parse_class_selector(step) for step in selector.split()]
            for selector in selectors
        ]
        self._wanted = {self._card}.union(*self._paths)
        # Cache parsed tags, since a site's pages reuse the same few dozen.
        self._read_tag = lru_cache(maxsize=4096)(self._parse_tag)

    def records(self, page: str) -> list[tuple[str | None, ...]]:
        """Return one tuple of field values per card, in document order. An empty selector matches the card itself."""
        tokens = MARKUP_PATTERN.split(page)
        texts = tokens[::2]
        spans = self._spans(tokens[1::2])

        def find_first_text(parent_span: Span, path: list[ClassSet]) -> str | None:
            start, end = parent_span
            if not path:
                return "".join(map(html.unescape, texts[start:end]))
            matches = spans[path[0]]
            for index in range(
                bisect_left(matches, [start + 1]), bisect_left(matches, [end])
            ):
                if (text := find_first_text(matches[index], path[1:])) is not None:
                    return text
            return None

        return [
            tuple([find_first_text(card, path) for path in self._paths])
            for card in spans[self._card]
        ]

    def _spans(self, tags: list[str]) -> dict[ClassSet, list[Span]]:
        """Map each selector's class set to the spans of its matching elements, in document order."""
        spans: dict[ClassSet, list[Span]] = {classes: [] for classes in self._wanted}
        open_names = ["#document"]
        open_spans: list[Span] = []
        for position, (tags_to_close, start_tag, matches) in enumerate(
            map(self._read_tag, tags), 1
        ):
            for name, boundaries in tags_to_close:
                if open_names[-1] == name or _has_element_in_scope(
                    name, open_names, boundaries
                ):
                    while open_names.pop() != name:
                        open_spans.pop()[1] = position
                    open_spans.pop()[1] = position
            if start_tag:
                span = [position, position]
                if start_tag not in VOID_ELEMENTS:
                    span[1] = len(tags) + 1
                    open_names.append(start_tag)
                    open_spans.append(span)
                for classes in matches:
                    spans[classes].append(span)
        return spans

    def _parse_tag(
        self, tag: str
    ) -> tuple[list[tuple[str, tuple]], str | None, list[ClassSet]]:
        """Return the elements a tag closes, the element it opens, and the selector class sets it matches."""
        name_match = TAG_NAME_PATTERN.match(tag)
        if not name_match:
            return [], None, []
        name = name_match[2].lower()
        if name_match[1]:
            return [(name, ())], None, []
        tags_to_close = [
            (element, SCOPE_BOUNDARIES[element])
            for element, applies in (
                ("li", name == "li"),
                ("p", name in BLOCK_ELEMENTS),
            )
            if applies
        ]
        class_values = (
            "".join(value)
            for key, *value in ATTRIBUTE_PATTERN.findall(tag, name_match.end())
            if key.lower() == "class"
        )
        classes = set(re.split(r"[ \t\n\f\r]+", html.unescape(next(class_values, ""))))
        return (
            tags_to_close,
            name,
            [class_set for class_set in self._wanted if class_set <= classes],
        )


def _has_element_in_scope(
    name: str, open_names: list[str], boundaries: tuple[str, ...]
) -> bool:
    """Return whether a ``name`` element is open with none of the scope ``boundaries`` open inside it."""
    return (
        name in open_names
        and next(
            element
            for element in reversed(open_names)
            if element in (name, *boundaries)
        )
        == name
    )


def _parse_class_selector(selector: str) -> ClassSet:
    if not re.fullmatch(r"(\.[\w-]+)+", selector):
        raise ValueError(f"Only class selectors are supported, not {selector!r}")
    return frozenset(selector[1:].split("."))


def extract_batches(
    batches: Iterator[pa.RecordBatch], card: str, fields: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    """Replace the ``html`` column of each batch with a ``records`` column."""
    extractor = RecordExtractor(card, list(fields.values()))
    records_type = pa.list_(pa.struct([(name, pa.string()) for name in fields]))
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_PER_BATCH):
            pages = batch.slice(start, PAGES_PER_BATCH)
            records = [
                extractor.records(page.as_py() or "") for page in pages.column("html")
            ]
            yield pages.append_column(
                "records", pa.array(records, records_type)
            ).drop_columns("html")
