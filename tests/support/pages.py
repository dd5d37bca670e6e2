"""Reference parser for listing pages that builds and searches a full DOM tree using ``html.parser``."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser


@dataclass(eq=False)
class Element:
    tag: str
    classes: set[str]
    children: list[Element | str] = field(default_factory=list)

    def descendants(self) -> Iterator[Element]:
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def select(self, selector: str) -> list[Element]:
        matches = {self}
        for class_selector in selector.split():
            required_classes = set(class_selector[1:].split("."))
            matches = {
                node
                for ancestor in matches
                for node in ancestor.descendants()
                if required_classes <= node.classes
            }
        return [element for element in self.descendants() if element in matches]

    def text(self) -> str:
        return "".join(
            child if isinstance(child, str) else child.text() for child in self.children
        )

    def first_text(self, selector: str) -> str | None:
        return next((element.text().strip() for element in self.select(selector)), None)


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element("", set())]

    def handle_starttag(self, tag, attributes):
        if tag in ("p", "li") and self.open[-1].tag == tag:
            self.open.pop()
        element = Element(tag, set((dict(attributes).get("class") or "").split()))
        self.open[-1].children.append(element)
        if tag not in ("br", "meta", "img"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def parse(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def parse_offices(pages: list[dict]) -> list[dict]:
    """Return the deduplicated field offices and all sub-offices, with every directory column."""
    cards = [
        (page["listing"], card)
        for page in pages
        for card in parse(page["html"]).select(".grid__content")
    ]
    distinct_offices = {
        tuple(_parse_field_office(card).items())
        for listing, card in cards
        if listing == "field"
    }
    offices = [dict(items) for items in distinct_offices]
    for office in offices:
        office["office_name"] = office["office_name"] and office["office_name"].replace(
            "St Paul", "St. Paul", 1
        )
    return offices + [
        _parse_sub_office(card) for listing, card in cards if listing == "sub"
    ]


def _parse_field_office(card: Element) -> dict:
    short_name = card.first_text(".field-content")
    return _parse_location(card, "area of responsibility:", "email:") | {
        "sub_office": False,
        "office_name": card.first_text(".views-field.views-field-title"),
        "office_name_short": short_name,
        "agency": short_name and short_name.rpartition("-")[2].lstrip(),
        "field_office_name": None,
    }


def _parse_sub_office(card: Element) -> dict:
    return _parse_location(card, "area coverage:", "appointment times:") | {
        "sub_office": True,
        "office_name": card.first_text(
            ".views-field.views-field-field-field-office-location"
        ),
        "office_name_short": None,
        "agency": "ERO",
        "field_office_name": card.first_text(
            ".views-field.views-field-field-field-office-name"
        ),
    }


def _parse_location(card: Element, start_label: str, end_label: str) -> dict:
    after_label = re.split(
        f"(?i){start_label}",
        card.first_text(".views-field.views-field-body .field-content") or "",
    )[1:]
    lines = [
        line
        for line in map(card.first_text, (".address-line1", ".address-line2"))
        if line is not None
    ]
    street = re.sub(r"^[^0-9]*", "", " ".join(lines)) if lines else None
    city, state, zip_code = map(
        card.first_text, (".locality", ".administrative-area", ".postal-code")
    )
    return {
        "area": (
            " ".join(re.split(f"(?i){end_label}", after_label[0])[0].split())
            if after_label
            else None
        ),
        "address": street,
        "city": city,
        "state": state,
        "zip_4": zip_code,
        "zip": zip_code[:5] if re.match("[0-9]{5}", zip_code or "") else None,
        "address_full": (
            None
            if None in (street, city, state, zip_code)
            else f"{street}, {city}, {state} {zip_code}"
        ),
    }
