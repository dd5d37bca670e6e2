import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from custodymart.sources.markup import RecordExtractor
from tests.support.pages import parse


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<DIV CLASS='wide card'><b class=name>A &amp; B&nbsp;</b></div>",
            ["A & B\xa0"],
        ),
        (
            "<div class=card><b class=name>A<i>B</i><br>C</b><b class=name>second</b></div>",
            ["ABC"],
        ),
        ("<div class=card></div><b class=name>outside</b>", [None]),
        ("<div class='card name'>a card is not its own field</div>", [None]),
        (
            "<div class=card-wrap><div data-class=card><div title='class=card'><b class=name>x</b>",
            [],
        ),
        (
            "<!-- <div class=card> --><script>'<div class=card>'</script><style>a<b class=card></style>",
            [],
        ),
        (
            "<div class=card><b class=name>A<!-- no --><script>no</script>B</b></div>",
            ["AB"],
        ),
        ("<div title='a > b' class=card><b class=name>1 < 2</b></div>", ["1 < 2"]),
        (
            "<ul><li class=card>first<li class=card><b class=name>second</b></ul>",
            [None, "second"],
        ),
        ("<ul><li class=card><ul><li>inner<li class=name>kept</ul></ul>", ["kept"]),
        ("<div class=card><p class=name>one<p>two</div>", ["one"]),
        ("<div class=card><p class=name>one<div>two</div></div>", ["one"]),
        ("<div class=card><img class=name>text</div>", [""]),
        ("<div class=card></span><b class=name>cut off<a href='", ["cut off"]),
    ],
)
def test_extracts_records_from_irregular_html(page, expected):
    assert [
        name for (name,) in RecordExtractor(".card", [".name"]).records(page)
    ] == expected


def test_rejects_unsupported_selectors():
    with pytest.raises(ValueError, match="class selectors"):
        RecordExtractor(".card", ["div > .name"])


def element(classes: list[str], children: list[str]) -> str:
    return f'<div class="{" ".join(classes)}">{"".join(children)}</div>'


CSS_CLASSES = st.lists(st.sampled_from(["card", "a", "b"]), max_size=3)
NESTED_PAGES = st.recursive(
    st.sampled_from(["x", "y ", "&lt;", "<br>"]),
    lambda inner: st.builds(element, CSS_CLASSES, st.lists(inner, max_size=4)),
)


@settings(max_examples=300, deadline=None, database=None)
@given(NESTED_PAGES)
def test_nested_element_extraction_matches_dom_parser(body):
    page = element(["card"], [body])
    selectors = [".a", ".a.b", ".a .b", ".a .a .b"]
    expected = [
        tuple(
            next((node.text() for node in card.select(selector)), None)
            for selector in selectors
        )
        for card in parse(page).select(".card")
    ]
    assert RecordExtractor(".card", selectors).records(page) == expected
