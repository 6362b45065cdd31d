"""Rule-based field extraction from HTML pages.

Stored pages are not well-formed XML, and regular expressions cannot match nested ``div`` elements,
so pages are parsed with the standard library's HTML parser, in Arrow batches.
"""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from html.parser import HTMLParser
from operator import and_, or_

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# From the HTML standard: void elements, elements containing code rather than text, list
# containers, headings, foreign (XML) elements, and elements that implicitly close a paragraph.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CODE_TAGS = frozenset("script style".split())
_LIST_TAGS = frozenset("menu ol ul".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_FOREIGN_TAGS = frozenset("math svg".split())
_BLOCK_TAGS = frozenset(
    "address article aside blockquote dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section table ul".split()
)
# Python rejects integers with thousands of digits. Eight significant digits already exceed Unicode.
_LONG_CHARACTER_CODE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag and, optionally, by CSS class and id."""

    tag: str
    css_class: str | None = None
    element_id: str | None = None

    def accepts(self, tag: str, attributes: dict[str, str]) -> bool:
        return (
            tag == self.tag.lower()
            and (
                self.css_class is None
                or self.css_class in attributes.get("class", "").split()
            )
            and (self.element_id is None or self.element_id == attributes.get("id"))
        )


@dataclass(frozen=True)
class Rule:
    """Extraction rule for one field.

    Each selector in ``within`` narrows the search to its first match. Among descendants matching
    ``element``, ``pick`` selects the ``first``, the ``last`` or ``all``. The value is ``attribute``
    if set, otherwise the text, with entities decoded and whitespace preserved. Anything missing
    yields null, except that ``all`` yields an empty list if the scope exists but has no matches.
    """

    name: str
    element: Selector
    within: tuple[Selector, ...] = ()
    pick: str = "first"
    attribute: str | None = None

    def __post_init__(self) -> None:
        if self.pick not in ("first", "last", "all"):
            raise ValueError(
                f"Rule {self.name!r} must pick first, last or all, not {self.pick!r}."
            )


@dataclass(slots=True)
class _Element:
    """An HTML element with the index ranges of its descendant elements and text nodes."""

    tag: str
    attributes: dict[str, str]
    inner_start: int
    text_start: int
    inner_end: int | None = None
    text_end: int | None = None


class _Page(HTMLParser):
    """A parsed page's elements and text nodes, in document order."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements: list[_Element] = []
        self.texts: list[str] = []
        self.unclosed: list[_Element] = []
        self.unclosed_tags: Counter[str] = Counter()
        self.feed(_LONG_CHARACTER_CODE.sub(r"&#\1", html))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        if tag == "li" and self._in_list_item():
            self.handle_endtag("li")
        if (
            tag in _HEADING_TAGS
            and self.unclosed
            and self.unclosed[-1].tag in _HEADING_TAGS
        ):
            self.handle_endtag(tag)
        attributes = {name: value or "" for name, value in reversed(attrs)}
        element = _Element(tag, attributes, len(self.elements) + 1, len(self.texts))
        self.elements.append(element)
        self.unclosed.append(element)
        self.unclosed_tags[tag] += 1
        if tag in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Treat a self-closing tag as a plain start tag, except in embedded SVG or MathML."""
        self.handle_starttag(tag, attrs)
        if any(self.unclosed_tags[foreign_tag] for foreign_tag in _FOREIGN_TAGS):
            self.handle_endtag(tag)
        elif tag in _CODE_TAGS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag: str) -> None:
        matching_tags = _HEADING_TAGS if tag in _HEADING_TAGS else (tag,)
        while any(map(self.unclosed_tags.get, matching_tags)):
            element = self.unclosed.pop()
            self.unclosed_tags[element.tag] -= 1
            element.inner_end, element.text_end = len(self.elements), len(self.texts)
            if element.tag in matching_tags:
                break

    def handle_data(self, data: str) -> None:
        if not self.unclosed or self.unclosed[-1].tag not in _CODE_TAGS:
            self.texts.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises an error on most of these."""
        return self.parse_bogus_comment(i)

    def _in_list_item(self) -> bool:
        for element in reversed(self.unclosed):
            if element.tag == "li" or element.tag in _LIST_TAGS:
                return element.tag == "li"
        return False

    def _value(self, element: _Element, attribute: str | None) -> str | None:
        if attribute:
            return element.attributes.get(attribute.lower())
        return "".join(self.texts[element.text_start : element.text_end])

    def field(self, rule: Rule) -> list[str | None] | str | None:
        scope = self.elements
        for selector in rule.within:
            container = next(
                (e for e in scope if selector.accepts(e.tag, e.attributes)), None
            )
            if container is None:
                return None
            scope = self.elements[container.inner_start : container.inner_end]
        matches = [e for e in scope if rule.element.accepts(e.tag, e.attributes)]
        if rule.pick == "all":
            return [self._value(element, rule.attribute) for element in matches]
        if not matches:
            return None
        return self._value(matches[0 if rule.pick == "first" else -1], rule.attribute)


def _fields(html: str | None, rules: Sequence[Rule]) -> tuple:
    return (
        (None,) * len(rules) if html is None else tuple(map(_Page(html).field, rules))
    )


def _contains_rule_tags(rule: Rule, html: Column) -> Column:
    required_selectors = (
        rule.within if rule.pick == "all" else (rule.element, *rule.within)
    )
    has_tag = (
        html.rlike(rf"(?iu)<\Q{selector.tag}\E") for selector in required_selectors
    )
    return reduce(and_, has_tag, lit(True))


def extract_page_fields(html: Column, rules: Sequence[Rule]) -> Column:
    """Extract a struct with one field per rule. All fields are null for a null page.

    A page missing a required tag for every rule also yields nulls, without leaving the JVM.
    """
    spark_type = StructType(
        [
            StructField(
                rule.name,
                ArrayType(StringType()) if rule.pick == "all" else StringType(),
            )
            for rule in rules
        ]
    )
    arrow_type = to_arrow_type(spark_type)

    def extract(texts: pa.Array) -> pa.Array:
        return pa.array([_fields(text.as_py(), rules) for text in texts], arrow_type)

    may_match = reduce(or_, (_contains_rule_tags(rule, html) for rule in rules))
    return arrow_udf(extract, spark_type)(when(may_match, html))
