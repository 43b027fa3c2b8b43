"""A lenient HTML parser that builds a tree of block-level elements and their text blocks."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Element categories, based on the HTML standard.
_RAW_TEXT = "script style title textarea iframe noembed noframes noscript".split()
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED = {"html", "head", "body"}
_PARAGRAPHS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address caption figcaption legend summary".split()
)
_BLOCKS = _PARAGRAPHS | set(
    """article aside center details dialog div dl fieldset figure footer form header hgroup main
    menu nav ol section table tbody td tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSES = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Tags, roles and class name keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising alertdialog banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies dialog footer masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sharing sidebar social sponsor sponsored subscribe""".split()
)
# Class names such as "has-sidebar" describe the page, not the element.
_MODIFIER_PREFIX = re.compile(r"(?:has|with|without|no|tag|category)[-_]")

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |({"|".join(_RAW_TEXT)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1(?=[\s/>])[^>]*>|\Z))
    |(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?
    |[!?/][^>]*>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")


@dataclass(eq=False)
class Element:
    """An HTML element.

    ``names`` holds its id, classes and role, with digits stripped because they often vary by page.
    ``is_furniture`` is true if the markup identifies the element as boilerplate or hidden.
    """

    tag: str
    parent: "Element | None" = None
    names: tuple[str, ...] = ()
    is_furniture: bool = False
    is_article: bool = False
    in_article: bool = False


@dataclass
class Page:
    """A parsed page: elements (parents first) and ``(element, text)`` blocks in document order."""

    elements: list[Element] = field(default_factory=lambda: [Element("body")])
    blocks: list[tuple[Element, str]] = field(default_factory=list)


def parse(markup: str) -> Page:
    """Parse any string as HTML.

    Inline tags are stripped, ``<br>`` ends a block, and end tags are optional.
    """
    page = Page()
    text_buffer = []
    open_counts = Counter()
    stack, hidden_inline = page.elements[:1], []

    def flush_block() -> None:
        if text := " ".join("".join(text_buffer).split()):
            page.blocks.append((stack[-1], text))
        text_buffer.clear()

    def close_element() -> str:
        open_counts[stack[-1].tag] -= 1
        return stack.pop().tag

    parts = _MARKUP.split(markup.removeprefix("\ufeff")) + [None] * 4
    for text, is_end, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text and not hidden_inline:
            text_buffer.append(html.unescape(text))
        if not tag or (tag := tag.lower()) in _IMPLIED:
            continue
        if tag in _VOID:
            if tag in ("br", "hr"):
                flush_block()
        elif tag not in _BLOCKS:
            _track_inline(hidden_inline, tag, is_end, attributes, len(stack))
        elif not is_end:
            flush_block()
            while stack[-1].tag == "p" or stack[-1].tag in _IMPLICITLY_CLOSES.get(
                tag, ()
            ):
                close_element()
            if hidden_inline and hidden_inline[0][1] > len(stack):
                hidden_inline.clear()
            stack.append(_build_element(tag, attributes, stack[-1]))
            page.elements.append(stack[-1])
            open_counts[tag] += 1
        else:
            flush_block()
            while open_counts[tag] and close_element() != tag:
                pass
            if hidden_inline and hidden_inline[0][1] > len(stack):
                hidden_inline.clear()
    flush_block()
    return page


def strip_declared_boilerplate(page: Page) -> Page:
    """Remove elements marked as boilerplate. If an article is declared, keep only its text."""
    elements_with_text = {element for element, _ in page.blocks}
    for element in reversed(page.elements[1:]):
        if element in elements_with_text:
            elements_with_text.add(element.parent)
    articles = [element for element in page.elements if element.is_article]
    articles = [element for element in articles if element in elements_with_text]

    # A form or a misleading class may wrap the whole page, so keep the main content's ancestors.
    main_elements = [element for element in articles if element.tag != "article"]
    retained = _non_boilerplate_elements(page, main_elements[:1])
    if not any(element in retained for element, _ in page.blocks):
        headings = [element for element, _ in page.blocks if element.tag == "h1"]
        retained = _non_boilerplate_elements(page, (articles or headings)[:1])

    articles = [element for element in articles if element in retained]
    content_elements = {element for element in articles if element.tag == "article"}
    content_elements = content_elements or set(articles) or set(page.elements[:1])
    for element in page.elements:
        if element.parent in content_elements and element in retained:
            content_elements.add(element)
    blocks = [
        (element, text) for element, text in page.blocks if element in content_elements
    ]
    return Page([element for element in page.elements if element in retained], blocks)


def _non_boilerplate_elements(
    page: Page, protected_elements: list[Element]
) -> set[Element]:
    retained = set(page.elements[:1])
    for element in protected_elements:
        while element:
            retained.add(element)
            element = element.parent
    for element in page.elements:
        if element.parent in retained and not element.is_furniture:
            retained.add(element)
    return retained


def _track_inline(
    hidden: list, tag: str, is_end: str, attributes: str, depth: int
) -> None:
    """Update the ``hidden`` stack so it is non-empty inside an inline boilerplate element."""
    if hidden and tag != hidden[0][0]:
        return
    if is_end:
        del hidden[-1:]
    elif not attributes.endswith("/") and (
        hidden or _build_element(tag, attributes).is_furniture
    ):
        hidden.append((tag, depth))


def _build_element(tag: str, attributes: str, parent: Element | None = None) -> Element:
    in_article = parent is not None and (parent.in_article or parent.is_article)
    is_boilerplate = tag in _BOILERPLATE_TAGS or (tag == "header" and not in_article)
    is_article, names = tag in ("article", "main"), []
    if attributes:
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        is_article |= attrs.get("role") == "main"
        is_boilerplate |= "hidden" in attrs or bool(
            _INVISIBLE.search(attrs.get("style", ""))
        )
        # Inline classes, such as a "comment" in highlighted code, say nothing about the layout.
        if parent is not None:
            raw_names = " ".join(
                attrs.get(name, "") for name in ("id", "class", "role")
            )
            names = [
                name
                for name in _DIGITS.sub("", raw_names).split()
                if not _MODIFIER_PREFIX.match(name)
            ]
            words = {word.lower() for word in _NAME_WORD.findall(" ".join(names))}
            is_boilerplate |= bool(words & _BOILERPLATE_WORDS) or (
                "header" in names and not in_article
            )
    return Element(
        tag, parent, tuple(sorted(names)), is_boilerplate, is_article, in_article
    )
