"""Tokenize HTML into a flat sequence of tag and text tokens with structural features. Tolerates malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML elements grouped by their role in page layout.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table td th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
OPTIONAL_END_TAGS = frozenset("dd dt li option p td th tr".split())
NON_RENDERED_TAGS = "script|style|title|textarea|noscript|template|iframe"
CONTENT_TAGS = frozenset(["article", "main"])
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select svg".split()
)
# Class, id or role keywords that indicate boilerplate. ASIDE_WORDS also mark any nested article as boilerplate.
ASIDE_WORDS = frozenset(
    "aside comment comments related replies reply respond teaser".split()
)
BOILERPLATE_WORDS = ASIDE_WORDS | frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer"
    " header masthead menu modal nav navbar navigation newsletter notice pagination popup promo share sidebar social"
    " sponsor sponsored subscribe widget".split()
)

# Every alternative also terminates at end of input, so no match fails late and parsing takes linear time.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|({NON_RENDERED_TAGS})(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.IGNORECASE | re.DOTALL,
)
_CLASS_ID_ROLE_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
# Classes such as has-sidebar or tag-social describe an element's contents or topic, not its role.
_LAYOUT_FLAG = re.compile(
    r"\b(?:(?:has|no|with|without|tag|category)[-_]|content-sidebar|comments-(?:open|closed))[\w-]*",
    re.IGNORECASE,
)
_HIDDEN = re.compile(
    r"""\A(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden(?![\w-])|display\s*+:\s*+none""",
    re.IGNORECASE,
)
_FORM = re.compile(r"<form(?![^\s>]).*?(?:</form\s*>|\Z)", re.IGNORECASE | re.DOTALL)
_CONTENT_ROLE = re.compile(
    r"""\b(?:role|itemprop)\s*=\s*["']?(?:main|article)""", re.IGNORECASE
)
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile("&#(0*+)([0-9]{0,8})[0-9]*")

OPEN = "open"
CLOSE = "close"
TEXT = "text"
LINK = "link"


class Feature(NamedTuple):
    """Features used to score a token. ``element`` is the tag name, or the enclosing block's tag for text tokens."""

    kind: str
    element: str
    furniture: str
    name: str


class Token(NamedTuple):
    """A tag, or the decoded text up to the next tag, at ``position`` in the page.

    A tag is ``enclosed`` if an ``article`` element is open both before and after it.
    """

    position: int
    feature: Feature
    text: str = ""
    enclosed: bool = False


class _Element(NamedTuple):
    tag: str
    block: str
    furniture: str
    name: str
    in_article: bool


def tokenize(html: str) -> Iterator[Token]:
    """Yield a page's tag and text tokens, skipping comments, declarations and non-rendered elements such as scripts."""
    stack, open_tags, cursor = [_Element("", "body", "", "", False)], Counter(), 0
    wrapper_form_start = _find_page_wrapper_form(html)

    def make_text_token(end: int) -> Token:
        parent, text = stack[-1], html[cursor:end]
        feature = Feature(
            LINK if open_tags["a"] else TEXT,
            parent.block,
            parent.furniture,
            parent.name,
        )
        return Token(cursor, feature, _decode_char_refs(text) if "&" in text else text)

    def close_element(tag: str) -> _Element:
        while True:
            element = stack.pop()
            open_tags[element.tag] -= 1
            if element.tag == tag:
                return element

    for match in _MARKUP.finditer(html):
        if match.start() > cursor:
            yield make_text_token(match.start())
        cursor = match.end()
        _, closing, tag, attributes = match.groups()
        if not tag or match.start() == wrapper_form_start:
            continue
        tag, was_in_article = tag.lower(), stack[-1].in_article
        if closing:
            element = close_element(tag) if open_tags[tag] else stack[-1]
        else:
            if (
                tag in OPTIONAL_END_TAGS
                and stack[-1].block == tag
                or tag == "a"
                and open_tags[tag]
            ):
                close_element(tag)
            element = _create_child_element(stack[-1], tag, attributes)
            if tag not in VOID_TAGS and (
                tag in BLOCK_TAGS or not attributes.endswith("/")
            ):
                stack.append(element)
                open_tags[tag] += 1
        feature = Feature(
            CLOSE if closing else OPEN, tag, element.furniture, element.name
        )
        yield Token(match.start(), feature, "", was_in_article and stack[-1].in_article)
    if cursor < len(html):
        yield make_text_token(len(html))


def _find_page_wrapper_form(html: str) -> int | None:
    """Return the offset of a form wrapping all page text, if any. Some frameworks emit one; it is not boilerplate."""
    form = _FORM.search(html)
    return (
        form.start()
        if form
        and not _MARKUP.sub("", html[: form.start()] + html[form.end() :]).strip()
        else None
    )


def _create_child_element(parent: _Element, tag: str, attributes: str) -> _Element:
    """Create an element that inherits the properties of ``parent`` unless its tag or attributes override them."""
    use_attributes = attributes and tag not in ("html", "body")
    identifiers = use_attributes and " ".join(
        _CLASS_ID_ROLE_ATTRIBUTE.findall(attributes)
    )
    words = (
        [word.lower() for word in _NAME_PART.findall(_LAYOUT_FLAG.sub("", identifiers))]
        if identifiers
        else []
    )
    boilerplate_type = parent.furniture
    if boilerplate_type not in ASIDE_WORDS:
        hints = [word for word in words if word in BOILERPLATE_WORDS] + [tag] * (
            tag in BOILERPLATE_TAGS
        )
        if tag in CONTENT_TAGS or _CONTENT_ROLE.search(attributes):
            boilerplate_type = next((hint for hint in hints if hint in ASIDE_WORDS), "")
        elif hints and not (parent.in_article and set(hints) == {"header"}):
            boilerplate_type = hints[0]
        elif use_attributes and _HIDDEN.search(attributes):
            boilerplate_type = "hidden"
    name = "-".join(words[:3]) or ("" if tag in CONTENT_TAGS else parent.name)
    block = tag if tag in BLOCK_TAGS else parent.block
    return _Element(
        tag, block, boilerplate_type, name, parent.in_article or tag == "article"
    )


def _decode_char_refs(text: str) -> str:
    """Decode character references. Numeric ones are truncated first, as Python rejects very long integer strings."""
    return unescape(
        _OVERLONG_REFERENCE.sub(lambda match: f"&#{match[1][:1]}{match[2]}", text)
    )
