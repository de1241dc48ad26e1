"""Tokenize possibly malformed HTML into balanced block tags and text blocks, in linear time."""

import html
import re
from collections.abc import Iterator

OPEN, CLOSE, TEXT, LINKS = "<", ">", "#text", "#links"
# Label prefix for elements whose markup identifies them as boilerplate.
BOILERPLATE = "!"

# Element names from the HTML standard, grouped by how they are rendered and parsed.
PROSE_TAGS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre "
    "summary ul".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_LAYOUT_TAGS = frozenset(
    "article center details div fieldset main section table tbody td tfoot th thead tr".split()
)
_BLOCK_TAGS = PROSE_TAGS | _BOILERPLATE_TAGS | _LAYOUT_TAGS
_RAW_TAGS = "script style textarea".split()
_INVISIBLE_TAGS = (
    "audio button canvas iframe noscript object select svg template title video".split()
)
_CLOSED_BY = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th tr",
    "th": "td th tr",
    "tr": "tr",
}

# Words in ids, classes and ARIA roles that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog disqus foot footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sharing side sidebar social sponsor sponsored subscribe "
    "widget".split()
)
# Class names with these prefixes describe a state or a topic, not the element's role.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")

_MAX_DEPTH = 64
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z))",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE)
    for tag in _RAW_TAGS + _INVISIBLE_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_SERIAL_NUMBER = re.compile(r"[-_][0-9]{3,}$")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def tokenize(page: str) -> Iterator[tuple[str, str]]:
    """Yield (kind, value) tokens: OPEN or CLOSE with a label, TEXT or LINKS with plain text.

    Inline elements are merged into their block, which is LINKS if it is mostly link text. Missing
    end tags are inserted and unmatched ones dropped. Very deep nesting is flattened without losing
    text.
    """
    stack = []
    fragments = []
    link_chars = 0
    in_link = False
    excess_depth = 0
    for text, is_end_tag, tag, attributes in _iter_visible_tags(page):
        if text:
            fragments.append(_safe_unescape(text))
            link_chars += len(fragments[-1].strip()) * in_link
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        if tag not in _BLOCK_TAGS and tag not in ("br", "hr", None):
            continue
        if fragments and (block := " ".join("".join(fragments).split())):
            yield LINKS if 2 * link_chars > len(block) else TEXT, block
        fragments, link_chars = [], 0
        if tag not in _BLOCK_TAGS:
            continue
        if excess_depth or (len(stack) == _MAX_DEPTH and not is_end_tag):
            excess_depth = max(
                excess_depth + (tag in _LAYOUT_TAGS) * (-1 if is_end_tag else 1), 0
            )
        elif is_end_tag:
            while tag in stack:
                yield CLOSE, ""
                if stack.pop() == tag:
                    break
        else:
            while stack and (
                stack[-1] == "p" or tag in _CLOSED_BY.get(stack[-1], "").split()
            ):
                yield CLOSE, stack.pop()
            stack.append(tag)
            yield OPEN, _build_label(tag, attributes, "article" in stack[:-1])
    for tag in reversed(stack):
        yield CLOSE, tag


def tag_of(label: str) -> str:
    """Return the tag name of a label."""
    return label.lstrip(BOILERPLATE).partition(".")[0]


def _safe_unescape(text: str) -> str:
    """Unescape HTML entities, replacing oversized numeric references with U+FFFD.

    Python rejects integers with thousands of digits, which are not valid code points anyway.
    """
    return (
        html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)) if "&" in text else text
    )


def _iter_visible_tags(page: str) -> Iterator[tuple[str, bool, str | None, str]]:
    """Yield (preceding text, is_end_tag, tag, attributes), skipping comments and invisible content.

    The last item holds the trailing text, with None as its tag.
    """
    position, unclosed_tags = 0, set()
    while match := _MARKUP.search(page, position):
        slash, name, attributes = match.groups("")
        tag = name.lower()
        yield page[position : match.start()], bool(slash), tag, attributes
        position = match.end()
        if (
            tag in _END_TAG_PATTERNS
            and not slash
            and tag not in unclosed_tags
            and not attributes.endswith("/")
        ):
            if end_match := _END_TAG_PATTERNS[tag].search(page, position):
                position = end_match.end()
            elif tag in _RAW_TAGS:
                position = len(page)
            else:
                unclosed_tags.add(tag)
    yield page[position:], False, None, ""


def _build_label(tag: str, attributes: str, in_article: bool) -> str:
    """Build a label from the tag and its first class or id, stripping any trailing serial number."""
    if not attributes and tag not in _BOILERPLATE_TAGS:
        return tag
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    roles = (name for name in names if not name.startswith(_MODIFIER_PREFIXES))
    hints = {
        word.lower() for name in roles for word in _WORD.findall(name)
    } & _BOILERPLATE_WORDS
    hints |= {tag} & _BOILERPLATE_TAGS
    if in_article:
        hints.discard("header")
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    name = _SERIAL_NUMBER.sub("", names[0]) if names else ""
    return (
        f"{BOILERPLATE if hints or is_hidden else ''}{tag}{'.' if name else ''}{name}"
    )
