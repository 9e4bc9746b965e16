"""Parse a possibly malformed HTML page into text blocks and their containers."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

# HTML element categories.
_VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = set("iframe noembed noframes noscript script style textarea title".split())
_PARAGRAPHS = set(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr legend li p pre summary".split()
)
_CONTAINERS = set(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu nav ol "
    "section table td th tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_ENDS["tr"] = {"td", "th", "tr"}

# Tags and ARIA roles that are always boilerplate, and class/id keywords that suggest boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button canvas dialog footer menu nav object select svg template".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment "
    "commentlist comments consent cookie cookies disqus foot footer gdpr login masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply respond share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class name prefixes that describe the page or its layout, as in "has-sidebar".
_MODIFIER_WORDS = set("category has is no tag with without".split())
# Keywords that distinguish an article header from a page header.
_ARTICLE_WORDS = set("article content entry post story".split())

CONTENT, SUSPECT, FURNITURE = range(3)

# Matches a comment, declaration or tag. Unterminated markup consumes the remaining input to avoid rescanning it.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"""
    r"""|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_ENDS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT
}
_HIDING_STYLE = re.compile(
    r"(?<![\w-])(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.IGNORECASE
)
_LONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Container:
    """An HTML element that groups text blocks."""

    parent: "Container | None"
    tag: str
    label: str  # Tag and first class with numeric ids stripped, so it is stable across pages sharing a template.
    path: int  # Hash of the labels from the root to this element.
    role: int


class Block(NamedTuple):
    text: str
    link_chars: int
    links: int
    is_headline: bool
    container: Container


class _OpenElement(NamedTuple):
    """An entry on the open-element stack, with the parser state that applies to its contents."""

    tag: str
    block_tag: str
    container: Container
    is_dropped: bool = False
    in_link: bool = False
    in_article: bool = False


class Page:
    """A parsed page: `blocks` in document order and `containers` in preorder, both excluding definite boilerplate."""

    def __init__(self, html: str):
        self.containers = [Container(None, "body", "body", 0, CONTENT)]
        self.blocks: list[Block] = []
        self._open = [_OpenElement("body", "body", self.containers[0])]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._links = 0
        for text, is_end_tag, tag, attributes in _tokenize_html(html):
            if text and not self._open[-1].is_dropped:
                self._parts.append(
                    unescape(_LONG_NUMBER.sub(r"&#\1", text)) if "&" in text else text
                )
                self._link_chars += len(text.strip()) if self._open[-1].in_link else 0
            if tag == "br":
                self._parts.append(" ")
            elif is_end_tag:
                self._close(tag)
            elif tag not in ("", "html", "head", "body"):
                self._start(tag, attributes)
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        is_block = tag in _PARAGRAPHS or tag in _CONTAINERS
        if is_block:
            self._close("p")
            while self._open[-1].block_tag in _IMPLIED_ENDS.get(tag, ()):
                self._close(self._open[-1].block_tag)
            self._end_block()
        elif tag == "a":
            self._close("a")
        if (
            tag in _VOID
            or tag in _RAW_TEXT
            or tag == "svg"
            and attributes.endswith("/")
        ):
            return

        parent = self._open[-1]
        label, role, is_link = _classify_element(tag, attributes, parent.in_article)
        # Inside code, classes such as "comment" come from syntax highlighting and do not indicate boilerplate.
        in_code = self._open_tags["pre"] + self._open_tags["code"] > 0
        is_suspect_text = role == SUSPECT and tag not in _CONTAINERS and not in_code
        is_dropped = parent.is_dropped or role == FURNITURE or is_suspect_text
        if not (is_block or is_dropped or tag in ("a", "code")):
            return  # Skip inline formatting so a misplaced end tag cannot truncate the article.
        container = parent.container
        if tag in _CONTAINERS and not is_dropped:
            path = xxhash.xxh64_intdigest(label.encode(), container.path) >> 1
            container = Container(container, tag, label, path, role)
            self.containers.append(container)
        self._links += is_link and not is_dropped
        in_link = parent.in_link or is_link
        in_article = parent.in_article or tag in ("article", "main")
        self._open.append(
            _OpenElement(
                tag,
                tag if is_block else parent.block_tag,
                container,
                is_dropped,
                in_link,
                in_article,
            )
        )
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its open descendants."""
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            if self._open[-1].tag == self._open[-1].block_tag:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if self._parts:
            element = self._open[-1]
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    Block(
                        text,
                        self._link_chars,
                        self._links,
                        element.block_tag == "h1",
                        element.container,
                    )
                )
            self._parts, self._link_chars, self._links = [], 0, 0


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield `(preceding_text, is_end_tag, tag, attributes)` for each tag, then a final entry for trailing text."""
    position = 0
    while match := _MARKUP.search(html, position):
        slash, tag, attributes = match.groups("")
        tag = tag.lower()
        yield html[position : match.start()], bool(slash), tag, attributes
        position = match.end()
        if tag in _RAW_TEXT and not slash:
            position = _RAW_ENDS[tag].search(html, position).end()
    yield html[position:], False, "", ""


def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, int, bool]:
    """Return `(label, role, is_link)` for an element."""
    if not attributes:
        return *_classify_by_class_and_id(tag, "", "", in_article), False
    parsed_attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    label, role = _classify_by_class_and_id(
        tag, parsed_attrs.get("class", ""), parsed_attrs.get("id", ""), in_article
    )
    is_hidden = "hidden" in parsed_attrs or _HIDING_STYLE.search(
        parsed_attrs.get("style", "")
    )
    if is_hidden or parsed_attrs.get("role", "").lower() in _BOILERPLATE_ROLES:
        role = FURNITURE
    return label, role, tag == "a" and "href" in parsed_attrs


@lru_cache(maxsize=4096)
def _classify_by_class_and_id(
    tag: str, classes: str, element_id: str, in_article: bool
) -> tuple[str, int]:
    # Only use container ids: a heading's id is generated from its text and does not indicate its role.
    names = classes.split() + (element_id.split() if tag in _CONTAINERS else [])
    tokenized_names = [
        [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)]
        for name in names
    ]
    words = {
        word
        for tokens in tokenized_names
        if tokens and tokens[0] not in _MODIFIER_WORDS
        for word in tokens
    }
    is_page_header = not in_article and words.isdisjoint(_ARTICLE_WORDS)
    if tag in _BOILERPLATE_TAGS or tag == "header" and is_page_header:
        role = FURNITURE
    elif (
        tag == "form"
        or words & _BOILERPLATE_WORDS
        or "header" in words
        and is_page_header
    ):
        role = SUSPECT
    else:
        role = CONTENT
    return (
        ".".join([tag, *(re.sub(r"[-_]\d+|\d{3,}", "", name) for name in names[:1])]),
        role,
    )
