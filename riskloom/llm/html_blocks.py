"""Split an HTML page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# A block's page region: declared main content, boilerplate, or neither.
CONTENT = "content"
FURNITURE = "furniture"
UNMARKED = "unmarked"

_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_OTHER_BLOCK_TAGS = frozenset(
    """address article body caption center dd details div dl dt fieldset figcaption figure header hgroup hr html
    legend li main ol section summary table tbody td tfoot th thead tr ul""".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _OTHER_BLOCK_TAGS
_SKIPPED_TAGS = frozenset(
    "button iframe noscript object script select style svg template textarea title".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Elements with optional end tags, mapped to the start tags that close them. Any block tag closes a paragraph.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in class, id or role attributes that commonly indicate main content or boilerplate.
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies share sidebar social sponsor sponsored subscribe""".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Names such as "has-sidebar" or "tag-social" describe the layout or the topic, not the element.
_LAYOUT_NAME = re.compile(r"(?<![a-z])(?:category|has|no|tag|with)[-_]\S*")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{100})[0-9]+;?")


class Block(NamedTuple):
    """A block's whitespace-normalized text, link character count and page region.

    ``prose`` is true if the block is marked up as a paragraph, a quotation or a heading.
    """

    text: str
    link_chars: int
    region: str
    prose: bool


class _Element(NamedTuple):
    tag: str
    block_tag: str
    region: str
    linked: bool
    unread: bool


def parse_blocks(html: str) -> list[Block]:
    """Return a page's non-empty blocks in document order. Unclosed and unmatched tags are tolerated."""
    parser = _BlockParser()
    # Python refuses to parse integers with thousands of digits, which are not valid code points anyway.
    parser.feed(_OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", "", UNMARKED, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._line_break()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block_tag, ()):
                self.handle_endtag(self._open[-1].block_tag)
        if tag not in _VOID_TAGS:
            self._open.append(
                self._element(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unread:
            self._parts.append(data)
            self._link_chars += (
                len(" ".join(data.split())) if self._open[-1].linked else 0
            )
            self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as a browser does; the standard parser rejects unknown keywords."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            self.blocks.append(
                Block(
                    text,
                    self._link_chars,
                    element.region,
                    element.block_tag in _PROSE_TAGS,
                )
            )
        self._parts, self._link_chars, self._after_break = [], 0, False

    def _line_break(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a block boundary."""
        if self._after_break:
            self.end_block()
        self._parts.append(" ")
        self._after_break = True

    def _element(self, tag: str, attrs: dict[str, str]) -> _Element:
        parent = self._open[-1]
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        is_skipped = parent.unread or is_hidden or tag in _SKIPPED_TAGS
        in_link = parent.linked or (tag == "a" and "href" in attrs)
        if tag in _BLOCK_TAGS:
            return _Element(tag, tag, self._region(tag, attrs), in_link, is_skipped)
        return _Element(tag, parent.block_tag, parent.region, in_link, is_skipped)

    def _region(self, tag: str, attrs: dict[str, str]) -> str:
        """Classify an element's page region.

        Comments and teasers are also marked up as articles, so only ``main`` or ``articleBody``
        overrides an enclosing boilerplate region.
        """
        if (
            tag == "main"
            or attrs.get("role") == "main"
            or attrs.get("itemprop") == "articleBody"
        ):
            return CONTENT
        parent_region = self._open[-1].region
        tokens = set() if tag in ("html", "body") else _tokenize_attributes(attrs)
        is_page_header = tag == "header" and not (
            self._open_tags["article"] or self._open_tags["main"]
        )
        if (
            parent_region == FURNITURE
            or tag in _BOILERPLATE_TAGS
            or is_page_header
            or tokens & _BOILERPLATE_NAMES
        ):
            return FURNITURE
        return (
            CONTENT
            if tag == "article" or (tokens & _CONTENT_NAMES and tag not in _PROSE_TAGS)
            else parent_region
        )


def _tokenize_attributes(attrs: dict[str, str]) -> set[str]:
    attr_text = _LAYOUT_NAME.sub(
        "", " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    )
    return {word.lower() for word in _NAME_WORD.findall(attr_text)}
