"""Parse possibly malformed HTML into a tree of visible blocks."""

import re
from html.parser import HTMLParser
from typing import NamedTuple

# Tags grouped by structural role. All other tags are treated as inline formatting.
_NON_CONTENT_TAGS = frozenset(
    "script style title noscript template iframe object svg canvas audio video select textarea "
    "button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Tags and class, id or role keywords that indicate boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Deeper elements are flattened into their ancestor at this depth, which bounds all recursion.
_MAX_DEPTH = 100


class Block(NamedTuple):
    """An element node with ``children``, or a ``text`` node if the tag is "".

    ``name`` is the element's first class or its id, with digits removed. ``furniture`` is the
    boilerplate level: 2 for a boilerplate tag, 1 for a form or a boilerplate class, id or role, and
    0 otherwise.
    """

    tag: str
    name: str
    furniture: int
    text: str
    link_chars: int
    children: list["Block"]


def parse_page(html: str) -> Block:
    """Parse a page into a block tree, decoding character references and collapsing whitespace."""
    parser = _BlockTreeParser()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments.
    parser.feed(html.replace("<![", "<!"))
    parser.close()
    return parser.open[0][1]


class _BlockTreeParser(HTMLParser):
    """Tracks a stack of open tags, each with the block that receives its text (None if hidden)."""

    def __init__(self):
        super().__init__()
        self.open: list[tuple[str, Block | None]] = [
            ("", Block("body", "", 0, "", 0, []))
        ]
        self.n_open: dict[str, int] = {}
        self.pieces: list[str] = []
        self.link_chars = 0

    def handle_data(self, data: str) -> None:
        if self.open[-1][1]:
            self.pieces.append(data)
            self.link_chars += len(data) if self.n_open.get("a") else 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        block, attributes = self.open[-1][1], dict(attrs)
        if (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
        ):
            block = None
        elif block:
            boilerplate_level = (
                0 if self.n_open.get("pre") else _boilerplate_level(tag, attributes)
            )
            if tag in _BLOCK_TAGS or boilerplate_level:
                block = self._begin(block, tag, attributes, boilerplate_level)
        self.open.append((tag, block))
        self.n_open[tag] = self.n_open.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and self.open[-1][1]:
            self._end_text()
        while self.n_open.get(tag):
            open_tag, block = self.open[-1]
            if block and block is not self.open[-2][1]:
                self._end_text()
            self.open.pop()
            self.n_open[open_tag] -= 1
            if open_tag == tag:
                break

    def close(self) -> None:
        super().close()
        while len(self.open) > 1:
            self.handle_endtag(self.open[-1][0])
        self._end_text()

    def _end_text(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        if text := " ".join("".join(self.pieces).split()):
            leaf = Block("", "", 0, text, min(self.link_chars, len(text)), [])
            self.open[-1][1].children.append(leaf)
        self.pieces, self.link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        while (block := self.open[-1][1]) and (
            block.tag == "p" or block.tag in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self.handle_endtag(block.tag)

    def _begin(
        self, parent: Block, tag: str, attributes: dict, boilerplate_level: int
    ) -> Block:
        self._end_text()
        if len(self.open) > _MAX_DEPTH:
            return parent
        names = (attributes.get("class") or attributes.get("id") or "").split()
        name = re.sub(r"\d+", "", names[0]) if names else ""
        parent.children.append(Block(tag, name, boilerplate_level, "", 0, []))
        return parent.children[-1]


def _boilerplate_level(tag: str, attributes: dict) -> int:
    if tag in _BOILERPLATE_TAGS:
        return 2
    names = " ".join(
        attributes.get(attribute) or "" for attribute in ("class", "id", "role")
    )
    words = map(str.lower, _NAME_WORD.findall(names))
    return int(tag == "form" or not _BOILERPLATE_WORDS.isdisjoint(words))
