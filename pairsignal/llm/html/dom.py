"""Lenient HTML parser that builds a tree of block elements with text runs as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pairsignal.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Standard HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    HEADING_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address article blockquote caption center dd details div dl dt fieldset figcaption figure hgroup hr legend li "
        "main ol p pre section summary table tbody td tfoot th thead tr ul".split()
    )
)
# Layout containers. An inline element directly inside one may be a standalone widget, unlike in a paragraph.
_CONTAINER_TAGS = frozenset("article body div main section".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Keywords in a class, id, role or custom tag that indicate boilerplate. The longer ones also match as
# substrings. The last line covers German, French and Spanish.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(?:ads?|ad(?:box|slot|unit)|alert|aside|complementary|contentinfo|copyright|disclaimer|discussion|foot|gdpr"
    r"|legal|modal|nav|notice|pager|popup|promo|rail|related|replies|reply|respond|share|sharing|side|signup|social"
    r"|toolbar|topbar|topnav)\b"
    r"|advert|banner|breadcrumb|comment(?!ary)|consent|cookie|dialog|footer|header|masthead|menu|navbar|navigation"
    r"|newsletter|pagination|sidebar|sponsor|subscribe|widget"
    r"|kommentare|seitenleiste|werbung|publicite|comentarios|publicidad"
)
# Class names that describe an element's state or topic rather than its role, e.g. has-sidebar or tag-cookies.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|is|no|tag|with|without)[-_]\S*"
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
ARTICLE_HEADER_MARKER = frozenset({"article header"})
_WIDGET_MARKER = frozenset({"widget"})
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references with thousands of digits exceed Python's integer string conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class _OpenElement:
    """An unclosed element, with the index of the block that holds its text and flags that classify that text."""

    tag: str
    block: int
    is_block: bool = True
    is_unseen: bool = False
    is_linked: bool = False
    is_widget: bool = False


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or with the tag ``#text`` a run of text together with its inline markup.

    ``furniture`` holds the words that mark the node as no part of an article. The counts are the node's own
    after parsing, and those of its subtree once it is measured.
    """

    tag: str
    parent: int
    style: str = ""
    furniture: frozenset[str] = frozenset()
    text: str = ""
    children: list[int] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    is_content: bool = False


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the body. Hidden content is skipped."""
    builder = _TreeBuilder()
    builder.feed(
        _OVERLONG_CHARREF_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
        )
    )
    builder.close()
    builder.end_run()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1)]
        self._open = [_OpenElement("body", 0)]
        self._n_open: Counter[str] = Counter()
        self._run: list[str] = []
        self._run_link_chars = self._run_links = 0
        self._follows_break = self._run_has_prose = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._block_tag()
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                if self._n_open.keys() & _IGNORED_TAGS:
                    break
                self.handle_endtag(open_tag)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        may_be_boilerplate = tag in _BLOCK_TAGS or self._block_tag() in _CONTAINER_TAGS
        markers = (
            _get_boilerplate_markers(tag, attributes)
            if may_be_boilerplate
            else frozenset()
        )
        is_block = tag in _BLOCK_TAGS or "-" in tag and bool(markers)
        if not parent.is_unseen and (is_block or tag == "br" and self._follows_break):
            self.end_run()
        if tag == "br" and not parent.is_unseen:
            self._run.append(" ")
            self._follows_break = True
        if tag in _VOID_TAGS:
            return
        is_hidden = parent.is_unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        block = (
            self._add(Node(tag, parent.block, attributes.get("class", ""), markers))
            if is_block
            else parent.block
        )
        is_widget = not is_block and (parent.is_widget or bool(markers))
        is_link = tag == "a" and "href" in attributes
        self._run_links += is_link and not is_hidden
        self._open.append(
            _OpenElement(
                tag, block, is_block, is_hidden, parent.is_linked or is_link, is_widget
            )
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._block_tag() in HEADING_TAGS:
            tag = self._block_tag()
        closed_tag = None
        while tag in self._n_open and closed_tag != tag:
            if self._open[-1].is_block and not self._open[-1].is_unseen:
                self.end_run()
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if not self._n_open[closed_tag]:
                del self._n_open[closed_tag]

    def handle_data(self, data: str) -> None:
        if not (element := self._open[-1]).is_unseen:
            self._run.append(data)
            self._follows_break &= data.isspace()
            self._run_has_prose |= not (element.is_widget or data.isspace())
            if element.is_linked:
                self._run_link_chars += len(data.strip())

    def end_run(self) -> None:
        """Flush the buffered text as a leaf of the current block. Widget-only text is marked as boilerplate."""
        if text := " ".join("".join(self._run).split()):
            counts = {
                "link_chars": min(self._run_link_chars, len(text)),
                "link_tags": self._run_links,
            }
            leaf = Node(
                "#text",
                self._open[-1].block,
                text=text,
                chars=len(text),
                tags=self._run_links,
                **counts,
            )
            leaf.furniture = frozenset() if self._run_has_prose else _WIDGET_MARKER
            self._add(leaf)
        self._run, self._run_link_chars, self._run_links = [], 0, 0
        self._follows_break = self._run_has_prose = False

    def _block_tag(self) -> str:
        return self.nodes[self._open[-1].block].tag

    def _add(self, node: Node) -> int:
        self.nodes[node.parent].children.append(len(self.nodes))
        self.nodes.append(node)
        return len(self.nodes) - 1


def _get_boilerplate_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    markers = _BOILERPLATE_TAGS & {tag}
    if "-" in tag:
        attributes = attributes | {"class": f"{tag} {attributes.get('class', '')}"}
    if attributes and tag != "main":
        # Ignore heading ids: they are usually generated from the heading text, which may contain any word.
        names = " ".join(
            attributes.get(name, "")
            for name in ("class", "role", "" if tag in HEADING_TAGS else "id")
        )
        tokens = [
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", names)
            )
        ]
        markers = markers.union(_BOILERPLATE_NAME_PATTERN.findall(" ".join(tokens)))
        if markers == {"header"} and (
            tag in HEADING_TAGS or _ARTICLE_WORDS.intersection(tokens)
        ):
            return ARTICLE_HEADER_MARKER
    return markers


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
    )
