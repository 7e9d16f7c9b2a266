"""Parse HTML into text blocks within a tree of containers. Accepts any string and runs in linear time."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass

# HTML element categories.
CONTAINER_TAGS = frozenset("article center div form main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer "
    "h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_TAGS = frozenset("body head html".split())
IMPLICITLY_CLOSED_BY = {"p": BLOCK_TAGS - {"br"}, "li": {"li"}, "tr": {"tr"}}
IMPLICITLY_CLOSED_BY |= dict.fromkeys(["dd", "dt"], {"dd", "dt"}) | dict.fromkeys(
    ["td", "th"], {"td", "th", "tr"}
)

# Boilerplate is detected by tag, or by keywords in the class, id or role attribute.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav select svg video".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie "
    "cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
COMMENT_WORDS = frozenset("comment comments discussion replies reply".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|template|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
_MAX_PATH_DEPTH = 8


@dataclass(slots=True, eq=False)
class Element:
    """A parsed HTML element.

    ``path`` is the path of the nearest container. ``dropped`` marks boilerplate, and ``suspect`` marks possible
    boilerplate, indicated only by an attribute keyword or a form tag. After parsing, ``has_headline``, ``chars`` and
    ``link_chars`` include all descendants; ``own_chars`` counts only the element's direct, non-link text.
    """

    tag: str = ""
    parent: "Element | None" = None
    path: tuple[str, ...] = ()
    block_depth: int = 0
    in_article: bool = False
    in_link: bool = False
    dropped: bool = False
    suspect: bool = False
    bonus: float = 1.0
    has_headline: bool = False
    chars: int = 0
    link_chars: int = 0
    own_chars: int = 0


def _build_element(
    tag: str, attribute_text: str, parent: Element, depth: int
) -> Element:
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text.lower())
    }
    keywords = set(
        re.findall(
            "[a-z]+",
            " ".join(attributes.get(name, "") for name in ("class", "id", "role")),
        )
    )
    is_main = tag in ("article", "main")
    is_block = tag in BLOCK_TAGS
    is_hidden = "hidden" in attributes or "display:none" in attributes.get(
        "style", ""
    ).replace(" ", "")
    if parent.in_article:
        keywords.discard("header")
    has_boilerplate_keyword = bool(
        keywords & COMMENT_WORDS or keywords & BOILERPLATE_WORDS and not is_main
    )
    is_boilerplate_tag = tag in BOILERPLATE_TAGS and not (
        tag == "header" and parent.in_article
    )
    path = parent.path
    if tag in CONTAINER_TAGS:
        # Classes with digits are page-specific, and classes after the first usually describe a topic or state.
        classes = [
            name
            for name in attributes.get("class", "").split()
            if not re.search(r"\d", name)
        ]
        path = (*path, ".".join([tag, *classes[:1]]))[-_MAX_PATH_DEPTH:]
    return Element(
        tag,
        parent,
        path,
        block_depth=depth if is_block else parent.block_depth,
        in_article=parent.in_article or tag == "article",
        in_link=parent.in_link or tag == "a",
        dropped=parent.dropped
        or is_hidden
        or is_boilerplate_tag
        or has_boilerplate_keyword
        and not is_block,
        suspect=has_boilerplate_keyword or tag == "form",
        bonus=2.0 if is_main else 1.3 if keywords & CONTENT_WORDS else 1.0,
        has_headline=tag in ("h1", "main"),
    )


class Page:
    """A parsed page, with ``elements`` in document order (root first) and ``blocks`` as (element, text) pairs."""

    def __init__(self, markup: str):
        self.elements, self.blocks = [Element()], []
        self._open = [self.elements[0]]
        self._depths = defaultdict(list)
        self._pending = []
        position = 0
        for match in _MARKUP.finditer(markup):
            self._add_text(markup[position : match.start()])
            position = match.end()
            if match[3] and (tag := match[3].lower()) not in IMPLIED_TAGS:
                if match[2]:
                    self._end(tag)
                else:
                    self._start(tag, match[4])
        self._add_text(markup[position:])
        self._finish_block()
        self._settle_suspects()

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if text and not element.dropped:
            self._pending.append(
                html.unescape(_OVERLONG_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            num_chars = len(text.strip())
            element.chars += num_chars
            if element.in_link:
                element.link_chars += num_chars
            else:
                element.own_chars += num_chars

    def _finish_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append((self._open[self._open[-1].block_depth], text))
            self._pending.clear()

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            self._finish_block()
            while tag in IMPLICITLY_CLOSED_BY.get(
                self._open[depth := self._open[-1].block_depth].tag, ()
            ):
                self._close_from(depth)
        if (
            tag in VOID_TAGS
            or tag not in BLOCK_TAGS
            and tag != "a"
            and attribute_text.endswith("/")
        ):
            return
        parent, depth = self._open[-1], len(self._open)
        if parent.dropped:
            element = Element(
                tag,
                parent,
                block_depth=depth if tag in BLOCK_TAGS else parent.block_depth,
                dropped=True,
            )
        else:
            self.elements.append(
                element := _build_element(tag, attribute_text, parent, depth)
            )
        self._depths[tag].append(depth)
        self._open.append(element)

    def _end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._finish_block()
        depths = self._depths[tag]
        # A misnested inline closing tag must not close the enclosing block.
        if depths and (
            tag in BLOCK_TAGS
            or depths[-1] > self._open[-1].block_depth
            or self._open[depths[-1]].dropped
        ):
            self._close_from(depths[-1])

    def _settle_suspects(self) -> None:
        """Drop suspected boilerplate, except page wrappers that contain the headline and most of the text."""
        root, *descendants = self.elements
        for element in reversed(descendants):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.has_headline |= element.has_headline
        for element in descendants:
            is_page_wrapper = element.has_headline and 2 * element.chars > root.chars
            element.dropped |= (
                element.parent.dropped or element.suspect and not is_page_wrapper
            )
