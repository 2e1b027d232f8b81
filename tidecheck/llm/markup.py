"""Parse an HTML page into a token stream of tags and sentences, and into blocks of visible text.

Malformed markup is parsed on a best-effort basis: elements may be left unclosed, unmatched end tags
are ignored, and a ``<`` that does not start a tag is treated as text.
"""

import html
import re
from collections import Counter
from enum import IntEnum
from typing import NamedTuple


def _parse_name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories: raw text (content not rendered as text), void (no content), block-level
# (starts a new block), and implicitly closed (by the next element with the same tag).
_RAW_TEXT_TAGS = "script|style|title|textarea|iframe|noscript|noembed|noframes"
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_BLOCK_TAGS = _HEADING_TAGS | _parse_name_set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul"
)
_IMPLICITLY_CLOSED_TAGS = _parse_name_set("dd dt li option td th tr")

# Boilerplate is identified by an element's tag, its role, or a keyword in its class or id. Classes
# that start with a modifier prefix are ignored because they only describe the element's context.
_BOILERPLATE_TAGS = _parse_name_set(
    "aside button dialog footer label menu nav select svg template"
)
_BOILERPLATE_ROLES = _parse_name_set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
_BOILERPLATE_KEYWORDS = _parse_name_set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe teaser "
    "widget"
)
_MODIFIER_PREFIXES = _parse_name_set("category has no tag with without")

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|({_RAW_TEXT_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SENTENCE_END = re.compile("[.!?|·] ")


class Zone(IntEnum):
    """A page region inferred from markup, ordered from least to most likely to be article content.

    ``FURNITURE`` denotes boilerplate, such as navigation, ads and footers.
    """

    FURNITURE = 0
    FORM = 1
    ARTICLE_HEADER = 2
    ARTICLE_IN_FURNITURE = 3
    UNMARKED = 4
    MAIN = 5
    ARTICLE = 6


class Block(NamedTuple):
    """A block of visible ``text`` and its ``zone``.

    ``is_links`` is true if all of the text is link text, and ``stop`` is the exclusive end index of
    the block's tokens. Blocks from sibling elements share the same ``container``.
    """

    text: str
    zone: Zone
    container: int
    is_headline: bool
    is_links: bool
    stop: int


class _Element(NamedTuple):
    """An open element, with the ids of its innermost block element and that block's container."""

    name: str
    zone: Zone
    block: int
    container: int


class Page:
    """A parsed page: its ``tokens``, their text lengths in ``characters``, and its ``blocks``."""

    def __init__(self, source: str):
        self.tokens: list[str] = []
        self.characters: list[int] = []
        self.blocks: list[Block] = []
        self._stack = [_Element("", Zone.UNMARKED, -1, -1)]
        self._open = Counter()
        self._runs, self._is_links = [], True
        position = 0
        for match in _MARKUP.finditer(source):
            if match.start() > position:
                self._read_text(source[position : match.start()])
            position = match.end()
            if name := match["name"]:
                self._read_tag(name.lower(), match["end"], match["attributes"])
        self._read_text(source[position:])
        self._end_block()

    def _read_text(self, raw_text: str) -> None:
        text = html.unescape(raw_text)
        self._runs.append(text)
        if normalized := " ".join(text.split()):
            sentences = _SENTENCE_END.split(normalized)
            self.tokens += sentences
            self.characters += [len(sentence) + 1 for sentence in sentences]
            self._is_links &= self._open["a"] > 0

    def _read_tag(self, name: str, end_slash: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
        if end_slash:
            self._close(name)
        elif name not in _VOID_TAGS and not attributes.endswith(('"/', "'/", " /")):
            if name in _BLOCK_TAGS:
                self._close("p")
            if name in _IMPLICITLY_CLOSED_TAGS and self._stack[-1].name == name:
                self._close(name)
            parent = self._stack[-1]
            if (zone := _classify_zone(name, attributes, parent.zone)) != parent.zone:
                self._end_block()
            block_ids = (
                (len(self.tokens), parent.block) if name in _BLOCK_TAGS else parent[2:]
            )
            self._stack.append(_Element(name, zone, *block_ids))
            self._open[name] += 1
        self.tokens.append(f"\n{end_slash}{name}")
        self.characters.append(0)

    def _close(self, name: str) -> None:
        """Close the innermost open element with this tag name, and any unclosed descendants."""
        target_count = self._open[name] - 1
        while self._open[name] > target_count >= 0:
            if self._stack[-1].zone != self._stack[-2].zone:
                self._end_block()
            self._open[self._stack.pop().name] -= 1

    def _end_block(self) -> None:
        if not self._runs:
            return
        if text := " ".join("".join(self._runs).split()):
            _, zone, _, container = self._stack[-1]
            flags = self._open["h1"] > 0, self._is_links
            self.blocks.append(Block(text, zone, container, *flags, len(self.tokens)))
        self._runs, self._is_links = [], True


def _classify_zone(name: str, attributes: str, parent_zone: Zone) -> Zone:
    """Determine an element's zone from its tag name, its attributes and its parent's zone."""
    attrs = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes.lower())
    }
    role = attrs.get("role")
    if name == "main" or role == "main":
        return max(parent_zone, Zone.MAIN)
    if name in ("html", "body"):
        return parent_zone
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return Zone.FURNITURE
    label_words = _extract_label_words(attrs)
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or label_words & _BOILERPLATE_KEYWORDS
    )
    # Some sites wrap the whole page in a form, so an article inside a form is not downgraded.
    if "article" in (name, role) or attrs.get("itemprop") == "articlebody":
        in_boilerplate = is_boilerplate or parent_zone in (
            Zone.FURNITURE,
            Zone.ARTICLE_IN_FURNITURE,
        )
        return Zone.ARTICLE_IN_FURNITURE if in_boilerplate else Zone.ARTICLE
    if is_boilerplate or parent_zone == Zone.FURNITURE:
        return Zone.FURNITURE
    if name == "form":
        return Zone.FORM
    if name in _HEADING_TAGS:
        return Zone.ARTICLE if parent_zone == Zone.ARTICLE_HEADER else parent_zone
    if name == "header" or "header" in label_words:
        return {Zone.ARTICLE: Zone.ARTICLE_HEADER, Zone.UNMARKED: Zone.FURNITURE}.get(
            parent_zone, parent_zone
        )
    return parent_zone


def _extract_label_words(attrs: dict[str, str]) -> set[str]:
    labels = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    split_labels = (re.split(r"[-_\d]+", label) for label in labels)
    return {
        word
        for words in split_labels
        if words[0] not in _MODIFIER_PREFIXES
        for word in words
    }
