"""Parse an HTML page into text blocks and a tree of scored containers."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

# Tags that can contain an article, tags that only structure its text, and tags excluded from the main content.
_CONTAINER_TAGS = frozenset("article center div form main section td".split())
_TEXT_BLOCK_TAGS = frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre
    summary table tbody tfoot th thead tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _TEXT_BLOCK_TAGS | _BOILERPLATE_TAGS
_LINE_BREAK_TAGS = frozenset(["br", "hr"])
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)

# Open elements implicitly closed by each start tag, innermost first. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    footer gdpr login menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
_HEADER_WORDS = frozenset(["header", "masthead"])

_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S+")
_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NUMBER_PATTERN = re.compile(r"\d\w*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_MAX_PATH_DEPTH = 12

# Fraction of a container's score propagated to its parent, so the innermost one with most of the text ranks first.
_INHERITED_SHARE = 0.7
_ARTICLE_BONUS = 2.0
_MENU_LINK_DENSITY = 0.8


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: _Element | None = None
    step: str = ""
    is_frame: bool = False
    seems_frame: bool = False
    enclosing_block: _Element | None = None
    characters: int = 0
    link_characters: int = 0
    links: int = 0
    score: float = 0.0

    def lineage(self) -> Iterator[_Element]:
        element = self
        while element:
            yield element
            element = element.parent


class PageParser(HTMLParser):
    """HTML parser that tolerates malformed markup and excludes boilerplate such as menus, ads and comments."""

    def __init__(self, html: str | None):
        super().__init__()
        self._root = self._current = _Element("body", step="body")
        self._root.enclosing_block = self._root
        self._elements = [self._root]
        self._open: Counter[str] = Counter()
        self._blocks: list[list[tuple[_Element, str]]] = [[]]
        self._landmarks: dict[str, _Element] = {}
        # Break up "<![" because HTMLParser fails on unknown marked sections. Flush trailing text with an extra <br>
        # instead of close(), which would emit an unterminated comment or tag as text.
        self.feed((html or "").replace("<![", "<! [") + "<br>")
        self._paths = self._content_paths()

    def scores(self) -> dict[str, float]:
        """Return the highest container score for each generalised path, excluding boilerplate."""
        scores: dict[str, float] = {}
        for element, path in self._paths.items():
            if element.step:
                score = element.score * (
                    _ARTICLE_BONUS if element.tag == "article" else 1
                )
                scores[path] = max(score, scores.get(path, 0))
        return scores

    def choose_path(self, preferred: Sequence[str]) -> str:
        """Return the first preferred path present in the page, falling back to the top-scoring path."""
        scores = self.scores()
        return next((path for path in preferred if path in scores), None) or max(
            scores, key=scores.get
        )

    def text_at(self, path: str) -> str:
        """Return the text of all containers matching ``path``, one block per line in document order."""
        selected: set[_Element] = set()
        for element, element_path in self._paths.items():
            if element_path == path or element.parent in selected:
                selected.add(element)
        texts = (
            "".join(text for element, text in block if element in selected)
            for block in self._blocks
        )
        return "\n".join(" ".join(words) for words in map(str.split, texts) if words)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            for end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._current.enclosing_block.tag == end_tag:
                    self.handle_endtag(end_tag)
        if tag in _BLOCK_TAGS or tag in _LINE_BREAK_TAGS:
            self._end_block()
        if tag in _LINE_BREAK_TAGS or tag in _IGNORED_TAGS:
            return
        element = self._describe(tag, {name: value or "" for name, value in attrs})
        element.enclosing_block = (
            element
            if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS
            else self._current.enclosing_block
        )
        self._elements.append(element)
        self._current = element
        self._open[tag] += 1
        if tag in ("main", "h1"):
            self._landmarks.setdefault(tag, element)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        self._blocks[-1].append((self._current, data))
        char_count = len(data.strip())
        self._current.characters += char_count
        if self._open["a"]:
            self._current.link_characters += char_count
        else:
            self._current.score += char_count

    def _end_block(self) -> None:
        if self._blocks[-1]:
            self._blocks.append([])

    def _describe(self, tag: str, attributes: dict[str, str]) -> _Element:
        element = _Element(
            tag, self._current, links=int(tag == "a"), seems_frame=tag == "form"
        )
        names, is_header = "", tag == "header"
        if attributes:
            names = _STATE_CLASS_PATTERN.sub(
                "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
            )
            words = {word.lower() for word in _WORD_PATTERN.findall(names)}
            is_header |= not words.isdisjoint(_HEADER_WORDS)
            # Ignore keywords inside code blocks, since syntax highlighters also use classes such as "comment".
            element.seems_frame |= not (
                words.isdisjoint(_BOILERPLATE_WORDS)
                or self._open["pre"]
                or self._open["code"]
            )
            element.is_frame = (
                _is_hidden(attributes) or attributes.get("role") in _BOILERPLATE_ROLES
            )
        if is_header:
            # Keep headers inside <article> or <main>, since they contain the title.
            element.is_frame |= not (self._open["article"] or self._open["main"])
        element.is_frame |= (
            tag in _NON_TEXT_TAGS or tag in _BOILERPLATE_TAGS and tag != "header"
        )
        if tag in _CONTAINER_TAGS:
            element.step = ".".join([tag, *_NUMBER_PATTERN.sub("#", names).split()[:1]])
        return element

    def _content_paths(self) -> dict[_Element, str]:
        """Propagate scores bottom-up, then map each non-boilerplate element to its nearest container's path."""
        for landmark in self._landmarks.values():
            for ancestor in landmark.lineage():
                ancestor.seems_frame = False
        for element in self._elements[:0:-1]:
            can_be_menu = element.step or element.tag in ("ul", "ol")
            is_menu = (
                can_be_menu
                and element.links > 1
                and element.link_characters > _MENU_LINK_DENSITY * element.characters
            )
            element.is_frame = bool(element.is_frame or element.seems_frame or is_menu)
            if not element.is_frame:
                element.parent.characters += element.characters
                element.parent.link_characters += element.link_characters
                element.parent.links += element.links
                element.parent.score += element.score * (
                    _INHERITED_SHARE if element.step else 1
                )
        paths = {self._root: self._root.step}
        for element in self._elements[1:]:
            if not element.is_frame and (path := paths.get(element.parent)):
                paths[element] = (
                    " ".join([*path.split()[1 - _MAX_PATH_DEPTH :], element.step])
                    if element.step
                    else path
                )
        return paths


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_attr = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return has_hidden_attr or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
