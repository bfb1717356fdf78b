"""HTML tokenization into a flat sequence of tags and text runs, each with two features: its type and its location."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Token locations: inside the page's <article> or <main>, outside it, in a page with neither, or in boilerplate.
MARKED = "marked"
BESIDE = "beside"
UNMARKED = "unmarked"
FURNITURE = "furniture"
_HIDDEN = "unseen"

# HTML element categories.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
_STRICT_BOILERPLATE_TAGS = ("aside", "dialog", "footer", "menu", "nav")
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

# Keywords in a class, id or role that indicate boilerplate, and modifiers that cancel the match, as in `has-sidebar`.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_MODIFIER_KEYWORDS = frozenset(("has", "no", "with"))

_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DISPLAY_NONE_PATTERN = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")

BLOCK_BREAK = None


class Token(NamedTuple):
    """A tag (`words` is None) or a text run. `text` holds its output: a string or a `BLOCK_BREAK`."""

    what: str
    where: str
    words: int | None
    text: str | None


class _Element(NamedTuple):
    name: str
    block: str
    where: str


def _has_boilerplate_attributes(attributes: dict) -> bool:
    names = " ".join(
        attributes.get(key) or "" for key in ("class", "id", "role")
    ).split()
    word_sets = (
        {word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(name)}
        for name in names
    )
    return any(
        words & _BOILERPLATE_KEYWORDS and not words & _MODIFIER_KEYWORDS
        for words in word_sets
    )


class PageTokenizer(HTMLParser):
    """An HTML tokenizer that tolerates unclosed and unmatched tags.

    Scripts, styles and other hidden elements produce no tokens. For boilerplate, only the outermost tags are emitted,
    so a long list of links in the middle of an article is penalized no more than a short one.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tokens: list[Token] = []
        self._open = [_Element("", "body", UNMARKED)]
        self._open_names = Counter()
        self._content_began = False

    def feed(self, data: str) -> None:
        # HTMLParser raises on character references with thousands of digits and, in some versions, on an unknown `<![`.
        super().feed(
            _OVERLONG_CHARREF_PATTERN.sub("\ufffd", data).replace("<![", "<! [")
        )

    def finish(self) -> list[Token]:
        """Close the parser and return all tokens in the page."""
        self.close()
        if not any(token.where == MARKED and token.words for token in self.tokens):
            return self.tokens
        return [
            token._replace(where=BESIDE) if token.where == UNMARKED else token
            for token in self.tokens
        ]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS and self._open[-1].block == "p":
            self._close("p")
        if self._open[-1].block in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1].block)
        if (
            tag == "h1"
            and self._open[-1].where == FURNITURE
            and self._open_names["article"]
        ):
            self._unwrap_article()
        parent = self._open[-1]
        element = _Element(
            tag,
            tag if tag in _BLOCK_TAGS else parent.block,
            self._place(tag, dict(attrs), parent.where),
        )
        self._add_tag(element)
        if tag not in _VOID_TAGS:
            self._open.append(element)
            self._open_names[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_names[tag]:
            self._add_tag(self._close(tag))
        elif tag == "p":
            self._add_tag(self._open[-1]._replace(name=tag))

    def handle_data(self, data: str) -> None:
        _, block, location = self._open[-1]
        if location != _HIDDEN:
            container = (
                FURNITURE
                if location == FURNITURE
                else "a" if self._open_names["a"] else block
            )
            self.tokens.append(
                Token(f"in {container}", location, len(data.split()), data)
            )
            self._content_began |= location == MARKED and not data.isspace()

    def _unwrap_article(self) -> None:
        """Reclassify an article with a headline as content and its ancestors as layout, if no content precedes it.

        Some sites wrap the whole page in a form, or name a wrapper after an adjacent element, as in `sidebar-right`.
        """
        if self._content_began or any(
            self._open_names[name] for name in _STRICT_BOILERPLATE_TAGS
        ):
            return
        self._content_began, location = True, UNMARKED
        for depth, element in enumerate(self._open):
            if element.name == "article" or element.where == MARKED:
                location = MARKED
            self._open[depth] = element._replace(where=location)

    def _close(self, name: str) -> _Element:
        while True:
            element = self._open.pop()
            self._open_names[element.name] -= 1
            if element.name == name:
                return element

    def _add_tag(self, element: _Element) -> None:
        location = self._open[-1].where
        if location not in (FURNITURE, _HIDDEN) and element.where != _HIDDEN:
            text = (
                BLOCK_BREAK
                if element.name in _BLOCK_TAGS
                else " " if element.name == "br" else ""
            )
            kind = FURNITURE if element.where == FURNITURE else element.name
            self.tokens.append(Token(f"<{kind}>", location, None, text))

    @staticmethod
    def _place(tag: str, attributes: dict, parent_location: str) -> str:
        hidden = attributes and (
            "hidden" in attributes
            or _DISPLAY_NONE_PATTERN.search(attributes.get("style") or "")
        )
        if parent_location == _HIDDEN or tag in _HIDDEN_TAGS or hidden:
            return _HIDDEN
        if tag == "main" or attributes.get("role") == "main":
            return MARKED
        if (
            parent_location == FURNITURE
            or attributes
            and tag not in ("html", "body")
            and _has_boilerplate_attributes(attributes)
        ):
            return FURNITURE
        # An article's header contains its headline, so it is not boilerplate.
        if tag in _BOILERPLATE_TAGS and (tag, parent_location) != ("header", MARKED):
            return FURNITURE
        return MARKED if tag == "article" else parent_location
