"""Parse a web page into flat lists of elements and text nodes. The parser is lenient and accepts any string."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import xxhash

# Elements whose content is neither parsed as markup nor included in the extracted text.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|iframe|noembed|noframes"
# Void elements, plus html, head and body, which are represented by the root element.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
# Elements that can contain an article.
_CONTAINER_TAGS = frozenset("article center div main section td".split())
# Elements that delimit a block of text.
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}
# Boilerplate is detected by tag, or by a keyword in the class, id or role attribute.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" are page-specific and do not describe the element's role.
_MODIFIER_CLASS_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")
# Minimum link count and link density (fraction of text inside links) for a list to be classified as a menu.
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8

_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))|({_RAW_TEXT_TAGS})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


@dataclass(slots=True)
class Element:
    """An HTML element and its text counts. ``path`` hashes the labels from the root; ``furniture`` flags boilerplate."""

    parent: int
    tag: str
    label: str
    path: int
    furniture: bool = False
    prose: int = 0
    link_text: int = 0
    links: int = 0
    headline: int = 0

    @property
    def is_container(self) -> bool:
        return self.tag in _CONTAINER_TAGS or self.parent < 0


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's normalized label, such as ``div.post.post-#``, and whether it is boilerplate."""
    if not attributes or attributes.startswith(" href=") and attributes.count("=") == 1:
        return tag, tag in _BOILERPLATE_TAGS
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    classes = [
        name
        for name in attrs.get("class", "").split()
        if not name.startswith(_MODIFIER_CLASS_PREFIXES)
    ]
    label_parts = sorted(
        {re.sub(r"\d+", "#", name) for name in classes or attrs.get("id", "").split()}
    )
    keywords = re.findall(
        "[a-z]+", " ".join([*classes, attrs.get("id", ""), attrs.get("role", "")])
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    return ".".join(
        [tag, *label_parts]
    ), is_hidden or tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(
        keywords
    )


class Page:
    """A parsed page: ``elements`` in document order (parents first) and ``texts`` as (element index, text) pairs."""

    def __init__(self, html: str):
        self.elements = [Element(-1, "body", "body", 0)]
        self.texts: list[tuple[int, str]] = []
        self._open = [0]
        self._open_blocks = [0]
        self._open_tags = Counter()
        parts = _MARKUP.split(html)
        self._add_text(parts[0])
        for end_slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if tag:
                tag = tag.lower()
                self._end(tag) if end_slash else self._start(tag, attributes)
                if tag in _BLOCK_TAGS:
                    self.texts.append((self._open[-1], " "))
            if text:
                self._add_text(text)
        self._add_up()

    def _add_text(self, text: str) -> None:
        self.texts.append((self._open[-1], text))
        element = self.elements[self._open[-1]]
        if self._open_tags["a"]:
            element.link_text += len(text.strip())
        else:
            element.prose += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and tag != "br":
            while (
                block_tag := self.elements[self._open_blocks[-1]].tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(block_tag)
            self.texts.append((self._open[-1], " "))
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and tag != "a"
            and attributes.endswith("/")
        ):
            return
        label, is_boilerplate = _classify_element(tag, attributes)
        path = (
            xxhash.xxh3_64_intdigest(label.encode(), self.elements[self._open[-1]].path)
            >> 1
        )
        self.elements.append(
            Element(self._open[-1], tag, label, path, is_boilerplate, links=tag == "a")
        )
        self._open.append(len(self.elements) - 1)
        self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(self._open[-1])

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag and its descendants. Inline tags do not close blocks."""
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._open[-1] == self._open_blocks[-1]:
                if tag not in _BLOCK_TAGS and tag not in _BOILERPLATE_TAGS:
                    return
                self._open_blocks.pop()
            self._open_tags[self.elements[self._open.pop()].tag] -= 1

    def _add_up(self) -> None:
        """Finalize boilerplate flags bottom-up and roll each non-boilerplate element's counts up to its parent."""
        total_prose = sum(element.prose for element in self.elements)
        wrapper_indices = set()
        for index in range(len(self.elements) - 1, 0, -1):
            element, parent = (
                self.elements[index],
                self.elements[self.elements[index].parent],
            )
            if element.tag == "h1":
                element.headline = element.prose + element.link_text
            has_most_prose = (
                element.tag in ("div", "form")
                and 2 * (element.prose - element.headline) > total_prose
            )
            is_article = element.headline and (
                has_most_prose or "article" in (element.tag, parent.tag)
            )
            if is_article or element.tag == "main" or index in wrapper_indices:
                # A wrapper around the main content is never boilerplate, even if it is a form or named like a sidebar.
                element.furniture = False
                wrapper_indices.add(element.parent)
            elif element.links >= _MENU_LINKS and element.tag in (
                "ul",
                "ol",
                "div",
                "td",
            ):
                element.furniture |= element.link_text >= _MENU_LINK_SHARE * (
                    element.link_text + element.prose
                )
            if not element.furniture:
                parent.prose += element.prose
                parent.link_text += element.link_text
                parent.links += element.links
                parent.headline += element.headline

    def text_at(self, path: int) -> str:
        """Return the whitespace-normalized text of all elements at ``path``, excluding nested boilerplate."""
        included = []
        for element in self.elements:
            parent_included = element.parent >= 0 and included[element.parent]
            included.append(
                not element.furniture and (parent_included or element.path == path)
            )
        text = "".join(unescape(text) for index, text in self.texts if included[index])
        return b" ".join(text.encode().split()).decode()

    def spell(self, path: int) -> str:
        """Format a path hash from this page as a readable selector, such as ``body>div.post>article``."""
        index = next(
            i for i, element in enumerate(self.elements) if element.path == path
        )
        labels = []
        while index >= 0:
            labels.append(self.elements[index].label)
            index = self.elements[index].parent
        return ">".join(reversed(labels))
