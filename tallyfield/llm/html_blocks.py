"""Parse an HTML page into text blocks and their containers, dropping definite boilerplate."""

import re
from collections import Counter
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

# HTML tag groups: containers that can hold an article, block elements that start a new line, and void elements.
CONTAINER_TAGS = frozenset("main article section div td".split())
BLOCK_TAGS = CONTAINER_TAGS | frozenset(
    "address aside blockquote br caption center dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr li nav ol p pre summary table th tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements whose class or id describes their role within the content, such as a table's header row.
CONTENT_TAGS = HEADING_TAGS | frozenset(
    "caption table tbody td tfoot th thead tr".split()
)
CODE_TAGS = frozenset("code pre".split())

# Boilerplate signals: an element's tag, its ARIA role, or the words in its class or id.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav noscript object select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
STRONG_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comments disqus footer masthead nav navbar "
    "newsletter pager pagination popup promo replies sidebar signup sponsored toolbar widget".split()
)
BOILERPLATE_WORDS = STRONG_BOILERPLATE_WORDS | frozenset(
    "banner comment consent cookie cookies gdpr header menu modal navigation notice related share sharing social "
    "sponsor subscribe".split()
)
# Generic page-structure words. A name that combines only these with boilerplate words is still likely boilerplate.
STRUCTURAL_WORDS = frozenset(
    "area article articles bar block body bottom box button buttons container content entry form icons inner item left "
    "links list main page panel post posts reader right section site slot text thread top user wrap wrapper".split()
)
# Class names with these words describe a layout or topic (e.g. "has-sidebar") and do not indicate boilerplate.
MODIFIER_WORDS = frozenset("category has layout no tag with without".split())

# Boilerplate confidence levels. A name like "market-share" is only SUSPECT. A form or a name like "ad-slot" is LIKELY:
# boilerplate unless it wraps the whole article. A name like "comments" is CERTAIN, as is a boilerplate tag or role.
UNMARKED, SUSPECT, LIKELY, CERTAIN = range(4)

# Longer path prefixes are replaced by their hash, keeping paths short and distinct at any nesting depth.
READABLE_PATH_CHARS = 200

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    r"(?P<text>(?:[^<]++|<(?![a-z/!?]))++)"
    r"|<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(?P<raw>script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|<[^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+(?:[0-9]+[a-z]+)*|[A-Z]+(?![a-z])|[0-9][a-z0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Mark:
    """An element flagged as possible boilerplate, with character counts for all the text it contains.

    ``hidden_at`` and ``suspect_at`` are the depths of the nearest marks (this one or an ancestor) that exclude their
    text or flag it as suspect, respectively; 0 if there is none.
    """

    level: int = UNMARKED
    outer: "Mark | None" = None
    depth: int = 0
    is_form: bool = False
    chars: int = 0
    link_chars: int = 0
    landmarks: frozenset[str] = frozenset()
    hidden_at: int = 0
    suspect_at: int = 0


@dataclass(eq=False)
class Container:
    """An element that can hold an article, with its normalised DOM path, such as ``/div.post-#/article``."""

    mark: Mark
    tag: str = ""
    path: str = "/"
    parent: "Container | None" = None

    def child(self, tag: str, classes: str, mark: Mark) -> "Container":
        """Create a child container. Its path ignores class order and numbers, which vary within a template."""
        segment = ".".join(
            [
                tag,
                *sorted(
                    set(
                        re.sub(
                            r"[0-9]+", "#", classes.lower().replace("/", "-")
                        ).split()
                    )
                ),
            ]
        )
        prefix = self.path.rstrip("/")
        if len(prefix) > READABLE_PATH_CHARS:
            prefix = "~" + blake2b(prefix.encode(), digest_size=16).hexdigest()
        return Container(mark, tag, f"{prefix}/{segment}", self)


class TextBlock(NamedTuple):
    """A line of text with its link character count, tag, and innermost enclosing container and mark.

    ``is_banner`` is true for a heading in a header that may belong to the site rather than to an article.
    """

    text: str
    link_chars: int
    tag: str
    container: Container
    mark: Mark
    is_banner: bool


class _Element(NamedTuple):
    tag: str
    container: Container
    mark: Mark
    is_dropped: bool = False
    in_link: bool = False
    in_code: bool = False
    header_of: str | None = None


def _boilerplate_level(name: str, is_class: bool) -> int:
    """Classify a class name or id. Ids often come from headings, so strong keywords only get extra weight in classes."""
    words = {word.lower() for word in _NAME_WORD.findall(name) if not word[0].isdigit()}
    if words.isdisjoint(BOILERPLATE_WORDS) or words & MODIFIER_WORDS:
        return UNMARKED
    if words <= BOILERPLATE_WORDS:
        return CERTAIN
    return (
        LIKELY
        if words - STRUCTURAL_WORDS <= BOILERPLATE_WORDS
        or (is_class and words & STRONG_BOILERPLATE_WORDS)
        else SUSPECT
    )


def _level(tag: str, attributes: dict[str, str], in_code: bool) -> int:
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if (
        tag in BOILERPLATE_TAGS
        or attributes.get("role") in BOILERPLATE_ROLES
        or is_hidden
    ):
        return CERTAIN
    if "style" in attributes and _HIDDEN_STYLE.search(attributes["style"]):
        return CERTAIN
    level = LIKELY if tag == "form" else UNMARKED
    if attributes and not in_code and tag != "main":
        names = (
            (name, attr == "class")
            for attr in ("class", "id")
            for name in attributes.get(attr, "").split()
        )
        level = max([level, *(_boilerplate_level(*name) for name in names)])
    if tag in CONTENT_TAGS:
        return min(level, SUSPECT)
    # An inline element is only part of a block, so it is either kept or dropped, with no intermediate level.
    return level if tag in BLOCK_TAGS else CERTAIN * (level >= LIKELY)


def _open_element(parent: _Element, tag: str, raw_attributes: str) -> _Element:
    attributes = (
        {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        if raw_attributes
        else {}
    )
    in_code = parent.in_code or tag in CODE_TAGS
    container = parent.container
    mark = parent.mark
    level = _level(tag, attributes, in_code)
    header_of = parent.header_of
    if level >= LIKELY:
        is_header = tag == "header" or (
            container.tag == "article" and "header" in attributes.get("class", "")
        )
        header_of = (
            container.tag
            if is_header and not parent.is_dropped and "hidden" not in attributes
            else None
        )
        level = level if header_of is None else CERTAIN
    if level in (SUSPECT, LIKELY):
        mark = Mark(level, mark, mark.depth + 1, tag == "form")
    if tag in CONTAINER_TAGS:
        container = container.child(
            tag, attributes.get("class") or attributes.get("id", ""), mark
        )
    # Keep headings even inside a header, and <main> inside any dropped ancestor.
    is_exempt = tag == "main" or (tag in HEADING_TAGS and header_of is not None)
    is_dropped = level == CERTAIN or (parent.is_dropped and not is_exempt)
    in_link = parent.in_link or (tag == "a" and "href" in attributes)
    return _Element(tag, container, mark, is_dropped, in_link, in_code, header_of)


class ParsedPage:
    """Parse any string as HTML into non-empty ``blocks`` and ``containers``, both in document order.

    Character references are decoded and whitespace is collapsed to single spaces.
    """

    def __init__(self, html: str):
        self.marks = [Mark()]
        self.containers = [Container(self.marks[0])]
        self.blocks = []
        self.open = [_Element("", self.containers[0], self.marks[0])]
        self.n_open = Counter()
        self.open_blocks = [""]
        self.parts, self.link_chars = [], 0
        for text, _, slash, tag, attributes in _TOKEN.findall(
            html.removeprefix("\N{BYTE ORDER MARK}")
        ):
            if text:
                self.add_text(text)
            elif (tag := tag.lower()) in ("", "html", "head", "body"):
                continue
            elif slash:
                self.end(tag)
            else:
                self.start(tag, attributes)
        self.end_block()
        self.judge_marks()

    def judge_marks(self) -> None:
        """Classify each mark as hidden, suspect or an article wrapper.

        A wrapper must contain the page's only headline and most of its non-link text, however short that text is.
        """
        root = self.marks[0]
        has_unmarked_article = bool(self.marks[0].landmarks - {"main"})
        for mark in reversed(self.marks[1:]):
            mark.outer.chars += mark.chars
            mark.outer.link_chars += mark.link_chars
            mark.outer.landmarks |= mark.landmarks
        for mark in self.marks[1:]:
            has_headline = bool(
                mark.landmarks if mark.is_form else mark.landmarks - {"article"}
            )
            has_most_text = (
                2 * (mark.chars - mark.link_chars) > root.chars - root.link_chars
            )
            is_wrapper = has_headline and has_most_text and not has_unmarked_article
            is_boilerplate = mark.level == LIKELY or 2 * mark.link_chars > mark.chars
            mark.hidden_at = (
                mark.depth
                if is_boilerplate and not is_wrapper
                else mark.outer.hidden_at
            )
            mark.suspect_at = mark.outer.suspect_at if is_wrapper else mark.depth

    def add_text(self, text: str) -> None:
        if not (element := self.open[-1]).is_dropped:
            self.parts.append(
                unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            self.link_chars += len(self.parts[-1].strip()) * element.in_link

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            element = self.open[-1]
            link_chars = min(self.link_chars, len(text))
            is_banner = element.header_of in ("", "div")
            self.blocks.append(
                TextBlock(
                    text,
                    link_chars,
                    self.open_blocks[-1],
                    element.container,
                    element.mark,
                    is_banner,
                )
            )
            element.mark.chars += len(text)
            element.mark.link_chars += link_chars
        self.parts, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while tag != "br" and (
                self.open_blocks[-1] == "p"
                or self.open_blocks[-1] in IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self.end(self.open_blocks[-1])
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            parent = self.open[-1]
            element = _open_element(self.open[-1], tag, attributes)
            self.open.append(element)
            self.n_open[tag] += 1
            if tag in BLOCK_TAGS:
                self.open_blocks.append(tag)
            if tag in CONTAINER_TAGS:
                self.containers.append(element.container)
            if element.mark is not parent.mark:
                self.marks.append(element.mark)
            if (
                tag in ("h1", "article", "main")
                and not element.is_dropped
                and element.header_of != ""
            ):
                element.mark.landmarks |= {tag}

    def end(self, tag: str) -> None:
        """Close the innermost open element with this tag and its descendants. An unmatched end tag closes nothing."""
        if tag in BLOCK_TAGS:
            self.end_block()
        remaining = self.n_open[tag] - 1
        while 0 <= remaining < self.n_open[tag]:
            if self.open[-1].tag in BLOCK_TAGS:
                self.end_block()
                self.open_blocks.pop()
            self.n_open[self.open.pop().tag] -= 1
