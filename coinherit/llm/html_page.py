"""Parse an HTML page into a tree of block elements and text blocks, with subtree and slot hashes."""

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import batched
from typing import NamedTuple

import xxhash

# HTML element categories: block-level, void (no content) and invisible (no page text).
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)
# The open elements that each start tag implicitly closes, in addition to a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Boilerplate indicators: tags, ARIA roles, and words in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu nav navbar navigation newsletter notice popup promo related share "
    "sidebar social sponsor sponsored".split()
)
_COMMENT_WORDS = frozenset(["comment", "comments"])
# Class name prefixes that describe an element's contents or topic rather than its role, as in "has-sidebar".
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)                                                # a comment
      | (script|style|textarea|title)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)   # an element of raw text
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?  # a tag and its attributes
      | [!?/][^>]*+>?                                                   # a declaration
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RELEVANT_ATTRIBUTE_PATTERN = re.compile(
    "class|hidden|id|role|itemprop|style", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"[A-Za-z][a-z]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# A site's pages repeat the same few start tags, so their classifications are cached.
# The limits are the maximum number of cache entries and the maximum length of a cached attribute string.
_REMEMBERED, _REMEMBERED_CHARACTERS = 2**12, 200
_TAG_CLASSIFICATION_CACHE = {}

# Content marks, in increasing order of confidence that an element holds the main content.
_UNMARKED, _MAIN, _ARTICLE = range(3)

# Boilerplate levels: none, suspected from a possibly misleading name, reader comments, or definite by tag or role.
_PLAIN, _SUSPECT, _COMMENTS, _FURNITURE = range(4)


class TemplateHashes(NamedTuple):
    """Hashes derived from per-host counts. The first two fields hold subtree hashes, the last two slot hashes."""

    recurring: Container[int] = ()
    pervasive: Container[int] = ()
    rotating_slots: Container[int] = ()
    prose_slots: Container[int] = ()


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    place: int
    mark: int = _UNMARKED
    furniture: int = _PLAIN
    invisible: bool = False
    holds_content: bool = False
    parts: list[str] = field(default_factory=list)
    child_tags: set[str] = field(default_factory=set)
    subtree: int | None = None
    slot: int | None = None


class _Block(NamedTuple):
    """A block of text. `weight` is the number of characters outside links."""

    element: _Element
    text: str
    weight: int


class Page:
    """A parsed HTML page. Unclosed and unmatched tags are repaired much as a browser would repair them.

    A subtree hash covers the subtree's block tags and text, and is seeded with `site`. It excludes
    attributes and inline markup, which often differ between copies of a template. A slot hash covers the
    tags and first class names on the path to the element, plus the set of its children's tags. If
    `use_markup` is false, tags, roles and names are not used as content or boilerplate signals.
    """

    def __init__(self, html: str | None, site: int | None, use_markup: bool = True):
        self._seed = (site or 0) % 2**64
        self._use_markup = use_markup
        self._current = _Element("", None, self._seed)
        self._elements = [self._current]
        self._blocks = []
        self._open = Counter()
        self._pending = []
        self._linked = 0
        self._in_link = False
        leading_text, *tokens = _MARKUP_PATTERN.split(html or "")
        self._add_text(leading_text)
        for _, closing, tag, attributes, text in batched(tokens, 5):
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
            self._add_text(text)
        self._end_block()
        while self._current:
            self._close_current()
        self._content = self._find_content() if use_markup else self._blocks
        self._prose = self._guess_prose()

    def subtrees(self) -> list[int]:
        """Return the distinct hashes of the subtrees that contain text."""
        return list({element.subtree for element in self._elements} - {None})

    def slots(self) -> list[tuple[int, int, bool]]:
        """Return (slot hash, content hash, whether it appears to contain the prose) for each slot with text."""
        subtrees_by_slot = defaultdict(list)
        prose_slots = {element.slot for element in _containing_elements(self._prose)}
        for element in self._elements:
            if element.parts:
                subtrees_by_slot[element.slot].append(str(element.subtree))
        return [
            (slot, self._hash(subtrees), slot in prose_slots)
            for slot, subtrees in subtrees_by_slot.items()
        ]

    def identity(self) -> int:
        """Return the hash of the longest prose block, a fingerprint shared by duplicates and most revisions."""
        return self._hash(
            [max((block.text for block in self._prose), key=len, default="")]
        )

    def main_text(
        self, templates: TemplateHashes = TemplateHashes()
    ) -> tuple[str, int, int]:
        """Return the main text, the number of blocks removed as templates, and the number then removed by markup.

        Authors also repeat their own text, so a subtree that is part of the prose, or contains it, counts as
        a template only if it is pervasive. Even then it is kept if most of the prose would be removed.
        """
        prose = self._prose
        if not (prose and prose[0].element.mark):
            prose = [
                block
                for block in self._content
                if block.element.slot in templates.prose_slots
            ] or prose
        removed = self._find_templates(
            templates, _containing_elements(prose), templates.pervasive
        )
        n_removed_chars = sum(
            len(block.text) for block in prose if block.element in removed
        )
        if 2 * n_removed_chars > sum(len(block.text) for block in prose):
            removed = self._find_templates(templates, _containing_elements(prose), ())
        n_remaining = sum(block.element not in removed for block in self._blocks)
        texts = [block.text for block in self._content if block.element not in removed]
        return (
            "\n\n".join(texts),
            len(self._blocks) - n_remaining,
            n_remaining - len(texts),
        )

    def _find_templates(
        self,
        templates: TemplateHashes,
        prose: set[_Element],
        prose_templates: Container[int],
    ) -> set:
        template_elements = set()
        for element in self._elements:
            if element in prose:
                is_template = element.subtree in prose_templates
            else:
                is_recurring = (
                    element.subtree in templates.recurring
                    or element.subtree in templates.pervasive
                )
                is_template = is_recurring or element.slot in templates.rotating_slots
            if is_template or element.parent in template_elements:
                template_elements.add(element)
        return template_elements

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close_current()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._add_text(" ")
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return
        relevant_attrs = (
            attributes
            if attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
            else ""
        )
        if relevant_attrs or tag in _BLOCK_TAGS or tag in _INVISIBLE_TAGS:
            parent = self._current
            classify = (
                _classify_tag
                if len(relevant_attrs) > _REMEMBERED_CHARACTERS
                else _classify_tag_cached
            )
            class_name, *classification = classify(
                tag, relevant_attrs, parent.mark, self._use_markup
            )
            element = _Element(
                tag,
                parent,
                _extend_path_hash(parent.place, tag, class_name),
                *classification,
            )
            element.invisible |= parent.invisible
            if tag in _BLOCK_TAGS or element.invisible:
                self._elements.append(element)
                self._current = element
                self._open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        elif tag == "a":
            self._in_link = False
        target_depth = self._open.get(tag, 0) - 1
        while 0 <= target_depth < self._open[tag]:
            self._close_current()

    def _add_text(self, text: str) -> None:
        if text and not self._current.invisible:
            self._pending.append((self._current, unescape(text)))
            if self._in_link:
                self._linked += len(text.strip())

    def _end_block(self) -> None:
        if self._pending:
            element = self._pending[0][0]
            # `bytes.split` splits on ASCII whitespace only, which preserves non-breaking spaces.
            words = "".join([text for _, text in self._pending]).encode().split()
            if text := b" ".join(words).decode():
                self._blocks.append(
                    _Block(element, text, max(len(text) - self._linked, 0))
                )
                element.parts.append(text)
            self._pending, self._linked = [], 0

    def _close_current(self) -> None:
        element, self._current = self._current, self._current.parent
        self._open[element.tag] -= 1
        if element.parts:
            element.subtree = self._hash([element.tag, *element.parts])
            element.slot = _extend_path_hash(
                element.place, "/", *sorted(element.child_tags)
            )
            if element.parent:
                element.parent.child_tags.add(element.tag)
                element.parent.parts.append(f"\r{element.subtree}")
        if element.parent and element.holds_content:
            element.parent.holds_content = True

    def _hash(self, parts: list[str]) -> int:
        return xxhash.xxh3_64_intdigest("\n".join(parts).encode(), self._seed) - 2**63

    def _find_content(self) -> list[_Block]:
        """Return the non-boilerplate blocks with the strongest content mark, or else those not mostly links.

        A mark counts only if its blocks contain the title or at least half of the text, which excludes teasers.
        """
        self._spare_wrappers()
        for element in self._elements[1:]:
            own_level = _PLAIN if element.holds_content else element.furniture
            element.furniture = element.parent.furniture or own_level
        blocks = [block for block in self._blocks if not block.element.furniture]
        content = [block for block in blocks if 3 * block.weight > len(block.text)]
        for mark in (_MAIN, _ARTICLE):
            marked = [block for block in blocks if block.element.mark >= mark]
            title_flags = [
                block.element.mark >= mark
                for block in content
                if block.element.tag == "h1"
            ]
            if marked and (
                2 * _total_weight(marked) >= _total_weight(content)
                or title_flags
                and all(title_flags)
            ):
                content = marked
        return content

    def _spare_wrappers(self) -> None:
        """Exempt wrappers that hold most of the prose from being boilerplate just for their name or being a form."""
        max_level = {None: _PLAIN}
        nearest_flagged = {None: None}
        stats = defaultdict(Counter)
        for element in self._elements:
            own = _PLAIN if element.holds_content else element.furniture
            max_level[element] = max(own, max_level[element.parent])
            nearest_flagged[element] = (
                element if own else nearest_flagged[element.parent]
            )
        blocks = [
            block for block in self._blocks if max_level[block.element] <= _SUSPECT
        ]
        total_weight = _total_weight(blocks)
        if (
            2 * _total_weight(block for block in blocks if max_level[block.element])
            <= total_weight
        ):
            return
        for block in blocks:
            stats[nearest_flagged[block.element]].update(
                weight=block.weight, blocks=1, marked=block.element.mark
            )
        is_marked_elsewhere = stats[None]["marked"]
        for element in reversed(self._elements):
            if nearest_flagged[element] is element:
                own = stats[element]
                stats[nearest_flagged[element.parent]].update(own)
                is_likely_article = (
                    own["blocks"] > 1 or element.tag == "form"
                ) and not is_marked_elsewhere
                element.holds_content = 2 * own["weight"] > total_weight and bool(
                    own["marked"] or is_likely_article
                )

    def _guess_prose(self) -> list[_Block]:
        """Return the marked content, or else the same-tag sibling blocks with the most text, plus their headings."""
        if not self._content or all(block.element.mark for block in self._content):
            return self._content
        group_weights = Counter()
        for block in self._content:
            group_weights[block.element.parent, block.element.tag] += block.weight
        parent, tag = max(group_weights, key=group_weights.get)
        siblings = (block for block in self._content if block.element.parent is parent)
        return [
            block
            for block in siblings
            if block.element.tag == tag or block.element.tag in _HEADING_TAGS
        ]


def _total_weight(blocks: Iterable[_Block]) -> int:
    return sum(block.weight for block in blocks)


def _containing_elements(blocks: Iterable[_Block]) -> set[_Element]:
    """Return the elements that contain any of `blocks`, including all their ancestors."""
    elements = set()
    for element in (block.element for block in blocks):
        while element and element not in elements:
            elements.add(element)
            element = element.parent
    return elements


def _extend_path_hash(path_hash: int, *components: str) -> int:
    return (
        xxhash.xxh3_64_intdigest("\n".join(components).encode(), path_hash % 2**64)
        - 2**63
    )


def _classify_tag(
    tag: str, spelled: str, parent_mark: int, use_markup: bool
) -> tuple[str, int, int, bool, bool]:
    """Return a start tag's first class name and its `mark`, `furniture`, `invisible` and `holds_content` values.

    `spelled` is the tag's raw attribute string.
    """
    attributes = {
        name.lower(): value.strip("'\"")
        for name, value in _ATTRIBUTE_PATTERN.findall(spelled)
    }
    names = [
        [*map(str.lower, _NAME_WORD_PATTERN.findall(name))]
        for name in attributes.get("class", "").split()
    ]
    first_class = "-".join(names[0]) if names else ""
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    if not use_markup:
        return first_class, _UNMARKED, _PLAIN, hidden or tag in _INVISIBLE_TAGS, False

    # Ignore long ids, which are usually anchors generated from a heading's text.
    id_words = [*map(str.lower, _NAME_WORD_PATTERN.findall(attributes.get("id", "")))]
    names, role = [*names, id_words] if len(id_words) <= 2 else names, attributes.get(
        "role", ""
    ).lower()
    words = {
        word for name in names if _QUALIFIER_WORDS.isdisjoint(name[:1]) for word in name
    }
    boilerplate_level = _classify_boilerplate(tag, role, words, parent_mark)
    is_main = "main" in (tag, role)
    is_body = attributes.get("itemprop") == "articleBody"
    mark = (
        _ARTICLE
        if is_body or "article" in (tag, role)
        else _MAIN if is_main else _UNMARKED
    )
    # A link is part of the surrounding sentence, so keep it regardless of its class or id.
    invisible = (
        hidden
        or tag in _INVISIBLE_TAGS
        or (bool(boilerplate_level) and tag not in _BLOCK_TAGS and tag != "a")
    )
    # A wrapper around one of these elements is not boilerplate, regardless of its name.
    holds_content = is_main or is_body or (tag == "h1" and parent_mark == _ARTICLE)
    return (
        first_class,
        max(mark, parent_mark),
        boilerplate_level,
        invisible,
        holds_content,
    )


def _classify_tag_cached(*arguments) -> tuple[str, int, int, bool, bool]:
    """Memoise `_classify_tag` in a plain dict, which unlike `functools.cache` is serialised with the task's code."""
    if arguments not in _TAG_CLASSIFICATION_CACHE:
        if len(_TAG_CLASSIFICATION_CACHE) >= _REMEMBERED:
            _TAG_CLASSIFICATION_CACHE.clear()
        _TAG_CLASSIFICATION_CACHE[arguments] = _classify_tag(*arguments)
    return _TAG_CLASSIFICATION_CACHE[arguments]


def _classify_boilerplate(
    tag: str, role: str, words: set[str], parent_mark: int
) -> int:
    if (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or (tag == "header" and not parent_mark)
    ):
        return _FURNITURE
    if words & _COMMENT_WORDS:
        return _COMMENTS
    if (
        tag == "form"
        or words & _BOILERPLATE_WORDS
        or ("header" in words and not parent_mark)
    ):
        return _SUSPECT
    return _PLAIN
