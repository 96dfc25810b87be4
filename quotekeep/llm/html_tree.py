"""Parse HTML into an element tree, inserting implied tags and omitting hidden content."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field

from quotekeep.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Element categories, based on the parsing and rendering rules of the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HIDDEN_TAGS = (RAW_TEXT_TAGS - {"textarea", "xmp"}) | set(
    "audio canvas datalist defs desc metadata rp template video".split()
)
PREFORMATTED_TAGS = frozenset("listing pre textarea xmp".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset(("td", "th"))
ROW_GROUP_TAGS = frozenset(("thead", "tbody", "tfoot"))
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS | TABLE_PART_TAGS).union(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main nav p pre search section summary table xmp""".split()
)
_SCOPE_TAGS = ("caption", "object", "table", "td", "template", "th")
_BLOCK_CLOSING_TAGS = BLOCK_TAGS | HIDDEN_TAGS | {"button", "object", "select"}
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "a": (("a",), BLOCK_TAGS),
    "li": (("li",), (*LIST_TAGS, *_SCOPE_TAGS)),
    "option": (("option",), _SCOPE_TAGS),
    "optgroup": (("option", "optgroup"), _SCOPE_TAGS),
    "tr": ((*CELL_TAGS, "caption", "tr"), ("table", "template")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl", *_SCOPE_TAGS))),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), ("ruby", *_SCOPE_TAGS))),
    **dict.fromkeys(CELL_TAGS, ((*CELL_TAGS, "caption"), ("table", "template"))),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption"}, (TABLE_PART_TAGS, ("table", "template"))
    ),
}

# Matches a tag with its attributes, a comment, or a declaration. Each may be truncated by the end of the input.
_MARKUP = re.compile(
    r"""<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_LONG_NUMERIC_CHAR_REF = re.compile(r"&#0*+([0-9]{0,8})[0-9]*+(?<=[0-9]{9})")


@dataclass(slots=True)
class Element:
    """An HTML element with its child elements and text nodes. Children inherit ``visible`` and ``preformatted``."""

    tag: str
    attributes: dict[str, str]
    block: bool = False
    visible: bool = True
    preformatted: bool = False
    children: list["Element | str"] = field(default_factory=list)


def build_tree(page: str) -> Element:
    """Parse a page into an element tree in linear time, tolerating any malformed markup."""
    builder, position = _TreeBuilder(), 0
    while match := _MARKUP.search(page, position):
        builder.text(page[position : match.start()])
        closing_slash, tag, attributes = match.groups("")
        position, tag = match.end(), tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag:
            builder.start(tag, attributes)
            if tag in RAW_TEXT_TAGS:
                end = (
                    re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
                    .search(page, position)
                    .start()
                )
                builder.text(page[position:end])
                position = end
    builder.text(page[position:])
    return builder.open[0]


class _TreeBuilder:
    """Build the tree while tracking the stack of open elements and the depths at which each tag is open."""

    def __init__(self):
        self.open = [Element("body", {})]
        self._depths = defaultdict(list)

    def text(self, text: str) -> None:
        if text and self.open[-1].visible:
            # Truncate long numeric character references: int() rejects thousands of digits, and eight digits
            # already exceed the maximum code point.
            text = (
                html.unescape(_LONG_NUMERIC_CHAR_REF.sub(r"&#0\1", text))
                if "&" in text
                else text
            )
            self.open[-1].children.append(text)

    def start(self, tag: str, attributes: str = "") -> None:
        # Every element allowed in the head is hidden by its own tag, so the document wrapper tags can be skipped.
        if (
            tag in ("html", "head", "body", "colgroup")
            or tag in TABLE_PART_TAGS
            and not self._depths["table"]
        ):
            return
        if tag in BLOCK_TAGS:
            self._close(("p",), ("button", *_SCOPE_TAGS))
        if tag in HEADING_TAGS and self.open[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS, ())
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            for tag_to_close in tags_to_close:
                self._close((tag_to_close,), scope_tags)
        if tag in CELL_TAGS and self._depth(("tr",)) < self._depth(("table",)):
            self.start("tr")

        element = self._add(tag, attributes)
        is_self_closing = attributes.endswith("/") and (
            tag in ("math", "svg") or self._depth(("math", "svg"))
        )
        if tag not in VOID_TAGS and not is_self_closing:
            self._depths[tag].append(len(self.open))
            self.open.append(element)

    def end(self, tag: str) -> None:
        if tag in ("table", "template"):
            self._close((tag,), ("template",))
        elif tag in TABLE_PART_TAGS:
            self._close((tag,), ("table", "template"))
        elif not self._close(
            HEADING_TAGS if tag in HEADING_TAGS else (tag,),
            _SCOPE_TAGS if tag in _BLOCK_CLOSING_TAGS else BLOCK_TAGS,
        ):
            if tag in ("br", "p"):
                self._add(tag, "")

    def _add(self, tag: str, attribute_text: str) -> Element:
        """Create an element and append it to the current parent, unless it is not displayed."""
        parent = self.open[-1]
        attributes = {
            name.lower(): "".join(value)
            for name, *value in reversed(_ATTRIBUTE.findall(attribute_text))
        }
        style = (
            _parse_inline_style(attributes["style"]) if "style" in attributes else {}
        )
        hidden = "hidden" in attributes or tag == "dialog" and "open" not in attributes
        display = style.get(
            "display",
            (
                "none"
                if hidden
                else "block" if tag in BLOCK_TAGS or tag == "option" else "inline"
            ),
        )
        visible = {"visible": True, "hidden": False, "collapse": False}.get(
            style.get("visibility"), parent.visible
        )
        white_space = style.get(
            "white-space",
            "pre" if parent.preformatted or tag in PREFORMATTED_TAGS else "normal",
        )
        block = not display.startswith(("inline", "contents"))
        element = Element(
            tag, attributes, block, visible, white_space.startswith("pre")
        )
        if display != "none" and tag not in HIDDEN_TAGS:
            parent.children.append(element)
        return element

    def _close(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        """Close the innermost of ``tags`` and its descendants, unless one of ``scope_tags`` is open inside it."""
        depth = self._depth(tags)
        if not depth or depth < len(self.open) - 1 and depth < self._depth(scope_tags):
            return False
        while len(self.open) > depth:
            self._depths[self.open.pop().tag].pop()
        return True

    def _depth(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )


def _parse_inline_style(text: str) -> dict[str, str]:
    declarations = (
        part.partition(":")
        for part in text.lower().replace("!important", "").split(";")
    )
    return {name.strip(): value.strip() for name, _, value in declarations}
