"""Parse batches of HTML pages into block-level node trees and extract per-node features."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

# Block elements grouped by role. All other elements are inline and merge into the surrounding text.
ROLES = {
    "text": "#text",
    "container": "#page div section center details fieldset figure hgroup",
    "article": "article main",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend caption",
    "paragraph": "p pre blockquote figcaption address",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li dt dd td th",
    "header": "header",
    "furniture": "nav aside footer menu dialog form",
}

# Keywords in class, id and role attributes that indicate main content or boilerplate.
HINTS = {
    "main": "article body content entry main post prose story text",
    "furniture": "bar bottom breadcrumb breadcrumbs copyright crumbs foot footer head header legal "
    "links masthead menu nav navbar navigation pager pagination rail side sidebar aside tags "
    "toolbar top topbar widget complementary contentinfo",
    "promotion": "ad ads adsense adslot advert alert announcement banner consent cookie cta "
    "disclaimer gdpr login modal more newsletter notice overlay paywall popular popup promo "
    "recommended related search share sharing signup social sponsor subscribe teaser trending "
    "anzeige publicidad publicite werbung",
    "discussion": "comment comments discussion feedback forum replies reply respond responses "
    "thread comentario kommentar",
}

_ROLE_BY_TAG = {
    tag: role for role, tags in enumerate(ROLES.values()) for tag in tags.split()
}
_HINT_BIT_BY_WORD = {
    word: 1 << bit for bit, words in enumerate(HINTS.values()) for word in words.split()
}
_LONG_HINT_RE = re.compile(
    "|".join(word for word in _HINT_BIT_BY_WORD if len(word) > 5)
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())

# A block start tag implicitly closes an open paragraph. These tags also close open siblings.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dt": "dt dd",
    "dd": "dt dd",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}
_TAGS_CLOSED_BY = {
    tag: {"p", *_IMPLIED_END_TAGS.get(tag, "").split()} for tag in _ROLE_BY_TAG
}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</\1[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_RE = re.compile(
    r"hidden=|aria-hidden=.?true|style=.*(display:\s*none|visibility:\s*hidden)"
)


class Nodes(NamedTuple):
    """Block and text nodes in document order. ``end`` is the exclusive end of a node's subtree."""

    texts: list[str]
    parent: np.ndarray
    end: np.ndarray
    role: np.ndarray
    hints: np.ndarray
    linked: np.ndarray

    @property
    def pages(self) -> np.ndarray:
        """The root node index of each page. A root is its own parent."""
        return np.flatnonzero(self.parent == np.arange(len(self.parent)))


def parse_pages(pages: Iterable[str | None]) -> Nodes:
    """Parse any text as HTML, closing open elements with their parent and ignoring stray end tags."""
    texts = []
    rows = []
    attribute_cache = {"": (0, False)}
    for page in pages:
        _parse(page or "", texts, rows, attribute_cache)
    return Nodes(texts, *np.array(rows, np.int64).reshape(-1, 5).T)


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's hint bitmask and whether its attributes mark it as hidden."""
    parsed = {name.lower(): value for name, value in _ATTRIBUTE_RE.findall(attributes)}
    hint_text = " ".join(parsed.get(name, "") for name in ("class", "id", "role"))
    # Long hint keywords also match inside compounds such as "commentlist".
    words = _WORD_RE.findall(hint_text) + _LONG_HINT_RE.findall(hint_text.lower())
    is_hidden = any(
        _HIDDEN_RE.match(f"{name}={value.lower()}") for name, value in parsed.items()
    )
    return sum({_HINT_BIT_BY_WORD.get(word.lower(), 0) for word in words}), is_hidden


def _parse(
    page: str, texts: list[str], rows: list[list[int]], attribute_cache: dict
) -> None:
    # Stack of open elements as (tag, node, is_skipped). Skipped inline elements use the parent node.
    stack, open_tags, text_buffer, link_chars, in_link = [], Counter(), [], 0, False

    def add_node(tag: str, hints: int = 0, text: str = "") -> int:
        node = len(rows)
        rows.append(
            [
                stack[-1][1] if stack else node,
                node + 1,
                _ROLE_BY_TAG[tag],
                hints,
                link_chars,
            ]
        )
        texts.append(text)
        return node

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            add_node("#text", text=text)
        text_buffer.clear()
        link_chars = 0

    def close_element() -> str:
        tag, node, _ = stack.pop()
        rows[node][1] = len(rows)
        open_tags[tag] -= 1
        return tag

    stack.append(("#page", add_node("#page"), False))
    parts = [
        "",
        "",
        "",
        "",
        *_MARKUP_RE.split(page.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")),
    ]
    for closing, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        tag = (tag or "").lower()
        is_block = tag in _ROLE_BY_TAG
        if text_buffer and (is_block or tag == "hr"):
            flush_text()
        if closing:
            tag = (
                stack[-1][0]
                if tag in _HEADING_TAGS and stack[-1][0] in _HEADING_TAGS
                else tag
            )
            in_link = in_link and tag != "a" and not is_block
            while open_tags[tag] and close_element() != tag:
                pass
        elif tag == "br":
            text_buffer.append(" ")
        elif tag and tag not in _VOID_TAGS:
            if attributes not in attribute_cache:
                attribute_cache[attributes] = _parse_attributes(attributes)
            hints, is_hidden = attribute_cache[attributes]
            in_link = in_link or (tag == "a" and "href" in attributes.lower())
            while is_block and stack[-1][0] in _TAGS_CLOSED_BY[tag]:
                close_element()
            is_skipped = is_hidden or tag in _IGNORED_TAGS or stack[-1][2]
            if is_block or (is_skipped and not attributes.endswith("/")):
                stack.append(
                    (
                        tag,
                        add_node(tag, hints) if is_block else stack[-1][1],
                        is_skipped,
                    )
                )
                open_tags[tag] += 1
        if text and not stack[-1][2]:
            text_buffer.append(_decode_entities(text))
            link_chars += in_link * len(text_buffer[-1].strip())
    flush_text()
    while stack:
        close_element()


def _decode_entities(text: str) -> str:
    """Decode character references, first truncating very long numbers, which Python rejects."""
    return unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )


def node_features(nodes: Nodes) -> np.ndarray:
    """Return one array per feature. Nodes are in document order, so subtree sums use prefix sums."""
    num_nodes = len(nodes.parent)
    parent = nodes.parent
    end = nodes.end
    index, roots = np.arange(num_nodes), nodes.pages
    page = np.searchsorted(roots, index, "right") - 1

    def prefix_sum(values: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(values))

    def subtree_sum(values: np.ndarray) -> np.ndarray:
        """Sum the values over each node's subtree."""
        totals = prefix_sum(values)
        return totals[end] - totals[:-1]

    def count_ancestors(mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including itself, for which ``mask`` is true."""
        return np.cumsum(
            mask - np.bincount(end[mask], minlength=num_nodes + 1)[:num_nodes]
        )

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def scale_by_page_max(values: np.ndarray) -> np.ndarray:
        return safe_divide(values, np.maximum.reduceat(values, roots)[page])

    def page_prefix_sum(values: np.ndarray) -> np.ndarray:
        totals = prefix_sum(values)
        return totals[:-1] - totals[roots][page]

    role = {name: nodes.role == role_id for role_id, name in enumerate(ROLES)}
    hint = {name: nodes.hints >> bit & 1 == 1 for bit, name in enumerate(HINTS)}
    text_lengths = np.fromiter(map(len, nodes.texts), np.int64, num_nodes)
    chars = subtree_sum(text_lengths)
    blocks = subtree_sum(role["text"])
    link_density = safe_divide(
        subtree_sum(np.minimum(nodes.linked, text_lengths)), chars
    )
    page_chars = chars[roots][page]
    titles = subtree_sum(role["title"])

    # An element that wraps the whole article is not boilerplate, regardless of its tag or hints.
    is_main = role["article"] | hint["main"]
    is_wrapper = (
        (titles + subtree_sum(is_main) - is_main > 0)
        & (chars > 0.5 * page_chars)
        & (blocks > 3)
    )
    is_wrapper &= ~hint["discussion"] | (titles > 0)
    boilerplate_masks = [
        role["header"],
        role["furniture"],
        *(hint[name] for name in HINTS if name != "main"),
    ]
    inherited_masks = [
        count_ancestors(mask & ~is_wrapper) > 0 for mask in boilerplate_masks
    ]
    is_boilerplate = np.any(inherited_masks, axis=0)

    # The top content candidate has the most non-link, non-boilerplate text in itself and its children.
    content_chars = np.maximum(text_lengths - nodes.linked, 0) * ~is_boilerplate
    container = np.where(
        (role["container"] | role["article"])[parent], parent, parent[parent]
    )
    content_score = scale_by_page_max(np.bincount(container, content_chars, num_nodes))
    is_top_candidate = content_score == 1
    has_title = np.bincount(parent, role["title"] & ~is_boilerplate, num_nodes) > 0

    is_child = parent != index
    has_next = is_child & (end < num_nodes) & (parent[end % num_nodes] == parent)
    next_sibling = np.where(has_next, end, index)
    prev_sibling = index.copy()
    prev_sibling[end[has_next]] = index[has_next]
    same_role_count = np.bincount(parent_role_key := parent * len(ROLES) + nodes.role)[
        parent_role_key
    ]
    subtree_features = [
        chars,
        blocks,
        safe_divide(chars, blocks),
        safe_divide(chars, end - index),
        link_density,
        content_score,
    ]
    features = [
        *role.values(),
        *hint.values(),
        *inherited_masks,
        is_boilerplate,
        *subtree_features,
        *(values[container] for values in subtree_features),
        *(
            role[name][parent]
            for name in ("container", "title", "heading", "paragraph", "item")
        ),
        *(
            values[sibling]
            for values in (chars, link_density)
            for sibling in (prev_sibling, next_sibling)
        ),
        *(
            np.minimum(count(mask), 2)
            for mask in (is_top_candidate, role["article"], has_title, hint["main"])
            for count in (count_ancestors, subtree_sum, page_prefix_sum)
        ),
        *(
            (subtree_sum(mask) > 0)[roots][page]
            for mask in (role["article"], has_title)
        ),
        count_ancestors(is_child),
        same_role_count,
        same_role_count[parent],
        same_role_count[container],
        link_density[parent],
        titles > 0,
        safe_divide(chars, chars[parent]),
        safe_divide(chars, page_chars),
        scale_by_page_max(subtree_sum(content_chars)),
        safe_divide(page_prefix_sum(text_lengths), page_chars),
    ]
    return np.array(features, np.float32)
