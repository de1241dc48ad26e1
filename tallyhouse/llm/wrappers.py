"""Union-free regular expressions over page tokens, inferred as in RoadRunner (Crescenzi et al.).

An expression is a sequence of elements, text slots and groups, each of which may be optional or
repeated; there is no alternation. Two expressions are generalised by aligning them: text
mismatches make a slot variable, and tag mismatches produce a repeated or optional node.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import xxhash

from tallyhouse.llm.html_tokens import CLOSE, LINKS, OPEN, PROSE_TAGS, TEXT, tag_of

GROUP = "()"
# Nodes that repeat in no fixed order, as in (a? b? c?)+.
MIXTURE = "{}"
# Label suffix for an element whose name varies across pages. Real names never contain a space.
ANY_NAME = ". any"

_MAX_TANDEM_REPEAT_WIDTH = 4
_LONG_SEQUENCE = 12
_CLOSING_PARTS = 2
_SAMPLED_TEXTS = 12
_SAMPLED_PAGES = 8
_GROUPING_LABELS = frozenset((GROUP, MIXTURE))
# These tags do not indicate an element's role, so such elements are distinguished by content.
_GENERIC_TAGS = frozenset(("div", "section", "table", "td", "tr", "ul"))


@dataclass
class Evidence:
    """Text statistics for a slot, aggregated over the pages seen so far.

    `on_every_page` is exact, and its size is bounded by the page with the fewest texts in the slot.
    The samples keep the smallest digests (bottom-k) and are only used to count distinct texts and
    pages up to a threshold.
    """

    pages: int
    blocks: int
    chars: int
    on_every_page: list[int]
    some_texts: list[int]
    some_pages: list[int]

    @classmethod
    def of(cls, texts: list[str], page_digest: int) -> "Evidence":
        """Build a slot's evidence from a single page."""
        digests = sorted(set(map(digest, texts)))
        sample = digests[:_SAMPLED_TEXTS]
        return cls(1, len(texts), sum(map(len, texts)), digests, sample, [page_digest])

    def __add__(self, other: "Evidence") -> "Evidence":
        return Evidence(
            self.pages + other.pages,
            self.blocks + other.blocks,
            self.chars + other.chars,
            sorted(set(self.on_every_page).intersection(other.on_every_page)),
            sorted({*self.some_texts, *other.some_texts})[:_SAMPLED_TEXTS],
            sorted({*self.some_pages, *other.some_pages})[:_SAMPLED_PAGES],
        )

    def is_template(self, text: str, in_prose: bool) -> bool:
        """Return whether `text` is site boilerplate, based on the distinct pages seen.

        Prose can repeat by chance, so classifying it requires more pages.
        """
        has_many_pages = len(self.some_pages) == _SAMPLED_PAGES
        if len(self.some_pages) < 2 or (
            in_prose and not has_many_pages and len(self.some_texts) > 1
        ):
            return False
        is_low_cardinality = has_many_pages and len(self.some_texts) < min(
            _SAMPLED_TEXTS, self.pages / 3
        )
        return (is_low_cardinality and not in_prose) or self._is_on_every_page(
            digest(text)
        )

    def _is_on_every_page(self, text_digest: int) -> bool:
        index = bisect_left(self.on_every_page, text_digest)
        return self.on_every_page[index : index + 1] == [text_digest]


@dataclass
class Node:
    """An element, group or slot. A page's slots also hold `texts`, keyed by token position."""

    label: str
    children: list["Node"] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    occurrences: int = 1
    evidence: Evidence | None = None
    texts: dict[int, str] | None = None

    def __str__(self) -> str:
        inner = " ".join(map(str, self.children))
        body = f"({inner})" if self.label == GROUP else f"{self.label}[{inner}]"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return (self.label if self.label in (TEXT, LINKS) else body) + quantifier

    def walk(self) -> list["Node"]:
        """Return this node and its descendants in breadth-first order."""
        nodes = [self]
        for node in nodes:
            nodes += node.children
        return nodes

    def to_json(self) -> str:
        """Serialise the expression and its evidence to JSON, excluding `texts`."""

        def encode_fields(item: Node | Evidence) -> list:
            return [value for name, value in vars(item).items() if name != "texts"]

        return json.dumps(self, default=encode_fields, separators=(",", ":"))

    @classmethod
    def from_json(cls, text: str) -> "Node":
        """Deserialise an expression produced by `to_json`."""

        def build_node(fields: list) -> Node:
            label, children, *flags, evidence = fields
            return cls(
                label,
                list(map(build_node, children)),
                *flags,
                evidence and Evidence(*evidence),
            )

        return build_node(json.loads(text))


Pairs = Iterator[tuple[Node | None, Node | None]]


def digest(text: str) -> int:
    """Return a 48-bit hash of `text`."""
    return xxhash.xxh3_64_intdigest(text.encode()) >> 16


def build_page_expression(tokens: Iterable[tuple[str, str]]) -> Node:
    """Build the expression for one page, collapsing runs of similar nodes into repeated nodes."""
    stack = [Node("page")]
    for position, (token_type, value) in enumerate(tokens):
        if token_type == OPEN:
            stack.append(Node(value))
        elif token_type != CLOSE:
            stack[-1].children.append(Node(token_type, texts={position: value}))
        elif (element := stack.pop()).children:
            element.children = _fold_tandem_repeats(element.children)
            stack[-1].children.append(element)
    page = Node("page", _fold_tandem_repeats(stack[0].children))
    slots = [node for node in page.walk() if node.texts]
    page_digest = digest(
        max(("".join(slot.texts.values()) for slot in slots), key=len, default="")
    )
    for slot in slots:
        slot.evidence = Evidence.of(list(slot.texts.values()), page_digest)
    return page


def generalise(expressions: Iterable[Node]) -> Node:
    """Merge expressions into one that matches everything any of them matches.

    The inputs are mutated and must not be reused.
    """
    remaining = iter(expressions)
    wrapper = next(remaining)
    for sample in remaining:
        _merge_into(wrapper, sample)
    return wrapper


def finalise_wrapper(wrapper: Node) -> Node:
    """Clear `on_every_page` for slots seen on one distinct page. Call after merging all pages."""
    for node in wrapper.walk():
        if node.evidence and len(node.evidence.some_pages) < 2:
            node.evidence.on_every_page = []
    return wrapper


def annotate(page: Node, wrapper: Node) -> None:
    """Copy repeat flags, occurrence counts and evidence from `wrapper` to matching page nodes."""
    page.repeated |= wrapper.repeated
    page.occurrences, page.evidence = wrapper.occurrences, wrapper.evidence
    page.children = _group_known_repeats(page.children, wrapper.children)
    for wrapper_child, page_child in _pair_children(
        page.label, wrapper.children, page.children
    ):
        if wrapper_child and page_child:
            annotate(page_child, wrapper_child)


def _is_similar(one: Node, other: Node) -> bool:
    if one.label != other.label:
        return False
    if one.label == GROUP:
        return _all_similar(one.children, other.children)
    is_generic = one.label in _GENERIC_TAGS or one.label.endswith(ANY_NAME)
    return not is_generic or not _child_labels(one).isdisjoint(_child_labels(other))


def _child_labels(node: Node) -> set[str]:
    """Return the labels of a node's children, expanding groups and mixtures by one level."""
    members = (
        child.children if child.label in _GROUPING_LABELS else [child]
        for child in node.children
    )
    return {member.label for group in members for member in group}


def _all_similar(left: list[Node], right: list[Node]) -> bool:
    return len(left) == len(right) and all(map(_is_similar, left, right))


def _merge_into(node: Node, sample: Node) -> None:
    """Generalise `node` in place so that it also matches the similar node `sample`."""
    node.optional |= sample.optional
    node.repeated |= sample.repeated
    node.occurrences += sample.occurrences
    if sample.evidence:
        node.evidence, node.texts = node.evidence + sample.evidence, None
    elif sample.texts:
        node.texts.update(sample.texts)
    if not node.children:
        return
    known_nodes = _group_known_repeats(node.children, sample.children)
    node.children = []
    for known, new in _pair_children(
        node.label, known_nodes, _group_known_repeats(sample.children, known_nodes)
    ):
        if known and new:
            _merge_into(known, new)
        else:
            (known or new).optional = True
        node.children.append(known or new)


def _pair_children(label: str, known: list[Node], new: list[Node]) -> Pairs:
    """Pair the children of two similar nodes: by signature for mixtures, otherwise in order."""
    if label != MIXTURE:
        return _align_sequences(known, new)
    known_index = _index_by_signature(known)
    new_index = _index_by_signature(new)
    return (
        (known_index.get(key), new_index.get(key)) for key in known_index | new_index
    )


def _signature(node: Node) -> tuple[str, frozenset[str]]:
    """Return a node's label and the non-grouping labels in its subtree.

    Merging in a node with the same signature leaves it unchanged.
    """
    return (
        node.label,
        frozenset(subnode.label for subnode in node.walk()) - _GROUPING_LABELS,
    )


def _index_by_signature(nodes: list[Node]) -> dict[tuple, Node]:
    index, counts = {}, Counter()
    for node in nodes:
        counts[signature := _signature(node)] += 1
        index[signature, counts[signature]] = node
    return index


def _align_sequences(known: list[Node], new: list[Node]) -> Pairs:
    """Align similar nodes in order. On a mismatch, advance the side with the nearer next match.

    No node is inserted into a long sequence while all remaining new nodes can still be matched.
    Otherwise the sequence would grow with every page that orders the same nodes differently.
    """

    def distance_to_match(node: Node, candidates: list[Node], start: int) -> int:
        matches = (
            i for i in range(start, len(candidates)) if _is_similar(node, candidates[i])
        )
        return next(matches, start + len(known) + len(new)) - start

    last_positions = (
        _last_match_positions(known, new) if len(known) > _LONG_SEQUENCE else {}
    )
    left = right = 0
    while left < len(known) and right < len(new):
        if _is_similar(known[left], new[right]):
            yield known[left], new[right]
            left, right = left + 1, right + 1
        elif left < last_positions.get(right, 0) or (
            distance_to_match(new[right], known, left)
            <= distance_to_match(known[left], new, right)
        ):
            yield known[left], None
            left += 1
        else:
            yield None, new[right]
            right += 1
    yield from ((node, None) for node in known[left:])
    yield from ((None, node) for node in new[right:])


def _last_match_positions(known: list[Node], new: list[Node]) -> dict[int, int]:
    """Map each index i to the last position in `known` where `new[i:]` starts as a subsequence."""
    positions, right = {}, len(new) - 1
    for left in reversed(range(len(known))):
        if right >= 0 and _is_similar(known[left], new[right]):
            positions[right] = left
            right -= 1
    return positions


def _fold_tandem_repeats(nodes: list[Node]) -> list[Node]:
    """Collapse each tandem repeat (a short run followed by a similar run) into a repeated node."""
    folded = nodes[:1]
    for node in nodes[1:]:
        if _is_similar(folded[-1], node) and _has_title(folded[-1]) == _has_title(node):
            _merge_into(folded[-1], node)
            folded[-1].repeated = True
        else:
            _fold_last_tandem_repeat(folded)
            folded.append(node)
    _fold_last_tandem_repeat(folded)
    return _fold_into_mixture(folded) if len(nodes) > _LONG_SEQUENCE else folded


def _fold_into_mixture(nodes: list[Node]) -> list[Node]:
    """Collapse nodes that repeat in no fixed order into one mixture, keeping all their texts.

    The first node of each signature and the trailing nodes stay outside the mixture, because
    that is where boilerplate appears.
    """
    members = [member for node in nodes for member in _flatten_groups(node)]
    signatures = list(map(_signature, members[:-_CLOSING_PARTS]))
    if len(members) <= _LONG_SEQUENCE or len(set(signatures)) == len(signatures):
        return nodes
    first_seen, recurring = {}, {}
    for signature, node in zip(signatures, members):
        if signature in recurring:
            _merge_into(recurring[signature], node)
        else:
            (recurring if signature in first_seen else first_seen)[signature] = node
    mixture = Node(MIXTURE, list(recurring.values()), repeated=True)
    return [*first_seen.values(), mixture, *members[-_CLOSING_PARTS:]]


def _flatten_groups(node: Node) -> list[Node]:
    if node.label != GROUP:
        return [node]
    return [member for child in node.children for member in _flatten_groups(child)]


def _has_title(node: Node) -> bool:
    """Return whether a container has an h1, and so is not a repeat of a sibling without one."""
    return node.label not in PROSE_TAGS and any(
        tag_of(subnode.label) == "h1" for subnode in node.walk()
    )


def _fold_last_tandem_repeat(nodes: list[Node]) -> None:
    for width in range(2, min(_MAX_TANDEM_REPEAT_WIDTH + 1, len(nodes))):
        last = Node(GROUP, nodes[-width:], repeated=True)
        previous = nodes[-width - 1]
        if _all_similar(nodes[-2 * width : -width], last.children):
            nodes[-2 * width : -width] = [
                previous := Node(GROUP, nodes[-2 * width : -width])
            ]
        if _is_similar(previous, last):
            _merge_into(previous, last)
            del nodes[-width:]
            return


def _group_known_repeats(nodes: list[Node], reference_nodes: list[Node]) -> list[Node]:
    """Group each run in `nodes` that matches a repeated group in `reference_nodes`.

    Skipped when there are many groups: those are coincidental tandem repeats, and matching runs
    against them would only create more.
    """
    if sum(node.label == GROUP for node in (*nodes, *reference_nodes)) > _LONG_SEQUENCE:
        return nodes
    for group in reference_nodes:
        if group.label == GROUP:
            width, start, nodes = len(group.children), 0, list(nodes)
            while start + width <= len(nodes):
                if _all_similar(nodes[start : start + width], group.children):
                    nodes[start : start + width] = [
                        Node(GROUP, nodes[start : start + width])
                    ]
                start += 1
    return nodes
