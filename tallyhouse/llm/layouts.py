"""Split a page across its host's wrappers, so no wrapper grows with the host's label cardinality.

An id or class that is unique to one page carries no information about the site and is dropped. A
subtree with a rare label moves to a separate wrapper, shared by all subtrees with that label.
"""

from collections.abc import Iterable, Set
from dataclasses import replace

from tallyhouse.llm.html_tokens import OPEN, PROSE_TAGS, tag_of
from tallyhouse.llm.wrappers import ANY_NAME, Node, digest, build_page_expression

# Layout key of the wrapper shared by all pages of a host. Other layouts are keyed by a rare label.
COMMON = ""

_PLACEHOLDER_SUFFIX = ". apart"


def named_labels(tokens: Iterable[tuple[str, str]]) -> set[str]:
    """Return the labels of a page that include an id or a class."""
    return {value for kind, value in tokens if kind == OPEN and "." in value}


class PageLayouts:
    """A page split into `expressions` keyed by layout, based on its unique and rare labels."""

    def __init__(
        self,
        tokens: Iterable[tuple[str, str]],
        unique_labels: Set[str],
        rare_labels: Set[str],
    ):
        # Strip names from prose elements first, so that repeats collapse. Containers keep theirs
        # until afterwards, or siblings that differ only by name would be mistaken for repeats.
        if replacements := {
            (OPEN, label): (OPEN, _strip_label_name(label))
            for label in unique_labels
            if tag_of(label) in PROSE_TAGS
        }:
            tokens = (replacements.get(token, token) for token in tokens)
        self.expressions = {COMMON: build_page_expression(tokens)}
        self._own, self._rare = unique_labels, rare_labels
        self._places: dict[tuple[str, str], Node] = {}
        self._renamed: list[tuple[Node, str]] = []
        self._moved: list[tuple[Node, Node]] = []
        if unique_labels or rare_labels:
            self._divide(self.expressions[COMMON], path="")

    def rejoined(self) -> Node:
        """Reassemble the full page, restoring container names and preserving annotations."""
        for node, label in self._renamed:
            node.label = label
        for placeholder, subtree in self._moved:
            vars(placeholder).update(vars(subtree))
        return self.expressions[COMMON]

    def _divide(self, node: Node, path: str) -> None:
        for child in node.children:
            if child.label in self._own:
                self._renamed.append((child, child.label))
                child.label = _strip_label_name(child.label) + ANY_NAME
            elif child.label in self._rare:
                child = self._set_apart(child, path)
            self._divide(child, f"{path} {child.label}" if "." in child.label else path)

    def _set_apart(self, node: Node, path: str) -> Node:
        """Move a subtree to its label's expression, grouped by its path of named ancestors."""
        subtree = replace(node)
        node.label, node.children = (
            _strip_label_name(subtree.label) + _PLACEHOLDER_SUFFIX,
            [],
        )
        self._moved.append((node, subtree))
        if (key := (subtree.label, path)) not in self._places:
            self._places[key] = Node(str(digest(path)))
            self.expressions.setdefault(subtree.label, Node("page")).children.append(
                self._places[key]
            )
        self._places[key].children.append(subtree)
        return subtree


def _strip_label_name(label: str) -> str:
    return label.partition(".")[0]
