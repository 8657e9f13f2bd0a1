"""A compressed radix (Patricia) trie over byte strings, with support for spilling whole subtrees."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

Value = TypeVar("Value")

# Estimated memory overhead per key, excluding the key bytes: up to two nodes and a small value.
_KEY_OVERHEAD_BYTES = 600


class _Node:
    """A trie node with the label of its incoming edge. It is terminal if it has a value."""

    __slots__ = ("children", "label", "value")

    def __init__(self, label: bytes) -> None:
        self.label = label
        self.children: dict[int, _Node] = {}
        self.value = None


class PatriciaTrie(Generic[Value]):
    """Maps non-empty byte strings to values; `merge` combines the values of duplicate keys."""

    def __init__(self, merge: Callable[[Value, Value], Value]) -> None:
        self._merge = merge
        self._root = _Node(b"")
        self._subtree_bytes: Counter[int] = Counter()
        self.held_bytes = 0

    def insert(self, key: bytes, value: Value) -> None:
        node, depth = self._root, 0
        while depth < len(key):
            child = node.children.get(key[depth])
            if child is None:
                child = node.children[key[depth]] = _Node(key[depth:])
            elif not key.startswith(child.label, depth):
                prefix_length = _common_prefix_length(
                    child.label, key[depth : depth + len(child.label)]
                )
                child = node.children[key[depth]] = _split(child, prefix_length)
            node, depth = child, depth + len(child.label)
        if node.value is None:
            node.value = value
            self._subtree_bytes[key[0]] += len(node.label) + _KEY_OVERHEAD_BYTES
            self.held_bytes += len(node.label) + _KEY_OVERHEAD_BYTES
        else:
            node.value = self._merge(node.value, value)

    def spill(self, max_bytes: int = 0) -> Iterator[tuple[bytes, Value]]:
        """Evict the root's largest subtrees until at most `max_bytes` remain, yielding their entries."""
        while self.held_bytes > max_bytes:
            ((first_byte, size),) = self._subtree_bytes.most_common(1)
            del self._subtree_bytes[first_byte]
            self.held_bytes -= size
            stack = [(b"", self._root.children.pop(first_byte))]
            while stack:
                prefix, node = stack.pop()
                key = prefix + node.label
                if node.value is not None:
                    yield key, node.value
                stack.extend((key, child) for child in node.children.values())


def _split(node: _Node, offset: int) -> _Node:
    """Split the incoming edge of `node` at byte `offset` and return the new parent node."""
    parent = _Node(node.label[:offset])
    node.label = node.label[offset:]
    parent.children[node.label[0]] = node
    return parent


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the common prefix length, using binary search to stay fast on long labels."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        middle = (low + high + 1) // 2
        if left[low:middle] == right[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low
