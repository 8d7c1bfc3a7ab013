"""A sorted set backed by an AVL tree, with ceiling lookups in logarithmic time."""

from __future__ import annotations

from typing import NamedTuple

Key = tuple[int, ...]


class _Node(NamedTuple):
    left: _Node | None
    key: Key
    right: _Node | None
    height: int


class OrderedSet:
    """A sorted set of integer tuples."""

    def __init__(self) -> None:
        self._root: _Node | None = None

    @property
    def height(self) -> int:
        """The tree height, which is the maximum number of keys a search visits."""
        return _height(self._root)

    def add(self, key: Key) -> None:
        """Add a key, which must not already be in the set."""
        self._root = _insert(self._root, key)

    def remove(self, key: Key) -> None:
        """Remove a key, which must be in the set."""
        self._root = _delete(self._root, key)

    def ceiling(self, lower_bound: Key) -> Key | None:
        """Return the smallest key greater than or equal to ``lower_bound``, or None if there is none."""
        return _ceiling(self._root, lower_bound)

    def greatest(self) -> Key:
        """Return the largest key. The set must not be empty."""
        node = self._root
        while node.right:
            node = node.right
        return node.key


def _ceiling(node: _Node | None, lower_bound: Key) -> Key | None:
    candidate = None
    while node:
        candidate, node = (
            (node.key, node.left)
            if node.key >= lower_bound
            else (candidate, node.right)
        )
    return candidate


def _insert(node: _Node | None, key: Key) -> _Node:
    if node is None:
        return _make_node(None, key, None)
    if key < node.key:
        return _rebalance(_insert(node.left, key), node.key, node.right)
    return _rebalance(node.left, node.key, _insert(node.right, key))


def _delete(node: _Node, key: Key) -> _Node | None:
    if key < node.key:
        return _rebalance(_delete(node.left, key), node.key, node.right)
    if key > node.key:
        return _rebalance(node.left, node.key, _delete(node.right, key))
    successor = _ceiling(node.right, key)
    return (
        node.left
        if successor is None
        else _rebalance(node.left, successor, _delete(node.right, successor))
    )


def _rebalance(left: _Node | None, key: Key, right: _Node | None) -> _Node:
    """Join subtrees whose heights differ by at most two, applying a single or double rotation if unbalanced."""
    if _height(left) > _height(right) + 1:
        outer, pivot_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, pivot_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, pivot_key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, pivot_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), pivot_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, pivot_key, outer),
        )
    return _make_node(left, key, right)


def _make_node(left: _Node | None, key: Key, right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(node: _Node | None) -> int:
    return node.height if node else 0
