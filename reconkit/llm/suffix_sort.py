"""Deep-shallow sorting of byte strings.

Multikey quicksort orders strings by their first bytes, down to a shallow depth.
Strings that agree that far tend to agree much further, where comparing them
byte by byte is slow; each such group goes into a blind trie, which looks at
branching bytes only and compares every string with a single other one.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 64
"""Bytes that multikey quicksort looks at."""
STEP = 8
"""Bytes that it compares at once."""


def common_prefix(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


class _Branch:
    __slots__ = ("depth", "children")

    def __init__(self, depth: int, children: dict) -> None:
        self.depth, self.children = depth, children


def _byte(text: bytes, at: int) -> int:
    """The byte at ``at``, or -1 past the end, which sorts a prefix before its extensions."""
    return text[at] if at < len(text) else -1


def trie_order(texts: list[bytes], rows: list[int]) -> list[int]:
    """``rows`` in the order of their ``texts``, by a blind trie; leaves are lists of rows with equal texts."""
    root: _Branch | list[int] = [rows[0]]
    for row in rows[1:]:
        text, node = texts[row], root
        while isinstance(node, _Branch):
            node = node.children.get(_byte(text, node.depth)) or next(iter(node.children.values()))
        other = texts[node[0]]
        shared = common_prefix(text, other)
        if shared == len(text) == len(other):
            node.append(row)
            continue
        above, node = None, root
        while isinstance(node, _Branch) and node.depth < shared:
            above, node = node, node.children[_byte(text, node.depth)]
        if isinstance(node, _Branch) and node.depth == shared:
            node.children[_byte(text, shared)] = [row]
            continue
        split = _Branch(shared, {_byte(other, shared): node, _byte(text, shared): [row]})
        if above is None:
            root = split
        else:
            above.children[_byte(text, above.depth)] = split
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Branch):
            stack.extend(node.children[b] for b in sorted(node.children, reverse=True))
        else:
            out.extend(node)
    return out


def deep_shallow_order(texts: list[bytes]) -> np.ndarray:
    """Row numbers of ``texts`` in ascending order; equal texts keep no particular order."""
    head = b"".join(t[:SHALLOW].ljust(SHALLOW, b"\0") for t in texts)
    words = np.frombuffer(head, ">u8").reshape(len(texts), SHALLOW // STEP).astype(np.uint64)
    out, stack = [], [(np.arange(len(texts)), 0)]
    while stack:
        rows, level = stack.pop()
        if len(rows) < 2:
            out.extend(rows.tolist())
        elif level == words.shape[1]:
            out.extend(trie_order(texts, rows.tolist()))
        else:
            keys = words[rows, level]
            pivot = keys[len(keys) // 2]
            less, more = keys < pivot, keys > pivot
            for part, deeper in ((rows[more], 0), (rows[~(less | more)], 1), (rows[less], 0)):
                if len(part):
                    stack.append((part, level + deeper))
    return np.array(out, np.int64)


def neighbour_prefixes(texts: list[bytes], order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each text in ``order`` shares with the one before it; the first shares none."""
    return np.array([0, *(common_prefix(texts[a], texts[b]) for a, b in zip(order[:-1], order[1:], strict=True))], np.int64)
