"""Sorting many short suffixes deep and shallow: multikey quicksort first, blind tries for long common prefixes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes to which multikey quicksort orders; suffixes that agree further go to a blind trie.
SHALLOW = 32


@dataclass
class SortedSuffixes:
    """``rank`` numbers the distinct suffixes in order; ``common`` has how long a prefix each shares with the one before."""

    rank: np.ndarray
    common: np.ndarray
    crowd: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """A number for each suffix, equal for those that agree in their first ``length`` bytes (and in their group)."""
        return np.cumsum(self.common < length)[self.rank]


class BlindTrie:
    """Distinct strings of equal length by the positions where they branch; inner text isn't stored.

    A node is [depth, {byte: child}]; a leaf is the string itself.
    """

    def __init__(self, first: bytes):
        self.root: bytes | list = first

    def insert(self, new: bytes) -> None:
        """Descend by branching bytes alone, compare with the leaf reached, and branch where it differs."""
        node = self.root
        while isinstance(node, list):
            node = node[1].get(new[node[0]]) or next(iter(node[1].values()))
        differs = int.from_bytes(new) ^ int.from_bytes(node)
        depth = len(new) - (differs.bit_length() + 7) // 8
        above, node_, at = None, self.root, node
        while isinstance(node_, list) and node_[0] < depth:
            above, node_ = node_, node_[1][new[node_[0]]]
        if isinstance(node_, list) and node_[0] == depth:
            node_[1][new[depth]] = new
            return
        branch = [depth, {at[depth]: node_, new[depth]: new}]
        if above is None:
            self.root = branch
        else:
            above[1][new[above[0]]] = branch

    def in_order(self) -> list[tuple[bytes, int]]:
        """The strings in order, each with the length of the prefix it shares with the one before (0 for the first)."""
        found, stack = [], [(self.root, 0)]
        while stack:
            node, common = stack.pop()
            if isinstance(node, list):
                children = [node[1][b] for b in sorted(node[1])]
                stack.extend((c, node[0]) for c in reversed(children[1:]))
                stack.append((children[0], common))
            else:
                found.append((node, common))
        return found


def sort_suffixes(rows: np.ndarray, head: int, group: np.ndarray | None = None) -> tuple[np.ndarray, SortedSuffixes]:
    """Order rows of bytes, and number the groups of rows that agree in their first ``head`` bytes.

    With ``group`` given, rows are ordered within their groups only, and
    nothing is shared across them. The groups come back with the order.
    """
    n, width = rows.shape
    words = np.ascontiguousarray(rows[:, :min(SHALLOW, width) // 8 * 8]).view(">u8").astype(np.uint64)
    order = np.arange(n) if group is None else np.argsort(group, kind="stable")
    first = np.zeros(n, bool) if group is None else np.append(True, np.diff(group[order]) != 0)[:n]
    first[:1] = True
    outer = first.copy()
    common = np.where(first, -1 if group is not None else 0, width)
    for symbol in range(words.shape[1]):
        # Rows that are still together are parted by their next symbol of eight bytes.
        part = np.cumsum(first)
        open_ = np.flatnonzero(~first | np.append(~first[1:], False))
        if not len(open_):
            break
        inner = np.lexsort((words[order[open_], symbol], part[open_]))
        order[open_] = order[open_[inner]]
        value = words[order, symbol]
        new = np.append(False, value[1:] != value[:-1]) & ~first
        apart = value[np.flatnonzero(new)] ^ value[np.flatnonzero(new) - 1]
        common[new] = 8 * symbol + leading_zero_bytes(apart)
        first |= new
    if group is None:
        heads = np.append(True, (common < head)[1:])[:n]
        group = np.empty(n, np.int64)
        group[order] = np.cumsum(heads) - 1
    else:
        heads = outer
    # What agrees in all shallow symbols: distinct rests of a group meet in a blind trie.
    starts = np.flatnonzero(first)
    sizes = np.diff(np.append(starts, n))
    rank, depth = np.zeros(n, np.int64), []
    offset, deep = words.shape[1] * 8, width > words.shape[1] * 8
    data, total = np.ascontiguousarray(rows[:, offset:]).tobytes(), 0
    rest = width - offset
    many = sizes > 1
    if not deep or not many.any():
        rank[order] = np.cumsum(first) - 1
        depth_all = common[starts]
    else:
        rank_sorted, depth = np.zeros(n, np.int64), []
        for start, size, shared in zip(starts.tolist(), sizes.tolist(), common[starts].tolist()):
            if size == 1:
                rank_sorted[start] = total
                depth.append(shared)
                total += 1
                continue
            tails = [data[i * rest:(i + 1) * rest] for i in order[start:start + size].tolist()]
            distinct = dict.fromkeys(tails)
            if len(distinct) == 1:
                rank_sorted[start:start + size] = total
                depth.append(shared)
                total += 1
                continue
            strings = iter(distinct)
            trie = BlindTrie(next(strings))
            for tail in strings:
                trie.insert(tail)
            for i, (tail, agrees) in enumerate(trie.in_order()):
                distinct[tail] = total + i
                depth.append(offset + agrees if i else shared)
            total += len(distinct)
            rank_sorted[start:start + size] = [distinct[t] for t in tails]
        rank[order] = rank_sorted
        depth_all = np.array(depth, np.int64)
    crowd = np.bincount(group, minlength=1)[group] if n else np.empty(0, np.int64)
    return group, SortedSuffixes(rank, depth_all, crowd)


def leading_zero_bytes(words: np.ndarray) -> np.ndarray:
    """How many of the eight bytes of each word are zero from the top."""
    zeros = np.zeros(len(words), np.int64)
    for byte in range(1, 8):
        zeros += words < (np.uint64(1) << np.uint64(64 - 8 * byte))
    return zeros
