"""Patience diff: aligns two sequences on the items that occur once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence
from typing import NamedTuple

Items = Sequence[Hashable]


class Block(NamedTuple):
    """A matching block, where ``old[old_start:][:size]`` equals ``new[new_start:][:size]``."""

    old_start: int
    new_start: int
    size: int


def find_aligned_blocks(old: Items, new: Items) -> list[Block]:
    """Return the matching blocks from patience diff. Their order is the same in both sequences."""
    blocks = []
    gaps = [(range(len(old)), range(len(new)))]
    while gaps:
        old_gap, new_gap = gaps.pop()
        if not old_gap or not new_gap:
            continue
        unique, repeated = _pair_occurrences(old, new, old_gap, new_gap)
        anchors = _longest_increasing_subsequence(unique or repeated)
        for old_pos, new_pos in anchors:
            if old_pos in old_gap and new_pos in new_gap:
                block = _extend_match(old, new, old_pos, new_pos, old_gap, new_gap)
                blocks.append(block)
                gaps.append(
                    (
                        range(old_gap.start, block.old_start),
                        range(new_gap.start, block.new_start),
                    )
                )
                old_gap = range(block.old_start + block.size, old_gap.stop)
                new_gap = range(block.new_start + block.size, new_gap.stop)
        if anchors:
            gaps.append((old_gap, new_gap))
    return sorted(blocks)


def find_common_blocks(old: Items, new: Items) -> list[Block]:
    """Return the blocks from ``find_aligned_blocks``, plus moved blocks that the alignment omits.

    No two blocks overlap in ``new``, and together they cover each of its items that is in ``old``.
    """
    blocks = find_aligned_blocks(old, new)
    first_positions = {item: pos for pos, item in reversed(list(enumerate(old)))}
    gap_starts = [0, *(block.new_start + block.size for block in blocks)]
    gap_ends = [*(block.new_start for block in blocks), len(new)]
    for start, end in zip(gap_starts, gap_ends):
        for pos in range(start, end):
            if pos >= start and new[pos] in first_positions:
                moved_block = _extend_match(
                    old,
                    new,
                    first_positions[new[pos]],
                    pos,
                    range(len(old)),
                    range(start, end),
                )
                blocks.append(moved_block)
                start = moved_block.new_start + moved_block.size
    return blocks


def _pair_occurrences(
    old: Items, new: Items, old_gap: range, new_gap: range
) -> tuple[list, list]:
    """Pair the positions of each item's k-th occurrence in both gaps; return (unique, repeated)."""
    old_positions = defaultdict(list)
    for pos in old_gap:
        old_positions[old[pos]].append(pos)
    new_counts = Counter(new[new_gap.start : new_gap.stop])
    paired_counts = Counter()
    unique, repeated = [], []
    for pos in new_gap:
        item = new[pos]
        positions = old_positions.get(item)
        if positions and paired_counts[item] < len(positions):
            pairs = unique if len(positions) == new_counts[item] == 1 else repeated
            pairs.append((positions[paired_counts[item]], pos))
            paired_counts[item] += 1
    return unique, repeated


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing first elements, using patience sorting."""
    tails, tail_indices, predecessors = [], [], []
    for index, (value, _) in enumerate(pairs):
        pile = bisect_left(tails, value)
        predecessors.append(tail_indices[pile - 1] if pile else None)
        tails[pile : pile + 1], tail_indices[pile : pile + 1] = [value], [index]
    subsequence = []
    index = tail_indices[-1] if pairs else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _extend_match(
    old: Items, new: Items, old_pos: int, new_pos: int, old_gap: range, new_gap: range
) -> Block:
    """Extend a pair of equal items to the largest matching block within the gaps."""

    def matches_at(offset: int) -> bool:
        i, j = old_pos + offset, new_pos + offset
        return i in old_gap and j in new_gap and old[i] == new[j]

    backward, forward = 0, 1
    while matches_at(-backward - 1):
        backward += 1
    while matches_at(forward):
        forward += 1
    return Block(old_pos - backward, new_pos - backward, backward + forward)
