"""Cheapest labelling of a chain with two labels, in whole numbers.

Every place of the chain prefers one of the labels "on" and "off" by some
cost, and each change of label between neighbours costs ``change``.  A place
is on in some cheapest labelling if what its left side, its own cost and its
right side say add up to zero or less.  What a side says (a message) is the
extra cost of "on" there, never more than one change either way.  All places
for which this holds form a cheapest labelling themselves, the one with the
most places on.

A message passes a block of places as ``min(max(m + shift, low), high)``, so
blocks of a long chain can be summarised independently of each other.
"""

from __future__ import annotations


def passage(costs: list[int], change: int) -> tuple[int, int, int]:
    """(shift, low, high) of a block, in the order given."""
    low, high = -change, change
    for cost in costs:
        low = min(max(low + cost, -change), change)
        high = min(max(high + cost, -change), change)
    return sum(costs), low, high


def passed(message: int, shift: int, low: int, high: int) -> int:
    return min(max(message + shift, low), high)


def labels(costs: list[int], change: int, left: int = 0, right: int = 0) -> list[bool]:
    """Whether each place is on; ``costs``: extra cost of "on" at each place,
    ``left`` and ``right``: messages from the places around."""
    before = []
    for cost in costs:
        before.append(left)
        left = min(max(left + cost, -change), change)
    on = []
    for cost, m in zip(reversed(costs), reversed(before)):
        on.append(m + cost + right <= 0)
        right = min(max(right + cost, -change), change)
    return on[::-1]
