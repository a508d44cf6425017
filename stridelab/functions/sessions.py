"""Merging of arrival times into sessions separated by quiet gaps."""

from __future__ import annotations


def merge_sessions(items: list[tuple[int, int, int, int]], gap: int) -> list[tuple[int, int, int, int]]:
    """Merge (start, end, chunks, lines) intervals whose gap is at most
    ``gap``; a new session starts only after a longer pause.

    Merging summaries gives the same sessions as merging the raw arrival
    times, since every gap inside a session is at most ``gap``.
    """
    out: list[list[int]] = []
    for s, e, c, n in sorted(items):
        if out and s - out[-1][1] <= gap:
            cur = out[-1]
            cur[1] = max(cur[1], e)
            cur[2] += c
            cur[3] += n
        else:
            out.append([s, e, c, n])
    return [tuple(x) for x in out]
