"""Made-up texts, and plain versions of what several tests compare with."""

import random


def components(nodes, links) -> dict:
    """Smallest reachable node, by following links until nothing changes."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def sentences(seed: int, words: int, vocabulary: int = 400) -> str:
    """Made-up prose: words of a made-up vocabulary."""
    r = random.Random(seed)
    known = ["".join(random.Random(i).choices("abdefghiklmnoprstu", k=2 + i % 7)) for i in range(vocabulary)]
    return " ".join(r.choice(known) for _ in range(words))
