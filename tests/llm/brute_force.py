"""Plain versions of what the text jobs compute, for small tables."""

from __future__ import annotations

import re


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def shingles(text: str | None, width: int = 5) -> set[str]:
    own = words(text)
    return {" ".join(own[i : i + width]) for i in range(max(1, len(own) - width + 1))} if own else set()


def smallest_reachable(nodes: list[int], linked) -> dict[int, int]:
    """The smallest node reachable from each, trying all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root
