"""Minimum-cost flow on a small network, by successive cheapest paths."""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable, Iterable

Arc = tuple[Hashable, Hashable, int, int]


def min_cost_flow(arcs: Iterable[Arc], start: Hashable, end: Hashable) -> list[int]:
    """The flow on each arc ``(from, to, capacity, cost)`` of a cheapest largest flow.

    Costs are not negative. Ties are broken by the order of the arcs, so equal input gives
    equal flows.
    """
    heads: list[Hashable] = []
    room: list[int] = []
    costs: list[int] = []
    out: dict[Hashable, list[int]] = {start: [], end: []}
    for a, b, capacity, cost in arcs:
        for x, y, c, w in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(x, []).append(len(heads))
            heads.append(y)
            room.append(c)
            costs.append(w)
    while True:
        best, via, queue, queued = {start: 0}, {}, deque([start]), {start}
        while queue:
            x = queue.popleft()
            queued.discard(x)
            for e in out[x]:
                y = heads[e]
                if room[e] > 0 and best[x] + costs[e] < best.get(y, float("inf")):
                    best[y], via[y] = best[x] + costs[e], e
                    if y not in queued:
                        queue.append(y)
                        queued.add(y)
        if end not in via:
            return room[1::2]
        path, x = [], end
        while x != start:
            path.append(via[x])
            x = heads[via[x] ^ 1]
        step = min(room[e] for e in path)
        for e in path:
            room[e] -= step
            room[e ^ 1] += step
