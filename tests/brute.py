"""Brute-force single-machine shortest paths, used only by the tests to check the Spark jobs."""

from __future__ import annotations

import heapq
from collections import deque
import math


def dijkstra(edges, source):
    """Distances, fewest hops among shortest paths, and least predecessor (the library's tie rule).

    ``edges``: iterable of (src, dst, weight) with usable non-negative weights.
    """
    adj = {}
    for s, d, w in edges:
        adj.setdefault(s, []).append((d, w))
    dist = {source: 0.0}
    heap = [(0.0, source)]
    done = set()
    while heap:
        d, u = heapq.heappop(heap)
        if u in done:
            continue
        done.add(u)
        for v, w in adj.get(u, []):
            nd = d + w
            if nd < dist.get(v, math.inf):
                dist[v] = nd
                heapq.heappush(heap, (nd, v))
    # Hops: fewest edges over tight edges (d(u) + w == d(v)), by breadth-first search.
    tight_out, tight_in = {}, {}
    for s, d, w in edges:
        if s in dist and d in dist and s != d and dist[s] + w == dist[d]:
            tight_out.setdefault(s, []).append(d)
            tight_in.setdefault(d, []).append(s)
    hops = {source: 0}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        for v in tight_out.get(u, []):
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    pred = {}
    for v in dist:
        if v == source:
            continue
        cands = [u for u in tight_in.get(v, []) if hops.get(u) == hops[v] - 1]
        pred[v] = min(cands)
    return dist, hops, pred


def bellman_ford(edges, source, vertices):
    """Distances with negative weights; returns None when a negative cycle is reachable."""
    dist = {source: 0.0}
    n = len(vertices)
    for _ in range(n):
        changed = False
        for s, d, w in edges:
            if s in dist and dist[s] + w < dist.get(d, math.inf):
                dist[d] = dist[s] + w
                changed = True
        if not changed:
            return dist
    return None
