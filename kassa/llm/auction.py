"""Shortest paths by auction: node prices rise until a path's arcs are all tight.

A path grows from its origin.  At its last node, the price is compared with the
best offer: the cost of an arc and the price of the node it leads to.  A price
below the best offer rises to it and the path contracts by one node; otherwise
the path is extended over the best arc.  No price ever exceeds the distance to
the destination, and on a finished path every price equals it.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable

Node = Hashable
Arcs = Callable[[Node], Iterable[tuple[int, Node]]]


def settle(origin: Node, arcs: Arcs, price: dict[Node, int], settled: set[Node]) -> int:
    """The distance from ``origin`` to the destination, and exact prices for a shortest path.

    ``arcs(node)`` gives costs and next nodes; costs are whole numbers from 0
    on and no cycle is free.  ``settled`` holds nodes whose price is exact, the
    destination at first; the path ends at any of them, and its nodes are added.
    Unknown prices count as 0.
    """
    path = [origin]
    while path[-1] not in settled:
        node = path[-1]
        offer, ahead = min((cost + price.get(to, 0), to) for cost, to in arcs(node))
        if price.setdefault(node, 0) < offer:
            price[node] = offer
            if len(path) > 1:
                path.pop()
        else:
            path.append(ahead)
    settled.update(path)
    return price[origin]
