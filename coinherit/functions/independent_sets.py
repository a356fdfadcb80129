"""Find the largest set of mutually unrelated family members: a maximum independent set.

The problem is NP-hard in general, but pedigrees consist of chains, trees and cliques. Exact reductions
eliminate those in roughly linear time, and only the remaining kernel is searched by branch and bound.
"""

from collections.abc import Iterable, Iterator
from itertools import count

Graph = dict[int, set[int]]

# A family that needs more branches than this is not a plausible pedigree, and its task would run for hours.
MAX_BRANCHES = 10**6


def maximum_independent_set(neighbours: Graph) -> frozenset[int]:
    """Return the lexicographically smallest maximum independent set. Nodes must be non-negative.

    Nodes are visited in order and selected if some maximum independent set of the undecided nodes contains
    them. One such set is maintained as a witness, which usually avoids another search: the node is either
    in the witness or can replace its only neighbour there.
    """
    graph = _induced_subgraph(neighbours, neighbours)
    solver = _Solver()
    selected = set()
    witness = solver.solve(_induced_subgraph(graph, graph))
    for node in sorted(neighbours):
        if node not in graph:
            continue
        conflicts = graph[node] & witness
        if len(conflicts) > 1:
            component = _connected_component(graph, node)
            alternative = solver.solve(
                _induced_subgraph(graph, component - graph[node] - {node})
            )
            if len(alternative) + 1 < len(component & witness):
                _remove_nodes(graph, [node])
                continue
            witness -= component
            witness |= alternative
        witness -= conflicts
        selected.add(node)
        _remove_nodes(graph, [node, *graph[node]])
    return frozenset(selected)


def _induced_subgraph(graph: Graph, nodes: Iterable[int]) -> Graph:
    nodes = set(nodes)
    return {node: graph[node] & nodes for node in nodes}


def _remove_nodes(graph: Graph, nodes: list[int]) -> set[int]:
    """Remove `nodes` in place and return the remaining nodes that lost a neighbour."""
    affected = set()
    for node in nodes:
        for neighbour in graph.pop(node):
            graph[neighbour].discard(node)
            affected.add(neighbour)
    return affected.difference(nodes)


def _connected_component(graph: Graph, start: int) -> set[int]:
    visited, frontier = set(), {start}
    while frontier:
        visited |= frontier
        frontier = {
            neighbour for node in frontier for neighbour in graph[node]
        } - visited
    return visited


def _parts(graph: Graph) -> Iterator[Graph]:
    while graph:
        yield {
            node: graph.pop(node)
            for node in _connected_component(graph, next(iter(graph)))
        }


def _greedy_clique_cover_size(graph: Graph) -> int:
    """Return the size of a greedy clique cover, an upper bound on the size of any independent set."""
    uncovered, n_cliques = set(graph), 0
    for node in sorted(graph, key=lambda node: len(graph[node])):
        if node not in uncovered:
            continue
        n_cliques = n_cliques + 1
        candidates = uncovered & (graph[node] | {node})
        while candidates:
            uncovered.remove(member := candidates.pop())
            candidates &= graph[member]
    return n_cliques


class _Solver:
    """Finds an arbitrary maximum independent set. Each call destructively modifies its input graph."""

    def __init__(self):
        self._new_nodes = count(-1, -1)
        self._branches = count(1)

    def solve(self, graph: Graph) -> set[int]:
        solution, folds = self._reduce(graph)
        for component in _parts(graph):
            solution |= self._branch(component)
        for folded, middle, endpoints in reversed(folds):
            solution |= endpoints if folded in solution else {middle}
            solution.discard(folded)
        return solution

    def _reduce(self, graph: Graph) -> tuple[set[int], list[tuple[int, int, set[int]]]]:
        """Select isolated nodes, remove nodes that dominate a neighbour, and fold degree-2 nodes."""
        selected, folds, pending = set(), [], set(graph)
        while pending:
            if (neighbours := graph.get(node := pending.pop())) is None:
                continue
            closed_neighbourhood = neighbours | {node}
            dominating = [
                other
                for other in neighbours
                if len(closed_neighbourhood & graph[other]) == len(neighbours)
            ]
            if dominating:
                pending |= _remove_nodes(graph, dominating)
            elif not neighbours:
                selected.add(node)
                del graph[node]
            elif len(neighbours) == 2:
                folds.append((folded := next(self._new_nodes), node, set(neighbours)))
                graph[folded] = _remove_nodes(graph, [*closed_neighbourhood])
                for other in graph[folded]:
                    graph[other].add(folded)
                pending |= graph[folded] | {folded}
        return selected, folds

    def _branch(self, graph: Graph) -> set[int]:
        if next(self._branches) > MAX_BRANCHES:
            raise ValueError(
                "a family is too tangled to solve exactly; is the kinship threshold too low?"
            )
        branch_node = max(graph, key=lambda node: len(graph[node]))
        non_neighbours = _induced_subgraph(
            graph, graph.keys() - graph[branch_node] - {branch_node}
        )
        _remove_nodes(graph, [branch_node])
        best_without_node = self.solve(graph)
        if _greedy_clique_cover_size(non_neighbours) < len(best_without_node):
            return best_without_node
        return max(
            best_without_node, self.solve(non_neighbours) | {branch_node}, key=len
        )
