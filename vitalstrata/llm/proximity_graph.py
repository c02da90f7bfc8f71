"""A flat, robust-pruned proximity graph over unit vectors (Subramanya et al. 2019), for one shard.

Points are inserted and searched in blocks, so each algorithm step is vectorised over a whole block. Unused slots in
a row of ``neighbours`` are padded with that point's own index.
"""

from collections.abc import Iterator

import numpy as np

from vitalstrata.llm.batches import lengths_to_offsets, equal_value_slices

_BLOCK_SIZE = 256
_NUM_MEDOIDS = 16
_KMEANS_STEPS = 5
_INSERTION_GROWTH = 1.3
_MAX_GATHERED_VALUES = 2**16

# Each beam entry packs the cosine, an "unexpanded" flag and the point index into one integer that sorts by cosine.
_COSINE_SCALE = 2**22
_UNEXPANDED_FLAG = 2**31
_POINT_MASK = _UNEXPANDED_FLAG - 1


class ProximityGraph:
    """An approximate nearest-neighbour index. Each point links to a few diverse neighbours for fast greedy search."""

    def __init__(self, vectors: np.ndarray, neighbours: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        self.neighbours = neighbours
        self.medoids = np.unique(
            (cluster_centres(self.vectors, _NUM_MEDOIDS) @ self.vectors.T).argmax(
                axis=1
            )
        )

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, alpha: float
    ) -> "ProximityGraph":
        """Build a graph by inserting the medoids, then the other points in random batches that grow with the graph.

        Each new point's neighbours are selected by pruning the nodes expanded while searching for it. Those
        neighbours then get reverse edges, and their neighbour lists are pruned again.
        """
        graph = cls(
            vectors, np.repeat(np.arange(len(vectors))[:, None], degree, axis=1)
        )
        non_medoids = np.random.default_rng(0).permutation(
            np.setdiff1d(np.arange(len(vectors)), graph.medoids)
        )
        order = np.concatenate([graph.medoids, non_medoids])
        start = 0
        end = len(graph.medoids)
        while len(batch := order[start:end]):
            for new_points in iter_blocks(batch):
                _, _, expanded = graph._greedy_search(graph.vectors[new_points], beam)
                graph._prune(new_points, expanded, alpha)
            targets = graph.neighbours[batch].ravel()
            sources = np.repeat(batch, degree)
            for points, candidates in _iter_padded_chunks(targets, sources, degree):
                graph._prune(
                    points, np.hstack([graph.neighbours[points], candidates]), alpha
                )
            start, end = end, int(end * _INSERTION_GROWTH) + 1
        return graph

    @classmethod
    def of_edges(
        cls, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> "ProximityGraph":
        """Build a graph from an edge list. Edges must be distinct and sorted by source."""
        slots = _positions_within_groups(sources)
        neighbours = np.repeat(
            np.arange(len(vectors))[:, None], slots.max(initial=0) + 1, axis=1
        )
        neighbours[sources, slots] = targets
        return cls(vectors, neighbours)

    def range_search(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per block, the query and point indices of pairs with cosine similarity of at least ``min_cosine``.

        A greedy search from the medoids finds the initial matches. A breadth-first search then follows edges in both
        directions until no new point meets the threshold, so the number of matches per query is not capped.
        """
        adjacency = self._adjacency_bits()
        for rows in iter_blocks(np.arange(len(queries))):
            block = queries[rows].astype(np.float32)
            nearest, cosines, _ = self._greedy_search(block, beam)
            query_rows = np.nonzero(cosines >= min_cosine)[0]
            points = nearest[cosines >= min_cosine]
            in_range, visited = np.zeros((2, len(rows), len(self.vectors)), bool)
            while len(query_rows):
                in_range[query_rows, points] = visited[query_rows, points] = True
                frontier = np.zeros((len(rows), adjacency.shape[1]), np.uint8)
                for group in equal_value_slices(query_rows):
                    frontier[query_rows[group.start]] = np.bitwise_or.reduce(
                        adjacency[points[group]]
                    )
                query_rows, points = _sparse_nonzero(
                    np.unpackbits(frontier, axis=1, count=len(adjacency)).view(bool)
                    & ~visited
                )
                visited[query_rows, points] = True
                is_match = (
                    pair_cosines(block, query_rows, self.vectors, points) >= min_cosine
                )
                query_rows = query_rows[is_match]
                points = points[is_match]
            query_rows, points = _sparse_nonzero(in_range)
            yield rows[query_rows], points

    def _adjacency_bits(self) -> np.ndarray:
        """Return the undirected adjacency matrix, with each row packed into a bitset."""
        adjacency = np.zeros((len(self.vectors),) * 2, bool)
        points = np.arange(len(self.vectors))[:, None]
        adjacency[points, self.neighbours] = adjacency[self.neighbours, points] = True
        return np.packbits(adjacency, axis=1)

    def _greedy_search(
        self, queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a beam search of width ``beam``, expanding the nearest unexpanded point until none remain in the beam.

        Returns the points in the final beam, their cosine similarities, and all points expanded during the search.
        """
        visited = np.zeros(len(queries) * len(self.vectors), bool)
        active = np.arange(len(queries))
        candidates = np.tile(self.medoids, (len(queries), 1))
        expanded = []
        beams = np.zeros((len(queries), beam), np.int64)
        while len(active):
            flat_indices = active[:, None] * len(self.vectors) + candidates
            unvisited = np.flatnonzero(~visited.take(flat_indices))
            visited[flat_indices.take(unvisited)] = True
            points = candidates.take(unvisited)
            entries = np.zeros(candidates.shape, np.int64)
            cosines = pair_cosines(
                queries,
                active.take(unvisited // candidates.shape[1]),
                self.vectors,
                points,
            )
            entries.ravel()[unvisited] = (
                ((cosines + 2) * _COSINE_SCALE).astype(np.int64) << 32
                | _UNEXPANDED_FLAG
                | points
            )
            top_entries = np.sort(np.hstack([beams[active], entries]), axis=1)[
                :, : -beam - 1 : -1
            ]
            rows = np.arange(len(active))
            slots = (top_entries & _UNEXPANDED_FLAG).argmax(axis=1)
            selected = top_entries[rows, slots]
            top_entries[rows, slots] = selected & ~_UNEXPANDED_FLAG
            beams[active] = top_entries
            active = active[selected & _UNEXPANDED_FLAG > 0]
            points = selected[selected & _UNEXPANDED_FLAG > 0] & _POINT_MASK
            expanded.append(np.full(len(queries), self.medoids[0]))
            expanded[-1][active] = points
            candidates = self.neighbours[points]
        return (
            beams & _POINT_MASK,
            (beams >> 32) / _COSINE_SCALE - 2,
            np.column_stack(expanded),
        )

    def _prune(self, points: np.ndarray, candidates: np.ndarray, alpha: float) -> None:
        """Repeatedly keep the nearest candidate and discard those ``alpha`` times closer to it than to the point."""
        candidates = np.sort(candidates, axis=1)
        rows = np.arange(len(points))
        vectors = self.vectors.take(candidates, axis=0)
        distances = 1 - (vectors @ self.vectors[points, :, None])[..., 0]
        occludes = (
            vectors @ np.ascontiguousarray(vectors.mT)
            >= (1 - distances / alpha**2)[:, None, :]
        )
        distances[
            (candidates == points[:, None]) | (np.diff(candidates, prepend=-1) == 0)
        ] = np.inf
        for slot in range(self.neighbours.shape[1]):
            nearest = distances.argmin(axis=1)
            self.neighbours[points, slot] = np.where(
                np.isfinite(distances[rows, nearest]), candidates[rows, nearest], points
            )
            distances[rows, nearest] = np.inf
            np.putmask(distances, occludes[rows, nearest], np.inf)


def iter_blocks(values: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over ``values`` in blocks of at most ``_BLOCK_SIZE``."""
    return (
        values[start : start + _BLOCK_SIZE]
        for start in range(0, len(values), _BLOCK_SIZE)
    )


def cluster_centres(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return up to ``n_clusters`` unit-length centres from a few iterations of spherical k-means."""
    centres = vectors[np.random.default_rng(0).permutation(len(vectors))[:n_clusters]]
    for _ in range(_KMEANS_STEPS):
        sums = (
            np.eye(len(centres), dtype=vectors.dtype)[
                (vectors @ centres.T).argmax(axis=1)
            ].T
            @ vectors
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centres, where=norms > 0)
    return centres


def pair_cosines(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the cosine of each indexed pair of unit vectors in the input precision, chunked to bound memory."""
    cosines = np.empty(len(left_rows), left.dtype)
    chunk_size = max(_MAX_GATHERED_VALUES // left.shape[1], 1)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(cosines), chunk_size)
    ):
        cosines[chunk] = np.vecdot(
            left.take(left_rows[chunk], axis=0), right.take(right_rows[chunk], axis=0)
        )
    return cosines


def _iter_padded_chunks(
    keys: np.ndarray, values: np.ndarray, chunk_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group all values by key and yield blocks of keys with up to ``chunk_size`` values each, padded with the key."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    chunk_ids, slots = np.divmod(_positions_within_groups(keys), chunk_size)
    for in_chunk in (chunk_ids == chunk_id for chunk_id in range(chunk_ids.max() + 1)):
        unique_keys, rows = np.unique(keys[in_chunk], return_inverse=True)
        padded = np.repeat(unique_keys[:, None], chunk_size, axis=1)
        padded[rows, slots[in_chunk]] = values[in_chunk]
        yield from zip(iter_blocks(unique_keys), iter_blocks(padded), strict=True)


def _sparse_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``np.nonzero``, but several times faster for a large, sparse 2D mask."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _positions_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    return (
        np.arange(len(sorted_keys))
        - lengths_to_offsets(np.bincount(sorted_keys))[sorted_keys]
    )
