"""NumPy implementation of the ``joined`` search for one batch of searches, with identical tie-breaking and results."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from hopline.functions import travel
from hopline.plans.packed import (
    to_list_array,
    trace_parent_paths,
    gather_runs,
    offsets,
    unpack_fields,
)

_UNREACHABLE_S = 1 << 40
_MODES = (travel.TRANSPORT, travel.WALK)
_RIDE, _WALK = range(2)
# Number of low bits in a packed departure key that store the departure time in seconds.
_LOW_BITS = 20
_LOW_MASK = (1 << _LOW_BITS) - 1
# Maximum number of walks compared per chunk.
_MAX_WALKS = 200_000

# Parallel arrays of target labels, arrival times and source labels.
_CandidateLabels = tuple[np.ndarray, np.ndarray, np.ndarray]


class _ScopeArrays:
    """Scope constraints for a batch, as arrays indexed by search and by stop or node."""

    def __init__(
        self, members: pa.ListScalar, search_scope_ids: np.ndarray, node_ids: np.ndarray
    ):
        scope_id, stop_no, node_id, boardable = unpack_fields(
            members, "scope_id", "stop_no", "node_id", "boardable"
        )
        scopes, search_to_scope = np.unique(search_scope_ids, return_inverse=True)
        scope = np.searchsorted(scopes, scope_id)
        node = np.searchsorted(node_ids, node_id)
        self.stops, first_idx, stop = np.unique(
            stop_no, return_index=True, return_inverse=True
        )
        self.node_of_stop = node[first_idx]

        may_board, may_alight = np.zeros((2, len(scopes), len(self.stops)), bool)
        may_board[scope, stop], may_alight[scope, stop] = boardable, True
        self.may_board = may_board[search_to_scope]
        self.may_alight = may_alight[search_to_scope]

        has_stop = np.zeros((len(scopes), len(node_ids)), bool)
        has_stop[scope, node] = True
        ready_s = np.full(has_stop.shape, _UNREACHABLE_S)
        np.minimum.at(
            ready_s,
            (scope, node),
            members.values.field("ready_s").fill_null(_UNREACHABLE_S).to_numpy(),
        )
        self.has_stop = has_stop[search_to_scope]
        self.ready_s = ready_s[search_to_scope]


class _RideIndex:
    """A batch's ride patterns, indexed by departure node."""

    def __init__(
        self,
        rides: pa.ListScalar,
        stops: np.ndarray,
        node_of_stop: np.ndarray,
        n_nodes: int,
    ):
        from_stop = np.searchsorted(stops, *unpack_fields(rides, "from_no"))
        order = np.argsort(node_of_stop[from_stop])
        to_no, ride_s = unpack_fields(rides, "to_no", "ride_s")
        self.from_stop = from_stop[order]
        self.to_stop = np.searchsorted(stops, to_no[order])
        self.to_node = node_of_stop[self.to_stop]
        self._ride_s = ride_s[order]
        self.starts = offsets(np.bincount(node_of_stop[from_stop], minlength=n_nodes))

        departures = rides.values.field("departures").take(order)
        pattern = departures.value_parent_indices().to_numpy()
        keys = (pattern << _LOW_BITS) + departures.flatten().to_numpy()
        self._departures = np.append(np.sort(keys), len(order) << _LOW_BITS)

    def arrival(self, pattern: np.ndarray, time_s: np.ndarray) -> np.ndarray:
        """Return the arrival time of each pattern's first vehicle departing at or after ``time_s``."""
        lookup_key = (pattern << _LOW_BITS) + np.minimum(time_s, _LOW_MASK)
        next_key = self._departures[np.searchsorted(self._departures, lookup_key)]
        return np.where(
            next_key >> _LOW_BITS == pattern,
            (next_key & _LOW_MASK) + self._ride_s[pattern],
            _UNREACHABLE_S,
        )


class BatchLabelSolver:
    """Label-correcting solver for one batch, with labels stored in arrays indexed by search, mode and node.

    Each output method settles only the labels it needs and records the number of improvements in ``n_expanded``.
    """

    def __init__(self, batch: pa.Table, walks: pa.Table):
        searches = batch["searches"][0]
        members = batch["members"][0]
        self._scope_id, self._variant, src = unpack_fields(
            searches, "scope_id", "variant", "src"
        )
        dst = searches.values.field("dst")
        start_s = searches.values.field("start_s")
        self._ids = np.unique(
            np.concatenate(
                [*unpack_fields(members, "node_id"), src, dst.drop_null().to_numpy()]
            )
        )
        self._src = np.searchsorted(self._ids, src)
        self._dst = np.where(
            dst.is_valid(), np.searchsorted(self._ids, dst.fill_null(0)), -1
        )

        self._walk_s, self._direct_m = self._read_walks(walks)
        self._scopes = _ScopeArrays(members, self._scope_id, self._ids)
        self._rides = _RideIndex(
            batch["rides"][0],
            self._scopes.stops,
            self._scopes.node_of_stop,
            len(self._ids),
        )

        self._first = np.full((len(src), len(_MODES), len(self._ids)), _UNREACHABLE_S)
        self._first[:, _WALK] = self._first_walks(
            start_s.fill_null(_UNREACHABLE_S).to_numpy()
        )

    def arrivals(self) -> pa.Table:
        self._settle(prune=False)
        search, node = np.nonzero(self._reached().any(axis=1))
        times = {
            "by_transport_s": self._time[search, _RIDE, node],
            "by_walk_s": self._time[search, _WALK, node],
            "access_s": self._walk_s[self._src[search], node],
        }
        nullable_times = {
            name: pa.array(values, mask=values >= _UNREACHABLE_S)
            for name, values in times.items()
        }
        return self._table(search, node_id=self._ids[node], **nullable_times)

    def journeys(self) -> pa.Table:
        search, journeys = self._best_journeys()
        return self._table(search, **journeys)

    def ways(self) -> pa.Table:
        """Return ``street_m`` and the best journey, if any, for each search whose endpoints are connected by street."""
        transit_searches, journeys = self._best_journeys()
        search = np.flatnonzero(np.isfinite(self._direct_m))
        journey_idx = pa.array(
            np.searchsorted(transit_searches, search),
            mask=~np.isin(search, transit_searches),
        )
        journey_cols = {
            name: values.take(journey_idx) for name, values in journeys.items()
        }
        return self._table(search, street_m=self._direct_m[search], **journey_cols)

    def _best_journeys(self) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Return the sorted indices of searches that have a transit journey, and their ``arrival_s`` and ``steps``."""
        parent = self._parents(self._settle(prune=True))
        egress_s = self._walk_s.T[self._dst]
        arrival_s = self._time[:, _RIDE] + egress_s
        best_s = arrival_s.min(axis=1)
        last_stop = np.where(
            arrival_s == best_s[:, None], egress_s, _UNREACHABLE_S
        ).argmin(axis=1)
        search = np.flatnonzero((best_s < _UNREACHABLE_S) & (self._dst >= 0))

        end_labels = np.ravel_multi_index(
            (search, _RIDE, last_stop[search]), self._time.shape
        )
        path_lengths, labels = trace_parent_paths(parent, end_labels)
        _, mode, node = np.unravel_index(labels, self._time.shape)
        steps = {
            "node_id": self._ids[node],
            "time_s": self._time.ravel()[labels],
            "went_by": pa.array(_MODES).take(mode),
        }
        steps = to_list_array(path_lengths, pa.record_batch(steps).to_struct_array())
        return search, {"arrival_s": pa.array(best_s[search]), "steps": steps}

    def _table(self, search: np.ndarray, **columns) -> pa.Table:
        return pa.table(
            {
                "scope_id": self._scope_id[search],
                "variant": self._variant[search],
                **columns,
            }
        )

    def _reached(self) -> np.ndarray:
        return (self._time >= 0) & (self._time < _UNREACHABLE_S)

    def _read_walks(self, walks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the node-to-node walking time matrix (seconds) and each search's direct street distance (metres)."""
        seconds = np.full((len(self._ids),) * 2, _UNREACHABLE_S)
        origins, origin_idx = np.unique(self._src, return_inverse=True)
        # Sentinels: the last row absorbs walks from non-origin nodes; the last column represents a null destination.
        metres = np.full((len(origins) + 1, len(self._ids) + 1), np.inf)
        node_to_row = np.full(len(self._ids), -1)
        node_to_row[self._src] = origin_idx
        for record_batch in walks.to_batches():
            origin = np.searchsorted(self._ids, record_batch["search"])[
                record_batch["reached"].value_parent_indices()
            ]
            node_id, street_m = record_batch["reached"].flatten().flatten()
            walk_s = np.floor(np.floor(street_m) / travel.kmh_to_mps(travel.WALK_KMH))
            node = np.searchsorted(self._ids, node_id)
            seconds[origin, node], metres[node_to_row[origin], node] = (
                np.minimum(walk_s, _UNREACHABLE_S),
                street_m,
            )
        return seconds, metres[origin_idx, self._dst]

    def _first_walks(self, start_s: np.ndarray) -> np.ndarray:
        """Return initial times from access walks or fixed starts. Out-of-scope nodes get -1 so no walk improves them."""
        is_origin = np.arange(len(self._ids)) == self._src[:, None]
        fixed_s = np.where(is_origin, _UNREACHABLE_S, self._scopes.ready_s)
        return np.where(
            self._scopes.has_stop,
            np.minimum(fixed_s, start_s[:, None] + self._walk_s[self._src]),
            -1,
        )

    def _settle(self, prune: bool) -> np.ndarray:
        """Expand the frontier of improved labels until convergence, and return each search's upper time bound.

        With ``prune``, the bound is the best known arrival. Later labels cannot improve on it and are dropped.
        """
        self._time, self.n_expanded = self._first.copy(), 0
        time = self._time.ravel()
        bound = np.full(len(self._dst), _UNREACHABLE_S - 1)
        frontier = np.flatnonzero(self._reached())
        while len(frontier):
            if prune:
                search, mode, node = np.unravel_index(frontier, self._time.shape)
                arrival_s = time[frontier] + self._walk_s[node, self._dst[search]]
                np.minimum.at(bound, search[mode == _RIDE], arrival_s[mode == _RIDE])
            label, time_s, _ = self._offers(frontier, bound)
            is_improved = time_s < time[label]
            np.minimum.at(time, label[is_improved], time_s[is_improved])
            frontier = np.unique(label[is_improved])
            self.n_expanded += len(frontier)
        return bound

    def _parents(self, bound: np.ndarray) -> np.ndarray:
        """Return each settled label's predecessor, as in ``joined.assign_predecessors``; -1 for initial labels."""
        time = self._time.ravel()
        parent = np.full(self._time.size, -1)
        is_resolved = time == self._first.ravel()
        label, time_s, source = self._offers(np.flatnonzero(self._reached()), bound)
        is_tight = (time_s == time[label]) & ~is_resolved[label]
        label, source = label[is_tight], source[is_tight]
        is_eligible = time[source] < time[label]
        while len(label):
            parent[label[is_eligible]], is_resolved[label[is_eligible]] = (
                len(parent),
                True,
            )
            np.minimum.at(parent, label[is_eligible], source[is_eligible])
            label, source = label[~is_resolved[label]], source[~is_resolved[label]]
            is_eligible = is_resolved[source]
        return parent

    def _offers(self, labels: np.ndarray, bound: np.ndarray) -> _CandidateLabels:
        """Expand the labels not at the destination and return the candidates within their search's ``bound``."""
        search, _, node = np.unravel_index(labels, self._time.shape)
        expandable = labels[
            (node != self._dst[search]) & (self._time.ravel()[labels] <= bound[search])
        ]
        label, time_s, source = map(
            np.concatenate, zip(self._ride(expandable), *self._transfer(expandable))
        )
        within_bound = time_s <= bound[label // self._time[0].size]
        return label[within_bound], time_s[within_bound], source[within_bound]

    def _ride(self, frontier: np.ndarray) -> _CandidateLabels:
        rides, scopes = self._rides, self._scopes
        search, _, node = np.unravel_index(frontier, self._time.shape)
        row, pattern = gather_runs(rides.starts, node)
        row_search = search[row]
        is_allowed = (
            scopes.may_board[row_search, rides.from_stop[pattern]]
            & scopes.may_alight[row_search, rides.to_stop[pattern]]
        )
        row = row[is_allowed]
        pattern = pattern[is_allowed]
        label = np.ravel_multi_index(
            (search[row], _RIDE, rides.to_node[pattern]), self._time.shape
        )
        return (
            label,
            rides.arrival(pattern, self._time.ravel()[frontier[row]]),
            frontier[row],
        )

    def _transfer(self, frontier: np.ndarray) -> Iterator[_CandidateLabels]:
        frontier = frontier[frontier // len(self._ids) % len(_MODES) == _RIDE]
        chunk_size = max(1, _MAX_WALKS // len(self._ids))
        for offset in range(0, len(frontier), chunk_size):
            ride_labels = frontier[offset : offset + chunk_size]
            search, _, node = np.unravel_index(ride_labels, self._time.shape)
            time_s = self._walk_s[node] + self._time.ravel()[ride_labels, None]
            time_s[np.arange(len(node)), node] = _UNREACHABLE_S
            row, to_node = np.nonzero(time_s <= self._time[search, _WALK])
            label = np.ravel_multi_index(
                (search[row], _WALK, to_node), self._time.shape
            )
            yield label, time_s[row, to_node], ride_labels[row]
