"""Earliest-arrival routing that combines walking and transit, over DataFrames of requests.

Routing constraints:

* A journey starts with a walk, possibly of zero length, to the node of a stop in its scope.
* A ride connects two consecutive in-scope stops and can be boarded at any stop on the current node, at
  or after the arrival time.
* A ride may be followed by a walk to another stop's node or to the destination. Consecutive walks are
  not allowed, transfers are unlimited, and the destination has no outgoing edges.

A *scope* is a set of allowed stops, such as a request's corridor. A *search* is one routing query in a scope,
keyed by ``(scope_id, variant)``. A *label* is a search's earliest arrival time at a node for one travel mode.
"""
