"""Solver for absorbing Markov chains with unbounded path length.

A chain has one row per transition: from ``state`` (null at the start) to ``next_state`` (null on
absorption), whether it is a purchase (``buys``), and its transition probability (``share``).
Absorption must be reachable from every state.

All results come from the fundamental matrix of expected visits, I + Q + QQ + ..., where Q is the
transition matrix. The full matrix is never built. States are eliminated in batches, lowest degree
first, and the paths through them are replaced by shortcut edges between the remaining states.
Back-substitution through the batches then computes, for each edge, only the expected visits to its
source from its target (Erisman and Tinney, "On computing certain elements of the inverse of a
sparse matrix", 1975). The number of batches depends on the graph's connectivity, not path length.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.scratch import materialize

# This prefix distinguishes states from the three sentinel nodes, which are never eliminated. Every
# state has an edge of weight 1 to the "move" node, so visits to that node count the transitions.
_STATE_PREFIX = "="
_START, _BUY, _MOVE = "start", "buy", "move"
_EDGE_KEYS = ["source", "target"]


def solve_absorbing_chain(chain: DataFrame, group_size: int = 500) -> DataFrame:
    """Return metrics per ``state`` of a stored chain. Tasks invert at most ``group_size`` states.

    - ``chance``: probability of ending in a purchase from the state; exactly 0 if unreachable.
    - ``expected_moves``: expected number of transitions from the state until absorption.
    - ``reach``: probability of ever reaching the state from the start.
    """
    edges, batches = _build_edges(chain), []
    while not edges.where(F.col("source").startswith(_STATE_PREFIX)).isEmpty():
        grouped = materialize(
            _choose_groups(_sum_parallel_edges(edges), group_size, seed=len(batches))
        )
        eliminated = grouped.where(F.isnotnull("group")).groupBy("group")
        schema = "source string, target string, share double, group string"
        shortcuts = materialize(
            eliminated.applyInPandas(_compute_shortcut_edges, schema)
        )
        batches.append((eliminated, shortcuts))
        edges = grouped.where(F.isnull("group")).unionByName(shortcuts)

    is_self_loop = F.col("source") == F.col("target")
    visits = _sum_parallel_edges(edges).select(
        *_EDGE_KEYS, is_self_loop.cast("double").alias("visits")
    )
    for eliminated, shortcuts in reversed(batches):
        groups = eliminated.cogroup(shortcuts.join(visits, _EDGE_KEYS).groupBy("group"))
        visits = visits.union(
            materialize(groups.applyInPandas(_compute_expected_visits, visits.schema))
        )
    return _extract_state_metrics(visits)


def _sum_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy(_EDGE_KEYS).agg(F.sum("share").alias("share"))


def _build_edges(chain: DataFrame) -> DataFrame:
    """Build the transition edges, plus a zero-weight reverse edge per required matrix entry."""
    state = F.concat(F.lit(_STATE_PREFIX), "state")
    target = F.coalesce(
        F.concat(F.lit(_STATE_PREFIX), "next_state"), F.when(F.col("buys"), _BUY)
    )
    edges = chain.select(F.coalesce(state, F.lit(_START)), target, "share").toDF(
        *_EDGE_KEYS, "share"
    )
    required_edges = [(_MOVE, state), (_BUY, state), (state, _START), (state, state)]
    aux_edges = [(state, _MOVE, 1), *((*edge, 0) for edge in required_edges)]
    structs = (
        F.struct(*map(F.lit, edge)).cast(edges.schema.simpleString())
        for edge in aux_edges
    )
    states = chain.select("state").dropna().distinct()
    return edges.dropna().union(states.select(F.inline(F.array(*structs))))


def _choose_groups(edges: DataFrame, group_size: int, seed: int) -> DataFrame:
    """Label the edges of the next batch with their ``group``. No edge connects two groups.

    The ``group_size`` lowest-degree states form one group. Any other state with a lower degree
    than all its neighbours forms a singleton group. Ties are broken by hash.
    """
    state_edges = edges.where(
        F.col("source").startswith(_STATE_PREFIX)
        & F.col("target").startswith(_STATE_PREFIX)
    )
    adjacency = (
        state_edges.select(_EDGE_KEYS)
        .union(state_edges.select(_EDGE_KEYS[::-1]))
        .toDF("node", "neighbour")
    )
    rank = F.struct(
        F.count("*"), F.xxhash64(F.lit(seed), "neighbour"), "neighbour"
    ).alias("rank")
    ranks = adjacency.groupBy("neighbour").agg(rank)
    lowest_degree = (
        ranks.orderBy("rank").limit(group_size).select("neighbour", F.lit(""))
    )
    min_neighbour = F.min("rank")["neighbour"].alias("group")
    candidates = adjacency.join(ranks, "neighbour").groupBy("node").agg(min_neighbour)
    groups = (
        candidates.where("node = group")
        .union(lowest_degree)
        .groupBy("node")
        .agg(F.min("group"))
    )
    return (
        edges.join(groups.toDF("source", "from_group"), "source", "left")
        .join(groups.toDF("target", "to_group"), "target", "left")
        .select(
            *_EDGE_KEYS, "share", F.coalesce("from_group", "to_group").alias("group")
        )
    )


class _StateGroup:
    """A group's states with their external predecessors (``entries``) and successors (``exits``)."""

    def __init__(self, edges: pd.DataFrame) -> None:
        # Only the group's own states have self-loops among these edges.
        self.states = pd.Index(edges.source[edges.source == edges.target]).sort_values()
        self.entries = pd.Index(edges.source).difference(self.states)
        self.exits = pd.Index(edges.target).difference(self.states)
        self.rows = self.states.append(self.entries).get_indexer(edges.source)
        self.columns = self.states.append(self.exits).get_indexer(edges.target)
        n = len(self.states)
        weights, adjacency = np.zeros((2, n + len(self.entries), n + len(self.exits)))
        weights[self.rows, self.columns], adjacency[self.rows, self.columns] = (
            edges.share,
            1,
        )

        reachable = adjacency[:n, :n]
        for _ in range(n.bit_length()):
            reachable = np.sign(reachable @ reachable)
        # Mask unreachable pairs, where the inverse may contain floating-point noise.
        self.within = np.linalg.inv(np.eye(n) - weights[:n, :n]).clip(0) * reachable
        self.inward = weights[n:, :n]
        self.outward = weights[:n, n:]
        self.connected = adjacency[n:, :n] @ reachable @ adjacency[:n, n:]


def _compute_shortcut_edges(edges: pd.DataFrame) -> pd.DataFrame:
    """Compute the shortcut edges that replace all paths through a group."""
    group = _StateGroup(edges)
    entry_idx, exit_idx = group.connected.nonzero()
    return pd.DataFrame(
        {
            "source": group.entries[entry_idx],
            "target": group.exits[exit_idx],
            "share": (group.inward @ group.within @ group.outward)[entry_idx, exit_idx],
            "group": edges.group[0],
        }
    )


def _compute_expected_visits(
    edges: pd.DataFrame, shortcuts: pd.DataFrame
) -> pd.DataFrame:
    """For each edge of a group, compute the expected visits to its source from its target."""
    group = _StateGroup(edges)
    exit_to_entry = np.zeros((len(group.exits), len(group.entries)))
    indices = group.exits.get_indexer(shortcuts.target), group.entries.get_indexer(
        shortcuts.source
    )
    exit_to_entry[indices] = shortcuts.visits
    to_entries = np.vstack(
        [group.within @ group.outward @ exit_to_entry, exit_to_entry]
    )
    to_states = to_entries @ (group.inward @ group.within)
    to_states[: len(group.states)] += group.within
    return edges[_EDGE_KEYS].assign(
        visits=np.hstack([to_states, to_entries])[group.columns, group.rows]
    )


def _extract_state_metrics(visits: DataFrame) -> DataFrame:
    source, target = F.col("source"), F.col("target")
    filters = {
        "chance": source == _BUY,
        "expected_moves": source == _MOVE,
        "from_start": target == _START,
        "from_itself": source == target,
    }
    state = F.when(source.startswith(_STATE_PREFIX), source).otherwise(target)
    return (
        visits.where(state.startswith(_STATE_PREFIX))
        .groupBy(F.substr(state, F.lit(2)).alias("state"))
        .agg(
            *(
                F.max(F.when(cond, F.col("visits"))).alias(name)
                for name, cond in filters.items()
            )
        )
        .select(
            "state",
            F.least("chance", F.lit(1.0)).alias("chance"),
            "expected_moves",
            F.least(F.col("from_start") / F.col("from_itself"), F.lit(1.0)).alias(
                "reach"
            ),
        )
    )
