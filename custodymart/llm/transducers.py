"""Deterministic weighted finite-state transducers with one output symbol per input symbol. Weights are multiplicative."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import NamedTuple

import numpy as np

TransitionRule = Callable[[Hashable, int], tuple[Hashable, int, float]]


class Transducer(NamedTuple):
    """Transition tables indexed by state and input symbol, plus each state's ``final`` weight. The start state is 0."""

    next_state: np.ndarray
    output: np.ndarray
    weight: np.ndarray
    final: np.ndarray


def build_transducer(
    n_symbols: int,
    start_state: Hashable,
    transition: TransitionRule,
    final: Callable[[Hashable], float] = lambda state: 1.0,
) -> Transducer:
    """Build a transducer over all states reachable via ``transition(state, symbol) -> (state, output, weight)``."""
    states = [start_state]
    state_ids = {start_state: 0}
    arcs = []
    for state in states:
        for symbol in range(n_symbols):
            next_state, output, weight = transition(state, symbol)
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            arcs.append((state_ids[next_state], int(output), float(weight)))
    tables = (np.array(column).reshape(-1, n_symbols) for column in zip(*arcs))
    return Transducer(*tables, np.array([final(state) for state in states]))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers into one that applies ``second`` to the output of ``first``."""

    def transition(
        states: tuple[int, int], symbol: int
    ) -> tuple[tuple[int, int], int, float]:
        first_arc = states[0], symbol
        second_arc = states[1], first.output[first_arc]
        next_states = int(first.next_state[first_arc]), int(
            second.next_state[second_arc]
        )
        return (
            next_states,
            second.output[second_arc],
            first.weight[first_arc] * second.weight[second_arc],
        )

    n_symbols = first.output.shape[1]
    return build_transducer(
        n_symbols,
        (0, 0),
        transition,
        lambda states: first.final[states[0]] * second.final[states[1]],
    )


def transduce(
    fst: Transducer, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Transduce spans of ``symbols`` in lockstep. Return per-position outputs and weights, and per-span final weights.

    Positions outside the spans keep their input symbol and have zero weight.
    """
    outputs = symbols.copy()
    weights = np.zeros(len(symbols))
    states = np.zeros(len(starts), np.int64)
    cursors = starts.copy()
    active = np.arange(len(starts))
    while len(active := active[cursors[active] < ends[active]]):
        positions = cursors[active]
        arcs = states[active], symbols[positions]
        outputs[positions], weights[positions], states[active] = (
            fst.output[arcs],
            fst.weight[arcs],
            fst.next_state[arcs],
        )
        cursors[active] += 1
    return outputs, weights, fst.final[states]
