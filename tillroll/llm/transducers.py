"""Weighted finite-state transducers that emit one output symbol per input symbol.

A weight is a tuple of factor names whose values are multiplied along a path. Composition is therefore symbolic,
and the same transducer can be used both to fit the factors and to apply them.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

Factors = tuple[str, ...]
# (output symbol, next state, weight)
Arc = tuple[str, Hashable, Factors]


@dataclass(frozen=True)
class Transducer:
    """A transducer with integer state IDs and start state 0. ``finals`` maps accepting states to final weights."""

    arcs: list[dict[str, list[Arc]]]
    finals: dict[int, Factors]

    @classmethod
    def unfold(
        cls,
        alphabet: Sequence[str],
        start: Hashable,
        step: Callable[[Hashable, str], Iterable[Arc]],
        stop: Callable[[Hashable], Factors | None] = lambda _: (),
    ) -> "Transducer":
        """Build a transducer from all states reachable from ``start`` via the transition function ``step``."""
        state_ids, states, arcs = {start: 0}, [start], []

        def index_arc(output: str, state: Hashable, weight: Factors) -> Arc:
            if state not in state_ids:
                state_ids[state] = len(states)
                states.append(state)
            return output, state_ids[state], weight

        for state in states:
            arcs.append(
                {
                    symbol: [index_arc(*arc) for arc in step(state, symbol)]
                    for symbol in alphabet
                }
            )
        return cls(
            arcs,
            {
                state_id: weight
                for state_id, weight in enumerate(map(stop, states))
                if weight is not None
            },
        )

    def then(self, second: "Transducer") -> "Transducer":
        """Compose this transducer with ``second``, which consumes its output."""

        def step(state: tuple[int, int], symbol: str) -> Iterator[Arc]:
            for intermediate, first_state, first_weight in self.arcs[state[0]][symbol]:
                for output, second_state, second_weight in second.arcs[state[1]][
                    intermediate
                ]:
                    yield output, (
                        first_state,
                        second_state,
                    ), first_weight + second_weight

        def final_weight(state: tuple[int, int]) -> Factors | None:
            both_final = state[0] in self.finals and state[1] in second.finals
            return (
                self.finals[state[0]] + second.finals[state[1]] if both_final else None
            )

        return Transducer.unfold(list(self.arcs[0]), (0, 0), step, final_weight)
