"""A weighted finite-state grammar of abusive clauses, composed from five small transducers.

Each transducer reads one symbol per word, emits one symbol, and has a weight on every arc.
Composition multiplies the weights, so an arc that emits `ABUSE` carries the combined effect of
emphasis, target, negation and reported speech.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce

SYMBOLS = range(12)
OTHER, INSULT, HARM, INTENT, PERSON, LINK, EMPHASIS, NOT, SAY, QUOTE, STOP, ABUSE = (
    SYMBOLS
)

EMPHASIS_WEIGHT = 1.25
THREAT_WEIGHT = 1.5
TARGET_WEIGHT = 2.5
NEGATED_WEIGHT, REPORTED_WEIGHT = 0.1, 0.2

Arc = tuple[Hashable, int, float]


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer whose `step` maps (state, symbol) to (next state, output, weight)."""

    start: Hashable
    step: Callable[[Hashable, int], Arc]

    def then(self, other: Transducer) -> Transducer:
        """Compose with `other`, which takes this transducer's output as its input."""

        def step(states: Hashable, symbol: int) -> Arc:
            first_state, intermediate_symbol, first_weight = self.step(
                states[0], symbol
            )
            second_state, output, second_weight = other.step(
                states[1], intermediate_symbol
            )
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, other.start), step)

    def table(self) -> list[list[tuple[int, float]]]:
        """Build the transition table of (next state, abuse weight) by reachable state and symbol.

        State 0 is the start state.
        """
        states = [self.start]
        state_ids = {self.start: 0}
        rows = []
        for state in states:
            rows.append([])
            for next_state, output, weight in (
                self.step(state, symbol) for symbol in SYMBOLS
            ):
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
                rows[-1].append(
                    (state_ids[next_state], weight if output == ABUSE else 0.0)
                )
        return rows


def _insult_step(is_emphatic: bool, symbol: int) -> Arc:
    """Increase the weight of an insult that follows emphasis, as in "such an idiot"."""
    weight = EMPHASIS_WEIGHT if is_emphatic and symbol == INSULT else 1.0
    return symbol == EMPHASIS or (is_emphatic and symbol == LINK), symbol, weight


def _target_step(is_aimed: bool, symbol: int) -> Arc:
    """An insult is abuse, and far more so where it is said of a person: "you are an idiot"."""
    has_target = symbol == PERSON or (
        is_aimed and symbol in (LINK, EMPHASIS, NOT, INSULT)
    )
    if symbol == INSULT:
        return has_target, ABUSE, TARGET_WEIGHT if is_aimed else 1.0
    return has_target, symbol, 1.0


def _threat_step(seen: int, symbol: int) -> Arc:
    """Intent, harm and a person in this order are abuse: "I am going to hurt you"."""
    if (seen, symbol) == (HARM, PERSON):
        return OTHER, ABUSE, THREAT_WEIGHT
    if symbol == INTENT or (seen, symbol) == (INTENT, HARM):
        return symbol, symbol, 1.0
    return seen if symbol in (LINK, EMPHASIS, NOT) else OTHER, symbol, 1.0


def _negation_step(reach: int, symbol: int) -> Arc:
    """A negation reaches past one unrelated word: "I don't think you are stupid"."""
    weight = NEGATED_WEIGHT if reach and symbol == ABUSE else 1.0
    return (
        {NOT: 2, OTHER: max(reach - 1, 0), STOP: 0}.get(symbol, reach),
        symbol,
        weight,
    )


def _reported_speech_step(opened_by: int, symbol: int) -> Arc:
    """Down-weight abuse in reported speech.

    A reporting verb applies to the rest of its clause, and a quotation ends at its closing mark.
    """
    weight = REPORTED_WEIGHT if opened_by != STOP and symbol == ABUSE else 1.0
    if opened_by == QUOTE:
        return STOP if symbol == QUOTE else QUOTE, symbol, weight
    return symbol if symbol in (SAY, QUOTE, STOP) else opened_by, symbol, weight


def abuse_grammar() -> Transducer:
    """Compose the five transducers into the abuse grammar."""
    transducers = [
        Transducer(False, _insult_step),
        Transducer(OTHER, _threat_step),
        Transducer(False, _target_step),
        Transducer(0, _negation_step),
        Transducer(STOP, _reported_speech_step),
    ]
    return reduce(Transducer.then, transducers)
