"""A weighted finite-state grammar for detecting abusive clauses.

Five small transducers read a sentence as symbols, one per word. The first two rewrite the end of an
insult or a threat to ``ATTACK``. The others weight each attack by its preceding context: a target
increases the weight, while negation and reported speech reduce it to near zero. The transducers are
composed into a single transition table, so each sentence needs only one pass.
"""

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np

from firsttry.operators.in_task import register_pickle_by_value

SYMBOLS = range(13)
WORD, INSULT, INTENSIFIER, INTENT, HARM, TARGET, NEGATION, REPORT = SYMBOLS[:8]
QUOTE, PAUSE, CONTRAST, END, ATTACK = SYMBOLS[8:]

# English cue words. Contractions are split at the apostrophe, producing "ll" and "t".
CUE_WORDS = {
    INTENSIFIER: "absolute bloody complete damn fucking such total utter",
    INTENT: "going gonna ll shall should wanna want will",
    HARM: "beat burn choke destroy hurt kill murder punch shoot stab strangle",
    TARGET: "u ya you your yourself yourselves",
    NEGATION: "hardly neither never no nobody nor not t",
    REPORT: "alleged called claimed claims quoted reported said says shouted tweeted wrote yelled",
    CONTRAST: "although but however though yet",
}
CUE_PUNCTUATION = {QUOTE: '"“”„«»', PAUSE: ",:", END: ".!?;\n"}

NEGATION_REACH = 3
TARGET_REACH = 4
INTENT_REACH = 4
INTENSIFIED = 1.25
TARGETED = 2.0
NEGATED = 0.04
REPORTED = 0.06


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer, stored as state-by-symbol tables. Starts in state 0."""

    targets: np.ndarray
    outputs: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, start: Hashable, arc: Callable[[Hashable, int], tuple]) -> "Transducer":
        """Tabulate the reachable states of ``arc(state, symbol) -> (state, output, weight)``."""
        states, state_ids, table = [start], {start: 0}, []
        for state in states:
            for target, output, weight in (arc(state, symbol) for symbol in SYMBOLS):
                if target not in state_ids:
                    state_ids[target] = len(states)
                    states.append(target)
                table.append((state_ids[target], output, weight))
        return cls(
            *(
                np.reshape(column, (-1, len(SYMBOLS)))
                for column in zip(*table, strict=True)
            )
        )

    def then(self, second: "Transducer") -> "Transducer":
        """Compose with ``second``, feeding it this transducer's output and multiplying weights."""

        def compose_arcs(states: tuple[int, int], symbol: int) -> tuple:
            first_arc = (states[0], symbol)
            second_arc = (states[1], self.outputs[first_arc])
            targets = (self.targets[first_arc], second.targets[second_arc])
            weight = self.weights[first_arc] * second.weights[second_arc]
            return targets, second.outputs[second_arc], weight

        return Transducer.of((0, 0), compose_arcs)

    def attack_weights(self, symbols: Sequence[int]) -> np.ndarray:
        """Return the weight of the attack ending at each symbol, or 0 if there is none."""
        get_next_state = self.targets.item
        states = list(accumulate(symbols, get_next_state, initial=0))[:-1]
        return np.where(
            self.outputs[states, symbols] == ATTACK, self.weights[states, symbols], 0.0
        )


def build_abuse_grammar() -> Transducer:
    """Compose the five transducers into one. Its state resets at the end of each sentence."""
    stages = (
        (False, _insult_transition),
        ((0, False), _threat_transition),
        (0, _target_transition),
        (0, _negation_transition),
        ("", _reported_speech_transition),
    )
    return reduce(Transducer.then, (Transducer.of(start, arc) for start, arc in stages))


def _insult_transition(intensified: bool, symbol: int) -> tuple:
    """Match an insult with an optional intensifier, e.g. "utter fool"."""
    if symbol == INSULT:
        return False, ATTACK, INTENSIFIED if intensified else 1.0
    return symbol == INTENSIFIER, symbol, 1.0


def _threat_transition(state: tuple[int, bool], symbol: int) -> tuple:
    """Match intent, harm and target cues, e.g. "will hurt you". All three are required."""
    reach, after_harm = state
    if after_harm and symbol == TARGET:
        return (0, False), ATTACK, 1.0
    return (
        (
            _update_scope(reach, symbol, INTENT, INTENT_REACH),
            reach > 0 and symbol == HARM,
        ),
        symbol,
        1.0,
    )


def _target_transition(reach: int, symbol: int) -> tuple:
    """Upweight attacks directed at the reader, e.g. "you are a fool"."""
    weight = TARGETED if symbol == ATTACK and reach else 1.0
    return _update_scope(reach, symbol, TARGET, TARGET_REACH), symbol, weight


def _negation_transition(reach: int, symbol: int) -> tuple:
    """Downweight negated attacks, e.g. "not a fool" or "will never hurt you"."""
    weight = NEGATED if symbol == ATTACK and reach else 1.0
    return _update_scope(reach, symbol, NEGATION, NEGATION_REACH), symbol, weight


def _reported_speech_transition(inside: str, symbol: int) -> tuple:
    """Downweight attacks inside quotes or after a reporting verb."""
    if symbol == QUOTE:
        inside = "" if inside == "quote" else "quote"
    elif symbol == END or (symbol == CONTRAST and inside == "report"):
        inside = ""
    elif symbol == REPORT:
        inside = inside or "report"
    return inside, symbol, REPORTED if symbol == ATTACK and inside else 1.0


def _update_scope(reach: int, symbol: int, cue: int, n_words: int) -> int:
    """Return the number of words left in a cue's scope. A clause boundary ends the scope."""
    if symbol == cue:
        return n_words
    return 0 if symbol in (PAUSE, CONTRAST, END) else max(reach - 1, 0)


register_pickle_by_value(__name__)
