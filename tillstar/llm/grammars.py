"""Infer a probabilistic automaton from example strings.

Implements ALERGIA (Carrasco and Oncina, 1994): build a prefix tree from the examples, then merge states
whose suffix distributions are indistinguishable under the Hoeffding bound. Transitions are keyed by
character class, while each state also counts individual characters. A fixed prefix therefore remains
a chain with one state per character, and a random body collapses into a loop.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Characters in the same class share a transition. Any other character forms its own class.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)
_CLASS_BY_CHAR = {
    char: char_class for char_class in _CHAR_CLASSES for char in char_class
}
_END = ""

SIGNIFICANCE = 0.01


class Automaton(NamedTuple):
    """An automaton whose states map characters to (log probability, next state). The empty string marks the end."""

    states: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, value: str) -> float:
        """Return the log probability of generating `value`, or negative infinity if the automaton rejects it."""
        total, state = 0.0, 0
        for char in (*value, _END):
            if char not in self.states[state]:
                return -math.inf
            log_prob, state = self.states[state][char]
            total += log_prob
        return total


class _State:
    """An automaton state with next-character counts and transitions keyed by character class."""

    def __init__(self):
        self.visits = 0
        self.characters: Counter[str] = Counter()
        self.classes: Counter[str] = Counter()
        self.following: dict[str, _State] = {}

    def see(self, char_counts: Counter[str]) -> None:
        for char, count in char_counts.items():
            self.visits += count
            self.characters[char] += count
            self.classes[_CLASS_BY_CHAR.get(char, char)] += count

    def differences(self, other: _State) -> Iterator[float]:
        """Yield the absolute difference between the states' relative frequencies for each class and character."""
        for counts, other_counts in (
            (self.classes, other.classes),
            (self.characters, other.characters),
        ):
            for symbol in {**counts, **other_counts}:
                yield abs(
                    counts[symbol] / self.visits - other_counts[symbol] / other.visits
                )


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in examples:
        state = root
        for char in example:
            state.see({char: 1})
            char_class = _CLASS_BY_CHAR.get(char, char)
            state = state.following.get(char_class) or state.following.setdefault(
                char_class, _State()
            )
        state.see({_END: 1})
    return root


def _are_compatible(target: _State, candidate: _State) -> bool:
    """Check that the frequencies of two states and their successors agree within the Hoeffding bound."""
    scale = math.sqrt(math.log(2 / SIGNIFICANCE) / 2)
    pairs = [(target, candidate)]
    while pairs:
        left, right = pairs.pop()
        bound = scale * (left.visits**-0.5 + right.visits**-0.5)
        if bound < 1:
            if any(difference > bound for difference in left.differences(right)):
                return False
            pairs += (
                (left.following[sym], child)
                for sym, child in right.following.items()
                if sym in left.following
            )
    return True


def _fold_states(target: _State, source: _State) -> None:
    """Merge the counts of the subtree rooted at `source` into the corresponding states reachable from `target`."""
    pairs = [(target, source)]
    while pairs:
        target_state, source_state = pairs.pop()
        target_state.see(source_state.characters)
        for char_class, child in source_state.following.items():
            if target_state.following.setdefault(char_class, child) is not child:
                pairs.append((target_state.following[char_class], child))


def infer_automaton(examples: Iterable[str]) -> Automaton:
    """Infer an automaton from `examples`. The result is independent of input order."""
    states = [_build_prefix_tree(sorted(examples))]
    while frontier := [
        (state, sym)
        for state in states
        for sym, child in state.following.items()
        if child not in states
    ]:
        parent, sym = max(frontier, key=lambda edge: edge[0].following[edge[1]].visits)
        candidate = parent.following[sym]
        states_by_distance = sorted(
            states, key=lambda state: sum(state.differences(candidate))
        )
        match = next(
            (
                state
                for state in states_by_distance
                if _are_compatible(state, candidate)
            ),
            None,
        )
        if match is None:
            states.append(candidate)
        else:
            parent.following[sym] = match
            _fold_states(match, candidate)

    def iter_transitions(state: _State) -> Iterator[tuple[str, tuple[float, int]]]:
        for char_class, class_count in state.classes.items():
            next_state = states.index(state.following.get(char_class, state))
            chars = char_class or [_END]
            for char in chars:
                # Additive smoothing: spread one pseudocount across the class to allow for unseen characters.
                conditional_prob = (state.characters[char] + 1 / len(chars)) / (
                    class_count + 1
                )
                yield char, (
                    math.log(class_count / state.visits * conditional_prob),
                    next_state,
                )

    return Automaton([dict(iter_transitions(state)) for state in states])
