"""Compile templates with optional regions and wildcards into word-level finite automata.

In the markup, ``[...]`` is optional and may nest, ``<name:8>`` matches one to eight arbitrary words, and
``licence|license`` matches either spelling. All other words are required. Case and punctuation are ignored.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

_WORD_PATTERN = rb"[0-9a-z\x80-\xff]+"
_MARKUP_PATTERN = re.compile(
    rb"<[\w ]+:(?P<words>[1-9]\d*)>|(?P<bracket>[\[\]<>])|%s(?:\|%s)*"
    % (_WORD_PATTERN, _WORD_PATTERN)
)

# The spellings that a step accepts; an empty tuple matches any word.
Step = tuple[bytes, ...]


class Automaton:
    """An NFA of steps that each consume a word, plus epsilon transitions (source, target). State sets are bitmasks."""

    def __init__(self, steps: Sequence[Step], skips: Iterable[tuple[int, int]]):
        self.length = len(steps)
        self._skips = sorted(skips)
        self._on_any_word = sum(
            1 << state for state, spellings in enumerate(steps) if not spellings
        )
        self._on_word: dict[bytes, int] = {}
        for state, spellings in enumerate(steps):
            for word in spellings:
                self._on_word[word] = (
                    self._on_word.get(word, self._on_any_word) | 1 << state
                )

    def _with_skips(self, states: int) -> int:
        for source, target in self._skips:
            states |= (states >> source & 1) << target
        return states

    def longest_match(self, words: Iterable[bytes]) -> int | None:
        """Return the length in words of the longest accepted prefix, or None if there is no match."""
        states = self._with_skips(1)
        match_length = 0 if states >> self.length else None
        for count, word in enumerate(words, 1):
            states = self._with_skips(
                (states & self._on_word.get(word, self._on_any_word)) << 1
            )
            if not states:
                break
            if states >> self.length:
                match_length = count
        return match_length


@dataclass(frozen=True)
class Matcher:
    """A template's anchor (its longest run of required words) and the automata matching backward and forward from it."""

    anchor: tuple[bytes, ...]
    backward: Automaton
    forward: Automaton


def _parse_markup(markup: str) -> tuple[list[Step], list[tuple[int, int]]]:
    steps, skips, bracket_stack = [], [], []
    for token in _MARKUP_PATTERN.finditer(markup.encode().lower()):
        if token["words"]:
            end = len(steps) + int(token["words"])
            skips += [(state, end) for state in range(len(steps) + 1, end)]
            steps += [()] * int(token["words"])
        elif not token["bracket"]:
            steps.append(tuple(token[0].split(b"|")))
        elif token[0] == b"[":
            bracket_stack.append(len(steps))
        elif token[0] == b"]" and bracket_stack:
            skips.append((bracket_stack.pop(), len(steps)))
        else:
            raise ValueError(f"Stray {token[0].decode()} in the template {markup!r}")
    if bracket_stack:
        raise ValueError(f"An optional region is not closed in the template {markup!r}")
    return steps, skips


def compile_template(markup: str) -> Matcher:
    steps, skips = _parse_markup(markup)
    optional_states = {
        state for source, target in skips for state in range(source, target)
    }
    runs = groupby(
        range(len(steps)),
        lambda state: len(steps[state]) == 1 and state not in optional_states,
    )
    anchor = max(
        (list(states) for is_required, states in runs if is_required),
        key=len,
        default=None,
    )
    if not anchor:
        raise ValueError(
            f"The template {markup!r} has no mandatory word with one spelling"
        )
    start, end = anchor[0], anchor[-1] + 1
    reversed_skips = [
        (start - target, start - source) for source, target in skips if target <= start
    ]
    return Matcher(
        tuple(steps[state][0] for state in anchor),
        Automaton(steps[:start][::-1], reversed_skips),
        Automaton(
            steps[end:],
            [(source - end, target - end) for source, target in skips if source >= end],
        ),
    )
