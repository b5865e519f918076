"""Fuzzy matching of lexicon terms in text, including misspelled and obfuscated forms.

A word's Levenshtein automaton runs against a trie of all terms. Each state is the set of trie nodes
reachable from the input so far, with their minimum edit distances. The DFA is built lazily and
cached in a transition table, which all words in a batch traverse in vectorized steps.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from firstlight.llm.batches import lengths_to_offsets

# Leetspeak substitutes for letters. Punctuation is treated as a letter only inside a word.
LEET_SUBSTITUTIONS = dict(zip("013457@$!", "oieastasi"))
_OBFUSCATION_SYMBOLS = "@$!*"

_UNSEEN, _SEPARATOR, _OTHER_LETTER = -1, 0, 1
_DEAD, _START = 0, 1
_MAX_STATES = 100_000


class Term(NamedTuple):
    """A lowercase word or stem (such as ``idiot*``) to match within ``max_edits`` edits."""

    text: str
    max_edits: int = 0


class ScannedWords(NamedTuple):
    """The words in a batch of concatenated texts, each with its matched term index or -1."""

    code_points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    terms: np.ndarray
    edits: np.ndarray


def _transpositions(text: str) -> list[str]:
    positions = range(len(text.removesuffix("*")) - 1)
    return [text[:i] + text[i + 1] + text[i] + text[i + 2 :] for i in positions]


class LexiconAutomaton:
    """Match each word to the term with the smallest edit distance, breaking ties by term order.

    With ``swaps``, a word that differs only by one adjacent transposition counts as one edit away.
    """

    def __init__(self, terms: Sequence[Term], swaps: bool = False):
        self._alphabet: dict[str, int] = {}
        self._children: list[dict[int, int]] = [{}]
        self._budget = [0]
        self._ending = {}
        self._stems = set()
        for term_id, term in enumerate(terms):
            self._add(term_id, term)
            for variant in (
                _transpositions(term.text) if swaps and term.max_edits else ()
            ):
                self._add(term_id, Term(variant), surcharge=1)
        self._symbols = np.full(sys.maxunicode + 1, _UNSEEN, np.int16)
        self._reset()

    def _add(self, term_id: int, term: Term, surcharge: int = 0) -> None:
        path = [0]
        for letter in term.text.removesuffix("*"):
            symbol = self._alphabet.setdefault(letter, len(self._alphabet) + 2)
            path.append(
                self._children[path[-1]].setdefault(symbol, len(self._children))
            )
            if path[-1] == len(self._children):
                self._children.append({})
                self._budget.append(0)
        for node in path:
            self._budget[node] = max(self._budget[node], term.max_edits)
        self._ending.setdefault(path[-1], []).append((term_id, term, surcharge))
        if term.text.endswith("*"):
            self._stems.add(path[-1])

    def _reset(self) -> None:
        self._states: list[frozenset[tuple[int, int]]] = []
        self._numbers: dict[frozenset[tuple[int, int]], int] = {}
        self._table = np.full((64, len(self._alphabet) + 2), _UNSEEN, np.int32)
        self._accepted = np.zeros((64, 2), np.int32)
        self._state({})
        self._state({0: 0})

    def _state(self, distances: dict[int, int]) -> int:
        """Get or create the state id for these nodes plus those reachable by deletions.

        The bitwise complement of a stem's node means the input has continued past the stem.
        """
        stack = [node for node in distances if node >= 0]
        while stack:
            node = stack.pop()
            for child in self._children[node].values():
                if distances[node] + 1 < distances.get(child, self._budget[child] + 1):
                    distances[child] = distances[node] + 1
                    stack.append(child)
        state = frozenset(distances.items())
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
            if state_id == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNSEEN)]
                )
                self._accepted = np.vstack([self._accepted, self._accepted])
            matches = (
                (edits + surcharge, term_id)
                for node, edits in state
                for term_id, term, surcharge in self._ending.get(max(node, ~node), ())
                if edits <= term.max_edits and (node >= 0 or term.text.endswith("*"))
            )
            self._accepted[state_id] = min(matches, default=(0, -1))
        return state_id

    def _read(self, state: frozenset[tuple[int, int]], symbol: int) -> int:
        distances: dict[int, int] = {}
        for node, edits in state:
            if node < 0 or node in self._stems:
                suffix_node = min(node, ~node)
                distances[suffix_node] = min(edits, distances.get(suffix_node, edits))
            if node < 0:
                continue
            children = self._children[node].items()
            transitions = [
                (child, edits + (letter != symbol)) for letter, child in children
            ]
            for target, cost in [*transitions, (node, edits + 1)]:
                if cost < distances.get(target, self._budget[target] + 1):
                    distances[target] = cost
        return self._state(distances)

    def _expand(self, state_id: int) -> None:
        """Compute a state's transitions. Letters with no outgoing trie edge share a default."""
        state = self._states[state_id]
        row = np.full(self._table.shape[1], self._read(state, _OTHER_LETTER))
        for symbol in {
            letter for node, _ in state if node >= 0 for letter in self._children[node]
        }:
            row[symbol] = self._read(state, symbol)
        self._table[state_id] = row

    def _to_symbols(self, code_points: np.ndarray) -> np.ndarray:
        symbols = self._symbols[code_points]
        unseen = np.flatnonzero(symbols == _UNSEEN)
        for code in np.flatnonzero(np.bincount(code_points[unseen])):
            character = chr(code)
            letter = LEET_SUBSTITUTIONS.get(character, character.lower()[0])
            is_word_char = character.isalnum() or character in _OBFUSCATION_SYMBOLS
            symbol = self._alphabet.get(letter, _OTHER_LETTER)
            self._symbols[code] = symbol if is_word_char else _SEPARATOR
        symbols[unseen] = self._symbols[code_points[unseen]]

        punct_idx = np.flatnonzero(
            np.isin(code_points, [*map(ord, _OBFUSCATION_SYMBOLS)], kind="sort")
        )
        as_letters, symbols[punct_idx] = symbols[punct_idx], _SEPARATOR
        in_word = (symbols[punct_idx - 1] != _SEPARATOR) & (
            symbols[punct_idx + 1] != _SEPARATOR
        )
        symbols[punct_idx[in_word]] = as_letters[in_word]
        return symbols

    def scan(self, texts: Sequence[str]) -> ScannedWords:
        """Tokenize texts into alphanumeric words and match each word against the lexicon."""
        if len(self._states) > _MAX_STATES:
            self._reset()
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.int32
        )
        symbols = self._to_symbols(code_points)
        boundaries = np.flatnonzero(np.diff(symbols != _SEPARATOR)) + 1
        starts, ends = boundaries[::2], boundaries[1::2]

        final_states = np.full(len(starts), _DEAD, np.int32)
        word_ids = np.arange(len(starts))
        offsets = starts
        states = np.full(len(starts), _START)
        while len(word_ids):
            for state_id in np.unique(
                states[self._table[states, _OTHER_LETTER] == _UNSEEN]
            ):
                self._expand(state_id)
            states = self._table[states, symbols[offsets]]
            offsets = offsets + 1
            # Stop early past a stem, since the remaining letters cannot change the state.
            done = (symbols[offsets] == _SEPARATOR) | (
                self._table[states, _OTHER_LETTER] == states
            )
            final_states[word_ids[done]] = states[done]
            active = np.flatnonzero(~done & (states != _DEAD))
            word_ids = word_ids[active]
            offsets = offsets[active]
            states = states[active]

        text_starts = (
            lengths_to_offsets(np.array([len(text) + 1 for text in texts], np.int64))
            + 1
        )
        edits, terms = self._accepted[final_states].T
        return ScannedWords(code_points, starts, ends, text_starts, terms, edits)
