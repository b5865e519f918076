"""Distinguish abusive use of a term from quotation using the surrounding words and punctuation."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from firstlight.llm.lexicon_automaton import LexiconAutomaton, Term, ScannedWords

# Cue words that signal direct address or reported speech.
SECOND_PERSON_WORDS = (
    "you your yours yourself dich dir dein deine toi tu vous eres usted".split()
)
REPORTED_SPEECH_WORDS = (
    "said says wrote writes called calling quote quoted word words term slur phrase means "
    "sagte nannte wort begriff dit écrit mot terme dijo llamó palabra término"
).split()
_OPENING_MARKS = '"“„«»'
_CLOSING_MARKS = '"”“»«'

# Maximum distance in words from a term to a cue word and to a quotation mark, respectively.
CONTEXT_WORDS = 5
_QUOTATION_WORDS = 12
# Multipliers applied to a term's weight in each context.
_QUOTED, _REPORTED, _ADDRESSED = 0.1, 0.25, 2.0


class TermMatches(NamedTuple):
    """Per-match arrays of ``text`` and ``term`` indices, offsets, ``edits`` and weight (``force``)."""

    text: np.ndarray
    term: np.ndarray
    start: np.ndarray
    end: np.ndarray
    edits: np.ndarray
    force: np.ndarray


class TermFinder:
    def __init__(self, terms: Sequence[Term]):
        self._automaton = LexiconAutomaton(
            [*map(Term, SECOND_PERSON_WORDS + REPORTED_SPEECH_WORDS), *terms],
            swaps=True,
        )

    def find(self, texts: Sequence[str]) -> tuple[TermMatches, np.ndarray]:
        """Return the term matches in ``texts`` and the word count of each text.

        A match's weight (``force``) defaults to 1. It is reduced inside quotation marks or near a
        reported-speech word, and otherwise increased near a second-person word.
        """
        words = self._automaton.scan(texts)
        n_cues = len(SECOND_PERSON_WORDS) + len(REPORTED_SPEECH_WORDS)
        word_offsets = np.searchsorted(words.starts, words.text_starts)
        match_indices = np.flatnonzero(words.terms >= n_cues)
        text_indices = np.searchsorted(word_offsets, match_indices, "right") - 1
        first = word_offsets[text_indices]
        stop = word_offsets[text_indices + 1]

        def is_near(is_cue: np.ndarray) -> np.ndarray:
            window = np.clip(
                [match_indices - CONTEXT_WORDS, match_indices + CONTEXT_WORDS + 1],
                first,
                stop,
            )
            return np.less(*np.searchsorted(np.flatnonzero(is_cue), window))

        is_addressed = is_near(
            (words.terms >= 0) & (words.terms < len(SECOND_PERSON_WORDS))
        )
        is_reported = is_near(
            (words.terms >= len(SECOND_PERSON_WORDS)) & (words.terms < n_cues)
        )
        weights = np.where(_is_quoted(words, match_indices), _QUOTED, 1) * np.where(
            is_reported, _REPORTED, 1
        )
        weights[is_addressed & (weights == 1)] = _ADDRESSED
        start, end = (
            np.stack([words.starts[match_indices], words.ends[match_indices]])
            - words.text_starts[text_indices]
        )
        matches = TermMatches(
            text_indices,
            words.terms[match_indices] - n_cues,
            start,
            end,
            words.edits[match_indices],
            weights,
        )
        return matches, np.diff(word_offsets)


def _is_quoted(words: ScannedWords, match_indices: np.ndarray) -> np.ndarray:
    """Check whether the nearest quotation marks around each match open and close a quote.

    Both marks must be on the same line as the match and within ``_QUOTATION_WORDS`` words of it.
    """

    def is_any_of(code_points: np.ndarray, characters: str) -> np.ndarray:
        return np.isin(code_points, [*map(ord, set(characters))], kind="sort")

    code_points = words.code_points
    mark_positions = np.flatnonzero(
        is_any_of(code_points, f"{_OPENING_MARKS}{_CLOSING_MARKS}\n")
    )
    next_mark = np.searchsorted(mark_positions, words.starts[match_indices])
    before = mark_positions[next_mark - 1]
    after = mark_positions[next_mark]
    # A straight quote is a closing mark at the end of a word and an opening mark at the start.
    is_opening = is_any_of(code_points[before], _OPENING_MARKS) & is_any_of(
        code_points[before - 1], " \t\n([:—"
    )
    is_closing = is_any_of(code_points[after], _CLOSING_MARKS) & ~np.isin(
        after + 1, words.starts
    )
    first, stop = np.searchsorted(words.starts, (before, after))
    return (
        is_opening
        & is_closing
        & (
            np.maximum(match_indices - first, stop - 1 - match_indices)
            <= _QUOTATION_WORDS
        )
    )
