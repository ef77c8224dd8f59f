"""A grammar for detecting abusive clauses, composed of five weighted transducers over word classes.

The insult and threat transducers can each mark a word as the head of the clause. The target transducer accepts only
clauses with exactly one head and down-weights heads with no target nearby. The last two down-weight heads that are
negated, or that appear in quoted or reported speech. A clause's score is the product of the weights on its best path.
"""

import re
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import ahocorasick

from tillroll.llm.transducers import Arc, Factors, Transducer

WORD = "word"
PAUSE = "pause"
QUOTE = "quote"
TARGET = "target"
INTENT = "intent"
NEGATION = "not"
REPORT = "report"
INSULT = "insult"
HARM = "harm"
INSULTING = "insulting"
THREATENING = "threatening"
_INPUT_SYMBOLS = (WORD, PAUSE, QUOTE, TARGET, INTENT, NEGATION, REPORT, INSULT, HARM)
_HEADS = (INSULTING, THREATENING)

# Maximum distance, in tokens, at which a target, intent or negation cue affects a head.
CUE_WINDOW = 4
# Default multipliers on a head's weight for each context, used unless fitted from labeled data.
FACTORS = {
    "unaimed_insult": 0.8,
    "unaimed_threat": 0.1,
    "no_intent": 0.3,
    "negated": 0.2,
    "reported": 0.4,
}
# A term ending in this wildcard matches any longer word with the same prefix.
STEM_WILDCARD = "*"

# Closed-class English words. Insult and harm terms are learned from labeled data in any language.
_CLASS_WORDS = {
    PAUSE: ", :",
    QUOTE: '" “ ” « »',
    TARGET: "you you're your yours yourself u he he's him she she's her they they're them",
    INTENT: "will i'll we'll shall gonna going want should deserve deserves hope",
    NEGATION: "not no never nobody isn't aren't ain't wasn't weren't don't doesn't didn't won't wouldn't",
    REPORT: "said says told tells called calls wrote writes claimed claims shouted yelled quoted reported",
}
_WORD_TO_CLASS = {
    word: word_class
    for word_class, words in _CLASS_WORDS.items()
    for word in words.split()
}

WORD_PATTERN = re.compile(r"[^\W_]+")
_TOKEN_PATTERN = re.compile(rf"{WORD_PATTERN.pattern}(?:'[a-z]+\b)?|[,:\"“”«»]")
_CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]")


def _insult_arcs(state: None, read: str) -> Iterator[Arc]:
    yield read, state, ()
    if read == INSULT:
        yield INSULTING, state, ()


def _remaining_scope(cue: str, left: int, read: str) -> int:
    """Return the number of tokens left in the scope of the most recent ``cue``."""
    return CUE_WINDOW if read == cue else max(left - 1, 0)


def _threat_arcs(intent: int, read: str) -> Iterator[Arc]:
    yield read, _remaining_scope(INTENT, intent, read), ()
    if read == HARM:
        yield THREATENING, 0, () if intent else ("no_intent",)


def _untargeted_factors(head: str) -> Factors:
    return ("unaimed_insult",) if head == INSULTING else ("unaimed_threat",)


def _target_arcs(state: tuple[str, int], read: str) -> Iterator[Arc]:
    """Yield arcs that look for a target within ``CUE_WINDOW`` tokens before or after the head."""
    phase, left = state
    if phase == "before" and read not in _HEADS:
        yield read, (phase, _remaining_scope(TARGET, left, read)), ()
    elif phase == "before":
        yield read, ("done", 0) if left else (read, CUE_WINDOW), ()
    elif read not in _HEADS:
        if phase == "done" or read == TARGET:
            yield read, ("done", 0), ()
        else:
            yield (
                (read, (phase, left - 1), ())
                if left > 1
                else (read, ("done", 0), _untargeted_factors(phase))
            )


def _target_final_weight(state: tuple[str, int]) -> Factors | None:
    return {"before": None, "done": ()}.get(state[0], _untargeted_factors(state[0]))


def _negation_arcs(left: int, read: str) -> Iterator[Arc]:
    scope = 0 if read in (PAUSE, QUOTE) else _remaining_scope(NEGATION, left, read)
    yield read, scope, ("negated",) if left and read in _HEADS else ()


def _reported_speech_arcs(state: tuple[bool, bool], read: str) -> Iterator[Arc]:
    quoted, reported = state
    weight = ("reported",) if (quoted or reported) and read in _HEADS else ()
    yield read, (quoted != (read == QUOTE), reported or read == REPORT), weight


def clause_grammar() -> Transducer:
    """Compose the five transducers into one."""
    cascade = [
        Transducer.unfold(_INPUT_SYMBOLS, None, _insult_arcs),
        Transducer.unfold(_INPUT_SYMBOLS + _HEADS, 0, _threat_arcs),
        Transducer.unfold(
            _INPUT_SYMBOLS + _HEADS, ("before", 0), _target_arcs, _target_final_weight
        ),
        Transducer.unfold(_INPUT_SYMBOLS + _HEADS, 0, _negation_arcs),
        Transducer.unfold(
            _INPUT_SYMBOLS + _HEADS, (False, False), _reported_speech_arcs
        ),
    ]
    return reduce(Transducer.then, cascade)


class Term(NamedTuple):
    """An ``INSULT`` or ``HARM`` lexicon entry, with the probability that an unmitigated use makes a document toxic."""

    kind: str
    weight: float


class Clause(NamedTuple):
    """A matched clause with its ``score``, head ``term``, applied ``factors`` and ``text``."""

    score: float
    term: str
    factors: Factors
    text: str


class ClauseMatcher:
    """Matches clauses against the grammar. A clause must contain a term to match, so one scan finds the candidates."""

    def __init__(
        self,
        grammar: Transducer,
        terms: Mapping[str, Term],
        factors: Mapping[str, float],
    ):
        self._grammar = grammar
        self._terms = terms
        self._factors = factors
        self._beginnings = ahocorasick.Automaton()
        for term in terms:
            self._beginnings.add_word(
                term.removesuffix(STEM_WILDCARD), term.removesuffix(STEM_WILDCARD)
            )
        self._beginnings.make_automaton()

    def terms_in(self, lowered: str) -> Iterator[tuple[int, str]]:
        """Yield ``(start offset, term)`` for each term that matches a word in the lowercased text."""
        for end_index, prefix in self._beginnings.iter(lowered) if self._terms else ():
            start = end_index + 1 - len(prefix)
            if start == 0 or not lowered[start - 1].isalnum():
                term = (
                    prefix + STEM_WILDCARD
                    if lowered[end_index + 1 : end_index + 2].isalnum()
                    else prefix
                )
                if term in self._terms:
                    yield start, term

    def clauses(self, text: str) -> Iterator[Clause]:
        lowered = text.lower().replace("’", "'")
        heads = dict(
            sorted(
                self.terms_in(lowered),
                key=lambda term_match: self._terms[term_match[1]].weight,
            )
        )
        end = -1
        for offset in sorted(heads):
            if offset > end:
                start = (
                    max(
                        lowered.rfind(delimiter, max(end, 0), offset)
                        for delimiter in ".!?;\n"
                    )
                    + 1
                )
                end = (
                    end_match.start()
                    if (end_match := _CLAUSE_END_PATTERN.search(lowered, offset))
                    else len(lowered)
                )
                tokens = [
                    (token[0], heads.get(token.start()))
                    for token in _TOKEN_PATTERN.finditer(lowered, start, end)
                ]
                if best_path := self._best_path(tokens):
                    yield Clause(*best_path, lowered[start:end].strip())

    def _best_path(
        self, tokens: list[tuple[str, str | None]]
    ) -> tuple[float, str, Factors] | None:
        """Run Viterbi decoding, tracking the best score, head and factors for each state after every token."""
        paths = {0: (1.0, "", ())}
        for token, term in tokens:
            in_symbol = (
                self._terms[term].kind if term else _WORD_TO_CLASS.get(token, WORD)
            )
            next_paths = {}
            for state, path in paths.items():
                for out_symbol, next_state, weight in self._grammar.arcs[state][
                    in_symbol
                ]:
                    candidate = (
                        (path[0] * self._terms[term].weight, term, path[2])
                        if out_symbol in _HEADS
                        else path
                    )
                    candidate = (
                        self._weighed(candidate, weight) if weight else candidate
                    )
                    if (
                        next_state not in next_paths
                        or candidate > next_paths[next_state]
                    ):
                        next_paths[next_state] = candidate
            paths = next_paths
        finals = self._grammar.finals
        accepted = (
            self._weighed(path, finals[state])
            for state, path in paths.items()
            if state in finals
        )
        return max(accepted, default=None)

    def _weighed(
        self, path: tuple[float, str, Factors], weight: Factors
    ) -> tuple[float, str, Factors]:
        score, term, factors = path
        for name in weight:
            score *= self._factors[name]
        return score, term, factors + weight
