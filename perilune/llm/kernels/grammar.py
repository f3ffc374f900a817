"""A grammar of abusive clauses, implemented as a cascade of finite-state transducers. See `perilune.llm.toxicity`.

A transducer maps a state and an input symbol to the next state and the output symbols. The initial state
is None. Symbols are word classes, or `AbusePattern`s emitted by an earlier transducer.
"""

import itertools
import re
from collections.abc import Callable, Mapping
from functools import cache, reduce
from typing import Any, NamedTuple

Transducer = Callable[[Any, Any], tuple[Any, tuple]]

_TOKEN_PATTERN = re.compile(r"[^\W_]+(?:['’][^\W_]+)?|[.!?;\n\"“”„«»]")
_PUNCTUATION = (
    dict.fromkeys(".!?;", "stop") | dict.fromkeys('"“”„«»', "quote") | {"\n": "line"}
)
_INSULT_KINDS = {"slur": "insult", "slang": "slang"}
_CLAUSE_ENDS = ("stop", "line")
# Number of tokens that remain in scope after an intent, negation, target or abuse symbol.
_TRIGGER_SCOPE_TOKENS = 4


class AbusePattern(NamedTuple):
    kind: str
    aimed: bool = False
    negated: bool = False
    reported: bool = False


ABUSE_PATTERNS = tuple(
    AbusePattern(*fields)
    for fields in itertools.product(("insult", "slang", "threat"), *[(False, True)] * 3)
)


def _update_trigger_scope(reach: int | None, symbol: Any, trigger: str) -> int:
    return (
        _TRIGGER_SCOPE_TOKENS
        if symbol == trigger
        else 0 if symbol in _CLAUSE_ENDS else max((reach or 0) - 1, 0)
    )


def insult(previous, symbol):
    """Collapse consecutive slurs into one insult. Learned slang is less reliable, so it gets a separate kind."""
    if symbol not in _INSULT_KINDS:
        return None, (symbol,)
    return symbol, () if symbol == previous else (AbusePattern(_INSULT_KINDS[symbol]),)


def threat(reach, symbol):
    """Emit a threat for a violence word that follows an intent word or starts a clause as an imperative."""
    output = AbusePattern("threat") if symbol == "violence" and reach != 0 else symbol
    return (
        1 if symbol in _CLAUSE_ENDS else _update_trigger_scope(reach, symbol, "intent")
    ), (output,)


def negation(reach, symbol):
    output = (
        symbol._replace(negated=True)
        if isinstance(symbol, AbusePattern) and reach
        else symbol
    )
    return _update_trigger_scope(reach, symbol, "negation"), (output,)


def reported_speech(state, symbol):
    """Mark abuse as reported inside quotes or after a reporting verb in its clause. A newline closes open quotes."""
    in_quotes, after_verb = state or (False, False)
    output = (
        symbol._replace(reported=True)
        if isinstance(symbol, AbusePattern) and (in_quotes or after_verb)
        else symbol
    )
    in_quotes = symbol != "line" and in_quotes != (symbol == "quote")
    return (
        in_quotes,
        symbol == "saying" or (after_verb and symbol not in _CLAUSE_ENDS),
    ), (output,)


def target(state, symbol):
    """Set `aimed` on insults near a target and on threats followed by one. Emit only abuse and clause boundaries."""
    reach, pending = state or (0, None)
    flushed = (pending,) if pending else ()
    if isinstance(symbol, AbusePattern):
        return (
            _TRIGGER_SCOPE_TOKENS,
            symbol._replace(
                aimed=symbol.kind != "threat" and reach > 0 and not pending
            ),
        ), flushed
    if symbol == "target":
        return (_TRIGGER_SCOPE_TOKENS, None), tuple(
            abuse._replace(aimed=True) for abuse in flushed
        )
    if symbol in _CLAUSE_ENDS:
        return None, (*flushed, symbol)
    return ((reach - 1, pending), ()) if reach > 1 else (None, flushed)


def clause(seen, symbol):
    """Emit the index of each matched pattern once per clause."""
    if symbol in _CLAUSE_ENDS:
        return None, ()
    return frozenset({symbol, *(seen or ())}), (
        () if symbol in (seen or ()) else (ABUSE_PATTERNS.index(symbol),)
    )


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of `first` into `second`."""

    def step(state, symbol):
        first_state, second_state = state or (None, None)
        first_state, first_outputs = first(first_state, symbol)
        outputs = ()
        for intermediate_symbol in first_outputs:
            second_state, second_outputs = second(second_state, intermediate_symbol)
            outputs += second_outputs
        return (first_state, second_state), outputs

    return step


class ClauseMatcher:
    """Counts the clauses matching each of `ABUSE_PATTERNS`. Transitions and word classes are cached on first use.

    `classes` maps lowercase words to word classes. An entry ending in `*` matches all words with that prefix.
    """

    def __init__(self, classes: Mapping[str, str]):
        self._classes = {**classes, **_PUNCTUATION}
        self._stem_lengths = sorted(
            {len(entry) - 1 for entry in classes if entry.endswith("*")}
        )
        self._class_of = cache(self._look_up)
        self._step = cache(
            reduce(compose, (insult, threat, negation, reported_speech, target, clause))
        )

    def count(self, text: str) -> list[int]:
        counts, state = [0] * len(ABUSE_PATTERNS), None
        symbols = [*map(self._class_of, _TOKEN_PATTERN.findall(text.lower())), "line"]
        if not {*_INSULT_KINDS, "violence"}.isdisjoint(symbols):
            for symbol in symbols:
                state, matches = self._step(state, symbol)
                for pattern_index in matches:
                    counts[pattern_index] += 1
        return counts

    def _look_up(self, token: str) -> str:
        word = token.replace("’", "'")
        for entry in (word, *[word[:length] + "*" for length in self._stem_lengths]):
            if entry in self._classes:
                return self._classes[entry]
        return "other"
