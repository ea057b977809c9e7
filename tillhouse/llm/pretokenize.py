r"""Pre-tokenizes texts for byte-level BPE without using a regular expression.

The resulting pieces are exactly the matches of the standard split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character maps to a symbol that encodes the pattern's lookahead, and each symbol defines a state
transition function. Function composition is associative, so a parallel prefix scan over the whole
chunk computes the state after every character in a few array operations.
"""

from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import (
    LETTER,
    NUMBER,
    WHITE_SPACE,
    Ragged,
    Words,
    character_classes,
    is_utf8_start_byte,
)

# Suffixes that form a separate piece together with a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class _Symbol(IntEnum):
    OTHER = 0
    LETTER = LETTER
    NUMBER = NUMBER
    LAST_SPACE = 3  # U+0020 followed by non-whitespace
    WHITE_SPACE = WHITE_SPACE
    LAST_BREAK = 5  # any other whitespace followed by non-whitespace
    APOSTROPHE_1 = 6  # followed by a one-letter contraction
    APOSTROPHE_2 = 7  # followed by a two-letter contraction


_State = IntEnum(
    "_State",
    "BETWEEN LETTERS NUMBERS OTHERS WHITE_SPACE AFTER_SPACE OWES_1 OWES_2",
    start=0,
)

# Offset added to the symbol of a text's first character to reset the state.
_TEXT_START = len(_Symbol)


def split_pieces(text_bytes: Ragged) -> Words:
    """Split each UTF-8 text into pieces that concatenate back to the original text."""
    offsets = np.flatnonzero(is_utf8_start_byte(text_bytes.values))
    symbols = _classify_symbols(
        text_bytes.pick(offsets), character_classes(text_bytes.values)[offsets]
    )
    automaton = _build_automaton()
    prev_states = np.roll(automaton.final_states(symbols), 1)
    starts = offsets[
        np.flatnonzero(automaton.opens_piece.take(symbols * len(_State) + prev_states))
    ]
    pieces = Ragged(text_bytes.values, np.append(starts, len(text_bytes.values)))
    return Words.of(pieces.to_binary(), np.searchsorted(starts, text_bytes.bounds))


def _classify_symbols(first_bytes: Ragged, classes: np.ndarray) -> np.ndarray:
    """Map each character to a symbol using its first byte and character class."""
    symbols = classes & (LETTER | NUMBER | WHITE_SPACE)

    is_whitespace = symbols == WHITE_SPACE
    is_non_whitespace = np.append(~is_whitespace, False)
    is_non_whitespace[first_bytes.bounds] = False
    last_whitespace = np.flatnonzero(is_whitespace & is_non_whitespace[1:])
    symbols[last_whitespace] = np.where(
        first_bytes.values[last_whitespace] == ord(" "),
        _Symbol.LAST_SPACE,
        _Symbol.LAST_BREAK,
    )

    apostrophes = np.flatnonzero(first_bytes.values == ord("'"))
    lookahead_bytes = np.pad(first_bytes.values, (0, 2))
    lookahead_bytes[first_bytes.bounds] = 0
    for suffix in CONTRACTIONS:
        next_bytes = lookahead_bytes[apostrophes[:, None] + 1 + np.arange(len(suffix))]
        symbol = _Symbol.APOSTROPHE_1 if len(suffix) == 1 else _Symbol.APOSTROPHE_2
        symbols[apostrophes[(next_bytes == list(suffix)).all(axis=1)]] = symbol

    symbols[first_bytes.firsts] += _TEXT_START
    return symbols


def _transition(state: _State, symbol: _Symbol) -> tuple[_State, bool]:
    """Return the next state and whether the character starts a new piece."""

    def start_or_extend_run(run_state: _State) -> tuple[_State, bool]:
        return run_state, state not in (run_state, _State.AFTER_SPACE)

    match symbol:
        case _Symbol.LETTER if state == _State.OWES_2:
            return _State.OWES_1, False
        case _Symbol.LETTER if state == _State.OWES_1:
            return _State.BETWEEN, False
        case _Symbol.APOSTROPHE_1 | _Symbol.APOSTROPHE_2 if state not in (
            _State.OTHERS,
            _State.AFTER_SPACE,
        ):
            return (
                _State.OWES_1 if symbol == _Symbol.APOSTROPHE_1 else _State.OWES_2
            ), True
        case _Symbol.LAST_SPACE:
            return _State.AFTER_SPACE, True
        case _Symbol.LAST_BREAK:
            return _State.BETWEEN, True
        case _Symbol.LETTER:
            return start_or_extend_run(_State.LETTERS)
        case _Symbol.NUMBER:
            return start_or_extend_run(_State.NUMBERS)
        case _Symbol.WHITE_SPACE:
            return start_or_extend_run(_State.WHITE_SPACE)
    return start_or_extend_run(_State.OTHERS)


class _Automaton(NamedTuple):
    """Lookup tables for all compositions of the transition functions. Constant functions have the lowest ids."""

    of_symbol: np.ndarray
    composed: np.ndarray
    opens_piece: np.ndarray

    def final_states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state after each symbol. The scan stops once every composed function is constant."""
        function_ids = self.of_symbol.take(symbols)
        stride = 1
        while function_ids.max(initial=0) >= len(_State):
            function_ids[stride:] = self.composed.take(
                function_ids[:-stride] * len(self.composed) + function_ids[stride:]
            )
            stride *= 2
        return function_ids


@cache
def _build_automaton() -> _Automaton:
    transition_table = [
        [_transition(state, symbol) for state in _State] for symbol in _Symbol
    ]
    transition_table += [
        [_transition(_State.BETWEEN, symbol)] * len(_State) for symbol in _Symbol
    ]
    transitions = [tuple(state for state, _ in row) for row in transition_table]

    def compose(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    functions = list(
        dict.fromkeys([*((state,) * len(_State) for state in _State), *transitions])
    )
    for function in functions:
        functions += sorted(
            {compose(function, transition) for transition in transitions}.difference(
                functions
            )
        )
    return _Automaton(
        of_symbol=np.array(
            [functions.index(transition) for transition in transitions], np.uint16
        ),
        composed=np.array(
            [[functions.index(compose(f, g)) for g in functions] for f in functions],
            np.uint16,
        ),
        opens_piece=np.array(
            [[starts_piece for _, starts_piece in row] for row in transition_table]
        ),
    )
