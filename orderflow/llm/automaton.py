"""An automaton over reversed vocabulary tokens: finds all tokens that end at given places."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from orderflow.llm.spans import KeyIndex


class TokenEnds:
    """States are token ends read backwards; state 0 has read nothing.

    ``tokens`` gives each token's symbols (integers below ``radix``), or None
    for a token that is never looked for.
    """

    def __init__(self, tokens: Sequence[Sequence[int] | None], radix: int):
        steps: dict[int, int] = {}
        whole = [-1]  # the token that a state completes
        for token, symbols in enumerate(tokens):
            if symbols is None:
                continue
            state = 0
            for symbol in reversed(symbols):
                state = steps.setdefault(state * radix + symbol, len(whole))
                if state == len(whole):
                    whole.append(-1)
            whole[state] = token
        self.radix, self.whole = radix, np.array(whole)
        self.steps = KeyIndex(np.fromiter(steps, np.int64, len(steps)))  # the step at position s leads to state s + 1

    def ending_at(
        self, symbols: np.ndarray, ends: np.ndarray, most: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each size up to ``most``: the rows of ``ends`` behind which a token of that size ends, and the tokens."""
        rows, state = np.arange(len(ends)), np.zeros(len(ends), np.int64)
        for size in range(1, most + 1):
            state = self.steps.find(state * self.radix + symbols[ends[rows] - size]).astype(np.int64) + 1
            on = state > 0
            rows, state = rows[on], state[on]
            if not len(rows):
                return
            token = self.whole[state]
            found = token >= 0
            yield size, rows[found], token[found]
