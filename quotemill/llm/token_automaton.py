"""Compile templates with optional sections and placeholders into word-level automata.

=================  ==========================================================
``[[words]]``      an optional section
``{{one|other}}``  exactly one of several alternatives
``<<name:12>>``    a placeholder matching 0 to 12 words
=================  ==========================================================

The first two can be nested. All other text must match literally, ignoring case and punctuation.
"""

import re
from collections.abc import Iterator, Mapping

import numpy as np

from quotemill.llm.arrays import run_start_mask, concat_ranges

_TEMPLATE_TOKEN = re.compile(
    rb"\[\[|\]\]|\{\{|\}\}|\||<<[^:>]+:\d+>>|[0-9a-z\x80-\xff]+"
)


class TokenAutomaton:
    """An acyclic nondeterministic finite automaton (NFA) with states numbered in topological order.

    An edge either matches a specific word (``bytes`` label) or skips up to n words (``int`` label).
    """

    def __init__(self, template: str):
        self._edges: list[list[tuple[bytes | int, int]]] = [[]]
        # Curly quotes are non-ASCII, so they are tokenized as part of the adjacent word.
        expanded_template = re.sub(r'"([\w ]+)"', r"{{\1|“\1”}}", template)
        self._accepting, delimiter = self._compile(
            iter(_TEMPLATE_TOKEN.findall(expanded_template.encode().lower())), 0
        )
        if delimiter:
            raise ValueError(f"{delimiter.decode()} closes nothing in the template.")
        self.words = {
            label
            for edges in self._edges
            for label, _ in edges
            if isinstance(label, bytes)
        }
        self.first_words = self._first_words(0)

    def run(
        self,
        starts: np.ndarray,
        symbols: np.ndarray,
        remaining: np.ndarray,
        word_to_symbol: Mapping[bytes, int],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end positions of matches in ``symbols``, keeping the longest for each end.

        One NFA thread begins at each position in ``starts``, and threads in the same state advance as a
        batch. No thread reads past the ``remaining`` words of the text it started in.
        """
        threads_by_state = {0: [(starts, starts)]}
        while threads_by_state:
            state = min(threads_by_state)
            match_starts, positions = map(
                np.concatenate, zip(*threads_by_state.pop(state))
            )
            order = np.lexsort((match_starts, positions))
            # One text ends where the next starts, so deduplicate threads by both position and text.
            text_ends = (match_starts + remaining[match_starts])[order]
            is_first = run_start_mask(positions[order]) | run_start_mask(text_ends)
            match_starts = match_starts[order][is_first]
            positions = positions[order][is_first]
            text_ends = text_ends[is_first]
            if state == self._accepting:
                return match_starts, positions
            for label, target in self._edges[state]:
                if isinstance(label, bytes):
                    is_match = (positions < text_ends) & (
                        symbols[np.minimum(positions, text_ends - 1)]
                        == word_to_symbol[label]
                    )
                    next_threads = match_starts[is_match], positions[is_match] + 1
                else:
                    branch_counts = np.minimum(text_ends - positions, label) + 1
                    next_threads = np.repeat(
                        match_starts, branch_counts
                    ), concat_ranges(positions, branch_counts)
                if len(next_threads[0]):
                    threads_by_state.setdefault(target, []).append(next_threads)
        return starts[:0], starts[:0]

    def _compile(self, tokens: Iterator[bytes], state: int) -> tuple[int, bytes]:
        """Compile tokens from ``state`` up to the next closing delimiter; return the last state and that delimiter."""
        for token in tokens:
            if token in (b"]]", b"}}", b"|"):
                return state, token
            if token in (b"[[", b"{{"):
                end_states = [state] if token == b"[[" else []
                delimiter = b"|"
                while delimiter == b"|":
                    end_state, delimiter = self._compile(tokens, state)
                    end_states.append(end_state)
                if delimiter != (b"]]" if token == b"[[" else b"}}"):
                    raise ValueError(f"{token.decode()} is not closed in the template.")
                state = self._add_state(0, *end_states)
            elif token.startswith(b"<<"):
                state = self._add_state(int(token[:-2].partition(b":")[2]), state)
            else:
                state = self._add_state(token, state)
        return state, b""

    def _add_state(self, label: bytes | int, *sources: int) -> int:
        for source in sources:
            self._edges[source].append((label, len(self._edges)))
        self._edges.append([])
        return len(self._edges) - 1

    def _first_words(self, state: int) -> set[bytes]:
        edges = self._edges[state]
        if state == self._accepting or any(
            isinstance(label, int) and label for label, _ in edges
        ):
            raise ValueError("A template must begin with wording of its own.")
        return {
            word
            for label, target in edges
            for word in ([label] if label else self._first_words(target))
        }
