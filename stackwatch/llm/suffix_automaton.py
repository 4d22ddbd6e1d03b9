"""A generalised suffix automaton over the words of benchmark items."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc

from stackwatch.llm.batches import Words


class ItemAutomaton:
    """Accepts every contiguous word sequence of every item, using at most two states per word.

    An item's *windows* are its word n-grams, where n is the item's entry in ``window_sizes``.
    """

    def __init__(
        self, item_ids: Sequence[str], words: Words, window_sizes: Sequence[int]
    ):
        self._vocabulary = words.vocabulary
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        items = [
            words.codes[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        for item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)
        self._shortest = min(filter(None, window_sizes), default=1)
        self._windows: dict[int, dict[int, set[str]]] = defaultdict(dict)
        for item_id, item, size in zip(item_ids, items, window_sizes):
            self._mark_windows(item_id, item, size)
        # For each state, the nearest state on its suffix link path (including itself) that has a window.
        self._marked = [0] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            self._marked[state] = (
                state if state in self._windows else self._marked[self._link[state]]
            )

    def _new_state(
        self, max_length: int, link: int, transitions: dict[int, int]
    ) -> int:
        self._longest.append(max_length)
        self._link.append(link)
        self._moves.append(transitions)
        return len(self._link) - 1

    def _extend(self, last: int, word: int) -> int:
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        new_state = self._new_state(self._longest[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._new_state(
            self._longest[state] + 1, self._link[target], dict(self._moves[target])
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _mark_windows(self, item_id: str, item: Sequence[int], size: int) -> None:
        state = 0
        for n_read, word in enumerate(item, 1):
            state = self._moves[state][word]
            while self._longest[self._link[state]] >= size:
                state = self._link[state]
            if n_read >= size:
                self._windows[state].setdefault(size, set()).add(item_id)

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, size, state)`` for every window found in the texts, ordered by end position.

        An out-of-vocabulary word resets the automaton to its initial state, so the texts are split at those
        words and only segments long enough to contain a window are scanned.
        """
        word_ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        oov_positions = np.flatnonzero(word_ids < 0)
        starts = np.sort(np.r_[words.bounds[:-1], oov_positions + 1])
        ends = np.sort(np.r_[words.bounds[1:], oov_positions])
        is_long_enough = ends - starts >= self._shortest
        for start, end in zip(
            starts[is_long_enough].tolist(), ends[is_long_enough].tolist()
        ):
            yield from self._stream(enumerate(word_ids[start:end].tolist(), start + 1))

    def _stream(
        self, segment: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int]]:
        transitions = self._moves
        link = self._link
        max_lengths = self._longest
        state = match_length = 0
        for end, word in segment:
            while word not in transitions[state]:
                state = link[state]
                match_length = max_lengths[state]
            state, match_length = transitions[state][word], match_length + 1
            output_state = self._marked[state] if match_length >= self._shortest else 0
            while output_state:
                yield from (
                    (end, size, output_state)
                    for size in self._windows[output_state]
                    if size <= match_length
                )
                output_state = self._marked[link[output_state]]

    def items_with(self, windows: Iterable[tuple[int, int]]) -> list[str]:
        """Return the sorted ids of the items that contain any of the given ``(size, state)`` windows."""
        return sorted(
            set().union(*[self._windows[state][size] for size, state in windows])
        )
