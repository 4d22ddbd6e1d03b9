"""Compile regular expressions into minimal byte-level DFAs backed by transition tables."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from re import _constants as syntax
from re import _parser as parser

import numpy as np

from stackwatch.llm.batches import TEXT_END

_ANY_BYTE = frozenset(range(256)) - {TEXT_END}
_CATEGORY_PATTERNS = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}
_MAX_STATES = 50_000
_LANE_BYTES = 512


@dataclass(frozen=True)
class Automaton:
    """A deterministic finite automaton (DFA) over bytes, with start state 0.

    ``moves[state, classes[byte]]`` is the next state, and ``accepts[state, i]`` is true if the state accepts
    pattern ``i``.
    """

    classes: bytes
    moves: np.ndarray
    accepts: np.ndarray

    @classmethod
    def compile(
        cls, patterns: Sequence[str], *, finds_starts: bool = False
    ) -> "Automaton":
        """Compile all patterns into a single DFA using subset construction and minimization.

        The DFA accepts a pattern when the entire input consumed so far matches it. With ``finds_starts``, it
        expects reversed input and accepts at every position where a match starts. Patterns must be ASCII, without
        anchors, lookarounds, backreferences or lazy quantifiers. A negated class matches non-ASCII characters
        byte by byte.
        """
        nfa = _NFA(backwards=finds_starts)
        start = nfa.new_state()
        if finds_starts:
            nfa.steps[start].append((_ANY_BYTE | {TEXT_END}, start))
        trees = [parser.parse(pattern.encode("ascii")) for pattern in patterns]
        final_states = [
            nfa.add(tree, start, bool(tree.state.flags & re.IGNORECASE))
            for tree in trees
        ]
        return nfa.deterministic(start, final_states)._minimal()

    def _minimal(self) -> "Automaton":
        """Minimize the DFA with Moore's algorithm, splitting blocks until the states in each are equivalent."""
        blocks = _factorize_rows(self.accepts)
        while (
            refined := _factorize_rows(np.column_stack([blocks, blocks[self.moves]]))
        ).max() > blocks.max():
            blocks = refined
        _, representatives = np.unique(blocks, return_index=True)
        return Automaton(
            self.classes,
            blocks[self.moves[representatives]],
            self.accepts[representatives],
        )

    def states_after(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run speculatively from state 0, all advancing one byte per vectorized
        operation. Each lane is then replayed from its actual start state until the two runs converge, which
        usually happens immediately.
        """
        symbols = data.translate(self.classes)
        padded = np.frombuffer(symbols + bytes(-len(symbols) % _LANE_BYTES), np.uint8)
        columns = padded.reshape(-1, _LANE_BYTES).T.copy()
        transitions = self.moves.ravel()
        n_classes = self.moves.shape[1]
        states_by_step = np.empty(columns.shape, np.int32)
        lane_states = np.zeros(columns.shape[1], np.int32)
        for step, column in enumerate(columns):
            lane_states = states_by_step[step] = transitions.take(
                lane_states * n_classes + column
            )
        states = states_by_step.T.ravel()[: len(data)]
        for lane_start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            state = int(states[lane_start - 1])
            for pos in range(lane_start, min(lane_start + _LANE_BYTES, len(data))):
                state = self._rows[state][symbols[pos]]
                if state == states[pos]:
                    break
                states[pos] = state
        return states

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if there is no match."""
        state, end = 0, start
        for pos in range(start, len(data)):
            state = self._rows[state][self.classes[data[pos]]]
            if state in self._accepting:
                end = pos + 1
            elif state == self._dead:
                break
        return end

    @cached_property
    def _rows(self) -> list[list[int]]:
        return self.moves.tolist()

    @cached_property
    def _accepting(self) -> set[int]:
        return set(np.flatnonzero(self.accepts.any(axis=1)).tolist())

    @cached_property
    def _dead(self) -> int:
        return self._rows[0][self.classes[TEXT_END]]


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Return an integer code for each row, numbering distinct rows in order of first appearance."""
    codes: dict[bytes, int] = {}
    return np.array(
        [codes.setdefault(row.tobytes(), len(codes)) for row in rows], np.int32
    )


class _NFA:
    """A nondeterministic finite automaton with byte-set transitions (``steps``) and epsilon transitions (``skips``)."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.skips: list[list[int]] = []

    def new_state(self, *epsilon_sources: int) -> int:
        self.steps.append([])
        self.skips.append([])
        for state in epsilon_sources:
            self.skips[state].append(len(self.steps) - 1)
        return len(self.steps) - 1

    def add(self, tree: parser.SubPattern, state: int, ignore_case: bool) -> int:
        """Add the transitions for a parsed pattern, starting from ``state``, and return the end state."""
        for opcode, argument in reversed(tree.data) if self.backwards else tree.data:
            if opcode is syntax.BRANCH:
                state = self.new_state(
                    *[self.add(branch, state, ignore_case) for branch in argument[1]]
                )
            elif opcode is syntax.SUBPATTERN:
                _, add_flags, del_flags, subpattern = argument
                state = self.add(
                    subpattern,
                    state,
                    bool(ignore_case or add_flags & re.IGNORECASE)
                    and not del_flags & re.IGNORECASE,
                )
            elif opcode is syntax.MAX_REPEAT:
                state = self._repeat(*argument, state, ignore_case)
            else:
                next_state = self.new_state()
                self.steps[state].append(
                    (_matching_bytes(opcode, argument, ignore_case), next_state)
                )
                state = next_state
        return state

    def _repeat(
        self,
        min_count: int,
        max_count: int,
        subpattern: parser.SubPattern,
        state: int,
        ignore_case: bool,
    ) -> int:
        for _ in range(min_count):
            state = self.add(subpattern, state, ignore_case)
        if max_count is syntax.MAXREPEAT:
            loop_state = self.new_state(state)
            self.skips[self.add(subpattern, loop_state, ignore_case)].append(loop_state)
            return self.new_state(loop_state)
        exit_states = [state]
        for _ in range(max_count - min_count):
            exit_states.append(self.add(subpattern, exit_states[-1], ignore_case))
        return self.new_state(*exit_states)

    def deterministic(self, start: int, final_states: Sequence[int]) -> Automaton:
        """Convert the NFA to a DFA using subset construction over byte equivalence classes."""
        byte_sets = {
            _ANY_BYTE,
            *(byte_set for transitions in self.steps for byte_set, _ in transitions),
        }
        classes = _factorize_rows(
            np.array(
                [[byte in byte_set for byte_set in byte_sets] for byte in range(256)]
            )
        )
        class_bytes = np.unique(classes, return_index=True)[1].tolist()
        subsets = [self._closure([start])]
        state_ids, table = {subsets[0]: 0}, []
        for subset in subsets:
            transitions = [
                transition for state in subset for transition in self.steps[state]
            ]
            successors = [
                self._closure(
                    target for byte_set, target in transitions if byte in byte_set
                )
                for byte in class_bytes
            ]
            for new_subset in dict.fromkeys(
                target for target in successors if target not in state_ids
            ):
                state_ids[new_subset] = len(subsets)
                subsets.append(new_subset)
            if len(subsets) > _MAX_STATES:
                raise ValueError(
                    f"the patterns need more than {_MAX_STATES} states; use fewer counted repeats"
                )
            table.append([state_ids[target] for target in successors])
        accepts = np.array(
            [
                [final_state in subset for final_state in final_states]
                for subset in subsets
            ],
            bool,
        )
        return Automaton(bytes(classes.tolist()), np.array(table, np.int32), accepts)

    def _closure(self, states: Iterable[int]) -> frozenset[int]:
        stack, visited = list(states), set()
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.skips[state]
        return frozenset(visited)


def _matching_bytes(opcode: int, argument: object, ignore_case: bool) -> frozenset[int]:
    """Return the set of bytes matched by a literal or character class."""
    if opcode is syntax.NOT_LITERAL:
        return _ANY_BYTE - _matching_bytes(syntax.LITERAL, argument, ignore_case)
    if opcode is syntax.ANY:
        return _ANY_BYTE - {ord("\n")}
    if opcode is syntax.CATEGORY:
        return frozenset(
            byte
            for byte in _ANY_BYTE
            if re.match(_CATEGORY_PATTERNS[argument], bytes([byte]))
        )
    if opcode is syntax.IN:
        negated = argument[0][0] is syntax.NEGATE
        class_bytes = frozenset().union(
            *[_matching_bytes(*member, ignore_case) for member in argument[negated:]]
        )
        return _ANY_BYTE - class_bytes if negated else class_bytes
    if opcode in (syntax.LITERAL, syntax.RANGE):
        members = bytes(
            [argument]
            if opcode is syntax.LITERAL
            else range(argument[0], argument[1] + 1)
        )
        return _ANY_BYTE & frozenset(
            members + members.swapcase() if ignore_case else members
        )
    raise ValueError(f"an automaton cannot match {opcode}")
