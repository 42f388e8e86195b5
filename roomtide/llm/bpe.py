"""Byte-pair encoding (BPE) of text pieces using dynamic programming over their prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible,
meaning that the pair's text encodes to the same two tokens (Berglund and van der Merwe, "Formalizing
BPE Tokenization", 2023). Each prefix therefore has exactly one valid last token: the suffix match
that is compatible with the last token of the preceding prefix. Merges are never applied explicitly,
and the running time is linear in the length of the piece.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd

from roomtide.llm.arrays import lengths_to_offsets

# Pieces up to this length are encoded as a vectorized batch, longer ones individually.
LOCKSTEP_LENGTH = 256
_PAIR_CACHE_SIZE = 1 << 16
# Sentinel for the end-of-word suffix. It is not in the printable byte-level BPE alphabet.
_WORD_END = "\n"


class SuffixMatcher:
    """An Aho-Corasick automaton whose state is the longest input suffix that is a token prefix.

    To list the tokens ending at a position, start at ``longest[state]`` and follow ``shorter[token]``.
    """

    def __init__(self, id_to_text: dict[int, str]):
        text_to_id = {text: token_id for token_id, text in id_to_text.items()} | {
            "": -1
        }
        prefixes = sorted(
            {text[:end] for text in text_to_id for end in range(len(text) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.longest = np.array(
            [_lookup_longest_suffix(text_to_id, text) for text in prefixes]
        )
        token_texts = [
            id_to_text.get(token_id, "") for token_id in range(max(id_to_text) + 1)
        ]
        self.shorter = np.array(
            [_lookup_longest_suffix(text_to_id, text[1:]) for text in token_texts]
        )
        self.length = np.array([len(text) for text in token_texts])
        # Each non-root state has one incoming edge. If no edge matches, follow the failure link.
        parents = np.array([states[text[:-1]] for text in prefixes[1:]])
        self._edges = pd.Index(
            _pack_pairs(parents, [ord(text[-1]) for text in prefixes[1:]])
        )
        self._fallback = np.array(
            [_lookup_longest_suffix(states, text[1:]) for text in prefixes]
        )

    @cached_property
    def _targets(self) -> dict[int, int]:
        """Transition table for scalar lookups. It uses more memory and only long pieces need it."""
        return {edge: target for target, edge in enumerate(self._edges.tolist(), 1)}

    def advance(self, state: int, symbol: int) -> int:
        while not (next_state := self._targets.get(state << 32 | symbol, 0)) and state:
            state = self._fallback.item(state)
        return next_state

    def advance_all(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = self._edges.get_indexer(_pack_pairs(states, symbols)) + 1
        if (needs_fallback := (next_states == 0) & (states > 0)).any():
            next_states[needs_fallback] = self.advance_all(
                self._fallback[states[needs_fallback]], symbols[needs_fallback]
            )
        return next_states


class PrefixEncoder:
    def __init__(
        self, vocabulary: dict[str, int], merges: Iterable[Sequence[str]], suffix=""
    ):
        """Build an encoder from ``merges`` in rank order. ``suffix`` marks end-of-word tokens."""
        self._word_end = _WORD_END if suffix else ""
        self._ranks: dict[tuple[int, int], int] = {}
        # The (rank, left, right) merge that produces each token.
        self._origins = [(-1, -1, -1)] * (max(vocabulary.values()) + 1)
        id_to_text = {
            token_id: token[0] + self._word_end * (len(token) > 1)
            for token, token_id in vocabulary.items()
            if token[1:] in ("", suffix)
        }
        unresolved_ids = set()
        for rank, (first, second) in enumerate(merges):
            left, right, merged = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if left not in id_to_text or right not in id_to_text:
                unresolved_ids |= {
                    part for part in (left, right) if part not in id_to_text
                }
            elif self._stay_apart(left, right):
                id_to_text[merged] = id_to_text[left] + id_to_text[right]
                self._origins[merged] = (rank, left, right)
            self._ranks.setdefault((left, right), rank)
        if not unresolved_ids.isdisjoint(id_to_text):
            raise ValueError("a merge uses a token that only a later merge makes")
        self._matcher = SuffixMatcher(id_to_text)
        self._origin_table = np.array(self._origins)
        self._merged_pairs = pd.Index(
            _pack_pairs(*np.array([*self._ranks], int).reshape(-1, 2).T)
        )
        self._rank_table = np.array([*self._ranks.values(), math.inf])

    def encode(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-piece offsets for non-empty pieces in the vocabulary's alphabet."""
        text = self._word_end.join([*pieces, ""])
        symbols = np.frombuffer(text.encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, pieces), int) + len(self._word_end)
        offsets = lengths_to_offsets(lengths)
        is_long = lengths > LOCKSTEP_LENGTH
        starts, stops = offsets[:-1], offsets[1:]

        # The last token of the prefix ending at each position.
        last_tokens = np.empty(len(symbols), np.int32)
        self._fill_side_by_side(last_tokens, symbols, starts[~is_long], stops[~is_long])
        for start, stop in zip(starts[is_long], stops[is_long]):
            last_tokens[start:stop] = self._last_tokens(symbols[start:stop].tolist())

        is_token_end = np.zeros(len(symbols), bool)
        positions = stops - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._matcher.length[last_tokens[positions]]
            positions, starts = (
                positions[positions >= starts],
                starts[positions >= starts],
            )
        return last_tokens[is_token_end], lengths_to_offsets(is_token_end)[offsets]

    def _last_tokens(self, symbols: list[int]) -> list[int]:
        matcher, last_tokens, state = self._matcher, [], 0
        is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        for symbol in symbols:
            state = matcher.advance(state, symbol)
            token = matcher.longest.item(state)
            while (length := matcher.length.item(token)) <= len(last_tokens):
                if is_compatible(last_tokens[-length], token):
                    break
                token = matcher.shorter.item(token)
            last_tokens.append(token)
        return last_tokens

    def _fill_side_by_side(
        self, last_tokens: np.ndarray, symbols: np.ndarray, starts, stops
    ) -> None:
        """Vectorized ``_last_tokens`` that fills ``last_tokens`` in place for a batch of pieces."""
        matcher = self._matcher
        positions = starts
        states = np.zeros_like(starts)
        depth = 0
        while len(positions):
            states = _map_distinct_pairs(
                matcher.advance_all, states, symbols[positions]
            )
            pending = positions
            tokens = matcher.longest[states]
            while len(pending):
                last_tokens[pending] = tokens
                has_previous = matcher.length[tokens] <= depth
                pending = pending[has_previous]
                tokens = tokens[has_previous]
                previous_tokens = last_tokens[pending - matcher.length[tokens]]
                is_incompatible = ~_map_distinct_pairs(
                    self._all_stay_apart, previous_tokens, tokens
                )
                pending = pending[is_incompatible]
                tokens = matcher.shorter[tokens[is_incompatible]]
            is_active = positions + 1 < stops
            depth = depth + 1
            positions = positions[is_active] + 1
            stops = stops[is_active]
            states = states[is_active]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether two tokens are compatible: no cross-boundary merge precedes their own.

        Undoes their merges in reverse order to check every pair that is adjacent at the boundary.
        Rank ties go to the leftmost merge.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_inner = self._origins[left]
            right_rank, right_inner, _ = self._origins[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_inner
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_inner
            else:
                return True
        return False

    def _all_stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit=math.inf
    ) -> np.ndarray:
        """Vectorized ``_stay_apart`` compatibility check. Each recursive call undoes one merge."""
        is_compatible = (
            self._rank_table[self._merged_pairs.get_indexer(_pack_pairs(left, right))]
            >= rank_limit
        )
        left_rank, _, left_inner = self._origin_table[left].T
        right_rank, right_inner, _ = self._origin_table[right].T
        if (
            is_active := is_compatible & (np.maximum(left_rank, right_rank) >= 0)
        ).any():
            undo_left = (left_inner, right, left_rank)
            undo_right = (left, right_inner, right_rank + 1)
            next_args = np.where(left_rank > right_rank, undo_left, undo_right)
            is_compatible[is_active] = self._all_stay_apart(*next_args[:, is_active])
        return is_compatible


def _lookup_longest_suffix(table: dict[str, int], text: str) -> int:
    while text not in table:
        text = text[1:]
    return table[text]


def _pack_pairs(a: np.ndarray, b) -> np.ndarray:
    return a.astype(np.int64) << 32 | b


def _map_distinct_pairs(func: Callable, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply ``func`` to the deduplicated pairs and map the results back to the input positions."""
    pair_codes, distinct = pd.factorize(_pack_pairs(a, b))
    return func(distinct >> 32, distinct & 0xFFFFFFFF)[pair_codes]
