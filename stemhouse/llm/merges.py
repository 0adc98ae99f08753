"""Byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE of its text if and only if every adjacent pair is the BPE of its own
text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). A cheap greedy
longest-match tokenization can therefore be verified pairwise for many words at once, and only words
with an invalid pair fall back to step-by-step merging.
"""

from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd

from stemhouse.session import register_module_by_value

register_module_by_value(__name__)

NONE = -1


class MergeTable:
    """A BPE vocabulary and its merges in rank order. Words are given as unmerged symbol ids."""

    def __init__(self, vocabulary: Mapping[str, int], merges: Sequence[Sequence[str]]):
        steps = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(steps)
        }
        self._steps = steps
        self._size = max(vocabulary.values()) + 1
        left, right, merged = np.array(steps, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(steps))
        self._pairs = pd.Index(left * self._size + right)

        # Indexed by token id: the rank of the merge that produces it, and that merge's two inputs.
        self._born, self._left, self._right = np.full((3, self._size), NONE)
        self._born[merged], self._left[merged], self._right[merged] = ranks, left, right
        if (self._born[merged] != ranks).any() or (
            self._born[[left, right]] >= ranks
        ).any():
            raise ValueError("each token must come from one merge of earlier tokens")
        self._build_trie(self.compatible(left, right, ranks))

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words delimited by `offsets`, returning tokens and per-word token offsets."""
        starts, tokens = self.propose(symbols, offsets)
        word_idx = np.searchsorted(offsets, starts, side="right") - 1
        pairs = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        failed = np.zeros(len(offsets) - 1, bool)
        failed[word_idx[pairs[~self.compatible(tokens[pairs], tokens[pairs + 1])]]] = (
            True
        )

        symbol_list = symbols.tolist()
        failed_idx = np.flatnonzero(failed)
        bounds = zip(offsets[failed_idx].tolist(), offsets[failed_idx + 1].tolist())
        reencoded = [self.merge(symbol_list[start:end]) for start, end in bounds]
        tokens = np.r_[
            tokens[~failed[word_idx]],
            np.array([t for ids in reencoded for t in ids], int),
        ]
        word_idx = np.r_[
            word_idx[~failed[word_idx]],
            np.repeat(failed_idx, [len(ids) for ids in reencoded]),
        ]
        order = np.argsort(word_idx, kind="stable")
        return tokens[order], np.searchsorted(word_idx[order], np.arange(len(offsets)))

    def propose(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and ids of candidate tokens, using greedy longest match."""
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        pos = np.arange(len(symbols))
        node = symbols
        depth = 1
        longest_match, match_end = symbols.copy(), pos + 1
        while len(pos):
            in_word = pos + depth < word_end[pos]
            pos, node = pos[in_word], node[in_word]
            edge = self._edges.get_indexer(node * self._size + symbols[pos + depth])
            pos = pos[edge != NONE]
            edge = edge[edge != NONE]
            depth = depth + 1
            node = self._size + edge
            token = self._token_at[edge]
            match_pos = pos[token != NONE]
            longest_match[match_pos], match_end[match_pos] = (
                token[token != NONE],
                match_pos + depth,
            )

        is_token_start = np.zeros(len(symbols), bool)
        pos = offsets[:-1][np.diff(offsets) > 0]
        while len(pos):
            is_token_start[pos] = True
            pos = match_end[pos][match_end[pos] < word_end[pos]]
        return np.flatnonzero(is_token_start), longest_match[is_token_start]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of pairs whose boundary no merge ranked below `rank_limit` would cross.

        The tokens' own merges are undone in reverse rank order. At each step, the two subtokens at
        the boundary must not have a merge that precedes the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = (
            np.full(len(left), len(self._steps)) if rank_limit is None else rank_limit
        )
        while len(pair_idx):
            rank = self._pairs.get_indexer(left * self._size + right)
            crosses_boundary = (rank != NONE) & (rank < rank_limit)
            is_compatible[pair_idx[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.maximum(self._born[left], self._born[right]) != NONE
            )
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]

            # Rank ties go to the leftmost merge, so a boundary merge precedes the right token's.
            undo_left = self._born[left] > self._born[right]
            rank_limit = np.where(undo_left, self._born[left], self._born[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply exact BPE merges to one word, using a heap to stay efficient on very long words."""
        rank_of, steps = self._rank_of, self._steps
        pairs = enumerate(zip(symbols, symbols[1:]))
        merge_heap = [(rank_of[pair], pos) for pos, pair in pairs if pair in rank_of]
        heapify(merge_heap)
        tokens = [*symbols, NONE]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 2))
        while merge_heap:
            rank, pos = heappop(merge_heap)
            left, right, merged = steps[rank]
            if tokens[pos] != left or tokens[next_pos[pos]] != right:
                continue
            tokens[pos], tokens[next_pos[pos]] = merged, NONE
            next_pos[pos] = successor = next_pos[next_pos[pos]]
            prev_pos[successor] = pos
            if (pair := (tokens[prev_pos[pos]], merged)) in rank_of:
                heappush(merge_heap, (rank_of[pair], prev_pos[pos]))
            if (pair := (merged, tokens[successor])) in rank_of:
                heappush(merge_heap, (rank_of[pair], pos))
        return [token for token in tokens if token != NONE]

    def _build_trie(self, valid_merge_mask: np.ndarray) -> None:
        """Build a trie of the tokens BPE can produce. Node ids cover symbols first, then edges."""
        symbols_of = {
            symbol: (symbol,) for symbol in np.flatnonzero(self._born == NONE).tolist()
        }
        node_of = {symbol: symbol for symbol in symbols_of}
        edges: dict[int, int] = {}
        for (left, right, merged), is_valid in zip(
            self._steps, valid_merge_mask.tolist()
        ):
            if is_valid and left in symbols_of and right in symbols_of:
                node = node_of[left]
                for symbol in symbols_of[right]:
                    node = edges.setdefault(
                        node * self._size + symbol, self._size + len(edges)
                    )
                symbols_of[merged], node_of[merged] = (
                    symbols_of[left] + symbols_of[right],
                    node,
                )
        token_at = np.full(self._size + len(edges), NONE)
        token_at[list(node_of.values())] = list(node_of)
        self._edges, self._token_at = (
            pd.Index(list(edges), np.int64),
            token_at[self._size :],
        )
