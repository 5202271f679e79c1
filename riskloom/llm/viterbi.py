"""Viterbi segmentation for SentencePiece models that reuses work across common word prefixes.

Processing words in sorted order is a depth-first traversal of their trie. A stack holds the Viterbi
forward score and last piece for every prefix of the current word, so the next word pops back to the
longest common prefix and scores only the remaining characters.

A unigram model scores a path by the log probabilities of its pieces. A BPE model has no such
scores, but its segmentation is the unique path in which every pair of adjacent pieces, encoded in
isolation, yields the same two pieces. For BPE, pieces therefore score zero and all other
transitions are disallowed, which reproduces the model's ids exactly.
"""

from collections.abc import Callable, Hashable, Sequence
from itertools import pairwise
from math import inf
from typing import Any

from sentencepiece import SentencePieceProcessor

# SentencePiece replaces spaces with this character, so it marks the start of each word.
WORD_BOUNDARY_MARKER = "▁"
# A unigram model scores an unknown character as its lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10.0
MAX_CACHE_ENTRIES = 400_000


class _BoundedCache(dict):
    """Memoization cache that is cleared when it reaches ``MAX_CACHE_ENTRIES``."""

    def __init__(self, function: Callable[[Any], Any]) -> None:
        self._function = function

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        value = self[key] = self._function(key)
        return value


class SharedPrefixViterbi:
    """Encodes boundary-marked words with a unigram or BPE model."""

    def __init__(self, model: SentencePieceProcessor) -> None:
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        self._ids = {model.id_to_piece(piece_id): piece_id for piece_id in regular_ids}
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self._ids
        ):
            raise ValueError("the model has pieces that span several words")
        self._scores = {
            piece: model.get_score(piece_id) for piece, piece_id in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in self._ids for end in range(len(piece) + 1)
        }
        self._unknown = model.unk_id()
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self._is_unigram = _is_unigram(model)
        self._endings, self._may_follow = _BoundedCache(
            self._find_endings
        ), _BoundedCache(self._stay_apart)

    def encode(self, words: Sequence[str]) -> list[list[int]]:
        """Return the token ids of each word."""
        suffix_cache = self._endings
        is_valid_pair = self._may_follow
        is_unigram = self._is_unigram
        ids_by_word = {}
        # One entry per word prefix: (score, last piece, longest suffix that is a piece prefix).
        stack, prev_word = [(0.0, "", "")], ""
        for word in sorted(words):
            common_prefix_len = 0
            for char, prev_word_char in zip(word, prev_word):
                if char != prev_word_char:
                    break
                common_prefix_len += 1
            del stack[common_prefix_len + 1 :]
            for next_char in word[common_prefix_len:]:
                suffix, candidates = suffix_cache[stack[-1][2] + next_char]
                best_score, best_piece = -inf, ""
                for piece, offset, score in candidates:
                    forward_score, prev_piece, _ = stack[offset]
                    if forward_score + score > best_score and (
                        is_unigram or is_valid_pair[prev_piece, piece]
                    ):
                        best_score = forward_score + score
                        best_piece = piece
                stack.append((best_score, best_piece, suffix))
            ids_by_word[word], prev_word = self._trace_back(stack), word
        return [ids_by_word[word] for word in words]

    def _trace_back(self, stack: list[tuple[float, str, str]]) -> list[int]:
        ids, depth = [], len(stack) - 1
        while depth:
            piece = stack[depth][1]
            depth -= len(piece)
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids[0] != self._unknown:
                ids += [self._byte_ids[byte] for byte in reversed(piece.encode())]
            elif ids[-1:] != [self._unknown]:
                ids.append(self._unknown)
        return ids[::-1]

    def _find_endings(self, text: str) -> tuple[str, list[tuple[str, int, float]]]:
        """Return the text's longest suffix that is a piece prefix, and candidate last pieces."""
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = [
            (
                suffix,
                -len(suffix),
                self._scores.get(suffix, self._unknown_score) * self._is_unigram,
            )
            for suffix in suffixes
            if suffix in self._scores or len(suffix) == 1
        ]
        return (
            next(suffix for suffix in suffixes if suffix in self._beginnings),
            candidates,
        )

    def _stay_apart(self, pieces: tuple[str, str]) -> bool:
        """Check whether BPE merges (highest score first, then leftmost) reproduce both pieces."""
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores)) == -inf:
                break
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)
        return symbols == [piece for piece in pieces if piece]


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
