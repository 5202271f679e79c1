"""Tokenizer wrappers and a per-worker cache that avoids re-encoding repeated pre-tokens."""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm.hash_table import MISSING, HashTable
from riskloom.llm.spans import (
    Spans,
    counts_to_bounds,
    is_ascii_alphanumeric,
    concat_ranges,
)
from riskloom.llm.viterbi import WORD_BOUNDARY_MARKER, SharedPrefixViterbi

# A worker's cache is reset at this many pre-tokens or token ids (about 100 MB in total).
CACHED_PRE_TOKENS = 1 << 21
CACHED_IDS = 1 << 23

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
# A tokenizer must encode this text to the same ids with and without pre-tokenization.
PROBE_TEXT = (
    "It's  1,234.50 at\tNaN,\n\n  ΟΔΟΣ e\u0301\u00a0 (ok).\r\n中文\u3000 x.y, end. "
)
# Template for running the same check on each user-defined symbol in the vocabulary.
SYMBOL_PROBE = "a{0}b {0} {0}{0}."


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(folder) / name)


class MergeVocabulary:
    """A ``tokenizers`` model whose tokens never extend past the end of a word or into a period."""

    def __init__(self, content: bytes) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def split(self, texts: pa.Array) -> Spans:
        """Split where whitespace starts and between an ASCII alphanumeric and a period or comma."""
        spans = Spans.of(texts)
        data = spans.data
        split_mask = np.zeros(len(spans.data), bool)
        prev, curr = data[:-1], data[1:]
        split_mask[1:] = ((curr == ord(" ")) | (curr == ord("\n"))) & (prev > ord(" "))
        after_non_ascii = np.flatnonzero(split_mask[1:] & (prev >= 0x80)) + 1
        split_mask[after_non_ascii] = ~np.isin(
            data[after_non_ascii - 2], WIDE_SPACE_BYTES
        )
        split_mask[1:] |= (
            (curr == ord(".")) | (curr == ord(","))
        ) & is_ascii_alphanumeric(prev)
        return spans.cut_before(split_mask)

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """Return the token ids of each pre-token."""
        encodings = self._tokenizer.encode_batch_fast(
            pre_tokens, add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def encode_whole(self, text: str) -> list[int]:
        """Encode a full text directly with the ``tokenizers`` library."""
        return self.encode([text])[0]

    def symbols(self) -> list[str]:
        """Return the added tokens, which the library matches before pre-tokenization."""
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]


class PieceVocabulary:
    """A SentencePiece model whose pre-tokens are normalized words with their boundary markers."""

    def __init__(self, content: bytes) -> None:
        self._model = SentencePieceProcessor(model_proto=content)
        self._viterbi = SharedPrefixViterbi(self._model)

    def split(self, texts: pa.Array) -> Spans:
        """Apply the model's normalization and split before each run of word boundary markers."""
        normalized = [
            self._model.normalize(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        spans = Spans.of(pa.array(normalized, pa.large_string()))
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        markers = np.flatnonzero(spans.data == first)
        markers = markers[
            (spans.data[markers + 1] == second) & (spans.data[markers + 2] == third)
        ]
        split_mask = np.zeros(len(spans.data), bool)
        split_mask[markers[np.diff(markers, prepend=-4) > 3]] = True
        return spans.cut_before(split_mask)

    def encode(self, pre_tokens: list[str]) -> list[list[int]]:
        """Return the token ids of each pre-token."""
        return self._viterbi.encode(pre_tokens)

    def encode_whole(self, text: str) -> list[int]:
        """Encode a full text directly with the SentencePiece library."""
        return self._model.encode(text)

    def symbols(self) -> list[str]:
        """Return the non-byte pieces with no learned score, including all user-defined symbols."""
        model = self._model
        piece_ids = list(range(len(self._model)))
        unscored = [
            i for i, score in zip(piece_ids, model.get_score(piece_ids)) if score == 0
        ]
        return [
            model.id_to_piece(piece_id)
            for piece_id in unscored
            if not model.is_byte(piece_id)
        ]


class CachingEncoder:
    """A vocabulary wrapper that caches the token ids of recently encoded pre-tokens."""

    def __init__(self, vocabulary: MergeVocabulary | PieceVocabulary) -> None:
        self.vocabulary = vocabulary
        self._start_anew(0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        pre_tokens = self.vocabulary.split(texts)
        starts, lengths = self.look_up(pre_tokens, pre_tokens.hashes())
        return (
            self._ids[concat_ranges(starts, lengths)],
            counts_to_bounds(lengths)[pre_tokens.bounds],
        )

    def look_up(
        self, pre_tokens: Spans, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's cache offset and token count, encoding cache misses first."""
        if len(hashes) > self._room or self._used > CACHED_IDS:
            self._start_anew(len(hashes))
        entries = self._table.get(hashes)
        misses = np.flatnonzero(entries == MISSING)
        if len(misses):
            unique_misses = np.sort(
                misses[np.unique(hashes[misses], return_index=True)[1]]
            )
            self._store(
                hashes[unique_misses],
                self.vocabulary.encode(pre_tokens.take(unique_misses).strings()),
            )
            entries[misses] = self._table.get(hashes[misses])
        return entries >> 32, entries & 0xFFFFFFFF

    def _start_anew(self, min_capacity: int) -> None:
        self._room, self._used = max(CACHED_PRE_TOKENS, min_capacity), 0
        self._table = HashTable.with_room_for(self._room)
        self._ids = np.zeros(CACHED_IDS, np.int32)

    def _store(self, hashes: np.ndarray, encoded: list[list[int]]) -> None:
        bounds = self._used + counts_to_bounds([len(ids) for ids in encoded])
        if bounds[-1] > len(self._ids):
            self._ids = np.resize(self._ids, bounds[-1])
        self._ids[self._used : bounds[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.int32
        )
        self._table.put(hashes, bounds[:-1] << 32 | np.diff(bounds))
        self._room, self._used = self._room - len(hashes), bounds[-1]


class SharedTokenizer:
    """A tokenizer file (``.json`` or ``.model``), broadcast so executors need no local copy.

    Raises ``ValueError`` if encoding by pre-token and encoding the full text give different ids.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._kind = PieceVocabulary if path.endswith(".model") else MergeVocabulary
        self._shared = spark.sparkContext.broadcast(
            {"content": Path(path).read_bytes()}
        )
        vocabulary = self.vocabulary()
        for probe in (PROBE_TEXT, *map(SYMBOL_PROBE.format, vocabulary.symbols())):
            ids_per_pre_token = vocabulary.encode(
                vocabulary.split(pa.array([probe])).strings()
            )
            if list(chain.from_iterable(ids_per_pre_token)) != vocabulary.encode_whole(
                probe
            ):
                raise ValueError(f"{path} cannot encode {probe!r} word by word")

    def vocabulary(self) -> MergeVocabulary | PieceVocabulary:
        """Parse the broadcast file into a new vocabulary instance."""
        return self._kind(self._shared.value["content"])

    def encoder(self) -> CachingEncoder:
        """Return this worker's encoder, cached in the broadcast value for reuse across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(self.vocabulary())
        return state["encoder"]
