"""Shuffle-free SentencePiece encoding and decoding."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskloom.llm.documents import map_chunks
from riskloom.llm.spans import to_list_array, counts_to_bounds
from riskloom.llm.viterbi import WORD_BOUNDARY_MARKER
from riskloom.llm.vocabularies import SharedTokenizer

# Bytes of text encoded per chunk. In larger chunks, uncached words share longer prefixes.
TRIE_BYTES = 1 << 21


def encode_pieces(docs: DataFrame, model_path: str, column: str = "ids") -> DataFrame:
    """Add or replace a column with the token ids of each text, without BOS or EOS ids.

    Each task sorts the distinct boundary-marked words missing from its worker's cache into a trie
    and segments them with ``SharedPrefixViterbi``. Unigram and BPE models are supported; a model is
    rejected if this would split one of its user-defined symbols. All rows are preserved, including
    duplicates, and texts are never truncated. A null or empty text yields no ids. Out-of-vocabulary
    characters use byte fallback, or the unknown id if the model has no byte pieces.
    """
    encode = _make_encoder(docs.sparkSession, model_path)
    return docs.withColumn(column, map_chunks(encode, "array<int>", size=TRIE_BYTES))


def encode_and_verify(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode like ``encode_pieces`` and flag in ``round_trip`` whether ``ids`` decode to the text.

    Encoding and decoding run in the same worker, so the ids move between Python and the JVM once.
    """
    encode = _make_encoder(docs.sparkSession, model_path)
    decode = _make_decoder(model_path)

    def verify_round_trip(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        is_lossless = pc.equal(decode(ids), texts.cast(pa.binary()))
        return pa.StructArray.from_arrays([ids, is_lossless], ["ids", "round_trip"])

    result = map_chunks(
        verify_round_trip,
        "struct<ids: array<int>, round_trip: boolean>",
        size=TRIE_BYTES,
    )
    return docs.withColumns({"ids": result.ids, "round_trip": result.round_trip})


def decode_pieces(
    df: DataFrame, model_path: str, ids_column: str = "ids", column: str = "decoded"
) -> DataFrame:
    """Add or replace a column with the text decoded from a column of token id arrays.

    All rows are preserved. A null or empty array decodes to an empty string. Control ids are
    skipped, null and out-of-vocabulary ids decode as the unknown id, and invalid UTF-8 bytes become
    U+FFFD. For a model without normalization this is the inverse of ``encode_pieces``, except that
    the word boundary marker U+2581 decodes to a space.
    """
    decoded = map_chunks(_make_decoder(model_path), "binary", F.col(ids_column))
    return df.withColumn(column, F.make_valid_utf8(decoded.cast("string")))


def _make_encoder(
    spark: SparkSession, model_path: str
) -> Callable[[pa.Array], pa.Array]:
    if not model_path.endswith(".model"):
        raise ValueError(f"{model_path} is not a SentencePiece model")
    tokenizer = SharedTokenizer(spark, model_path)
    return lambda texts: to_list_array(*tokenizer.encoder().encode(texts))


def _make_decoder(model_path: str) -> Callable[[pa.Array], pa.Array]:
    model = SentencePieceProcessor(model_file=model_path)
    vocab_size, unk_id = len(model), model.unk_id()
    is_control = np.array(model.is_control(list(range(vocab_size))))
    # Each id has two entries: its mid-text bytes and, at id + vocab_size, its bytes at the start
    # of a text, where the dummy prefix space is dropped.
    piece_bytes = [
        _piece_to_bytes(model, i, is_first)
        for is_first in (False, True)
        for i in range(vocab_size)
    ]
    piece_bytes = pa.array(piece_bytes)

    def decode(id_lists: pa.Array) -> pa.Array:
        bounds = counts_to_bounds(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, unk_id)
        non_control_indices = np.append(np.flatnonzero(~is_control[ids]), len(ids))
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, bounds[:-1])
        ]
        ids[first_indices[first_indices < bounds[1:]]] += vocab_size
        return pc.binary_join(to_list_array(piece_bytes.take(ids), bounds), b"")

    return decode


def _piece_to_bytes(
    model: SentencePieceProcessor, piece_id: int, is_first: bool
) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece.strip("<>"), 16)])
    if is_first or model.is_control(piece_id) or model.is_unknown(piece_id):
        return model.decode([piece_id]).encode()
    return piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
