"""Test token encoding, decoding and counting against the reference tokenizer libraries."""

import struct
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from riskloom.llm import vocabularies
from riskloom.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER, PIECE_MODEL
from riskloom.llm.sentence_pieces import decode_pieces, encode_and_verify, encode_pieces
from riskloom.llm.spans import Spans, to_list_array
from riskloom.llm.token_counts import FAN_IN, count_tokens, build_token_length_table
from riskloom.llm.vocabularies import (
    CachingEncoder,
    MergeVocabulary,
    PieceVocabulary,
    SharedTokenizer,
)
from tests.llm.corpora import (
    TEXTS,
    arrow_texts,
    documents,
    many_examples,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.tables import sort_rows, get_physical_plan, collect_rows

TOKENIZER_FILES = [COUNTING_TOKENIZER, PACKING_TOKENIZER, PIECE_MODEL]
# SentencePiece protobuf enum values for model types and piece types.
UNIGRAM, BPE = 1, 2
LEARNED, UNKNOWN, USER_DEFINED = 1, 2, 4


@cache
def encoder_of(name: str) -> CachingEncoder:
    vocabulary_cls = PieceVocabulary if name == PIECE_MODEL else MergeVocabulary
    return CachingEncoder(
        vocabulary_cls(Path(vocabularies.resolve_tokenizer_path(name)).read_bytes())
    )


def assert_same_ids(encoder: CachingEncoder, texts: list[str]) -> None:
    expected = [encoder.vocabulary.encode_whole(text) for text in texts]
    assert to_list_array(*encoder.encode(arrow_texts(texts))).to_pylist() == expected


@pytest.mark.parametrize("file", TOKENIZER_FILES)
@many_examples
@given(st.lists(TEXTS, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(file, texts):
    assert_same_ids(encoder_of(file), texts)


def test_tied_merges_are_applied_left_to_right():
    texts = [
        f"a{unit * count}b" for unit in (" ", "=", "ab", "▁") for count in range(70)
    ]
    assert_same_ids(encoder_of(PIECE_MODEL), texts)


def build_sentencepiece_model(scores: dict[str, float], model_type: int) -> bytes:
    """Serialize a minimal SentencePiece model protobuf with each piece's text, score and type."""
    serialized = b""
    for piece, score in scores.items():
        text = piece.encode()
        piece_type = UNKNOWN if piece == "<unk>" else LEARNED if score else USER_DEFINED
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(text),
            text,
            struct.pack("<f", score),
            piece_type,
        )
        serialized += b"\x0a%c%s" % (len(fields), fields)
    return serialized + b"\x12\x02\x18%c" % model_type


@cache
def unigram_encoder() -> CachingEncoder:
    scores = {
        "<unk>": 0,
        "▁": -3,
        "a": -4,
        "b": -4.5,
        "ab": -5,
        "▁a": -4.25,
        "bab": -6,
        "aba": -11,
    }
    return CachingEncoder(PieceVocabulary(build_sentencepiece_model(scores, UNIGRAM)))


@many_examples
@given(st.lists(st.text("aabb ?", max_size=20), max_size=6))
def test_unigram_model_selects_most_probable_segmentation(texts):
    assert_same_ids(unigram_encoder(), texts)


def test_full_cache_resets_without_changing_token_ids(monkeypatch):
    monkeypatch.setattr(vocabularies, "CACHED_PRE_TOKENS", 20)
    monkeypatch.setattr(vocabularies, "CACHED_IDS", 30)
    encoder = CachingEncoder(encoder_of(COUNTING_TOKENIZER).vocabulary)
    for size in (5, 12, 9000, 3, 15):
        assert_same_ids(encoder, [" ".join(f"word{number}" for number in range(size))])


def test_rejects_tokenizer_that_requires_full_text(spark, tmp_path):
    tokenizer = Tokenizer.from_file(
        vocabularies.resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="word by word"):
        count_tokens(documents(spark, []), str(tmp_path / "prefixed.json"))


@pytest.mark.parametrize(
    "token", [AddedToken("<new page>"), AddedToken("<page>", rstrip=True)]
)
def test_rejects_added_token_that_crosses_word_boundary(spark, tmp_path, token):
    tokenizer = Tokenizer.from_file(
        vocabularies.resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    tokenizer.add_tokens([token])
    tokenizer.save(str(tmp_path / "added.json"))
    with pytest.raises(ValueError, match=token.content):
        SharedTokenizer(spark, str(tmp_path / "added.json"))


def test_rejects_user_defined_symbol_only_if_it_would_be_split(spark, tmp_path):
    scores = {
        "<unk>": 0,
        "<ab>": 0,
        "ab": -1,
        "▁": -2,
        "a": -3,
        "b": -4,
        "<": -5,
        ">": -6,
    }
    (tmp_path / "unigram.model").write_bytes(build_sentencepiece_model(scores, UNIGRAM))
    (tmp_path / "bpe.model").write_bytes(build_sentencepiece_model(scores, BPE))
    assert_same_ids(
        SharedTokenizer(spark, str(tmp_path / "unigram.model")).encoder(), ["b<ab>ab"]
    )
    with pytest.raises(ValueError, match="<ab>"):
        SharedTokenizer(spark, str(tmp_path / "bpe.model"))


@pytest.mark.parametrize(("file", "entries"), [*zip(TOKENIZER_FILES, (2000, 0, 3))])
def test_token_counts_are_exact_regardless_of_lookup_table_size(spark, file, entries):
    rows = [*edge_case_rows(), (20, "the cat, the dog and the bird, too")]
    docs = with_conflicting_columns(documents(spark, rows))
    path = vocabularies.resolve_tokenizer_path(file)
    counts_df = count_tokens(docs, path, table_entries=entries)
    encode = encoder_of(file).vocabulary.encode_whole
    expected = [(doc_id, len(encode(text or "")), "mine") for doc_id, text in rows]
    assert collect_rows(counts_df, "doc_id", "n_tokens", "ids") == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_count_tokens_handles_input_with_no_partitions(spark):
    docs = documents(spark, [(1, "a")]).limit(0)
    assert count_tokens(
        docs, vocabularies.resolve_tokenizer_path(COUNTING_TOKENIZER)
    ).isEmpty()


def test_lookup_table_includes_frequent_pre_tokens_from_any_partition(spark):
    rare_words_expr = "concat(' a', id, ' b', id)"
    text_expr = f"concat({rare_words_expr}, ' everywhere', if(id >= 2900, repeat(' lastly', 30), '')) AS text"
    docs = spark.range(3000, numPartitions=2 * FAN_IN + 1).selectExpr(text_expr)
    tokenizer = SharedTokenizer(
        spark, vocabularies.resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    table = build_token_length_table(docs, tokenizer, entries=5)
    frequent_pre_tokens = [" everywhere", " lastly"]
    expected = [len(ids) for ids in tokenizer.vocabulary().encode(frequent_pre_tokens)]
    assert (
        table.get(Spans.of(arrow_texts(frequent_pre_tokens)).hashes()).tolist()
        == expected
    )
    assert (table.keys != 0).sum() <= 5


def test_encoding_matches_sentencepiece_and_round_trips(spark):
    path = vocabularies.resolve_tokenizer_path(PIECE_MODEL)
    docs = documents(spark, edge_case_rows())
    decoded_df = decode_pieces(
        encode_pieces(with_conflicting_columns(docs), path), path
    )
    model = SentencePieceProcessor(model_file=path)
    expected = [
        (doc_id, model.encode(text or ""), text or "")
        for doc_id, text in edge_case_rows()
    ]
    assert collect_rows(decoded_df, "doc_id", "ids", "decoded") == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_round_trip_fails_only_for_text_with_word_boundary_marker(spark):
    docs = with_conflicting_columns(documents(spark, [*edge_case_rows(), (20, "a▁b")]))
    verified_df = encode_and_verify(
        docs, vocabularies.resolve_tokenizer_path(PIECE_MODEL)
    )
    assert [
        row for row in collect_rows(verified_df, "doc_id", "round_trip") if not row[1]
    ] == [(20, False)]
    assert get_physical_plan(verified_df).count("by_chunk(") == 1


def test_decodes_arbitrary_token_id_lists(spark):
    path = vocabularies.resolve_tokenizer_path(PIECE_MODEL)
    model = SentencePieceProcessor(model_file=path)
    word_id = model.piece_to_id("▁a")
    lead_byte_id = model.piece_to_id("<0xC5>")
    id_lists = [
        None,
        [],
        [1, 2],
        [1, word_id, word_id, 2],
        [word_id, None, -1, 10**6],
        [lead_byte_id, word_id],
    ]
    ids_df = spark.createDataFrame(enumerate(id_lists), "number int, ids array<int>")
    decoded = [
        text
        for _, text in collect_rows(decode_pieces(ids_df, path), "number", "decoded")
    ]
    assert decoded == ["", "", "", "a a", "a" + " ⁇ " * 3, "\ufffd a"]
