"""Test the named corpus queries and the pipeline on sample and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm import queries
from riskloom.llm.personal_data import PII_DETECTORS, find_identifiers
from riskloom.llm.vocabularies import resolve_tokenizer_path
from riskloom.plain_sql import plain_sql
from tests.brute_force import area_under_roc
from tests.comparing import assert_same_rows

SCORES_SCHEMA = "doc_id int64, held_out bool, score double, predicted int32"
CHUNK_SCHEMA = "doc_id int64, start int64, length int64"
PLACEMENT_SCHEMA = "doc_tokens int64, sequence_id int64, offset int64"
EXPECTED_SCHEMAS = {
    corpus_pipeline.run: f"{CHUNK_SCHEMA}, {PLACEMENT_SCHEMA}, ids binary",
    queries.near_duplicates: "doc_id int64, n_shingles int64, component_id int64",
    queries.deduplicated_lines: "doc_id int64, n_lines int64, n_dropped int64, kept_sha256 string",
    queries.personal_data_spans: "doc_id int64, n_email int64, n_ip int64, n_card int64, "
    "n_phone int64, base_sha256 string, spans string",
    queries.similar_embeddings: "query_id int64, rank int32, vec_id int64, score double",
    queries.quality_scores: SCORES_SCHEMA,
    queries.toxicity_scores: SCORES_SCHEMA,
    queries.quality_verdicts: "doc_id int64, n_words int64, word_chars int64, n_symbols int64, "
    "n_dup_lines int64, n_repeat_words int64, base_failed bool, kept bool, probability double",
    queries.sentence_piece_ids: "doc_id int64, ids list<element: int32>, n_tokens int64, "
    "round_trip bool",
    queries.token_counts: "doc_id int64, n_bytes int64, n_tokens int64, over_limit bool",
    queries.packed_pieces: f"{CHUNK_SCHEMA}, ids_crc32 int64, {PLACEMENT_SCHEMA}",
}


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, sample_tables) -> str:
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for table in ("documents", "labels", "embeddings"):
        schema = pq.read_schema(f"{sample_tables}/{table}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{table}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def result_of(spark, sample_tables, empty_corpus):
    """Yield a query result getter. Queries run concurrently, as one small job leaves most cores idle."""

    def run_query(query, data_dir: str) -> pa.Table:
        return query(spark.newSession(), data_dir).toArrow()

    cases = [
        (query, data_dir)
        for query in EXPECTED_SCHEMAS
        for data_dir in (sample_tables, empty_corpus)
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {case: pool.submit(run_query, *case) for case in cases}
        yield lambda query, data_dir=sample_tables: futures[query, data_dir].result()


@pytest.fixture(scope="module")
def texts(sample_tables) -> pd.Series:
    return (
        pd.read_parquet(f"{sample_tables}/documents.parquet").set_index("doc_id").text
    )


def index_by_doc_id(result: pa.Table, doc_ids: pd.Index) -> pd.DataFrame:
    return result.to_pandas().set_index("doc_id").loc[doc_ids]


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_same_schema(result_of, empty_corpus, query):
    for result in (result_of(query), result_of(query, empty_corpus)):
        assert (
            ", ".join(f"{field.name} {field.type}" for field in result.schema)
            == EXPECTED_SCHEMAS[query]
        )
    assert len(result) == 0


@pytest.mark.parametrize("query", [queries.deduplicated_lines, queries.near_duplicates])
def test_deduplication_matches_reference_sql(result_of, sample_tables, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_tables}/documents.parquet'"
        )
        assert_same_rows(
            result_of(query), connection.sql(plain_sql(query)).to_arrow_table()
        )


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "least_area"),
    [
        (queries.quality_scores, "quality", 0, 5, 0.98),
        (queries.toxicity_scores, "toxic", 2, 4, 0.8),
    ],
)
def test_models_meet_held_out_auc_and_accuracy_targets(
    result_of, sample_tables, query, label, fold, folds, least_area
):
    labels = pd.read_parquet(f"{sample_tables}/labels.parquet").set_index("doc_id")[
        label
    ]
    scored_df = index_by_doc_id(result_of(query), labels.index)
    assert scored_df.held_out.tolist() == [
        crc32(b"%d" % doc_id) % folds == fold for doc_id in labels.index
    ]
    assert (scored_df.predicted == (scored_df.score >= 0.3)).all()
    assert (
        area_under_roc(labels[scored_df.held_out], scored_df.score[scored_df.held_out])
        >= least_area
    )
    assert (scored_df.predicted == labels)[scored_df.held_out].mean() >= 0.93


def test_quality_verdicts_match_labels(result_of, sample_tables):
    labels = (
        pd.read_parquet(f"{sample_tables}/labels.parquet").set_index("doc_id").quality
    )
    verdicts = index_by_doc_id(result_of(queries.quality_verdicts), labels.index)
    assert (verdicts.kept == labels)[~verdicts.base_failed].mean() >= 0.98


def test_pii_spans_cover_all_identifiers_and_are_empty_for_clean_text(result_of, texts):
    result_df = index_by_doc_id(result_of(queries.personal_data_spans), texts.index)
    for text, (_, row) in zip(texts, result_df.iterrows()):
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end, _ in find_identifiers(text)
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PII_DETECTORS] == [
            row.spans.count(kind) for kind in PII_DETECTORS
        ]
        assert set(spans) <= set(row.spans.split(",")) and bool(spans) == bool(
            row.spans
        )
    assert result_df.spans.str.contains("generalized").any()


def test_token_ids_and_counts_match_reference_tokenizers(result_of, texts):
    pieces = index_by_doc_id(result_of(queries.sentence_piece_ids), texts.index)
    model = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    assert [ids.tolist() for ids in pieces.ids] == model.encode(texts.tolist())
    assert pieces.round_trip.all()

    counts = index_by_doc_id(result_of(queries.token_counts), texts.index)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    expected_counts = [
        len(encoding) for encoding in tokenizer.encode_batch_fast(texts.tolist())
    ]
    assert counts.values.tolist() == [
        [len(text.encode()), n, n > 512] for text, n in zip(texts, expected_counts)
    ]


def test_packed_pieces_have_valid_checksums_and_fill_sequences(result_of, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    encodings = tokenizer.encode_batch_fast(texts.tolist())
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts.index, encodings)
    }
    pieces = result_of(queries.packed_pieces).to_pandas()
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert pieces.length.sum() == sum(map(len, token_ids.values()))
    assert 0.99 * 4096 < pieces.groupby("sequence_id").length.sum().mean() <= 4096


def test_nearest_neighbors_meet_recall_target(result_of, sample_tables):
    vectors = (
        pd.read_parquet(f"{sample_tables}/embeddings.parquet")
        .set_index("vec_id")
        .embedding
    )
    matrix = np.stack(vectors).astype(float)
    result = result_of(queries.similar_embeddings)
    exact_pairs = set()
    for query_id in vectors.index[vectors.index % 20 == 0]:
        scores = pd.Series(matrix @ vectors[query_id], vectors.index).drop(query_id)
        exact_pairs |= {
            (query_id, neighbor_id) for neighbor_id in scores.nlargest(20).index
        }
    actual_pairs = set(
        zip(result["query_id"].to_pylist(), result["vec_id"].to_pylist())
    )
    assert len(actual_pairs) == len(exact_pairs) and len(
        actual_pairs & exact_pairs
    ) >= 0.9 * len(exact_pairs)
