"""Named queries over a data directory's ``documents``, ``labels`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.documents import read_table, document_text
from riskloom.llm.jaccard_join import find_near_duplicate_groups
from riskloom.llm.line_dedup import dedup_lines
from riskloom.llm.neighbors import find_nearest_neighbors
from riskloom.llm.packing import pack_documents
from riskloom.llm.personal_data import PII_DETECTORS
from riskloom.llm.quality_classifier import train_quality_classifier
from riskloom.llm.quality_rules import (
    STATISTIC_COLUMNS,
    apply_quality_rules,
    train_calibrated_quality,
)
from riskloom.llm.sanitization import find_sensitive_spans
from riskloom.llm.sentence_pieces import encode_and_verify
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.toxicity import TOXICITY_THRESHOLD, train_toxicity
from riskloom.llm.training import in_fold
from riskloom.llm.vocabularies import resolve_tokenizer_path

# The holdout fold excluded from each model's training labels, as (fold index, number of folds).
QUALITY_HOLDOUT = (0, 5)
TOXICITY_HOLDOUT = (2, 4)
QUALITY_THRESHOLD = 0.3

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

NUM_NEIGHBORS = 20
QUERY_STRIDE = 20


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(*QUALITY_HOLDOUT)
    model = train_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _select_predictions(model.score(docs), is_holdout, QUALITY_THRESHOLD)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spans of PII and of terms that could disclose it."""

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return find_sensitive_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_DETECTORS
        ],
        F.sha2(format_spans(filter_spans(*PII_DETECTORS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a hash of its deduplicated text."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(document_text(), 256).alias("kept_sha256"),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_and_verify(docs, resolve_tokenizer_path(PIECE_MODEL)).select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), "round_trip"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds ``TOKEN_LIMIT``."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        F.octet_length(document_text()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold(*TOXICITY_HOLDOUT)
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    )
    return _select_predictions(model.score(docs), is_holdout, TOXICITY_THRESHOLD)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbors of each whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbors(
        vectors, vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBORS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality filter result."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    model = train_calibrated_quality(docs, labels.filter(~in_fold(*QUALITY_HOLDOUT)))
    scored_df = apply_quality_rules(docs, model)
    return scored_df.select(
        "doc_id", *STATISTIC_COLUMNS, "base_failed", "kept", "probability"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    ).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _select_predictions(
    scored_df: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_holdout.alias("held_out"), "score", predicted)
