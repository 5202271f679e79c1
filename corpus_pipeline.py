"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA OUTPUT

``DATA`` contains ``documents.parquet`` and ``labels.parquet``. Each stage takes the session, the
previous stage's output and that directory. All stages but the last preserve the input columns and
may modify only ``text`` and its length ``n_chars``. Null text is treated as an empty string, and
empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.documents import read_table
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.line_dedup import dedup_lines
from riskloom.llm.packing import pack_documents
from riskloom.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, TOXICITY_HOLDOUT
from riskloom.llm.sanitization import sanitize
from riskloom.llm.toxicity import drop_toxic, train_toxicity
from riskloom.llm.training import in_fold
from riskloom.llm.vocabularies import resolve_tokenizer_path
from riskloom.session import build_session
from riskloom.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If there are no toxic labels, keep all documents."""
    labels = read_table(spark, sf_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))
    return drop_toxic(docs, train_toxicity(docs, labels))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines that also occur in a document with a lower id. Documents left empty are kept."""
    return _recompute_char_counts(dedup_lines(docs, with_counts=False))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal identifiers and terms that could reveal them. No rows are dropped."""
    return _recompute_char_counts(sanitize(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences, returning one row per document chunk."""
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if ("n_chars", "bigint") not in docs.dtypes:
        return docs
    length = F.when(F.col("n_chars").isNotNull(), F.length("text"))
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("pii", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, sanitize and pack a corpus."
    )
    parser.add_argument("data", metavar="DATA", help="the folder of input tables")
    parser.add_argument(
        "output", metavar="OUTPUT", help="a new Parquet folder for the pieces"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
