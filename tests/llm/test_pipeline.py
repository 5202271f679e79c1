"""Test the pipeline stages in order on injected test cases. All insults and addresses are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from riskloom.storage.scratch import materialize
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.tables import create_df, sort_rows, collect_rows

FOOTER = "All rights reserved by nobody"


@pytest.fixture
def corpus() -> dict[int, str]:
    rng = Random(1)
    texts = {doc_id: " ".join(random_words(rng, 60)) for doc_id in range(100, 400)}
    texts |= {
        doc_id: f"{texts[doc_id]} you nitwit, nitwit" for doc_id in range(100, 400, 10)
    }
    texts |= {doc_id: f"{texts[doc_id]}\n{FOOTER}" for doc_id in (101, 102)}
    return texts | {104: f"{texts[103]} indeed", 105: f"{texts[105]} ann@example.com"}


def test_each_stage_removes_only_its_target_content(spark, tmp_path, corpus):
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(100, 350)]
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = with_conflicting_columns(
        documents(spark, [*corpus.items(), *edge_case_rows()])
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    columns, outputs = docs.columns, []
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        for _, text, *extras, n_chars in docs.collect():
            assert set(extras) == {"mine"} and (n_chars or 0) == len(text or "")
        outputs.append(collect_rows(docs, "doc_id", "text"))

    expected = {doc_id: text for doc_id, text in corpus.items() if doc_id % 10}
    edge_cases = edge_case_rows()
    assert outputs[0] == sort_rows([*expected.items(), *edge_cases])
    expected[102] = expected[102].removesuffix(f"\n{FOOTER}")
    assert outputs[1] == sort_rows([*expected.items(), *edge_cases])
    del expected[104]
    edge_cases.remove((3, "one"))
    assert outputs[2] == sort_rows([*expected.items(), *edge_cases])
    expected[105] = expected[105].replace("ann@example.com", "[EMAIL]")
    assert outputs[3] == sort_rows([*expected.items(), *edge_cases])

    first_pieces_df = STAGES[-1][1](spark, docs, str(tmp_path)).filter("start = 0")
    assert collect_rows(first_pieces_df, "doc_id") == [
        (doc_id,) for doc_id, _ in outputs[3]
    ]
