"""Test the text classifiers on held-out data. All toxic and low-quality examples are synthetic."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import quality_rules
from riskloom.llm.features import SparseRows, build_hashed_features, sigmoid
from riskloom.llm.quality_classifier import (
    train_quality_classifier,
    extract_word_ngrams,
)
from riskloom.llm.quality_rules import apply_quality_rules, train_calibrated_quality
from riskloom.llm.toxicity import FactorizationLearner, drop_toxic, train_toxicity
from riskloom.llm.training import SampleLimits, in_fold, collect_labeled_sample
from tests.llm.corpora import (
    FRAGMENTS,
    arrow_texts,
    documents,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.tables import create_df, sort_rows, get_physical_plan, collect_rows

JUNK_TRANSFORMS = (
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[:8] for _ in range(6)),
)
TRAINERS = [train_quality_classifier, train_calibrated_quality, train_toxicity]


def generate_labeled_examples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = Random(seed)
    transforms = [rng.choice([" ".join] * 7 + [*JUNK_TRANSFORMS]) for _ in range(count)]
    return [
        (transform(random_words(rng, 50)), int(transform not in JUNK_TRANSFORMS))
        for transform in transforms
    ]


def train(spark, trainer, examples: list[tuple[str, int]], **options):
    docs = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    return trainer(
        docs, create_df(spark, "doc_id bigint, y int", labels), "y", **options
    )


def accuracy(model, examples: list[tuple[str, int]]) -> float:
    texts, labels = zip(*examples)
    return np.mean((model.probabilities(arrow_texts(texts)) >= 0.5) == labels)


@pytest.mark.parametrize("trainer", TRAINERS[:2])
def test_quality_model_detects_junk_with_sparse_weights(spark, tmp_path, trainer):
    model = train(spark, trainer, generate_labeled_examples(1, 400))
    assert accuracy(model, generate_labeled_examples(2, 300)) >= 0.98
    assert 0 < np.count_nonzero(model.weights) < 3000

    model.save(spark, str(tmp_path / "model"))
    loaded_model = type(model).load(spark, str(tmp_path / "model"))
    texts = arrow_texts(["a | b", ""])
    assert (
        loaded_model.probabilities(texts).tolist()
        == model.probabilities(texts).tolist()
    )


def test_detects_rare_insults_regardless_of_case_and_inflection(spark):
    def generate_examples(seed: int, insults: list[str]) -> list[tuple[str, int]]:
        rng = Random(seed)
        injected_words = [
            rng.choices(insults, k=2) if n % 8 == 0 else [] for n in range(500)
        ]
        return [
            (" ".join(random_words(rng, 80) + words), int(bool(words)))
            for words in injected_words
        ]

    model = train(
        spark,
        train_toxicity,
        generate_examples(1, ["blockhead", "Blockheads", "nitwit"]),
    )
    assert (
        accuracy(model, generate_examples(2, ["BLOCKHEAD", "nitwits", "nitwit"]))
        >= 0.98
    )


def test_factorization_learns_interactions_that_linear_model_cannot(spark):
    def generate_examples(seed: int) -> list[tuple[str, int]]:
        """Generate XOR-style examples whose label depends on a word pair, not either word alone."""
        rng, examples = Random(seed), []
        for _ in range(1500):
            subject = rng.randrange(2)
            remark = rng.randrange(2)
            words = [("newcomers", "bullies")[subject], ("vermin", "welcome")[remark]]
            examples.append(
                (" ".join(random_words(rng, 6) + words), int(subject == remark))
            )
        return examples

    linear_model = train(
        spark,
        train_toxicity,
        generate_examples(1),
        learner=FactorizationLearner(rank=0),
    )
    assert accuracy(linear_model, generate_examples(2)) < 0.76
    assert (
        accuracy(
            train(spark, train_toxicity, generate_examples(1)), generate_examples(2)
        )
        > 0.95
    )


@pytest.mark.parametrize(("trainer", "untaught"), [*zip(TRAINERS, (0.5, 0.5, 0.05))])
def test_scores_edge_cases_and_returns_prior_without_labels(spark, trainer, untaught):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()))
    label_rows = [
        (0, 1),
        (1, 0),
        (3, 1),
        (3, 1),
        (3, 0),
        (4, None),
        (5, 7),
        (7, 0),
        (None, 1),
        (99, 1),
    ]
    labels = create_df(spark, "doc_id bigint, y int", label_rows)
    scored_df = trainer(docs, labels, "y").score(docs)
    rows = collect_rows(scored_df, "doc_id", "score", "kept")
    assert "Exchange" not in get_physical_plan(scored_df)
    assert len(rows) == len(edge_case_rows())
    assert all(0 <= score <= 1 and extra == "mine" for _, score, extra in rows)
    assert rows[0][1] == rows[1][1]

    untrained_model = trainer(docs.limit(0), labels.limit(0), "y")
    assert untrained_model.probabilities(
        arrow_texts(["", "any words"])
    ) == pytest.approx(untaught)
    assert untrained_model.score(docs.limit(0)).count() == 0


def test_toxicity_threshold_is_inclusive(spark):
    docs = with_conflicting_columns(documents(spark, [(1, None), (1, None)]))
    model = train_toxicity(docs, docs.limit(0).withColumn("toxic", F.lit(1)))
    (score,) = model.probabilities(arrow_texts([""]))
    assert collect_rows(drop_toxic(docs, model)) == collect_rows(docs)
    assert drop_toxic(docs, model, float(score)).count() == 0


def test_sample_respects_limits_regardless_of_partitioning(spark):
    def extract_features(texts) -> SparseRows:
        return build_hashed_features(*extract_word_ngrams(texts))

    docs = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(100)])
    labels = docs.withColumn("y", F.col("doc_id") % 2)
    rows, targets = collect_labeled_sample(
        docs, labels, "y", extract_features, SampleLimits(documents=30)
    )
    capped_rows, _ = collect_labeled_sample(
        docs.repartition(5), labels, "y", extract_features, SampleLimits(30, 100)
    )
    assert len(targets) == 30
    assert 90 < len(capped_rows.slots) <= 100
    assert capped_rows.slots.tolist() == rows.slots[: len(capped_rows.slots)].tolist()


def test_folds_are_assigned_by_id_checksum(spark):
    ids = create_df(spark, "doc_id bigint", [(1,), (2,), (None,)])
    assert collect_rows(ids.select("doc_id", in_fold(3, 4))) == [
        (1, True),
        (2, False),
        (None, False),
    ]


def test_calibration_corrects_overconfident_margins():
    rng = np.random.default_rng(0)
    true_logits = rng.normal(0, 2, 5000)
    targets = (rng.random(5000) < sigmoid(true_logits)).astype(float)
    coefficients = quality_rules.fit_platt_scaling(4 * true_logits + 2, targets)
    assert coefficients == pytest.approx((0.25, -0.5), rel=0.15)


def text_statistics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = list(zip(*[words[shift:] for shift in range(5)]))
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_statistics_match_brute_force_and_failed_texts_are_rejected(spark):
    rng = Random(3)
    fragments = [*FRAGMENTS, "#", "<", "\nsame line\n", " a b c d e "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    boundary_text = f"a b c d e a b c d e {' '.join(map(str, range(40)))}"
    clean_words = random_words(rng, 40)
    rows = edge_case_rows() + list(
        enumerate(
            [
                *texts,
                boundary_text,
                " ".join(clean_words),
                JUNK_TRANSFORMS[0](clean_words),
            ],
            10,
        )
    )
    model = train(spark, train_calibrated_quality, generate_labeled_examples(1, 400))
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, rows)), model
    )

    actual = collect_rows(
        result_df, "doc_id", *quality_rules.STATISTIC_COLUMNS, "base_failed", "kept"
    )
    assert [row[:-1] for row in actual] == sort_rows(
        (doc_id, *text_statistics(text or "")) for doc_id, text in rows
    )
    assert not any(failed and kept for *_, failed, kept in actual)
    assert [row[-2] for row in actual[-4:-1]] == [False] * 3
    assert [row[-1] for row in actual[-3:-1]] == [True, False]
    assert get_physical_plan(result_df).count("by_chunk(") == 1
    assert apply_quality_rules(documents(spark, []), model).count() == 0


def test_distinguishes_unseen_insult_variants_from_benign_compounds(spark):
    """The insult is synthetic and shares a five-letter prefix with all the benign compounds."""
    rng = Random(3)
    base_words = ["blockhead", "blockade", "blockwork", "blockbuster"]

    def generate_text(doc_id: int) -> str:
        variants = [f"{base_words[doc_id % 4]}{doc_id}{suffix}" for suffix in "abc"]
        return " ".join([*random_words(rng, 40), *variants])

    docs = documents(spark, [(doc_id, generate_text(doc_id)) for doc_id in range(400)])
    labels = docs.filter("doc_id < 300").selectExpr(
        "doc_id", "int(doc_id % 4 = 0) AS toxic"
    )
    scored_df = train_toxicity(docs, labels).score(docs.filter("doc_id >= 300"))
    assert collect_rows(scored_df.filter("score >= 0.3"), "doc_id") == [
        (n,) for n in range(300, 400, 4)
    ]
