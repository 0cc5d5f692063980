import math
import random

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.standard import read_table
from ordermill.llm.toxicity import (
    Ftrl,
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.builders import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
SHARDED_TRAINING = TrainingConfig(shard_bytes=100_000)


@pytest.fixture(scope="module")
def labelled(spark):
    """Return synthetic documents and their toxicity labels.

    The toxic phrases are "grumph", "odd duck" and "you ... turnip". Clean documents contain the
    words of the multi-word phrases, alone or in reverse order.
    """
    rng = random.Random(1)

    def make_phrase(n: int) -> str:
        toxic_phrases = [
            "Grumph!",
            "odd duck",
            f"you {generate_random_text(rng, 1)} turnip",
        ]
        return (
            toxic_phrases[n % 12]
            if n % 12 < 3
            else rng.choice(["duck odd", "turnip you", "odd", "duck", "you", "turnip"])
        )

    rows = [
        (
            n,
            f"{generate_random_text(rng, 12)} {make_phrase(n)} {generate_random_text(rng, 12)}",
        )
        for n in range(2400)
    ]
    return create_documents_df(spark, rows), create_documents_df(
        spark, [(n, int(n % 12 < 3)) for n in range(2400)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled, SHARDED_TRAINING)


def test_ftrl_matches_published_update_rule():
    config = TrainingConfig(alpha=0.5, beta=1, l1=0.3, l2=0.1)
    rng = random.Random(2)
    learner = Ftrl(8, config)
    z = [0.0] * 8
    n = [0.0] * 8

    def compute_weight(i: int) -> float:
        return (
            0
            if abs(z[i]) <= 0.3
            else -(z[i] - math.copysign(0.3, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for _ in range(60):
        example, label = {
            i: rng.random() for i in rng.sample(range(8), 3)
        }, rng.randrange(2)
        learner.learn(np.array(list(example)), np.array(list(example.values())), label)
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x for i, x in example.items())))
            - label
        )
        for i, x in example.items():
            z[i] += error * x - (
                math.sqrt(n[i] + (error * x) ** 2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += (error * x) ** 2
    assert learner.weights(np.arange(8)) == pytest.approx(
        [compute_weight(i) for i in range(8)], abs=1e-5
    )
    assert learner.active().tolist() == [i for i in range(8) if compute_weight(i)]


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    rng = random.Random(3)
    phrase_labels = {
        "«GRUMPH»": 1,
        "odd duck": 1,
        "you unseen turnip": 1,
        "duck odd": 0,
        "turnip you": 0,
        "": 0,
    }
    rows = [
        (n, f"{generate_random_text(rng, 12)} {phrase} {generate_random_text(rng, 12)}")
        for n, phrase in enumerate(phrase_labels)
    ]
    scored_rows = sorted(
        score_toxicity(create_documents_df(spark, rows), model).collect()
    )
    assert [row.predicted for row in scored_rows] == list(phrase_labels.values())
    assert len(model.features) < 300


def test_model_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    spark, labelled, model
):
    docs_df, labels_df = labelled
    invalid_labels_df = create_documents_df(
        spark, [(None, 1), (5, None), (6, 2), (9999, 1)], LABELS_SCHEMA
    )
    retrained = train_toxicity(
        docs_df.union(docs_df).repartition(5),
        labels_df.union(labels_df).union(invalid_labels_df),
        SHARDED_TRAINING,
    )
    assert (retrained.features.tolist(), retrained.weights.tolist()) == (
        model.features.tolist(),
        model.weights.tolist(),
    )


def test_edge_case_rows_are_scored_and_kept(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_ROWS, (None, "grumph")])
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert len(scores) == len(EDGE_CASE_ROWS) + 1
    assert 0 <= min(scores) <= max(scores) <= 1
    assert collect_multiset(drop_toxic(docs_df, model)) == collect_multiset(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    )
    assert drop_toxic(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "labels", [[], [(4, 0)], [(1, 0), (2, 0), (4, 1), (6, 0), (7, 0)]]
)
def test_model_trained_on_few_or_no_labels_drops_nothing(spark, labels):
    model = train_toxicity(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)),
        create_documents_df(spark, labels, LABELS_SCHEMA),
    )
    assert drop_toxic(create_documents_df(spark, [(1, "any text")]), model).count() == 1


def test_recall_and_false_positive_rate_on_held_out_sample(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    confusion_matrix = collect_multiset(
        scored_df.join(read_table(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion_matrix[1, 1] > 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_small_training_set_detects_most_toxic_documents(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.1"), table)
        for table in ("documents", "labels")
    )
    subset_model = train_toxicity(docs_df, labels_df.filter("doc_id % 10 = 0"))
    held_out_df = score_toxicity(docs_df, subset_model).join(
        labels_df.filter("doc_id % 10 != 0"), "doc_id"
    )
    confusion_matrix = collect_multiset(held_out_df, "toxic", "predicted")
    assert confusion_matrix[1, 1] > 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]


def test_detects_toxic_phrases_at_end_of_long_clean_text(spark, model):
    padding = generate_random_text(random.Random(4), 5000)
    rows = [
        (0, padding),
        (1, f"{padding} grumph, you old turnip, grumph, odd duck, grumph"),
    ]
    assert collect_multiset(
        score_toxicity(create_documents_df(spark, rows), model), "doc_id", "predicted"
    ) == {(0, 0): 1, (1, 1): 1}
