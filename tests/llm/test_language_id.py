"""Test language identification: network gradients, held-out accuracy and undetermined predictions."""

from collections import Counter

import numpy as np
import pytest

from daicho.llm import queries
from daicho.llm.byte_cnn import train_network
from daicho.llm.language_id import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from tests.llm.support import (
    make_document_rows,
    collect_by_id,
    create_documents_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import bag

FAST_TRAINING = TrainingConfig(window=32, filters=8, steps=80)


def generate_greek_text(seed, num_words):
    return (
        generate_text(seed, num_words)
        .lower()
        .translate(str.maketrans("aeiouklmnrstv", "αειουκλμνρστβ"))
    )


LABELLED_ROWS = make_document_rows(
    [generate_text(seed, 30) for seed in range(20)], lang="la"
) + make_document_rows([generate_greek_text(seed, 30) for seed in range(20)], lang="gr")


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        {"text": "without a label"},
        {"text": "123", "lang": "digits"},
        {"lang": "nothing"},
    ]
    return train_language_model(
        with_conflicting_columns(
            create_documents_df(spark, LABELLED_ROWS + invalid_rows)
        ),
        FAST_TRAINING,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(6, size=(20, 12), dtype=np.uint8)
    labels = rng.integers(3, size=20)
    network = train_network(
        windows, labels, widths=(2, 3), filters=4, steps=3, batch=8, seed=0
    )

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(20), labels]).mean()

    for parameter, gradient in zip(
        network.parameters(), network.gradients(windows, labels), strict=True
    ):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        parameter[max_index] += 1e-4
        assert (compute_loss() - baseline_loss) / 1e-4 == pytest.approx(
            gradient[max_index], rel=0.05
        )
        parameter[max_index] -= 1e-4


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    predictions = collect_by_id(
        identify_languages(
            create_documents_df(
                spark,
                make_document_rows(
                    [f"{generate_greek_text(98, 20_000)} {generate_text(99, 200_000)}"]
                ),
            ),
            model,
        )
    )
    assert predictions[0]["lang_pred"] == "la"
    assert 0.7 < predictions[0]["score"] < 0.9


def test_texts_without_letters_are_undetermined(spark, model):
    rows = make_document_rows(
        [None, "", " 12 + 3 = 15 🙂", "καλομι σονο", "kalomi sono"]
    ) * 2 + [{"text": "kalomi sono"}]
    predictions_df = identify_languages(
        with_conflicting_columns(create_documents_df(spark, rows)), model
    )
    expected = [
        (0, "und", False),
        (1, "und", False),
        (2, "und", False),
        (3, "gr", True),
        (4, "la", True),
    ]
    assert bag(
        predictions_df.selectExpr("doc_id", "lang_pred", "score > 0")
    ) == Counter([*expected * 2, (None, "la", True)])


def test_model_depends_only_on_valid_rows(spark, model):
    retrained_model = train_language_model(
        create_documents_df(spark, LABELLED_ROWS[::-1], partitions=5), FAST_TRAINING
    )
    assert retrained_model.languages == model.languages == ["gr", "la"]
    assert all(
        map(
            np.array_equal,
            retrained_model.network.parameters(),
            model.network.parameters(),
        )
    )


def test_empty_training_set_yields_undetermined_predictions(spark, no_documents):
    model = train_language_model(create_documents_df(spark, []))
    assert bag(
        identify_languages(
            create_documents_df(spark, make_document_rows(["words"])), model
        )
    ) == {(0, "und", 0.0): 1}
    assert queries.language_id(spark, no_documents).count() == 0


def test_query_meets_accuracy_target_on_held_out_documents(spark, corpus):
    predictions = collect_by_id(queries.language_id(spark, corpus))
    labels = {row["doc_id"]: row["lang"] for row in read_rows(corpus)}
    is_correct = [
        row["lang_pred"] == labels[doc_id]
        for doc_id, row in predictions.items()
        if row["held_out"] and labels[doc_id]
    ]
    assert sum(is_correct) > 0.98 * len(is_correct) > 200
    assert predictions.keys() == labels.keys()
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
