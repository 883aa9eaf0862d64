"""Language identification tests: the model learns from labels and predicts solely from the bytes of the full text."""

import numpy as np
import pyarrow as pa
import pytest

from marketbars.llm import queries
from marketbars.llm.byte_network import ByteNetwork, NetworkConfig
from marketbars.llm.documents import load_table
from marketbars.llm.language_id import train_language_model, identify_languages
from tests.llm.corpus import (
    write_documents,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, get_test_data_dir, to_sorted_tuples

SYLLABLES = {
    "north": "sch ung ber ä keit tz",
    "south": "ción ado ñ que ll os",
    "east": "汉 字 没 有 空 格",
}
FAST_DESIGN = NetworkConfig(steps=150)


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["north"] * 300 + ["south"] * 30 + ["east"] * 3
    return documents(
        spark,
        (
            (n, generate_text(n, 60, SYLLABLES[lang]), lang)
            for n, lang in enumerate(languages)
        ),
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_rows=45, design=FAST_DESIGN)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = [
        rng.normal(size=shape) for shape in [(2, 256, 3), (3, 256, 3), (6, 2), (2,)]
    ]
    network = ByteNetwork(parameters[:2], *parameters[2:])
    windows = rng.integers(0, 256, (5, 9), np.uint8)
    labels = np.array([0, 1, 1, 0, 1])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for parameter, gradient in zip(
        parameters, network.gradients(windows, labels), strict=True
    ):
        perturbation = 1e-4 * np.sign(gradient)
        baseline_loss = compute_loss()
        parameter += perturbation
        assert compute_loss() - baseline_loss == pytest.approx(
            (perturbation * gradient).sum(), rel=0.02
        )
        parameter -= perturbation


def test_model_learns_rare_languages_and_predicts_from_full_text(model):
    unseen_texts = [
        generate_text(999, 40, syllables) for syllables in SYLLABLES.values()
    ]
    mixed_text = f"{generate_text(1, 2_000, SYLLABLES['north'])} {generate_text(2, 6_000, SYLLABLES['south'])}"
    languages, scores = model.predict(pa.array([*unseen_texts, mixed_text]))
    assert languages.tolist() == [*SYLLABLES, "south"]
    assert scores[:3].min() > 0.95 and 0.6 < scores[3] < 0.85


def test_training_is_independent_of_partitioning(labelled, model):
    retrained_model = train_language_model(
        labelled.repartition(5), max_rows=45, design=FAST_DESIGN
    )
    assert (retrained_model.network.weights == model.network.weights).all()


def test_all_rows_are_scored_and_only_texts_without_letters_are_undetermined(
    spark, model
):
    rows = with_edge_case_rows(["12 345 !? €😀"])
    result_df = identify_languages(documents(spark, rows), model)
    assert_rows_equal(
        result_df.filter("score BETWEEN 0 AND 1").selectExpr(
            "doc_id", "lang_pred = 'und'", "score = 0"
        ),
        [
            (doc_id, *[not any(map(str.isalpha, text or ""))] * 2)
            for doc_id, text in rows
        ],
    )


def test_predicts_undetermined_without_labelled_text(spark, tmp_path):
    result_df = queries.language_predictions(
        spark, write_documents(tmp_path, [(1, "some text"), (2, None, "en")])
    )
    assert_rows_equal(result_df.drop("held_out"), [(1, "und", 0.0), (2, "und", 0.0)])


def test_held_out_accuracy_is_high_without_label_leakage(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.01")
    result = queries.language_predictions(spark, data_dir).toArrow()
    held_out_preds = {
        row["doc_id"]: row["lang_pred"] for row in result.to_pylist() if row["held_out"]
    }
    rows = load_table(spark, data_dir).collect()
    assert (
        np.mean(
            [
                held_out_preds[row.doc_id] == row.lang
                for row in rows
                if row.doc_id in held_out_preds
            ]
        )
        > 0.97
    )

    relabelled_rows = [
        (row.doc_id, row.text, "other" if row.doc_id in held_out_preds else row.lang)
        for row in rows
    ]
    assert_rows_equal(
        queries.language_predictions(spark, write_documents(tmp_path, relabelled_rows)),
        to_sorted_tuples(result),
    )
