import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barcast.llm import gru
from barcast.llm.language_id import LanguageIdentifier
from barcast.llm.queries import languages
from barcast.sources.scratch import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    get_physical_plan,
)

LABELLED_DDL = "lang string, text string"
# Two synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {"up": ["abc", "def"], "down": ["cba", "fed"]}


def generate_sentence(lang, seed, n_words=12):
    return " ".join(random.Random(seed).choices(SYLLABLES[lang], k=n_words))


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (lang, generate_sentence(lang, n, 3 + n))
        for lang in SYLLABLES
        for n in range(30)
    ]
    rows += [(None, "unlabelled"), ("empty", None), ("digits", "123")]
    return LanguageIdentifier.fit(create_local_df(spark, rows, LABELLED_DDL), steps=120)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.ByteGRU(*(w.astype(float) for w in gru.ByteGRU.random(3, 2, rng)))
    windows, _ = gru.to_windows(pa.array(["abcab" * 9, "cé"]))
    labels = np.array([0, 1])

    def compute_loss():
        true_label_probs = network.label_bytes(windows)[:, labels, [0, 1]]
        return -np.log(true_label_probs[windows.T != gru.PADDING]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        direction = rng.normal(size=weights.shape)
        loss_before = compute_loss()
        weights += 1e-7 * direction
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), abs=1e-5
        )


def test_network_predicts_label_per_byte(identifier):
    windows, _ = gru.to_windows(pa.array(["abc " * 16 + "cba " * 16]))
    labels = identifier.network.label_bytes(windows).argmax(axis=1)
    assert identifier.languages == ("down", "up")
    assert labels[:, 0].mean() > 0.9 and labels[:, 1].mean() < 0.1


def test_prediction_uses_full_text(spark, identifier):
    text = (
        f"{generate_sentence('up', 0, 20_000)} {generate_sentence('down', 1, 60_000)}"
    )
    [row] = identifier.predict(create_documents_df(spark, [(1, text)])).collect()
    assert (row.lang_pred, row.score) == ("down", pytest.approx(0.75, abs=0.05))


def test_texts_without_letters_are_undetermined_and_dropped(spark, identifier):
    docs = create_documents_df(
        spark,
        [*EDGE_CASE_ROWS, (1, "12 + 3 = 😀"), (2, "abc def abc"), (3, "fed cba fed")],
    )
    predictions = identifier.predict(docs).collect()
    assert len(predictions) == docs.count()
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (0 < row.score <= 1)
    filtered = identifier.keep(docs.filter("doc_id IN (1, 2, 3, 9001)"), ["up"])
    assert to_multiset(filtered) == to_multiset(docs.filter("doc_id = 2"))
    assert get_physical_plan(identifier.keep(docs)).count("ArrowEvalPython") == 1


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    untrained = LanguageIdentifier.fit(create_local_df(spark, [], LABELLED_DDL))
    docs = create_documents_df(spark, [(1, "abc"), (2, "123")])
    assert {
        (row.lang_pred, row.score) for row in untrained.predict(docs).collect()
    } == {("und", 0)}
    assert [row.doc_id for row in untrained.keep(docs).collect()] == [1]
    assert untrained.predict(create_documents_df(spark, [])).collect() == []


def test_held_out_accuracy(spark, sample_dir):
    ground_truth = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out = (
        languages(spark, sample_dir).filter("held_out").join(ground_truth, "doc_id")
    )
    assert (
        held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.97
    )
