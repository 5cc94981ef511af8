import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barcast.llm.automaton import Smoothing
from barcast.llm.language_model import score_documents
from barcast.llm.queries import language_model_scores
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, split_on_whitespace

END_TOKEN = None


class ReferenceInterpolatedModel:
    """Recursive reference implementation of the interpolated n-gram model, with no automaton."""

    def __init__(self, texts, order, smoothing=Smoothing()):
        self.order = order
        self.smoothing = smoothing
        self.counts = Counter()
        for text in texts:
            for ngram in self.grams(text):
                self.counts.update(ngram[start:] for start in range(len(ngram)))
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[(word,)] for word in self.words)

    def grams(self, text):
        tokens = (END_TOKEN, *split_on_whitespace(text), END_TOKEN)
        return [
            tokens[max(0, i + 1 - self.order) : i + 1] for i in range(1, len(tokens))
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.1) / (
                self.tokens + 0.1 * (len(self.words) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        prior = self.smoothing.strength * context_count**self.smoothing.growth
        return (
            (self.counts[ngram] + prior * backoff_prob) / (context_count + prior)
            if context_count
            else backoff_prob
        )


def test_smoothed_probabilities_sum_to_one_in_every_context():
    model = ReferenceInterpolatedModel(["a b a c", "a b b", "c"], 3)
    for context in [
        (),
        (END_TOKEN,),
        ("a",),
        ("a", "b"),
        (END_TOKEN, "a"),
        ("c", "c"),
        ("new", "a"),
    ]:
        total = sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize("order", [2, 4])
def test_automaton_scores_match_reference_model(spark, order):
    rng = random.Random(order)
    lengths = [rng.randrange(30) for _ in range(40)] + [20_000, 9_000]
    rows = [(n, " ".join(rng.choices("aaabbcDef", k=k))) for n, k in enumerate(lengths)]
    rows += [*EDGE_CASE_ROWS, (44, "never seen a b never")]
    model = ReferenceInterpolatedModel(
        [text for n, text in rows if n is not None and n % 4], order
    )

    def compute_expected(doc_id, text):
        ngrams = model.grams(text)
        n_known = sum(ngram[-1:] in model.counts for ngram in ngrams)
        scores = [
            sum(math.log10(model.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        ]
        return (str(doc_id), len(ngrams), n_known, *scores, model.tokens)

    scored = score_documents(
        create_documents_df(spark, rows), F.col("doc_id") % 4 != 0, order
    ).collect()
    actual = [(str(r.doc_id), *r[2:6], r.train_tokens) for r in scored]
    assert sorted(actual) == [
        pytest.approx(row) for row in sorted(compute_expected(*row) for row in rows)
    ]


def test_handles_empty_training_set_and_empty_input(spark):
    [row] = score_documents(
        create_documents_df(spark, [(1, "a b")]), F.lit(False)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.score) == (3, 0, 0, 0)
    assert score_documents(create_documents_df(spark, []), F.lit(True)).collect() == []


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).filter("held_out")
    [(model_score, unigram_score)] = held_out.agg(
        F.sum("score"), F.sum("base_score")
    ).collect()
    assert unigram_score < model_score < 0
