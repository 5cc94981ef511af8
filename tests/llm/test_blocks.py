from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barcast.llm import language_model, near_duplicates, passages
from barcast.llm.arrays import DistinctKeys, lengths_to_offsets
from barcast.llm.blocks import (
    FAN_IN,
    Blocks,
    MergeSpec,
    BlockAggregate,
    reduce_by_column,
)
from barcast.llm.staging import workspace
from barcast.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_documents_df,
    apply_random_edits,
    generate_words,
    split_on_whitespace,
)

# Skewed data: one hot key accounts for over half the words in every text.
ROWS = [(n, " ".join(["hot"] * 40 + generate_words(n % 7, 30))) for n in range(60)] + [
    (60, None)
]


@pytest.mark.parametrize(
    "fan_in", [FAN_IN, 8, 3], ids=["no teams", "teams", "teams of teams"]
)
def test_each_block_receives_global_totals_for_its_keys(spark, fan_in):
    totals = Counter(word for _, text in ROWS for word in split_on_whitespace(text))

    def aggregate_block(block):
        words = DistinctKeys(split_words(block["text"]).hashes)
        return BlockAggregate(words.keys, words.counts[:, None])

    def sum_per_document(block, global_counts):
        words = split_words(block["text"])
        sums = np.diff(
            lengths_to_offsets(global_counts[DistinctKeys(words.hashes).numbers])[
                words.offsets
            ]
        )
        return pa.table({"doc_id": block["doc_id"], "total": sums})

    with workspace(spark) as stage:
        blocks = Blocks(
            create_documents_df(spark, ROWS).select("doc_id", "text"),
            stage,
            900,
            fan_in,
        )
        aggregates = blocks.pool(
            aggregate_block, MergeSpec(reduce_by_column(np.add)), 64, 0.2
        )
        assert aggregates.select("block").distinct().count() > 15
        actual = dict(
            blocks.finish(
                sum_per_document, "doc_id long, total long", aggregates
            ).collect()
        )
    assert actual == {
        n: sum(totals[word] for word in split_on_whitespace(text)) for n, text in ROWS
    }


def test_fan_in_bounds_hot_key_entries_per_task(spark):
    n_blocks, fan_in = 400, 20

    def aggregate_block(block):
        return BlockAggregate(np.array([7], np.uint64), np.array([[1, 0]]))

    def merge_and_track_max_entries(rows, offsets):
        totals = reduce_by_column(np.add, np.maximum)(rows, offsets)
        totals[:, 1] = np.maximum(totals[:, 1], np.diff(offsets))
        return totals

    with workspace(spark) as stage:
        docs = create_documents_df(spark, [(n, "hot") for n in range(n_blocks)]).select(
            "doc_id", "text"
        )
        aggregates = Blocks(docs, stage, 1, fan_in).pool(
            aggregate_block, MergeSpec(merge_and_track_max_entries), 64, 0.2
        )
        [[(count, max_entries)]] = aggregates.select("sums").distinct().collect()
    assert count == n_blocks
    assert max_entries < 2 * fan_in


@pytest.mark.parametrize(
    "module, operator",
    [
        (passages, passages.repeated_passages),
        (near_duplicates, near_duplicates.near_duplicate_groups),
        (
            language_model,
            lambda docs: language_model.score_documents(docs, F.col("doc_id") > 5),
        ),
    ],
    ids=["passages", "near duplicates", "language model"],
)
def test_tree_aggregation_does_not_change_results(spark, monkeypatch, module, operator):
    rows = [
        (
            n,
            generate_words(n, n % 9)
            + apply_random_edits(generate_words(f"part {n % 4}", 90), n, n % 3),
        )
        for n in range(24)
    ]
    docs = create_documents_df(spark, [*rows, *rows[:2], *EDGE_CASE_ROWS])
    expected = to_multiset(operator(docs))
    monkeypatch.setattr(module, "Blocks", partial(Blocks, block_bytes=1000, fan_in=5))
    assert len(expected) > 15
    assert to_multiset(operator(docs)) == expected
