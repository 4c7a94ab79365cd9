"""Tests for source mixing, validated against iteratively redistributed targets. All texts are synthetic."""

import random
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tests.llm.support import uses_python_udf, table
from tests.support import data_folder
from txnrisk.llm import jobs
from txnrisk.llm.mixing import Mixture

SCHEMA = "doc_id bigint, source string, text string"


def expected_source_targets(sizes, weights):
    capped = set()
    while True:
        remaining = sum(sizes.values()) - 3 * sum(sizes[source] for source in capped)
        scale = remaining / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: 3 * size if source in capped else scale * weights[source]
            for source, size in sizes.items()
        }
        if not (
            over_cap := {
                source for source, size in sizes.items() if targets[source] > 3 * size
            }
        ):
            return targets
        capped |= over_cap


def test_each_source_reaches_target_word_count(spark):
    docs = pd.read_parquet(f"{data_folder('sf0.01')}/documents.parquet").set_index(
        "doc_id"
    )
    result = jobs.source_mix(spark, data_folder("sf0.01"))
    rows = result.toPandas().set_index("doc_id").loc[docs.index]
    assert (
        rows["size"] == docs.text.map(lambda text: len(text.encode().split()))
    ).all() and not uses_python_udf(result)
    sizes = rows.groupby("source")["size"].sum().to_dict()
    targets = expected_source_targets(
        sizes, dict(zip(sorted(sizes), [5, 2, 1] * len(sizes)))
    )
    assert list(rows.target) == pytest.approx(list(docs.source.map(targets)))
    assert (rows.source_size == docs.source.map(sizes)).all() and (
        rows.taken <= 3 * rows["size"]
    ).all()
    assert rows.groupby("source").taken.sum().to_dict() == pytest.approx(
        targets, abs=0.501
    )


def test_blocks_are_fixed_size_evenly_interleaved_and_deterministic(spark, as_if_large):
    rng = random.Random(0)
    weights = {"hot": 1, "middle": 2, "small": 4, "tiny": 9}
    sources = ["hot"] * 400 + ["middle"] * 150 + ["small"] * 60 + ["tiny"] * 5
    rows = [
        (doc_id, source, "word " * rng.randint(1, 90))
        for doc_id, source in enumerate(sources)
    ]
    pieces, rerun = (
        Mixture.plan(
            table(spark, data, SCHEMA).repartition(num_partitions),
            weights,
            block_words=20,
        ).pieces.toPandas()
        for data, num_partitions in ((rows, 2), (rows[::-1], 5))
    )
    columns = pieces.columns.drop("row_no")
    assert sorted(pieces[columns].itertuples(index=False)) == sorted(
        rerun[columns].itertuples(index=False)
    )

    slots = pieces.groupby(["slot", "source"], as_index=False).words.sum()
    assert list(slots.slot) == list(range(len(slots))) and (
        slots.words != 20
    ).sum() <= len(weights)
    sizes = {
        name: sum(len(text.split()) for _, source, text in rows if source == name)
        for name in weights
    }
    assert slots.groupby("source").words.sum().to_dict() == pytest.approx(
        expected_source_targets(sizes, weights), abs=0.501
    )
    source_one_hot = pd.get_dummies(slots.source)
    assert (source_one_hot - source_one_hot.mean()).cumsum().abs().max().max() < 5
    for _, doc_pieces in pieces.sort_values("slot").groupby(["doc_id", "epoch"]):
        assert list(doc_pieces.first_word) == [0, *doc_pieces.words.cumsum()[:-1]]


def test_concatenated_block_texts_reconstruct_documents(spark):
    rows = [(i, "a", f" d{i}" + " é\xa0😀\t\r\nword" * i) for i in range(20)]
    rows += [
        (None, None, "".join(f"w{i} " for i in range(400))),
        (20, "a", None),
        (21, None, " "),
    ]
    docs = table(spark, [(*row, 1, 2) for row in rows], f"{SCHEMA}, cuts int, slot int")
    result = Mixture.plan(docs, [1], volume=2, block_words=16).block_texts(docs)
    blocks = sorted(result.collect())
    reconstructed = defaultdict(str)
    assert [block.slot for block in blocks] == list(range(100)) and not uses_python_udf(
        result
    )
    for block in blocks:
        assert sum(len(text.encode().split()) for text in block.texts) == 16
        for doc_id, text in zip(block.doc_ids, block.texts, strict=True):
            reconstructed[doc_id, block.source] += text
    assert reconstructed == {
        (doc_id, source): text.lstrip(" ") * 2 for doc_id, source, text in rows[:-2]
    }


def test_edge_cases(spark):
    rows = [
        *[(1, "a", "x\x0by\xa0z")] * 2,
        (None, "B", None),
        (2, "B", " "),
        (None, None, "w " * 100_000),
    ]
    docs = table(
        spark,
        [(*row, 7, 8, 9) for row in rows],
        f"{SCHEMA}, size int, key int, row int",
    )
    mixture = Mixture.plan(docs, [5, 2, 1])
    assert Counter(map(tuple, mixture.report().collect())) == {
        (1, 2, 4, 12.0, 6, "a"): 2,
        (None, 0, 0, 0.0, 0, "B"): 1,
        (2, 0, 0, 0.0, 0, "B"): 1,
        (None, 100_000, 100_000, 99_992.0, 99_992, None): 1,
    }
    assert mixture.block_texts(docs).where("source = 'a'").select(
        "texts"
    ).collect() == [(["x\x0by\xa0z"] * 6,)]
    mixed_df = mixture.whole_documents(docs)
    assert mixed_df.columns == docs.columns
    assert Counter(map(tuple, mixed_df.drop("text").collect())) == {
        (1, "a", 7, 8, 9): 6,
        (None, None, 7, 8, 9): 1,
    }


@pytest.mark.parametrize("rows", [[], [(1, "a", "")]])
def test_empty_corpus_produces_no_blocks(spark, rows):
    docs = table(spark, rows, SCHEMA)
    mixture = Mixture.plan(docs, [1])
    assert [row.taken for row in mixture.report().collect()] == [0] * len(rows)
    assert mixture.block_texts(docs).collect() == []


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        Mixture.plan(table(spark, [], SCHEMA), {"a": -1})
