"""End-to-end test of the corpus pipeline on a small corpus with injected synthetic documents."""

import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.support import data_folder
from txnrisk.llm.jobs import BPE_FILE
from txnrisk.llm.vocabularies import resolve_vocabulary_path

NO_LETTERS, EXACT_COPY, NEAR_COPY, QUOTATION = range(10**6, 10**6 + 4)


def test_each_stage_produces_expected_output(spark, tmp_path, monkeypatch):
    corpus = pd.read_parquet(f"{data_folder('sf0.001')}/documents.parquet")
    original = corpus.loc[corpus.text.map(lambda text: len(set(text.split()))).idxmax()]
    longest_line = max(original.text.split("\n"), key=len)
    unique_line = " ".join(reversed(longest_line.split()))
    injected = {
        NO_LETTERS: "12 + 34",
        EXACT_COPY: original.text,
        # With its line breaks removed, this copy shares no line with the original, so it passes line deduplication.
        NEAR_COPY: original.text.replace("\n", " "),
        QUOTATION: f"{longest_line}!\n{unique_line}",
    }
    rows = [
        {**original, "doc_id": doc_id, "text": text, "n_chars": len(text)}
        for doc_id, text in injected.items()
    ]
    pd.concat([corpus, pd.DataFrame(rows)], ignore_index=True).to_parquet(
        tmp_path / "documents.parquet"
    )

    outputs, real_stage = [], corpus_pipeline.stage
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda docs: outputs.append(real_stage(docs)) or outputs[-1],
    )
    corpus_pipeline.run(spark, str(tmp_path))
    lang_filtered, line_deduped, deduped, mixed, encoded = (
        df.toPandas() for df in outputs
    )

    assert all(
        list(docs) == list(corpus)
        for docs in (lang_filtered, line_deduped, deduped, mixed)
    )
    assert set(lang_filtered.doc_id) == {*corpus.doc_id, *injected} - {NO_LETTERS}
    assert (
        EXACT_COPY not in set(line_deduped.doc_id)
        and (line_deduped.n_chars == line_deduped.text.str.len()).all()
    )
    assert line_deduped.text[line_deduped.doc_id == QUOTATION].item() == unique_line
    assert NEAR_COPY in set(line_deduped.doc_id) - set(
        deduped.doc_id
    ) and original.doc_id in set(deduped.doc_id)
    assert len(deduped) > 0.8 * len(corpus)
    assert (
        set(mixed.text) < set(deduped.text)
        and 1 < mixed.doc_id.value_counts().max() <= 3
    )
    assert mixed.n_chars.sum() == pytest.approx(deduped.n_chars.sum(), rel=0.1)

    reference = Tokenizer.from_file(str(resolve_vocabulary_path(BPE_FILE)))
    expected = [
        (row.doc_id, reference.encode(row.text, add_special_tokens=False).ids)
        for row in mixed.itertuples()
    ]
    assert sorted(zip(encoded.doc_id, map(list, encoded.token_ids))) == sorted(expected)
