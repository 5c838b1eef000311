"""Tests that pipeline stages apply in sequence and that every job handles empty and corrupt input."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from reelfit.llm import jobs
from reelfit.llm.__main__ import main
from reelfit.sources.scratch import materialize
from reelfit.sources.store import StoredTable
from reelfit.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    pack_token_ids,
    generate_text,
    read_rows,
    token_ids,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.concurrent
def test_each_stage_removes_only_expected_documents(spark, medium_dir):
    docs = jobs.read_corpus_table(spark, medium_dir)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs = docs
        docs = materialize(stage(spark, docs, medium_dir), name)
        assert docs.dtypes == input_docs.dtypes
        stage_outputs.append(dict(docs.select("doc_id", "text").collect()))
    quality_filtered, lang_filtered, deduplicated, decontaminated = stage_outputs

    labels = read_rows(medium_dir, "labels", "doc_id", "quality")
    confusion = Counter((label, doc_id in quality_filtered) for doc_id, label in labels)
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )
    assert lang_filtered == quality_filtered
    assert (
        0.95 * len(set(quality_filtered.values()))
        < len(set(deduplicated.values()))
        == len(deduplicated)
        < len(quality_filtered)
    )
    benchmark_items = [
        item.lower() for (item,) in read_rows(medium_dir, "benchmark", "text")
    ]
    assert decontaminated == {
        doc_id: text
        for doc_id, text in deduplicated.items()
        if not any(item in text.lower() for item in benchmark_items)
    }
    assert len(decontaminated) < len(deduplicated)

    packed = dict.fromkeys(decontaminated, b"")
    for segment in sorted(corpus_pipeline.run(spark, medium_dir).collect()):
        packed[segment.doc_id] += segment.ids
    assert packed == {
        doc_id: pack_token_ids(token_ids(text, 0))
        for doc_id, text in decontaminated.items()
    }


@pytest.mark.parametrize(
    ("name", "removed"),
    [
        ("quality_classifier", [1, 2, 3, None]),
        ("language_id", [1, 2, 3, 7, None]),
        ("simhash_near_dedup", [2, 3, None, 13, 13, 13, 2**63 - 1]),
        ("benchmark_decontamination", [13, None]),
    ],
)
@pytest.mark.concurrent
def test_filter_stage_handles_edge_case_documents(
    shuffling_spark, tmp_path, name, removed
):
    data_dir = write_corpus(
        tmp_path,
        EDGE_CASE_DOCUMENTS,
        benchmark=[
            (1, generate_text(14, 60)),
            (None, generate_text(15, 60)),
            (2, None),
        ],
    )
    docs = jobs.read_corpus_table(shuffling_spark, data_dir)
    filtered_docs = STAGES[name](shuffling_spark, docs, data_dir)
    before = Counter(docs.collect())
    after = Counter(filtered_docs.collect())
    assert filtered_docs.dtypes == docs.dtypes and after <= before
    assert Counter(row.doc_id for row in (before - after).elements()) == Counter(
        removed
    )


@pytest.mark.concurrent
def test_language_filter_without_labels_keeps_texts_containing_letters(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [(1, "words"), (2, "123"), (3, None)])
    docs = jobs.read_corpus_table(spark, data_dir).withColumn(
        "lang", lit(None).cast("string")
    )
    assert [
        row.doc_id for row in STAGES["language_id"](spark, docs, data_dir).collect()
    ] == [1]


@pytest.mark.parametrize("n_near_copies", [0, 1000])
@pytest.mark.concurrent
def test_language_filter_drops_only_unknown_languages(spark, tmp_path, n_near_copies):
    # Both languages are synthetic. The second has no ``lang`` labels, so no model is trained for it.
    known_rows = [
        (seed, generate_text(seed, 1 + seed), "aa" if seed % 10 else None)
        for seed in range(200)
    ]
    known_rows += [
        (1000 + i, f"{generate_text(1, 40)} {i}", "aa") for i in range(n_near_copies)
    ]
    unknown_rows = [
        (seed, generate_text(seed, 40, "zü kro жa wy pf xé"), None)
        for seed in range(200, 220)
    ]
    docs = create_local_df(
        spark, known_rows + unknown_rows, "doc_id bigint, text string, lang string"
    )
    assert (
        sorted(STAGES["language_id"](spark, docs, str(tmp_path)).collect())
        == known_rows
    )


@pytest.mark.concurrent
def test_single_document_language_does_not_admit_unknown_languages(spark, medium_dir):
    # The single "xx" document and the Cyrillic documents are synthetic.
    extra_rows = [(10**6, "Just one line in a language of its own.", "xx")]
    extra_rows += [
        (10**6 + seed, generate_text(seed, 60, "жа ко ри ны по ст ва"), None)
        for seed in range(1, 21)
    ]
    docs = jobs.read_corpus_table(spark, medium_dir).select("doc_id", "text", "lang")
    mixed_docs = docs.union(
        create_local_df(spark, extra_rows, "doc_id bigint, text string, lang string")
    )
    assert "xx" in jobs.train_language_models(mixed_docs).trees
    actual, baseline = (
        STAGES["language_id"](spark, df, medium_dir).collect()
        for df in (mixed_docs, docs)
    )
    assert (
        sorted(actual) == sorted(baseline + extra_rows[:1])
        and len(baseline) > 0.99 * docs.count()
    )


@pytest.mark.parametrize("job", [*jobs.DOCUMENT_JOBS, corpus_pipeline.run])
@pytest.mark.concurrent
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize("job", jobs.DOCUMENT_JOBS)
@pytest.mark.concurrent
def test_job_handles_invalid_utf8_and_file_of_null_texts(spark, tmp_path, job):
    (tmp_path / "plain").mkdir()
    plain_dir = write_corpus(
        tmp_path / "plain", [(1, None), (4, None)], benchmark=[(1, "an item")]
    )
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{plain_dir}/{name}.parquet")
    docs = jobs.read_corpus_table(spark, plain_dir)
    # Simulate corrupt text: a word followed by invalid UTF-8 bytes.
    corrupt_docs = docs.withColumn("text", expr("string(X'776F726420FFC3')"))
    docs.union(corrupt_docs).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(row.doc_id for row in job(spark, str(tmp_path)).collect()) == [
        1,
        1,
        4,
        4,
    ]


def test_cli_writes_output_table(spark, tmp_path, capsys):
    main(
        [
            "languages",
            write_corpus(tmp_path, [(1, "some words")]),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert "lang_pred" in capsys.readouterr().out
    assert StoredTable(spark, str(tmp_path / "out/languages")).read().count() == 1
