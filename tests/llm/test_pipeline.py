"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from postpulse.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from postpulse.sources.folders import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, records, read_table_rows

BENCHMARK_ITEM = generate_text(999, 30)


def write_corpus(folder, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    labels = [(doc_id, 1, 0) for doc_id in range(20)] + [
        (20, 0, 0),
        (21, None, None),
        (None, 1, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        labels=labels,
        benchmark=[(1, BENCHMARK_ITEM)],
    )


def test_each_stage_removes_expected_documents(spark, data_dir, byte_ids):
    clean_texts = [generate_text(seed, 200) for seed in range(20)]
    boilerplate = generate_text(500, 12)
    texts = [f"{text}\n{boilerplate}" for text in clean_texts[:8]] + clean_texts[8:]
    texts += [generate_text(100, 200).replace(" ", " | "), "too short", boilerplate]
    texts += [
        clean_texts[1],
        replace_random_words(clean_texts[10], 1, 2),
        f"{generate_text(101, 80)} {BENCHMARK_ITEM} {generate_text(102, 80)}",
    ]
    docs_df = documents(spark, texts, sources=[f"site{i}" for i in range(len(texts))])

    removed_ids = []
    for name, stage in corpus_pipeline.STAGES:
        input_by_id, docs_df = index_by_id(docs_df), materialize(
            stage(spark, docs_df, data_dir), name
        )
        removed_ids.append(sorted(input_by_id.keys() - index_by_id(docs_df).keys()))
    assert removed_ids == [[20, 21], [22], [23, 24], [25], []]
    assert all(row["n_chars"] == len(row["text"]) for row in input_by_id.values())
    expected = dict(enumerate(map(byte_ids, [texts[0], *clean_texts[1:]])))
    assert {
        doc_id: row["token_ids"] for doc_id, row in index_by_id(docs_df).items()
    } == expected


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, data_dir, name, stage
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        generate_text(2, 50),
        generate_text(2, 50),
        generate_text(3, 50),
    ]
    ids = [*range(len(texts) - 3), 40, 40, None]
    docs_df = documents(
        spark, texts, ids, sources=[None] * len(texts), langs=[None] * len(texts)
    )
    docs_df = with_conflicting_columns(
        docs_df, "kept", "score", "n_removed_lines", "matches", "token_ids"
    )
    result_df = stage(spark, docs_df, data_dir)
    assert (result_df.columns == DOCUMENT_COLUMNS) == (name != "bpe_encoding")
    assert {len(EDGE_CASE_TEXTS), 40, None} <= {
        row["doc_id"] for row in records(result_df)
    }


def test_pipeline_keeps_most_good_documents_and_few_bad_ones(spark, medium_dir):
    output_by_id = index_by_id(corpus_pipeline.run(spark, medium_dir))
    labels = read_table_rows(medium_dir, "labels")
    good_retained, bad_retained = (
        [row["doc_id"] in output_by_id for row in labels if row["quality"] == quality]
        for quality in (1, 0)
    )
    assert sum(good_retained) > 0.8 * len(good_retained) and sum(
        bad_retained
    ) < 0.05 * len(bad_retained)
    assert all(
        row["round_trip"] and row["n_tokens"] > 0 for row in output_by_id.values()
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert not records(corpus_pipeline.run(spark, write_corpus(tmp_path)))
