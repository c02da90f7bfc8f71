from zlib import crc32

import pytest

import corpus_pipeline
from tests.llm.support import (
    make_documents_df,
    generate_corrupted_text,
    generate_prose,
    collect_sorted_rows,
)
from vitalstrata.llm import queries
from vitalstrata.llm.__main__ import main
from vitalstrata.operators.frames import literal_table
from vitalstrata.sources.scratch import materialized


@pytest.fixture(scope="module")
def labelled_dir(spark, tmp_path_factory) -> str:
    """Write a corpus that labels prose as high quality and corrupted or empty text as low quality."""
    examples = (
        [(generate_prose(n, 40 + n), 1) for n in range(40)]
        + [(generate_corrupted_text(n, 40 + n), 0) for n in range(40)]
        + [("", 0)] * 20
    )
    rows = [(n, *example) for n, example in enumerate(examples)]
    output_dir = tmp_path_factory.mktemp("corpus")
    labelled_df = literal_table(spark, rows, "doc_id bigint, text string, quality int")
    labelled_df.drop("quality").write.parquet(f"{output_dir}/documents.parquet")
    labelled_df.drop("text").write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_packs_only_accepted_deduplicated_documents(spark, corpus_dir):
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    assert all(
        len(piece.ids) == 4 * piece.length and crc32(piece.ids) == piece.ids_crc32
        for piece in pieces
    )
    packed_ids = {piece.doc_id for piece in pieces}
    accepted_ids = {
        row.doc_id
        for row in queries.quality_scores(spark, corpus_dir).collect()
        if row.predicted
    }
    component_by_doc = dict(
        collect_sorted_rows(
            queries.simhash_dedup(spark, corpus_dir), "doc_id", "component_id"
        )
    )
    min_id_by_component = {
        component_by_doc[doc_id]: doc_id
        for doc_id in sorted(accepted_ids, reverse=True)
    }
    assert packed_ids == set(min_id_by_component.values()) and len(packed_ids) < len(
        accepted_ids
    ) < len(component_by_doc)


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_classifier", [3, 4, 5, 5, None]),
        ("exact_dedup", [1, 3, 4, 5, 6, None]),
        ("simhash_dedup", [1, 3, 5, 6, None]),
        ("sequence_packing", [1, 2, 3, 4, 5, 5, 6, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, labelled_dir, stage, kept
):
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    long_text = generate_prose(100, 60_000)
    short_text = generate_prose(101, 60)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text + " more"),
        (5, short_text),
        (5, short_text),
        (6, generate_corrupted_text(102, 60)),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, generate_prose(103, 60))])
    result_df = materialized(run_stage(spark, docs_df, labelled_dir))
    if stage == "sequence_packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")] == kept
    assert (
        materialized(
            run_stage(spark, make_documents_df(spark, []), labelled_dir)
        ).count()
        == 0
    )


def test_cli_writes_report(spark, labelled_dir, tmp_path):
    main(["exact_dedup", labelled_dir, str(tmp_path / "report")], spark)
    assert spark.read.parquet(str(tmp_path / "report")).filter("NOT kept").count() == 19
