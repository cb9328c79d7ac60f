"""Test each corpus pipeline stage's filtering and its handling of edge-case rows."""

from __future__ import annotations

import random

from pyspark.sql.functions import col

import corpus_pipeline
from daymart.llm import stages
from daymart.llm.tables import read_table
from daymart.session import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_clashing_columns,
    write_tables,
)

FOOTER = "all rights are reserved by the owners of this made-up site"


def document(doc_id: int | None, text: str | None) -> tuple:
    return (doc_id, text, "xx", f"source {(doc_id or 0) % 9}", text and len(text) or 0)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    rng = random.Random(13)
    item = generate_text(rng, 30)
    clean = {
        n: generate_text(rng, 200) + (f"\n{FOOTER}" if n < 10 else "")
        for n in range(100)
    }
    low_quality = {
        n: generate_text(rng, 80).replace(" ", " | ") for n in range(100, 130)
    }
    duplicates = {200: clean[50], 201: replace_random_words(rng, clean[51], 2)}
    texts = (
        clean
        | low_quality
        | duplicates
        | {300: f"{generate_text(rng, 3000)} {item} {generate_text(rng, 50)}"}
    )
    data_dir = write_tables(
        tmp_path,
        documents=[document(*row) for row in texts.items()],
        labels=[(n, int(n in clean), 0) for n in clean | low_quality],
        benchmark=[(1, item)],
    )

    docs, removed_ids = read_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir))
        assert result.dtypes == docs.dtypes
        removed_ids[name] = {
            n
            for (n,) in collect_sorted_rows(
                docs.join(result, "doc_id", "left_anti"), "doc_id"
            )
        }
        docs = result
    assert removed_ids == {
        "quality_classifier": set(low_quality),
        "line_dedup": set(),
        "near_dedup": set(duplicates),
        "decontamination": {300},
    }
    assert collect_sorted_rows(docs.filter(col("text").contains(FOOTER)), "doc_id") == [
        (9,)
    ]
    assert docs.filter("n_chars != length(text)").isEmpty()
    assert {
        n
        for (n,) in collect_sorted_rows(corpus_pipeline.run(spark, data_dir), "doc_id")
    } == set(clean)


def test_drops_contaminated_documents_after_line_dedup_removes_part_of_item(
    spark, tmp_path
):
    rng = random.Random(14)
    first_line = generate_text(rng, 15)
    middle_line = generate_text(rng, 35)
    last_line = generate_text(rng, 6)
    item = f"{first_line}\n{middle_line}\n{last_line}"
    texts = [
        *(
            f"{generate_text(rng, 60)} {item} {generate_text(rng, 60)}"
            for _ in range(5)
        ),
        generate_text(rng, 90),
    ]
    rows = [document(*row) for row in enumerate(texts)]
    data_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, item)])
    docs = read_table(spark, data_dir, "documents")
    deduped_docs = materialize(stages.drop_common_lines(spark, docs, data_dir))
    assert collect_sorted_rows(
        deduped_docs.filter(col("text").contains(middle_line)), "doc_id"
    ) == [(4,)]
    assert collect_sorted_rows(
        stages.drop_benchmark_leaks(spark, deduped_docs, data_dir), "doc_id"
    ) == [(5,)]


def test_each_stage_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    rows = [
        document(*row)
        for row in enumerate(
            [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 50_000)]
        )
    ]
    rows += [rows[5], (None,) * 5, (None, "no id", None, None, None)]
    data_dir = write_tables(
        tmp_path, documents=rows, labels=[(None,) * 3], benchmark=[(None, None)]
    )
    docs = with_clashing_columns(read_table(spark, data_dir, "documents"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        expected = docs.distinct() if name == "near_dedup" else docs
        result = stage(spark, docs, data_dir)
        assert result.columns == docs.columns
        assert collect_sorted_rows(result.drop("n_chars")) == collect_sorted_rows(
            expected.drop("n_chars")
        )
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert collect_sorted_rows(
        packed.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")
    assert collect_sorted_rows(packed.filter("bin_id is null"), "doc_id") == [
        (None,),
        (0,),
        (1,),
    ]


def test_empty_tables_return_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).collect() == []
