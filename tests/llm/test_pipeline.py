import random
from collections import Counter

import pytest

import corpus_pipeline
from ordermill.llm import token_store
from tests.builders import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)

BENCHMARK_PASSAGE = "which of these four answers to the question is the right one"


def write_tables(spark, data_dir, rows, labels, items) -> None:
    tables = {
        "documents": with_conflicting_columns(
            create_documents_df(spark, rows, "doc_id long, text string, source string")
        ),
        "labels": create_documents_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_documents_df(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))


def test_removes_documents_at_expected_stage_and_resumes_after_interruption(
    spark, tmp_path, monkeypatch
):
    rng, target = random.Random(1), tmp_path / "out"
    texts = {
        n: generate_random_text(rng, 60) + " grumph" * (n % 8 == 0)
        for n in range(100, 500)
    }
    long_text = generate_random_text(rng, 5000)
    injected_texts = {
        601: texts[101].upper(),
        602: long_text,
        603: f"{long_text} more",
        604: f"Q: {BENCHMARK_PASSAGE}?",
        605: "Grumph",
    }
    rows = [(n, text, "abb"[n % 3]) for n, text in (texts | injected_texts).items()] + [
        (*row, None) for row in EDGE_CASE_ROWS
    ]
    write_tables(
        spark,
        tmp_path,
        rows,
        [(n, int(n % 8 == 0)) for n in texts],
        [(1, BENCHMARK_PASSAGE)],
    )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline.mixing, "mix", interrupt)
        corpus_pipeline.run(spark, str(tmp_path), str(target))
    monkeypatch.setattr(corpus_pipeline.toxicity, "drop_toxic", interrupt)
    report = corpus_pipeline.run(spark, str(tmp_path), str(target))

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    assert sorted(path.name for path in target.iterdir()) == sorted(stage_names)
    paths = [
        tmp_path / "documents.parquet",
        *(target / name / "rows" for name in stage_names[:-1]),
    ]
    stage_dfs = [spark.read.parquet(str(path)) for path in paths]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    id_counts = [
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    ]
    removed_ids = [
        sorted((before - after).elements())
        for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert removed_ids == [[*range(104, 500, 8), 605], [2, 3, 7, 601, 603], [604]]
    assert {id_counts[4][n] for n in id_counts[3] if n and n >= 100} == {3}
    assert collect_multiset(report, "doc_id") == collect_multiset(
        stage_dfs[-1], "doc_id"
    )
    assert collect_multiset(
        token_store.read_documents(spark, str(target / "tokens" / "store")), "start"
    ) == collect_multiset(report, "start")


def test_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
