"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, decontamination, mixing and tokenization.

    spark-submit corpus_pipeline.py DATA_DIR TARGET

Every stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
preserve the input schema. See ``ordermill.llm`` for how null, empty and duplicate rows are handled.
"""

import argparse
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import decontamination, mixing, simhash, standard, toxicity
from ordermill.session import build_session
from ordermill.sources.filesystem import ManagedFolder, SharedPath, escape_glob
from ordermill.sources.scratch import new_scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``data_dir``.

    Empty and duplicate rows are classified like any other row.
    """
    return toxicity.drop_toxic(docs, standard.fit_toxicity_model(spark, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.remove_contaminated(
        docs, standard.read_table(spark, data_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero to three times so that every source reaches its target share of the words."""
    return mixing.mix(docs, standard.DEFAULT_MIX_CONFIG)


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the token files and return each row's location, length and checksum, including duplicate rows."""
    return standard.store_tokens(docs, target)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the output of the last stage.

    Each stage's output is checkpointed to ``<target>/<stage>/rows`` and read back, and the token files are written to
    ``<target>/tokens/store``. A stage's directory is committed only once it is complete, so a rerun skips finished
    stages. Without a ``target``, all output goes to scratch space, which lasts until the application ends.
    """
    root = SharedPath(spark, target or new_scratch_path(spark, "corpus"))
    docs = standard.read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        if not (root / name).exists():
            staging_dir = ManagedFolder(root, f"draft-{name}-{uuid4().hex[:12]}")
            run_stage = (
                partial(stage, target=str(staging_dir / "store"))
                if stage is write_tokens
                else stage
            )
            try:
                with scratch_scope(spark):
                    run_stage(spark, docs, data_dir).write.parquet(
                        str(staging_dir / "rows")
                    )
                if not staging_dir.rename_to_new(root / name):
                    raise FileExistsError(
                        f"{root / name} has been written by another job"
                    )
            finally:
                staging_dir.delete()
        docs = spark.read.parquet(escape_glob(str(root / name / "rows")))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "data_dir",
        help="the folder that holds the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "target", help="where the stages' results and the token files go"
    )
    args = parser.parse_args()
    token_index = run(build_session("corpus-pipeline"), args.data_dir, args.target)
    token_index.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
