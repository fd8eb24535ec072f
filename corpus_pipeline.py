"""Five-stage pipeline from raw documents to training tokens: ``python corpus_pipeline.py DATA_DIR TARGET``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels.parquet`` and
``benchmark.parquet``. Every stage except the last returns rows of ``docs`` with the schema unchanged, including any
extra columns. Empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm.corpus import read, read_documents
from shelfrank.llm.decontamination import drop_contaminated
from shelfrank.llm.mixing import take_mix
from shelfrank.llm.near_duplicates import drop_near_duplicates
from shelfrank.llm.quality_classifier import drop_low_quality
from shelfrank.llm.queries import RECIPE, fit_quality_network, store_and_audit
from shelfrank.llm.token_store import audit_tokens
from shelfrank.sources.files import exists, write_new_table
from shelfrank.sources.records import claim_run_folder
from shelfrank.sources.scratch import temporary_checkpoints, work_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the classifier. Null text is scored as empty; without labels, all rows are kept."""
    return drop_low_quality(docs, fit_quality_network(docs, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group. Unrelated texts sharing an id are kept, as are rows with a null id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose own text contains a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the mix weights, emitting each row zero, one or two times. Rows with no words are dropped."""
    return take_mix(docs, RECIPE)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids, duplicates included, and return their locations. Null text yields only EOS."""
    return store_and_audit(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in the shared work directory."""
    return _run_stages(spark, dict(STAGES), sf_dir, work_folder(spark))


def run_pipeline_to_dir(spark: SparkSession, sf_dir: str, target: str) -> DataFrame:
    """Like ``run``, but write the stage tables and the token store (``tokens``) under ``target``.

    Each output gets its final path only once it is complete, so a rerun on the same directory skips completed stages
    and recomputes a partially written one. A directory initialized from a different ``sf_dir`` is rejected.
    """
    store_path = f"{target}/tokens"

    def write_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        return (
            audit_tokens(spark, store_path)
            if exists(spark, store_path)
            else store_and_audit(docs, store_path)
        )

    claim_run_folder(spark, target, {"source": sf_dir})
    return _run_stages(
        spark, dict(STAGES) | {"token_ids": write_to_target}, sf_dir, target
    )


def _run_stages(
    spark: SparkSession, stages: dict[str, Callable], sf_dir: str, folder: str
) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for name, stage in stages.items():
        if not exists(spark, table_path := f"{folder}/{name}.parquet"):
            with temporary_checkpoints():
                write_new_table(stage(spark, docs, sf_dir), table_path)
        docs = read(spark, folder, name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens. A stopped run resumes."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "target", help="the folder for each stage's table and for the token store"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("shelfrank corpus pipeline").getOrCreate()
    run_pipeline_to_dir(spark, args.data_dir, args.target)
    for name, _ in STAGES:
        print(f"{name}: {read(spark, args.target, name).count():,} rows")


if __name__ == "__main__":
    main()
