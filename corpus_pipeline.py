"""Five-stage pipeline that converts raw documents to token ids.

Each stage takes the session, the previous stage's output and the input table directory. Its result is written to
Parquet and read back by the next stage, so losing an executor recomputes at most part of one stage. To save the
results, run

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse
import functools

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import (
    curriculum,
    decontamination,
    jaccard,
    language,
    reports,
    token_store,
)
from tallymill.llm.tables import read_corpus_table, resolve_tokenizer_path
from tallymill.session import build_session
from tallymill.sources.scratch import new_scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language dictionaries on the labelled documents and drop documents with no letters or no clear language."""
    return language.drop_unidentified(docs, language.fit_dictionaries(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by Jaccard similarity of five-word shingles (threshold 0.8), keeping each cluster's smallest id."""
    return jaccard.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words and assign the training order."""
    return curriculum.mix_by_curriculum(docs, curriculum.build_cyclic_schedules(docs))


def store_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, store: str | None = None
) -> DataFrame:
    """Write each row's token ids and the training order to ``store`` and return the store's checksums."""
    store = store or new_scratch_path(spark, "token-store")
    token_store.write_token_store(
        docs, store, resolve_tokenizer_path(reports.BYTE_TOKENIZER)
    )
    token_store.write_training_order(docs, store)
    return reports.token_store_checksums(spark, store)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_ids", store_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's result.

    Writes one table per stage and the ``token_store`` to ``output``, which defaults to a new directory under
    ``spark.checkpoint.dir``.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if stage is store_tokens:
            stage = functools.partial(store_tokens, store=f"{output}/token_store")
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for each stage's table and the token store"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
