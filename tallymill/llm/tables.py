"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read all columns of ``<tables>/<name>.parquet``, a file or a directory. The operators expect these columns:

    - ``documents``: doc_id, text, lang, source
    - ``benchmark``: item_id, text
    - ``embeddings``: vec_id, embedding
    - ``conversations``: conv_id, turn, role, text
    """
    return spark.read.parquet(f"{tables}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)
