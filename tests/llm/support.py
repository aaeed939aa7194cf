"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.inline import create_inline_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "\x00",
    "12345 67",
    "!?",
    "word",
    "  two  spaces  ",
    "ÀB ÇD İı ß  no break em ▁mark",
    "日本語のテキスト、空白なし。",
    "🙂🙂 é \U0010ffff",
    "<s> </s> <unk> <|endoftext|> a  <|endoftext|>\n\n<0x41>",
    "it's we'll 'tis\n\nNext\r\nline \n\n\n end\n",
]
# Output and intermediate column names used by the operators.
CLASHING_COLUMNS = """
    id size spans item_ids n_hit n_words n_bytes n_tokens ids score rejected lang_pred shard virtual_slot position file
    start row part label mark group first origin stretch draw positions target findings terms licenses c0 carried_0 rank
""".split()


def make_documents(spark: SparkSession, rows: list, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from texts (using the list index as id) or tuples of the leading columns."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_inline_dataframe(
        spark, [(*row, None, None)[:4] for row in records], DOCUMENTS_SCHEMA
    ).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {name: F.lit(name) for name in CLASHING_COLUMNS} | {
        "dotted.name": F.create_map(F.lit(1), F.lit(2))
    }
    return df.withColumns(extra_columns)


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]
