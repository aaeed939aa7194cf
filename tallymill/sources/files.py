"""File I/O for CSV and JSON Lines exports and for the jobs' auxiliary Parquet reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.columns import nullify_non_finite, select_columns
from tallymill.operators.parallel import run_concurrently, shuffle_partition_count

# Standard CSV quoting (embedded quotes doubled, no backslash escapes), preserving leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    separator: str = ",",
    columns: Sequence[str] | None = None,
    multiline: bool = False,
    keep_empty_text: bool = False,
) -> DataFrame:
    """Read CSV files, failing on a malformed record or a header that does not match ``schema``.

    If ``columns`` is given, only those columns are parsed. Empty fields are read as null, but ``keep_empty_text``
    preserves quoted empty strings. Large files are read in parallel unless ``multiline`` is set: quoted line breaks
    make a file non-splittable, so one task parses it and the rows are then repartitioned for downstream stages.
    """
    options = {
        **_CSV_DIALECT,
        "sep": separator,
        "multiLine": multiline,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    if keep_empty_text:
        options["nullValue"] = "\0"
    df = spark.read.schema(schema).options(**options).csv(path)
    df = nullify_non_finite(df if columns is None else select_columns(df, columns))
    return df.repartition(shuffle_partition_count(df)) if multiline else df


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write CSV files, each with a header, to a new directory."""
    df.write.options(**_CSV_DIALECT, sep=separator).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read plain or compressed JSON Lines files, failing on a malformed record."""
    return nullify_non_finite(
        spark.read.schema(schema).option("mode", "FAILFAST").json(path)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_reports(output_dir: str, **reports: DataFrame) -> dict[str, DataFrame]:
    """Write the reports concurrently as new tables at ``<output_dir>/<name>`` and return the written tables by name."""
    written_dfs = run_concurrently(
        lambda name: write_table(reports[name], f"{output_dir}/{name}"), reports
    )
    return dict(zip(reports, written_dfs))
