import gzip

import pytest
from pyspark.sql import functions as F

from tallymill.sources.files import read_csv, read_json_lines, write_csv, write_table
from tests.support import assert_rows, get_query_plan, session_setting

SCHEMA = "id int, text string, price double"
# Synthetic edge-case strings.
TEXTS = [
    "a;b",
    'say "hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "two\nlines",
    "two\r\nlines",
    " outer ",
    "ñ良👍",
    "#1",
    "007",
    "x" * 50_000,
]


@pytest.mark.parametrize("keep_empty_text", [False, True])
def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path, keep_empty_text):
    rows = [
        (i, text, i / 7)
        for i, text in enumerate([*TEXTS, "lone\rreturn", "end\r\n", " ", None])
    ]
    write_csv(
        spark.createDataFrame([*rows, (-1, "", None)], SCHEMA).coalesce(1),
        str(tmp_path / "csv"),
        ";",
    )
    result_df = read_csv(
        spark,
        str(tmp_path / "csv"),
        SCHEMA,
        ";",
        multiline=True,
        keep_empty_text=keep_empty_text,
    )
    assert_rows(
        result_df, [*rows, (-1, "" if keep_empty_text else None, None)], tolerance=0
    )


@pytest.mark.parametrize(
    ("text", "multiline"), [("plain", False), ('"two\nlines"', True)]
)
def test_large_csv_file_is_split_across_partitions(spark, tmp_path, text, multiline):
    (tmp_path / "a.csv").write_text(
        "id,text,price\n" + "".join(f"{i},{text},1\n" for i in range(2000))
    )
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        df = read_csv(spark, str(tmp_path), SCHEMA, multiline=multiline)
        partition_sizes = [
            count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 500
    assert ("Exchange" in get_query_plan(df)) == multiline


def test_csv_selects_columns_and_reads_nan_as_null(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id,text,price\r\n1,x,NaN\r\n2,y,2.5\r\n")
    assert_rows(
        read_csv(spark, str(tmp_path), SCHEMA, columns=["price", "id"]),
        [(None, 1), (2.5, 2)],
    )
    with pytest.raises(ValueError, match="cost"):
        read_csv(spark, str(tmp_path), SCHEMA, columns=["cost"])


@pytest.mark.parametrize(
    "content", ["id,price,text\n1,2,3\n", "id,text\n1,x\n", "id,text,price\none,x,2\n"]
)
def test_csv_rejects_mismatched_headers_and_malformed_records(spark, tmp_path, content):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match="(?i)header|malformed"):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_json_lines_are_read_from_gzip(spark, tmp_path):
    (tmp_path / "a.json.gz").write_bytes(
        gzip.compress(b'{"id": 1, "text": "", "extra": 5}\n{"id": 2, "price": 3}\n')
    )
    assert_rows(
        read_json_lines(spark, str(tmp_path), SCHEMA), [(1, "", None), (2, None, 3.0)]
    )


def test_write_table_does_not_overwrite_existing_output(spark, tmp_path):
    written_df = write_table(spark.range(2), str(tmp_path / "table"))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(5), str(tmp_path / "table"))
    assert written_df.count() == 2
