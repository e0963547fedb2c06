"""Test the splittable CSV reader against Python's csv module and Spark's whole-file reader.

The malformed files are synthetic test data.
"""

import csv
import io
import random

import pytest
from pyspark.sql.types import StructType

from shelfmatch.plans import ingestion
from shelfmatch.sources import csv_files, csv_splits, schemas
from shelfmatch.sources.versioned import load_table
from tests.support import assert_same_rows, collect_rows

HEADER = (
    "id,query,product_title,product_description,median_relevance,relevance_variance"
)
TEXT_FRAGMENTS = [
    '"',
    '""',
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    ",",
    "\\",
    " ",
    "é😀",
    "null",
    "NaN",
    "plain text",
]
TEXT_FRAGMENTS += [f"\n{HEADER}\n", "\n7,a,b,c,4,0.5\n"]


def generate_csv(line_end):
    """Return CSV text and its records, each prefixed with its index and starting line number."""
    rng = random.Random(1)
    file_buffer = io.StringIO()
    records = []
    file_buffer.write(HEADER + line_end)
    for index in range(400):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6))) for _ in range(3)
        ]
        texts[2] += {100: "many\nlines\n" * 900, 200: "one long line " * 900}.get(
            index, ""
        )
        row = (
            rng.getrandbits(62),
            *texts,
            rng.choice([None, 3]),
            rng.choice([None, 0.5]),
        )
        records.append((index, 1 + file_buffer.getvalue().count("\n"), *row))
        row_buffer = io.StringIO()
        csv.writer(row_buffer).writerow(row)
        file_buffer.write(
            row_buffer.getvalue().removesuffix("\r\n") + line_end * (1 + (index == 50))
        )
    return file_buffer.getvalue(), records


@pytest.mark.parametrize(
    ("line_end", "split_bytes", "batch_lines"),
    [("\n", 1 << 27, 10_000), ("\n", 1_009, 7), ("\r\n", 4_001, 10_000)],
)
def test_records_are_independent_of_split_and_batch_size(
    spark, configure, tmp_path, line_end, split_bytes, batch_lines
):
    text, records = generate_csv(line_end)
    (tmp_path / "pairs.csv").write_bytes(text.encode())
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_lines})
    num_partitions = spark.read.text(f"{tmp_path}/pairs.csv").rdd.getNumPartitions()
    assert num_partitions > len(text) // split_bytes
    assert sorted(
        map(tuple, ingestion.load_csv(spark, str(tmp_path), "pairs.csv").collect())
    ) == (records)


def test_directory_read_matches_whole_file_reader(spark, tiny, configure, tmp_path):
    path = f"{tmp_path}/pairs"
    pairs_df = spark.read.parquet(f"{tiny.path}/train_pairs.parquet")
    csv_files.write_files(pairs_df.repartition(3), path)
    expected = collect_rows(
        csv_files.read_files(spark, path, schemas.JUDGED_PAIRS_SCHEMA)
    )
    configure({"spark.sql.files.maxPartitionBytes": 20_000})
    assert_same_rows(csv_files.read_pairs(spark, path), expected)


@pytest.mark.parametrize(
    ("text", "records"),
    [("", []), ("id,query\n", []), ('﻿query,id\n"a\nb",5', [(0, 2, "a\nb", 5)])],
)
def test_handles_empty_files_bom_and_missing_trailing_newline(
    spark, tmp_path, text, records
):
    (tmp_path / "pairs.csv").write_text(text, encoding="utf-8")
    assert ingestion.load_csv(spark, str(tmp_path), "pairs.csv").collect() == records


@pytest.mark.parametrize(
    ("body", "problem"),
    [
        ('1,"open\n2,b\n', "never closed"),
        ('1,"a\nb"\n2,b,c\n', "line 4: not a record of 2 fields"),
        ('1,12" pan\n2,14" pan\n', "line 2: not a record"),
        ("1,a\nx,b\n", "line 3: bad id"),
    ],
)
def test_malformed_file_raises_with_line_number(spark, tmp_path, body, problem):
    (tmp_path / "pairs.csv").write_text(f"id,query\n{body}")
    with pytest.raises(Exception, match=problem):
        ingestion.load_csv(spark, str(tmp_path), "pairs.csv")


@pytest.mark.parametrize("split_bytes", [1 << 27, 26])
def test_quarantines_bad_records_and_preserves_valid_record_positions(
    spark, configure, tmp_path, split_bytes
):
    bad_records = ['x,"cut\nby a border\nor two"', "3,b,c", '4,12" pan\n5,14" pan']
    lines = ["id,query", '1,"a\nb"', *bad_records, ",last"]
    (tmp_path / "pairs.csv").write_text("\n".join(lines))
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    valid_df = ingestion.load_csv(
        spark, str(tmp_path), "pairs.csv", f"{tmp_path}/quarantine"
    )
    configure({"spark.sql.files.maxPartitionBytes": 1 << 27})
    quarantined_df = load_table(spark, f"{tmp_path}/quarantine")
    assert sorted(valid_df.collect()) == [(0, 2, 1, "a\nb"), (4, 10, None, "last")]
    assert sorted(quarantined_df.drop("file").collect()) == [
        (1, 4, "bad id", bad_records[0]),
        (2, 7, "not a record of 2 fields", bad_records[1]),
        (3, 8, "not a record of 2 fields", bad_records[2]),
    ]


def test_rejects_oversized_record_caused_by_unescaped_quotes(
    spark, configure, tmp_path
):
    lines = ["id,query", '1,12" pan', *['2,"a, b"'] * 2_000, '3,14" pan']
    (tmp_path / "pairs.csv").write_text("\n".join(lines))
    configure({"spark.sql.files.maxPartitionBytes": 4_000})
    schema = StructType.fromDDL("id long, query string")
    with pytest.raises(
        ValueError, match="line 446 is within a record of over 5000 bytes"
    ):
        csv_splits.read_records(
            spark, str(tmp_path), schema, False, max_record_bytes=5_000
        )


def test_header_mismatch_raises_even_in_non_strict_mode(spark, tmp_path):
    (tmp_path / "pairs.csv").write_text("query,id\n1,2\n")
    schema = StructType.fromDDL("id long, query string")
    with pytest.raises(Exception, match="line 1: the header is not id,query"):
        csv_splits.read_records(spark, str(tmp_path), schema, strict=False)
