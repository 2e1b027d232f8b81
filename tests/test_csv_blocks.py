"""Parallel reads of large CSV files yield the same records and row numbers as sequential reads."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_multiset, create_df, get_physical_plan
from tidecheck.functions.csv_text import split_fields
from tidecheck.plans.intake.export import write_sheet_csv
from tidecheck.sources.editions import Edition
from tidecheck.sources.folders import Folder
from tidecheck.sources.pushed_files import extract_record_texts, with_block_index
from tidecheck.sources.text_formats import scan_large_csv
from tidecheck.sources.whole_files import read_csv_files

# Synthetic fields that break parsers that start mid-file or rely on counting quotes.
FIELDS = [
    *("", "a", "é😀", '5" pipe', 'a""', '""', '""""', '"a"b"', "\ufeffa", '\ufeff"'),
    *(
        '"\n"',
        '"a\n\n,b"',
        '"\n""\n"',
        '"x\r\n"",""\ny"',
        '"' + "a,b\n" * 40 + '"',
        '"\n"z"',
    ),
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)

    def make_line() -> str:
        record = ",".join(rng.choices(FIELDS, k=rng.randint(2, 3)))
        return rng.choice([record, record, record, "", " \t"]) + rng.choice(
            ["\n", "\r\n"]
        )

    headers = ["a,b,c\n", '\ufeff"a\n",b,c\r\n', "\n \na,b,c\n"]
    generated = [
        rng.choice(headers) + "".join(make_line() for _ in range(size))
        for size in range(30)
    ]
    return [
        *generated,
        *(text + 'no,"line\nend"' for text in generated[:9]),
        "",
        "\n\n",
    ]


def plain_records(text: str) -> list[list[str]]:
    records = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    return [record for record in records if len(record) > 1]


@pytest.mark.parametrize("range_size", [1, 50])
def test_pushed_file_ranges_can_start_at_any_offset(spark, texts, range_size):
    files_df = create_df(spark, enumerate(texts), "file_id bigint, content string")
    records_df = extract_record_texts(
        with_block_index(files_df, range_size), ["file_id"]
    )
    actual = records_df.selectExpr(
        "file_id", "row_no", split_fields("record")
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (file_id, *record)
        for file_id, text in enumerate(texts)
        for record in enumerate(plain_records(text)[1:], 1)
    ]


def test_records_are_split_only_after_blocks_are_repartitioned(spark):
    text = "n,note\n" + "".join(f'{n},"two\nlines"\n' for n in range(1, 20_001))
    files_df = with_block_index(
        create_df(spark, [(1, text)], "file_id bigint, content string"), 10_000
    )
    blocks = files_df.first().blocks
    assert len(blocks) > 30 and max(block.bytes for block in blocks) < 10_100
    records_df = extract_record_texts(files_df, [])
    assert records_df.filter("startswith(record, row_no || ',')").count() == 20_000
    after_shuffle, before_shuffle = get_physical_plan(records_df).split(
        "Exchange hashpartitioning(file_id", 1
    )
    assert "regexp_extract_all" in after_shuffle and "regexp" not in before_shuffle


@pytest.mark.parametrize("range_size", [23, 1 << 20])
def test_scan_large_csv_reads_ranges_with_headers(spark, texts, tmp_path, range_size):
    for file_no, text in enumerate(texts):
        (tmp_path / f"sheet {file_no}.csv").write_bytes(text.encode())
    actual = scan_large_csv(spark, str(tmp_path), range_size).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (f"sheet {file_no}.csv", row_no, records[0], record)
        for file_no, records in enumerate(map(plain_records, texts))
        for row_no, record in enumerate(records[1:], 1)
    )


def test_written_sheet_is_read_in_parallel_and_validated_against_index(spark, tmp_path):
    edition = Edition(Folder(spark, str(tmp_path)))
    notes = F.concat(
        F.lit('\ufeff"é",\r\n\n'), F.col("id"), F.lit("\n" + "x" * 60)
    ).alias("notes")
    key_columns = [
        F.lit(1).cast("long").alias("site_id"),
        F.lit("water").alias("habitat"),
    ]
    rows_df = spark.range(1, 30_001).select(
        *key_columns, F.col("id").alias("row_no"), notes
    )
    files_df = write_sheet_csv(rows_df, "sampling", edition)
    (file,) = files_df.collect()
    file_bytes = (tmp_path / file.location).read_bytes()
    for block in file.blocks[1:]:
        expected_prefix = f'"\ufeff""é"",\r\n\n{block.first_record}\n'
        assert file_bytes.startswith(expected_prefix.encode(), block.offset)

    records_df = read_csv_files(files_df, edition).filter("record_no > 0")
    actual = to_multiset(records_df.selectExpr("record_no", "fields[0]"))
    assert_same_rows(actual, to_multiset(rows_df.select("row_no", "notes")))
    assert records_df.select(F.spark_partition_id()).distinct().count() > 4
    assert [row.header for row in records_df.select("header").distinct().collect()] == [
        ["notes"]
    ]

    (tmp_path / file.location).write_bytes(file_bytes[:-500])
    with pytest.raises(Exception, match="differs from its index"):
        records_df.count()
