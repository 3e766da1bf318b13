"""Tests for reading CSV feed files. All file contents are synthetic test data."""

from __future__ import annotations

import csv
import gzip
import io
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources.csv_records import (
    WHOLE_FILE_BYTES,
    read_records,
    split_fields,
    unquote,
)
from tallyhouse.sources.feeds import FEED_HEADERS, read_csv_feed
from tests.odd_shop import generate_edge_case_tables
from tests.support import to_multiset

# (size limit in bytes for whole-file reads, minimum partition count for larger files)
READ_CONFIGS = [(10**6, 30), (400, 30), (0, 50), (0, 200)]


def read_fields(spark, configure, folder, whole_file_bytes, min_partitions) -> dict:
    configure("spark.sql.files.minPartitionNum", str(min_partitions))
    configure("spark.sql.files.maxPartitionNum", "4")
    configure("spark.sql.files.openCostInBytes", "1")
    records_by_path = {}
    records_df = read_records(spark, str(folder), whole_file_bytes)
    fields = F.transform(split_fields(F.col("record")), unquote)
    rows = records_df.select("file_path", "position", "header", fields).collect()
    for path, _, *record in sorted(rows):
        records_by_path.setdefault(path, []).append(tuple(record))
    return records_by_path


@pytest.mark.parametrize("reading", READ_CONFIGS)
def test_records_match_stdlib_csv_reader(spark, configure, tmp_path, reading):
    bodies = [row[-1] for row in generate_edge_case_tables()["landing_files"]][::2]
    bodies += [
        '\n\r\n"a\nb",c\n' + '"' + 'many\r\n\n""lines"",\n' * 50 + '",1\n \n,\nlast,"q"'
    ]
    bodies += ["size,count\n" + '5" nails,1\n' + "screws,2\n" * 50]
    for stray_quote_line in ('Monitor 27",1\n', '1,Monitor 27"\n', '1,Monitor 27"\r\n'):
        bodies.append(
            "a,b\n" + (stray_quote_line + 'x,y\n"say ""hi""",z\n"two\n,",","\n') * 3
        )
    expected = {}
    for index, body in enumerate(bodies):
        path = tmp_path / f"day {index % 2}" / f"a+b 100% ({index}).csv"
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(body.encode())
        buffer = io.StringIO(path.read_bytes().decode("utf-8-sig"), newline="")
        records = [fields for fields in csv.reader(buffer) if fields]
        if records[1:]:
            header = [name.strip() for name in records[0]]
            expected[f"file:{path}"] = [(header, fields) for fields in records[1:]]
    assert read_fields(spark, configure, tmp_path, *reading) == expected


def test_malformed_quoting_parses_identically_in_whole_file_and_split_reads(
    spark, configure, tmp_path
):
    rng = Random(4)
    for index in range(60):
        noise = rng.choices(
            ['"', '""', ",", "\n", "\r\n", "\r", "a"], [3, 1, 3, 3, 1, 1, 3], k=60
        )
        (tmp_path / f"{index}.csv").write_bytes("".join(noise).encode())
    (tmp_path / "open.csv").write_text('a,b\n1,"never closed\n' + '2,""\n' * 30)
    whole_file_result, *split_results = (
        read_fields(spark, configure, tmp_path, *READ_CONFIGS[n]) for n in (0, 2, 3)
    )
    assert split_results == [whole_file_result, whole_file_result]
    assert len(whole_file_result[f"file:{tmp_path}/open.csv"]) == 31


def test_unescaped_quote_in_large_file_drops_no_records(warehouse, tmp_path):
    rows = [
        f"SO-{n},12.50,1.25,1,Electronics,{'Cable ' * 10}\n" for n in range(190_000)
    ]
    rows[10] = 'SO-10,12.50,1.25,1,Electronics,Monitor 27"\n'
    path = tmp_path / "details.csv"
    path.write_text(",".join(FEED_HEADERS["details"]) + "\n" + "".join(rows))
    assert path.stat().st_size > WHOLE_FILE_BYTES
    with warehouse.change() as txn:
        assert read_csv_feed(txn, str(path), "details").count() == 190_000
    assert not txn.tables


def test_columns_resolve_by_name_and_records_with_extra_fields_are_rejected(
    warehouse, tmp_path
):
    folder = tmp_path / "order lines"
    folder.mkdir()
    (folder / "a.csv").write_text(
        'Note, Quantity ,Order ID,Amount,category\nx,3.0,"A,1",17.845,Toys\nx,two,NA\n,,,,,\n'
    )
    (folder / "b.csv.gz").write_bytes(
        gzip.compress(b'Order ID,Category\n B ,5" nails\nC,Toys\n')
    )
    for _ in range(2):
        with warehouse.change() as txn:
            lines_df = read_csv_feed(txn, str(folder), "details")

    assert to_multiset(lines_df.drop("src_pos", "arrived_at")) == to_multiset(
        [
            ("A,1", Decimal("17.85"), None, 3, None, None),
            (None,) * 6,
            (" B ", None, None, None, '5" nails', None),
            ("C", None, None, None, "Toys", None),
        ]
    )
    rejected_df = warehouse.table("rejected_details").drop("position")
    assert to_multiset(rejected_df) == to_multiset([(f"file:{folder}/a.csv", ",,,,,")])
