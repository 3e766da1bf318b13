"""File-based loads ingest each file once, and orders and their lines may arrive in any run."""

from __future__ import annotations

import gzip
import re

import pytest

from tallyhouse.plans import deliveries
from tallyhouse.plans.deliveries import (
    DeliveryRunResult,
    load_deliveries,
    get_pending_lines,
)
from tallyhouse.plans.load import run_load
from tallyhouse.sources import listed_files
from tests.small_shop import DETAILS, ORDERS, TARGETS, export_csv, write_feed_csv
from tests.support import to_multiset, stopped_at, list_warehouse_paths, written_plans


def test_orders_and_lines_join_across_runs_and_duplicate_files_are_skipped(
    warehouse, tmp_path
):
    folder = tmp_path / "Zoë's 100% inbox"
    write_feed_csv(folder, "orders", "day 1.csv", ORDERS[1:3])
    write_feed_csv(folder, "details", "day 1.csv", [*DETAILS[:3], ("x",) * 7])
    write_feed_csv(folder, "details", "day 1 again.csv", [*DETAILS[:3], ("x",) * 7])
    (folder / "orders" / "empty.csv").touch()
    assert load_deliveries(warehouse, str(folder)) == DeliveryRunResult(4, 1, 2, 1)
    assert to_multiset(
        get_pending_lines(warehouse.snapshot()).select("order_id")
    ) == to_multiset([("B-1",)] * 2)

    write_feed_csv(folder, "orders", "day 1.csv", ORDERS[3:])
    write_feed_csv(folder, "orders", "day 1 resent.csv", ORDERS[1:3])
    write_feed_csv(folder, "orders", "late.csv", ORDERS[:1])
    write_feed_csv(folder, "details", "day 2.csv", DETAILS[3:5])
    write_feed_csv(folder, "details", "day 2 in another order.csv", DETAILS[4:2:-1])
    write_feed_csv(folder, "targets", "plan.csv", TARGETS)
    with stopped_at(deliveries, "append_targets"):
        load_deliveries(warehouse, str(folder))
    assert load_deliveries(warehouse, str(folder)) == DeliveryRunResult(5, 1, 1, 6)

    facts_df = warehouse.table("fact_orders").select("order_id", "customer_id")
    assert to_multiset(facts_df) == to_multiset(
        [("B-2", 1), *[("B-1", 2)] * 2, *[("B-3", 2)] * 4]
    )
    assert warehouse.table("rejected_details").count() == 1
    assert warehouse.table("fact_sales_targets").count() == 3
    paths_before = list_warehouse_paths(warehouse)
    assert load_deliveries(warehouse, str(folder)) == DeliveryRunResult()
    assert list_warehouse_paths(warehouse) == paths_before


def test_warehouse_can_migrate_from_watermark_to_file_based_loads(
    spark, warehouse, tmp_path
):
    source = export_csv(tmp_path / "in")
    run_load(spark, source, warehouse.location, source_format="csv")
    assert load_deliveries(warehouse, source) == DeliveryRunResult(3, 0, 6, 0)


def test_new_files_are_scanned_once_without_file_name_filter_in_plan(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(listed_files, "FILES_AT_ONCE", 4)
    names = ("a1.csv", "a[1].csv", "a*.csv", "a?.csv", "{a1,b}.csv", "a\\1+%31.csv")
    for index, name in enumerate(names):
        write_feed_csv(
            tmp_path / "in", "details", name, [(name, index, 1, 1, "Toys", "Cars")]
        )
    with written_plans() as plans:
        assert load_deliveries(warehouse, str(tmp_path / "in")) == DeliveryRunResult(
            6, 0, 0, 0
        )

    assert to_multiset(
        get_pending_lines(warehouse.snapshot()).select("order_id")
    ) == to_multiset(zip(names))
    assert not re.search(r"Condition : .*\.csv", "".join(plans))
    assert "".join(plans).count(") Scan text") == 2


@pytest.mark.parametrize("whole_file_bytes", [(10**6, 0), (20, 10**6)])
def test_duplicate_files_are_detected_across_whole_file_and_line_based_reads(
    warehouse, tmp_path, monkeypatch, whole_file_bytes
):
    # These contents, including the invalid UTF-8, are synthetic test data.
    bodies = [b"", b"\xef\xbb\xbf", b"\n", b"Order ID\n\xe4", b"Order ID\n\xf6"]
    bodies += [
        b"\xef\xbb\xbfOrder ID\r\nZo\xc3\xab\r\n\n\n",
        b"Order ID,Category\nA,Toys\n",
    ]
    contents = {f"{index}.csv": body for index, body in enumerate(bodies)}
    contents["packed.csv.gz"] = gzip.compress(b"Order ID\nB\n")
    folder = tmp_path / "in" / "details"
    folder.mkdir(parents=True)
    for limit, skipped in zip(whole_file_bytes, (1, 8)):
        monkeypatch.setattr(listed_files, "WHOLE_FILE_BYTES", limit)
        for name, body in contents.items():
            (folder / f"[{limit}] {name}").write_bytes(body)
        assert load_deliveries(warehouse, str(folder.parent)) == DeliveryRunResult(
            8, skipped, 0, 0
        )
        assert get_pending_lines(warehouse.snapshot()).count() == 5
