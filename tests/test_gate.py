"""Test that the quality gate counts all violations and scans a valid fact table only once."""

from __future__ import annotations

import pytest

from tallyhouse.quality import checks
from tallyhouse.quality.gate import run_gate
from tallyhouse.sources.tables import sandbox
from tallyhouse.sources.warehouse import Snapshot
from tests.support import count_rows_read, write_data_folder

PRODUCTS = [(key, "Toys", "Kites") for key in (1, 1, 3, None, 2**62)]


def make_fact(
    order_id: str | None, product_id: int | None = 1, profit: str | None = "1"
) -> tuple:
    return (order_id, "2024-04-01", 1, product_id, 1, "5", profit)


VALID_FACTS = [
    make_fact("A"),
    make_fact("A"),
    make_fact(None, 3),
    make_fact("B", 2**62),
]


def stored(spark, folder, facts, products=PRODUCTS) -> Snapshot:
    return sandbox(
        spark, write_data_folder(folder, fact_orders=facts, dim_products=products)
    ).snapshot()


def run_fact_checks(snapshot: Snapshot) -> list[tuple[int, int]]:
    results = run_gate(snapshot).checks
    check_names = ("null_measures", "product_fk", "duplicate_orders")
    return [(results[name].violations, results[name].total) for name in check_names]


def test_valid_facts_are_scanned_once(spark, tmp_path):
    snapshot = stored(spark, tmp_path, VALID_FACTS * 250)
    assert 1000 <= count_rows_read(spark, lambda: run_gate(snapshot).require()) < 1100


@pytest.mark.parametrize(
    ("facts", "products", "violations"),
    [
        ([], PRODUCTS, (0, 0, 0)),
        (VALID_FACTS, PRODUCTS, (0, 0, 2)),
        (VALID_FACTS, [], (0, 4, 2)),
        ([*VALID_FACTS, make_fact("C", profit=None)], PRODUCTS, (1, 0, 2)),
        ([*VALID_FACTS, make_fact("C", None)], PRODUCTS, (0, 1, 2)),
        (
            [*VALID_FACTS, make_fact("C", 2), make_fact("C", 2, None)],
            PRODUCTS,
            (1, 2, 3),
        ),
    ],
)
def test_checks_report_violation_and_total_counts(
    spark, tmp_path, facts, products, violations
):
    snapshot = stored(spark, tmp_path, facts, products)
    assert run_fact_checks(snapshot) == [(count, len(facts)) for count in violations]


def test_product_fk_check_falls_back_to_join_above_key_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(checks, "_MOST_LISTED_KEYS", 1)
    assert run_fact_checks(
        stored(spark, tmp_path, [*VALID_FACTS, make_fact("C", 2)])
    ) == [(0, 5), (1, 5), (2, 5)]
