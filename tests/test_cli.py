"""Tests for the command-line interface."""

from datetime import date

import pyarrow.csv
import pytest

from tallyhouse.cli import main
from tallyhouse.incremental.orders import LatestAmazonOrders
from tallyhouse.queries.marts import product_ranking_slice
from tests.support import assert_matches_sql, assert_same_rows, write_tables


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "The five product names with the highest GMV." in capsys.readouterr().out


def test_query_writes_full_result(spark, awkward_tables, tmp_path):
    assert (
        main(
            [
                "query",
                "fact_orders",
                "--tables",
                awkward_tables,
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), awkward_tables, "fact_orders"
    )


def test_query_accepts_parameters(spark, awkward_tables, tmp_path):
    command = [
        "query",
        "product_ranking_slice",
        "--tables",
        awkward_tables,
        "--output",
        f"{tmp_path}/out",
    ]
    with pytest.raises(SystemExit, match="start, end, platforms"):
        main([*command, "--set", "begin=2024-10-01"])
    assert (
        main(
            [*command, "--set", "start=2024-10-01", "--set", "platforms=Amazon,TikTok"]
        )
        == 0
    )
    expected_df = product_ranking_slice(
        spark, awkward_tables, date(2024, 10, 1), platforms=["Amazon", "TikTok"]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), expected_df)


def test_check_fails_unless_violated_rules_are_allowed(spark, tmp_path):
    command = [
        "check",
        "--tables",
        write_tables(tmp_path, tiktok_adjustments=[{"adjustment_id": "J1"}]),
    ]
    assert main(command) == 1
    assert main([*command, "--allow", "orphan_adjustment"]) == 0


def test_merge_is_idempotent(spark, awkward_tables, tmp_path):
    command = [
        "merge",
        "latest-amazon-orders",
        "--tables",
        awkward_tables,
        "--load-id=w1",
        "--target",
        str(tmp_path),
    ]
    assert main(command) == main(command) == 0
    assert_matches_sql(
        LatestAmazonOrders(spark, str(tmp_path)).read(),
        awkward_tables,
        "latest_amazon_orders",
    )
