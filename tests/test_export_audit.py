"""Tests for export file auditing and schema inference. The corrupt files here are synthetic test data."""

import re
from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tallyhouse.queries.quality import export_file_audit, export_schema_inference
from tallyhouse.sources.feeds import FEEDS, TIKTOK_ADJUSTMENTS, TIKTOK_ORDERS
from tests.exports import (
    BYTE_ORDER_MARK,
    expected_records,
    parse_text,
    to_sheet_rows,
    build_workbook,
)
from tests.support import assert_same_rows, records, write_tables

SETTLEMENT_TSV = (
    f"{BYTE_ORDER_MARK}Zone\tsettlement-id\tsku\tamount\tNote\tNote\n"
    "x\t1\t007\t1.5\t\t\nx\t2\t12\tN/A\t\t\nshort\n"
)
TEXT_FILES = records(
    "file_id feed content",
    (1, "amazon_settlement", SETTLEMENT_TSV),
    (2, "amazon_settlement", SETTLEMENT_TSV),
    (
        3,
        "amazon_orders",
        "purchase-date\tquantity\n2025-01-01T00:00:00Z\t1\n2025-01-01T00:00:00-05:00\t1.50\n",
    ),
    (4, "amazon_orders", "asin\tquantity\r\n"),
    (5, "amazon_orders", ""),
    (6, "shopify_orders", ""),
    (7, "shopify_orders", "Paid at\n" + "2025-02-30T00:00:00Z\n" * 4_500),
    (8, "another_feed", "a,b\n1,2\n"),
)
WORKBOOKS = records(
    "file_id content",
    (
        1,
        build_workbook(
            {
                "Orders": to_sheet_rows(
                    TIKTOK_ORDERS, [{"order_id": "T1"}, {"quantity": 1.5}]
                )
            }
        ),
    ),
    (
        2,
        build_workbook(
            {
                "Orders": [],
                "Adjustments": [
                    [f.header for f in TIKTOK_ADJUSTMENTS.fields[1:]] + [None, "Memo"]
                ],
            }
        ),
    ),
    (3, b"cut off"),
    (4, b"cut off"),
    (5, b""),
)
EXPECTED_WORKBOOK_AUDIT = [
    ("tiktok_orders", 1, "ok", 2, 1, [], [], None),
    ("tiktok_adjustments", 1, "no_header", 0, 0, [], [], None),
    ("tiktok_orders", 2, "no_header", 0, 0, [], [], None),
    ("tiktok_adjustments", 2, "no_records", 0, 0, ["adjustment_id"], ["Memo"], None),
    *(
        (feed, file_id, "unreadable", 0, 0, [], [], duplicate_of)
        for feed in ("tiktok_orders", "tiktok_adjustments")
        for file_id, duplicate_of in ((3, None), (4, 3), (5, None))
    ),
]


@pytest.fixture
def made_up_tables(tmp_path):
    return write_tables(tmp_path, export_files=TEXT_FILES, export_workbooks=WORKBOOKS)


@pytest.fixture(params=["sample", "made_up", "empty"])
def archive(request):
    return request.getfixturevalue(f"{request.param}_tables")


def read_known_feed_files(folder):
    files = (
        pq.read_table(f"{folder}/export_files.parquet").sort_by("file_id").to_pylist()
    )
    return [
        (FEEDS[file["feed"]], file["file_id"], file["content"])
        for file in files
        if file["feed"] in FEEDS
    ]


def compute_expected_text_audit(files):
    first_id_by_content = {}
    for feed, file_id, text in files:
        header, rows = parse_text(feed, text)
        declared = {field.header: field.name for field in feed.fields}
        first_id = first_id_by_content.setdefault((feed, text), file_id)
        yield (
            *(
                feed.name,
                file_id,
                "ok" if rows else "no_records" if header else "no_header",
                len(rows),
            ),
            sum(record[-1] for record in expected_records(feed, file_id, text)),
            sorted(declared[name] for name in set(declared) - set(header or declared)),
            sorted(set(header or []) - set(declared)),
            None if first_id == file_id else first_id,
        )


def test_text_file_audit(spark, archive):
    audit_df = export_file_audit(spark, archive).filter("feed NOT LIKE 'tiktok%'")
    assert_same_rows(
        audit_df, compute_expected_text_audit(read_known_feed_files(archive))
    )


def test_workbook_audit(spark, made_up_tables):
    assert_same_rows(
        export_file_audit(spark, made_up_tables).filter("feed LIKE 'tiktok%'"),
        EXPECTED_WORKBOOK_AUDIT,
    )


def classify_value(text):
    if re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)", text):
        try:
            return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z") and "instant"
        except ValueError:
            return "text"
    patterns = {"empty": "", "integer": r"-?[0-9]+", "decimal": r"-?[0-9]+\.[0-9]+"}
    return next(
        (name for name, pattern in patterns.items() if re.fullmatch(pattern, text)),
        "text",
    )


def test_schema_inference(spark, archive):
    column_stats = defaultdict(Counter)
    for feed, _, text in read_known_feed_files(archive):
        header, rows = parse_text(feed, text)
        for name in set(header or []):
            column_stats[feed.name, name]["files"] += 1
        for name, value in (
            pair for row in rows if len(row) == len(header) for pair in zip(header, row)
        ):
            column_stats[feed.name, name][classify_value(value)] += 1
            column_stats[feed.name, name]["zeros"] += bool(
                re.fullmatch(r"-?0[0-9]+", value)
            )
    types = {
        "integer": "integer",
        "decimal": "decimal",
        "integer decimal": "decimal",
        "instant": "timestamp",
    }
    value_classes = ("integer", "decimal", "instant", "text")
    expected = [
        (
            *key,
            *(counts[name] for name in ("files", "empty", *value_classes, "zeros")),
            types.get(
                " ".join(name for name in value_classes if counts[name]), "string"
            ),
        )
        for key, counts in column_stats.items()
    ]
    assert_same_rows(export_schema_inference(spark, archive), expected)
