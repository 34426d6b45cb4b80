"""Tests for title matching, as-of joins, identity resolution and frequent itemsets against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
import pytest

from tallyhouse.operators.asof import asof_join
from tallyhouse.operators.baskets import frequent_product_sets
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.fuzzy import edit_distance_join
from tallyhouse.queries import catalogue, customers
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    collect_tuples,
    utc,
    write_tables,
)

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def fold(text):
    return (text or "").strip(" ").translate(ASCII_LOWERCASE_TABLE)


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, a in enumerate(left, 1):
        prev_costs, costs = costs, [row]
        for column, b in enumerate(right):
            costs.append(
                min(
                    prev_costs[column] + (a != b),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("limit", [0, 1, 3])
def test_edit_distance_join_finds_all_pairs_within_limit(spark, limit):
    rng = random.Random(limit)
    texts, names = (
        {"".join(rng.choices("abé🍵", k=rng.randint(0, 11))) for _ in range(250)}
        for _ in range(2)
    )
    texts_df = spark.createDataFrame([(value,) for value in texts], "text string")
    names_df = spark.createDataFrame([(value,) for value in names], "name string")
    pairs = [
        (text, name, edit_distance(text, name)) for text in texts for name in names
    ]
    expected = [
        (text, name, distance) for text, name, distance in pairs if distance <= limit
    ]
    assert_same_rows(
        edit_distance_join(texts_df, "text", names_df, "name", limit), expected
    )


def test_title_match(spark, any_tables):
    products = collect_tuples(
        run_sql(any_tables, "SELECT product_id, product_name FROM dim_products")
    )
    names = [
        (product, fold(name), Counter(fold(name)))
        for product, name in products
        if fold(name)
    ]
    sales_by_title = defaultdict(list)
    unmapped_sql = "SELECT product_name, coalesce(gross_sales, 0) FROM fact_orders WHERE product_id IS NULL"
    for title, amount in collect_tuples(run_sql(any_tables, unmapped_sql)):
        sales_by_title[fold(title)].append(amount)
    sales_by_title.pop("", None)
    expected = []
    for title, amounts in sales_by_title.items():
        title_chars = Counter(title)
        # Each title character missing from a name costs one edit, so this lower bound prunes most names cheaply.
        distances = [
            (edit_distance(title, name), p)
            for p, name, chars in names
            if (title_chars - chars).total() <= 3
        ]
        distance, product = min(
            (pair for pair in distances if pair[0] <= 3), default=(None, None)
        )
        candidate_count = sum(other == distance for other, _ in distances)
        expected.append(
            (title, len(amounts), sum(amounts), product, distance, candidate_count)
        )
    assert_same_rows(catalogue.product_title_match(spark, any_tables), expected)


def test_asof_join_selects_latest_version_at_or_before_row_time(spark):
    rng = random.Random(3)
    keys = ["hot"] * 5 + list("abcdefghi")
    times = [utc(2025, 1, 6) + timedelta(hours=12 * step) for step in range(-100, 100)]
    versions = {
        (rng.choice(keys), rng.choice(times)): rng.choice([None, 1, 2, 3])
        for _ in range(120)
    }
    rows = [
        (rng.choice([*keys, "unversioned", None]), rng.choice([*times, None]))
        for _ in range(1_500)
    ]
    expected = []
    for key, time in rows:
        valid_from = max(
            (since for k, since in versions if k == key and time and since <= time),
            default=None,
        )
        expected.append((key, time, valid_from, versions.get((key, valid_from))))
    joined_df = asof_join(
        spark.createDataFrame(rows, "key string, time timestamp"),
        spark.createDataFrame(
            [(*version, value) for version, value in versions.items()],
            ["key", "since", "value"],
        ),
        keys=["key"],
        time="time",
        valid_from="since",
    )
    assert_same_rows(joined_df, expected)


def find_connected_components(edges):
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components |= dict.fromkeys(merged, merged)
    return components


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1300), 300)
    edges = [
        *((node, node + 1) for node in range(300)),
        *zip(shuffled, shuffled[1:]),
        *((2500, node) for node in range(2000, 3000)),
        *((rng.randrange(4000, 4400), rng.randrange(4000, 4400)) for _ in range(300)),
    ]
    expected = [
        (node, min(group))
        for node, group in find_connected_components(edges).items()
        if node != min(group)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b"),
        expected,
    )


def compute_expected_identities(folder):
    statement = "SELECT customer_email, billing_name, billing_zip, strftime(order_date_utc, '%Y-%m') FROM clean_shopify"
    edges, months_by_email = set(), defaultdict(set)
    for email, name, zip_code, month in collect_tuples(run_sql(folder, statement)):
        if fold(email) not in ("", "unknown"):
            months_by_email[email] |= {month} - {None}
            edges.add((email, ("mailbox", fold(email))))
            if fold(name) and fold(zip_code):
                edges.add((email, ("household", fold(name), fold(zip_code))))
    components = find_connected_components(edges)
    expected = []
    for email in months_by_email:
        emails = components[email] & months_by_email.keys()
        cohort = min(
            (month for other in emails for month in months_by_email[other]),
            default=None,
        )
        expected.append((email, min(emails), len(emails), cohort))
    return expected


def test_identity_resolution(spark, any_tables):
    assert_same_rows(
        customers.customer_identity_resolution(spark, any_tables),
        compute_expected_identities(any_tables),
    )


def test_person_cohort_matches_customer_cohort_on_canonical_emails(
    spark, any_tables, tmp_path
):
    person_by_email = {
        email: person for email, person, *_ in compute_expected_identities(any_tables)
    }
    lines = pq.read_table(f"{any_tables}/shopify_orders.parquet").to_pylist()
    folder = write_tables(
        tmp_path,
        shopify_orders=[
            line | {"email": person_by_email.get(line["email"])} for line in lines
        ],
    )
    assert_matches_sql(
        customers.person_cohort(spark, any_tables), folder, "customer_cohort"
    )


def find_frequent_itemsets(
    order_products, min_baskets=3, min_support=Fraction(2, 10_000)
):
    item_orders = defaultdict(set)
    for order, product in order_products:
        item_orders[product].add(order)
    all_orders = set().union(*item_orders.values())
    stack = [((), all_orders)]
    while stack:
        itemset, orders = stack.pop()
        if len(orders) < max(min_baskets, min_support * len(all_orders)):
            continue
        if len(itemset) > 1:
            support = len(orders) / len(all_orders)
            expected_support = math.prod(
                len(item_orders[item]) / len(all_orders) for item in itemset
            )
            yield "+".join(itemset), len(itemset), len(
                orders
            ), support, support / expected_support
        stack += [
            ((*itemset, p), orders & item_orders[p])
            for p in item_orders
            if not itemset or p > itemset[-1]
        ]


def test_frequent_product_sets(spark, any_tables):
    pairs = collect_tuples(
        run_sql(
            any_tables,
            "SELECT order_name, product_id FROM clean_shopify WHERE product_id IS NOT NULL",
        )
    )
    assert_same_rows(
        catalogue.frequent_product_sets(spark, any_tables),
        find_frequent_itemsets(pairs),
    )


def test_frequent_product_sets_handles_basket_with_every_product(spark):
    rng = random.Random(2)
    products = [f"P{number:03}" for number in range(600)]
    pairs = [("all", product) for product in products]
    pairs += [
        (f"o{n}", products[(n + step) % 600])
        for n in range(2_400)
        for step in rng.sample(range(5), 3)
    ]
    lines_df = spark.createDataFrame(
        [("Shopify", *pair) for pair in pairs], ["platform", "order_id", "product_id"]
    )
    assert_same_rows(
        frequent_product_sets(lines_df, 3, Decimal("0.002")),
        find_frequent_itemsets(pairs, 3, Fraction(2, 1000)),
    )


def test_duplicate_baskets_count_toward_support_at_every_itemset_size(spark):
    pairs = [
        (f"o{order}", product) for order in range(4) for product in "ABCDE"[order % 2 :]
    ]
    lines_df = spark.createDataFrame(
        [("Shopify", *pair) for pair in pairs], ["platform", "order_id", "product_id"]
    )
    assert_same_rows(
        frequent_product_sets(lines_df, 2), find_frequent_itemsets(pairs, 2)
    )
