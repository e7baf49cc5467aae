"""Tests for product grouping and supplier set cover against sequential reference implementations."""

import random
from collections import Counter

from quotematch.operators.components import connected_components
from quotematch.operators.cover import greedy_cover
from quotematch.queries import matching, search
from tests.support import assert_same_rows, group_rows, to_tuples


def brute_force_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def greedy_picks(message_id, items):
    selections, covered_count = [], 0
    while items:
        gains = Counter(supplier for suppliers in items for supplier in suppliers)
        best_supplier = min(gains, key=lambda supplier: (-gains[supplier], supplier))
        covered_count += gains[best_supplier]
        selections.append(
            (
                message_id,
                len(selections) + 1,
                best_supplier,
                gains[best_supplier],
                covered_count,
            )
        )
        items = [suppliers for suppliers in items if best_supplier not in suppliers]
    return selections


def test_connected_components_of_long_chain_star_and_clique(spark, at_any_size):
    nodes = random.Random(1).sample(range(-500, 500), 130)
    edges = list(zip(nodes[:59], nodes[1:60], strict=True))
    edges += [(nodes[60], leaf) for leaf in nodes[61:120]]
    edges += [(src, dst) for src in nodes[120:] for dst in nodes[120:]]
    actual = connected_components(
        spark.createDataFrame(sorted(edges), "a bigint, b bigint")
    )
    expected = [
        pair
        for pair in brute_force_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(actual, expected)


def test_product_groups(run, tables, at_any_size):
    products = tables["supplier_products"]
    edges = [pair[:2] for pair in to_tuples(tables.sql("similar_products"))]
    component_ids = brute_force_connected_components(
        [product["id"] for product in products], edges
    )
    expected = [
        (
            product["id"],
            key,
            len(members),
            len({member["supplier_id"] for member in members}),
        )
        for key, members in group_rows(
            products, lambda product: component_ids[product["id"]]
        ).items()
        for product in members
    ]
    assert_same_rows(run(search.product_groups), expected)


def test_greedy_cover_with_skewed_request_sizes(spark, at_any_size):
    rng = random.Random(2)
    requests = {
        key: [
            tuple(sorted(rng.sample(range(-3, 14), rng.randint(1, 3))))
            for _ in range(size)
        ]
        for key, size in (("huge", 60), ("middling", 16), ("small", 4), ("single", 1))
    }
    rows = [
        (key, *group)
        for key, items in requests.items()
        for group in Counter(items).items()
    ]
    df = spark.createDataFrame(
        rows, "message_id string, suppliers array<bigint>, items bigint"
    )
    expected = [
        selection
        for request in requests.items()
        for selection in greedy_picks(*request)
    ]
    assert_same_rows(greedy_cover(df), expected)


def test_supplier_cover(run, tables):
    message_id_by_item = {
        item["item_id"]: item["message_id"] for item in tables["request_items"]
    }
    matches = group_rows(
        tables.sql("ranked_matches").to_pylist(), lambda match: match["item_id"]
    )
    expected = [
        selection
        for key, items in group_rows(matches, message_id_by_item.get).items()
        for selection in greedy_picks(
            key, [{m["supplier_id"] for m in matches[item]} for item in items]
        )
    ]
    assert_same_rows(run(matching.supplier_cover), expected)
