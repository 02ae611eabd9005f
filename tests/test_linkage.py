"""Record linkage tests, checked against brute-force pairwise comparison. All names are synthetic."""

import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.linkage import products
from starmart.linkage.components import connected_components
from starmart.linkage.firms import link_customers
from starmart.operators.dimensions import product_catalog
from starmart.queries import linkage
from starmart.queries.sales_reports import sales_report_by_product
from starmart.sources.systems import both_sources
from tests.support import assert_rows

PRODUCT_SCHEMA = (
    "product_id long, product_name string, list_price double, category_name string"
)


def roots_by_union_find(edges) -> list[tuple[int, int]]:
    parent = {}

    def find_root(node: int) -> int:
        while parent.get(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [(node, find_root(node)) for node in parent if find_root(node) != node]


def test_connected_components_of_chains_stars_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(range(200), range(1, 201)),
        *zip(shuffled, shuffled[1:]),
        *((2999, leaf) for leaf in range(2000, 2500)),
        *((rng.randrange(4000, 4400), rng.randrange(4000, 4400)) for _ in range(300)),
        (5000, 5000),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], (None, 7000)], "a long, b long"
    )
    assert_rows(connected_components(edges_df), roots_by_union_find(edges))


def test_links_customers_transitively_by_company_and_contact(spark):
    schema = "customer_id string, company_name string, contact_name string, city string"
    rows_one = [
        ("B", "Oak Larder", "Ann Bo", "Aby"),
        ("C", "Elm", "Cy Do", "Aby"),
        ("D", "", "", "Aby"),
    ]
    rows_two = [
        ("10", " oak  LARDER", "Cy Do", "ABY "),
        ("11", "Oak Larder", "Ann Bo", "Beeholt"),
        ("12", "Ann Bo", "", "Aby"),
        ("13", "Elm", "Cy Do", None),
    ]
    customers = {
        "one": spark.createDataFrame(rows_one, schema),
        "two": spark.createDataFrame(rows_two, schema),
    }
    linked = [
        ("one", "B", "one:B", 3),
        ("one", "C", "one:B", 3),
        ("two", "10", "one:B", 3),
    ]
    unlinked = [("one", "D"), ("two", "11"), ("two", "12"), ("two", "13")]
    assert_rows(
        link_customers(customers),
        linked + [(*key, ":".join(key), 1) for key in unlinked],
    )


def test_links_skewed_firm_with_a_third_of_all_customers(spark, as_if_large):
    customers = spark.range(60_000).selectExpr(
        "id AS customer_id",
        "IF(id % 3 = 0, 'Chain', string(id)) AS company_name",
        "string(id) AS contact_name",
        "'Aby' AS city",
    )
    firms = link_customers({"one": customers})
    assert_rows(firms.groupBy("firm_size").count(), [(1, 40_000), (20_000, 20_000)])


def normalize_text(text: str | None) -> str:
    chars = (
        c
        for c in unicodedata.normalize("NFKD", text or "")
        if not unicodedata.combining(c)
    )
    return " ".join(re.findall(r"[^\W_]+", "".join(chars).lower()))


def less_a_letter(name: str) -> set[str]:
    return {name[:i] + name[i + 1 :] for i in range(len(name)) if not name[i].isdigit()}


def less_a_word(name: str) -> set[str]:
    words = name.split()
    indices = (i for i, word in enumerate(words) if not re.search(r"\d", word))
    return {" ".join(words[:i] + words[i + 1 :]) for i in indices}


def evaluate_match_rules(product, candidate) -> list[tuple[int, float]]:
    """Return (rule index, negated name similarity) for each rule the pair satisfies."""
    a = normalize_text(product.product_name)
    b = normalize_text(candidate.product_name)
    shared_variants = {
        "same_name": {a} & {b},
        "typo": ({a} | less_a_letter(a)) & ({b} | less_a_letter(b)),
        "extra_letter": {b} & less_a_letter(a),
        "missing_letter": {a} & less_a_letter(b),
        "extra_word": {b} & less_a_word(a),
        "missing_word": {a} & less_a_word(b),
    }
    confirmed_by = {
        "price": product.list_price is not None
        and product.list_price == candidate.list_price,
        "category": ""
        != normalize_text(product.category_name)
        == normalize_text(candidate.category_name),
        "nothing": True,
    }
    return [
        (rule_index, -similarity)
        for rule_index, (name_match, evidence) in enumerate(products.MATCH_RULES)
        for variant in shared_variants[name_match]
        if a and b and confirmed_by[evidence]
        if (similarity := 2 * len(variant) / (len(a) + len(b)))
        >= products.MIN_SIMILARITY
    ]


def brute_force_matches(source_products, candidates) -> list[tuple]:
    matches = []
    for product in source_products:
        scored_candidates = [
            (*score, c.product_id, c.product_name)
            for c in candidates
            for score in evaluate_match_rules(product, c)
        ]
        if scored_candidates:
            rule_index, neg_similarity, *best = min(scored_candidates)
            matches.append(
                (
                    product.product_id,
                    product.product_name,
                    *best,
                    *products.MATCH_RULES[rule_index],
                    -neg_similarity,
                )
            )
    return matches


def test_short_name_matching_respects_similarity_threshold(spark):
    catalog_df = spark.createDataFrame(
        [(1, "Oat Bun", 1.0, None), (2, "Tea", 1.0, None)], PRODUCT_SCHEMA
    )
    source_df = spark.createDataFrame(
        [(1, "Oat Bnu", 1.0, None), (2, "Pea", 1.0, None)], PRODUCT_SCHEMA
    )
    for min_similarity, expected in [
        (0.75, [(1, 6 / 7)]),
        (0.6, [(1, 6 / 7), (2, 2 / 3)]),
    ]:
        matches = products.match_products(source_df, catalog_df, min_similarity)
        assert_rows(matches.select("matched_id", "similarity"), expected)


def test_name_variants_match_by_highest_priority_rule(spark):
    catalog_df = spark.createDataFrame(
        [
            (1, "Velna Brûlé Crisp", 4.0, "Breads"),
            (2, "Velna Brûlé Crisp", 5.0, "Breads"),
            (3, "Orlo Dark Relish No. 2", 9.0, "Jams"),
            (4, "Tea", 1.0, None),
            (5, None, 1.0, "Jams"),
        ],
        PRODUCT_SCHEMA,
    )
    cases = {
        ("VELNA  BRULE CRISP", 5.0, None): (2, "same_name", "price"),
        ("Velna Brule Crisp", None, "breads "): (1, "same_name", "category"),
        ("Vlena Brûlé Crisp", 5.0, None): (2, "typo", "price"),
        ("Vena Brûlé Crisp", None, "Breads"): (1, "missing_letter", "category"),
        ("House Velna Brûlé Crisp", 4.0, None): (1, "extra_word", "price"),
        ("Orlo Relish no 2", 9.0, None): (3, "missing_word", "price"),
        ("tea!", None, None): (4, "same_name", "nothing"),
        ("Volna Brûlé Crisp", 7.0, "Breads"): None,
        ("Orlo Dark Relish No. 3", 9.0, "Jams"): None,
        ("Orlo Mild Relish No. 2", 9.0, "Jams"): None,
        ("Pea", 1.0, None): None,
        (None, 1.0, "Jams"): None,
    }
    source_df = spark.createDataFrame(
        [(i, *case) for i, case in enumerate(cases)], PRODUCT_SCHEMA
    )
    matches = products.match_products(source_df, catalog_df)
    matches = matches.select("product_id", "matched_id", "name_match", "confirmed_by")
    assert_rows(
        matches, [(i, *match) for i, match in enumerate(cases.values()) if match]
    )


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_matches_and_merged_ranking_equal_brute_force(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    primary, secondary = both_sources(spark, tables_dir)
    catalog = product_catalog(primary).collect()
    expected = brute_force_matches(secondary.products.collect(), catalog)
    assert expected
    assert_rows(linkage.match_products_across_sources(spark, tables_dir), expected)

    canonical_names = {("secondary", match[0]): match[3] for match in expected}
    revenue = Counter()
    for row in sales_report_by_product(spark, tables_dir).dropna().collect():
        revenue[
            canonical_names.get((row.source, row.product_id), row.product_name)
        ] += row.revenue
    ranking = sorted(revenue.items(), key=lambda item: (-round(item[1], 8), item[0]))[
        :10
    ]
    top_products = linkage.top_matched_products(spark, tables_dir)
    assert_rows(
        top_products, [(rank, *item) for rank, item in enumerate(ranking, start=1)]
    )


def test_high_frequency_name_does_not_cause_join_explosion(spark, as_if_large):
    same_name_df = spark.range(30_000).selectExpr(
        "id AS product_id",
        "'Plain Oat Crisp' AS product_name",
        "2.0 AS list_price",
        "'Breads' AS category_name",
    )
    matches = products.match_products(same_name_df, same_name_df)
    assert_rows(matches.groupBy("matched_id").agg(F.count("*")), [(0, 30_000)])
