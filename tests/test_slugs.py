"""Test slug formatting rules and compare unique slug assignment with a sequential reference implementation."""

import random

import pytest
from pyspark.sql.functions import col

from stockloom.functions.text import ascii_slug, unicode_slug
from stockloom.operators import slugs
from stockloom.operators.slugs import generate_unique_slugs
from stockloom.plans import catalog
from tests import sequential
from tests.support import get_final_plan, create_df, stored, collect_sorted_tuples


def slugify_names(spark, slug_fn, names):
    return dict(
        collect_sorted_tuples(
            create_df(spark, "name string", [(name,) for name in names]).withColumn(
                "slug", slug_fn("name")
            )
        )
    )


def assign_slugs_by_group(spark, groups):
    """Return unique slugs for each list of names, treating the lists independently."""
    rows = [
        (group_id, position, name)
        for group_id, names in enumerate(groups)
        for position, name in enumerate(names)
    ]
    slugs_df = generate_unique_slugs(
        create_df(spark, "family int, place int, name string", rows),
        "place",
        ["family"],
    )
    result = [[] for _ in groups]
    for group_id, _, slug in collect_sorted_tuples(slugs_df, "family", "place", "slug"):
        result[group_id].append(slug)
    return result


@pytest.fixture(params=["one task per family", "counting"])
def either_method(request, monkeypatch):
    """Run each test with both the default strategy and the rank-based one for groups too large for a single task."""

    def assign_by_rank(df, group_keys, order_by):
        return slugs._assign_slugs_by_rank(
            df.drop(group_keys[-1]), group_keys[:-1], order_by
        )

    if request.param == "counting":
        monkeypatch.setattr(slugs, "_served_by_family", assign_by_rank)


def test_unicode_slug(spark):
    expected = {
        "Dog / Cat 100%": "Dog-Cat-100",
        "貓\N{IDEOGRAPHIC SPACE}砂": "貓-砂",
        "a?b#c&d": "a?b#c&d",
        "%%": "",
        " 🐾 -- {限量}\n": "🐾-限量",
        "a\x85b\x00\\[c]^": "abc",
    }
    assert slugify_names(spark, unicode_slug, expected) == expected


def test_ascii_slug_is_idempotent(spark):
    expected = {
        "Dog/Cat Toy": "dogcat-toy",
        "貓 砂": "",
        "Crème_B - 2": "crme_b-2",
        "5\N{KELVIN SIGN} \N{LATIN CAPITAL LETTER I WITH DOT ABOVE}I": "5k-ii",
    }
    assert slugify_names(spark, ascii_slug, expected) == expected
    assert (
        slugify_names(spark, lambda name: ascii_slug(ascii_slug(col(name))), expected)
        == expected
    )


def test_resolves_collisions_between_numbered_names_and_generated_suffixes(
    spark, either_method
):
    groups = [
        ["a", "a", "a 1"],
        ["a 1", "a", "a"],
        ["", "%"],
        ["a", "a", "a 01", "A"],
        ["a 9" + "9" * 30, "a"],
    ]
    assert assign_slugs_by_group(spark, groups) == [
        ["a", "a-1", "a-1-1"],
        ["a-1", "a", "a-2"],
        ["", "-1"],
        ["a", "a-1", "a-01", "A"],
        ["a-9" + "9" * 30, "a"],
    ]


def test_slug_collision_cascades_through_nested_suffixes(spark, either_method):
    names = ["a", *("a" + " 1" * depth for depth in range(6))]
    assert assign_slugs_by_group(spark, [names]) == [
        ["a" + "-1" * depth for depth in range(7)]
    ]


def test_random_colliding_names_match_sequential_reference(spark, either_method):
    rng = random.Random(7)

    def generate_name(max_suffix):
        return " ".join(
            [
                "a",
                *(
                    str(rng.randint(1, max_suffix))
                    for _ in range(rng.choice([0, 0, 1, 1, 2, 3]))
                ),
            ]
        )

    groups = [
        [generate_name(1 + group_id % 6) for _ in range(rng.randint(1, 40))]
        for group_id in range(600)
    ]
    assert assign_slugs_by_group(spark, groups) == [
        sequential.assign_unique_slugs(names) for names in groups
    ]


def test_skewed_name_with_numbered_variants_matches_sequential_reference(
    spark, small_tasks
):
    rng = random.Random(3)
    names = [
        rng.choice(["Bowl", f"Bowl {rng.randint(1, 70)}", "Bowl 2", "Bowl 2 1"])
        for _ in range(160)
    ]
    assert assign_slugs_by_group(spark, [names]) == [
        sequential.assign_unique_slugs(names)
    ]


def test_non_colliding_names_skip_python_udf_and_reuse_shuffle(spark, odd_data):
    plan = get_final_plan(catalog.unique_slugs(spark, odd_data))
    udf_input_plan = plan.partition("MapInArrow")[2]
    assert udf_input_plan.index("Filter") < udf_input_plan.index("Window")
    assert plan.count("- Exchange") == plan.count("- ReusedExchange") == 1


def test_catalog_slugs_match_sequential_reference(spark, data_dir):
    products = sorted(stored(data_dir, "products"), key=lambda product: product["id"])
    names = [product["name"] for product in products]
    ids = [product["id"] for product in products]
    expected = list(
        zip(
            ids, map(sequential.base_slug, names), sequential.assign_unique_slugs(names)
        )
    )
    assert collect_sorted_tuples(catalog.unique_slugs(spark, data_dir)) == expected
