"""Records of one person, and what a campaign brings, against plain versions. All people in here are made up."""

import math
import os
import unicodedata

import duckdb
import pytest

from spokewise.operators.graph import connected
from spokewise.plans.campaigns import campaign_effect
from spokewise.plans.identities import customer_identities, identities_of

COLUMNS = "customer_id long, first_name string, last_name string, phone string, email string, zip_code string"


def expected_people(rows):
    """Union of records that share a key, one key after another."""
    plain = lambda t: unicodedata.normalize("NFC", t).strip().lower() if t else ""
    person, first = {r[0]: r[0] for r in rows}, {}

    def root(i):
        while person[i] != i:
            i = person[i]
        return i

    for i, *texts in rows:
        given, family, phone, email, code = map(plain, texts)
        for key in ((email,), (given, family, phone, 0), (given, family, code, 1)):
            if "" not in key:
                a, b = sorted((root(i), root(first.setdefault(key, i))))
                person[b] = a
    groups = [root(i) for i in person]
    return {i: (root(i), groups.count(root(i))) for i in person}


def test_people_equal_a_union_of_records(spark, odd_dir):
    rows = duckdb.sql(f"SELECT DISTINCT {', '.join(c.split()[0] for c in COLUMNS.split(', '))} "
                      f"FROM '{os.path.join(odd_dir, 'customers.parquet')}'").fetchall()
    assert {r[0]: r[1:] for r in map(tuple, customer_identities(spark, odd_dir).collect())} == expected_people(rows)


def test_links_carry_on_and_blank_values_do_not_match(spark):
    rows = [(9, "Zoe\u0301", "Roe", "1", "a@x.test", None), (5, " zo\u00e9", "ROE ", "1", "b@x.test", "07"), (7, "Al", "Poe", None, "B@X.test", "1"),
            (2, "al", "poe", None, None, "1"), (1, "Al", "Poe", None, None, None), (3, "Al", "Poe", "", "", " ")]
    got = {r[0]: r[1:] for r in map(tuple, identities_of(spark.createDataFrame(rows + rows[:1], COLUMNS)).collect())}
    assert got == {9: (2, 4), 5: (2, 4), 7: (2, 4), 2: (2, 4), 1: (1, 1), 3: (3, 1)}


def test_long_chains_are_one_group(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {r.node: r.group for r in connected(chain).collect()} == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}
    assert connected(chain.limit(0)).count() == 0


def test_campaign_effect(spark):
    rows = [("control", i < 20) for i in range(100)] + [("A", i < 45) for i in range(90)]
    got = {r.variant: r for r in campaign_effect(spark.createDataFrame(rows, "variant string, returned boolean")).collect()}
    error = 1.96 * math.sqrt(0.25 / 90 + 0.16 / 100)
    assert got["A"][4:] == pytest.approx((0.3, 0.3 - error, 0.3 + error, True))
    assert got["control"][1:] == (100, 20, 0.2, None, None, None, None)
    assert got["B"][1:] == (0, 0, None, None, None, None, None)
