"""Customer history from extracts in any order, against runs told one customer at a time."""

import datetime as dt
import itertools
import random

from spokewise.plans.history import customer_history, take_in_extract

DAYS = [dt.date(2021 + i, 1, 1) for i in range(4)]


def expected(extracts):
    out = set()
    for customer in {c for rows in extracts.values() for c in rows}:
        told = [extracts[day].get(customer) for day in DAYS]
        start = 0
        for same, run in itertools.groupby(told):
            n = len(list(run))
            if same is not None:
                out.add((customer, DAYS[start], DAYS[start + n] if start + n < len(DAYS) else None, *same))
            start += n
    return out


def test_history_does_not_depend_on_the_order_of_extracts(spark, tmp_path):
    rng = random.Random(4)
    # Made-up customers who move, lose their state or are missing from an extract.
    extracts = {day: {c: (rng.choice(["Ayton", "Beeville"]), rng.choice(["NY", None])) for c in range(40) if rng.random() < 0.8}
                for day in DAYS}
    for i, order in enumerate([DAYS, [DAYS[2], DAYS[0], DAYS[3], DAYS[2], DAYS[1], DAYS[0]]]):
        folder = str(tmp_path / str(i))
        for day in order:
            rows = [(c, "A", "B", *told) for c, told in extracts[day].items()]
            table = spark.createDataFrame(rows + rows[:3], "customer_id long, first_name string, last_name string, city string, state string")
            take_in_extract(spark, folder, table, day)
        found = customer_history(spark, folder).select("customer_id", "valid_from", "valid_to", "city", "state").collect()
        assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == expected(extracts)


def test_an_extract_without_customers_ends_all_runs(spark, tmp_path):
    table = spark.createDataFrame([(1, "A", "B")], "customer_id long, first_name string, last_name string")
    for rows, day in ((table, DAYS[0]), (table, DAYS[2]), (table.limit(0), DAYS[1])):
        take_in_extract(spark, str(tmp_path), rows, day)
    assert {(r.valid_from, r.valid_to) for r in customer_history(spark, str(tmp_path)).collect()} == {
        (DAYS[0], DAYS[1]), (DAYS[2], None)}
