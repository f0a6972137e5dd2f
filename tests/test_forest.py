import numpy as np
import pytest

from spokewise.operators import forest
from spokewise.operators.forest import ForestParams, grow_forest


def _rows(spark, rows):
    return spark.createDataFrame(rows, "features array<double>, label double, weight double").repartition(3)


def test_trees_find_every_step_of_the_label(spark):
    # Made-up rows: the label is fixed by a number and by an indicator that is 1 on a twentieth of the rows.
    rows = [([float(i % 30), float(i % 20 == 7), 3.0], 100.0 * (i % 30 > 19) + 10.0 * (i % 20 == 7), 1.0)
            for i in range(2000)]
    data = _rows(spark, rows)
    model = grow_forest(data, ForestParams(num_trees=7, max_depth=4))
    got = data.select("label", model.predict("features").alias("p")).collect()
    assert len(got) == 2000 and all(r.p == pytest.approx(r.label, abs=1e-9) for r in got)
    assert model.importances.sum() == pytest.approx(1) and model.importances[2] == 0
    assert model.importances[0] > model.importances[1] > 0


def test_trees_are_the_same_however_many_are_grown_at_a_time(spark):
    rows = [([float(i % 11), float(i * 7 % 13)], float(i % 11 * (i * 7 % 13) > 30), 1.0 + i % 2) for i in range(600)]
    data = _rows(spark, rows)
    one, all_trees = (grow_forest(data, ForestParams(num_trees=4, max_depth=5, max_memory_mb=mb), 1, weighted=True)
                      for mb in (0, 1024))
    assert (one.feature == all_trees.feature).all() and np.allclose(one.value, all_trees.value)
    assert 0 <= one.value.min() and one.value.max() == 1


def test_work_per_row_follows_unusual_values_not_the_number_of_inputs():
    # Made-up indicators: each row has a 1 in one of 50 inputs.
    bins = forest.find_bins(np.eye(50), 32)
    assert bins.all == 50 and (bins.usual == 0).all()
