import numpy as np

from claimwright.models import passes
from claimwright.models.passes import StatisticRequest, TrainingData


def test_rows_are_converted_once_for_all_passes(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 2)
    members = (
        spark.range(0, 1000, 1, 5)
        .filter("id >= 200")
        .selectExpr("id AS x", "id % 2 AS label")
    )
    calls = []
    original_map_in_arrow = type(members).mapInArrow
    monkeypatch.setattr(
        type(members),
        "mapInArrow",
        lambda *args: calls.append(args) or original_map_in_arrow(*args),
    )
    request = StatisticRequest(
        lambda features, labels: np.array([features.sum(), labels.sum()]), 2
    )
    with TrainingData(members, ["x"]) as data:
        assert [data.sum([request])[0].tolist() for _ in range(2)] == [
            [sum(range(200, 1000)), 400]
        ] * 2
    assert len(calls) == 1
