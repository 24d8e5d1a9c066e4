import math

import pytest

from claimwright.models import comparison
from claimwright.models.additive import AdditiveModel, Term

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


def test_scoring_caps_codegen_method_size_at_jit_limit(spark, monkeypatch):
    features = [f"x{i}" for i in range(45)]
    members = spark.range(3).selectExpr(
        "id AS member_id", "0 AS label", *(f"double(id) AS {name}" for name in features)
    )
    model = AdditiveModel(
        features,
        [Term(name, 0.0, 1.0, is_hinge=False) for name in features],
        [0, *[0.01] * 45],
    )
    observed_limits = []
    original_materialize = comparison.materialize

    def materialize_spy(df):
        observed_limits.append(int(spark.conf.get(METHOD_LIMIT_SETTING)))
        return original_materialize(df)

    monkeypatch.setattr(comparison, "materialize", materialize_spy)
    rows = comparison.score_members(members, {"one": model, "other": model}).collect()
    assert [row.score for row in rows] == pytest.approx(
        [1 / (1 + math.exp(-0.45 * row.member_id)) for row in rows]
    )
    assert (
        len(rows) == 6
        and observed_limits == [8000]
        and spark.conf.get(METHOD_LIMIT_SETTING, None) is None
    )
