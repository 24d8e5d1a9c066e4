import pytest

from claimwright.models.boosting import BoostedTrees
from tests.support import count_scanned_rows


def test_feature_importances_come_from_fitted_model_without_scanning_data(spark):
    """Risk is 0.3 + 0.3 a + 0.1 b for two balanced binary features, which a single depth-2 tree fits exactly."""
    train_df = spark.range(4000).selectExpr(
        "id AS member_id",
        "id % 2 AS a",
        "id DIV 2 % 2 AS b",
        "int(id DIV 4 % 10 < 3 + 3 * a + b) AS label",
    )
    model = BoostedTrees(inputCols=["a", "b"], maxIter=1, maxDepth=2, rowShare=1).fit(
        train_df
    )
    importances = {}
    assert (
        count_scanned_rows(spark, lambda: importances.update(model.top_features(spark)))
        == 0
    )
    assert importances == pytest.approx({"a": 0.9, "b": 0.1})
