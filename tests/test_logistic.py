import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from claimwright.models import passes
from claimwright.models.logistic import LogisticBaseline
from claimwright.models.moments import (
    compute_moments,
    pairwise_correlations,
    standardized,
)
from claimwright.operators.features import FEATURES
from claimwright.plans import training
from claimwright.plans.features import standardize
from claimwright.vocabulary import AREA_INDICES, CONDITION_FLAGS
from tests.support import (
    assert_beats_prior_spend,
    fit_reference_logistic,
    reference_feature_table,
    pairwise_auc,
    read_csv_folder,
    join_features,
)


def standardized_scores(pdf, train_pdf, features):
    mean = train_pdf[features].mean()
    std = train_pdf[features].std(ddof=0).replace(0, 1)
    _, predict = fit_reference_logistic(
        (train_pdf[features] - mean) / std, train_pdf.label
    )
    return pytest.approx(predict((pdf[features] - mean) / std), abs=1e-6, nan_ok=True)


@pytest.fixture(scope="module")
def toy(spark):
    return spark.range(2000, numPartitions=9).selectExpr(
        "randn(1) AS a",
        "exp(3 * randn(100)) AS b",
        "a + b AS total",
        "0.1D AS constant",
        "int(a + randn(200) > 1) AS label",
    )


def test_baseline_matches_reference_fit_on_training_set(spark, any_dir):
    pdf = join_features(training.logistic_baseline(spark, any_dir), any_dir)
    assert pdf.score.to_numpy() == standardized_scores(
        pdf, pdf[pdf.split == "train"], list(FEATURES)
    )
    assert (pdf.predicted == (pdf.score > 0.5)).all()
    assert_beats_prior_spend(pdf)


def test_standardization_uses_only_training_statistics(spark, any_dir):
    actual = standardize(spark, any_dir).toPandas().set_index("member_id").sort_index()
    raw_pdf = reference_feature_table(any_dir).dropna()[list(FEATURES)]
    train_pdf = raw_pdf[actual.split == "train"]
    expected = (raw_pdf - train_pdf.mean()) / train_pdf.std(ddof=0)
    np.testing.assert_allclose(actual[list(FEATURES)], expected, atol=1e-9)


def test_weights_match_reference_coefficients(spark, any_dir):
    actual = (
        training.logistic_risk_drivers(spark, any_dir).toPandas().set_index("feature")
    )
    members = reference_feature_table(any_dir).dropna()
    values = members[list(FEATURES)]
    coefficients, _ = fit_reference_logistic(
        (values - values.mean()) / values.std(ddof=0), members.target_high_cost_y2
    )
    assert actual.weight[["intercept", *FEATURES]].to_numpy() == pytest.approx(
        coefficients, abs=1e-5
    )
    assert actual["mean"][list(FEATURES)].to_numpy() == pytest.approx(
        values.mean().to_numpy()
    )
    assert actual.scale[list(FEATURES)].to_numpy() == pytest.approx(
        values.std(ddof=0).to_numpy()
    )
    assert actual.loc["intercept", ["mean", "scale"]].isna().all()


def test_ablation_fits_both_models_and_reports_auc(spark, medium_dir, tmp_path):
    pdf = join_features(
        training.sdoh_ablation(spark, medium_dir, str(tmp_path)), medium_dir
    )
    train_pdf = pdf[pdf.split == "train"]
    test_pdf = pdf[pdf.split == "test"]
    non_area_features = [name for name in FEATURES if name not in AREA_INDICES]
    assert pdf.score_with.to_numpy() == standardized_scores(
        pdf, train_pdf, list(FEATURES)
    )
    assert pdf.score_without.to_numpy() == standardized_scores(
        pdf, train_pdf, non_area_features
    )
    assert (pdf.thin_history == (pdf.months_enrolled_y1 < 6)).all()

    _, report = read_csv_folder(tmp_path / "area_ablation_auc.csv")
    assert len(report) == 4
    for model, thin_history, *_, auc in report:
        segment = test_pdf[test_pdf.thin_history == (thin_history == "true")]
        assert float(auc) == pytest.approx(pairwise_auc(segment.label, segment[model]))


def test_cold_start_trains_on_established_members_without_claims_features(
    spark, any_dir
):
    actual = (
        training.cold_start_model(spark, any_dir)
        .toPandas()
        .set_index("member_id")
        .sort_index()
    )
    members = reference_feature_table(any_dir).rename(
        columns={"target_high_cost_y2": "label"}
    )
    features = ["age", *CONDITION_FLAGS, *FEATURES[20:]]
    new_members = members[members.months_enrolled_y1 < 6]
    established = members[members.months_enrolled_y1 >= 6]
    assert actual.label.to_dict() == new_members.label.to_dict()
    assert actual.score.isna().any()
    assert actual.score.to_numpy() == standardized_scores(
        new_members, established.dropna(subset=features), features
    )


def test_matches_mllib_with_tree_aggregation(toy, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 2)
    features = ["a", "b", "total", "constant"]
    model = LogisticBaseline(inputCols=features).fit(toy)

    assembler = VectorAssembler(inputCols=features, outputCol="features")
    scaled_df = assembler.transform(standardized(toy, compute_moments(toy, features)))
    mllib = LogisticRegression(
        regParam=1 / 2000, standardization=False, tol=1e-12, maxIter=500
    ).fit(scaled_df)
    assert [model.intercept, *model.weights] == pytest.approx(
        [mllib.intercept, *mllib.coefficients], abs=1e-4
    )
    assert model.weights[3] == 0


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_fit_predicts_that_class(toy, label):
    model = LogisticBaseline(inputCols=["a", "b"]).fit(toy.where(f"label = {label}"))
    assert model.transform(toy).toPandas().score.to_numpy() == pytest.approx(
        label, abs=1e-6
    )


def test_converges_on_separable_classes(toy):
    separable_df = toy.selectExpr("a", "b", "int(b > 200) AS label")
    pdf = (
        LogisticBaseline(inputCols=["a", "b"])
        .fit(separable_df)
        .transform(separable_df)
        .toPandas()
    )
    assert pdf.score.to_numpy() == standardized_scores(pdf, pdf, ["a", "b"])


def test_supports_pipeline_save_and_load(toy, tmp_path):
    Pipeline(stages=[LogisticBaseline(inputCols=["a", "b"])]).save(
        str(tmp_path / "unfitted")
    )
    model = Pipeline.load(str(tmp_path / "unfitted")).fit(toy)
    model.save(str(tmp_path / "fitted"))
    assert (
        PipelineModel.load(str(tmp_path / "fitted")).transform(toy).collect()
        == model.transform(toy).collect()
    )


def test_correlation_is_shift_and_scale_invariant_and_null_for_constant_column(toy):
    df = toy.selectExpr("a", "1e9 + a AS shifted", "a * 1e-9 AS tiny", "constant")
    correlations = {
        row[:2]: row.correlation
        for row in pairwise_correlations(df, df.columns).collect()
    }
    assert (correlations["a", "shifted"], correlations["a", "tiny"]) == pytest.approx(
        (1, 1), abs=1e-9
    )
    assert correlations["a", "constant"] is None
