"""Check each step of the spline jobs against least squares on the full member-by-hinge design matrix."""

from decimal import Decimal, localcontext
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimwright.models import tuning
from claimwright.models.hinge_search import Hinge, generalized_cv
from claimwright.models.knots import find_candidate_knots
from claimwright.models.mars import MarsClassifier, MarsModel, format_hinge
from claimwright.operators.features import FEATURES
from claimwright.operators.splits import with_folds
from claimwright.plans import splines
from claimwright.plans.features_sql import KNOT_GRID_SQL
from tests.sample_data import POOLED, make_edge_case_tables, member, write_tables
from tests.support import (
    assert_beats_prior_spend,
    assert_same_rows,
    fit_reference_logistic,
    reference_feature_table,
    pairwise_auc,
    run_sql,
    join_features,
)


def build_hinge_basis(members, hinges):
    distances = [
        (members[feature].to_numpy() - knot) * direction
        for feature, knot, direction in hinges
    ]
    return np.reshape(distances, (len(hinges), len(members))).T.clip(min=0)


def dense_squared_error(members, hinges):
    design = build_hinge_basis(members, hinges)
    labels = members.target_high_cost_y2.to_numpy()
    design = design - design.mean(axis=0)
    labels = labels - labels.mean()
    basis, singular_values, _ = np.linalg.svd(
        design / np.maximum(np.linalg.norm(design, axis=0), 1e-9), full_matrices=False
    )
    return labels @ labels - np.sum((labels @ basis[:, singular_values > 1e-9]) ** 2)


def first_argmin(errors):
    return next(
        candidate
        for candidate, error in errors.items()
        if error <= min(errors.values()) * (1 + 1e-9)
    )


def make_hinge_pairs(knots):
    return [
        (feature, knot, direction) for feature, knot in knots for direction in (1, -1)
    ]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def search(request, spark):
    """Return the data directory, members with no missing values, and the forward and pruning steps."""
    data_dir = request.getfixturevalue(request.param)
    forward_steps = sorted(splines.mars_forward(spark, data_dir).collect())
    pruning_steps = sorted(splines.mars_prune(spark, data_dir).collect(), reverse=True)
    return (
        data_dir,
        reference_feature_table(data_dir).dropna(),
        forward_steps,
        pruning_steps,
    )


def test_each_forward_step_selects_lowest_sse_hinge_pair(search):
    data_dir, members, forward_steps, _ = search
    _, candidates = run_sql(
        data_dir,
        f"SELECT feature, knot FROM ({KNOT_GRID_SQL}) ORDER BY feature_index, knot_no",
    )
    assert len(forward_steps) == 13
    assert forward_steps[0] == (
        0,
        None,
        None,
        pytest.approx(dense_squared_error(members, [])),
    )
    selected = []
    for step in forward_steps[1:]:
        errors = {
            knot: dense_squared_error(members, make_hinge_pairs([*selected, knot]))
            for knot in candidates
            if knot not in selected
        }
        feature, knot = first_argmin(errors)
        selected.append((feature, knot))
        assert step.feature == feature
        assert (step.knot, step.sse) == pytest.approx(
            (knot, errors[feature, knot]), rel=1e-10
        )


def test_each_pruning_step_drops_the_least_useful_hinge(spark, search):
    data_dir, members, forward_steps, pruning_steps = search
    hinges_by_count = {
        24: make_hinge_pairs((step.feature, step.knot) for step in forward_steps[1:])
    }
    for previous_step, step in pairwise(pruning_steps):
        hinges = hinges_by_count[previous_step.n_hinges]
        errors = {
            hinge: dense_squared_error(
                members, [other for other in hinges if other != hinge]
            )
            for hinge in hinges
        }
        dropped = first_argmin(errors)
        hinges_by_count[step.n_hinges] = [hinge for hinge in hinges if hinge != dropped]
        gcv_factor = (1 - (1 + 2.5 * step.n_hinges) / len(members)) ** -2
        assert step[1:6] == pytest.approx(
            (*dropped, errors[dropped], errors[dropped] / len(members) * gcv_factor)
        )

    [chosen_step] = [step for step in pruning_steps if step.chosen]
    assert chosen_step.gcv == min(step.gcv for step in pruning_steps)
    thresholds = sorted(splines.mars_risk_thresholds(spark, data_dir).collect())
    assert [
        (row.feature, row.knot, row.direction) for row in thresholds
    ] == hinges_by_count[chosen_step.n_hinges]
    assert all(FEATURES[row.feature_index] == row.feature for row in thresholds)


def high_precision_squared_error(members, hinges):
    """Compute the least-squares SSE using Gram-Schmidt orthogonalization at 60-digit precision."""
    to_decimals = np.vectorize(Decimal, otypes=[object])
    with localcontext(prec=60):
        columns = [
            (to_decimals(members[feature]) - Decimal(knot)) * direction
            for feature, knot, direction in hinges
        ]
        basis = []
        for column in [
            to_decimals(np.ones(len(members))),
            *columns,
            to_decimals(members.target_high_cost_y2),
        ]:
            column = np.maximum(column, Decimal(0))
            for basis_vector in basis:
                column = column - basis_vector * (basis_vector @ column)
            if column @ column > 1e-40:
                basis.append(column / (column @ column).sqrt())
        return float(column @ column)


def test_sse_is_numerically_stable_with_extreme_outlier(spark, tmp_path):
    tables = make_edge_case_tables()
    roster = [member(POOLED) if row[0] == POOLED else row for row in tables["members"]]
    claims = [
        (*row[:3], row[3] * 10**6, row[4]) if row[0] == POOLED and row[3] else row
        for row in tables["claims"]
    ]
    data_dir = write_tables(
        tmp_path, members=roster, claims=claims, sdoh=tables["sdoh"]
    )
    members = reference_feature_table(data_dir).dropna()
    hinges = []
    for step in sorted(splines.mars_forward(spark, data_dir).collect())[1:]:
        hinges += make_hinge_pairs([(step.feature, step.knot)])
        assert step.sse == pytest.approx(
            high_precision_squared_error(members, hinges), rel=1e-9
        )
    for step in sorted(splines.mars_prune(spark, data_dir).collect(), reverse=True)[1:]:
        hinges.remove(step[1:4])
        assert step.sse == pytest.approx(
            high_precision_squared_error(members, hinges), rel=1e-9
        )


def test_classifier_fits_on_training_split_only(spark, any_dir):
    rows = join_features(splines.mars_classifier(spark, any_dir), any_dir)
    train_rows = rows[rows.split == "train"]
    hinges = (
        MarsClassifier()
        .fit(spark.createDataFrame(train_rows[[*FEATURES, "label"]]))
        .hinges
    )
    _, predict = fit_reference_logistic(
        build_hinge_basis(train_rows, hinges), train_rows.label
    )
    assert rows.score.to_numpy() == pytest.approx(
        predict(build_hinge_basis(rows, hinges)), abs=1e-6
    )
    assert_beats_prior_spend(rows)


def test_next_year_scores_use_year_2_features_and_saved_model(
    spark, awkward_dir, tmp_path
):
    actual = splines.next_year_risk_scores(
        spark, awkward_dir, str(tmp_path / "out")
    ).toPandas()
    model = MarsModel.load(str(tmp_path / "out" / "spline_model"))
    assert model.getInputCols() == list(FEATURES)

    tables = make_edge_case_tables()
    year_2_dir = write_tables(
        tmp_path,
        members=[
            (member_id, None if age is None else age + 1, sex, plan, zip3, 12, *flags)
            for member_id, age, sex, plan, zip3, _, *flags in tables["members"]
        ],
        claims=[(row[0], 1, *row[2:]) for row in tables["claims"] if row[1] == 2],
        sdoh=tables["sdoh"],
    )
    members = reference_feature_table(awkward_dir).dropna()
    year_2_features = reference_feature_table(year_2_dir)
    _, predict = fit_reference_logistic(
        build_hinge_basis(members, model.hinges), members.target_high_cost_y2
    )
    expected = np.where(
        year_2_features.isna().any(axis=1),
        np.nan,
        predict(build_hinge_basis(year_2_features, model.hinges)),
    )
    assert actual.sort_values("member_id").score.to_numpy() == pytest.approx(
        expected, abs=1e-6, nan_ok=True
    )


def test_tuning_metrics_match_saved_held_out_scores(spark, medium_dir, tmp_path):
    cv_results = splines.mars_tuning(spark, medium_dir, str(tmp_path)).collect()
    scores = spark.read.parquet(str(tmp_path / "held_out_scores.parquet")).toPandas()
    members = reference_feature_table(medium_dir).dropna()
    assert sorted(row[:3] for row in cv_results) == [
        (terms, penalty, len(members)) for terms in (12, 24) for penalty in (2, 3)
    ]
    assert (scores.groupby("member_id").fold.nunique() == 1).all()
    for row in cv_results:
        folds = scores[
            (scores.max_terms == row.max_terms) & (scores.penalty == row.penalty)
        ].groupby("fold")
        assert row.fold_aucs == pytest.approx(
            [pairwise_auc(fold.label, fold.score) for _, fold in folds]
        )
        assert row.mean_auc == pytest.approx(np.mean(row.fold_aucs))
        assert row.mean_auc > pairwise_auc(
            members.target_high_cost_y2, members.y1_total_paid
        )
    assert [row for row in cv_results if row.best] == [
        max(cv_results, key=lambda r: (r.mean_auc, -r.max_terms, r.penalty))
    ]


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data with a noise feature and risk that is flat up to x = 50, then rises linearly."""
    return spark.range(20_200).selectExpr(
        "string(id) AS member_id",
        "double(id % 101) AS x",
        "rand(1) AS noise",
        "int(rand(200) < 0.05 + greatest(0, x - 50) / 60) AS label",
    )


def test_model_recovers_known_knot_and_round_trips_through_save_and_load(
    planted, tmp_path
):
    model = MarsClassifier(inputCols=["noise", "x"], maxTerms=2).fit(planted)
    assert model.describe() == ["x: h(x1 - 50)"]
    model.save(str(tmp_path / "model"))
    loaded = MarsModel.load(str(tmp_path / "model"))
    assert (loaded.hinges, loaded.gcv) == (model.hinges, model.gcv)
    assert loaded.transform(planted).collect() == model.transform(planted).collect()


def test_fold_model_matches_model_fitted_without_that_fold(planted):
    folds_df = with_folds(planted, 3)
    params = tuning.Hyperparameters(6, 0)
    models = tuning.fit_fold_models(
        folds_df, ["noise", "x"], 3, [tuning.Hyperparameters(0, 3), params]
    )
    fold_model = models[2, params]
    reference_model = MarsClassifier(
        inputCols=["noise", "x"], maxTerms=6, penalty=0
    ).fit(folds_df.where("fold != 2"))
    assert fold_model.hinges == reference_model.hinges
    assert fold_model.weights == pytest.approx(reference_model.weights, abs=1e-6)

    held_out = tuning.held_out_scores(folds_df, models).where(
        "fold = 2 AND max_terms = 6"
    )
    expected = fold_model.transform(folds_df.where("fold = 2"))
    assert_same_rows(
        held_out.select("member_id", "score").collect(),
        expected.select("member_id", "score").collect(),
    )


def test_model_is_intercept_only_without_candidate_knots(planted):
    members = planted.withColumn("x", F.lit(1.0))
    model = MarsClassifier(inputCols=["x"]).fit(members)
    rows = model.transform(members).toPandas()
    assert model.hinges == []
    assert rows.score.to_numpy() == pytest.approx(rows.label.mean())


def test_single_class_model_has_no_hinges(planted):
    model = MarsClassifier(inputCols=["x"]).fit(planted.where("label = 1"))
    assert model.hinges == [] and model.transform(planted).first().predicted == 1


def test_rare_binary_feature_has_no_candidate_knots(spark):
    members = spark.range(101).selectExpr(
        "id AS x", "int(id < 5) AS rare", "int(id < 40) AS common"
    )
    assert find_candidate_knots(members, members.columns, 3) == {
        "x": [10, 50, 90],
        "rare": [],
        "common": [0, 1],
    }


def test_gcv():
    assert generalized_cv(10, 100, 2, 3) == pytest.approx(0.113173, abs=1e-6)
    assert generalized_cv(10, 6, 2, 3) == np.inf


@pytest.mark.parametrize(
    ("knot", "direction", "text"),
    [
        (-0.0, 1, "h(x0 - 0)"),
        (52.0, -1, "h(52 - x0)"),
        (0.37, 1, "h(x0 - 0.37)"),
        (112.5, 1, "h(x0 - 112)"),
        (999.6, 1, "h(x0 - 1e+03)"),
        (2481.07, -1, "h(2.48e+03 - x0)"),
        (0.00001234, 1, "h(x0 - 1.23e-05)"),
    ],
)
def test_format_hinge(knot, direction, text):
    assert format_hinge(Hinge("age", knot, direction), FEATURES) == f"age: {text}"
