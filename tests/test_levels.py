import numpy as np
import pandas as pd
import pytest

from claimwright.cli import main
from claimwright.levels import DEFAULT_LEVELS, Levels, display_name
from claimwright.models import boosting, scorecards
from claimwright.models.storage import load_model
from claimwright.operators.discovery import discover_levels
from claimwright.plans import campaign, estimates, features, scoring, splines, training
from claimwright.sources.schemas import CORE_TABLES
from claimwright.sources.tables import read_table, read_tables, table_path
from tests.sample_data import line, member, write_tables
from tests.support import assert_same_rows

# Synthetic replacements for the default levels, chosen to be problematic in column names or SQL.
CUSTOM_LEVELS = Levels(
    ("Gold 2.0", "type", "O'Neil `100%2E`, é", "${plan} a\\b"),
    ("emergency", "inpatient", "day.care", "drug's", 'G.P. "visit"', "other"),
)
CUSTOM_FEATURE_MAP = dict(zip(DEFAULT_LEVELS.features, CUSTOM_LEVELS.features))


@pytest.fixture(scope="module")
def renamed_dir(spark, small_dir, tmp_path_factory):
    """Write a copy of the small dataset with plans and categories renamed to the custom levels."""
    data_dir = str(tmp_path_factory.mktemp("renamed"))
    level_map = dict(
        zip(
            (*DEFAULT_LEVELS.plans, *DEFAULT_LEVELS.categories),
            (*CUSTOM_LEVELS.plans, *CUSTOM_LEVELS.categories),
        )
    )
    for table in CORE_TABLES:
        renamed_df = read_table(spark, small_dir, table).replace(
            {"other": "unlisted"} | level_map
        )
        renamed_df.write.parquet(table_path(data_dir, table))
    read_table(spark, small_dir, "hinge_terms").replace(
        CUSTOM_FEATURE_MAP
    ).write.parquet(table_path(data_dir, "hinge_terms"))
    return data_dir


def test_levels_round_trip_through_feature_names():
    assert Levels.of_features(CUSTOM_LEVELS.features) == CUSTOM_LEVELS
    assert Levels.of_features(DEFAULT_LEVELS.features) == DEFAULT_LEVELS


def test_levels_differing_only_by_case_get_distinct_columns(spark, tmp_path):
    levels = Levels(
        ("hmo", "HMO", "Hmo", "hmo%#2", "ſ", "S", "İ", "i"), ("PHARMACY", "pharmacy")
    )
    assert Levels.of_features(levels.features) == levels
    assert {"plan_HMO", "y1_paid_pharmacy"} < set(levels.features)
    members = [member(str(i), plan_type=plan) for i, plan in enumerate(levels.plans)]
    claims = [line("0", 1, "PHARMACY", "1.00"), line("0", 1, "pharmacy", "20.00")]
    data_dir = write_tables(tmp_path, members=members, claims=claims, sdoh=[])
    actual = (
        features.member_features(spark, data_dir, levels=levels)
        .toPandas()
        .sort_values("member_id")
    )
    assert (actual[list(levels.plan_features)].to_numpy() == np.eye(len(members))).all()
    assert actual[list(levels.category_features)].sum().tolist() == [1, 20]


def test_duplicate_levels_are_rejected():
    with pytest.raises(ValueError, match="listed twice"):
        Levels(plans=("HMO", "HMO"))


def test_discovered_features_match_hand_computed_values(spark, tmp_path):
    """Category discovery ignores year-2 claims and null member IDs, but includes claims with unmatched member IDs."""
    claims = [
        line("A", 1, "lab", "10.00"),
        line("A", 1, "lab", "2.50"),
        line("A", 1, "Lab", "-0.50"),
    ]
    claims += [
        line("A", 1, None, "4.00"),
        line("A", 2, "later"),
        line(None, 1, "lost"),
        line("Z", 1, "x-ray"),
    ]
    members = [
        member("A", 40, "M", "Gold", chf=1),
        member("B", None, "F", None, "999", months=0),
    ]
    data_dir = write_tables(
        tmp_path, members=members, claims=claims, sdoh=[("001", 0.5, 0.0, 0.0, 0.25)]
    )
    rows = features.discovered_features(spark, data_dir).collect()
    assert {
        row.feature: (row.feature_index, row.value)
        for row in rows
        if row.member_id == "A"
    } == {
        "age": (0, 40),
        "months_enrolled_y1": (1, 12),
        "cond_chf": (3, 1),
        "y1_total_paid": (8, 16),
        "y1_claim_count": (9, 4),
        "y1_avg_claim": (10, 4),
        "y1_max_claim": (11, 10),
        "y1_paid_Lab": (12, -0.5),
        "y1_paid_lab": (13, 12.5),
        "adi_proxy": (17, 0.5),
        "broadband_access_rate": (20, 0.25),
        "condition_count": (21, 1),
        "plan_Gold": (23, 1),
    }
    null_features = dict.fromkeys([0, 17, 18, 19, 20])
    assert {
        row.feature_index: row.value for row in rows if row.member_id == "B"
    } == null_features | {22: 1}
    tables = read_tables(spark, data_dir, "members", "claims")
    assert discover_levels(*tables, max_levels=4) == Levels(
        ("Gold",), ("Lab", "lab", "x-ray")
    )
    with pytest.raises(
        ValueError, match="3 categories and 1 plans, but at most 3 levels"
    ):
        discover_levels(*tables, max_levels=3)


def test_model_trains_on_discovered_levels(spark, renamed_dir, tmp_path):
    main(
        [
            "logistic_risk_drivers",
            renamed_dir,
            "--discover-levels",
            "--save",
            f"{tmp_path}/weights",
        ]
    )
    model_terms = {
        display_name(row.feature)
        for row in spark.read.parquet(f"{tmp_path}/weights").collect()
    }
    assert model_terms == {
        "intercept",
        *dict(features.discovered_feature_names(spark, renamed_dir).collect()).values(),
    }


def test_totals_include_unlisted_categories(spark, small_dir):
    subset_levels = Levels(("PPO",), ("pharmacy",))
    subset_pdf, full_pdf = (
        features.member_features(spark, small_dir, levels=levels)
        .toPandas()
        .set_index("member_id")
        .sort_index()
        for levels in (subset_levels, DEFAULT_LEVELS)
    )
    assert (
        list(subset_pdf.columns[:-2]) == list(subset_levels.features)
        and len(subset_levels.features) == 22
    )
    pd.testing.assert_frame_equal(subset_pdf, full_pdf[subset_pdf.columns])


@pytest.mark.parametrize(
    "job",
    [
        features.standardize,
        training.sdoh_ablation,
        training.cold_start_model,
        splines.next_year_risk_scores,
    ],
)
def test_renaming_levels_does_not_change_results(spark, small_dir, renamed_dir, job):
    default_pdf, custom_pdf = (
        result.toPandas().set_index("member_id").sort_index()
        for result in (
            job(spark, small_dir),
            job(spark, renamed_dir, levels=CUSTOM_LEVELS),
        )
    )
    assert len(default_pdf)
    pd.testing.assert_frame_equal(
        custom_pdf, default_pdf.rename(columns=CUSTOM_FEATURE_MAP)
    )


@pytest.mark.parametrize(
    ("job", "compiled"),
    [
        (scoring.hinge_basis, True),
        (scoring.hinge_basis, False),
        (scoring.stored_model_scores, True),
        (scoring.stored_model_scores, False),
        (scoring.stored_model_reasons, True),
        (scoring.stored_model_calibration, True),
        (scoring.stored_model_backtest, True),
    ],
)
def test_stored_models_support_custom_features(
    spark, small_dir, renamed_dir, monkeypatch, job, compiled
):
    if not compiled:
        monkeypatch.setattr(scorecards, "MAX_COMPILED_TERMS", 0)
    used_features = {
        term.feature for term in read_table(spark, renamed_dir, "hinge_terms").collect()
    }
    expected = job(spark, small_dir).replace(CUSTOM_FEATURE_MAP).collect()
    assert expected and used_features & (
        set(CUSTOM_LEVELS.features) - set(DEFAULT_LEVELS.features)
    )
    assert_same_rows(job(spark, renamed_dir, levels=CUSTOM_LEVELS).collect(), expected)


def test_approx_knots_cover_custom_features(spark, renamed_dir):
    knots = estimates.approx_knot_grid(
        spark, renamed_dir, levels=CUSTOM_LEVELS
    ).collect()
    assert {row.feature for row in knots} == set(CUSTOM_LEVELS.features)


def test_saved_models_preserve_levels(spark, renamed_dir, tmp_path, monkeypatch):
    # The full 300 trees are tested with the boosting jobs.
    monkeypatch.setattr(boosting, "N_TREES", 2)
    level_args = [
        "--plans",
        *CUSTOM_LEVELS.plans,
        "--categories",
        *CUSTOM_LEVELS.categories,
    ]
    main(["annual_report_run", renamed_dir, "--out-dir", str(tmp_path), *level_args])
    members = features.member_features(spark, renamed_dir, levels=CUSTOM_LEVELS)
    for name in ("baseline_logreg", "gradient_boosting", "mars"):
        model = load_model(spark, f"{tmp_path}/models/{name}")
        assert model.getInputCols() == list(CUSTOM_LEVELS.features)
        scores = scoring.saved_model_scores(
            spark, renamed_dir, f"{tmp_path}/models/{name}"
        )
        assert sorted(scores.collect()) == sorted(
            model.transform(members).select(*scores.columns).collect()
        )


def test_campaign_supports_custom_levels(spark, renamed_dir, monkeypatch):
    monkeypatch.setattr(boosting, "N_TREES", 2)
    pdf = campaign.outreach_campaign_run(
        spark, renamed_dir, levels=CUSTOM_LEVELS
    ).toPandas()
    assert pdf.list_rank.count() == pdf.score.count() // 20 > 0
