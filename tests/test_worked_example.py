"""Test features, labels and quality measure rates against hand-calculated values for six synthetic members."""

import pytest
from pyspark.sql import functions as F

from claimwright.functions.numeric import percent
from claimwright.operators.features import FEATURES
from claimwright.operators.measures import MEASURE_NAMES
from claimwright.plans import expectations, features, inputs, quality
from tests.sample_data import line, member, write_tables
from tests.support import read_csv_folder

MEMBERS = [
    member(
        "A", 67, "F", "Medicare Advantage", "000", diabetes=1, chf=1, hypertension=1
    ),
    member("B", 45, "M", "PPO", "001", diabetes=1, depression=1),
    member("C", 30, "F", "Medicaid MCO", "001", months=4, depression=1),
    member("D", 8, "M", "HMO", "000"),
    member("E", 58, "F", "HMO", "999", months=11, copd=1, ckd=1),
    member("F", 22, "M", "PPO", "000", months=5),
]
YEAR_1_CLAIMS = [
    line("A", 1, "inpatient", "9000", 40),
    line("A", 1, "pharmacy", "200", 50),
    line("A", 1, "pharmacy", "100", 80),
    line("B", 1, "emergency", "1400", 10),
    line("B", 1, "primary_care", "150", 20),
    line("C", 1, "outpatient", "600", 100),
    line("E", 1, "specialist", "300", 365),
]
YEAR_2_CLAIMS = [
    line("A", 2, "primary_care", "150", 5),
    line("A", 2, "specialist", "350", 15),
    line("A", 2, "inpatient", "12000", 200),
    *(line("A", 2, "pharmacy", "100", day) for day in (30, 30, 120, 210)),
    line("B", 2, "emergency", "1000", 60),
    line("B", 2, "primary_care", "200", 70),
    *(line("B", 2, "pharmacy", "50", day) for day in (1, 91, 181)),
    line("C", 2, "emergency", "1500", 33),
    line("E", 2, "inpatient", "8000", 150),
    line("F", 2, "outpatient", "500", 300),
    line("stranger", 2, "inpatient", "99999", 1),
]
AREAS = [("000", 0.2, 0.18, 0.12, 0.86), ("001", 0.5, 0.45, 0.3, 0.65)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"),
        members=MEMBERS,
        claims=YEAR_1_CLAIMS + YEAR_2_CLAIMS,
        sdoh=AREAS,
    )


def test_features_and_label(spark, data_dir):
    features_df = features.member_features(spark, data_dir)
    assert features_df.columns == [
        "member_id",
        *FEATURES,
        "y2_total_paid",
        "target_high_cost_y2",
    ]
    feature_cols = [
        "y1_total_paid",
        "y1_claim_count",
        "y1_avg_claim",
        "y1_max_claim",
        "condition_count",
        "adi_proxy",
    ]
    assert sorted(
        features_df.select(
            "member_id", *feature_cols, "y2_total_paid", "target_high_cost_y2"
        ).collect()
    ) == [
        ("A", 9300, 3, 3100, 9000, 3, 0.2, 12900, 1),
        ("B", 1550, 2, 775, 1400, 2, 0.5, 1350, 0),
        ("C", 600, 1, 600, 600, 1, 0.5, 1500, 0),
        ("D", 0, 0, 0, 0, 0, 0.2, 0, 0),
        ("E", 300, 1, 300, 300, 2, None, 8000, 0),
        ("F", 0, 0, 0, 0, 0, 0.2, 500, 0),
    ]


def test_year_2_does_not_leak_into_features_and_zero_threshold_labels_all_positive(
    spark, data_dir, tmp_path
):
    year_1_only_dir = write_tables(
        tmp_path, members=MEMBERS, claims=YEAR_1_CLAIMS, sdoh=AREAS
    )
    baseline_rows = sorted(features.feature_vectors(spark, data_dir).collect())
    year_1_only_rows = sorted(
        features.feature_vectors(spark, year_1_only_dir).collect()
    )
    assert [row.member_id for row in baseline_rows] == list("ABCDF")
    assert [row.features for row in baseline_rows] == [
        row.features for row in year_1_only_rows
    ]
    assert {row.label for row in year_1_only_rows} == {1}


def test_expected_cost(spark, data_dir):
    actual = [
        row.expected_cost
        for row in sorted(expectations.expected_cost(spark, data_dir).collect())
    ]
    assert actual == pytest.approx([21378.7392, 5279.625, 2340, 1344, None, 1344])


def test_overall_report_is_written_and_overwritten_on_rerun(spark, data_dir, tmp_path):
    def run_report(**options):
        quality.quality_measures(spark, data_dir, str(tmp_path), **options)
        header, rows = read_csv_folder(tmp_path / "quality_measures_overall.csv")
        assert header == ["measure", "eligible_population", "numerator", "rate_pct"]
        assert tuple(row[0] for row in rows) == MEASURE_NAMES
        return [
            f"{numerator}/{eligible}={rate}" for _, eligible, numerator, rate in rows
        ]

    assert run_report() == ["1/2=50.0", "1/2=50.0", "2/3=66.7", "1/2=50.0", "1/4=25.0"]
    assert run_report(plan_year=1) == [
        "0/2=0.0",
        "0/1=0.0",
        "1/1=100.0",
        "1/2=50.0",
        "0/4=0.0",
    ]


def test_report_by_plan(spark, data_dir, tmp_path, as_if_large):
    quality.quality_measures_by_plan(spark, data_dir, str(tmp_path))
    _, rows = read_csv_folder(tmp_path / "quality_measures_by_plan.csv")
    expected = {
        "HMO": "0/0 0/1 0/0 0/0 0/1",
        "Medicaid MCO": "0/0 0/0 0/1 0/1 0/1",
        "Medicare Advantage": "1/1 1/1 1/1 0/0 1/1",
        "PPO": "0/1 0/0 1/1 1/1 0/1",
    }
    assert [
        (plan, measure, f"{numerator}/{eligible}")
        for plan, measure, eligible, numerator, _ in rows
    ] == [
        (plan, *measure_ratio)
        for plan, ratios in expected.items()
        for measure_ratio in zip(MEASURE_NAMES, ratios.split())
    ]
    assert all((rate == "") == (eligible == "0") for _, _, eligible, _, rate in rows)


def test_cohort_rule_year_and_category_are_configurable(spark, data_dir):
    claims_df = inputs.cohort_claims(
        spark, data_dir, "age >= 45 AND sex = 'F'", plan_year=1, category=None
    )
    assert sorted(row.member_id for row in claims_df.collect()) == list("AAAE")


@pytest.mark.parametrize(
    ("part", "whole", "rate"),
    [(1, 16, 6.2), (3, 16, 18.8), (1, 2000, 0.0), (3, 2000, 0.2), (0, 0, None)],
)
def test_percent_rounds_half_to_even(spark, part, whole, rate):
    assert spark.range(1).select(percent(F.lit(part), F.lit(whole))).first()[0] == rate
