"""Test report ties and boundary cases against hand-calculated values for the worked example's six synthetic members.

Their year-2 totals are A 12,900, E 8,000, C 1,500, B 1,350, F 500 and D 0, so only A is high-cost.
"""

import math

import pytest
from claimwright.plans import JOBS
from tests.sample_data import START_TIME, line, member, write_tables
from tests.test_worked_example import AREAS, MEMBERS, YEAR_1_CLAIMS, YEAR_2_CLAIMS

SCORES = {
    "tied": {"A": 0.5, "B": 0.5, "C": 0.2, "D": math.nan},
    "wrong": {"B": 9.0, "F": 9.0, "A": 1.0},
}
TERMS = [
    (1, "card", "intercept", 0.0, 0, -1.0),
    (2, "card", "age", 45.0, 1, 0.5),
    (3, "card", "adi_proxy", 0.0, 1, 2.0),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    pharmacy_fills = [(1, "B"), (2, "C"), (3, "C"), (4, "C"), (4, "C")]
    return write_tables(
        tmp_path_factory.mktemp("reports"),
        members=MEMBERS,
        claims=YEAR_1_CLAIMS + YEAR_2_CLAIMS,
        sdoh=AREAS,
        external_scores=[
            (member_id, model, score)
            for model, scores in SCORES.items()
            for member_id, score in scores.items()
        ],
        hinge_terms=TERMS,
        late_claims=[
            (line_id, START_TIME, *line(member_id, category="pharmacy"))
            for line_id, member_id in pharmacy_fills
        ],
        member_updates=[
            (1, START_TIME, "upsert", *member("B", diabetes=1)),
            (2, START_TIME, "delete", *member("E")),
        ],
    )


def test_reasons_only_include_members_with_probability_above_half(spark, data_dir):
    reasons_df = JOBS["stored_model_reasons"](spark, data_dir).drop("model", "score")
    assert sorted(reasons_df.collect()) == [
        ("A", 1, "age", 67, 11),
        ("A", 2, "adi_proxy", 0.2, 0.4),
    ]
