import pandas as pd
import pytest

from claimwright.models import boosting
from claimwright.operators.measures import MEASURE_NAMES
from claimwright.plans import campaign, splines
from claimwright.plans.quality_sql import MEMBER_CARE_GAPS_SQL
from tests.support import run_sql


def test_outreach_list_uses_highest_lift_model(
    spark, medium_dir, tmp_path, monkeypatch
):
    # The full 300-tree model is covered by the boosting job tests.
    monkeypatch.setattr(boosting, "N_TREES", 5)
    result = (
        campaign.outreach_campaign_run(spark, medium_dir, str(tmp_path))
        .toPandas()
        .set_index("member_id")
    )

    lifts = pd.read_parquet(tmp_path / "model_lift.parquet").set_index("model").lift
    for model, test_df in pd.read_parquet(tmp_path / "test_scores.parquet").groupby(
        "model"
    ):
        top_5pct = test_df.sort_values(["score", "member_id"], ascending=[False, True])[
            : len(test_df) // 20
        ]
        assert lifts[model] == pytest.approx(
            top_5pct.label.mean() / test_df.label.mean()
        )
    assert set(result.model) == {lifts[list(campaign.CANDIDATES)].idxmax()}

    scored = result.dropna(subset="score").sort_values(
        ["score", "member_id"], ascending=[False, True]
    )
    outreach_ranks = (
        pd.read_parquet(tmp_path / "outreach_list.parquet")
        .set_index("member_id")
        .list_rank.to_dict()
    )
    assert (
        outreach_ranks
        == result.list_rank.dropna().to_dict()
        == dict(zip(scored.index, range(1, len(scored) // 20 + 1)))
    )

    spline_scores = (
        splines.next_year_risk_scores(spark, medium_dir)
        .toPandas()
        .set_index("member_id")
        .score.dropna()
    )
    assert set(spline_scores.index) == set(scored.index)
    assert len(
        outreach_ranks.keys() & set(spline_scores.nlargest(len(scored) // 10).index)
    ) >= 0.75 * len(outreach_ranks)

    expected_gaps = {row[:2] for row in run_sql(medium_dir, MEMBER_CARE_GAPS_SQL)[1]}
    for member_id, actual_gaps in result.open_gaps.items():
        assert list(actual_gaps) == [
            name for name in MEASURE_NAMES if (member_id, name) in expected_gaps
        ]
