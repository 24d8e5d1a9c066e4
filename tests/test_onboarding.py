import json

import numpy as np
import pandas as pd
import pytest

from claimwright.levels import Levels, display_name
from claimwright.models import boosting
from claimwright.models.storage import load_model
from claimwright.plans import features_sql, inputs_sql, onboarding
from claimwright.sources.schemas import CORE_TABLES
from claimwright.sources.tables import MultilineFolder, read_table, table_path
from tests.sample_data import write_tables
from tests.support import (
    fit_reference_logistic,
    reference_feature_table,
    pairwise_auc,
    run_sql,
)


def read_report(report_dir):
    [report] = [
        json.loads(line)
        for part in report_dir.glob("part-*")
        for line in part.read_text().splitlines()
    ]
    return report


def build_hinge_basis(model, features):
    distances = (
        hinge.direction * (features[display_name(hinge.feature)] - hinge.knot)
        for hinge in model.hinges
    )
    return (
        np.array([np.maximum(0, values) for values in distances])
        .reshape(-1, len(features))
        .T
    )


def test_training_on_discovered_levels_matches_in_memory_reference(
    spark, awkward_dir, tmp_path, monkeypatch
):
    # The boosting job tests cover the full 300 trees.
    monkeypatch.setattr(boosting, "N_TREES", 3)
    scores = (
        onboarding.discovered_training_run(spark, awkward_dir, str(tmp_path))
        .toPandas()
        .set_index("member_id")
    )

    parsed_dir = str(tmp_path / "as_read")
    for table in CORE_TABLES:
        read_table(spark, MultilineFolder(tmp_path / "inputs"), table).write.parquet(
            table_path(parsed_dir, table)
        )
    feature_names = [
        name
        for _, name in sorted(
            run_sql(parsed_dir, features_sql.DISCOVERED_FEATURE_NAMES_SQL)[1]
        )
    ]
    assert {
        "plan_HMO",
        "plan_hmo",
        "plan_HMO ",
        "y1_paid_two\nlines",
        f"y1_paid_{'x' * 3000}",
    } < set(feature_names)
    assert set(scores.n_features) == {len(feature_names)} and scores.notna().all(
        axis=None
    )
    values = {
        (row[0], row[2]): row[3]
        for row in run_sql(parsed_dir, features_sql.DISCOVERED_FEATURES_SQL)[1]
    }
    # The empty member ID becomes null after the CSV round trip, so the SQL joins on member ID drop that member.
    values |= {
        (None, name): value
        for name, value in reference_feature_table(awkward_dir).loc[""].items()
        if name[:2] != "y1"
    }
    ids = [None if pd.isna(member_id) else member_id for member_id in scores.index]
    table = pd.DataFrame(
        [
            [values.get((member_id, name), 0.0) for name in feature_names]
            for member_id in ids
        ],
        columns=feature_names,
    )

    is_train = (scores.split == "train").to_numpy()
    labels = scores.label.to_numpy()
    scaled = (table - table[is_train].mean()) / table[is_train].std(ddof=0).replace(
        0, 1
    )
    models = {
        name: load_model(spark, f"{tmp_path}/models/{name}")
        for name in onboarding.SCORE_COLUMNS
    }
    for column, inputs in {
        "logistic_score": scaled,
        "mars_score": build_hinge_basis(models["mars"], table),
    }.items():
        _, predict = fit_reference_logistic(inputs[is_train], labels[is_train])
        assert scores[column].tolist() == pytest.approx(predict(inputs), abs=1e-4)

    report = read_report(tmp_path / "model_results.json")
    assert set(report["top_features"]) < set(feature_names)
    for name, column in onboarding.SCORE_COLUMNS.items():
        assert (
            list(
                map(
                    display_name,
                    Levels.of_features(models[name].getInputCols()).features,
                )
            )
            == feature_names
        )
        assert report[name]["roc_auc"] == pytest.approx(
            pairwise_auc(labels[~is_train], scores[column][~is_train]), abs=1e-4
        )


def test_new_book_is_scored_with_saved_model_and_evaluated_on_its_own_labels(
    spark, medium_dir, tmp_path
):
    scores = onboarding.new_book_scoring_run(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    scores = scores.set_index("member_id").sort_index()

    load_queries = {
        "members": inputs_sql.MEMBER_CSV_LOAD_SQL,
        "claims": inputs_sql.CLAIM_CSV_LOAD_SQL,
    }
    loaded = {
        table: run_sql(medium_dir, query)[1] for table, query in load_queries.items()
    }
    accepted = {
        table: [row[3:] for row in rows if row[2] == "ok"]
        for table, rows in loaded.items()
    }
    features = reference_feature_table(
        write_tables(
            tmp_path / "book", **accepted, sdoh=run_sql(medium_dir, "FROM sdoh")[1]
        )
    )
    for table, rows in loaded.items():
        assert len(
            pd.read_parquet(tmp_path / "quarantine" / f"{table}.parquet")
        ) == len(rows) - len(accepted[table])
    assert scores.label.to_dict() == features.target_high_cost_y2.to_dict()

    model = load_model(spark, f"{tmp_path}/models/mars")
    complete_cases = features.dropna()
    expected = 1 / (
        1
        + np.exp(
            -model.intercept - build_hinge_basis(model, complete_cases) @ model.weights
        )
    )
    assert scores.score.dropna().to_dict() == pytest.approx(
        dict(zip(complete_cases.index, expected))
    )

    ranked = scores.dropna(subset="score").sort_values(
        ["score", "member_id"], ascending=[False, True]
    )
    expected_ranks = dict(zip(ranked.index, range(1, len(ranked) // 20 + 1)))
    assert scores.list_rank.dropna().to_dict() == expected_ranks
    assert read_report(tmp_path / "metrics.json") == pytest.approx(
        {
            "roc_auc": pairwise_auc(ranked.label, ranked.score),
            "lift_at_5pct": ranked.label[: len(expected_ranks)].mean()
            / ranked.label.mean(),
            "capture_at_20pct": ranked.label[: len(ranked) // 5].sum()
            / ranked.label.sum(),
        }
    )

    onboarding.new_book_scoring(
        spark, medium_dir, f"{tmp_path}/models/mars", str(tmp_path), budget_share=0.01
    )
    outreach_list = pd.read_parquet(tmp_path / "outreach_list.parquet")
    assert (
        outreach_list.member_id.tolist() == ranked.index[: len(ranked) // 100].tolist()
    )
