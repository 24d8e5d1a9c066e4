from claimwright.plans.inputs import roster_upsert
from claimwright.plans.inputs_sql import ROSTER_UPSERT_SQL
from tests.sample_data import make_edge_case_tables, write_tables
from tests.support import assert_matches_sql


def test_upsert_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    updates_desc = sorted(
        tables["member_updates"],
        key=lambda update: (update[1], update[0]),
        reverse=True,
    )
    midpoint = len(updates_desc) // 2
    for batch_id, updates in enumerate(
        [updates_desc[:midpoint], [], updates_desc[midpoint:], updates_desc[midpoint:]]
    ):
        batch_dir = write_tables(
            tmp_path / f"delivery{batch_id}",
            members=tables["members"],
            member_updates=updates,
        )
        roster = roster_upsert(spark, batch_dir, str(tmp_path / "out"))
    assert_matches_sql(roster, awkward_dir, ROSTER_UPSERT_SQL)
    initial_count, *upsert_counts = (
        spark.read.parquet(str(path)).count()
        for path in sorted(tmp_path.glob("out/roster/*/*"))
    )
    assert initial_count == len(tables["members"]) and len(upsert_counts) == 2
    assert sum(upsert_counts) == len({update[3] for update in updates_desc} - {None})
