"""Streams must reach the batch result however the lines are cut into batches and wherever a run stops."""

import pytest
from pyspark.errors import StreamingQueryException

from claimwright.plans import streams, streams_sql
from claimwright.sources.schemas import LATE_CLAIMS
from claimwright.sources.tables import read_table, read_tables, stream_table
from claimwright.sources.versioned import VersionedTable
from claimwright.streaming.intake import ClaimIntake
from claimwright.streaming.lookups import (
    MAX_ID_RANGES,
    compute_id_ranges,
    build_range_filter,
)
from claimwright.streaming.members import LiveRiskScores, LiveUtilization
from claimwright.streaming.reports import LiveMeasures, WeeklySpend
from claimwright.streaming.worklists import HighCostAlerts, OpenFollowups
from tests.sample_data import (
    START_TIME,
    make_edge_case_tables,
    frame,
    line,
    member,
    write_rows,
    write_tables,
)
from tests.support import assert_matches_sql, count_scanned_rows

# Each stream with its feed, its static tables and the statement of its final result.
STREAM_CASES = [
    (ClaimIntake, "late_claims", ["members"], streams_sql.STREAM_CLAIM_INTAKE_SQL),
    (LiveUtilization, "claims", [], streams_sql.STREAM_MEMBER_UTILIZATION_SQL),
    (LiveMeasures, "claims", ["members"], streams_sql.STREAM_QUALITY_MEASURES_SQL),
    (WeeklySpend, "claims", ["members"], streams_sql.STREAM_WEEKLY_SPEND_SQL),
    (
        HighCostAlerts,
        "claims",
        ["members", "claims"],
        streams_sql.STREAM_HIGH_COST_ALERTS_SQL,
    ),
    (OpenFollowups, "claims", ["members"], streams_sql.STREAM_OPEN_FOLLOWUPS_SQL),
    (
        LiveRiskScores,
        "claims",
        ["members", "sdoh", "hinge_terms"],
        streams_sql.STREAM_RISK_SCORES_SQL,
    ),
]


@pytest.fixture
def stops(monkeypatch):
    """Stop a run right after each table has first taken batch 1, and compact tables often."""
    stopped, apply = set(), VersionedTable.apply

    def apply_then_stop(table, version, changes):
        table.compact_every = 2
        apply(table, version, changes)
        if version == 1 and table.folder not in stopped:
            stopped.add(table.folder)
            raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(VersionedTable, "apply", apply_then_stop)
    return stopped


@pytest.mark.parametrize(
    ("kind", "feed", "static", "statement"),
    STREAM_CASES,
    ids=[kind.__name__ for kind, *_ in STREAM_CASES],
)
def test_batches_and_restarts_do_not_matter(
    spark, awkward_dir, tmp_path, stops, kind, feed, static, statement
):
    lines = make_edge_case_tables()[feed]
    for number, batch in enumerate([lines[0::3], lines[1::3], [], lines[2::3]]):
        write_rows(tmp_path / f"{feed}.parquet" / f"{number}.parquet", feed, batch)

    def run():
        live = kind(
            *(read_tables(spark, awkward_dir, *static) or [spark]),
            str(tmp_path / "out"),
        )
        return live.catch_up(
            stream_table(spark, str(tmp_path), feed, files_per_batch=1)
        )

    result = None
    while result is None:
        try:
            result = run()
        except StreamingQueryException as failure:
            assert "stopped on purpose" in str(failure)
    assert stops
    assert_matches_sql(result, awkward_dir, statement)
    assert_matches_sql(run(), awkward_dir, statement)


@pytest.fixture
def deliver(spark, tmp_path):
    """Add a file of claim lines for a one-member roster, run a job on the same folder, and return its rows."""
    data_dir = write_tables(tmp_path, members=[member("A")])
    feed = tmp_path / "claims.parquet"

    def run(job, *lines):
        write_rows(feed / f"{len(list(feed.glob('*')))}.parquet", "claims", lines)
        return sorted(job(spark, data_dir, str(tmp_path / "out")).collect())

    return run


def test_late_lines_move_and_withdraw_an_alert(deliver):
    job = streams.stream_high_cost_alerts
    assert deliver(job, line("A", 1, paid="100"), line("A", paid="60", day=10)) == []
    assert deliver(job, line("A", paid="50", day=20)) == [("A", 20, 110, 100)]
    assert deliver(job, line("A", paid="-90", day=21), line("A", 1, paid="5000")) == [
        ("A", 20, 110, 100)
    ]
    assert deliver(job, line("A", paid="40", day=5)) == [("A", 10, 100, 100)]
    assert deliver(job, line("A", paid="-60", day=10)) == []


def test_spend_that_equals_an_interpolated_threshold_reaches_it(spark, tmp_path):
    """The threshold is nine tenths of 1.10. In floating-point dollars that comes out just above 0.99."""
    claims = [line("A", 1, paid="1.10"), line("B", paid="0.99")]
    data_dir = write_tables(tmp_path, members=[member("A"), member("B")], claims=claims)
    assert streams.stream_high_cost_alerts(spark, data_dir).collect() == [
        ("B", 1, 0.99, 0.99)
    ]


def test_a_visit_clears_a_stay_whichever_arrives_first(deliver):
    job = streams.stream_open_followups
    stay = line("A", 1, "inpatient", day=360)
    assert deliver(job, stay, line("A", 2, "specialist", day=26)) == [
        ("A", 360, 1, "HMO")
    ]
    assert deliver(job, line("A", 2, "inpatient", day=1), stay) == [
        ("A", 360, 2, "HMO")
    ]
    assert deliver(job, line("A", 2, "primary_care", day=25)) == []


def test_a_running_stream_keeps_its_result_readable(spark, tmp_path):
    data_dir = write_tables(tmp_path, members=[member("A")])
    write_rows(tmp_path / "claims.parquet" / "0.parquet", "claims", [line("A", day=8)])
    weeks = WeeklySpend(read_table(spark, data_dir, "members"), str(tmp_path / "out"))
    query = weeks.start(
        stream_table(spark, data_dir, "claims"), processingTime="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert weeks.current().collect() == [("HMO", 2, 2, "outpatient", 1, 100)]
    finally:
        query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_a_resend_that_differs_is_not_stored_again(spark, tmp_path):
    intake = ClaimIntake(frame(spark, "members", [member("A")]), str(tmp_path))
    intake.take_batch(frame(spark, "late_claims", [(1, START_TIME, *line("A"))]), 0)
    intake.take_batch(
        frame(
            spark,
            "late_claims",
            [(1, START_TIME, *line("B")), (2, START_TIME, *line("B"))],
        ),
        1,
    )
    assert sorted(intake.current().select("line_id", "status").collect()) == [
        (1, "ok"),
        (2, "unknown_member"),
    ]


def test_a_small_batch_reads_little_of_a_large_history(spark, tmp_path):
    members = spark.range(200_000).selectExpr(
        "string(id) AS member_id", "'HMO' AS plan_type"
    )
    history = members.selectExpr(
        "member_id",
        "2 AS plan_year",
        "'inpatient' AS service_category",
        "explode(array(1, 50, 99)) AS service_day",
    )
    worklist = OpenFollowups(members, str(tmp_path))
    worklist.ledger.table.compact_every = 1
    worklist.take_batch(history, 0)
    worklist.take_batch(frame(spark, "claims", []), 1)
    worklist.ledger.table.compact_every = 16

    visits = frame(
        spark,
        "claims",
        [line(str(n * 19_999), category="specialist", day=60) for n in range(10)],
    )
    assert (
        0 < count_scanned_rows(spark, lambda: worklist.take_batch(visits, 2)) < 40_000
    )
    assert worklist.current().count() == 600_000 - 10


def test_an_old_resend_reads_little_of_a_large_history(spark, tmp_path):
    def feed(ids):
        return ids.join(
            frame(spark, "late_claims", [(0, START_TIME, *line("A"))]).drop("line_id")
        ).toDF(*LATE_CLAIMS.names)

    intake = ClaimIntake(frame(spark, "members", [member("A")]), str(tmp_path))
    intake.take_batch(feed(spark.range(500_000)), 0)
    batch = feed(spark.range(500_000, 500_010).union(spark.range(7, 300_000, 250_000)))
    assert 0 < count_scanned_rows(spark, lambda: intake.take_batch(batch, 1)) < 20_000
    assert intake.current().count() == 500_010


def test_a_few_ranges_cover_any_ids_and_skip_the_widest_gaps(spark):
    ends = spark.sql(f"SELECT explode(array({-(2**63)}L, {2**63 - 1}L, NULL)) AS id")
    ids = (
        spark.range(10**9, 10**9 + 100_000)
        .union(spark.range(-500_000, 0, 1_000))
        .union(ends)
    )
    ranges = compute_id_ranges(ids, "id")
    assert (
        len(ranges) == MAX_ID_RANGES
        and sum(high - low for low, high in ranges) < 500_000
    )
    assert ids.filter(build_range_filter("id", ranges)).count() == 100_502
    assert compute_id_ranges(ids.limit(0), "id") == []
