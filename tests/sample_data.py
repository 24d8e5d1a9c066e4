"""Small input tables for tests. All members, amounts and malformed lines are synthetic."""

import csv
import io
import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from claimwright.sources.schemas import TABLES
from claimwright.vocabulary import CONDITION_FLAGS, PLAN_TYPES, SERVICE_CATEGORIES

START_TIME = datetime(2026, 1, 1, tzinfo=UTC)
POOLED = "POOLED"
EDGE_CASE_PLANS = [
    None,
    "",
    "hmo",
    "HMO ",
    'Dual, "special"',
    "Básica 80/20",
    "007",
    "__HIVE_DEFAULT_PARTITION__",
    "p" * 300,
]
EDGE_CASE_CATEGORIES = [
    None,
    "",
    "other",
    "Pharmacy",
    " specialist",
    'a "b", c',
    "two\nlines",
    "télé",
    "x" * 3000,
]


def member(
    member_id, age=50, sex="F", plan_type="HMO", zip3="001", months=12, **conditions
):
    flags = (conditions.get(flag.removeprefix("cond_"), 0) for flag in CONDITION_FLAGS)
    return member_id, age, sex, plan_type, zip3, months, *flags


def line(member_id, plan_year=2, category="outpatient", paid="100.00", day=1):
    return member_id, plan_year, category, None if paid is None else Decimal(paid), day


def write_rows(path, table, rows):
    schema = TABLES[table]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir, **tables):
    """Write each table as a single Parquet file and return the data directory path as a string."""
    for table, rows in tables.items():
        write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


def frame(spark, table, rows):
    schema = TABLES[table]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class _SampleDataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def mostly(self, typical_values, edge_cases, edge_case_rate=0.05):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else typical_values
        )

    def member(self, member_id):
        return (
            member_id,
            self.mostly(range(90), [None, -1, 126]),
            self.mostly("FM", [None, "", "f", "F "]),
            self.mostly(PLAN_TYPES, EDGE_CASE_PLANS, 0.2),
            self.mostly(
                [f"{area:03d}" for area in range(12)],
                [None, "", "999", "nul", "nan", "inf"],
                0.1,
            ),
            self.mostly([12, 12, 12, 9, 6, 5, 1], [None, 0, 13]),
            *(self.mostly([0, 0, 0, 1], [None, 2, -1], 0.03) for _ in CONDITION_FLAGS),
        )

    def line(self, member_ids):
        amounts = ["10.00", "4.10", f"{self.random.lognormvariate(5, 1.5):.2f}"]
        return line(
            self.mostly(
                [POOLED, *self.random.choices(member_ids, k=2)],
                [None, "", "stranger", "m001", "M001 "],
            ),
            self.mostly([1, 2], [None, 0, 3]),
            self.mostly(SERVICE_CATEGORIES, EDGE_CASE_CATEGORIES, 0.1),
            self.mostly(amounts, [None, "0.00", "-10.00", "-2500.01"], 0.15),
            self.mostly(
                range(1, 366), [None, 0, 366, 1, 31, 32, 91, 92, 364, 365], 0.3
            ),
        )

    def with_copies(self, rows):
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + rows[:1] * (len(rows) // 3)
        )
        return self.random.sample(rows, len(rows))

    def raw_lines(self, table, rows):
        """Serialize rows as raw CSV lines, deliberately corrupting some of them."""
        header = ",".join(TABLES[table].names)
        lines = [header]
        for row in rows:
            buffer = io.StringIO()
            csv.writer(
                buffer, quoting=self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            ).writerow(row)
            text = buffer.getvalue().removesuffix("\r\n")
            malformed = [
                None,
                "",
                header,
                text[:9],
                text + ",",
                text + "\n",
                '"' + text,
                text.replace(",", ";"),
            ]
            lines.append(
                self.mostly(
                    [text],
                    [*malformed, text.replace("2", "٢"), text.replace("1", "1 ")],
                    0.2,
                )
            )
        return [
            (line_id, f"part{line_id // 100}.csv", text)
            for line_id, text in enumerate(lines)
        ]


def make_edge_case_tables(seed=7):
    generator = _SampleDataGenerator(seed)
    rng = generator.random
    ids = [f"M{i:03d}" for i in range(300)] + ["", "é", "～", "\U0001f600"]
    members = [generator.member(member_id) for member_id in [*ids, POOLED, "claimless"]]
    sdoh_rows = [
        (f"{area:03d}", *(round(rng.random(), 1) for _ in range(4)))
        for area in range(12)
    ]
    sdoh_rows += [
        ("nul", None, 0.1, 0.1, 0.1),
        ("nan", math.nan, 0.2, 1.5, 0.2),
        ("inf", math.inf, 0.3, 0.3, None),
    ]
    updates = [
        (
            i,
            START_TIME + timedelta(days=rng.randrange(4)),
            generator.mostly(["upsert"], ["delete", "DELETE"], 0.4),
        )
        + generator.member(
            generator.mostly(ids[:60], [None, "newcomer", "passing"], 0.2)
        )
        for i in range(150)
    ]
    score_fns = {
        "smooth": rng.random,
        "tiers": lambda: rng.choice([-1.0, -0.0, 0.0, 1.0]),
        "Wide": lambda: rng.choice([-1, 1]) * 10.0 ** rng.randrange(-3, 5),
        "flat": lambda: 0.5,
    }
    scores = [
        (
            member_id,
            model,
            generator.mostly([score_fn()], [None, math.nan, math.inf, -math.inf]),
        )
        for model, score_fn in score_fns.items()
        for member_id in rng.sample([*ids, POOLED, "stranger"], 250)
    ]
    scores += [
        ("claimless", "only_negative", 1.0),
        (POOLED, "only_positive", 1.0),
        ("stranger", "nobody", 1.0),
    ]
    hinge_terms = [
        (9, "card", "intercept", 0.0, 0, -2.0),
        (3, "card", "age", 52.0, 1, 0.03),
        (4, "card", "age", 52.0, 1, 0.03),
        (1, "card", "y1_total_paid", 250.5, -1, -0.002),
        (7, "card", "plan_Medicaid MCO", 0.0, 1, 0.4),
        (2, "area", "adi_proxy", 0.5, 1, 1.5),
        (5, "even", "intercept", 0.0, 0, 0.0),
        (6, "misspelled", "Age", 1.0, 1, 1.0),
        (8, "leaky", "y2_total_paid", 0.0, 1, 1.0),
        (10, "extreme", "y1_claim_count", 3.0, 1, 1e6),
        (11, "extreme", "y1_claim_count", 3.0, -1, -1e6),
    ]
    return {
        "members": members,
        "claims": generator.with_copies([generator.line(ids) for _ in range(4000)]),
        "sdoh": sdoh_rows,
        "late_claims": generator.with_copies(
            [
                (n, START_TIME + timedelta(hours=n), *generator.line(ids))
                for n in range(300)
            ]
        ),
        "member_updates": generator.with_copies(updates),
        "member_csv_lines": generator.raw_lines(
            "members", [generator.member(rng.choice(ids)) for _ in range(400)]
        ),
        "claim_csv_lines": generator.raw_lines(
            "claims", [generator.line(ids) for _ in range(1500)]
        ),
        "external_scores": scores,
        "hinge_terms": hinge_terms,
    }


def write_edge_case_tables(data_dir, n_files=3):
    """Write each edge-case table as a multi-file Parquet directory so that Spark reads it in multiple tasks."""
    for table, rows in make_edge_case_tables().items():
        for part in range(n_files):
            write_rows(
                data_dir / f"{table}.parquet" / f"part{part}.parquet",
                table,
                rows[part::n_files],
            )
