"""The history merge against a direct reading of its rules, on generated inputs."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators import history as H
from strata.plans import gold
from tests.conftest import data_dir
from tests.test_scd2 import CHANGES_DDL, HISTORY_DDL, OPEN, attrs

BASE = datetime.date(2024, 1, 1)
KEYS = ["P1", "P2", "P3"]


def day(n: int) -> datetime.date:
    return BASE + datetime.timedelta(days=n)


def expected_merge(history_rows, change_rows, skip_unchanged=True):
    """The merge rules applied literally, one key at a time, in plain Python."""
    out = [r for r in history_rows if not r[-1]]
    by_key = {}
    for r in history_rows:
        if r[-1]:
            by_key.setdefault(r[0], []).append(list(r))
    distinct = sorted(set(change_rows), key=repr)
    for key in sorted({c[0] for c in distinct} | set(by_key)):
        current = by_key.get(key, [])
        s0 = max((r[16] for r in current), default=None)
        changes = [c for c in distinct if c[0] == key and (s0 is None or c[16] > s0)]
        winners = {}
        for c in changes:
            best = winners.get(c[16])
            # Latest admission first: bill descending here (the generated dates are equal).
            rank = (-(c[10] if c[10] is not None else float("-inf")), c[10] is None)
            if best is None or rank < best[0]:
                winners[c[16]] = (rank, c)
        versions = [list(r) for r in current]
        latest = max(versions, key=lambda r: r[16]) if versions else None
        for start in sorted(winners):
            c = winners[start][1]
            if skip_unchanged and latest is not None and tuple(latest[1:16]) == tuple(c[1:16]):
                continue
            if latest is not None:
                latest[17] = start - datetime.timedelta(days=1)
                latest[18] = False
            new = [key, *c[1:16], start, OPEN, True]
            versions.append(new)
            latest = new
        out.extend(tuple(v) for v in versions)
    return sorted(out, key=repr)


change_strategy = st.lists(
    st.tuples(st.sampled_from(KEYS), st.sampled_from([None, 100.0, 150.0, 200.0]), st.integers(-3, 6)),
    max_size=8,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(changes=change_strategy, skip=st.booleans())
def test_merge_follows_the_rules(spark, changes, skip):
    history_rows = [
        ("P1", *attrs(100.0), day(-10), day(-1), False),
        ("P1", *attrs(120.0), day(0), OPEN, True),
        ("P2", *attrs(100.0), day(2), OPEN, True),
    ]
    change_rows = [(k, *attrs(bill), day(offset)) for k, bill, offset in changes]
    hist = spark.createDataFrame(history_rows, HISTORY_DDL)
    ch = spark.createDataFrame([(*c, 1) for c in change_rows], CHANGES_DDL)
    got = sorted(map(tuple, H.merge(hist, ch, skip_unchanged=skip).collect()), key=repr)
    assert got == expected_merge(history_rows, change_rows, skip)


def test_reports_are_presented_in_order(spark):
    d = data_dir("sf0.01")
    hospitals = [r["total_patients"] for r in gold.hospital_analytics(spark, d).collect()]
    assert hospitals == sorted(hospitals, reverse=True)
    months = [r["admission_month"] for r in gold.monthly_admissions(spark, d).collect()]
    assert months == sorted(months, key=lambda m: (m is None, m))
    ranks = [r["hospital_rank"] for r in gold.hospital_ranking(spark, d).collect()]
    assert ranks == sorted(ranks) and ranks[0] == 1 and set(ranks) == set(range(1, max(ranks) + 1))
