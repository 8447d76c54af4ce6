"""Approximate statistics checked against brute-force exact answers and their stated error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

from reconkit.plans import sketches
from tests.oracle import duck_rows
from reconkit.plans.common import RECONCILIATION_DETAIL_SQL


def _rank_ok(values, v, q, n):
    at_or_below = sum(1 for x in values if x <= v)
    below = sum(1 for x in values if x < v)
    return at_or_below >= q * n - 0.01 * n and below <= q * n + 0.01 * n


def _groups(data_dir, sql):
    _, rows = duck_rows(data_dir, "WITH " + RECONCILIATION_DETAIL_SQL + sql)
    out = defaultdict(list)
    for k, v in rows:
        out[k].append(v)
    return out


def test_days_open_quantiles(spark, medium_dir):
    exact = _groups(medium_dir, " SELECT exception_priority, days_open FROM detail "
                                "WHERE break_status IN ('OPEN','ESCALATED') AND days_open IS NOT NULL")
    got = sketches.approx_days_open_quantiles(spark, medium_dir).collect()
    assert {r.exception_priority for r in got} == set(exact)
    for r in got:
        vals = exact[r.exception_priority]
        assert r.break_count == len(vals)
        assert _rank_ok(vals, r.median_days_open, 0.5, len(vals))
        assert _rank_ok(vals, r.p90_days_open, 0.9, len(vals))


def test_amount_difference_quantiles(spark, odd_dir):
    exact = _groups(odd_dir, " SELECT internal_currency, abs(amount_difference) FROM detail "
                             "WHERE exception_code = 'AMOUNT_MISMATCH' AND amount_difference IS NOT NULL")
    got = sketches.approx_amount_difference_quantiles(spark, odd_dir).collect()
    assert {r.internal_currency for r in got} == set(exact)
    for r in got:
        vals = exact[r.internal_currency]
        assert r.mismatch_count == len(vals)
        assert _rank_ok(vals, r.p50_abs_difference, 0.5, len(vals))
        assert _rank_ok(vals, r.p95_abs_difference, 0.95, len(vals))


def test_distinct_references(spark, medium_dir):
    _, rows = duck_rows(medium_dir, """
        SELECT statement_source, date_trunc('month', value_date)::DATE, count(*), count(DISTINCT external_reference)
        FROM external_transactions GROUP BY 1, 2""")
    exact = {(a, b): (c, d) for a, b, c, d in rows}
    got = sketches.approx_distinct_references_by_source(spark, medium_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        n, d = exact[(r.statement_source, r.value_month)]
        assert r.line_count == n
        assert abs(r.approx_distinct_references - d) <= 0.05 * d


def test_top_break_accounts(spark, odd_dir):
    _, rows = duck_rows(odd_dir, "WITH " + RECONCILIATION_DETAIL_SQL +
                        " SELECT account_id FROM detail WHERE break_status IN ('OPEN','ESCALATED')")
    counts = Counter(r[0] for r in rows)
    n = len(rows)
    got = {r.account_id: r for r in sketches.approx_top_break_accounts(spark, odd_dir).collect()}
    for acct, c in counts.items():
        if acct is not None and c >= 0.02 * n:
            assert acct in got
    for acct, r in got.items():
        assert counts[acct] >= 0.01 * n
        assert abs(r.estimated_break_count - counts[acct]) <= 0.005 * n
        assert abs(r.estimated_share - r.estimated_break_count / n) < 1e-9
