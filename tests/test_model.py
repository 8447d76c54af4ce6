"""The break-closure model beats chance on held-out closed breaks and scores every open break."""

from __future__ import annotations

from pyspark.sql import functions as F

from reconkit.operators import model
from reconkit.plans.model import break_closure_calibration, break_closure_model
from reconkit.sources.tables import load_tables


def test_held_out_auc(spark, medium_dir):
    features = model.break_features(load_tables(spark, medium_dir))
    assert model.held_out_auc(features) > 0.7


def test_scores_every_open_break(spark, small_dir):
    scored = break_closure_model(spark, small_dir)
    t = load_tables(spark, small_dir)
    n_open = t.reconciliation_results.where(F.col("break_status").isin("OPEN", "ESCALATED")).count()
    assert scored.count() == n_open
    bad = scored.where((F.col("timing_close_probability") < 0) | (F.col("timing_close_probability") > 1))
    assert bad.count() == 0
    date = scored.where(F.col("exception_code") == "DATE_MISMATCH").agg(F.avg("timing_close_probability")).first()[0]
    other = scored.where(F.col("exception_code") != "DATE_MISMATCH").agg(F.avg("timing_close_probability")).first()[0]
    assert date > other


def test_calibration_counts_every_closed_break_once(spark, medium_dir):
    found = break_closure_calibration(spark, medium_dir).collect()
    t = load_tables(spark, medium_dir)
    closed = t.reconciliation_results.where(F.col("break_status").isin("RESOLVED", "CLOSED_AS_TIMING", "CLOSED_AS_VALID")).join(
        t.exception_types, "exception_type_id", "left").groupBy("exception_code").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("break_status") == "CLOSED_AS_TIMING").alias("timing")).collect()
    assert len({(r.exception_code, r.probability_band) for r in found}) == len(found)
    for code in closed:
        own = [r for r in found if r.exception_code == code.exception_code]
        assert (sum(r.break_count for r in own), sum(r.timing_count for r in own)) == (code.n, code.timing)
        predicted = sum(r.average_predicted * r.break_count for r in own) / code.n
        assert abs(predicted - code.timing / code.n) < (0.05 if code.n >= 200 else 0.3), code
        assert all(r.probability_band <= 10 * r.average_predicted <= r.probability_band + 1 for r in own)
