"""Break-closure model: will a break close as a timing difference?

Trained with Spark ML on closed breaks (label 1 for CLOSED_AS_TIMING, 0 for
RESOLVED and CLOSED_AS_VALID) and applied to open breaks. Features are known
when a break opens: exception code and priority, account type, statement
source, currency, the size of the amounts, the stored day gap, which sides
are present, and the weekday the break opened. Analyst adjustments are left
out on purpose: every closed break has one whose type decides its closing
status, so using them would leak the label.

Training and scoring are distributed (Spark ML pipelines); only the fitted
coefficients live on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reconkit.functions.columns import CLOSED_STATUSES, is_open, names_row
from reconkit.sources.tables import Tables, latest_statement_lines

CATEGORICAL = ["exception_code", "exception_priority", "account_type", "statement_source", "currency"]
NUMERIC = ["log_amount", "log_abs_difference", "day_gap", "has_internal", "has_external", "open_weekday"]


def break_features(t: Tables) -> DataFrame:
    """One row of model features per stored result, with its break status."""
    types = t.exception_types.select("exception_type_id", "exception_code", "exception_priority")
    internal = t.internal_transactions.select(
        F.col("internal_transaction_id").alias("_i_id"), F.col("account_id").alias("_i_acct"),
        F.col("amount").alias("_i_amount"), F.col("currency_code").alias("_i_ccy"))
    external = latest_statement_lines(t.external_transactions).select(
        F.col("external_transaction_id").alias("_e_id"), F.col("account_id").alias("_e_acct"),
        F.col("amount").alias("_e_amount"), F.col("currency_code").alias("_e_ccy"), "statement_source")
    accounts = t.accounts.select(F.col("account_id").alias("_a_id"), "account_type")
    r = t.reconciliation_results
    df = (
        r.join(types, "exception_type_id", "left")
        .join(internal, names_row("internal_transaction_id", "reconciliation_result_id", "_i_id"), "left")
        .join(external, names_row("external_transaction_id", "reconciliation_result_id", "_e_id"), "left")
    )
    df = df.join(accounts, F.coalesce("_i_acct", "_e_acct") == accounts["_a_id"], "left")
    amount = F.coalesce(F.abs("_i_amount"), F.abs("_e_amount"), F.lit(0))
    return df.select(
        "reconciliation_result_id", "break_status",
        *[F.coalesce(F.col(c).cast("string"), F.lit("NONE")).alias(c)
          for c in ["exception_code", "exception_priority", "account_type", "statement_source"]],
        F.coalesce("_i_ccy", "_e_ccy", F.lit("NONE")).alias("currency"),
        F.log1p(amount.cast("double")).alias("log_amount"),
        F.log1p(F.coalesce(F.abs("amount_difference"), F.lit(0)).cast("double")).alias("log_abs_difference"),
        F.coalesce(F.abs("date_difference_days"), F.lit(0)).cast("double").alias("day_gap"),
        F.col("_i_id").isNotNull().cast("double").alias("has_internal"),
        F.col("_e_id").isNotNull().cast("double").alias("has_external"),
        F.coalesce(F.dayofweek("break_open_date"), F.lit(0)).cast("double").alias("open_weekday"),
    )


def closure_pipeline(regularisation: float = 0.01) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=regularisation)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def labelled_closed(features: DataFrame) -> DataFrame:
    return features.where(F.col("break_status").isin(*CLOSED_STATUSES)).withColumn(
        "label", (F.col("break_status") == "CLOSED_AS_TIMING").cast("double"))


def train_closure_model(features: DataFrame) -> PipelineModel:
    return closure_pipeline().fit(labelled_closed(features))


def held_out_auc(features: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> float:
    """Area under the ROC curve on a held-out share of the closed breaks."""
    train, test = labelled_closed(features).randomSplit([1 - test_fraction, test_fraction], seed)
    model = closure_pipeline().fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return float(evaluator.evaluate(model.transform(test)))


def cross_fitted(features: DataFrame, folds: int = 3) -> DataFrame:
    """Closed breaks with the ``predicted`` chance of closing as timing, each from a model that never saw it.

    Breaks are dealt into ``folds`` by a hash of their id. Almost no
    regularisation keeps mean predictions of every exception code at its rate.
    """
    closed = labelled_closed(features).withColumn("_fold", F.pmod(F.xxhash64("reconciliation_result_id"), F.lit(folds)))
    rates = {r["_fold"]: (r["n"], r["timing"]) for r in closed.groupBy("_fold").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("timing")).collect()}
    scored = []
    for fold in rates:
        others = [rates[f] for f in rates if f != fold]
        total, timing = sum(n for n, _ in others), sum(n for _, n in others)
        own = closed.where(F.col("_fold") == fold)
        if 0 < timing < total:
            model = closure_pipeline(1e-5).fit(closed.where(F.col("_fold") != fold))
            scored.append(model.transform(own).withColumn("predicted", vector_to_array("probability")[1]).select(*closed.columns, "predicted"))
        else:  # nothing to tell apart: all that was seen, if anything, closed the same way
            scored.append(own.withColumn("predicted", F.lit(timing / total if total else 0.5)))
    return reduce(DataFrame.unionByName, scored) if scored else closed.withColumn("predicted", F.lit(0.5))


def closure_calibration(scored: DataFrame) -> DataFrame:
    """Predicted against actual timing closures, per exception code and tenth of probability."""
    return scored.groupBy("exception_code", F.least(F.floor(F.col("predicted") * 10), F.lit(9)).cast("int").alias("probability_band")).agg(
        F.count(F.lit(1)).alias("break_count"), F.sum("label").cast("long").alias("timing_count"),
        F.avg("predicted").alias("average_predicted"), F.avg("label").alias("actual_share"))


def score_open_breaks(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features.where(is_open()))
    return scored.select(
        "reconciliation_result_id", "exception_code", "account_type", "statement_source",
        vector_to_array("probability")[1].alias("timing_close_probability"),
    )
