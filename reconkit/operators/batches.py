"""Loading a feed in batches that are accepted or rejected whole.

Parquet enforces no constraint, so the schema's rules are evaluated on the feed
before anything is written. One bad row rejects its batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reconkit.operators.constraints import ROW_LEVEL_FAMILIES
from reconkit.session import checkpoint_dir, materialised, remove_own_folder, unique_suffix
from reconkit.sources.loads import append_load, read_loads
from reconkit.sources.schemas import FOREIGN_KEYS, SCHEMAS, primary_key
from reconkit.sources.tables import Tables
from reconkit.sources.writers import apply_defaults, assign_ids


def with_failed_rules(rows: DataFrame, table: str, parents: Tables) -> DataFrame:
    """Add ``failed_rules``: the names of all schema rules of ``table`` that a row breaks.

    Names are ``family:column``. The surrogate key is not judged, since loading
    assigns it. A reference must name a row of ``parents``; a null one only
    breaks the rule that it be present.
    """
    key = primary_key(table)
    rules = [(f"{family}:{rule}", failed) for family, rules_of in ROW_LEVEL_FAMILIES for rule, failed in rules_of(table) if rule != key]
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child == table:
            found = f"_known_{column}"
            known = parents[parent].select(F.col(parent_key).alias(found)).distinct()
            rows = rows.join(known, rows[column] == known[found], "left")
            rules.append((f"foreign_key:{column}", F.col(column).isNotNull() & F.col(found).isNull()))
    failed = F.filter(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules]), lambda x: x.isNotNull())
    return rows.withColumn("failed_rules", failed).select(*SCHEMAS[table].fieldNames(), "failed_rules")


def _same_batch(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(Column.__and__, [left[k].eqNullSafe(right[k]) for k in keys])


def load_batches(feed: DataFrame, table: str, keys: list[str], existing: Tables, out_dir: str, load_id: str | None = None) -> DataFrame:
    """Append the good batches of ``feed`` to the table under ``out_dir``; one row per batch.

    A batch is all rows with equal ``keys``. Columns that the feed omits get the
    schema's defaults; new ids lie above all ids of ``existing`` and of earlier
    loads. Returned are the keys, ``row_count``, ``bad_row_count``,
    ``accepted`` and ``loaded_count``. Under ``out_dir`` lie ``<table>`` (all
    accepted rows), ``rejected`` (each bad row of a rejected batch once for each
    rule it breaks) and ``batches``; read them with ``read_loads``.

    All accepted rows become visible at once, when the load is complete. After a
    stop, run it again with the same ``load_id``: what was finished stays, and
    no row is loaded twice. One load at a time may write to ``out_dir``.
    """
    spark, key, schema = feed.sparkSession, primary_key(table), SCHEMAS[table]
    load_id = load_id or unique_suffix()
    stage = f"{checkpoint_dir(spark)}/load-{unique_suffix()}"
    loaded = read_loads(spark, f"{out_dir}/{table}", schema)
    highest = existing[table].select(key).unionByName(loaded.select(key)).agg(F.max(key)).first()[0] or 0
    judged = materialised(with_failed_rules(apply_defaults(feed.drop(key), table), table, existing), stage)

    counts = judged.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"), F.count_if(F.size("failed_rules") > 0).alias("bad_row_count"))
    batches = materialised(counts.withColumn("accepted", F.col("bad_row_count") == 0)
                           .withColumn("loaded_count", F.when(F.col("accepted"), F.col("row_count")).otherwise(0)), stage)
    rejected = batches.where(~F.col("accepted")).select(*keys)

    bad = judged.where(F.size("failed_rules") > 0).drop(key).withColumn("failed_rule", F.explode("failed_rules")).drop("failed_rules")
    append_load(bad, f"{out_dir}/rejected", load_id)
    numbered = assign_ids(judged.drop("failed_rules"), key, highest + 1)
    append_load(numbered.join(rejected, _same_batch(numbered, rejected, keys), "left_anti").select(*schema.fieldNames()),
                f"{out_dir}/{table}", load_id)
    append_load(batches, f"{out_dir}/batches", load_id)
    report = read_loads(spark, f"{out_dir}/batches", batches.schema, load_id)
    remove_own_folder(spark, stage)
    return report
