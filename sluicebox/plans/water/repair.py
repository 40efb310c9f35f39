"""Reconcile the stores against their source topic record by record, and repair missing or changed entries."""

import logging
from functools import reduce

from pyspark.errors import PythonException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from sluicebox.plans.water import readings
from sluicebox.plans.water.destinations import as_items, to_points
from sluicebox.plans.water.readings import KEY_TO_COLUMN, PAYLOAD_KEYS, READING_COLUMNS
from sluicebox.scratch import store as keep
from sluicebox.session import run_concurrently
from sluicebox.sources.stores import Store
from sluicebox.sources.tables import save_table, save_tables
from sluicebox.sources.topics import Topic

logger = logging.getLogger(__name__)


def repair_stores(
    spark: SparkSession, topic: Topic, items: Store, points: Store, output: str
) -> DataFrame:
    """Upsert entries that are missing from a store or whose readings differ from the topic. Nothing is deleted.

    Returns the ``findings`` table saved under ``output``: per ``store`` and ID, the ``finding`` before and after the
    repair and the ``differing`` readings. Also saves ``counts`` and ``failed_writes``; a failed write does not block
    the others. Pending work is derived from the current store contents, so the repair is safe to rerun at any time.
    """
    samples_df = keep(readings.decode(topic.read()))
    numeric_df = readings.cast_readings_to_double(samples_df).dropna(
        how="all", subset=READING_COLUMNS
    )
    results = run_concurrently(
        spark,
        lambda: _repair_store("kv_store", items, as_items(samples_df)),
        lambda: _repair_store("timeseries_store", points, to_points(numeric_df)),
    )
    findings_df, failures_df = (reduce(DataFrame.union, dfs) for dfs in zip(*results))
    findings_df = save_tables(
        {"findings": findings_df, "failed_writes": failures_df}, output
    )["findings"]
    counts_df = save_table(
        findings_df.groupBy("store", "finding", "finding_after").count(),
        f"{output}/counts",
    )
    for store_name, before, after, count in sorted(counts_df.collect()):
        logger.info(
            "%s: %d entries were %s and are now %s", store_name, count, before, after
        )
    return findings_df


def diff_entries(
    expected_df: DataFrame, actual_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each ID's ``finding`` ('missing', 'unexpected', 'changed' or 'ok') and ``differing`` reading names.

    ``extra_columns`` can add columns from ``expected_df``, or ``copies``, the ID's row count in ``actual_df``.
    """
    readings_struct = struct(*PAYLOAD_KEYS)
    copy_count = F.count("*").over(Window.partitionBy("water_data_id"))
    source_df = expected_df.withColumn("wanted", readings_struct).drop(*PAYLOAD_KEYS)
    target_df = actual_df.select(
        "water_data_id", readings_struct.alias("held")
    ).withColumn("copies", copy_count)
    mismatch_exprs = [
        when(~expr(f"wanted.{key} <=> held.{key}"), name)
        for key, name in KEY_TO_COLUMN.items()
    ]
    differing = when(
        isnotnull("wanted") & isnotnull("held"), array_compact(array(*mismatch_exprs))
    )
    joined_df = source_df.join(target_df, "water_data_id", "full").withColumn(
        "differing", coalesce(differing, array())
    )
    finding = when(isnull("held"), "missing").when(isnull("wanted"), "unexpected")
    finding = finding.when(size("differing") > 0, "changed").otherwise("ok")
    return joined_df.select("*", "wanted.*").select(
        "water_data_id", finding.alias("finding"), "differing", *extra_columns
    )


def _repair_store(
    name: str, store: Store, expected_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    spark = expected_df.sparkSession
    diff_df = diff_entries(
        expected_df,
        store.read(spark),
        "copies",
        *expected_df.drop("water_data_id").columns,
    )
    # Most entries match and are unique, so materialize only the discrepancies, with the columns needed to rewrite them.
    discrepancies_df = keep(diff_df.filter("finding != 'ok' OR copies > 1"))
    to_repair_df = discrepancies_df.filter(col("finding").isin("missing", "changed"))
    failures_df = to_repair_df.select("water_data_id", lit("")).limit(0)
    if to_repair_df.isEmpty():
        post_repair_df = discrepancies_df.select("water_data_id", "finding").union(
            expected_df.select("water_data_id", lit("ok"))
        )
    else:
        try:
            failures_df = store.put(
                to_repair_df.select(*expected_df.columns).dropDuplicates(
                    ["water_data_id"]
                )
            )
        except (PythonException, OSError) as error:
            logger.exception("Writing to %s failed", name)
            failures_df = to_repair_df.select(
                "water_data_id", lit(str(error).strip().splitlines()[-1])
            )
        post_repair_df = diff_entries(expected_df, store.read(spark))
    result_dfs = _merge_findings(discrepancies_df, post_repair_df), failures_df.toDF(
        "water_data_id", "error"
    )
    return tuple(df.select(lit(name).alias("store"), "*") for df in result_dfs)


def _merge_findings(
    discrepancies_df: DataFrame, post_repair_df: DataFrame
) -> DataFrame:
    """Join the pre- and post-repair findings. Expected entries not in ``discrepancies_df`` were already 'ok'."""
    # A duplicated ID is reported as 'ok' only if all of its copies are.
    row_number = F.row_number().over(
        Window.partitionBy("water_data_id").orderBy(col("finding_after") == "ok")
    )
    ranked_df = post_repair_df.selectExpr(
        "water_data_id", "finding AS finding_after"
    ).withColumn("place", row_number)
    joined_df = discrepancies_df.join(
        ranked_df.filter("finding_after != 'ok' OR place = 1"), "water_data_id", "full"
    )
    # Unexpected entries that arrived during the repair are left for the next run.
    return joined_df.filter(
        "finding IS NOT NULL OR finding_after != 'unexpected'"
    ).selectExpr(
        "water_data_id",
        "coalesce(finding, 'ok') AS finding",
        "coalesce(differing, array()) AS differing",
        "coalesce(finding_after, 'ok') AS finding_after",
    )
