"""Report jobs: the eleven report datasets of a selection and the CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsift.functions.columns import minute_text
from airsift.operators import exceedance as ex
from airsift.operators import statistics as st
from airsift.plans.common import SelectionSpec, prepare
from airsift.session import materialize, new_output_dir
from airsift.sources.report import dataset_counts, export_frame, with_file_order, write_datasets, write_single_csv
from airsift.sources.tables import table_root, write_version

PERIOD_TABLES = {
    "Stats_Hourly": ("hour", "HourOfDay"),
    "Stats_Daily": ("weekday", "DayOfWeek"),
    "Stats_Monthly": ("month", "Month"),
    "Stats_Seasonal": ("season", "Season"),
}


def report_tables(spark: SparkSession, enriched: DataFrame, spec: SelectionSpec, first: str, last: str,
                  site_names: DataFrame) -> dict[str, DataFrame]:
    """The eleven tables of the report, all derived from one enriched selection.

    The four period tables come from one aggregation over all period kinds,
    written once and split by kind.
    """
    by_site = enriched.withColumnRenamed("site", "Sitename")
    tables = {
        "Raw_Data": enriched.select(
            F.col("site").alias("Sitename"), F.col("parameter").alias("Parameter"),
            minute_text("ts").alias("datetime"), "value",
        ),
        "Rolling_24h": ex.rolling_table(enriched),
        "Exceedances_1h": ex.exceedance_rows_1h(enriched, spec.t1),
        "Exceedances_24h": ex.exceedance_rows_24h(enriched, spec.t24),
        "Stats_Overall": st.describe(by_site, ["Sitename"]),
    }
    periods = materialize(st.period_stats(by_site, ["Sitename"]), "report_periods")
    for name, (kind, column) in PERIOD_TABLES.items():
        tables[name] = (
            periods.where(F.col("period_kind") == F.lit(kind))
            .drop("period_kind", "period_order")
            .withColumnRenamed("period", column)
        )
    tables["Exc_Summary"] = ex.exceedance_summary(enriched, spec.t1, spec.t24)
    tables["Thresholds"] = ex.report_thresholds(spec.parameter, ex.sites_text(site_names), first, last, spec.t1, spec.t24)
    return tables


def selection_report(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Write the eleven report datasets of the selection and return each one's row count.

    The enriched selection (rolling means, flags, calendar parts) is computed
    once and written to the work folder; every table reads that copy, which
    also cuts the lineage before the eleven writes.
    """
    p = prepare(spark, data_dir, spec)
    enriched_path = write_version(ex.enrich(p.selection, spec.t1, spec.t24), table_root(spark, "report_enriched"))
    enriched = spark.read.parquet(enriched_path)
    if spec.sites is not None:
        names = spark.createDataFrame([(s,) for s in spec.sites], "site string")
    else:
        names = p.readings.select("site")
    first = p.rng.first if p.rng else ""
    last = p.rng.last if p.rng else ""
    tables = report_tables(spark, enriched, spec, first, last, names)
    paths = write_datasets(tables, new_output_dir(spark, "selection_report"))
    return dataset_counts(spark, paths)


def export_selection_csv(spark: SparkSession, data_dir: str, spec: SelectionSpec = SelectionSpec()) -> DataFrame:
    """Write the selection as one CSV file and return its data rows read back, numbered in file order."""
    p = prepare(spark, data_dir, spec)
    out = write_single_csv(export_frame(p.selection), new_output_dir(spark, "selection_csv"))
    # Only names can hold line breaks. Without any, each line is a row, and many tasks can read the one file.
    broken = not p.selection.where(F.concat("site", "parameter").rlike("[\r\n]")).isEmpty()
    back = (
        spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", broken)
        .schema("Sitename string, Parameter string, datetime string, value string")
        .csv(out)
    )
    return with_file_order(spark, back).select("row_no", "Sitename", "Parameter", "datetime", "value")
