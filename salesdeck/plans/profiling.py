"""Profiling and cleaning jobs over the flat sales extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesdeck.functions.columns import conform
from salesdeck.operators import profiling as prof
from salesdeck.plans import inputs
from salesdeck.schemas import SALES_EXTRACT
from salesdeck.session import output_dir
from salesdeck.sources.feed import source_id
from salesdeck.sources.files import write_csv

LINE_KEY = ["order_id", "product_id"]
PROFILED = ["ship_mode", "segment", "country", "region", "state", "category", "sub_category",
            "order_date"]
HIERARCHY = ["country", "region", "state", "city", "postal_code"]
EXTRACT = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALES_EXTRACT.fields)


def _extract(spark: SparkSession, root: str) -> DataFrame:
    return inputs.table(spark, root, "sales_extract")


def column_cardinalities(spark: SparkSession, root: str) -> DataFrame:
    """Row count and distinct non-null values of every extract column."""
    return conform(prof.cardinalities(_extract(spark, root)),
                   "column_name string, row_count bigint, distinct_values bigint")


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Rows per value of the descriptive columns, and orders per day."""
    return conform(prof.value_counts(_extract(spark, root), PROFILED),
                   "column_name string, value string, rows bigint")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Order and product pairs on more than one extract row."""
    return conform(prof.duplicate_keys(_extract(spark, root), LINE_KEY),
                   "order_id string, product_id string, occurrences bigint")


def duplicate_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of each other column for every repeated line key."""
    return conform(prof.duplicate_conflicts(_extract(spark, root), LINE_KEY, exclude=["row_id"]),
                   "order_id string, product_id string, column_name string, distinct_values bigint")


def keep_first_rows(spark: SparkSession, root: str) -> DataFrame:
    """The extract with the first row (smallest row id) of each line key."""
    return conform(prof.keep_first(_extract(spark, root), LINE_KEY, "row_id"), EXTRACT)


def repeated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every extract row repeating an earlier row's line key, with its occurrence."""
    return conform(prof.repeated_rows(_extract(spark, root), LINE_KEY, "row_id"),
                   EXTRACT + ", occurrence int")


def dependency_violations(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids with several names; product names with more than two ids."""
    flat = _extract(spark, root)
    out = (prof.dependency_violations(flat, "names_per_customer", "customer_id", "customer_name", 1)
           .unionByName(prof.dependency_violations(flat, "ids_per_product_name", "product_name",
                                                   "product_id", 2)))
    return conform(out, "check string, key_value string, distinct_values bigint")


def location_hierarchy_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts at each level of the address hierarchy."""
    return conform(prof.hierarchy_counts(_extract(spark, root), HIERARCHY),
                   "level int, country string, region string, state string, city string, "
                   "postal_code string, rows bigint")


def top_unit_profit(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten product names with the highest single-line profit per unit."""
    unit = F.try_divide(F.col("profit"), F.col("quantity"))
    per_name = (_extract(spark, root)
                .groupBy("product_name").agg(F.max(unit).cast("double").alias("max_unit_profit"))
                .where(F.col("max_unit_profit").isNotNull()))
    top = per_name.orderBy(F.desc("max_unit_profit"), F.asc("product_name")).limit(k)
    return conform(top, "product_name string, max_unit_profit double")


def category_sales_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Sales per category and per category and sub-category, largest first."""
    r = (_extract(spark, root).rollup("category", "sub_category")
         .agg(F.sum("sales").alias("sales"), F.grouping_id().alias("_gid")))
    out = (r.withColumn("level", (F.lit(2) - F.bit_count("_gid")).cast("int"))
           .where(F.col("level") >= 1))
    return conform(out, "level int, category string, sub_category string, sales decimal(28,4)") \
        .orderBy("level", F.desc("sales"))


def export_clean_extract(spark: SparkSession, root: str) -> DataFrame:
    """Drop repeated order lines and export the extract as a headed CSV folder."""
    kept = keep_first_rows(spark, root)
    write_csv(kept, f"{output_dir(spark, 'exports')}/{source_id(root)}/clean_extract")
    return kept
