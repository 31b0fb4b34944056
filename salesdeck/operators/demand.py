"""Monthly demand of each product: its past as a training set, and a forecast
that picks its method by how well each did in the months before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Months of past sales that a prediction may average over. The first one is taken
# while no errors are known.
SPANS = (12, 6, 24, 36)
# Months of past errors that choose between the methods.
JUDGED_MONTHS = 24


def month_number(day: str | Column) -> Column:
    """Months since year 0, so that consecutive months differ by 1."""
    return F.year(day) * 12 + F.month(day) - 1


def first_day(number: str) -> Column:
    """The first day of a month given by its :func:`month_number`."""
    n = F.col(number)
    return F.make_date(F.floor(n / 12).cast("int"), (n % 12 + 1).cast("int"), F.lit(1))


def demand_history(units: DataFrame, products: DataFrame, months: int = 12) -> DataFrame:
    """Every product in every month with what was known before that month.

    ``units`` has ``row_id``, ``month_number`` and ``quantity`` where something was
    sold, ``products`` the ``row_id`` of all products. The result runs from the first
    month with sales, or ``months`` months back if that is earlier, to the month
    after the last, whose ``quantity`` is null. ``mean_<n>`` is a product's mean
    over the ``n`` months before, or over as many as there are sales of any product;
    ``season`` is how far all sales of this calendar month lay above those of the
    year before it, in the mean of past years. Without sales there are no rows.
    """
    first, last = (units.select(f("month_number")).scalar() for f in (F.min, F.max))
    grid = products.select("row_id").distinct().select("row_id", first.alias("first"), last.alias("last")).select(
        "*", F.explode(F.sequence(F.least("first", F.col("last") - (months - 1)), F.col("last") + 1)).alias("month_number"))
    known = F.greatest(F.lit(1), F.col("month_number") - F.col("first"))
    before = Window.partitionBy("row_id").orderBy("month_number")
    series = (grid.join(units, ["row_id", "month_number"], "left")
              .withColumn("quantity", F.when(F.col("month_number") <= F.col("last"), F.coalesce("quantity", F.lit(0))))
              .withColumns({f"mean_{n}": F.coalesce(F.sum("quantity").over(before.rowsBetween(-n, -1)), F.lit(0))
                            / F.least(F.lit(n), known) for n in SPANS}))
    # One row for each month from here on.
    every = units.groupBy("month_number").agg(F.sum("quantity").alias("sold"))
    year = F.sum("sold").over(Window.orderBy("month_number").rangeBetween(-12, -1)) / 12
    same_month = Window.partitionBy(F.col("month_number") % 12).orderBy("month_number").rowsBetween(Window.unboundedPreceding, -1)
    calendar = units.select(F.explode(F.sequence(first, last + 1)).alias("month_number")).distinct()
    seasons = (calendar.join(every, "month_number", "left").fillna(0, ["sold"])
               .withColumn("ratio", F.when(F.col("month_number") - first >= 12, F.col("sold") / F.nullif(year, F.lit(0))))
               .select("month_number", F.avg("ratio").over(same_month).alias("season")))
    return (series.join(seasons, "month_number", "left").withColumn("season", F.coalesce("season", F.lit(1.0)))
            .select("row_id", "month_number", first_day("month_number").alias("month"), "quantity",
                    *[f"mean_{n}" for n in SPANS], "season"))


def predict_demand(history: DataFrame, months: int = 12) -> DataFrame:
    """``row_id``, ``month``, ``quantity`` and ``predicted`` of the last ``months``
    months of :func:`demand_history` and the one after.

    The methods are its means, as they are and by season. Each month takes the one
    with the smallest absolute errors over all products in the months before, so no
    prediction depends on sales of its own month or later.
    """
    means = [F.col(f"mean_{n}") for n in SPANS]
    methods = means + [m * F.col("season") for m in means]
    # Exact sums, so that reruns choose alike.
    errors = history.groupBy("month_number").agg(*[
        F.sum(F.abs(F.col("quantity") - m).cast("decimal(28,6)")).alias(f"e{i}") for i, m in enumerate(methods)])
    recent = Window.orderBy("month_number").rowsBetween(-JUDGED_MONTHS, -1)
    judged = errors.select("month_number", F.max("month_number").over(Window.partitionBy()).alias("next"), F.array(*[
        F.coalesce(F.sum(f"e{i}").over(recent), F.lit(0)) for i in range(len(methods))]).alias("errors"))
    chosen = judged.where(F.col("month_number") >= F.col("next") - months).select(
        "month_number", F.array_position("errors", F.array_min("errors")).cast("int").alias("method"))
    return history.join(chosen, "month_number").select(
        "row_id", "month", "quantity", F.element_at(F.array(*methods), F.col("method")).alias("predicted"))
