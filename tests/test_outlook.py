"""Demand forecast and recommendations: laws, quality on the landed tables, and a
brute-force version on made-up purchases."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from salesdeck.operators.demand import demand_history, predict_demand
from salesdeck.operators.recommend import recommend
from salesdeck.plans import outlook
from tests.conftest import tables_dir
from tests.tables import TS, epoch_day, money, write_tables

UNITS = "row_id bigint, month_number int, quantity bigint"


def made_up_units(seed=3):
    draw, start = random.Random(seed), 2020 * 12
    return [(p, start + m, draw.randint(1, 9) * p) for p in range(1, 6) for m in range(40) if draw.random() < 0.7]


def predictions(spark, units):
    products = spark.range(1, 8).withColumnRenamed("id", "row_id")
    rows = predict_demand(demand_history(spark.createDataFrame(units, UNITS), products)).collect()
    return {(r.row_id, r.month): (r.quantity, r.predicted) for r in rows}


def test_later_sales_never_change_a_prediction(spark):
    units = made_up_units()
    last = max(m for _, m, _ in units)
    found = predictions(spark, units)
    assert len(found) == 7 * 13 and all(found[7, month] == (None if month == max(m for _, m in found) else 0, 0.0)
                                        for p, month in found if p == 7)
    changed = last - 5
    other = predictions(spark, [(p, m, q * 50 if m >= changed else q) for p, m, q in units])
    until = dt.date(changed // 12, changed % 12 + 1, 1)
    same = [k for k in found if k[1] <= until]
    assert len(same) == 7 * 7 and all(found[k][1] == other[k][1] for k in same)
    assert any(found[k][1] != other[k][1] for k in found if k[1] > until)


def test_means_before_a_month(spark):
    units = [(1, 2020 * 12 + m, 10 + m) for m in range(30)]
    rows = demand_history(spark.createDataFrame(units, UNITS), spark.createDataFrame([(1,)], "row_id bigint")).collect()
    by_month = {r.month_number - 2020 * 12: r for r in rows}
    assert sorted(by_month) == list(range(31)) and by_month[30].quantity is None
    for m, r in by_month.items():
        past = [10 + i for i in range(m)]
        for n in (6, 12, 24, 36):
            assert r[f"mean_{n}"] == pytest.approx(sum(past[-n:]) / max(1, len(past[-n:])))
    assert by_month[20].season == 1.0
    assert by_month[24].season == pytest.approx(22 / (sum(range(10, 22)) / 12))


def test_short_and_empty_histories(spark):
    found = predictions(spark, [(1, 2024 * 12, 4)])
    assert len(found) == 7 * 13 and found[1, dt.date(2024, 1, 1)] == (4, 0.0) and found[1, dt.date(2024, 2, 1)] == (None, 4.0)
    assert predictions(spark, []) == {}


def test_forecast_is_as_good_as_the_mean_of_a_year(spark):
    found = outlook.product_demand_forecast(spark, tables_dir("sf0.01"))
    both = found.join(spark.table("product_demand.training_set").select("row_id", "month", "mean_12"), ["row_id", "month"])
    ours, mean = both.where("actual_quantity IS NOT NULL").select(
        F.avg(F.abs(F.col("actual_quantity") - F.col("predicted_quantity"))),
        F.avg(F.abs(F.col("actual_quantity") - F.col("mean_12")))).first()
    assert found.groupBy("row_id").count().where("count <> 13").count() == 0 and ours <= 1.1 * mean


def brute_force(bought, kinds, k):
    """Scores every product for every customer."""
    own = defaultdict(set)
    for customer, product in bought:
        if product in kinds:
            own[customer].add(product)
    buyers = Counter(p for products in own.values() for p in products)
    n = {c: Counter(kinds[p] for p in products) for c, products in own.items()}
    total = sum(buyers.values())
    share = {kind: sum(n[c][kind] for c in n) / total for kind in {k for c in n for k in n[c]}}
    chi = sum(sum(m * m / share[kind] for kind, m in n[c].items()) / len(own[c]) - len(own[c]) for c in n)
    leaning = round(min(1, max(0, (chi / (len(share) - 1) - len(n)) / (total - len(n)))), 6)
    rows = set()
    for c in own:
        score = lambda p: buyers[p] * (1 - leaning + leaning * (n[c][kinds[p]] / share[kinds[p]] if kinds[p] in share else 0))
        left = sorted(set(kinds) - own[c], key=lambda p: (-round(score(p), 9), -buyers[p], p))
        rows |= {(c, i + 1, p) for i, p in enumerate(left[:k])}
    return rows, leaning


@pytest.mark.parametrize("fans", [0.0, 0.8])
def test_recommendations_by_brute_force(spark, fans):
    draw = random.Random(11)
    kinds = {p: None if p % 6 == 5 else f"kind {p % 6}" for p in range(60)}
    bought = []
    for c in range(50):
        for _ in range(draw.randint(1, 15)):
            p = min(59, int(draw.expovariate(0.06)))
            bought.append((f"c{c}", p - p % 6 + c % 6 if draw.random() < fans else p))
    # One customer has all products but two, one has all, and one product is unknown.
    bought += [("most", p) for p in range(58)] + [("all", p) for p in range(60)] + [("c1", 99), ("", 3)] + bought[:20]
    expected, leaning = brute_force(bought, {p: kind or "" for p, kind in kinds.items()}, 5)
    assert (leaning > 0.2) == (fans > 0)
    found = recommend(spark.createDataFrame(bought, "customer string, product bigint"),
                      spark.createDataFrame(list(kinds.items()), "product bigint, kind string"))
    assert {tuple(r) for r in found.collect()} == expected


def test_later_orders_do_not_change_recommendations(spark):
    def found(late_product):
        days = [dt.date(2022, 5, 1), dt.date(2022, 12, 31), dt.date(2023, 1, 1)]
        tables = {
            "products": [(i, f"Lamp {i}", f"P-{i}", "Furniture", "Lamps", money(5)) for i in range(1, 5)],
            "order_headers": [(i, f"O-{i}", epoch_day(d), epoch_day(d), "First", "CU-1" if i else "CU-2", TS) for i, d in enumerate(days)],
            "order_lines": [(i, f"O-{i}", p, 1, money(1), 1, 0.0, money(1), TS) for i, p in enumerate([1, 2, late_product])]}
        return sorted(map(tuple, outlook.recommend_products(spark, write_tables(spark, tables)).collect()))

    assert found(3) == found(4) == [("CU-1", 1, 1), ("CU-1", 2, 3), ("CU-1", 3, 4), ("CU-2", 1, 2), ("CU-2", 2, 3), ("CU-2", 3, 4)]
    assert outlook.recommend_products(spark, write_tables(spark, {})).count() == 0
    assert outlook.product_demand_forecast(spark, write_tables(spark, {})).count() == 0
