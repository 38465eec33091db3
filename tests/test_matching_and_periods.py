"""Trained product matching, closed months and margin drivers on made-up rows."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import numpy as np

from basketlens.operators import matching, periods, reports
from tests.shop_tables import table


def test_names_are_cut_into_parts(spark):
    rows = [(1, "Power Shop", "POWER 0,5 kg Slaný  karamel Proteín #12", None), (2, "X", "kreatín banán 90g", 90), (3, "X", " ", None)]
    got = {r.offer_id: (r.words, r["size"], r.variant) for r in matching.name_parts(table(spark, "offer_listings", rows), "competitor").collect()}
    assert got == {1: (["karamel", "protein", "slany"], 500, "12"), 2: (["banan", "kreatin"], 90, None), 3: ([], None, None)}


def test_candidates_differ_in_one_part_at_most(spark):
    products = matching.name_parts(table(spark, "product_catalog", [(i, name, "c", None, "1.00", False, None) for i, name in
                                                                     [("a", "Whey vanilla 500 g"), ("b", "Whey vanilla 1 kg"), ("c", "Whey cocoa 1 kg"), ("d", "Bar")]]))
    listings = matching.name_parts(table(spark, "offer_listings", [(1, "X", "vanila whey 500g", None), (2, "X", "whey vanilla", None), (3, "X", "", None)]), "competitor")
    got = {tuple(r) for r in matching.candidate_pairs(listings, products).collect()}
    assert got == {(1, "a"), (2, "a"), (2, "b")}


def test_month_figures_match_a_replay_of_all_loads(spark):
    rng = np.random.default_rng(8)
    stamp = lambda day: str(datetime(2024, 1 + int(day) // 28, 1 + int(day) % 28, 10))
    rows = []
    for order in range(40):
        for _ in range(int(rng.integers(1, 5))):
            rows.append((order, 1, 1, stamp(rng.integers(0, 90)), [None, "pending", "cancelled", "returned", "delivered"][rng.integers(5)], stamp(rng.integers(0, 30)), stamp(rng.integers(0, 110))))
    rows += rows[:20]  # repeated rows change nothing
    lines = [(i, int(rng.integers(0, 35)), 1, int(rng.integers(1, 4)), f"{rng.integers(1, 900) / 100:.2f}", None) for i in range(80)]
    revenue = defaultdict(Decimal)
    for _, order, _, quantity, price, _ in lines:
        revenue[order] += quantity * Decimal(price)

    def state(until):
        best = {}
        for order, _, _, ordered, status, updated, loaded in rows:
            if loaded <= until:
                rank = (updated, loaded, status is not None, [-ord(c) for c in status or ""])
                if order not in best or rank > best[order][0]:
                    best[order] = rank, (ordered[:7], revenue[order], Decimal(0) if status in ("cancelled", "returned") else revenue[order])
        return {order: found for order, (_, found) in best.items()}

    wanted, before = set(), {}
    for load in sorted({row[6] for row in rows}):
        after = state(load)
        for month in {m for m, *_ in [*before.values(), *after.values()] if m < load[:7]}:
            inside = lambda orders: {order: net for order, (m, _, net) in orders.items() if m == month}
            old, new = inside(before), inside(after)
            changed = sum(old.get(order) != new.get(order) for order in old.keys() | new.keys())
            gross = lambda orders: sum((revenue[order] for order in inside(orders)), Decimal(0))
            if changed:
                wanted.add((load, month, changed, gross(after), gross(after) - gross(before), sum(new.values()), sum(new.values()) - sum(old.values())))
        before = after
    figures = periods.month_figures(table(spark, "shop_orders", rows), table(spark, "order_lines", lines))
    got = {(str(r.loaded_at), r.sale_month, r.orders_changed, r.revenue, r.revenue_change, r.net_revenue, r.net_revenue_change)
           for r in periods.closed_month_changes(figures).collect()}
    assert got == wanted and len(wanted) > 10


def test_margin_drivers_are_exact(spark):
    rng = np.random.default_rng(9)
    rows = [("x", "2024-01", "50.0000", "30.0000", "10"), ("x", "2024-03", "48.0000", "28.0000", "8"), ("y", "2024-01", "1.0000", "0", "0")]
    rows += [("z", f"20{i // 12 + 10}-{i % 12 + 1:02}", f"{rng.integers(1, 9999999) / 10000:.4f}", f"{rng.integers(0, 9999999) / 10000:.4f}", f"{rng.integers(1, 50000) / 1000:.3f}") for i in range(300)]
    detail = spark.createDataFrame(rows, "fk_item string, month string, r string, c string, q string").selectExpr(
        "fk_item", "month", "cast(r as decimal(18,4)) total_revenue_eur", "cast(c as decimal(18,4)) total_cost_eur", "cast(q as decimal(18,3)) total_qty")
    got = {(r.fk_item, r.month): tuple(r)[2:] for r in reports.margin_change_drivers(detail).collect()}
    assert got["x", "2024-03"] == ("2024-01", Decimal("0.00"), Decimal("-4.00"), Decimal("8.00"), Decimal("-4.00"))

    def cents(x):
        return Decimal((1 if x >= 0 else -1) * ((abs(x) * 200 + 1) // 2)) / 100

    series = [tuple(map(Fraction, row[2:])) for row in rows if row[0] == "z"]
    for (r0, c0, q0), (r, c, q), row in zip(series, series[1:], [row for row in rows if row[0] == "z"][1:]):
        assert got["z", row[1]][1:] == (cents(r - c - r0 + c0), cents((q - q0) * (r0 - c0) / q0), cents((r / q - r0 / q0) * q), cents((c0 / q0 - c / q) * q))
    assert len(got) == 300
