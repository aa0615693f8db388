"""Analyses beyond the reports: against plain SQL where it can state them, else against exact or brute-force versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest
from compare import assert_same_rows, duck
from small_shops import T, make_shop

from bazaarlens import jobs
from bazaarlens.plans import analysis_sql, claims, customers, patterns, payments
from bazaarlens.sources.shop import SCHEMAS
from bazaarlens.streaming.refund_alerts import refund_alerts_stream

CASES = [
    (jobs.sales_subtotals, analysis_sql.SALES_SUBTOTALS_SQL),
    (jobs.customer_retention_monthly, analysis_sql.CUSTOMER_RETENTION_MONTHLY_SQL),
    (jobs.missing_commission_claims, analysis_sql.MISSING_COMMISSION_CLAIMS_SQL),
    (jobs.refund_reconciliation, analysis_sql.REFUND_RECONCILIATION_SQL),
    (jobs.vendor_payment_runs, analysis_sql.VENDOR_PAYMENT_RUNS_SQL),
    (jobs.products_bought_together, analysis_sql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.customer_spelling_matches, analysis_sql.CUSTOMER_SPELLING_MATCHES_SQL),
    (jobs.refund_alerts_stream, analysis_sql.REFUND_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_equals_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)


def test_debts_are_carried_until_earned_back(spark):
    months = [dt.date(2023, m, 1) for m in range(1, 7)]
    settled = spark.createDataFrame([(1, m, s) for m, s in zip(months, (10.0, -25.0, 5.5, 30.0))] + [(2, months[4], -3.0), (3, months[1], None)], "vendor_id long, month date, settlement double")
    rows = payments.vendor_balances(settled, months[-1]).orderBy("vendor_id", "month").collect()
    assert [(r.vendor_id, r.month.month, float(r.payment), float(r.closing_balance)) for r in rows] == [
        (1, 1, 10.0, 0.0), (1, 2, 0.0, -25.0), (1, 3, 0.0, -19.5), (1, 4, 10.5, 0.0), (1, 5, 0.0, 0.0), (1, 6, 0.0, 0.0),
        (2, 5, 0.0, -3.0), (2, 6, 0.0, -3.0), *[(3, m, 0.0, 0.0) for m in range(2, 7)],
    ]
    assert all(r.opening_balance + r.settlement == r.payment + r.closing_balance for r in rows)


def one_sale_shop(spark, commission: str, payee: list[tuple]):
    """A vendor with one sale of two pieces; the payment address is invented."""
    return make_shop(
        spark,
        posts=[(1, 5, T("2023-01-05 10:00:00"), "shop_order", "wc-completed", 0), (2, 7, None, "shop_order_vendor", "wc-completed", 1), (3, 7, None, "product", "publish", 0)],
        items=[(10, 2)],
        itemmeta=[(10, "_product_id", "3"), (10, "_qty", "2"), (10, "_line_total", "50"), (10, "_vendor_commission", commission)],
        users=[(7, "Shop")],
        usermeta=[(7, "wp_capabilities", 'a:1:{s:6:"vendor";b:1;}'), *payee],
    )


def test_a_rerun_replaces_payment_lists(spark, tmp_path):
    out = str(tmp_path)
    read = lambda name: {(r.month.month, r.vendor_id): r.payment for r in spark.read.parquet(f"{out}/{name}").collect()}
    payments.vendor_payment_runs(one_sale_shop(spark, "40", []), out, "2023-01", "2023-02")
    assert read("payments") == {(1, None): 0, (2, None): 0}
    assert read("without_address") == {(1, 7): 40, (1, None): 40, (2, None): 0}
    payments.vendor_payment_runs(one_sale_shop(spark, "30", [(7, "pv_paypal", " "), (7, "pv_paypal", " pay@example.invalid ")]), out, "2023-01", "2023-02")
    assert read("payments") == {(1, 7): 30, (1, None): 30, (2, None): 0}
    assert read("without_address") == {(1, None): 0, (2, None): 0}


def test_vendor_kpis_are_close_to_exact_figures(spark, small_dir, tmp_path):
    con = duck(small_dir)
    sales = f"SELECT vendor_id, post_id, post_date, SUM(amount) AS value FROM ({analysis_sql.VENDOR_SALES_SQL}) GROUP BY ALL"
    emails = defaultdict(set)
    for post_id, email in con.execute("SELECT post_id, lower(trim(meta_value)) FROM postmeta WHERE meta_key = '_billing_email' AND trim(meta_value) <> ''").fetchall():
        emails[post_id].add(email)
    orders, buyers, values = Counter(), defaultdict(set), defaultdict(list)
    for vendor, post_id, date, value in con.execute(sales).fetchall():
        month = date.date().replace(day=1)
        for span in (("month", month), ("quarter", month.replace(month=(month.month - 1) // 3 * 3 + 1)), ("year", month.replace(month=1)), ("all", None)):
            key = (vendor, *span)
            orders[key] += 1
            buyers[key] |= emails[post_id]
            values[key] += [] if value is None else [float(value)]
    rows = jobs.vendor_customer_kpis(spark, small_dir, str(tmp_path / "months")).collect()
    assert {(r.vendor_id, r.span, r.first_day): r.orders for r in rows} == orders
    for r in rows:
        key = (r.vendor_id, r.span, r.first_day)
        assert abs(r.customers - len(buyers[key])) <= max(1, 0.03 * len(buyers[key]))
        held = np.array(values[key])
        assert r.median_order in held and r.p95_order in held
        assert max((held < r.median_order).mean(), (held > r.median_order).mean()) <= 0.53
        assert (held < r.p95_order).mean() <= 0.98 and (held > r.p95_order).mean() <= 0.08
    # The summaries alone answer the same questions.
    again = customers.kpis_from_summaries(spark.read.schema(customers.SUMMARY).parquet(str(tmp_path / "months")))
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, rows))


def plain_segments(counts, shortest: int) -> list[tuple[int, int]]:
    """The cheapest of all cuts, tried one by one."""
    n = len(counts)
    price = 2 * math.log(n)
    options = []
    for pieces in range(1, max(1, n // shortest) + 1):
        for inner in itertools.combinations(range(1, n), pieces - 1):
            edges = [0, *inner, n]
            if pieces > 1 and min(b - a for a, b in zip(edges, edges[1:])) < shortest:
                continue
            cost = sum(price - (2 * k * math.log(k / (b - a)) if (k := sum(counts[a:b])) else 0) for a, b in zip(edges, edges[1:]))
            options.append((round(cost, 7), pieces, edges))
    edges = min(options)[2]
    return [*zip(edges, edges[1:])]


def test_segments_are_the_cheapest_cut():
    dice = np.random.default_rng(8)
    for _ in range(60):
        level = np.repeat(dice.choice([0, 1, 8, 20], 4), dice.integers(2, 5, 4))
        counts = dice.poisson(level)
        assert patterns.level_segments(counts, 3) == plain_segments(counts.tolist(), 3)
    assert patterns.level_segments(np.zeros(5, int), 3) == [(0, 5)]


def test_sales_breaks_cover_the_period(spark, small_dir):
    rows = jobs.vendor_sales_breaks(spark, small_dir).orderBy("vendor_id", "segment_start").collect()
    exact = dict(duck(small_dir).execute(f"SELECT vendor_id, COUNT(DISTINCT post_id) FROM ({analysis_sql.VENDOR_SALES_SQL}) GROUP BY vendor_id").fetchall())
    for vendor, group in itertools.groupby(rows, lambda r: r.vendor_id):
        parts = [*group]
        assert parts[0].segment_start == dt.date(2021, 1, 1) and parts[-1].segment_end == dt.date(2025, 12, 31)
        assert all(b.segment_start - a.segment_end == dt.timedelta(1) for a, b in zip(parts, parts[1:]))
        assert sum(r.orders for r in parts) == exact.pop(vendor)
    assert not exact


def test_alerts_come_with_the_batch_that_completes_a_pair(spark, tmp_path):
    """Refunds before, with and long after their order, over two runs; exact bounds count as stated."""
    order = lambda i, at: (i, 5, T(at), "", "wc-completed", 0, T(at), "shop_order")
    refund = lambda i, parent, at: (i, 5, at and T(at), "", "wc-completed", parent, T("2023-01-01 00:00:00"), "shop_order_refund")
    incoming, state = tmp_path / "posts", str(tmp_path / "state")
    add = lambda rows: spark.createDataFrame(rows, SCHEMAS["posts"]).coalesce(1).write.mode("append").parquet(str(incoming))
    alerts = lambda: sorted((r.refund_id, r.order_id, r.seconds_after) for r in refund_alerts_stream(spark, str(incoming), state, max_files_per_trigger=1).collect())
    add([refund(11, 1, "2023-01-02 00:00:00"), order(2, "2023-01-01 00:00:00"), refund(12, 2, "2023-01-03 00:00:00")])
    add([refund(13, 2, "2023-01-02 23:59:59"), refund(14, 2, "2022-12-31 00:00:00"), refund(15, 2, None)])
    assert alerts() == [(13, 2, 172_799)]
    add([order(1, "2023-01-01 12:00:00"), refund(16, 2, "2023-01-01 00:00:00")])
    assert alerts() == [(11, 1, 43_200), (13, 2, 172_799), (16, 2, 0)]
    assert len(alerts()) == 3


def test_commission_in_force_is_the_latest_earlier_one(spark):
    day = "2023-01-0{} 10:00:00"
    posts, items, meta = [(900, 7, None, "product", "publish", 0)], [], []
    # (day, line total, commission); None: not stored
    for k, (at, total, commission) in enumerate([(1, "10", "5"), (2, "10", "12"), (2, "20", None), (3, "10", "7"), (3, "10", "8"), (3, "30", "0"), (4, "40", "N/A")]):
        posts += [(k + 1, 5, T(day.format(at)), "shop_order", "wc-completed", 0), (k + 101, 7, None, "shop_order_vendor", "wc-completed", k + 1)]
        items.append((k + 1, k + 101))
        meta += [(k + 1, "_product_id", "900"), (k + 1, "_line_total", total)] + ([(k + 1, "_vendor_commission", commission)] if commission else [])
    found = claims.missing_commission_claims(make_shop(spark, posts, items, meta)).orderBy("order_item_id").collect()
    assert [(r.order_item_id, r.vendor_id, r.total, r.rate, r.expected_commission) for r in found] == [
        (3, 7, Decimal(20), 0.5, 10.0), (6, 7, Decimal(30), 0.5, 15.0), (7, 7, Decimal(40), 0.8, 32.0),
    ]
