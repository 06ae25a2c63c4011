"""Monthly price quantiles from daily summaries, against all prices. The ticks are made up."""

import random
from collections import defaultdict

import pytest

from ledgerflow.operators.stocks import month_quantiles, price_summaries
from ledgerflow.plans import stocks as plans
from ledgerflow.sources.ticks import tick_lines_to_ticks

SHARES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def check(found, prices):
    assert {(r.symbol, r.month) for r in found} == set(prices) and len(found) == len(prices)
    for r in found:
        paid = prices[r.symbol, r.month]
        assert r.ticks == len(paid) and r.p05 <= r.p25 <= r.p50 <= r.p75 <= r.p95
        for name, share in SHARES.items():
            assert r[name] in paid
            assert sum(p < r[name] for p in paid) <= (share + 0.01) * len(paid) + 1e-9
            assert sum(p <= r[name] for p in paid) >= (share - 0.01) * len(paid) - 1e-9


@pytest.mark.parametrize("parts", [1, 7])
def test_quantiles_keep_their_error(spark, parts):
    rng = random.Random(parts)
    ticks = [("A", f"201801{rng.randint(10, 30)}", rng.lognormvariate(3, 1)) for _ in range(30000)]
    ticks += [("a", f"20180{rng.randint(1, 3)}05", float(rng.randint(1, 3))) for _ in range(500)] + [("one", "20180102", 5.0)]
    prices = defaultdict(list)
    for symbol, day, price in ticks:
        prices[symbol, day[:6]].append(price)
    days = price_summaries(spark.createDataFrame(ticks, "symbol string, day string, trade_price double").repartition(parts))
    check(month_quantiles(days.repartition(parts)).collect(), prices)
    assert month_quantiles(days.limit(0)).collect() == []


def test_quantiles_of_the_tick_table(spark, tables_small):
    prices = defaultdict(list)
    for r in tick_lines_to_ticks(plans.tick_lines(spark, tables_small))[0].select("symbol", "day", "trade_price").collect():
        prices[r.symbol, r.day[:6]].append(r.trade_price)
    check(plans.price_quantile_job(spark, tables_small).collect(), prices)
