"""How closely the prices of symbols move together.

A table of all pairs grows with the square of the symbols, but what is sent to compute it needn't. Symbols
are dealt into blocks, and each group holds the daily changes of two blocks and compares them as matrices. So a
change is sent once per block, not once per other symbol, and a group is equally large in a market of any size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import default_parallelism

# Changes of a symbol that all lie this close together count as equal, and nothing correlates with them.
EQUAL_WITHIN = 1e-9
SYMBOLS_PER_BLOCK = 128

PAIR_SCHEMA = "first_symbol string, second_symbol string, days bigint, correlation double"


def _matrix(series: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    """One line per symbol, one column per day of the calendar, NaN where the symbol has no change."""
    changes = np.full((len(series), len(calendar)), np.nan)
    for line, days, values in zip(changes, series["days"], series["changes"]):
        line[np.searchsorted(calendar, days.astype(str))] = values
    return changes


def _correlate(one: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of one symbol's changes with each line of ``others``; NaN where either doesn't vary."""
    present = ~np.isnan(one)
    others = others[:, present]
    common = ~np.isnan(others)
    days = common.sum(axis=1)
    deviations, varies = [], True
    for values in (np.broadcast_to(one[present], others.shape), others):
        spread = np.max(values, axis=1, initial=-np.inf, where=common) - np.min(values, axis=1, initial=np.inf, where=common)
        mean = np.sum(values, axis=1, where=common) / np.maximum(days, 1)
        deviations.append(np.where(common, values - mean[:, None], 0.0))
        varies &= spread > EQUAL_WITHIN
    x, y = deviations
    scale = np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))
    correlation = np.divide((x * y).sum(axis=1), scale, out=np.full(len(others), np.nan), where=varies & (scale > 0))
    return days, np.clip(correlation, -1.0, 1.0)


def _pairs(series: pd.DataFrame, min_days: int) -> pd.DataFrame:
    """All pairs of one task: within a block if it got one, else between the symbols of its two blocks."""
    calendar = np.unique(np.concatenate(list(series["days"])).astype(str))
    series = series.sort_values("symbol")
    left, right = (series[series["block"] == series[side].iloc[0]] for side in ("low", "high"))
    same = series["low"].iloc[0] == series["high"].iloc[0]
    names, others = right["symbol"].to_numpy(), _matrix(right, calendar)
    found = []
    for place, (symbol, changes) in enumerate(zip(left["symbol"], _matrix(left, calendar))):
        start = place + 1 if same else 0
        days, correlation = _correlate(changes, others[start:])
        pairs = pd.DataFrame({"first_symbol": symbol, "second_symbol": names[start:], "days": days, "correlation": correlation})
        found.append(pairs[days >= min_days])
    if not found:
        return pd.DataFrame(columns=["first_symbol", "second_symbol", "days", "correlation"])
    pairs = pd.concat(found, ignore_index=True)
    swapped = pairs["first_symbol"] > pairs["second_symbol"]
    pairs.loc[swapped, ["first_symbol", "second_symbol"]] = pairs.loc[swapped, ["second_symbol", "first_symbol"]].to_numpy()
    return pairs


def price_correlations(history: DataFrame, min_days: int = 10, block_size: int = SYMBOLS_PER_BLOCK) -> DataFrame:
    """``first_symbol, second_symbol, days, correlation``: the Pearson correlation of the daily price changes of each pair.

    ``history`` has ``symbol, day, price_change``, one row per symbol and day. Only days on which both symbols have a
    change count; pairs with fewer than ``min_days`` of them (at least one) are left out. The correlation is null if
    either symbol's changes on these days are all equal. The smaller symbol in byte order comes first.
    """
    min_days = max(min_days, 1)
    changes = history.where("symbol IS NOT NULL AND price_change IS NOT NULL")
    blocks = 1 + changes.select("symbol").distinct().count() // block_size
    listed = changes.groupBy("symbol").agg(F.collect_list(F.struct("day", "price_change")).alias("held")).where(F.size("held") >= min_days)
    series = listed.select("symbol", F.col("held.day").alias("days"), F.col("held.price_change").alias("changes"),
                           F.pmod(F.xxhash64("symbol"), F.lit(blocks)).alias("block"))
    partners = F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))
    sent = series.select("*", F.explode(partners).alias("partner")).select(
        "*", F.least("block", "partner").alias("low"), F.greatest("block", "partner").alias("high"))
    tasks = min(blocks * (blocks + 1) // 2, max(blocks, 4 * default_parallelism(history.sparkSession)))
    compared = sent.repartition(tasks, "low", "high").groupBy("low", "high").applyInPandas(lambda group: _pairs(group, min_days), PAIR_SCHEMA)
    return compared.withColumn("correlation", F.when(~F.isnan("correlation"), F.col("correlation")))
