"""Repair of conversations whose roles don't alternate, and their text form for training.

A legal conversation may begin with a system turn; then user and assistant take turns, the user
first. Dynamic programming finds the cheapest way to make a conversation legal by merging a turn
into the one before, relabelling it, or inserting an empty turn. Conversations of
more than ``PART_TURNS`` turns are handled in parts: each part gives the cost of every change between
last roles, the cheapest sequence of last roles is chosen from those, and each part is repaired on its
own.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import run_folder

ROLES = ("system", "user", "assistant")
START = "start"
STATES = (START, *ROLES)
NEXT = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 1, 2, 3, 1
PART_TURNS = 512
#: Sorted rows are dealt to tasks by this much of their text, so that the sample of keys behind it stays small.
KEY_CHARS = 256
OPEN, CLOSE = "<|{}|>\n", "<|end|>\n"
_MARK = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<(\\*)\\\|")


def escape(text: str) -> str:
    """``text`` with a backslash more before the bar of each ``<|``, so that it holds no marker."""
    return _MARK.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def steps(role: str | None) -> list[tuple[str, str, int, str | None]]:
    """Ways to take a turn: last role before, role given to the turn, cost, and "merge" or the role of an empty turn put before it."""
    found = []
    for before in STATES:
        for given in ROLES:
            cost = 0 if given == role else RELABEL if role in ROLES else NAME_UNKNOWN
            if given == before:
                found.append((before, given, cost + MERGE, "merge"))
            if given in NEXT[before]:
                found.append((before, given, cost, None))
            found += [(before, given, cost + INSERT, x) for x in NEXT[before] if given in NEXT[x]]
    return found


STEPS = {role: steps(role) for role in (*ROLES, None)}


def cheapest(roles: list[str | None], start: str) -> tuple[dict[str, float], list[dict]]:
    """Lowest cost of ending with each role, and for each turn the step that led there."""
    cost, trail = {s: 0.0 if s == start else math.inf for s in STATES}, []
    for role in roles:
        new, how = dict.fromkeys(STATES, math.inf), {}
        for before, given, price, extra in STEPS[role if role in ROLES else None]:
            if cost[before] + price < new[given]:
                new[given], how[given] = cost[before] + price, (before, extra)
        cost = new
        trail.append(how)
    return cost, trail


def render(turns: list[dict], start: str = START, end: str | None = None) -> tuple[str, float]:
    """Text of some turns between two last roles (by default, the cheapest at the end), and the cost of their repair."""
    cost, trail = cheapest([t["role"] for t in turns], start)
    end = end or min(STATES, key=cost.get)
    state, path = end, []
    for how in reversed(trail):
        before, extra = how[state]
        path.append((before, state, extra))
        state = before
    out = []
    for turn, (before, given, extra) in zip(turns, reversed(path), strict=True):
        if extra == "merge":
            out.append("\n")
        else:
            for role in filter(None, (extra, given)):
                out.append(OPEN.format(role) if before == START else CLOSE + OPEN.format(role))
                before = role
        out.append(escape(turn["text"] or ""))
    return "".join(out), cost[end]


def _choose(table: pa.Table) -> pa.Table:
    """Last roles between the parts of one conversation, from their cost tables."""
    table = table.sort_by("part")
    cost, came = {s: 0.0 if s == START else math.inf for s in STATES}, []
    for prices in table["costs"].to_pylist():
        ways = {s: min((cost[b] + prices[i * len(STATES) + j], b) for i, b in enumerate(STATES)) for j, s in enumerate(STATES)}
        cost = {s: w[0] for s, w in ways.items()}
        came.append({s: w[1] for s, w in ways.items()})
    ends = [min(STATES, key=cost.get)]
    for how in reversed(came):
        ends.append(how[ends[-1]])
    ends.reverse()
    last = [i == len(came) - 1 for i in range(len(came))]
    return pa.table({"conv": table["conv"], "part": table["part"], "begin": ends[:-1], "end": ends[1:], "last": last})


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written out and read again: computed once, and of a size that Spark knows when it joins."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _parts(rows: DataFrame) -> DataFrame:
    """``rows`` without exact repeats, and the ``part`` of its conversation that each belongs to.

    The rows are sorted over all tasks and counted there, so that no task has to hold a conversation.
    """
    order = ["conv", "turn", "role"]
    dealt = rows.distinct().repartitionByRange(*order, F.substring("text", 1, KEY_CHARS))
    # The id has the number of the task in its upper bits and the row's place in that task in the lower 33.
    placed = _stored(dealt.sortWithinPartitions(*order, "text").withColumn("at", F.monotonically_increasing_id()).withColumn("task", F.shiftright("at", 33)), "sorted_turns")
    runs = placed.groupBy("conv", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("conv").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = _stored(runs.select("conv", "task", (before - F.col("first")).alias("shift")), "turn_counts")
    return placed.join(shifts, ["conv", "task"]).select(*rows.columns, F.floor((F.col("at") + F.col("shift")) / PART_TURNS).alias("part"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Repaired conversations as text: ``conv_id``, ``part``, ``n_turns``, ``cost`` and ``text``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A
    conversation of up to ``PART_TURNS`` turns has one row; the texts of a longer one's parts
    join to the whole in order of ``part``, which counts from 0. Turns go by number, then role and text; null numbers come
    first. Rows that repeat exactly count once. A null or unknown role is named as fits best; a null
    text is empty. Markers inside a text are escaped; :func:`unescape` gives the text back. Turns without
    ``conv_id`` form one conversation. An empty table gives an empty result.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    conv = F.xxhash64(F.array("conv_id"), F.col("conv_id").isNull())
    rows = turns.select("conv_id", "turn", "role", "text", conv.alias("conv"))
    in_order = F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs = [[cheapest(roles, b)[0][s] for b in STATES for s in STATES] for roles in batch["roles"].to_pylist()]
            yield pa.record_batch([batch["conv"], batch["part"], pa.array(costs, pa.list_(pa.float64()))], ["conv", "part", "costs"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, costs = [], []
            for turns_of, begin, end, last in zip(*(batch[c].to_pylist() for c in ("turns", "begin", "end", "last")), strict=True):
                text, cost = render(turns_of, begin, end)
                texts.append(text + CLOSE * last)
                costs.append(cost)
            sizes = pa.compute.list_value_length(batch["turns"]).cast(pa.int64())
            yield pa.record_batch([batch["conv_id"], batch["part"], sizes, pa.array(costs, pa.float64()), pa.array(texts, pa.string())], ["conv_id", "part", "n_turns", "cost", "text"])

    columns = ["conv_id", "part", "turns", "begin", "end", "last"]
    long = _stored(rows.groupBy("conv").count().where(F.col("count") > PART_TURNS).select("conv"), "long_conversations")
    whole = rows.join(long, "conv", "left_anti").distinct().groupBy("conv_id", "conv").agg(in_order)
    ready = whole.withColumns({"part": F.lit(0).cast("long"), "begin": F.lit(START), "end": F.lit(None).cast("string"), "last": F.lit(True)}).select(columns)
    if not long.isEmpty():
        parts = _parts(rows.join(long, "conv", "left_semi")).groupBy("conv_id", "conv", "part").agg(in_order)
        costs = parts.select("conv", "part", F.col("turns.role").alias("roles")).mapInArrow(price, "conv long, part long, costs array<double>")
        chosen = costs.groupBy("conv").applyInArrow(_choose, "conv long, part long, begin string, end string, last boolean")
        ready = ready.unionByName(parts.join(chosen, ["conv", "part"]).select(columns))
    return ready.mapInArrow(write, f"conv_id {id_type}, part long, n_turns long, cost double, text string")


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation with legal roles, as text."""
    return format_chats(spark.read.parquet(f"{tables_dir}/conversations.parquet"))
