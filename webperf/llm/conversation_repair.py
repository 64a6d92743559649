"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or has turns of user and assistant in strict
alternation, from a user to an assistant turn, perhaps after one system turn.
Rows may be kept (0), given the other role (2) or deleted (3), and empty turns
inserted (2); blank and repeated rows have to go, and keeping a truncated one
costs 1 more.

The possible repairs form a lattice: a node says how many rows are dealt with
and which role came last. The cheapest way through is found by an auction.
Every node has a price, never more than its true distance to the end. A path
grows from the start along arcs whose cost makes up for the difference in
price; where no such arc leaves its last node, that node's price rises to the
best offer and the path draws back a step. When it reaches the end, the prices
are dual values: the arcs without slack hold every cheapest repair, and the
first in alphabetical order is read off them. Long conversations are solved in
stretches from the end, so that the steps grow in proportion to their length.

Tasks read conversations as sorted streams. Of a whole conversation a task
holds one letter per row; texts pass through one batch at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLANKS = " \t\n\x0b\f\r"
CHANGE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
STRETCH = 16
# What came last: nothing, a system turn, a user turn, an assistant turn. A repair may end after the first or last.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]
ROLES = {USER: "user", ASSISTANT: "assistant"}
END = -1

BATCH = 1000
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
PLAN = ", ".join(f"{c} long" for c in COUNTS) + ", audit string"


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, its cheapest repair, and a digest of the result.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; rows stand in
    the order of ``turn``, nulls first, ties by role and text. Returns
    ``conv_id``; ``gaps`` (missing turn numbers); ``blank``, ``duplicate``,
    ``truncated`` (rows by their first fault); ``illegal`` (neighbours whose
    roles may not follow each other); ``cost``; ``audit``, a letter per edit in
    order (K keep, R change role, D delete, I insert), of the cheapest repairs
    the first in alphabetical order; ``repaired_sha256`` of the repaired
    ``role:text`` lines. Null texts are blank, null roles no role at all.
    Every id in ``conversations`` gets a row, also without turns; an empty
    table gives no rows. Other columns are ignored.
    """
    report = _mapped(_edited(turns), _digests, f"{PLAN}, repaired_sha256 string")
    if conversations is None:
        return report
    ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
    found = ids.join(report, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    return found.select(
        F.col("_id").alias("conv_id"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` from 0, ``role``, ``text`` and ``edit`` (K, R or I)."""
    return _mapped(_edited(turns), _turns, "position long, role string, text string, edit string")


def _mapped(rows: DataFrame, compute: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], fields: str) -> DataFrame:
    """What ``compute`` makes of each task's rows: ``conv_id`` and ``fields``."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = to_arrow_schema(schema)
        found = compute(batches)
        while part := list(islice(found, BATCH)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), out)], out.names)

    return rows.mapInArrow(run, schema)


def _judged(turns: DataFrame) -> DataFrame:
    """The rows with their first fault: ``B`` blank, ``D`` duplicate, ``T`` truncated or empty."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    seen = rows.withColumn("nth", F.row_number().over(same))
    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    fault = (
        F.when(end == "", "B").when(F.col("nth") > 1, "D").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "T").otherwise("")
    )
    return seen.withColumn("fault", fault).withColumn("digest", F.md5("text"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """One conversation after another, each in one task and in the order of its rows."""
    order: list[str | Column] = ["conv_id", *first, F.asc_nulls_first("turn"), "role", "digest", "nth"]
    return rows.repartition("conv_id").sortWithinPartitions(*order)


def _edited(turns: DataFrame) -> DataFrame:
    """The rows of each conversation in order, after one that holds its counts and audit."""
    rows = _judged(turns)
    codes = _in_order(rows.drop("text")).select("conv_id", "turn", "role", "fault")
    plans = _mapped(codes, _plans, PLAN)
    heads = plans.select("conv_id", F.struct(*COUNTS, "audit").alias("plan"))
    both = heads.unionByName(rows, allowMissingColumns=True).withColumn("part", F.when(F.col("plan").isNull(), 1).otherwise(0))
    return _in_order(both, "part").select("conv_id", "role", "text", "plan")


class Row(NamedTuple):
    """A row as the repair sees it: the first letter of its role, and its fault."""

    initial: str
    fault: str


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Counts and edits of each conversation."""
    conversation, codes, numbers = None, None, []
    for batch in batches:
        for conv, turn, role, fault in zip(*[c.to_pylist() for c in batch.columns]):
            if codes is None or conv != conversation:
                if codes is not None:
                    yield conversation, *_plan(codes, numbers)
                # Of the turn numbers, the least, the last and how many differ.
                conversation, codes, numbers = conv, bytearray(), [turn, turn, 0]
            if turn is not None and (not numbers[2] or turn != numbers[1]):
                numbers = [turn if not numbers[2] else numbers[0], turn, numbers[2] + 1]
            codes.append(_ROWS.index(Row(role[:1] if role[:1] in ("s", "u", "a") else "", fault)))
    if codes is not None:
        yield conversation, *_plan(codes, numbers)


def _plan(codes: bytearray, numbers: list[int]) -> tuple:
    rows = [_ROWS[c] for c in codes]
    least, last, distinct = numbers
    faults = [sum(r.fault == f for r in rows) for f in ("B", "D", "T")]
    illegal = sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return last - least + 1 - distinct if distinct else 0, *faults, illegal, *cheapest_repair(rows)


_ROWS = [Row(initial, fault) for initial in ("s", "u", "a", "") for fault in ("", "B", "D", "T")]


def cheapest_repair(rows: list[Row], stretch: int = STRETCH) -> tuple[int, str]:
    """The least cost of a repair and the edits of the alphabetically first one that has it."""
    price = [0] * (4 * (len(rows) + 1))
    solved = len(price)
    for layer in range(len(rows) // stretch * stretch, -1, -stretch):
        nodes = range(4 * layer, solved)
        # No way is shorter than the shortest from where the next stretch begins.
        price[nodes.start : solved] = [min(price[solved : solved + 4], default=0)] * len(nodes)
        arcs = {node: [(cost, to) for _, to, cost in _arcs(rows, node)] for node in nodes}
        for origin in nodes[: 4 if layer else 1]:
            _auction(arcs, price, origin)
        solved = nodes.start
    return price[0], _first_without_slack(rows, price)


def _arcs(rows: list[Row], node: int) -> list[tuple[str, int, int]]:
    """The edits possible at a node in alphabetical order: (letter, next node, cost)."""
    layer, last = divmod(node, 4)
    follows = NEXT[last]
    insert = ("I", 4 * layer + follows, INSERT)
    if layer == len(rows):
        return [("", END, 0), insert] if last in (START, ASSISTANT) else [insert]
    arcs = [("D", node + 4, DELETE), insert]
    row = rows[layer]
    if row.fault not in ("B", "D"):
        cost = TRUNCATED if row.fault == "T" else 0
        if row.initial == "s" and last == START:
            arcs.append(("K", 4 * layer + 4 + SYSTEM, cost))
        elif row.initial == ROLES[follows][0]:
            arcs.append(("K", 4 * layer + 4 + follows, cost))
        arcs.append(("R", 4 * layer + 4 + follows, cost + CHANGE))
    return arcs


def _auction(arcs: dict[int, list[tuple[int, int]]], price: list[int], origin: int) -> None:
    """Raises prices until that of ``origin`` is its distance to the end; nodes without ``arcs`` have theirs."""
    path = [origin]
    while path[-1] in arcs:
        node = path[-1]
        offer, following = min((cost + (price[to] if to != END else 0), to) for cost, to in arcs[node])
        if price[node] == offer:
            path.append(following)
        else:
            price[node] = offer
            if len(path) > 1:
                path.pop()


def _first_without_slack(rows: list[Row], price: list[int]) -> str:
    """The alphabetically first way to the end over arcs whose cost equals the difference in price."""
    path, dead = [(0, "")], set()
    while True:
        node = path[-1][0]
        for letter, to, cost in _arcs(rows, node):
            if to not in dead and price[node] == cost + (price[to] if to != END else 0):
                path.append((to, letter))
                break
        else:
            dead.add(node)
            path.pop()
        if path[-1][0] == END:
            return "".join(letter for _, letter in path)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(conv_id, plan, role, text, edit) for each turn of the repaired conversations.

    A conversation starts with an entry that has its plan and no edit.
    """
    conversation, edits, at, last = None, "", 0, ""
    for batch in batches:
        for conv, role, text, plan in zip(*[c.to_pylist() for c in batch.columns]):
            if plan is not None:
                conversation, edits, at, last = conv, plan["audit"], 0, ""
                yield conv, plan, None, None, None
            else:
                edit, at = edits[at], at + 1
                if edit != "D":
                    last = role if edit == "K" else _other(last)
                    yield conv, None, last, text, edit
            while edits[at : at + 1] == "I":
                last, at = _other(last), at + 1
                yield conversation, None, last, "", "I"


def _other(role: str) -> str:
    return "assistant" if role == "user" else "user"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Counts, audit and digest of each conversation."""
    head, digest, separator = None, None, b""
    for conv, plan, role, text, edit in _repaired(batches):
        if plan is not None:
            if head:
                yield *head, digest.hexdigest()
            head, digest, separator = (conv, *[plan[c] for c in COUNTS], plan["audit"]), hashlib.sha256(), b""
        else:
            digest.update(separator + f"{role}:{text}".encode())
            separator = b"\n"
    if head:
        yield *head, digest.hexdigest()


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The turns of each conversation, numbered."""
    position = 0
    for conv, plan, role, text, edit in _repaired(batches):
        if plan is not None:
            position = 0
        else:
            yield conv, position, role, text, edit
            position += 1
