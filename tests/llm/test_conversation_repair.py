"""Repairs of made-up conversations against an exhaustive search for the cheapest one."""

from __future__ import annotations

import hashlib
import heapq
import random

from webperf.llm.conversation_repair import Row, cheapest_repair, repair_report, repaired_turns


def exhaustive(rows: list[Row]) -> tuple[int, str]:
    """The least (cost, edits) over all ways, by trying them in that order."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(queue)
        if last == "end":
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        role = "a" if last == "u" else "u"
        ways = [(2, "I", at, role)]
        if at == len(rows):
            ways += [(0, "", at, "end")] if last in ("", "a") else []
        else:
            ways.append((3, "D", at + 1, last))
            initial, fault = rows[at]
            if fault not in ("B", "D"):
                extra = int(fault == "T")
                ways.append((2 + extra, "R", at + 1, role))
                if initial == role or (initial == "s" and not last):
                    ways.append((extra, "K", at + 1, initial))
        for more, edit, to, now in ways:
            heapq.heappush(queue, (cost + more, edits + edit, to, now))


def test_cheapest_repair_equals_an_exhaustive_search():
    rng = random.Random(6)
    for _ in range(1500):
        rows = [Row(rng.choice(["s", "u", "a", "u", "a", ""]), rng.choice(["", "", "", "T", "B", "D"])) for _ in range(rng.randrange(12))]
        assert cheapest_repair(rows) == cheapest_repair(rows, 3) == exhaustive(rows)


def test_report_of_damaged_conversations(spark):
    # All turns are made up for the test.
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 2, "user", "Why?"), (2, 3, "user", "Why?"), (2, 4, "assistant", "Because"),
        (3, None, None, None), (3, 5, "user", " \n"),
        (4, 0, "assistant", "Lone."),
    ]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, plan string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 5)], "conv_id long")
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert sorted(map(tuple, repair_report(frame, ids).collect())) == [
        (1, 0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Hello!")),
        (2, 1, 0, 1, 1, 1, 4, "KKDK", digest("system:Be kind.", "user:Why?", "assistant:Because")),
        (3, 0, 2, 0, 0, 1, 6, "DD", digest()),
        (4, 0, 0, 0, 0, 0, 2, "IK", digest("user:", "assistant:Lone.")),
        (5, 0, 0, 0, 0, 0, 0, "", digest()),
    ]
    kept = [tuple(r) for r in repaired_turns(frame).where("conv_id = 4").orderBy("position").collect()]
    assert kept == [(4, 0, "user", "", "I"), (4, 1, "assistant", "Lone.", "K")]
    assert repair_report(frame.where("false")).count() == 0


def test_a_very_long_conversation(spark):
    # Ten thousand made-up turns, every tenth of them a repeated one.
    turns = spark.range(10_000).selectExpr("1 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') role", "if(id % 10 = 9, 'Same.', concat(id, '.')) text")
    found = repair_report(turns).first()
    assert (found["duplicate"], found["cost"], len(found["audit"])) == (999, 2 * 999 + 3 * 999, 10_000 + 999)
