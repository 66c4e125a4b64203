"""Repair of conversations against a search through all repairs of small ones.  All messages are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from pyspark.sql import functions as F

from strata.llm import conversations

ROLES = ("user", "assistant", "system", "tool", "")
TEXTS = ("Hello.", "Why?", "cut off", "", " \n", "Done! ", " ")


def repairs(rows):
    """Every way to repair the rows with up to two inserted messages at each place: cost, audit, messages."""
    seen, bad, cut = set(), [], []
    for role, text in rows:
        said = re.findall(r"[^\x20\x09-\x0D]", text)
        bad.append(not said or (role, text) in seen)
        cut.append(bool(said) and said[-1] not in ".!?")
        seen.add((role, text))
    kinds = [["D"] if b else ["D", "K", "user", "assistant"] for b in bad]
    inserts = [(), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user")]
    for edits in product(*kinds):
        for added in product(inserts, repeat=len(rows) + 1):
            cost, audit, messages = 0, "", []
            for k in range(len(rows) + 1):
                cost, audit = cost + 2 * len(added[k]), audit + "I" * len(added[k])
                messages += [(role, "") for role in added[k]]
                if k < len(rows):
                    audit += edits[k] if edits[k] in "DK" else "R"
                    cost += 3 if edits[k] == "D" else cut[k] + (0 if edits[k] == "K" else 2)
                    messages += [] if edits[k] == "D" else [(rows[k][0] if edits[k] == "K" else edits[k], rows[k][1])]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in messages)):
                yield cost, audit, messages


def test_cheapest_repair_equals_search():
    draw = random.Random(5)
    for size in [0, 1, 1, 2, 2, 2] * 12 + [3] * 25:
        rows = [(draw.choice(ROLES[: draw.choice((2, 5))]), draw.choice(TEXTS)) for _ in range(size)]
        repair = conversations.Repair()
        for turn, row in enumerate(rows):
            repair.add(turn, *row)
        *_, cost, audit, digest = repair.result()
        best = min(repairs(rows), key=lambda r: r[:2])
        text = "\n".join(f"{role}:{text}" for role, text in best[2])
        assert (cost, audit, digest) == (*best[:2], hashlib.sha256(text.encode()).hexdigest()), rows


def test_long_conversations_settle_letters():
    rows = [(("user", "assistant")[k % 2], f"Message {k}.") for k in range(5_000)]
    repair, whole = conversations.Repair(), "\n".join(map(":".join, rows))
    for turn, row in enumerate(rows):
        repair.add(turn, *row)
    assert max(way.length for way in repair.ways.values()) < 200
    assert repair.result() == (0, 0, 0, 0, 0, 0, "K" * 5_000, hashlib.sha256(whole.encode()).hexdigest())


def test_rows_in_any_order_with_odd_ones(spark):
    rows = [
        (1, 3, "assistant", "Fine."), (1, 1, "user", "How are you?"), (1, None, "system", "Be kind."), (1, 7, "user", "Bye"),
        (2, None, None, None), (3, 1, "user", "Hi."), (3, 1, "user", "Hi."), (None, 1, "user", "No id."),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"id": F.lit(0), "cost": F.lit(9)})
    found = {row["id"]: tuple(row)[1:8] for row in conversations.repair(table.repartition(4)).collect()}
    assert found == {
        1: (4, 0, 0, 1, 0, 3, "KKKD"),
        2: (0, 1, 0, 0, 0, 3, "D"),
        3: (0, 0, 1, 0, 1, 5, "KDI"),
        None: (0, 0, 0, 0, 0, 2, "KI"),
    }
    assert conversations.repair(table.limit(0)).count() == 0
