"""Conversation repair against all possible edits, and over conversations longer than a batch."""

from __future__ import annotations

import random
import re

from clickweave.llm.conversation_repair import ordered_turns, repair, repair_report, repaired_turns
from clickweave.llm.repair_grammar import GONE, START, compress, finish, matrices, symbol

ROLE = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def cheapest(turns: list[tuple[str, bool] | None]) -> tuple[int, str]:
    """The least (cost, edits) of all edits with up to three insertions in a row; None is a turn to delete."""
    best = (4 * len(turns), "D" * len(turns))

    def go(i: int, roles: str, cost: int, edits: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns):
            if re.fullmatch(r"(s?(ua)+)?", roles):
                best = min(best, (cost, edits))
        else:
            go(i + 1, roles, cost + 4, edits + "D", 0)
            if turns[i]:
                initial, cut = turns[i]
                go(i + 1, roles + initial, cost + 3 * cut, edits + "K", 0)
                for role in "ua":
                    go(i + 1, roles + role, cost + 3 + 3 * cut, edits + "R", 0)
        if inserted < 3:
            for role in "ua":
                go(i, roles + role, cost + 3, edits + "I", inserted + 1)

    go(0, "", 0, "", 0)
    return best


def some_turns(rng: random.Random, n: int) -> list[tuple[str, bool] | None]:
    return [None if rng.random() < 0.15 else (rng.choice("suuaaax"), rng.random() < 0.25) for _ in range(n)]


def test_edits_are_the_cheapest_of_all():
    rng = random.Random(5)
    cases = [some_turns(rng, rng.randint(1, 5)) for _ in range(300)]
    codes = [bytes(GONE if t is None else symbol(*t) for t in turns) for turns in cases]
    known = matrices(codes)
    for turns, code in zip(cases, codes):
        assert finish(known[code][START]) == cheapest(turns)


def test_rules_stand_for_the_sequences():
    rng = random.Random(6)
    sequences = [bytes(rng.choices(range(3), k=rng.randint(1, 60))) for _ in range(40)] + [b"\1" * 9]
    rules, rewritten = compress(sequences)

    def spelled(s: int) -> bytes:
        return bytes([s]) if s < 256 else b"".join(map(spelled, rules[s - 256]))

    assert [b"".join(map(spelled, own)) for own in rewritten] == sequences
    assert sum(map(len, rewritten)) + 2 * len(rules) < sum(map(len, sequences)) / 2


def test_long_conversation_over_many_tasks(spark):
    """Made-up turns: one conversation of 30,000 turns beside short ones."""
    rng = random.Random(7)
    turns = some_turns(rng, 30_000)
    rows = [(1, i, *(("user", " ") if t is None else (ROLE[t[0]], f"turn {i}" + "." * (not t[1]))))
            for i, t in enumerate(turns)]
    rows += [(2, 5, "user", "Why?"), (3, None, None, None)]
    code = bytes(GONE if t is None else symbol(*t) for t in turns)
    cost, edits = finish(matrices([code])[code][START])
    ordered = ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7))
    report = repair_report(ordered)
    got = {r["conv_id"]: r for r in report.collect()}
    assert (got[1]["cost"], got[1]["audit"]) == (cost, edits)
    assert got[1]["blank"] == turns.count(None) and got[1]["gaps"] == 0
    assert (got[2]["audit"], got[3]["audit"]) == ("KI", "D")
    repaired = repaired_turns(ordered, report).where("conv_id = 1").orderBy("position").collect()
    assert re.fullmatch("s?(ua)+", "".join(r["role"][0] for r in repaired))
    assert "".join(r["edit"] for r in repaired) == edits.replace("D", "")


def test_odd_rows(spark):
    """Made-up turns with nulls, one turn number used twice, and a repeated row."""
    rows = [(1, None, "user", "Hi."), (1, 3, "assistant", "Yes."), (1, 3, "assistant", "Yes."), (2, 1, None, "\t"),
            (4, 2, "user", "No")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {r["conv_id"]: tuple(r)[1:8] for r in repair(docs.coalesce(1)).collect()}
    assert got == {1: (0, 0, 1, 0, 0 + 1, 4, "KKD"), 2: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 1, 0, 4, "D")}
    assert repair(docs.limit(0)).count() == 0
