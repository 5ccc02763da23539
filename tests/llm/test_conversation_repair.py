"""Conversation repair against all edit sequences; the chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from millrace.llm.conversation_repair import Repair, repair_conversations, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, edit int"
FAULTS = (None, None, "blank", "duplicate", "truncated")


def cheapest(turns: list[tuple]) -> tuple[int, str]:
    """Cost and edits of the best repair, from every sequence of edits with up to three insertions."""
    best = None
    choices = [["D"] if fault in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for _, _, _, fault in turns]
    for edits in itertools.product(*choices):
        for inserts in range(4):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), inserts):
                for roles in itertools.product("ua", repeat=inserts):
                    cost, letters, result = 2 * inserts, "", ""
                    for i in range(len(turns) + 1):
                        added = [r for p, r in zip(places, roles) if p == i]
                        letters, result = letters + "I" * len(added), result + "".join(added)
                        if i < len(turns):
                            letters += edits[i][0]
                            cost += {"D": 3, "K": 0, "R": 2}[edits[i][0]]
                            if edits[i] != "D":
                                result += edits[i][1:] or (turns[i][1] or " ")[0]
                                cost += turns[i][3] == "truncated"
                    if re.fullmatch("(s?(ua)+)?", result) and (best is None or (cost, letters) < best):
                        best = cost, letters
    return best


def edited(turns: list[tuple]) -> list[tuple]:
    repair = Repair()
    rows = [row for turn in turns for row in repair.add(turn)]
    return rows + list(repair.finish())


@pytest.mark.parametrize("seed", range(4))
def test_repairs_match_all_edit_sequences(seed):
    rng = random.Random(seed)
    for _ in range(40):
        roles = rng.choices(["user", "assistant", "system", None, "tool"], [5, 5, 3, 1, 1], k=rng.randint(0, 4))
        turns = [(i, role, "x", rng.choice(FAULTS)) for i, role in enumerate(roles)]
        rows = edited(turns)
        cost = sum({"delete": 3, "keep": 0, "rerole": 2, "insert": 2}[r[3]] for r in rows)
        cost += sum(r[2] == "truncated" and r[3] != "delete" for r in rows)
        assert (cost, "".join(r[3][0].upper() for r in rows)) == cheapest(turns), turns
        assert re.fullmatch("(s?(ua)+)?", "".join(r[4][0] for r in rows if r[3] != "delete"))


def test_settled_turns_are_given_out_early():
    repair, waiting, most = Repair(), 0, 0
    for i in range(5000):
        role = "user" if i % 7 == 3 else ("user", "assistant")[i % 2]
        waiting += 1 - sum(row[3] != "insert" for row in repair.add((i, role, "Text.", "blank" if i % 11 == 5 else None)))
        most = max(most, waiting)
    assert most < 20


def test_faults_edits_and_digests_of_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "user", "Why?"), (1, 5, "assistant", "Because"),
        (2, 0, "assistant", " \n"), (2, None, None, None),
        (3, None, "user", "No number."), (3, 0, "assistant", "Yes! \t"), (3, 0, "assistant", "Yes! \t"),
        (4, 1, "user", "long " * 100_000 + "."),
    ]
    turns = spark.createDataFrame([(*row, 7) for row in rows], SCHEMA).repartition(3)
    reports = {r.conv_id: tuple(r)[1:] for r in repair_reports(turns).collect()}

    def digest(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert reports[1] == (2, 0, 1, 1, 1, 4, "KKDK", digest("system:Be brief.", "user:Why?", "assistant:Because"))
    assert reports[2] == (0, 2, 0, 0, 1, 6, "DD", digest(""))
    assert reports[3] == (0, 0, 1, 0, 1, 3, "KKD", digest("user:No number.", "assistant:Yes! \t"))
    assert reports[4] == (0, 0, 0, 0, 0, 2, "KI", digest(f"user:{'long ' * 100_000}.", "assistant:"))
    edits = [tuple(r)[1:6] for r in repair_conversations(turns).where("conv_id = 1").collect()]
    assert edits[2] == (2, "user", "duplicate", "delete", None)
    assert repair_reports(turns.limit(0)).count() == 0
