"""Conversation repair against trying out all edits. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

import pytest

from airsift.llm import conversations

TEXTS = ["Yes.", "No!", "cut off", " \n", "", "Why?", None]
ROLES = ["user", "assistant", "user", "assistant", "system", "tool", None]


def try_all(turns):
    """Cost, letters and result of the cheapest edits of (role, text, must_go, truncated) turns."""
    best = None
    for inserts in itertools.product(range(3), repeat=len(turns) + 1):
        if sum(inserts) > 3:
            continue
        for edits in itertools.product("DKR", repeat=len(turns)):
            letters = "".join("I" * n + e for n, e in zip(inserts, (*edits, "")))
            cost, free, lines = 3 * sum(inserts), [], []
            for n, edit, turn in zip(inserts, (*edits, ""), [*turns, None]):
                free += [("", None)] * n
                if edit in ("K", "R"):
                    cost += 3 * (edit == "R") + 3 * turn[3] + 10**6 * turn[2]
                    free.append((turn[1], turn[0] if edit == "K" else None))
                cost += 4 * (edit == "D")
            if best and (cost, letters) > best[:2]:
                continue
            start = bool(free) and (free[0][1] or "")[:1] == "s"
            for k, (text, role) in enumerate(free[start:]):
                expected = ("user", "assistant")[k % 2]
                role = expected if role is None else role
                lines.append((role, text))
            lines = [(role, text) for text, role in free[:start]] + lines
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)):
                best = min(best or (cost, letters, lines), (cost, letters, lines))
    return best


def expected(turns):
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    seen, known, counts = [], set(), [0, 0, 0]
    for _, role, text in turns:
        blank, again = not text.strip(), (role, text) in known
        cut = not blank and not again and text.strip()[-1] not in ".!?"
        known.add((role, text))
        counts = [counts[0] + blank, counts[1] + (again and not blank), counts[2] + cut]
        seen.append((role, text, blank or again, cut))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, letters, lines = try_all(seen)
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in lines).encode()).hexdigest()
    return (gaps, *counts, illegal, cost, letters, digest), lines


@pytest.fixture(scope="module")
def talks():
    r = random.Random(4)
    made = {c: [(r.choice([0, 1, 2, 3, 5, None]), r.choice(ROLES), r.choice(TEXTS)) for _ in range(r.randint(1, 5))] for c in range(150)}
    made[None] = [(1, "user", "Who?"), (2, "user", "Me.")]
    return made


def frame(spark, talks):
    rows = [(c, t, role, text, 0) for c, turns in talks.items() for t, role, text in turns]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, repeated int")


def test_repairs_equal_the_best_of_all_edits(spark, talks):
    got = {a.conv_id: tuple(a)[1:] for a in conversations.audit_conversations(frame(spark, talks)).collect()}
    assert got == {c: expected(turns)[0] for c, turns in talks.items()}


def test_repaired_turns(spark, talks):
    got = {}
    for t in sorted(conversations.repair_conversations(frame(spark, talks)).collect(), key=lambda t: t.position):
        got.setdefault(t.conv_id, []).append((t.role, t.text))
    assert got == {c: lines for c, turns in talks.items() if (lines := expected(turns)[1])}


def test_a_giant_conversation_spans_batches_and_goes_to_disk(spark):
    n = 50_000
    giant = spark.range(n).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role",
                                      "concat(repeat('long ', 40), id, '.') text")
    a = conversations.audit_conversations(giant).first()
    assert (a.cost, a.audit, a.illegal, a.gaps) == (0, "K" * n, 0, 0)
    text = "\n".join(f"{('user', 'assistant')[k % 2]}:{'long ' * 40}{k}." for k in range(n))
    assert a.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_no_rows(spark):
    assert conversations.audit_conversations(frame(spark, {})).count() == 0
    assert conversations.repair_conversations(frame(spark, {})).count() == 0
