"""Repaired chats against an exhaustive search. All chats, broken ones included, are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

from rollbook.llm.conversation_repair import cheapest, matrices, repaired_conversations, shortened

SCHEMA = "conv_id long, turn long, role string, text string, pos string, audit string"
SPACE = " \t\n\v\f\r"


def searched(turns):
    """(cost, edits, repaired lines) by uniform-cost search over all edits; ``turns`` are (role, text, fault)."""
    heap, done = [(0, "", 0, ())], []
    while heap:
        cost, audit, i, out = heapq.heappop(heap)
        if done and cost > done[0][0]:
            break
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join((r or " ")[0] for r, _ in out)):
            done.append((cost, audit, out))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", i, (*out, (role, ""))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, out))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + more, audit + "R", i + 1, (*out, (new, text))))
    return min(done)


def expected(rows):
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, turns = set(), []
    for _, role, text in rows:
        body = text.strip(SPACE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [(r or " ")[0] for r, _, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    cost, audit, out = searched(turns)
    counts = [sum(f == k for _, _, f in turns) for k in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def test_repairs_equal_an_exhaustive_search(spark):
    rng = random.Random(3)
    chats = {}
    for conv in [None, *range(300)]:
        chats[conv] = [(rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                        rng.choice(["Hi.", "Hi", "Yes! ", " \n", "", None, "So?", "é…", "A b."])) for _ in range(rng.randint(1, 4))]
    rows = [(c, t, r, x, "clash", None) for c, turns in chats.items() for t, r, x in turns]
    got = {r[0]: tuple(r[1:]) for r in repaired_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {c: expected(turns) for c, turns in chats.items()}


def test_long_and_repeated_chats(spark):
    good = [(i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(3000)]
    rows = [(c, t, r, x, "", "") for c in range(3) for t, r, x in good]
    rows += [(9, 0, "user", "long " * 200_000 + ".", "", "")]
    got = {r.conv_id: r for r in repaired_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = hashlib.sha256("\n".join(f"{r}:{t}" for _, r, t in good).encode()).hexdigest()
    assert all((got[c].cost, got[c].audit, got[c].repaired_sha256) == (0, "K" * 3000, want) for c in range(3))
    assert (got[9].cost, got[9].audit) == (2, "KI")
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_any_grammar_gives_the_same_edits():
    rng = random.Random(5)
    plain = matrices([])
    for _ in range(200):
        sequence = "".join(rng.choices("xsuaoSUAO", k=12))
        rules, short = [], sequence
        for n in range(8):
            at = rng.randrange(len(short) - 1)
            rules.append((short[at:at + 2], chr(0x100 + n)))
            short = shortened(sequence, rules)
            if len(short) < 2:
                break
        assert cheapest(short, matrices(rules)) == cheapest(sequence, plain)
