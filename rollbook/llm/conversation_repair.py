"""Least-cost repair of chats with lost, empty, repeated, cut-off or wrongly labelled turns.

A repaired chat is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn. Turns can be kept, given another role or
deleted, and empty ones can be inserted. For the choice only a turn's role and
fault matter, so a chat is a short sequence over nine symbols.

The sequences of all chats share one grammar: pairs of symbols that often stand
side by side become a symbol of their own, again and again. A symbol has a
matrix with the cheapest edits that lead from each state of a chat to each
other one. The matrix of a pair is the (min, +) product of its parts'
matrices, computed once, and a chat is solved over the few symbols that are
left of it. The grammar only shortens the work; any grammar gives the same edits.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.corpus import stored

ROUNDS = 6  # passes over the sequences for new pairs; a symbol stands for at most 2 ** ROUNDS turns
PAIRS = 64  # new symbols a pass

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF = 1  # for a turn that breaks off and stays

# States of a chat: nothing yet, after the system's, a user's or an assistant's turn.
STATES = range(4)
AFTER = {"s": 1, "u": 2, "a": 3}
ALLOWED = {0: "su", 1: "u", 2: "a", 3: "u"}
WANTED = {0: "u", 1: "u", 2: "a", 3: "u"}
CLOSING = {0: (0, ""), 1: (2 * COSTS[INSERT], INSERT * 2), 2: (COSTS[INSERT], INSERT), 3: (0, "")}
ROLES = {"u": "user", "a": "assistant"}

UNUSABLE = "x"  # symbol of a turn that must go; others are the role's letter, upper-case if the turn breaks off

Matrix = list[list[tuple[int, str] | None]]
Rule = tuple[str, str]  # two symbols, and the one that stands for both


def turn_matrix(symbol: str) -> Matrix:
    """Cheapest edits of one turn, with any insertions before it, from state to state."""
    out: Matrix = [[None] * 4 for _ in STATES]
    extra = CUT_OFF if symbol.isupper() else 0
    for start in STATES:
        state, cost, audit = start, 0, ""
        for _ in range(3):
            options = [(state, DELETE, 0)]
            if symbol != UNUSABLE:
                options.append((AFTER[WANTED[state]], REROLE, extra))
                if symbol.lower() in ALLOWED[state]:
                    options.append((AFTER[symbol.lower()], KEEP, extra))
            for end, edit, more in options:
                new = (cost + COSTS[edit] + more, audit + edit)
                out[start][end] = min(out[start][end] or new, new)
            state, cost, audit = AFTER[WANTED[state]], cost + COSTS[INSERT], audit + INSERT
    return out


def product(first: Matrix, second: Matrix) -> Matrix:
    """Cheapest edits of two parts in a row; of equal costs, those that come first in the alphabet.

    An edit list of a part ends with one of its turns, so none is the start of another, and the order holds when more follows.
    """
    def best(i: int, j: int) -> tuple[int, str] | None:
        ways = [(first[i][k][0] + second[k][j][0], first[i][k][1] + second[k][j][1]) for k in STATES if first[i][k] and second[k][j]]
        return min(ways, default=None)

    return [[best(i, j) for j in STATES] for i in STATES]


def matrices(rules: list[Rule]) -> dict[str, Matrix]:
    known = {s: turn_matrix(s) for s in UNUSABLE + "suaoSUAO"}
    for pair, symbol in rules:
        known[symbol] = product(known[pair[0]], known[pair[1]])
    return known


def shortened(sequence: str, rules: list[Rule]) -> str:
    for pair, symbol in rules:
        sequence = sequence.replace(pair, symbol)
    return sequence


def cheapest(sequence: str, known: dict[str, Matrix]) -> tuple[int, str]:
    """Cost and edits of a whole chat: the costs from each symbol to the end first, then the edits from the start."""
    left = [[CLOSING[s][0] for s in STATES]]
    for symbol in reversed(sequence):
        ahead = left[-1]
        left.append([min(cell[0] + ahead[k] for k, cell in enumerate(row) if cell) for row in known[symbol]])
    left.reverse()
    state, audit = 0, []
    for symbol, here, ahead in zip(sequence, left, left[1:]):
        edits, state = min((cell[1], k) for k, cell in enumerate(known[symbol][state]) if cell and cell[0] + ahead[k] == here[state])
        audit.append(edits)
    return left[0][0], "".join(audit) + CLOSING[state][1]


def learned_rules(sequences: DataFrame) -> list[Rule]:
    """The grammar of ``sequences`` (sequence, uses): every pass gives symbols to the most frequent pairs that are left."""
    rules: list[Rule] = []
    for _ in range(ROUNDS):
        def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter[str] = Counter()
            for batch in batches:
                for sequence, uses in zip(*(c.to_pylist() for c in batch.columns)):
                    short = shortened(sequence, rules)
                    for a, b in zip(short, short[1:]):
                        found[a + b] += uses
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["pair", "n"])

        counted = sequences.select("sequence", "uses").mapInArrow(pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n"))
        frequent = counted.where("n > 1").orderBy(F.desc("n"), "pair").limit(PAIRS).collect()
        if not frequent:
            break
        rules = rules + [(r.pair, chr(0x100 + len(rules) + i)) for i, r in enumerate(frequent)]
    return rules


def repairs(sequences: DataFrame) -> DataFrame:
    """(sequence, cost, audit) for every distinct sequence."""
    rules = learned_rules(sequences)
    known = matrices(rules)

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cheapest(shortened(s, rules), known) for s in batch.column("sequence").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("sequence"), pa.array([c for c, _ in found], pa.int64()), pa.array([a for _, a in found], pa.string())], ["sequence", "cost", "audit"])

    return sequences.select("sequence").mapInArrow(solve, "sequence string, cost long, audit string")


def numbered_turns(turns: DataFrame) -> DataFrame:
    """Turns with their place (``pos``), ``symbol``, first ``fault``, and whether the turn number is ``new`` and the role before ``illegal``."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("text", "role"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role, text)
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    chat = Window.partitionBy("conv_id").orderBy(*order)
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    letter = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE).when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    rows = rows.withColumn("copy", F.row_number().over(same)).withColumn("initial", initial).withColumn("fault", fault)
    before = F.concat(F.lag("initial").over(chat), "initial")
    return rows.select(
        "conv_id", "turn", "role", "text", "fault", symbol.alias("symbol"), F.row_number().over(chat).alias("pos"),
        F.coalesce(~before.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        F.coalesce(F.lag("turn").over(chat) != F.col("turn"), F.col("turn").isNotNull()).alias("new"),
    )


def count_if(condition: Column) -> Column:
    return F.sum(F.coalesce(condition, F.lit(False)).cast("long"))


FACTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
SCHEMA = "conv_id long, " + ", ".join(f"{f} long" for f in FACTS) + ", audit string, repaired_sha256 string"


class Repaired:
    """Applies a chat's edits to its turns as they come, and hashes the lines of the result."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state, self.hash, self.started = audit, 0, 0, hashlib.sha256(), False

    def write(self, role: str, text: str) -> None:
        self.hash.update(f"{'\n' if self.started else ''}{role}:{text}".encode())
        self.started, self.state = True, AFTER[role[0]]

    def insert(self) -> None:
        while self.audit.startswith(INSERT, self.at):
            self.write(ROLES[WANTED[self.state]], "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != DELETE:
            self.write(role if edit == KEEP else ROLES[WANTED[self.state]], text)

    def digest(self) -> str:
        self.insert()
        return self.hash.hexdigest()


def repaired_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Result rows from sorted rows: a chat's facts and edits, then its turns. One turn is held at a time."""
    names = ["conv_id", *FACTS, "audit"]
    head, chat, done = None, None, []

    def flush() -> pa.RecordBatch:
        types = [pa.int64()] * (len(names) - 1) + [pa.string()] * 2
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], t) for i, t in enumerate(types)], [*names, "repaired_sha256"])

    for batch in batches:
        places, roles, texts = (batch.column(c).to_pylist() for c in ("pos", "role", "text"))
        for i, place in enumerate(places):
            if place > 0:
                chat.turn(roles[i], texts[i])
                continue
            if chat:
                done.append((*head, chat.digest()))
            head = [batch.column(c)[i].as_py() for c in names]
            chat = Repaired(head[-1])
        yield flush()
        done = []
    if chat:
        done.append((*head, chat.digest()))
    yield flush()


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """A row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` (role and text
    seen earlier) and ``truncated`` (no sentence end) count turns by their first
    fault; ``illegal`` counts neighbours whose roles can't follow each other.
    ``cost`` and ``audit`` are the price and the letters of the edits (keep,
    rerole, delete, insert), ``repaired_sha256`` the hash of the resulting
    ``role:text`` lines.

    Turns are ordered by number, role and text, null numbers first. A null role
    or text counts as one space, a null ``conv_id`` is a conversation of its own,
    other columns are ignored, and an empty table gives no rows. A hash needs a
    conversation's texts in a row, so one task reads them, one at a time.
    """
    rows = stored(numbered_turns(turns), "turns")
    spelled = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "symbol"))), lambda t: t["symbol"]), "")
    chats = stored(rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - count_if(F.col("new")), F.lit(0)).alias("gaps"),
        *[count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        count_if(F.col("illegal")).alias("illegal"), spelled.alias("sequence")), "chats")
    sequences = stored(chats.groupBy("sequence").agg(F.count("*").alias("uses")), "sequences")
    heads = chats.join(stored(repairs(sequences), "repairs"), "sequence").select("conv_id", F.lit(0).alias("pos"), *FACTS, "audit")
    both = heads.unionByName(rows.select("conv_id", "pos", "role", "text"), allowMissingColumns=True)
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "pos").mapInArrow(repaired_rows, SCHEMA)
