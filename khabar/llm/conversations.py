"""Repair of conversations whose messages were lost, emptied, cut off, repeated or given to the wrong speaker.

A sound conversation is empty or an optional system message followed by pairs
of user and assistant.  The cheapest edits that make one sound are found by
dynamic programming over what may come next.  What a run of messages does to
that state is a matrix of costs, and the matrix of two runs in a row is the
product of theirs, with sums in place of products and the least in place of
sums.

Conversations repeat the same patterns of speakers and faults, so the sequences
are compressed with a grammar first (Re-Pair: Larsson and Moffat, 1999): each
rule stands for a frequent pair of symbols.  A rule's matrix is worked out once,
from those of its two halves, and serves every conversation that holds it.
The edits behind an entry are a rope: the state between the halves, from which
the halves' own edits follow.

Of edits that cost the same, those with the smallest string of initials win.
Edits of the same messages never begin with each other, as each ends with the
letter of the last message.  The order of two strings is thus settled by their
first halves, or else by their second ones, and is kept as a rank in the
matrix instead of comparing texts.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from khabar.sinks.files import written

#: Costs of the edits, named by their initials.
REROLE, DELETE, INSERT = 1, 2, 5

#: What an unfinished message adds if it stays.
UNFINISHED = 5

#: States: at the start, behind the system message, behind a user, behind an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}

#: Rules learnt in one pass over the sequences, and passes.  What no rule covers is worked out symbol by symbol.
RULES_EACH, PASSES = 64, 5

#: Rules are written as characters of Unicode's private use area.
FIRST_RULE = 0xE000

WHITE_SPACE = r"\x20\x09-\x0D"


def message_symbols(messages: DataFrame) -> DataFrame:
    """conv, turn, initial, fault and symbol, each conversation in one partition and in order.

    The symbol is the initial of the role (x if it has no place in a sound
    conversation), a capital for an unfinished message, and d for one that
    has to go.
    """
    placed = messages.repartition("conv")
    nth = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    fault = (F.when(F.col("held"), F.lit("held"))
             .when(~F.col("text").rlike(f"[^{WHITE_SPACE}]"), "blank")
             .when(F.col("nth") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{WHITE_SPACE}]*\z"), "truncated"))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    return (placed.withColumn("nth", nth).withColumn("fault", fault)
            .sortWithinPartitions("conv", F.col("turn").asc_nulls_first(), "role", "text", "nth")
            .select("conv", "turn", initial.alias("initial"), "fault",
                    F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", F.upper(known))
                    .otherwise(known).alias("symbol")))


#: What is counted in each conversation.
FAULTS = ("gaps", "blank", "duplicate", "truncated", "illegal")


class Sequence:
    """What is gathered of one conversation while its messages pass by."""

    def __init__(self, conv: int | None) -> None:
        self.conv, self.symbols, self.faults = conv, [], Counter()
        self.last_turn = self.last_initial = None

    def add(self, turn: int | None, initial: str, fault: str | None, symbol: str) -> None:
        if fault == "held":
            return
        if None not in (turn, self.last_turn) and turn != self.last_turn:
            self.faults["gaps"] += turn - self.last_turn - 1
        self.last_turn = self.last_turn if turn is None else turn
        if self.last_initial is not None and self.last_initial + initial not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.last_initial = initial
        self.faults[fault] += 1
        self.symbols.append(symbol)

    def row(self) -> tuple:
        return self.conv, "".join(self.symbols), *(self.faults[x] for x in FAULTS)


def sequences(messages: DataFrame) -> DataFrame:
    """One row per conversation: its symbols as a string, and what is wrong with it."""
    schema = pa.schema([("conv", pa.int64()), ("symbols", pa.string()), *((x, pa.int64()) for x in FAULTS)])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for conv, *message in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if current is None or conv != current.conv:
                    done += [current.row()] if current else []
                    current = Sequence(conv)
                current.add(*message)
            yield record_batch(done, schema)
        if current:
            yield record_batch([current.row()], schema)

    return message_symbols(messages).mapInArrow(read, "conv long, symbols string, " + ", ".join(f"{x} long" for x in FAULTS))


def compressed(symbols: str, rules: list[str]) -> str:
    """The symbols with every rule's pair replaced, in the order in which the rules were learnt."""
    for i, pair in enumerate(rules):
        symbols = symbols.replace(pair, chr(FIRST_RULE + i))
    return symbols


def learn_rules(symbols: DataFrame) -> list[str]:
    """Frequent pairs of symbols, counted over all sequences; a pair may hold symbols of earlier rules."""
    rules: list[str] = []
    schema = pa.schema([("pair", pa.string()), ("n", pa.int64())])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            lines = compressed("\n".join(batch.column("symbols").to_pylist()), rules).split("\n")
            for line, n in zip(lines, batch.column("n").to_pylist(), strict=True):
                for pair in zip(line, line[1:], strict=False):
                    found[pair] += n
            yield pa.RecordBatch.from_arrays([pa.array(["".join(x) for x in found], pa.string()), pa.array(found.values(), pa.int64())], schema=schema)

    for _ in range(PASSES):
        counted = symbols.mapInArrow(pairs, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1")
        new = [r.pair for r in counted.orderBy(F.desc("n"), "pair").limit(RULES_EACH).collect()]
        if not new:
            break
        rules += new
    return rules


#: For each state before a run and each state behind it: cost, rank among the strings from the same state, and the rope.
Matrix = dict[int, dict[int, tuple]]


def ranked(entries: dict[int, tuple]) -> dict[int, tuple]:
    """(cost, order, rope) by state, with the place in the order instead of what orders them."""
    places = sorted(entries, key=lambda state: entries[state][1])
    return {state: (entries[state][0], places.index(state), entries[state][2]) for state in entries}


def message_matrix(symbol: str) -> Matrix:
    """All ways to deal with one message, whatever is inserted before it included."""
    role, extra = symbol.lower(), UNFINISHED if symbol.isupper() else 0
    own = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role)
    matrix: Matrix = {}
    for start in range(4):
        found: dict[int, tuple] = {}
        state = start
        for inserted in range(3):  # a third insertion would lead where the first did
            ways = [(state, DELETE, "D")]
            if role != "d":
                ways.append((NEXT[state], REROLE + extra, "R"))
                if own == NEXT[state] or (own == SYSTEM and state == START):
                    ways.append((own, extra, "K"))
            for end, cost, letter in ways:
                edits = "I" * inserted + letter
                found[end] = min(found.get(end, (float("inf"),)), (inserted * INSERT + cost, edits, edits))
            state = NEXT[state]
        matrix[start] = ranked(found)
    return matrix


def product(first: dict[int, tuple], second: Matrix) -> dict[int, tuple]:
    """The entries of one state before two runs in a row; the rope is the state between them."""
    found: dict[int, tuple] = {}
    for between, (cost, rank, _) in first.items():
        for end, (more, next_rank, _) in second[between].items():
            found[end] = min(found.get(end, (float("inf"),)), (cost + more, (rank, next_rank), between))
    return ranked(found)


class Repair:
    """Cheapest edits of whole sequences, with the matrices of all rules."""

    def __init__(self, rules: list[str]) -> None:
        self.rules = rules
        self.matrices = {x: message_matrix(x) for x in "suaxSUAXd"}
        for i, (left, right) in enumerate(rules):
            self.matrices[chr(FIRST_RULE + i)] = {
                start: product(self.matrices[left][start], self.matrices[right]) for start in range(4)}
        self.edits = cache(self._edits)

    def _edits(self, symbol: str, start: int, end: int) -> str:
        """The initials of the edits that a symbol's rope stands for."""
        rope = self.matrices[symbol][start][end][2]
        if isinstance(rope, str):
            return rope
        left, right = self.rules[ord(symbol) - FIRST_RULE]
        return self.edits(left, start, rope) + self.edits(right, rope, end)

    def __call__(self, symbols: str) -> tuple[int, str]:
        """Cost and initials of the cheapest edits."""
        reached, ropes = {START: (0, 0, None)}, []
        for symbol in symbols:
            reached = product(reached, self.matrices[symbol])
            ropes.append({state: entry[2] for state, entry in reached.items()})
        closing = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}  # messages to insert at the end
        cost, _, state = min((cost + closing[state] * INSERT, rank, state) for state, (cost, rank, _) in reached.items())
        parts = ["I" * closing[state]]
        for symbol, rope in zip(reversed(symbols), reversed(ropes), strict=True):
            parts.append(self.edits(symbol, rope[state], state))
            state = rope[state]
        return cost, "".join(reversed(parts))


def audited(found: DataFrame, rules: list[str]) -> DataFrame:
    """The rows of :func:`sequences` with cost and audit in place of the symbols."""
    schema = pa.schema([("conv", pa.int64()), *((x, pa.int64()) for x in FAULTS), ("cost", pa.int64()), ("audit", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cheapest = Repair(rules)
        for batch in batches:
            lines = compressed("\n".join(batch.column("symbols").to_pylist()), rules).split("\n")[:batch.num_rows]
            known = {x: cheapest(x) for x in set(lines)}
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv"), *map(batch.column, FAULTS), pa.array([known[x][0] for x in lines], pa.int64()),
                 pa.array([known[x][1] for x in lines], pa.string())], schema=schema)

    return found.mapInArrow(repair, "conv long, " + ", ".join(f"{x} long" for x in FAULTS) + ", cost long, audit string")


def edited(role: str | None, text: str | None, edits: Iterator[str], roles: Iterator[str]) -> Iterator[tuple[str, str, str]]:
    """edit, role and text of what stands for one message: inserted ones before it and, unless deleted, itself."""
    for edit in edits:
        if edit == "D":
            return
        new = next(roles)
        if edit != "I":
            yield edit, role if edit == "K" else new, text
            return
        yield edit, new, ""


def sound_roles(audit: str) -> Iterator[str]:
    """The roles of a sound conversation of as many messages as the edits leave."""
    if (len(audit) - audit.count("D")) % 2:
        yield "system"
    while True:
        yield "user"
        yield "assistant"


def repaired(messages: DataFrame, report: DataFrame) -> DataFrame:
    """conv, place, edit, role and text of all messages after the repair, each conversation in one partition and in order."""
    rows = (report.select("conv", "audit").unionByName(messages.where("not held").select("conv", "turn", "role", "text"), allowMissingColumns=True)
            .repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), F.col("turn").asc_nulls_first(), "role", "text"))
    schema = pa.schema([("conv", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, roles, place = None, iter(""), iter(""), 0
        for batch in batches:
            done = []
            for own, audit, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv", "audit", "role", "text")), strict=True):
                if audit is None:
                    new = edited(role, text, edits, roles)
                else:
                    done += [(conv, place + i, *x) for i, x in enumerate(edited(None, None, edits, roles))]  # inserted at the end
                    conv, edits, roles, place, new = own, iter(audit), sound_roles(audit), 0, ()
                for x in new:
                    done.append((conv, place, *x))
                    place += 1
            yield record_batch(done, schema)
        yield record_batch([(conv, place + i, *x) for i, x in enumerate(edited(None, None, edits, roles))], schema)

    return rows.select("conv", "audit", "role", "text").mapInArrow(apply, "conv long, place long, edit string, role string, text string")


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, schema.types, strict=True)], schema=schema)


def digests(messages: DataFrame) -> DataFrame:
    """conv, sha256: the digest of each conversation's ``role:text``, joined by line ends; takes the rows of :func:`repaired`."""
    schema = pa.schema([("conv", pa.int64()), ("sha256", pa.string())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, found = None, None
        for batch in batches:
            done = []
            for own, place, role, text in zip(*(batch.column(x).to_pylist() for x in ("conv", "place", "role", "text")), strict=True):
                if place == 0:
                    if found:
                        done.append((conv, found.hexdigest()))
                    conv, found = own, hashlib.sha256()
                else:
                    found.update(b"\n")
                found.update(f"{role}:{text}".encode())
            yield record_batch(done, schema)
        if found:
            yield record_batch([(conv, found.hexdigest())], schema)

    return messages.mapInArrow(digest, "conv long, sha256 string")


def repair_conversations(messages: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """A report on every conversation, and the messages of all of them once repaired.

    Messages follow each other by ``turn``, nulls first and ties by role and
    text.  The report holds ``key``; gaps, the turns missing between the first
    and the last; the numbers of blank, duplicate and truncated messages, each
    counted by the first of these that it is; illegal, the neighbours whose
    roles may not follow each other; cost; and audit, the initials of the
    edits Keep, Rerole, Delete and Insert in order.  The messages come as
    ``key``, place (from 0), edit, role and text, in order within a partition.

    A row with neither role nor text is no message but keeps a conversation
    that has none in the report; a null role or text alone counts as empty.
    Rows without ``key`` are one conversation.  Other columns are ignored.
    """
    rows = messages.select(
        F.col(key).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
        F.coalesce(text, F.lit("")).alias("text"), (F.col(role).isNull() & F.col(text).isNull()).alias("held"))
    found = written(sequences(rows), "role-sequences")
    rules = learn_rules(found.groupBy("symbols").agg(F.count("*").alias("n")))
    report = written(audited(found, rules), "conversation-reports")
    return report.withColumnRenamed("conv", key), repaired(rows, report).withColumnRenamed("conv", key)
