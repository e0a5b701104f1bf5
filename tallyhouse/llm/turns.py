"""Repair of conversations by weighted interval parsing.

A sound conversation is an optional system turn and then pairs of a user's and an
assistant's turn. The parser works on spans of turns. For each span and each pair
of states (what was said before it, what after it) a cell holds the cheapest
edits that lead from one to the other. In Chomsky normal form the grammar has one
variable for each such pair and the rules ``(p, q) -> (p, r) (r, q)``, so a
span's cell is the best of the cells of its two halves over all states between
them, wherever it is cut. Single turns come first, then spans of twice the length
until the whole conversation is one. Turns may be inserted before and after any
turn: the cells of single turns are closed under insertion.

Costs add up and, among equal ones, the edits that come first as text win.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import textarrays
from tallyhouse.session import run_folder

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # what edits cost, and what it costs to leave a text cut off
BLANK = r"^[\x20\x09-\x0D]*\z"
OPEN_END = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"
SPAN_BITS = 10  # a conversation's turns are parsed by the thousand, then joined
HAVE_TO_GO = "bd"  # blank, duplicate

# States: nothing said, the system spoke, the user waits for an answer, the user has one.
STATES, GOOD_ENDS = 4, (0, 3)
STEPS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}  # state after each role, by the state before
ROLE_AFTER = {2: "user", 3: "assistant"}
PAIRS = [(p, q) for p in range(STATES) for q in range(STATES)]

Cell = dict[tuple[int, int], tuple[int, str]]  # by states before and after: cost and edits


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans taken together."""
    best: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for q in range(STATES):
            if more := right.get((r, q)):
                found = cost + more[0], edits + more[1]
                if (p, q) not in best or found < best[p, q]:
                    best[p, q] = found
    return best


def _inserted() -> Cell:
    """The cheapest insertions between any two states."""
    step: Cell = {(p, p): (0, "") for p in range(STATES)}
    step |= {(p, q): (INSERT, "I") for role in "ua" for p, q in STEPS[role].items()}
    while (closed := join(step, step)) != step:
        step = closed
    return step


INSERTED = _inserted()


@lru_cache(maxsize=None)
def turn_cell(turn: str) -> Cell:
    """The cell of one turn, given by its role's initial and its fault."""
    cell: Cell = {(p, p): (DELETE, "D") for p in range(STATES)}
    if turn[1] not in HAVE_TO_GO:
        extra = TRUNCATED if turn[1] == "t" else 0
        for role in "ua":
            cell |= {step: (REROLE + extra, "R") for step in STEPS[role].items()}
        cell |= {step: (extra, "K") for step in STEPS.get(turn[0], {}).items()}
    return join(join(INSERTED, cell), INSERTED)


def join_all(cells: list[Cell]) -> Cell:
    """The cell of neighbouring spans, joined two by two."""
    while len(cells) > 1:
        cells = [join(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0] if cells else INSERTED


@lru_cache(maxsize=1 << 16)
def _short_span(turns: str) -> Cell:
    return join_all([turn_cell(turns[i:i + 2]) for i in range(0, len(turns), 2)])


def parse(turns: str) -> Cell:
    """The cell of a span: two characters, initial and fault, for each of its turns."""
    return join_all([_short_span(turns[i:i + 16]) for i in range(0, len(turns), 16)])


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and edits that make a whole conversation sound."""
    return min(cell[0, q] for q in GOOD_ENDS if (0, q) in cell)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each span with its cell: a cost and edits for each pair of states, null where there is no way."""
    for batch in batches:
        cells = [parse(t) for t in batch.column("turns").to_pylist()]
        found = [pa.array([[c[p][i] if p in c else None for p in PAIRS] for c in cells], pa.list_(kind))
                 for i, kind in ((0, pa.int64()), (1, pa.string()))]
        yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "cost", "edits"])


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's spans joined: what its repair costs, and all edits."""
    for batch in batches:
        best = [cheapest(join_all([
            {p: (c, e) for p, c, e in zip(PAIRS, s["cost"].as_py(), s["edits"].as_py()) if c is not None}
            for s in spans.values])) for spans in batch.column("spans")]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array([c for c, _ in best], pa.int64()), pa.array([e for _, e in best], pa.string())],
            [*batch.schema.names[:-1], "cost", "audit"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn of a repaired conversation: the turn it was, or a negative number, and its role if new."""
    for batch in batches:
        for key, audit, firsts, spans in zip(*(batch.column(c) for c in ("conversation", "audit", "firsts", "turns"))):
            state, position, rows = 0, 0, []
            edits = iter(audit.as_py())
            turns = ((f + i, s[2 * i]) for f, s in zip(firsts.as_py(), spans.as_py()) for i in range(len(s) // 2))
            for edit in edits:
                at, initial = (-1 - position, None) if edit == "I" else next(turns)
                if edit == "D":
                    continue
                state = STEPS[initial][state] if edit == "K" else 3 if state == 2 else 2
                rows.append((at, position, edit, None if edit == "K" else ROLE_AFTER[state]))
                position += 1
                if len(rows) == 10_000:
                    yield _place_rows(key, rows)
                    rows = []
            if rows:
                yield _place_rows(key, rows)


def _place_rows(key: pa.Scalar, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.repeat(key, len(rows)), *(pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string(), pa.string())))],
        ["conversation", "at", "position", "edit", "new_role"])


@dataclass
class Repair:
    """``conversations``: one row each, what was wrong and the edits. ``turns``: what they read like afterwards."""

    conversations: DataFrame
    turns: DataFrame


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> Repair:
    """Find and mend the faults of conversations.

    ``turns`` has a row for each turn. They are taken by ``turn`` (null first),
    then role and text. A null role or text counts as one space; a null
    conversation is one like any other; an empty table gives empty ones. A turn
    is blank if its text is, else a duplicate if its role and text came earlier
    in the conversation, else truncated if its text doesn't end in ``.``, ``!``
    or ``?``. Blank turns and duplicates are deleted; others are kept, given
    another role or deleted, and empty ones inserted, whatever is cheapest.

    ``conversations`` has ``conversation``, ``gaps`` (numbers missing between the
    first and last turn), ``blank``, ``duplicate``, ``truncated``, ``illegal``
    (neighbours whose roles can't follow each other), ``cost`` and ``audit``, the
    initials of the edits in order: Keep, Rerole, Delete, Insert. ``turns`` has
    ``conversation``, ``position``, ``edit``, ``role`` and ``text``.

    A conversation may hold most of the turns: they are sorted over all tasks and
    parsed in spans, and only their edits come together.
    """
    spark, folder = turns.sparkSession, run_folder(turns.sparkSession, "conversations")
    some = lambda c: F.coalesce(F.col(f"`{c}`").cast("string"), F.lit(" "))
    order = ["conversation", F.asc_nulls_first("turn"), "role", "text"]
    (turns.select(F.col(f"`{conversation}`").alias("conversation"), F.col(f"`{turn}`").alias("turn"),
                  some(role).alias("role"), some(text).alias("text"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/turns"))
    rows = spark.read.parquet(f"{folder}/turns")

    name = F.coalesce(F.concat(F.lit("="), F.col("conversation").cast("string")), F.lit(""))
    said = F.md5(F.concat_ws(":", F.length(name), name, F.length("role"), "role", "text"))
    said = rows.select("at", said.alias("said"))
    first = said.groupBy("said").agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1")
    again = said.join(first, "said").filter("at > first").select("at", F.lit(True).alias("again"))
    initial = F.substring("role", 1, 1)
    fault = (F.when(F.col("text").rlike(BLANK), "b").when(F.col("again"), "d")
             .when(F.col("text").rlike(OPEN_END), "t").otherwise("."))
    marks = rows.select("conversation", "at", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
                        "text").join(again, "at", "left")
    marks = marks.select("conversation", "at", F.concat("initial", fault).alias("mark"))
    in_order = F.array_sort(F.collect_list(F.struct("at", "mark")))
    spans = marks.groupBy("conversation", F.shiftright("at", SPAN_BITS).alias("span")).agg(in_order.alias("marks")).select(
        "conversation", F.col("marks")[0]["at"].alias("first"), F.array_join("marks.mark", "").alias("turns"))
    key = f"conversation {rows.schema['conversation'].dataType.simpleString()}"
    parsed = textarrays.map_arrow(spans, _cells, f"{key}, first long, turns string, cost array<long>, edits array<string>")
    joined = parsed.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("first", "turns", "cost", "edits"))).alias("spans"))
    textarrays.map_arrow(joined.select("conversation", F.col("spans.first").alias("firsts"), F.col("spans.turns").alias("turns"), "spans"),
                         _audits, f"{key}, firsts array<long>, turns array<string>, cost long, audit string") \
        .write.parquet(f"{folder}/audits")
    audits = spark.read.parquet(f"{folder}/audits")

    marks = F.array_join("turns", "")
    initials = F.regexp_replace(marks, "[.tdb]", "")
    number = rows.groupBy(F.col("conversation").alias("of")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    count = lambda fault: F.regexp_count(marks, F.lit(fault)).cast("long")
    conversations = audits.join(number, F.col("conversation").eqNullSafe(F.col("of"))).select(
        "conversation", "gaps", count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
        (F.length(initials) - 1 - F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))).cast("long").alias("illegal"),
        "cost", "audit")
    places = textarrays.map_arrow(audits, _places, f"{key}, at long, position long, edit string, new_role string")
    mended = places.join(rows.select("at", "role", "text"), "at", "left").select(
        "conversation", "position", "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return Repair(conversations, mended)
