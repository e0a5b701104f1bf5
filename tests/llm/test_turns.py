"""Conversation repair against a search through all edits. The conversations are made up for these tests."""

import heapq
import random

from tallyhouse.llm import turns


def cheapest(marks: str) -> tuple[int, str]:
    """Try edits by rising cost, then by text, until the conversation is sound."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, said = heapq.heappop(heap)
        if (at, said) in seen:
            continue
        seen.add((at, said))
        if at == len(marks) // 2 and said in ("", "a"):
            return cost, edits
        fits = lambda role: said + role in ("s", "u", "su", "ua", "au")
        steps = [(3, "I", at, role) for role in "ua" if fits(role)]
        if at < len(marks) // 2:
            initial, fault = marks[2 * at:2 * at + 2]
            steps.append((4, "D", at + 1, said))
            if fault in ".t":
                extra = 3 * (fault == "t")
                steps += [(3 + extra, "R", at + 1, role) for role in "ua" if fits(role)]
                steps += [(extra, "K", at + 1, initial)] if initial in "sua" and fits(initial) else []
        for more, edit, place, role in steps:
            heapq.heappush(heap, (cost + more, edits + edit, place, role))


def test_cells_hold_the_cheapest_edits():
    draw = random.Random(2)
    for n in [0, 1, 2, 3] * 10 + list(range(4, 40)):
        marks = "".join(draw.choice("suuaao") + draw.choice("....tdb") for _ in range(n))
        assert turns.cheapest(turns.parse(marks)) == cheapest(marks)


def test_a_cell_is_the_same_wherever_its_span_is_cut():
    marks = "s.u.a.uta.a.u.o.a.ubu.a."
    whole = turns.parse(marks)
    assert all(turns.join(turns.parse(marks[:i]), turns.parse(marks[i:])) == whole for i in range(0, len(marks) + 1, 2))


def test_repaired_conversations(spark, monkeypatch):
    monkeypatch.setattr(turns, "SPAN_BITS", 1)  # conversations of more than two turns are parsed in spans
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"), (1, 3, "user", "Go on!"),
            (2, None, None, "Lost."), (2, 5, "assistant", " \n"), (2, 6, "assistant", "Fine"),
            (None, 1, "user", "Hi."), (None, 1, "user", "Hi."), (None, 2, "assistant", "Bye."), (3, None, "user", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    done = turns.repair(table)
    assert {tuple(r) for r in done.conversations.collect()} == {
        (1, 1, 0, 0, 0, 0, 3, "KKKI"), (2, 0, 1, 0, 1, 2, 10, "RDK"), (None, 0, 0, 1, 0, 1, 4, "KDK"), (3, 0, 1, 0, 0, 0, 4, "D")}
    assert {tuple(r) for r in done.turns.collect()} == {
        (1, 0, "K", "user", "Hi."), (1, 1, "K", "assistant", "Yes?"), (1, 2, "K", "user", "Go on!"), (1, 3, "I", "assistant", ""),
        (2, 0, "R", "user", "Lost."), (2, 1, "K", "assistant", "Fine"),
        (None, 0, "K", "user", "Hi."), (None, 1, "K", "assistant", "Bye.")}
    none = turns.repair(table.limit(0))
    assert none.conversations.count() == none.turns.count() == 0
