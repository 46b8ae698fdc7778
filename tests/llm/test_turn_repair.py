"""Conversation repair against a search that keeps every way in full. All turns are made up."""

import hashlib
import random

import pytest

from tagsight.llm.turn_repair import ASSISTANT, NOTHING, SYSTEM, USER, Turn, repair, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def _faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        end = text.strip(" \t\n\x0b\x0c\r")[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def _all_ways(rows):
    """(cost, edits, repaired turns) of the best repair; ways are kept as whole strings."""

    def inserted(ways):
        ways = dict(ways)
        for _ in range(3):
            for state, (cost, edits, said) in list(ways.items()):
                to, role = (ASSISTANT, "assistant") if state == USER else (USER, "user")
                way = (cost + 5, edits + "I", (*said, (role, "")))
                ways[to] = min(ways.get(to, way), way)
        return ways

    ways = {NOTHING: (0, "", ())}
    for (_, role, text), fault in zip(rows, _faults(rows), strict=True):
        grown = {}
        for state, (cost, edits, said) in inserted(ways).items():
            options = [(state, (cost + 2, edits + "D", said))]
            if fault in (None, "truncated"):
                cost += 5 if fault else 0
                to, due = (ASSISTANT, "assistant") if state == USER else (USER, "user")
                options.append((to, (cost + 1, edits + "R", (*said, (due, text)))))
                if role[:1] == due[0]:
                    options.append((to, (cost, edits + "K", (*said, (role, text)))))
                if role[:1] == "s" and state == NOTHING:
                    options.append((SYSTEM, (cost, edits + "K", (*said, (role, text)))))
            for to, way in options:
                grown[to] = min(grown.get(to, way), way)
        ways = grown
    return min(way for state, way in inserted(ways).items() if state in (NOTHING, ASSISTANT))


def _random_turns(draw, n):
    roles = ["user", "assistant", "user", "assistant", "system", "tool"]
    return [(i, draw.choice(roles), draw.choice(["a.", "b.", "c!", "d", "", "e?", "f.", "g.", "h"])) for i in range(n)]


def test_cheapest_edits_match_search_of_all_ways():
    draw = random.Random(3)
    for _ in range(4000):
        rows = _random_turns(draw, draw.randint(0, 10))
        got = list(repair(Turn(*row, fault) for row, fault in zip(rows, _faults(rows), strict=True)))
        said = tuple((e.role, e.text) for e in got if e.edit != "D")
        assert (sum(e.cost for e in got), "".join(e.edit for e in got), said) == _all_ways(rows)


def test_decided_turns_leave_the_search():
    held = set()

    def turns():
        for i in range(3000):
            yield Turn(i, "assistant" if i % 2 else "user", f"{i}.", None)
            held.add(i - out)

    out = 0
    for _ in repair(turns()):
        out += 1
    assert out == 3000 and max(held) < 10


def test_reports_and_edits_of_tables(spark):
    draw, rows = random.Random(5), []
    for conv_id in [None, 1, 2, 3, 4, 5]:
        rows += [(conv_id, turn if turn % 7 else None, role, text, "x") for turn, role, text in _random_turns(draw, 40)]
    rows += [(6, 3, "user", "Hello.", "x")] * 2 + [(6, 9, "assistant", "y " * 50_000 + ".", "x"), (7, None, None, None, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = {r.conv_id: r for r in repair_report(table).collect()}
    for conv_id in {row[0] for row in rows}:
        own = [(turn, role or " ", text or " ") for c, turn, role, text, _ in rows if c == conv_id]
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
        cost, audit, said = _all_ways(own)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in said).encode()).hexdigest()
        faults = _faults(own)
        report = got[conv_id]
        assert (report.cost, report.audit, report.repaired_sha256) == (cost, audit, digest)
        assert [report[name] for name in ("blank", "duplicate", "truncated")] == [faults.count(name) for name in ("blank", "duplicate", "truncated")]
    assert (got[6].gaps, got[6].duplicate, got[6].illegal, got[6].audit) == (5, 1, 1, "KDK")
    assert (got[7].gaps, got[7].audit) == (0, "D")
    edits = [r for r in repaired_turns(table).where("conv_id = 6").orderBy("place").collect()]
    assert [(r.edit, r.turn, r.cost) for r in edits] == [("K", 3, 0), ("D", 3, 2), ("K", 9, 0)]


@pytest.mark.parametrize("job", [repair_report, repaired_turns])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
