"""Repairs against a search of all edits. All conversations are made up for the tests."""

import itertools
import random
import re

import pytest

from quotelake.llm import conversation_repair as C

SOUND = re.compile(r"(s?(ua)+)?")


def all_repairs(kinds, most_inserts):
    """The least (cost, audit) among every choice of edits with up to so many insertions."""
    best = None
    turns = [(kinds[i], kinds[i + 1]) for i in range(0, len(kinds), 2)]
    choices = []
    for role, fault in turns:
        extra, options = int(fault == "t"), [(3, "D", "")]
        if fault not in "bd":
            options += [(extra, "K", role), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
        choices.append(options)
    fill = [c for n in range(most_inserts + 1) for c in itertools.product("ua", repeat=n)]
    for picked in itertools.product(*choices):
        for gaps in itertools.product(fill, repeat=len(turns) + 1):
            inserted = sum(map(len, gaps))
            if inserted > most_inserts + 1:
                continue
            cost, audit, roles = 2 * inserted, "I" * len(gaps[0]), "".join(gaps[0])
            for (c, edit, role), gap in zip(picked, gaps[1:]):
                cost, audit, roles = cost + c, audit + edit + "I" * len(gap), roles + role + "".join(gap)
            if SOUND.fullmatch(roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_every_short_conversation_gets_the_cheapest_repair():
    kinds = [r + f for r in "sua " for f in ".bt"]
    cases = ["".join(k) for n in range(3) for k in itertools.product(kinds, repeat=n)]
    chance = random.Random(13)
    cases += ["".join(chance.choice(kinds) for _ in range(3)) for _ in range(60)]
    for case in cases:
        assert C.cheapest_edits(case) == all_repairs(case, 1), case


def test_any_split_gives_the_same_cell():
    chance = random.Random(7)
    for _ in range(40):
        kinds = "".join(chance.choice("sua ") + chance.choice(".bdt") for _ in range(9))
        cells = [C.joined(C.span_cell(kinds[:2 * k]), C.span_cell(kinds[2 * k:])) for k in range(1, 9)]
        assert all(cell == C.span_cell(kinds) for cell in cells)


def test_a_very_long_conversation_is_repaired():
    cost, audit = C.cheapest_edits("u.a." * 20_000 + "u.")
    assert (cost, len(audit), audit[-2:]) == (2, 40_002, "KI")


@pytest.fixture
def report(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "Who?"), (2, 0, "user", "Who?"), (2, 4, "user", "I am"), (2, None, None, "Odd."),
        (3, 5, None, None), (None, 1, "assistant", " \n"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    clash = turns.selectExpr("*", "'x' AS row", "1 AS turns", "2 AS audit")
    return {r["conv_id"]: r.asDict(recursive=True) for r in C.repair_conversations(clash).collect()}


def test_faults_and_repairs(report):
    assert set(report) == {None, 1, 2, 3}
    assert (report[1]["cost"], report[1]["audit"]) == (0, "KKK")
    two = report[2]
    assert [two[c] for c in C.COUNTS] == [3, 0, 1, 1, 3, 9]
    assert two["audit"] == "DKDR"
    assert two["repaired"] == [{"role": "user", "text": "Who?"}, {"role": "assistant", "text": "I am"}]


def test_conversations_without_turns_stay_in_the_result(report):
    assert [report[3][c] for c in C.COUNTS] == [0] * 6
    assert report[3]["audit"] == "" and report[3]["repaired"] == []
    assert report[None]["blank"] == 1 and report[None]["audit"] == "D"


def test_no_rows(spark):
    assert C.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
