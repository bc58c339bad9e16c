"""Cheapest repair of damaged conversations by weighted interval parsing.

A sound conversation is an optional system turn followed by pairs of a user turn and an
assistant turn. Damaged ones have blank, repeated or cut-off turns, missing turns or wrong
roles. A repair keeps, relabels, deletes or inserts turns, and each edit has a cost.

The grammar is in Chomsky normal form. Its symbols are pairs of states: ``(p, q)`` derives the
spans of turns that lead from ``p`` to ``q``, where a state says which turn came last. A
single turn is an edit with its cost, ``(p, r)`` derives ``(p, q) (q, r)``, and closure by
insertions lets every span start with inserted turns. A cell of the chart holds the minimum
``(cost, audit)`` of each symbol, where the audit is the row of edits.

Cells are combined bottom-up by span length. Because the symbols hold all pairs of states,
every way to split a span gives the same minimum. So one split of each span is enough, and
work grows with a conversation's length and not with its cube. Cells depend only on the
kinds of turns in a span, so conversations share them.
"""

import functools

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, RELABEL: 2, DELETE: 3, INSERT: 2}
#: Added for a cut-off turn that isn't deleted.
CUT_OFF = 1
#: States by the turn that came last, and where each role leads from there.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: States in which a conversation may end.
COMPLETE = (NOTHING, ASSISTANT)
#: Turns that an edit may make.
MADE = {"u": "user", "a": "assistant"}

BLANKS = " \t\n\x0b\x0c\r"
BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt."
ROLE_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}

Cell = dict[tuple[int, int], tuple[int, str]]


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans: the cheapest way over any state between them."""
    out: Cell = {}
    for (p, q), (cost, audit) in left.items():
        for (start, r), (more, then) in right.items():
            if start == q:
                whole = (cost + more, audit + then)
                if (p, r) not in out or whole < out[p, r]:
                    out[p, r] = whole
    return out


def _insertions() -> Cell:
    """Any number of inserted turns, none included."""
    once: Cell = {(p, q): (COST[INSERT], INSERT) for p, to in NEXT.items() for role, q in to.items() if role in MADE}
    closed: Cell = {(p, p): (0, "") for p in NEXT}
    while True:
        longer = joined(closed, once)
        more = {k: min(closed.get(k, v), v) for k, v in longer.items()} | {k: v for k, v in closed.items() if k not in longer}
        if more == closed:
            return closed
        closed = more


INSERTED = _insertions()


def turn_cell(role: str, fault: str) -> Cell:
    """All edits of one turn, after any insertions. ``role`` is its initial."""
    edits = {(p, p): (COST[DELETE], DELETE) for p in NEXT}
    if fault not in (BLANK, DUPLICATE):
        extra = CUT_OFF if fault == TRUNCATED else 0
        for p, to in NEXT.items():
            for new, q in to.items():
                if new == role:
                    edits[p, q] = (COST[KEEP] + extra, KEEP)
                elif new in MADE:
                    edits[p, q] = (COST[RELABEL] + extra, RELABEL)
    return joined(INSERTED, edits)


@functools.lru_cache(maxsize=1 << 14)
def _short_cell(kinds: str) -> Cell:
    return span_cell(kinds)


def span_cell(kinds: str) -> Cell:
    """The cell of a span of turns; ``kinds`` has two characters for each, its role's initial
    and its fault. Spans double in length from single turns on."""
    if len(kinds) == 2:
        return turn_cell(*kinds)
    half = 2 << (len(kinds) // 2 - 1).bit_length() - 1
    part = _short_cell if half <= 16 else span_cell
    return joined(part(kinds[:half]), part(kinds[half:]))


def cheapest_edits(kinds: str) -> tuple[int, str]:
    """The least (cost, audit) that makes a sound or empty conversation of all turns."""
    whole = joined(_short_cell(kinds) if len(kinds) <= 32 else span_cell(kinds), INSERTED) if kinds else INSERTED
    return min(whole[NOTHING, end] for end in COMPLETE if (NOTHING, end) in whole)


def turn_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of every (role, text): blank, a copy of an earlier turn, or cut off
    before the end of a sentence."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(BLANKS)
        faults.append(BLANK if not text else DUPLICATE if turn in seen else SOUND if text[-1] in ".!?" else TRUNCATED)
        seen.add(turn)
    return faults


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns after the edits of an audit; inserted turns have an empty text."""
    out, left = [], iter(turns)
    for edit in audit:
        role, text = (None, "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = MADE["a" if out and out[-1][0][:1] == "u" else "u"]
        out.append((role, text))
    return out


def _repaired(conversation: list[dict]) -> tuple:
    turns = [(t["role"] or " ", t["text"] or "") for t in conversation]
    numbers = {t["turn"] for t in conversation} - {None}
    faults = turn_faults(turns)
    initials = [role[0] for role, _ in turns]
    cost, audit = cheapest_edits("".join(i + f for i, f in zip(initials, faults)))
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)),
            sum(pair not in ROLE_PAIRS for pair in zip(initials, initials[1:])),
            cost, audit, [{"role": role, "text": text} for role, text in edited(turns, audit)])


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text; other columns are ignored).

    gaps: turn numbers missing between the least and greatest. blank, duplicate, truncated:
    turns by their first fault. illegal: neighbours whose roles can't follow each other. cost
    and audit: the cheapest edits in order, ``K``eep, ``R``elabel, ``D``elete or ``I``nsert, of
    several the first in ASCII order. repaired: the (role, text) turns that result.

    Turns are taken by number, null ones first, then by role and text, so ties and repeated
    rows give the same result every time. A null role counts as no known role and a null
    text as blank. A row with neither stands for no turn, but its conversation is in the
    result; without turns it has zeros and nothing repaired. Rows without a conv_id are one
    conversation. A conversation is one row of the result, so one task holds it whole."""
    row = F.when(F.col("role").isNotNull() | F.col("text").isNotNull(), F.struct("turn", "role", "text"))
    whole = turns.select("conv_id", row.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))

    def repair(batches):
        for batch in batches:
            found = list(zip(*map(_repaired, batch.column("turns").to_pylist()))) or [[]] * 8
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(c, pa.int64()) for c in found[:6]), pa.array(found[6], pa.string()),
                 pa.array(found[7], pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))],
                ["conv_id", *COUNTS, "audit", "repaired"])

    key = whole.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(repair, f"conv_id {key}, {', '.join(f'{c} long' for c in COUNTS)}, audit string, "
                                    "repaired array<struct<role:string,text:string>>")


def repair_report(turns: DataFrame) -> DataFrame:
    """The findings and edits of every conversation, and a checksum of its repaired turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns).select(
        "conv_id", *COUNTS, "audit", F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
