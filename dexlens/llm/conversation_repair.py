"""Repairs chat conversations: an optional system turn, then user and assistant in turn.

A turn can be blank, a duplicate of an earlier one, or cut off before the end of its sentence. Turns can be
kept, given the role that is due, or deleted, and empty turns can be inserted; the cheapest edits win.

Only roles and faults decide the edits, so equal turns in a row act as one run. A turn's effect is a
matrix of the cheapest costs between the places of the pattern. Powers of two of that matrix are computed
once and carry whole runs, from the last to the first; then the edits are read off from the first on.
Turns of one conversation are collapsed to runs by many tasks, before they meet in one.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dexlens import session

RETURN_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 3, 4, 3, 3
#: Places in the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
PLACES = range(4)
LAST = (0, 2 * INSERT_COST, INSERT_COST, 0)  # what ending the conversation at each place costs
DUE = "uuau"  # the role to come at each place
NEVER = 1 << 60
ROLES = {"u": "user", "a": "assistant"}
#: A turn as a letter: deleted in any case (-), or its role's initial (x: another), in capitals if cut off.
DELETED = "-"
SPACES = " \t\n\x0b\x0c\r"
TURN = ["conv_id", "turn", "role", "opening", "key", "check"]

RUNS_SCHEMA = ("conv_id long, part int, first_turn long, last_turn long, turns long, blank long, duplicate long, "
               "truncated long, illegal long, first_role string, last_role string, letters string, counts array<long>")
REPORT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string")
REPAIRED_SCHEMA = "conv_id long, place long, edit string, role string, text string"


def _after(place: int, role: str) -> int | None:
    """The place after a turn of this role, None if it doesn't fit."""
    if role == "s":
        return 1 if place == 0 else None
    return (2 if role == "u" else 3) if role == DUE[place] else None


def _choices(letter: str, place: int) -> Iterator[tuple[str, int, int]]:
    """Edits of one turn in alphabetical order, with their cost and the place after it."""
    yield "D", DELETE_COST, place
    if letter != DELETED:
        cut_off = CUT_OFF_COST if letter.isupper() else 0
        if (kept := _after(place, letter.lower())) is not None:
            yield "K", cut_off, kept
        yield "R", cut_off + RETURN_COST, _after(place, DUE[place])


@functools.lru_cache(None)
def _power(letter: str, exponent: int) -> tuple[tuple[int, ...], ...]:
    """Cheapest costs from place to place over 2 ** exponent turns of one letter."""
    if exponent:
        half = _power(letter, exponent - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in PLACES) for b in PLACES) for a in PLACES)
    costs = [[NEVER] * 4 for _ in PLACES]
    for first in PLACES:
        place, inserted = first, 0
        for _ in range(3):  # two insertions reach every place that can be reached so
            for _, cost, then in _choices(letter, place):
                costs[first][then] = min(costs[first][then], inserted + cost)
            place, inserted = _after(place, DUE[place]), inserted + INSERT_COST
    return tuple(map(tuple, costs))


def _before(letter: str, exponent: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """What the rest costs at each place before 2 ** exponent turns, given what it costs after them."""
    return tuple(min(map(int.__add__, row, after)) for row in _power(letter, exponent))


@functools.lru_cache(100_000)
def _edits(letter: str, exponent: int, place: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The cheapest edits of 2 ** exponent turns from a place on, alphabetically first, and the place reached."""
    if exponent:
        middle = _before(letter, exponent - 1, after)
        one, place = _edits(letter, exponent - 1, place, _relative(middle))
        two, place = _edits(letter, exponent - 1, place, after)
        return one + two, place
    left, edits = _before(letter, 0, after), ""
    while True:
        insertion = ("I", INSERT_COST + left[_after(place, DUE[place])], None)
        chosen = min(o for o in [insertion, *((e, c + after[p], p) for e, c, p in _choices(letter, place))]
                     if o[1] == left[place])
        edits += chosen[0]
        if chosen[2] is not None:
            return edits, chosen[2]
        place = _after(place, DUE[place])


def _relative(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs less the smallest one: few such tuples exist, so most edits are known already."""
    least = min(costs)
    return tuple(c - least for c in costs)


def cheapest_edits(runs: Iterable[tuple[str, int]]) -> tuple[int, str]:
    """Cost and edits (K, R, D, I) for runs of equal turns, each a letter and a count."""
    steps, after = [], LAST
    for letter, count in reversed(list(runs)):
        for exponent in range(count.bit_length()):
            if count >> exponent & 1:
                steps.append((letter, exponent, _relative(after)))
                after = _before(letter, exponent, after)
    place, edits = 0, []
    for step in reversed(steps):
        own, place = _edits(*step[:2], place, step[2])
        edits.append(own)
    return after[0], "".join(edits) + "I" * (LAST[place] // INSERT_COST)


def _keyed(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them and tell them apart, and their last visible character."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.left(text, F.lit(32)).alias("opening"), F.xxhash64(text).alias("key"), F.hash(text).alias("check"),
        F.right(F.rtrim(text, F.lit(SPACES)), F.lit(1)).alias("ending"), text.alias("text"))


def _runs(turns: DataFrame) -> DataFrame:
    """Each conversation's turns as runs of equal letters, with its counts, from every task that holds some."""
    rows = _keyed(turns).drop("text")
    same = [c for c in rows.columns if c != "turn"]
    firsts = rows.groupBy(*same).agg(F.min(F.struct(F.isnotnull("turn"), "turn")).alias("first"))
    marked = rows.withColumns({"copies": F.lit(1), "new": F.lit(0)}).unionByName(
        firsts.select(*same, F.col("first.turn").alias("turn"), F.lit(0).alias("copies"), F.lit(1).alias("new")))
    each = marked.groupBy(*TURN, "ending").agg(F.sum("copies").alias("copies"), F.max("new").alias("new"))
    ordered = each.repartitionByRange(*TURN).sortWithinPartitions(*TURN)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["conv_id", "turn", "role", "ending", "copies", "new"]
        rows = itertools.chain.from_iterable(zip(*(b.column(c).to_pylist() for c in columns)) for b in batches)
        found = []
        for conv_id, own in itertools.groupby(rows, lambda r: r[0]):
            found.append({"conv_id": conv_id, "part": TaskContext.get().partitionId(), **_collapsed(own)})
            if len(found) == 1000:
                yield _batch(found, RUNS_TYPES)
                found = []
        if found:
            yield _batch(found, RUNS_TYPES)

    return ordered.mapInArrow(collapse, RUNS_SCHEMA)


RUNS_TYPES = pa.schema(
    [("conv_id", pa.int64()), ("part", pa.int32())]
    + [(c, pa.int64()) for c in ("first_turn", "last_turn", "turns", "blank", "duplicate", "truncated", "illegal")]
    + [(c, pa.string()) for c in ("first_role", "last_role", "letters")] + [("counts", pa.list_(pa.int64()))])
REPORT_TYPES = pa.schema([(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal",
                                                    "cost")] + [("audit", pa.string())])
REPAIRED_TYPES = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                            ("role", pa.string()), ("text", pa.string())])


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def _illegal(one: str, two: str) -> bool:
    return one + two not in ("su", "ua", "au")


def _collapsed(rows: Iterator[tuple]) -> dict:
    """Runs and counts of some consecutive turns (id, turn, role, last character, copies, first of its kind)."""
    letters: list[str] = []
    counts: list[int] = []
    first_turn = last_turn = first_role = last_role = None
    turns = blank = duplicate = truncated = illegal = 0
    for _, turn, role, ending, copies, new in rows:
        initial = role[:1]
        if turn is not None and turn != last_turn:
            first_turn = turn if first_turn is None else first_turn
            last_turn, turns = turn, turns + 1
        if last_role is None:
            first_role = initial
        else:
            illegal += _illegal(last_role, initial)
        last_role = initial
        illegal += (copies - 1) * _illegal(initial, initial)
        letter = initial if initial in ("s", "u", "a") else "x"
        if not ending:
            blank += copies
            runs = [(DELETED, copies)]
        else:
            duplicate += copies - new
            if new and ending not in ".!?":
                truncated += 1
                letter = letter.upper()
            runs = [(letter, new), (DELETED, copies - new)]
        for letter, count in runs:
            if count and letters and letters[-1] == letter:
                counts[-1] += count
            elif count:
                letters.append(letter)
                counts.append(count)
    return {"first_turn": first_turn, "last_turn": last_turn, "turns": turns, "blank": blank, "duplicate": duplicate,
            "truncated": truncated, "illegal": illegal, "first_role": first_role, "last_role": last_role,
            "letters": "".join(letters), "counts": counts}


def _reported(conv_id: int | None, parts: list[dict]) -> dict:
    """The report of one conversation from its parts, in order."""
    total = {c: sum(p[c] for p in parts) for c in ("blank", "duplicate", "truncated", "illegal")}
    total["illegal"] += sum(_illegal(a["last_role"], b["first_role"]) for a, b in itertools.pairwise(parts))
    dated = [p for p in parts if p["turns"]]
    gaps = 0
    if dated:
        turns = sum(p["turns"] for p in dated) - sum(a["last_turn"] == b["first_turn"]
                                                     for a, b in itertools.pairwise(dated))
        gaps = dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - turns
    cost, audit = cheapest_edits(run for p in parts for run in zip(p["letters"], p["counts"]))
    return {"conv_id": conv_id, "gaps": gaps, **total, "cost": cost, "audit": audit}


def examine(turns: DataFrame) -> DataFrame:
    """Faults of each conversation (conv_id, turn, role, text) and the cheapest edits that repair it.

    ``gaps`` are missing turn numbers, ``illegal`` neighbours with roles that may not follow each other.
    A turn is ``blank``, else ``duplicate`` if its role and text came before, else ``truncated`` if it ends
    without a full stop, exclamation or question mark. ``audit`` has one letter for each edit: keep,
    return to the role that is due, delete, insert. Of equally cheap audits it is the first in the alphabet.

    Turns without a number come first; those with equal numbers are ordered by role, then text. NULL roles
    and texts are empty, and turns without ``conv_id`` form one conversation.
    """
    parts = _runs(turns).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct(*[c for c in RUNS_TYPES.names if c != "conv_id"]))).alias("parts"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([_reported(r["conv_id"], r["parts"]) for r in batch.to_pylist()], REPORT_TYPES)

    return parts.mapInArrow(report, REPORT_SCHEMA)


def _edited(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Repaired turns from rows (conversation, role, text, audit); each audit precedes its turns."""
    conv_id, edits, at, number, place = None, "", 0, 0, 0

    def inserted() -> Iterator[tuple]:
        nonlocal at, number, place
        while edits[at: at + 1] == "I":
            yield conv_id, number, "I", ROLES[DUE[place]], ""
            at, number, place = at + 1, number + 1, _after(place, DUE[place])

    for own_id, role, text, audit in rows:
        yield from inserted()
        if audit is not None:
            conv_id, edits, at, number, place = own_id, audit, 0, 0, 0
            continue
        edit = edits[at]
        at += 1
        if edit != "D":
            role = ROLES[DUE[place]] if edit == "R" else role
            yield conv_id, number, edit, role, text
            number, place = number + 1, _after(place, role[0])
    yield from inserted()


def repair(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """The repaired turns, given the reports that ``examine`` gave for the same ``turns``.

    Rows of one conversation lie together and in order. They pass through one by one, so a conversation
    of any length needs no more memory than its audit.
    """
    empty = {c: F.lit(None) for c in [*TURN[1:], "text"]}
    rows = _keyed(turns).drop("ending").withColumn("audit", F.lit(None).cast("string")).unionByName(
        reports.select("conv_id", "audit").withColumns(empty))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.isnull("audit"), *TURN[1:]).select(
        "conv_id", "role", "text", "audit")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
        for some in itertools.batched(_edited(rows), 1000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), REPAIRED_TYPES.types)],
                                             schema=REPAIRED_TYPES)

    return ordered.mapInArrow(edit, REPAIRED_SCHEMA)


def repaired_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Report and repaired turns; the report is written to the shared work folder first, as both need it."""
    folder = session.new_run_dir(turns.sparkSession, "conversations")
    examine(turns).write.parquet(folder)
    reports = turns.sparkSession.read.schema(REPORT_SCHEMA).parquet(folder)
    return reports, repair(turns, reports)
