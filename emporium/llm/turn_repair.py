"""Repair of conversations whose turns are missing, empty, repeated, cut off or in the wrong role.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. The cheapest edits that make one
sound are a shortest path over a lattice of (turns read, role of the last turn
written). It is searched from both ends at once: one heap walks forwards, one
backwards, until no path as cheap as the best can be left unseen. Of equally
cheap paths the one whose edits read first in ASCII order is taken.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import stored

WHITE_SPACE = " \t\n\v\f\r"
ENDS_OF_SENTENCE = (".", "!", "?")

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF_COST = 1

# What has been written so far ends with nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
SOUND_ENDS = (NOTHING, ASSISTANT)
# The turn that may follow, other than a system turn at the start.
FOLLOWING = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

# Longer conversations are solved this many turns at a time, for every role a stretch can begin and end with.
STRETCH = 1000
OUTPUT_ROWS = 2000

Path = tuple[int, str]


def edits(code: str, after: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn once `after` was written: edit, what is last written then, and cost.

    `code` is the turn's role initial, a capital if its text is cut off, or `x` if it has to go.
    """
    yield DELETE, after, COSTS[DELETE]
    if code == "x":
        return
    extra = CUT_OFF_COST if code.isupper() else 0
    role = INITIALS.get(code.lower())
    if role == FOLLOWING[after] or (after == NOTHING and role == SYSTEM):
        yield KEEP, role, COSTS[KEEP] + extra
    yield REROLE, FOLLOWING[after], COSTS[REROLE] + extra


def edges(codes: str) -> tuple[list, list]:
    """For each node (turns read * 4 + last written), the edges that leave it and the edges that reach it."""
    size = 4 * (len(codes) + 1)
    leaving, reaching = [[] for _ in range(size)], [[] for _ in range(size)]
    for node in range(size):
        read, after = divmod(node, 4)
        moves = [(INSERT, 4 * read + FOLLOWING[after], COSTS[INSERT])]
        if read < len(codes):
            moves += [(edit, 4 * (read + 1) + last, cost) for edit, last, cost in edits(codes[read], after)]
        for edit, to, cost in moves:
            leaving[node].append((to, edit, cost))
            reaching[to].append((node, edit, cost))
    return leaving, reaching


@lru_cache(maxsize=20_000)
def cheapest(codes: str, start: int, ends: tuple[int, ...]) -> Path | None:
    """Cost and edits of the best way through `codes` from `start` to one of `ends`."""
    last = 4 * len(codes)
    steps = edges(codes)
    known: list[dict[int, Path]] = [{start: (0, "")}, {last + end: (0, "") for end in ends}]
    # Free edits always move on by a turn, so among equal costs the turns already passed give the order.
    heaps = [[(0, 0, start)], [(0, 0, last + end) for end in ends]]
    settled: list[set[int]] = [set(), set()]
    best = None
    while heaps[0] and heaps[1] and (best is None or heaps[0][0][0] + heaps[1][0][0] <= best):
        side = 0 if heaps[0][0][0] <= heaps[1][0][0] else 1
        node = heappop(heaps[side])[2]
        if node in settled[side]:
            continue
        settled[side].add(node)
        cost, audit = known[side][node]
        if node in known[1 - side]:
            met = cost + known[1 - side][node][0]
            best = met if best is None else min(best, met)
        for to, edit, more in steps[side][node]:
            path = (cost + more, edit + audit if side else audit + edit)
            old = known[side].get(to)
            if old is None or path < old:
                known[side][to] = path
                if old is None or path[0] < old[0]:
                    heappush(heaps[side], (path[0], (last + 3 - to) // 4 if side else to // 4, to))
    if best is None:
        return None
    ahead, behind = known
    # An end is as near to itself as it can be, even if the search from there has not begun.
    final = settled[1] | {last + end for end in ends}
    crossings = [(ahead[node][0] + behind[node][0], ahead[node][1] + behind[node][1]) for node in settled[0] & final]
    for node in settled[0]:
        cost, audit = ahead[node]
        for to, edit, more in steps[0][node]:
            if to in final:
                crossings.append((cost + more + behind[to][0], audit + edit + behind[to][1]))
    return min(crossings)


def plan_edits(codes: str) -> Path:
    """Cost and edits that make a conversation sound."""
    paths = {NOTHING: (0, "")}
    for begin in range(0, max(len(codes), 1), STRETCH):
        part = codes[begin : begin + STRETCH]
        goals = [SOUND_ENDS] if begin + STRETCH >= len(codes) else [(end,) for end in range(4)]
        reached = {}
        for goal in goals:
            ways = [(paths[s], cheapest(part, s, goal)) for s in paths]
            ways = [(a[0] + b[0], a[1] + b[1]) for a, b in ways if b]
            if ways:
                reached[goal[0]] = min(ways)
        paths = reached
    return min(paths.values())


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def as_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, OUTPUT_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def mark_turns(turns: DataFrame) -> DataFrame:
    """Turns numbered within their conversation as `n` (from 1), with `fault` and `code`.

    Turns are in the order of `turn`, nulls first, then role and text. `fault`
    is null or a turn's first of: `blank` (nothing but white space),
    `duplicate` (an earlier turn has the same role and text), `truncated` (the
    text doesn't end a sentence). A null role or text reads as one space.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")).repartition("conv_id")
    in_order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]
    rows = rows.withColumn("n", F.row_number().over(Window.partitionBy("conv_id").orderBy(*in_order[1:])))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("n")) > 1
    end = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    rows = rows.withColumn("fault", F.when(end == "", "blank").when(copy, "duplicate").when(~end.isin(*ENDS_OF_SENTENCE), "truncated"))
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*INITIALS), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    return rows.withColumns({"initial": known, "code": code})


SUMMARY = pa.schema(
    [("gaps", pa.int64()), ("blank", pa.int64()), ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())]
)
TURNS = pa.schema([("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
LEGAL_PAIRS = {"su", "ua", "au"}


def summarise(turns: Iterator[tuple]) -> tuple:
    """Faults and cheapest edits of one conversation, from its (id, n, turn, fault, initial, code) in order."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    codes, before = [], None
    least = most = None
    different = illegal = 0
    for _, _, turn, fault, initial, code in turns:
        if fault:
            faults[fault] += 1
        if turn is not None and turn != most:
            least = turn if least is None else least
            most = turn
            different += 1
        illegal += before is not None and before + initial not in LEGAL_PAIRS
        before = initial
        codes.append(code)
    gaps = 0 if most is None else most - least + 1 - different
    return gaps, *faults.values(), illegal, *plan_edits("".join(codes))


def find_repairs(marked: DataFrame) -> DataFrame:
    """One row per conversation: its `gaps` (turn numbers left out), numbers of faults, and the cheapest repair.

    `illegal` counts neighbours whose roles can't follow each other. `audit`
    has a letter for each edit: K(eep), R(erole), D(elete), I(nsert).
    """

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            turns = rows_of(chain([first], batches))
            found = ((key, *summarise(own)) for key, own in groupby(turns, itemgetter(0)))
            yield from as_batches(found, pa.schema([first.schema.field("conv_id"), *SUMMARY]))

    narrow = marked.select("conv_id", "n", "turn", "fault", "initial", "code")
    kind = marked.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return narrow.repartition("conv_id").sortWithinPartitions("conv_id", "n").mapInArrow(plan, schema)


def edited(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each turn that is left, from the (role, text) of a conversation's turns."""
    after = NOTHING
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        after = INITIALS[role[0]] if edit == KEEP else FOLLOWING[after]
        yield edit, role if edit == KEEP else ROLE_NAMES[after], text


def apply_repairs(marked: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: `conv_id`, `position` from 1, `edit`, `role` and `text`.

    A conversation's turns lie together and in order. They pass through a task
    one by one, behind the letters of its audit.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            turns = rows_of(chain([first], batches))
            left = (
                (key, position, *turn)
                for key, own in groupby(turns, itemgetter(0))
                for position, turn in enumerate(edited(next(own)[2], ((role, text) for *_, role, text in own)), 1)
            )
            yield from as_batches(left, pa.schema([first.schema.field("conv_id"), *TURNS]))

    none = F.lit(None).cast("string")
    audits = repairs.select("conv_id", F.lit(0).alias("n"), "audit", none.alias("role"), none.alias("text"))
    both = audits.unionByName(marked.select("conv_id", "n", none.alias("audit"), "role", "text"))
    kind = marked.schema["conv_id"].dataType.simpleString()
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "n").mapInArrow(write, f"conv_id {kind}, position long, edit string, role string, text string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation (see `find_repairs`), and all turns after the cheapest repair.

    `turns` has `conv_id`, `turn`, `role` and `text`; other columns are not
    looked at. Rows without an id form one conversation. Conversations and
    texts may have any length: turns are sorted by Spark and streamed, and only
    a letter for each is held. An empty table gives two empty results.
    """
    marked = stored(mark_turns(turns), "marked-turns")
    repairs = stored(find_repairs(marked), "turn-repairs")
    return repairs, apply_repairs(marked, repairs)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """`conv_id` and `repaired_sha256` of `role:text` lines, for the ordered turns of `apply_repairs`."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            sums = []
            for key, own in groupby(rows_of(chain([first], batches)), itemgetter(0)):
                total = sha256()
                for _, position, _, role, text in own:
                    total.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
                sums.append((key, total.hexdigest()))
            yield from as_batches(iter(sums), pa.schema([first.schema.field("conv_id"), ("repaired_sha256", pa.string())]))

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string")
