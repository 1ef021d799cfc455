"""Repair of conversations whose turns are missing, doubled, cut off or out of turn.

The cheapest edits that give each conversation an alternating structure are a
shortest path over four states: nothing said yet, after a system turn, after a user
turn, after an assistant turn. Its turns are sorted over all tasks, so a conversation
may lie in several pieces, which are solved at the same time. Each piece starts from
its end with speculative costs of what follows. Then pieces are run again from the
costs their successors found, until these differ from the old ones by a constant
only, as equal differences lead to equal edits. With the costs stitched in this way,
edits are read off from the front.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.lineage import checkpointed
from shopfloor.llm.storage import ROW, numbered, written

#: Costs of edits; a turn that is cut off and stays costs ``CUT_OFF`` more.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
#: Most turns in a piece.
PIECE_TURNS = 1 << 16
SPACES = " \t\n\v\f\r"

# States, and where a turn of each role leads from them; None where it may not follow.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": (SYSTEM, None, None, None), "u": (USER, USER, None, USER), "a": (None, None, ASSISTANT, None)}
#: The only role that can follow each state without a system turn, and the state it leads to.
NEXT_ROLE = ("u", "u", "a", "u")
NEXT = tuple(AFTER[role][state] for state, role in enumerate(NEXT_ROLE))

Costs = tuple[int, int, int, int]
#: Costs of ending a conversation in each state.
END: Costs = (0, 2 * INSERT, INSERT, 0)
# A turn's kind: the place of its role's initial in "sua" (3 for others) and 4 times its fault.
INITIALS = "sua"
SOUND, DROPPED, CUT = 0, 1, 2


def _options(kind: int, after: Costs, state: int) -> list[tuple[str, int, int]]:
    """Edits of a turn in ``state`` as letter, total cost from there, new state."""
    fault, role = divmod(kind, 4)
    found = [("D", DELETE + after[state], state)]
    if fault != DROPPED:
        extra = CUT_OFF if fault == CUT else 0
        kept = AFTER[INITIALS[role]][state] if role < 3 else None
        if kept is not None:
            found.append(("K", extra + after[kept], kept))
        found.append(("R", REROLE + extra + after[NEXT[state]], NEXT[state]))
    return found


@cache
def costs_before(kind: int, after: Costs) -> Costs:
    """Costs from each state before a turn, given those after it, less the smallest."""
    edit = [min(cost for _, cost, _ in _options(kind, after, state)) for state in range(4)]
    best = [min(edit[s], INSERT + edit[NEXT[s]], 2 * INSERT + edit[NEXT[NEXT[s]]]) for s in range(4)]
    return tuple(c - min(best) for c in best)


class Edits(NamedTuple):
    """Edits of one turn, with the initial of the role that each one gives or a blank."""

    letters: str
    roles: str
    cost: int
    state: int


@cache
def edits_of(kind: int, after: Costs, state: int) -> Edits:
    """The cheapest edits of a turn in ``state``, insertions before it included. Of
    equally cheap ones, the first in ASCII order."""
    ways = []
    letters, roles, spent = "", "", 0
    for _ in range(3):
        for letter, cost, to in _options(kind, after, state):
            role = NEXT_ROLE[state] if letter == "R" else " "
            ways.append((spent + cost, letters + letter, roles + role, spent + cost - after[to], to))
        letters, roles, spent, state = letters + "I", roles + NEXT_ROLE[state], spent + INSERT, NEXT[state]
    return Edits(*min(ways)[1:])


def run_back(kinds: bytes, after: Costs, old_after: Costs | None = None, old_start: Costs | None = None) -> Costs:
    """Costs before the first of ``kinds``. Stops as soon as those of an earlier run
    from ``old_after``, which ended with ``old_start``, have become the same."""
    for kind in reversed(kinds):
        if after == old_after:
            return old_start
        after = costs_before(kind, after)
        if old_after is not None:
            old_after = costs_before(kind, old_after)
    return after


def trace(kinds: bytes, after: Costs, state: int, last: bool) -> list[Edits]:
    """Edits of each turn from ``state`` on. At the end of a conversation, missing
    turns follow as one more item."""
    following = [after]
    for kind in reversed(kinds[1:]):
        following.append(costs_before(kind, following[-1]))
    edits = []
    for kind, costs in zip(kinds, reversed(following)):
        edits.append(edits_of(kind, costs, state))
        state = edits[-1].state
    if last:
        missing = END[state] // INSERT
        edits.append(Edits("I" * missing, "ua"[2 - missing:], END[state], ASSISTANT if missing else state))
    return edits


def illegal_pairs(kinds: bytes) -> int:
    """Neighbouring turns other than system-user, user-assistant and assistant-user."""
    roles = np.frombuffer(kinds, np.uint8) % 4
    return int((~np.isin(4 * roles[:-1] + roles[1:], [1, 6, 9])).sum())


def turn_faults(turns: DataFrame) -> DataFrame:
    """One row without text for each numbered row of ``turns``, with its first fault:
    ``blank``, ``duplicate`` (the conversation has the same role and text before)
    or ``truncated`` (no end of a sentence). ``same`` is a digest of the text."""
    bare = F.rtrim("text", F.lit(SPACES))
    rows = turns.select(
        ROW, "conv_id", "turn", "role", F.unhex(F.md5("text")).alias("same"),
        F.when(bare == "", "blank").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated").alias("_fault"))
    order = F.struct("turn", ROW)
    first = rows.groupBy("conv_id", "role", "same").agg(F.min(order).alias("_first")).select(
        F.col(f"_first.{ROW}").alias(ROW), F.lit(True).alias("_is_first"))
    again = F.col("_is_first").isNull()
    fault = F.when(F.col("_fault") == "blank", "blank").when(again, "duplicate").otherwise(F.col("_fault"))
    return rows.join(first, ROW, "left").withColumn("fault", fault).drop("_fault", "_is_first")


def _pieces(rows: DataFrame, most: int) -> DataFrame:
    """Turns in order, packed: ``conv_id``, ``piece`` (its place in the order),
    ``rows`` (row numbers) and ``kinds`` (a byte for each turn)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId() << 32
        held: tuple | None = None

        def packed(conv, numbers: list, kinds: list) -> pa.RecordBatch:
            nonlocal place
            place += 1
            return pa.RecordBatch.from_arrays(
                [pa.array([conv], pa.int64()), pa.array([place]), pa.array([np.concatenate(numbers)], pa.list_(pa.int64())),
                 pa.array([b"".join(kinds)], pa.binary())], ["conv_id", "piece", "rows", "kinds"])

        for batch in batches:
            convs, numbers = batch["conv_id"].to_pylist(), batch[ROW].to_numpy()
            kinds = batch["kind"].to_numpy().astype(np.uint8)
            start = 0
            for i in range(1, len(convs) + 1):
                if i < len(convs) and convs[i] == convs[start] and i - start < most:
                    continue
                if held and (held[0] != convs[start] or sum(map(len, held[1])) + i - start > most):
                    yield packed(*held)
                    held = None
                held = held or (convs[start], [], [])
                held[1].append(numbers[start:i])
                held[2].append(kinds[start:i].tobytes())
                start = i
        if held:
            yield packed(*held)

    initial = F.instr(F.lit(INITIALS), F.substring("role", 1, 1))
    role = F.when((F.col("role") != "") & (initial > 0), initial - 1).otherwise(3)
    fault = F.when(F.col("fault").isin("blank", "duplicate"), DROPPED).when(F.col("fault") == "truncated", CUT)
    order = ["conv_id", "turn", "role", "same", ROW]
    return (rows.withColumn("kind", (role + 4 * F.coalesce(fault, F.lit(SOUND))).cast("int"))
            .repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", ROW, "kind")
            .mapInArrow(run, "conv_id long, piece long, rows array<long>, kinds binary"))


def _costs(pieces: DataFrame) -> DataFrame:
    """``start``, the costs before each of ``pieces``, from those ``after`` it and, if
    there was one, an earlier run's ``old_after`` and ``old_start``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = lambda v: None if v is None else tuple(v)
            starts = [run_back(kinds, vector(after), vector(old), vector(start)) for kinds, after, old, start in zip(
                *(batch[c].to_pylist() for c in ("kinds", "after", "old_after", "old_start")))]
            yield pa.RecordBatch.from_arrays(
                [batch["piece"], batch["next"], batch["after"], pa.array(starts, pa.list_(pa.int32()))],
                ["piece", "next", "after", "start"])

    return pieces.select("piece", "next", "kinds", "after", "old_after", "old_start").mapInArrow(
        run, "piece long, next long, after array<int>, start array<int>")


def _stitched(several: DataFrame) -> DataFrame:
    """``piece`` and ``after``: the costs after each piece of conversations that have
    ``several``, stitched by passes over pieces whose successor's costs were others.

    The number of passes is that of the pieces over which a difference lasts: one
    as a rule, all pieces of a conversation at worst.
    """
    no_costs = F.lit(None).cast("array<int>")
    end = F.array(*map(F.lit, END))
    now = checkpointed(_costs(several.withColumns({"after": end, "old_after": no_costs, "old_start": no_costs})))
    while True:
        found = now.select(F.col("piece").alias("next"), F.col("start").alias("_found"))
        stale = now.join(found, "next").where("_found <> after").select(
            "piece", F.col("_found").alias("after"), F.col("after").alias("old_after"), F.col("start").alias("old_start"))
        again = checkpointed(_costs(several.join(stale, "piece")))
        if again.isEmpty():
            return now.select("piece", "after")
        now = checkpointed(now.join(again, "piece", "left_anti").unionByName(again))


def _entered(several: DataFrame) -> DataFrame:
    """``piece`` and ``state``: the state in which each piece but a conversation's
    first begins. ``several`` has the true costs ``after`` each piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reached = [[trace(kinds, tuple(after), state, False)[-1].state for state in range(4)]
                       for kinds, after in zip(batch["kinds"].to_pylist(), batch["after"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["next"], pa.array(reached, pa.list_(pa.int32()))],
                                             ["conv_id", "piece", "reached"])

    ways = several.where("next is not null").select("conv_id", "next", "kinds", "after").mapInArrow(
        run, "conv_id long, piece long, reached array<int>")
    chain = ways.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", "reached"))).alias("ways"))
    states = F.aggregate("ways", F.array(F.lit(EMPTY)), lambda past, way: F.concat(
        past, F.array(F.element_at(way["reached"], F.element_at(past, -1) + 1))))
    return chain.select(F.explode(F.arrays_zip(
        F.col("ways.piece").alias("piece"), F.slice(states, 2, F.size("ways")).alias("state"))).alias("e")).select("e.*")


def _edited(pieces: DataFrame) -> DataFrame:
    """The edits of each piece from its ``state`` and the costs ``after`` it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for kinds, after, following, state, before in zip(
                    *(batch[c].to_pylist() for c in ("kinds", "after", "next", "state", "before"))):
                edits = trace(kinds, tuple(after), state, following is None)
                out.append(([e.letters for e in edits], [e.roles for e in edits], sum(e.cost for e in edits),
                            illegal_pairs((before or b"") + kinds)))
            kinds_out = pa.list_(pa.string()), pa.list_(pa.string()), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["piece"], batch["rows"], *(pa.array([o[i] for o in out], k) for i, k in enumerate(kinds_out))],
                ["conv_id", "piece", "rows", "edits", "roles", "cost", "illegal"])

    return pieces.select("conv_id", "piece", "rows", "kinds", "after", "next", "state", "before").mapInArrow(
        run, "conv_id long, piece long, rows array<long>, edits array<string>, roles array<string>, cost long, illegal long")


class Repaired(NamedTuple):
    conversations: DataFrame  # conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit
    turns: DataFrame          # conv_id, piece, place, step (their order), edit, role, text


def repair(turns: DataFrame, piece_turns: int = PIECE_TURNS) -> Repaired:
    """Find the faults of conversations and the cheapest edits that leave each one
    empty or with an optional system turn and then pairs of user and assistant.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; other
    columns are not looked at. Turns are taken by ``turn``, nulls first, then by role
    and a digest of the text. A null text is blank; a null role or any but system,
    user and assistant (told by the initial) has to be replaced. Turns without a
    ``conv_id`` form one conversation. An empty table gives empty results.

    Edits are K (keep), R (give another role), D (delete, a must for blank and repeated
    turns) and I (insert an empty turn). ``audit`` lists them in order; of equally cheap
    ones it is the first in ASCII order. ``turns`` of the result has one row for each
    edit; deleted turns are among them with their text.
    """
    rows = numbered(turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                                 *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))))
    faults = checkpointed(turn_faults(rows))
    packed = written(_pieces(faults, piece_turns), "conversation_pieces")
    order = Window.partitionBy("conv_id").orderBy("piece")
    links = packed.select("conv_id", "piece", F.substring("kinds", -1, 1).alias("_last")).select(
        "piece", F.lead("piece").over(order).alias("next"), F.lag("_last").over(order).alias("before")).where(
        "next is not null or before is not null")
    several = checkpointed(packed.drop("rows").join(links, "piece"))
    costs = checkpointed(_stitched(several))
    known = costs.join(_entered(several.join(costs, "piece")), "piece", "left").join(
        several.select("piece", "next", "before"), "piece")
    edited = written(_edited(packed.join(known, "piece", "left").withColumns({
        "after": F.coalesce("after", F.array(*map(F.lit, END))), "state": F.coalesce("state", F.lit(EMPTY))})), "edits")

    fault = lambda name: F.count(F.when(F.col("fault") == name, 1)).alias(name)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counted = faults.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
                                            fault("blank"), fault("duplicate"), fault("truncated"))
    audits = edited.groupBy(F.col("conv_id").alias("_conv")).agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("piece", F.array_join("edits", "").alias("letters"))))["letters"],
                     "").alias("audit"))
    steps = edited.select("conv_id", "piece", "rows", F.posexplode(F.arrays_zip("edits", "roles")).alias("place", "e")).select(
        "conv_id", "piece", "place", F.get("rows", "place").alias("_of"),
        F.posexplode(F.split("e.edits", "(?!^)")).alias("step", "edit"), F.col("e.roles").alias("_roles")).where("edit <> ''")
    given = F.substring("_roles", F.col("step") + 1, F.lit(1))
    role = F.when(given == "u", "user").when(given == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("edit") != "I", F.col("text")).otherwise("")
    named = steps.join(rows.select(F.col(ROW).alias("_of"), "role", "text"), "_of", "left").select(
        "conv_id", "piece", "place", "step", "edit", role.alias("role"), text.alias("text"))
    return Repaired(counted.join(audits, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv"), named)
