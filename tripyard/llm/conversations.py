"""Repair the structure of conversations with the cheapest edits.

Turns are dealt over ranges in the order of their conversations, so a very long conversation
spans many tasks.  Every range first works out its costs for each state in which it could end.
What neighbouring ranges need of each other is one small row per range.  With the true costs
known, every range traces its edits by itself.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.repair_costs import DUE, END, INITIALS, MUST_GO, costs_after, settle, speculative_costs, traced

WHITE = " \t\n\x0b\f\r"
ROLES = {2: "user", 3: "assistant"}
TURN = "conv_id {id}, turn long, role string, digest string, copies long"
EDITS = TURN + ", n_blank long, n_duplicate long, n_truncated long, n_illegal long, cost long, audit string, inserted string, becomes string, appended string"


def assessed_turns(turns: DataFrame) -> DataFrame:
    """Different turns with their number of copies and first fault.

    Turns are told apart by conversation, number, role and a digest of the text.  ``kind`` is as
    in :mod:`tripyard.llm.repair_costs`.
    """
    visible = F.rtrim("text", F.lit(WHITE))
    keys = ["conv_id", "turn", "role", F.md5("text").alias("digest")]
    plain = turns.select(*keys, (visible == "").alias("blank"), ~F.right(visible, F.lit(1)).isin(".", "!", "?") & (visible != ""))
    plain = plain.toDF("conv_id", "turn", "role", "digest", "blank", "truncated")
    different = plain.groupBy(*plain.columns).agg(F.count("*").alias("copies"))
    place = F.struct(F.col("turn").isNotNull(), "turn")
    first = different.groupBy("conv_id", "role", "digest").agg(F.min(place).alias("first"))
    again = place != F.col("first")
    initial = F.coalesce(F.nullif(F.instr(F.lit(INITIALS), F.left("role", F.lit(1))), F.lit(0)) - 1, F.lit(3))
    initial = F.when(F.col("role") == "", 3).otherwise(initial)
    return different.join(first, ["conv_id", "role", "digest"]).select(
        "conv_id", "turn", "role", "digest", "copies", initial.cast("int").alias("initial"), "blank", (again & ~F.col("blank")).alias("again"),
        F.when(F.col("blank") | again, MUST_GO).otherwise(initial * 2 + F.col("truncated").cast("int")).cast("int").alias("kind"))


def _conversation_starts(conv_ids: pa.ChunkedArray) -> np.ndarray:
    codes = conv_ids.combine_chunks().dictionary_encode().indices.to_numpy()
    return np.flatnonzero(np.diff(codes, prepend=-1))


def _one_table(batches) -> pa.Table | None:
    found = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(found) if found else None


def _open_costs(batches):
    """Of every range: its first and last conversation, and the costs before the first."""
    if table := _one_table(batches):
        starts, kinds = _conversation_starts(table["conv_id"]), table["kind"].to_pylist()
        if len(starts) > 1:
            costs = np.repeat(np.array(costs_after(kinds[:starts[1]], END)[1], float)[:, None], 4, axis=1)
        else:
            costs = speculative_costs(kinds)
        yield pa.record_batch([table["range"][:1].combine_chunks(), table["conv_id"][:1].combine_chunks(), table["conv_id"][-1:].combine_chunks(), pa.array([costs.ravel().tolist()])],
                              ["range", "first", "last", "costs"])


def _exit_states(ends: dict[int, tuple]):
    """Of every range: the state in which it leaves its last conversation, for each state in which
    it may enter its first, and the last role."""
    def exits(batches):
        if table := _one_table(batches):
            number, start = table["range"][0].as_py(), _conversation_starts(table["conv_id"])[-1]
            kinds = table["kind"][start:].to_pylist()
            after, states = costs_after(kinds, ends[number])[0], []
            for state in range(4) if not start else [0]:
                for costs, kind in zip(after, kinds):
                    state = traced(costs, kind, state)[2]
                states.append(state)
            yield pa.record_batch([table["range"][:1].combine_chunks(), pa.array([states * (4 // len(states))], pa.list_(pa.int32())), table["initial"][-1:].combine_chunks()], ["range", "states", "initial"])

    return exits


def _edits(ends: dict[int, tuple], entries: dict[int, tuple[int, int]]):
    def edit(batches):
        if not (table := _one_table(batches)):
            return
        number, starts = table["range"][0].as_py(), _conversation_starts(table["conv_id"])
        kinds, copies, initial = table["kind"].to_pylist(), table["copies"].to_numpy(), table["initial"].to_numpy()
        (state, previous), rows = entries[number], []
        bounds = [*starts.tolist(), len(kinds)]
        for start, stop in zip(bounds, bounds[1:]):
            own, end = kinds[start:stop], ends[number] if stop == len(kinds) else END
            state = 0 if start else state
            for costs, kind in zip(costs_after(own, end)[0], own):
                letters, cost, then = traced(costs, kind, state)
                inserted = []
                for _ in letters[1:]:
                    state = DUE[state]
                    inserted.append(ROLES[state][0])
                rows.append([letters, cost, "".join(inserted), {"D": None, "K": "", "R": ROLES.get(then)}[letters[-1]], ""])
                state = then
            if end is END:
                while END[state]:
                    state = DUE[state]
                    rows[-1][4] += ROLES[state][0]
        letters, cost, inserted, becomes, appended = (list(c) for c in zip(*rows))
        before = np.concatenate([[previous], initial[:-1]])
        before[starts[1:] if previous >= 0 else starts] = -1
        follows = (before == 0) & (initial == 1) | (before == 1) & (initial == 2) | (before == 2) & (initial == 1)
        blank, again = (table[c].to_numpy().astype(np.int64) for c in ("blank", "again"))
        free = (1 - blank) * (1 - again)
        extra = [len(a) for a in appended]
        yield pa.record_batch([
            *(table[c].combine_chunks() for c in ("conv_id", "turn", "role", "digest", "copies")), pa.array(blank * copies), pa.array(again * copies + free * (copies - 1)),
            pa.array(free * (np.array(kinds) % 2)), pa.array(copies - 1 + ((before >= 0) & ~follows)),
            pa.array(np.array(cost) + 2 * (copies - 1) + 5 * np.array(extra)), pa.array([x + "D" * (n - 1) + "I" * more for x, n, more in zip(letters, copies.tolist(), extra)]),
            pa.array(inserted), pa.array(becomes, pa.string()), pa.array(appended)],
            [c.split()[0] for c in EDITS.split(", ")])

    return edit


def find_edits(turns: DataFrame, turns_per_range: int = 500_000) -> DataFrame:
    """The cheapest edits of every different turn.

    ``turns`` has ``conv_id, turn, role, text``.  Returns one row for every different turn:
    its key, its number of copies, its faults, the letters of its edits (``I`` for each role that
    is ``inserted`` before it or ``appended`` after it, then ``D`` delete, ``K`` keep or ``R``
    take the role ``becomes``), and their cost.  ``becomes`` is null for a deleted turn and empty
    for a kept one.
    """
    spark, assessed = turns.sparkSession, assessed_turns(turns).checkpoint()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-assessed.count() // turns_per_range))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "digest"]
    ranged = assessed.repartitionByRange(ranges, *order).sortWithinPartitions(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    kind = ranged.schema["conv_id"].dataType.simpleString()

    known = ranged.mapInArrow(_open_costs, f"range int, first {kind}, last {kind}, costs array<double>").toArrow().sort_by("range")
    numbers, first, last = (known[c].to_pylist() for c in ("range", "first", "last"))
    joined = [a == b for a, b in zip(last, first[1:])] + [False] * bool(numbers)
    costs = np.array(known["costs"].to_pylist(), float).reshape(-1, 4, 4)
    goes_on = np.array([a == b and more for a, b, more in zip(first, last, joined)], bool)
    ending = np.array([a == b and not more for a, b, more in zip(first, last, joined)], bool)
    costs[ending] = (costs[ending] + np.array(END)).min(axis=2, keepdims=True).repeat(4, axis=2)
    before = settle(costs, goes_on)
    ends = {n: tuple(before[i + 1].tolist()) if joined[i] else END for i, n in enumerate(numbers)}

    exits = {r["range"]: r for r in ranged.mapInArrow(_exit_states(ends), "range int, states array<int>, initial int").toArrow().to_pylist()}
    entries, state, previous = {}, 0, -1
    for n, more in zip(numbers, joined):
        entries[n] = (state, previous)
        state, previous = (exits[n]["states"][state], exits[n]["initial"]) if more else (0, -1)
    return ranged.mapInArrow(_edits(ends, entries), EDITS.format(id=kind)).checkpoint()


def repair_conversations(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The edits of :func:`find_edits` with the text of every turn that stays.

    Turns are taken by their number, nulls first, then by role and a digest of the text.  A null
    role or text counts as one space.  Turns without a conversation belong to none and are
    left out.  The repaired conversation is what ``inserted``, ``becomes`` and ``appended`` say;
    inserted turns have no text.
    """
    turns = conversations.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                                 F.coalesce(text, F.lit(" ")).alias("text")).where("conv_id is not null")
    edits = find_edits(turns)
    key = ["conv_id", "turn", "role", "digest"]
    texts = turns.withColumn("digest", F.md5("text")).groupBy(*key).agg(F.min("text").alias("text")).toDF(*[f"t_{c}" for c in key], "text")
    same = [F.col(c).eqNullSafe(F.col(f"t_{c}")) for c in key]
    return edits.join(texts, [*same, F.col("becomes").isNotNull()], "left").drop(*[f"t_{c}" for c in key])


class _Report:
    """Sums of one conversation, whose turns come in order."""

    SUMS = ["n_blank", "n_duplicate", "n_truncated", "n_illegal", "cost"]

    def __init__(self, conv_id):
        self.conv_id, self.sums, self.turns, self.audit = conv_id, [0] * 5, [None, None, 0], []
        self.digest, self.lines = hashlib.sha256(), 0

    def line(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
        self.lines += 1

    def add(self, turn, role, text, audit, inserted, becomes, appended, *sums) -> None:
        if turn is not None and turn != self.turns[1]:
            self.turns = [turn if self.turns[0] is None else self.turns[0], turn, self.turns[2] + 1]
        self.sums = [a + b for a, b in zip(self.sums, sums)]
        self.audit.append(audit)
        full = {"u": "user", "a": "assistant"}
        for initial in inserted:
            self.line(full[initial], "")
        if becomes is not None:
            self.line(becomes or role, text)
        for initial in appended:
            self.line(full[initial], "")

    def row(self) -> tuple:
        low, high, different = self.turns
        return (self.conv_id, high - low + 1 - different if different else 0, *self.sums, "".join(self.audit), self.digest.hexdigest())


def report_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, cost, audit and a digest of the
    repaired turns as ``role:text`` lines.

    A digest needs its conversation in order, so a conversation is read by one task, which holds
    no more of it than its audit.
    """
    columns = ["turn", "role", "text", "audit", "inserted", "becomes", "appended", *_Report.SUMS]
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def reports(batches):
        current = None
        for batch in batches:
            done = []
            for conv_id, *row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", *columns))):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.row())
                    current = _Report(conv_id)
                current.add(*row)
            if done:
                yield as_batch(done)
        if current:
            yield as_batch([current.row()])

    id_field = repaired.schema["conv_id"].dataType.simpleString()

    def as_batch(rows):
        return pa.record_batch([pa.array(c) for c in zip(*rows)], names)

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest")
    return ordered.select("conv_id", *columns).mapInArrow(
        reports, f"conv_id {id_field}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
