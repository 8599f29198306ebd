import hashlib
import heapq
import random
import re

from tripyard.llm.conversations import find_edits, repair_conversations, report_repairs
from tripyard.llm.words import prepare

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
WHITE = " \t\n\x0b\f\r"
COUNTS = ("blank", "duplicate", "truncated", "illegal")


def cheapest(turns):
    """Faults, cost, audit and lines of the best repair, by trying edits in order of cost."""
    faults, counts, seen = [], dict.fromkeys(COUNTS, 0), set()
    for _, role, text in turns:
        visible = text.strip(WHITE)
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else ""
        faults.append(fault)
        seen.add((role, text))
        if fault:
            counts[fault] += 1
    initials = [role[:1] for _, role, _ in turns]
    counts["illegal"] = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, order, lines = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", order):
            return [*counts.values(), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()]
        if (at, order[-1:]) in done:
            continue
        done.add((at, order[-1:]))
        steps = [("I", 5, 0, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            steps.append(("D", 2, 1, None, None))
            if faults[at] in ("", "truncated"):
                extra = 5 * bool(faults[at])
                steps += [("K", extra, 1, role, text)] + [("R", 1 + extra, 1, new, text) for new in ("user", "assistant")]
        for letter, more, moved, role, text in steps:
            longer = order + role[:1] if role else order
            if role is None or role[:1] in "sua" and re.fullmatch("s?(ua)*u?", longer):
                heapq.heappush(queue, (cost + more, audit + letter, at + moved, longer, (*lines, f"{role}:{text}") if role else lines))


def expected(rows):
    by_id = {}
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            by_id.setdefault(conv_id, []).append((turn, " " if role is None else role, " " if text is None else text))
    found = {}
    for conv_id, turns in by_id.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest()))
        numbers = {t[0] for t in turns} - {None}
        found[conv_id] = [max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *cheapest(turns)]
    return found


def repaired(spark, rows):
    frame = prepare(spark).createDataFrame(rows, SCHEMA)
    return {r.conv_id: list(r)[1:] for r in report_repairs(repair_conversations(frame)).collect()}


def test_odd_conversations(spark):
    # Made-up turns: nulls, repeated rows, equal turn numbers, unknown roles, blanks and a long text.
    rows = [(1, None, "user", "First?", "x"), (1, None, None, "No role.", "x"), (1, 3, "user", None, "x"), (2, 1, "system", "Only this.", "x"),
            (3, 1, "user", "Twice.", "x"), (3, 1, "user", "Twice.", "x"), (3, 9, "assistant", "Yes.", "x"), (4, 5, "", " \n", "x"),
            (5, 1, "user", "Cut off", "x"), (5, 1, "assistant", "Fine. ", "x"), (6, 1, "user", "long word. " * 20_000, "x"), (None, 1, "user", "Nowhere.", "x")]
    assert repaired(spark, rows) == expected(rows)


def test_no_conversation(spark):
    assert repaired(spark, []) == {}


def test_long_conversations_across_ranges(spark):
    """Three conversations over many ranges: mixed, cut off throughout, and repeating itself."""
    # Made-up turns.
    draw, rows = random.Random(5), []
    for turn in range(400):
        role = draw.choices(["user", "assistant", "system", "tool"], [6, 6, 1, 1])[0]
        rows.append((1, turn, role, draw.choice(["Good.", "Cut", "", f"Turn {turn}."]), ""))
        rows.append((2, turn, draw.choice(["user", "assistant"]), f"Cut {turn}", ""))
        rows.append((3, turn, "user" if turn % 2 else "assistant", f"Again {turn % 3}.", ""))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert repaired(spark, rows) == expected(rows)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_repeated_turn_is_one_row(spark):
    # Made-up turns.
    frame = prepare(spark).createDataFrame([(1, 1, "user", "Same.", "")] * 50 + [(1, 2, "assistant", "Yes.", "")], SCHEMA)
    edits = {r.turn: r.audit for r in find_edits(frame).collect()}
    assert edits == {1: "K" + "D" * 49, 2: "K"}
