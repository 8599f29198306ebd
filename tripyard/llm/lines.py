"""Remove fuzzy repeats of lines across a corpus.

Lines are normalised and get keys made of parts of their letters and of samples of their words.
Lines that share a key and have near SimHash fingerprints are candidates, the edit similarity of
their texts decides, and of every connected group of lines one occurrence stays.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import combinations
from math import ceil, pi

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.components import connected_components
from tripyard.llm.words import set_bits, slices, split_words, text_hashes

LONG_WORD = 4
SAMPLED_WORDS = 8
SAMPLES = 6
SAMPLE_SIZE = 4
FEW_EDITS = 2
RUN = 4
CHANGES = 4
SPREAD = 12
SKIPPED = 6
STRETCH = 32
MAP_BITS = 26
PRINT_BYTES = 1 << 17
PUNCTUATION = """.,;:!?"'()[]{}<>|/\\#*$%&+=-_~`^@"""
FACTORS = np.random.default_rng(7).integers(1, 1 << 62, (SAMPLES, SAMPLE_SIZE), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Lengths of line parts.  Each is at least a quarter longer than the one before.
PARTS = [1]
while PARTS[-1] < 1 << 30:
    PARTS.append(-(-PARTS[-1] * 5 // 4))


def normalised_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """``(text index, line number, words)`` of every line with a word.

    Words are in lower case and lose the punctuation around them, and lines thereby lose
    their spacing.
    """
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    starts, words = split_words(pc.utf8_lower(lists.flatten()))
    words = pc.utf8_trim(words, PUNCTUATION)
    filled = pc.greater(pc.binary_length(words), 0)
    starts, words = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])[starts], words.filter(filled)
    count = np.diff(lists.offsets.to_numpy())
    owner = np.repeat(np.arange(len(texts)), count)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    kept = np.flatnonzero(np.diff(starts))
    return owner[kept], number[kept], pa.ListArray.from_arrays(pa.array(np.append(starts[kept], len(words)), pa.int32()), words)


def line_texts(lines: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Hash and text of every normalised line."""
    texts = pc.binary_join(lines, " ")
    return text_hashes(texts).view(np.int64), texts


def letter_keys(line: str, least: float) -> set[int]:
    """Keys that a line shares with every similar line that differs in one stretch.

    The stretch may be a quarter of the shorter line.  It then leaves the first half, the last
    half or the outer quarters as they are, and these are the keys, in each length that a
    similar line may use.  Where at most ``FEW_EDITS`` letters may differ, halves would be too
    common.  The keys there are the line without any so many letters, which all similar lines share.
    """
    digest, size = xxhash.xxh3_64_intdigest, len(line)
    edits = allowed_edits(size, least)
    keys = set()
    if edits <= FEW_EDITS:
        for n in range(edits + 1):
            for gone in combinations(range(size), n):
                keys.add(digest("".join(line[i + 1:j] for i, j in zip((-1, *gone), (*gone, size)))))
    if allowed_edits(int(size / least), least) > FEW_EDITS:
        for part in PARTS[max(bisect_right(PARTS, ceil(least * size) // 4) - 1, 0):bisect_right(PARTS, size // 4)]:
            keys |= {digest(line[:2 * part], 1), digest(line[-2 * part:], 2), digest(line[:part] + line[-part:], 3)}
    return keys


def word_keys(lines: pa.ListArray) -> np.ndarray:
    """``SAMPLES`` keys of every line, each made of ``SAMPLE_SIZE`` of its words.

    Each word is the one with the smallest of a series of hashes, so lines with mostly the same
    words pick mostly the same, wherever they differ.  Short words, which most lines have, rank
    behind half of the others.
    """
    words = lines.flatten().dictionary_encode()
    codes, starts = words.indices.to_numpy(), lines.offsets.to_numpy()[:-1]
    hashes = text_hashes(words.dictionary)
    short = pc.less(pc.utf8_length(words.dictionary), LONG_WORD).to_numpy(zero_copy_only=False)
    keys, ranks = np.zeros((len(lines), SAMPLES), np.uint64), np.empty(len(codes), np.uint64)
    for sample, factors in enumerate(FACTORS if len(lines) else ()):
        for factor in factors:
            rank = (hashes ^ (hashes >> np.uint64(32))) * factor
            rank ^= rank >> np.uint64(29)
            rank[short] = rank[short] >> np.uint64(1) | np.uint64(1 << 63)
            keys[:, sample] = (keys[:, sample] ^ np.minimum.reduceat(np.take(rank, codes, out=ranks, mode="clip"), starts)) * factor
            keys[:, sample] ^= keys[:, sample] >> np.uint64(31)
    return keys


def candidate_keys(lines: pa.ListArray, texts: pa.Array, least: float) -> pa.Array:
    """All keys of every line.  Lines under ``SAMPLED_WORDS`` words have no word keys."""
    sampled = word_keys(lines)
    many = np.diff(lines.offsets.to_numpy()) >= SAMPLED_WORDS
    found = [[*letter_keys(text, least), *(own if more else ())] for text, own, more in zip(texts.to_pylist(), sampled.tolist(), many.tolist())]
    starts = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
    flat = np.fromiter((x for own in found for x in own), np.uint64, starts[-1])
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(flat.view(np.int64)))


def edit_distance(a: str, b: str, most: int | None = None) -> int:
    """Levenshtein distance, a whole column of the table at a time in one long integer.

    Beyond ``most``, any number above it may be returned.
    """
    start, shorter = 0, min(len(a), len(b))
    while start < shorter and a[start] == b[start]:
        start += 1
    stop = 0
    while stop < shorter - start and a[-1 - stop] == b[-1 - stop]:
        stop += 1
    a, b = a[start:len(a) - stop], b[start:len(b) - stop]
    if not a or not b:
        return len(a) + len(b)
    if len(a) < len(b):
        a, b = b, a
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, ahead = (1 << len(a)) - 1, len(a) - len(b)
    up, down, distance = full, 0, len(a)
    for done in range(0, len(b), STRETCH):
        for c in b[done:done + STRETCH]:
            same = places.get(c, 0)
            level = ((((same & up) + up) ^ up) | same | down) & full
            rise = ((down | (level | up) ^ full) << 1 | 1) & full
            up, down = ((up & level) << 1) & full | (level | rise) ^ full, rise & level
        column = min(done + STRETCH, len(b))
        above = (1 << column + ahead) - 1
        distance = column + (up & above).bit_count() - (down & above).bit_count()
        if most is not None and distance > most:  # it never falls along the diagonal that ends the table
            break
    return distance


def allowed_edits(longest: int, least: float) -> int:
    """Largest edit distance that leaves at least ``least`` of a line of ``longest`` letters."""
    return int(longest - least * longest + 1e-9)


def word_edits(own: list[str], other: list[str]) -> int:
    """Letters to change if both lines are read word by word and go on at the next place where
    they agree.  Never less than the edit distance, and much faster to find."""
    i = j = edits = 0
    while i < len(own) and j < len(other):
        if own[i] == other[j]:
            i, j = i + 1, j + 1
            continue
        for skipped in range(1, SKIPPED + 1):
            n = next((n for n in range(skipped + 1) if own[i + n:i + n + 1] == other[j + skipped - n:j + skipped - n + 1] != []), None)
            if n is not None:
                break
        else:
            break
        edits += max(sum(map(len, own[i:i + n])) + n, sum(map(len, other[j:j + skipped - n])) + skipped - n)
        i, j = i + n, j + skipped - n
    return edits + max(sum(map(len, own[i:])) + len(own) - i, sum(map(len, other[j:])) + len(other) - j)


def similar(a: str, b: str, least: float) -> bool:
    """Whether the edit distance leaves at least ``least`` of the longer line."""
    edits = allowed_edits(max(len(a), len(b)), least)
    if abs(len(a) - len(b)) > edits:
        return False
    return word_edits(a.split(" "), b.split(" ")) <= edits or edit_distance(a, b, edits) <= edits


def fingerprints(lines: pa.Array) -> np.ndarray:
    """A SimHash of 128 bits for every line, made of all runs of ``RUN`` bytes."""
    lines = lines.combine_chunks() if isinstance(lines, pa.ChunkedArray) else lines
    gap = "\0" * (RUN - 1)  # so that every line has runs of its own
    data = np.frombuffer(gap.join(["", *lines.to_pylist(), ""]).encode(), np.uint8).astype(np.uint64)
    size = pc.binary_length(lines).to_numpy(zero_copy_only=False).astype(np.int64) + RUN - 1
    end = int(size.sum())
    owner, runs = np.repeat(np.arange(len(size)), size), np.zeros(end, np.uint64)
    for place in range(RUN):
        runs |= data[place:place + end] << np.uint64(8 * place)
    prints = np.zeros((len(size), 2), np.uint64)
    for half, factor in enumerate(FACTORS[0, :2]):
        hashes = (runs + np.uint64(1)) * factor
        hashes = (hashes ^ (hashes >> np.uint64(32))) * factor
        ones = set_bits(hashes ^ (hashes >> np.uint64(29)), owner, len(size))
        prints[:, half] = np.packbits(2 * ones > size[:, None], axis=1).view(">u8").ravel()
    return prints


def near_bits(sizes: np.ndarray, max_bits: int) -> np.ndarray:
    """In how many bits the fingerprints of similar lines of these sizes may differ.

    That is ``max_bits``, or what ``CHANGES`` changed letters make likely in a short line.
    """
    kept = np.clip(1 - CHANGES * RUN / (sizes + RUN - 1), 0, 1)
    return np.maximum(max_bits, 128 * np.arccos(kept) / pi + SPREAD)


def link_members(ids: list[int], sides: np.ndarray, plain: list[str], prints: np.ndarray, compared: list[frozenset], least: float, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all similar lines of different sides, or of any side if there is one only.

    Lines whose fingerprints differ too much aren't compared, nor are lines that are connected
    already or that share an entry of ``compared``.
    """
    most = near_bits(np.array([len(x) for x in plain]), max_bits)
    group, links, one_side = np.arange(len(ids)), [], len(np.unique(sides)) == 1
    for i in range(1, len(ids)):
        near = np.bitwise_count(prints[:i] ^ prints[i]).sum(axis=1) <= most[i]
        rows = np.flatnonzero(near if one_side else near & (sides[:i] != sides[i]))
        while len(rows := rows[group[rows] != group[i]]):
            if compared[i].isdisjoint(compared[rows[0]]) and similar(plain[i], plain[rows[0]], least):
                links.append((ids[i], ids[rows[0]]))
                group[group == group[i]] = group[rows[0]]
            rows = rows[1:]
    return links


def shared_keys(lines: DataFrame) -> DataFrame:
    """``line, key, count`` of every key that ``count`` different lines share, two at least.

    Most keys belong to one line only, so they are moved and sorted just once.
    """
    different = lines.groupBy("line").agg(F.first("keys").alias("keys"))
    keyed = different.select("line", F.explode("keys").alias("key"))
    return keyed.withColumn("count", F.count("*").over(Window.partitionBy("key"))).where("count > 1")


def fuzzy_links(docs: DataFrame, lines: DataFrame, text: str, least: float, max_bits: int, crowd: int, chunk: int) -> DataFrame:
    """Links ``a, b`` between the hashes of different lines whose texts are similar.

    ``lines`` has ``line, keys``.  Candidates share a key and have near fingerprints (see
    :func:`near_bits`).  Where over ``crowd`` lines share a key, they are dealt into chunks of
    about ``chunk``, and every two chunks meet in a group of their own.
    """
    keyed = shared_keys(lines).checkpoint()
    few = keyed.where(F.col("count") <= crowd)
    pairs = few.alias("l").join(few.alias("r"), (F.col("l.key") == F.col("r.key")) & (F.col("l.line") < F.col("r.line")))
    pairs = pairs.select(F.col("l.line").alias("a"), F.col("r.line").alias("b")).distinct().checkpoint()
    many = keyed.where(F.col("count") > crowd)

    wanted = pairs.select(F.col("a").alias("line")).unionByName(pairs.select(F.col("b").alias("line"))).unionByName(many.select("line"))
    slot = F.shiftrightunsigned("line", 64 - MAP_BITS)
    table = wanted.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, CAST(shiftrightunsigned(line, {64 - MAP_BITS}) & 63 AS INT)))").alias("bits")).toArrow()
    marks = np.zeros(1 << (MAP_BITS - 6), np.int64)
    marks[table["word"].to_numpy()] = table["bits"].to_numpy()

    def texts_of(batches):
        for part in slices(batches, "text"):
            keys, plain = line_texts(normalised_lines(part.column("text"))[2])
            place = keys.view(np.uint64) >> np.uint64(64 - MAP_BITS)
            at = pa.array(np.flatnonzero(marks[place >> np.uint64(6)] >> (place & np.uint64(63)).astype(np.int64) & 1))
            chosen = plain.take(at)
            pieces = slices([pa.record_batch([chosen], ["text"])], "text", PRINT_BYTES)  # fit the processor's cache
            prints = np.concatenate([np.zeros((0, 2), np.uint64), *(fingerprints(x.column("text")) for x in pieces)])
            yield pa.record_batch([pa.array(keys).take(at), chosen, *map(pa.array, prints.view(np.int64).T)], ["line", "text", "p0", "p1"])

    texts = docs.select(F.col(text).alias("text")).mapInArrow(texts_of, "line long, text string, p0 long, p1 long").groupBy("line").agg(
        F.min("text").alias("text"), F.min("p0").alias("p0"), F.min("p1").alias("p1"))

    def verified(batches):
        for batch in batches:
            bits = sum(np.bitwise_count((batch.column(f"a{i}").to_numpy() ^ batch.column(f"b{i}").to_numpy()).view(np.uint64)).astype(int) for i in range(2))
            most = near_bits(pc.utf8_length(batch.column("ta")).to_numpy(), max_bits)
            near = batch.select(["a", "b", "ta", "tb"]).filter(pa.array(bits <= most))
            alike = [similar(own, other, least) for own, other in zip(near.column("ta").to_pylist(), near.column("tb").to_pylist())]
            yield near.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    sides = pairs
    for end in "ab":
        sides = sides.join(texts.toDF(end, f"t{end}", f"{end}0", f"{end}1"), end)
    links = sides.mapInArrow(verified, "a long, b long")

    chunks = F.ceil(F.col("count") / chunk)
    own = F.pmod(F.xxhash64("line"), chunks)
    crowded_keys = many.groupBy("line").agg(F.collect_list("key").alias("keys"))
    dealt = many.select("line", "key", own.alias("side"), F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)).alias("other"))
    dealt = dealt.withColumn("cell", F.struct(F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"))).join(texts.join(crowded_keys, "line"), "line")

    def crowded(table: pa.Table) -> pa.Table:
        key = table["key"][0].as_py()  # lines that share a smaller one are compared under that
        prints = np.column_stack([table["p0"].to_numpy(), table["p1"].to_numpy()]).view(np.uint64)
        compared = [frozenset(k for k in keys if k < key) for keys in table["keys"].to_pylist()]
        found = link_members(table["line"].to_pylist(), table["side"].to_numpy(), table["text"].to_pylist(), prints, compared, least, max_bits)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return links.unionByName(dealt.select("line", "side", "text", "p0", "p1", "keys", "key", "cell").groupBy("key", "cell").applyInArrow(crowded, "a long, b long"))


def dedupe_lines(docs: DataFrame, least_similarity: float = 0.8, max_bits: int = 36, crowd: int = 16, chunk: int = 1000,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one occurrence of every group of equal or similar lines in the corpus.

    Returns the columns of ``docs`` with the shortened text, plus ``n_lines`` and ``n_removed``,
    which replace columns of these names.
    The occurrence with the smallest id and line number stays.  Lines without a word
    stay and don't count as repeats, which keeps blank lines.  Rows without an id stay whole and
    remove nothing; a null text stays null.  The input must be repeatable, such as a written
    table.

    Similar lines are always compared if they differ in one stretch of up to a quarter of the
    line, such as a changed word, or if at most two letters may differ.  Longer lines with changes
    in several places are compared if they share a sample of words, which nearly all do.
    """
    key = [F.col(doc_id).alias("_id"), F.xxhash64(text).alias("_text_key")]
    named = docs.select(*key, F.col(text).alias("text")).where("_id is not null")
    id_type = named.schema["_id"].dataType.simpleString()

    def lines_of(batches):
        for part in slices(batches, "text"):
            owner, number, plain = normalised_lines(part.column("text"))
            (hashes, texts), row = line_texts(plain), pa.array(owner)
            yield pa.record_batch([part.column("_id").take(row), part.column("_text_key").take(row), pa.array(number, pa.int32()),
                                   pa.array(hashes), candidate_keys(plain, texts, least_similarity)], ["_id", "_text_key", "number", "line", "keys"])

    lines = named.mapInArrow(lines_of, f"_id {id_type}, _text_key long, number int, line long, keys array<long>").checkpoint()
    groups = connected_components(fuzzy_links(named, lines, "text", least_similarity, max_bits, crowd, chunk))
    places = lines.join(groups, lines.line == groups.node, "left").select("_id", "_text_key", "number", F.coalesce("component", "line").alias("group"))
    first = places.groupBy("group").agg(F.min(F.struct("_id", "number", "_text_key")).alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    again = places.join(first, "group").where(F.struct("_id", "number", "_text_key") != F.col("first"))
    gone = again.groupBy("_id", "_text_key").agg(F.collect_set("number").alias("_line_gone")).withColumnsRenamed({"_id": "_line_id", "_text_key": "_line_key"})
    cut = F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("_line_gone", i))
    shorter = F.when(F.col("_line_gone").isNull(), F.col(text)).otherwise(F.array_join(cut, "\n"))
    marked = docs.join(gone, (key[0] == F.col("_line_id")) & (key[1] == F.col("_line_key")), "left")
    return marked.select(*[shorter.alias(c) if c == text else F.col(c) for c in docs.columns if c.lower() not in ("n_lines", "n_removed")],
                         F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).cast("long").alias("n_lines"),
                         F.when(F.col("_line_gone").isNull(), 0).otherwise(F.size("_line_gone")).cast("long").alias("n_removed"))
