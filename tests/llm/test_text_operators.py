"""Text operators against plain restatements of their rules, on small made-up rows."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.conftest import ODD, SCHEMA
from tripyard.llm import bpe, lines, packing, quality, repeats, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = "the of and river stone lamp green walk seven cold bright table under north small glass".split()


def written(spark, tmp_path, rows, schema=SCHEMA):
    spark.createDataFrame(rows, schema).repartition(3).write.mode("overwrite").parquet(str(tmp_path / "t"))
    return spark.read.parquet(str(tmp_path / "t"))


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def test_encoding_equals_the_tokenizer(odd, empty):
    definition = bpe.read_tokenizer()
    tokenizer = bpe.load_tokenizer(definition)

    def texts(doc_ids, ids, starts):
        own = [ids[i:j].tolist() for i, j in zip(starts, starts[1:])]
        return pa.record_batch([doc_ids, pa.array(own, pa.list_(pa.int64())), bpe.decode_texts(definition, ids, starts)], ["doc_id", "ids", "decoded"])

    got = bpe.encode_corpus(odd, definition, texts, "doc_id long, ids array<long>, decoded string")
    found = Counter((r.doc_id, tuple(r.ids), r.decoded) for r in got.collect())
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids for _, t in ODD]
    assert found == Counter((i, tuple(x), tokenizer.decode(x, skip_special_tokens=False)) for (i, _), x in zip(ODD, ids))
    assert bpe.encode_corpus(empty, definition, texts, "doc_id long, ids array<long>, decoded string").count() == 0


@settings(max_examples=200, deadline=None)
@given(st.text(max_size=60))
def test_words_encode_on_their_own(text):
    tokenizer = bpe.load_tokenizer(bpe.read_tokenizer())
    apart = [i for w in WORD.findall(text) for i in tokenizer.encode(w, add_special_tokens=False).ids]
    assert apart == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(odd, empty):
    rows = packing.pack(packing.token_pieces(odd, bpe.read_tokenizer(), 512), 512).toPandas()
    assert rows.groupby("sequence_id").length.sum().max() <= 512
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own.offset == own.length.cumsum() - own.length).all()
    assert rows.sequence_id.nunique() == -(-rows.length.sum() // 512)
    assert packing.pack(packing.token_pieces(empty, bpe.read_tokenizer())).count() == 0


def test_best_fit_takes_the_tightest_bin():
    lengths = np.random.default_rng(3).integers(1, 101, 500)
    bins, offsets = packing.best_fit_decreasing(lengths, 100)
    room, expected = [], np.zeros(500, int)
    for i in np.argsort(-lengths, kind="stable"):
        fits = [r for r in room if r >= lengths[i]]
        if fits:
            room[room.index(min(fits))] -= lengths[i]
        else:
            room.append(100 - lengths[i])
    assert sorted(100 - np.bincount(bins, lengths)) == sorted(room)


def brute_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_the_rule(odd):
    got = Counter((r.doc_id, r.fingerprint % (1 << 64)) for r in simhash.fingerprints(odd).collect())
    assert got == Counter((i, brute_fingerprint(t)) for i, t in ODD)


def test_ring_links_connect_what_is_within_two_bits(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for start in rng.sample(sorted(prints), 20):
        for _ in range(12):
            start ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints.add(start)
    signed = [x - (1 << 64) if x >> 63 else x for x in sorted(prints)]
    table = spark.createDataFrame([(x,) for x in signed], "fingerprint long")

    def groups(pairs):
        root = {x: x for x in signed}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[find(a)] = find(b)
        return len({find(x) for x in signed})

    brute = [(a, b) for a in signed for b in signed if a < b and bin((a ^ b) % (1 << 64)).count("1") <= 2]
    for crowd in (1000, 1):
        got = [tuple(r) for r in simhash.ring_links(table, 2, crowd=crowd).select("a", "b").collect()]
        assert all(bin((a ^ b) % (1 << 64)).count("1") <= 2 for a, b in got)
        assert groups(got) == groups(brute)


def test_near_duplicates_of_odd_and_empty_tables(odd, empty):
    rows = simhash.near_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    assert {r.component_id for r in rows if r.doc_id in (1, 2, 3)} == {1}
    assert simhash.near_duplicates(empty).count() == 0


def test_repeated_passages_equal_brute_force(spark, tmp_path):
    rng = random.Random(2)
    common = [prose(rng, n) for n in (49, 50, 51, 90)]
    rows = [(i, " ".join(rng.choice([prose(rng, rng.randrange(1, 60)), rng.choice(common)]) for _ in range(5))) for i in range(40)]
    rows += [(100, rows[3][1]), (101, "same " * 130), (102, "same " * 70)]
    first, words = {}, {i: WORD.findall(t) for i, t in rows}
    for i in sorted(words):
        for at in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][at:at + 50]), i)
    got = {r.doc_id: r for r in repeats.remove_repeats(written(spark, tmp_path, rows)).collect()}
    for i, w in words.items():
        gone = {at + k for at in range(len(w) - 49) if first[tuple(w[at:at + 50])] < i for k in range(50)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert WORD.findall(got[i].text) == [x for k, x in enumerate(w) if k not in gone]


def test_passages_of_odd_and_empty_tables(odd, empty):
    rows = repeats.remove_repeats(odd.drop("n_words")).collect()
    assert Counter((r.doc_id, r.text) for r in rows) == Counter(ODD) and not any(r.n_removed for r in rows)
    assert repeats.remove_repeats(empty.drop("n_words")).count() == 0


def test_edit_distance():
    rng = random.Random(1)
    for _ in range(500):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, c in enumerate(a, 1):
            before, row = row, [i]
            for j, d in enumerate(b, 1):
                row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (c != d)))
        assert lines.edit_distance(a, b) == row[-1]


def test_fuzzy_lines_keep_one_occurrence(spark, tmp_path):
    rng = random.Random(4)
    line = prose(rng, 40)
    variants = [line, line.upper() + "!", line.replace(" ", "  "), line + "s"]
    rows = [(i, f"{prose(rng, 30)}\n\n{variants[i % 4]}") for i in range(40)] + [(50, "a b\nb a")]
    for crowd in (1000, 2):
        got = {r.doc_id: r for r in lines.dedupe_lines(written(spark, tmp_path, rows), crowd=crowd, chunk=2).collect()}
        assert [got[i].n_removed for i in range(40)] == [0] + [1] * 39
        assert got[5].text == rows[5][1].rpartition("\n")[0] and got[50].text == "a b\nb a"


def test_similar_lines_share_a_key():
    rng = random.Random(6)

    def keys(texts):
        _, _, plain = lines.normalised_lines(pa.array(texts))
        return [set(k) for k in lines.candidate_keys(plain, lines.line_texts(plain)[1], 0.8).to_pylist()]

    def recall(pairs):
        pairs = [p for p in pairs if lines.similar(*p, 0.8)]
        assert len(pairs) > 100
        return np.mean([bool(a & b) for a, b in zip(keys([a for a, _ in pairs]), keys([b for _, b in pairs]))])

    def changed(line, times):
        words = line.split()
        for i in rng.sample(range(len(words)), times):
            words[i] = rng.choice(WORDS) + str(rng.randrange(100))
        return " ".join(words)

    ordinary = [prose(rng, rng.randrange(8, 21)) for _ in range(1000)]
    assert recall([(x, changed(x, 1)) for x in ordinary]) == 1
    long = [prose(rng, rng.randrange(30, 60)) for _ in range(500)]
    assert recall([(x, changed(x, 4)) for x in long]) > 0.95
    short = ["".join(rng.choice("ab") for _ in range(rng.randrange(4, 15))) for _ in range(150)]
    assert recall([(a, b) for a in short for b in short if a < b]) == 1


def test_keys_of_lines_are_moved_once(spark):
    rows = [(1, [10, 11]), (1, [10, 11]), (2, [10, 12]), (3, [10, 12]), (4, [13])]
    shared = lines.shared_keys(spark.createDataFrame(rows, "line long, keys array<long>"))
    assert {tuple(r) for r in shared.collect()} == {(1, 10, 3), (2, 10, 3), (3, 10, 3), (2, 12, 2), (3, 12, 2)}
    assert "Join" not in shared._jdf.queryExecution().toString()


def test_keys_of_a_line_depend_on_it_alone():
    texts = [prose(random.Random(i), 20) for i in range(50)]

    def keys(texts):
        _, _, plain = lines.normalised_lines(pa.array(texts))
        return [set(k) for k in lines.candidate_keys(plain, lines.line_texts(plain)[1], 0.8).to_pylist()]

    assert keys(texts) == [keys([t])[0] for t in texts] == keys(texts[::-1])[::-1]


def test_lines_with_one_changed_word_are_repeats(spark, tmp_path):
    rng = random.Random(8)
    first = [prose(rng, rng.randrange(8, 21)) for _ in range(60)]
    again = [" ".join([*x.split()[:3], "other", *x.split()[4:]]) for x in first]
    rows = [(i, t) for i, t in enumerate(first + again)]
    for crowd in (16, 1):
        got = {r.doc_id: r.n_removed for r in lines.dedupe_lines(written(spark, tmp_path, rows), crowd=crowd).collect()}
        assert got == {i: int(i >= 60) for i in range(120)}


def test_lines_of_odd_and_empty_tables(odd, empty):
    rows = lines.dedupe_lines(odd).collect()
    assert len(rows) == len(ODD)
    assert {r.text for r in rows if r.doc_id in (None, 1, 2, 8)} == {"no id here", None, "", "\n\na line\n\n"}
    assert lines.dedupe_lines(empty).count() == 0


def test_text_counts_equal_the_rules():
    texts = [t for _, t in ODD] + ["a b c a b c\na b c a b c\nx | y #1\nx | y #1"]
    got = quality.text_counts(pa.array(texts))
    for i, text in enumerate(texts):
        words, own = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        inside = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert [int(c[i]) for c in got[:5]] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(own) - len(set(own)), len(inside)]


def test_digest_of_nothing_is_stable():
    assert hashlib.sha256(repeats.cut_words(b"a b c", np.array([True, True, True]))).hexdigest() == hashlib.sha256(b"").hexdigest()
    assert repeats.cut_words(b" a\n b c ", np.array([False, True, False])) == b" a\n c "
