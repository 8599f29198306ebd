"""The corpus pipeline on made-up rows."""

import random

import corpus_pipeline as pipeline
from tests.llm.conftest import ODD
from tripyard.llm.words import prepare

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the of and river stone lamp green walk seven cold bright table under north small glass".split(),
         "de": "der und nicht fluss stein licht grün gehen sieben kalt hell tisch unter klein wasser haus".split()}


def prose(seed, lang="en", n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) for _ in range(n)) + "."


def frame(spark, tmp_path, rows, name="docs"):
    path = str(tmp_path / name)
    prepare(spark).createDataFrame(rows, SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_one_row_of_each_group_stays(spark, tmp_path):
    rows = [(1, prose(1), "en", "a", 1), (1, prose(1), "en", "a", 1), (2, prose(1), "en", "a", 1), (3, prose(3), "en", "a", 1), (3, prose(4), "en", "a", 1),
            (None, prose(5), "en", "a", 1), (None, prose(6), "en", "a", 1), (None, prose(1), "en", "a", 1), (7, None, "en", "a", 1), (8, "", "en", "a", 1)]
    kept = pipeline.drop_near_duplicates(spark, frame(spark, tmp_path, rows), "").collect()
    assert sorted(((r.doc_id, r.text) for r in kept), key=str) == sorted(
        [(1, prose(1)), (3, prose(3)), (3, prose(4)), (None, prose(5)), (None, prose(6)), (7, None)], key=str)


def test_a_corpus_without_languages_stays(spark, tmp_path):
    rows = [(i, prose(i), None, "a", 1) for i in range(5)]
    assert pipeline.drop_unknown_languages(spark, frame(spark, tmp_path, rows), "").count() == 5


def test_all_stages(spark, tmp_path):
    rows = [(100 + i, prose(i, "de" if i % 2 else "en"), "de" if i % 2 else "en", "a", 1) for i in range(60)]
    rows += [(i, t, None, None, None) for i, t in ODD] + [(200, prose(2), "en", "a", 1)]
    frame(spark, tmp_path, rows, "documents.parquet")
    packed = pipeline.run(spark, str(tmp_path)).collect()
    lengths = {r.doc_id: r.length for r in packed}
    assert all(lengths[i] > 50 for i in range(100, 160)) and not lengths.keys() & {1, 2, 3}
    assert lengths.get(200, 1) == 1  # a copy of 102, so its line is gone
    assert all(r.length <= 4096 for r in packed)


def test_stages_of_an_empty_table(spark, tmp_path):
    docs = frame(spark, tmp_path, [])
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
