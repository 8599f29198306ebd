"""Classifiers by held-out accuracy, licence inheritance and vector search by brute force."""

import numpy as np
from pyspark.sql import functions as F

from tripyard.llm import boosting, language, licenses, neighbours, quality, queries, toxicity


def test_languages_and_toxicity_of_held_out_documents(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "labels"))
    found = queries.document_languages(spark, medium_dir).join(docs, "doc_id").where("held_out and lang is not null and text is not null")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    scored = queries.document_toxicity(spark, medium_dir).join(labels, "doc_id").where("held_out and toxic is not null")
    assert scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_gibberish_and_unlearned_languages_are_rejected(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = language.train(docs.where("lang <> 'es' and doc_id % 3 > 0"))
    found = language.identify(docs.where("doc_id % 3 = 0 and length(text) > 100"), model)
    share = {r.lang: r.rejected for r in found.groupBy("lang").agg(F.avg(F.col("rejected").cast("int")).alias("rejected")).collect()}
    assert share["es"] > 0.95 and max(share[x] for x in ("en", "de", "fr")) < 0.02
    # made-up texts of random letters
    rng = np.random.default_rng(5)
    junk = [(" ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 10))) for _ in range(n)),) for n in (20, 60, 200, 1000)]
    assert language.identify(spark.createDataFrame(junk, "text string"), model).where("not rejected").count() == 0


def test_classifiers_take_odd_and_empty_tables(spark, odd, empty):
    labels = spark.createDataFrame([(4, 1), (8, 0), (None, 1), (5, None)], "doc_id long, label int")
    model = toxicity.train(odd, labels)
    assert toxicity.score_toxicity(odd, model).where("score between 0 and 1").count() == odd.count()
    assert toxicity.score_toxicity(empty, toxicity.train(empty, labels)).count() == 0
    for docs in (empty.withColumn("lang", F.lit("en")), odd.withColumn("lang", F.lit(None).cast("string"))):
        model = language.train(docs)
        assert language.identify(empty, model).count() == 0
        assert {(r.lang_pred, r.score, r.rejected) for r in language.identify(odd, model).collect()} == {("und", 0, True)}
    named = language.identify(odd, language.train(odd.withColumn("lang", F.lit("en"))))
    assert {r.lang_pred for r in named.where("text is null or doc_id in (2, 3, 7)").collect()} == {"und"}
    assert quality.judge(odd, quality.train(odd, labels)).where("base_failed and not kept").count() == odd.count()
    assert quality.judge(empty, quality.train(empty, labels)).count() == 0


def test_boosted_trees_learn_and_keep_their_constraint():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 3))
    labels = ((rows[:, 0] < 0.6) & (rows[:, 1] > 0.3)).astype(float)
    model = boosting.fit(rows[:2000], labels[:2000], np.array([-1, 0, 1]))
    assert ((model.probability(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97
    grid = np.repeat(rng.random((50, 1, 3)), 40, axis=1)
    grid[:, :, 0] = np.linspace(0, 1, 40)
    assert (np.diff(model.probability(grid.reshape(-1, 3)).reshape(50, 40), axis=1) <= 1e-12).all()


def test_licences_come_from_the_nearest_folder(spark, tmp_path):
    # made-up source tree
    rows = [("a/LICENSE", "The MIT License (MIT)"), ("a/x.py", "code"), ("a/b/COPYING", "Apache License Version 2.0, January 2004"),
            ("a/b/c/y.py", None), ("a/bc/z.py", ""), ("q.py", "code"), ("a/b/w.py", "# Licensed under the BSD 3-Clause License."), (None, "code")]
    got = {r.path: (r.licence, r.origin, r.licence_folder) for r in licenses.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got["a/x.py"] == got["a/bc/z.py"] == ("MIT", "folder", "a")
    assert got["a/b/c/y.py"] == ("Apache-2.0", "folder", "a/b")
    assert got["a/b/w.py"] == ("BSD-3-Clause", "notice", None)
    assert got["q.py"] == got[None] == (None, None, None)


def test_other_terms_end_inheritance(spark):
    # Made-up files.
    rows = [("LICENSE", "Released under the MIT License."), ("src/a.py", "code"), ("vendor/p/LICENSE", "All rights reserved. Proprietary and confidential."),
            ("vendor/p/b.py", "code"), ("vendor/p/c.py", "Released under the zlib License."), ("vendor/q/LICENSE", ""), ("vendor/q/d.py", "code"), (None, "code")]
    got = {r.path: r.licence for r in licenses.scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"LICENSE": "MIT", "src/a.py": "MIT", "vendor/p/LICENSE": "unknown", "vendor/p/b.py": "unknown", "vendor/p/c.py": "Zlib",
                   "vendor/q/LICENSE": "MIT", "vendor/q/d.py": "MIT", None: None}


def test_related_licences_are_told_apart():
    gnu = ("This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {}General Public\n"
           "License as published by the Free Software Foundation; either\nversion {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
           "1. Redistributions of source code must retain the above copyright notice.\n2. Redistributions in binary form must reproduce the above copyright notice.\n")
    texts = {
        gnu.format("", "2"): "GPL-2.0", gnu.format("", "3"): "GPL-3.0", gnu.format("Lesser ", "2.1"): "LGPL-2.1",
        gnu.format("Lesser ", "3"): "LGPL-3.0", gnu.format("Affero ", "3"): "AGPL-3.0", bsd: "BSD-2-Clause",
        bsd + "3. Neither the name of the holder may be used to endorse or promote products.": "BSD-3-Clause",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that": "ISC",
        "Creative Commons Attribution-ShareAlike 4.0 International": "CC-BY-SA-4.0", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Mozilla Public License Version 1.1": None,
    }
    known = licenses.Templates(licenses.TEMPLATES)
    for text, name in texts.items():
        found, score = max((known.nearest(n) for n in licenses.notices(text.split("\n"))), key=lambda x: x[1])
        assert (found if score >= 0.7 else None) == name, text


def test_nearest_vectors_find_what_brute_force_finds(spark):
    rng = np.random.default_rng(9)
    data = rng.standard_normal((1500, 32)).astype(np.float32)
    data[700:720] = data[0]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    bad = [(2000, None), (2001, [0.0] * 32), (2002, [float("nan")] * 32), (2003, [None] * 32), (2004, [1.0]), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10, vectors_per_block=400, queries_per_block=40).toPandas()
    hits = 0
    for query, own in got.groupby("query_id"):
        score = (data.astype(float) * data[query].astype(float)).sum(axis=1)
        score[query] = -np.inf
        best = np.lexsort((np.arange(len(data)), -score))[:10]
        hits += len(set(best) & set(own.vec_id))
        assert np.allclose(own.sort_values("rank").score, score[own.sort_values("rank").vec_id])
    assert got.query_id.nunique() == 75 and hits >= 0.98 * 750
    assert neighbours.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_few_vectors_are_scored_in_double_precision_and_none_of_the_best_is_missed():
    rng = np.random.default_rng(3)
    query = rng.standard_normal(32)
    for size in (1.0, 1e-21, 1e18, 1e30):
        data = (rng.standard_normal((3000, 32)) * size).astype(np.float32)
        data[100:130] = data[np.argmax(data @ query)]  # more equal vectors than are asked for
        point = (query * size).astype(np.float32)
        with np.errstate(all="ignore"):
            rounding = neighbours.rounding_of_products(np.linalg.norm(data.astype(float), axis=1).max() * np.linalg.norm(point.astype(float), keepdims=True), 32)
            kept = neighbours.contenders(data @ point, rounding[0], 10)
        score = data.astype(float) @ point.astype(float)
        assert kept[np.lexsort((np.arange(3000), -score))[:10]].all() and kept[100:130].all()
        assert size != 1.0 or kept.sum() <= 40
    assert neighbours.contenders(np.array([1.0, 2.0]), 0.0, 5).all()
