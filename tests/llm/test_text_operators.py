"""Operators on single texts, against the tokenizer libraries, plain Python rules and held-out labels.

All texts built here are made up for the tests.
"""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewash.llm import contamination, jobs, language, licences, line_rules, pieces, quality, token_counts
from tests.conftest import data_root

ODD_TEXTS = [None, "", " ", "\n\n", "a", "a b c a b c", "É̂ ſ İ 😀▁x ▁", "x" * 5000, "word " * 3000, "tab\tfeed\x0cend\r\n", "\x1cfs\xa0nbsp"]
SCHEMA = "doc_id bigint, text string, score string, _text int"  # the last two clash with names used inside


def odd_documents(spark):
    rows = [(i, text, "kept out", None) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", None, 1)], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library_on_whole_texts(spark, sf001):
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    for docs in (odd_documents(spark), spark.read.parquet(f"{sf001}/documents.parquet")):
        texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
        counted = token_counts.token_counts(docs, tokenizer("word_bpe_49k.json")).collect()
        expected = Counter()
        for (doc_id, text), n in texts.items():
            expected[doc_id, len(text.encode()), len(library.encode(text, add_special_tokens=False))] += n
        assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in counted) == expected


def test_pieces_equal_the_library_without_dropout_and_decode_with_it(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    table = pieces.PieceTable(pieces._model_bytes(tokenizer("piece_bpe_32k.model")))
    texts = ["Hello  world, naïve café.\nNext line", " leading and trailing ", "日本語 mixed ＡＢ"]
    plain = pieces.WordIds(table, 0.0, 0).encode([t.encode() for t in texts])
    assert [list(memoryview(ids).cast("i")) for ids in plain] == [library.encode(t) for t in texts]
    docs = odd_documents(spark)
    seeds = [pieces.encode_and_verify(docs, tokenizer("piece_bpe_32k.model"), dropout=0.3, seed=s).collect() for s in (1, 1, 2)]
    assert all(r.lossless for rows in seeds for r in rows) and len(seeds[0]) == len(ODD_TEXTS) + 2
    ids = [sorted((r.doc_id is None, r.doc_id, r.ids) for r in rows) for rows in seeds]
    assert ids[0] == ids[1] != ids[2]


def merged_one_by_one(table, word, key, dropout):
    """Merge the best pair that is not skipped, again and again."""
    ids, at = [int(table.chars[ord(c)]) for c in word], list(range(len(word) + 1))
    ranks = dict(zip(table.pair_keys.tolist(), table.pair_ids.tolist(), strict=True))
    while True:
        able = []
        for i in range(len(ids) - 1):
            new = ranks.get(ids[i] * table.size + ids[i + 1]) if min(ids[i], ids[i + 1]) >= 0 else None
            if new is not None and not pieces._skipped(key, pieces._place(*np.array(at[i : i + 3], dtype=np.uint64)), dropout):
                able.append((table.rank[new], i, new))
        if not able:
            return pieces._with_bytes(table, np.array(ids, dtype=np.int64))
        _, i, new = min(able)
        ids[i : i + 2] = [new]
        del at[i + 1]


def test_words_and_long_runs_with_dropout_equal_merging_one_by_one():
    table = pieces.PieceTable(pieces._model_bytes(tokenizer("piece_bpe_32k.model")))
    rng = random.Random(2)
    words = [" " + "".join(rng.choices("abdeinrsté日", k=rng.choice([1, 4, 9, 14]))) for _ in range(80)] + [" interesting" * 2, "  ", "x", " " + "overland" * 40]
    keys = np.array([rng.getrandbits(64) for _ in words], dtype=np.uint64)
    for dropout in (0.1, 0.6):
        found = pieces.merge_words(table, words, keys, dropout).ids
        assert found == [merged_one_by_one(table, word, key, dropout) for word, key in zip(words, keys, strict=True)]


def test_words_are_cut_at_spaces_and_line_feeds():
    texts = [(text or "").encode() for text in [*ODD_TEXTS, "\n  a \n\n b  ", "  x"]]
    words, counts = pieces._words(texts)
    plain = [re.findall(rb"\n| *[^ \n]+| +", b" " + text) if text else [] for text in texts]
    assert words.to_pylist() == [word for own in plain for word in own] and counts.tolist() == [len(own) for own in plain]


def test_encoding_a_text_handles_no_word_by_itself():
    """An object and a look-up for each word cost more time than merging, and this much memory."""
    words = pieces.WordIds(pieces.PieceTable(pieces._model_bytes(tokenizer("piece_bpe_32k.model"))), 0.1, 0)
    text = " ".join(random.Random(4).choices(["the", "national", "library", "of", "interesting", "questions"], k=400_000)).encode()
    words.encode([text[:1000]])
    tracemalloc.start()
    try:
        words.encode([text])
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 25 * len(text)


def test_long_runs_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    table = pieces.PieceTable(pieces._model_bytes(tokenizer("piece_bpe_32k.model")))
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdeoöß/.-%&=?日", k=n)) for n in (252, 253, 254, 255, 256, 257, 10_000)] + ["Donaudampfschifffahrt" * 30, "aaaa" * 300]
    found = pieces.WordIds(table, 0.0, 0).encode([t.encode() for t in texts])
    assert [list(memoryview(ids).cast("i")) for ids in found] == [library.encode(t) for t in texts]


def test_passages_match_a_word_by_word_search(spark):
    words = [f"w{i}" for i in range(40)]
    items = [(1, " ".join(words[:20])), (2, "Short, question?"), (3, ""), (4, None), (2, "Short, question?"), (None, "nameless item here")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    texts = ["W0-" + "; ".join(words[1:14]), " ".join(words[1:13]), "a short QUESTION indeed", "nameless item here", *ODD_TEXTS]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for block_bytes in (1 << 20, 1):  # one automaton, and one for every item
        found = {r.doc_id: r for r in contamination.find_passages(docs, benchmark, block_bytes=block_bytes).collect()}
        assert [(found[i].n_words, found[i].n_hit, found[i].items) for i in range(4)] == [(14, 14, [1]), (12, 0, []), (4, 2, [2]), (3, 3, [])]
        assert texts[2][slice(*found[2].spans[0])] == "short QUESTION"
        assert len(found) == len(texts) and not any(found[i].n_hit for i in range(4, len(texts)))
    assert contamination.find_passages(docs, benchmark.limit(0)).where("n_hit > 0 or n_words is null").count() == 0
    assert contamination.find_passages(docs.limit(0), benchmark).count() == 0


def repeated_words(words):
    phrases = list(zip(words, words[1:], words[2:], strict=False))
    seen = Counter(phrases)
    return len({i + k for i, phrase in enumerate(phrases) if seen[phrase] > 1 for k in range(3)})


def test_line_figures_match_plain_python(spark, sf001):
    for docs in (odd_documents(spark), spark.read.parquet(f"{sf001}/documents.parquet")):
        expected = Counter()
        for row in docs.collect():
            text = row.text or ""
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
            repeated = repeated_words(words)
            failed = len(words) < 50 or 100 * repeated > 50 * len(words)
            expected[row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed] += 1
        assert Counter(tuple(r)[:7] for r in line_rules.clean_lines(docs).collect()) == expected


def test_failed_lines_are_removed_and_heavy_losses_reject(spark):
    prose = "\n".join(" ".join(f"word{i * k}" for k in range(7, 14)) + "." for i in range(1, 12))
    bars = "\n".join(f"home{i} | news{i} | sport{i} | about{i}" for i in range(30))
    rows = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame([(1, prose), (2, prose + "\nAll rights reserved."), (3, prose + "\n" + bars)], "doc_id int, text string")).collect()}
    assert rows[1].kept and rows[1].clean_text == prose and rows[2].kept and rows[2].clean_text == prose
    assert not rows[3].kept and rows[3].clean_text == prose


def test_languages_are_told_apart_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = jobs.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.97 and found.score.between(0, 1).all()
    model = language.train(docs)
    odd = language.identify(odd_documents(spark), model).collect()
    assert [r.lang_pred for r in odd[:4]] == ["und"] * 4 and len(odd) == len(ODD_TEXTS) + 2
    assert language.train(docs.where("lang is null")) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_quality_scores_hold_on_held_out_labels(spark):
    folder = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = jobs.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.97 and scored.score.between(0, 1).all()


def test_quality_scores_take_odd_rows_and_missing_labels(spark):
    labels = spark.createDataFrame([(5, 0), (8, 1), (8, 1), (None, 1), (7, None)], "doc_id bigint, quality int")
    scored = quality.score_documents(odd_documents(spark), labels).collect()
    assert len(scored) == len(ODD_TEXTS) + 2 and all(0 <= r.score <= 1 for r in scored)
    assert {r.score for r in quality.score_documents(odd_documents(spark), labels.limit(0)).collect()} == {0.5}


@pytest.fixture(scope="module")
def notices(spark):
    return licences.train(spark)


def test_licences_are_named_and_other_uses_left_alone(spark, notices):
    texts = [
        "Intro.\nReleased under the MIT License.\nMore.", "This work is licensed under the GNU General Public License, version 3.",
        "We lost the licence to sell drinks last year.", "Copyright 1999 Someone. All rights reserved.", None, "", "Licensed under CC BY-NC 4.0.",
    ]
    found = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), notices).orderBy("doc_id").collect()
    assert [r.licence for r in found] == ["mit", "gpl", None, "all-rights-reserved", None, None, "cc-by-nc"]
    assert licences.scan_licences(odd_documents(spark), notices).where("n_notices > 0").count() == 0


#: Notices as they stand in source files, wrapped.
HEADERS = {
    "gpl": """
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.""",
    "mpl": """
# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "bsd": """
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.""",
    "apache": """
   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0""",
    "mit": """
Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
}


def test_wrapped_notices_are_found_alone_and_inside_other_text(spark, notices):
    story = "\n".join(f"On day {i} the boat went out to the islands and came back late" for i in range(40))
    texts = [(name + kind, text) for name, header in HEADERS.items() for kind, text in (("", header), (" in text", f"{story}{header}\n{story}"))]
    found = {r.doc_id: r for r in licences.scan_licences(spark.createDataFrame(texts, "doc_id string, text string"), notices).collect()}
    assert {name: (r.licence, r.families) for name, r in found.items()} == {name: (name.split()[0], [name.split()[0]]) for name, _ in texts}
    every = [(notice,) for known in licences.NOTICES.values() for notice in known]
    assert spark.createDataFrame(every, "text string").where(~licences._has_term(F.col("text"))).count() == 0


def test_dropout_varies_a_word_within_and_between_documents(spark):
    text = " international" * 300
    docs = spark.createDataFrame([(1, text), (2, text), (1, text)], "doc_id bigint, text string")
    first, other, same = (r.ids for r in pieces.encode_and_verify(docs.coalesce(1), tokenizer("piece_bpe_32k.model"), dropout=0.3).collect())
    assert first == same != other
    column = pieces.encoder(spark, tokenizer("piece_bpe_32k.model"), dropout=0.3)
    assert [r.ids for r in docs.coalesce(1).select(column(F.col("text"), F.col("doc_id")).alias("ids")).collect()] == [first, other, same]


def test_more_languages_than_bits_in_a_word_are_learned(spark):
    rng = random.Random(5)
    words = {f"l{i:02}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)] for i in range(70)}
    rows = [(i, lang, " ".join(rng.choices(own, k=60))) for i, (lang, own) in enumerate([*words.items()] * 2)]
    docs = spark.createDataFrame(rows, "doc_id int, lang string, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(docs)).collect()}
    assert found == {i: lang for i, lang, _ in rows}
