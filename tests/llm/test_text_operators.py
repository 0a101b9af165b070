"""Operators on whole texts, against plain versions on small invented rows."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from jobsight.llm import decontamination, jaccard_join, license_scan, line_runs, sentence_spans, token_counts

SCHEMA = "doc_id long, text string, spans string, n_words string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LONG = " ".join(f"w{i % 997}x{i % 31}" for i in range(30_000))
PASSAGE = "One two three four five six seven eight nine ten. Eleven twelve thirteen É fourteen fifteen sixteen, seventeen eighteen nineteen twenty twentyone!"


def rows_of(spark, texts):
    """Documents numbered from 1, with columns whose names operators also use."""
    return spark.createDataFrame([(i, t, "own", None) for i, t in enumerate(texts, 1)], SCHEMA)


def words(text, pattern):
    return re.findall(pattern, (text or "").translate(LOWER))


def test_benchmark_passages_match_a_plain_search(spark):
    items = [(1, PASSAGE), (2, "Short item"), (None, "no id here"), (4, ""), (5, None), (2, "Short item")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [None, "", "!!", f"x {PASSAGE} y", "a SHORT,item b", "no id here", LONG, PASSAGE[10:] * 2, "clean words only"]
    pattern = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"
    windows = {}
    for item, text in items:
        w = words(text, pattern)
        size = min(13, len(w))
        for i in range(len(w) - size + 1) if size else ():
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    for block in (200_000, 2):
        found = decontamination.find_passages(rows_of(spark, texts), benchmark, block_windows=block)
        got = found.select("doc_id", "n_words", decontamination.covered_words(F.col("spans")).alias("hit"), "items").collect()
        assert len(got) == len(texts)
        for row in got:
            w, hit, ids = words(texts[row.doc_id - 1], pattern), set(), set()
            for window, owners in windows.items():
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i : i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        ids |= owners
            assert (row.n_words, row.hit, set(row["items"])) == (len(w), len(hit), {str(i) for i in ids if i is not None})
    clean = decontamination.drop_contaminated(rows_of(spark, texts), benchmark)
    assert clean.columns == ["doc_id", "text", "spans", "n_words"]
    assert {r.doc_id for r in clean.collect()} == {1, 2, 3, 7, 9}
    assert decontamination.drop_contaminated(rows_of(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_similar_documents_match_all_pairs(spark):
    base = [f"word{i}" for i in range(120)]
    near = [" ".join(base[:k] + [f"new{k}"] + base[k + 1 :]) for k in range(0, 120, 7)]
    far = [" ".join(f"n{k}-{w}" if i % 9 == k else w for i, w in enumerate(base)) for k in range(4)]
    texts = [" ".join(base), *near, *far, None, "", " \t", "a b", "A  B", "a b c", LONG, LONG + " end", " ".join(base).upper()]
    sets, parent = {}, {}
    for i, text in enumerate(texts, 1):
        w = words(text, r"[^\x20\x09-\x0D]+")
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
        parent[i] = i

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in range(1, a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    documents = rows_of(spark, texts).unionAll(rows_of(spark, texts).where("doc_id = 3"))
    got = jaccard_join.jaccard_components(documents).collect()
    assert len(got) == len(texts) + 1
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), root(i)) for i, s in sets.items()}
    kept = jaccard_join.keep_one_per_group(rows_of(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if root(i) == i}
    assert jaccard_join.jaccard_components(documents.limit(0)).count() == 0


def test_pages_of_one_template_link_only_if_their_own_text_does(spark):
    shared = " ".join(f"menu{i}" for i in range(200))
    own = [" ".join(f"page{k}word{i}" for i in range(30)) for k in range(40)]
    texts = [f"{words} {shared}" for words in own] + [f"{own[7]} {shared} end", f"{shared} {own[9]}", f"{own[9]} {shared} more words here"]
    got = {r.doc_id: r.component_id for r in jaccard_join.jaccard_components(rows_of(spark, texts)).collect()}
    assert got == {**{i: i for i in range(1, 41)}, 41: 8, 42: 10, 43: 10}


def test_unigram_tokens_match_a_public_encoder(spark, sf_small):
    models = pytest.importorskip("tokenizers").models
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = models.Unigram(list(pieces.items()), None, False)
    documents = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text")
    extra = spark.createDataFrame([(-1, None), (-2, ""), (-3, "x" * 20_000), (-4, "  two\n")], "doc_id long, text string")
    for row in token_counts.count_tokens(documents.unionAll(extra)).collect():
        found = token_counts.PRE_TOKEN.findall(row.text or "")
        assert row.n_pretokens == len(found) and "".join(found) == (row.text or "")
        if all(c in pieces for word in found for c in word):
            assert row.n_tokens == sum(len(encoder.tokenize(word)) for word in found)


def test_repeated_passages_go_and_first_copies_stay(spark):
    texts = [f"Alpha start. {PASSAGE} Own end.", f"Beta first! {PASSAGE} Last words.", None, "", "Of. The.", "Of. The.", PASSAGE, LONG]
    got = {r.doc_id: r for r in sentence_spans.drop_repeated_passages(rows_of(spark, texts)).collect()}
    assert got[2].text == "Beta first! Last words." and got[2].n_removed == 2 and got[2].n_sentences == 4
    assert got[7].text == "" and got[2].spans == "own"
    assert all(got[i].text == texts[i - 1] and got[i].n_removed == 0 for i in (1, 3, 4, 5, 6, 8))
    assert sentence_spans.drop_repeated_passages(rows_of(spark, texts).limit(0)).count() == 0


def test_long_sentences_and_unpunctuated_passages_go(spark):
    sentence = " ".join(f"long{i}" for i in range(60))
    short = " ".join(f"s{i}" for i in range(12))
    texts = [
        f"Alpha start. {sentence}. {short}. Own end.", f"Beta first! {sentence}. {short}. Last words.",
        f"{LONG[:900]} {sentence} tail", f"{PASSAGE} {LONG[:900]}", LONG[:900],
    ]
    got = {r.doc_id: r for r in sentence_spans.drop_repeated_passages(rows_of(spark, texts)).collect()}
    assert got[1].text == texts[0]
    assert got[2].text == "Beta first! Last words." and got[2].n_removed == 2
    # Within a text without marks, up to a few words at the ends of the passage may stay.
    assert len(set(got[3].text.split()) & set(sentence.split())) < 20 and got[3].text.endswith("tail")
    assert PASSAGE in got[4].text and len(got[4].text) < len(PASSAGE) + 200
    assert len(got[5].text) < 200


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_repeated_line_runs_match_a_plain_search(spark, min_lines):
    texts = ["a\nb\nc\nd", "x\na\nb\nc\ny\nb\nc", None, "", "b\nc", "c\nd\na\nb\nc\nd\n", "a\na\na\na", "\n".join("pq" * 300)]
    seen, wanted = set(), {}
    for i, text in enumerate(texts, 1):
        lines = text.split("\n") if text is not None else []
        gone = set()
        for place in range(len(lines) - min_lines + 1):
            run = tuple(lines[place : place + min_lines])
            gone.update(range(place, place + min_lines) if run in seen else ())
            seen.add(run)
        kept = "\n".join(line for place, line in enumerate(lines) if place not in gone)
        wanted[i] = (None if text is None else kept, len(lines), len(gone))
    got = line_runs.drop_repeated_lines(rows_of(spark, texts), min_lines).collect()
    assert {r.doc_id: (r.text, r.n_lines, r.n_deleted) for r in got} == wanted


def test_repeated_runs_of_enough_words_match_a_plain_search(spark):
    random = Random(5)
    kinds = ["", "--", "a", "b c", "d e f g", "h i j k l m n", "o p"]
    texts = ["\n".join(random.choices(kinds, k=random.randrange(1, 40))) for _ in range(40)]
    seen, wanted = set(), {}
    for i, text in enumerate(texts, 1):
        lines = text.split("\n")
        sizes = [len(re.findall("[a-z]+", x)) for x in lines]
        places = [p for p, size in enumerate(sizes) if size]
        gone = set()
        for a in range(len(places)):
            found = []
            for b in range(a, len(places)):
                run = tuple(lines[p] for p in places[a : b + 1])
                if sum(sizes[p] for p in places[a : b + 1]) >= 9:
                    gone.update(range(places[a], places[b] + 1) if run in seen else ())
                    found.append(run)
            seen.update(found)
        # Blank lines between deleted ones go too.
        ends = [(a, b) for a, b in zip(places, places[1:]) if a in gone and b in gone]
        gone.update(p for a, b in ends for p in range(a, b))
        wanted[i] = "\n".join(x for p, x in enumerate(lines) if p not in gone)
    got = line_runs.drop_repeated_lines(rows_of(spark, texts), min_words=9).collect()
    assert {r.doc_id: r.text for r in got} == wanted


def test_repeated_lines_count_by_words(spark):
    long = " ".join(f"w{i}" for i in range(55))
    five = [f"{c} two three four five" for c in "abcde"]
    code = "if x:\n}\n}\n\n\nend"
    texts = [
        f"one\n{long}\ntwo", f"three\n{long}\nfour", long, code, f"new\n{code}",
        "\n".join(["p", *five, "q"]), "\n".join(["r", *five[:2], "", *five[2:], "s"]), "\n".join(five[:3]),
    ]
    got = {r.doc_id: (r.text, r.n_deleted) for r in line_runs.drop_repeated_lines(rows_of(spark, texts)).collect()}
    changed = {2: ("three\nfour", 1), 3: ("", 1), 7: ("r\ns", 6)}
    assert got == {i: changed.get(i, (text, 0)) for i, text in enumerate(texts, 1)}


def test_license_notices_need_their_telling_words(spark):
    header = "under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License, or any later version"
    cases = {
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-Non-Commercial 4.0 International License": "cc-by-nc",
        "GNU General Public License, version 2": "",
        "GNU General Public License, version 3": "gpl-3",
        "GNU General Public License v3.0": "gpl-3",
        "GNU Lesser General Public License, version 2.1": "",
        "GNU Lesser General Public License, version 3": "lgpl-3",
        header.format("", 3): "gpl-3",
        header.format("", 2): "",
        header.format("Lesser ", 3): "lgpl-3",
        header.format("Affero ", 3): "agpl-3",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
        "Mozilla Public License, v. 1.1": "",
    }
    got = license_scan.scan_licenses(rows_of(spark, cases)).collect()
    assert {r.doc_id: r.labels for r in got} == dict(enumerate(cases.values(), 1))


def test_license_statements(spark):
    notice = next(n for n in license_scan.NOTICES if n.startswith("permission"))
    changed = notice.replace("free of charge", "free of any charge").title()
    texts = [
        "Released under the MIT License. Under the MIT license!", "Licensed under the Apache License, Version 2.0", "CC BY-NC 4.0",
        "under the KMIT license", changed, None, "", "under the mit", "a license of the kind", LONG + " cc by nc",
    ]
    got = {r.doc_id: r for r in license_scan.scan_licenses(rows_of(spark, texts)).collect()}
    for i, text in enumerate(texts, 1):
        w = words(text, "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
        places = Counter({(p, label): 1 for phrase, label in license_scan.PHRASES.items() for p in range(len(w)) if w[p : p + len(phrase.split())] == phrase.split()})
        starts = [p for p, _ in places]
        row = got[i]
        assert (row.n_words, row.n_base) == (len(w), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert got[5].labels == "mit" and got[5].n_base == 0


def test_shared_license_wording_does_not_name_the_wrong_license(spark):
    # Usual file headers of licences that borrow each other's sentences.
    cases = {
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in compliance with the License.': "",
        "The contents of this file are subject to the terms of the CDDL. You may not use this file except in compliance with the License.": "",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "cc-by-nc-nd",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "Licensed under the Apache 2.0 license.": "apache-2",
    }
    got = license_scan.scan_licenses(rows_of(spark, list(cases))).orderBy("doc_id").collect()
    assert [r.labels for r in got] == list(cases.values())


def test_own_scores_of_a_unigram_model_are_used():
    assert token_counts.log_probabilities([-2.5, -3.25, -1.0]) == [-2.5, -3.25, -1.0]
    ranked = token_counts.log_probabilities([0.0, -1.0, -2.0])
    assert ranked == sorted(ranked, reverse=True) and abs(sum(map(math.exp, ranked)) - 1) < 1e-9
    assert token_counts.log_probabilities([]) == []
