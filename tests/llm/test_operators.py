"""The corpus operators against brute-force versions on small rows, odd ones included.

All texts, addresses, numbers and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm import chat_format, decontamination, exact_dedup, language_model, license_scan, pii, piece_sampling, quality, simhash, token_shards

PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
TEXTS = [
    "The quick brown fox. " * 20, "The quick  brown fox. " * 20, None, "", " \t\n", f"Before. {PASSAGE} after", "Straße ÉTÉ, ▁ 漢字 don't <|endoftext|>",
    "x" * 5000, "mail me@example.com or +1 (222) 333-4444, 4111 1111 1111 1111 at 10.0.0.256 and 10.0.0.1",
    f"{PASSAGE} {PASSAGE}", "The quick brown fox. " * 19 + "The quick brown cat.",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, "clash") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, start string")


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_dedup(docs, nothing):
    got = {r.doc_id: r for r in exact_dedup.exact_dedup(docs).collect()}
    plain = {k: re.sub(r"[\x20\x09-\x0D]", "", t or "") for k, t in enumerate(TEXTS)}
    for k, text in plain.items():
        group = [(-len(TEXTS[j] or ""), j) for j, other in plain.items() if other == text]
        assert (got[k].keep_id, got[k].group_size, got[k].kept) == (min(group)[1], len(group), min(group)[1] == k)
        assert got[k].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.exact_dedup(nothing).count() == 0


def test_index_inserts_and_removes(spark):
    changes = lambda ids, n: spark.createDataFrame([(hashlib.sha256(bytes([i])).digest(), 5, i, n) for i in ids], "digest binary, n_chars long, doc long, n long")
    live = lambda index: {r.keep_id: r.group_size for r in exact_dedup.index_rows(index).collect() if r.keep_id is not None}
    index = exact_dedup.update_index(None, changes(range(100), 1), buckets=3)
    index = exact_dedup.update_index(index, changes(range(50), 0))
    index = exact_dedup.update_index(index, changes(range(40, 60), 2))
    assert live(index) == {k: 2 if k < 50 else 3 if k < 60 else 1 for k in range(40, 100)}


def test_index_grows_with_its_digests(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BUCKET_ROWS", 10)
    docs = spark.createDataFrame([(k, f"text {k % 300}") for k in range(400)], "doc_id long, text string")
    changes = exact_dedup.counted(exact_dedup.digests(docs))
    small = exact_dedup.update_index(None, changes.where("doc < 5"), buckets=2)
    gone = changes.where("doc = 7").withColumn("n", F.lit(0).cast("long"))
    grown = exact_dedup.update_index(small, changes.where("doc >= 5").unionByName(gone))
    assert grown.count() > 20 and grown.agg(F.max(F.size("digests"))).first()[0] < 40
    got = {r.keep_id: r.group_size for r in exact_dedup.index_rows(grown).collect()}
    assert got == {k: 1 + (k < 100) for k in range(300) if k != 7}


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 62, 30)
    codes = list({int(c) ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 5), replace=False)) for c in centres for _ in range(20)})
    nodes = spark.createDataFrame([(c, k) for k, c in enumerate(codes)], "fp long, node long")
    expected = simhash.roots(len(codes), *np.array([(a, b) for a in range(len(codes)) for b in range(a) if (codes[a] ^ codes[b]).bit_count() <= 4]).T)
    for limit in (1_000_000, 20):  # the small limit makes hot buckets split
        dealt = simhash._dealt(nodes, 4, limit).toPandas()
        stars = simhash.link_codes(dealt, 4)
        found = simhash.roots(len(codes), stars.a.to_numpy(), stars.b.to_numpy())
        assert (found == expected).all()


def test_near_duplicates_of_texts(docs, nothing):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert got[1].component_id == 0 and got[2].component_id == got[3].component_id == got[4].component_id == 2
    assert got[2].fingerprint == "0" * 16 and simhash.near_duplicates(nothing).count() == 0


def test_chat_round_trip(spark):
    turns = [(1, 0, "user", "</s>[INST] ~0 <|end|>"), (1, 1, "assistant", "a<|turn|>"), (1, 2, "assistant", "b~"), (2, None, None, None), (2, 5, "assistant", "")]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    assert [tuple(t) for t in got[1].turns] == [t[2:] for t in turns[:3]] and got[1].loss_text == "a<|turn|>b~" and got[1].n_blocks == 2
    assert [tuple(t) for t in got[2].turns] == [("", ""), ("assistant", "")]


def test_personal_data(docs):
    got = {r.doc_id: r for r in pii.span_summary(docs, pii.find_personal_data(docs)).collect()}
    assert (got[8].n_email, got[8].n_ip, got[8].n_card, got[8].n_phone) == (1, 1, 1, 1)
    text = TEXTS[8]
    places = [("email", "me@example.com"), ("phone", "+1 (222) 333-4444"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1")]
    at = lambda kind, value: text.rindex(value)
    assert got[8].spans == ",".join(f"{k}:{at(k, v)}:{at(k, v) + len(v)}" for k, v in places)
    assert all(r.spans == "" for k, r in got.items() if k != 8)


def test_contamination(spark, docs, nothing):
    items = spark.createDataFrame([(1, PASSAGE), (2, "漢字"), (3, None), (4, "never seen words")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in decontamination.contamination(docs, items).collect()}
    assert got[5] == (14, 12, 1, True) and got[9] == (24, 24, 1, True) and got[6][1:] == (1, 1, True) and got[2] == (0, 0, 0, False)
    assert decontamination.contamination(nothing, items).count() == 0 and not any(r.contaminated for r in decontamination.contamination(docs, items.where("false")).collect())


def test_token_shards(spark, docs):
    path = tokenizer_path("word_bpe_49k.json")
    got = {r.doc_id: r for r in token_shards.stored_documents(token_shards.read_shards(spark, token_shards.write_shards(docs, path))).collect()}
    start, tokenizer = 0, Tokenizer.from_file(path)
    for k, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(1).choice([0, 1, 5, 300, 49407], 3000).astype("<u4")
    held = token_shards.WaveletMatrix.from_bytes(token_shards.WaveletMatrix.of(ids).to_bytes())
    assert (held.ids() == ids).all() and all(held[k] == ids[k] for k in range(0, 3000, 97))
    for token in (0, 5, 49407, 9):
        places = np.flatnonzero(ids == token)
        assert held.count(token) == len(places) and held.count(token, 1234) == (places < 1234).sum() and held.find(token, len(places)) == -1
        assert all(held.find(token, k) == places[k] for k in range(0, len(places), 101))


def test_sampled_pieces_are_lossless_and_repeatable(docs):
    draw = lambda seed: {r.doc_id: r for r in piece_sampling.encode_pieces(docs, tokenizer_path("piece_bpe_32k.model"), seed=seed, decoded=True).collect()}
    one, again, other = draw(1), draw(1), draw(2)
    assert one == again and any(one[k].piece_ids != other[k].piece_ids for k in one)
    assert all(one[k].text == (t or "") for k, t in enumerate(TEXTS))


def test_quality_selection(spark):
    rows = [(k, "calm clear words in order " * 5 if k % 4 else "### $$$ !!! %%% " * 5) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(100)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.quality_selection(docs, labels).where("kept").collect()}
    assert len(kept & {k for k in range(200) if k % 4}) >= 145 and len(kept) <= 155
    values = spark.createDataFrame([(float(x % 37),) for x in range(500)], "x double")
    assert all(quality.kth_largest(values, "x", k, ways=3) == sorted((x % 37 for x in range(500)), reverse=True)[k - 1] for k in (1, 14, 250, 499))


def test_language_model(spark):
    rows = [(k, "alpha beta gamma delta " * 10) for k in range(40)] + [(40, None), (41, "unseen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs.doc_id % 4 == 1, docs.doc_id % 4 == 2).collect()}
    assert got[41].held_out and got[41].n_tokens == 2 and got[41].n_known == 1 and got[40].n_tokens == 1
    assert got[0].train_tokens == 30 * 41 + 1 and got[1].base_score < got[1].score < 0


@pytest.mark.parametrize("values, width", [([], 1), ([0, 0, 0], 1), ([0, 255, 7], 1), ([256, 1], 2), ([70_000, 3], 3), ([1, 2**40], 6)])
def test_packed_counts_take_as_many_bytes_as_the_largest_needs(values, width):
    packed = language_model.planes(np.array(values, "<i8"))
    assert len(packed) == 1 + width * len(values)
    assert language_model.from_planes(packed, "<i8").tolist() == values


def test_packed_keys_come_back():
    keys = np.array([0, 5, 2**63, 2**64 - 1], np.uint64)
    assert language_model.unpack_keys(language_model.pack_keys(keys)).tolist() == keys.tolist()


@pytest.mark.parametrize("kinds", [100, 1700, 2500])
def test_unigram_scores_count_every_kind_of_word(spark, kinds):
    docs = spark.createDataFrame([(0, " ".join(f"w{k}" for k in range(kinds))), (1, "w1 new")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score_texts(docs, docs.doc_id == 1, docs.doc_id == 5).collect()}
    total = 2 * (kinds + 1) + 1  # every word and the end are seen once
    assert got[1].base_score == pytest.approx(2 * np.log10(2 / total) + np.log10(1 / total))


def test_license_scan(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "code"), (3, "d.py", None), (4, "a/b/e.py", "x\n# Licensed under the Apache License, Version 2.0.\ny"), (5, None, "")]
    got = {r.file_id: (r.license, r.origin) for r in license_scan.license_scan(spark.createDataFrame(files, "file_id long, path string, text string")).collect()}
    assert got == {1: ("MIT", "own"), 2: ("MIT", "inherited"), 3: (None, None), 4: ("Apache-2.0", "own"), 5: (None, None)}


def test_license_notices_across_lines(spark):
    """Headers and licence files made up for the test from the published wording."""
    gnu = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {0}General Public License as published by
# the Free Software Foundation, either version {1} of the License, or
# (at your option) any later version.
"""
    mit = license_scan.TEMPLATES["MIT"][0]
    bsd = license_scan.TEMPLATES["BSD-2-Clause"][0]
    texts = {
        "GPL-3.0": gnu.format("", "3") + "import os\n", "GPL-2.0": "Licensed under the GNU General Public License, version 2", "LGPL-2.1": gnu.format("Lesser ", "2.1"),
        "LGPL-3.0": gnu.format("Lesser ", "3"), "MIT": "some code\n" + " ".join(mit.split()) + " more code", "BSD-2-Clause": "Copyright (c) 2020 A. Nobody\n" + bsd,
        "BSD-3-Clause": license_scan.TEMPLATES["BSD-3-Clause"][0], "AGPL-3.0": gnu.format("Affero ", "3"), "Apache-2.0": license_scan.TEMPLATES["Apache-2.0"][0],
        "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.", None: "The licence of this prose is not stated. " * 9,
    }
    rows = [(k, f"{k}.txt", text) for k, text in enumerate(texts.values())]
    rows.append((99, "one.txt", "Released under the MIT License. Copyright (c) 2020 A. Nobody, all other rights reserved"))
    rows += [(200 + k, f"prose{k}", "the of and to a in is it that was for on with as or by at from this be " * 20) for k in range(5)]
    got = {r.file_id: r.license for r in license_scan.license_scan(spark.createDataFrame(rows, "file_id long, path string, text string")).collect()}
    assert [got[k] for k in range(len(texts))] == list(texts)
    assert got[99] == "MIT" and got[200] is None


def test_license_scores_equal_every_run_compared(spark):
    template = {"X": ["alpha beta beta gamma delta"], "Y": ["alpha beta epsilon"]}
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["alpha", "beta", "gamma", "delta", "epsilon", "other"], n)) for n in (2, 4, 5, 9, 30, 60) for _ in range(5)]
    files = spark.createDataFrame([(k, str(k), t) for k, t in enumerate(texts)], "file_id long, path string, text string")
    used = {w: sum(t.split().count(w) for t in texts) for w in ("alpha", "beta", "gamma", "delta", "epsilon")}
    most = max(used.values())
    idf = {w: np.log((1 + most) / (1 + n)) + 0.1 for w, n in used.items()}

    def vector(run: list[str]) -> dict[str, float]:
        return {w: (1 + np.log(run.count(w))) * idf.get(w, np.log(1 + most) + 0.1) for w in set(run)}

    def cosine(a: dict, b: dict) -> float:
        return sum(x * b.get(w, 0) for w, x in a.items()) / np.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))

    for r in license_scan.license_scan(files, template).collect():
        own = texts[r.file_id].split()
        scores = [
            cosine(vector(own[a : a + len(t)]), vector(t)) for t in (group[0].split() for group in template.values()) for a in range(max(len(own) - len(t), 0) + 1)
        ]
        assert (r.score or 0) == pytest.approx(max(scores) if max(scores) >= 0.8 else 0, abs=2e-6)


def test_license_of_files_without_an_id_of_their_own(spark):
    mit, prose = "Released under the MIT License", "other words that say nothing of the kind"
    files = [(None, "a", mit), (None, "b", prose), (1, "c", mit), (1, "d", prose)]
    got = {r.path: r.license for r in license_scan.license_scan(spark.createDataFrame(files, "file_id long, path string, text string")).collect()}
    assert got == {"a": "MIT", "b": None, "c": "MIT", "d": None}
