"""Each method against a plain version of what it computes."""

from __future__ import annotations

import itertools
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm import decontamination, fingerprints, hmm, language, licenses, near_duplicates, packing, secrets, spelling, toxicity
from paddock.llm.components import connected_components
from tests.conftest import data_dir
from tests.llm.conftest import ENGLISH, GERMAN, table


def words(rng, n, kinds=3000):
    return ["w" + str(rng.randrange(kinds)).translate(str.maketrans("0123456789", "abcdefghij")) for _ in range(n)]


def groups(nodes, links):
    """Smallest member of each node's connected group."""
    parent = {node: node for node in nodes}

    def root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {node: root(node) for node in nodes}


def test_block_max_search_finds_the_nearest_examples():
    rng = np.random.default_rng(1)
    vectors = [{int(t): int(rng.integers(1, 5)) for t in rng.choice(60, rng.integers(0, 9), replace=False)} for _ in range(700)]
    index = toxicity.ExampleIndex.build(vectors, 60, block=16)
    dense = np.zeros((700, 60))
    for i, vector in enumerate(vectors):
        for term, n in vector.items():
            dense[i, term] = (1 + np.log(n)) * index.idf[term]
    unit = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-12)
    for i in range(0, 700, 7):
        found, similarity = index.nearest(vectors[i], 10)
        expected = np.sort(unit @ unit[i])[::-1][:10]
        assert np.allclose(similarity, expected[expected > 0]) and np.allclose((unit @ unit[i])[found], similarity)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        toxic = i % 4 == 0
        text = words(rng, 60) + (rng.sample(["meanword", "rudeword", "vileword"], 2) if toxic else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text), int(toxic)))
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.learn_toxicity(labelled.where("doc_id < 450"))
    held_out = labelled.where("doc_id >= 450")
    scored = held_out.select("toxic", toxicity.score_toxicity(held_out.text, model)["score"].alias("score")).collect()
    assert all((row.score >= 0.5) == bool(row.toxic) for row in scored)


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = {}
    for _ in range(12):  # groups of copies around the similarity bound, one of them large
        base = words(rng, 80)
        for _ in range(60 if not texts else 6):
            texts[len(texts)] = " ".join(w if rng.random() > 0.05 else rng.choice(words(rng, 1)) for w in base)
    sets = {i: {tuple(t.split()[k : k + 2]) for k in range(79)} for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(texts, 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    found = near_duplicates.find_near_duplicates(table(spark, [(i, t, None) for i, t in texts.items()]), size=2).collect()
    assert {row.doc_id: row.component_id for row in found} == groups(texts, links)
    assert all(row.n_shingles == len(sets[row.doc_id]) for row in found)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (160, 90)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    nodes = {node for link in links[:-2] for node in link} | {90}
    assert {row.node: row.component for row in found} == groups(nodes, [link for link in links if link[0] != link[1]])


def test_secrets_match_the_patterns_run_over_the_whole_text():
    # All credentials here are made up for the test.
    rng = random.Random(4)
    parts = ["password", "passwd", "Secret", "TOKEN", "api_key", "ApiKey", "=", ":", " ", '"', "'", "abc123", "AKIA", "QWERTY0123456789", "0a1b2c3d4e5f", "İ", "ſ", "K", "\n", "-"]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(14))
        expected = [(*m.span(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
        expected += [(*m.span(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(secrets.find_secrets(text)) == sorted(expected)


def test_tokens_with_a_checksum_are_kept_only_if_it_is_right():
    # A made-up token: thirty characters and their checksum.
    body, value, digits = "a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5", zlib.crc32(b"a1B2c3D4e5F6g7H8i9J0k1L2m3N4o5"), ""
    while value:
        value, digit = divmod(value, 62)
        digits = secrets.BASE62[digit] + digits
    good = f"ghp_{body}{digits.rjust(6, '0')}"
    assert secrets.find_secrets(f"x {good} y") == [(2, 42, "forge")]
    assert secrets.find_secrets(f"x {good[:-1]}{'0' if good[-1] != '0' else '1'} y") == []


def test_packing_places_every_token_once_with_little_padding(spark):
    rng = random.Random(5)
    texts = {i: " ".join(words(rng, int(rng.lognormvariate(5, 1)))) for i in range(400)} | {400: None, 401: "", 402: "<|endoftext|> \x85½\n\n  漢字", 403: "a model ends with <|endoftext|><|endoftext|>here"}
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.cut_documents(table(spark, [(i, t, None) for i, t in texts.items()]), f"{folder}/byte_bpe_50k.tiktoken")
    rows = packing.pack(pieces).collect()
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        mine = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in mine] == [0, *np.cumsum([r.length for r in mine])[:-1]] and mine[-1].start + mine[-1].length == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length]) and r.doc_tokens == len(ids) for r in mine)
    sequences = {}
    for row in sorted(rows, key=lambda r: r.offset):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 2048 and sum(sequences.values()) > 0.97 * 2048 * (len(sequences) - 1)


def repeats_among(lines):
    """(line, first line of its group) by a comparison of all pairs."""
    pairs = [list(itertools.zip_longest(line.split(), line.split()[1:], fillvalue="")) for line in lines]
    shingles = [{a if len(a) > 9 else f"{a} {b}".strip()[:9] for a, b in line} for line in pairs]
    links = [(a, b) for a, b in itertools.combinations(range(len(lines)), 2) if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])]
    return {(i, low) for i, low in groups(range(len(lines)), links).items() if i != low}


def test_fingerprints_within_the_radius_are_all_found():
    rng = random.Random(7)
    index = decontamination.BenchmarkIndex.build([(i, " ".join(words(rng, 30))) for i in range(200)])
    for i in range(200):
        bits = np.unpackbits(index.fingerprints[i].view(np.uint8))
        bits[rng.sample(range(128), decontamination.RADIUS)] ^= 1
        assert i in index.near(np.packbits(bits).view(np.uint16))


def test_passages_are_found_whole_or_slightly_changed():
    rng = random.Random(8)
    items = [(i, " ".join(words(rng, rng.randrange(15, 60)))) for i in range(100)]
    index = decontamination.BenchmarkIndex.build(items)
    for i, text in items:
        before, after = " ".join(words(rng, 200)), " ".join(words(rng, 50))
        assert [f["item_id"] for f in index.search(f"{before} {text.upper()}\n{after}", 0.8)] == [i]
        assert index.search(f"{before} {after}", 0.8) == []
        if len(text.split()) > 50:
            assert [f["item_id"] for f in index.search(f"{before} {text.rsplit(' ', 2)[0]} other end {after}", 0.8)] == [i]


def test_texts_shorter_than_an_item_are_compared_whole():
    item = words(random.Random(10), 59)
    index = decontamination.BenchmarkIndex.build([(1, " ".join(item))])
    for cut in (item[:57], item[1:], item[2:58]):
        found = index.search(" ".join(cut), 0.8)
        assert [(f["item_id"], f["first_word"], f["end_word"]) for f in found] == [(1, 0, len(cut))]
    assert index.search(" ".join(item[:30]), 0.8) == []


def test_prefix_hashes_compare_spans_like_the_text_itself():
    rng = random.Random(9)
    text, other = ("".join(rng.choice("abé漢😀") for _ in range(400)) for _ in range(2))
    other = other[:100] + text[50:250] + other[300:]
    a, b = fingerprints.PrefixHashes(text), fingerprints.PrefixHashes(other)
    for _ in range(500):
        i, j, n = rng.randrange(300), rng.randrange(300), rng.randrange(100)
        assert (a.span(i, i + n) == b.span(j, j + n)) == (text[i : i + n] == other[j : j + n])
        common = len(os.path.commonprefix([text[i:], other[j:]]))
        assert fingerprints.common_extension(a, i, b, j) == common
    assert fingerprints.common_extension(a, 50, b, 100) >= 200


def test_forward_recursion_sums_over_all_state_sequences():
    model = hmm.HiddenMarkovModel.initial(3, seed=1)
    texts = [np.array([5, 9, 5, 4100], np.uint16), np.array([7], np.uint16)]
    for text, found in zip(texts, model.log10_likelihoods(texts), strict=True):
        total = 0.0
        for states in itertools.product(range(3), repeat=len(text)):
            p = model.start[states[0]] * model.emissions[states[0], text[0]]
            for before, now, slot in zip(states, states[1:], text[1:]):
                p *= model.transitions[before, now] * model.emissions[now, slot]
            total += p
        assert found == pytest.approx(np.log10(total))


def test_training_rounds_raise_the_likelihood():
    rng = np.random.default_rng(2)
    texts = [rng.integers(100 * (i % 2), 100 * (i % 2) + 50, 40).astype(np.uint16) for i in range(60)]
    model, scores = hmm.HiddenMarkovModel.initial(4), []
    for _ in range(6):
        scores.append(model.log10_likelihoods(texts).sum())
        model = hmm.HiddenMarkovModel.from_counts(model.expected_counts(texts), 4, 1e-6)
    assert scores == sorted(scores)


def test_language_model_counts_and_unigram_score(spark):
    rows = [(i, " ".join(words(random.Random(i), 30, 50)), i != 3) for i in range(20)]
    encoded, totals = hmm.encode_corpus(spark.createDataFrame(rows, "doc_id bigint, text string, learned boolean"))
    counts = {}
    for _, text, learned in rows:
        for token in [*text.split(), None] if learned else []:
            counts[token] = counts.get(token, 0) + 1
    n = sum(counts.values())
    assert totals["tokens"] == n
    for row in encoded.collect():
        tokens = [*rows[row.doc_id][1].split(), None]
        assert row.base_score == pytest.approx(sum(np.log10((counts.get(t, 0) + 0.5) / (n + 0.5 * (len(counts) + 1))) for t in tokens))
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(t in counts for t in tokens))


def test_spelling_is_a_distribution_over_all_words(spark):
    seen = [word.encode() for word in ("tree", "three", "there", "über", "")]
    chances = spelling.learn_spelling(spark.createDataFrame([(word,) for word in seen], "word binary"))
    assert np.allclose((10.0 ** chances.astype(float)).reshape(-1, 256).sum(1), 1, atol=1e-5)  # at every step
    alone = [spelling.spelled([word], chances)[0] for word in seen]
    assert np.allclose(spelling.spelled(seen, chances), alone)
    likely, random_letters = spelling.spelled([b"threre", b"qzxkwv"], chances)
    assert likely > random_letters + 3


def test_random_letters_score_below_ordinary_text(spark, tmp_path):
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    rng = random.Random(3)  # made-up nonsense, in a document that is held out
    nonsense = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(200))
    held_out = next(i for i in range(10**6, 10**6 + 100) if zlib.crc32(str(i).encode()) % 5 == 1)
    documents.union(spark.createDataFrame([(held_out, nonsense)], "doc_id bigint, text string")).write.parquet(f"{tmp_path}/documents.parquet")
    rows = hmm.score_documents(spark, str(tmp_path)).where("held_out AND n_tokens > 20").collect()
    per_token = {row.doc_id: row.score / row.n_tokens for row in rows}
    assert per_token.pop(held_out) < min(per_token.values())


def test_documents_without_labels_have_no_language(spark):
    rows = [(1, "some ordinary words", None), (2, None, None)]
    model = language.learn_languages(table(spark, rows))
    found = table(spark, rows).select(language.label_languages(F.col("text"), model).alias("found")).collect()
    assert [(row.found.lang, row.found.score) for row in found] == [("und", 0.0)] * 2


def test_long_white_space_keeps_its_token_ids():
    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 500_000, "x" * 100_000):
        assert packing.token_ids(text, f"{folder}/byte_bpe_50k.tiktoken") == reference.encode(text, add_special_tokens=False).ids


def test_license_notices_by_dice_coefficient(spark):
    lines = ["Released under the MIT License", "released under an MIT license", "All rights reserved!", "This work is licensed under the GNU General Public License, version 3", "An ordinary line of text."]
    found = licenses.find_licenses(table(spark, [(1, "\n".join(lines), None), (1, "\n".join(lines), None)])).collect()
    assert {(row.line, row.license) for row in found} == {(0, "MIT"), (2, "all-rights-reserved"), (3, "GPL-3.0")}


def test_license_texts_are_found_across_lines_and_inside_lines(spark):
    mit = max((" ".join(text.split()) for license_id, text in licenses.TEXTS if license_id == "MIT"), key=len)
    gpl = next(" ".join(text.split()) for license_id, text in licenses.TEXTS if license_id == "GPL-2.0")
    texts = [
        "Copyright somebody\n\n" + textwrap.fill(mit, 80), mit, "# " + textwrap.fill(gpl, 70).replace("\n", "\n# "),
        "We built this small tool for our own use. Released under the MIT License. Have fun with it. All rights reserved.", mit[:60],
    ]
    found = licenses.find_licenses(table(spark, [(i, text, None) for i, text in enumerate(texts)])).collect()
    assert sorted((row.doc_id, row.line, row.license) for row in found) == [
        (0, 2, "MIT"), (1, 0, "MIT"), (2, 0, "GPL-2.0"), (3, 0, "MIT"), (3, 0, "all-rights-reserved"),
    ]


def test_labels_are_the_best_of_all_labellings():
    rng = np.random.default_rng(3)
    for _ in range(60):
        scores = rng.normal(0, 3, (6, 3))
        value = lambda labels: sum(scores[i, s] for i, s in enumerate(labels)) - 4.0 * sum(a != b for a, b in zip(labels, labels[1:]))
        best = max(value(labels) for labels in itertools.product(range(3), repeat=6))
        assert value(language.best_labels(scores, 4.0)) == pytest.approx(best)


def test_mixed_text_is_labelled_by_span(spark):
    labelled = table(spark, [(i, ENGLISH, "en") for i in range(5)] + [(i, GERMAN, "de") for i in range(5, 10)])
    model = language.learn_languages(labelled)
    mixed = table(spark, [(1, f"{ENGLISH} {GERMAN}", None)])
    spans = mixed.select(language.label_languages(mixed.text, model).alias("found")).first().found.spans
    n = len(ENGLISH.split())
    assert [span.lang for span in spans] == ["en", "de"] and abs(spans[0].end - n) <= 1
