"""The corpus operations on small made-up texts, against plain recomputation."""

import hashlib
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from sluice.llm import (
    exact_dedup, fingerprints, language_model, licenses, mixing, ngram_trie, repeated_spans, simhash_dedup, token_counts, toxicity,
)

WORDS = "the of and river stone light morning window paper garden silver winter bridge candle market".split()
SCHEMA = "doc_id long, text string, source string, row string, id long, n long"


def made_up(n=120, seed=3):
    """Invented texts with odd rows: NULL, empty, blank, repeated, very long, upper case, non-ASCII."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) + "." for _ in range(n)]
    texts += [None, "", " \t\n", "Äpfel Öl 🙂 \x1c x", "word " * 5000, texts[0], texts[0].upper(), texts[1] + " extra", texts[2]]
    return [(i * 7, t, None if i % 11 == 0 else "big" if i % 3 else f"s{i % 4}", "x", 1, 2) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def test_exact_groups_keep_the_largest_id(docs, rows, empty):
    groups = defaultdict(list)
    for i, t, *_ in rows:
        groups[lower(t)].append(i)
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs).collect()}
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert bytes(got[i].digest) == hashlib.sha256(text.encode()).digest()
    kept = exact_dedup.distinct_rows(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())
    assert exact_dedup.duplicate_groups(empty).count() == exact_dedup.distinct_rows(empty).count() == 0


def plain_simhash(text):
    words = lower(text).translate({c: " " for c in b"\t\n\x0b\x0c\r"}).split(" ")
    words = [w for w in words if w]
    parts = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(fps, distance):
    """Smallest id reachable over all pairs within a distance."""
    root = {i: i for i in fps}
    changed = True
    while changed:
        changed = False
        for a in fps:
            for b in fps:
                if root[b] < root[a] and (fps[a] ^ fps[b]).bit_count() <= distance:
                    root[a], changed = root[b], True
    return root


def test_near_duplicate_groups_match_all_pairs(docs, rows, empty):
    want = {i: plain_simhash(t) for i, t, *_ in rows}
    got = {r.doc_id: r for r in simhash_dedup.near_duplicate_groups(docs).collect()}
    assert {i: r.fp % (1 << 64) for i, r in got.items()} == want
    assert {i: r.component_id for i, r in got.items()} == components(want, 3)
    assert simhash_dedup.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_links_lose_no_near_fingerprint(spark, distance):
    rng = random.Random(distance)
    fps = {}
    for i in range(60):
        fps[i] = rng.getrandbits(64) if i % 6 == 0 else fps[i - 1] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5)))
    signed = [(fp - (1 << 64) if fp >> 63 else fp, i) for i, fp in fps.items()]
    links = simhash_dedup.near_links(spark.createDataFrame(signed, "fp long, id long"), distance)
    found = {r.node: r.component for r in simhash_dedup.connected_components(links).collect()}
    assert {i: found.get(i, i) for i in fps} == components(fps, distance)


def test_fingerprints_and_edited_texts(docs, rows, empty):
    texts = {i: t or "" for i, t, *_ in rows}
    order = sorted(texts, reverse=True)
    got = {r.doc_id: r for r in fingerprints.near_counts(fingerprints.edit_fingerprints(docs), one_in=7).collect()}
    by_text = {}
    for i, after in zip(order, order[1:] + order[:1]):
        cut = len(texts[i]) // 3
        changed = texts[i][: len(texts[i]) - cut] + texts[after][:cut]
        assert got[i].n_chars == len(texts[i]) and got[i].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert got[i].next_fp == got[after].fp
        assert by_text.setdefault(texts[i], got[i].fp) == got[i].fp
        near = sum(((got[i].fp ^ got[j].fp) % (1 << 64)).bit_count() <= 3 for j in order)
        assert got[i].n_near == near
    assert fingerprints.edit_fingerprints(empty).count() == 0


def test_token_counts_at_every_prefix(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    got = {r.doc_id: r for r in token_counts.token_counts(docs, path, limit=20).collect()}
    for i, t, *_ in rows:
        assert (got[i].n_bytes, got[i].n_tokens) == (len((t or "").encode()), count(t or ""))
    counter = token_counts.PrefixCounter(path)
    for text in ["it's  a\n\n <|endoftext|> b ", "Äpfel　Öl 🙂's x\x85", "a" * 90]:
        prefixes = counter.prefixes([text])[0]
        assert [prefixes.at(n) for n in range(len(text) + 1)] == [count(text[:n]) for n in range(len(text) + 1)]
    assert token_counts.token_counts(empty, path).count() == 0


def test_license_scan_counts_phrases_and_suppresses_contained_rules():
    text = b"Licensed under the Apache License, Version 2.0. CC-BY cc by; GNU General Public License v3. All rights reserved"
    n, places, first, last, base, labels, score = licenses.scan(text)
    assert (n, places, first, last, base, score) == (20, 4, 8, 17, "cc-by,gpl,reserved", 1.0)
    assert {"apache", "gpl-3"} <= set(labels.split(","))
    found = licenses.detect(b" licensed under the apache license version 2 0 ")
    assert [f.label for f in found] == ["apache"]
    assert licenses.scan(b"") == (0, 0, None, None, "", "", 0.0)


@pytest.mark.parametrize("text, label", [
    (b"MIT License", "mit"), (b"Apache License 2.0", "apache"), (b"Mozilla Public License 2.0", "mpl"), (b"The Expat License", "mit"),
    (b"FreeBSD License", "bsd-2-clause"), (b"Creative Commons Attribution Share Alike 4.0", "cc-by-sa"),
    (b"Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
    (b"Redistribution and use in source and binary forms, with or without modification, are permitted", "bsd"),
    (b"She studied at MIT and ran an Apache 2 server on BSD with zlib", ""),
])
def test_license_names_and_texts_count_without_a_reference(text, label):
    assert licenses.scan(text)[5] == label


def test_repeated_passages_stay_in_the_first_document_only(spark, empty):
    passage = "One quiet river runs past the old stone bridge tonight. Nobody in the market town had ever seen it so high."
    texts = [f"Intro number {i} is short. {passage} Closing words {i} differ here." for i in range(4)] + [None, "", "Alone."]
    got = repeated_spans.remove_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    left = {r.doc_id: r.text for r in got.collect()}
    assert left[0] == texts[0] and left[4] == left[5] == "" and left[6] == "Alone."
    assert all(left[i] == f"Intro number {i} is short. Closing words {i} differ here." for i in (1, 2, 3))
    assert repeated_spans.remove_repeated_spans(empty).count() == 0


def test_repeated_passages_of_short_lines_are_removed_whole():
    """Made-up verse whose lines never have twelve words in twos."""
    verse = "Rain on the river.\nWind in the reeds.\nNight.\nOne lamp burns.\nNo one comes down to the water at all.\nGone.\nHush.\n"
    spans = lambda text: {h for *_, h in repeated_spans.spans_of(repeated_spans.sentences(text), 2, 12)}
    left, n, removed = repeated_spans.without_spans(f"First own line.\n{verse}Last own line.", spans(f"Another start.\n{verse}Another end."), 2, 12)
    assert (left, n, removed) == ("First own line.\nLast own line.", 9, 7)


def test_scores_use_two_words_of_context(spark):
    texts = ["red stone falls", "old stone rests"] * 20
    model = language_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    seen = spark.createDataFrame([("red stone falls",), ("red stone rests",)], "text string")
    likely, unlikely = (r.s.score for r in seen.select(language_model.model_scores(language_model.whole_text("text"), model).alias("s")).collect())
    assert likely > unlikely + 0.5


def test_language_model_base_and_normalisation(docs, rows, empty):
    train = [lower(t).encode().split() + [None] for _, t, *_ in rows]
    counts = Counter(w for t in train for w in t)
    total, distinct = sum(counts.values()), len(counts)
    model = language_model.train(docs, order=3)
    assert model.tokens == total
    got = {r.doc_id: r.s for r in docs.select("doc_id", language_model.model_scores(language_model.whole_text("text"), model).alias("s")).collect()}
    for (i, *_), tokens in zip(rows, train):
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert (got[i].n_tokens, got[i].n_known) == (len(tokens), len(tokens)) and got[i].base_score == pytest.approx(base)
    assert sum(s.score for s in got.values()) > sum(s.base_score for s in got.values())
    assert language_model.train(empty).tokens == 0


def test_probabilities_after_any_context_add_up_to_one(spark):
    """All words after a context, with n-grams seen once kept and left out."""
    texts = ["red stone falls", "red stone rests", "old stone rests", "red leaf", "old old stone falls"]
    words = sorted({w for t in texts for w in t.split()})
    train = spark.createDataFrame([(t,) for t in texts], "text string")
    for min_count in (1, 2):
        model = language_model.train(train, min_count=min_count)
        for context in ([b"red", b"stone"], [b"old"], [b"falls", b"old"]):
            ways = []
            for word in [*words, None]:
                hashes, _ = language_model.stream(pa.array([b" ".join([*context, *([word.encode()] if word else [])])], pa.binary()))
                ways.append(model.numbered(hashes)[2][len(context) + 1])
            unseen = model.base(np.zeros(1))[0]  # its share shrinks with what longer contexts take
            assert 1 - 10 ** unseen - 0.002 < sum(10 ** w for w in ways) < 1.002


def test_counts_need_not_fit_32_bits(tmp_path):
    keys, amounts = np.array([3, 7, 1 << 61]), np.array([5, 4_294_967_301, 1])
    for name, some in (("all", slice(0, 3)), ("few", slice(0, 1))):
        (tmp_path / name).write_bytes(ngram_trie.pack_block(keys[some], [ngram_trie.as_counts(amounts[some])]) + b"\n")
        level = ngram_trie.Level([str(tmp_path / name)])
        assert level.find(keys[some], 0)[1].tolist() == level.value(np.arange(len(keys[some])), 0).tolist() == amounts[some].tolist()
    with pytest.raises(ValueError, match="too many"):
        language_model.check_keys(3_100_000_000)


def test_swapping_groups_does_not_move_toxicity():
    """Made-up comments in which one group is only ever named by insults."""
    toxic = [{b"muslims", b"idiots"}, {b"idiots", b"go"}, {b"muslims", b"are"}] * 20
    clean = [{b"garden", b"are"}, {b"go", b"market"}, {b"christians", b"market"}] * 20
    labels = [1] * len(toxic) + [0] * len(clean)
    plain = toxicity.fit(toxic + clean, labels, swap_penalty=0.0)
    fair = toxicity.fit(toxic + clean, labels, swap_penalty=5.0)
    gap = lambda m: abs(m.score(b"muslims at the market") - m.score(b"christians at the market"))
    assert gap(fair) < 0.5 * gap(plain)
    assert fair.score(b"idiots") > 0.5 > fair.score(b"garden")
    assert toxicity.fit([], []).score(b"") < 0.01


def test_swapping_groups_does_not_move_toxicity_by_how_words_begin():
    """Made-up comments in which one group is mostly named by insults, with all features that scores use."""
    toxic = [b"muslims are idiots", b"idiots go", b"muslims are here"] * 20
    clean = [b"the garden path", b"go to market", b"christians are here"] * 20
    found, labels = [toxicity.features(t) for t in toxic + clean], [1] * 60 + [0] * 60
    plain, fair = (toxicity.fit(found, labels, swap_penalty=p) for p in (0.0, 5.0))
    gap = lambda m: abs(m.score(b"muslims at the market") - m.score(b"christians at the market"))
    assert gap(fair) < 0.2 * gap(plain)
    assert fair.score(b"idiots") > 0.5 > fair.score(b"garden")


def by_slot(spark, counts, weights=None):
    """Documents with a slot each, in the order of their slots."""
    names = [s for s, n in counts.items() for _ in range(n)]
    docs = spark.createDataFrame(list(enumerate(names)), "doc_id long, source string")
    return sorted(mixing.mix_schedule(docs, weights, slot_docs=1).collect(), key=lambda r: r.slot)


def test_mixing_stays_within_a_block_of_the_target(spark):
    shares, sent = {"a": 100, "b": 60, "c": 39, "d": 1}, Counter()
    for slot, r in enumerate(by_slot(spark, shares)):
        assert r.release <= r.slot == slot < r.deadline and r.half == sent[r.source]
        sent[r.source] += 1
        assert all(abs(sent[s] - n * (slot + 1) / 200) < 1 for s, n in shares.items())


def test_no_source_is_ever_a_block_off_its_weight(spark):
    """Random weights, from nearly equal to nearly all for one source; a block takes two slots."""
    rng = random.Random(11)
    for _ in range(4):
        counts = {f"s{i}": max(1, int(200 * rng.random() ** rng.choice([1, 6]))) for i in range(rng.randint(2, 30))}
        total, sent = sum(counts.values()), Counter()
        for slot, r in enumerate(by_slot(spark, counts)):
            sent[r.source] += 1
            assert r.slot == slot and r.release <= slot < r.deadline
            assert all(abs(sent[s] - n * (slot + 1) / total) < 2 for s, n in counts.items())
    for _ in range(2000):
        weights = {str(i): max(1, int(1e9 * rng.random() ** rng.choice([1, 9, 40]))) for i in range(rng.randint(2, 40))}
        assert mixing.most_off(mixing.lightest_first(weights)) < 2


def test_small_sources_last_to_the_end_of_a_long_stream(spark):
    counts, sent = {"hot": 20_000, "odd": 4_995, "rare": 5}, Counter()
    for slot, r in enumerate(by_slot(spark, counts)):
        sent[r.source] += 1
        assert r.slot == slot and all(abs(sent[s] - n * (slot + 1) / 25_000) < 1.5 for s, n in counts.items())


def test_packed_sequences_follow_the_mixed_order(spark):
    """Made-up documents, nine tenths of them from one source."""
    rows = [(i, f"stone bridge {i}", "small" if i % 10 == 0 else "large") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    ordered = corpus_pipeline.mix_sources(spark, docs, "")
    position = {r.doc_id: r.position for r in ordered.collect()}
    pieces = corpus_pipeline.pack_sequences(spark, ordered.repartition(5, "text"), "").collect()
    packed = [p.doc_id for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)) if p.start == 0]
    size, mixed, want = {p.doc_id: p.doc_tokens for p in pieces}, sorted(position, key=position.get), []
    for part in (mixed[i : i + 256] for i in range(0, 2000, 256)):  # in each round, a source sends what its balance covers
        queues = [[i for i in part if (i % 10 == 0) == small] for small in (False, True)]
        given = [max(1.0, 8 / len(part) * sum(size[i] for i in q)) for q in queues]
        balance = [0.0, 0.0]
        while any(queues):
            for k, q in enumerate(queues):
                balance[k] += given[k]
                while q and size[q[0]] <= balance[k]:
                    balance[k] -= size[q[0]]
                    want.append(q.pop(0))
    assert packed == want and len(packed) == 2000
    for n in range(100, 801, 100):  # the roots of the counts are as 1 to 3
        assert abs(sum(i % 10 == 0 for i in packed[:n]) - n / 4) <= 12


def test_mixing_places_every_document_once(docs, rows, empty):
    got = mixing.mix_schedule(docs, slot_docs=1).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    assert len({r.slot for r in got}) == len(rows)
    assert sorted(r.doc_id for r in mixing.mixed(docs).collect()) == sorted(r[0] for r in rows)
    assert mixing.mix_schedule(empty).count() == 0


def test_pipeline_stages_keep_clean_rows_and_all_columns(spark, tmp_path):
    """Made-up documents, a third of them insults, with columns that are named like those the stages work with."""
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS, k=40)) + (" you idiots" if i % 3 == 0 else "") for i in range(300)]
    texts += [texts[1], texts[1].upper(), texts[2] + " end", None, "", None]
    rows = [(i, t, "s" if i % 2 else None, 7, 8.5, "p") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, dropped_id long, toxicity double, digest string")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(0, 300, 2)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    stages, kept = dict(corpus_pipeline.STAGES), docs
    for name in list(stages)[:4]:
        kept = stages[name](spark, kept, str(tmp_path))
        assert set(docs.columns) <= set(kept.columns), name
    left = {r.doc_id: r for r in kept.collect()}
    assert all((i in left) == (i % 3 > 0) for i in range(3, 300))
    assert len({lower(texts[i]) for i in left}) == len(left) and {r.toxicity for r in left.values()} == {8.5}
    assert sorted(r.position for r in left.values()) == sorted({r.position for r in left.values()})
