"""Conversation tries, source divergence and quality rules on small made-up rows, against plain recomputation."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from sluice.llm import conversation_trie, quality_rules, source_divergence

TURNS = "conv_id long, turn long, role string, text string, depth long, a string"


def made_up_conversations():
    """Invented chats: shared openings, copies, ties, NULLs, empty texts, and two long ones that part late."""
    rng = random.Random(5)
    rows = []
    for conv in range(60):
        said = [("user", rng.choice("abc")), ("bot", rng.choice(["", "x", None])), (None, "é🙂"), ("user", "bye")]
        rows += [(conv, turn if turn else None, *said[turn]) for turn in range(rng.randint(1, 4))]
    for conv in (70, 71):
        rows += [(conv, turn, "user", "tail" if turn == 149 + conv - 70 else f"t{turn}") for turn in range(151)]
    rows += [(80, 3, "user", "later"), (80, 3, "bot", "later"), (80, 3, "bot", "later"), (None, 1, "user", "nobody")]
    rng.shuffle(rows)
    return [(*r, 1, "clash") for r in rows]


def plain_trie(rows):
    convs = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    nodes, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(convs):
        said = tuple(t[2:] for t in sorted(convs[conv]))
        for depth in range(len(said) + 1):
            nodes[said[:depth]].append(conv)
        ends[said].append(conv)
    children = Counter(n[:-1] for n in nodes if n)
    leaves, saved = Counter(), Counter()
    for node, members in nodes.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members) - 1) * len(node[-1][1]) if node else 0
    return {
        (m[0], len(n), nodes[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest())
        for n, m in nodes.items()
    }


def test_conversation_trie_matches_a_plain_one(spark):
    rows = made_up_conversations()
    got = conversation_trie.conversation_trie(spark.createDataFrame(rows, TURNS).repartition(6)).collect()
    assert {tuple(r) for r in got} == plain_trie(rows) and len(got) == len(plain_trie(rows))


def test_conversations_without_turns_belong_to_the_root(spark):
    turns = conversation_trie.numbered_turns(spark.createDataFrame([(4, 0, "user", "hi", 0, "")], TURNS))
    members = spark.createDataFrame([(4,), (2,), (2,), (9,)], "conv long")
    root, node = sorted(conversation_trie.prefix_trie(turns, members).collect(), key=lambda r: r.depth)
    assert (root.conv_id, root.n_convs, root.ends_sha256) == (2, 3, hashlib.sha256(b"2,9").hexdigest())
    assert (node.conv_id, node.parent_conv_id, node.n_leaves) == (4, 2, 1)
    assert conversation_trie.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


DOCS = "doc_id long, lang string, source string, text string, term string, p long"


def made_up_documents(n=240):
    rng = random.Random(2)
    words = ["the", "The", "Öl", "öl", "über", "rare", "don't", "x2y", "a-b", "字", "stone wall", "river"]
    rows = []
    for i in range(n):
        lang, source = rng.choice(["en", "en", None, "de"]), rng.choice(["big", "big", None, "s1", "s2", "odd'`"])
        text = rng.choice([None, "", " 12 ", " ".join(rng.choices(words, weights=range(1, 13), k=rng.randint(1, 9)))])
        rows.append((i, lang, source, text, "clash", 1))
    return rows + [(n, "en", "long", "river stone " * 30_000, "", 0), (n + 1, "xx", "alone", "never kept", "", 0), (n + 2, "xx", "other", None, "", 0)]


def plain_divergence(rows, min_docs, top):
    fold = {i: i + 32 for i in range(65, 91)}
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, *_ in rows:
        found = Counter(re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(fold)))
        docs[lang or ""].update(found.keys())
        counts[lang or "", source or ""].update(found)
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {s: shares(c) for (g, s), c in counts.items() if g == lang}
        whole = shares(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        for s, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if counts[lang, s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("cells", [4_000_000, 12])
def test_source_divergence_is_exact(spark, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "MATRIX_CELLS", cells)
    monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", 20)
    rows = made_up_documents()
    got = source_divergence.source_divergence(spark.createDataFrame(rows, DOCS).repartition(5), min_docs=10, top_terms=3).collect()
    assert {tuple(r) for r in got} == plain_divergence(rows, 10, 3) and len(got) == len({tuple(r) for r in got})
    assert source_divergence.source_divergence(spark.createDataFrame([], DOCS)).count() == 0


def graded(n, seed):
    """Invented texts, good ones in plain sentences and bad ones shouted, repeated or full of symbols."""
    rng = random.Random(seed)
    words = "the of and river stone light morning window paper garden".split()
    for i in range(n):
        text = " ".join(rng.choices(words, k=rng.randint(5, 60))) + "."
        bad = i % 3 == 0
        yield i, rng.choice([text.upper(), text.replace(" ", "$$ "), (words[i % 10] + " ") * 40]) if bad else text, int(not bad)


def test_quality_rules_tell_held_out_texts_apart(spark):
    rows = list(graded(600, 1))
    docs = spark.createDataFrame([(i, t, "kept") for i, t, _ in rows], "doc_id long, text string, quality string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality_rules.train(docs, labels)
    assert 0 < len(model.weights) < 150
    new = list(graded(300, 2))
    odd = [(900, None), (901, ""), (902, "river stone " * 50_000)]
    scored = quality_rules.quality_scores(
        spark.createDataFrame([(i, t, 0) for i, t, _ in new] + [(i, t, 0) for i, t in odd], "doc_id long, text string, stats int"), model
    )
    assert scored.columns == ["doc_id", "text", "stats", "quality"]
    got = {r.doc_id: r.quality for r in scored.collect()}
    assert sum((got[i] >= 0.5) == y for i, _, y in new) >= 295
    assert got[900] == got[901] and all(0 <= q <= 1 for q in got.values())


def test_a_rule_keeps_the_tightest_bounds(spark):
    rule = quality_rules.Rule(()).within("upper", above=0.1).within("upper", upto=0.5).within("upper", above=0.3).within("words", upto=9.0)
    assert rule.bounds == (("upper", 0.3, 0.5), ("words", float("-inf"), 9.0))
    rows = spark.createDataFrame([((u, w),) for u, w in [(0.3, 1.0), (0.4, 9.0), (0.5, 9.5), (0.5, 2.0)]], "stats struct<upper:double,words:double>")
    assert [r[0] for r in rows.select(rule.column()).collect()] == [False, True, False, True]


def test_quality_without_two_labels(spark):
    docs = spark.createDataFrame([(1, "a stone"), (2, "b")], "doc_id long, text string")
    labels = lambda rows: spark.createDataFrame(rows, "doc_id long, quality int")
    score = lambda rows: [r.quality for r in quality_rules.quality_scores(docs, quality_rules.train(docs, labels(rows))).collect()]
    assert score([]) == [0.5, 0.5] and min(score([(1, 1)])) > 0.99 and max(score([(1, 0), (2, None)])) < 0.01
