"""Languages, phrases and source wording of a corpus against held-out labels and brute force, with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from civicpulse.llm import language_id, member_filter, phrases, queries, source_divergence

LOWER = {i: i + 32 for i in range(65, 91)}
# The extra columns have names that the operators use for their own.
SCHEMA = "doc_id long, text string, lang string, source string, n long, term string, score string, x string, prefix string"


def documents(spark, rows):
    return spark.createDataFrame([(i, *row, None, *"abcd") for i, row in enumerate(rows)], SCHEMA)


def odd_rows(seed: int, n: int):
    """Made-up texts of few words, so that phrases repeat, with nulls, odd blanks and repeated rows."""
    pick = random.Random(seed)
    words = ["the", "a", "Of", "Éa", "zz\xa0", "nb", "漢字漢字", "sp1red", "x\x1fy", "long" * 9, "long" * 9 + "x", "longer", "longest"]
    words += ["".join(pick.choices("abcé", k=pick.randint(1, 9))) for _ in range(20)]
    rows = [("".join(pick.choice(words[:pick.choice([6, 33])]) + pick.choice([" ", " ", " ", "\t", " ", ", ", ".\n", "  "])
                     for _ in range(pick.randint(0, 70))),
             pick.choice(["en", "en", "fr", None]), pick.choice(["s1", "s2", "é", None])) for _ in range(n)]
    return [*rows, *rows[:5], (None, "en", "empty"), ("", "zz", "a"), ("", "zz", "b"), ("a b", "q", "x"), (" " * 50_000, "en", "s1")]


def best_phrases(rows, limit):
    counts, n_words = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n_words[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, held in counts.items():
        often = {p: a for p, a in held.items() if len(p) > 1 and a >= 10}
        longer = Counter()
        for p, a in often.items():
            for part in (p[:2], p[1:]) if len(p) == 3 else ():
                longer[part] = max(longer[part], a)
        scored = []
        for p, a in often.items():
            if not longer[p] or 100 * longer[p] < 50 * a:
                score, _, left, right = min((10**6 * a * a // (held[p[:k]] * held[p[k:]]), k, held[p[:k]], held[p[k:]])
                                            for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n_words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:limit], 1)]
    return sorted(out)


def test_top_phrases_equal_a_full_count(spark):
    rows = odd_rows(1, 400)
    docs = documents(spark, rows)
    # Small frontiers need several rounds until the last places are settled.
    for limit, frontier in ((2000, 4), (30, 1), (7, 2)):
        assert sorted(map(tuple, phrases.top_phrases(docs, limit, frontier=frontier).collect())) == best_phrases(rows, limit)
    assert phrases.top_phrases(docs.limit(0)).count() == 0


def test_phrase_scores_are_exact_past_64_bits(spark):
    a, left, right = 10**13 - 7, 10**13 - 1, 10**13 - 3
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(phrases.per_million("a", "a", "l", "r")).first()[0] == 10**6 * a * a // (left * right)


def wording(rows, top):
    documents_with, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        documents_with[lang or ""].update(set(terms))
        held[lang or "", source or ""].update(terms)
    out = []
    for lang, seen in documents_with.items():
        kept = [t for t, n in seen.items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        counts = {s: c for (of, s), c in held.items() if of == lang}
        whole, own = shares(sum(counts.values(), Counter())), {s: shares(c) for s, c in counts.items()}
        for s, p in own.items():
            ranked = sorted((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in own.items() if o != s)
            out += [(lang, s, "pair", o.decode(), -value, i) for i, (value, o) in enumerate(ranked, 1)]
            ranked = sorted((-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[s][t] and p[t] > whole[t])
            out += [(lang, s, "term", t.decode(), -value, i) for i, (value, t) in enumerate(ranked[:top], 1)]
    return sorted(out)


def test_source_wording_equals_brute_force(spark, monkeypatch):
    rows = odd_rows(2, 200)
    docs = documents(spark, rows)
    # Small blocks spread the terms of a language over many groups.
    for top, counts in ((200, 200_000), (5, 20)):
        monkeypatch.setattr(source_divergence, "BLOCK_COUNTS", counts)
        assert sorted(map(tuple, source_divergence.source_divergence(docs, top_terms=top).collect())) == wording(rows, top)
    assert source_divergence.source_divergence(docs.limit(0)).count() == 0


def test_member_filter_misses_no_key(spark):
    keys = np.random.default_rng(1).integers(-2**63, 2**63, 3000)
    for max_bits in (1 << 25, 1 << 12):
        held = member_filter.MemberFilter(spark.createDataFrame([(int(k),) for k in keys], "key long"), len(keys), max_bits)
        assert held.holds(keys.view(np.uint64)).all()
    assert held.bits == 1 << 12


def test_languages_of_held_out_documents(spark, data_root):
    found = queries.languages(spark, f"{data_root}/sf0.01").where("held_out")
    docs = queries.read(spark, f"{data_root}/sf0.01", "documents").where("lang is not null")
    right = found.join(docs.select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_languages_of_odd_rows(spark):
    texts = ["the cat and the dog", "le chat et le chien"] * 20
    rows = [(t, "en" if t[0] == "t" else "fr", None) for t in texts] + [(None, "en", None), ("", "fr", None), ("12 ²!", "en", None), ("THE DOG", None, None)]
    rows.append(("the dog and the cat " * 60_000, None, None))
    docs = documents(spark, rows)
    model = language_id.train(docs)
    found = language_id.identify(docs, model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["en", "fr"] * 20 + ["und"] * 3 + ["en"] * 2
    assert all(0 <= r.score <= 1 for r in found) and found[0].prefix == "d"
    untrained = language_id.train(docs.limit(0))
    assert language_id.identify(docs, untrained).where("lang_pred = 'und'").count() == len(rows)


def test_subword_counts_do_not_depend_on_blocks(monkeypatch):
    text = " ".join(["Größe", "a", "b1c", "x\U00020000y", "one"] * 30)
    whole = language_id.subword_counts(text)
    words = [w for w in re.split(r"[\W\d_]+", text.lower()) if w]
    # Runs of one letter, and of two to four letters or word edges.
    expected = sum(len(w) + sum(max(len(w) + 2 - k + 1, 0) for k in (2, 3, 4)) for w in words)
    assert whole.sum() == expected
    monkeypatch.setattr(language_id, "BLOCK_CHARS", 7)
    assert (language_id.subword_counts(text) == whole).all()
