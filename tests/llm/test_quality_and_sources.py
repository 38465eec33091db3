"""Quality scores by held-out accuracy, differences between sources against plain Python; all texts are made up."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from basketlens.llm import quality, source_divergence

WORDS = "the of and sun river stone bread walk slowly under green over house märz éclair window garden".split()


def texts(rng, n):
    """Sentences, and junk of three kinds: stutter, shouting and tables."""
    rows = []
    for i in range(n):
        words = list(rng.choice(WORDS, 60))
        kind = i % 5
        text = [" ".join(words), " ".join(words), " ".join(w for w in words[:8] for _ in range(8)), " ".join(w.upper() + "!!" for w in words), " | ".join(words)][kind]
        rows.append((i, text, int(kind < 2), 0.5))
    return rows


def test_quality_is_learned_and_holds_on_other_texts(spark):
    rows = texts(np.random.default_rng(5), 400)
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, score double")
    labels = docs.where("doc_id < 300").select("doc_id", "quality").unionByName(spark.createDataFrame([(None, 1), (301, None), (9999, 1)], "doc_id long, quality int"))
    weights = quality.train(docs, labels)
    odd = spark.createDataFrame([(1000, None, None, None), (1001, "", None, None), (1002, "x" * 3_000_000, None, None)], docs.schema)
    scored = {r.doc_id: r for r in quality.quality_scores(docs.unionByName(odd).repartition(3), weights).collect()}
    assert len(scored) == 403 and all(0 <= r.score <= 1 for r in scored.values())
    held = [scored[i] for i in range(300, 400)]
    assert np.mean([(r.score >= 0.3) == r.quality for r in held]) >= 0.97
    assert scored[1000].score == scored[1001].score


def test_quality_score_does_not_depend_on_neighbours():
    import pyarrow as pa

    weights = np.random.default_rng(6).normal(size=1 << 19).astype(np.float32)
    column = ["", "a", None, "a b b", "été", "", "x" * 50, ""]
    together = quality._scores(pa.array(column), weights)
    assert np.allclose(together, [quality._scores(pa.array([text], pa.string()), weights)[0] for text in column])


def test_quality_without_labels_or_with_one(spark):
    docs = spark.createDataFrame([(1, "a b", 1), (2, "c", 1)], "doc_id long, text string, quality int")
    score = lambda labels: quality.quality_scores(docs, quality.train(docs, labels)).first().score
    assert score(docs.limit(0)) == 0.5
    assert score(docs) > 0.9 and score(docs.withColumn("quality", docs.quality * 0)) < 0.1
    assert quality.quality_scores(docs.limit(0), quality.train(docs, docs)).count() == 0


@pytest.mark.parametrize("postings", [50, 300_000])
def test_source_divergence_matches_brute_force(spark, monkeypatch, postings):
    monkeypatch.setattr(source_divergence, "POSTINGS", postings)
    rng = np.random.default_rng(7)
    rows = [(" ".join(rng.choice(WORDS, rng.integers(0, 40))).title() + "1x", str(rng.choice(["en", "de"])), str(rng.choice(["a", "b", "ç"])), 1) for _ in range(300)]
    rows += [(None, "en", "empty", 1), ("sun sun", None, None, 1), ("the " * 300_000, "de", "b", 1), ("only few", "fr", "x", 1), ("few", "fr", "y", 1)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string, value long")
    got = sorted(map(tuple, source_divergence.source_divergence(docs.repartition(4), least_docs=5, top=4).collect()))

    counts, found = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, _ in rows:
        terms = re.findall(r"[a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
    wanted = []
    for lang, docs_with in found.items():
        kept = [term for term, n in docs_with.items() if n >= 5]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        own = {source: share(c) for (of, source), c in counts.items() if of == lang}
        whole = share(sum((c for (of, _), c in counts.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:4])):
                wanted += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    assert got == sorted(wanted)


def test_source_divergence_without_documents(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_terms_are_counted_in_one_order(monkeypatch):
    monkeypatch.setattr(source_divergence, "_PIECE", 8)
    counts, with_term = Counter(), Counter()
    for text in ("Sun and the SUN and stone", "", "the river 2 the sun", "märz"):
        source_divergence._count_terms(text.encode(), counts, with_term)
    assert list(counts) == list(with_term)
    assert counts == {b"sun": 3, b"and": 2, b"the": 3, b"stone": 1, b"river": 1, "märz".encode(): 1}
    assert with_term == {b"sun": 2, b"and": 1, b"the": 2, b"stone": 1, b"river": 1, "märz".encode(): 1}
