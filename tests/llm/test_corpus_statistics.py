"""Repeated word windows, whitened embeddings and word use of sources against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from prospect_spark.llm import anchored_repeats, source_divergence, whitening
from tests.llm.conftest import prose


def first_windows_kept(rows: list[tuple], window: int) -> Counter:
    """(id, words, removed words, kept text) of each row, one window at a time."""
    split = [(i if i is not None else 1 << 62, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    lowest: dict = {}
    for i, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            lowest[key] = min(lowest.get(key, i), i)
    out = Counter()
    for (original, _), (i, words) in zip(rows, split):
        gone, seen = [False] * len(words), set()
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            if lowest[key] < i or key in seen:
                gone[at:at + window] = [True] * window
            seen.add(key)
        out[original, len(words), sum(gone), " ".join(w for w, x in zip(words, gone) if not x)] += 1
    return out


@pytest.mark.parametrize("group_bytes", [1 << 25, 20_000, 1500])
def test_earlier_windows_equal_brute_force(spark, texts, group_bytes):
    shared, line = prose(50, 33), prose(51, 20)
    rows = [(i, t) for i, t, *_ in texts]
    rows += [(20, f"{shared}\t{prose(52, 9)} {shared}"), (21, f"x {shared[:-1]}"), (22, f"{line} {line} {line}"), (23, "a " * 70), (24, "a b " * 25)]
    rows += [(30 + i, f"{prose(60 + i, i)} {line}\n{prose(90 + i, 3)}") for i in range(40)] + [(31, line), (31, f"{line} z")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    got = anchored_repeats.without_earlier_repeats(docs, group_bytes=group_bytes).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, bytes(r.kept).decode()) for r in got) == first_windows_kept(rows, 20)


def test_no_documents_no_repeats(no_docs):
    assert anchored_repeats.without_earlier_repeats(no_docs).collect() == []


def test_a_word_longer_than_a_block_stays_whole():
    hashes, counts = anchored_repeats.word_hashes([b"x" * 700_000 + b" y", b"", b"y " * 300_000, b"y"])
    assert counts.tolist() == [2, 0, 300_000, 1] and len(set(hashes.tolist())) == 2 and hashes[-1] == hashes[1]


def test_common_bits_give_exact_products():
    rng = np.random.default_rng(3)
    for matrix in (rng.integers(-70, 70, (1000, 5)), rng.integers(-1 << 43, 1 << 43, (77, 3)), np.full((3, 2), -9)):
        wide = matrix.astype(object)
        assert (whitening.cross_products(matrix) == wide.T @ wide).all()


def test_whitened_embeddings_have_unit_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    odd = [None, [], [float("nan")] * 6, [None] * 6, [1.0, 2.0], [float("inf")] + [0.0] * 5, [1e30] * 6]
    rows = [(i, v, "x") for i, v in enumerate(vectors + vectors[:150] + odd)] + [(None, vectors[0], "x"), (0, vectors[0], "x")]
    frame = spark.createDataFrame(rows, "id int, v array<float>, component string").repartition(3)
    fitted = whitening.Whitening.fit(frame, "v", components=4)
    x = np.floor(np.array(vectors, float) * 64).astype(int)
    distinct = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    got = fitted.transform(frame, "id", "v").collect()
    assert len(got) == 4 * 552 and fitted.n == len(distinct)
    assert got[0].identity_error < 1e-9
    assert np.allclose(fitted.explained, values[::-1][:4] / values.sum())
    for r in got:
        row = x[(r.id or 0) % 400]
        assert r.deviation == int(((len(distinct) * row - distinct.sum(axis=0)) ** 2).sum())
        projected = (row - distinct.mean(axis=0)) @ directions[:, -r.component] / values[-r.component] ** 0.5
        assert abs(abs(r.whitened) - abs(projected)) < 1e-8


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id int, v array<double>")
    got = whitening.Whitening.fit(same, "v").transform(same, "id", "v").collect()
    assert len(got) == 4 and {(r.n, r.deviation, r.whitened, r.identity_error) for r in got} == {(1, 0, None, None)}
    none = same.where("id > 5")
    assert whitening.Whitening.fit(none, "v").transform(none, "id", "v").collect() == []


def plain_divergence(rows: list[tuple], least: int, top: int) -> set[tuple]:
    terms = defaultdict(Counter)
    documents = defaultdict(Counter)
    for text, lang, source in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        terms[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {s: c for (l, s), c in terms.items() if l == lang}

        def shares(counts: Counter) -> dict:
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            words = [(q[t] - p[s][t], t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(words)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)}
    return out


def test_source_differences_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    words = [w for n in range(120) for w in (f"{prose(n, 1)}{'ab'[n % 2]}",)] + ["Ünïq", "don't", "up-to-up", "x2y", "日本", "7", "--", "a b", "𝒳y"]
    texts = [" ".join(rng.choice(words, rng.integers(1, 12)).tolist()).replace(" ", ", " if i % 3 else "\n") for i in range(400)]
    rows = [(t.upper() if i % 7 == 0 else t, [None, "en", "", "de"][i % 4], [None, "web", "Zine", "", "é"][i % 5]) for i, t in enumerate(texts)]
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("...", "fr", "b"), rows[1], rows[1]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS term", "2 AS n").repartition(3)
    got = source_divergence.source_divergence(docs, min_documents=9, top=5).collect()
    assert {tuple(r) for r in got} == plain_divergence(rows, 9, 5) and len(got) == len({tuple(r) for r in got})


def test_no_documents_no_differences(no_docs):
    assert source_divergence.source_divergence(no_docs.selectExpr("*", "lang AS source")).collect() == []
