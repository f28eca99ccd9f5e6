"""Repeats, near copies, leaks, surrogates, quality rules, scores and archives against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from prospect_spark.llm import decontamination, language_model, near_copies, quality_rules, repeated_passages, surrogates, warc
from prospect_spark.llm.text_arrays import plain_words
from tests.llm.conftest import prose


@pytest.mark.parametrize("together", [20_000, 1])
def test_repeated_passages_equal_brute_force(docs, texts, together):
    length = 60
    data = [(i, (t or "").encode()) for i, t, *_ in texts]
    seen = Counter(t[a:a + length] for _, t in data for a in range(len(t) - length + 1))
    expected = Counter()
    for i, t in data:
        gone = [False] * len(t)
        for a in range(len(t) - length + 1):
            if seen[t[a:a + length]] > 1:
                gone[a:a + length] = [True] * length
        spans = sum(x and not y for x, y in zip(gone, [False, *gone]))
        expected[i, len(t), sum(gone), spans, bytes(b for b, x in zip(t, gone) if not x)] += 1
    got = repeated_passages.without_repeats(docs, length=length, gram=16, together=together).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected


def test_near_copies_share_a_class(docs):
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs).collect()}
    assert got == {**{i: i for i in (None, *range(4, 13))}, 1: 1, 2: 1, 3: 1}


def test_a_moved_half_is_no_near_copy(spark):
    a, b = prose(20, 100), prose(21, 100)
    rows = spark.createDataFrame([(1, f"{a} {b}"), (2, f"{b} {a}"), (3, f"{a} {b} end")], "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in near_copies.near_copy_classes(rows).collect()} == {1: 1, 2: 2, 3: 1}


@pytest.mark.parametrize("block_texts", [512, 40])
def test_all_texts_of_a_large_group_are_compared(spark, block_texts):
    """Variants that are near the original but not each other, and different texts around one shared passage."""
    rng, words = random.Random(5), prose(30, 150).split()
    texts = [" ".join(words)] + [" ".join(prose(1000 * i + j, 1) if rng.random() < 0.12 else w for j, w in enumerate(words)) for i in range(1, 180)]
    texts += [f"{prose(40 + i // 2, 25)} {prose(31, 60)} {'x ' * (i % 2)}{prose(400 + i // 2, 25)}" for i in range(120)]
    hashes, bounds = plain_words(texts)
    sketches, parts = near_copies.order_sketches(hashes, bounds), [hashes[a:b].astype("<u2") for a, b in zip(bounds, bounds[1:])]
    pairs = [(i, j) for i, j in combinations(range(len(texts)), 2) if (sketches[i] == sketches[j]).any()]
    distances = near_copies.banded_distances([(parts[i], parts[j]) for i, j in pairs], 40)
    expected = list(range(len(texts)))
    for (i, j), distance in zip(pairs, distances):
        if distance <= int(0.2 * max(len(parts[i]), len(parts[j])) + 1e-9):
            low, high = sorted((expected[i], expected[j]))
            expected = [low if c == high else c for c in expected]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    got = {r.doc_id: r.class_id for r in near_copies.near_copy_classes(docs, block_texts=block_texts).collect()}
    assert got == dict(enumerate(expected))


def test_one_row_of_each_text_stays(spark, tmp_path):
    """Repeated rows go; different texts stay under one id, and the copy of another document leaves them alone."""
    other, own, nameless = prose(31, 80), prose(32, 80), prose(33, 80)
    rows = [(5, other, "a"), (7, other + " end", "b"), (7, own, "c"), (9, own, "d"), (9, own, "d"), (None, nameless, "e"),
            (None, nameless, "e"), (None, other, "f"), (3, None, "g"), (3, "", "h"), (4, "one two", "i"), (2, "One, two!", "j")]
    path = str(tmp_path / "docs")
    spark.createDataFrame(rows, "doc_id bigint, text string, _row string").repartition(4).write.parquet(path)
    docs = spark.read.parquet(path)
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["_row"] for r in kept.collect()) == ["a", "c", "e", "g", "h", "j"]


def test_leaks_are_found_and_removed(spark, docs):
    items = spark.createDataFrame([(1, prose(2, 60)), (2, prose(99, 30)), (3, "too short"), (4, None), (None, prose(7, 80))], "item_id int, text string")
    found = decontamination.contained_items(docs, items).collect()
    assert Counter((r.doc_id, r.item_id) for r in found) == Counter({(4, 1): 1, (5, 1): 1, (12, None): 2})
    clean = decontamination.without_items(docs, items)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 0, 1, 2, 3, 6, 7, 8, 9, 10, 11]


def test_surrogates_are_consistent_and_distinct(spark):
    # Made-up people and credentials.
    rows = [(1, "Write to ann.lee@corp.example or call +1 (017) 555-7713, Mrs Ann Lee.", "x"), (2, "ANN.LEE@CORP.EXAMPLE! 10.20.30.40", "x"),
            (3, "token = \"" + "0a1b" * 10 + "\" and 4263 4296 4343 9180 or 4263429643439180", "x"), (4, None, "x"), (5, "", "x"), (6, "plain 12 words", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, _replaced string")
    replaced, count = surrogates.replace_entities(docs, "key")
    got = {r.doc_id: (r.text, r[count]) for r in replaced.collect()}
    assert [got[i][1] for i in range(1, 7)] == [3, 2, 3, 0, 0, 0]
    assert got[4][0] is None and got[5][0] == "" and got[6][0] == "plain 12 words"
    mail = re.search(r"\S+@\S+", got[1][0])[0]
    assert mail != "ann.lee@corp.example" and got[2][0].startswith(mail.upper() + "! ")
    assert re.search(r"call \+\d \(\d{3}\) \d{3}-\d{4}, Mrs [A-Z][a-z]+ [A-Z][a-z]+\.$", got[1][0])
    spaced, plain = re.search(r"(\d{4} \d{4} \d{4} \d{4}) or (\d{16})$", got[3][0]).groups()
    assert spaced.replace(" ", "") == plain != "4263429643439180"


def test_people_stay_linked_within_a_document(spark):
    # Made-up people.
    rows = [(1, "Mrs Ann Lee called. Ann Lee wrote to Ms Lee again, and Lee left. Leeds and Ann stay."), (2, "Lee and Ann Lee have no title here."),
            (3, "Mr Bob Lee met Mrs Eva Lee; Bob Lee and Eva Lee talked."), (4, "Herr MÜLLER kam. Müller ging.")]
    replaced, count = surrogates.replace_entities(spark.createDataFrame(rows, "doc_id int, text string"), "key")
    got = {r.doc_id: (r.text, r[count]) for r in replaced.collect()}
    given, surname = re.match(r"Mrs (\S+) (\S+) called", got[1][0]).groups()
    assert got[1] == (f"Mrs {given} {surname} called. {given} {surname} wrote to Ms {surname} again, and {surname} left. Leeds and Ann stay.", 4)
    assert surname != "Lee" and got[2] == (rows[1][1], 0)
    bob, eva = re.match(rf"Mr (\S+) {surname} met Mrs (\S+) {surname}; \1 {surname} and \2 {surname} talked\.$", got[3][0]).groups()
    assert len({bob, eva, given}) == 3 and got[3][1] == 4
    capitals, plain = re.match(r"Herr ([A-Z]+) kam\. ([A-Z][a-z]+) ging\.$", got[4][0]).groups()
    assert capitals == plain.upper() != "MÜLLER"


def test_given_names_stay_distinct(spark):
    names = spark.range(3000).selectExpr("'given' as kind", "concat(if(id % 2 = 0, 'f ', 'm '), 'name', id) as entity")
    assert surrogates.assign_surrogates(names, "key").select("surrogate").distinct().count() == 3000


def test_a_key_may_hold_any_character(spark):
    docs = spark.createDataFrame([("write to a.b@corp.example",)], "text string")  # a made-up address
    first, second, again = (surrogates.replace_entities(docs, key)[0].first().text for key in ("it's \\ '", "its", "it's \\ '"))
    assert first == again != second and "corp" not in first


def test_clashing_surrogates_are_drawn_again(spark):
    numbers = spark.range(1000).selectExpr("'number' as kind", "lpad(cast(id as string), 4, '0') as entity")
    given = surrogates.assign_surrogates(numbers, "key").collect()
    assert len({r.surrogate for r in given}) == 1000 and not {r.surrogate for r in given} & {r.entity for r in given}


def test_quality_measures_and_certified_cutoffs(spark):
    good = [(i, prose(i, 60), "en") for i in range(2500)]
    poor = [(10_000 + i, " ".join(w + "#|" for w in prose(i, 60).split()), "en") for i in range(40)]
    odd = [(20_000, "a b c a b c d\nx\nx\n \n \n" + prose(1, 60), "fr"), (20_001, None, "en"), (20_002, "a b c " * 40, None)]
    docs = spark.createDataFrame(good + poor + odd, "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 10_000)) for i, *_ in good + poor[:20]], "doc_id bigint, quality int")
    judged, measures, kept = quality_rules.judge(docs, labels)
    got = {r.doc_id: (r[measures], r[kept]) for r in judged.collect()}
    assert all(got[i][1] == (i < 10_000) for i, *_ in good + poor)
    m = got[20_000][0]
    assert (m.n_words, m.n_dup_lines, m.n_repeat_words, got[20_000][1]) == (69, 1, 6, True)
    assert not got[20_001][1] and not got[20_002][1]
    assert quality_rules.kept_documents(docs, labels.limit(0)).count() == 2541


def test_binomial_tail(spark):
    rows = spark.createDataFrame([(0, 500), (3, 1000), (9, 1000), (10, 1000)], "k bigint, n bigint")
    exact = lambda k, n: sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) if k < n * 0.01 else 1
    for r in rows.withColumn("p", quality_rules.binomial_tail("k", "n", 0.01)).collect():
        assert r.p == pytest.approx(exact(r.k, r.n), rel=1e-9)


def test_scores_count_exactly_and_beat_single_words(spark, docs, texts):
    words = lambda t: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None]
    counts = Counter(w for _, t, *_ in texts for w in words(t))
    total = sum(counts.values()) + len(counts) + 1
    pairs = Counter(p for _, t, *_ in texts for p in zip(words(t), words(t)[1:]))
    triples = Counter(p for _, t, *_ in texts for p in zip(words(t), words(t)[1:], words(t)[2:]))
    ngrams = pairs | triples
    followers = {}
    for ngram, n in ngrams.items():
        followers.setdefault(ngram[:-1], []).append(n)

    def chance(ngram):
        """Of the last word after the others, with every n-gram counted, also those that occur once."""
        if len(ngram) == 1:
            return (counts[ngram[0]] + 1) / total
        after, shorter = followers.get(ngram[:-1]), chance(ngram[1:])
        return (max(ngrams[ngram] - 0.75, 0) + 0.75 * len(after) * shorter) / sum(after) if after else shorter

    got = {(r.doc_id, r.n_tokens): r for r in language_model.LanguageModel.train(docs).score(docs).collect()}
    for i, t, *_ in texts:
        r = got[i, len(words(t))]
        assert r.n_known == r.n_tokens
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in words(t)))
        assert r.score == pytest.approx(sum(math.log10(chance(tuple(words(t)[max(0, at - 2):at + 1]))) for at in range(len(words(t)))))
    fresh = spark.createDataFrame([(1, prose(1, 300)[200:900]), (2, "never seen")], "doc_id bigint, text string")
    seen, unseen = sorted(language_model.LanguageModel.train(docs).score(fresh).collect(), key=lambda r: r.doc_id)
    assert seen.score > seen.base_score and unseen.n_known == 1
    assert language_model.LanguageModel.train(docs.limit(0)).score(fresh).count() == 2


def test_every_row_gets_a_score(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "a  b"), (None, None), (None, ""), (None, " "), (2, "c")], "doc_id bigint, text string")
    got = language_model.LanguageModel.train(rows).score(rows).collect()
    assert Counter((r.doc_id, r.n_tokens) for r in got) == {(1, 3): 3, (None, 1): 3, (2, 2): 1}


def test_rare_ngrams_count_in_a_large_corpus(spark):
    rare = "seldom heard phrase"
    docs = spark.createDataFrame([(1, prose(50, 120_000)), (2, rare), (3, rare)], "doc_id bigint, text string")
    r = language_model.LanguageModel.train(docs).score(docs.where("doc_id = 2")).first()
    assert r.score > r.base_score + 5


def test_scores_do_not_depend_on_groups_or_store_the_ngrams(spark):
    rows = [(i, f"{prose(i % 30, 40)} {prose(100 + i, 30)} Common words end it") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before, learned = size(), F.col("doc_id") % 7 != 2
    model = language_model.LanguageModel.train(docs, learned=learned)
    scores = lambda model, docs, **options: {r.doc_id: tuple(r)[1:] for r in model.score(docs, **options).collect()}
    one = scores(model, docs)
    assert len(one) == 90 and size() == before
    apart = language_model.LanguageModel.train(docs.where(learned))
    for other in (scores(model, docs, group_bytes=4000), scores(apart, docs, group_bytes=9000)):
        assert all(other[i] == pytest.approx(one[i], rel=1e-12) for i in one)


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é " + "x" * 200
    rows = [(3, "http://a/%20b", page), (1, "http://b", page), (2, None, page), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
            (None, "u", page), (7, "line\nbreak", "\r\n\r\n\0" + prose(1, 40))]
    warc.write_archives(warc.plan_revisits(spark.createDataFrame(rows, "page_id bigint, url string, html string")), str(tmp_path / "w"))
    got = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert len(got) == len(rows)
    for i, url, html in rows:
        data, r = (html or "").encode(), got[i]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert r.url == (url and url.replace("\n", "%0A")) and r.refers_to == (1 if i in (2, 3) else None)
        assert (r.record_type, r.payload and bytes(r.payload)) == (("revisit", None) if i in (2, 3) else ("response", data or r.payload and data))


def test_empty_tables(spark, no_docs, tmp_path):
    items = spark.createDataFrame([(1, prose(2, 60))], "item_id int, text string")
    assert repeated_passages.without_repeats(no_docs).count() == 0
    assert near_copies.near_copy_classes(no_docs).count() == 0
    assert near_copies.without_near_copies(no_docs).count() == 0
    assert decontamination.contained_items(no_docs, items).count() == 0
    assert surrogates.replace_entities(no_docs, "key")[0].count() == 0
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    warc.write_archives(warc.plan_revisits(pages), str(tmp_path / "none"))
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
