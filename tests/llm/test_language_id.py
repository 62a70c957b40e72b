"""Language identification: code lengths against a plain recursion, and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pytest

from kicksnap.llm import language_id as L


def plain_bits(texts, text):
    """Code length of ``text`` by escapes over the contexts of ``texts``, one byte at a time."""
    seen = Counter()
    for t in texts:
        padded = bytes(L.ORDER) + t
        for i in range(L.ORDER, len(padded)):
            for k in range(L.ORDER + 1):
                seen[padded[i - k : i], padded[i]] += 1
    follow = {}
    for (context, byte), n in seen.items():
        follow.setdefault(context, {})[byte] = n
    total, padded = 0.0, bytes(L.ORDER) + text
    for i in range(L.ORDER, len(padded)):
        for k in range(L.ORDER, -1, -1):
            counts = follow.get(padded[i - k : i], {})
            room = sum(counts.values()) + len(counts)
            if padded[i] in counts:
                total -= math.log2(counts[padded[i]] / room)
                break
            if counts:
                total -= math.log2(len(counts) / room)
        else:
            total += 8
    return total


def test_code_lengths_are_exact():
    samples = {"a": [b"the cat and the hat", b"then"], "b": ["le chat é là".encode(), b"la la"]}
    gram, language, count = [], [], []
    for i, texts in enumerate(samples.values()):
        for t in texts:
            for g in L.grams(np.frombuffer(t, np.uint8), np.array([0, len(t)])).tolist():
                gram.append(g), language.append(i), count.append(1)
    model = L.learn(np.array(gram), np.array(language), np.array(count), list(samples))
    for text in [b"the chat", b"zzz la \xff", b"t", "é and là".encode()]:
        got = model.bits(L.grams(np.frombuffer(text, np.uint8), np.array([0, len(text)]))).sum(axis=0)
        assert got == pytest.approx([plain_bits(t, text) for t in samples.values()], rel=1e-5)


def test_held_out_accuracy(spark, sf01):
    out = L.identify(spark.read.parquet(f"{sf01}/documents.parquet")).where("held_out").select("lang", "lang_pred", "score").collect()
    assert len(out) > 150
    assert sum(r.lang == r.lang_pred for r in out) / len(out) > 0.97
    assert all(0 <= r.score <= 1 for r in out)


def test_odd_rows(spark):
    rows = [(i, "the cat sat on the mat", "en", 1) for i in range(20)] + [(20 + i, "le chat est là", "fr", 1) for i in range(20)]
    odd = [(50, None, "en", 1), (51, "", None, 1), (52, "12 + 3", "en", 1), (53, "the cat " * 400_000, None, None), (None, "le chat", None, 1), (54, "le chat", "fr", 1), (54, "le chat", "fr", 1)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score int")
    got = {r.doc_id: r for r in L.identify(docs).collect()}
    assert [got[i].lang_pred for i in (50, 51, 52, 53, None, 54)] == ["und", "und", "und", "en", "fr", "fr"]
    assert L.known_language(docs).columns == docs.columns
    assert L.known_language(docs).count() == 44
    assert L.identify(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in L.identify(docs.withColumn("lang", docs.lang.substr(9, 1)).where("lang is null")).collect()} == {"und"}


def test_only_learned_languages_stay(spark, sf01):
    """Texts made up for the test, next to documents in four languages."""
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text", "lang")
    foreign = ["Sataa koko päivän, joten jäämme kotiin lukemaan kirjoja ja juomaan kahvia yhdessä.", "Сегодня весь день идёт дождь, и мы остаёмся дома.",
               "今日は雨が降っています。", "xq7 zkvj wpqx 93jf kkqz vbnm qwrt zxcv plkj hgfd"]
    clean = ["the of and", "To this nt antionti in by.", "Que la.", "und der die", "de la, que", "Yes"]
    added = [(-1 - i, t, None) for i, t in enumerate(foreign)] + [(-101 - i, t, None) for i, t in enumerate(clean)]
    kept = L.known_language(docs.union(spark.createDataFrame(added, docs.schema)))
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {i for i in ids if i < 0} == {-101 - i for i in range(len(clean))}
    assert len([i for i in ids if i >= 0]) > 0.98 * docs.count()


def test_long_texts_teach(spark):
    rows = [(i, "the cat", "en") for i in range(5)] + [(5 + i, "le chat est là " * 20, "fr") for i in range(5)] + [(10, None, "de")]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert L.fit(labelled, longest=64).languages == ["en", "fr"]
    assert {len(r.text) for r in L.draw(labelled, longest=64).where("lang = 'fr'").collect()} == {16}


def test_null_texts_take_no_places_among_learned_rows(spark):
    rows = [(i, None if i % 2 else "123", "xx") for i in range(3000)] + [(5000 + i, "zyx wvu " * 9, "xx") for i in range(15)]
    rows += [(6000 + i, "abc def " * 9, "yy") for i in range(15)]
    out = L.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string"), rows=20).where("doc_id >= 5000")
    assert {(r.lang, r.lang_pred) for r in out.collect()} == {("xx", "xx"), ("yy", "yy")}


def test_every_labelled_text_teaches(spark):
    """Texts made up for the test: one of 2,000 holds a word that no other has."""
    rows = [(i, "the cat sat", "en") for i in range(2000)] + [(2000, "x" * 70_000 + " zebra", "en"), (2001, None, "en"), (2002, "quux", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    gram = lambda text: int.from_bytes(text.encode())
    known = L.fit_all(labelled).grams[L.ORDER].find(np.array([gram("zebra"), gram("he ca"), gram("\0quux")]))[1]
    assert known.tolist() == [True, True, False]
    small = L.fit_all(labelled, most=64)
    assert small.grams[L.ORDER].find(np.array([gram("zebra"), gram("he ca")]))[1].tolist() == [False, True]
    assert small.grams[0].bits[ord("z")] == L.fit_all(labelled).grams[0].bits[ord("z")]


def test_limits_come_from_all_labelled_documents(spark):
    """Made-up texts, some of them mostly noise, so that a part of them shows another range than all."""
    draw = np.random.default_rng(5)
    noise = lambda: "".join(draw.choice(list("abcdefghijklmnopqrstuvwxyz"), 40))
    rows = [(i, "the cat sat on the mat " * 3 + (noise() if i % 60 == 0 else ""), "en") for i in range(3000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    shared = spark.sparkContext.broadcast(L.fit_all(spark.createDataFrame([(1, "the cat sat on the mat", "en")], labelled.schema)))
    rates = np.array([r["_rate"] for r in L.measure(labelled, shared).collect()])
    middle = np.median(rates)
    want = max(L.ALWAYS_FITS, middle + 2 * np.quantile(rates - middle, 0.99))
    assert want > L.ALWAYS_FITS
    assert L.highest_rates(labelled, shared) == [pytest.approx(want, abs=0.02)]
