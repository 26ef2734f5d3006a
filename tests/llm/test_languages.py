"""Language identification against plain code lengths, and between close languages."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import language_id


def plain_bits(text, sample):
    """Bits of a text given another, from contexts looked up one byte at a time."""
    def letters(value):
        return "   " + "".join(c if ord(c) > 127 else c.lower() if c.isalpha() else " " for c in value)

    seen = defaultdict(Counter)
    known = letters(sample).encode()
    for i in range(3, len(known)):
        for order in range(4):
            seen[known[i - order:i]][known[i]] += 1
    bits, coded = 0.0, letters(text).encode()
    for i in range(3, len(coded)):
        for order in (3, 2, 1, 0):
            after = seen.get(coded[i - order:i])
            if after and coded[i] in after:
                bits -= math.log2(after[coded[i]] / (after.total() + len(after)))
                break
            if after:
                bits -= math.log2(len(after) / (after.total() + len(after)))
        else:
            bits += 8
    return bits


def model_of(spark, texts):
    return language_id.fit(spark.createDataFrame(texts, "lang string, text string"))


def test_code_lengths_equal_plain_ones(spark):
    # Made-up languages of random syllables, some of them shared.
    rng = random.Random(3)
    syllables = {"aa": ["ka", "lo", "é", "mi "], "bb": ["ka", "ж", "tu ", "ö", "5"]}
    texts = {lang: "".join(rng.choices(parts, k=300)) for lang, parts in syllables.items()}
    model = model_of(spark, list(texts.items()))
    for text in ("kalo mi ö", "Ж9 tutu", "zzz 日本 ka", texts["aa"], "k"):
        got = sum(language_id.code_lengths(model.levels.value, g).sum(axis=0, dtype=float) for g in language_id.grams(text.encode()))
        assert np.allclose(got, [plain_bits(text, texts[lang]) for lang in model.languages], rtol=1e-5)


def test_chunks_lose_no_sequence(monkeypatch):
    text = "Größe, naïve 日本".encode() * 50
    whole = np.concatenate(list(language_id.grams(text)))
    monkeypatch.setattr(language_id, "CHUNK", 7)
    assert (np.concatenate(list(language_id.grams(text))) == whole).all() and len(whole) == len(text)


def test_languages_that_differ_in_few_letters(spark):
    # Made-up texts: the same words spelt with é or with ö, and two scripts beyond Latin.
    rng = random.Random(8)
    words = ["m*ra", "t*l", "s*no", "kar*", "b*ve", "lan", "tir", "osk"]

    def written(lang):
        chosen = rng.choices(words, k=12)
        return {"e-acute": " ".join(chosen).replace("*", "é"), "o-umlaut": " ".join(chosen).replace("*", "ö"),
                "russian": " ".join(rng.choices(["дом", "лес", "мир", "вода", "еще"], k=12)),
                "ukrainian": " ".join(rng.choices(["дім", "ліс", "мир", "вода", "ще"], k=12))}[lang]

    langs = ["e-acute", "o-umlaut", "russian", "ukrainian"]
    model = model_of(spark, [(lang, written(lang)) for lang in langs for _ in range(30)])
    held_out = spark.createDataFrame([(lang, written(lang)) for lang in langs for _ in range(20)], "lang string, text string")
    found = held_out.select("lang", model.predict(F.col("text")).alias("found")).collect()
    assert all(r.lang == r.found.lang for r in found)
