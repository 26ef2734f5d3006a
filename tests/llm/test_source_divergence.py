import random
import re
from collections import Counter, defaultdict

import pytest

from orderlens.llm import queries, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(rows, top=50):
    """All ranks from whole counts, one language after the other."""
    found, documents, counts = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        found[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang in {lang for lang, _ in found}:
        kept = [t for t, n in documents[lang].items() if n >= 30]
        sources = {s: n for (own, s), n in found.items() if own == lang}

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10 ** 9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        share, overall = {s: shares(n) for s, n in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = sorted((-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((overall[t] - share[s][t], t.encode()) for t in kept if sources[s][t] and share[s][t] > overall[t])[:top]
            counts += [(lang, s, part, item.decode(), -value, rank) for part, ranked in (("pair", pairs), ("term", terms))
                       for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(counts)


def made_up_rows():
    """Texts of few words over several sources; copies, odd characters, and a language without kept terms."""
    rng = random.Random(1)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)] + ["Straße", "İ", "日本", "don't", "a1b"]
    rows = [(" ".join(rng.choices(words[s * 5:], k=rng.randint(0, 30))), lang, f"s{s}" if s else None)
            for lang in ("en", None) for s in range(5) for _ in range(50)]
    rows += [("the same TEXT\x7fhere", "en", f"s{i % 3}") for i in range(90)]
    return rows + [(None, "en", "s1"), ("", "en", "empty"), ("rare words only", "xx", "s1"), (None, "xx", "s2"), ("word " * 200_000, "en", "long")]


def test_made_up_documents(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n long, term string").repartition(4)
    got = source_divergence.audit_sources(table).select("lang", "source", "part", "item", "value", "rank")
    assert sorted(map(tuple, got.collect())) == brute_force(rows)
    assert source_divergence.audit_sources(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_whole_table(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = map(tuple, spark.read.parquet(f"{root}/documents.parquet").select("text", "lang", "source").collect())
    assert sorted(map(tuple, queries.source_word_use(spark, root).collect())) == brute_force(rows)
