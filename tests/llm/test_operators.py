"""Operators on small made-up tables, and held-out accuracy of the learned ones."""

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm import byte_bpe, chat_format, decontaminate, language_id, quality, queries, repeated_passages, secret_scan, simhash, token_counts, url_filter
from orderlens.llm.automata import Automaton

# Chat turns made up for the test: control strings, escapes and nulls.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "a &amp; b &:<: <|end|> <|turn|>user\nno"), (1, 2, "assistant", None),
    (2, 1, "assistant", "first\n\nsecond"), (2, 0, "system\n<|end|>", "<<SYS>> x"), (3, None, None, None), (None, 0, "user", "no id"),
    (4, 0, "user", "same"), (4, 0, "user", "same"),
]
VOCABULARY = [f"w{i}" for i in range(3_000)]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chats_read_back(spark):
    table = spark.createDataFrame([(*turn, "x") for turn in TURNS], "conv_id long, turn int, role string, text string, segments string")
    chats = {}
    for conv, turn, role, text in TURNS:
        chats.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    expected = {}
    for conv, turns in chats.items():
        turns.sort()
        learned = "".join(text for _, role, text in turns if role == "assistant")
        expected[conv] = (len(turns), sha("".join(f"{role}\n{text}\n" for _, role, text in turns)), len(learned), sha(learned))
    found = {r[0]: tuple(r[1:5]) for r in queries.formatted_chats(table).collect()}
    assert found == expected


def test_chat_layouts_agree(spark):
    layouts = [
        "select 1L conv_id, array(struct('user' role, 'hi' content), struct('assistant' role, 'yo' content)) messages, 3 score",
        "select 1L conv_id, array(struct('human' `from`, 'hi' value), struct('gpt' `from`, 'yo' value)) conversations",
        "select 1L conv_id, 'hi' prompt, 'yo' completion",
        "select 1L conv_id, 'hi' instruction, '' input, 'yo' output",
        "select 1L conv_id, 'hi' instruction, 'yo' output",
        "select 1L conv_id, id turn, if(id = 0, 'user', 'assistant') role, if(id = 0, 'hi', 'yo') text from range(2)",
    ]
    texts = {chat_format.format_chats(spark.sql(query)).first().text for query in layouts}
    assert texts == {"<|turn|>user\nhi<|end|><|turn|>assistant\nyo<|end|>"}
    with pytest.raises(ValueError, match="no chat layout"):
        chat_format.format_chats(spark.sql("select 1 a"))


def test_url_parts_and_rules(spark, tmp_path):
    urls = [
        None, "", "no scheme.com/x", "http://A.Example.COM/en/1", "https://www.example.com/en/?a=1", "http://example.com", "http://x.net/es/1",
        "http://net/es/", "http://notexample.com/en/1", "ftp://b.net/fr/#f", "http://é.net/fr", "a://b.org://c.com/en", "x://y.com?q=/en/", "http://b.net/es/\nx",
        "http://b.net/de/1", "http://b.net/de/1",
    ]
    spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(urls)], "page_id long, url string, host string, n int").write.parquet(f"{tmp_path}/pages.parquet")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    expected = {}
    for i, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fitting = [r for r in rules if f".{host}".endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        expected[i] = (host, path, max(fitting, key=len, default=None))
    found = {r.page_id: r for r in queries.page_verdicts(spark, str(tmp_path)).collect()}
    assert {i: (r.host, r.path, r.rule) for i, r in found.items()} == expected
    assert all(r.verdict == rules.get(r.rule, r.verdict) for r in found.values())
    assert {r.verdict for r in found.values()} == {"allow", "block"}


def test_url_trees_generalise(spark):
    """Trees trained on rule verdicts find unseen hosts of the same look."""
    rng = random.Random(1)
    rows = []
    for i in range(600):
        bad = i % 2
        host = "blocked.org" if bad and i < 400 else "fine.org" if i < 400 else "new.org"
        tail = "".join(rng.choice("0123456789") for _ in range(30)) + "?a=1&b=2&c=3" if bad else "news/article/today"
        rows.append((i, f"http://{host}/{tail}"))
    rules = (url_filter.Rule("blocked.org/", block=True), url_filter.Rule("fine.org/", block=False))
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).where("rule is null").collect()
    right = sum((r.verdict == "block") == bool(r.page_id % 2) for r in judged)
    assert len(judged) == 200
    assert right >= 190


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = queries.document_languages(spark, folder)
    labelled = found.join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = labelled.where("held_out and lang is not null and lang_pred <> 'und'")
    assert held_out.where("lang = lang_pred").count() >= 0.95 * held_out.count() > 100


def test_language_of_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, "en"), (4, "12 ...", None),
                                  (5, "", "de"), (6, "日本", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: tuple(r.found) for r in docs.select("doc_id", language_id.fit(docs).predict(F.col("text")).alias("found")).collect()}
    assert found[1][0] == "en"
    assert found[2][0] == "de"
    assert [found[i] for i in (3, 4, 5)] == [("und", 0.0)] * 3
    assert found[6][0] in ("de", "en")


def plain_leaks(text, items):
    """Items that some window of their own length resembles by 0.8 or more, found by trying every window."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    found = set()
    for item_id, item in items:
        own = item.lower().split()
        size = min(5, len(own))
        shingles = Counter(tuple(own[i:i + size]) for i in range(len(own) - size + 1))
        for start in range(len(words) - len(own) + 1 if own else 0):
            window = words[start:start + len(own)]
            counts = Counter(tuple(window[i:i + size]) for i in range(len(own) - size + 1))
            if (counts & shingles).total() >= 0.8 * (counts | shingles).total():
                found.add(item_id)
    return found


def test_leaks_equal_trying_every_window(spark):
    rng = random.Random(5)
    items = [(i, " ".join(rng.choices(VOCABULARY, k=n))) for i, n in enumerate([80, 60, 90, 12, 3, 70])] + [(6, ""), (7, "a a a a a a a a")]
    docs = []
    for i in range(60):
        words = rng.choices(VOCABULARY, k=150)
        if i % 3:
            passage = items[i % 6][1].upper().split()
            if i % 2:
                passage[len(passage) // 2] = "changed"
            words[40:40] = passage
        docs.append((i, " ".join(words)))
    docs += [(60, None), (61, ""), (62, "b " + "a " * 30), (63, "w1")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items, (None, "x y"), (9, None)], "item_id long, text string")
    expected = {(i, item) for i, text in docs for item in plain_leaks(text or "", items)}
    found = [(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table, benchmark).collect()]
    assert sorted(found) == sorted(expected)
    clean = decontaminate.without_leaks(table, benchmark)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in docs} - {i for i, _ in expected}


def test_learned_secret_formats(spark):
    """Keys of a format seen after names like ``token`` are found where no name precedes them."""
    # Credentials made up for the test.
    rng = random.Random(3)

    def key():
        return "zk_" + "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=28))

    texts = [f"api_key={key()} and order-2024-0{i % 9}-1{i % 8}-number" for i in range(300)]
    bare, plain = f"see {key()} there", "see order-2024-07-13-number there"
    docs = spark.createDataFrame([*enumerate([*texts, bare, plain, None])], "doc_id long, text string")
    model = secret_scan.fit(docs)
    found = {r.doc_id: r for r in docs.select("doc_id", secret_scan.find_secrets(F.col("text"), model).alias("spans"),
                                              secret_scan.mask_secrets(F.col("text"), model).alias("masked")).collect()}
    assert [tuple(s)[:3] for s in found[300].spans] == [("format", 4, 35)]
    assert found[300].masked == "see [secret] there"
    assert (found[301].spans, found[301].masked) == ([], plain)
    assert (found[302].spans, found[302].masked) == ([], None)
    assert found[0].masked == "api_key=[secret] and order-2024-00-10-number"


@pytest.mark.parametrize(("alphabet", "length"), [("ABCDEFGHJKLMNPQRSTUVWXYZ0123456789", 12), ("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz", 20),
                                                    ("ABCDEFGHJKLMNPQRSTUVWXYZ0123456789", 30)])
def test_many_bare_keys(spark, alphabet, length):
    """Short keys and keys without digits are found, even if most stand without a name; words and numbers are not."""
    # Credentials made up for the test.
    rng = random.Random(8)

    def key():
        return "".join(rng.choices(alphabet, k=length))

    def others():
        words = ["".join(rng.choices(["an", "ther", "ing", "le", "sto", "ver", "un"], k=4)) for _ in range(6)]
        return " ".join([*words, words[0].upper(), f"555-{rng.randrange(10_000):04}", str(rng.randrange(10**15, 10**16))])

    named = [f"api_key={key()} {others()}" for _ in range(300)]
    bare = [f"{key()} {others()}" for _ in range(600)]
    docs = spark.createDataFrame([*enumerate(named + bare)], "doc_id long, text string")
    model = secret_scan.fit(docs)
    found = {r.doc_id: [tuple(s)[:3] for s in r.spans] for r in docs.select("doc_id", secret_scan.find_secrets(F.col("text"), model).alias("spans")).collect()}
    assert all(found[i] == [("assign", 0, 8 + length)] for i in range(300))
    assert all(found[i] in ([], [("format", 0, length)]) for i in range(300, 900))
    # A short key of letters alone, or nearly so, can pass for a word in capitals.
    assert sum(map(bool, map(found.get, range(300, 900)))) >= 480


def test_rare_credentials_are_learned_from_all_documents(spark, monkeypatch):
    """Ordinary tokens come from a sample of documents, credentials from all of them."""
    # Credentials made up for the test.
    rng = random.Random(9)

    def key():
        return "zk_" + "".join(rng.choices("ABCDEFGHJKLMNPQRSTUVWXYZ0123456789", k=28))

    monkeypatch.setattr(secret_scan, "SAMPLE_DOCUMENTS", 100)
    texts = [f"token={key()}" if i % 100 == 0 else "ordinary sentence without anything" for i in range(4_000)]
    model = secret_scan.fit(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert model.credentials.root.total >= 40
    assert model.is_secret(key())


def test_automaton_prefers_its_own_format():
    own = Automaton([f"ab{i:04}" for i in range(300)])
    assert own.bits("ab0301") < own.bits("0301ab")
    assert own.bits("ab0301") < own.bits("ab03")


def test_truncation_by_prefix_counts(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Hello brave new world"), (2, None)], "doc_id long, text string")
    counted = token_counts.count_prefixes(docs, queries.tokenizer_file(queries.WORD_FILE))
    rows = {r.doc_id: tuple(r)[1:] for r in counted.select(
        "doc_id", token_counts.total_tokens(F.col("prefix_tokens")), token_counts.characters_within(F.col("prefix_tokens"), 2)).collect()}
    assert rows == {1: (4, 10), 2: (0, 0)}


def test_prefix_counts_around_added_tokens(spark):
    """Every prefix has as many tokens as the tokenizer gives it, also within and after an added token."""
    path = queries.tokenizer_file(queries.WORD_FILE)
    library = Tokenizer.from_file(path)
    text = "it's!!<|endoftext|>'s<|startoftext|><|endoftext|> Next<|endoftex"
    expected = [len(library.encode(text[:i + 1], add_special_tokens=False).ids) for i, c in enumerate(text) if c != " "]
    counted = token_counts.count_prefixes(spark.createDataFrame([(1, text)], "doc_id long, text string"), path)
    assert counted.first().prefix_tokens == expected


def test_letters_newer_than_the_tokenizer(spark):
    """Letters and digits count as the tokenizer classes them, whatever Unicode version it knows."""
    path = queries.tokenizer_file(queries.WORD_FILE)
    library = Tokenizer.from_file(path)
    texts = [f"{before}{chr(c)}b7{chr(c)}!" for before in ("å", "a", "") for c in (0x209D, 0x1C89, 0xA7CB, 0x0558, 0x10D40, 0x11DE0, 0x323B0, 0xE01F0)]
    counted = token_counts.count_prefixes(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), path)
    found = {r.doc_id: r.n for r in counted.select("doc_id", token_counts.total_tokens(F.col("prefix_tokens")).alias("n")).collect()}
    assert [found[i] for i in range(len(texts))] == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_short_words_are_counted_together(monkeypatch):
    """Every prefix has as many tokens as the tokenizer gives it; only long words are looked at one by one."""
    path = queries.tokenizer_file(queries.WORD_FILE)
    library = Tokenizer.from_file(path)
    rng = random.Random(4)
    parts = ["th", "ing", "e", "7", "!", "'", "'re", "\0", "é", "ß", "日本", "😀", "ة", "<|endoftext|>"]
    words = sorted({"".join(rng.choices(parts[:-1], k=rng.randint(1, 9))) for _ in range(2_000)})
    counter = token_counts.PrefixCounter(path)
    one_by_one = []
    monkeypatch.setattr(counter, "piece_counts", lambda piece: one_by_one.append(piece) or token_counts.PrefixCounter.piece_counts(counter, piece))

    def check(words):
        expected = [[len(library.encode(word[:i + 1], add_special_tokens=False).ids) for i in range(len(word))] for word in words]
        prepared = pa.array([counter.prepared(word).encode() for word in words], pa.large_binary())
        assert counter.word_counts(prepared).to_pylist() == expected

    check(words)
    assert not one_by_one
    check(["thing" * 30, "the", "the<|endoftext|>'s", "日本" * 20 + "7", "a"])
    assert "thing" * 30 in one_by_one


def test_near_duplicates_linked_by_a_row_without_an_id(spark):
    """Fingerprints 0 and 63 meet only through 7, whose row has no doc_id; no row of the last one has any."""
    prints = spark.createDataFrame([(9, 0), (None, 7), (4, 63), (None, -1)], "doc_id long, fingerprint long")
    found = {r.fingerprint: r.component_id for r in simhash.fingerprint_components(prints).collect()}
    assert found == {0: 4, 7: 4, 63: 4, -1: None}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    items = spark.createDataFrame([], "item_id long, text string")
    path = queries.tokenizer_file(queries.RANK_FILE)
    results = [
        quality.judge(docs), byte_bpe.encode(docs, path), token_counts.count_prefixes(docs, queries.tokenizer_file(queries.WORD_FILE)),
        repeated_passages.remove_repeats(spark, docs), simhash.near_duplicates(spark, docs), docs.select(language_id.fit(docs).predict(F.col("text"))),
        decontaminate.find_leaks(docs, items), docs.select(secret_scan.find_secrets(F.col("text"), secret_scan.fit(docs))),
        url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string"), queries.URL_RULES),
        chat_format.format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
    ]
    assert [frame.count() for frame in results] == [0] * len(results)


def test_rows_without_ids_and_repeated_rows(spark):
    text = " ".join(VOCABULARY[:60])
    docs = spark.createDataFrame([(None, text), (None, text), (5, text), (5, text), (6, None)], "doc_id long, text string")
    path = queries.tokenizer_file(queries.RANK_FILE)
    assert quality.judge(docs).count() == byte_bpe.encode(docs, path).count() == 5
    cut = Counter((r.doc_id, r.n_removed) for r in repeated_passages.remove_repeats(spark, docs).collect())
    assert cut == {(None, 60): 2, (5, 0): 2, (6, 0): 1}
    groups = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(spark, docs).collect())
    assert groups == {(None, 5): 2, (5, 5): 2, (6, 6): 1}
