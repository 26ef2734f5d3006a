import random
from collections import defaultdict
from hashlib import sha256

from orderlens.llm.prefix_trie import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(rows, empty=()):
    """Nodes from a table of all prefixes."""
    turns = defaultdict(list, {c: [] for c in empty})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append(((turn is not None, turn or 0), role or "", text or ""))
    members, below = defaultdict(list), defaultdict(list)
    for conv_id in sorted(turns):
        whole = tuple((role, text) for _, role, text in sorted(turns[conv_id]))
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append((conv_id, depth == len(whole)))
    for prefix in members:
        if prefix:
            below[prefix[:-1]].append(prefix)
    totals = {}
    for prefix in sorted(members, key=len, reverse=True):
        saved = (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        totals[prefix] = (sum(totals[p][0] for p in below[prefix]) or 1, saved + sum(totals[p][1] for p in below[prefix]))
    return {(held[0][0], len(prefix), members[prefix[:-1]][0][0] if prefix else None, len(held), len(below[prefix]), *totals[prefix],
             sha256(",".join(str(c) for c, ends in held if ends).encode()).hexdigest()) for prefix, held in members.items()}


def check(spark, rows, empty=()):
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(3)
    members = spark.createDataFrame([(c,) for c in empty], "conv_id long") if empty else None
    got = [*map(tuple, conversation_trie(table, members).collect())]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, empty)


def test_random_conversations(spark):
    # Made-up turns of few different texts, so that prefixes repeat.
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["user", "user", None]), rng.choice(["ä", "b", "", None])) for c in range(80) for t in range(rng.randint(1, 6))]
    rows += [(c, t, "user", "same") for c in range(100, 160) for t in range(3)]
    rows += [(200, t % 40, "user", str(t)) for t in range(75)] + [(201, t % 40, "user", str(t)) for t in range(70)]
    rows += [(300, None, "user", "late"), (300, 0, "user", "b"), (301, None, None, None), (None, 0, "user", "lost"), (100, 0, "user", "same")]
    check(spark, rows, empty=(1, 500, 501))


def test_small_tables(spark):
    check(spark, [(5, 0, "user", "x" * 300_000)])
    check(spark, [], empty=(3, 4))
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
