"""What conversations, documents and phrases have in common, against plain versions.

All rows are made up for the tests, chat turns and credentials included.
"""

import hashlib
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tickwise.llm import prefix_trie, repeats, secret_scan, warc

WORD = r"[^\x20\x09-\x0D]+"


def trie(rows, ids):
    """Every node by brute force, from turns (conv_id, turn, role, text)."""
    turns = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            turns[c].append(((turn is not None, turn or 0), role or "", text or ""))
    whole = {c: [t[1:] for t in sorted(turns.get(c, []))] for c in {*ids, *turns}}
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(whole):
        for d in range(len(whole[c]) + 1):
            members[tuple(whole[c][:d])].append(c)
        ends[tuple(whole[c])].append(c)
    kids, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for p, m in members.items():
        words = len(re.findall(WORD, p[-1][1])) if p else 0
        for d in range(len(p) + 1):
            leaves[p[:d]] += kids[p] == 0
            saved[p[:d]] += (len(m) - 1) * words
    digest = lambda p: hashlib.sha256(",".join(map(str, ends.get(p, []))).encode()).hexdigest()
    return sorted(
        (m[0], len(p), members[p[:-1]][0] if p else -99, len(m), kids[p], leaves[p], saved[p], digest(p)) for p, m in members.items()
    )


@pytest.mark.parametrize("band", [2, 16])
def test_prefix_trie_matches_a_plain_one(spark, monkeypatch, band):
    monkeypatch.setattr(prefix_trie, "BAND", band)
    monkeypatch.setattr(prefix_trie, "ENDS_BLOCK", 4)
    rng, rows = random.Random(4), []
    for c in range(40):
        for turn in range(rng.randrange(1, 7)):
            rows.append((c - 5, turn, rng.choice(["user", None]), rng.choice(["one two", "three", None, ""]), "x"))
    rows += [(50, i, "user", f"turn {i % 3}", "x") for i in range(40)]  # much longer than the others
    rows += [(51, None, "user", "b", "x"), (51, None, "user", "a", "x"), (51, 0, "user", "c", "x"), (51, 0, "user", "c", "x"), (None, 0, "user", "a", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string").repartition(5)
    ids = spark.createDataFrame([(77,), (78,), (50,)], "conv_id long")
    got = prefix_trie.prefix_trie(turns, ids).fillna(-99, ["parent_conv_id"]).collect()
    assert sorted(map(tuple, got)) == trie(rows, [77, 78])
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


@pytest.mark.parametrize("window", [5, 50])
def test_repeated_passages_match_a_plain_search(spark, window):
    rng = random.Random(window)
    text = lambda n: [rng.choice("abcdefghij") + str(rng.randrange(40)) for _ in range(n)]
    passage, long = text(window), text(4 * window)
    near = [*long[: 2 * window], "other", *long[2 * window :]]
    docs = [None, "", " \n ", "a", " ".join(passage), *(" ".join([*text(i), *passage, *text(9 - i)]) for i in range(9))]
    docs += [" ".join(long)] * 3 + ["  " + "\t".join(near), " ".join(near[1:]), " ".join(passage[1:]), " ".join(passage * 3), "a b " * window, " b a" * window]
    order = [*range(len(docs))]
    rng.shuffle(order)
    first, words = {}, {i: re.findall(WORD, t or "") for i, t in zip(order, docs)}
    for i in sorted(words):
        for j in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][j : j + window]), i)
    expected = {}
    for i, w in words.items():
        gone = {j + k for j in range(len(w) - window + 1) if first[tuple(w[j : j + window])] < i for k in range(window)}
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    table = spark.createDataFrame([*zip(order, docs, order), (None, "a", 0)], "doc_id long, text string, keys long").repartition(4)
    got = repeats.remove_repeats(table, window).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected and len(got) == len(docs)
    assert sum(n for _, n, _ in expected.values()) > 10 * window
    assert repeats.remove_repeats(table.limit(0), window).count() == 0


def test_long_runs_of_slashes_are_scanned_quickly():
    start = time.perf_counter()
    assert secret_scan.find_spans("/" * 10_000 + "=" * 6 + " a/b1/" + "/" * 40 + "====") == []
    assert time.perf_counter() - start < 5
    assert secret_scan.find_spans("/usr/lib3/python3/dist-packages/x86") == []


def test_pages_with_blanks_and_braces_in_their_url_are_found(spark, tmp_path):
    urls = ["http://a.example/x {y}", "http://a.example/x\n{y}", "http://[bad\n {host", " {", "a b", None]
    pages = spark.createDataFrame([(i, u, f"page {i}") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = warc.Archive.write(pages, str(tmp_path / "archive")).lookup(pages)
    assert sorted(r.page_id for r in found.select(F.col("page_id")).collect()) == [*range(len(urls))]
