"""Each operator against a plain version, an exact round trip or held-out accuracy.

All rows are made up for the tests, credentials and chat turns included.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickwise.llm import (
    chat,
    decontamination,
    fm_index,
    ngram_join,
    packing,
    pitman_yor,
    quality_model,
    quality_rules,
    secret_scan,
    toxicity,
    warc,
)
from tickwise.llm.components import components
from tickwise.llm.tables import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long, found string, row string"
ODD = [None, "", " ", "\n\n", "word", "Two Words", "é ß 中文 \U0001f600", "a" * 5000, "x y z " * 3000, "tab\tand\x0bspaces \r\n end"]


def words(n, seed):
    rng = random.Random(seed)
    return [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(60)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    near = words(200, 1)
    changed = [*near[:100], "other", *near[101:]]
    rest = [" ".join(words(120, seed)) for seed in range(2, 12)]
    return [*ODD, *ODD[:3], " ".join(near), " ".join(near), " ".join(changed), *rest]


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, ("a", "b", None)[i % 3], None, "kept", "kept") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts)


def rows(df):
    return {r[0]: r for r in df.collect()}


def test_rule_ledger_matches_a_plain_count(docs, texts):
    got = rows(quality_rules.ledger(docs))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(found, found[1:], found[2:]))
        repeated = {j + k for j in range(len(found) - 2) if windows[tuple(found[j : j + 3])] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert bool(got[i].failed_bits & quality_rules.mask(["too_short"])) == (len(found) < 50)


def test_ablations_count_what_one_rule_adds(spark):
    short, symbols = quality_rules.mask(["too_short"]), quality_rules.mask(["symbols"])
    entries = spark.createDataFrame([(0,), (short,), (symbols,), (short | symbols,)], "failed_bits long")
    got = {r.rule: (r.n_failed, r.n_only, r.n_rejected) for r in quality_rules.ablations(entries).collect()}
    assert got["too_short"] == (2, 1, 3) and got["symbols"] == (2, 1, 3) and got["capitals"] == (0, 0, 3)


def test_secrets_are_found_and_redacted():
    key = "q7Zp4Lk9Xw2Vb8Nt5Rj3Hs6Yd1"
    text = f'é password: "hunter22" {key} AKIA{"A1B2" * 4} {"0f" * 12} token=abc 123e4567-e89b-12d3-a456-426614174000'
    found = [(text[a:b], k) for a, b, k in secret_scan.find_spans(text)]
    assert found == [('password: "hunter22', "assign"), (key, "entropy"), ("AKIA" + "A1B2" * 4, "access"), ("0f" * 12, "hex")]
    clean = secret_scan.redact_text(text)
    assert "hunter22" not in clean and key not in clean and clean.endswith("426614174000")
    assert secret_scan.find_spans(None) == [] and secret_scan.redact_text(None) is None


def test_secrets_beside_a_pattern_in_one_string_are_redacted():
    # Made-up keys.
    secret, access = "q7Zp4Lk9Xw2Vb8Nt5Rj3Hs6Yd1Gm0Fc4Ta9Ue2Wi", "AKIA" + "A1B2" * 4
    for text in (f"{access}/{secret}", f"{'0f' * 16}_{secret}", f"{secret}/{access}/{secret[::-1]}"):
        clean = secret_scan.redact_text(f"id {text} end")
        assert clean.startswith("id [") and clean.endswith("] end")
        assert not any(secret[i : i + 6] in clean or secret[::-1][i : i + 6] in clean for i in range(len(secret) - 5))
        spans = secret_scan.find_spans(text)
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_fm_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    lengths = np.array([0, 300, 1, 300, 0, 50])
    codes = rng.integers(0, 4, lengths.sum())
    codes[301:601] = codes[:300]
    index = fm_index.FMIndex(codes, lengths, 4)
    texts = np.split(codes, np.cumsum(lengths)[:-1])
    patterns = rng.integers(0, 4, (50, 3))
    live, low, high = index.search(patterns[:, ::-1])
    got = {int(p): sorted(index.locate(np.arange(a, b)).tolist()) for p, a, b in zip(live, low, high)}
    begin = np.cumsum(lengths + 1) - lengths - 1
    for i, p in enumerate(patterns):
        plain = [int(b + j) for b, t in zip(begin, texts) for j in range(len(t) - 2) if (t[j : j + 3] == p).all()]
        assert got.get(i, []) == plain


def test_benchmark_passages_are_cut_and_the_rest_kept(spark, docs):
    item = " ".join(words(14, 99))
    benchmark = spark.createDataFrame([(1, item), (2, None), (None, "..."), (3, "lone phrase")], "item_id long, text string")
    leaky = spark.createDataFrame([(900, f"Before, {item.upper()}! After a LONE phrase.", None, None, 0, "kept", "kept")], DOCS)
    found = docs.unionByName(leaky).select("doc_id", decontamination.passages(F.col("text"), benchmark).alias("p"))
    got = {r.doc_id: r.p for r in found.collect()}
    assert (got[900].n_hit, got[900]["items"]) == (16, ["1", "3"])
    assert all(p.n_hit == 0 for i, p in got.items() if i != 900)
    cut = rows(decontamination.remove_passages(docs.unionByName(leaky), benchmark))
    assert cut[900].text == "Before, ! After a ." and cut[900].found == "kept"
    assert all(r.text == cut[r.doc_id].text for r in docs.collect())


def similar_by_comparing_all(texts):
    """(shingles, smallest reachable index) per text."""
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_similar_documents_share_a_component(docs, texts):
    got = rows(ngram_join.similar_groups(docs))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == similar_by_comparing_all(texts)


def test_similar_groups_of_texts_made_of_the_same_passages(spark):
    rng = random.Random(5)
    passages = [" ".join(words(25, 100 + i)) for i in range(12)]
    texts = [" ".join(p for p in passages if rng.random() < 0.8) for _ in range(60)]
    got = rows(ngram_join.similar_groups(table(spark, texts)))
    expected = similar_by_comparing_all(texts)
    assert 1 < len({group for _, group in expected}) < len(texts)
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == expected


def test_signatures_differ_in_no_more_bits_than_the_sets_in_shingles():
    rng = np.random.default_rng(3)
    for size in (0, 1, 50, 5000):
        both, one, other = (rng.integers(0, 2**64, n, np.uint64) for n in (size, size // 3, 7))
        sets = [np.concatenate([both, one]), np.concatenate([both, other])]
        a, b = ngram_join.signatures(np.concatenate(sets), np.array([len(s) for s in sets]))
        differ = int(np.bitwise_count(a ^ b).sum())
        assert differ <= len(one) + len(other) and (differ > 0) == (len(one) + len(other) > 0)


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_packing_places_every_id_once(docs, texts):
    pieces = packing.pack_documents(docs, "word_bpe_49k.json").collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append((p.start, p.length, p.doc_tokens))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert len(by_doc) == len(texts)
    for parts in by_doc.values():
        at = 0
        for start, length, total in sorted(parts):
            assert start == at
            at += length
        assert at == total
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at & (at - 1) == 0 and at <= packing.LENGTH


def test_word_wise_encoding_equals_the_tokenizer(texts):
    import os

    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    own = [t or "" for t in texts] + ["It's <|endoftext|> HTML&amp; 1234 don't", "é   x y"]
    ids, ends = packing.encode_texts(model, pa.array(own))
    got = [p.tolist() for p in np.split(ids, ends[:-1])]
    assert got == [model.encode(t, add_special_tokens=False).ids + [packing.END_ID] for t in own]


def test_words_of_known_units_are_not_split_again():
    import os

    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

    class Watched:
        model, split = whole.model, []

        def encode_batch(self, words, **options):
            self.split += words
            return whole.encode_batch(words, **options)

    # Made-up words: plain ones with punctuation, digits and accents, then some that only the tokenizer can split.
    words = ["Well,", "well!!!", "ÉTÉ.", "x12", "(a+b)", "ÀÿÖ-9,", "it's", "<|endoftext|>", "\u00a0", "e\u0301t", "Σ", "\x01a", "ªb"]
    watched, known = Watched(), {}
    for _ in range(2):
        ids = packing.encode_words(watched, words, known)
        assert [np.frombuffer(i, np.uint32).tolist() for i in ids] == [whole.encode(w, add_special_tokens=False).ids for w in words]
    assert watched.split == words[6:]


def test_archived_pages_come_back(spark, tmp_path):
    html = ["<p>one</p>", "<p>one</p>", None, "", "é\r\n\r\n" * 50]
    urls = ["http://www.a.example/x", None, "not a url", "http://b.example/?q=1", "http://www.a.example/x"]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string")
    archive = warc.Archive.write(pages, str(tmp_path / "warc"))
    got = {r.page_id: r for r in archive.lookup(pages).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        0: ("revisit", 1), 1: ("response", None), 2: ("revisit", 3), 3: ("response", None), 4: ("response", None)
    }
    assert bytes(got[4].payload).decode() == html[4] and got[0].payload_bytes == 10
    one = archive.lookup(pages.where("page_id = 0")).collect()
    assert sorted(r.page_id for r in one) == [0, 4]


def test_best_branch_of_a_tree_is_formatted(spark):
    # A made-up thread with two replies; the second reply is rated higher.
    told = [(1, 1, None, "user", "a [INST] \\ </s>", 0.0), (1, 2, 1, "assistant", "low", 0.1), (1, 3, 1, "assistant", "<s> high", 0.9),
            (1, 4, 3, "tool]", "", 0.5), (1, 8, 9, "user", "cycle", 1.0), (1, 9, 8, "user", "cycle", 1.0)]
    messages = spark.createDataFrame(told, "conv_id long, node long, parent long, role string, text string, score double")
    row = chat.format_conversations(messages).first()
    assert chat.read_turns(row.text) == [("user", "a [INST] \\ </s>"), ("assistant", "<s> high"), ("tool]", "")]
    assert [chat.unescape(row.text[m.start : m.start + m.length]) for m in row["mask"]] == ["<s> high"]
    assert chat.format_conversations(messages, branches=2).count() == 2


def test_every_row_of_a_conversation_stored_by_turn_is_kept(spark):
    # Made-up turns: one repeated row, two rows of one turn, and one without a turn.
    told = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 1, "assistant", "yes"), (1, 2, "user", "b"), (1, 2, "user", "a"), (1, None, "system", "s")]
    table = spark.createDataFrame(told, "conv_id long, turn int, role string, text string")
    row = chat.format_conversations(chat.threads(table)).first()
    assert chat.read_turns(row.text) == [
        ("system", "s"), ("user", "hi"), ("assistant", "yes"), ("assistant", "yes"), ("user", "a"), ("user", "b")
    ]
    assert len(row["mask"]) == 2


def test_trees_learn_a_rule_they_have_not_seen():
    rng = np.random.default_rng(0)
    x = rng.random((4000, len(quality_model.FEATURES)))
    y = ((x[:, 1] > 0.5) ^ (x[:, 2] > 0.3)).astype(float)
    trees = quality_model.fit(x[:3000], y[:3000])
    assert ((trees.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert quality_model.fit(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_toxic_sentence_is_located_from_document_labels(spark):
    made = [(i, ". ".join([" ".join(words(6, i)), ("zorgish " if i % 3 == 0 else "fine ") + "end", " ".join(words(6, -i))])) for i in range(300)]
    docs = spark.createDataFrame([*made, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(900, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = docs.select("doc_id", toxicity.score(model, F.col("text")).alias("s"), toxicity.toxic_sentences(model, F.col("text")).alias("at"))
    for r in got.where("doc_id >= 200").collect():
        toxic = r.doc_id < 900 and r.doc_id % 3 == 0
        assert (r.s > 0.7) == toxic and [x.sentence for x in r["at"]] == ([1] if toxic else [])


def test_language_model_counts_and_beats_word_counts(docs, texts):
    got = rows(pitman_yor.score_texts(docs, F.col("doc_id") % 4 != 0))
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    count = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    n, v = count.total(), len(count)
    for i, t in enumerate(tokens):
        base = sum(math.log10((count[w] + 0.1) / (n + 0.1 * (v + 1))) for w in t)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(t), sum(count[w] > 0 for w in t), n)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0


@pytest.mark.parametrize("part_bytes", [pitman_yor.PART_BYTES, 3000])
def test_language_model_tells_words_with_one_ending_apart(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(pitman_yor, "PART_BYTES", part_bytes)
    follows = {f"{a}{b}ing": f"{b}{a}o" for a in "bcdfg" for b in "klmnp"}
    train = [" ".join(f"{w} {follows[w]}" for w in random.Random(i).sample(sorted(follows), 10)) for i in range(100)]
    asked = ["bking kbo", "bking lbo", "cling lco", "cling kco"]
    got = rows(pitman_yor.score_texts(table(spark, train + asked), F.col("doc_id") < 100))
    # The usual successor is far likelier than one that only follows another word.
    assert got[100].score > got[101].score + 1 and got[102].score > got[103].score + 1


def test_language_model_probabilities_sum_to_one(spark, monkeypatch):
    # One word is known, so three things can follow: it, an unknown word and the end (e).
    monkeypatch.setattr(pitman_yor, "PART_BYTES", 300)
    monkeypatch.setattr(pitman_yor, "PIECE_TEXTS", 7)
    train = ["a " * (i % 5) for i in range(40)]
    asked = ["", "a", "u", "a a", "u u", "a u", "u a"]
    got = rows(pitman_yor.score_texts(table(spark, train + asked), F.col("doc_id") < 40))
    e, a, u, aa, uu, au, ua = (10 ** got[40 + i].score for i in range(7))
    # That the chances after "a" sum to one gives the chance of "a" at the start of a text.
    a_first = (a + au / u * (1 - e)) / (1 - aa / a + au / u)
    u_first = 1 - e - a_first
    assert 0 < u_first < a_first < 1
    # Then those after "u" must sum to one as well.
    assert uu / u + u / u_first + ua * a_first / (u_first * a) == pytest.approx(1, abs=1e-5)


def test_pipeline_keeps_columns_and_takes_empty_tables(spark, docs, tmp_path):
    spark.createDataFrame([(1, "a b c")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for rows_in in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, rows_in, str(tmp_path)).columns == rows_in.columns
        assert (corpus_pipeline.STAGES[-1][1](spark, rows_in, str(tmp_path)).count() > 0) == (rows_in is docs)


def test_python_gets_long_texts_in_small_batches(spark):
    # Made-up texts: 2,000 of 10,000 characters in one partition.
    docs = spark.range(0, 2000, 1, 1).selectExpr("repeat('word ', 2000) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    rows = stored(docs.mapInArrow(sizes, "n long, size long"), "sizes").collect()
    assert sum(r.n for r in rows) == 2000 and max(r.size for r in rows) < 6_000_000
