"""Score texts with a hierarchical Pitman-Yor language model.

A word is drawn in the restaurant of its context, the whole word before it; the
first word of a text follows the end of another.  All context restaurants share
one parent, the restaurant of single words, whose own base is uniform over the
vocabulary and one unknown word.  Table counts are sampled by reseating the
customers of every dish given all others (a Gibbs sweep by dish).  Every sweep
after the first ones gives a probability of each word, which sum to one after
each context; the score uses their mean.

A dish is one word in all its contexts, so words are dealt by hash and sampled
side by side.  The totals of the restaurants grow with the vocabulary: each part
sends what it counted for its contexts to the tasks that add them up by context,
and gets the totals of those contexts back.  While a part samples, the tables of
the other parts count as one for each pair of words.  Customers of frequent
dishes are reseated in blocks that grow with the dish.

Tokens are words split at ASCII white space, A-Z in lower case, and one end per
text.  A missing or empty text is its end alone.  Repeated rows are texts of
their own, a very long text is a piece of its own, rows without a key are left
out and an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import filled, slices

DISCOUNT, STRENGTH = 0.8, 1.0
SWEEPS, BURN_IN = 6, 2
HELD_OUT = 10
SLICE_BYTES = 12_000_000
PART_BYTES = 18_000_000
# Text numbers within a piece take two bytes.
PIECE_TEXTS = 1 << 16
END = np.uint64(0x5851F42D4C957F2D)

# Of one piece of the texts, the pairs whose second word falls to a part: ``words`` and the number of pairs of
# each, the context of each pair, how often it occurs, how often in training texts, and the text of each occurrence.
SENT = "part int, piece string, n_docs int, ids binary, words binary, runs binary, contexts binary, sizes binary, trained binary, doc binary"
ASKED = "section int, part int, whole binary, contexts binary, counts binary"
ANSWERED = "section int, part int, whole binary, counts binary"
SUMS = "piece string, train_tokens long, ids binary, sums binary"
SCORES = "key long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word hash and the hash of the word before, for every token."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(filled(texts)))
    coded = words.flatten().dictionary_encode()
    forms = coded.dictionary.to_pylist()
    hashes = np.append(pd.util.hash_array(np.array([*forms, ""], object)[:-1], categorize=False), END)
    empty = np.array([*(f == "" for f in forms), False])
    ends = words.offsets.to_numpy().astype(np.int64)[1:]
    code = np.insert(coded.indices.to_numpy().astype(np.int64), ends, len(forms))
    text = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()) + 1)
    real = ~empty[code]
    word = hashes[code[real]]
    return text[real], word, np.append(END, word[:-1])


def _packed(hashes: np.ndarray) -> bytes:
    """The upper five bytes of each hash; among a million contexts hardly two share them."""
    return np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:]).tobytes()


def _unpacked(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Hashes from their upper five bytes, the lower three as zeros."""
    out = []
    for x in column:
        upper = np.frombuffer(x.as_buffer(), np.uint8).reshape(-1, 5)
        whole = np.zeros((len(upper), 8), np.uint8)
        whole[:, 3:] = upper
        out.append(whole.view("<u8").ravel())
    return out


def _edges(hashes: np.ndarray, bits: int) -> list[tuple[int, int]]:
    """Where each of 2^bits equal ranges of hashes begins and ends in sorted ones."""
    edges = np.searchsorted((hashes >> np.uint64(63 - bits)).astype(np.int64) >> 1, np.arange((1 << bits) + 1)).tolist()
    return list(zip(edges, edges[1:]))


def _send(bits: int):
    def run(batches):
        for n, batch in enumerate(slices(batches, "text", SLICE_BYTES, PIECE_TEXTS)):
            text, word, context = tokens(batch.column("text"))
            order = np.lexsort((context, word))
            text, word, context = text[order], word[order], context[order]
            first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (context[1:] != context[:-1])))
            train = batch.column("train").to_numpy(zero_copy_only=False)
            trained = np.add.reduceat(train[text].astype(np.int64), first)
            word, context, at = word[first], context[first], np.append(first, len(text))
            # A task that runs again must name its pieces as before.
            piece, ids = f"{TaskContext.get().partitionId()}-{n}", batch.column("key").to_numpy().astype("<i8").tobytes()
            for part, (a, b) in enumerate(_edges(word, bits)):
                if a < b:
                    words, runs = np.unique(word[a:b], return_counts=True)
                    columns = (np.diff(at[a : b + 1]).astype("<i4"), trained[a:b].astype("<i4"), text[at[a] : at[b]].astype("<u2"))
                    # Every text has an end, so the keys go where the ends go.
                    blobs = (ids if END in words else None, words.tobytes(), runs.astype("<i4").tobytes(), _packed(context[a:b]),
                             *(c.tobytes() for c in columns))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part], pa.int32()), pa.array([piece]), pa.array([batch.num_rows], pa.int32()), *(pa.array([x], pa.binary()) for x in blobs)],
                        [c.split()[0] for c in SENT.split(", ")],
                    )

    return run


def _read(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def seat(customers: np.ndarray, opening: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables of dishes with so many customers; ``opening`` weighs a new table against the seated customers."""
    tables, seated = np.minimum(customers, 1).astype(float), 1
    open_ = np.flatnonzero(customers > 1)
    while len(open_):
        block = np.minimum(max(1, seated // 8), customers[open_] - seated)
        new = opening[open_] / (opening[open_] + seated - DISCOUNT * tables[open_])
        tables[open_] += rng.binomial(block, new)
        seated += max(1, seated // 8)
        open_ = open_[customers[open_] > seated]
    return tables


class Dishes:
    """Words of one range of hashes with their customers in every restaurant."""

    def __init__(self, rows: pa.Table):
        word = np.concatenate([np.repeat(w, n) for w, n in zip(_read(rows["words"], "<u8"), _read(rows["runs"], "<i4"))])
        self.words, word = np.unique(word, return_inverse=True)
        self.contexts, context = np.unique(np.concatenate(_unpacked(rows["contexts"])), return_inverse=True)
        # A part has millions of pairs, so arrays are reused and kept narrow.
        word *= len(self.contexts)
        word += context
        del context
        pairs, pair = np.unique(word, return_inverse=True)
        del word
        self.pair = pair.astype(np.int32)
        del pair
        self.customers = np.bincount(self.pair, np.concatenate(_read(rows["trained"], "<i4")), len(pairs)).astype(np.int64)
        self.word, self.context = (x.astype(np.int32) for x in np.divmod(pairs, len(self.contexts)))
        self.count = np.bincount(self.word, self.customers, len(self.words))

    def by_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.context, values, len(self.contexts))

    def samples(self, whole: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For every sweep that counts, the tables of each pair beyond its first and, in the parent, those of each word.

        ``whole`` and ``pairs`` are totals of all parts: see ``_ask``.
        """
        rng = np.random.default_rng(int(self.words[0] >> np.uint64(1)))
        _, all_pairs, vocabulary = whole[:3]
        known = np.minimum(self.count, 1)
        base = 1 / (vocabulary + 1)
        # One customer sits at one table; only pairs with more have tables to sample.
        busy = np.flatnonzero(self.customers > 1)
        customers, word, context = self.customers[busy], self.word[busy], self.context[busy]
        once = np.bincount(self.word, np.minimum(self.customers, 1), len(self.words))
        tables, parent_tables, parent = pairs, vocabulary, np.full(len(self.words), base)
        for sweep in range(SWEEPS):
            more = seat(customers, (STRENGTH + DISCOUNT * tables[context]) * parent[word], rng) - 1
            sent_up = once + np.bincount(word, more, len(self.words))
            above = seat(sent_up.astype(np.int64), np.full(len(sent_up), (STRENGTH + DISCOUNT * parent_tables) * base), rng)
            tables = pairs + np.bincount(context, more, len(self.contexts))
            parent_tables = vocabulary + (above - known).sum()
            parent = sent_up - DISCOUNT * above + (STRENGTH + DISCOUNT * parent_tables) * base
            parent /= STRENGTH + all_pairs + more.sum()
            if sweep >= BURN_IN:
                extra = np.zeros(len(self.customers))
                extra[busy] = more
                yield extra, above


def _ask(bits: int, rows: pa.Table, answers: pa.Table | None = None) -> pa.Table:
    """What a part adds to the totals, in one row for each section of the contexts.

    ``whole`` holds the training tokens, pairs and vocabulary, ``counts`` the
    customers and pairs of each context.  Once the other totals are known tables
    are sampled, and for each sweep ``whole`` has the tables beyond the first of
    each pair and the tables of the parent, ``counts`` the former by context.
    """
    dishes = Dishes(rows)
    once = np.minimum(dishes.customers, 1)
    whole = [dishes.customers.sum(), once.sum(), (dishes.count > 0).sum()]
    counts = [dishes.by_context(x).astype("<f4") for x in (dishes.customers, once)]
    if answers is not None:
        known, found = _totals(answers)
        for extra, above in dishes.samples(known, found[1]):
            whole += [extra.sum(), above.sum()]
            counts.append(dishes.by_context(extra).astype("<f4"))
    whole, counts = np.array(whole, "<f8").tobytes(), np.stack(counts)
    edges = _edges(dishes.contexts, bits)
    return pa.table({
        "section": pa.array(range(len(edges)), pa.int32()),
        "part": pa.array([rows["part"][0].as_py()] * len(edges), pa.int32()),
        "whole": pa.array([whole] * len(edges), pa.binary()),
        "contexts": pa.array([_packed(dishes.contexts[a:b]) for a, b in edges], pa.binary()),
        "counts": pa.array([counts[:, a:b].tobytes() for a, b in edges], pa.binary()),
    })


def _counts(rows: pa.Table) -> np.ndarray:
    """The ``counts`` of all rows side by side: two lines, and one for each sweep in ``whole``."""
    lines = 2 + (len(rows["whole"][0].as_buffer()) // 8 - 3) // 2
    return np.concatenate([c.reshape(lines, -1) for c in _read(rows["counts"], "<f4")], axis=1)


def _answer(rows: pa.Table) -> pa.Table:
    """Add up the counts of each context in a section and give every part the totals of its own contexts."""
    contexts = _unpacked(rows["contexts"])
    at = np.unique(np.concatenate(contexts), return_inverse=True)[1]
    counts = _counts(rows)
    totals = np.stack([np.bincount(at, c)[at] for c in counts])
    ends = np.cumsum([len(c) for c in contexts])[:-1]
    # In one order, so that the same sums come out when a task runs again.
    whole = np.sum(sorted(map(tuple, _read(rows["whole"], "<f8"))), axis=0).tobytes()
    return pa.table({
        "section": rows["section"], "part": rows["part"], "whole": pa.array([whole] * len(contexts), pa.binary()),
        "counts": pa.array([t.astype("<f4").tobytes() for t in np.split(totals, ends, axis=1)], pa.binary()),
    })


def _totals(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    answers = answers.sort_by("section")
    return _read(answers["whole"][:1], "<f8")[0], _counts(answers)


def _score(rows: pa.Table, answers: pa.Table) -> pa.Table:
    dishes = Dishes(rows)
    whole, (customers, pairs, *extras) = _totals(answers)
    n, all_pairs, vocabulary, *sampled = whole
    once, p = np.minimum(dishes.customers, 1), np.zeros(len(dishes.customers))
    # The same tables come out as those in the totals.
    sweeps = zip(dishes.samples(whole, pairs), extras, sampled[::2], sampled[1::2])
    for (own, above), extra, all_extra, parent_tables in sweeps:
        own += once
        parent = np.bincount(dishes.word, own, len(dishes.words)) - DISCOUNT * above
        parent = (parent + (STRENGTH + DISCOUNT * parent_tables) / (vocabulary + 1)) / (STRENGTH + all_pairs + all_extra)
        p += dishes.customers - DISCOUNT * own + (STRENGTH + DISCOUNT * (pairs + extra)[dishes.context]) * parent[dishes.word]
    p = np.log10(p / (SWEEPS - BURN_IN) / (STRENGTH + customers[dishes.context]))
    known = (dishes.count > 0)[dishes.word]
    base = np.log10((dishes.count + 0.1) / (n + 0.1 * (vocabulary + 1)))[dishes.word]
    out, start = [], 0
    for sizes, doc, n_docs in zip(_read(rows["sizes"], "<i4"), _read(rows["doc"], "<u2"), rows["n_docs"].to_pylist()):
        pair = np.repeat(dishes.pair[start : start + len(sizes)], sizes)
        start += len(sizes)
        out.append(np.stack([np.bincount(doc, x, n_docs) for x in (None, known[pair], base[pair], p[pair])]).astype("<f8").tobytes())
    return pa.table({
        "piece": rows["piece"], "train_tokens": pa.array([int(n)] * len(out), pa.int64()), "ids": rows["ids"], "sums": pa.array(out, pa.binary())
    })


def _add(rows: pa.Table) -> pa.Table:
    """Sum the parts of one piece; its keys come in the row that has them."""
    ids = next(np.frombuffer(x.as_buffer(), "<i8") for x in rows["ids"] if x.is_valid)
    total = sum(x.reshape(4, -1) for x in _read(rows["sums"], "<f8"))
    return pa.table({
        "key": ids, "n_tokens": total[0].astype(np.int64), "n_known": total[1].astype(np.int64),
        "train_tokens": pa.array([rows["train_tokens"][0].as_py()] * len(ids), pa.int64()), "base_score": total[2], "score": total[3],
    })


def score_texts(docs: DataFrame, train, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fit on the rows for which ``train`` holds and score all.

    Returns (key, n_tokens, n_known, train_tokens, base_score, score); both
    scores are log10 probabilities, ``base_score`` that of smoothed word counts.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), train.alias("train")).where("key is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, size / PART_BYTES))))
    # All three passes over the parts read the files of this one exchange, so all take the same columns.
    sent = rows.mapInArrow(_send(bits), SENT).repartition("part")
    answers = lambda asked: asked.groupBy("section").applyInArrow(_answer, ANSWERED).groupBy("part")
    counted = answers(sent.groupBy("part").applyInArrow(lambda rows: _ask(bits, rows), ASKED))
    seated = answers(sent.groupBy("part").cogroup(counted).applyInArrow(lambda rows, found: _ask(bits, rows, found), ASKED))
    found = sent.groupBy("part").cogroup(seated).applyInArrow(_score, SUMS).groupBy("piece").applyInArrow(_add, SCORES)
    return found.withColumnRenamed("key", key)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model fitted on nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT == 0
    scores = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
