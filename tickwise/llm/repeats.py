"""Remove passages that an earlier document already has.

A window of ``window`` words is repeated if the same words also start somewhere
in a document with a smaller key.  Every word that a repeated window covers is
removed.

Windows are found through anchors.  An anchor is a shorter run of words that
starts at a place whose remainder by a period belongs to a difference cover, so
that whatever the places of two equal windows, some anchor lies at the same
distance from both starts.  Only a fraction of all places is hashed:

1. Tasks deal the anchors of their texts by hash and learn which of them a
   different text has too.  Most of the corpus ends here.
2. A match may reach from an anchor to either side.  All windows that contain a
   shared anchor are compared in full, by a hash of 96 bits, and each document
   learns which of its windows an earlier one has.

Texts with the same words are found by digest; all but the first are repeated
whole and take no further part.  Each task sends a key once, however often its
texts repeat it, so a passage that many documents share is spread evenly.

Words are split at ASCII white space and compared unchanged.  Texts shorter than
a window, missing and empty ones have nothing repeated.  Keys must be unique
integers; rows without one are left out.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import filled, slices, stored

SLICE_BYTES = 4_000_000
PART_BYTES = 24_000_000

# Perfect difference covers by period: every difference is one of two members, once.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16)}
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Stands for texts outside a slice.
NOBODY = np.iinfo(np.int64).min
SENT = "part int, piece long, ids binary, texts binary, sizes binary, keys binary, more binary"
FOUND = "piece long, ids binary, sizes binary, keys binary"


def period(window: int) -> int:
    """The longest period that leaves anchors of at least half a window."""
    return max(p for p in COVERS if 2 * (p - 1) <= window)


class Words:
    """The words of a slice of texts: their hashes in a row, and how many each text has."""

    def __init__(self, texts: pa.Array):
        self.lists = pc.ascii_split_whitespace(filled(texts))
        coded = self.lists.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).astype(object)
        codes = coded.indices.to_numpy()
        self.real = (distinct != "")[codes] if len(distinct) else np.zeros(0, bool)
        text = np.repeat(np.arange(len(self.lists)), np.diff(self.lists.offsets.to_numpy()))[self.real]
        self.hashes = pd.util.hash_array(distinct, categorize=False)[codes[self.real]] if len(distinct) else np.zeros(0, np.uint64)
        self.text, self.length = text, np.bincount(text, minlength=len(self.lists))
        self.place = np.arange(len(text)) - (np.cumsum(self.length) - self.length)[text]

    def runs(self, size: int, which: int = 0) -> np.ndarray:
        """A hash of the ``size`` words from each place; meaningless near the end of a text."""
        base = np.uint64(BASES[which])
        inverse = np.uint64(pow(BASES[which], -1, 1 << 64))
        n = len(self.hashes)
        powers = np.cumprod(np.full(n, base))
        total = np.append(np.uint64(0), np.cumsum(self.hashes * powers))
        end = np.minimum(np.arange(n) + size, n)
        value = (total[end] - total[:n]) * np.cumprod(np.full(n, inverse))
        return (value ^ (value >> np.uint64(32))) * base

    def starts(self, size: int) -> np.ndarray:
        """Whether a run of ``size`` words starts at each place."""
        return self.place + size <= self.length[self.text]

    def digests(self) -> list[bytes]:
        """A digest of the words of each text."""
        ends = np.cumsum(self.length)
        return [hashlib.blake2b(self.hashes[e - n : e].tobytes(), digest_size=16).digest() for n, e in zip(self.length, ends)]

    def anchors(self, window: int) -> np.ndarray:
        """Places of the anchors, in texts that hold a window."""
        step = period(window)
        at_cover = np.isin(self.place % step, COVERS[step])
        return np.flatnonzero(at_cover & self.starts(window - step + 1) & (self.length[self.text] >= window))


def _mixed(keys: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Keys told apart by document."""
    return keys + doc.astype(np.uint64) * np.uint64(BASES[1])


def _within(first: np.ndarray, length: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places lie in one of the ranges."""
    return np.cumsum(np.bincount(first, minlength=n + 1) - np.bincount(first + length, minlength=n + 1))[:n] > 0


def _packed(part: int, piece: int, ids: np.ndarray, doc: np.ndarray, keys: np.ndarray, texts=None, more=None) -> pa.RecordBatch:
    """Keys sorted by document, as one row."""
    here, sizes = np.unique(doc, return_counts=True)
    blobs = [ids[here], None if texts is None else texts[here], sizes.astype("<i4"), keys, more]
    columns = [pa.array([b"" if b is None else b.tobytes()], pa.binary()) for b in blobs]
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([piece]), *columns], ["part", "piece", "ids", "texts", "sizes", "keys", "more"])


def _dealt(bits: int, piece: int, ids: np.ndarray, doc: np.ndarray, keys: np.ndarray, texts=None, more=None):
    """One row for each range of keys."""
    part = (keys >> np.uint64(63 - bits)).astype(np.int64) >> 1
    order = np.lexsort((doc, part))
    edges = np.searchsorted(part[order], np.arange((1 << bits) + 1))
    for p, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
        if b > a:
            at = order[a:b]
            yield _packed(p, piece, ids, doc[at], keys[at], texts, None if more is None else more[at])


def _described(batches):
    for batch in slices(batches, "text", SLICE_BYTES):
        words = Words(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(words.length), pa.array(words.digests(), pa.binary())], ["key", "n", "digest"])


def _send_anchors(window: int, bits: int):
    """Deal anchors; those that two texts of the slice share are known to be shared."""

    def run(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            words, ids = Words(batch.column("text")), batch.column("key").to_numpy()
            at = words.anchors(window)
            if not len(at):
                continue
            keys, doc = words.runs(window - period(window) + 1)[at], words.text[at]
            texts = np.frombuffer(b"".join(d[:8] for d in words.digests()), "<u8")
            order = np.lexsort((ids[doc], keys))
            keys, doc = keys[order], doc[order]
            new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            several = np.minimum.reduceat(texts[doc], new) != np.maximum.reduceat(texts[doc], new)
            known = np.repeat(several, np.diff(np.append(new, len(keys))))
            piece = int(ids.min())
            if several.any():
                # Two texts that are none of the slice's stand for all that share these keys.
                shared, two = keys[new[several]], np.array([0, 1], np.uint64)
                yield from _dealt(bits, piece, np.full(2, NOBODY), np.repeat([0, 1], len(shared)), np.tile(shared, 2), two)
                by_doc = np.argsort(doc[known], kind="stable")
                yield _packed(piece % (1 << bits), piece, ids, doc[known][by_doc], keys[known][by_doc])
            alone = new[~several]
            yield from _dealt(bits, piece, ids, doc[alone], keys[alone], texts)

    return run


def _entries(rows: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows[column].to_pylist()), kind)


def _answer(rows: pa.Table, chosen: np.ndarray) -> pa.Table:
    """The chosen keys of every row, packed again by document."""
    at, out = 0, {"ids": [], "sizes": [], "keys": []}
    for ids, sizes, keys in zip(*(rows[c].to_pylist() for c in ("ids", "sizes", "keys"))):
        ids, sizes, keys = np.frombuffer(ids, "<i8"), np.frombuffer(sizes, "<i4"), np.frombuffer(keys, "<u8")
        mine = chosen[at : at + len(keys)] & (np.repeat(ids, sizes) != NOBODY)
        at += len(keys)
        left = np.bincount(np.repeat(np.arange(len(ids)), sizes)[mine], minlength=len(ids))
        for name, blob in (("ids", ids[left > 0]), ("sizes", left[left > 0].astype("<i4")), ("keys", keys[mine])):
            out[name].append(blob.tobytes())
    return pa.table({"piece": rows["piece"], **{k: pa.array(v, pa.binary()) for k, v in out.items()}})


def _split(rows: pa.Table, column: str) -> tuple[pa.Table, pa.Table]:
    """Rows to compare, and rows whose keys are decided already."""
    decided = pc.equal(pc.binary_length(rows[column]), 0)
    return rows.filter(pc.invert(decided)), rows.filter(decided)


def _shared(rows: pa.Table) -> pa.Table:
    """The anchors of one range that at least two different texts have."""
    rows, known = _split(rows, "texts")
    known = known.select(["piece", "ids", "sizes", "keys"])
    if not len(rows):
        return known
    keys, texts = _entries(rows, "keys", "<u8"), np.repeat(_entries(rows, "texts", "<u8"), _entries(rows, "sizes", "<i4"))
    order = np.argsort(keys)
    new = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    several = np.minimum.reduceat(texts[order], new) != np.maximum.reduceat(texts[order], new)
    chosen = np.empty(len(keys), bool)
    chosen[order] = np.repeat(several, np.diff(np.append(new, len(keys))))
    return pa.concat_tables([_answer(rows, chosen), known])


def _send_windows(window: int, bits: int):
    """Deal the windows around shared anchors; a slice knows itself which of them its earlier texts have."""

    def run(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            words, ids = Words(batch.column("text")), batch.column("key").to_numpy()
            step, at = period(window), words.anchors(window)
            keys = words.runs(window - step + 1)[at]
            at = at[np.isin(_mixed(keys, words.text[at]), _listed(batch.column("keys")))]
            first = at - np.minimum(words.place[at], step - 1)
            at = np.flatnonzero(_within(first, at - first + 1, len(words.text)) & words.starts(window))
            if not len(at):
                continue
            keys, more, doc = words.runs(window)[at], (words.runs(window, 1)[at] >> np.uint64(32)).astype("<u4"), words.text[at]
            order = np.lexsort((ids[doc], more, keys))
            keys, more, doc = keys[order], more[order], doc[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (more[1:] != more[:-1]))
            piece = int(ids.min())
            later = ids[doc] != ids[doc[np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))]]
            if later.any():
                by_doc = np.argsort(doc[later], kind="stable")
                yield _packed(piece % (1 << bits), piece, ids, doc[later][by_doc], keys[later][by_doc])
            yield from _dealt(bits, piece, ids, doc[new], keys[new], None, more[new])

    return run


def _earlier(rows: pa.Table) -> pa.Table:
    """The windows of one range that an earlier document has."""
    rows, known = _split(rows, "more")
    known = known.select(["piece", "ids", "sizes", "keys"])
    if not len(rows):
        return known
    keys, more = _entries(rows, "keys", "<u8"), _entries(rows, "more", "<u4")
    ids = np.repeat(_entries(rows, "ids", "<i8"), _entries(rows, "sizes", "<i4"))
    order = np.lexsort((ids, more, keys))
    k, m = keys[order], more[order]
    new = np.append(True, (k[1:] != k[:-1]) | (m[1:] != m[:-1]))
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(k)), 0))]
    chosen = np.empty(len(keys), bool)
    chosen[order] = ids[order] != ids[first]
    return pa.concat_tables([_answer(rows, chosen), known])


def _gathered(rows: pa.Table) -> pa.Table:
    """The keys of each document of one slice."""
    ids, keys = np.repeat(_entries(rows, "ids", "<i8"), _entries(rows, "sizes", "<i4")), _entries(rows, "keys", "<u8")
    order = np.argsort(ids, kind="stable")
    ids, first = np.unique(ids[order], return_index=True)
    return pa.table({"key": ids, "keys": pa.array([k.tobytes() for k in np.split(keys[order], first[1:])][: len(ids)], pa.binary())})


def _listed(keys: pa.Array) -> np.ndarray:
    """The keys of a column of packed lists, told apart by row."""
    sizes = pc.fill_null(pc.binary_length(keys), 0).to_numpy() // 8
    return _mixed(np.frombuffer(b"".join(k or b"" for k in keys.to_pylist()), "<u8"), np.repeat(np.arange(len(keys)), sizes))


def _cut(window: int):
    def run(batches):
        for batch in slices(batches, "text", SLICE_BYTES):
            words = Words(batch.column("text"))
            at = np.flatnonzero(words.starts(window))
            found = at[np.isin(_mixed(words.runs(window)[at], words.text[at]), _listed(batch.column("keys")))]
            whole = pc.fill_null(batch.column("copy"), False).to_numpy(zero_copy_only=False)
            kept = ~(_within(found, np.full(len(found), window), len(words.text)) | whole[words.text])
            n = np.bincount(words.text[kept], minlength=len(whole))
            flat = words.lists.flatten().filter(pa.array(words.real)).filter(pa.array(kept))
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)), pa.int32()), flat), " ")
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(words.length), pa.array(words.length - n), text], ["key", "n_words", "n_removed", "text"])

    return run


def remove_repeats(docs: DataFrame, window: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_words, n_removed, text) of every document with a key.

    ``text`` has the words that are left, joined by single blanks.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    about = stored(rows.mapInArrow(_described, "key long, n long, digest binary"), "text-digests").where(F.col("n") >= window)
    firsts = about.groupBy("digest").agg(F.min("key").alias("key")).select("key")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, size / PART_BYTES))))

    anchors = rows.mapInArrow(_send_anchors(window, bits), SENT).groupBy("part").applyInArrow(_shared, FOUND)
    anchors = anchors.groupBy("piece").applyInArrow(_gathered, "key long, keys binary").join(firsts, "key", "left_semi")
    near = rows.join(stored(anchors, "shared-anchors"), "key")
    windows = near.mapInArrow(_send_windows(window, bits), SENT).groupBy("part").applyInArrow(_earlier, FOUND)
    repeated = windows.groupBy("piece").applyInArrow(_gathered, "key long, keys binary").withColumn("copy", F.lit(False))

    copies = about.join(firsts, "key", "left_anti").select("key", F.lit(None).cast("binary").alias("keys"), F.lit(True).alias("copy"))
    marks = stored(repeated.unionByName(copies), "repeated-windows")
    cut = rows.join(marks, "key", "left").select("key", "text", "keys", "copy")
    return cut.mapInArrow(_cut(window), "key long, n_words long, n_removed long, text string").withColumnRenamed("key", key)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
