"""Link documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

The join is exact and never lists all pairs of a group:

1. Equal sets are found by digest; one document stands for each.
2. A document can only link if three quarters of its shingles occur elsewhere.
   Tasks send each shingle of their texts once, dealt by its hash, and learn
   how many of a document's shingles other texts have.  Most documents end here.
3. For the rest, shingles are put into several global orders, all rare first
   but with ties broken differently.  Under every order two similar sets share
   a shingle of their prefixes (the first quarter plus one), so a pair found by
   one order must pass the others before its sets are compared.
4. The documents of a prefix shingle are first compared with one of them.  Then
   only pairs whose documents lie in different components are still open.  The
   join that finds them compares bit signatures of the whole sets, which bound
   how much two sets differ, and yields only pairs that can still be similar.

A large group of copies is so joined by as many pairs as it has members, and
nothing that grows with the corpus passes through the driver.

Words are split at ASCII white space, A-Z in lower case.  A text of one to four
words has one shingle, the whole; a missing or empty text has none and links
with nothing.  Keys must be unique integers; rows without one are left out.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.tables import filled, slices, stored

N = 5
PERCENT = 75
SLICE_BYTES = 2_000_000
PIECE_SHINGLES = 1_000_000
PART_BYTES = 12_000_000
SIGNATURE_WORDS = 16

MIX = np.uint64(0x9E3779B97F4A7C15)
PIECE = "piece long, ids binary, shared binary"
COUNTED = "part int, piece long, ids binary, known binary, own binary, shingles binary"


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted 64-bit hashes of every text's distinct shingles, in a row, and the size of each set."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(filled(texts)))
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    real = np.array([w != "" for w in distinct], bool)
    codes = coded.indices.to_numpy()
    hashes = pd.util.hash_array(distinct.astype(object), categorize=False)[codes]
    text = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
    if not real.all():
        hashes, text = hashes[real[codes]], text[real[codes]]
    length = np.bincount(text, minlength=len(words))
    first = np.cumsum(length) - length
    rolled = hashes.copy()
    for k in range(1, N):
        # A text of fewer words is hashed as far as it goes.
        more = np.flatnonzero(text[k:] == text[:-k]) if len(text) > k else np.zeros(0, np.int64)
        rolled[more] = (rolled[more] ^ (rolled[more] >> np.uint64(31))) * MIX + hashes[more + k]
    place = np.arange(len(text)) - first[text]
    whole = (place + N <= length[text]) | (place == 0)
    text, rolled = text[whole], rolled[whole]
    order = np.lexsort((rolled, text))
    text, rolled = text[order], rolled[order]
    new = np.append(True, (text[1:] != text[:-1]) | (rolled[1:] != rolled[:-1]))[: len(text)]
    return rolled[new], np.bincount(text[new], minlength=len(words))


def _sets(batches):
    """Pieces of a batch: keys, shingles and sizes."""
    for batch in slices(batches, "text", SLICE_BYTES):
        shingles, sizes = shingle_sets(batch.column("text"))
        yield batch.column("key"), shingles, sizes


def _pieces(batches):
    """Sets of several slices together, as few large pieces are cheaper to send than many small ones."""
    held, n = [], 0
    for part in _sets(batches):
        held.append(part)
        n += len(part[1])
        if n >= PIECE_SHINGLES:
            yield _together(held)
            held, n = [], 0
    if held:
        yield _together(held)


def _together(parts):
    keys, shingles, sizes = zip(*parts)
    return pa.concat_arrays(keys), np.concatenate(shingles), np.concatenate(sizes)


def _described(batches):
    for keys, shingles, sizes in _sets(batches):
        ends = np.cumsum(sizes)
        digests = [hashlib.blake2b(shingles[e - n : e].tobytes(), digest_size=16).digest() for n, e in zip(sizes, ends)]
        yield pa.RecordBatch.from_arrays([keys, pa.array(sizes, pa.int64()), pa.array(digests, pa.binary())], ["key", "n", "digest"])


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per set, for each of 1,024 classes of hashes, whether it holds an odd number of them.

    A shingle that only one of two sets has flips one bit, so the signatures
    differ in at most as many bits as the sets in shingles.
    """
    bits = np.zeros(len(sizes) * SIGNATURE_WORDS, np.uint64)
    word = (shingles >> np.uint64(6)) % np.uint64(SIGNATURE_WORDS)
    place = np.repeat(np.arange(len(sizes)), sizes) * SIGNATURE_WORDS + word.astype(np.int64)
    np.bitwise_xor.at(bits, place, np.uint64(1) << (shingles & np.uint64(63)))
    return bits.reshape(-1, SIGNATURE_WORDS)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values.view(np.int64)))


def _stored_sets(batches):
    for keys, shingles, sizes in _sets(batches):
        bits = _lists(signatures(shingles, sizes).ravel(), np.full(len(sizes), SIGNATURE_WORDS))
        yield pa.RecordBatch.from_arrays([keys, _lists(shingles, sizes), bits], ["key", "shingles", "bits"])


def _send(bits: int):
    def run(batches):
        for keys, shingles, sizes in _pieces(batches):
            keys = keys.to_numpy()
            doc = np.repeat(np.arange(len(keys)), sizes)
            # Copies within the piece count once, under their smallest key.
            ends, kept = np.cumsum(sizes), {}
            for i in np.argsort(keys, kind="stable"):
                kept.setdefault(hashlib.blake2b(shingles[ends[i] - sizes[i] : ends[i]].tobytes(), digest_size=16).digest(), i)
            one = np.zeros(len(keys), bool)
            one[list(kept.values())] = True
            doc, shingles = doc[one[doc]], shingles[one[doc]]
            order = np.argsort(shingles)
            doc, shingles = doc[order], shingles[order]
            new = np.append(True, shingles[1:] != shingles[:-1])[: len(doc)]
            single = new & np.append(new[1:], True)[: len(doc)]
            part = (shingles >> np.uint64(63 - bits)).astype(np.int64) >> 1
            edges = np.searchsorted(part, np.arange((1 << bits) + 1))
            for p, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
                if a == b:
                    continue
                d, s, alone, first = doc[a:b], shingles[a:b], single[a:b], new[a:b]
                own, known = np.bincount(d[alone], minlength=len(keys)), np.bincount(d[~alone], minlength=len(keys))
                here = np.flatnonzero(own + known)
                by_doc = np.argsort(d[alone], kind="stable")
                # Shingles that only one text of the piece has come first, by text; the others follow once.
                sent = np.concatenate([s[alone][by_doc], s[first & ~alone]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p], pa.int32()), pa.array([keys.min()], pa.int64()), pa.array([keys[here].astype("<i8").tobytes()]),
                     pa.array([known[here].astype("<i4").tobytes()]), pa.array([own[here].astype("<i4").tobytes()]),
                     pa.array([sent.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()])],
                    ["part", "piece", "ids", "known", "own", "shingles"],
                )

    return run


def _count(rows: pa.Table) -> pa.Table:
    """How many shingles of each document also occur in other texts, of one range of hashes.

    The counts stay packed by the piece of the corpus that they came from.
    Five bytes of a hash are compared here.  A false match only keeps a
    document that the exact comparison drops later.
    """
    sent = []
    for blob in rows["shingles"]:
        raw = np.frombuffer(blob.as_buffer(), np.uint8).reshape(-1, 5)
        wide = np.zeros((len(raw), 8), np.uint8)
        wide[:, :5] = raw
        sent.append(wide.view("<u8").ravel())
    every = np.sort(np.concatenate(sent))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    found, counts = [], []
    for shingles, ids, known, own in zip(sent, rows["ids"], rows["known"], rows["own"]):
        ids, known, own = (np.frombuffer(x.as_buffer(), k) for x, k in ((ids, "<i8"), (known, "<i4"), (own, "<i4")))
        mine = shingles[: own.sum()]
        at = np.searchsorted(shared, mine)
        elsewhere = (shared[np.minimum(at, len(shared) - 1)] == mine) if len(shared) else np.zeros(len(mine), bool)
        total = known + np.bincount(np.repeat(np.arange(len(ids)), own), elsewhere, len(ids)).astype(np.int64)
        found.append(ids[total > 0].tobytes())
        counts.append(total[total > 0].astype("<i4").tobytes())
    return pa.table({"piece": rows["piece"], "ids": pa.array(found, pa.binary()), "shared": pa.array(counts, pa.binary())})


def _add_up(rows: pa.Table) -> pa.Table:
    """The counts of one piece's documents over all ranges of hashes."""
    ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), "<i8")
    counts = np.frombuffer(b"".join(rows["shared"].to_pylist()), "<i4")
    keys, place = np.unique(ids, return_inverse=True)
    return pa.table({"key": keys, "shared": np.bincount(place, counts, len(keys)).astype(np.int64)})


def _enough(inter: Column, a: Column, b: Column) -> Column:
    return 100 * inter >= PERCENT * (a + b - inter)


def _may_link(bits_a: str, bits_b: str, a: Column, b: Column) -> Column:
    """False only for sets that differ in too many shingles to be similar."""
    differ = sum((F.bit_count(F.col(bits_a)[i].bitwiseXOR(F.col(bits_b)[i])) for i in range(SIGNATURE_WORDS)), F.lit(0))
    return (100 + PERCENT) * differ <= (100 - PERCENT) * (a + b)


def _prefixes(sets: DataFrame) -> DataFrame:
    """Per document the prefixes of its set under three orders, without shingles that no other set has."""
    rows = sets.select("key", "n", F.explode("shingles").alias("s"))
    often = rows.groupBy(F.col("s").alias("t")).agg(F.count("*").alias("df")).where("df > 1")
    rows = rows.join(often, F.col("s") == F.col("t"))
    orders = {"p1": F.col("s"), "p2": F.xxhash64("s"), "p3": F.reverse(F.hex("s"))}
    found = rows.groupBy("key", "n").agg(
        *[F.sort_array(F.collect_list(F.struct("df", o.alias("o"), "s"))).alias(p) for p, o in orders.items()]
    )
    # Shingles of one document alone would come first and take their share of the prefix.
    length = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1 - (F.col("n") - F.size("p1"))
    return found.where(length > 0).select("key", "n", *[F.slice(F.col(p)["s"], 1, length.cast("int")).alias(p) for p in orders])


def _links(pairs: DataFrame, heads: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that are similar."""
    side = lambda t, x, columns: t.select(F.col("key").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in columns])
    pairs = pairs.join(side(heads, "a", ["n", "p2", "p3"]), "a").join(side(heads, "b", ["n", "p2", "p3"]), "b")
    fits = (100 * F.least("n_a", "n_b") >= PERCENT * F.greatest("n_a", "n_b")) & F.arrays_overlap("p2_a", "p2_b") & F.arrays_overlap("p3_a", "p3_b")
    pairs = pairs.where(fits).select("a", "b", "n_a", "n_b")
    both = pairs.join(side(sets, "a", ["shingles"]), "a").join(side(sets, "b", ["shingles"]), "b")
    return both.where(_enough(F.size(F.array_intersect("shingles_a", "shingles_b")), F.col("n_a"), F.col("n_b"))).select("a", "b")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of (key, n_shingles, component_id) for every document with a key.

    ``component_id`` is the smallest key that can be reached by links.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    about = stored(rows.mapInArrow(_described, "key long, n long, digest binary"), "shingle-digests")
    same = about.where("n > 0").groupBy("digest").agg(F.min("key").alias("first"), F.first("n").alias("n"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(0, math.ceil(math.log2(max(1, size / PART_BYTES))))
    sent = rows.mapInArrow(_send(bits), COUNTED)
    counted = sent.groupBy("part").applyInArrow(_count, PIECE)
    shared = counted.groupBy("piece").applyInArrow(_add_up, "key long, shared long")
    able = same.join(shared, F.col("first") == F.col("key")).where(100 * F.col("shared") >= PERCENT * F.col("n")).select("key", "n")
    able = stored(able, "candidates")
    sets = rows.join(able.select("key"), "key").select("key", "text").mapInArrow(_stored_sets, "key long, shingles array<long>, bits array<long>")
    sets = stored(sets.join(able, "key"), "shingle-sets")
    heads = stored(_prefixes(sets), "prefixes")

    posted = heads.select("key", F.explode("p1").alias("s"))
    pivots = posted.groupBy("s").agg(F.min("key").alias("a"))
    near = posted.join(pivots, "s").where("a <> key").select("a", F.col("key").alias("b")).distinct()
    links = stored(_links(near, heads, sets), "links")
    part = stored(components(links), "components")

    posted = posted.join(part, F.col("node") == F.col("key"), "left").select("s", "key", F.coalesce("component", "key").alias("c"))
    mixed = posted.groupBy("s").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high").select("s")
    open_ = posted.join(mixed, "s").join(sets.select("key", "n", "bits"), "key")
    open_ = stored(open_.select("s", "key", "c", "n", "bits"), "open-shingles")
    left, right = open_.toDF("s", "a", "ca", "na", "bits_a"), open_.toDF("t", "b", "cb", "nb", "bits_b")
    other = (F.col("s") == F.col("t")) & (F.col("a") < F.col("b")) & (F.col("ca") != F.col("cb"))
    apart = left.join(right, other & _may_link("bits_a", "bits_b", F.col("na"), F.col("nb")))
    rest = apart.select("a", "b").distinct().join(near, ["a", "b"], "left_anti")
    whole = components(links.unionByName(_links(rest, heads, sets)))

    named = about.join(same.select("digest", "first"), "digest", "left").join(whole, F.col("node") == F.col("first"), "left")
    return named.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", F.when(F.col("n") > 0, F.col("first")), "key").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by similarity of their shingles."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
