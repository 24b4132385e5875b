"""Pack tokenized documents into training sequences with a controlled mixture.

1. Documents are tokenized once, in Arrow batches, and the ids are written to
   the shared folder (two bytes an id while the vocabulary allows it).
2. Rows are dealt into groups of a bounded number of tokens by a hash of their
   row number, so neither a large source nor repeated rows fill one group.
3. Inside a group each source is a queue.  Every window of a sequence credits
   each source with its share of the window and serves the queues in turn by
   credit (deficit round robin).  What a source could not use, or took beyond
   its share when others ran dry, stays in its credit for the next window.
4. The credit a source has at the start of a group is what the groups before
   it owe: its share of their tokens less the tokens it had in them.  That is
   known from counts alone, so groups are packed in parallel.

Documents are cut where a window or a share ends; every id lies in exactly one
piece.  All sequences have the full length but the last few of a group, whose
lengths are powers of two, so nothing is padded.

A missing text is an empty document: only its end mark is packed.  Rows
without a source share one queue.  An empty table gives no pieces.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import deque

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tickwise.llm.tables import filled, slices, stored

LENGTH = 4096
END_ID = 2
GROUP_TOKENS = 4_000_000
SLICE_BYTES = 4_000_000
KNOWN_UNITS = 250_000

# Letters of Latin-1 and the printable ASCII characters, without those that start a contraction or a control token.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(f"[!-&(-;=-~{LETTERS}]+")
UNITS = re.compile(f"[{LETTERS}]+|[0-9]|[^0-9{LETTERS}]+")
BYTES = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
SPELLING = {i: BYTES.pre_tokenize_str(chr(i).lower())[0][0] for i in (*range(33, 127), *range(192, 256))}
PIECES = (
    "{key} {key_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def encode_words(tokenizer: Tokenizer, words: list[str], known: dict[str, bytes] | None = None) -> list[bytes]:
    """Ids of each word, four bytes an id; ``known`` keeps those of the first ``KNOWN_UNITS`` units between calls.

    The tokenizer never joins runs of letters, single digits and runs of other
    characters, so a plain word has the ids of these units.  Far fewer units than
    words differ.  All other words are split by the tokenizer itself.
    """
    known = {} if known is None else known
    found: dict[str, bytes] = {}
    others = [w for w in words if w not in known and PLAIN.fullmatch(w) is None]
    found.update(zip(others, (_packed(e.ids) for e in tokenizer.encode_batch(others, add_special_tokens=False))))
    tokens, out = tokenizer.model.tokenize, []
    for word in words:
        ids = known.get(word, found.get(word))
        if ids is None:
            units = UNITS.findall(word)
            for unit in units:
                if unit not in known and unit not in found:
                    found[unit] = _packed([t.id for t in tokens(unit.translate(SPELLING))])
            ids = b"".join([known[u] if u in known else found[u] for u in units])
        out.append(ids)
    if len(known) < KNOWN_UNITS:
        known.update(found)
    return out


def encode_texts(tokenizer: Tokenizer, texts: pa.Array, known: dict[str, bytes] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts and where each text's ids end; END_ID closes every text.

    The tokenizer never joins characters across white space, so each distinct
    word of the batch is encoded once.
    """
    words = pc.ascii_split_whitespace(filled(texts))
    coded = words.flatten().dictionary_encode()
    of_word = [*encode_words(tokenizer, coded.dictionary.to_pylist(), known), _packed([END_ID])]
    lengths = np.fromiter(map(len, of_word), np.int64, len(of_word)) // 4
    ids = np.frombuffer(b"".join(of_word), np.uint32)
    # The end mark is a last word of every text.
    ends = words.offsets.to_numpy().astype(np.int64)[1:] - words.offsets[0].as_py()
    order = np.insert(coded.indices.to_numpy().astype(np.int64), ends, len(of_word) - 1)
    n = lengths[order]
    upto = np.cumsum(n)
    first = np.cumsum(lengths) - lengths
    at = np.arange(int(upto[-1]) if len(upto) else 0) + np.repeat(first[order] - (upto - n), n)
    return ids[at], upto[ends + np.arange(len(ends))]


def tokenize(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Rows of (key, source, n_ids, ids, width): the little-endian ids of every document.

    ``tokenizer`` is the path of a word-wise BPE vocabulary file, or its name in
    the folder that TOKENIZER_DIR names on every machine.
    """

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        model = Tokenizer.from_file(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
        kind, width = (np.dtype("<u2"), 2) if model.get_vocab_size() <= 1 << 16 else (np.dtype("<u4"), 4)
        known: dict[str, bytes] = {}
        for batch in slices(batches, "text", SLICE_BYTES):
            ids, ends = encode_texts(model, batch.column("text"), known)
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            edges = np.concatenate([[0], ends]) * width
            blob = pa.Array.from_buffers(
                pa.large_binary(), len(ends), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(ids.astype(kind))]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("source"), pa.array(ends - starts, pa.int64()), blob.cast(pa.binary()),
                 pa.array(np.full(len(ends), width, np.int32))],
                ["key", "source", "n_ids", "ids", "width"],
            )

    rows = docs.select(F.col(key).alias("key"), F.col(source).cast("string").alias("source"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, source string, n_ids long, ids binary, width int")


def fill(queues: dict, shares: dict, credit: dict, length: int = LENGTH):
    """Yield (sequence, offset, document, start, count) until the queues are empty.

    ``queues`` maps a source to a deque of [document, ids left, ids taken].
    """
    left = {s: sum(d[1] for d in q) for s, q in queues.items()}
    total, sequence = sum(left.values()), 0
    while total:
        room = length if total >= length else 1 << (total.bit_length() - 1)
        total -= room
        offset = 0
        for s in left:
            credit[s] += shares[s] * room
        for within_share in (True, False):
            for s in sorted(left, key=lambda s: -credit[s]):
                take = min(room - offset, left[s])
                if within_share:
                    take = min(take, int(credit[s]))
                if take <= 0:
                    continue
                credit[s] -= take
                left[s] -= take
                while take:
                    doc = queues[s][0]
                    n = min(take, doc[1])
                    yield sequence, offset, doc[0], doc[2], n
                    offset, take = offset + n, take - n
                    doc[1], doc[2] = doc[1] - n, doc[2] + n
                    if not doc[1]:
                        queues[s].popleft()
        sequence += 1


def _pack(rows: pa.Table, plan: pa.Table) -> pa.Table:
    group = plan.column("grp")[0].as_py()
    sources = plan.column("source").to_pylist()
    shares = dict(zip(sources, plan.column("share").to_pylist()))
    credit = dict(zip(sources, plan.column("credit").to_pylist()))
    rows = rows.combine_chunks()
    width = rows.column("width")[0].as_py()
    lengths = rows.column("n_ids").to_pylist()
    queues: dict = {}
    for i, (s, n) in enumerate(zip(rows.column("source").to_pylist(), lengths)):
        queues.setdefault(s, deque()).append([i, n, 0])
    ids = rows.column("ids")
    out, last, values = [], -1, {}
    for sequence, offset, doc, start, n in fill(queues, shares, credit):
        if start == 0:
            values[doc] = np.frombuffer(ids[doc].as_py(), f"<u{width}").astype("<u4")
        out.append((doc, start, n, zlib.crc32(values[doc][start : start + n]), lengths[doc], (group << 32) + sequence, offset))
        if start + n == lengths[doc]:
            del values[doc]
    columns = list(zip(*out))
    return pa.Table.from_arrays(
        [rows.column("key").take(pa.array(columns[0])), *(pa.array(c, pa.int64()) for c in columns[1:])],
        ["key", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
    )


def pack(tokens: DataFrame, mixture: dict[str | None, float] | None = None) -> DataFrame:
    """Pieces of packed sequences: which ids of which document lie where.

    ``tokens`` must be a stored table (it is read three times).  ``mixture``
    gives the weight of each source; by default every source has the share of
    its tokens, so that all queues last to the end.
    """
    total = tokens.agg(F.sum("n_ids")).first()[0] or 0
    groups = max(1, -(-total // GROUP_TOKENS))
    tokens = tokens.withColumn("grp", F.pmod(F.xxhash64("row"), F.lit(groups)))
    counts = tokens.groupBy("grp", "source").agg(F.sum("n_ids").alias("n"))
    weights = counts.groupBy("source").agg(F.sum("n").cast("double").alias("weight"))
    if mixture is not None:
        given = F.create_map(*[F.lit(x) for s, w in mixture.items() for x in (s or "", float(w))])
        weights = weights.withColumn("weight", F.coalesce(given[F.coalesce("source", F.lit(""))], F.lit(0.0)))
    whole = weights.agg(F.sum("weight").alias("whole"))
    shares = weights.crossJoin(F.broadcast(whole)).select(
        F.col("source").alias("of"), (F.col("weight") / F.greatest("whole", F.lit(1e-9))).alias("share")
    )
    # One row per group: about one for every GROUP_TOKENS of the corpus.
    earlier = Window.orderBy("g").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.groupBy(F.col("grp").alias("g")).agg(F.sum("n").alias("in_group"))
    before = before.select("g", F.coalesce(F.sum("in_group").over(earlier), F.lit(0)).alias("all_before"))
    own = Window.partitionBy("source").orderBy("grp").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        counts.withColumn("own_before", F.coalesce(F.sum("n").over(own), F.lit(0)))
        .join(before, F.col("g") == F.col("grp"))
        .join(shares, F.col("of").eqNullSafe(F.col("source")))
        .select("grp", "source", "share", (F.col("share") * F.col("all_before") - F.col("own_before")).alias("credit"))
    )
    kind = tokens.schema["key"].dataType.simpleString()
    return (
        tokens.groupBy("grp")
        .cogroup(stored(plan, "packing-plan").groupBy("grp"))
        .applyInArrow(_pack, PIECES.format(key="key", key_type=kind))
    )


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id") -> DataFrame:
    """Tokenize and pack documents; the pieces carry the document's key."""
    tokens = tokenize(docs, tokenizer, key).withColumn("row", F.monotonically_increasing_id())
    return pack(stored(tokens, "tokens")).withColumnRenamed("key", key)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 ids, sources mixed by their share of the corpus."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), "word_bpe_49k.json")
