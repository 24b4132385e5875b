"""Find and remove benchmark passages in training texts.

Each task indexes the texts it reads, a shard at a time, with an FM-index over
words, and searches every ten-word window of the benchmark items in it: a
backward search narrows all windows at once, sampled suffix positions tell
where the matches lie, and overlapping matches merge into spans.  An item of
fewer than ten words is searched as a whole.

Texts never leave their task, so nothing is shuffled and a source or group of
copies of any size stays spread out; equal texts of a shard are indexed once.
Benchmark items are read from files of at most BLOCK_ITEMS items, one after the
other, so a task never holds them all.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case.  Missing and empty texts have no words.  Items without words match
nothing; an item without an id marks its passages but is not listed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import dataset
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.fm_index import FMIndex
from tickwise.llm.tables import filled, new_folder, open_store

WINDOW = 10
BLOCK_ITEMS = 20_000
SHARD_BYTES = 4_000_000

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOUND = "struct<n_words:long,n_hit:long,items:array<string>,spans:array<struct<start:int,end:int>>>"
SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(SPAN))])

# Bytes of a text to bytes of its words: lower case, and a blank for every separator.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[[b for b in range(128) if not chr(FOLDED[b]).isalnum()]] = 32


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Word codes of all texts in a row, the number of words of each text, and the distinct words."""
    texts = pa.concat_arrays([filled(texts).cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    folded = pa.py_buffer(FOLDED[np.frombuffer(data, np.uint8)]) if data is not None and data.size else data
    lists = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, folded], offset=texts.offset))
    coded = lists.flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    text = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    # A text that begins or ends with a separator has an empty word there.
    real = np.append(pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False), False)[codes]
    return codes[real], np.bincount(text[real], minlength=len(lists)), words


@dataclass
class Phrases:
    """The distinct windows of benchmark items, last word first, and the items of each."""

    words: pa.Array
    windows: np.ndarray
    lengths: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, ids: list[str | None], texts: pa.Array) -> Phrases:
        codes, lengths, words = split_words(texts)
        rows: dict[tuple, set] = {}
        for item, end, n in zip(ids, np.cumsum(lengths).tolist(), lengths.tolist()):
            for last in range(end - n + min(n, WINDOW), end + 1) if n else ():
                rows.setdefault(tuple(codes[max(end - n, last - WINDOW) : last][::-1].tolist()), set()).add(item)
        windows = np.full((len(rows), WINDOW), -1, np.int64)
        for i, row in enumerate(rows):
            windows[i, : len(row)] = row
        return cls(words, windows, (windows >= 0).sum(1), [sorted(x for x in s if x is not None) for s in rows.values()])


def search_shard(texts: pa.Array, blocks) -> list[dict]:
    """What the phrases of all blocks hit in each text."""
    distinct = filled(texts).dictionary_encode()
    codes, lengths, words = split_words(distinct.dictionary)
    index = FMIndex(codes, lengths, len(words))
    begin = np.cumsum(lengths + 1) - lengths - 1
    edges = np.zeros(index.n + 1, np.int64)
    items: list[set] = [set() for _ in lengths]
    for phrases in blocks:
        known = pc.fill_null(pc.index_in(phrases.words, words.cast(phrases.words.type)), -1).to_numpy().astype(np.int64)
        patterns = np.append(known, -1)[phrases.windows]
        possible = np.flatnonzero(((patterns >= 0) | (phrases.windows < 0)).all(1))
        live, low, high = index.search(patterns[possible])
        n = high - low
        window = np.repeat(possible[live], n)
        at = index.locate(np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - low, n))
        np.add.at(edges, at, 1)
        np.add.at(edges, at + phrases.lengths[window], -1)
        text = np.searchsorted(begin, at, "right") - 1
        for t, w in np.unique(np.stack([text, window]), axis=1).T.tolist():
            items[t].update(phrases.items[w])
    hit = np.cumsum(edges) > 0
    found = []
    for i, (start, n) in enumerate(zip(begin.tolist(), lengths.tolist())):
        mine = hit[start : start + n]
        spans = _spans(distinct.dictionary[i].as_py(), mine) if mine.any() else []
        found.append({"n_words": n, "n_hit": int(mine.sum()), "items": sorted(items[i]), "spans": spans})
    return [found[i] for i in distinct.indices.to_pylist()]


def _spans(text: str, hit: np.ndarray) -> list[dict]:
    """Character spans of the stretches of hit words."""
    change = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    words = [m.span() for m in WORD.finditer(re.sub("[A-Z]", lambda m: m[0].lower(), text))]
    return [{"start": words[a][0], "end": words[b - 1][1]} for a, b in zip(change[::2], change[1::2])]


def passages(text: Column, benchmark: DataFrame, item: str = "item_id", item_text: str = "text") -> Column:
    """What of the benchmark a text column holds: n_words, n_hit, items and character spans."""
    folder = new_folder(benchmark.sparkSession, "benchmark")
    benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).write.option(
        "maxRecordsPerFile", BLOCK_ITEMS
    ).parquet(folder)

    def run(texts: pa.Array) -> pa.Array:
        store, path = open_store(folder)
        files = dataset.dataset(path, filesystem=store, format="parquet").files

        def blocks():
            for file in files:
                table = dataset.dataset(file, filesystem=store, format="parquet").to_table().combine_chunks()
                if table.num_rows:
                    yield Phrases.of(table["item"].to_pylist(), table["text"].combine_chunks())

        # A single block is read once for all shards of the batch.
        kept = list(blocks()) if len(files) == 1 else None
        size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        shard = np.cumsum(size) // SHARD_BYTES
        found = []
        for start, end in zip(cuts := [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist()], [*cuts[1:], len(texts)]):
            found += search_shard(texts.slice(start, end - start), kept if kept is not None else blocks())
        return pa.array(found, FOUND_TYPE)

    return F.arrow_udf(run, FOUND)(text)


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, cut in zip(texts.to_pylist(), spans.to_pylist()):
        for span in reversed(cut or []):
            text = text[: span["start"]] + text[span["end"] :]
        out.append(text)
    return pa.array(out, pa.string())


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with benchmark passages cut out of ``text``."""
    rows = docs.select(F.struct("*").alias("row"), passages(F.col(text), benchmark).alias("found"))
    cut = F.when(F.size("found.spans") > 0, F.arrow_udf(_without, "string")(F.col(f"row.{text}"), F.col("found.spans")))
    return rows.select(*[F.coalesce(cut, f"row.{c}").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Search every benchmark item in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = passages(F.col("text"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        "found.spans",
    )
