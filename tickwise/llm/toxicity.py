"""Find toxic sentences with a model trained from document labels only.

A document is toxic when at least one of its sentences is.  Each sentence gets
a probability from the words in it (logistic); a document's score is the
noisy-or of its sentences, 1 - prod(1 - p).  Training follows the gradient of
the document's likelihood through the noisy-or, so the labels of documents
teach the weights of words, and the sentences that carry a document's score can
be listed.

The model is fitted on at most MAX_DOCS labelled documents of each class (those
with the smallest hash of their key) and keeps at most MAX_WORDS words, chosen
by how their document counts differ between the classes.  Every whole text is
scored.  A missing or empty text has no sentences and scores 0.  Without toxic
training documents all scores are 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.tables import filled, stored

MAX_DOCS = 10_000
MAX_WORDS = 2_000
MIN_SIGNAL = 3.5
STEMS = (4, 5)
STEPS = 300
HELD_OUT = (3, 1)
THRESHOLD = 0.7
SLICE_ROWS = 1_000

# What training gathers of a slice of documents: for each occurrence of a chosen word its document,
# sentence and number; for each document its label and how many sentences have no chosen word.
OCCURRENCES = ("doc", "place", "word", "y", "others")

ENDS = (".", "!", "?", "…", "。", "？", "！")
EDGES = ".,;:!?…。？！\"'()[]{}*_-"


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Cut texts into words: for each, the number of its text, of its sentence, and of its form in a list.

    Sentences end at a line's end or after a word that closes with a stop.
    """
    lines = pc.replace_substring(pc.utf8_lower(filled(texts)), "\n", " . ")
    words = pc.ascii_split_whitespace(lines)
    coded = words.flatten().dictionary_encode()
    forms = coded.dictionary.to_pylist()
    word = coded.indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
    closes = np.fromiter((f.endswith(ENDS) for f in forms), bool, len(forms))[word]
    starts = np.ones(len(word), bool)
    starts[1:] = closes[:-1] | (text[1:] != text[:-1])
    return text, np.cumsum(starts) - 1, word, [f.strip(EDGES) for f in forms]


def parts(form: str) -> list[str]:
    """What the model sees of a word: itself and its first letters, which inflected forms share."""
    return [form, *(f"{form[:n]}*" for n in STEMS if len(form) > n)]


def coded_parts(forms: list[str], number: dict[str, int]) -> np.ndarray:
    """The numbers of each word's parts, one row per word; -1 where a part has none."""
    out = np.full((len(forms), 1 + len(STEMS)), -1, np.int64)
    for i, form in enumerate(forms):
        for j, part in enumerate(parts(form)):
            out[i, j] = number.get(part, -1)
    return out


class Model:
    """Word weights and the log-odds of a sentence without any of the words."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def sentence_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every sentence: the number of its text, its probability, and its place in the text."""
        text, sentence, word, forms = sentences(texts)
        get = self.weights.get
        weight = np.fromiter((sum(get(part, 0.0) for part in parts(f)) for f in forms), float, len(forms))
        first = np.flatnonzero(np.diff(sentence, prepend=-1))
        odds = self.bias + np.bincount(sentence, weight[word], len(first))
        of = text[first]
        begin = np.searchsorted(of, np.arange(len(texts)))
        return of, 1 / (1 + np.exp(-odds)), np.arange(len(of)) - begin[of]

    def scores(self, texts: pa.Array) -> np.ndarray:
        of, p, _ = self.sentence_scores(texts)
        return -np.expm1(np.bincount(of, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts)))


def _spread(codes: np.ndarray, *of: np.ndarray) -> list[np.ndarray]:
    """Flatten the known part numbers, repeating what belongs to each word; the numbers come last."""
    known = codes >= 0
    return [*(np.repeat(x, known.sum(1)) for x in of), codes[known]]


def fit(
    doc: np.ndarray, sentence: np.ndarray, word: np.ndarray, y: np.ndarray, others: np.ndarray, n_words: int
) -> tuple[np.ndarray, float]:
    """Word weights and bias that maximise the likelihood of the labels under the noisy-or.

    ``doc``, ``sentence`` and ``word`` describe the occurrences of the chosen
    words, ``others`` how many sentences of each document have none of them.
    """
    first = np.unique(sentence, return_index=True)[1]
    of = doc[first]
    at_start = np.append(np.zeros(n_words), -6.0)  # the last one is the bias
    weights, speed = at_start.copy(), np.zeros(n_words + 1)
    for _ in range(STEPS):
        p = 1 / (1 + np.exp(-(weights[-1] + np.bincount(sentence, weights[word], len(first)))))
        p0 = 1 / (1 + np.exp(-weights[-1]))
        safe = np.exp(np.bincount(of, np.log1p(-np.minimum(p, 1 - 1e-9)), len(y)) + others * np.log1p(-p0))
        # The slope of -log(likelihood) by the log-odds of a document's sentences, over their probability.
        slope = np.where(y == 1, -safe / np.maximum(1 - safe, 1e-9), 1.0)
        pull = slope[of] * p
        grad = np.append(np.bincount(word, pull[sentence], n_words), pull.sum() + p0 * (slope * others).sum())
        grad += 0.05 * (weights - at_start)
        speed += grad**2
        weights -= 0.5 * grad / np.sqrt(speed + 1e-9)
    return weights[:-1], float(weights[-1])


def train(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", max_docs: int = MAX_DOCS
) -> Model:
    """Fit on at most ``max_docs`` labelled documents of each class."""
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("y"))
    pick = lambda y: known.where(F.col("y") == y).orderBy(F.xxhash64("key"), "key").limit(max_docs)
    # At most 2 * max_docs keys, which every task may hold.
    sample = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(pick(0).unionByName(pick(1))), "key")
    sample = stored(sample, "toxicity-sample")

    def count(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                doc, _, word, forms = sentences(part.column("text"))
                codes = {}
                for form in forms:
                    for x in parts(form):
                        codes.setdefault(x, len(codes))
                doc, word = _spread(coded_parts(forms, codes)[word], doc)
                pairs = np.unique(doc * len(codes) + word)
                toxic = part.column("y").to_numpy()[pairs // max(1, len(codes))]
                n = [np.bincount(pairs % max(1, len(codes)), toxic == y, len(codes)).astype(np.int64) for y in (0, 1)]
                yield pa.RecordBatch.from_arrays([pa.array(list(codes), pa.string()), *map(pa.array, n)], ["word", "clean", "toxic"])

    sizes = {r["y"]: r["count"] for r in sample.groupBy("y").count().collect()}
    n0, n1 = sizes.get(0, 0), sizes.get(1, 0)
    if not n1:
        return Model({}, -np.inf)
    counts = sample.mapInArrow(count, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("c"), F.sum("toxic").alias("t"))
    # How many standard deviations the count in toxic documents is off its share.
    share = n1 / (n0 + n1)
    signal = (F.col("t") - share * (F.col("c") + F.col("t"))) / F.sqrt(share * (1 - share) * (F.col("c") + F.col("t")) + 0.5)
    best = counts.where("word <> '' and c + t > 1").withColumn("signal", signal).where(F.abs("signal") >= MIN_SIGNAL if n0 else F.lit(True))
    words = [r["word"] for r in best.orderBy(F.abs("signal").desc(), "word").limit(MAX_WORDS).collect()]
    number = {w: i for i, w in enumerate(words)}

    def occurrences(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                doc, sentence, word, forms = sentences(part.column("text"))
                found = np.unique(np.stack(_spread(coded_parts(forms, number)[word], sentence, doc)), axis=1)
                first, place = np.unique(found[0], return_index=True, return_inverse=True)[1:]
                # Of sentences without a chosen word, their number is enough.
                others = np.bincount(doc[np.append(True, np.diff(sentence) > 0)[: len(doc)]], minlength=part.num_rows)
                others -= np.bincount(found[1][first], minlength=part.num_rows)
                columns = (found[1], place, found[2], part.column("y").to_numpy(), others)
                yield pa.RecordBatch.from_arrays([pa.array([c.astype("<i4").tobytes()]) for c in columns], list(OCCURRENCES))

    table = sample.mapInArrow(occurrences, ", ".join(f"{c} binary" for c in OCCURRENCES)).toArrow()
    docs_before = places_before = 0
    gathered = []
    for row in zip(*(table[c] for c in OCCURRENCES)):
        doc, place, word, y, others = (np.frombuffer(x.as_py(), "<i4") for x in row)
        gathered.append((doc + docs_before, place + places_before, word, y, others))
        docs_before, places_before = docs_before + len(y), places_before + (int(place.max()) + 1 if len(place) else 0)
    doc, place, word, y, others = (np.concatenate(c) for c in zip(*gathered))
    weights, bias = fit(doc, place, word, y, others, len(words))
    return Model(dict(zip(words, weights.tolist())), bias)


def score(model: Model, text: Column) -> Column:
    """The probability that a text is toxic."""

    def run(texts: pa.Array) -> pa.Array:
        parts = [model.scores(texts.slice(i, SLICE_ROWS)) for i in range(0, len(texts), SLICE_ROWS)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return F.arrow_udf(run, "double")(text)


def toxic_sentences(model: Model, text: Column, least: float = 0.5) -> Column:
    """Places (sentence number, probability) of a text's sentences that reach ``least``."""

    def run(texts: pa.Array) -> pa.Array:
        of, p, place = model.sentence_scores(texts)
        found = [[] for _ in range(len(texts))]
        for i in np.flatnonzero(p >= least):
            found[of[i]].append({"sentence": int(place[i]), "score": float(p[i])})
        return pa.array(found, pa.list_(pa.struct([("sentence", pa.int32()), ("score", pa.float64())])))

    return F.arrow_udf(run, "array<struct<sentence:int,score:double>>")(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that never saw the held-out third of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT[0] == HELD_OUT[1]
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
