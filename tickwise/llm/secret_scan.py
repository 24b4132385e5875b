"""Find credentials in texts by pattern and by entropy.

Three patterns catch secrets that announce themselves: assignments to a
password-like name, access keys with a known prefix, and long hexadecimal
strings.  Keys without any such mark are found by their randomness: over every
long unbroken string a window slides one character at a time, its Shannon
entropy kept up to date from the counts of the character that enters and the
one that leaves.  The threshold depends on the character class of the string
(hexadecimal or base 64).  Strings on the allow list (UUIDs, documented
placeholders, web paths) are not reported by the entropy test.

Texts are scanned whole, one at a time, so memory is bounded by the longest
text and no row is shuffled.  A missing or empty text has no spans.
Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# In the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")
BASE_KINDS = KINDS[:3]

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
MIN_VALUE = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
MIN_ACCESS = 20
HEX = re.compile(r"[0-9a-f]+")
MIN_HEX = 24

# Unbroken strings long enough to hold a key; every access key and long
# hexadecimal string lies inside one.
WINDOW = 20
LONG = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}")
HEX_CLASS = re.compile(r"[0-9A-Fa-f-]+")
# Bits per character that a window must reach.  A window of 20 random
# characters has about 3.4 (hexadecimal) and 4.1 (base 64); words stay lower.
MIN_ENTROPY = {"hex": 3.0, "base64": 3.8}

ALLOWED = (
    re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),  # UUID
    re.compile(r".*(EXAMPLE|example|XXXX|xxxx|0123456789|abcdefgh).*"),  # placeholder
    # Path of short names.  Every slash ends one name, so long runs of slashes are read in one way only.
    re.compile(r"/(?:[A-Za-z0-9_-]{0,15}/)*[A-Za-z0-9_-]{0,15}"),
)

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
SPANS = "array<struct<kind:string,start:int,end:int>>"


def random_stretches(chars: str, least: float) -> list[tuple[int, int]]:
    """Merged windows of ``chars`` whose entropy reaches ``least`` bits a character."""
    weigh = [0.0] + [c * log2(c) for c in range(1, WINDOW + 2)]
    counts: dict[str, int] = {}
    weight, found = 0.0, []
    for i, c in enumerate(chars):
        n = counts.get(c, 0)
        weight += weigh[n + 1] - weigh[n]
        counts[c] = n + 1
        if i >= WINDOW:
            gone = chars[i - WINDOW]
            n = counts[gone]
            weight += weigh[n - 1] - weigh[n]
            counts[gone] = n - 1
        if i >= WINDOW - 1 and log2(WINDOW) - weight / WINDOW >= least:
            start = i - WINDOW + 1
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], i + 1)
            else:
                found.append((start, i + 1))
    return found


def _looks_random(chars: str) -> float | None:
    """The threshold for a string, or None if it can't be a key."""
    if any(p.fullmatch(chars) for p in ALLOWED) or not any(c.isdigit() for c in chars):
        return None
    if HEX_CLASS.fullmatch(chars):
        return MIN_ENTROPY["hex"] if any(c.isalpha() for c in chars) else None
    return MIN_ENTROPY["base64"]


def _uncovered(spans: list[tuple[int, int, str]], covers: list[tuple[int, int]]) -> list[tuple[int, int, str]]:
    """What is left of ``spans`` outside the sorted ``covers``: a pattern may report only a part of a random string."""
    left, first = [], 0
    for start, end, kind in spans:
        while first < len(covers) and covers[first][1] <= start:
            first += 1
        for a, b in covers[first:]:
            if a >= end:
                break
            if a > start:
                left.append((start, a, kind))
            start = max(start, b)
        if start < end:
            left.append((start, end, kind))
    return left


def find_spans(text: str | None) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) of a text, by start and then in the order of KINDS."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    entropy = []
    for run in LONG.finditer(text):
        at, chars = run.start(), run[0]
        found += [(at + m.start(), at + m.end(), "access") for m in ACCESS.finditer(chars) if len(m[0]) >= MIN_ACCESS]
        found += [(at + m.start(), at + m.end(), "hex") for m in HEX.finditer(chars) if len(m[0]) >= MIN_HEX]
        least = _looks_random(chars)
        if least is not None:
            entropy += [(at + i, at + j, "entropy") for i, j in random_stretches(chars, least)]
    found += _uncovered(entropy, sorted((start, end) for start, end, _ in found))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _spans(texts: pa.Array) -> pa.Array:
    return pa.array(
        [[{"kind": k, "start": i, "end": j} for i, j, k in find_spans(t)] for t in texts.to_pylist()], pa.list_(SPAN)
    )


def _redacted(texts: pa.Array) -> pa.Array:
    return pa.array([redact_text(t) for t in texts.to_pylist()], pa.string())


def redact_text(text: str | None) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind in find_spans(text):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def secret_spans(text: Column) -> Column:
    """The spans of a text column, as an array of (kind, start, end)."""
    return F.arrow_udf(_spans, SPANS)(text)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with the secrets in ``text`` replaced."""
    return docs.withColumn(text, F.arrow_udf(_redacted, "string")(F.col(text)))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every document: counts per pattern, a digest of the pattern spans, and all spans."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    spans = F.col("found")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return docs.select("doc_id", secret_spans(F.col("text")).alias("found")).select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
