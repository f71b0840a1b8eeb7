"""Find credentials in texts: known shapes, and strings that nothing explains.

Three patterns find assignments, access keys and long hex strings. Beyond
them, a string near a word such as "secret" or "credential" is measured by its
novelty: the bytes that zstandard needs for it when the compressor is primed
with the surrounding text and a dictionary of code identifiers. Prose, paths and
repeated identifiers compress to a few bytes; random credentials do not.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from strata.session import read_table

KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Words that make a nearby string sensitive.
_CONTEXT = re.compile(
    r"password|passwd|passphrase|secret|token|api[_ -]?key|private[_ -]?key|credential|bearer|authorization",
    re.IGNORECASE | re.ASCII,
)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
#: Cheap test in lower case for texts that can hold a sensitive word at all.
_HINTS = ("passw", "passphrase", "secret", "token", "api", "private", "credential", "bearer", "authorization")
#: Identifiers common in source code and configuration files.
IDENTIFIERS = (
    "password passwd passphrase secret token api_key apiKey access_key accessKeyId secretAccessKey "
    "private_key public_key client_id client_secret credentials authorization authentication bearer "
    "username user_name hostname localhost database connection configuration environment variable "
    "production development staging example placeholder changeme your_token_here default undefined "
    "function return import export const class public static string integer boolean null true false "
    "http https www com org net index main test utils service manager handler controller request response "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ"
)
#: Characters on either side of a candidate in which a sensitive word or another secret must stand.
CONTEXT_CHARS = 60
#: Characters on each side that prime the compressor.
SURROUNDING_CHARS = 2000
#: Marginal compressed bytes per character from which a string is random.
MIN_NOVELTY = 0.7

Span = tuple[str, int, int]


def known_secrets(text: str) -> list[Span]:
    """Spans (kind, start, end) of the three known shapes, in code points.

    Matches are leftmost and do not overlap within a kind. A match that is too
    short is dropped, but the text it covers is not searched again.
    """
    found = []
    if _sensitive(text):
        found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(found, key=_order)


def _sensitive(text: str) -> bool:
    low = text.lower()
    return any(hint in low for hint in _HINTS)


def _order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def novelty(candidate: str, surrounding: str) -> float:
    """Compressed bytes that ``candidate`` adds to what is known, per character.

    The compressor starts with the identifier dictionary and the surrounding
    text, and the cost of an empty message is taken off. A string without
    digits is measured as the end of that text instead: its letters then cost
    what they cost in prose, so a rare long word is not taken for random.
    """
    known = (IDENTIFIERS + " " + surrounding).encode("utf-8", "surrogatepass")
    if not re.search("[0-9]", candidate):
        compressor = zstandard.ZstdCompressor(level=19, write_content_size=False)
        cost = len(compressor.compress(known + b" " + candidate.encode())) - len(compressor.compress(known + b" "))
        return cost / max(len(candidate), 1)
    primed = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False, write_dict_id=False)
    cost = len(compressor.compress(candidate.encode())) - len(compressor.compress(b""))
    return cost / max(len(candidate), 1)


def novel_secrets(text: str, known: list[Span]) -> list[Span]:
    """Random-looking strings in a sensitive context that no known span overlaps.

    A candidate has 12 or more characters, letters among them. The context
    reaches to both sides of a sensitive word and on from each secret in it, so
    all lines of a long key are found. Each candidate is judged once.
    """
    if not _sensitive(text):
        return []
    words = [m.span() for m in _CONTEXT.finditer(text)]
    gaps = zip([0, *(end for _, end in words)], [*(start for start, _ in words), len(text)], strict=True)
    strings = [m.span() for gap in gaps for m in _CANDIDATE.finditer(text, *gap)]
    judged: dict[tuple[int, int], str] = dict.fromkeys(words, "word")

    def judge(start: int, end: int) -> str:
        value = text[start:end]
        if any(s < end and start < e for _, s, e in known):
            return "known"
        if not re.search("[A-Za-z]", value):
            return ""
        around = text[max(0, start - SURROUNDING_CHARS) : start] + text[end : end + SURROUNDING_CHARS]
        return "novel" if novelty(value, around) >= MIN_NOVELTY else ""

    for forward in (True, False):
        last = None
        for span in sorted(words + strings, reverse=not forward):
            near = last is not None and (span[0] - last[1] if forward else last[0] - span[1]) < CONTEXT_CHARS
            if near and span not in judged:
                judged[span] = judge(*span)
            if judged.get(span):
                last = span
    return [("novel", *span) for span, kind in sorted(judged.items()) if kind == "novel"]


def scan_text(text: str | None) -> list[Span]:
    """All secrets of one text as (kind, start, end), by start; null has none."""
    if not text:
        return []
    known = known_secrets(text)
    return sorted(known + novel_secrets(text, known), key=_order)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``secrets``, the list of (kind, start, end) spans of each text.

    Offsets are code points, the end exclusive. A row is returned for every
    row of ``documents``; null and empty texts have an empty list.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [dict(zip(("kind", "start", "end"), s, strict=True)) for s in scan_text(value.as_py())]
                for value in batch.column(1)
            ]
            yield pa.record_batch([batch.column(0), pa.array(spans, _SPANS)], ["key", "secrets"])

    rows = documents.select(documents[key].alias("key"), documents[text].cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(scan, f"key {kind}, secrets {spans}").withColumnRenamed("key", key)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, spans and a digest of the known spans for every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: [] for name in ("n_assign", "n_access", "n_hex", "base_sha256", "spans")}
            for secrets in batch.column(1).to_pylist():
                told = [f"{s['kind']}:{s['start']}:{s['end']}" for s in secrets]
                base = [t for t in told if not t.startswith("novel")]
                for kind in KINDS[:3]:
                    out[f"n_{kind}"].append(sum(t.startswith(kind) for t in base))
                out["base_sha256"].append(hashlib.sha256(",".join(base).encode()).hexdigest())
                out["spans"].append(",".join(told))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0), **out})

    return found.mapInArrow(
        digest, "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    )
