"""Secrets in texts: known credential shapes, and strings too random to be language.

A byte-pair vocabulary spends few tokens on words and identifiers and many on random
characters. Long unbroken strings with few characters per token are therefore reported,
unless they are plain numbers, digests or identifiers of a known form. Where a string as a whole
reads like language, as a path does, its long parts are judged one by one.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")

# A name, then : or =, then the value in group 2; values under 6 characters are no secrets.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_UNBROKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_PART = re.compile(r"[A-Za-z0-9+]{20,}")
_SEPARATORS = str.maketrans("", "", "+/_=-")
# Digests by their length in hex digits, UUIDs, and numbers with separators.
_KNOWN = re.compile(
    r"(?:[0-9A-Fa-f]{32}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{56}|[0-9A-Fa-f]{64}|[0-9A-Fa-f]{96}|[0-9A-Fa-f]{128}"
    r"|[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[0-9+/_=-]+)\Z"
)
# Characters per token: random letters and digits come to about 1.7, words to 2.5 and more.
CHARACTERS_PER_TOKEN = 2.1
# The same for strings without digits, which are words far more often.
LETTERS_PER_TOKEN = 2.0

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Span = tuple[int, int, int]  # start, position in KINDS, end


@lru_cache(maxsize=1)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})


def known_shapes(text: str) -> list[Span]:
    """Spans of the three credential shapes, each kind leftmost first without overlaps."""
    spans = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(spans)


def _is_random(string: str, vocabulary: str, most: float) -> bool:
    if _KNOWN.match(string):
        return False
    if not any(map(str.isdigit, string)):
        # Separators are tokens of their own and would make short words look random.
        string, most = string.translate(_SEPARATORS), min(most, LETTERS_PER_TOKEN)
    return len(string) < most * len(_encoding(vocabulary).encode_ordinary(string))


def random_strings(text: str, vocabulary: str, known: list[Span], most: float = CHARACTERS_PER_TOKEN) -> list[Span]:
    """Unbroken strings with fewer than ``most`` characters per token that no span in ``known`` touches.

    Of a string that isn't reported whole, the parts between / = _ and - that are long enough
    are judged alike. Strings without digits must have fewer than ``LETTERS_PER_TOKEN``.
    """
    found = []
    for m in _UNBROKEN.finditer(text):
        parts = [p.span() for p in _PART.finditer(text, *m.span())]
        for first, last in dict.fromkeys([m.span(), *parts]):
            touched = any(start < last and first < end for start, _, end in known)
            if not touched and _is_random(text[first:last], vocabulary, most):
                found.append((first, 3, last))
                if (first, last) == m.span():
                    break
    return found


def find_secrets(documents: DataFrame, vocabulary: str, most: float = CHARACTERS_PER_TOKEN) -> DataFrame:
    """Rows (doc_id, secrets) for every document: spans (kind, start, end) in code points, end exclusive.

    Spans are sorted by start, then by the order of ``KINDS``. ``vocabulary`` is the path of a
    tiktoken rank file that every executor can read. Null and empty texts have no secrets;
    whole texts are searched, and each row on its own.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1):
                value = text.as_py() or ""
                spans = known_shapes(value)
                spans = sorted(spans + random_strings(value, vocabulary, spans, most))
                found.append([{"kind": KINDS[k], "start": start, "end": end} for start, k, end in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["doc_id", "secrets"])

    key = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, secrets array<struct<kind:string,start:long,end:long>>"
    return documents.select("doc_id", "text").mapInArrow(scan, schema)


def spans_text(secrets: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    """Number of spans of one kind in ``secrets``."""
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
