"""Credentials in texts: known forms, and strings that no dictionary explains.

Three patterns give the base findings. Then every long token that follows a sensitive word,
on its line or the next, is compressed with zstandard, primed with the text around it and with common
identifiers. A name, a path or a repeated word costs a few bytes more than the surroundings alone;
a random key costs about as much as any random string of its length and alphabet, and is reported
as ``novel``.

Null and empty texts hold nothing. Whole texts are searched, rows are independent of each other
(so repeated rows agree), and positions count code points, the end exclusive.
"""

from __future__ import annotations

import random
import re
import string
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The base findings, in the order in which they are listed at equal starts.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

_ASSIGNED = re.compile(r"password|passwd|secret|token|api_?key", re.I | re.A)
_SENSITIVE = re.compile(r"(?:secret|token|passw|passphrase|api_?key|private_?key|access_?key|credential|bearer|authorization)", re.I | re.A)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

#: Identifiers that code and settings often hold near credentials.
IDENTIFIERS = ("access_key account_id api_key api_token application authorization aws_secret_access_key base64 bearer "
               "certificate client_id client_secret config configuration connection_string credentials database default "
               "description development encryption endpoint environment example expires_in false function header host "
               "https://www.example.com/ identifier localhost null parameter password passphrase permission placeholder "
               "private_key production public_key refresh_token repository request response return secret_key service "
               "session_id settings signature string timestamp true undefined username version xxxxxxxxxxxxxxxx").encode()
AROUND = 400
#: Characters after a sensitive word in which a candidate may start.
REACH = 80
#: Share of a random string's compressed bytes that a candidate must add to its surroundings.
NOVEL_FROM = 0.85
#: Alphabets of keys, the smallest first. Words without digits belong to the mixed ones only.
_ALPHABETS = (string.digits, "0123456789abcdef", "0123456789ABCDEF", string.ascii_uppercase + "234567")
_MIXED = (string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase, string.digits + string.ascii_letters)
_LONGEST_SAMPLE = 4096


def _added_bytes(around: bytes, candidate: bytes) -> int:
    """Compressed bytes that the candidate adds to what its surroundings and the dictionary explain."""
    primer = zstandard.ZstdCompressionDict(IDENTIFIERS + b"\n" + around, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    squeeze = zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False, write_checksum=False, write_dict_id=False).compress
    return len(squeeze(candidate)) - len(squeeze(b""))


@lru_cache(maxsize=4096)
def _random_bytes(alphabet: str, length: int) -> int:
    """Compressed bytes that a random string adds; never more than one for each character."""
    return min(length, _added_bytes(b"", "".join(random.Random(length).choices(alphabet, k=length)).encode()))


def _is_novel(around: str, candidate: str) -> bool:
    letters = set(candidate) - set("+/_=-")
    alphabets = _ALPHABETS + _MIXED if letters & set(string.digits) else _MIXED
    alphabet = next(a for a in alphabets if letters <= set(a))
    sample = min(len(candidate), _LONGEST_SAMPLE)
    usual = _random_bytes(alphabet, sample) * len(candidate) / sample
    return _added_bytes(around.encode("utf-8", "surrogatepass"), candidate.encode()) >= NOVEL_FROM * usual


def _candidates(text: str):
    """Long tokens that start at most ``REACH`` characters after a sensitive word, each once."""
    at, m = 0, None
    for word in _SENSITIVE.finditer(text):
        if m is None or m.start() < word.start():
            m = _CANDIDATE.search(text, max(at, word.start()))
        while m and m.start() < word.end() + REACH:
            yield m
            at = m.end()
            m = _CANDIDATE.search(text, at)
        if m is None:
            return


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every finding, sorted."""
    if not text:
        return []
    found = []
    if _ASSIGNED.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    novel = []
    for m in _candidates(text):
        start, end = m.span()
        if any(a < end and start < b for a, _, b in found):
            continue
        if _is_novel(text[max(0, start - AROUND):start] + text[end:end + AROUND], m[0]):
            novel.append((start, end))
    return sorted(found + [(start, 3, end) for start, end in novel])


def secret_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``findings``: an array of (start, kind, end) for each text."""
    @F.pandas_udf("array<struct<start:int,kind:int,end:int>>")
    def search(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"start": a, "kind": k, "end": b} for a, k, b in find_secrets(text)])

    return docs.withColumn("findings", search("text"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and spans of the findings in every document: doc_id, n_assign, n_access, n_hex,
    n_novel, base_sha256 (digest of the spans without the novel ones) and spans."""
    return span_report(secret_spans(docs.select("doc_id", "text")).drop("text"), KINDS, 3)


def span_report(found: DataFrame, kinds: tuple[str, ...], base: int) -> DataFrame:
    """Describe sorted ``findings`` by a count for each kind, the digest of the spans of the first
    ``base`` kinds, and all spans as ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, kinds))
    spelled = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda n: F.size(F.filter("findings", lambda s: s["kind"] == n)).cast("long")
    return found.select("doc_id", *(count(n).alias(f"n_{kind}") for n, kind in enumerate(kinds)),
                        F.sha2(spelled(F.filter("findings", lambda s: s["kind"] < base)), 256).alias("base_sha256"),
                        spelled(F.col("findings")).alias("spans"))
