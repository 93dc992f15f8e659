"""Find credentials in documents by pattern and confirm encoded keys by their structure.

Patterns find assigned passwords and tokens, access-key ids and long hex
strings.  Longer encoded strings are decoded and reported only if the bytes
are what they look like: a private key with consistent nested lengths, or a
signed token whose header names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campuslens.llm.common import cut_spans, free_name, table, with_text_column

BASE_KINDS = ("assign", "access", "hex")
# Kinds in the order in which spans with the same start are listed.
KINDS = (*BASE_KINDS, "key", "signed_token")
MASK = "[secret]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ASSIGN_HINT = re.compile(r"passw|secret|token|api_?key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Encoded DER sequences start with byte 0x30, which base64 writes as M and a letter up to P;
# the other start is that of an OpenSSH private key.  An escaped line break may come before it.
_BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:M[A-P]|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/]{14,}")
# Lines of a key are parted by line breaks, by escaped ones, or by both where source code joins strings.
_ESCAPED_BREAK = r"(?:\\+r)?\\+n"
_BREAK = rf"""(?:(?:{_ESCAPED_BREAK}["']?[\x20\t]*[+.\\]?[\x20\t]*)?\r?\n[\x20\t]*["']?|{_ESCAPED_BREAK})"""
_KEY_LINE = re.compile(rf"{_BREAK}?([A-Za-z0-9+/]+)")
_OPENSSH_LINES = re.compile(rf"[A-Za-z0-9+/]+(?:{_BREAK}[A-Za-z0-9+/]{{16,}})*(?:{_BREAK}[A-Za-z0-9+/]{{1,15}}(?![A-Za-z0-9+/]))?={{0,2}}")
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{60,}")
_SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))


def der_header(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the DER element that starts at ``at``, even if ``data`` ends
    before it does; None if its length is not valid."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        if not 1 <= width <= 4 or start + width > len(data):
            return None
        size, start = int.from_bytes(data[start:start + width], "big"), start + width
    return tag, start, start + size


def der_element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """As ``der_header``; None if the element does not end within ``data``."""
    found = der_header(data, at)
    return found if found and found[2] <= len(data) else None


def openssh_size(data: bytes) -> int | None:
    """How many bytes the OpenSSH private key at the start of ``data`` has; None if it is cut off."""
    def after(at: int) -> int:
        return at + 4 + int.from_bytes(data[at:at + 4], "big")

    at = after(after(after(15)))  # cipher, key derivation and its options
    keys = int.from_bytes(data[at:at + 4], "big")
    at += 4
    for _ in range(keys + 1):  # the public keys, then the private ones together
        if at + 4 > len(data):
            return None
        at = after(at)
    return at if at <= len(data) else None


def is_private_key(data: bytes) -> bool:
    """Whether bytes hold an OpenSSH or DER private key: a sequence that fills them, in it a small
    version number, then only elements whose lengths add up, with key material among them."""
    if data.startswith(b"openssh-key-v1\0"):
        size = int.from_bytes(data[15:19], "big")
        return len(data) > 19 + size and data[19:19 + size].isascii()
    outer = der_element(data, 0)
    if not outer or outer[0] != 0x30 or outer[2] != len(data):
        return False
    parts, at = [], outer[1]
    while at < outer[2]:
        part = der_element(data, at)
        if not part:
            return False
        parts.append(part)
        at = part[2]
    version = parts[0] if parts else None
    return (len(parts) >= 3 and version[0] == 0x02 and version[2] - version[1] == 1 and data[version[1]] <= 1
            and any(tag in (0x02, 0x04) and end - start >= 16 for tag, start, end in parts[1:]))


def is_signed_token(header: str) -> bool:
    """Whether base64url text is a JSON object that names a signature algorithm."""
    try:
        decoded = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(decoded, dict) and isinstance(decoded.get("alg"), str)


def _decoded(encoded: str, from_text) -> bytes:
    try:
        return from_text(encoded)
    except (ValueError, binascii.Error):
        return b""


def _from_base64(plain: str) -> bytes:
    plain = plain[:-1] if len(plain) % 4 == 1 else plain  # no bytes end in one character
    return base64.b64decode(plain + "=" * (-len(plain) % 4))


def _encoded_bytes(text: str, start: int, size: int) -> tuple[bytes, int] | None:
    """The ``size`` bytes whose base64 text starts at ``start``, and where that text ends; None if it is shorter."""
    left = -(-size * 4 // 3)
    padding, lines, at = -left % 4, [], start
    if left > len(text) - start:
        return None
    while left:
        line = _KEY_LINE.match(text, at)
        if not line:
            return None
        lines.append(line[1][:left])
        at = line.start(1) + len(lines[-1])
        left -= len(lines[-1])
    while padding and text[at:at + 1] == "=":
        at, padding = at + 1, padding - 1
    return _from_base64("".join(lines))[:size], at


def base64_key_end(text: str, start: int) -> int | None:
    """Where the private key whose base64 text starts at ``start`` ends by its own lengths; None if there is none."""
    head = _from_base64(text[start:start + 16])
    if head.startswith(b"openssh-key"):
        lines = _OPENSSH_LINES.match(text, start)
        data = _from_base64("".join(re.findall(r"[A-Za-z0-9+/]+", re.sub(_ESCAPED_BREAK, "\n", lines[0]))))
        size = is_private_key(data) and openssh_size(data)
        whole = _encoded_bytes(text, start, size) if size else None
        return whole[1] if whole else lines.end() if is_private_key(data) else None
    outer = der_header(head, 0)
    # A version number comes first in a private key; certificates and most other text end here.
    if not outer or head[outer[1]:outer[1] + 2] != b"\x02\x01":
        return None
    found = _encoded_bytes(text, start, outer[2])
    return found[1] if found and is_private_key(found[0]) else None


def hex_key_end(text: str, start: int) -> int | None:
    """As ``base64_key_end``, for hexadecimal digits."""
    outer = der_header(bytes.fromhex(text[start:start + 16]), 0)
    end = start + 2 * outer[2] if outer else start
    return end if is_private_key(_decoded(text[start:end], bytes.fromhex)) else None


def find_secrets(text: str | None) -> list[tuple[int, str, int]]:
    """Start, kind and end of every secret in a text, in order."""
    if not text:
        return []
    found = []
    if _ASSIGN_HINT.search(text.lower()):
        found += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]
    for pattern, key_end in ((_BASE64_KEY, base64_key_end), (_HEX_KEY, hex_key_end)):
        ends = ((m.start(), key_end(text, m.start())) for m in pattern.finditer(text))
        found += [(start, "key", end) for start, end in ends if end]
    if "eyJ" in text:
        found += [(m.start(), "signed_token", m.end()) for m in _SIGNED_TOKEN.finditer(text) if is_signed_token(m[1])]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1])))


def mark_secrets(docs: DataFrame, name: str) -> DataFrame:
    """Add array column ``name`` with the ``kind``, ``start`` and ``end`` (code points, end
    exclusive) of every secret in ``text``.  Null and empty texts have none."""
    return with_text_column(docs, name, SPANS, lambda: lambda text: [
        {"kind": kind, "start": start, "end": end} for start, kind, end in find_secrets(text)])


def mask_secrets(docs: DataFrame, mask: str = MASK) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all rows and other columns stay."""
    found = free_name(docs, "found")
    span = "struct<start:int,end:int>"
    # Overlapping spans become one.
    apart = F.aggregate(
        F.col(found), F.array().cast(f"array<{span}>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end"))))))
    return (mark_secrets(docs, found)
            .withColumn("text", F.when(F.size(found) > 0, cut_spans(F.col("text"), apart, mask))
                        .otherwise(F.col("text")))
            .drop(found))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each pattern it holds, and where all secrets are."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    spans = F.col("found")

    def listed(chosen):
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (mark_secrets(docs, "found")
            .select("doc_id", *map(count, BASE_KINDS),
                    F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
                    listed(spans).alias("spans")))
