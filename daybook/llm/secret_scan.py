"""Find credentials in texts by pattern, and confirm encoded ones by their inner structure.

Three patterns find plain credentials: an assignment to a telling name, an access key id, and a long
hexadecimal run. Encoded candidates are reported only if they decode to something that is built like a
secret:

- `token`: a signed token, whose first part decodes to a JSON header that names its algorithm;
- `key`: Base64 or hexadecimal text of either case, also over several lines, of a DER structure whose nested lengths fill it exactly and that
  begins like a private key, or of an OpenSSH private key. Public keys are no secrets;
- `encoded`: Base64 or hexadecimal text that decodes to a plain credential.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from daybook.llm.arrow_text import slices, with_results

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: The header is a JSON object, maybe after white space: that is how its first letter comes about.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])[eICD][A-Za-z0-9_-]{7,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")

#: Between two lines of a key: a line end, also one written as \n, with any indent and trailing spaces.
LINE_END = r"[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t]*"
#: Fields of a public SSH key by type. A private one holds more.
PUBLIC_FIELDS = {b"ssh-rsa": 3, b"ssh-dss": 5, b"ssh-ed25519": 2}


def _wrapped(sign: str, padding: str = "", alone: str = "(?!)") -> re.Pattern[str]:
    """Lines of at least 16 signs; then maybe a shorter last one, which has no other words behind it.

    A last line may also be padding `alone`.
    """
    line = sign + "{16,}"
    return re.compile(rf"(?:(?<=\\n)|(?<!{sign})(?!(?<=\\)n))({line}(?:{LINE_END}{line})*{padding})((?<!=){LINE_END}(?:{sign}{{1,15}}{padding}|{alone})(?!{sign}|[\x20\t]+\S))?")


BASE64_BLOCK, HEX_BLOCK = _wrapped("[A-Za-z0-9+/]", "={0,2}", "={1,2}"), _wrapped("[0-9A-Fa-f]")
#: The URL-safe alphabet; only what has one of its own two signs is looked at.
URL_SAFE_BLOCK = _wrapped("[A-Za-z0-9_-]", "={0,2}", "={1,2}")
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "token", "key", "encoded")
LEAST_ASSIGNED = 12

SPANS = StructType([StructField("spans", ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()),
])))])


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def plain_spans(text: str) -> list[Span]:
    """Credentials found by pattern alone: leftmost matches of each kind that do not overlap."""
    found = [Span("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [Span("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [Span("hex", *m.span()) for m in HEX.finditer(text)]


def is_signed_token(candidate: str) -> bool:
    """Whether the first part is a JSON object that names an algorithm, and the second decodes."""
    try:
        header, payload, _ = candidate.split(".")
        parsed = json.loads(base64.urlsafe_b64decode(header + "=" * (-len(header) % 4)))
        base64.urlsafe_b64decode(payload + "=" * (-len(payload) % 4))
        return isinstance(parsed, dict) and isinstance(parsed.get("alg"), str)
    except (ValueError, RecursionError):
        return False


def der_values(data: bytes) -> list[tuple[int, bytes]] | None:
    """(tag, content) of the consecutive DER values in data; None if their lengths do not fill it exactly."""
    values, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length = data[at], data[at + 1]
        at += 2
        if length > 127:
            wide = length - 128
            if not 0 < wide <= 4 or at + wide > len(data):
                return None
            length, at = int.from_bytes(data[at : at + wide], "big"), at + wide
        if at + length > len(data):
            return None
        values.append((tag, data[at : at + length]))
        at += length
    return values


def is_private_key(data: bytes) -> bool:
    """Whether data is a private key: a DER sequence of a small version and key parts, or an SSH encoding."""
    if data.startswith(b"openssh-key-v1\0"):
        return True
    if data[:3] == b"\0\0\0" and data[4:8] in (b"ssh-", b"ecds"):
        at = fields = 0
        while at + 4 <= len(data):
            at += 4 + int.from_bytes(data[at : at + 4], "big")
            fields += 1
        return at == len(data) and fields > PUBLIC_FIELDS.get(data[4 : 4 + data[3]], 3)
    if data[:1] != b"\x30":
        return False
    outer = der_values(data)
    if not outer or len(outer) != 1:
        return False
    inner = der_values(outer[0][1])
    if not inner or len(inner) < 2 or inner[0][0] != 2 or len(inner[0][1]) != 1:
        return False
    return inner[1][0] in (0x02, 0x04, 0x30)  # RSA parts, an EC key, or a wrapped key's algorithm


def _is_credential(data: bytes) -> bool:
    try:
        text = data.decode("ascii")
    except UnicodeDecodeError:
        return False
    return text.translate({9: None, 10: None, 13: None}).isprintable() and bool(plain_spans(text))


def _from_base64(candidate: str) -> bytes:
    body = candidate.rstrip("=")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4))
    except (ValueError, binascii.Error):
        return b""


def _from_url_safe(candidate: str) -> bytes:
    return _from_base64(candidate.translate({45: 43, 95: 47})) if "-" in candidate or "_" in candidate else b""


def _from_hex(candidate: str) -> bytes:
    return bytes.fromhex(candidate) if len(candidate) % 2 == 0 else b""


def _block_spans(text: str, m: re.Match[str], decode: Callable[[str], bytes]) -> list[Span]:
    """What a block of lines encodes as a whole, with or without its short last line, or else line by line."""
    def kind(start: int, end: int) -> str | None:
        data = decode(re.sub(LINE_END, "", text[start:end]))
        return "key" if is_private_key(data) else "encoded" if _is_credential(data) else None

    for end in dict.fromkeys((m.end(), m.end(1))):
        if whole := kind(m.start(), end):
            return [Span(whole, m.start(), end)]
    cuts = [(0, 0), *(k.span() for k in re.finditer(LINE_END, m[1])), (len(m[1]),) * 2]
    lines = [(m.start() + a[1], m.start() + b[0]) for a, b in zip(cuts, cuts[1:], strict=False)] if len(cuts) > 2 else []
    return [Span(found, *line) for line in lines if (found := kind(*line))]


def structured_spans(text: str) -> list[Span]:
    """Encoded credentials, confirmed by what they decode to."""
    found = [Span("token", *m.span()) for m in SIGNED.finditer(text) if is_signed_token(m[0])]
    for pattern, decode in ((BASE64_BLOCK, _from_base64), (HEX_BLOCK, _from_hex), (URL_SAFE_BLOCK, _from_url_safe)):
        for m in pattern.finditer(text):
            found += _block_spans(text, m, decode)
    return found


def find_spans(text: str | None) -> list[Span]:
    """All spans of a text in code points, by start and then in the order of KINDS; none for NULL."""
    if not text:
        return []
    return sorted(plain_spans(text) + structured_spans(text), key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def find_secrets(docs: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """docs plus a struct column `name` with the array `spans` of (kind, start, end), end exclusive.

    Whole texts are read, of any length; positions count code points. A NULL or empty text has no spans.
    Repeated rows get equal spans. `name` must be free in docs; all other columns pass through.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[s._asdict() for s in find_spans(t)] for t in texts.to_pylist()], pa.list_(kind))]

    return with_results(docs, text, SPANS, name, compute)


def mask_secrets(text: str | None, mask: str = "[secret]") -> str | None:
    """text with every stretch that spans cover replaced by one mask."""
    parts, at = [], 0
    covered: list[list[int]] = []
    for span in find_spans(text):
        if covered and span.start <= covered[-1][1]:
            covered[-1][1] = max(covered[-1][1], span.end)
        else:
            covered.append([span.start, span.end])
    if not covered:
        return text
    for start, end in covered:
        parts += [text[at:start], mask]
        at = end
    return "".join([*parts, text[at:]])


def without_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """docs with every secret in its text replaced by `mask`; rows, other columns and clean texts stay."""
    place, columns, schema = docs.columns.index(text), docs.columns, docs.schema

    def run(batches):
        for piece in slices(batches, place):
            arrays = list(piece.columns)
            arrays[place] = pa.array([mask_secrets(t, mask) for t in arrays[place].to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays(arrays, columns)

    return docs.mapInArrow(run, schema)
