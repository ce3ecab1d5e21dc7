"""Find secrets in texts, with a structural check of encoded keys and tokens.

Three plain patterns find assignments (``password = ...``), cloud access ids and long hex strings.  Other
secrets are only a run of base64 or hex characters, as much harmless text is.  Such a candidate is
reported only if it decodes to what it claims to be: a key encoding whose nested lengths add up, an SSH
key whose fields fill it, or a signed token whose header names an algorithm.  Public keys are reported too,
as a kind of their own that is no secret.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "der_key", "ssh_key", "signed_token", "public_key")
_DER, _SSH, _SIGNED, _PUBLIC = range(3, 7)

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

#: Where a run may start: not inside a longer one, but right after an escaped line break or tab (a backslash and a letter).
_START = r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\[nrt]))"
#: Runs that may hold an encoded key: base64 (either alphabet, also broken into lines) or hex of either
#: case.  DER starts with a SEQUENCE, public SSH keys with a length below 256, private ones with their name,
#: and a whole key file with the dashes of its header.
_BASE64 = re.compile(_START + r"(?:M[C-I]|AAAA|b3Blbn|LS0tLS1CRUdJTi)[A-Za-z0-9+/_-]{30,}={0,2}")
#: The next line of a key.  Line breaks can be escaped or made of spaces or markup, and lines indented, cited, or
#: quoted one by one.
_NEXT_LINE = re.compile(
    r"""
    (?: (?:\\+r)?\\+n (?: ["'][\x20\t]*+[+,.]?+[\x20\t]*+ \r?\n )?    # escaped, perhaps at the end of a quoted line
      | (?: ["'][\x20\t]*+[+,.]?+ )? [\x20\t]*+ \\? \r?\n
      | \s*+ <br\x20*+/?> \s*+
      | [\x20\t]++ )
    [\x20\t>]*+ ["']? ([A-Za-z0-9+/_-]+={0,2})
    """,
    re.VERBOSE,
)
#: What stands between the header of a private key and the next dashes, in whatever way its lines are joined.
_ARMOURED = re.compile(r"-----BEGIN [A-Z0-9\x20]{0,40}PRIVATE KEY-----(.*?)-----", re.DOTALL)
#: Either a separator (escapes, markup, quotes with what joins them) or, as group 1, characters of the key.
_ARMOURED_LINE = re.compile(
    r"""
    \\+ (?: u[0-9A-Fa-f]{4} | [nrt] ) | <[^<>]*+> | &\#?\w{1,8}; | %(?:0[9AaDd]|20) | ["'][^"'A-Za-z0-9/]*+["']
    | ( (?: [A-Za-z0-9+/=_-] | %2[BbFf] | %3[Dd] )++ )
    """,
    re.VERBOSE,
)
_HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}(?![0-9A-Fa-f])")
_SSH_PRIVATE = b"openssh-key-v1\0"
_TOKEN = re.compile(r"(?:(?<![A-Za-z0-9_-])|(?<=\\[nrt]))eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]*")


def _unbase64(run: str) -> bytes | None:
    """The bytes of a base64 or base64url run, whose padding does not matter, or None."""
    plain = run.replace("=", "").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except binascii.Error:
        return None


def _der_element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the DER element at ``at``, or None if it does not fit."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        width = size & 0x7F
        size, start = int.from_bytes(data[start : start + width], "big"), start + width
        if not 1 <= width <= 4 or size < 0x80:
            return None
    return (tag, start, start + size) if start + size <= len(data) else None


def der_key_kind(data: bytes) -> int | None:
    """The place in KINDS of the private or public key that the bytes encode as one DER sequence, or None.

    The lengths of the outer sequence and of all its parts must fill it exactly.  It must start with a
    version number (private keys) or an algorithm sequence that names an object id; after the latter, public
    keys have a bit string and encrypted private keys an octet string.
    """
    whole = _der_element(data, 0)
    if not whole or whole[0] != 0x30 or whole[2] != len(data):
        return None
    parts, at = [], whole[1]
    while at < whole[2]:
        part = _der_element(data, at)
        if not part:
            return None
        parts.append(part)
        at = part[2]
    if len(parts) < 2:
        return None
    tag, start, end = parts[0]
    if tag == 0x02:
        return _DER if end - start == 1 and data[start] <= 3 and any(t in (0x02, 0x04, 0x30) for t, _, _ in parts[1:]) else None
    inner = _der_element(data, start) if tag == 0x30 else None
    return {0x03: _PUBLIC, 0x04: _DER}.get(parts[1][0]) if inner and inner[0] == 0x06 else None


def ssh_key_kind(data: bytes) -> int | None:
    """The place in KINDS of the SSH key whose length-prefixed fields fill the bytes exactly, or None.

    The first field of a public key names its type.  A private key file starts with a fixed name, three
    fields on its encryption and the number of keys; a field for each public key and one for the rest follow.
    """
    private = data.startswith(_SSH_PRIVATE)
    fields, at = [], len(_SSH_PRIVATE) if private else 0
    while at + 4 <= len(data):
        if private and len(fields) == 3:
            fields.append(data[at : at + 4])
            at += 4
            continue
        end = at + 4 + int.from_bytes(data[at : at + 4], "big")
        if end > len(data):
            return None
        fields.append(data[at + 4 : end])
        at = end
    if at != len(data):
        return None
    if private:
        return _SSH if len(fields) >= 6 and len(fields) == 5 + int.from_bytes(fields[3], "big") else None
    return _PUBLIC if len(fields) >= 2 and fields[0].startswith((b"ssh-", b"ecdsa-", b"sk-")) else None


def _key_kind(run: str) -> int | None:
    """The place in KINDS of the key that a base64 run holds, itself or in a whole key file, or None."""
    data = _unbase64(run)
    if not data:
        return None
    if data.startswith(b"-----BEGIN"):
        # Headers and footers have two rows of dashes each; a file without its last line would lack some.
        if data.count(b"-----") % 4:
            return None
        return min((kind for _, kind, _ in _encoded_keys(data.decode("latin-1"))), default=None)
    return der_key_kind(data) or ssh_key_kind(data)


def _encoded_keys(text: str) -> list[tuple[int, int, int]]:
    """All base64 keys of a text as ``(start, kind's place in KINDS, end)``, with or without a header."""
    armoured = list(_armoured_keys(text))
    ends = [0, *(end for _, _, end in armoured)]
    starts = [start for start, _, _ in armoured]
    return armoured + [key for key in _base64_keys(text) if key[0] >= ends[bisect_right(starts, key[0])]]


def _armoured_keys(text: str) -> Iterator[tuple[int, int, int]]:
    """Private keys between a header and the next dashes, whatever joins their lines.

    Where a separator holds letters that could belong to the key, only lines as long as the first and the last
    one are read.
    """
    for found in _ARMOURED.finditer(text):
        lines = [(m.start(1), m.end(1), m[1]) for m in _ARMOURED_LINE.finditer(text, *found.span(1)) if m[1]]
        even = [line for line in lines[:-1] if len(line[2]) == len(lines[0][2])] + lines[-1:]
        for some in (lines, even):
            run = "".join(line for _, _, line in some)
            kind = _key_kind(unquote_to_bytes(run).decode("latin-1") if "%" in run else run)
            if kind is not None:
                yield some[0][0], kind, some[-1][1]
                break


def _base64_keys(text: str) -> Iterator[tuple[int, int, int]]:
    """All base64 keys of a text as ``(start, kind's place in KINDS, end)``.

    A key broken into lines has lines of one width and perhaps a shorter last one.  The line after a key can
    look like its last line (``-----END``), and several keys can have a line each, so all three ends are tried.
    If none fits, each further line may still be a key of its own.
    """
    at = 0
    while first := _BASE64.search(text, at):
        lines, at = [(first.start(), first.end(), first[0])], first.end()
        while (following := _NEXT_LINE.match(text, at)) and len(following[1]) <= len(first[0]):
            lines.append((*following.span(1), following[1]))
            at = following.end()
            if len(following[1]) < len(first[0]):
                break
        for count in dict.fromkeys((1, max(1, len(lines) - 1), len(lines))):
            kind = _key_kind("".join(line for _, _, line in lines[:count]))
            if kind is not None:
                at = lines[count - 1][1]
                yield first.start(), kind, at
                break
        else:
            at = lines[-2:][0][1]
            yield from ((start, kind, end) for start, end, line in lines[1:-1] if (kind := _key_kind(line)) is not None)


def is_signed_token(run: str) -> bool:
    """Whether the first part of a dotted run is a JSON object that names a signing algorithm."""
    try:
        header = json.loads(_unbase64(run.split(".")[0]) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """All secrets of a text as ``(start, kind's place in KINDS, end)`` in code points, sorted."""
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    found += _encoded_keys(text)
    for m in _HEX_KEY.finditer(text):
        if len(m[0]) % 2 == 0 and (kind := der_key_kind(bytes.fromhex(m[0]))) is not None:
            found.append((m.start(), kind, m.end()))
    found += [(m.start(), _SIGNED, m.end()) for m in _TOKEN.finditer(text) if is_signed_token(m[0])]
    return sorted(found)


def secret_spans(text: Column) -> Column:
    """An array of ``(kind, start, end)`` for each text; empty for null.  Ends are exclusive."""
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [[{"kind": KINDS[kind], "start": a, "end": b} for a, kind, b in find_secrets(text.as_py())] for text in texts], shape
        )

    return F.arrow_udf(of_batch, "array<struct<kind:string,start:bigint,end:bigint>>")(text)


def redact_secrets(docs: DataFrame, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_column`` replaced by ``mark``; null texts and public keys stay."""

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([_redacted(text.as_py(), mark) for text in texts], pa.string())

    column = F.col(f"`{text_column}`")
    return docs.withColumn(text_column, F.arrow_udf(of_batch, "string")(column))


def _redacted(text: str | None, mark: str) -> str | None:
    parts, done = [], 0
    for start, kind, end in find_secrets(text):
        if kind == _PUBLIC:
            continue
        if start >= done:
            parts += [text[done:start], mark]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts of the plain patterns, a digest of theirs, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    plain = F.filter("found", lambda span: span["kind"].isin(*KINDS[:3]))
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("found")).alias("spans")
    )
