"""Encode texts with a SentencePiece model of merge type (BPE), and decode them again.

Merging starts from single characters and always joins the best pair first.  Its result has a simple mark:
each two neighbouring pieces, put together and merged anew, come apart in the same way.  So a text can be
encoded from left to right.  Take the longest piece that begins here and agrees with the piece before it; where
none does, go back one piece and try a shorter one.  A prefix of a text has only one such encoding, so a
position that failed once need not be tried again.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: How the models write a space.
SPACE = "▁"
#: Characters searched for pieces at a time, which bounds the memory of texts without spaces.
WINDOW = 1 << 16
#: Words that one worker remembers, and the length of the longest such word.
_WORDS, _LONGEST = 400_000, 64
_NOT_UTF8 = re.compile("[\udc80-\udcff]")


class _Remembered(dict):
    """Values of a function by argument: made when first asked for, all forgotten beyond ``most``."""

    def __init__(self, make, most: int):
        self._make, self._most = make, most

    def __missing__(self, key: str):
        value = self._make(key)
        if len(self) >= self._most:
            self.clear()
        self[key] = value
        return value


class PieceEncoder:
    """Encodes and decodes with the model file ``model`` (its bytes), which must be of merge type."""

    def __init__(self, model: bytes):
        self._model = of = SentencePieceProcessor(model_proto=model)
        count = of.get_piece_size()
        names = of.id_to_piece(list(range(count)))
        plain = [i for i in range(count) if not (of.is_control(i) or of.is_unknown(i) or of.is_byte(i) or of.is_unused(i))]
        self._scores = {names[i]: of.get_score(i) for i in plain}
        self._packed = {names[i]: _pack(i) for i in plain}
        self._bytes = [i for i in range(count) if of.is_byte(i)]
        if [names[i] for i in self._bytes] != [f"<0x{byte:02X}>" for byte in range(256)]:
            raise ValueError("the model has no byte pieces for unknown characters")
        self._visible = [b""] * count
        self._visible[of.unk_id()] = " \u2047 ".encode()  # the library's mark for an unknown piece
        for i in plain:
            self._visible[i] = names[i].replace(SPACE, " ").encode()
        for byte, i in enumerate(self._bytes):
            self._visible[i] = bytes([byte])

        longer = [name for name in self._packed if len(name) > 1]
        self._longest = max(map(len, longer), default=1)
        self._pieces = ahocorasick.Automaton()
        joining = {c for name in longer for c in name}
        known = {*longer, *joining}
        for name in known:
            self._pieces.add_word(name, (len(name) - 1, name))
        self._pieces.make_automaton()
        #: For each piece, the next shorter one that begins it.
        self._shorter = {name: next((name[:k] for k in range(len(name) - 1, 0, -1) if name[:k] in known), "") for name in known}
        self._split = re.compile(_word_pattern(longer)).findall
        self._words = _Remembered(self._packed_word, _WORDS)
        # For each piece, whether others can stand right after it.
        self._after = _Remembered(lambda left: _Remembered(lambda right: self._agree(left, right), count), count)

    def encode(self, text: str) -> bytes:
        """The ids of a text between the begin and end ids, as little-endian unsigned 32-bit integers."""
        words = self._split(self._model.normalize(text))
        ids = [self._words[word] if len(word) <= _LONGEST else self._packed_word(word) for word in words]
        return b"".join([_pack(self._model.bos_id()), *ids, _pack(self._model.eos_id())])

    def decode(self, ids: bytes) -> str:
        """The text of packed ids, without the space that encoding puts in front."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        data = b"".join(map(self._visible.__getitem__, numbers))
        if data.startswith(b" "):
            first = next(i for i in numbers if self._visible[i])
            data = data if self._model.is_byte(first) or self._model.is_unknown(first) else data[1:]
        return _NOT_UTF8.sub("�", data.decode("utf-8", "surrogateescape"))

    def _packed_word(self, word: str) -> bytes:
        if len(word) == 1 and word not in self._packed:
            return b"".join(_pack(self._bytes[byte]) for byte in word.encode())
        known = self._packed.get
        return b"".join([known(piece) or self._packed_word(piece) for piece in self._cut(word)])

    def _cut(self, word: str) -> list[str]:
        """The pieces that merging gives, found by backtracking over the longest matches."""
        if len(word) == 1:
            return [word]
        failed = bytearray(len(word) // 8 + 1)  # a bit for each position
        pieces: list[str] = []
        window, longest = -1, {}
        at, follows = 0, self._after[""]
        while at < len(word):
            if at // WINDOW != window:
                window = at // WINDOW
                start = window * WINDOW
                part = word if len(word) <= WINDOW else word[start : start + WINDOW + self._longest - 1]
                # Of the pieces that begin at a place, the longest is found last.
                longest = {start + last - back: piece for last, (back, piece) in self._pieces.iter(part)}
            piece = longest[at]
            while piece:
                if follows[piece]:
                    end = at + len(piece)
                    if not failed[end >> 3] >> (end & 7) & 1:
                        pieces.append(piece)
                        at, follows = end, self._after[piece]
                        break
                piece = self._shorter[piece]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= len(pieces.pop())
                follows = self._after[pieces[-1] if pieces else ""]
        return pieces

    def _agree(self, left: str, right: str) -> bool:
        """Whether merging the two pieces anew gives the same two; without a left one, whether ``right`` stays whole."""
        return self._merged(left + right) == ([left, right] if left else [right])

    def _merged(self, text: str) -> list[str]:
        """Join neighbours into pieces, the best score first and of equal ones the leftmost, as long as possible."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self._scores.get(a + b) for a, b in zip(parts, parts[1:])]
            possible = [score for score in joined if score is not None]
            if not possible:
                break
            at = joined.index(max(possible))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


def _word_pattern(pieces: list[str]) -> str:
    """A pattern that cuts a text only where no piece reaches over, so that words can be encoded by themselves.

    Characters that stand side by side in a piece are of one kind, as letters of one script or punctuation.  A
    word is a run of one kind with the spaces before it, or a single character that never joins others.
    """
    if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in pieces):
        return "(?s).+"
    kinds: dict[str, set[str]] = {}
    for piece in pieces:
        chars = piece.replace(SPACE, "")
        if chars and not kinds.get(chars[0], set()).issuperset(chars):
            joined = set(chars).union(*(kinds.get(c, ()) for c in chars))
            kinds.update(dict.fromkeys(joined, joined))
    runs = {"".join(map(re.escape, sorted(kind))) for kind in kinds.values()}
    return f"(?s){SPACE}*(?:{'|'.join(f'[{run}]+' for run in sorted(runs))})|{SPACE}+|." if runs else f"(?s){SPACE}+|."


def _pack(number: int) -> bytes:
    return number.to_bytes(4, "little")


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model, made once in each process."""
    return PieceEncoder(model)


def encode_texts(text: Column, model: bytes) -> Column:
    """The token ids of whole texts as packed little-endian unsigned 32-bit integers (binary).

    They begin and end with the model's begin and end ids.  Null counts as empty.
    """

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([encoder(model).encode(text.as_py() or "") for text in texts], pa.binary())

    return F.arrow_udf(of_batch, "binary")(text)


def decode_texts(ids: Column, model: bytes) -> Column:
    """The texts of packed token ids; null ids give null.  Bytes that are no UTF-8 become U+FFFD."""

    def of_batch(packed: pa.Array) -> pa.Array:
        return pa.array([None if ids is None else encoder(model).decode(ids) for ids in packed.to_pylist()], pa.string())

    return F.arrow_udf(of_batch, "string")(ids)


def default_model() -> str:
    """The 32k merge-type model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document, with digests of its ids and of the text decoded from them."""
    model = Path(default_model()).read_bytes()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    encoded = docs.select("doc_id", encode_texts(F.col("text"), model).alias("ids"))
    decoded = encoded.select("doc_id", "ids", decode_texts(F.col("ids"), model).alias("decoded"))
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
