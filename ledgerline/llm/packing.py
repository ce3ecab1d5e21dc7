"""Pack tokenized documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut; everything else stays whole.  Pieces are placed by best fit,
longest first.  A local search then works on the sequences that are not full: it moves pieces, or swaps
one or two of them for one, so that the sum of squared fills grows.  That empties the emptiest
sequences into the gaps of the others, until whole sequences fall away.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tokens import encoder
from ledgerline.sources.tables import Workspace

#: Pieces that one task packs together.  More would hardly save sequences: each task leaves one part-full one.
GROUP_PIECES = 40_000


def token_pieces(text: Column, tokenizer: str, sequence: int, end_id: int) -> Column:
    """An array of ``(start, length, ids_crc32)`` for the pieces of each text's tokens and an end token.

    ``tokenizer`` is the text of a tokenizer file.  Only texts of more than ``sequence`` tokens have
    several pieces, all of full length but perhaps the first.  Null counts as empty.
    """
    shape = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "ids_crc32")]))

    def of_text(text: str | None) -> list[dict]:
        ids = np.array([*encoder(tokenizer).encode(text or ""), end_id], dtype="<u4")
        cuts = [0, *range(len(ids) % sequence or sequence, len(ids) + 1, sequence)]
        return [{"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b])} for a, b in zip(cuts, cuts[1:])]

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([of_text(text.as_py()) for text in texts], shape)

    return F.arrow_udf(of_batch, "array<struct<start:bigint,length:bigint,ids_crc32:bigint>>")(text)


def best_fit(lengths: np.ndarray, sequence: int) -> list[list[int]]:
    """Put pieces, longest first, each into the fullest bin that still has room for it."""
    bins: list[list[int]] = []
    with_room: dict[int, list[int]] = defaultdict(list)
    rooms = 0  # bit r is set while some bin has exactly r free places
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = sequence, len(bins)
            bins.append([])
        bins[chosen].append(item)
        with_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, sequence: int) -> list[list[int]]:
    """Empty bins into the gaps of fuller ones by moves and swaps that raise the sum of squared fills.

    Takes the emptiest bin and looks among all others with room for the best exchange: one or two of its
    pieces for a piece that is a little shorter, or for plain room, so that the other bin gains.  It stops
    when the gaps add up to less than one bin, as no packing has fewer bins then, or when no exchange helps.

    Bins that hold the same lengths are one kind with a count, and an exchange is made for as many of them at
    once as there are.  Pieces are dealt to the kinds at the end.
    """
    search = _Exchanges(sequence)
    for kind, count in Counter(tuple(sorted(lengths[items].tolist())) for items in bins).items():
        search.add(kind, count)
    search.run()
    by_length: dict[int, list[int]] = defaultdict(list)
    for item in range(len(lengths) - 1, -1, -1):
        by_length[int(lengths[item])].append(item)
    return [[by_length[length].pop() for length in kind] for kind, count in search.counts.items() for _ in range(count)]


class _Exchanges:
    """Kinds of bins (their sorted lengths) with counts, and a list of what each kind with room can give."""

    def __init__(self, sequence: int):
        self.sequence, self.gap = sequence, 0
        self.counts: dict[tuple[int, ...], int] = {}
        self.places: dict[tuple[int, ...], slice] = {}
        self.waiting: list[tuple[int, tuple[int, ...]]] = []
        self.kinds: list[tuple[int, ...]] = []
        # One column for each piece that a kind can give, or 0 for a plain move: length, fill, kind.
        self.offers, self.used = np.zeros((3, 1024), np.int64), 0

    def add(self, kind: tuple[int, ...], count: int) -> None:
        """Count more bins of a kind, or fewer; kinds without bins can give nothing."""
        fill = sum(kind)
        if not fill:
            return
        self.gap += count * (self.sequence - fill)
        before = self.counts.get(kind, 0)
        self.counts[kind] = before + count
        if fill == self.sequence:
            return
        if not before:
            given = sorted({0, *kind})
            if self.used + len(given) > self.offers.shape[1]:
                self._tidy(len(given))
            self.places[kind] = slice(self.used, self.used + len(given))
            self.offers[:, self.places[kind]] = np.array([given, [fill] * len(given), [len(self.kinds)] * len(given)])
            self.used += len(given)
            self.kinds.append(kind)
            heapq.heappush(self.waiting, (fill, kind))
        elif not before + count:
            self.offers[1, self.places.pop(kind)] = self.sequence  # no room, so never chosen

    def _tidy(self, more: int) -> None:
        """Drop what is gone from the list and make room for as much again."""
        alive = self.offers[:, : self.used][:, self.offers[1, : self.used] < self.sequence]
        self.offers, self.used = np.zeros((3, 2 * (alive.shape[1] + more)), np.int64), alive.shape[1]
        self.offers[:, : self.used] = alive
        starts = np.flatnonzero(np.diff(alive[2], prepend=-1)).tolist()
        self.places = {self.kinds[alive[2, a]]: slice(a, b) for a, b in zip(starts, [*starts[1:], self.used])}

    def best(self, donor: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[int, ...], int] | None:
        """What the donor gives, to which kind and for which length, so that the squares grow most."""
        fill, different = sum(donor), sorted(set(donor))
        totals = {i + j: (i, j) for n, i in enumerate(different) for j in different[n:] if i != j or donor.count(i) > 1}
        totals |= {i: (i,) for i in different}
        # The more the other bin gains the better, so only the largest total that it has room for counts.
        largest = np.zeros(self.sequence + 1, np.int64)
        largest[list(totals)] = list(totals)
        largest = np.maximum.accumulate(largest)
        given, filled, kinds = self.offers[:, : self.used]
        gain = largest[self.sequence - filled + given] - given
        rise = filled + gain - fill
        score = np.where((gain > 0) & (rise > 0) & (filled < self.sequence), gain * rise, 0)
        if self.counts[donor] == 1:
            score[self.places[donor]] = 0
        at = int(score.argmax())
        return (totals[int(gain[at] + given[at])], self.kinds[kinds[at]], int(given[at])) if score[at] else None

    def run(self) -> None:
        """Make exchanges, the emptiest bins first, until none helps or no bin can be saved any more."""
        changed = False
        while self.gap >= self.sequence:
            if not self.waiting:
                if not changed:
                    break
                # Bins that had no exchange may have one now.
                self.waiting, changed = sorted((sum(kind), kind) for kind in self.places), False
            _, donor = heapq.heappop(self.waiting)
            if donor not in self.places:
                continue
            found = self.best(donor)
            if not found:
                continue
            changed = True
            offer, other, back = found
            times = self.counts[donor] // 2 if other == donor else min(self.counts[donor], self.counts[other])
            left, grown = list(donor), [*other, *offer]
            for length in offer:
                left.remove(length)
            if back:
                left.append(back)
                grown.remove(back)
            self.add(donor, -times)
            self.add(other, -times)
            self.add(tuple(sorted(left)), times)
            self.add(tuple(sorted(grown)), times)
            if donor in self.places:
                heapq.heappush(self.waiting, (sum(donor), donor))


def _pack(group: pd.DataFrame, sequence: int) -> pd.DataFrame:
    lengths = group["length"].to_numpy()
    bins = improve(best_fit(lengths, sequence), lengths, sequence)
    number, offset = np.zeros(len(group), dtype=np.int64), np.zeros(len(group), dtype=np.int64)
    for b, items in enumerate(bins):
        number[items] = b
        offset[items] = np.cumsum(lengths[items]) - lengths[items]
    return group.assign(sequence_id=(group["pack_group"].astype("int64") * 2**32) + number, offset=offset).drop(columns="pack_group")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    sequence: int = 1024,
    end_id: int = 2,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Place the tokens of every document in training sequences of at most ``sequence`` tokens.

    Returns one row per piece: ``id_column``, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id`` and
    ``offset`` (its place there; pieces follow each other without a gap).  Null and empty texts give the end
    token alone.  Repeated rows and null ids are packed like any others; an empty table gives no rows.

    Texts are tokenized once.  The pieces, a few numbers each, are then dealt at random to groups of about
    ``group_pieces``, and each group is packed by one task.
    """
    work = Workspace(docs.sparkSession, "packing")
    tokenizer = Path(tokenizer_path).read_text(encoding="utf-8")
    pieces = work.store(
        docs.select(
            F.col(f"`{id_column}`").alias("id"),
            F.posexplode(token_pieces(F.col(f"`{text_column}`"), tokenizer, sequence, end_id)).alias("piece", "p"),
        ).select("id", "piece", "p.*"),
        "pieces",
    )
    groups = max(1, round(pieces.count() / group_pieces))
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    columns = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    packed = dealt.groupBy("pack_group").applyInPandas(
        lambda group: _pack(group, sequence), f"{columns}, sequence_id bigint, offset bigint"
    )
    return packed.withColumnRenamed("id", id_column)


def default_tokenizer() -> str:
    """The 50k byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_tokenizer())
