"""Score texts with a word-pair language model smoothed by deleted interpolation.

The probability of a word mixes three estimates: how often it follows the word before it, how often it
occurs at all, and a uniform one.  The mixture weights depend on how often the preceding word was seen.
They are learned by expectation-maximisation on held-out counts: the training texts are divided into folds,
and each fold is predicted from the counts of everything else.

Counting works on blocks of texts.  A block sends each distinct word and word pair once, as sorted hashes
with counts, to the task that owns that range of hashes, and gets back the totals over all training texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import Workspace

#: Text in a block, in bytes.  It bounds the memory of a task, except for a longer single text.
BLOCK_BYTES = 8 << 20
#: Hashes that one task adds up, on average.
RANGE_KEYS = 2_000_000
FOLDS = 8
#: Context frequencies are grouped by powers of two, up to this one.
FREQUENCIES = 40
#: The held-out events are counted by their estimates, rounded to so many steps per factor of two.
STEPS = 4

#: Neither holds a character of a word, so no word has the same bytes.
END, START = xxhash.xxh64_intdigest(b"\n"), xxhash.xxh64_intdigest(b"\t")

_BLOCK = "block long, vocabulary binary, codes binary, lengths binary, training binary, ids array<string>"


def _packed(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, equal bytes of all its values side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn ``(id, text, training)`` rows into blocks of word codes."""
    first = TaskContext.get().partitionId() << 32
    rows: list[tuple[str | None, bool]] = []
    codes: list[np.ndarray] = []
    known: dict[bytes, int] = {}
    made = size = 0

    def block() -> pa.RecordBatch:
        words = np.fromiter(map(xxhash.xxh64_intdigest, known), np.uint64, len(known))
        columns = {
            "block": [first + made],
            "vocabulary": [_packed(np.concatenate([np.array([END], np.uint64), words]))],
            "codes": [_packed(np.concatenate(codes))],
            "lengths": [_packed(np.array([len(c) for c in codes], np.int64))],
            "training": [_packed(np.array([t for _, t in rows], np.uint8))],
            "ids": [[r for r, _ in rows]],
        }
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        for row, text, training in zip(*batch.columns):
            words = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().split()
            found = np.zeros(len(words) + 1, np.uint32)  # the last code, 0, is the end of the text
            found[:-1] = [known.setdefault(word, len(known) + 1) for word in words]
            codes.append(found)
            rows.append((row.as_py(), training.as_py()))
            size += sum(map(len, words)) + len(words) + 1
            if size >= BLOCK_BYTES:
                yield block()
                rows, codes, known, made, size = [], [], {}, made + 1, 0
    if rows:
        yield block()


class _Block:
    """The tokens of a block with its distinct words and pairs, each in the order of their hashes."""

    def __init__(self, row):
        self.lengths = _unpacked(row.lengths, "i8")
        self.ids, self.in_training = row.ids, _unpacked(row.training, "u1").astype(bool)
        self.training = np.repeat(self.in_training, self.lengths)
        vocabulary, codes = _unpacked(row.vocabulary, "u8"), _unpacked(row.codes, "u4").astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        before = np.roll(codes, 1)
        before[self.starts] = len(vocabulary)
        hashes = np.append(vocabulary, np.uint64(START))
        pairs, at_pair = np.unique(before * len(hashes) + codes, return_inverse=True)
        mixed = hashes[pairs // len(hashes)] * np.uint64(0x9E3779B97F4A7C15) + hashes[pairs % len(hashes)]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        self.keys, self.at = [], []
        for keys, at in ((vocabulary, codes), (mixed ^ (mixed >> np.uint64(32)), at_pair)):
            order = np.argsort(keys, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            self.keys.append(keys[order])
            self.at.append(place[at])
        # The start of a text is a context as often as there are ends.
        self.context = np.roll(self.at[0], 1)
        self.context[self.starts] = self.at[0][self.starts + self.lengths - 1]


def _requests(ranges: tuple[int, int]):
    """A function from blocks to one row per block, kind of key and range of hashes."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block, rows = _Block(row), []
                for kind, (keys, at) in enumerate(zip(block.keys, block.at)):
                    counts = np.bincount(at[block.training], minlength=len(keys)).astype(np.uint32)
                    owner = _range_of(keys, ranges[kind])
                    cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
                    for a, b in zip(cuts, cuts[1:]):
                        steps = np.diff(keys[a:b], prepend=np.uint64(0))
                        rows.append((kind, int(owner[a]), row.block, _packed(steps), _packed(counts[a:b])))
                yield pd.DataFrame(rows, columns=["kind", "owner", "block", "keys", "counts"])

    return of_batches


def _range_of(keys: np.ndarray, ranges: int) -> np.ndarray:
    return ((keys >> np.uint64(32)).astype(np.int64) * ranges) >> 32


def _add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """Total the counts of one range of hashes and answer every block that asked."""
    keys = [np.cumsum(_unpacked(data, "u8"), dtype=np.uint64) for data in rows["keys"]]
    counts = np.concatenate([_unpacked(data, "u4") for data in rows["counts"]])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, weights=counts, minlength=len(distinct)).astype(np.int64)
    ends = np.cumsum([len(k) for k in keys])
    answers = [_packed(totals[at[end - len(k) : end]]) for k, end in zip(keys, ends)]
    answer = rows[["kind", "owner", "block"]].assign(totals=answers, distinct=0, tokens=0)
    answer.iloc[0, -2:] = int((totals > 0).sum()), int(totals.sum())
    return answer


def _with_totals(block: pd.DataFrame, answers: pd.DataFrame) -> tuple[_Block, list[np.ndarray]]:
    answers = answers.sort_values(["kind", "owner"])
    return _Block(next(block.itertuples())), [
        np.concatenate([_unpacked(data, "i8") for data in answers.loc[answers["kind"] == kind, "totals"]]) for kind in (0, 1)
    ]


def _frequency(counts: np.ndarray) -> np.ndarray:
    """0 for an unseen context, else one more than the power of two below its count."""
    return np.minimum(np.frexp(counts.astype(float))[1], FREQUENCIES - 1)


def _held_out_events(tokens: int):
    """A function from a block to counts of its training tokens by context frequency and estimates.

    The estimates come from all counts less those of the token's own fold of the block.
    """

    def of_block(_, block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        b, totals = _with_totals(block, answers)
        fold = np.repeat(np.arange(len(b.lengths)) % FOLDS, b.lengths)
        events = []
        for f in range(FOLDS):
            own = b.training & (fold == f)
            if own.any():
                words, pairs = (t - np.bincount(at[own], minlength=len(t)) for t, at in zip(totals, b.at))
                context, word, pair = words[b.context[own]], words[b.at[0][own]], pairs[b.at[1][own]]
                rounded = [
                    np.where(n > 0, np.round(STEPS * np.log2(np.maximum(n, 1) / np.maximum(of, 1))), 1).astype(np.int64)
                    for n, of in ((pair, context), (word, tokens - int(own.sum())))
                ]
                events.append(np.column_stack([_frequency(context), *rounded]))
        cells, counts = np.unique(np.concatenate(events), axis=0, return_counts=True) if events else (np.empty((0, 3), int), [])
        return pd.DataFrame({"frequency": cells[:, 0], "pair": cells[:, 1], "word": cells[:, 2], "events": counts}).astype("int64")

    return of_block


def learn_weights(events: pd.DataFrame, distinct: int, rounds: int = 60) -> np.ndarray:
    """Mixture weights (pair, word, uniform) for each context frequency, by expectation-maximisation.

    A frequency without events takes the weights of the nearest lower one; an unseen context has no pair
    estimate.
    """
    weights = np.tile([0.0, 0.9, 0.1], (FREQUENCIES, 1))
    for frequency in range(FREQUENCIES):
        own = events[events["frequency"] == frequency]
        if frequency > 1:
            weights[frequency] = weights[frequency - 1]
        if len(own):
            # A rounded logarithm is never above 0, so 1 marks an estimate of 0.
            shares = [np.where(own[c] > 0, 0.0, np.exp2(np.minimum(own[c], 0) / STEPS)) for c in ("pair", "word")]
            estimates = np.column_stack([*shares, np.full(len(own), 1 / (distinct + 1))])
            mixed = np.array([0.4, 0.4, 0.2]) if frequency else np.array([0.0, 0.8, 0.2])
            for _ in range(rounds):
                parts = estimates * mixed
                mixed = own["events"].to_numpy() @ (parts / parts.sum(axis=1, keepdims=True)) / own["events"].sum()
            # Some weight for unseen words always remains, so no text has probability 0.
            weights[frequency] = (mixed + [0, 0, 1e-6]) / (1 + 1e-6)
        elif frequency == 1:
            weights[1] = 0.3, 0.6, 0.1
    return weights


def _scores(weights: np.ndarray, tokens: int, distinct: int):
    def of_block(_, block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        b, (words, pairs) = _with_totals(block, answers)
        context, word, pair = words[b.context], words[b.at[0]], pairs[b.at[1]]
        mix = weights[_frequency(context)]
        chance = mix[:, 0] * pair / np.maximum(context, 1) + mix[:, 1] * word / max(tokens, 1) + mix[:, 2] / (distinct + 1)
        base = np.log10((word + 0.5) / (tokens + 0.5 * (distinct + 1)))
        return pd.DataFrame({
            "id": b.ids,
            "training": b.in_training,
            "n_tokens": b.lengths,
            "n_known": np.add.reduceat((word > 0).astype(np.int64), b.starts),
            "base_score": np.add.reduceat(base, b.starts),
            "score": np.add.reduceat(np.log10(chance), b.starts),
        })

    return of_block


def score_texts(docs: DataFrame, training: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts with a model learned from the rows where the SQL condition ``training`` holds.

    Returns one row per text: ``id_column``, ``training``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability with add-half word
    frequencies) and ``score`` (log10 probability of the interpolated model).  Words are runs of anything but
    ASCII white space, with A-Z in lower case.  Null and empty texts consist of the end alone.  Null and
    repeated ids are kept.  Without training texts every token has the same chance.  An empty table gives no
    rows.
    """
    work = Workspace(docs.sparkSession, "language-model")
    rows = docs.select(
        F.col(f"`{id_column}`").cast("string").alias("id"),
        F.col(f"`{text_column}`").alias("text"),
        F.coalesce(F.expr(training), F.lit(False)).alias("training"),
    )
    blocks = work.store(rows.mapInArrow(_encode_blocks, _BLOCK), "blocks")
    count = max(1, blocks.count())
    # A block of BLOCK_BYTES has about a million pairs and a tenth as many words.
    ranges = (max(1, count // 20), max(1, count * 1_000_000 // RANGE_KEYS))
    requests = blocks.mapInPandas(_requests(ranges), "kind int, owner long, block long, keys binary, counts binary")
    answers = work.store(
        requests.groupBy("kind", "owner").applyInPandas(
            _add_up, "kind int, owner long, block long, totals binary, distinct long, tokens long"
        ),
        "answers",
    )
    seen = answers.where("kind = 0").agg(F.sum("distinct"), F.sum("tokens")).first()
    distinct, tokens = (int(value or 0) for value in seen)
    both = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    events = both.applyInPandas(_held_out_events(tokens), "frequency long, pair long, word long, events long")
    # At most FREQUENCIES times the square of the steps between 1 and the rarest estimate.
    weights = learn_weights(
        events.groupBy("frequency", "pair", "word").agg(F.sum("events").alias("events")).toPandas(), distinct
    )
    scored = both.applyInPandas(
        _scores(weights, tokens, distinct), "id string, training boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column),
        "training",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


#: A fifth of the documents, by a checksum of their id, is left out of training.
HELD_OUT = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 5 = 1, false)"


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language-model score of every document, learned from four fifths of them."""
    scored = score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), f"not {HELD_OUT}")
    return scored.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
