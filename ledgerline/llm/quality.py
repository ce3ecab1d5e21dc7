"""Text quality scores from compression with two dictionaries.

One zstandard dictionary is built from good texts and one from bad texts.  A text that compresses
better with the good dictionary looks like the good texts.  The size difference per byte of text is
turned into a probability by a logistic curve, which is fitted on labelled texts that did not go into
the dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Every text is compressed in blocks of this many bytes, so that the dictionary counts throughout a long text.
BLOCK_BYTES = 2048
LEVEL = 3
DICTIONARY_BYTES = 110 * 1024

#: A sample for a dictionary is this many lines of one text; longer ones than this many characters make several.
_SAMPLE_LINES = 8
_SAMPLE_CHARS = 4000


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve over the size difference per byte."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"level": LEVEL, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    if not dictionary:
        return zstandard.ZstdCompressor(**options)
    loaded = zstandard.ZstdCompressionDict(dictionary)
    loaded.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=loaded, **options)


def size_difference(text: str | None, good: bytes, bad: bytes) -> float:
    """Bytes that the good dictionary saves against the bad one, per byte of text; 0 for no text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if not data:
        return 0.0
    with_good, with_bad = _compressor(good), _compressor(bad)
    saved = 0
    for start in range(0, len(data), BLOCK_BYTES):
        block = data[start : start + BLOCK_BYTES]
        saved += len(with_bad.compress(block)) - len(with_good.compress(block))
    return saved / len(data)


def _difference(text: Column, good: bytes, bad: bytes) -> Column:
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([size_difference(text.as_py(), good, bad) for text in texts], pa.float64())

    return F.arrow_udf(of_batch, "double")(text)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability (0 to 1) that a text is good.  Null and empty texts get the curve's value at 0."""
    return 1 / (1 + F.exp(-(_difference(text, model.good, model.bad) * model.slope + model.intercept)))


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _fit_curve(difference: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic regression, by Newton's method."""
    if not len(label):
        return 0.0, 0.0
    scale = float(np.std(difference)) or 1.0
    rows = np.column_stack([difference / scale, np.ones(len(label))])
    weights, penalty = np.zeros(2), np.array([1e-2, 1e-2])
    for _ in range(50):
        expected = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (label - expected) - penalty * weights
        curve = (rows * (expected * (1 - expected))[:, None]).T @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1.0, 5 / max(1e-9, float(np.abs(step).max())))
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]) / scale, float(weights[1])


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    dictionary_docs: int = 2000,
    samples: int = 6000,
    curve_docs: int = 10_000,
) -> QualityModel:
    """Fit the model on a bounded sample of labelled texts.

    ``labels`` marks ids as good (1) or bad (0); other labels, null ids and ids with both labels are
    ignored.  At most ``dictionary_docs`` texts of each label give at most ``samples`` runs of lines
    for its dictionary, and at most ``curve_docs`` other texts fit the curve.  The texts are chosen by
    a hash of their id, which no score sees.  A line that several of the sampled texts share says more
    about copying than about style, so it is left out.  With labels of one kind only, or none, every
    text scores near the share of good labels, or 0.5.
    """
    key, label = F.col(f"`{id_column}`"), F.col(f"`{label_column}`")
    known = (
        labels.where(key.isNotNull() & label.isin(0, 1))
        .groupBy(key.alias("id"))
        .agg(F.min(label).cast("int").alias("label"), F.max(label).alias("other"))
        .where("label = other")
        .select("id", "label", F.xxhash64("id").alias("draw"))
    )
    # One half of the ids is for the dictionaries, the other for the curve.
    for_dictionary = F.pmod("draw", F.lit(2)) == 0
    drawn = {
        kind: known.where(for_dictionary & (F.col("label") == kind)).orderBy("draw", "id").limit(dictionary_docs)
        for kind in (0, 1)
    }
    chosen = drawn[0].unionByName(drawn[1])
    texts = docs.select(key.alias("id"), F.col(f"`{text_column}`").alias("text")).where("text <> ''")
    # Broadcasts here hold at most 2 * dictionary_docs or curve_docs ids.
    lines = texts.join(F.broadcast(chosen), "id").select(
        "id", "label", F.posexplode(F.split("text", "\n")).alias("place", "line")
    )
    once = lines.groupBy("line").agg(
        F.min("id").alias("id"), F.max("id").alias("last"), F.min("label").alias("label"), F.min("place").alias("place")
    )
    runs = (
        once.where("id = last")
        .groupBy("label", "id", F.floor(F.col("place") / _SAMPLE_LINES).alias("run"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "line"))).alias("lines"))
        .select("label", F.explode(F.regexp_extract_all(F.concat_ws("\n", "lines.line"), F.lit(f"(?s).{{1,{_SAMPLE_CHARS}}}"), F.lit(0))).alias("sample"))
        .withColumn("draw", F.xxhash64("sample"))
    )
    good, bad = (
        _dictionary([row.sample.encode() for row in runs.where(f"label = {kind}").orderBy("draw", "sample").limit(samples).collect()])
        for kind in (1, 0)
    )
    curve_ids = known.where(~for_dictionary).orderBy("draw", "id").limit(curve_docs).select("id", "label")
    rows = texts.join(F.broadcast(curve_ids), "id").select("label", _difference(F.col("text"), good, bad).alias("d")).toPandas()
    return QualityModel(good, bad, *_fit_curve(rows["d"].to_numpy(float), rows["label"].to_numpy(float)))


#: Every fourth labelled document (by a checksum of its id) is left out of fitting, to measure accuracy.
HELD_OUT = "coalesce(crc32(cast(cast(doc_id as string) as binary)) % 4 = 2, false)"
ACCEPTED = 0.7


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, and whether it is high enough to keep the document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_quality_model(docs, labels.where(f"not {HELD_OUT}"))
    scored = docs.select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", F.when(F.col("score") >= ACCEPTED, 1).otherwise(0))


def keep_good(docs: DataFrame, model: QualityModel, text_column: str = "text", accepted: float = ACCEPTED) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``accepted``, with all their columns."""
    return docs.where(quality_score(F.col(f"`{text_column}`"), model) >= accepted)
