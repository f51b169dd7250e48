"""Toxicity by compression distance: toxic text is shorter under a dictionary made from toxic text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.llm.common import labelled_sample

WINDOW_CODES = 32  # 16 words
STEM = 4  # characters
# ASCII letters and digits in lower case and all non-ASCII bytes stay; other characters part chunks.
LETTERS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
# Scripts without spaces between words or with particles joined to them, and pictographs.
UNSPACED = ("\u0e00-\u0eff\u1000-\u109f\u1100-\u11ff\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u2190-\u2bff\u3005-\u3007\u3040-\u31ff\u3400-\ua4cf"
            "\ua980-\ua9ff\uaa60-\uaa7f\uac00-\ud7ff\uf900-\ufaff\uff66-\uffdc\U0001b000-\U0001b2ff\U0001f000-\U0001faff\U00020000-\U0003ffff")
PARTING = "".join(re.escape(c) for c in map(chr, range(128, 0x10000)) if unicodedata.category(c)[0] in "PZ")
TOKEN = re.compile(f"([{UNSPACED}]+)|[^{PARTING}{UNSPACED}]+")


def _places(chunk: bytes) -> list[list[str]]:
    """What stands at each place of a chunk of text: a word's stem and the word itself.

    In a run without spaces each character is a place, with the pair and the triple that start there.
    """
    places = []
    for token in TOKEN.finditer(chunk.decode().lower()):
        run = token[0]
        if token[1]:
            places += [[run[i:i + 2], run[i:i + 3]][:len(run) - i - 1] for i in range(len(run) - 1)] or [[run]]
        else:
            places.append([run[:STEM] + "-", run])
    return places


def _digests(parts: Iterable[str]) -> bytes:
    """Parts as 16-byte codes, so that a match in a dictionary is a whole part and saves about 14 bytes."""
    return b"".join(map(xxhash.xxh3_128_digest, parts))


class _Codes(dict):
    """The codes of chunks of text; those of short chunks are kept for the next time."""

    def __missing__(self, chunk: bytes) -> bytes:
        codes = _digests(part for place in _places(chunk) for part in place)
        if len(chunk) <= 32:
            if len(self) >= 1 << 17:
                self.clear()
            self[chunk] = codes
        return codes


def _contexts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct (part, what stands before it) pairs of each text, and each part once with null for the text."""
    for frame in frames:
        for text, label in zip(frame["text"], frame["label"]):
            places = [place for chunk in text.encode().translate(LETTERS).split() for place in _places(chunk)]
            pairs = {(part, before[0]) for before, place in zip([[""], *places], places) for part in place}
            pairs = sorted(pairs) + [(part, None) for part in sorted({part for part, _ in pairs})]
            yield pd.DataFrame({"part": [p for p, _ in pairs], "before": [b for _, b in pairs], "label": np.int32(label)})


def _evidence(toxic: Column, ordinary: Column, all_toxic: float, all_ordinary: float) -> Column:
    """Log-likelihood ratio of a part's use in toxic and in ordinary text."""
    share = (toxic + ordinary) / (all_toxic + all_ordinary)
    of = lambda n, total: F.when(n > 0, n * F.log(n / (share * total))).otherwise(0.0)
    return of(toxic, all_toxic) + of(ordinary, all_ordinary)


def dictionary_parts(sample: DataFrame, common: int = 200, least_lift: float = 4.0, least_evidence: float = 10.0) -> tuple[list[str], list[str]]:
    """Parts for the two dictionaries: all that tell toxic text, the strongest last, and the most common ordinary ones.

    Telling parts are at least ``least_lift`` times as frequent in toxic text, with evidence of
    ``least_evidence`` or more, which chance gives about one part in 100,000.  The evidence must hold
    for uses, which count once for each part before them, so that copies of one text add nothing,
    and for texts, so that a name repeated in one text is not enough.
    """
    seen = (sample.select("text", "label").mapInPandas(_contexts, "part string, before string, label int")
            .groupBy("part", "before").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")))
    text = F.col("before").isNull()
    uses = seen.groupBy("part").agg(*[F.sum(F.when(~text, (F.col(n) > 0).cast("long"))).alias(n) for n in ("toxic", "ordinary")],
                                    *[F.sum(F.when(text, F.col(n))).alias(f"{n}_texts") for n in ("toxic", "ordinary")]).cache()
    toxic, ordinary = (float(x or 0) for x in uses.agg(F.sum("toxic"), F.sum("ordinary")).first())
    if not toxic or not ordinary:
        uses.unpersist()
        return [], []
    texts = [float(x) for x in sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()]
    evidence = F.least(_evidence(F.col("toxic"), F.col("ordinary"), toxic, ordinary), _evidence(F.col("toxic_texts"), F.col("ordinary_texts"), *texts))
    telling = (uses.where(F.col("toxic") / toxic >= least_lift * F.col("ordinary") / ordinary)
               .withColumn("evidence", evidence).where(F.col("evidence") >= least_evidence).orderBy("evidence", "part").collect())
    often = uses.orderBy(F.desc("ordinary"), "part").limit(common).collect()
    uses.unpersist()
    return [r["part"] for r in telling], [r["part"] for r in often]


class Compressors:
    """The two dictionaries; they differ only in the parts that tell toxic text."""

    def __init__(self, telling: list[str], common: list[str]):
        self.codes = _Codes()
        shared = _digests(common[::-1])
        both = _digests(telling) + shared
        reach = max(15, (len(both) + 16 * WINDOW_CODES).bit_length())  # the window and the tables hold the whole dictionary
        settings = zstandard.ZstdCompressionParameters(window_log=reach, hash_log=reach - 1, chain_log=reach - 1, search_log=3, min_match=7, strategy=1,
                                                       write_content_size=False, write_dict_id=False)
        self.each = []
        for content in (shared, both):
            trained = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            trained.precompute_compress(compression_params=settings)
            self.each.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=trained))

    def savings(self, text: str) -> np.ndarray:
        """For each window of a text, how many bytes the toxic dictionary saves over the ordinary one."""
        data = b"".join(map(self.codes.__getitem__, text.encode().translate(LETTERS).split()))
        if not data:
            return np.zeros(1)
        start = np.arange(0, len(data), 16 * WINDOW_CODES)
        windows = zstandard.BufferWithSegments(data, np.stack((start, np.minimum(16 * WINDOW_CODES, len(data) - start)), axis=1).astype(np.uint64).tobytes())
        ordinary, toxic = (np.array([len(part) for part in c.multi_compress_to_buffer(windows)]) for c in self.each)
        return ordinary - toxic


def _measures(savings: np.ndarray) -> list[float]:
    """What the decision rests on: the largest saving of a window, and all savings above rounding."""
    clear = savings[savings > 4]
    return [1.0, float(np.log1p(clear.max(initial=0))), float(np.log1p(clear.sum()))]


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return w


def toxicity_scores(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_docs: int = 8000) -> DataFrame:
    """Per row of ``docs``: doc_id and score, 0 to 1, higher for text that is likelier toxic.

    Learns from the texts of up to ``sample_docs`` rows of ``labels`` (doc_id and ``label``, 1 for
    toxic).  Two zstandard dictionaries are made from the toxic and the ordinary ones.  Every
    window of every text is compressed with both; the bytes saved by the toxic dictionary are set
    against thresholds calibrated on the same sample.  Null and empty texts save nothing.
    Without labels of both kinds every score is 0.5.  Repeated rows are each scored.
    """
    sample = labelled_sample(docs, labels, label, sample_docs)
    telling, common = dictionary_parts(sample)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressors = Compressors(telling, common)
        for frame in frames:
            yield pd.DataFrame({"label": frame["label"], "x": [_measures(compressors.savings(t)) for t in frame["text"]]})

    if not telling:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    known = sample.mapInPandas(measure, "label int, x array<double>").toPandas()
    weights = _fit(np.stack(known["x"].to_list()), known["label"].to_numpy(np.float64))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compressors = Compressors(telling, common)
        for texts in batches:
            x = np.array([_measures(compressors.savings(t or "")) for t in texts]).reshape(-1, len(weights))
            yield pd.Series(1 / (1 + np.exp(-x @ weights)))

    return docs.select("doc_id", score("text").alias("score"))
