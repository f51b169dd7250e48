"""Language of web pages from their text, their declared language and where they lie."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import saved

TRIGRAMS = 1 << 16
HIDDEN = re.compile(r"<(?:(script|style)\b|(!--))?", re.IGNORECASE)
HIDDEN_ENDS = {"script": re.compile(r"</script\s*>", re.IGNORECASE), "style": re.compile(r"</style\s*>", re.IGNORECASE), "!--": re.compile("-->"), "": re.compile(">")}
ENTITY = re.compile(r"&#?\w+;", re.ASCII)
DECLARED = r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]{2,3})"
# Host name levels, from the widest: the address suffix, the domain and the whole host.
LEVELS = ("suffix", "domain", "host")


def visible_text(html: str) -> str:
    """Markup without tags, comments, scripts, styles and character references, each replaced by a space.

    An end that is missing once is missing for all that follows, so it is looked for only once and the
    time grows with the length of the page, however broken its markup.
    """
    parts, at, missing = [], 0, set()
    while found := HIDDEN.search(html, at):
        parts.append(html[at:found.start()])
        for kind in dict.fromkeys(((found[1] or found[2] or "").lower(), "")):
            end = None if kind in missing else HIDDEN_ENDS[kind].search(html, found.end())
            if end:
                parts.append(" ")
                at = end.end()
                break
            missing.add(kind)
        else:
            parts.append("<")
            at = found.start() + 1
    return ENTITY.sub(" ", "".join(parts) + html[at:])


def _trigrams(text: str) -> np.ndarray:
    """Each three bytes in a row of the lower-cased text, hashed to 16 bits."""
    b = np.frombuffer(b" " + " ".join(text.lower().split()).encode() + b" ", np.uint8).astype(np.uint32)
    return (b[:-2] * 40503 ^ b[1:-1] * 10007 ^ b[2:] * 257) % TRIGRAMS if len(b) > 2 else np.zeros(0, np.uint32)


def _counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for lang, texts in frame.groupby("lang")["text"]:
            n = sum(np.bincount(_trigrams(t), minlength=TRIGRAMS) for t in texts)
            yield pd.DataFrame({"lang": lang, "trigram": np.flatnonzero(n), "n": n[n > 0]})


def train_text_model(docs: DataFrame, language_docs: int = 1000) -> tuple[list[str], np.ndarray]:
    """All languages of ``docs`` and the log probability of each trigram in each (trigrams x languages).

    Learns from up to ``language_docs`` documents of each ``lang``, picked by the hash of their doc_id.
    They are picked within slices of a language first, so that no task sorts all of a common one.
    A tenth of each language's probability is spread as in all languages, so that a trigram it lacks counts the
    same against a language with few documents as against one with many.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    picked = known.select("doc_id", "lang", F.pmod(F.hash("doc_id"), F.lit(64)).alias("slice"))
    for group in (["lang", "slice"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id"))
        picked = picked.withColumn("place", place).where(F.col("place") <= language_docs)
    rows = known.select("doc_id", "lang", "text").join(F.broadcast(picked.select("doc_id", "lang").distinct()), ["doc_id", "lang"])
    counts = rows.select("lang", "text").mapInPandas(_counts, "lang string, trigram int, n long").groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    n = np.zeros((TRIGRAMS, len(langs)))
    n[counts["trigram"], counts["lang"].map({lang: k for k, lang in enumerate(langs)})] = counts["n"]
    every = n.sum(axis=1, keepdims=True) + 0.5
    return langs, np.log(0.9 * n / n.sum(axis=0) + 0.1 * every / every.sum())


def page_languages(pages: DataFrame, docs: DataFrame, text_share: float = 0.1, smoothing: float = 5.0, language_docs: int = 1000) -> DataFrame:
    """The likeliest language of every page: page_id, lang, probability and declared.

    Four kinds of evidence are multiplied by Bayes' rule.  The visible text counts by its
    trigrams, under a model trained on ``docs`` (doc_id, text, lang); neighbouring trigrams say much
    the same, so their log likelihood counts by ``text_share`` only.  The language that the markup
    declares counts by how often pages of each language declare it.  The prior is the mix of
    languages on the page's host, smoothed by that of its domain, then its address suffix, then all
    pages, each as strong as ``smoothing`` pages; the page itself is left out of these counts.
    All counts are sums over all pages, of what their text alone says.

    Null or empty markup says nothing, pages of any length are read whole, and pages without an address share a host of their own.
    Of equally likely languages the first by code point counts.  Repeated rows are each returned.  Without any training text lang is null.
    """
    langs, model = train_text_model(docs, language_docs)
    if not langs:
        return pages.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                            F.lower(F.regexp_extract("html", DECLARED, 1)).alias("declared"))
    each = range(len(langs))

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        """Log likelihoods of a page's visible text, 0 for its best language."""
        texts = texts.map(visible_text)
        rows = [np.bincount(_trigrams(t), minlength=TRIGRAMS) @ model if len(t) > TRIGRAMS else model[_trigrams(t)].sum(axis=0) for t in texts]
        return pd.Series([text_share * (r - r.max()) for r in rows])

    html, host = F.coalesce("html", F.lit("")), F.lower(F.coalesce(F.try_parse_url("url", F.lit("HOST")), F.lit("")))
    read = pages.select(
        "page_id", F.lower(F.regexp_extract(html, DECLARED, 1)).alias("declared"), host.alias("host"),
        evidence(html).alias("text"))
    read = read.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    total = sum((F.exp(F.col("text")[k]) for k in each), F.lit(0.0))
    read = saved(read.select("*", *[(F.exp(F.col("text")[k]) / total).alias(f"p{k}") for k in each]), "page-evidence")

    def sums(by: str, name: str) -> DataFrame:
        return saved(read.groupBy(by).agg(F.array(*[F.sum(f"p{k}") for k in each]).alias(name)), name)

    def smoothed(x: DataFrame, own: str, wider: list[Column]) -> DataFrame:
        """Add ``prior``: shares of a level without the page itself, leaning on the wider level's where pages are few."""
        rest = [F.greatest(F.col(own)[k] - F.col(f"p{k}"), F.lit(0.0)) for k in each]
        x = x.withColumn("others", sum(rest[1:], rest[0]))
        return x.withColumn("prior", F.array(*[(rest[k] + smoothing * wider[k]) / (F.col("others") + smoothing) for k in each]))

    every = read.agg(*[F.coalesce(F.sum(f"p{k}"), F.lit(0.0)) for k in each]).first()
    x = read.withColumn("all_pages", F.array(*map(F.lit, every)))
    for level in LEVELS:
        x = x.join(sums(level, f"{level}_pages"), level)
    x = x.join(sums("declared", "declared_pages"), "declared")
    prior = [F.lit(1.0 / len(langs)) for _ in each]
    for level in ("all", *LEVELS):
        x = smoothed(x, f"{level}_pages", prior)
        x = x.withColumn(f"{level}_prior", F.col("prior"))
        prior = [F.col(f"{level}_prior")[k] for k in each]
    says = [(F.greatest(F.col("declared_pages")[k] - F.col(f"p{k}"), F.lit(0.0)) + 0.5) / (F.col("all_pages")[k] + 1) for k in each]
    joint = [F.col(f"p{k}") * F.when(F.col("declared") == "", 1.0).otherwise(says[k]) * prior[k] for k in each]
    x = x.withColumn("joint", F.array(*joint))
    best = F.array_max("joint")
    return x.select("page_id", F.element_at(F.array(*map(F.lit, langs)), F.array_position("joint", best).cast("int")).alias("lang"),
                    (best / F.aggregate("joint", F.lit(0.0), lambda a, b: a + b)).alias("probability"), "declared")
