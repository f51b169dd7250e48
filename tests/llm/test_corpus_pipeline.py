"""The corpus pipeline on a small folder of documents made up for the test."""

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

WORDS = ["".join(random.Random(k).choices("abcdefgh", k=2 + k % 6)) for k in range(500)]


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch):
    draw = random.Random(8)
    good = [draw.choices(WORDS, k=draw.randint(150, 300)) for _ in range(120)]
    shared = draw.choices(WORDS, k=80)
    good[50] += shared
    good[60] = good[60][:90] + shared + good[60][90:]
    texts = [" ".join(w) for w in good] + [" ".join(good[3]), " ".join(good[4][:-1] + ["end"])]  # an exact and a near copy
    junk = ["#$%& " * draw.randint(100, 200) + str(k) for k in range(40)]
    rows = [(k, t, "en", "ab"[k % 2], len(t)) for k, t in enumerate(texts + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, int(k < len(texts)), 0) for k in range(0, len(rows), 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    seen, stages = {}, corpus_pipeline.STAGES
    for name, stage in stages:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        seen[name] = docs
    clean = set(range(120))
    kept = {name: Counter(r["doc_id"] for r in df.select("doc_id").collect()) for name, df in seen.items()}
    classified, single, cut, mixed, encoded = (kept[name] for name, _ in stages)
    assert set(classified) == clean | {120, 121}
    assert set(single) == set(cut) == clean
    text = {r["doc_id"]: r["text"] for r in seen["substring dedup"].collect()}
    assert text[50] == texts[50] and " ".join(shared) not in text[60] and text[60].split() == good[60][:90] + good[60][170:]
    assert set(mixed) <= clean and max(mixed.values()) <= 3 and encoded == mixed
    assert seen["sentencepiece encoding"].where(~F.col("lossless")).isEmpty()
