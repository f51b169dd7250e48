"""Text operators against brute force, exact round trips and held-out labels.  All texts are made up."""

import os
import random
import re
import time

import pytest
import xxhash
from pyspark.sql import functions as F

from creditlens.llm import language, mixing, passages, quality, simhash
from creditlens.llm.common import labelled_sample
from creditlens.llm.pieces import Sampler, sampled_pieces
from creditlens.llm.quality import quality_scores
from creditlens.llm.token_counts import piece_counter, token_counts
from creditlens.llm.toxicity import toxicity_scores

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row_key long, component string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _documents(spark, texts, sources=("b", "a", None)):
    """Documents with columns whose names the operators also use inside."""
    rows = [(i if i is None or i >= 0 else None, t, "en", sources[k % len(sources)], 0, -1, -1, "x") for k, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _odd_texts():
    """Nulls, empty and very long texts, copies, repeated rows, white space of all kinds and a row without an id."""
    draw = random.Random(5)
    words = ["w%d" % k for k in range(900)]
    body = [draw.choice(words) for _ in range(300)]
    shared = " ".join(body[40:140])
    texts = [None, "", "  \t ", "one", "One two three", " ".join(body), " ".join(body), " ".join(body[:299] + ["end"]),
             " ".join(draw.choices(words, k=70)) + "\n" + shared + "\x0b" + " ".join(draw.choices(words, k=30)), "x " * 60, "x " * 200,
             " ".join(draw.choices(words, k=30000)), shared, " ".join(body[60:109]), " ".join(body[60:110])]
    return list(enumerate(texts)) + [(5, texts[5]), (-1, texts[5])]


@pytest.fixture(scope="module")
def odd(spark):
    return _documents(spark, _odd_texts())


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().split()


def test_repeated_passages_match_brute_force(odd, empty):
    rows = odd.select("doc_id", "text").collect()
    starts = {}
    for r in rows:
        w = _words(r["text"])
        if r["doc_id"] is not None:
            for k in range(len(w) - 49):
                starts[tuple(w[k:k + 50])] = min(r["doc_id"], starts.get(tuple(w[k:k + 50]), r["doc_id"]))
    want = []
    for r in rows:
        w = _words(r["text"])
        gone = set()
        for k in range(len(w) - 49):
            if r["doc_id"] is not None and starts[tuple(w[k:k + 50])] < r["doc_id"]:
                gone.update(range(k, k + 50))
        want.append((r["doc_id"], len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    cut = passages.without_repeated_passages(odd)
    assert cut.columns == [*odd.columns, "n_words", "n_removed"]
    got = [(r["doc_id"], r["n_words"], r["n_removed"], " ".join(x.decode() for x in _words(r["text"]))) for r in cut.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(0 < g[2] < g[1] for g in got)
    assert passages.without_repeated_passages(empty).count() == 0


def test_simhash_groups_match_brute_force(spark, odd, empty):
    def bits(text):
        w = [x.lower() for x in _words(text)]
        h = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    rows = [(r["doc_id"], bits(r["text"])) for r in odd.collect()]
    group = {f: {f} for _, f in rows}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for f in group[a]:
                    group[f] = group[a]
    want = sorted(((i, f"{f:016x}", min(j for j, g in rows if g in group[f] and j is not None)) for i, f in rows), key=repr)
    assert sorted((tuple(r) for r in simhash.simhash_groups(odd).collect()), key=repr) == want
    kept = simhash.without_near_copies(odd)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id IS NOT NULL").collect()) == sorted({c for i, _, c in want})
    assert simhash.simhash_groups(empty).count() == 0


def test_cells_grow_finer_with_the_table():
    zones = [simhash._equal_zones(10 ** k, 4) for k in range(3, 12)]
    assert zones == sorted(zones) and zones[0] == 2 < zones[-1]


@pytest.mark.parametrize("zones", [2, 5])
def test_close_fingerprints_link_over_chains_and_in_large_cells(spark, monkeypatch, zones):
    monkeypatch.setattr(simhash, "_equal_zones", lambda rows, bits: zones)
    draw = random.Random(2)
    chain = [draw.getrandbits(64)]
    for _ in range(60):
        chain.append(chain[-1] ^ sum(1 << b for b in draw.sample(range(64), 4)))
    alone = [draw.getrandbits(64) for _ in range(300)]
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in {*chain, *alone}]
    groups = simhash.fingerprint_groups(spark.createDataFrame(signed, "print long")).collect()
    assert len(groups) == len(set(chain)) and len({r["component"] for r in groups}) == 1


def test_mix_meets_targets(spark, odd, empty):
    draw = random.Random(1)
    docs = _documents(spark, [(i, "w " * draw.randint(0, 900)) for i in range(300)], ("b", "a", None, "b", "b", "c", "b"))
    got = mixing.mixed_words(docs).collect()
    assert len(got) == 300 and sorted(map(tuple, got), key=repr) == sorted(map(tuple, mixing.mixed_words(docs).collect()), key=repr)
    assert all(r["taken"] <= 3 * r["size"] for r in got)
    size, target, taken = {}, {}, {}
    for r in got:
        size[r["source"]] = size.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        target[r["source"]] = r["target"]
    left, weight, want = sum(size.values()), {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while full := [s for s in weight if s not in want and 3 * size[s] < left * weight[s] / sum(w for k, w in weight.items() if k not in want)]:
        for s in full:
            want[s] = 3 * size[s]
        left = sum(size.values()) - sum(want.values())
    rest = sum(w for k, w in weight.items() if k not in want)
    want |= {s: left * w / rest for s, w in weight.items() if s not in want}
    assert target == pytest.approx(want) and all(abs(taken[s] - want[s]) <= 0.02 * want[s] + 128 for s in want)
    used = mixing.mixed_documents(docs)
    assert used.columns == docs.columns and sum(len(_words(r["text"])) for r in used.collect()) == sum(taken.values())
    assert mixing.mixed_words(odd).count() == odd.count() and mixing.mixed_words(empty).count() == 0


def test_small_sources_reach_their_targets_in_the_mix(spark):
    docs = _documents(spark, [(i, "w " * (9000 if i % 9 == 0 else 10)) for i in range(9)], "abcdefghi")
    assert all(r["taken"] == int(r["target"]) == 30 for r in mixing.mixed_words(docs).collect() if r["source"] != "a")
    slots = [r["slot"] for r in mixing.mix(docs)[0].select("slot", "pass").where("pass = 0").collect()]
    assert len(slots) == len(set(slots))


def test_every_stretch_of_the_mix_has_the_target_shares(spark):
    docs = _documents(spark, [(i, "w " * 200) for i in range(400)], "aabc")
    rows = [r for r in mixing.mixed_words(docs).collect() if r["slot"] is not None]
    share = {r["source"]: r["target"] / sum({x["source"]: x["target"] for x in rows}.values()) for r in rows}
    used = [r["source"] for r in mixing.mixed_documents(docs).collect()]
    for k in range(0, len(used) - 100, 50):
        assert all(abs(used[k:k + 100].count(s) / 100 - share[s]) < 0.1 for s in share)
    first = sorted(rows, key=lambda r: r["slot"])[:40]
    assert {r["source"] for r in first} == set("abc")


def test_copies_get_pieces_of_their_own(spark):
    docs = _documents(spark, [(1, "the rain in the mountains " * 9)] * 3 + [(2, "rain")])
    alike, varied = (sampled_pieces(docs, MODEL, vary_copies=v).where("doc_id = 1").collect() for v in (False, True))
    assert len({tuple(r["pieces"]) for r in alike}) == 1 and len({tuple(r["pieces"]) for r in varied}) == 3
    assert all(r["lossless"] for r in varied)


def test_sampled_pieces_decode_exactly_and_repeat(odd, empty):
    texts = ["", " ", "  a  b ", "▁x ▁", "日本語\n\t", "é́ \x00 \U0001F600", "<s> </s> <0x41>", "y" * 3000]
    with open(MODEL, "rb") as f:
        sampler = Sampler(f.read())
    import numpy as np
    found = sampler.encode(texts, np.arange(len(texts)))
    assert [sampler.decode(p.tolist()) for p in found] == texts
    assert all((a == b).all() for a, b in zip(found, sampler.encode(texts[::-1], np.arange(len(texts))[::-1])[::-1]))
    one, two = (sorted(map(str, sampled_pieces(odd, MODEL).collect())) for _ in range(2))
    assert one == two and all("lossless=True" in r for r in one)
    assert len({tuple(sampler.encode(["the stationary"], np.array([k]))[0]) for k in range(50)}) > 3
    assert sampled_pieces(empty, MODEL).count() == 0


def test_token_counts_equal_the_library_and_fill_the_cache(spark, odd, empty, scratch):
    from sentencepiece import SentencePieceProcessor

    sp = SentencePieceProcessor(model_file=MODEL)
    with open(MODEL, "rb") as f:
        count = piece_counter(f.read())
    texts = ["", " ", "a  b", "  a ", "▁x ▁ y", "é \n b", "<s> a </s>", "a▁ b", "ﬁ Ａ"]
    assert count(texts) == [len(sp.encode(t)) for t in texts]
    cache = os.path.join(scratch, "cache")
    for _ in range(2):  # the second time from the cache
        got = sorted((tuple(r) for r in token_counts(odd, MODEL, cache).collect()), key=repr)
        assert got == sorted(((r["doc_id"], len((r["text"] or "").encode()), len(sp.encode(r["text"] or ""))) for r in odd.collect()), key=repr)
    assert spark.read.parquet(cache).count() == odd.select(F.coalesce("text", F.lit(""))).distinct().count()
    assert token_counts(empty, MODEL, os.path.join(scratch, "other")).count() == 0
    words = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert token_counts(odd, words, cache).where("n_bytes > 0 AND n_tokens = 0").count() == 0


def test_classifiers_tell_labels_apart(spark, odd, empty):
    draw = random.Random(3)
    plain = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]

    def text(good, toxic):
        w = draw.choices(plain, k=draw.randint(60, 300))
        w = [x + "&&" for x in w] if not good else w
        return " ".join(w[:20] + (["vilest", "wretch"] if toxic else []) + w[20:])

    labels = [(i, int(i % 4 > 0), int(i % 5 == 0)) for i in range(400)]
    docs = _documents(spark, [(i, text(q, t)) for i, q, t in labels]).unionByName(odd.withColumn("doc_id", F.col("doc_id") + 1000))
    known = spark.createDataFrame([*labels, (None, 1, 1), (7000, None, None)], "doc_id long, quality int, toxic int")
    for scores, label in ((quality_scores, 1), (toxicity_scores, 2)):
        got = scores(docs, known.where("doc_id % 3 != 0 OR doc_id IS NULL")).collect()
        assert len(got) == docs.count() and all(0 <= r["score"] <= 1 for r in got)
        held = {r["doc_id"]: r["score"] >= 0.5 for r in got if r["doc_id"] is not None and r["doc_id"] < 400 and r["doc_id"] % 3 == 0}
        right = sum(held[row[0]] == bool(row[label]) for row in labels if row[0] in held)
        assert right >= 0.97 * len(held), scores
        assert scores(docs, known.where("false")).where("score != 0.5").count() == 0
        assert scores(empty, known).count() == 0


def _toxic_scores(spark, toxic, ordinary, asked):
    """Scores of the texts ``asked``, learned from the other two lists."""
    texts = [*toxic, *ordinary, *asked]
    docs = _documents(spark, list(enumerate(texts)))
    known = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(texts) - len(asked))], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity_scores(docs, known).collect()}
    return [scores[i] for i in range(len(texts) - len(asked), len(texts))]


@pytest.mark.parametrize("letters, gap, insult, alike", [("天地玄黄宇宙洪荒日月盈昃", "", "坏蛋", "蛋坏"), ("абвгдежзик", " ", "приду́рок", "природа")])
def test_toxicity_reads_whole_words_of_any_script(spark, letters, gap, insult, alike):
    draw = random.Random(4)  # the texts are random characters around a made-up insult or a harmless word like it

    def text(word):
        w = ["".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(40)]
        return gap.join(w[:20] + [word] + w[20:])

    scores = _toxic_scores(spark, [text(insult) for _ in range(60)], [text(alike) for _ in range(140)], [text(w) for w in (insult, alike) * 10])
    assert min(scores[::2]) > 0.5 > max(scores[1::2])


def test_toxicity_knows_rare_insults_beside_common_ones(spark):
    draw = random.Random(6)  # made-up words; one insult is common, twenty others are rare
    plain, rare = (["".join(draw.choices(letters, k=7)) for _ in range(n)] for letters, n in (("abcdefgh", 300), ("stuvwxyz", 20)))
    text = lambda *words: " ".join(draw.choices(plain, k=20) + [x for w in words for x in (w, draw.choice(plain))])
    toxic = [text(*["vilest"] * 20) for _ in range(100)] + [text(w) for w in rare for _ in range(12)]
    scores = _toxic_scores(spark, toxic, [text() for _ in range(1500)], [text(w) for w in rare] + [text() for _ in range(100)])
    assert min(scores[:20]) > 0.5 > max(scores[20:])


def test_a_rare_label_is_in_the_sample(spark):
    docs = _documents(spark, [(i, f"text {i}") for i in range(3000)])
    labels = spark.range(3000).select(F.col("id").alias("doc_id"), (F.col("id") % 1000 == 7).cast("int").alias("toxic"))
    got = [r["label"] for r in labelled_sample(docs, labels, "toxic", 80).collect()]
    assert sum(got) == 3 and 80 <= len(got) <= 83


def test_quality_learns_from_every_passage(spark, monkeypatch):
    seen, train = [], quality.train_attention
    monkeypatch.setattr(quality, "train_attention", lambda bags, y: seen.extend(map(len, bags)) or train(bags, y))
    docs = _documents(spark, [(0, "w " * 64 * 100), (1, "w")])
    quality_scores(docs, spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int"))
    assert seen == [100, 1]


def test_visible_text_of_broken_and_very_long_pages():
    pages = ["a<b>c</b>d", "x<script>if (a<b) </b></SCRIPT >y<style>p</style>z", "a<!-- <b> -->b", "a < b", "a<script>b<i>c", "<!--a<b>c", "&amp;x&#39;&nope", "<>a<", "",
             "<scripts>a</scripts>"]
    plain = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|(?a:&#?\w+;)"
    assert [language.visible_text(p) for p in pages] == [re.sub(plain, " ", p) for p in pages]
    start = time.monotonic()
    for part in ("<", "<script>", "<!--", "<html "):
        language.visible_text(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 20


def test_page_languages_include_rare_ones(spark):
    common, rare = "the house and the tree of this with that ", "talo ja puu jossa on myös järvi "
    docs = spark.createDataFrame([(i, common * 3, "en") for i in range(6000)] + [(6000, rare * 3, "fi")], "doc_id long, text string, lang string")
    assert language.train_text_model(docs)[0] == ["en", "fi"]
    pages = [(0, "https://a.example/0", f"<html lang='fi'>{rare}"), (1, "https://b.example/1", f"<html lang='en'>{common}"), (2, "https://b.example/2", common)]
    got = language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()
    assert {r["page_id"]: r["lang"] for r in got} == {0: "fi", 1: "en", 2: "en"}


def test_page_languages_weigh_all_evidence(spark):
    english, german = "the house and the tree of this with that ", "der Baum und das Haus mit einer nicht sich "
    docs = spark.createDataFrame([(i, (english, german)[i % 2] * 20, ("en", "de")[i % 2]) for i in range(40)], "doc_id long, text string, lang string")
    pages = [(i, f"https://a.example.de/{i}", f"<html lang='de'><p>{german}</p>") for i in range(8)]
    pages += [(20, "https://a.example.de/x", "<html><script>the the the</script></html>"), (21, None, f"<p>{english * 3}"), (22, "not a url", None), (20, "https://a.example.de/x", "")]
    got = [tuple(r) for r in language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()]
    assert len(got) == len(pages) and all(r[1] == "de" for r in got if r[0] < 21) and {r[1] for r in got if r[0] == 21} == {"en"}
    assert language.page_languages(spark.createDataFrame([], "page_id long, url string, html string"), docs).count() == 0

