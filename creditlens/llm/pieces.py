"""SentencePiece encoding with sampled segmentations that are the same on every run, and lossless decoding."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP = np.uint64(0x100000001B3)
BATCH_CHARS = 1_000_000
SPACE = "▁"  # how pieces write a space
LITERAL = 0x10FFFF  # stands for that sign itself where a text has it; no piece holds it


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values from consecutive ones (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Sampler:
    """Draws segmentations of texts from the lattice of a model's pieces.

    A piece of rank r (by the model's scores) weighs 1 / (r + 1) ** sharpness, and a segmentation
    the product of its pieces.  Pieces don't go past a space, so every word has a lattice of its
    own, shared by all its occurrences in a batch.
    """

    def __init__(self, model: bytes, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        ids = range(sp.get_piece_size())
        self.bytes = {int(sp.id_to_piece(i)[3:-1], 16): i for i in ids if sp.is_byte(i)}
        self.ascii = np.array([self.bytes[b] for b in range(128)])
        plain = [i for i in ids if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.text = [b""] * len(ids)
        for i in plain:
            self.text[i] = sp.id_to_piece(i).replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.text[i] = bytes([value])

        rank = {i: r for r, i in enumerate(sorted(plain, key=lambda i: (-sp.get_score(i), i)))}
        starts: dict[int, int] = {}  # hash of every beginning of a piece -> the piece that ends there, or -1
        for i in plain:
            h = 0
            for c in sp.id_to_piece(i):
                h = (h * int(STEP) + ord(c) + 1) & 0xFFFFFFFFFFFFFFFF
                starts.setdefault(h, -1)
            if SPACE not in sp.id_to_piece(i)[1:]:
                starts[h] = i
        self.starts = np.array(sorted(starts), np.uint64)
        self.piece = np.array([starts[h] for h in sorted(starts)], np.int64)
        self.weight = np.full(len(ids), -np.inf)
        self.weight[plain] = [-sharpness * np.log(rank[i] + 1.0) for i in plain]
        self.rare = float(self.weight[plain].min() * 3)  # weight of a character written as bytes

    def lattice(self, words: list[str]):
        """Forward filtering.  Nodes are (characters read, word), numbered by characters read, then word.

        ``words`` go from the longest to the shortest, so the words that reach a depth come first
        there.  Returns per node: where its incoming arcs start and how many there are; and per
        arc: cumulative probability, the node it comes from and its piece (below 0: a non-ASCII
        character without a piece).
        """
        size = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        first = np.cumsum(size) - size
        reach = np.searchsorted(-size, -np.arange(size[0] + 1), "right")  # words of at least that many characters
        node = np.cumsum(reach) - reach
        total = np.full(int(reach.sum()), -np.inf)
        total[:len(words)] = 0.0
        arcs: list[tuple] = []
        for depth in range(size[0]):
            word = np.arange(reach[depth + 1])
            h, length = np.zeros(len(word), np.uint64), 0
            while len(word):
                length += 1
                h = h * STEP + chars[first[word] + depth + length - 1] + np.uint64(1)
                at = np.minimum(np.searchsorted(self.starts, h), len(self.starts) - 1)
                known = self.starts[at] == h
                piece = np.where(known, self.piece[at], -1)
                if length == 1:
                    char = chars[first[word] + depth].astype(np.int64)
                    end, source, own = word, word, np.where(piece < 0, np.where(char < 128, self.ascii[char & 127], -1 - char), piece)
                    weight = np.where(piece < 0, self.rare, self.weight[piece])
                else:
                    end = source = word[piece >= 0]
                    own = piece[piece >= 0]
                    weight = self.weight[own]
                if len(end):
                    a, b = node[depth] + source, node[depth + length] + end
                    weight = total[a] + weight
                    total[b] = np.logaddexp(total[b], weight)
                    arcs.append((b, a, own, weight))
                goes_on = known & (size[word] > depth + length)
                word, h = word[goes_on], h[goes_on]
        to, back, piece, weight = (np.concatenate(x) for x in zip(*arcs))
        order = np.argsort(to, kind="stable")
        to = to[order]
        count = np.bincount(to, minlength=len(total))
        begin = np.cumsum(count) - count
        share = np.cumsum(np.exp(weight[order] - total[to]))
        share -= np.concatenate(([0.0], share))[begin[to]]
        return node[size] + np.arange(len(words)), begin, count, share, back[order], piece[order]

    def encode(self, texts: list[str], keys: np.ndarray) -> list[np.ndarray]:
        """Sampled piece ids of each text.  The draws depend on the text's key and the place in the text only."""
        found = [f"{SPACE}{t.replace(SPACE, chr(LITERAL)).replace(' ', ' ' + SPACE)}".split(" ") if t else [] for t in texts]
        n = np.fromiter(map(len, found), np.int64, len(found))
        if not n.sum():
            return [np.zeros(0, np.int32)] * len(texts)
        number: dict[str, int] = {}
        own = np.array([number.setdefault(w, len(number)) for f in found for w in f])
        words = list(number)
        order = np.argsort([-len(w) for w in words], kind="stable")
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        last, begin, count, share, back, piece = self.lattice([words[k] for k in order])

        # Backward sampling: from the end of each word, draw the piece that leads there.
        at, word = last[place[own]], np.arange(len(own))
        seed = _mixed(np.repeat(_mixed(keys.astype(np.int64).view(np.uint64)), n) + (word - np.repeat(np.cumsum(n) - n, n)).astype(np.uint64))
        drawn, pieces_of = [], np.zeros(len(own), np.int64)
        while len(word):
            draw = (_mixed(seed[word] + np.uint64(len(drawn))) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
            arc, left = begin[at], np.arange(len(at))
            end = arc + count[at] - 1
            while len(left := left[(share[arc[left]] <= draw[left]) & (arc[left] < end[left])]):
                arc[left] += 1
            drawn.append((word, piece[arc]))
            pieces_of[word] += 1
            at = back[arc]
            inside = at >= len(words)  # the first nodes are the starts of words
            at, word = at[inside], word[inside]
        upto = np.cumsum(pieces_of)
        ids = np.empty(upto[-1], np.int64)
        for step, (w, p) in enumerate(drawn):
            ids[upto[w] - 1 - step] = p
        parts = np.split(ids, np.concatenate(([0], upto))[np.cumsum(n)[:-1]])
        return [self._with_bytes(p) if len(p) and p.min() < 0 else p.astype(np.int32) for p in parts]

    def _with_bytes(self, ids: np.ndarray) -> np.ndarray:
        def written(i: int) -> Iterable[int]:
            char = SPACE if -1 - i == LITERAL else chr(-1 - i)
            return (self.bytes[b] for b in char.encode())

        return np.array([k for i in ids.tolist() for k in ([i] if i >= 0 else written(i))], np.int32)

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` were made from, exactly."""
        return b"".join(map(self.text.__getitem__, ids))[1:].decode()


def _slices(texts: pd.Series) -> Iterator[slice]:
    """Stretches of rows of about ``BATCH_CHARS`` characters."""
    upto = np.cumsum(texts.str.len().to_numpy(np.int64)) // BATCH_CHARS
    cuts = np.flatnonzero(np.diff(upto, prepend=-1, append=-1)) if len(upto) else []
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]))


def sampled_pieces(docs: DataFrame, model_file: str, sharpness: float = 1.0, seed: int = 0, vary_copies: bool = False) -> DataFrame:
    """Per row of ``docs``: doc_id, a sampled segmentation ``pieces`` (ids) and ``lossless``.

    ``lossless`` says whether the pieces decode to the very text, which is checked for each row.
    The draws come from a hash of doc_id and ``seed``: another run gives the same pieces, another
    seed other ones, and rows that agree in doc_id and text agree in pieces.  Characters without a
    piece are written as bytes.  Null and empty texts have no pieces.

    With ``vary_copies`` each of several rows that agree in doc_id and text has draws of its own, as
    a corpus that uses a document more than once needs.  Such rows are numbered in one task, so
    there must not be very many of a kind.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = Sampler(model, sharpness)
        for frame in frames:
            for rows in _slices(frame["text"]):
                part = frame[rows]
                pieces = sampler.encode(part["text"].to_list(), part["key"].to_numpy())
                same = [sampler.decode(p.tolist()) == t for p, t in zip(pieces, part["text"])]
                yield pd.DataFrame({"doc_id": part["doc_id"].array, "pieces": pieces, "lossless": same})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64(F.lit(seed), "doc_id").alias("key"))
    if vary_copies:
        copy = F.row_number().over(Window.partitionBy("key", F.xxhash64("text")).orderBy("key"))
        texts = texts.withColumn("key", F.when(copy > 1, F.xxhash64("key", copy)).otherwise(F.col("key")))
    return texts.mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, pieces array<int>, lossless boolean")
