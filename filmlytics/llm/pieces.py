"""SentencePiece encoding with the n best segmentations, and decoding.

The pieces that match a text form a lattice.  A forward Viterbi pass gives the
best score of every place; these are the exact remaining costs of a backward
A* search, which therefore meets the segmentations in order of score.

A piece never continues past the end of a word, so texts are searched word by
word, and each worker remembers the words that it has seen.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlytics.llm.common import table, texts
from filmlytics.session import ship_library

#: Words that a worker remembers from one batch to the next, and the longest of them.
HELD_WORDS, HELD_CHARS = 800_000, 64
#: What a character without a piece costs beyond the rarest piece; it is written as bytes.
UNKNOWN_PENALTY = 10.0


LETTER = "[A-Za-z\u00C0-\u024F]"


def word_pattern(pieces: list[str]) -> str:
    """Matches the parts of a text that no piece crosses, in order and without gaps."""
    if any(re.search(r"[^ ] |[^\n]\n|\n[^\n]", p) for p in pieces):
        return r"(?s:.+)"
    stop = r"" if any(re.search(rf"{LETTER}[.,]", p) for p in pieces) else rf"[^ \n]*?{LETTER}+(?=[.,])|"
    return rf"\n+| *(?:{stop}[^ \n]+)| +"


class Vocabulary:
    """The pieces of a model file with their scores, and the search over them.

    Unigram models bring log-probabilities.  Merge-rank (BPE) models only rank
    their pieces, which Zipf's law turns into log-probabilities.
    """

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.bytes_of = [b""] * len(ids)
        self.byte_ids = [model.unk_id()] * 256
        plain = []
        for i in ids:
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.bytes_of[i], self.byte_ids[value] = bytes([value]), i
            elif not model.is_control(i) and not model.is_unknown(i) and not model.is_unused(i):
                plain.append((model.id_to_piece(i).replace("▁", " "), i, model.get_score(i)))
                self.bytes_of[i] = plain[-1][0].encode()
        if all(float(score).is_integer() for _, _, score in plain):
            size = math.log(len(plain)) + float(np.euler_gamma)
            plain = [(piece, i, -math.log(rank * size)) for rank, (piece, i, _) in enumerate(plain, 1)]
        self.unknown = min((s for _, _, s in plain), default=0.0) - UNKNOWN_PENALTY
        #: The pieces as a tree: after each character the rest of the tree, and the id and score of the piece that ends there.
        self.tree: dict[str, list] = {}
        for piece, i, score in plain:
            node = self.tree
            for c in piece[:-1]:
                node = node.setdefault(c, [{}, None, 0.0])[0]
            node.setdefault(piece[-1], [{}, None, 0.0])[1:] = i, score
        self.word = re.compile(word_pattern([p for p, _, _ in plain]))
        self.prefix = " " if model.encode("a", out_type=str)[0].startswith("▁") else ""

    def segmentations(self, text: str, most: int) -> Iterator[tuple[tuple[int, ...], float]]:
        """The ``most`` best segmentations of ``text`` with their scores, best first."""
        n = len(text)
        best = [0.0] + [-math.inf] * n
        edges: list[list[tuple[int, int | tuple[int, ...], float]]] = [[] for _ in range(n + 1)]
        for i in range(n):
            here, node = best[i], self.tree
            for j in range(i, n):
                found = node.get(text[j])
                if found is None:
                    break
                node, piece, score = found
                if piece is not None:
                    edges[j + 1].append((i, piece, score))
                    if here + score > best[j + 1]:
                        best[j + 1] = here + score
            if text[i] not in self.tree or self.tree[text[i]][1] is None:
                edges[i + 1].append((i, tuple(self.byte_ids[b] for b in text[i].encode()), self.unknown))
                best[i + 1] = max(best[i + 1], here + self.unknown)
        push, pop = heapq.heappush, heapq.heappop
        visits, order = [0] * (n + 1), 0
        heap = [(-best[n], 0, n, 0.0, None)]
        while heap and visits[0] < most:
            cost, _, at, done, path = pop(heap)
            visits[at] += 1
            if visits[at] > most:  # as many better ways lead through here
                continue
            if at:
                for i, piece, score in edges[at]:
                    if visits[i] < most:
                        order -= 1  # among equal scores the latest goes on, straight to the start
                        push(heap, (-(done + score + best[i]), order, i, done + score, (piece, path)))
                continue
            ids: list[int] = []
            while path:
                piece, path = path
                if type(piece) is int:
                    ids.append(piece)
                else:
                    ids += piece
            yield tuple(ids), -cost

    def piece(self, text: str) -> tuple[int, float] | None:
        """The id and score of a piece."""
        node, found = self.tree, [None, None, 0.0]
        for c in text:
            found = node.get(c, [{}, None, 0.0])
            node = found[0]
        return None if found[1] is None else (found[1], found[2])

    def n_best(self, text: str, n: int) -> list[tuple[list[int], float]]:
        """The ``n`` best segmentations of a whole text; equal scores come in no set order."""
        if not text:
            return [([], 0.0)]
        beam: list[tuple[float, object]] = [(0.0, None)]
        for word in self.word.findall(self.prefix + text):
            options = [*self.segmentations(word, n)]
            beam = heapq.nlargest(n, ((s + t, (ids, path)) for s, path in beam for ids, t in options), key=itemgetter(0))
        out = []
        for score, path in beam:
            words = []
            while path:
                words.append(path[0])
                path = path[1]
            out.append(([*chain.from_iterable(reversed(words))], score))
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode(errors="replace").removeprefix(self.prefix)


class Words(dict):
    """The best segmentation of each word as 32-bit ids, its score, and how much worse the second best is.

    ``changed`` holds the words that decoding doesn't give back.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.changed = vocabulary, set()

    def __missing__(self, word: str) -> tuple[bytes, float, float]:
        (ids, score), *second = self.vocabulary.segmentations(word, 2)
        found = (np.array(ids, np.int32).tobytes(), score, score - second[0][1] if second else math.inf)
        if b"".join(map(self.vocabulary.bytes_of.__getitem__, ids)) != word.encode():
            self.changed.add(word)
        if len(word) <= HELD_CHARS:
            self[word] = found
        return found


_words: dict[str, Words] = {}


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, ids, score, second_score, exact`` of every row.

    ``ids`` is the best segmentation, ``second_score`` the score of the next
    best of the whole text (null if there is none), and ``exact`` says that
    decoding gives the text back.  With a merge-rank (BPE) model, the ids differ
    from the model's own encoding, which goes by merge order.  Missing and empty texts have no pieces;
    repeated rows stay repeated; other columns are ignored.  The model file is
    read where this is called and reaches the tasks with their code.
    """
    spark = docs.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(Vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        if model_file not in _words:
            _words[model_file] = Words(vocabulary)
        words = _words[model_file]
        for batch in batches:
            if len(words) >= HELD_WORDS:
                words.clear()
                words.changed.clear()
            ids, sizes, scores, seconds, exact = [], [0], [], [], []
            for text in batch["text"].to_pylist():
                parts = vocabulary.word.findall(vocabulary.prefix + text) if text else []
                found = [*map(words.__getitem__, parts)]
                ids.append(np.frombuffer(b"".join(map(itemgetter(0), found)), np.int32))
                sizes.append(sizes[-1] + len(ids[-1]))
                scores.append(sum(map(itemgetter(1), found)))
                gap = min(map(itemgetter(2), found), default=math.inf)
                seconds.append(scores[-1] - gap if gap < math.inf else None)
                exact.append(words.changed.isdisjoint(parts))
            lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))
            columns = [lists, pa.array(scores, pa.float64()), pa.array(seconds, pa.float64()), pa.array(exact, pa.bool_())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "ids", "score", "second_score", "exact"])

    return texts(docs).mapInArrow(run, "doc_id long, ids array<int>, score double, second_score double, exact boolean")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; missing ids give an empty text."""
    spark = encoded.sparkSession
    ship_library(spark)
    shared = spark.sparkContext.broadcast(Vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.decode(ids or []) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(run, "doc_id long, text string")


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_documents(table(spark, tables_dir, "documents"), default_model())
