"""Piece encoding against the public library's own search, and the pipeline end to end."""

from __future__ import annotations

import os
import random

import pytest

from filmlytics.llm import pieces
from tests.llm.test_corpus_operators import ODD, frame

TEXTS = ["hello world", "  two  spaces\n\nand\tlines ", "Übergrößenträger ▁ 漢字 🙂", "antidisestablishmentarianism's", "a", " "]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary(pieces.default_model())


def test_segmentations_equal_those_of_the_library(vocabulary):
    """The same pieces and scores in a unigram model of the library."""
    pb = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    import sentencepiece

    model = pb.ModelProto()
    with open(pieces.default_model(), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = 1
    for i, piece in enumerate(model.pieces):
        found = vocabulary.piece(piece.piece.replace("▁", " "))
        if found and found[0] == i:
            piece.score = found[1]
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    score = lambda ids: sum(model.pieces[i].score for i in ids)
    for text in ("hello world", "e.g. this, (that).", "segmentation of internationalisation", "the cat sat", "unbelievable"):
        ours, theirs = vocabulary.n_best(text, 6), library.nbest_encode_as_ids(text, 6)
        assert [s for _, s in ours] == pytest.approx([score(ids) for ids in theirs], abs=1e-3)
        assert ours[0][0] == theirs[0]
        assert all(score(ids) == pytest.approx(s, abs=1e-3) for ids, s in ours)


def test_every_segmentation_comes_once_and_in_order(vocabulary):
    def all_of(text):
        if not text:
            return {(): 0.0}
        out = {}
        for n in range(1, len(text) + 1):
            if vocabulary.piece(text[:n]):
                i, s = vocabulary.piece(text[:n])
                out |= {(i, *rest): s + t for rest, t in all_of(text[n:]).items()}
        return out

    expected, found = all_of(" tested"), [*vocabulary.segmentations(" tested", 1000)]
    assert dict(found) == pytest.approx(expected) and len(found) == len(expected)
    assert [s for _, s in found] == sorted((s for _, s in found), reverse=True)


def test_round_trip(spark, vocabulary):
    rng = random.Random(1)
    texts = TEXTS + ODD + ["".join(chr(rng.choice((32, 10, 97, 233, 9601, 0x4E00, 0x1F600)) + rng.randrange(3)) for _ in range(50)) for _ in range(30)]
    encoded = pieces.encode_documents(frame(spark, texts), pieces.default_model())
    rows = {r.doc_id: r for r in encoded.collect()}
    decoded = {r.doc_id: r.text for r in pieces.decode_documents(encoded, pieces.default_model()).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(texts)}
    for i, text in enumerate(texts):
        assert rows[i].exact
        if text and len(text) < 100:
            best = [s for _, s in vocabulary.n_best(text, 2)]
            assert [rows[i].score] + [rows[i].second_score] * (len(best) - 1) == pytest.approx(best)


def test_pipeline_runs_every_stage(spark):
    import corpus_pipeline

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    result = corpus_pipeline.run(spark, tables)
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    assert 0 < result.count() < documents.count() and result.where("not exact").count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, tables).columns == documents.columns
        assert stage(spark, documents.limit(0), tables).count() == 0
    assert corpus_pipeline.line_dedup(spark, documents, tables).count() == documents.count()
