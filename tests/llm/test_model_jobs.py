"""Learned models on held-out rows, and jobs on vectors, pages and tokens."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gaintree.llm import warc_records
from gaintree.llm.language_id import keep_known_languages, learn_languages, predict_languages
from gaintree.llm.quality_classifier import learn_quality, score_quality
from gaintree.llm.sequence_packing import VOCABULARY, best_fit_rounds, pack_documents
from gaintree.llm.vector_search import nearest_vectors
from gaintree.llm.web_archive import read_archives, write_archives

from .texts import documents, empty, sentences

LETTERS = {"aa": "abcde", "bb": "fghij", "cc": "cdefg"}


def test_languages_of_new_texts(spark):
    rng = random.Random(3)
    rows = [(i, sentences(rng, rng.randint(5, 60), LETTERS[lang]), lang)
            for i, lang in enumerate(rng.choices(list(LETTERS), k=300))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    crf = learn_languages(docs.where("doc_id < 200"))
    odd = spark.createDataFrame([(900, None, None), (901, "12 !", None)], docs.schema)
    found = {r.doc_id: r.lang_pred for r in predict_languages(docs.where("doc_id >= 200").union(odd), crf).collect()}
    assert found.pop(900) == found.pop(901) == "und"
    assert np.mean([found[i] == lang for i, _, lang in rows[200:]]) > 0.95
    assert predict_languages(odd, learn_languages(odd)).where("lang_pred = 'und'").count() == 2
    assert keep_known_languages(empty(spark)).columns == empty(spark).columns
    assert keep_known_languages(empty(spark)).count() == predict_languages(empty(spark), crf).count() == 0
    kept = keep_known_languages(docs.union(odd).union(odd))
    assert {tuple(r) for r in kept.collect()} <= {tuple(r) for r in docs.collect()} and kept.count() > 280


def test_every_language_is_learned_from_whole_texts(spark):
    """Made-up languages: 150 of them, and two that differ only after a long common start."""
    rng = random.Random(8)
    words = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(6)] for i in range(150)}
    rows = [(i, " ".join(rng.choices(words[lang], k=20)), lang) for i, lang in enumerate([*words] * 8)]
    crf = learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert len(crf.languages) == 150
    new = spark.createDataFrame([(i, " ".join(rng.choices(words[lang], k=20)), lang) for i, lang in enumerate(words)],
                                "doc_id bigint, text string, lang string")
    found = predict_languages(new, crf).join(new, "doc_id").where("lang = lang_pred").count()
    assert found >= 135
    start = "same start of all texts " * 100
    late = spark.createDataFrame([(i, start + sentences(rng, 400, LETTERS[lang]), lang)
                                  for i, lang in enumerate(["aa", "bb"] * 30)], "doc_id bigint, text string, lang string")
    crf = learn_languages(late)
    ends = spark.createDataFrame([(0, sentences(rng, 50, "abcde")), (1, sentences(rng, 50, "fghij")),
                                  (2, "\u0301\u0302 \u0303")], "doc_id bigint, text string")
    assert {r.doc_id: r.lang_pred for r in predict_languages(ends, crf).collect()} == {0: "aa", 1: "bb", 2: "und"}


def test_quality_of_new_texts(spark):
    rng = random.Random(4)
    text = lambda good: sentences(rng, 60) if good else sentences(rng, 60).replace(" ", "$$ ").upper()
    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    weights = learn_quality(docs.where("doc_id < 400"), docs.where("doc_id < 400").select("doc_id", "quality"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None)], docs.schema)
    found = {r.doc_id: r.score for r in score_quality(docs.where("doc_id >= 400").union(odd), weights).collect()}
    assert found.pop(900) == found.pop(901)
    assert np.mean([(found[i] >= 0.7) == bool(good) for i, _, good in rows[400:]]) > 0.95
    assert score_quality(empty(spark), learn_quality(empty(spark), docs)).count() == 0


def test_quality_is_learned_from_the_ends_of_long_texts_too(spark):
    rng = random.Random(6)
    end = lambda good: sentences(rng, 600) if good else sentences(rng, 600).replace(" ", "$$ ").upper()
    rows = [(i, sentences(rng, 1500) + " " + end(i % 4 > 0), int(i % 4 > 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int").repartition(8)
    known = docs.where("doc_id < 400")
    weights = learn_quality(known, known.select("doc_id", "quality"))
    found = {r.doc_id: r.score for r in score_quality(docs.where("doc_id >= 400"), weights).collect()}
    assert np.mean([(found[i] >= 0.7) == bool(good) for i, _, good in rows[400:]]) > 0.95


def test_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(400, 16)).astype(np.float32)
    vectors[7] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1050, [None] * 16), (1003, [1.0])]
    found = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>")).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 50):
        scores = unit @ unit[q]
        scores[q] = -2
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(scores[v] - s) < 1e-12 for _, v, s in own)
        hits += len({v for _, v, _ in own} & set(np.argsort(-scores)[:5].tolist()))
    assert len(found) == 40 and hits >= 36
    assert nearest_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_archives_return_what_was_written(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = [(i, f"http://x.example/{i}", f"<html>{i}" + "<p>text</p>" * i) for i in range(50)]
    pages += [(60, None, long), (61, "a b\r\n", long), (62, "", long), (63, "u", None), (64, "u", "short"), (65, "u", "short")]
    made = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    write_archives(made, f"file://{tmp_path}/a")
    found = {r.page_id: tuple(r)[1:] for r in read_archives(spark, f"file://{tmp_path}/a").collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        refers = 62 if page in (60, 61) else None
        assert found[page] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers else "response", refers)
    write_archives(made.limit(0), f"file://{tmp_path}/b")
    assert read_archives(spark, f"file://{tmp_path}/b").count() == 0


def test_damaged_archives_are_refused():
    record = warc_records.build_record(1, "u", b"payload", hashlib.sha1(b"payload").hexdigest(), None, "2026")
    frame = warc_records.zstandard.compress(record)
    assert list(warc_records.read_frames(warc_records.EMPTY_FRAME + frame)) == [record]
    with pytest.raises(ValueError):
        list(warc_records.read_frames(frame[:-3]))
    with pytest.raises(ValueError):
        warc_records.parse_record(record[:-5])


def test_packing_keeps_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = documents(spark)
    rows = pack_documents(docs, path, with_ids=True).collect()
    tokenizer, places = Tokenizer.from_file(path), {}
    for row in docs.collect():
        ids = [i for r in sorted((r for r in rows if r.doc_id == row.doc_id), key=lambda r: r.piece) for i in r.ids]
        assert ids == [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(own)]).tolist()]
        assert [at for at, _ in sorted(own)] == ends[:-1] and ends[-1] <= 4096
    assert len(places) <= -(-sum(r.length for r in rows) // 4096) + 1
    assert pack_documents(empty(spark), path).count() == 0


def test_pipeline_ends_in_sequences_of_token_ids(spark):
    rows = corpus_pipeline.packed_sequences(spark, documents(spark), "").collect()
    assert rows
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32


def test_best_fit_fills_gaps_exactly():
    # three documents of 6 leave gaps of 4; two of 4 and two of 2 fill them
    assert best_fit_rounds({6: 3, 4: 2, 2: 5}, 10).tolist() == [
        [2, 0, 2, 2, 6], [2, 2, 3, 3, 0], [4, 0, 1, 0, 6], [6, 0, 1, 0, 0]]
    assert len(best_fit_rounds({}, 10)) == 0
