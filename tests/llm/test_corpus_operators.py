"""Training-data operators on small made-up rows: NULLs, empty and long texts, ties, repeats, clashing columns."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from feedmart.llm import (deobfuscation, exact_dedup, huffman, line_dedup, near_dedup, piece_codec, sharding,
                          source_mixing, token_files, toxicity, vector_graph, warc)

DOCS = "doc_id long, text string, source string, shard int, marked string, toxicity double, removed_lines int"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def docs_of(spark, texts):
    """Documents with extra columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "s", 7, "x", 0.5, 3) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(1)
    words = ["red", "green", "Blue,", "sky", "tree", "naïve", "x1", "the", "of", "river."]
    made = [" ".join(random.choice(words, n)) for n in (1, 3, 50, 80, 120, 9000)]
    return [None, "", " \t\n", *made, made[3], made[3] + " \n", made[4].replace("sky", "sea", 1), " ", "a\x1cb <|endoftext|>"]


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_exact_copies(spark, texts, hash_bits):
    clean = lambda t: "".join(c for c in t or "" if c not in " \t\n\v\f\r")
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(clean(t), []).append((-len(t or ""), i))
    found = exact_dedup.exact_duplicates(spark, docs_of(spark, texts), capacity=2, hash_bits=hash_bits).collect()
    assert len(found) == len(texts)
    for r in found:
        group = groups[clean(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (min(group)[1], len(group), min(group)[1] == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(clean(texts[r.doc_id]).encode()).hexdigest()


def test_directory_splits_overfull_buckets():
    found = dict(exact_dedup.split_directory({0: 5, 1: 5, 8: 1, 9: 1}, capacity=6, max_depth=4))
    assert found[8] == found[9] and len({found[0], found[1], found[8]}) == 3


def test_capacity_places_texts_but_changes_no_decision(spark):
    docs = docs_of(spark, [f"text {i % 40}" for i in range(200)])
    runs = [exact_dedup.exact_duplicates(spark, docs, capacity=c).orderBy("doc_id").toPandas() for c in (1, 1000)]
    assert runs[0].bucket.nunique() > 20 and runs[1].bucket.nunique() == 1
    assert runs[0].drop(columns="bucket").equals(runs[1].drop(columns="bucket"))


def test_near_lines_match_brute_force(spark):
    base = "the quick brown fox jumps over the lazy dog near the river bank"
    lines = [base, base.replace("quick", "quack"), base[:-2], "X" + base + "Y", base + "!!!", base.replace("fox", "cat"),
             base, "short", "short", base[1:], "", "shirt", "No.", "Yes", "No.", " ", "", "a line of text", "a line of test"]
    texts = ["\n".join(lines[:4]), "\n".join(lines[4:]), None, ""]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i] + [0] * len(b) if (old := row) else row
            for j, y in enumerate(b, 1):
                row[j] = min(old[j] + 1, row[j - 1] + 1, old[j - 1] + (x != y))
        return row[-1]

    def repeats(x, y):
        return x == y or min(len(x), len(y)) > 4 and distance(x, y) <= 2

    kept = [x for i, x in enumerate(lines) if not x.strip() or not any(repeats(x, y) for y in lines[:i])]
    found = line_dedup.without_repeated_lines(spark, docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [x for r in found[:2] for x in r.text.split("\n")] == kept
    assert (found[2].text, found[3].text, found[2].removed_lines) == (None, "", 0)
    assert found[0].removed_lines + found[1].removed_lines == len(lines) - len(kept)


def test_near_copies_match_brute_force(spark, texts):
    def grams(t):
        w = "".join(c.lower() if c < "\x80" else c for c in t or "").replace("\v", " ").replace("\f", " ")
        w = [x for x in __import__("re").split(r"[\x20\x09-\x0D]+", w) if x]
        return {tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())

    sets = [grams(t) for t in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    found = near_dedup.near_duplicates(spark, docs_of(spark, texts), words=4).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), c) for s, c in zip(sets, component)]


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(0, 300), min_size=1, max_size=600), st.integers(9, 18))
def test_huffman_round_trip(ids, max_bits):
    ids = np.array(ids)
    lengths = huffman.code_lengths(np.bincount(ids, minlength=301), max_bits)
    code = huffman.Code(lengths)
    assert lengths.max() <= max_bits and sum(2.0 ** -int(n) for n in lengths if n) <= 1
    assert (code.decode(*code.encode(ids), len(ids)) == ids).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, texts, scratch_dir):
    file = tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(spark, docs_of(spark, texts), f"{scratch_dir}/ids", file)
    rows = token_files.read_token_files(spark, f"{scratch_dir}/ids").orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(file)
    for r, t in zip(rows, texts, strict=True):
        assert np.frombuffer(r.ids, "<u4").tolist() == tokenizer.encode(t or "", add_special_tokens=False).ids + [1]


def test_mix_reaches_its_budgets(spark):
    rows = [(i, "w " * 10, "big" if i < 3000 else f"s{i % 4}") for i in range(4000)] + [(9999, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mixing.mixed_sources(spark, docs, block_tokens=500, evenness=0.99).toPandas()
    weights = mix.groupby("source").agg(tokens=("tokens", "sum"), weight=("weight", "first"))
    assert ((weights.tokens - weights.weight * 40001).abs() <= 12).all()
    shares = weights.weight[weights.weight > 0]
    assert weights.weight["big"] < 0.75 and -(shares * np.log(shares)).sum() > 0.8
    assert mix.groupby(["doc_id", "pass"]).size().max() == 1


def test_disguised_words_are_restored(spark):
    letters = deobfuscation.letter_model(docs_of(spark, ["idiot moron loser stupid scum the other words"] * 3))
    restore = toxicity.Words(letters)
    assert restore.of("1d10t, m0r0n! l o s e r stuuupid $cum.") == {"idiot", "moron", "loser", "stupid", "scum"}


def test_spaces_end_words_or_vanish(spark):
    # Made-up sentences with insults, as material for the letter model.
    text = "you are such an idiot and a moron today what a loser is he of the scum that it was in a stupid way to be or not"
    restore = toxicity.Words(deobfuscation.letter_model(docs_of(spark, [text] * 3)))
    assert restore.of("such a m o r o n today") == {"such", "a", "moron", "today"}
    assert restore.of("what a l o s e r.") == {"what", "a", "loser"}
    assert restore.of("$ c u m") == {"scum"}
    assert restore.of("id iot") == {"idiot"}
    assert restore.of("he is of the 12 30") >= {"of", "the"}


def test_common_short_words_stay_apart(spark):
    text = "it is in the end of a day and he is at the inn as it was to be or not"
    restore = toxicity.Words(deobfuscation.letter_model(docs_of(spark, [text] * 3)))
    for run in ("the it is", "he is at a inn", "of the day as it was", "to be or not"):
        assert restore.of(run) == set(run.split())
    assert restore.of("it is a d a y") == {"it", "is", "a", "day"}


def test_disguises_of_any_length_and_at_edges(spark):
    # Made-up sentences with insults, as material for the letter model.
    text = "you are such an idiot and an ass today he is at the inn"
    restore = toxicity.Words(deobfuscation.letter_model(docs_of(spark, [text] * 3)))
    for word in ("!diot", "idiot!", "(idiot)", "i" + "d" * 60 + "iot", "i" + "-" * 60 + "diot", "i" + "-." * 30 + "diot"):
        assert restore.of(word) == {"idiot"}
    assert restore.of("@ss") == restore.of("a$s") == {"ass"}


def test_toxicity_learns_marks_and_keeps_all_rows(spark):
    # Made-up insults stand in for toxic language.
    texts = [f"plain words number{i % 7} here" + (" you blorgo and fribbert" if i % 5 == 0 else "") for i in range(600)]
    docs = docs_of(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.learn(spark, docs, labels)).orderBy("doc_id").collect()
    assert len(scored) == 602
    assert all((r.toxicity >= 0.3) == (r.doc_id < 600 and r.doc_id % 5 == 0) for r in scored)


@pytest.mark.parametrize("toxic", [[], [0] * 40, [1] * 2 + [0] * 2])
def test_all_documents_stay_without_a_learnt_score(spark, scratch_dir, toxic):
    docs = docs_of(spark, [f"plain words number{i}" for i in range(40)])
    spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, scratch_dir).count() == 40


def test_two_parts_hold_rare_toxic_rows(spark):
    # Made-up insults stand in for toxic language; 7 toxic rows leave 5 for the marks and 2 for the curve.
    texts = [f"plain words number{i % 7} here" + (" you blorgo" if i < 7 else "") for i in range(300)]
    docs = docs_of(spark, texts)
    for shift in range(0, 3000, 1000):
        moved = docs.withColumn("doc_id", docs.doc_id + shift)
        labels = moved.selectExpr("doc_id", f"int(doc_id < {shift + 7}) AS toxic")
        assert toxicity.learn(spark, moved, labels).fitted


def test_nearest_vectors(spark):
    random = np.random.default_rng(3)
    vectors = [v.tolist() for v in random.normal(size=(700, 12)).astype("f4")] + [[0.0] * 12, None, [float("nan")] * 12]
    vectors += [vectors[0]] * 9
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = vector_graph.nearest_vectors(spark, frame, frame.filter("vec_id % 50 = 0")).toPandas()
    good = [i for i, v in enumerate(vectors) if v and np.isfinite(v).all() and any(v)]
    unit = np.array([vectors[i] for i in good], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = total = 0
    for q in (i for i in good if i % 50 == 0):
        scores = unit @ unit[good.index(q)]
        best = [good[k] for k in np.lexsort((good, -scores.round(9))) if good[k] != q][:5]
        hits += len(set(best) & set(found[found.query_id == q].vec_id))
        total += 5
    assert hits / total >= 0.9
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist() == [703, 704, 705, 706, 707]


def test_shards_hold_every_row_once(spark, texts, scratch_dir):
    docs = docs_of(spark, texts * 6)
    found = sharding.shuffle_into_shards(spark, docs, f"{scratch_dir}/shards", shards=4, bucket_bytes=60_000).toPandas()
    assert Counter(found.text.fillna("-")) == Counter(t if t is not None else "-" for t in texts * 6)
    sizes = found.groupby("shard").slot.agg(["size", "min", "max"])
    assert sizes["size"].max() - sizes["size"].min() <= 1 and (sizes["max"] == sizes["size"] - 1).all()


def test_archives_round_trip(spark, scratch_dir):
    long = "<p>ä</p>\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(1, "http://a/x y", long), (2, None, long), (3, "", "tiny"), (4, "http://b", "tiny"), (5, "u", None), (6, "u", long)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(spark, frame, f"{scratch_dir}/warc")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch_dir}/warc").collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 6, 2: 6, 3: None, 4: None, 5: None, 6: None}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert found[i].record_type == "revisit" or bytes(found[i].payload) == data


def test_encoding_leaves_no_texts_in_the_worker():
    """The codec stays in the worker process after a task, what it remembered of the texts doesn't."""
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["red skies over green rivers", None]})

    class OneTask:
        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            return list(run(iter([batch])))

    file = tokenizer_file("piece_bpe_32k.model")
    encoded, = piece_codec.encode_pieces(OneTask(), file)
    assert encoded["restored"].to_pylist() == [True, True]
    codec = piece_codec.codec(file)
    assert not (codec.recent or codec.older or codec.pairs)


@pytest.mark.parametrize("model_type", [piece_codec.BPE, piece_codec.UNIGRAM])
def test_pieces_equal_the_library(texts, model_type):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    if model_type == piece_codec.UNIGRAM:  # the same pieces, with scores that leave no ties
        model.trainer_spec.model_type = model_type
        for i, piece in enumerate(model.pieces):
            piece.score = -8.0 - zlib.crc32(piece.piece.encode()) / 2**32 * 4
    codec = piece_codec.PieceCodec(model.SerializeToString())
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    for text in [*(t or "" for t in texts), "a" * 700, "  two  spaces ", "\U0001F9FF 一\n\n=====  x==1"]:
        ids = codec.encode(text)
        assert ids == library.encode(text)
        assert codec.decode(ids) == text


def test_empty_tables(spark, scratch_dir):
    docs = docs_of(spark, ["x"]).limit(0)
    assert exact_dedup.exact_duplicates(spark, docs).count() == 0
    assert near_dedup.near_duplicates(spark, docs).count() == 0
    assert line_dedup.without_repeated_lines(spark, docs).count() == 0
    assert source_mixing.mixed_sources(spark, docs).count() == 0
    assert sharding.shuffle_into_shards(spark, docs, f"{scratch_dir}/none").count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_graph.nearest_vectors(spark, vectors, vectors).count() == 0
    token_files.write_token_files(spark, docs, f"{scratch_dir}/no-ids", tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(spark, f"{scratch_dir}/no-ids").count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(spark, pages, f"{scratch_dir}/no-pages")
    assert warc.read_archives(spark, f"{scratch_dir}/no-pages").count() == 0


def test_words_of_other_scripts_stay(spark):
    restore = toxicity.Words(deobfuscation.letter_model(docs_of(spark, ["a moron and an idiot"] * 3)))
    assert restore.of("привет-мир слово1 ελλάδα2 m0r0n") == {"привет-мир", "слово1", "ελλάδα2", "moron"}


def test_neighbours_in_a_tight_cluster(spark):
    random = np.random.default_rng(4)
    vectors = random.normal(size=16) + 1e-3 * random.normal(size=(60, 16))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -1)
    found = {(r.query_id, r.vec_id) for r in vector_graph.nearest_vectors(spark, frame, frame).collect()}
    true = {(i, int(j)) for i, row in enumerate(cosine) for j in np.argsort(-row)[:5]}
    assert len(found & true) >= 0.95 * len(true)


def test_tasks_of_a_vector_search_follow_the_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_NODES", 4)
    vectors = np.random.default_rng(5).normal(size=(600, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = vector_graph.nearest_vectors(spark, frame, frame.filter("vec_id % 50 = 0"))
    # Neither graphs nor queries repeated for each of the 150 shards may be joined: a broadcast of them would not fit.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "RepartitionByExpression [unit" in plan
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -1)
    true = {(i, rank + 1, int(j)) for i in range(0, 600, 50) for rank, j in enumerate(np.argsort(-cosine[i])[:5])}
    assert {(r.query_id, r["rank"], r.vec_id) for r in found.collect()} == true
