"""Jobs over a whole corpus, against brute force."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm import components, encoders, jaccard_join, mixing, packing, quality_classifier, token_files, topk_search
from tests.llm.rows import documents


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((300, 40)).round(1)
    vectors[7] = vectors[100] = vectors[8]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(400, None), (401, [float("nan")] * 40), (402, [None] + [1.0] * 39), (None, rows[3][1]), (403, [1.0, 2.0]), (404, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = {tuple(r) for r in topk_search.top_k(table, F.col("vec_id") % 50 == 0, 5).collect()}
    scaled, want = np.floor(256 * vectors), set()
    for query in range(0, 300, 50):
        scores = scaled @ scaled[query]
        others = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        want |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(others, 1)}
    assert got == want


def test_scores_of_large_components_are_exact(spark):
    table = spark.createDataFrame([(0, [65536 + 1 / 256]), (1, [1 / 256])], "vec_id long, embedding array<double>")
    assert topk_search.top_k(table, F.col("vec_id") == 0).first()["score"] == 2**24 + 1
    assert topk_search.top_k(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_search_in_several_groups_of_queries(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "QUERY_GROUP", 1)
    vectors = np.random.default_rng(3).integers(-40, 40, (9000, 20))
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(9000), "embedding": (vectors / 256).tolist()})).repartition(3)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in topk_search.top_k(table, F.lit(True), 3).collect()}
    scores = vectors @ vectors.T
    for query in range(0, 9000, 90):
        others = sorted((-int(score), other) for other, score in enumerate(scores[query]) if other != query)[:3]
        assert [got[query, rank] for rank in (1, 2, 3)] == [(other, -score) for score, other in others]
    assert len(got) == 27000


def test_rows_that_differ_in_their_nulls_are_mixed_apart(spark):
    rows = [(1, "a b", "en", None, [1, None]), (1, "a b", None, "en", [1, None]), (1, "a b", None, "en", [None, 1])]
    docs = spark.createDataFrame(rows, "_key long, text string, lang string, source string, _copies array<int>")
    assert docs.select(mixing.row_key(docs)).distinct().count() == 3
    taken = mixing.mix(docs)
    assert taken.columns == docs.columns and {str(tuple(r)) for r in taken.collect()} <= set(map(str, rows))
    assert taken.count() == mixing.mixing_plan(docs).agg(F.sum("copies")).first()[0]


def test_mix_meets_its_targets(spark):
    rows, docs = documents(spark, 300)
    plan = mixing.mixing_plan(docs, "doc_id").collect()
    assert sum(r["rows"] for r in plan) == len(rows)
    taken, targets, largest = defaultdict(int), {}, defaultdict(int)
    for r in plan:
        assert 0 <= r["copies"] <= 3 * r["rows"]
        taken[r["source"]] += r["copies"] * r["size"]
        targets[r["source"]] = r["target"], r["source_size"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(s for _, s in targets.values()))
    for source, (target, size) in targets.items():
        assert target <= 3 * size + 1e-6
        assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6
    again = mixing.mixing_plan(docs.repartition(7), "doc_id").collect()
    assert sorted(map(str, again)) == sorted(map(str, plan))
    assert mixing.mix(docs).count() == sum(r["copies"] for r in plan)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_source_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), (None, 1000)], "source string, source_size long")
    mixing.checkpoint_root(spark)
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # b stops at 30; a and NULL share the other 1080 words 1 to 3, where a takes 270.
    assert got == pytest.approx({"a": 270.0, "b": 30.0, None: 810.0})


def test_classifier_separates_held_out_documents(spark):
    rows, _ = documents(spark, 400)
    good = [text for _, text, *_ in rows[16:416]]
    texts = [(i, text if i % 2 else text.upper().replace(" ", "!! ")) for i, text in enumerate(good)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, label int")
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.score_quality(docs, quality_classifier.fit(docs, labels)).collect()}
    held_out = range(300, 400)
    assert np.mean([(scores[i] > 0.5) == i % 2 for i in held_out]) > 0.95
    assert all(0 <= score <= 1 for score in scores.values()) and scores[900] == scores[901]
    assert quality_classifier.score_quality(docs, quality_classifier.fit(docs, labels.limit(0))).count() == len(texts)


def test_token_files_hold_every_document(spark, tmp_path):
    from tokenizers import Tokenizer

    rows, docs = documents(spark)
    model = encoders.read_model("byte_bpe_50k.json")
    manifest = token_files.write_token_files(docs, model, str(tmp_path / "out"))
    got = sorted(token_files.read_digests(manifest, str(tmp_path / "out")).collect(), key=lambda r: r["start"])
    whole, place = Tokenizer.from_str(model.decode()), 0
    want = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [0]
        want[doc_id].append((len(ids), zlib.crc32(np.array(ids, "<u4"))))
    for row in got:
        assert row["start"] == place
        want[row["doc_id"]].remove((row["n_tokens"], row["ids_crc32"]))
        place += row["n_tokens"]
    assert not any(want.values())
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in got]
    assert ids == sorted(ids)


def test_packing_fills_sequences(spark):
    rows, docs = documents(spark, 200)
    packed = packing.pack_documents(docs).collect()
    sequences, pieces = defaultdict(list), defaultdict(int)
    for r in packed:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]] += r["length"]
    for own in sequences.values():
        place = 0
        for offset, length in sorted(own):
            assert offset == place
            place += length
        assert place <= packing.CAPACITY
    assert len(sequences) <= -(-sum(pieces.values()) // packing.CAPACITY) + 1


@pytest.mark.parametrize("histogram, best", [
    ({2048: 3}, 3), ({1025: 4}, 4), ({1000: 2, 1048: 2}, 2), ({683: 6, 682: 3}, 3), ({}, 0),
    ({1036: 12, 523: 12, 511: 12, 500: 24}, 18), ({1036: 1200, 523: 1200, 511: 1200, 500: 2400}, 1800)])
def test_packing_plans(histogram, best):
    plan = packing.plan_packing(histogram)
    held = defaultdict(int)
    for times, lengths in plan:
        assert sum(length * count for length, count in lengths.items()) <= 2048
        for length, count in lengths.items():
            held[length] += times * count
    assert dict(held) == histogram and sum(times for times, _ in plan) == best


def brute_components(rows, width, percent):
    sets = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = defaultdict(list)
    for (doc_id, *_), own, g in zip(rows, sets, group):
        if own and doc_id is not None:
            names[g].append(doc_id)
    return sorted(str((row[0], len(own), min(names[g]) if names[g] and own else row[0])) for row, own, g in zip(rows, sets, group))


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(spark, monkeypatch, width, percent):
    rows, docs = documents(spark)
    got = jaccard_join.link_documents(docs, width, percent).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted(str(tuple(r)) for r in got) == brute_components(rows, width, percent)


def test_one_row_of_each_group_of_copies_stays(spark):
    base = " ".join(f"w{i}" for i in range(40))
    rows = [(1, base), (1, base), (1, base + " x"), (2, base), (None, base), (3, "other words"), (3, "other words"),
            (None, "no id here"), (None, "no id here"), (None, "alone"), (4, ""), (4, ""), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = jaccard_join.drop_near_copies(docs).collect()
    assert sorted(map(str, ((r["doc_id"], r["text"][:5] if r["text"] else r["text"]) for r in kept))) == sorted(map(str, [
        (1, base[:5]), (3, "other"), (None, "no id"), (None, "alone"), (4, ""), (4, ""), (None, None)]))


def test_only_texts_with_most_ngrams_in_common_are_compared(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [(n, passage + " " + " ".join(f"{n}w{i}" for i in range(60))) for n in range(50)]
    texts.append((50, texts[7][1] + " x"))
    table = spark.createDataFrame(texts, "key long, text string").repartition(3)
    marks = jaccard_join.rarest_in_common(table, 5, 80).collect()
    assert {r["key"] for r in marks} == {7, 50}
    links = jaccard_join.shared_marks(table, 5, 80).distinct().collect()
    assert [tuple(r) for r in links] == [(50, 7)]


def test_near_copies_in_blocks(spark):
    draw = np.random.default_rng(2)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for number in range(120):
        words = list(base)
        for place in draw.choice(60, draw.integers(0, 4), replace=False):
            words[place] = f"x{draw.integers(1000)}"
        rows.append((number, " ".join(words)))
    members = spark.createDataFrame([(n, 0, t) for n, t in rows], "node long, family long, text string")
    before = jaccard_join.BLOCK_DOCUMENTS
    jaccard_join.BLOCK_DOCUMENTS = 25
    try:
        links = jaccard_join.family_links(members, 3, 80)
        found = {r["node"]: r["component"] for r in components.linked_components(links).collect()}
    finally:
        jaccard_join.BLOCK_DOCUMENTS = before
    assert sorted(str((n, found.get(n, n))) for n, _ in rows) == sorted(
        str((int(s.strip("()").split(", ")[0]), int(s.strip("()").split(", ")[2]))) for s in brute_components(rows, 3, 80))


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 99), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.linked_components(links).collect()}
    assert got == {**{i: 0 for i in range(51)}, 99: 99, 100: 99}


def test_pipeline_stages(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf0001).columns == docs.columns
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0 and packed.where("length > 2048").count() == 0


@pytest.mark.parametrize("percent", [85, 90, 97])
def test_sets_that_are_similar_enough_share_a_fragment(percent):
    draw = np.random.default_rng(percent)
    for size in [*range(1, 60), 200, 1000]:
        one = draw.integers(0, 1 << 63, size, np.uint64)
        for _ in range(20):
            lacking, added = draw.integers(0, size * (100 - percent) // 100 + 1, 2)
            other = np.unique(np.concatenate([one[lacking:], draw.integers(0, 1 << 63, added, np.uint64)]))
            common = size - lacking
            if common and 100 * common >= percent * (size + len(other) - common):
                marks = [set(jaccard_join.fragment_marks(grams, percent).tolist()) for grams in (np.unique(one), other)]
                assert marks[0] & marks[1]
