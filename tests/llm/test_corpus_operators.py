"""Operators over whole corpora, each against a brute-force version or planted cases.

All texts, names and insults here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from supportlens.llm import decontaminate, embedding_duplicates, near_duplicates, repeated_passages, toxicity, word_model


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice(["ba", "ke", "lo", "mi", "nu", "ra", "sé"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]


def smallest_reachable(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_embeddings_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    rows = [(k, (centres[k % 40] + rng.standard_normal(16) * (0.01 + 0.1 * (k % 7))).tolist(), k % 3) for k in range(300)]
    rows += [(300 + k, centres[0].tolist(), 0) for k in range(60)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] + [1.0] * 15, 0), (904, centres[0].tolist(), None)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_duplicates.embedding_duplicates(frame).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    linked = [(a, b) for a, _, x in rows for b, _, y in rows if a < b and x == y and unit[a] @ unit[b] >= 0.93]
    want = smallest_reachable(unit, linked)
    assert sum(got[i].component_id == want[i] for i in want) >= 0.97 * len(want)
    assert sum(r.n_links for r in got.values()) >= 0.95 * 2 * len(linked)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i, _, _ in odd)


def test_tight_groups_that_fill_all_neighbour_lists_stay_linked(spark):
    """Each vector's nearest neighbours are all in its own tight group; links also lead to the next group."""
    turns = [(15 * g + k, g * 0.3 + k * 1e-4) for g in range(5) for k in range(15)]
    frame = spark.createDataFrame([(i, [float(np.cos(t)), float(np.sin(t))], 0) for i, t in turns], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embedding_duplicates.embedding_duplicates(frame).collect()}
    assert {r.component_id for r in got.values()} == {0}
    assert all(got[i].n_links == sum(i != j and np.cos(t - u) >= 0.93 for j, u in turns) for i, t in turns)


def test_lone_pairs_among_many_vectors_of_one_label(spark):
    """All vectors lean to one side, and each has a single close one."""
    rng = np.random.default_rng(4)
    lean, own = np.full(32, 0.8), rng.standard_normal((6000, 32))
    first = lean + own
    first /= np.linalg.norm(first, axis=1)[:, None]
    apart = rng.standard_normal(first.shape)
    apart -= (apart * first).sum(axis=1)[:, None] * first
    second = 0.94 * first + np.sqrt(1 - 0.94**2) * apart / np.linalg.norm(apart, axis=1)[:, None]
    vectors = np.stack([first, second], axis=1).reshape(-1, 32)
    frame = spark.createDataFrame([(k, v.tolist(), 0) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    result = embedding_duplicates.embedding_duplicates(frame).cache()
    group = {r.vec_id: r.component_id for r in result.collect()}
    assert sum(group[k] == group[k + 1] for k in range(0, len(vectors), 2)) >= 0.995 * len(first)
    assert embedding_duplicates.audit_recall(frame, result, every=200) >= 0.98


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(5)
    texts = {}
    for family in range(6):
        base = prose(rng, 80)
        for copy in range(30 if family == 0 else 4):
            words = list(base)
            for at in rng.sample(range(80), copy % 5):
                words[at] = f"new{family}x{copy}x{at}"
            texts[len(texts)] = " ".join(words)
    for text in (None, "", " \t", "Short one", "short ONE", texts[3], texts[3]):
        texts[len(texts)] = text
    frame = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, component_id int")
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, linked)
    for row in near_duplicates.near_duplicates(frame).collect():
        expected = (len(sets[row.doc_id]), want[row.doc_id], want[row.doc_id] == row.doc_id)
        assert (row.n_shingles, row.component_id, row.kept) == expected, row


def test_near_duplicate_pairs_among_pages_that_share_most_of_their_text(spark):
    """Partners are 76 % alike, all others 74 %."""
    rng = random.Random(6)
    common = prose(rng, 1000)
    texts = [" ".join([*common, *(f"pair{k // 2}x{i}" for i in range(12)), *(f"own{k}x{i}" for i in range(159))]) for k in range(200)]
    # A second site whose pages share another text with the first.
    mixed = [*common[:700], *prose(rng, 300)]
    texts += [" ".join([*mixed, *(f"two{k // 2}x{i}" for i in range(12)), *(f"mine{k}x{i}" for i in range(159))]) for k in range(80)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame).collect()}
    assert got == {k: k - k % 2 for k in range(280)}


def test_near_duplicates_that_differ_in_common_sections_only(spark, monkeypatch):
    """Pages share a text and pick eight of twenty sections; six common ones make a link."""
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 4)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 5000)
    rng = random.Random(11)
    common, sections = prose(rng, 480), [prose(rng, 40) for _ in range(20)]
    picks = [sorted(rng.sample(range(20), 8)) for _ in range(100)]
    words = [common + [w for k in pick for w in sections[k]] for pick in picks]
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, w in enumerate(words)}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(words)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(frame).collect()}
    assert got == smallest_reachable(sets, linked)
    assert 5 < len(set(got.values())) < 95


def test_near_duplicates_go_through_a_large_group_once(spark, monkeypatch):
    """Copies that differ here and there share many bands, in ever other company."""
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 4)
    rng, members, stored = random.Random(12), [], near_duplicates.stored

    def counted(frame, name):
        frame = stored(frame, name)
        if name == "differences":
            members.append(frame.count())
        return frame

    monkeypatch.setattr(near_duplicates, "stored", counted)
    base, other, texts = prose(rng, 150), prose(rng, 150), []
    for _ in range(300):
        changed = set(rng.sample(range(150), rng.randint(2, 9)))
        texts.append(" ".join(other[k] if k in changed else word for k, word in enumerate(base)))
    near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert 100 < max(members) < 1.5 * len(texts)


@pytest.fixture(scope="module")
def planted(spark):
    """Forty texts; 1 and 2 share a passage, 3 holds a test item with every ninth word replaced."""
    rng = random.Random(9)
    item, passage = prose(rng, 40), prose(rng, 70)
    texts = [prose(rng, 150) for _ in range(40)]
    for k in (1, 2):
        texts[k][20 + k : 20 + k] = passage
    texts[3][30:30] = [f"odd{k}" if k % 9 == 4 else w for k, w in enumerate(item)]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)] + [(50, None), (51, "")]
    tests = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    return spark.createDataFrame(rows, "doc_id long, text string"), tests


def test_contamination(planted):
    docs, tests = planted
    found = decontaminate.find_contamination(docs, tests).collect()
    assert [(r.doc_id, r.item_id, r.first_word) for r in found] == [(3, 7, 30)]


def test_contamination_in_other_case(spark):
    rng = random.Random(10)
    item = " ".join([*prose(rng, 20), "größe", "λόγος", *prose(rng, 20)])
    docs = [(k, " ".join([*prose(rng, 60), text, *prose(rng, 60)])) for k, text in enumerate([item, item.upper(), item.title(), "other"])]
    tests = spark.createDataFrame([(7, item), (8, item.upper())], "item_id long, text string")
    found = decontaminate.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), tests).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.equal_words) for r in found} == {(d, i, 60, 42) for d in range(3) for i in (7, 8)}


def test_contamination_with_inserted_and_missing_words(spark):
    """Items whose halves are longer than a mask are found with a word more or less in between."""
    rng = random.Random(12)
    items = [prose(rng, n) for n in (5, 8, 9, 14, 17, 20, 26, 40)]
    docs, want = [], set()
    for k, item in enumerate(items):
        half = len(item) // 2
        changed = [item] if len(item) < 20 else [item, [*item[:half], "inserted", *item[half:]], [*item[:half], *item[half + 1 :]]]
        for words in changed:
            want.add((len(docs), k, 30))
            docs.append((len(docs), " ".join([*prose(rng, 30), *words, *prose(rng, 30)]) + "."))
    docs.append((len(docs), " ".join(items[1][:7] + prose(rng, 40) + items[7][:8])))
    tests = spark.createDataFrame([(k, " ".join(t) + "?") for k, t in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), tests).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == want


def test_repeated_passages(planted):
    found = {r.doc_id: r for r in repeated_passages.repeated_passages(planted[0]).collect()}
    assert set(found) == {1, 2}
    assert not found[1].removable and found[2].removable[0].first_id == 1


def test_passages_count_from_fifty_words_wherever_they_stand(spark):
    rng, rows, want = random.Random(11), [], {}
    for k in range(300):
        n = 49 + k % 4
        passage = " ".join(["same"] * n if k == 1 else prose(rng, n))
        for copy in (2 * k, 2 * k + 1):
            before = " ".join([*prose(rng, rng.randint(0, 60)), f"before{copy} "])
            rows.append((copy, f"{before}{passage} after{copy} {' '.join(prose(rng, 30))}"))
            if n >= 50:
                want[copy] = [(len(before), len(before) + len(passage), 2 * k)]
    found = repeated_passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: [tuple(p) for p in r.passages] for r in found} == want


def test_passages_move_only_texts_that_may_share_one(spark):
    """Every tenth of 2000 rows is asked for; hardly any other may come along."""
    rows = spark.range(2000).select(F.struct(F.xxhash64("id").alias("x"), F.col("id").alias("y")).alias("row"), "id")
    likely = {r.id for r in repeated_passages._likely(rows, rows.where("id % 10 = 0").select("row")).collect()}
    assert likely >= set(range(0, 2000, 10)) and len(likely) <= 202


def test_word_model_prefers_order(spark):
    ordered = " ".join(["one two three four five six"] * 400)
    words = ordered.split()
    random.Random(1).shuffle(words)
    docs = spark.createDataFrame([(0, ordered), (98, " ".join(words)), (99, None)], "doc_id long, text string")
    many = spark.range(1500).coalesce(1).crossJoin(docs.where("doc_id = 0"))
    model = word_model.train(many)
    scores = {r.doc_id: r.mean_log_likelihood for r in word_model.score_texts(docs, model).collect()}
    assert scores[0] > scores[98] + 1 and scores[99] is None


def test_word_model_tells_words_of_one_frequency_apart(spark):
    """Made-up texts of word pairs: 2000 words, all as frequent, each always followed by its partner."""
    rng = random.Random(3)

    def text(partner: int) -> str:
        return " ".join(f"a{k} b{(k + partner) % 1000}" for k in rng.sample(range(1000), 200))

    corpus = spark.createDataFrame([(k, text(0)) for k in range(3000)], "doc_id long, text string").coalesce(2)
    tried = spark.createDataFrame([(0, text(0)), (1, text(1)), (2, text(500))], "doc_id long, text string")
    scores = {r.doc_id: r.mean_log_likelihood for r in word_model.score_texts(tried, word_model.train(corpus)).collect()}
    assert scores[0] > max(scores[1], scores[2]) + 1


def test_word_model_steps_follow_the_slope():
    """A first step moves a weight of slope s by RATE * s / sqrt(1 + s * s); words and nodes repeat in the window."""
    rng, n_classes = np.random.default_rng(5), 1 << word_model.CLASS_BITS
    counts = np.ones(n_classes, np.int64)
    known = word_model.vocabulary(np.arange(300, dtype=np.uint64), np.arange(300) + 1, counts, counts)
    window = rng.integers(0, 300, 60)
    window[[0, 1, 30, 31, -2, -1]] = len(known.log_share)
    training, before = word_model.Training(known), word_model.Network(known)
    training.learn(window)
    moved = training.network.weights - before.weights
    for row in {*window[10:14].tolist(), len(before.words), len(moved) - 1, *np.flatnonzero(np.abs(moved[:, 3]) > 0.05)[-4:].tolist()}:
        value, around = before.weights[row, 3], []
        for change in (0.01, -0.01):
            before.weights[row, 3] = value + change
            around.append(before.log_probability(window).sum())
        before.weights[row, 3] = value
        slope = (around[0] - around[1]) / 0.02
        assert abs(moved[row, 3] - word_model.RATE * slope / np.sqrt(1 + slope * slope)) < 2e-3


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(prose(rng, 40) + (rng.sample(["zork", "blarg", "fnord"], 2) if k % 4 == 0 else [])), int(k % 4 == 0)) for k in range(400)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs, toxicity.learn(docs, labels)).collect()}
    assert all((scored[k] >= 0.3) == bool(y) for k, _, y in rows if k >= 300)
    assert 0 <= scored[999] < 0.3
