"""Whitening, toxicity and spelling variants against brute force, on small rows made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from ingot.llm import spelling, toxicity, whitening
from ingot.llm.tables import keep


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=5).tolist(), "x") for i in range(40)]
    rows += [(i, rows[0][1], None) for i in range(40, 90)]  # one vector on half of all rows
    rows += [(90, None, "y"), (91, [1.0, None, 0.0, 0.0, 0.0], "y"), (92, [float("nan")] * 5, "y"), (93, [float("inf")] * 5, "y")]
    rows += [(94, [0.5, 0.25], "short")]
    return spark.createDataFrame(rows, "vec_id long, v array<double>, rows string").repartition(3)


@pytest.mark.parametrize("by_count", [False, True])
def test_whitening_equals_the_full_computation(vectors, by_count):
    whitened, fit, error = whitening.whiten_vectors(vectors, "v", components=4, by_count=by_count)
    got = {r.vec_id: r for r in whitened.collect()}
    given = {r.vec_id: r.v for r in vectors.collect() if r.vec_id < 90 or r.vec_id == 94}
    grid = {i: np.floor(64 * np.array((v + [0.0] * 5)[:5])) + 1_000_000 for i, v in given.items()}
    rows = np.array(list(grid.values()))
    fitted = rows if by_count else np.unique(rows, axis=0)
    mean = fitted.mean(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert set(got) == set(given) and fit.weight == len(fitted) and error < 1e-9
    for i, x in grid.items():
        expected = (x - mean) @ directions[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
        assert np.allclose(np.abs(got[i].whitened), np.abs(expected), atol=1e-8)
        assert got[i].deviation == int(((len(fitted) * x - fitted.sum(axis=0)) ** 2).sum())
    assert got[1].rows == "x" and got[40].rows is None  # a column named as one of the operator's own


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, [])]])
def test_whitening_without_variance_has_no_components(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>")
    whitened, _, error = whitening.whiten_vectors(vectors, "v")
    assert [r.whitened for r in whitened.collect()] == [[] for r in rows if r[1] is not None]
    assert error == 0


def test_entries_beyond_the_grid_do_not_fail(spark):
    vectors = spark.createDataFrame([(1, [1e300, 0.0]), (2, [0.0, 1.0]), (3, [1.0, -1e30])], "vec_id long, v array<double>")
    whitened, _, error = whitening.whiten_vectors(vectors, "v")
    assert whitened.count() == 3 and error < 1e-6


def _labelled_texts() -> list[tuple]:
    """Made-up word salad; texts with one of two made-up insults are labelled 1."""
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    rows = []
    for i in range(900):
        words = draw.choices(vocabulary, k=draw.randint(5, 80))
        label = int(i % 4 == 0)
        if label:
            words.insert(draw.randrange(len(words)), draw.choice(["Zorkface!", "zumpkin"]))
        rows.append((i, " ".join(words), label if i % 50 else None))
    return rows


def test_toxicity_is_found_in_texts_kept_from_learning(spark):
    rows = _labelled_texts()
    docs = spark.createDataFrame(rows, "lot long, text string, label int").selectExpr("xxhash64(lot) lot", "text", "label", "lot doc_id")
    weights = toxicity.learn_weights(docs.where("doc_id < 700"))
    assert 0 < np.count_nonzero(weights) < 500
    scored = toxicity.score_texts(docs.where("doc_id >= 700").withColumnRenamed("lot", "score"), weights).collect()
    wrong = [r.doc_id for r in scored if (r.score >= 0.5) != (r.doc_id % 4 == 0)]
    assert len(scored) == 200 and len(wrong) <= 10


def test_toxicity_of_odd_texts(spark):
    weights = np.zeros((1 << toxicity.PLACE_BITS) + 1)
    weights[-1] = -1.0
    _, places = toxicity.hash_features(toxicity.pa.array(["zumpkin"]))
    weights[places] = 5.0
    rows = [(1, None), (2, ""), (3, " 12 !"), (4, "zumpkin"), (4, "zumpkin"), (5, "a " * 200_000 + "ZUMPKIN, zumpkin")]
    scored = toxicity.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), weights).collect()
    base = 1 / (1 + np.exp(1))
    assert [r.score for r in scored] == pytest.approx([base] * 3 + [1 / (1 + np.exp(-4))] * 3)
    assert not np.any(toxicity.learn_weights(spark.createDataFrame([], "lot long, text string, label int")))
    assert toxicity.score_texts(spark.createDataFrame([], "text string"), weights).columns == ["text", "score"]


def _one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _variants(texts: list[str | None]) -> dict[str, tuple]:
    lower = lambda run: "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
    counts = Counter(lower(run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if _one_letter_apart(w, v)] for w in words}
    best = {w: min(found, key=lambda v: (-words[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(word: str) -> str:
        while word in form:
            word = form[word]
        return word

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_spelling_variants_equal_brute_force(spark):
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abéÿÀZ", k=draw.randint(4, 7))) for _ in range(500)]
    vocabulary += ["a" * n for n in range(4, 12)] + ["long" * 60, "long" * 59 + "lon", "long" * 59 + "lonx"]
    weights = [1 / (i % 40 + 1) for i in range(len(vocabulary))]
    texts = [" ".join(draw.choices(vocabulary, weights, k=300)) for _ in range(30)]
    texts += [None, "", "12 _", "abcde-abcde\nabcde", " ".join(["long" * 60] * 8 + ["long" * 59 + "lon"] * 3 + ["long" * 59 + "lonx"] * 3)]
    texts += ["winter " * 20 + "wintar " * 8 + "vintar " * 3]  # a chain of two forms
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(3)
    got = {r.word: tuple(r)[1:] for r in spelling.group_spellings(docs).collect()}
    assert got == _variants(texts)
    assert any(form and form != root for form, root, *_ in got.values())


def test_filters_of_parts_find_the_same_neighbours(spark):
    draw = random.Random(8)
    words = sorted({"".join(draw.choices("abc", k=draw.randint(1, 6))) for _ in range(300)})
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    vocabulary = keep(spelling.hash_vocabulary(table, len(spelling.LETTERS)))
    expected = {(a, b) for a in words for b in words if _one_letter_apart(a, b)}
    for size in (1 << 20, 200):
        found = [(r.word, r.near) for r in spelling.near_words(vocabulary, max_filter_bytes=size).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_no_texts_have_no_variants(spark):
    assert spelling.group_spellings(spark.createDataFrame([(None,)], "text string")).collect() == []
    assert spelling.group_spellings(spark.createDataFrame([], "text string")).collect() == []
