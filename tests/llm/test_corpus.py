"""Corpus operators against brute force, on small texts made up here."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ingot.llm import (
    language, mixing, near_duplicates, nearest, packing, quality, scoring, suffixes, tokens, word_passages,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, row_id string, rank string, n_words string"


def _texts() -> list[str | None]:
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(300)]
    make = lambda n: " ".join(draw.choices(vocabulary, k=n))
    shared, base = make(70), make(200)
    texts = [make(draw.randint(20, 300)) for _ in range(25)]
    texts += [f"{make(30)} {shared}\n{make(40)}" for _ in range(5)]
    for _ in range(6):
        words = base.split(" ")
        for _ in range(draw.randint(1, 8)):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
        texts.append(" ".join(words))
    return texts + [texts[0], texts[0], None, None, "", "  \n ", "one", "A  b\n\nb", "x" * 900, "the end " * 150, make(6000)]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with null languages and sources, and columns named as the operators' own."""
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, f"s{i % 3}" if i % 7 else None, "x", None, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_token_counts_equal_the_tokenizer(docs, texts, tokenizer_file):
    whole = Tokenizer.from_file(tokenizer_file).encode_batch([t or "" for t in texts], add_special_tokens=False)
    got = _by_id(tokens.count_tokens(docs, tokenizer_file))
    assert [got[i].n_tokens for i in range(len(texts))] == [len(e.ids) for e in whole]


def test_encoder_equals_the_tokenizer_around_marks_and_white_space(tokenizer_file):
    draw = random.Random(8)
    # Made-up texts of parts that split in different ways.
    parts = [*"   \n\n\t\r,.'$-_×я҂中。ª½\x00\x1c\x85\xa0\u1680\u2009\u3000\u200b\u0301", "\n\n", "Word", "été", "12", "'s", "<|endoftext|>", "<|"]
    made = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(5000)]
    whole = Tokenizer.from_file(tokenizer_file).encode_batch(made, add_special_tokens=False)
    got = tokens.PieceEncoder(tokenizer_file).encode(made)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [e.ids for e in whole]


def test_plain_words_are_not_split_by_the_tokenizer(tokenizer_file, monkeypatch):
    draw = random.Random(9)
    made = [" ".join("".join(draw.choices("abcdé", k=9)) + draw.choice(["", ",", ".\nAnd", "!"]) for _ in range(500))]
    encoder, split = tokens.PieceEncoder(tokenizer_file), []
    whole = encoder._tokenizer

    class Counting:
        def encode_batch_fast(self, pieces, **options):
            split.extend(pieces)
            return whole.encode_batch_fast(pieces, **options)

    monkeypatch.setattr(encoder, "_tokenizer", Counting())
    assert np.frombuffer(encoder.encode(made)[0], "<u4").tolist() == whole.encode(made[0]).ids
    assert sum(map(len, split)) < 10


def test_encoder_remembers_frequent_words_among_many_rare_ones(tokenizer_file, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_PIECES", 400)
    draw = random.Random(10)
    # Made-up words: a hundred in every text, among three hundred that never return.
    word = lambda: "".join(draw.choices("abcdé", k=12))
    frequent = [word() for _ in range(100)]
    encoder, encoded = tokens.PieceEncoder(tokenizer_file), []
    whole, words = Tokenizer.from_file(tokenizer_file), encoder._words

    class Counting:
        def encode_batch_fast(self, texts, **options):
            encoded.extend(word for text in texts for word in text.split(" "))
            return words.encode_batch_fast(texts, **options)

    monkeypatch.setattr(encoder, "_words", Counting())
    for _ in range(12):
        text = " ".join(["", *draw.sample(frequent, 100), *(word() for _ in range(300))])
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == whole.encode(text).ids
    assert len(encoded) == 100 + 12 * 300


def test_packed_pieces_give_back_every_document(docs, texts, tokenizer_file):
    whole = Tokenizer.from_file(tokenizer_file).encode_batch([t or "" for t in texts], add_special_tokens=False)
    rows = packing.pack_documents(docs.select("doc_id", "text"), tokenizer_file).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, encoding in enumerate(whole):
        assert [x for _, ids in sorted(own[i]) for x in ids] == [*encoding.ids, packing.END_ID]
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS
    total = sum(r.length for r in rows)
    assert len(sequences) <= total // packing.SEQUENCE_TOKENS + 2


def test_words_held_by_an_earlier_document_go(docs, texts):
    first, got = {}, _by_id(word_passages.remove_repeated_words(docs.select("doc_id", "text")))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 49):
            if first.setdefault(tuple(words[at : at + 50]), i) < i:
                gone.update(range(at, at + 50))
        left = " ".join(w for at, w in enumerate(words) if at not in gone)
        assert (got[i].n_units, got[i].n_removed, got[i].kept.decode()) == (len(words), len(gone), left)


@pytest.mark.parametrize("most", [64, 1])
def test_repeated_byte_strings_go_everywhere(docs, texts, monkeypatch, most):
    monkeypatch.setattr(suffixes, "MAX_VARIANTS", most)
    raw = [(t or "").encode() for t in texts]
    count = Counter(t[at : at + 200] for t in raw for at in range(len(t) - 199))
    got = _by_id(suffixes.remove_repeated_bytes(docs.select("doc_id", "text")))
    for i, text in enumerate(raw):
        gone = {x for at in range(len(text) - 199) if count[text[at : at + 200]] > 1 for x in range(at, at + 200)}
        assert got[i].kept == bytes(b for at, b in enumerate(text) if at not in gone)
        assert got[i].n_spans == sum(at - 1 not in gone for at in gone)


def test_a_passage_in_many_surroundings_lists_few_windows(spark, monkeypatch):
    draw = random.Random(3)
    make = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    passage = make(350)
    # Made-up texts: one passage, each time between other words, and copies of it with one letter changed.
    texts = [make(300) + passage + make(300) for _ in range(150)]
    texts += [passage[:at] + "#" + passage[at + 1 :] for at in range(100, 250)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stored = []
    keep = suffixes.keep
    monkeypatch.setattr(suffixes, "keep", lambda df: stored.append(keep(df)) or stored[-1])
    got = _by_id(suffixes.remove_repeated_bytes(docs))
    count = Counter(t[at : at + 200] for t in texts for at in range(len(t) - 199))
    for i, text in enumerate(texts):
        gone = {x for at in range(len(text) - 199) if count[text[at : at + 200]] > 1 for x in range(at, at + 200)}
        assert got[i].kept.decode() == "".join(c for at, c in enumerate(text) if at not in gone)
    cut = next(df for df in stored if "stretch" in df.columns).where(F.col("variants") > suffixes.MAX_VARIANTS)
    windows = cut.agg(F.sum(F.length("stretch") - 199)).first()[0]
    listed = next(df for df in stored if "window" in df.columns).count()
    assert windows > 10_000 and listed < 0.5 * windows


def test_suffixes_are_sorted():
    draw = random.Random(1)
    for _ in range(100):
        text = bytes(draw.choices(b"aab ", k=draw.randint(0, 60)))
        assert suffixes.sort_suffixes(text, 100).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("words", [2, 5])
def test_groups_are_the_components_of_all_links(docs, texts, words):
    sets = [near_duplicates.shingle_set(t or "", words) for t in texts]
    group = list(range(len(texts)))
    for b, other in enumerate(sets):
        for a in range(b):
            both = len(sets[a] & other)
            if both and 100 * both >= 80 * (len(sets[a]) + len(other) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = _by_id(near_duplicates.group_documents(docs.select("doc_id", "text"), unique="doc_id", words=words))
    assert [(got[i].n_shingles, got[i].component) for i in range(len(texts))] == list(zip(map(len, sets), group, strict=True))


def test_highest_products_with_ties(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.integers(-3, 4, 4).astype(float).tolist()) for i in range(300)]
    odd = [(1000, None), (1001, [1.0, None, 1.0, 1.0]), (1002, [float("nan")] * 4), (1003, [float("inf")] * 4)]
    vectors = nearest.usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).cache()
    got = {tuple(r) for r in nearest.search_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()}
    scaled = {i: np.array(v) * 256 for i, v in rows}
    want = set()
    for q in range(0, 300, 50):
        best = sorted((-int(scaled[q] @ v), i) for i, v in scaled.items() if i != q)[:5]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert got == want


def test_language_of_held_out_texts(spark):
    draw = random.Random(3)
    parts = {"x": ["th", "er", "ing", "and"], "y": ["sch", "ei", "und", "ü"]}
    rows = []
    for i in range(200):
        lang = "xy"[i % 2]
        rows.append((" ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(40)), lang, i / 200))
    labelled = spark.createDataFrame(rows[:150], "text string, lang string, draw double")
    rarity = language.measure_rarity(labelled)
    langs, centroids = language.fit_centroids(labelled, rarity)
    tests = spark.createDataFrame([*rows[150:], (None, None, 0.0), ("12 !", None, 0.0)], "text string, lang string, score double")
    for r in language.predict_language(tests, rarity, langs, centroids).collect():
        assert r.lang_pred == (r.lang or language.UNKNOWN)
        assert 0 <= r.score <= 1


def test_scores_sum_token_frequencies_and_prefer_known_text(docs, texts):
    training = docs.where("doc_id % 4 > 0")
    got = _by_id(scoring.score_documents(docs.select("doc_id", "text"), training))
    words = [[*WORD.findall((t or "").translate(near_duplicates._LOWER)), None] for t in texts]
    count = Counter(w for i, own in enumerate(words) if i % 4 for w in own)
    total = sum(count.values())
    for i, own in enumerate(words):
        base = sum(np.log10((count[w] + 1) / (total + len(count) + 1)) for w in own)
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(w in count for w in own))
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    repeated = texts.index("the end " * 150)
    assert got[repeated].score > got[repeated].base_score


def test_scores_do_not_depend_on_what_is_sent_to_tasks(docs, monkeypatch):
    monkeypatch.setattr(scoring, "MIN_DIVERGENCE", 4.0)
    table = docs.select("doc_id", "text").where("doc_id < 30")
    whole = _by_id(scoring.score_documents(table, table))
    monkeypatch.setattr(scoring, "COMMON_ENTRIES", 10)
    for i, r in _by_id(scoring.score_documents(table, table)).items():
        assert (r.n_tokens, r.n_known) == (whole[i].n_tokens, whole[i].n_known)
        assert (r.base_score, r.score) == pytest.approx((whole[i].base_score, whole[i].score))


def _tree_scores(texts: list[str], training: list[str], frequent: int, least: float) -> list[float]:
    """Scores by a suffix tree kept in dictionaries; only words above ``frequent`` occurrences are symbols."""
    words = lambda text: [None, *WORD.findall(text), None]
    count = Counter(w for text in training for w in words(text)[1:])
    space = sum(count.values()) + len(count) + 1
    symbol = lambda w: w if w is None or count[w] > frequent else "rare word"
    plain = Counter({"rare word": 1})
    for w, n in count.items():
        plain[symbol(w)] += n + 1
    seen, after = Counter(), Counter()
    for text in training:
        own = [symbol(w) for w in words(text)]
        for i in range(1, len(own)):
            for begin in range(max(0, i - 2), i):
                seen[tuple(own[begin : i + 1])] += 1
                after[tuple(own[begin:i])] += 1
    tree, held = {}, Counter()

    def chance(context, w):
        if not context:
            return plain[w] / space
        return tree.get((*context, w), 0) + (1 - held[context]) * chance(context[1:], w)

    for length in (2, 3):
        new = {}
        for key, n in seen.items():
            total = after[key[:-1]]
            if len(key) == length and n * np.log(space) >= least and (length == 2 or key[:-1] in tree):
                if n * np.log(n / total / chance(key[1:-1], key[-1])) >= least:
                    new[key] = (n - 0.5) / total
        tree |= new
        for key, share in new.items():
            held[key[:-1]] += share
    assert {len(key) for key in tree} == {2, 3}
    scores = []
    for text in texts:
        own, score = words(text), 0.0
        for i in range(1, len(own)):
            w = symbol(own[i])
            context = tuple(symbol(v) for v in own[max(0, i - 2) : i])
            score += np.log10(chance(context, w) / chance((), w) * (count[own[i]] + 1) / space)
        scores.append(score)
    return scores


@pytest.mark.parametrize("common", [1 << 20, 5])
def test_scores_equal_a_suffix_tree_in_dictionaries(spark, monkeypatch, common):
    draw = random.Random(8)
    vocabulary = [f"w{i}" for i in range(25)]
    phrases = [draw.choices(vocabulary, k=4) for _ in range(12)]
    made = [" ".join(w for _ in range(draw.randint(0, 12)) for w in draw.choice(phrases)) for _ in range(120)]
    made += ["new words only", "w1 once w2 w3", ""]
    least = 6.0
    monkeypatch.setattr(scoring, "MIN_DIVERGENCE", least)
    monkeypatch.setattr(scoring, "COMMON_ENTRIES", common)
    monkeypatch.setattr(scoring, "FREQUENT_WORDS", 18)
    training = made[:90]
    table = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    learned = table.where("doc_id < 90")
    frequent = scoring.split_frequent(scoring.count_words(learned).where("word != -1"), 18)[0].agg({"n": "min"}).first()[0]
    got = _by_id(scoring.score_documents(table, learned))
    want = _tree_scores(made, training, frequent - 1, least)
    assert [got[i].score for i in range(len(made))] == pytest.approx(want)


def test_mix_comes_near_its_targets(spark):
    draw = random.Random(4)
    rows = [(i, draw.choice(["a", "b", "c", None]), draw.choice([0, 5, 20, 90])) for i in range(900)]
    got = mixing.plan_mix(spark.createDataFrame(rows, "row_id long, source string, size long").cache()).collect()
    assert len(got) == 900 and all(0 <= r.copies <= 2 for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size for *_, size in rows))
    assert all(abs(taken[s] - target[s]) <= 90 for s in target)


def test_furniture_lines_go_and_documents_stay(spark):
    draw = random.Random(6)
    line = lambda n: "".join(draw.choices("abcdefgh ", k=n))
    menu = "home about contact " + line(200)
    rows = [(i, "h", f"{menu} {i}\n{line(150)} a b c d e f g h i j\n{line(90)} k l m n o p q r s") for i in range(40)]
    rows += [(100 + i, "h", f"{menu} {i}") for i in range(3)] + [(200, None, None), (201, "h", "few words")]
    rows += [(300 + i, "h", rows[0][2].replace(menu, line(200))) for i in range(2)]
    got = _by_id(quality.clean_documents(spark.createDataFrame(rows, "doc_id long, source string, text string")))
    assert set(got) == {*range(40), 300, 301}
    assert not any("contact" in r.text for r in got.values())


def _host(spark, texts):
    """The texts as documents of one host."""
    return spark.createDataFrame([(i, "h", t) for i, t in enumerate(texts)], "doc_id long, source string, text string")


def test_menus_of_several_lines_go(spark):
    draw = random.Random(7)
    line = lambda words: " ".join("".join(draw.choices("abcdefghijk", k=5)) for _ in range(words))
    menu = [line(10) for _ in range(10)]
    own = [line(40) for _ in range(100)]
    got = _by_id(quality.clean_documents(_host(spark, ["\n".join([*menu, text]) for text in own])))
    assert {i: r.text for i, r in got.items()} == dict(enumerate(own))


@pytest.mark.parametrize("words", [10, 7, 6])
def test_near_copies_stay_whole(spark, words):
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefghijk", k=5))
    base, copies = [[word() for _ in range(words)] for _ in range(10)], []
    for _ in range(400):
        lines = [list(line) for line in base]
        for _ in range(draw.randint(1, 3)):
            draw.choice(lines)[draw.randrange(words)] = word()
        copies.append("\n".join(map(" ".join, lines)))
    got = _by_id(quality.clean_documents(_host(spark, copies)))
    assert {i: r.text for i, r in got.items()} == dict(enumerate(copies))


def test_common_sentences_of_large_hosts_stay(spark):
    draw = random.Random(9)
    line = lambda words: " ".join("".join(draw.choices("abcdefghijk", k=3)) for _ in range(words))
    common = line(12)
    texts = [f"{common}\n{line(14)}" if i < 30 else line(30) for i in range(1000)]
    got = _by_id(quality.clean_documents(_host(spark, texts)))
    assert {i: r.text for i, r in got.items()} == dict(enumerate(texts))
    # On a small host the sentence is furniture, but more than half of each text is left.
    got = _by_id(quality.clean_documents(_host(spark, texts[:100])))
    assert {i: r.text for i, r in got.items()} == {i: t.split("\n")[-1] for i, t in enumerate(texts[:100])}


def test_the_mix_does_not_depend_on_the_files(spark, docs, scratch):
    table = docs.select("doc_id", "text", "source")
    taken = []
    for parts in (1, 3):
        table.repartition(parts, "text").write.parquet(f"{scratch}/{parts}/documents.parquet")
        mixed = mixing.mix_documents(spark.read.parquet(f"{scratch}/{parts}/documents.parquet"))
        rows = mixing.document_mix(spark, f"{scratch}/{parts}").select("doc_id", "taken").collect()
        taken.append((sorted(map(tuple, rows)), sorted(r.doc_id for r in mixed.collect())))
    assert taken[0] == taken[1]


def test_search_without_queries_or_vectors_is_empty(spark):
    for ids in ([], [1, 3]):
        vectors = spark.createDataFrame([(i, [1.0, 2.0]) for i in ids], "vec_id long, vector array<double>")
        found = nearest.search_vectors(vectors, vectors.where("vec_id % 2 = 0"))
        assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.collect() == []


def test_operators_take_empty_tables_and_clashing_columns(docs, tokenizer_file):
    for table in (docs, docs.limit(0)):
        rows = table.count()
        assert word_passages.remove_repeated_words(table).count() == rows
        assert suffixes.cut_repeated_passages(table).count() == rows
        assert tokens.count_tokens(table, tokenizer_file).count() == rows
        assert near_duplicates.group_documents(table).count() == rows
        assert mixing.mix_documents(table).columns == table.columns
        assert quality.clean_documents(table).count() <= rows


def test_pipeline_hands_on_document_columns(spark, docs, texts, scratch):
    table = docs.select("doc_id", "text", "lang", "source")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, table, scratch)
        assert result.schema.names == table.columns
    table.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.select("doc_id").distinct().count() > 10
