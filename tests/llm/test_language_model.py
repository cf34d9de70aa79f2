"""The mixing model: a proper distribution over words, better than word counts, and aware of their order."""

import random

import numpy as np
from pyspark.sql import functions as F

from newsloom.llm import language_model
from newsloom.llm import word_mixing as wm


def _model(rng):
    """A model of made-up texts over 40 symbols, in which even symbols follow odd ones."""
    texts = [rng.integers(0, 20, 200) * 2 + np.arange(200) % 2 for _ in range(50)]
    symbols, sizes = np.concatenate(texts), np.full(50, 200)
    code, counts = wm.WordCode.of_counts(np.bincount(symbols, minlength=40) + 1), np.zeros((wm.CONTEXTS, 1 << 14, 2), np.int64)
    wm.count_bits(code, symbols, sizes, 1, counts)
    weights, total = wm.first_weights(), np.zeros(wm.GATES)
    wm.learn_weights(code, symbols, sizes, 1, counts, weights, total)
    return wm.WordModel.of_counts(code, 1, counts, weights), texts


def test_chances_of_all_next_words_sum_to_one():
    model, texts = _model(np.random.default_rng(3))
    for length in (1, 63, 64, 65, 150):
        begun = texts[0][:length]
        before = model.log10(begun, np.array([length]))
        after = np.concatenate([np.append(begun, symbol) for symbol in range(40)])
        chances = 10 ** (model.log10(after, np.full(40, length + 1)) - before)
        assert abs(chances.sum() - 1) < 1e-3


def test_a_text_scores_alike_alone_and_among_others():
    model, texts = _model(np.random.default_rng(4))
    together = model.log10(np.concatenate(texts), np.full(50, 200))
    assert np.allclose(together[[0, 7, 49]], [model.log10(texts[i], np.array([200]))[0] for i in (0, 7, 49)], rtol=1e-4)


def test_new_texts_score_better_than_by_counts_and_worse_when_shuffled(spark):
    # Two made-up languages whose words never mix; some words are new in the texts that are held out.
    rng = random.Random(5)
    words = [["".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(150)] for letters in ("abcde", "vwxyz")]

    def text(i):
        own = words[i % 2]
        return " ".join(own[int(len(own) * rng.random() ** 2)] if rng.random() < 0.97 else own[0] + own[1][::-1] * 2 for _ in range(150))

    rows = [(i, text(i)) for i in range(300)]
    mixed = []
    for i in range(0, 60, 2):
        both = (rows[i][1] + " " + rows[i + 1][1]).split()
        mixed.append((1000 + i, " ".join(both)))
        mixed.append((1001 + i, " ".join(rng.sample(both, len(both)))))
    docs = spark.createDataFrame(rows + mixed, "doc_id long, text string")
    scores = {r.doc_id: r for r in language_model.score(docs, F.col("doc_id").between(60, 999)).collect()}
    assert sum(scores[i].score for i in range(60)) > sum(scores[i].base_score for i in range(60))
    assert all(scores[1000 + i].score > scores[1001 + i].score for i in range(0, 60, 2))


def test_every_text_shapes_the_weights(spark):
    coder = spark.sparkContext.broadcast(([b"a", b"b", b""], wm.WordCode.of_counts(np.array([1, 100, 100, 1]))))
    for n in (200, 300, 400):
        model = language_model.learn_words(spark.createDataFrame([("a b " * n,)], "text string"), coder, 2 * n + 1)
        assert not np.allclose(model.weights, wm.first_weights().T)
