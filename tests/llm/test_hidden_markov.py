import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from starmart.llm import hidden_markov
from starmart.llm.hidden_markov import CLASSES, HiddenMarkov, class_sequences, language_model_scores, word_class
from starmart.llm.texts import spaced_words


def _all_paths(model, text):
    """Joint probability of the text and each sequence of states."""
    for path in itertools.product(range(len(model.start)), repeat=len(text)):
        p = model.start[path[0]] * model.emit[text[0], path[0]]
        for t in range(1, len(text)):
            p *= model.move[path[t - 1], path[t]] * model.emit[text[t], path[t]]
        yield path, p


def test_likelihood_and_counts_equal_a_sum_over_all_paths():
    rng = np.random.default_rng(3)
    model = HiddenMarkov.guess(3)
    texts = [rng.integers(0, CLASSES + 1, size=n) for n in (1, 4, 2, 4, 6)]
    totals = [sum(p for _, p in _all_paths(model, text)) for text in texts]
    assert np.allclose(model.log_likelihoods(texts), np.log(totals))
    start, move, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((CLASSES + 1, 3))
    for text, total in zip(texts, totals, strict=True):
        for path, p in _all_paths(model, text):
            start[path[0]] += p / total
            for t, state in enumerate(path):
                emit[text[t], state] += p / total
                if t:
                    move[path[t - 1], state] += p / total
    assert np.allclose(model.expected_counts(texts), np.concatenate([start, move.ravel(), emit.ravel()]))


@pytest.mark.parametrize("head", [hidden_markov.HEAD, 5])
def test_scores_of_odd_rows(spark, monkeypatch, head):
    monkeypatch.setattr(hidden_markov, "HEAD", head)
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["the", "The", "É", "é", "rare", "x"], weights=[9, 9, 3, 1, 1, 1], k=rng.randrange(30))) for _ in range(30)]
    rows = [(i, t, i % 3 > 0) for i, t in enumerate(texts)]
    rows += [(90, None, True), (91, "", False), (92, "new words", False), (92, "new words", False), (93, "the " * 60_000, None)]
    got = language_model_scores(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), first_steps=1).collect()
    assert len(got) == len(rows)

    def tokens(text):
        return ["".join(c.lower() if c < "\x80" else c for c in w) for w in (text or "").split()] + [""]

    seen = Counter(w for _, text, learn in rows if learn for w in tokens(text))
    base = seen.total() + len(seen) + 1
    by_id = {i: text for i, text, _ in rows}
    for r in got:
        words = tokens(by_id[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in seen for w in words), seen.total())
        assert math.isclose(r.unigram_score, sum(math.log10((seen[w] + 1) / base) for w in words), rel_tol=1e-9)
        assert r.score < 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, learn boolean")
    row = language_model_scores(docs).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.unigram_score) == (3, 0, 0, 0.0)
    assert language_model_scores(docs.where("false")).collect() == []


def test_every_step_learns_from_all_texts(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["red", "blue", "runs", "sits", "and"], k=rng.randrange(1, 6))) for _ in range(6000)]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, learn boolean")
    got = {r.doc_id: r.score - r.unigram_score for r in language_model_scores(docs).where("doc_id < 20").collect()}

    sequences = [np.array([*(hidden_markov.word_class(w.encode()) for w in t.split()), CLASSES]) for t in texts]
    model = HiddenMarkov.guess(6)
    for _ in range(5):
        model = model.learned(model.expected_counts(sequences))
    seen = Counter(w for t in texts for w in t.split())
    smoothed = np.ones(CLASSES + 1)
    for word, n in seen.items():
        smoothed[hidden_markov.word_class(word.encode())] += n + 1
    smoothed[CLASSES] = len(texts) + 1
    base = seen.total() + len(texts) + len(seen) + 2
    chains = model.log_likelihoods(sequences[:20]) / math.log(10)
    for i, chain in enumerate(chains):
        assert math.isclose(got[i], chain + np.log10(base / smoothed[sequences[i]]).sum(), rel_tol=1e-6)


def test_classes_of_many_texts_at_once():
    texts = ["", "a", " a bc  DEF\tghij ", "", "É\u00a0é x\n", "ab" * 40_000, " ", "last"]
    want = [[*map(word_class, spaced_words(text)), CLASSES] for text in texts]
    assert [classes.tolist() for classes in class_sequences(texts)] == want
    assert [classes.tolist() for classes in class_sequences([""])] == [[CLASSES]]
    assert class_sequences([]) == []
    assert all(0 <= c < CLASSES for classes in want for c in classes[:-1])
