"""The context-mixing model: its predictions are probabilities, and it uses context."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.llm import lm_score
from chainlens.llm.bit_mixing import Mixer
from chainlens.llm.word_code import (LETTER_ORDERS, LETTER_PLACES, LONGEST, PIECE, WORD_ORDERS, WORD_PLACES, Leaves,
                                     WordCode, letter_bits, text_bits)

SCHEMA = "doc_id bigint, text string"


def log10(model: Mixer, code: WordCode, texts: list[list[int]]) -> np.ndarray:
    total = np.zeros(len(texts))
    for bits, text in text_bits(code, np.array(list(itertools.chain(*texts))), np.array([len(t) for t in texts])):
        total += np.bincount(text, model.log10(bits), minlength=len(texts))
    return total


@pytest.fixture(scope="module")
def code() -> WordCode:
    return WordCode.of([1, 50, 30, 10, 9, 3])


@pytest.fixture(scope="module")
def trained(code) -> Mixer:
    model, random = Mixer(WORD_ORDERS, 1, WORD_PLACES, 12), np.random.default_rng(1)
    for _ in range(30):
        leaves = np.repeat(random.integers(1, 6, 300), 2)  # every word is said twice
        for bits, _ in text_bits(code, leaves, np.array([200, 400])):
            model.learn(bits)
    model.finish()
    return model


def test_frequent_words_have_short_codes_that_fill_the_tree(code):
    sizes = np.diff(code.first)
    assert (0.5 ** sizes).sum() == 1 and sizes[1] == sizes.min()
    assert len(WordCode.of([1]).bits) == 0


def test_probabilities_of_all_continuations_add_up_to_one(code, trained):
    begun = [1, 1, 4, 2, 2, 5]
    following = log10(trained, code, [[*begun, *more] for more in itertools.product(range(6), repeat=3)])
    assert (10 ** (following - log10(trained, code, [begun]))).sum() == pytest.approx(1, abs=1e-4)


def test_earlier_words_count(code, trained):
    said_twice, shuffled = log10(trained, code, [[1, 1, 3, 3, 5, 5, 2, 2], [1, 3, 5, 1, 2, 3, 2, 5]])
    assert said_twice > shuffled + 1


def test_a_text_scores_alike_alone_and_among_others(code, trained):
    long = np.random.default_rng(2).integers(0, 6, 3 * PIECE + 5).tolist()
    texts = [[1, 2, 3], long, [4], [5, 5, 5, 5]]
    assert log10(trained, code, texts) == pytest.approx([log10(trained, code, [t])[0] for t in texts], rel=1e-6)


def test_spellings_of_all_short_words_add_up_to_one_at_most():
    model = Mixer(len(LETTER_ORDERS), 0, LETTER_PLACES, 12)
    for _ in range(20):
        for bits, _ in letter_bits([b"an", b"ant", b"a", b"tan"] * 20):
            model.learn(bits)
    model.finish()
    words = [b"", *(bytes([a]) for a in range(256) if a != 32),
             *(bytes([a, b]) for a in range(256) for b in range(256) if 32 not in (a, b))]
    begun, rest = lm_score.spelling(model, words)
    assert 0.3 < (10 ** (begun + rest)).sum() <= 1 + 1e-4
    long = [b"an" * LONGEST, b"an"]
    together = np.array(lm_score.spelling(model, long))
    assert together[:, 1] == pytest.approx(np.array(lm_score.spelling(model, long[1:]))[:, 0])
    assert together.sum(axis=0)[0] < together.sum(axis=0)[1]


def test_words_without_a_code_have_the_leaf_of_their_start():
    leaves = Leaves([b"the", b""], [b"th", b"a "])
    assert leaves.of([[b"the", b"then", b"a", b"an", b""]]).tolist() == [1, 3, 4, 0, 2]


def test_held_out_texts_score_above_word_frequencies(spark):
    random = np.random.default_rng(5)  # two made-up languages, each with words of its own
    words = [[a + b for a in first for b in "aeiou"] for first in ("bdg", "ptk")]
    rows = [(i, " ".join(random.choice(words[i % 2], 60))) for i in range(300)]
    rows += [(7, "Ba de"), (None, "pa"), (None, "pa ta")]
    found = lm_score.text_scores(spark.createDataFrame(rows, SCHEMA), F.coalesce(F.col("doc_id") < 270, F.lit(False))).collect()
    assert len(found) == len(rows)  # repeated ids and missing ones keep a row each
    assert sorted(r.n_tokens for r in found if r.doc_id is None) == [2, 3]
    held_out = [r for r in found if (r.doc_id or 0) >= 270]
    assert sum(r.score for r in held_out) > 0.85 * sum(r.base_score for r in held_out)
    assert all(r.score > r.base_score for r in held_out)
