"""Which texts the language field learns from, and which letters of a text it looks at."""

import random

import numpy as np
import pytest

from subpulse.llm import language
from tests.conftest import data_root


def test_every_letter_of_a_long_run_counts():
    """The texts are made up: letter runs without spaces, whose second part is in one of two scripts."""
    draw = random.Random(4)

    def text(letters):
        return "".join(draw.choices("金木水火土", k=60)) + "".join(draw.choices(letters, k=60))

    chain = language.fit([(text(letters), letters) for letters in ("กขคง", "あいうえ") for _ in range(40)])
    for letters in chain.languages:
        words = language.WORD.findall(text(letters))
        assert sum(map(len, words)) == 120
        found = language.marginals(chain.emissions(words), np.array([len(words)]), chain.transitions)
        assert chain.languages[found[-2:].mean(0).argmax()] == letters


def test_word_scores_sum_all_features():
    weights = np.random.default_rng(1).normal(size=(language.TABLE_SIZE, 3))
    words = ["a", "straightforwardness", "łódź", "日本語"]
    alone = [language.joined_features([word])[0] for word in words]
    assert np.allclose(language.summed(weights, *language.joined_features(words)), [weights[rows].sum(0) for rows in alone])
    # The word, its two affixes, a trigram around each letter, and each letter beyond a to z.
    assert [len(rows) for rows in alone] == [4, 22, 3 + 4 + 3, 3 + 3 + 3]


@pytest.fixture(scope="module")
def rare(spark):
    """Made-up labelled texts: 3,000 in one language with a third of them equal, and ten very long ones in another."""
    draw = random.Random(5)

    def text(letters, count):
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(count))

    rows = [(i, "same text again" if i % 3 == 0 else text("abcdef", 30), "common") for i in range(3000)]
    rows += [(3000 + i, text("uvwxyz", 20_000), "rare") for i in range(10)]
    return spark.createDataFrame(rows + [(4000, None, "common"), (4001, "", "rare"), (4002, "abc", None)], "doc_id long, text string, lang string")


def test_a_language_found_only_in_long_texts_is_learned(spark, rare):
    chain = language.fit_on_sample(rare, most_texts=200)
    assert chain.languages == ["common", "rare"]
    texts = spark.createDataFrame([(1, "fade bead cafe"), (2, "wxyz zyxw vuvu")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.predict(texts, chain).collect()} == {1: "common", 2: "rare"}


def test_sample_does_not_depend_on_how_rows_are_stored(spark, rare):
    first, second = (language.fit_on_sample(rows, most_texts=200) for rows in (rare, rare.repartition(7, "text").sortWithinPartitions("doc_id")))
    assert np.array_equal(first.weights, second.weights)
    assert np.array_equal(first.transitions, second.transitions)


def test_same_labels_from_other_files(spark, scratch_dir):
    docs = spark.read.parquet(f"{data_root()}/sf0.01/documents.parquet")
    docs.repartition(5).write.parquet(f"{scratch_dir}/documents.parquet")
    one, other = (sorted(language.identify(d).collect(), key=lambda r: (r.doc_id, r.lang_pred, r.score)) for d in (docs, spark.read.parquet(f"{scratch_dir}/documents.parquet")))
    assert [r[:3] for r in one] == [r[:3] for r in other]
    assert np.allclose([r.score for r in one], [r.score for r in other], atol=1e-5)
