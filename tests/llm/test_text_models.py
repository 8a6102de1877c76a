"""Language and toxicity models: accuracy on texts they were not fitted to."""

from __future__ import annotations

import random

import pytest

from surveylens.llm import languages, toxicity

SYLLABLES = {
    "aa": "ka lo mi ne tu ra so".split(),
    "bb": "schr ung ich ver ein keit öf".split(),
    "cc": "ção nh ão el que lh os".split(),
}


def sentence(rng: random.Random, lang: str, words: int) -> str:
    """Made-up text in an invented language."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(1)
    rows = [(sentence(rng, lang, rng.choice((5, 40, 300))), lang) for lang in SYLLABLES for _ in range(80)]
    return languages.train(spark.createDataFrame([*rows, (None, "aa"), ("ka lo", None), ("", "aa")], "text STRING, lang STRING"))


def test_languages_of_unseen_texts(spark, language_model):
    rng = random.Random(2)
    rows = [(lang, sentence(rng, lang, rng.choice((5, 60))), 1) for lang in SYLLABLES for _ in range(60)]
    got = languages.identify(spark.createDataFrame(rows, "truth STRING, text STRING, language INT"), language_model).collect()
    assert sum(r.language == r.truth for r in got) >= 0.98 * len(rows)
    assert sum(r.accepted for r in got) >= 0.98 * len(rows)
    assert all(0 <= r.similarity <= 1 for r in got)


def test_texts_in_no_language(spark, language_model):
    rows = [(None,), ("",), ("12 34 -- !?",), ("жъщ фыв эюя " * 20,)]
    got = languages.identify(spark.createDataFrame(rows, "text STRING"), language_model).collect()
    assert [(r.language, r.similarity) for r in got[:3]] == [("und", 0.0)] * 3
    assert not any(r.accepted for r in got)


def test_letters_of_every_script_count():
    adlam = "\U0001E922\U0001E923 \U0001E924"
    assert languages.ngram_counts(adlam)[2] == 3


def test_copies_do_not_enter_the_sample(spark):
    texts = [f"ka lo {k}" for k in range(200)]
    known = spark.createDataFrame([(t, "aa") for t in texts + texts[:1] * 20_000], "text STRING, lang STRING")
    assert sorted(r.text for r in languages.sampled_texts(known).collect()) == sorted(texts)


def test_without_labelled_texts_no_language_is_known(spark):
    model = languages.train(spark.createDataFrame([], "text STRING, lang STRING"))
    got = languages.identify(spark.createDataFrame([("ka lo",)], "text STRING"), model).collect()
    assert [(r.language, r.accepted) for r in got] == [("und", False)]


def toxic_rows(seed: int, count: int) -> list[tuple[str, int]]:
    """Made-up texts; toxic ones hold a few of ten invented insults."""
    rng = random.Random(seed)
    insults = [f"grobnik{x}" for x in "aeiou"] + [f"{x}lumpshire" for x in "aeiou"]
    rows = []
    for k in range(count):
        words = sentence(rng, "aa", rng.choice((20, 200))).split()
        if k % 4 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((" ".join(words), int(k % 4 == 0)))
    return rows


def test_toxicity_of_unseen_texts(spark):
    labelled = spark.createDataFrame([*toxic_rows(1, 800), (None, 0), ("x", None)], "text STRING, toxic INT")
    model = toxicity.train(labelled)
    table = spark.createDataFrame([*toxic_rows(2, 400), (None, 0), ("", 0)], "text STRING, truth INT")
    got = toxicity.score_toxicity(table, model).collect()
    assert sum((r.toxicity >= 0.5) == (r.truth == 1) for r in got) >= 0.97 * len(got)
    assert all(0 <= r.toxicity <= 1 for r in got)


def test_without_labels_every_text_scores_alike(spark):
    model = toxicity.train(spark.createDataFrame([], "text STRING, toxic INT"))
    got = toxicity.score_toxicity(spark.createDataFrame([("a b",), (None,)], "text STRING"), model).collect()
    assert [r.toxicity for r in got] == [0.5, 0.5]
