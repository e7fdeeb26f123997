from collections import Counter

import numpy as np

from pressline.llm import language_id

# Word lists made up for the test.
WORDS = {
    "en": "the and with there this that from which would their about other ship thing only through".split(),
    "de": "der und nicht über für schön straße mit werden einer zwischen möglich zeit wieder groß".split(),
    "fr": "le être avec où très déjà français pour cette leurs toujours beaucoup ça même sœur".split(),
}


def rows(seed, count):
    rng = np.random.default_rng(seed)
    return [(k * 10 + j, " ".join(rng.choice(words, 25)), lang) for k in range(count) for j, (lang, words) in enumerate(WORDS.items())]


def test_probabilities_sum_to_one():
    classes = language_id.character_classes()
    runs, _ = language_id.character_runs([r[1] for r in rows(1, 5)], classes)
    model = language_id.CharacterModel(*np.unique(runs, return_counts=True))
    for context in (0, int(runs[40]) >> 16, int(runs[7]) >> 16, 63 << 32 | 5):
        following = np.uint64(context << 16 & (1 << 64) - 1) | np.arange(1 << 16, dtype=np.uint64)
        assert abs(np.exp2(-model.bits(following)).sum() - 1) < 1e-9


def plain_kneser_ney(text, order=4):
    """Bits per character of a text under a model of itself, with counts kept in dictionaries."""
    letters = [" "] * (order - 1) + list(" ".join(text.split()) + " ")
    counts = [None] * (order + 1)
    counts[order] = Counter(tuple(letters[i - order + 1 : i + 1]) for i in range(order - 1, len(letters)))
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(run[1:] for run in counts[size + 1])

    def chance(run):
        if not run:
            return 2.0**-16
        own = counts[len(run)]
        once, twice = (sum(n == k for n in own.values()) for k in (1, 2))
        less = once / (once + 2 * twice) if once and twice else 0.5
        same = {other: n for other, n in own.items() if other[:-1] == run[:-1]}
        if not same:
            return chance(run[1:])
        return (max(same.get(run, 0) - less, 0) + less * len(same) * chance(run[1:])) / sum(same.values())

    return np.mean([-np.log2(chance(tuple(letters[i - order + 1 : i + 1]))) for i in range(order - 1, len(letters))])


def test_costs_equal_a_plain_model(spark):
    text = "the ship and the thing that went through, жук и жаба, 漢字 仮名 漢字"
    text = text.replace(",", "")
    docs = spark.createDataFrame([(1, text, "xx", 0.5)], "doc_id long, text string, lang string, score double")
    found = language_id.identify(docs, language_id.train(docs)).first()
    assert abs(found.cross_entropy - plain_kneser_ney(text)) < 1e-9


def test_languages_that_differ_in_letters_of_one_script(spark):
    # Made-up languages: each has 40 Chinese characters of its own.
    rng = np.random.default_rng(5)

    def some(first, seed, count):
        return [(seed + k, " ".join("".join(chr(first + 37 * int(c)) for c in rng.integers(0, 40, 4)) for _ in range(12)), str(first)) for k in range(count)]

    known = some(0x4E00, 0, 60) + some(0x4E01, 100, 60)
    new = some(0x4E00, 200, 30) + some(0x4E01, 300, 30)
    schema = "doc_id long, text string, lang string"
    models = language_id.train(spark.createDataFrame(known, schema))
    found = {r.doc_id: r.lang_pred for r in language_id.identify(spark.createDataFrame(new, schema), models).collect()}
    assert found == {i: lang for i, _, lang in new}


def test_held_out_texts_and_odd_ones(spark):
    schema = "doc_id long, text string, lang string"
    known = spark.createDataFrame([*rows(1, 40), (-1, "unlabelled", None), (-2, None, "xx"), (-3, "123", "xx")], schema)
    models = language_id.train(known)
    assert sorted(models) == ["de", "en", "fr"]
    odd = [(9001, None, None), (9002, "", None), (9003, "12 !? \n", None), (9004, "zqxj kkvq zzzx qqqq", None), (9005, "the " * 30_000, None)]
    new = spark.createDataFrame(rows(2, 30) + odd, schema)
    found = language_id.mark_rejected(language_id.identify(new.unionByName(known), models), known)
    got = {r.doc_id: r for r in found.filter("doc_id > 9000").collect()}
    assert [got[k].lang_pred for k in (9001, 9002, 9003, 9005)] == ["und", "und", "und", "en"]
    assert got[9004].rejected and got[9001].rejected and got[9001].score == 0
    found = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(rows(2, 30), schema), models).collect()}
    assert all(found[i].lang_pred == lang and 0.5 < found[i].score <= 1 for i, _, lang in rows(2, 30))


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    found = language_id.mark_rejected(language_id.identify(none, language_id.train(none)), none)
    assert [(r.lang_pred, r.score) for r in found.collect()] == [("und", 0.0)]
    assert language_id.identify(none.limit(0), {}).count() == 0
