import numpy as np

from pressline.llm import toxicity

# Words made up for the test; "grumm..." stands for an insult with many endings.
PLAIN = [f"word{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(400)]


def rows(seed, count):
    rng = np.random.default_rng(seed)
    for k in range(count):
        words = rng.choice(PLAIN, 60).tolist()
        if bad := bool(rng.random() < 0.25):
            for place in rng.integers(0, 60, 3):
                words[place] = rng.choice(["Zork!", "blarg", "grumm" + rng.choice(PLAIN)])
        yield seed * 10_000 + k, " ".join(words), int(bad)


def test_held_out_texts_are_told_apart(spark):
    known, new = list(rows(1, 900)), list(rows(2, 400))
    docs = spark.createDataFrame([r[:2] for r in known + new] + [(1, None), (2, ""), (3, "blarg " * 20_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in known] + [(1, None), (77, 1)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.train(docs, labels, most_texts=800)).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(bad) for i, _, bad in new]) > 0.97
    assert scores[1] == scores[2] < 0.5 < scores[3] <= 1


def test_repeated_voters_share_one_voice():
    rng = np.random.default_rng(3)
    truth = (rng.random(3000) < 0.3).astype(int)
    votes = np.stack([rng.random(3000) < np.where(truth == 1, 0.6, 0.1) for _ in range(6)], axis=1).astype(float)
    labels = np.where(np.arange(3000) < 600, truth, -1)
    alone = toxicity.label_model(votes, labels)
    repeated = toxicity.label_model(np.hstack([votes, np.repeat(votes[:, :1], 8, axis=1)]), labels)
    assert (alone[:600] == truth[:600]).all()
    assert ((alone > 0.5) == truth)[600:].mean() > 0.9
    assert np.abs(alone - repeated).mean() < 0.05


def test_many_weak_voters_that_rarely_meet():
    """Each toxic text has one or two of many words, which aren't the same voter though both are rare."""
    rng = np.random.default_rng(4)
    truth = (rng.random(6000) < 0.1).astype(int)
    votes = (rng.random((6000, 150)) < np.where(truth[:, None] == 1, 0.04, 0.0005)).astype(float)
    found = toxicity.label_model(votes, np.where(np.arange(6000) < 3000, truth, -1))[3000:] > 0.5
    spoken = votes[3000:].sum(axis=1) > 1
    assert found[spoken & (truth[3000:] == 1)].mean() > 0.95
    assert found[truth[3000:] == 0].mean() < 0.01


def test_one_class_or_no_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, "another")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    for given, expected in ((labels, 0.5 / 3), (labels.limit(0), 0.5)):
        scores = [r.score for r in toxicity.score(docs, toxicity.train(docs, given)).collect()]
        assert np.allclose(scores, expected)
    assert toxicity.score(docs.limit(0), toxicity.train(docs, labels)).count() == 0
