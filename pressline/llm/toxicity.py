"""Toxicity scores learned by weak supervision.

Many weak voters look at each text: words of a lexicon, word stems and patterns of writing.
Lexicon and stems are mined from labelled texts.  A generative model then estimates from the
votes how often each voter speaks up in toxic and in other texts, and how far voters repeat
one another.  Labelled texts keep their labels in it; the others of the sample get a
probability of being toxic.  A linear classifier is trained on both.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.llm.common import Sent, saved, text_slices
from pressline.llm.sentence_pieces import blank_runs
from pressline.llm.units import cuts_with_texts, text_bytes

SLICE_BYTES = 8 << 20
STEMS = (4, 5, 6)
WORDS = re.compile(r"[^\W\d_]+")
#: Voters on how a word is written: shouted marks, a masked word, a shouted word.
PATTERNS = {"marks": re.compile(r"[!?]{3,}"), "masked": re.compile(r"\w[*#$%&]+\w"), "shouted": re.compile(r"[A-ZÄÖÜÉÈÑ]{5,}")}


def mine_voters(labelled: DataFrame, text_col: str, label_col: str, count: int, least_texts: int) -> list[str]:
    """The ``count`` words (``=word``) and stems that tell toxic texts apart best.

    A feature is ranked by how many standard deviations its toxic texts exceed the number that
    chance would give it.
    """
    words = F.array_distinct(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+"))
    stems = F.array(*(F.when(F.length("word") > size, F.substring("word", 1, size)) for size in STEMS))
    toxic = F.col(label_col).cast("long")
    found = labelled.select(F.monotonically_increasing_id().alias("row"), toxic.alias("toxic"), F.explode(words).alias("word"))
    features = found.filter(F.length("word") > 1).select(
        "row", "toxic", F.explode(F.array_append(stems, F.concat(F.lit("="), F.col("word")))).alias("feature")
    )
    counts = features.filter("feature IS NOT NULL").groupBy("feature").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    share = labelled.agg(F.avg(toxic)).first()[0]
    if not share or share == 1:
        return []
    excess = (F.col("toxic") - share * F.col("n")) / F.sqrt(F.col("n") * share * (1 - share))
    best = counts.filter(F.col("n") >= least_texts).withColumn("excess", excess).filter("excess > 4")
    return [row["feature"] for row in best.orderBy(F.desc("excess"), "feature").limit(count).collect()]


class Voters:
    """Finds which voters speak up in which texts, looking at each distinct word once."""

    def __init__(self, features: list[str]):
        self.names = [*features, *PATTERNS]
        self._number = {name: k for k, name in enumerate(self.names)}

    def _of_word(self, unit: str) -> list[int]:
        found = [self._number[name] for name, pattern in PATTERNS.items() if pattern.search(unit)]
        for word in WORDS.findall(unit.lower()):
            for name in ("=" + word, *(word[:size] for size in STEMS if len(word) > size)):
                if name in self._number:
                    found.append(self._number[name])
        return found

    def votes(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, voter) pairs, in order of text."""
        data, bounds = text_bytes(texts, before=b" ")
        starts, first = cuts_with_texts(blank_runs(data), bounds)
        ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        units = pa.StringArray.from_buffers(len(starts), ends, pa.py_buffer(data)).dictionary_encode()
        voters = [self._of_word(unit) for unit in units.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, voters), np.int64, len(voters))
        index = units.indices.to_numpy()
        at = np.flatnonzero(sizes[index] > 0) if len(index) else np.empty(0, np.int64)
        text = np.searchsorted(first, at, side="right") - 1
        pairs = {(row, voter) for row, unit in zip(text.tolist(), index[at].tolist(), strict=True) for voter in voters[unit]}
        rows = np.array(sorted(pairs), np.int64).reshape(-1, 2)
        return rows[:, 0], rows[:, 1]


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20, same: float = 0.5) -> np.ndarray:
    """Probability that each text is toxic, from its row of 0/1 ``votes``; ``labels`` are -1 where unknown.

    Expectation maximisation with two classes, in which texts with a label stay in their class.
    Voters whose votes within a class correlate by more than ``same`` are taken to repeat one
    another, and share one voice: each is weighted by 1 over the sum of these correlations.
    """
    known = labels >= 0
    chance = np.where(known, labels, labels[known].mean()).astype(np.float64)
    for _ in range(rounds):
        belief = np.stack([1 - chance, chance])
        rates = (belief @ votes + 0.5) / (belief.sum(axis=1, keepdims=True) + 1)
        rest = votes - chance[:, None] * rates[1] - (1 - chance)[:, None] * rates[0]
        spread = np.sqrt((rest**2).mean(axis=0)) + 1e-9
        agreement = rest.T @ rest / len(rest) / np.outer(spread, spread)
        np.fill_diagonal(agreement, 1)
        voice = 1 / (agreement * (agreement > same)).sum(axis=1)
        odds = np.log(rates[1] / rates[0]), np.log((1 - rates[1]) / (1 - rates[0]))
        share = chance.mean()
        total = np.log(share / (1 - share)) + votes @ (voice * (odds[0] - odds[1])) + (voice * odds[1]).sum()
        chance = np.where(known, labels, 1 / (1 + np.exp(-np.clip(total, -30, 30))))
    return chance


def linear_classifier(votes: np.ndarray, chance: np.ndarray, penalty: float = 1.0, rounds: int = 15) -> np.ndarray:
    """Weights and intercept of a logistic regression on probabilities, by Newton's method."""
    inputs = np.hstack([votes, np.ones((len(votes), 1))])
    weights = np.zeros(inputs.shape[1])
    ridge = np.diag(np.append(np.full(votes.shape[1], penalty), 1e-6))
    for _ in range(rounds):
        now = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (now - chance) + ridge @ weights
        weights -= np.linalg.solve(inputs.T @ (inputs * (now * (1 - now) + 1e-6)[:, None]) + ridge, slope)
    return weights


class ToxicityModel:
    def __init__(self, voters: Voters, weights: np.ndarray):
        self.voters = voters
        self.weights = weights

    def scores(self, texts: list[str | None]) -> np.ndarray:
        text, voter = self.voters.votes(texts)
        total = np.bincount(text, self.weights[voter], minlength=len(texts)) + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_texts: int = 10_000,
    most_voters: int = 300,
    least_texts: int = 8,
) -> ToxicityModel:
    """Fit the model to at most ``most_texts`` labelled texts and as many others, those with the least hashed ids.

    A row of ``labels`` without a label counts as none.  If the sample has texts of one class only, every text
    gets the smoothed share of toxic labels as its score, 0.5 without any labels.
    """
    known = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col), F.col(label_col).cast("int").alias("label"))
    others = docs.select(id_col).join(known, id_col, "left_anti").withColumn("label", F.lit(-1))
    order = [F.xxhash64(id_col), id_col, "label"]
    chosen = known.orderBy(*order).limit(most_texts).unionByName(others.orderBy(*order).limit(most_texts))
    sample = docs.select(id_col, F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen), id_col)
    sample = saved(sample.select("text", "label"), "toxicity-sample")
    voters = Voters(mine_voters(sample.filter("label >= 0"), "text", "label", most_voters, least_texts))
    sent = Sent(docs.sparkSession, voters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 0, SLICE_BYTES):
            text, voter = sent.value.votes(part.column(0).to_pylist())
            ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(voter.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column(1), lists], ["label", "votes"])

    rows = sample.mapInArrow(run, "label int, votes array<int>").collect()
    truth = np.array([row["label"] for row in rows], np.int64)
    votes = np.zeros((len(rows), len(voters.names)))
    for k, row in enumerate(rows):
        votes[k, row["votes"]] = 1
    known = truth >= 0
    if len(set(truth[known].tolist())) < 2:
        share = (truth[known].sum() + 0.5) / (known.sum() + 1)
        return ToxicityModel(voters, np.append(np.zeros(len(voters.names)), np.log(share / (1 - share))))
    weights = linear_classifier(votes, label_model(votes, truth))
    # The voters rank texts well but share their evidence, so the scale of the sum is set by the labels.
    scale, shift = linear_classifier((votes @ weights[:-1])[known, None], truth[known], penalty=1e-3)
    return ToxicityModel(voters, np.append(scale * weights[:-1], shift))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ``score``) per document; a NULL or empty text is one on which no voter speaks up."""
    sent = Sent(docs.sparkSession, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sent.value.scores(part.column(1).to_pylist()))], ["id", "score"])

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
    return chosen.mapInArrow(run, "id long, score double").withColumnRenamed("id", id_col)
