"""Language identification with interpolated Kneser-Ney models of characters.

Each language has one model.  A text gets the language whose model needs the fewest bits per
character for it.  Texts that even their best model finds odd are marked: the limit of each
language is the cross-entropy that only a few of its training texts exceed.

A letter is a number of 16 bits, its own code point wherever that fits, so a run of ``ORDER`` of them
is one of 64.  Counts are added up in Spark, and a task for each language turns them into sorted
arrays.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.llm.common import Sent, checkpointed, text_slices

ORDER = 4
BITS = 16
_BITS = np.uint64(BITS)
SLICE_BYTES = 4 << 20
UNKNOWN = "und"


def character_classes() -> np.ndarray:
    """Number of every code point: 0 for no letter, else the small letter's own, folded if it is above 16 bits."""
    classes = np.zeros(0x110000, np.uint16)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            classes[code] = low if low < 1 << BITS else 1 + low * 2654435761 % 65521
    return classes


def _last(runs: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` letters of runs."""
    return runs & np.uint64((1 << BITS * order) - 1)


def character_runs(texts: list[str | None], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The run that ends at each character of the texts, and the bounds of each text.

    Everything between two words counts as one blank, and a text begins after blanks.
    """
    joined = "\n".join(texts_with_end := [text or "" for text in texts] + [""])
    codes = classes[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")]
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts_with_end[:-1])])
    kept = (codes > 0) | np.append(False, codes[:-1] > 0)
    codes, bounds = codes[kept].astype(np.uint64), np.append(0, np.cumsum(kept))[bounds]
    runs = codes.copy()
    for back in range(1, ORDER):
        earlier = np.append(np.zeros(back, np.uint64), codes[:-back])[: len(codes)]
        for start in range(back):
            at = bounds[:-1] + start
            earlier[at[at < bounds[1:]]] = 0
        runs |= earlier << np.uint64(BITS * back)
    return runs, bounds


class CharacterModel:
    """Interpolated Kneser-Ney probabilities of one language, in sorted arrays of hashed runs."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        """``runs``: the distinct runs of ``ORDER`` characters, with their counts."""
        self._levels = []
        for order in range(ORDER, 0, -1):
            order_by = np.argsort(runs)
            runs, counts = runs[order_by], counts[order_by].astype(np.float64)
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, first = np.unique(runs >> _BITS, return_index=True)
            total = np.add.reduceat(counts, first)
            kinds = np.diff(np.append(first, len(runs)))
            share = (counts - discount) / np.repeat(total, kinds)
            self._levels.append((order, runs, share, contexts, discount * kinds / total))
            # A shorter run counts once for each different character before it.
            runs, counts = np.unique(_last(runs, order - 1), return_counts=True)

    def bits(self, runs: np.ndarray) -> np.ndarray:
        """Bits that the last character of each run takes after those before it."""
        chance = np.full(len(runs), 2.0**-BITS)
        for order, known, share, contexts, left in reversed(self._levels):
            shorter = _last(runs, order)
            at = np.minimum(np.searchsorted(known, shorter), len(known) - 1)
            own = np.where(known[at] == shorter, share[at], 0.0)
            at = np.minimum(np.searchsorted(contexts, shorter >> _BITS), len(contexts) - 1)
            chance = own + chance * np.where(contexts[at] == shorter >> _BITS, left[at], 1.0)
        return -np.log2(chance)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, CharacterModel]:
    """One model per language from all given texts; rows without a language are left out."""
    classes = Sent(labelled.sparkSession, character_classes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of the whole partition, added up slice by slice."""
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for part in text_slices(batches, 1, SLICE_BYTES):
            langs = np.array(part.column(0).to_pylist(), object)
            texts = np.array(part.column(1).to_pylist(), object)
            for lang in set(langs):
                runs, counts = np.unique(character_runs(texts[langs == lang].tolist(), classes.value)[0], return_counts=True)
                if lang in totals:
                    both = np.concatenate([totals[lang][0], runs])
                    runs, place = np.unique(both, return_inverse=True)
                    counts = np.bincount(place, np.concatenate([totals[lang][1], counts])).astype(np.int64)
                totals[lang] = runs, counts
        for lang, (runs, counts) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(runs), pa.string()), pa.array(runs.view(np.int64)), pa.array(counts, pa.int64())],
                ["lang", "run", "n"],
            )

    chosen = labelled.filter(F.col(lang_col).isNotNull()).select(F.col(lang_col).cast("string"), F.col(text_col).cast("string"))
    table = chosen.mapInArrow(run, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))

    def build(rows: pa.Table) -> pa.Table:
        runs = rows["run"].to_numpy().view(np.uint64)
        model = cloudpickle.dumps(CharacterModel(runs, rows["n"].to_numpy())) if runs.any() else None
        return pa.table({"lang": rows["lang"][:1], "model": pa.array([model], pa.binary())})

    built = table.groupBy("lang").applyInArrow(build, "lang string, model binary").filter("model IS NOT NULL")
    return {row["lang"]: pickle.loads(row["model"]) for row in built.collect()}


def identify(
    docs: DataFrame, models: dict[str, CharacterModel], id_col: str = "doc_id", text_col: str = "text", sharpness: float = 10.0
) -> DataFrame:
    """One row (id, ``lang_pred``, ``score``, ``cross_entropy``) per document.

    ``cross_entropy`` is in bits per character under the best model.  ``score`` compares the models:
    2 to the power of minus ``sharpness`` times the cross-entropy, as a share of the sum over
    all languages.  Of equally good languages the first by name wins.  A text without letters
    gets ``und``, score 0 and no cross-entropy, and so does every text if there is no model.
    """
    names = sorted(models)
    sent = Sent(docs.sparkSession, (character_classes(), [models[name] for name in names]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, own = sent.value
        for part in text_slices(batches, 1, SLICE_BYTES):
            runs, bounds = character_runs(part.column(1).to_pylist(), classes)
            place, distinct = pd.factorize(runs)
            sizes = np.diff(bounds)
            cost = np.full((max(len(own), 1), len(sizes)), np.inf)
            for k, model in enumerate(own):
                sums = np.append(0, np.cumsum(model.bits(distinct)[place]))[bounds]
                cost[k] = np.where(sizes > 0, np.diff(sums) / np.maximum(sizes, 1), np.inf)
            best, least = cost.argmin(axis=0), cost.min(axis=0)
            known = np.isfinite(least)
            weights = np.exp2(-sharpness * (cost[:, known] - least[known]))
            score = np.zeros(len(sizes))
            score[known] = 1 / weights.sum(axis=0)
            langs = [names[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(langs, pa.string()), pa.array(score), pa.array(least, mask=~known)],
                ["id", "lang_pred", "score", "cross_entropy"],
            )

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string"))
    found = chosen.mapInArrow(run, "id long, lang_pred string, score double, cross_entropy double")
    return found.withColumnRenamed("id", id_col)


def mark_rejected(found: DataFrame, known: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", percentile: float = 0.995) -> DataFrame:
    """Add ``rejected``: the text is odder than nearly all training texts of its language.

    ``known`` has the ids and languages of the training texts.  The limits are one number per
    language.
    """
    found = checkpointed(found)
    truth = known.select(F.col(id_col).alias("known_id"), F.col(lang_col).alias("known_lang"))
    right = found.join(truth, (found[id_col] == truth.known_id) & (found.lang_pred == truth.known_lang))
    limits = right.groupBy("lang_pred").agg(F.percentile_approx("cross_entropy", percentile, 10_000).alias("limit"))
    rejected = F.coalesce(F.col("cross_entropy") > F.col("limit"), F.col("lang_pred") == UNKNOWN)
    return found.join(F.broadcast(limits), "lang_pred", "left").select(*found.columns, rejected.alias("rejected"))
