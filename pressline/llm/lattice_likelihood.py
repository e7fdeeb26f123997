"""Probability of texts under a model of words and word pieces.

A word can be cut into the pieces of a vocabulary in many ways.  Its probability is the sum
over all of them, which a forward recursion in logarithms adds up without listing them.  Words
met in the training texts have one more way, being taken whole, as often as they were counted.
A text's probability is the product over its words and its end.

The pieces' weights are the scores of a unigram vocabulary.  The scores of a vocabulary made by
merging pairs are only an order, so they give first weights, which are then fitted to the training
words: each piece gets the number of times it is expected in them.

Counts cover the whole corpus.  Texts are encoded in slices of a few megabytes with the list of
words of each; the slices' word lists meet in a join, and bring each slice its words' counts back.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressline.llm.common import Sent, saved, text_slices
from pressline.llm.model_files import UNIGRAM, read_pieces

SLICE_BYTES = 16 << 20
#: Places times piece lengths that are worked on at once.
CELLS = 2_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def _added(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of two numbers given by their logarithms, either of which may be zero."""
    most = np.maximum(np.maximum(one, other), -1e300)
    with np.errstate(divide="ignore"):
        return most + np.log(np.exp(one - most) + np.exp(other - most))


class Lattice:
    """Sums over all ways to cut words into pieces.  Words and pieces are UTF-8 bytes."""

    def __init__(self, pieces: dict[bytes, float]):
        """``pieces`` with their first weights.  Single bytes are added, so that any word can be cut.

        Every word begins with a blank.
        """
        least = min(pieces.values(), default=1.0) / 20_000
        whole = {bytes([byte]): least for byte in range(256)} | pieces
        self.count = len(whole)
        self._begins = np.array([*(piece[:1] == b" " for piece in whole), False])
        totals = np.array([*whole.values(), 0.0])
        totals[-1] = totals[self._begins].sum()  # the end of a word: there is one for each beginning
        self.first = self.shares(totals)
        self.lengths = np.array(sorted({*map(len, whole)}))
        self._powers = np.cumprod(np.append(np.uint64(1), np.full(self.lengths[-1], _BASE)))
        hashes = np.zeros(self.count, np.uint64)
        by_length: dict[int, list[tuple[int, bytes]]] = defaultdict(list)
        for number, piece in enumerate(whole):
            by_length[len(piece)].append((number, piece))
        for length, members in by_length.items():
            numbers, texts = zip(*members, strict=True)
            hashes[list(numbers)] = self._prefixes(b"".join(texts), length)[:, -1]
        self._order = np.append(np.argsort(hashes), self.count + 1)
        self._keys = np.append(np.sort(hashes), np.uint64(0))
        #: Marks the first bits of all keys: most strings are no piece, and need no search.
        self._marks = np.zeros(1 << 20, bool)
        self._marks[hashes >> np.uint64(44)] = True

    def shares(self, totals: np.ndarray) -> np.ndarray:
        """Logarithm of each piece's share: of all pieces that begin words, or of the others and the end."""
        return np.log(totals / np.where(self._begins, totals[self._begins].sum(), totals[~self._begins].sum()))

    def _prefixes(self, data: bytes, length: int) -> np.ndarray:
        """Hashes of all prefixes of equally long words, the empty one first."""
        codes = np.frombuffer(data, np.uint8).reshape(-1, length).T.astype(np.uint64)
        codes = (codes + np.uint64(1)) * _MIX
        codes ^= codes >> np.uint64(31)
        sums = np.zeros((length + 1, codes.shape[1]), np.uint64)
        for k, column in enumerate(codes):
            sums[k + 1] = sums[k] * _BASE + column
        return sums.T

    def _arcs(self, prefixes: np.ndarray, begin: int, end: int) -> np.ndarray:
        """Numbers of the pieces that end after each place from ``begin`` to ``end``, by place, length and word."""
        lengths = self.lengths[self.lengths < prefixes.shape[1]]
        found = np.full((end - begin, len(lengths), len(prefixes)), self.count + 1, np.int32)
        for k, length in enumerate(lengths.tolist()):
            first = max(begin, length - 1)
            if first < end:
                wanted = prefixes[:, first + 1 : end + 1] - prefixes[:, first + 1 - length : end + 1 - length] * self._powers[length]
                word, place = np.nonzero(self._marks[wanted >> np.uint64(44)])
                wanted = wanted[word, place]
                at = np.searchsorted(self._keys[:-1], wanted)
                found[first - begin + place, k, word] = np.where(self._keys[at] == wanted, self._order[at], self.count + 1)
        return found

    def _groups(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, int, list[int]]]:
        """Equally long words, some at a time: places in the list, prefixes, length and cuts of the length."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(sizes[sizes > 0]).tolist():
            places = np.flatnonzero(sizes == length)
            width = length * min(len(self.lengths), length)
            step = max(CELLS // width, 1)
            cuts = [*range(0, length, max(CELLS // len(self.lengths), 1)), length]
            for start in range(0, len(places), step):
                some = places[start : start + step]
                yield some, self._prefixes(b"".join(words[k] for k in some.tolist()), length), length, cuts

    def _forward(self, prefixes: np.ndarray, length: int, cuts: list[int], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logarithm of the sum over all ways to reach each place of the words, and the pieces found last.

        Places before the first come in front.
        """
        lengths = self.lengths[self.lengths <= length]
        longest = lengths[-1]
        sums = np.full((length + 1 + longest, len(prefixes)), -np.inf)
        sums[longest] = 0
        for begin, end in zip(cuts, cuts[1:], strict=False):
            arcs = self._arcs(prefixes, begin, end)
            for at, arc in enumerate(arcs, begin + 1):
                fit = np.searchsorted(lengths, at, side="right")
                ways = sums[longest + at - lengths[:fit]] + weights[arc[:fit]]
                most = ways.max(axis=0)
                ways -= most
                sums[longest + at] = most + np.log(np.exp(ways, out=ways).sum(axis=0))
        return sums, arcs

    def chances(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability among all words.  The words aren't empty."""
        weights = np.append(weights, -np.inf)
        result = np.full(len(words), weights[self.count])
        for places, prefixes, length, cuts in self._groups(words):
            result[places] += self._forward(prefixes, length, cuts, weights)[0][-1]
        return result

    def expected(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, by the share of the ways that use it."""
        weights = np.append(weights, -np.inf)
        total = np.zeros(self.count + 2)
        total[self.count] = len(words)
        for _, prefixes, length, cuts in self._groups(words):
            lengths = self.lengths[self.lengths <= length]
            longest = lengths[-1]
            sums, arcs = self._forward(prefixes, length, cuts, weights)
            rest = np.full(sums.shape, -np.inf)
            rest[-1] = -sums[-1]
            for begin, end in reversed([*zip(cuts, cuts[1:], strict=False)]):
                if end < length:
                    arcs = self._arcs(prefixes, begin, end)
                shares = np.zeros(arcs.shape)
                for at in range(end, begin, -1):
                    fit = np.searchsorted(lengths, at, side="right")
                    before = longest + at - lengths[:fit]
                    ways = weights[arcs[at - begin - 1, :fit]] + rest[longest + at]
                    shares[at - begin - 1, :fit] = np.exp(sums[before] + ways)
                    rest[before] = _added(rest[before], ways)
                total += np.bincount(arcs.ravel(), shares.ravel(), len(total))
        return total[:-1]


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as places in the word list of their slice.  Each slice begins with a row that holds its list.

    The empty word stands for the end of a text.
    """
    number = TaskContext.get().partitionId() << 32
    for part in text_slices(batches, 2, SLICE_BYTES):
        texts = [text.lower().split() for text in part.column(2).to_pylist()]
        known = [*{b"": 0} | dict.fromkeys(chain.from_iterable(texts))]
        place = {word: k for k, word in enumerate(known)}
        flat = np.fromiter(map(place.__getitem__, chain.from_iterable(texts)), np.int32)
        sizes = [*map(len, texts)]
        ends = np.cumsum([0, *sizes])
        learn = part.column(1).to_numpy(zero_copy_only=False)
        counts = np.bincount(flat, np.repeat(learn, sizes), len(known)).astype(np.int64)
        counts[0] = learn.sum()
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))
        slices = pa.array([number] * part.num_rows, pa.int64())
        nothing = [pa.nulls(part.num_rows, kind) for kind in (pa.list_(pa.binary()), pa.list_(pa.int64()))]
        names = ["slice", "id", "places", "words", "n"]
        head = [pa.array([number]), pa.nulls(1, part.column(0).type), pa.nulls(1, lists.type)]
        head += [pa.array([known], pa.list_(pa.binary())), pa.array([counts], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(head, names)
        yield pa.RecordBatch.from_arrays([slices, part.column(0), lists, *nothing], names)
        number += 1


def score_texts(
    docs: DataFrame,
    learn: Column,
    model_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    rounds: int = 2,
) -> DataFrame:
    """One row per document with the logarithm to base 10 of its probability, and what it rests on.

    Words are separated by ASCII white space, with A to Z in lower case; a text ends with one more
    token.  ``n_tokens`` counts these, ``n_known`` those that the training texts have, and
    ``train_tokens`` is the number of all training tokens.  ``base_score`` is the text's score from
    smoothed counts of whole words alone, ``score`` that of the model.

    The training texts are the rows for which ``learn`` is true.  A NULL text is an empty one, and
    without any training texts words are judged by their pieces alone.  ``model_file`` names a
    SentencePiece model, by default ``piece_bpe_32k.model`` in the folder that the environment variable
    TOKENIZER_DIR names; ``rounds`` is how often the weights of merged pieces are fitted.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType
    chosen = docs.select(
        F.col(id_col).alias("id"), F.coalesce(learn, F.lit(False)), F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    )
    schema = f"slice long, id {kind.simpleString()}, places array<int>, words array<binary>, n array<long>"
    encoded = saved(chosen.mapInArrow(_encode, schema), "lattice-texts")
    listed = encoded.filter("words IS NOT NULL").select(F.col("slice").alias("of"), F.posexplode(F.arrays_zip("words", "n")).alias("place", "entry"))
    listed = listed.select("of", "place", F.col("entry.words").alias("word"), F.col("entry.n").alias("n"))
    counted = saved(listed.groupBy("word").agg(F.sum("n").alias("n")), "lattice-words")
    known = counted.filter("n > 0")
    tokens, kinds, once, twice = known.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count(F.when(F.col("n") == 1, 1)), F.count(F.when(F.col("n") == 2, 1))
    ).first()
    # What is taken off every count goes to the words' pieces.
    less = once / (once + 2 * twice) if once and twice else 0.5

    model_type, pieces = read_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    if model_type == UNIGRAM:
        lattice = Lattice({piece: np.exp(score) for piece, score in pieces.items()})
    else:
        order = sorted(pieces, key=pieces.get, reverse=True)
        lattice = Lattice({piece: 1 / (place + 100) for place, piece in enumerate(order)})
    weights = lattice.first
    sent = Sent(spark, lattice)
    for _ in range(rounds if model_type != UNIGRAM else 0):
        weights = _fitted(known, sent, weights)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [b" " + word for word in batch.column(0).to_pylist()]
            # The end of a text, written as the empty word, is one kind of token beside all words.
            chance = np.where([word == b" " for word in words], 0, np.log(kinds + 1) + sent.value.chances(words, weights)) - np.log(kinds + 2)
            if tokens:
                with np.errstate(divide="ignore"):
                    whole = np.log(np.maximum(batch.column(1).to_numpy() - less, 0))
                chance = np.logaddexp(whole, chance + np.log(less * kinds)) - np.log(tokens)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance / np.log(10))], ["word", "n", "chance"])

    judged = counted.mapInArrow(judge, "word binary, n long, chance double")
    answers = listed.drop("n").join(judged, "word").select("of", "place", "n", "chance")
    names = [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers["place"].to_numpy())
        n, chance = answers["n"].to_numpy()[order], answers["chance"].to_numpy()[order]
        base = np.log10((n + 0.5) / (tokens + 0.5 * (kinds + 1)))
        lists = texts["places"].combine_chunks()
        places, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        row = np.repeat(np.arange(len(lists)), np.diff(ends))

        def total(values: np.ndarray) -> np.ndarray:
            return np.bincount(row, values[places], len(lists)) + values[0]

        columns = [np.diff(ends) + 1, total(n > 0).astype(np.int64), np.full(len(lists), tokens), total(base), total(chance)]
        return pa.table([texts["id"], *map(pa.array, columns)], names)

    result = T.StructType([T.StructField(id_col, kind), *(T.StructField(name, T.LongType()) for name in names[1:4])])
    result = result.add(names[4], "double").add(names[5], "double")
    texts = encoded.filter("words IS NULL").select("slice", "id", "places")
    return texts.groupBy("slice").cogroup(answers.groupBy("of")).applyInArrow(add_up, result)


def _fitted(known: DataFrame, lattice, weights: np.ndarray) -> np.ndarray:
    """Weights of the pieces by how often they are expected in the words, each taken once."""

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(weights))
        for batch in batches:
            total += lattice.value.expected([b" " + word for word in batch.column(0).to_pylist()], weights)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["piece", "n"])

    found = known.filter("word <> X''").select("word").mapInArrow(expect, "piece long, n double")
    total = np.full(len(weights), 0.01)
    for row in found.groupBy("piece").agg(F.sum("n").alias("n")).collect():
        total[row["piece"]] += row["n"]
    return lattice.value.shares(total)
