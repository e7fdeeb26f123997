"""Token counts by greedy longest match, in one pass over each word.

The vocabulary is a trie over bytes.  When no piece goes on with the next byte, greedy
matching would cut off some pieces and start again in the middle of what it has read.  How many
pieces it cuts off and where in the trie it then stands depend on the current node alone, so
both are computed once for each node.  Counting then follows these links and never goes back.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pressline.llm.common import Sent, text_slices
from pressline.llm.sentence_pieces import PieceCodec, blank_runs
from pressline.llm.units import cuts_with_texts, text_bytes

SLICE_BYTES = 8 << 20


class LongestMatch:
    """The trie of a vocabulary with its failure links and popped-piece counts."""

    def __init__(self, pieces: Iterable[bytes]):
        """All single bytes are added to the pieces, so that every text can be matched."""
        whole = {*pieces, *(bytes([byte]) for byte in range(256))} - {b""}
        children: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in whole:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ends.append(False)
                node = children[node][byte]
            ends[node] = True
        self.fail = np.zeros(len(children), np.int64)
        self.pops = np.zeros(len(children), np.int64)
        waiting = [0]
        for node in waiting:  # grows while it is read: level by level
            for byte, child in children[node].items():
                waiting.append(child)
                if ends[child]:
                    self.pops[child] = 1
                    continue
                back, popped = self.fail[node], self.pops[node]
                while byte not in children[back]:
                    back, popped = self.fail[back], popped + self.pops[back]
                self.fail[child], self.pops[child] = children[back][byte], popped
        edges = sorted((256 * node + byte, child) for node, below in enumerate(children) for byte, child in below.items())
        self._edges, self._children = (np.array(column) for column in zip(*edges, strict=True))

    def counts(self, words: list[bytes]) -> np.ndarray:
        """Pieces of each word.  All words advance together, one byte at a time."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        raw = np.frombuffer(b"".join(words), np.uint8)
        begins = (np.cumsum(sizes) - sizes)[order]
        longer = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))))
        node = np.zeros(len(words), np.int64)
        popped = np.zeros(len(words), np.int64)
        for place, count in enumerate(longer.tolist()):
            going, byte = np.arange(count), raw[begins[:count] + place].astype(np.int64)
            while len(going):
                wanted = 256 * node[going] + byte
                at = np.minimum(np.searchsorted(self._edges, wanted), len(self._edges) - 1)
                found = self._edges[at] == wanted
                node[going[found]] = self._children[at[found]]
                going, byte = going[~found], byte[~found]
                popped[going] += self.pops[node[going]]
                node[going] = self.fail[node[going]]
        while node.any():
            popped += self.pops[node]
            node = self.fail[node]
        total = np.empty_like(popped)
        total[order] = popped
        return total


def count_tokens(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ``n_words``, ``n_tokens``) per document, for planning token budgets.

    Words are separated by blanks; each is matched with the blank before it against the pieces
    of a SentencePiece model, by default ``piece_bpe_32k.model`` in the folder that the environment
    variable TOKENIZER_DIR names.  A byte that no piece covers is a token.  A NULL or empty text
    has no words and no tokens.
    """
    codec = PieceCodec(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    matcher = Sent(docs.sparkSession, LongestMatch(codec.texts))
    kind = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField(id_col, kind), T.StructField("n_words", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, 1, SLICE_BYTES):
            data, bounds = text_bytes(part.column(1).to_pylist(), before=b" ")
            starts, first = cuts_with_texts(blank_runs(data), bounds)
            ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
            units = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, ends, pa.py_buffer(data)]).dictionary_encode()
            counts = matcher.value.counts(units.dictionary.to_pylist())[units.indices.to_numpy()]
            tokens = np.diff(np.append(0, np.cumsum(counts))[first])
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(np.diff(first)), pa.array(tokens)], schema.names)

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)
