"""Byte-pair encoding and decoding with content-defined chunk reuse.

Texts are cut where their content says so, at ASCII white space and between a
letter and a stop mark, and each chunk is known by a rolling hash of its bytes. A chunk that any texts of a task
share is encoded and decoded once and then looked up. Whether two chunks may be
joined is taken to depend on the two bytes that meet: the first pair of each
kind is also encoded as one piece. Where that differs from the two chunks' own
results, every text with such a pair is encoded as a whole. This is exact for
vocabularies that never form a token across these cuts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table
from .hashing import Words

#: A task remembers at most about so many chunks; the memory is emptied when it is full.
MAX_CHUNKS = 600_000
_TEXTS_AT_ONCE = 1000
_CHUNKS_AT_ONCE = 1000


class ChunkCodec:
    """Encodes chunks once. Results are pairs of texts: ids joined by spaces, and the decoded tokens."""

    def __init__(self, tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.glue = " " if tokenizer.decoder is None else ""
        self.known: dict[int, int] = {}
        self.ids: list[str] = []
        self.decoded: list[str] = []
        self.counts: list[int] = []
        self.joins: dict[int, bool] = {}

    def _results(self, found: list[list[int]]) -> list[tuple[int, str, str]]:
        decoded = self.tokenizer.decode_batch(found, skip_special_tokens=False)
        return [(len(ids), " ".join(map(str, ids)), text) for ids, text in zip(found, decoded)]

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """The number of tokens, the ids and the decoded text of each text."""
        return self._results([e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)])

    def encode_chunks(self, chunks: list[str]) -> list[tuple[int, str, str]]:
        """The same for many short chunks: they are encoded side by side and told apart by their tokens' offsets."""
        groups = [chunks[i : i + _CHUNKS_AT_ONCE] for i in range(0, len(chunks), _CHUNKS_AT_ONCE)]
        found = []
        for group, encoded in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            ends = np.cumsum([len(chunk) + 1 for chunk in group])
            begins = np.array([begin for begin, _ in encoded.offsets] or [0])
            cuts = [0, *np.searchsorted(begins, ends[:-1]).tolist(), len(encoded.ids)]
            ids = encoded.ids
            found += [ids[low:high] for low, high in zip(cuts[:-1], cuts[1:])]
        return self._results(found)

    def join(self, places: list[int]) -> tuple[int, str, str]:
        """The results at ``places`` put together. Each is kept with its separator in front, unless it is empty."""
        count = sum(map(self.counts.__getitem__, places))
        ids = "".join(map(self.ids.__getitem__, places))
        decoded = "".join(map(self.decoded.__getitem__, places))
        return count, ids[1:], decoded[len(self.glue) :]

    def _learn(self, own: Words) -> np.ndarray:
        """The place of every chunk's result, encoding the chunks not met before."""
        if len(self.ids) > MAX_CHUNKS:
            self.known, self.ids, self.decoded, self.counts = {}, [], [], []
        hashes, first, which = np.unique(own.hashes, return_index=True, return_inverse=True)
        places = [self.known.get(h, -1) for h in hashes.tolist()]
        new = [i for i, place in enumerate(places) if place < 0]
        starts, ends, data = own.starts[first], own.ends[first], own.data.tobytes()
        for i, (count, ids, decoded) in zip(new, self.encode_chunks([data[starts[i] : ends[i]].decode() for i in new])):
            places[i] = self.known[int(hashes[i])] = len(self.ids)
            self.counts.append(count)
            self.ids.append(" " + ids if count else "")
            self.decoded.append(self.glue + decoded if count else "")
        return np.array(places, np.int64)[which]

    def _broken_joins(self, own: Words, places: np.ndarray) -> np.ndarray:
        """For each chunk but the last: whether it can't be joined to the next one."""
        if len(places) < 2:
            return np.zeros(0, bool)
        apart = own.starts[1:] > own.ends[:-1]
        kind = own.data[own.ends[:-1] - 1].astype(np.int64) << 9 | own.data[own.starts[1:]].astype(np.int64) << 1 | apart
        kinds, first, which = np.unique(kind, return_index=True, return_inverse=True)
        new = [(k, i) for k, i in zip(kinds.tolist(), first.tolist()) if k not in self.joins]
        both = [bytes(own.data[own.starts[i] : own.ends[i + 1]]).decode() for _, i in new]
        for (k, i), whole in zip(new, self.encode(both)):
            self.joins[k] = whole != self.join([int(places[i]), int(places[i + 1])])
        return np.array([self.joins[k] for k in kinds.tolist()])[which]

    def texts(self, texts: pa.Array) -> Iterator[tuple[int, str, str]]:
        own = Words(texts, fold_case=False, cut_stops=True)
        places = self._learn(own)
        broken = np.append(self._broken_joins(own, places), False)
        for t, (low, high) in enumerate(zip(own.bounds[:-1], own.bounds[1:])):
            if broken[low : max(high - 1, low)].any():
                yield self.encode([texts[t].as_py()])[0]  # chunks that don't join are one chunk: here, the text
            else:
                yield self.join(places[low:high].tolist())


def encode_and_decode(docs: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (joined by single spaces) and ``decoded`` of every text.

    ``tokenizer`` is a file of the tokenizers library in ``folder``, by default
    the one that TOKENIZER_DIR names on each machine. It must drop white space,
    as word vocabularies do. Null and empty texts have no ids and an empty
    decoded text. Other columns are ignored; repeated rows are encoded each.
    """
    return _encoded(docs, tokenizer, folder, "ids string, decoded string", lambda text: text)


def encoding_digests(docs: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """Like ``encode_and_decode``, with SHA-256 digests of both texts instead of the texts."""
    schema = "ids_sha256 string, decoded_sha256 string"
    return _encoded(docs, tokenizer, folder, schema, lambda text: sha256(text.encode()).hexdigest())


def _encoded(docs: DataFrame, tokenizer: str, folder: str | None, schema: str, give) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        codec = ChunkCodec(Tokenizer.from_file(os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer)))
        names = ["doc_id", "n_tokens", *(column.split()[0] for column in schema.split(", "))]
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                found = [(n, give(ids), give(decoded)) for n, ids, decoded in codec.texts(part["text"])]
                counts, ids, decoded = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts, pa.int64()), pa.array(ids), pa.array(decoded)], names
                )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(rows, f"doc_id {doc_id}, n_tokens long, {schema}")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all documents' token ids and decoded texts, with a lower-casing vocabulary of 49,000 tokens."""
    return encoding_digests(read_table(spark, tables_dir, "documents"), "word_bpe_49k.json")
