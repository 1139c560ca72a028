"""How the tokens of two tokenizers correspond, by external spill counting.

Both tokenizers encode every text. Byte offsets at which a token of either ends
cut the tokens into groups, and tokens of the same group are linked. An id pair
counts once for each document that holds it linked, over the whole corpus.

That many pairs fit no single machine. Tasks take the documents in blocks. Of
each block, they keep the pair-document records compressed, and write the
block's distinct pairs, with their number of documents, as sorted runs, one for
each part of the first tokenizer's ids. A part's runs from all blocks then meet
in one place, where a heap merges them. Pairs come out ordered by first id, so
its highest count is known as soon as its last pair has passed, and what was
found goes back to the blocks right away, in pieces of bounded size. At last
each block adds up the counts over its own records. A pair that is in every
document is only one entry in each block's run.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from heapq import merge
from itertools import chain, groupby, repeat
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table, stored
from .hashing import slices

#: Into how many parts the first tokenizer's ids are dealt.
PARTS = 128
#: A block closes at about so many pair-document records; what goes back is sent on at so many entries.
BLOCK_RECORDS, ENTRIES_AT_ONCE = 3_000_000, 1_000_000
_BYTES_AT_ONCE = 1_000_000
_ID_BITS = 24
#: How byte-level vocabularies split texts before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that all Unicode versions and pattern engines agree on, without very long words or gaps.
_PLAIN = re.compile("(?:[!-~¡-ɏ]{0,200}[ \n\t]{1,50})*[!-~¡-ɏ]{0,200}")
_DOC = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _packed(values: np.ndarray) -> bytes:
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _unpacked(data: bytes, kind=np.int64) -> np.ndarray:
    import zstandard

    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


class TokenizerPair:
    """The two tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, byte_level: str, pieces: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_level)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        self.second = sentencepiece.SentencePieceProcessor(model_file=pieces)
        # The byte-level alphabet: printable bytes stand for themselves, the others follow from U+0100 on.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
        others = [b for b in range(256) if b not in plain]
        value = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for token, i in self.first.get_vocab().items():
            self.first_bytes[i] = bytes(value[c] for c in token) if all(c in value for c in token) else token.encode()
        special = self.first.get_added_tokens_decoder()
        ranks = {b: i for i, b in enumerate(self.first_bytes) if i not in special}
        self.quick = tiktoken.Encoding("byte level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        ids = range(self.second.get_piece_size())
        self.second_bytes = [
            bytes([int(self.second.id_to_piece(i)[3:5], 16)])
            if self.second.is_byte(i)
            else self.second.id_to_piece(i).replace("▁", " ").encode()
            for i in ids
        ]
        self.first_lengths = np.array([len(b) for b in self.first_bytes])
        self.second_lengths = np.array([len(b) for b in self.second_bytes])
        # How ids are written in a text's groups: with the mark that follows them.
        self.written = [f"{i}{mark}" for mark in (",", "|") for i in range(len(self.first_bytes))]
        self.written += [f"{i}{mark}" for mark in (",", ";") for i in ids]

    def first_ids(self, texts: list[str]) -> list[list[int]]:
        """The first tokenizer's ids of each text. Plain texts go through a quicker library with the same merges."""
        ids = [self.quick.encode_ordinary(t) if _PLAIN.fullmatch(t) else None for t in texts]
        others = iter(self.first.encode_batch_fast([t for t, own in zip(texts, ids) if own is None], add_special_tokens=False))
        return [next(others).ids if own is None else own for own in ids]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Both tokenizers' ids of each text; none where their bytes aren't those of a space and the text."""
        first = self.first_ids([f" {t}" for t in texts])
        second = self.second.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            whole = f" {text}".encode()
            if (
                not text
                or b"".join(map(self.first_bytes.__getitem__, first[i])) != whole
                or b"".join(map(self.second_bytes.__getitem__, second[i])) != whole
            ):
                first[i], second[i] = [], []
        return first, second


def _joined(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All texts' ids in a row, and where each text's begin and end."""
    bounds = np.concatenate([[0], np.cumsum([len(x) for x in ids], dtype=np.int64)])
    return np.fromiter(chain.from_iterable(ids), np.int64, bounds[-1]), bounds


def _expanded(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group, with how often they occur."""
    key = np.sort(group << _ID_BITS | ids)
    at = np.flatnonzero(np.diff(key, prepend=-1))
    key, n = key[at], np.diff(at, append=len(key))
    return key >> _ID_BITS, key & ((1 << _ID_BITS) - 1), n


def link_tokens(pair: TokenizerPair, texts: list[str]) -> tuple[dict[str, np.ndarray | list[str]], tuple[np.ndarray, ...]]:
    """Each text's numbers and digest, and the distinct linked pairs of each text.

    The pairs are four arrays: the text, both ids, and how often they are linked there.
    """
    first, second = pair.encode(texts)
    a, a_bounds = _joined(first)
    b, b_bounds = _joined(second)
    a_ends, b_ends = np.cumsum(pair.first_lengths[a]), np.cumsum(pair.second_lengths[b])
    ended = np.zeros(a_ends[-1] + 1 if len(a) else 0, bool)
    ended[a_ends] = True
    common = b_ends[ended[b_ends]]
    a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
    n = len(common)
    a_sizes, b_sizes = np.bincount(a_group, minlength=n), np.bincount(b_group, minlength=n)
    # A group's text is that of its first token.
    a_text = np.repeat(np.arange(len(texts)), np.diff(a_bounds))
    a_starts, b_starts = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    text = a_text[a_starts]
    links = np.bincount(text, a_sizes * b_sizes, len(texts)).astype(np.int64)

    # In writing order, a group has its first ids and then its second ones.
    order = np.empty(len(a) + len(b), np.int64)
    last_a, last_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    last_a[a_starts + a_sizes - 1] = last_b[b_starts + b_sizes - 1] = True
    n_first, n_second = len(pair.first_bytes), len(pair.second_bytes)
    order[np.arange(len(a)) + b_starts[a_group]] = a + last_a * n_first
    order[np.arange(len(b)) + (a_starts + a_sizes)[b_group]] = b + 2 * n_first + last_b * n_second
    digests, written = [], pair.written.__getitem__
    for low, high in zip(a_bounds[:-1] + b_bounds[:-1], a_bounds[1:] + b_bounds[1:]):
        digests.append(sha256("".join(map(written, order[low:high].tolist()))[:-1].encode()).hexdigest() if high > low else "")

    # Most groups have one token of each; the others' ids are counted before they are paired.
    single = (a_sizes == 1) & (b_sizes == 1)
    many_a, many_b = ~single[a_group], ~single[b_group]
    ga, ida, na = _distinct(a_group[many_a], a[many_a])
    gb, idb, nb = _distinct(b_group[many_b], b[many_b])
    sizes = np.bincount(gb, minlength=n)[ga]
    partner = _expanded(np.searchsorted(gb, ga), sizes)
    a_ids = np.concatenate([a[a_starts[single]], np.repeat(ida, sizes)])
    b_ids = np.concatenate([b[b_starts[single]], idb[partner]])
    times = np.concatenate([np.ones(single.sum(), np.int64), np.repeat(na, sizes) * nb[partner]])
    texts_of = np.concatenate([text[single], text[np.repeat(ga, sizes)]])
    order = np.lexsort((b_ids, a_ids, texts_of))
    texts_of, a_ids, b_ids, times = (x[order] for x in (texts_of, a_ids, b_ids, times))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(texts_of) != 0) | (np.diff(a_ids) != 0) | (np.diff(b_ids) != 0)
    at = np.flatnonzero(new)
    times = np.add.reduceat(times, at) if len(at) else times
    counts = [np.diff(a_bounds), np.diff(b_bounds), np.bincount(text, minlength=len(texts)), links]
    return dict(zip([*_COUNTS, "groups_sha256"], [*counts, digests])), (texts_of[at], a_ids[at], b_ids[at], times)


class _Block:
    """Documents whose pairs are written together."""

    def __init__(self) -> None:
        self.docs: list[pa.RecordBatch] = []
        self.records: list[tuple[np.ndarray, ...]] = []
        self.n_docs = self.n_records = 0

    def add(self, docs: pa.RecordBatch, records: tuple[np.ndarray, ...]) -> None:
        text, a, b, times = records
        self.records.append((text + self.n_docs, (a % PARTS) << 2 * _ID_BITS | a << _ID_BITS | b, times))
        self.docs.append(docs)
        self.n_docs += len(docs)
        self.n_records += len(text)

    def rows(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        """A row with the documents and their records (part -1), then one with the sorted pairs of each part."""
        text, code, times = (np.concatenate(x) for x in zip(*self.records))
        pairs, which, n = np.unique(code, return_inverse=True, return_counts=True)
        cuts = np.searchsorted(pairs, np.arange(PARTS + 1) << 2 * _ID_BITS)
        details = np.concatenate([text, which, times]).astype(np.int32 if times.max(initial=0) < 1 << 31 else np.int64)
        docs = pa.Table.from_batches(self.docs).combine_chunks().to_batches()[0]
        block = uuid4().hex
        filled = np.flatnonzero(np.diff(cuts)).tolist()
        runs = [_packed(np.concatenate([pairs[cuts[p] : cuts[p + 1]], n[cuts[p] : cuts[p + 1]]])) for p in filled]
        wide = details.dtype == np.int64
        columns = [
            [block] * (1 + len(filled)), [-1, *filled], [0, *cuts[filled].tolist()], [_packed(details), *runs], [wide] + [False] * len(filled),
        ]
        lists = pa.ListArray.from_arrays(pa.array([0, len(docs)] + [len(docs)] * len(filled), pa.int32()), docs.to_struct_array())
        yield pa.RecordBatch.from_arrays([*(pa.array(c, schema.field(i).type) for i, c in enumerate(columns)), lists], schema=schema)


def _encoder(byte_level: str, pieces: str, folder: str | None):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = folder or os.environ["TOKENIZER_DIR"]
        pair = TokenizerPair(os.path.join(path, byte_level), os.path.join(path, pieces))
        block, schema = _Block(), None
        for batch in slices(batches, _BYTES_AT_ONCE, "text"):
            found, records = link_tokens(pair, batch["text"].to_pylist())
            docs = pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(found[c], pa.int64()) for c in _COUNTS), pa.array(found["groups_sha256"], pa.string())], _DOC
            )
            fields = [("block", pa.string()), ("part", pa.int32()), ("start", pa.int64()), ("data", pa.binary()), ("wide", pa.bool_())]
            schema = pa.schema([*fields, ("docs", pa.list_(pa.struct(list(docs.schema))))])
            block.add(docs, records)
            if block.n_records >= BLOCK_RECORDS:
                yield from block.rows(schema)
                block = _Block()
        if block.n_docs:
            yield from block.rows(schema)

    return encode


def _entries(run: int, data: bytes) -> Iterator[tuple[int, int, int]]:
    pairs, n = _unpacked(data).reshape(2, -1)
    return zip(pairs.tolist(), repeat(run), n.tolist())


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts the pairs of one part over all blocks' runs.

    Gives back to each run, in its own order, twice every pair's count, plus
    one if it is the highest of the pair's first id.
    """
    rows = pa.Table.from_batches(batches)
    blocks, starts, data = (rows[c].to_pylist() for c in ("block", "start", "data"))
    answers: list[list[int]] = [[] for _ in blocks]

    def sent() -> pa.RecordBatch:
        own = [i for i, found in enumerate(answers) if found]
        columns = [[blocks[i] for i in own], [starts[i] for i in own], [_packed(np.array(answers[i], np.int64)) for i in own]]
        for i in own:
            starts[i] += len(answers[i])
            answers[i] = []
        types = [pa.string(), pa.int64(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["block", "start", "data"])

    waiting = 0
    merged = merge(*(_entries(i, d) for i, d in enumerate(data)))
    for _, entries in groupby(merged, key=lambda entry: entry[0] >> _ID_BITS):
        pairs = []
        for _, same in groupby(entries, key=itemgetter(0)):
            same = list(same)
            pairs.append((sum(n for _, _, n in same), same))
        highest = max(count for count, _ in pairs)
        for count, same in pairs:
            answer = 2 * count + (count == highest)
            for _, run, _ in same:
                answers[run].append(answer)
            waiting += len(same)
        if waiting >= ENTRIES_AT_ONCE:
            yield sent()
            waiting = 0
    if waiting:
        yield sent()


def _add_up(own: pa.Table, found: pa.Table) -> pa.Table:
    """The documents of one block, with the counts of their links added up."""
    docs = own["docs"].combine_chunks().flatten()
    text, which, times = _unpacked(own["data"][0].as_py(), np.int64 if own["wide"][0].as_py() else np.int32).reshape(3, -1)
    answers = np.zeros(which.max(initial=-1) + 1, np.int64)
    for start, data in zip(found["start"].to_pylist(), found["data"].to_pylist()):
        part = _unpacked(data)
        answers[start : start + len(part)] = part
    times, answer = times.astype(np.int64), answers[which]
    sums = np.zeros((2, len(docs)), np.int64)
    np.add.at(sums[0], text, times * (answer & 1))
    np.add.at(sums[1], text, times * (answer >> 1))
    columns = dict(zip(_DOC, docs.flatten()))
    return pa.table([*(columns[c] for c in _DOC[:-1]), *map(pa.array, sums), columns[_DOC[-1]]], [*_DOC[:-1], "n_best", "count_sum", _DOC[-1]])


def token_links(docs: DataFrame, byte_level: str, pieces: str, folder: str | None = None) -> DataFrame:
    """How the tokens of each text correspond between two tokenizers.

    ``byte_level`` is a file of the tokenizers library and ``pieces`` one of
    sentencepiece, both in ``folder``, by default the one that TOKENIZER_DIR
    names on each machine. Returns for each row its ``doc_id``; ``n_a`` and
    ``n_b``, the numbers of tokens; ``n_groups``; ``n_links``; ``n_best``, the
    links whose pair counts most among those of its first id, ties included;
    ``count_sum`` over the links; and ``groups_sha256``, the digest of all
    groups in writing. Texts that are null, empty or changed by a tokenizer
    have no tokens. Other columns are ignored; repeated rows count each.
    """
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    longs = ", ".join(f"{c}: bigint" for c in _COUNTS)
    row = f"struct<doc_id: {doc_id}, {longs}, groups_sha256: string>"
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = f"block string, part int, start long, data binary, wide boolean, docs array<{row}>"
    blocks = stored(texts.mapInArrow(_encoder(byte_level, pieces, folder), schema))
    runs = blocks.where("part >= 0").select("part", "block", "start", "data")
    found = runs.groupBy("part").applyInArrow(merge_runs, "block string, start long, data binary")
    own = blocks.where("part = -1").select("block", "data", "wide", "docs")
    longs = ", ".join(f"{c} long" for c in [*_COUNTS, "n_best", "count_sum"])
    return own.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_add_up, f"doc_id {doc_id}, {longs}, groups_sha256 string")


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How all documents' tokens correspond between a byte-level vocabulary of 50,000 and 32,000 pieces."""
    return token_links(read_table(spark, tables_dir, "documents"), "byte_bpe_50k.json", "piece_bpe_32k.model")
