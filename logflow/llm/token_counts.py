"""Token counts of whole texts, also of those too long to encode in one piece.

A long text is encoded in overlapping chunks with token offsets. Two
neighbouring encodings are spliced at a token boundary that both have and that
is proven stable: the vocabulary has no piece in which a space follows another
character, so no merge ever reaches across the start of a word. Where an
overlap has no such boundary, it is widened and encoded again, up to the whole
rest of the text if need be. Counts are those of the library on the whole text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

#: Texts of up to so many characters are encoded whole; longer ones in chunks of that size.
CHUNK, OVERLAP = 65_536, 256
_TEXTS_AT_ONCE = 200


def splits_at_words(processor) -> bool:
    """Whether no piece of a sentencepiece vocabulary crosses from a character into a following space."""
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    return not any(re.search("[^▁]▁", piece) for piece in pieces)


def _boundaries(processor, text: str, at: int, end: int) -> list[int]:
    """Where the tokens of ``text[at:end]`` begin, as positions in ``text``, and where the last one ends."""
    offsets = processor.encode(text[at:end], return_type="offset_mapping")["offsets"]
    return [at + begin for begin, _ in offsets] + [min(end, len(text))]


def count_long(processor, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of one text, encoded in chunks."""
    total, counted_from, start = 0, 0, 0
    left = _boundaries(processor, text, 0, chunk + overlap)
    while start + chunk + overlap < len(text):
        following, width = start + chunk, overlap
        right = _boundaries(processor, text, following, following + chunk + overlap)
        while True:
            common = set(left[:-1]).intersection(right[:-1]) - {following}
            seam = min((b for b in common if text[b] == " " and text[b - 1] != " "), default=None)
            if seam is not None or start + chunk + width >= len(text):
                break
            width *= 2
            left = _boundaries(processor, text, start, start + chunk + width)
            right = _boundaries(processor, text, following, following + chunk + width)
        if seam is None:  # the left encoding has reached the end of the text
            break
        total += sum(counted_from <= b < seam for b in left[:-1])
        counted_from, start, left = seam, following, right
    return total + sum(counted_from <= b for b in left[:-1])


def token_counts(docs: DataFrame, model: str, folder: str | None = None, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every text.

    ``model`` is a sentencepiece file in ``folder``, by default the one that
    TOKENIZER_DIR names on each machine. Null and empty texts have no bytes and
    no tokens. No special tokens are added, and their names in a text are
    ordinary characters. Other columns are ignored; repeated rows are counted each.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(
            model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], model)
        )
        cuts = splits_at_words(processor)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.slice(at, _TEXTS_AT_ONCE)
                texts = part["text"].to_pylist()
                long = [cuts and len(text) > CHUNK for text in texts]
                whole = iter(processor.encode([t for t, x in zip(texts, long) if not x], return_type="numpy"))
                tokens = [count_long(processor, t) if x else len(next(whole)) for t, x in zip(texts, long)]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], part["n_bytes"], pa.array(tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
                )

    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return texts.mapInArrow(counts, schema).withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents with a vocabulary of 32,000 pieces."""
    return token_counts(read_table(spark, tables_dir, "documents"), "piece_bpe_32k.model")
