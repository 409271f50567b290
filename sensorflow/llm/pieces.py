"""SentencePiece encoding and decoding by a table of distinct chunks.

SentencePiece marks each space with U+2581.  If no piece of the vocabulary has a
marker after another character, no merge crosses the start of a run of markers,
so a text's ids are those of its marked words, one after the other.  Each task
segments a distinct marked word once and joins the ids back by position.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from pathlib import Path

import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.session import read_table

from .tasks import map_rows

MODEL_FILE = "piece_bpe_32k.model"
MARK = "▁"
#: Chunks and characters of a chunk that a task's table holds at most; when full it starts anew.
TABLE_SIZE, CHUNK_SIZE = 150_000, 64
_CHUNK = re.compile(f"{MARK}+[^{MARK}]*")


class ChunkTable:
    """Encodes texts exactly as the library does, without begin or end ids."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.separable = not any(MARK in p.lstrip(MARK) for p in pieces) and self.processor.encode("a b ﬁ") == [
            *self.processor.encode("a"), *self.processor.encode("b ﬁ")]
        self.mark = self.processor.piece_to_id(MARK)
        self.ids: dict[str, list[int]] = {}

    def encode(self, text: str | None) -> list[int]:
        """Ids of a text; none for a null or empty one."""
        if not text:
            return []
        if not self.separable:
            return self.processor.encode(text)
        chunks = _CHUNK.findall(MARK + text.replace(" ", MARK))
        new = list({c for c in chunks if c not in self.ids})
        if len(self.ids) + len(new) > TABLE_SIZE:
            self.ids, new = {}, list(set(chunks))
        # The library puts a marker before every text, so it gets each chunk without its first one.
        self.ids.update(zip(new, self.processor.encode([c[1:] for c in new], num_threads=1)))
        self.ids[MARK] = [self.mark]
        ids = [i for c in chunks for i in self.ids[c]]
        for c in new:
            if len(c) > CHUNK_SIZE:
                del self.ids[c]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The library's text for the ids."""
        return self.processor.decode(ids) if ids else ""


def encode_texts(docs: DataFrame, model: bytes, decode: bool = False) -> DataFrame:
    """``doc_id``, ``ids`` and, if wished, the text decoded from them.

    Null and empty texts have no ids and decode to the empty text; every row
    gives a row, repeated ones and null ids included.
    """

    def start() -> Callable:
        table = ChunkTable(model)

        def each(key, text):
            ids = table.encode(text)
            return [(key, ids, table.decode(ids))] if decode else [(key, ids)]

        return each

    return map_rows(docs.select("doc_id", "text"), start,
                    "doc_id long, ids array<int>" + ", decoded string" * decode)


def read_model(folder: str, name: str = MODEL_FILE) -> bytes:
    """A vocabulary file's bytes, which the tasks receive with the job."""
    return Path(folder, name).read_bytes()


def digests(encoded: DataFrame) -> DataFrame:
    """Number of ids, and digests of the ids and of the decoded text."""
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def round_trip_query(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode it again and return digests of both."""
    return digests(encode_texts(read_table(spark, folder, "documents"), read_model(tokenizers or tokenizer_folder()),
                                decode=True))


def tokenizer_folder() -> str:
    """The folder of vocabulary files that TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]
