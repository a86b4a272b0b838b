"""Token counts of documents under a SentencePiece model, looked up where the texts lie.

No piece of a vocabulary spans the end of a word or a line, so a text falls into units (a run of
spaces or a line end, with the word behind it) whose token counts add up. They are looked up in
two tiers, and no text or unit leaves its task:

1. a table of frequent units, sent to every task. The words that a vocabulary holds whole are the
   frequent ones of the language it was learnt from, so the table is made from the vocabulary alone;
2. the task's own cache, for every other unit that it has encoded before.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from postlens.sources.tables import read_table

SPACE = "▁"  # stands for a space inside models
UNIT = re.compile(r"\x20+[^\x20\n]*|\n[^\x20\n]*")
CACHE_BYTES = 128 << 20
ENTRY_BYTES = 150  # of a cached unit, beside its characters


def encoded_length(model: SentencePieceProcessor, unit: str) -> int:
    """Tokens of a unit inside a text: a line end before it keeps off the space that starts a text."""
    return len(model.encode("\n" + unit)) - 2


def frequent_units(model: SentencePieceProcessor) -> dict[str, int]:
    """Token count of every word that the vocabulary holds whole, after a space and after a line end."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    if any("\n" in piece or SPACE in piece.lstrip(SPACE) for piece in pieces):
        raise ValueError("the vocabulary has pieces that span words or lines, so words can't be counted one by one")
    words = [piece.replace(SPACE, " ") for piece in pieces if piece.startswith(SPACE)]
    return {unit: encoded_length(model, unit) for word in words for unit in (word, "\n" + word.lstrip(" "))}


class UnitLengths(dict):
    """Token count of any unit: that of the shared table, or else one that is kept within bounds."""

    def __init__(self, frequent: dict[str, int], model: SentencePieceProcessor) -> None:
        super().__init__(frequent)
        self.frequent, self.model, self.room = frequent, model, CACHE_BYTES

    def __missing__(self, unit: str) -> int:
        if self.room < 0:
            self.clear()
            self.update(self.frequent)
            self.room = CACHE_BYTES
        self.room -= ENTRY_BYTES + len(unit)
        length = self[unit] = encoded_length(self.model, unit)
        return length

    def of_text(self, text: str | None) -> int:
        """Tokens of a whole text; its units come one by one, so memory doesn't grow with their number."""
        units = UNIT.finditer(" " + text.replace(SPACE, " ")) if text else ()
        return sum(map(self.__getitem__, map(itemgetter(0), units)))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens that SentencePiece gives for the whole text.

    Begin and end marks aren't counted, and their names inside a text are ordinary text. A null or empty text
    has no tokens. Other columns stay; one named ``n_tokens`` is replaced. The model file is read once,
    by the driver.
    """
    with open(model_file, "rb") as file:
        proto = file.read()
    shared = docs.sparkSession.sparkContext.broadcast((proto, frequent_units(SentencePieceProcessor(model_proto=proto))))

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        proto, frequent = shared.value
        lengths = UnitLengths(frequent, SentencePieceProcessor(model_proto=proto))
        for texts in batches:
            yield pa.array([lengths.of_text(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", tokens("text"))


def document_token_counts(spark: SparkSession, tables_dir: str, model_file: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than a context of ``limit``.

    The model is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names, unless given.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(read_table(spark, tables_dir, "documents"), model_file)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
