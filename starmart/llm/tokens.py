"""Token ids of whole texts with a public tokenizer file.

Every tokenizer of the BPE family splits a text into words before it merges
bytes, and never merges across a word border.  The ids of a text are therefore
the ids of its words in order, and words repeat: each Python worker keeps the
ids of the words it has met twice, and other words go through the tokenizer.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Words kept per Python worker; about 160 bytes each. Further words are encoded each time they occur.
WORDS_KEPT = 300_000
#: Bytes that tell whether a word was met before, by its hash; most words of a corpus occur only once.
_MARKS = 1 << 21

# A word of Western European letters, and the ASCII marks that follow it.
_PLAIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-^`{-~]*)")
_SPACES_OR_ZERO = re.compile(r"\s\s|\0")
_WORD_START = re.compile(r"(?= \S)")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Word -> its token ids as little-endian unsigned 32-bit integers; missing words are encoded on first use."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        #: Vocabularies with word ends drop white space and case; the others keep both.
        self.drops_space = bool(self.model.end_of_word_suffix)
        self.met = bytearray(_MARKS)

    def __missing__(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        letters, marks = plain.groups() if plain else ("", "")
        known_as = letters.lower() if self.drops_space else letters
        if not plain:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        elif known_as != word:  # no token crosses from letters to marks, and the word alone is mostly known
            ids = self[known_as] + (self[marks] if marks else b"")
        else:
            ids = self._merged(word)
        if len(self) < WORDS_KEPT:
            mark = hash(word) % _MARKS
            if self.met[mark]:
                self[word] = ids
            self.met[mark] = 1
        return ids

    def _merged(self, part: str) -> bytes:
        """Ids of a text that the tokenizer treats as one word, straight from its merge model."""
        letters = part.replace(" ", _BYTE_LETTERS[32]) if part.isascii() else part.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return _packed([t.id for t in self.model.tokenize(letters)])

    def words(self, text: str) -> list[str]:
        """``text`` cut where no token can cross: at spaces, which stay with the word after them if ids keep them."""
        if self.drops_space:
            return text.replace("\n", " ").split(" ")
        if _SPACES_OR_ZERO.search(text):
            return _WORD_START.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self.words(text)))


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """This worker's words for one tokenizer file."""
    return WordIds(path)


def packed_end(end_id: int | None) -> bytes:
    """The id that ends each text, as the ids of words are written; nothing for None."""
    return b"" if end_id is None else _packed([end_id])


def token_ids(text: Column, tokenizer: str, end_id: int | None = None) -> Column:
    """The ids of a text column as binary, little-endian unsigned 32-bit, with ``end_id`` after each text.

    ``tokenizer`` is the path of a tokenizers JSON file that every executor can
    read.  A null text counts as empty.
    """
    end = packed_end(end_id)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = word_ids(tokenizer)
        for texts in batches:
            for i in range(0, len(texts), 500):  # ids take more room than text, so few at a time
                yield pd.Series([ids.encode(t) + end for t in texts.iloc[i: i + 500]], dtype=object)

    # filters on the ids would otherwise be planned with a second encoding of their own
    return encode.asNondeterministic()(F.coalesce(text, F.lit("")))


def cut_pieces(ids: DataFrame, key: str, ids_col: str, size: int) -> DataFrame:
    """One row per piece of at most ``size`` ids: ``key``, piece, start, length, ids.

    Only documents longer than ``size`` are cut; all their pieces are full but the
    first, which takes the remainder.  Documents without ids give no row.
    """
    n = F.expr("CAST(octet_length(_ids) DIV 4 AS BIGINT)")
    first = (n - 1) % size + 1
    return (
        ids.select(F.col(key), F.col(ids_col).alias("_ids"))
        .where(F.octet_length("_ids") > 0)
        .select(key, "_ids", first.alias("_first"),
                F.explode(F.sequence(F.lit(0), F.ceil(n / size).cast("int") - 1)).alias("piece"))
        .withColumn("start", F.when(F.col("piece") == 0, F.lit(0).cast("long"))
                    .otherwise(F.col("_first") + (F.col("piece") - 1).cast("long") * size))
        .withColumn("length", F.when(F.col("piece") == 0, F.col("_first")).otherwise(F.lit(size).cast("long")))
        .withColumn("ids", F.expr("substring(_ids, CAST(start * 4 + 1 AS INT), CAST(length * 4 AS INT))"))
        .select(key, "piece", "start", "length", "ids")
    )
