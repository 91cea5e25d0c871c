"""Token counts by a two-tier lookup of pre-token lengths, without shuffling any pre-tokens.

Pre-tokens are the words, digits and runs of signs into which a tokenizer cuts a
text; no token crosses them. The lengths of those that the tokenizer's vocabulary
ranks as most frequent are broadcast as a compact table. Each worker encodes others once and keeps their lengths in a
cache of bounded size.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lakeprep.llm.common import text_blocks, text_bytes
from lakeprep.sources.tables import read_input

_CACHED = 500_000
_LONGEST_CACHED = 64

#: How the tokenizers that this module takes apart itself prepare a text.
_NORMALIZER = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]
_SPLIT = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
#: The same split for lower-cased texts within Latin-1, whose letters and digits are fixed.
_LETTERS, _DIGITS, _SPACES = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe", "\t-\r \x85\xa0"
_PRE_TOKENS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_DIGITS}]|[^{_SPACES}{_LETTERS}{_DIGITS}]+")


def pre_tokens(text: str) -> tuple[list[str], list[str]]:
    """What a text is cut into: lower-case pre-tokens, and pieces that only the library can cut.

    The second list has the pieces between white space with characters beyond
    Latin-1, and those that may hold a special token.
    """
    other = []
    if not _plain(text):
        pieces = [(piece.decode(), _plain(piece.decode())) for piece in text.encode().split()]
        other = [piece for piece, plain in pieces if not plain]
        text = " ".join(piece for piece, plain in pieces if plain)
    return _PRE_TOKENS.findall(text.lower()), other


def _plain(text: str) -> bool:
    try:
        return text.isascii() and "<|" not in text or b"<|" not in text.encode("latin-1")
    except UnicodeEncodeError:
        return False


class TokenLengths(dict):
    """Tokens per pre-token: ``known`` ones, and others as they are asked for.

    Pieces for the library are kept under their text with a leading space, which
    no pre-token has.
    """

    def __init__(self, definition: str, known: dict[str, int]) -> None:
        super().__init__(known)
        self.known, self.tokenizer = known, Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.visible = {c: to_bytes(chr(c))[0][0] for c in range(256)}

    def __missing__(self, text: str) -> int:
        if text[0] == " ":
            number = len(self.tokenizer.encode(text[1:], add_special_tokens=False))
        else:
            number = len(self.model.tokenize(text.translate(self.visible)))
        if len(text) <= _LONGEST_CACHED:
            if len(self) >= _CACHED:
                self.clear()
                self.update(self.known)
            self[text] = number
        return number

    def count(self, text: bytes) -> int:
        """Tokens of a whole text."""
        total = 0
        for block in text_blocks(text):
            own, other = pre_tokens(block.decode())
            total += sum(map(self.__getitem__, own)) + sum(self[" " + piece] for piece in other)
        return total


@cache
def _worker_lengths(shared: int, table: Broadcast) -> TokenLengths:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenLengths(*table.value)


def frequent_pre_tokens(tokenizer: Tokenizer, most: int) -> list[str]:
    """The ``most`` frequent pre-tokens of the texts on which the tokenizer was trained.

    Its vocabulary lists them in that order: a word gets an entry of its own
    earlier the more often it occurs. No documents are read for it.
    """
    entries = sorted(tokenizer.get_vocab(with_added_tokens=False).items(), key=lambda entry: entry[1])
    words = (entry.removesuffix("</w>") for entry, _ in entries if entry.endswith("</w>"))
    return [word for word in words if word.isascii() and pre_tokens(word) == ([word], [])][:most]


def token_count(docs: DataFrame, tokenizer_file: str, text_col: str = "text", most_frequent: int = 1 << 15) -> Column:
    """Tokens of each whole text as the tokenizers library counts them; NULL counts as empty.

    The file must describe a lower-casing word tokenizer with word ends.

    No begin, end or other added tokens are counted, and nothing is cut or
    padded. A special token's own string inside a text counts as that token.
    ``most_frequent`` bounds the broadcast table.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    recipe = json.loads(definition)
    if recipe["normalizer"].get("normalizers") != _NORMALIZER or recipe["pre_tokenizer"]["pretokenizers"][0]["pattern"] != {"Regex": _SPLIT}:
        raise ValueError(f"{tokenizer_file} prepares texts in a way that this count doesn't know")
    lengths = TokenLengths(definition, {})
    known = {piece: lengths[piece] for piece in frequent_pre_tokens(lengths.tokenizer, most_frequent)}
    table = docs.sparkSession.sparkContext.broadcast((definition, known))

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        lengths = _worker_lengths(id(table), table)
        return pa.array([lengths.count(text) for text in text_bytes(texts)], pa.int64())

    return count(text_col)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_input(spark, data_dir, "documents")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return docs.select("doc_id", F.coalesce(F.octet_length("text").cast("long"), F.lit(0)).alias("n_bytes"), token_count(docs, file).alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
