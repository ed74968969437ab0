"""Token counts of whole texts without keeping any tokens."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A single space between two visible characters. Subword tokenizers attach such a
# space to the word after it and never join the word before it to what follows, so
# the counts of the two sides add up.
SAFE_BOUNDARY = re.compile(r" (?=\S)(?<=\S )")
BATCH_CHARS = 1 << 20
CACHED_WORDS = 500_000


def _encoder(file_name: str, content: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to their token counts, by the library that owns the file."""
    if file_name.endswith(".json"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        own = Tokenizer.from_str(content.decode())
        own.no_truncation()
        own.no_padding()
        return lambda texts: [len(e) for e in own.encode_batch(texts, add_special_tokens=False)]
    if file_name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(e) for e in pieces.encode(texts, num_threads=1)]
    raise ValueError(f"not a tokenizer file (.json or .model): {file_name}")


def _by_size(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts in groups of about ``BATCH_CHARS`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


class TokenCounter:
    """Counts tokens of texts; remembers the counts of words it has met."""

    def __init__(self, file_name: str, content: bytes):
        self._count = _encoder(file_name, content)
        # sentencepiece itself puts a space before each text.
        self._space = "" if file_name.endswith(".model") else " "
        self._known: dict[str, int] = {}

    def __call__(self, texts: list[str]) -> list[int]:
        return [n for group in _by_size(texts) for n in self._group(group)]

    def _group(self, texts: list[str]) -> list[int]:
        known = self._known
        if len(known) > CACHED_WORDS:
            known.clear()
        cut = [SAFE_BOUNDARY.split(t) for t in texts]
        heads = self._count([parts[0] for parts in cut])
        new = list({w for parts in cut for w in parts[1:] if w not in known})
        known.update(zip(new, self._count([self._space + w for w in new])))
        return [n + sum(map(known.__getitem__, parts[1:])) for n, parts in zip(heads, cut)]


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text",
                 n_tokens: str = "n_tokens") -> DataFrame:
    """``docs`` with a column ``n_tokens``: tokens of each whole text, no special ones added.

    ``tokenizer`` is the path of a tokenizers ``.json`` or a sentencepiece ``.model``
    file that the driver can open; its content travels with the tasks. NULL and empty
    texts have no tokens. An input column named ``n_tokens`` is replaced.
    """
    with open(tokenizer, "rb") as f:
        content = f.read()

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(tokenizer, content)
        for batch in batches:
            yield pd.Series(counter(list(batch)), dtype="int64")

    return docs.withColumn(n_tokens, counted(F.coalesce(F.col(text), F.lit(""))))
