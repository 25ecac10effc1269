"""Counts tokens without encoding: most words are one token, and that can be proved beforehand.

Byte-pair merging can fail to reach a vocabulary entry even when the whole word
is one, so every entry is encoded once by the tokenizer, and only those that
come back as a single token count as proven. In a text, a proven word counts as
one; only the other words are merged.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.pretokens import MARKS, STABLE, Merger, WordMemo, byte_characters
from tidemark.llm.tasks import shards
from tidemark.sources.tables import spread


def prove_whole_words(tokenizer: Tokenizer) -> frozenset[str]:
    """The vocabulary's words that the tokenizer encodes, standing alone, as exactly one token."""
    suffix = json.loads(tokenizer.to_str())["model"]["end_of_word_suffix"] or ""
    as_bytes = {c: b for b, c in enumerate(byte_characters())}
    words = []
    for entry in tokenizer.get_vocab(with_added_tokens=False):
        if entry.endswith(suffix):
            found = bytes(as_bytes.get(c, 0) for c in entry.removesuffix(suffix))
            words.append(found.decode("utf-8", "replace"))
    encoded = tokenizer.encode_batch(words, add_special_tokens=False)
    return frozenset(w for w, e in zip(words, encoded) if len(e.ids) == 1 and w.isalpha() and w == w.lower())


class TokenCounter:
    """Token counts of whole texts for tokenizers that merge within words and drop white space.

    The counts are those of ``encode(text, add_special_tokens=False)`` without
    truncation or padding; strings of special tokens inside a text count as the
    tokenizer counts them.
    """

    def __init__(self, tokenizer_json: str, whole_words: frozenset[str]) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole_words, self.merger = whole_words, Merger(self.tokenizer)
        self.tails = WordMemo(self.encoded)
        self.words = WordMemo(self._word)

    def encoded(self, text: str) -> int:
        """The count that encoding the text gives."""
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _word(self, word: str) -> int:
        stem = word.rstrip(MARKS)
        small = stem.lower()
        if not small.isalpha() or not stem.isascii() and max(stem) > STABLE:
            return self.encoded(word)
        if len(stem) < len(word):
            return self.words[stem] + self.tails[word[len(stem):]]
        return 1 if small in self.whole_words else len(self.merger.merge(small))

    def count(self, text: str) -> int:
        return sum(map(self.words.__getitem__, text.split(" ")))


@lru_cache(maxsize=1)
def shared_counter(tokenizer_json: str, whole_words: frozenset[str]) -> TokenCounter:
    """One counter per Python worker, so later tasks find the words of earlier ones."""
    return TokenCounter(tokenizer_json, whole_words)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` per row of ``docs``: UTF-8 length and token count of the whole text.

    Null counts as empty, which has no tokens. Ids may be null or repeat; other
    columns are not read. The tokenizer file is read once, here, and has to be
    one that lower-cases, drops white space and merges within words.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        setup = file.read()
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((setup, prove_whole_words(Tokenizer.from_str(setup))))
    rows = spread(docs).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(*shared.value)
        for batch in shards(batches, "text"):
            texts = batch.column("text")
            counts = [counter.count(t.as_py()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.binary_length(texts).cast(pa.int64()), pa.array(counts, pa.int64())],
                ["id", "n_bytes", "n_tokens"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
