"""Tokenize full documents using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from quotemill.llm.arrays import (
    RaggedArray,
    from_binary,
    lengths_to_offsets,
    split_words,
    to_binary,
)
from quotemill.llm.documents import with_text_columns

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE, ID_BYTES = "<u4", 4

TOKENIZE_BATCH_BYTES = 8 << 20

_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class TokenizerSettings:
    """The tokenizer file path (read only on the driver) and the EOS token id appended to each document.

    Special tokens that appear literally in a text are encoded as their ids unless ``specials_as_text`` is set.
    """

    path: str
    end_id: int
    specials_as_text: bool = False

    def encoder(self, spark: SparkSession) -> Callable[[pa.Array], RaggedArray]:
        """Return an executor-side function that encodes each text to token ids and appends the EOS id."""
        # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        broadcast_state = spark.sparkContext.broadcast(
            {"definition": Path(self.path).read_text(encoding="utf-8")}
        )

        def encode(texts: pa.Array) -> RaggedArray:
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = _Encoder(
                    broadcast_state.value["definition"], self.specials_as_text
                )
            ids = broadcast_state.value["encoder"].encode(texts)
            return RaggedArray(
                np.insert(ids.values, ids.offsets[1:], self.end_id),
                lengths_to_offsets(ids.lengths + 1),
            )

        return encode


def with_token_ids(docs: DataFrame, tokenizer: TokenizerSettings) -> DataFrame:
    """Add each document's token ``ids`` and their count, ``doc_tokens``. Null or empty text gets only the EOS id."""
    encode = tokenizer.encoder(docs.sparkSession)

    def tokenize_batch(texts: pa.Array) -> dict:
        ids = encode(texts)
        return {"ids": to_binary(ids), "doc_tokens": ids.lengths}

    return with_text_columns(
        docs, tokenize_batch, "ids binary, doc_tokens long", TOKENIZE_BATCH_BYTES
    )


class _Encoder:
    """Tokenizer wrapper that encodes word by word and caches the ids, provided the tokenizer discards whitespace."""

    def __init__(self, definition: str, specials_as_text: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        probe = " it 's  a\tb\n\n1 2 , ,\r\x0b\x0cé "
        added_tokens = " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._by_word = all(
            np.array_equal(
                self._ids(text),
                np.concatenate([self._ids(word) for word in ["", *text.split()]]),
            )
            for text in (probe, added_tokens)
        )
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._by_word:
            rows = [self._ids(text) for text in texts.to_pylist()]
            return RaggedArray(
                np.concatenate(rows), lengths_to_offsets([len(row) for row in rows])
            )
        unique_words, words = split_words(texts)
        ids = from_binary(
            self._look_up(unique_words.cast(pa.string())).take(words.values), ID_TYPE
        )
        return RaggedArray(ids.values, ids.offsets[words.offsets])

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Look up token ids for distinct words in the LRU cache, encoding any cache misses."""
        word_indices = (
            pc.index_in(self._known["word"], value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._known["ids"], self._encode_words(words.take(misses))]
        ).take(cache_indices)

        cache = pa.concat_batches(
            [
                pa.record_batch({"word": words, "ids": ids}),
                self._known.filter(word_indices < 0),
            ]
        )
        self._known = cache[
            : len(cache) * _CACHE_BYTES // max(cache.nbytes, _CACHE_BYTES)
        ]
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids = [np.empty(0, ID_TYPE)]
        lengths = [np.empty(0, np.int64)]
        for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return to_binary(
            RaggedArray(
                np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))
            )
        )
