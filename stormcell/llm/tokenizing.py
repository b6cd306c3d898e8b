"""Batch text tokenization, using a vocabulary file from the ``tokenizers`` library."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stormcell.llm.ragged import RaggedArray
from stormcell.llm.text import is_word_byte, word_spans

_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*,.:;?'))
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 256


class Encoder:
    """A tokenizer that is loaded once on the driver and broadcast to the executors.

    Use ``by_word`` only with vocabularies that drop whitespace and never merge across it or from a letter to
    punctuation. Each distinct word is then encoded once and cached, which gives the same ids many times faster.
    """

    def __init__(self, spark: SparkSession, path: str, by_word: bool = False):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self.dtype = np.dtype("<u2" if len(self._ends_word) <= 1 << 16 else "<u4")
        self._by_word = by_word
        # Python workers reuse broadcast values, so the word cache persists across tasks.
        self._state = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text, without special tokens. A null text yields an empty row."""
        if not self._by_word:
            return self._as_rows(self._encoded(texts.fill_null("").to_pylist()))
        words, offsets = _pre_tokenize(RaggedArray.of_bytes(texts))
        dict_array = words.dictionary_encode()
        word_tokens = self._as_rows(self._remembered(dict_array.dictionary)).take(
            dict_array.indices.to_numpy()
        )
        return RaggedArray(word_tokens.values, word_tokens.offsets[offsets])

    def _remembered(self, distinct_words: pa.Array) -> list[bytes]:
        _, cache = self._state.value
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(cache.get, words))
        misses = [i for i, ids in enumerate(encoded) if ids is None]
        alphabetic = [i for i in misses if words[i].isalpha()]
        batches = [
            alphabetic[start : start + _WORDS_PER_CALL]
            for start in range(0, len(alphabetic), _WORDS_PER_CALL)
        ]
        for indices in batches + [[i] for i in misses if not words[i].isalpha()]:
            for i, ids in zip(
                indices, self._encoded_together([words[i] for i in indices])
            ):
                encoded[i] = ids
                if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                    cache[words[i]] = ids
        return encoded

    def _encoded_together(self, words: list[str]) -> list[bytes]:
        """Encode words in one call, halving the cost, if the result can be split on end-of-word tokens."""
        if len(words) > 1 and self._ends_word.any():
            (ids,) = self._encoded([" ".join(words)])
            ends = (
                np.flatnonzero(self._ends_word[np.frombuffer(ids, self.dtype)]) + 1
            ) * self.dtype.itemsize
            if len(ends) == len(words):
                return [ids[start:end] for start, end in pairwise([0, *ends.tolist()])]
        return self._encoded(words)

    def _encoded(self, texts: list[str]) -> list[bytes]:
        tokenizer, _ = self._state.value
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        return [np.array(encoding.ids, self.dtype).tobytes() for encoding in encodings]

    def _as_rows(self, encoded: list[bytes]) -> RaggedArray:
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // self.dtype.itemsize
        )
        return RaggedArray.of_lengths(
            np.frombuffer(b"".join(encoded), self.dtype), lengths
        )


def _pre_tokenize(text_bytes: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts and each text's word offset, splitting punctuation from a preceding letter."""
    data = text_bytes.values
    is_word_start = np.zeros(len(text_bytes.values), bool)
    after_letters = 1 + np.flatnonzero(
        ((data[:-1] | 0x20) - ord("a") < 26) & (data[1:] > 0x20) & (data[1:] < 0x40)
    )
    is_word_start[after_letters] = _IS_PUNCTUATION[data[after_letters]]
    is_word_start[word_spans(text_bytes)[0].values] = True
    in_word = is_word_byte(data)
    words = RaggedArray(
        data[in_word], np.flatnonzero(np.append(is_word_start[in_word], True))
    )
    return (
        words.to_binary().view(pa.string()),
        text_bytes.positions(is_word_start).offsets,
    )
