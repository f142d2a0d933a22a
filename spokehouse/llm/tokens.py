"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from spokehouse.llm.batches import lengths_to_offsets, concat_ranges, slice_batches
from spokehouse.llm.corpus import select_texts
from spokehouse.llm.words import NON_SPACE, Words

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

SLICE_BYTES = 6 << 20
TEXTS_PER_CALL = 100

# A task's cache of encoded words is cleared once it exceeds this size.
CACHE_BYTES = 32 << 20

# Latin letters with optional trailing punctuation. Apostrophes are excluded because they can start a contraction.
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
PUNCTUATION = '!"#$%&()*+,./:;?-'
PLAIN_WORD = f"^[{LATIN_LETTERS}]+[{PUNCTUATION}]*$"


class TextEncoder:
    """Encodes each text by passing it to the tokenizer in full."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        batches = (
            texts[start : start + TEXTS_PER_CALL].to_pylist()
            for start in range(0, len(texts), TEXTS_PER_CALL)
        )
        encode = self.tokenizer.encode_batch_fast
        return _flatten_token_ids(
            encoding.ids
            for batch in batches
            for encoding in encode(batch, add_special_tokens=False)
        )


class WordEncoder(TextEncoder):
    """Encodes each distinct word once, reusing the cached ids across differences in case and trailing punctuation.

    Matches :class:`TextEncoder` if the tokenizer lowercases, drops whitespace and splits letters from punctuation.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(normalize(letter))[0][0]
            for letter in LATIN_LETTERS
        }
        self._words, self._letters, self._others = map(
            _TextCache, (self._encode_words, self._encode_letters, self._encode_others)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.split(texts, NON_SPACE)
        encoded = self._words.look_up(words.strings())
        offsets = (
            lengths_to_offsets(pc.binary_length(encoded).to_numpy())[words.bounds]
            // ID_TYPE.itemsize
        )
        return np.frombuffer(encoded.buffers()[2], ID_TYPE, offsets[-1]), np.diff(
            offsets
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD)
        letters = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(words, PUNCTUATION)), ""
        )
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, LATIN_LETTERS), words)
        return pc.binary_join_element_wise(
            self._letters.look_up(letters), self._others.look_up(remainders), b""
        )

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        """Encode letter-only words directly with the model, as the tokenizer would neither split nor compose them."""
        tokenize = self.tokenizer.model.tokenize
        normalized = (
            word.translate(self._spelling)
            for word in words.to_numpy(zero_copy_only=False)
        )
        return _to_binary_array(
            *_flatten_token_ids(
                [token.id for token in tokenize(word)] for word in normalized
            )
        )

    def _encode_others(self, texts: pa.Array) -> pa.Array:
        return _to_binary_array(*super().encode(texts))


class _TextCache:
    """Caches the result of a vectorized function for each distinct input string."""

    def __init__(self, function: Callable[[pa.Array], pa.Array]):
        self._function = function
        self._forget()

    def look_up(self, texts: pa.Array) -> pa.Array:
        if self._texts.nbytes + self._results.nbytes > CACHE_BYTES:
            self._forget()
        n_cached = len(self._texts)
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._texts, texts]))
        self._texts = dict_encoded.dictionary
        if len(self._texts) > n_cached:
            self._results = pa.concat_arrays(
                [self._results, self._function(self._texts[n_cached:])]
            )
        return self._results.take(dict_encoded.indices[n_cached:])

    def _forget(self) -> None:
        self._texts, self._results = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Return ``(doc_id, piece, start, length, ids)``, with the token ids encoded as little-endian uint32.

    ``end_id`` is appended to each document, so a null or empty text yields only that id. Only documents longer
    than ``max_tokens`` are split, into full-length pieces and a remainder. ``tokenizer_path`` is read on the
    driver. ``by_word`` is several times faster; see :class:`WordEncoder` for compatible tokenizers.
    """
    if max_tokens < 1:
        raise ValueError("a sequence must have room for a token")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in slice_batches(batches, SLICE_BYTES):
            encoder = encoder or (WordEncoder if by_word else TextEncoder)(
                Tokenizer.from_str(tokenizer_json.value)
            )
            ids, sizes = encoder.encode(batch["text"])
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, np.cumsum(sizes), end_id),
                sizes + 1,
                max_tokens,
            )

    return select_texts(docs).mapInArrow(tokenize_partition, PIECES_SCHEMA)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    """Split documents into pieces of at most ``max_tokens``, given their concatenated ids and token counts."""
    piece_counts = -(-sizes // max_tokens)
    doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(sizes[doc_indices] - piece_indices * max_tokens, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": _to_binary_array(ids, lengths),
        }
    )


def _flatten_token_ids(id_lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = array("I"), array("q")
    for id_list in id_lists:
        ids.fromlist(id_list)
        lengths.append(len(id_list))
    return np.asarray(ids, ID_TYPE), np.asarray(lengths)


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = pa.array(
        lengths_to_offsets(lengths) * ID_TYPE.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)]
    )
