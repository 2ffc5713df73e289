"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import os
import re
import string
import struct
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerstar.llm.batches import (
    Columns,
    Words,
    start_offsets,
    map_texts,
    concat_ranges,
)
from ledgerstar.llm.frames import doc_id, text_or_empty

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
ID_TYPE = np.dtype("<u4")

# Limits for each Python worker's cache of encoded words (about 40 MB).
REMEMBERED_WORDS = 300_000
MAX_CACHED_WORD_LENGTH = 40

# Latin, Greek and Cyrillic letters: no two of them compose under Unicode normalisation.
_ALPHABETIC_CHARS = "".join(filter(str.isalpha, map(chr, range(0x530))))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A wrapper around a ``tokenizers`` tokenizer with special tokens, padding and truncation disabled.

    A tokenizer that uses an end-of-word suffix and discards whitespace encodes each word independently
    of context. In that case each word is encoded once and cached, giving the same ids about ten times
    as fast. A *plain* word (letters plus trailing punctuation) is cached as a lowercase stem and a
    separate suffix. The tokenizer is probed to find the characters for which this preserves the ids.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._remembered: dict[bytes, bytes] = {}
        probe = " One  two,\tthree's\n4\x0b5\x0c-\r- "
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._words_are_independent = bool(
            getattr(self._model, "end_of_word_suffix", None)
            and self._tokenizer.normalizer
            and self._tokenizer.pre_tokenizer
            and not any(
                token.isalpha() or len(token.split()) != 1 for token in added_tokens
            )
            and self._ids(probe)
            == [token for word in probe.split() for token in self._ids(word)]
        )
        if self._words_are_independent:
            self._spellings = self._plain_letters()
            punct = (
                c
                for c in string.punctuation
                if self._pieces(f"a{c}{c}") == ["a", c + c]
            )
            punct = "".join(f"\\{c}" for c in punct if c not in "".join(added_tokens))
            self._stem = re.compile(f"[{''.join(map(chr, self._spellings))}]+")
            self._plain_word = f"^(?P<stem>{self._stem.pattern})(?P<ending>{f'[{punct}]*' if punct else ''})$"

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._words_are_independent:
            ids_per_text = [
                np.array(self._ids(text), ID_TYPE) for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), np.array(
                [len(ids) for ids in ids_per_text]
            )
        words = Words.of(texts)
        stems, suffixes = pc.extract_regex(words.vocabulary, self._plain_word).flatten()
        parts = pa.concat_arrays(
            [
                pc.coalesce(pc.utf8_lower(stems), words.vocabulary),
                suffixes.fill_null(""),
            ]
        )
        parts = parts.dictionary_encode()
        encoded = self._recall(
            parts.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        )
        sizes = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_TYPE.itemsize
        )
        parts_by_word = parts.indices.to_numpy().reshape(2, -1).T
        part_ids = parts_by_word[words.ids].ravel()
        ids = np.frombuffer(b"".join(encoded), ID_TYPE)[
            concat_ranges(start_offsets(sizes)[part_ids], sizes[part_ids])
        ]
        return ids, words.total(sizes[parts_by_word].sum(axis=1))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _pieces(self, text: str) -> list[str]:
        """Normalise and pre-tokenize ``text`` into the strings that the tokenizer's model receives."""
        normalised = self._tokenizer.normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                normalised
            )
        ]

    def _plain_letters(self) -> dict[int, str]:
        """Map letters to their normalised form, if they never split a word and normalise case-insensitively."""
        translation_table = {}
        for letter, lower in zip(
            _ALPHABETIC_CHARS,
            pc.utf8_lower(pa.array(list(_ALPHABETIC_CHARS))).to_pylist(),
        ):
            normalised = "".join(self._pieces(lower))
            if normalised and self._pieces(f"{letter}a{letter}") == [
                f"{normalised}a{normalised}"
            ]:
                translation_table[ord(letter)] = normalised
        return translation_table

    def _recall(self, words: list[bytes]) -> list[bytes]:
        if len(self._remembered) > REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            self._remembered = dict(
                islice(self._remembered.items(), REMEMBERED_WORDS // 2)
            )
        return [
            ids or self._learn(word)
            for word, ids in zip(words, map(self._remembered.get, words))
        ]

    def _learn(self, word: bytes) -> bytes:
        text = word.decode()
        if self._stem.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(text.translate(self._spellings))
            ]
        else:
            ids = self._ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self._remembered[word] = packed
        return packed


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = SEQUENCE_TOKENS,
    eod_token_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian 32-bit integers. Each document is tokenized in full and terminated with
    ``eod_token_id``, so null or empty text yields one token. Only documents longer than ``max_tokens``
    are split, and only the last piece may be shorter. Duplicate rows produce duplicate pieces. The
    tokenizer file is read on the driver and shipped to the executors.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        ids, counts = _get_worker_encoder(definition).encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), eod_token_id)
        counts = counts + 1
        n_pieces = -(-counts // max_tokens)
        rows = np.repeat(np.arange(len(counts)), n_pieces)
        pieces = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        starts = pieces * max_tokens
        lengths = np.minimum(counts[rows] - starts, max_tokens)
        offsets = np.append(start_offsets(lengths), len(ids)) * ID_TYPE.itemsize
        packed = pa.Array.from_buffers(
            pa.large_binary(),
            len(rows),
            [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
        )
        doc_ids = pc.take(batch["doc_id"], rows)
        return {
            "doc_id": doc_ids,
            "piece": pieces,
            "start": starts,
            "length": lengths,
            "ids": packed,
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(
        docs.select(doc_id(), text_or_empty().alias("text")), tokenize_batch, schema
    )
