"""Text statistics for quality filtering, computed one batch of texts at a time."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerstar.llm.batches import (
    Words,
    category_mask,
    to_code_points,
    first_occurrence_mask,
    factorize_rows,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
SHORT_WORD_LETTERS = 3


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute exact counts over each full text. Words are delimited by ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``n_short_words`` (one to three letters)
    - ``n_repeat_words``: words in a repeated word 3-gram, including its first occurrence
    - ``word_chars``: code points in words; ``n_letters``, ``n_capitals`` and ``n_symbols`` count subsets of these
    - ``n_lines``: non-blank lines; ``n_dup_lines`` counts those that duplicate an earlier line
    """
    words = Words.of(texts)
    code_points, offsets = to_code_points(words.vocabulary)

    def count_per_word(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, offsets, dtype=np.int64)

    letter_counts = count_per_word(category_mask("L")[code_points])
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": words.counts,
        "n_distinct_words": words.count(
            first_occurrence_mask(factorize_rows(words.rows, words.ids))
        ),
        "n_short_words": words.total(
            (letter_counts > 0) & (letter_counts <= SHORT_WORD_LETTERS)
        ),
        "n_repeat_words": words.count(_in_repeated_window(words)),
        "word_chars": words.total(pc.utf8_length(words.vocabulary).to_numpy()),
        "n_letters": words.total(letter_counts),
        "n_capitals": words.total(count_per_word(category_mask("Lu")[code_points])),
        "n_symbols": words.total(
            count_per_word(np.isin(code_points, [ord(symbol) for symbol in SYMBOLS]))
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(words.rows[:-last_offset] == words.rows[last_offset:])
    ngram_ids = factorize_rows(
        words.rows[starts],
        *(words.ids[starts + offset] for offset in range(REPEAT_WINDOW))
    )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW):
        mask[repeated_starts + offset] = True
    return mask


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    rows = pc.list_parent_indices(lines_per_text).to_numpy()[has_word]
    is_first = first_occurrence_mask(
        factorize_rows(
            rows, lines.filter(has_word).dictionary_encode().indices.to_numpy()
        )
    )
    return np.bincount(rows, minlength=len(texts)), np.bincount(
        rows[is_first], minlength=len(texts)
    )
