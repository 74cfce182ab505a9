"""Token ids of whole texts, encoded word by word.

A tokenizer that drops white space gives a text the ids of its words in order.
``WordEncoder`` uses that: in each batch it encodes every distinct word once and
gathers the ids of the texts from there, and it remembers frequent words between
batches.  Words are looked up in ASCII lower case if the tokenizer lower-cases,
and a word of letters followed by ASCII punctuation as its two parts, which the
tokenizer splits as well.  The last letter must be a common Latin or Cyrillic one:
some others, such as the Turkish dotted capital I, are normalised to a letter and
a mark, which the tokenizer joins to the punctuation.  Whether a tokenizer behaves this way is tested when it
is loaded; one that doesn't encodes whole texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_TOKENIZER = "word_bpe_49k.json"
# Words remembered between batches by each Python worker.
MAX_REMEMBERED = 400_000
# Words given to the tokenizer at once; what it returns takes a hundred times the space of their ids.
WORDS_AT_ONCE = 2_000
# Text encoded at once.
MAX_BATCH_BYTES = 32_000_000

# ASCII punctuation without the apostrophe, which tokenizers may join to letters.
_LETTERS_THEN_MARKS = r"^(\pL*[a-zÀ-ÖØ-öø-ÿА-я])([!-&(-/:-@\[-`{-~]+)$"
_PROBES = ["The end.", "a, b", "Über-all\tx\n\nEND!!", "it's  42% of\r\n(that)", "naïve? 'tis."]


def default_tokenizer() -> str:
    """The word-level vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def _ragged(lists: list[bytes]) -> pa.ListArray:
    """A list array of id runs given as bytes."""
    sizes = np.fromiter((len(x) // 4 for x in lists), dtype=np.int64, count=len(lists))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(lists), dtype=np.uint32)))


class WordEncoder:
    """Encodes Arrow arrays of texts with a ``tokenizers`` vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        self._by_word = all(self._whole(p) == b"".join(map(self._whole, p.lower().split())) for p in _PROBES) and all(
            self._whole(a + b) == self._whole(a) + self._whole(b) for a, b in [("end", "."), ("über", "!?"), ("x", "$$")]
        )

    def _whole(self, text: str) -> bytes:
        return np.asarray(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32).tobytes()

    def _encode_words(self, words: list[str]) -> list[bytes]:
        missing = [w for w in words if w not in self._known]
        fresh = {}
        for at in range(0, len(missing), WORDS_AT_ONCE):
            some = missing[at : at + WORDS_AT_ONCE]
            encoded = self._tokenizer.encode_batch_fast(some, add_special_tokens=False)
            fresh.update((w, np.asarray(e.ids, dtype=np.uint32).tobytes()) for w, e in zip(some, encoded))
        found = [fresh[w] if w in fresh else self._known[w] for w in words]
        if len(self._known) + len(fresh) <= MAX_REMEMBERED:
            self._known.update(fresh)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, and how many each text has.  NULL is an empty text."""
        texts = pc.fill_null(texts, "")
        if not self._by_word:
            runs = [self._whole(t) for t in texts.to_pylist()]
            return np.frombuffer(b"".join(runs), dtype=np.uint32), np.array([len(r) // 4 for r in runs], dtype=np.int64)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary
        # Special tokens are spelled with "<|" and matched before lower-casing.
        lower = pc.if_else(pc.match_substring(distinct, "<|"), distinct, pc.ascii_lower(distinct))
        parts = pc.ascii_split_whitespace(pc.replace_substring_regex(lower, _LETTERS_THEN_MARKS, r"\1 \2"))
        part_codes = parts.flatten().dictionary_encode()
        part_ids = _ragged(self._encode_words(part_codes.dictionary.to_pylist()))
        ids_per_part = part_ids.take(part_codes.indices)
        ends = ids_per_part.offsets.to_numpy()
        word_ids = pa.LargeListArray.from_arrays(pa.array(ends[parts.offsets.to_numpy()]), ids_per_part.flatten())
        gathered = word_ids.take(words.indices)
        ends = gathered.offsets.to_numpy()
        bounds = ends[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return gathered.flatten().to_numpy(zero_copy_only=False), np.diff(bounds)


def bounded(batch: pa.RecordBatch, column: int = 1, max_bytes: int = MAX_BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts hold about ``max_bytes``, or one longer text.

    Arrow keeps the memory of freed arrays; it is given back after every slice.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + max_bytes, side="right")))
        yield batch.slice(at, end - at)
        pa.default_memory_pool().release_unused()
        at = end


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, loaded once per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)
