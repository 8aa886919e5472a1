"""Token ids of whole texts, by the tokenizers library.

Words repeat far more often than texts, so a column of texts is cut at its
spaces, every distinct word is encoded once, and the ids are put together with
numpy.  Byte-level tokenizers never join characters across such a cut; the few
texts where white space surrounds a space, and all texts of other tokenizers,
are encoded whole.
"""

from __future__ import annotations

import functools
import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

from territoria.llm.tables import gather_runs

# How byte-level tokenizers split a text before they merge bytes.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SPACES = r"\s\x0b\x1c-\x1f\x{85}\p{Z}"
UNSAFE_SPACE = rf"[{SPACES}] ([{SPACES}]|$)"
REMEMBERED = 300_000


class PieceEncoder:
    """Encodes distinct strings, each on its own, and remembers them while there
    is room.  `token_bytes` says how many bytes of a string each id stands for."""

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray):
        self.tokenizer, self.token_bytes = tokenizer, token_bytes
        self.known = pa.array([], pa.large_string())
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each has."""
        place = pc.index_in(pieces, value_set=self.known)
        new = pieces.filter(place.is_null())
        words = new.to_pylist()
        coded = self.tokenizer.encode_batch_fast([words[k:k + 5_000] for k in range(0, len(words), 5_000)],
                                                 is_pretokenized=True, add_special_tokens=False)
        ids = np.concatenate([self.ids, *[np.array(c.ids, np.uint32) for c in coded]])
        ends = np.cumsum(self.token_bytes[ids[len(self.ids):]])
        cuts = np.searchsorted(ends, np.cumsum(pc.binary_length(new).to_numpy()), side="right")
        lengths = np.concatenate([self.lengths, np.diff(cuts, prepend=0)])
        codes = place.fill_null(-1).to_numpy().astype(np.int64)
        codes[codes < 0] = np.arange(len(self.known), len(lengths))
        flat = gather_runs(ids, np.cumsum(lengths) - lengths, lengths, codes)
        if len(self.known) < REMEMBERED:
            self.known = pa.concat_arrays([self.known, new])
            self.ids, self.lengths = ids, lengths
        return flat, lengths[codes]


def encode_mixed(texts: pa.Array, apart: np.ndarray, whole, by_word) -> tuple[np.ndarray, np.ndarray]:
    """Encode the texts marked `apart` with `whole` and the others with `by_word`."""
    if not apart.any():
        return by_word(texts)
    runs: list = [None] * len(texts)
    for mask, encode in ((apart, whole), (~apart, by_word)):
        ids, ends = encode(texts.filter(pa.array(mask)))
        for k, run in zip(np.flatnonzero(mask), np.split(ids, ends[:-1])):
            runs[k] = run
    return np.concatenate(runs), np.cumsum([len(r) for r in runs])


def flat_ids(coded: list) -> tuple[np.ndarray, np.ndarray]:
    ids = [c.ids for c in coded]
    return np.fromiter(itertools.chain.from_iterable(ids), np.uint32), np.cumsum([len(i) for i in ids], dtype=np.int64)


class TextEncoder:
    """Encodes columns of texts with the tokenizer file at `path`, which every
    executor must be able to read.  Names of special tokens are ordinary text."""

    def __init__(self, path: str):
        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        kind = str(self.whole.pre_tokenizer)
        self.by_word = (self.whole.normalizer is None and kind.startswith("ByteLevel(")
                        and "add_prefix_space=False" in kind and "use_regex=True" in kind)
        parts = Tokenizer(self.whole.model)
        parts.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        vocab = self.whole.get_vocab(with_added_tokens=False)
        token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        token_bytes[list(vocab.values())] = list(map(len, vocab))
        self.pieces = PieceEncoder(parts, token_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of `texts` (no nulls) in a row, and where each text's ids end."""
        if not self.by_word:
            return self._encode_whole(texts)
        unsafe = np.asarray(pc.match_substring_regex(texts, UNSAFE_SPACE), bool)
        return encode_mixed(texts, unsafe, self._encode_whole, self._encode_words)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flat_ids(self.whole.encode_batch_fast(texts.to_pylist(), add_special_tokens=False))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        split = pc.split_pattern(texts, " ")
        cuts = np.asarray(split.offsets, np.int64)
        cuts = cuts - cuts[0]
        coded = split.flatten().dictionary_encode()
        words, codes = coded.dictionary, np.array(coded.indices, np.int64)
        # Plain words are split together; each starts at a piece with a space.
        # Words around other white space, and those that open a text, go alone.
        plain = ~np.asarray(pc.match_substring_regex(words, rf"^$|[{SPACES}]"), bool)
        opening, place = np.unique(codes[cuts[:-1]], return_inverse=True)
        alone = [" " + w for w in words.filter(pa.array(~plain)).to_pylist()] + words.take(opening).to_pylist()
        together = words.filter(pa.array(plain)).to_pylist()
        pieces = SPLIT.findall(" " + " ".join(together)) if together else []
        apart = [SPLIT.findall(w) for w in alone]
        count, split_together = len(together), len(pieces)
        pieces.extend(itertools.chain.from_iterable(apart))
        pieces = pa.array(pieces, pa.large_string())
        opens = np.asarray(pc.starts_with(pieces[:split_together], " "), bool)
        owner = np.concatenate([np.cumsum(opens) - 1, np.repeat(np.arange(count, count + len(alone)),
                                                                [len(p) for p in apart])])
        number = np.empty(len(words), np.int64)
        number[plain], number[~plain] = np.arange(count), np.arange(count, len(words))
        codes = number[codes]
        codes[cuts[:-1]] = len(words) + place
        distinct = pieces.dictionary_encode()
        flat, sizes = self.pieces.encode(distinct.dictionary)
        order = distinct.indices.to_numpy()
        flat = gather_runs(flat, np.cumsum(sizes) - sizes, sizes, order)
        lengths = np.bincount(owner, sizes[order], count + len(alone)).astype(np.int64)
        ids = gather_runs(flat, np.cumsum(lengths) - lengths, lengths, codes)
        return ids, np.cumsum(lengths[codes])[cuts[1:] - 1]


@functools.lru_cache(1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a worker process; its next tasks use it again.  Spark runs a
    task on each core, so the library needs no further threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(path)


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put `end_id` after each text's ids."""
    return np.insert(ids, ends, np.uint32(end_id)), ends + np.arange(1, len(ends) + 1)
