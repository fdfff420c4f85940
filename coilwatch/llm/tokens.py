"""Text tokenization with a `tokenizers` vocabulary file."""

import os
from collections.abc import Callable
from functools import partial
from itertools import batched, chain
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from coilwatch.errors import MissingInputError
from coilwatch.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    split_words,
)

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
MAX_REMEMBERED_BYTES = 48 << 20
WORDS_PER_CALL = 512
TOKEN_ID_DTYPE = np.dtype("<u4")

_SPACING_PROBE = " It's 42 ,\t(really)  so .\r\n\n's\x0bCafe \N{COMBINING ACUTE ACCENT}x\x0c?! ! end "
# ASCII, Latin-1 and basic Cyrillic letters. None is a combining character or has context-dependent case folding.
_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, [*range(0xC0, 0x100), *range(0x400, 0x460)]))
)
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = f"^[{_LETTERS}]+[{_PUNCTUATION}]?$"


class Vocabulary:
    """A tokenizer that is broadcast to the executors, so they don't need a local copy of its file.

    `path` defaults to `word_bpe_49k.json` in the directory set by the TOKENIZER_DIR environment variable. No special
    tokens are added, and truncation and padding are disabled.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = (
            Path(path)
            if path
            else Path(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_TOKENIZER_FILE)
        )
        if not file.is_file():
            raise MissingInputError(
                f"there is no tokenizer at {file}; give its path or set TOKENIZER_DIR"
            )
        tokenizer = Tokenizer.from_file(str(file))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.size = tokenizer.get_vocab_size()
        self._encoder_type = (
            _WordEncoder if _ignores_spacing(tokenizer) else _TextEncoder
        )
        # The broadcast size is independent of the corpus. Workers reuse the value and its cached encoder across tasks.
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset into them. Runs on executors."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = self._encoder_type(
                Tokenizer.from_str(worker_state["definition"])
            )
        return worker_state["encoder"].encode(texts)


def ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each id sequence into a little-endian uint32 binary value, which Spark moves without deserializing."""
    offsets_buffer = pa.array(offsets * TOKEN_ID_DTYPE.itemsize, pa.int32()).buffers()[
        1
    ]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(ids.astype(TOKEN_ID_DTYPE))],
    )


def ids_from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(b"".join(values.to_pylist()), TOKEN_ID_DTYPE)
    return ids, sizes_to_offsets(
        pc.binary_length(values).to_numpy() // TOKEN_ID_DTYPE.itemsize
    )


def _ignores_spacing(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace is only a word separator, so that a text can be encoded word by word."""
    if any(
        len(token.content.split()) != 1
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return False
    by_word = tokenizer.encode(
        _SPACING_PROBE.split(), is_pretokenized=True, add_special_tokens=False
    )
    return by_word.ids == tokenizer.encode(_SPACING_PROBE, add_special_tokens=False).ids


def _decode_strings(values: pa.Array) -> list[str]:
    return [
        value.decode(errors="replace")
        for value in values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in _decode_strings(texts.fill_null(""))
        ]
        return np.fromiter(
            chain.from_iterable(encoded), TOKEN_ID_DTYPE
        ), sizes_to_offsets([len(ids) for ids in encoded])


class _PlainWords:
    """Fast path that uses only the tokenizer's model for words of common letters and an optional punctuation suffix.

    Tokenizers spend most of their time on normalization, pre-tokenization and offset tracking. For plain words, many
    only lowercase and split off the trailing punctuation mark, which Arrow can vectorize.
    """

    def __init__(self, tokenizer: Tokenizer, suffix: str):
        self.model = Tokenizer(tokenizer.model)
        self.model.pre_tokenizer = Sequence(
            [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = tokenizer.get_vocab()
        self.is_last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.is_last[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> "_PlainWords | None":
        """Build the fast path, or return None if the tokenizer is incompatible.

        Tokens must mark word ends, and every supported letter and punctuation mark must encode to the same ids as
        with the full tokenizer.
        """
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if not suffix or any(
            set(token.content) <= set(ascii_letters + _PUNCTUATION)
            for token in added_tokens
        ):
            return None
        encoder = cls(tokenizer, suffix)
        stems = [_LETTERS, *_LETTERS, *(f"{letter}x{letter}" for letter in _LETTERS)]
        probe = pa.array(
            [
                stem + punctuation
                for stem in stems
                for punctuation in ("", *_PUNCTUATION)
            ]
        )
        expected = _encode_words(tokenizer, probe)
        has_all_end_markers = encoder.is_last[expected[0]].sum() == 2 * len(
            probe
        ) - len(stems)
        return (
            encoder
            if has_all_end_markers
            and np.array_equal(encoder._ids(probe)[0], expected[0])
            else None
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each word."""
        ids, part_counts = self._ids(words.cast(pa.string()))
        end_offsets = np.flatnonzero(self.is_last[ids])[np.cumsum(part_counts) - 1] + 1
        return ids, np.diff(end_offsets, prepend=0)

    def _ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        stems = pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION))
        punctuation = pc.utf8_ltrim(words, _LETTERS)
        pretokenized = pc.binary_join_element_wise(stems, punctuation, " ")
        lines = pc.binary_join(
            to_list_array(
                pretokenized, [*range(0, len(words), WORDS_PER_CALL), len(words)]
            ),
            " ",
        )
        encoded = (
            self.model.encode_batch_fast([line])[0].ids for line in lines.to_pylist()
        )
        return (
            np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE),
            1 + pc.binary_length(punctuation).to_numpy(),
        )


def _encode_words(
    tokenizer: Tokenizer, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and the token count of each word."""
    ids = [np.empty(0, TOKEN_ID_DTYPE)]
    token_counts = [np.empty(0, np.int64)]
    for batch in batched(_decode_strings(words), WORDS_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
        token_counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return np.concatenate(ids), np.concatenate(token_counts)


class _WordEncoder:
    """Encodes each distinct word once and caches the result, since most words in a corpus are repeats."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.plain = _PlainWords.of(tokenizer)
        self.words = pa.array([], pa.binary())
        self.ids = np.empty(0, TOKEN_ID_DTYPE)
        self.offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        self._make_room()
        words = split_words(texts)
        cache_indices = self._entries(words.distinct)
        starts = self.offsets[cache_indices]
        token_counts = (self.offsets[cache_indices + 1] - starts)[words.codes]
        return (
            self.ids[concat_ranges(starts[words.codes], token_counts)],
            sizes_to_offsets(token_counts)[words.offsets],
        )

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        cache_indices = np.full(len(distinct_words), -1)
        positions = (
            pc.index_in(self.words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        if self.plain:
            is_plain = np.array(
                pc.match_substring_regex(
                    distinct_words.take(misses).view(pa.string()), _PLAIN_WORD
                ),
                bool,
            )
            plain_misses = misses[is_plain]
            misses = misses[~is_plain]
            cache_indices[plain_misses] = self._learn(
                distinct_words.take(plain_misses), self.plain.encode
            )
        cache_indices[misses] = self._learn(
            distinct_words.take(misses), partial(_encode_words, self.tokenizer)
        )
        return cache_indices

    def _learn(
        self,
        words: pa.Array,
        encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    ) -> np.ndarray:
        """Encode and cache new words, and return their cache indices."""
        ids, token_counts = encode(words)
        self.words = pa.concat_arrays([self.words, words])
        self.ids, self.offsets = np.append(self.ids, ids), np.append(
            self.offsets, self.offsets[-1] + np.cumsum(token_counts)
        )
        return np.arange(len(self.words) - len(words), len(self.words))

    def _make_room(self) -> None:
        """Evict the most recently added words, which tend to be the rarest, until the cache fits its size limit."""
        while (
            self.words.nbytes + self.ids.nbytes + self.offsets.nbytes
            > MAX_REMEMBERED_BYTES
        ):
            new_size = len(self.words) // 2
            self.words, self.offsets = (
                self.words[:new_size],
                self.offsets[: new_size + 1],
            )
            self.ids = self.ids[: self.offsets[-1]]
