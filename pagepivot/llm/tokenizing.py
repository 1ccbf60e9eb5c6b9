"""Encode text with a ``tokenizers`` definition, tokenizing each distinct word only once.

The library spends microseconds on every word, although most words are repeats. Texts are therefore
split into chunks at boundaries that no token can span, and only chunks missing from the worker's
cache are passed to the library.
"""

from collections.abc import Iterable
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit, Sequence

from pagepivot.llm.buffers import to_binary_array, to_list_array, counts_to_offsets

# Each worker caches the token ids of the first chunks it sees, which include the frequent ones.
# These limit the number of cache entries and the size of a cached chunk.
REMEMBERED_CHUNKS = 600_000
MAX_CACHED_CHUNK_BYTES = 48

# Chunks are tokenized in batches of this size, joined by a separator. The separator contains a
# chunk boundary, so it cannot occur inside a chunk.
CHUNKS_PER_CALL = 256
_CHUNK_SEPARATOR = "q\x0b"

# Letters that are Unicode-normalized in any order: ASCII, Latin-1, basic Cyrillic and Han.
_LETTER_RANGES = (
    (0x41, 0x5A),
    (0x61, 0x7A),
    (0xC0, 0xD6),
    (0xD8, 0xF6),
    (0xF8, 0xFF),
    (0x400, 0x45F),
    (0x4E00, 0x9FA5),
)
_PLAIN_WORD_PATTERN = rf"^[ \t\n]*[{''.join(f'{chr(first)}-{chr(last)}' for first, last in _LETTER_RANGES)}]+$"

_IS_SPACE = 1
_IS_STOP = 2
_IS_ALPHANUMERIC = 4
_IS_VISIBLE = 8
_BYTE_CLASSES = bytes(
    _IS_SPACE * (byte in b" \t\n\x0b\x0c\r")
    + _IS_STOP * (byte in b".,;:!?")
    + _IS_ALPHANUMERIC * bytes([byte]).isalnum()
    + _IS_VISIBLE * (0x20 < byte < 0x7F)
    for byte in range(256)
)

# Synthetic text covering every kind of chunk boundary.
_PROBE_TEXT = "One two,  three.\n\nIt's 42: café 茶 ok?!\r\n\tend...\x0b(3.14); a.b"


class Encoder:
    """Produces the same ids as the tokenizer in JSON ``definition``, without adding special tokens.

    Falls back to encoding whole texts if a probe text shows that tokens span chunk boundaries.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        added_tokens = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([*added_tokens, _PROBE_TEXT]).encode()
        chunks, _ = _split_into_chunks(
            np.frombuffer(probe, np.uint8), np.array([0, len(probe)])
        )
        chunked_ids = np.concatenate([self._ids(chunk) for chunk in chunks.to_pylist()])
        self.cuts_texts = np.array_equal(chunked_ids, self._ids(probe))
        if self.cuts_texts:
            tokenizer.add_special_tokens(
                [AddedToken(_CHUNK_SEPARATOR, normalized=False)]
            )
        self.plain_words = self._shortcut() if self.cuts_texts else None
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the uint32 token ids of the texts in UTF-8 ``data``, and their token offsets."""
        if not self.cuts_texts:
            text_ids = [
                self._ids(text) for text in to_binary_array(offsets, data).to_pylist()
            ]
            return np.concatenate(text_ids), counts_to_offsets(
                [len(ids) for ids in text_ids]
            )
        chunks, text_offsets = _split_into_chunks(data, offsets)
        # Dictionary encoding uses first-seen order, so cached chunks keep their indices.
        encoded = pa.concat_arrays([self._known, chunks]).dictionary_encode()
        num_cached = len(self._known)
        packed = pa.concat_arrays(
            [self._known_ids, self._packed_ids(encoded.dictionary[num_cached:])]
        )
        if num_cached < REMEMBERED_CHUNKS:
            is_cacheable = pc.less_equal(
                pc.binary_length(encoded.dictionary), MAX_CACHED_CHUNK_BYTES
            )
            self._known = encoded.dictionary.filter(is_cacheable)[:REMEMBERED_CHUNKS]
            self._known_ids = packed.filter(is_cacheable)[:REMEMBERED_CHUNKS]
        _, byte_offsets, ids = packed.take(encoded.indices[num_cached:]).buffers()
        id_offsets = np.frombuffer(byte_offsets, np.int64)[text_offsets] // 4
        return np.frombuffer(ids or b"", "<u4", id_offsets[-1]), id_offsets

    def _packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids, packed as bytes."""
        if not self.plain_words:
            return self._in_full(chunks).cast(pa.large_binary())
        is_word = pc.match_substring_regex(
            chunks.view(pa.string()), _PLAIN_WORD_PATTERN
        )
        words = chunks.filter(is_word)
        non_words = chunks.filter(pc.invert(is_word))
        packed = pa.concat_arrays(
            [self._in_full(non_words), self.plain_words.packed_ids(words)]
        )
        indices = pc.rank(is_word, tiebreaker="first").to_numpy() - 1
        return packed.cast(pa.large_binary()).take(indices)

    def _in_full(self, chunks: pa.Array) -> pa.Array:
        batches = batched(chunks.to_pylist(), CHUNKS_PER_CALL)
        ids = self._ids(
            *(_CHUNK_SEPARATOR.encode().join([*batch, b""]) for batch in batches)
        )
        is_separator = ids == self._tokenizer.token_to_id(_CHUNK_SEPARATOR)
        end_offsets = np.flatnonzero(is_separator) - np.arange(len(chunks))
        return to_binary_array(np.append(0, end_offsets), ids[~is_separator])

    def _ids(self, *texts: bytes) -> np.ndarray:
        return _encode_texts(
            self._tokenizer, (text.decode(errors="replace") for text in texts)
        )

    def _shortcut(self) -> "_PlainWords | None":
        """Return the plain-word fast path if it matches this tokenizer on all supported letters."""
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            return None
        letters = (
            chr(code_point)
            for first, last in _LETTER_RANGES
            for code_point in range(first, last + 1)
        )
        words = [" The", "\n\t OTHER", "words", *map("".join, batched(letters, 3))]
        probe = pa.array(words, pa.binary())
        fast_path = _PlainWords(self._tokenizer)
        return (
            fast_path
            if fast_path.packed_ids(probe).equals(self._in_full(probe))
            else None
        )


class _PlainWords:
    """Fast path that runs only the tokenizer's model, for words that just need lowercasing.

    Normalizing and pre-tokenizing a word take several times as long as merging its bytes.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._bare = Tokenizer(tokenizer.model)
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = Sequence([CharDelimiterSplit(" "), byte_level])
        suffix = tokenizer.model.end_of_word_suffix
        vocabulary = self._bare.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def packed_ids(self, chunks: pa.Array) -> pa.Array:
        words = pc.utf8_lower(pc.ascii_ltrim_whitespace(chunks.view(pa.string())))
        batches = to_list_array(
            np.append(np.arange(0, len(words), CHUNKS_PER_CALL), len(words)), words
        )
        ids = _encode_texts(self._bare, pc.binary_join(batches, " ").to_pylist())
        return to_binary_array(
            np.append(0, np.flatnonzero(self._ends_word[ids]) + 1), ids
        )


def _encode_texts(tokenizer: Tokenizer, texts: Iterable[str]) -> np.ndarray:
    text_ids = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    )
    return np.fromiter(chain.from_iterable(text_ids), "<u4")


def _split_into_chunks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, and return the chunks with each text's offset into them.

    A chunk ends where whitespace follows a visible character, or where one of ``.,;:!?`` follows a
    letter or digit.
    """
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_visible = byte_classes & _IS_VISIBLE > 0
    # Unicode whitespace only occurs below U+00C0 and from U+0800 to U+3FFF.
    is_visible[1:] |= data[:-1] >= 0xC3
    is_visible[2:] |= data[:-2] >= 0xE4
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    is_alphanumeric = byte_classes & _IS_ALPHANUMERIC > 0
    is_alphanumeric[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (byte_classes[1:] & _IS_SPACE > 0)
    is_boundary[1:-1] |= is_alphanumeric[:-1] & (byte_classes[1:] & _IS_STOP > 0)
    is_boundary[offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(chunk_offsets, data), np.searchsorted(chunk_offsets, offsets)
