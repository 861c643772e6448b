"""Byte-pair encoding (BPE) and decoding from a `tokenizer.json` file, matching the output of the tokenizers library.

Two vocabulary types are supported: *word-end* (end-of-word suffix), which lowercases text and discards whitespace, and
*byte-level*, which preserves every byte. Each task deduplicates the words in a few megabytes of text, applies merges
using rank arrays (see `merges`), and copies the token ids to every occurrence. No shuffle is required.
"""

import json
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekeep.llm import batches
from pagekeep.llm.columns import ASCII_WHITESPACE, valid_utf8_text, with_derived_columns
from pagekeep.llm.merges import MergeTable

TEXT_BATCH_BYTES = 8 << 20

# The pre-tokenization pattern for each vocabulary type, and the settings that identify it in `tokenizer.json`.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_END_SETTINGS = {
    "normalizer": {
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ]
    },
    "pre_tokenizer": {
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_END_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ]
    },
    "decoder": None,
    "model": {"end_of_word_suffix": "</w>"},
}
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BYTE_LEVEL_SETTINGS = {
    "normalizer": None,
    "pre_tokenizer": {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    },
    "decoder": {"type": "ByteLevel"},
    "model": {"end_of_word_suffix": None},
}
_SUPPORTED_MODEL_SETTINGS = {
    "type": "BPE",
    "dropout": None,
    "continuing_subword_prefix": None,
    "ignore_merges": None,
}
_SUPPORTED_SPECIAL_TOKEN_SETTINGS = {
    "single_word": False,
    "lstrip": False,
    "rstrip": False,
    "normalized": False,
}

# Possible final bytes of a UTF-8 encoded whitespace character.
_ASCII_WHITESPACE_BYTES = list(ASCII_WHITESPACE.encode())
_WHITESPACE_FINAL_BYTES = [
    *_ASCII_WHITESPACE_BYTES,
    *range(0x80, 0x8B),
    0x9F,
    0xA0,
    0xA8,
    0xA9,
    0xAF,
]

# Characters already in NFC whose case and category are stable across Unicode versions: Latin, Cyrillic, dashes, quotes
# and common CJK ideographs. Anything else falls back to the tokenizers library, which has its own Unicode tables.
_NFC_STABLE_PATTERN = (
    r"^[\t-\r -~\x{A1}-\x{24F}\x{400}-\x{45F}\x{2010}-\x{2027}\x{4E00}-\x{9FA5}]*$"
)

# Bytes that map to their own code point in a byte-level vocabulary. The rest map, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_CHUNKS_PER_BATCH = 1 << 15
_IDS_PER_BATCH = 1 << 19


class Tokenizer:
    """BPE tokenizer. Only the JSON definition is sent to executors; each process builds its lookup tables lazily."""

    def __init__(self, definition: str):
        self._definition, self._built = definition, None

    def __reduce__(self):
        return Tokenizer, (self._definition,)

    @classmethod
    def from_file(cls, path: str | Path) -> "Tokenizer":
        """Load a tokenizer file, which executors do not need access to. Raise ValueError for unsupported settings."""
        definition = Path(path).read_text(encoding="utf-8")
        settings = json.loads(definition)
        if not (
            (
                _settings_match(settings, _WORD_END_SETTINGS)
                or _settings_match(settings, _BYTE_LEVEL_SETTINGS)
            )
            and _settings_match(settings["model"], _SUPPORTED_MODEL_SETTINGS)
            and all(
                _settings_match(token, _SUPPORTED_SPECIAL_TOKEN_SETTINGS)
                for token in settings["added_tokens"]
            )
        ):
            raise ValueError(
                f"{path} is neither a word-end nor a byte-level byte-pair vocabulary"
            )
        return cls(definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offset of each text's first id."""
        chunks, chunk_offsets = (
            batches.split_words(texts)
            if self._tables.word_end
            else _split_before_spaces(texts)
        )
        chunks = chunks.dictionary_encode()
        starts = range(0, max(len(chunks.dictionary), 1), _CHUNKS_PER_BATCH)
        encoded = [
            self._tables.encode_chunks(
                chunks.dictionary[start : start + _CHUNKS_PER_BATCH]
            )
            for start in starts
        ]
        ids_by_chunk = pa.concat_arrays(encoded).take(chunks.indices)
        return ids_by_chunk.flatten().to_numpy(), ids_by_chunk.offsets.to_numpy()[
            chunk_offsets
        ].astype(np.int64)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids to text (byte-level) or space-separated tokens (word-end). Unknown and null ids are skipped."""
        lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
        batch_slices = batches.slice_by_size(lengths, _IDS_PER_BATCH) or [slice(0, 0)]
        return pa.concat_arrays(
            [self._tables.spell(ids[batch], lengths[batch]) for batch in batch_slices]
        )

    def readable(self, decoded: pa.Array) -> pa.Array:
        """Detokenize word-end output from `decode` into space-separated lowercase words, digits and punctuation."""
        if not self._tables.word_end:
            return decoded
        return pa.array(
            [self._tables.unspell(tokens) for tokens in decoded.to_pylist()],
            pa.string(),
        )

    @property
    def _tables(self) -> "_Tables":
        self._built = self._built or _Tables(json.loads(self._definition))
        return self._built


class _Tables:
    def __init__(self, settings: dict):
        model = settings["model"]
        vocab = model["vocab"]
        self.word_end = model.get("end_of_word_suffix") or ""
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ]
        )

        self._specials = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        self._byte_of = {0x100 + index: byte for index, byte in enumerate(unprintable)}
        byte_chars = [
            chr(0x100 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        ]
        self._inner_ids = np.array([vocab[char] for char in byte_chars], np.int32)
        self._final_ids = np.array(
            [vocab[char + self.word_end] for char in byte_chars], np.int32
        )

        id_to_bytes = {
            token_id: token.encode() if self.word_end else self._bytes_of(token)
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._specials.items()
        }
        self._tokens = pa.array(
            [id_to_bytes.get(token_id) for token_id in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )

        self._find_words = regex.compile(
            _WORD_END_PATTERN if self.word_end else _BYTE_LEVEL_PATTERN
        ).findall
        settings_without_vocab = settings | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._library = tokenizers.Tokenizer.from_str(
            json.dumps(settings_without_vocab)
        )

    def encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each whitespace-delimited chunk. No encoding step crosses a chunk boundary."""
        use_fast_path = pc.match_substring_regex(chunks, _NFC_STABLE_PATTERN)
        for special_token in self._specials:
            use_fast_path = pc.and_not(
                use_fast_path, pc.match_substring(chunks, special_token)
            )
        fast_indices = pc.indices_nonzero(use_fast_path)
        slow_indices = pc.indices_nonzero(pc.invert(use_fast_path))
        encoded = [
            self._encode_settled(chunks.take(fast_indices)),
            self._encode_any(chunks.take(slow_indices)),
        ]
        return pa.concat_arrays(encoded).take(
            pc.sort_indices(pa.concat_arrays([fast_indices, slow_indices]))
        )

    def spell(self, ids: pa.ListArray, lengths: np.ndarray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        offsets = batches.lengths_to_offsets(lengths)
        offsets -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        joined = pc.binary_join(
            batches.lists(tokens.drop_null(), offsets), b" " if self.word_end else b""
        )
        if self.word_end:
            return joined.view(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def unspell(self, tokens: str) -> str:
        byte_level_text = (
            tokens.replace(self.word_end + " ", "\n")
            .removesuffix(self.word_end)
            .replace(" ", "")
        )
        return self._bytes_of(byte_level_text.replace("\n", " ")).decode(
            errors="replace"
        )

    def _bytes_of(self, byte_level_text: str) -> bytes:
        return byte_level_text.translate(self._byte_of).encode("latin-1", "replace")

    def _encode_settled(self, chunks: pa.Array) -> pa.ListArray:
        texts = chunks.to_numpy(zero_copy_only=False)
        words_by_chunk = list(
            map(self._find_words, map(str.lower, texts) if self.word_end else texts)
        )
        word_offsets = batches.lengths_to_offsets(
            np.fromiter(map(len, words_by_chunk), np.int64)
        )
        words = pa.array(
            list(chain.from_iterable(words_by_chunk)), pa.string()
        ).dictionary_encode()
        return _concat_lists(
            self._encode_words(words.dictionary).take(words.indices), word_offsets
        )

    def _encode_any(self, chunks: pa.Array) -> pa.ListArray:
        """Encode arbitrary chunks (slow path). Special tokens take the first word indices and skip BPE merging."""
        special_tokens = list(self._specials)
        words = []
        word_indices = []
        word_offsets = [0]
        normalize = self._library.normalizer.normalize_str if self.word_end else str
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        for chunk in chunks.to_pylist():
            for segment in self._special.split(chunk):
                if segment in self._specials:
                    word_indices.append(special_tokens.index(segment))
                    continue
                for byte_level_word, _ in pre_tokenize(normalize(segment)):
                    word_indices.append(len(special_tokens) + len(words))
                    words.append(self._bytes_of(byte_level_word))
            word_offsets.append(len(word_indices))
        special_ids = pa.array(
            [[token_id] for token_id in self._specials.values()], pa.list_(pa.int32())
        )
        encoded = pa.concat_arrays(
            [special_ids, self._encode_words(pa.array(words, pa.binary()))]
        )
        return _concat_lists(
            encoded.take(pa.array(word_indices, pa.int64())), np.array(word_offsets)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = batches.get_byte_buffers(words)
        byte_ids = self._inner_ids[data]
        byte_ids[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        return batches.lists(*self._merges.apply(byte_ids, offsets))


def encode(
    docs: DataFrame, tokenizer: Tokenizer, also_decode: bool = False
) -> DataFrame:
    """Add the token `ids` of each full text (empty for null or empty text). Special tokens map to their own ids.

    If `also_decode` is set, also add the `decoded` column that `decode` would produce, in the same pass.
    """
    tokenizer_bc = batches.share(docs.sparkSession, tokenizer)
    fields = {"ids": "array<int>"} | ({"decoded": "string"} if also_decode else {})
    schema = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in fields.items())}>"
    encoded = batches.map_texts(
        valid_utf8_text(),
        partial(_encode, tokenizer_bc, also_decode),
        schema,
        TEXT_BATCH_BYTES,
    )
    return with_derived_columns(
        docs, encoded, lambda result: {name: result[name] for name in fields}
    )


def decode(df: DataFrame, tokenizer: Tokenizer, readable: bool = False) -> DataFrame:
    """Add `decoded` by applying `Tokenizer.decode` to `ids`, detokenized if `readable`. Null `ids` count as empty."""
    tokenizer_bc = batches.share(df.sparkSession, tokenizer)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        tokens = tokenizer_bc.value.decode(ids)
        return tokenizer_bc.value.readable(tokens) if readable else tokens

    return df.withColumn("decoded", decode_ids("ids"))


def _encode(tokenizer: Broadcast, also_decode: bool, texts: pa.Array) -> pa.Array:
    ids = batches.lists(*tokenizer.value.encode(texts))
    return batches.make_struct_array(
        ids=ids, **({"decoded": tokenizer.value.decode(ids)} if also_decode else {})
    )


def _settings_match(settings: object, expected: object) -> bool:
    """Return whether `settings` contains all `expected` values. Missing, null, empty and false are equivalent."""
    if isinstance(expected, dict):
        return isinstance(settings, dict) and all(
            _settings_match(settings.get(key), value) for key, value in expected.items()
        )
    return (settings or None) == (expected or None)


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split like `split_words`, but keep each chunk's leading whitespace."""
    data, offsets = batches.get_byte_buffers(texts)
    is_chunk_start = np.isin(data[1:], _ASCII_WHITESPACE_BYTES) & ~np.isin(
        data[:-1], _WHITESPACE_FINAL_BYTES
    )
    boundaries = np.union1d(np.flatnonzero(is_chunk_start) + 1, offsets)
    return batches.to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _concat_lists(ids: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists within each range delimited by `offsets`."""
    return batches.lists(ids.flatten(), ids.offsets.to_numpy()[offsets])
