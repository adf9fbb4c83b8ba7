"""Batch encoding to token IDs from a `tokenizers` file, several times faster than encoding each text separately."""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from driftline.llm.batches import WordCache, unflatten_bytes, flatten_to_bytes

ID_TYPE = np.dtype("<u4")
# A run of Latin or Cyrillic letters, which the pre-tokenizer keeps together with its leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ſА-я]{1,64}$"
_CLAUSE_PUNCTUATION = ".,;:!?"

# Byte classes. `_UNSURE` covers control codes and bytes that can start UTF-8 whitespace or a special token.
_UNSURE, _SPACE, _LINE_FEED, _LETTER, _PUNCTUATION, _OTHER = range(6)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[[*range(ord(" ")), 0xC2, 0xE1, 0xE2, 0xE3, ord("<")]] = _UNSURE
_BYTE_CLASSES[[ord(" "), ord("\n")]] = _SPACE, _LINE_FEED
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list(_CLAUSE_PUNCTUATION.encode())] = _PUNCTUATION


class Encoder:
    """Encodes texts to token IDs without adding special tokens, truncating or padding.

    A plain byte-level tokenizer always starts a new token at certain boundaries, such as the space
    before a word. Texts are split at these boundaries and each distinct word is encoded once. Plain
    words use tiktoken's faster BPE implementation with the same vocabulary. For any other tokenizer,
    texts are encoded without splitting.
    """

    def __init__(self, config_json: str):
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = None
        if _is_plain_byte_level(
            config := json.loads(config_json)
        ) and _merges_follow_id_order(config, self._tokenizer):
            ranks = _build_merge_ranks(config)
            self._merger = tiktoken.Encoding(
                "words", pat_str=".+|\n", mergeable_ranks=ranks, special_tokens={}
            )
            self._line_feed = ranks[b"\n"]
            self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and their offsets: the start of each text, then the end of the last."""
        if self._memo is None:
            return self._encode_whole(texts)
        data, offsets = flatten_to_bytes(texts)
        split_offsets = _find_safe_split_offsets(data, offsets)
        ids, word_offsets = flatten_to_bytes(
            self._memo(unflatten_bytes(data, split_offsets))
        )
        return (
            ids.view(ID_TYPE),
            word_offsets[np.searchsorted(split_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs, packed as bytes."""
        words = words.cast(pa.large_string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        results = self._encode_whole(words.filter(~is_plain)), self._encode_plain(
            words.filter(is_plain)
        )
        encoded = pa.concat_arrays(
            [
                unflatten_bytes(ids, offsets * ID_TYPE.itemsize)
                for ids, offsets in results
            ]
        )
        return encoded.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return ids.values.to_numpy().astype(ID_TYPE, copy=False), ids.offsets.to_numpy()

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._merger.encode_to_numpy(
            "\n".join(["", *words.to_numpy(zero_copy_only=False), ""])
        )
        sep_indices = np.flatnonzero(ids == self._line_feed)
        return np.delete(ids, sep_indices).astype(
            ID_TYPE, copy=False
        ), sep_indices - np.arange(len(sep_indices))


def _find_safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus offsets where the byte-level pre-tokenizer splits regardless of context."""
    byte_classes = _BYTE_CLASSES[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    current_class = byte_classes[:-1]
    next_class = byte_classes[1:].copy()
    next_class[is_boundary[1:-1]] = _UNSURE
    is_line_end = (current_class == _LINE_FEED) & (next_class >= _LETTER)
    is_boundary[:-2] |= is_line_end | (
        (current_class == _SPACE) & (next_class >= _LETTER)
    )
    is_boundary[1:-1] |= is_line_end | (
        (current_class == _LETTER) & (next_class == _PUNCTUATION)
    )
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                (
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "dropout",
                    "ignore_merges",
                ),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and all(token["content"].startswith("<") for token in added_tokens)
        and all(
            set(token["content"]).isdisjoint(f" \n{_CLAUSE_PUNCTUATION}")
            for token in added_tokens
        )
    )


def _merges_follow_id_order(config: dict, tokenizer: Tokenizer) -> bool:
    """Check whether always merging the adjacent pair with the lowest token ID is equivalent to the merge list.

    This holds if IDs increase along the merge list and each merged string tokenizes to a single token,
    because two adjacent tokens can then only form a token if they are its listed merge pair.
    """
    merged_tokens = _merged_tokens(config)
    model = tokenizer.model
    ids = [config["model"]["vocab"][token] for token in merged_tokens]
    return all(np.diff(ids) > 0) and all(
        len(model.tokenize(token)) == 1 for token in merged_tokens
    )


def _build_merge_ranks(config: dict) -> dict[bytes, int]:
    """Map single bytes and merged tokens to IDs. The config stores unprintable bytes as code points from 256 up."""
    alphabet = set(ByteLevel.alphabet())
    vocab = config["model"]["vocab"]
    code_point_to_byte = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), start=256)
    )
    tokens = [*alphabet, *_merged_tokens(config)]
    return {
        token.translate(code_point_to_byte).encode("latin-1"): vocab[token]
        for token in tokens
    }


def _merged_tokens(config: dict) -> list[str]:
    """Return the token produced by each merge. Merges are stored as pairs or as space-separated strings."""
    return ["".join(merge).replace(" ", "") for merge in config["model"]["merges"]]
