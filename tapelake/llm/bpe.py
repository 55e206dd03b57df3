"""Vectorized byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

The distinct words in a chunk of texts are flattened into one array of symbols. Each round merges
the lowest-ranked adjacent pair in every word and removes finished words from the array. Ranks are
looked up by binary search over the vocabulary's sorted pair keys. Texts are independent, so no
shuffle is needed.
"""

import json
import os
import unicodedata
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapelake.errors import ConfigurationError
from tapelake.llm.batches import (
    find_sorted,
    to_list_array,
    map_texts,
    offsets,
    iter_array_chunks,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Default byte-level split pattern, used unless the tokenizer file defines its own.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# This pattern excludes whitespace from words, which makes the normalizer step below redundant.
_NO_WHITESPACE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_NO_MERGE = np.iinfo(np.int32).max
_SYMBOL_OR_PUNCTUATION = regex.compile(r"[\p{S}\p{P}]")


class MergeTable:
    """Lookup table of BPE merges, built from (left id, right id, merged id) rows in rank order."""

    def __init__(self, rules: np.ndarray) -> None:
        keys = rules[:, 0] << 32 | rules[:, 1]
        sort_order = np.argsort(keys)
        self._keys = keys[sort_order]
        self._merged = rules[:, 2]
        self._ranks = np.append(sort_order, _NO_MERGE).astype(np.int32)

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Return each word's token ids, given the flattened initial symbols and word lengths."""
        word_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        ranks = np.empty_like(word_ids)
        stale = np.ones(len(word_ids), bool)
        done_word_ids = [word_ids[:0]]
        done_symbols = [symbols[:0]]
        while len(word_ids):
            has_next = np.append(word_ids[1:] == word_ids[:-1], False)
            ranks[~has_next] = _NO_MERGE
            idx = np.flatnonzero(stale & has_next)
            codes, pairs = pd.factorize(
                symbols[idx].astype(np.int64) << 32 | symbols[idx + 1]
            )
            ranks[idx] = self._ranks[find_sorted(self._keys, pairs)][codes]

            bounds = np.append(0, np.flatnonzero(~has_next) + 1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            active = min_ranks != _NO_MERGE
            done_word_ids.append(word_ids[~active])
            done_symbols.append(symbols[~active])

            # Pairs overlap in a run of identical symbols, so merge only every other pair.
            idx = np.flatnonzero(active & (ranks == min_ranks))
            run_start = np.maximum.accumulate(
                np.where(np.diff(idx, prepend=-2) > 1, idx, 0)
            )
            idx = idx[(idx - run_start) % 2 == 0]
            symbols[idx], active[idx + 1] = self._merged[ranks[idx]], False
            stale = np.zeros(len(word_ids), bool)
            stale[idx] = stale[idx - 1] = True
            keep = np.flatnonzero(active)
            word_ids = word_ids[keep]
            symbols = symbols[keep]
            ranks = ranks[keep]
            stale = stale[keep]
        word_ids = np.concatenate(done_word_ids)
        symbols = np.concatenate(done_symbols)
        counts = np.bincount(word_ids, minlength=len(lengths))
        return to_list_array(symbols[np.argsort(word_ids, kind="stable")], counts)


class PreTokenizer:
    """Normalizes text and splits it into words as specified by a tokenizer file.

    Python and the `tokenizers` library use different Unicode versions and classify newer letters,
    digits and marks differently. The few texts that contain one fall back to the library's slower
    implementation.
    """

    def __init__(self, spec: dict) -> None:
        pattern = _get_pre_tokenizer_pattern(
            _get_steps(spec["pre_tokenizer"], "pretokenizers")
        )
        steps = _get_steps(spec["normalizer"], "normalizers")
        replacements = [step for step in steps if step["type"] == "Replace"]
        if pattern == _NO_WHITESPACE_PATTERN and replacements == [_COLLAPSE_WHITESPACE]:
            steps = [step for step in steps if step != _COLLAPSE_WHITESPACE]
        self._normalizers = list(map(_build_normalizer, steps))
        self._word = regex.compile(pattern)
        self._slow_normalizer = tokenizers.Tokenizer.from_str(
            json.dumps(spec)
        ).normalizer
        self._slow_word = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )
        self._agreed: set[str] = set()

    def words(self, text: str) -> list[str]:
        """Normalize the text and split it into words. It must not contain special tokens."""
        if not text.isascii():
            unseen_chars = set(text) - self._agreed
            if any(map(_is_unicode_version_dependent, unseen_chars)):
                text = (
                    self._slow_normalizer.normalize_str(text)
                    if self._slow_normalizer
                    else text
                )
                return [word for word, _ in self._slow_word.pre_tokenize_str(text)]
            self._agreed |= unseen_chars
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word.findall(text)


class Tokenizer:
    """Converts between text and token ids. Create instances with `load_tokenizer`."""

    def __init__(
        self,
        model: dict,
        special_tokens: dict[str, int],
        pre_tokenizer: PreTokenizer,
        decodes_bytes: bool,
    ) -> None:
        vocab = model["vocab"]
        alphabet = _bytes_to_unicode()
        self._special = special_tokens
        self._splitter = pre_tokenizer
        self._decodes_bytes = decodes_bytes
        longest_first = map(regex.escape, sorted(special_tokens, key=len, reverse=True))
        self._special_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._inner_symbol, self._final_symbol = (
            np.array([vocab[char + suffix] for char in alphabet], np.int32)
            for suffix in ("", model["end_of_word_suffix"] or "")
        )
        self._merges = MergeTable(_parse_merge_rules(model))

        token_to_id = {token.encode(): token_id for token, token_id in vocab.items()}
        if decodes_bytes:
            char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
            token_to_id = {
                bytes(map(char_to_byte.get, token)): token_id
                for token, token_id in vocab.items()
            }
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self._spellings = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each text as token ids. Special tokens map to their own ids; none are added."""
        words = []
        text_offsets = [0]
        special_ids_by_pos = {}
        for text in texts:
            segments = self._special_pattern.split(text.decode(errors="replace"))
            for i, segment in enumerate(segments):
                if i % 2:
                    # Any single-symbol word works as a placeholder; its id is overwritten below.
                    special_ids_by_pos[len(words)] = self._special[segment]
                    words.append("!")
                else:
                    words += self._splitter.words(segment)
            text_offsets.append(len(words))

        dict_encoded = pa.array(words, pa.string()).dictionary_encode()
        tokens = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        word_offsets = tokens.offsets.to_numpy()
        ids = tokens.values.to_numpy().copy()
        ids[word_offsets[list(special_ids_by_pos)]] = list(special_ids_by_pos.values())
        return pa.ListArray.from_arrays(word_offsets[text_offsets], ids)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8, lengths.sum())
        symbols = self._inner_symbol[data]
        last_idx = offsets(lengths)[1:] - 1
        symbols[last_idx] = self._final_symbol[data[last_idx]]
        return self._merges.apply(symbols, lengths)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text, skipping null and unknown ids.

        If the tokenizer file has no decoder, the raw vocabulary tokens are joined with spaces.
        """
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_unknown = (flat_ids < 0) | (flat_ids >= len(self._spellings))
        token_bytes = self._spellings.take(pa.array(flat_ids, mask=is_unknown))
        valid_offsets = offsets(token_bytes.is_valid().to_numpy(zero_copy_only=False))
        bounds = valid_offsets[
            offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        tokens = pa.ListArray.from_arrays(bounds, token_bytes.drop_null())
        if not self._decodes_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())


def load_tokenizer(filename: str, directory: str | None = None) -> Tokenizer:
    """Load a byte-level BPE file in `tokenizers` format, by default from `$TOKENIZER_DIR`.

    Raises `ConfigurationError` if the file uses settings that this module cannot reproduce.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ConfigurationError(
            f"Name the tokenizer's folder, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    spec = json.loads(Path(directory, filename).read_text(encoding="utf-8"))
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    decoder = spec["decoder"]
    options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    _require_supported(
        model["type"] == "BPE" and not any(map(model.get, options)), "model"
    )
    options = ("single_word", "lstrip", "rstrip", "normalized")
    _require_supported(
        not any(token[option] for token in added_tokens for option in options),
        "added tokens",
    )
    _require_supported(decoder is None or decoder["type"] == "ByteLevel", "decoder")
    # Merging all of a word's lowest-ranked pairs at once is safe if no merge enables an earlier one.
    rules = _parse_merge_rules(model)
    ranks = np.arange(len(rules))
    rank_by_token = np.full(max(model["vocab"].values()) + 1, -1)
    rank_by_token[rules[:, 2]] = ranks
    _require_supported(
        (rank_by_token[rules[:, :2]] < ranks[:, None]).all(), "order of merges"
    )
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    return Tokenizer(
        model, special_tokens, PreTokenizer(spec), decodes_bytes=decoder is not None
    )


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode text as token ids without truncation. Null or empty text returns an empty array."""
    return map_texts(text, tokenizer.encode, "array<int>")


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token ids to text. A null array returns an empty string."""

    def decode_batch(batch: pa.Array) -> pa.Array:
        chunks = iter_array_chunks(batch, pc.list_value_length(batch))
        return pa.concat_arrays([tokenizer.decode(chunk) for chunk in chunks])

    return F.arrow_udf(decode_batch, "string")(ids)


def round_trip(
    text: Column | str,
    tokenizer: Tokenizer,
    summarize: Callable[[pa.ListArray, pa.StringArray], pa.Array],
    result_type: str,
) -> Column:
    """Encode and decode in one pass, then apply `summarize` to the token ids and decoded texts.

    Both are larger than the input, so this avoids having to serialize them back to the JVM.
    """

    def summarize_round_trip(texts: list[bytes]) -> pa.Array:
        ids = tokenizer.encode(texts)
        return summarize(ids, tokenizer.decode(ids))

    return map_texts(text, summarize_round_trip, result_type)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _is_unicode_version_dependent(character: str) -> bool:
    """Check whether a character is newer than Unicode 3.2.

    Symbols and punctuation with no decomposition are exempt, as they behave as if unassigned.
    """
    is_plain_symbol = _SYMBOL_OR_PUNCTUATION.match(
        character
    ) and not unicodedata.decomposition(character)
    return unicodedata.ucd_3_2_0.category(character) == "Cn" and not is_plain_symbol


def _parse_merge_rules(model: dict) -> np.ndarray:
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    tokens = (token for left, right in pairs for token in (left, right, left + right))
    return np.fromiter(map(model["vocab"].get, tokens), np.int64).reshape(-1, 3)


def _get_steps(spec: dict | None, steps_key: str) -> list[dict]:
    return [] if spec is None else spec.get(steps_key, [spec])


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] == "Lowercase":
        # Lowercasing is per character, so sigma must never take its word-final form.
        return lambda text: text.replace("Σ", "σ").lower()
    if step["type"] == "Replace":
        pattern = step["pattern"].get("Regex") or regex.escape(
            step["pattern"]["String"]
        )
        return partial(regex.sub, pattern, step["content"].replace("\\", r"\\"))
    _require_supported(step["type"] in ("NFC", "NFD", "NFKC", "NFKD"), "normalizer")
    return partial(unicodedata.normalize, step["type"])


def _get_pre_tokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "behavior": "Removed",
                "invert": True,
                "pattern": {"Regex": pattern},
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ConfigurationError("The tokenizer's way of splitting words is not supported.")


def _require_supported(is_supported: bool, component: str) -> None:
    if not is_supported:
        raise ConfigurationError(f"The tokenizer's {component} is not supported.")
