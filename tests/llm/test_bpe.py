"""Parity tests for the BPE encoder against the `tokenizers` library. The random texts are synthetic."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from tapelake.errors import ConfigurationError
from tapelake.llm import bpe, queries
from tests.builders import table, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    make_documents_df,
)

WORD_FILE = "word_bpe_49k.json"
BYTE_FILE = "byte_bpe_50k.json"


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ[bpe.TOKENIZER_DIR_ENV_VAR], name)


def generate_random_texts() -> list[str]:
    rng = random.Random(8)
    fragments = [
        *"aaas '\n\t\x1c\x85\xa0\0!1²İΣßǅ市🚀",
        "'ll",
        "e\u0301",
        "\u200b",
        "THE",
        "ing",
        "  ",
    ]
    fragments += [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "\u1112\u1161\u11ab",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    long_words = ["a" * 10_001, "!" * 777, generate_text(1, 3000).replace(" ", "")]
    return [*texts, *long_words, generate_text(2, 20_000, "bb")]


@pytest.mark.parametrize("name", [WORD_FILE, BYTE_FILE])
def test_encode_and_decode_match_reference(name):
    tokenizer = bpe.load_tokenizer(name)
    reference = tokenizers.Tokenizer.from_file(str(get_tokenizer_path(name)))
    texts = generate_random_texts()
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    ids = tokenizer.encode([text.encode() for text in texts])
    assert ids.to_pylist() == expected_ids
    expected_texts = [
        reference.decode(token_ids, skip_special_tokens=False)
        for token_ids in expected_ids
    ]
    assert tokenizer.decode(ids).to_pylist() == expected_texts
    assert tokenizer.encode([]).to_pylist() == [] and tokenizer.encode(
        [b""]
    ).to_pylist() == [[]]


@pytest.mark.parametrize("name", [WORD_FILE, BYTE_FILE])
def test_tokenization_matches_reference_across_unicode_versions(name):
    tokenizer = bpe.load_tokenizer(name)
    reference = tokenizers.Tokenizer.from_file(str(get_tokenizer_path(name)))
    code_points = [
        *range(0xD800),
        *range(0xF900, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [f"a{char}\u0323 1{char}!" for char in map(chr, code_points)]
    expected_ids = [
        encoding.ids
        for encoding in reference.encode_batch(texts, add_special_tokens=False)
    ]
    ids = tokenizer.encode([text.encode() for text in texts]).to_pylist()
    assert sum(actual != expected for actual, expected in zip(ids, expected_ids)) == 0


def test_normalizer_collapses_whitespace_with_byte_level_tokenizer(tmp_path):
    byte_spec, word_spec = (
        json.loads(get_tokenizer_path(name).read_bytes())
        for name in (BYTE_FILE, WORD_FILE)
    )
    modified_json = json.dumps({**byte_spec, "normalizer": word_spec["normalizer"]})
    (tmp_path / "other.json").write_text(modified_json)
    tokenizer = bpe.load_tokenizer("other.json", str(tmp_path))
    text = "Wide \t gaps\n\nand\xa0ends  "
    expected_ids = (
        tokenizers.Tokenizer.from_str(modified_json)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert tokenizer.encode([text.encode()]).to_pylist() == [expected_ids]


def test_byte_level_tokenizer_round_trips_text(spark):
    tokenizer = bpe.load_tokenizer(BYTE_FILE)
    texts = [*EDGE_CASE_TEXTS, generate_text(3, 500_000), "after"]
    encoded_df = documents(*texts).withColumn("ids", bpe.encode("text", tokenizer))
    decoded_df = encoded_df.select("doc_id", bpe.decode("ids", tokenizer).alias("text"))
    assert values(decoded_df) == [(n, text or "") for n, text in enumerate(texts)]
    assert documents().select(bpe.encode("text", tokenizer)).isEmpty()


def test_decode_skips_null_and_unknown_ids(spark):
    tokenizer = bpe.load_tokenizer(WORD_FILE)
    df = table("ids array<int>", [(None,), ([],), ([-1, 0, None, 10**6, 49407],)])
    assert values(df.select(bpe.decode("ids", tokenizer))) == [
        "",
        "",
        "! <|endoftext|>",
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(get_tokenizer_path(WORD_FILE).read_text(encoding="utf-8"))
    overrides = {
        "normalizer": {"type": "StripAccents"},
        "pre_tokenizer": {"type": "Whitespace"},
        "model": {**spec["model"], "merges": spec["model"]["merges"][::-1]},
    }
    for key, value in overrides.items():
        (tmp_path / "other.json").write_text(json.dumps({**spec, key: value}))
        with pytest.raises(ConfigurationError, match="not supported"):
            bpe.load_tokenizer("other.json", str(tmp_path))


def test_document_token_counts_and_hashes_match_reference(spark, small_data, tmp_path):
    rows = values(queries.read_table(spark, small_data, "documents"), "doc_id", "text")
    rows += [(-1 - n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "Twice")
    ] * 2
    rows.append((-100, "Recent letters: \U00010d50\U000323b0 \ua7cb"))
    with_conflicting_columns(make_documents_df(rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_rows = queries.document_tokens(spark, str(tmp_path)).collect()
    texts_by_id = dict(rows)
    reference = tokenizers.Tokenizer.from_file(str(get_tokenizer_path(WORD_FILE)))
    assert len(result_rows) == len(rows)
    for row in result_rows:
        ids = reference.encode(
            texts_by_id[row.doc_id] or "", add_special_tokens=False
        ).ids
        hash_inputs = (
            np.array(ids, "<u4"),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        assert row[1:] == (
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in hash_inputs),
        )
