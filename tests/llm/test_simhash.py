import random
import re

import numpy as np
import pytest
import xxhash

from tapelake.llm import components, queries, simhash
from tests.builders import table, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    generate_text,
    with_conflicting_columns,
    make_documents_df,
)


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = [column.count("1") * 2 > len(hashes) for column in zip(*hashes)]
    return sum(bit << (63 - i) for i, bit in enumerate(majority_bits))


def reference_connected_components(fingerprints: dict[int, int]) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component by comparing all pairs."""
    component_ids = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        while stack:
            fingerprint = fingerprints[stack.pop()]
            for other_id, other_fingerprint in fingerprints.items():
                if (
                    other_id not in component_ids
                    and ((fingerprint ^ other_fingerprint) % 2**64).bit_count() <= 3
                ):
                    component_ids[other_id] = root_id
                    stack.append(other_id)
    return component_ids


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "É é A a " * 9,
        generate_text(1),
        generate_text(2, 70_000),
    ]
    result = documents(*texts).select("doc_id", simhash.fingerprint("text"))
    assert [fingerprint % 2**64 for _, fingerprint in values(result)] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize("cell_rows", [64, 5000])
def test_splitting_oversized_buckets_preserves_components(spark, cell_rows):
    rng, fingerprints = random.Random(9), set()
    for cluster_size, max_flips in [(900, 7), (200, 5), *[(4, 5)] * 100]:
        centre = rng.getrandbits(64)
        masks = (
            rng.sample(range(64), rng.randint(0, max_flips))
            for _ in range(cluster_size)
        )
        fingerprints |= {
            (centre ^ sum(1 << bit for bit in mask)) - 2**63 for mask in masks
        }
    fingerprints_df = table(
        "fingerprint bigint", [(fingerprint,) for fingerprint in fingerprints]
    )
    bucket_sizes_df = (
        simhash._bucket_fingerprints(fingerprints_df, 3, cell_rows)
        .groupBy("cell")
        .count()
    )
    assert max(values(bucket_sizes_df, "count")) <= cell_rows
    components_df = components.connected_components(
        simhash.link_fingerprints(fingerprints_df, cell_rows=cell_rows)
    )
    expected = reference_connected_components(
        {fingerprint: fingerprint for fingerprint in fingerprints}
    )
    assert values(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_long_path_forms_single_component(spark):
    path = np.random.default_rng(4).permutation(60)
    edges = [(int(max(pair)), int(min(pair))) for pair in zip(path, path[1:])]
    expected = [(node, 0) for node in range(1, 60)]
    components_df = components.connected_components(
        table("node long, parent long", edges)
    )
    assert values(components_df) == expected
    assert (
        list(zip(*components.compute_spanning_edges(path[1:], path[:-1]))) == expected
    )


def test_keeps_one_row_per_near_duplicate_group(spark):
    long_text = generate_text(5, 3000)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (None, long_text.upper()),
        (7, None),
        (8, ""),
        (3, " "),
    ]
    rows += [
        (1, "twice over"),
        (1, "twice over"),
        (1, "same id"),
        (None, "no id"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(make_documents_df(rows))
    assert values(
        simhash.find_near_duplicate_groups(docs), "doc_id", "component_id"
    ) == [
        *[(None, None)] * 2,
        (None, 4),
        *[(1, 1)] * 3,
        (3, 3),
        (4, 4),
        (7, 3),
        (8, 3),
        (9, 4),
    ]
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "text") == [
        (None, "no id"),
        (1, "same id"),
        (1, "twice over"),
        (3, " "),
        (4, long_text + " more"),
    ]
    assert_extra_columns_unchanged(deduped_df)


def test_empty_input_returns_no_rows(spark):
    assert values(simhash.drop_near_duplicates(documents())) == []


def test_query_matches_all_pairs_reference(spark, medium_data):
    docs = values(queries.read_table(spark, medium_data, "documents"), "doc_id", "text")
    fingerprints = {doc_id: plain_fingerprint(text) for doc_id, text in docs}
    component_ids = reference_connected_components(fingerprints)
    assert len(set(component_ids.values())) < len(docs)
    assert values(queries.near_duplicates(spark, medium_data)) == [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
