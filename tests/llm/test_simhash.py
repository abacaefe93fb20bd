"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from random import Random

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from pitchlake.llm.simhash import (
    drop_near_duplicates,
    refine_mask,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.corpus import (
    Doc,
    make_documents_df,
    lower_ascii,
    prose,
    with_edge_cases,
    split_words,
)
from tests.support.compare import sort_rows, collect_sorted

LONG_TEXT = prose(1, 3000)
DOCS = with_edge_cases(
    [
        (4, LONG_TEXT),
        (9, prose(2, 40)),
        (3, f"{LONG_TEXT} and more"),
        (8, LONG_TEXT.replace("an", "AN").replace(" ", " \n")),
        *((20 + i, prose(20 + i, 30)) for i in range(10)),
    ]
)


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    majority = "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
    return to_signed_int64(int(majority or "0", 2))


def find_pairs_within_distance(fingerprints, distance: int = 3) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    }


def reference_components(fingerprints, edges) -> dict[int, frozenset]:
    components = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def expected_groups(docs: list[Doc]) -> list[tuple]:
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    fingerprints = {fingerprint for _, fingerprint in rows}
    components = reference_components(
        fingerprints, find_pairs_within_distance(fingerprints)
    )
    rows_with_id = [row for row in rows if row[0] is not None]
    return sort_rows(
        (
            doc_id,
            fingerprint,
            min(
                (i for i, other in rows_with_id if other in components[fingerprint]),
                default=None,
            ),
        )
        for doc_id, fingerprint in rows
    )


def test_groups_match_brute_force(spark):
    actual = collect_sorted(
        find_near_duplicate_groups(
            make_documents_df(spark, DOCS, "fingerprint", "key", "salt")
        )
    )
    assert actual == expected_groups(DOCS)
    assert {row[0] for row in actual if row[2] == 3} == {None, 3, 4, 8}


def test_keeps_exactly_one_row_per_group(spark):
    deduped_df = drop_near_duplicates(
        make_documents_df(spark, DOCS * 2, "fingerprint", "key")
    )
    canonical_ids = {component for _, _, component in expected_groups(DOCS)}
    assert collect_sorted(deduped_df) == sort_rows(
        (*doc, "extra", "extra") for doc in DOCS if doc[0] in canonical_ids
    )


@pytest.mark.parametrize(("distance", "cell_rows"), [(3, 128), (3, 2048), (6, 2048)])
def test_components_are_exact_for_dense_cluster_and_long_chains(
    spark, distance, cell_rows
):
    rng = Random(distance)

    def flip_random_bits(bits: int, count: int) -> int:
        return to_signed_int64(
            bits ^ sum(1 << bit for bit in rng.sample(range(64), count))
        )

    fingerprints = {
        flip_random_bits(0x0123456789ABCDEF, rng.randint(1, 4)) for _ in range(500)
    }
    current = to_signed_int64(rng.getrandbits(64))
    for _ in range(200):
        fingerprints.add(
            current := flip_random_bits(
                current, rng.choice([distance, distance, distance + 1])
            )
        )
    df = spark.createDataFrame(pa.table({"fingerprint": sorted(fingerprints)}))
    edges = collect_sorted(find_spanning_edges(df, distance, cell_rows))
    expected_pairs = find_pairs_within_distance(fingerprints, distance)
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, expected_pairs
    )


@pytest.mark.parametrize("distance", range(8))
def test_similar_fingerprints_share_a_bucket_at_every_level(distance):
    rng = Random(distance)
    for _ in range(100):
        differing_bits, mask = (
            sum(1 << bit for bit in rng.sample(range(64), distance)),
            0,
        )
        for _ in range(3):
            matching_masks = [
                refined
                for refined in refine_mask(mask, distance)
                if not refined & differing_bits
            ]
            assert matching_masks and mask not in matching_masks
            mask = matching_masks[0]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
