"""Brute-force reference implementations of the exact operators."""

import re
from collections import defaultdict

import xxhash


def simhash(text, shingle_size=3):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(tokens[s : s + shingle_size]), 42)
        for s in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def components(nodes, has_edge):
    groups = []
    for node in set(nodes):
        adjacent = [
            group for group in groups if any(has_edge(node, other) for other in group)
        ]
        groups = [group for group in groups if group not in adjacent] + [
            {node}.union(*adjacent)
        ]
    return {frozenset(group) for group in groups}


def find_hamming_components(fingerprints, max_distance):
    return components(
        fingerprints, lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def find_repeated_spans(texts, length):
    """Yield the maximal repeated spans and the remaining bytes of each text, in corpus order."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_contamination(texts, benchmark_items, ngram_size=13):
    """Yield each text's word count, contaminated word count and sorted matching item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if tokens := words(text):
            for start in range(max(len(tokens) - ngram_size + 1, 1)):
                item_ids_by_ngram[tuple(tokens[start : start + ngram_size])].add(
                    item_id
                )
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for tokens in map(words, texts):
        matched_positions, matched_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(tokens) - length + 1):
                if (
                    ngram := tuple(tokens[start : start + length])
                ) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        yield len(tokens), len(matched_positions), sorted(matched_ids - {None})
