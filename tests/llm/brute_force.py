"""Brute-force Python reference implementations of the corpus operators, for small inputs."""

import math
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterable
from itertools import combinations, groupby

from tokenizers import Tokenizer

from filmstrata.llm import secrets


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_jaccard_pairs(
    docs: list[tuple], shingle_size: int, threshold_pct: int
) -> tuple[dict, list[tuple]]:
    """Return each document's shingles and all document pairs that meet the Jaccard threshold."""
    shingles = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {" ".join(words[i : i + shingle_size]) for i in starts}
    pairs = [
        (a, b)
        for (a, x), (b, y) in combinations(shingles.items(), 2)
        if 100 * min(len(x), len(y)) >= threshold_pct * max(len(x), len(y)) > 0
        and 100 * (overlap := len(x & y)) >= threshold_pct * (len(x) + len(y) - overlap)
    ]
    return shingles, pairs


def find_near_duplicates(
    docs: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    """Return (doc_id, shingle count, component ID) for each document."""
    shingles, pairs = find_jaccard_pairs(docs, shingle_size, threshold_pct)
    component_ids = connected_components(shingles, pairs)
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id, _ in docs
    ]


def remove_repeated_spans(docs: list[tuple], window_size: int) -> list[tuple]:
    """Return (doc_id, original byte count, removed spans, retained bytes) for each document."""
    seen, results = set(), []
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        runs = [
            list(run)
            for masked, run in groupby(range(len(data)), mask.__getitem__)
            if masked
        ]
        retained = bytes(byte for byte, masked in zip(data, mask) if not masked)
        results.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained)
        )
    return results


def find_similar_vectors(rows: list[tuple], threshold: float) -> list[tuple]:
    """Cluster (vec_id, vector, label) rows by cosine similarity within each label.

    Return (vec_id, neighbor count, component ID, keep flag) for each row.
    """
    valid_vectors = [
        (vec_id, vector, label, math.hypot(*vector))
        for vec_id, vector, label in rows
        if label is not None and vector and any(vector)
        if all(x is not None and math.isfinite(x) for x in vector)
    ]
    edges = [
        (a, b)
        for (a, x, label_a, norm_a), (b, y, label_b, norm_b) in combinations(
            valid_vectors, 2
        )
        if label_a == label_b and len(x) == len(y)
        if math.sumprod(x, y) / (norm_a * norm_b) >= threshold
    ]
    component_ids = connected_components([row[0] for row in rows], edges)
    degrees = dict.fromkeys(component_ids, 0)
    for edge in edges:
        for node in edge:
            degrees[node] += 1
    return [
        (i, degrees[i], component_ids[i], component_ids[i] == i) for i, _, _ in rows
    ]


def secret_spans(text: str | None) -> tuple:
    """Return the (kind, start, end) spans found by applying every secret rule to the full text.

    Access key and hex string lengths are checked after matching.
    """
    relaxed_rules = {"access": ("AKIA[A-Z0-9]+", 18), "hex": ("[0-9a-f]+", 16)}
    spans = []
    for rule in secrets.RULES:
        pattern, min_length = relaxed_rules.get(
            rule.kind, (rule.pattern, rule.min_length)
        )
        matches = re.finditer(pattern, text or "", re.ASCII)
        spans += [
            (rule.kind, *m.span()) for m in matches if len(m[rule.group]) >= min_length
        ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def count_subword_tokens(
    rows: Iterable[tuple], tokenizer_path: str, capacity: int
) -> Counter:
    """Tokenize each full text and split it into chunks of at most `capacity` tokens.

    Return a Counter of (doc_id, piece, start, length, checksum) tuples.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    chunk_counts = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            checksum = zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk))
            chunk_counts[doc_id, chunk_index, start, len(chunk), checksum] += 1
    return chunk_counts
