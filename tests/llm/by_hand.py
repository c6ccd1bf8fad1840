"""Simple, unoptimised reference implementations shared by the operator tests."""

import hashlib
import re

import xxhash

from tests.support.expected import find_connected_components


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_hashes(text, shingle_size):
    """Return the unsigned hash of each word shingle, preserving order and duplicates."""
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else []
    return [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_size]), 42)
        for start in starts
    ]


def signed(number):
    return (number + 2**63) % 2**64 - 2**63


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def compute_component_ids(ids, edges):
    """Return the smallest non-null ID in each entry's connected component. Edges are pairs of indices into `ids`."""
    components = find_connected_components(range(len(ids)), edges)
    return [
        min((ids[j] for j in components[i] if ids[j] is not None), default=None)
        for i in range(len(ids))
    ]
