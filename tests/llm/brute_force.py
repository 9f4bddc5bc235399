"""Row-by-row reference implementations of the corpus operators in plain Python."""

import re
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from tillcast.llm.tokenizing import vocabulary_path

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
# Maps each base secret kind to (pattern, capture group, minimum length of that group).
_SECRET_RULES = {
    "assign": (
        rf"""(?ai)({_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def token_ids(text: str | None, name: str, end_id: int) -> bytes:
    ids = tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, end_id], "<u4").tobytes()


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + shingle_size]), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_component_roots(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def hamming_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return find_component_roots(fingerprints, edges)


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in _SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def build_benchmark_ngrams(items, ngram_size: int) -> dict[tuple, set]:
    ngrams = {}
    for item_id, text in items:
        words = [match[0] for match in _words(text)]
        for i in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngrams.setdefault(tuple(words[i : i + ngram_size]), set()).add(item_id)
    return ngrams


def measure_contamination(text: str | None, ngrams: dict[tuple, set]) -> tuple:
    """Return the word count, matched word count, matched benchmark item ids and matched spans."""
    matches = _words(text)
    words = [match[0] for match in matches]
    hit_positions = set()
    item_ids = set()
    for size in set(map(len, ngrams)):
        for i in range(len(words) - size + 1):
            if source_ids := ngrams.get(tuple(words[i : i + size])):
                hit_positions.update(range(i, i + size))
                item_ids |= source_ids
    starts = [
        matches[i].start() for i in sorted(hit_positions) if i - 1 not in hit_positions
    ]
    ends = [
        matches[i].end() for i in sorted(hit_positions) if i + 1 not in hit_positions
    ]
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        list(zip(starts, ends)),
    )


def _words(text: str | None) -> list[re.Match]:
    return list(_WORD_PATTERN.finditer((text or "").encode().lower().decode()))
