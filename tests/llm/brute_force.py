"""Brute-force reference implementations of the operators."""

import re
from collections import Counter

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def document_order(row):
    doc_id, text = row
    return (
        doc_id is None,
        doc_id or 0,
        to_signed_int64(xxhash.xxh64_intdigest((text or "").encode(), 42)),
    )


def removed_symbols(rows, tokenize, window):
    """Map each distinct (doc_id, text) to a mask of the symbols covered by a duplicate of an earlier window."""
    seen, masks = set(), {}
    for row in sorted(set(rows), key=document_order):
        symbols = tokenize(row[1])
        masks[row] = [False] * len(symbols)
        for start in range(len(symbols) - window + 1):
            if symbols[start : start + window] in seen:
                masks[row][start : start + window] = [True] * window
            seen.add(symbols[start : start + window])
    return masks


def flags_to_spans(flags):
    return [match.span() for match in re.finditer(b"\x01+", bytes(flags))]


def simhash(text, width=4):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [
            words[start : start + width]
            for start in range(max(len(words) - width + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def hamming_components(fingerprints, max_distance):
    """Map each fingerprint to its connected component, linking pairs within Hamming distance `max_distance`."""
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left in components:
        for right in components:
            if (
                components[left] is not components[right]
                and ((left ^ right) % 2**64).bit_count() <= max_distance
            ):
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components


def text_counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        base_failed,
    )


def base_secrets(text):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def top_inner_products(vectors, queries, k):
    results = []
    for query_id, query in queries:
        candidates = (
            (vec_id, vector) for vec_id, vector in vectors if vec_id != query_id
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results
