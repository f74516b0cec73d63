"""Reference implementations of the exact operators, processing one row or pair at a time."""

import re
from collections import Counter
from itertools import combinations

import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def deduplicate_passages(rows, window_size):
    """Yield the words of each (id, text) row, dropping n-grams found in a lower-id document."""
    min_doc_ids = {}
    for doc_id, text in sorted(row for row in rows if None not in row):
        for ngram in sliding_windows(split_words(text), window_size):
            min_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        removed_positions = {
            start + offset
            for start, ngram in enumerate(sliding_windows(words, window_size))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
            for offset in range(window_size)
        }
        yield [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]


def fingerprint(text, shingle_words=3):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = sliding_windows(words, min(shingle_words, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_fingerprints(hashes, max_distance):
    """Cluster unsigned SimHashes by Hamming distance; map each id to its component's minimum id."""
    groups = {doc_id: {doc_id} for doc_id in hashes}
    for a, b in combinations(hashes, 2):
        if (
            groups[a] is not groups[b]
            and (hashes[a] ^ hashes[b]).bit_count() <= max_distance
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in groups.items()}


def find_repeated_positions(words, size):
    ngrams = sliding_windows(words, size)
    counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    return {start + offset for start in starts for offset in range(size)}


def compute_repetition_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(find_repeated_positions(words, 3)),
    )


def compute_mix_targets(sizes, weights, max_rate=3):
    """Allocate the total size by weight, redistributing any excess over a source's cap."""
    capped = {}
    while True:
        active = [source for source in sizes if source not in capped]
        budget = sum(sizes.values()) - sum(capped.values())
        shares = {
            s: budget * weights[s] / sum(weights[other] for other in active)
            for s in active
        }
        newly_capped = {
            s: max_rate * sizes[s] for s in active if shares[s] > max_rate * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def top_k(queries, rows, k):
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, v)), i) for i, v in rows if i != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score
