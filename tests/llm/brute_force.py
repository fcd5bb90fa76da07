"""Pure Python reference implementations of the text operators, over ``(doc_id, text)`` rows."""

import math
import random
import re
import string
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset for order-insensitive comparison."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def generate_text(seed: int, num_words: int, vocab_size: int = 100_000) -> str:
    """Generate deterministic synthetic text for tests."""
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=num_words)
    )


def deduplicate_and_sort(rows):
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))


def contamination(rows, items, window_words=10):
    """Yield ``(doc_id, n_words, matched positions, item ids)`` for each distinct row."""

    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").translate(_ASCII_LOWERCASE_TABLE),
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in items:
        item_words = tokenize(text)
        for start in range(
            max(len(item_words) - window_words, 0) + 1 if item_words else 0
        ):
            ngram_index[item_words[start : start + window_words]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in set(rows):
        doc_words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(doc_words) - size + 1):
                if doc_words[start : start + size] in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[doc_words[start : start + size]]
        yield doc_id, len(doc_words), sorted(matched_positions), sorted(
            matched_ids - {None}
        )


def shingle_set(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    )


def find_jaccard_components(rows, width, threshold):
    """Yield ``(doc_id, n_shingles, component_id)`` for each row, comparing all pairs that share a shingle."""
    sets = [shingle_set(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for index, shingles in enumerate(sets):
        for shingle in shingles:
            inverted_index[shingle].append(index)
    components = {index: {index} for index in range(len(rows))}
    for a, b in {
        pair
        for postings in set(map(tuple, inverted_index.values()))
        for pair in combinations(postings, 2)
    }:
        if b not in components[a] and len(sets[a] & sets[b]) >= Fraction(
            str(threshold)
        ) * len(sets[a] | sets[b]):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    for index, (doc_id, _) in enumerate(rows):
        yield doc_id, len(sets[index]), min(
            {rows[member][0] for member in components[index]} - {None}, default=None
        )


def remove_duplicate_lines(rows, window_size=3):
    """Return ``(doc_id, text, n_lines, n_lines_removed)`` for each row."""
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        lines, removed = [] if text is None else text.split("\n"), set()
        non_blank = [
            line_no
            for line_no, line in enumerate(lines)
            if line.strip(string.whitespace)
        ]
        for start in range(len(non_blank) - window_size + 1):
            window = tuple(
                lines[line_no] for line_no in non_blank[start : start + window_size]
            )
            if window in seen:
                removed.update(
                    range(non_blank[start], non_blank[start + window_size - 1] + 1)
                )
            seen.add(window)
        deduped = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        results[doc_id, text] = (
            doc_id,
            None if text is None else deduped,
            len(lines),
            len(removed),
        )
    return [results[row] for row in rows]


def remove_duplicate_substrings(rows, length):
    """Return ``(doc_id, n_bytes, removed spans, remaining bytes)`` for each row."""
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        content = (text or "").encode()
        mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if content[start : start + length] in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(content[start : start + length])
        deduped = bytes(
            byte for byte, is_duplicate in zip(content, mask) if not is_duplicate
        )
        results[doc_id, text] = (
            doc_id,
            len(content),
            [match.span() for match in re.finditer(b"\1+", mask)],
            deduped,
        )
    return [results[row] for row in rows]


def ngram_buckets(text, max_n=3, num_buckets=10_000):
    """Return the text's word count and the hash bucket of each of its n-grams."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )
    ngrams = (
        words[i : i + size]
        for size in range(1, max_n + 1)
        for i in range(len(words) - size + 1)
    )
    return len(words), [
        zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams
    ]


def importance_ranks(rows, target_texts, percent=5):
    """Return ``(doc_id, n_features, weight, score, rank)`` for each row."""
    features = [ngram_buckets(text) for _, text in rows]
    source_counts = Counter(bucket for _, buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in ngram_buckets(text)[1]
    )
    totals = source_counts.total() + 10_000, target_counts.total() + 10_000
    ratios = (
        (target_counts[bucket] + 1)
        * totals[0]
        / ((source_counts[bucket] + 1) * totals[1])
        for bucket in range(10_000)
    )
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    results = []
    for (doc_id, _), (_, buckets) in zip(rows, features):
        id_hash = int(
            sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        weight = sum(log_ratios[bucket] for bucket in buckets)
        gumbel_noise = -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        results.append(
            (doc_id, len(buckets), weight, weight + math.floor(gumbel_noise))
        )
    eligible = [i for i, (num_words, _) in enumerate(features) if num_words >= 20]
    eligible.sort(key=lambda i: (-results[i][3], rows[i][0] is None, rows[i][0] or 0))
    ranks = {
        i: rank for rank, i in enumerate(eligible[: percent * len(eligible) // 100], 1)
    }
    return [(*result, ranks.get(i)) for i, result in enumerate(results)]


def trie_nodes(conversations):
    """Yield one report row per trie node, given a mapping of conversation ID to its ``(role, text)`` turns."""
    node_ids, nodes = {}, []
    for conv_id, turns in sorted(conversations.items()):
        parent = None
        for depth, turn in enumerate([("", ""), *turns]):
            if (parent, turn) not in node_ids:
                node_ids[parent, turn] = len(nodes)
                nodes.append(
                    {
                        "parent": parent,
                        "depth": depth,
                        "chars": len(turn[1]),
                        "members": [],
                        "children": [],
                    }
                )
            parent = node_ids[parent, turn]
            nodes[parent]["members"].append(conv_id)
    for node in reversed(nodes):
        members, children, parent_conv_id = node["members"], node["children"], None
        num_leaves = sum(count for count, _ in children) or 1
        chars_saved = (len(members) - 1) * node["chars"] + sum(
            total for _, total in children
        )
        if node["parent"] is not None:
            nodes[node["parent"]]["children"].append((num_leaves, chars_saved))
            parent_conv_id = nodes[node["parent"]]["members"][0]
        terminal_hash = sha256(
            ",".join(
                str(member)
                for member in members
                if len(conversations[member]) == node["depth"]
            ).encode()
        )
        yield members[0], node["depth"], parent_conv_id, len(members), len(
            children
        ), num_leaves, chars_saved, terminal_hash.hexdigest()
