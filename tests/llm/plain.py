"""Brute-force reference implementations of the operators, written from their definitions."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np

from tests import plain_graphs


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lowercase_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def label_connected_components(ids, edges):
    """Label each row with the smallest non-null ID in its component. ``edges`` use row indices."""
    self_loops = [(row, row) for row in range(len(ids))]
    root_by_row = {
        row: root
        for row, root, _ in plain_graphs.connected_components([*edges, *self_loops])
    }
    ids_by_root = defaultdict(list)
    for row, record_id in enumerate(ids):
        ids_by_root[root_by_row[row]] += [record_id] * (record_id is not None)
    return [min(ids_by_root[root_by_row[row]], default=None) for row in range(len(ids))]


def expected_near_duplicates(documents):
    tokenized = [words(lowercase_ascii(text)) for _, text, *_ in documents]
    shingle_sets = [
        set(sliding_windows(tokens, min(5, len(tokens)))) if tokens else set()
        for tokens in tokenized
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if 0 < 3 * max(len(left), len(right)) <= 4 * min(len(left), len(right))
        and 175 * len(left & right) >= 75 * (len(left) + len(right))
    ]
    ids = [document[0] for document in documents]
    labelled = zip(ids, shingle_sets, label_connected_components(ids, edges))
    return [
        (doc_id, len(shingles), cluster_id, doc_id == cluster_id)
        for doc_id, shingles, cluster_id in labelled
    ]


def expected_vector_duplicates(vectors, min_cosine=0.93):
    blocks = defaultdict(dict)
    for row, (_, embedding, label) in enumerate(vectors):
        values = np.array(embedding or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            blocks[label, len(values)][row] = values / np.linalg.norm(values)
    edges = [
        (a, b)
        for block in blocks.values()
        for a, b in combinations(block, 2)
        if block[a] @ block[b] >= min_cosine
    ]
    degrees = Counter(row for edge in edges for row in edge)
    ids = [vector[0] for vector in vectors]
    labelled = enumerate(zip(ids, label_connected_components(ids, edges)))
    return [
        (vec_id, degrees[row], cluster_id, vec_id == cluster_id)
        for row, (vec_id, cluster_id) in labelled
    ]


def compute_mix_targets(sizes, weight_cycle=(5, 2, 1), volume=1.5, max_copies=2):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[index % len(weight_cycle)]
        for index, source in enumerate(sources)
    }
    capped_targets = {}
    while True:
        budget = volume * sum(sizes.values()) - sum(capped_targets.values())
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        targets = {
            source: budget * uncapped[source] / sum(uncapped.values())
            for source in uncapped
        }
        over_cap = [
            source for source in targets if targets[source] > max_copies * sizes[source]
        ]
        if not over_cap:
            return capped_targets | targets
        capped_targets |= {
            source: float(max_copies * sizes[source]) for source in over_cap
        }


def compute_word_scores(texts, held_out):
    """Return total, in-vocabulary and training token counts and the add-one score for each text."""
    tokenized = [[*words(lowercase_ascii(text)), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    return [
        (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            math.fsum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens
            ),
        )
        for tokens in tokenized
    ]


class ReferenceContextTrees:
    """Recursive context-tree weighting, with Krichevsky-Trofimov (KT) estimates as products."""

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        for text in texts:
            for bit_prefix, context, bit in self.decisions(text):
                for length in range(depth + 1):
                    self.counts[bit_prefix, context[:length]][bit] += 1
                    self.children[bit_prefix, context[:length]].add(
                        context[: length + 1]
                    )
        self.log_weighted = cache(self._log_weighted)

    def decisions(self, text):
        data = b"\xff" * self.depth + lowercase_ascii(text).encode() + b"\xff"
        for offset in range(self.depth, len(data)):
            bits = f"{data[offset]:08b}"
            for bit_index in range(8):
                yield bits[:bit_index], data[offset - self.depth : offset][::-1], int(
                    bits[bit_index]
                )

    def _log_weighted(self, bit_prefix, context, path=None, bit=None):
        """Return the node's weighted log probability of training bits, plus ``bit`` if on ``path``."""
        zeros, ones = self.counts[bit_prefix, context]
        zeros, ones = zeros + (bit == 0), ones + (bit == 1)
        log_kt = sum(
            math.log(seen + 0.5) for count in (zeros, ones) for seen in range(count)
        )
        log_kt -= sum(math.log(seen + 1) for seen in range(zeros + ones))
        if len(context) == self.depth:
            return log_kt
        path_child = path and path[: len(context) + 1]
        other_children = self.children[bit_prefix, context] - {path_child}
        log_children = sum(
            self.log_weighted(bit_prefix, child) for child in other_children
        )
        log_children += (
            self.log_weighted(bit_prefix, path_child, path, bit) if path else 0
        )
        return np.logaddexp(log_kt, log_children) - math.log(2)

    def log10p(self, text):
        return sum(
            self.log_weighted(bit_prefix, b"", context, bit)
            - self.log_weighted(bit_prefix, b"")
            for bit_prefix, context, bit in self.decisions(text)
        ) / math.log(10)


def quality_measurements(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = sliding_windows(tokens, 5)
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def remove_duplicate_spans(texts, min_bytes):
    """Yield the byte length, removed duplicate spans and remaining bytes of each text."""

    def byte_windows(data):
        return (
            data[offset : offset + min_bytes]
            for offset in range(len(data) - min_bytes + 1)
        )

    encoded_texts = [(text or "").encode() for text in texts]
    hash_counts = Counter(
        hashlib.md5(window).digest()
        for data in encoded_texts
        for window in byte_windows(data)
    )
    for data in encoded_texts:
        mask = bytearray(len(data))
        for offset, window in enumerate(byte_windows(data)):
            if hash_counts[hashlib.md5(window).digest()] > 1:
                mask[offset : offset + min_bytes] = b"x" * min_bytes
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        yield len(data), spans, bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )


def find_entity_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_card_number(match):
        luhn_terms = (
            sum(divmod(d * (1 + k % 2), 10))
            for k, d in enumerate(extract_digits(match)[::-1])
        )
        return 16 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0

    def is_ipv4_address(match):
        return all(float(octet) <= 255 for octet in match.split("."))

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ipv4_address),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card_number),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    ]
    return [
        (entity_type, *match.span())
        for entity_type, pattern, is_valid in detectors
        if re.search("[@0-9]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
