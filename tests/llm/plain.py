"""Pure-Python reference implementations of the operators, used to verify the Spark jobs."""

import hashlib
import math
import operator
import re
import struct
from collections import Counter
from fractions import Fraction
from itertools import combinations


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def windows(sequence, size):
    return [
        tuple(sequence[start : start + size])
        for start in range(len(sequence) - size + 1)
    ]


def covered_positions(starts, size):
    return {start + offset for start in starts for offset in range(size)}


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(windows(tokens, 3))
    repeated_count = len(
        covered_positions(
            [
                start
                for start, window in enumerate(windows(tokens, 3))
                if trigram_counts[window] > 1
            ],
            3,
        )
    )
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 50 or 100 * repeated_count > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        failed,
    )


def contamination(docs, items, size=10):
    """Yield each document's ID, word count, contaminated word positions and sorted matching item IDs."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = {}
    for item_id, text in items:
        for window in (
            windows(tokenize(text), min(size, len(tokenize(text))))
            if tokenize(text)
            else ()
        ):
            ngram_index.setdefault(window, set()).add(item_id)
    lengths = {len(window) for window in ngram_index}
    for doc_id, text in docs:
        tokens, matched_positions, matched_ids = tokenize(text), set(), set()
        for length in lengths:
            for start, window in enumerate(windows(tokens, length)):
                if window in ngram_index:
                    matched_positions |= covered_positions([start], length)
                    matched_ids |= ngram_index[window]
        yield doc_id, len(tokens), sorted(matched_positions), sorted(
            str(item) for item in matched_ids if item is not None
        )


def remove_repeated_spans(docs, size=50):
    """Yield each document's ID, word count, removed word positions and remaining words."""
    min_doc_ids = {}
    for doc_id, text in docs:
        for window in windows(words(text), size) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text in docs:
        tokens = words(text)
        duplicate_starts = [
            i
            for i, window in enumerate(windows(tokens, size))
            if doc_id is not None and min_doc_ids[window] < doc_id
        ]
        removed = covered_positions(duplicate_starts, size)
        yield doc_id, len(tokens), sorted(removed), [
            word for i, word in enumerate(tokens) if i not in removed
        ]


def shingles(text, size):
    tokens = words(lower(text))
    return set(windows(tokens, min(size, len(tokens)))) if tokens else set()


def near_duplicates(docs, size, similarity):
    """Yield each document's ID, shingle count, component ID and keep flag, using all-pairs Jaccard similarity."""
    shingle_sets, labels = [shingles(text, size) for _, text in docs], list(
        range(len(docs))
    )
    candidates = [
        i
        for i, (doc_id, _) in enumerate(docs)
        if doc_id is not None and shingle_sets[i]
    ]
    threshold = Fraction(str(similarity))
    for left, right in combinations(candidates, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if (
            overlap
            and Fraction(
                overlap, len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
            )
            >= threshold
        ):
            old_label, new_label = labels[left], labels[right]
            labels = [new_label if label == old_label else label for label in labels]
    for i, (doc_id, _) in enumerate(docs):
        min_doc_id = min(
            docs[j][0] for j, label in enumerate(labels) if label == labels[i]
        )
        yield doc_id, len(shingle_sets[i]), min_doc_id, doc_id == min_doc_id


class KneserNey:
    """An interpolated Kneser-Ney character 4-gram model over lowercase letters and single spaces."""

    def __init__(self, texts):
        self.counts = {4: Counter(gram for text in texts for gram in self.grams(text))}
        for order in (3, 2, 1):
            self.counts[order] = Counter(gram[1:] for gram in self.counts[order + 1])

    @staticmethod
    def grams(text):
        return windows(
            "   "
            + "".join(word + " " for word in re.findall(r"[^\W\d_]+", text.lower())),
            4,
        )

    def probability(self, gram):
        if not gram:
            return 2**-15
        counts = self.counts[len(gram)]
        context_counts = [
            count for other, count in counts.items() if other[:-1] == gram[:-1]
        ]
        if not context_counts:
            return self.probability(gram[1:])
        count_of_counts = Counter(counts.values())
        discount = (count_of_counts[1] + 1) / (
            count_of_counts[1] + 2 * count_of_counts[2] + 2
        )
        return (
            max(counts[gram] - discount, 0)
            + discount * len(context_counts) * self.probability(gram[1:])
        ) / sum(context_counts)

    def cross_entropy(self, text):
        return -sum(
            math.log2(self.probability(gram)) for gram in self.grams(text)
        ) / len(self.grams(text))


def runs(sequence, min_repeats=4, min_length=6):
    """Return every periodic run as (start, length, period), by brute force over all periods and positions."""
    min_periods = {}
    for period in range(1, len(sequence) // min_repeats + 1):
        match_mask = bytes(map(operator.eq, sequence, sequence[period:]))
        for match in re.finditer(b"\x01{%d,}" % period, match_mask):
            min_periods.setdefault((match.start(), len(match[0]) + period), period)
    valid_runs = [
        (*span, period)
        for span, period in min_periods.items()
        if span[1] >= max(min_length, min_repeats * period)
    ]
    return sorted(valid_runs, key=lambda run: (run[0], run[2]))


def periodic_run_report(sequence):
    periodic_runs = runs(sequence)
    dropped = {
        i
        for start, length, period in periodic_runs
        for i in range(start + period, start + length)
    }
    top_run = max(periodic_runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    return (
        len(periodic_runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        sha256("".join("%d,%d,%d\n" % run for run in periodic_runs)),
        sha256(" ".join(word for i, word in enumerate(sequence) if i not in dropped)),
        len(sequence),
        len(dropped),
    )


def mixture_targets(sizes, weights, share=1, max_epochs=3):
    """Allocate the word budget by weight, repeatedly capping sources at ``max_epochs`` and redistributing the excess."""
    targets, budget = {
        source: 0 for source in sizes if not weights.get(source)
    }, share * sum(sizes.values())
    while len(targets) < len(sizes):
        remaining = [source for source in sizes if source not in targets]
        words_per_weight = Fraction(budget - sum(targets.values())) / sum(
            Fraction(weights[source]) for source in remaining
        )
        allocations = {
            source: words_per_weight * Fraction(weights[source]) for source in remaining
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in remaining
            if allocations[source] > max_epochs * sizes[source]
        }
        targets |= capped or allocations
    return targets


def source_divergences(rows, min_docs=30, smoothing=5, top_terms=50):
    """Yield ranked pairwise source distances and overrepresented terms per language from (lang, source, text) rows."""
    pattern = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
    rows = [
        (lang or "", source or "", re.findall(pattern, lower(text)))
        for lang, source, text in rows
    ]
    for lang in {row[0] for row in rows}:
        docs = [row[1:] for row in rows if row[0] == lang]
        vocab = [
            term
            for term, n in Counter(
                term for _, terms in docs for term in set(terms)
            ).items()
            if n >= min_docs
        ]

        def compute_distribution(source_filter):
            counts = Counter(
                term
                for source, terms in docs
                if source_filter in (source, None)
                for term in terms
            )
            total = sum(counts[term] + smoothing for term in vocab)
            return {
                term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocab
            }, counts

        (baseline, _), by_source = compute_distribution(None), {
            source: compute_distribution(source)
            for source in {source for source, _ in docs}
        }
        for source, (dist, counts) in by_source.items():
            other_dists = {
                other: other_dist
                for other, (other_dist, _) in by_source.items()
                if other != source
            }
            distances = {
                other: sum(abs(dist[term] - other_dist[term]) for term in vocab)
                for other, other_dist in other_dists.items()
            }
            term_scores = {
                term: dist[term] - baseline[term]
                for term in vocab
                if counts[term] and dist[term] > baseline[term]
            }
            for section, values, limit in (
                ("pair", distances, None),
                ("term", term_scores, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                yield from (
                    (lang, source, section, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                )
