"""Brute-force reference implementations of the corpus operators, intended for small inputs."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

_BASE_SECRET_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_repeated_spans(texts: dict, window: int) -> dict:
    """Map each document ID to its word count, removed word positions and deduplicated text."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        tokens, removed = words(texts[doc_id]), set()
        for start in range(len(tokens) - window + 1):
            if (ngram := " ".join(tokens[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        result[doc_id] = (
            len(tokens),
            removed,
            " ".join(word for i, word in enumerate(tokens) if i not in removed),
        )
    return result


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words((text or "").encode().lower().decode())
    return frozenset(
        " ".join(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def find_similar_pairs(shingle_sets: dict, threshold: Fraction) -> dict:
    """Return the Jaccard similarity of every ID pair that scores at least `threshold`."""
    postings = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            postings[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in postings.values() for pair in combinations(ids, 2)
    )
    scores = {
        (a, b): Fraction(n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {pair: score for pair, score in scores.items() if score >= threshold}


def label_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in _BASE_SECRET_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def top_k(vectors: dict, query_ids, k: int) -> list[tuple[int, int, int, int]]:
    rows = []
    for query_id in sorted(query_ids):
        scores = {
            i: sum(map(int.__mul__, vectors[query_id], vectors[i]))
            for i in vectors
            if i != query_id
        }
        top_ids = sorted(scores, key=lambda i: (-scores[i], i))[:k]
        rows += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return rows


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack `lengths` with the best-two-fit heuristic, filling one bin at a time."""
    unpacked, bins = sorted(lengths, reverse=True), []
    while unpacked:
        current_bin = []
        for length in list(unpacked):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                unpacked.remove(length)
        swap_capacity = capacity - sum(current_bin[:-1])
        pairs = [
            pair
            for pair in combinations(unpacked, 2)
            if current_bin[-1] < sum(pair) <= swap_capacity
        ]
        if pairs and len(current_bin) > 1:
            unpacked.append(current_bin.pop())
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                unpacked.remove(length)
            unpacked.sort(reverse=True)
        bins.append(sorted(current_bin))
    return bins


def hard_negatives(
    rows: dict, anchors, n_positives: int, n_negatives: int
) -> list[tuple]:
    """Mine negatives scoring 30% to 90% of each positive's score. `rows` maps IDs to `(vector, label)`."""
    triplets = []
    for anchor in anchors:
        vector, label = rows[anchor]
        scores = {
            i: sum(map(int.__mul__, vector, rows[i][0])) for i in rows if i != anchor
        }
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if rows[i][1] == label][:n_positives]:
            pos_score = scores[positive]
            negatives = [
                i
                for i in ranked
                if rows[i][1] != label
                and 30 * pos_score <= 100 * scores[i] <= 90 * pos_score
            ]
            ranked_negatives = enumerate(negatives[:n_negatives], 1)
            triplets += [
                (anchor, positive, rank, i, pos_score, scores[i])
                for rank, i in ranked_negatives
            ]
    return sorted(triplets)


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def contamination(
    text: str | None, benchmark_items: list[tuple], window: int
) -> tuple[int, set, set]:
    """Return the word count, the contaminated word positions and the IDs of matching benchmark items."""
    tokens = terms(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in benchmark_items:
        width = min(len(item := terms(item)), window)
        ngrams = {
            tuple(item[i : i + width]) for i in range(len(item) - width + 1) if width
        }
        for start in range(len(tokens) - width + 1):
            if tuple(tokens[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(tokens), matched_positions, matched_ids


def bm25_ranking(texts: dict, queries: dict, k: int) -> list[tuple]:
    term_freqs = {
        doc_id: Counter(terms(text)) for doc_id, text in texts.items() if terms(text)
    }
    total_terms = sum(tf.total() for tf in term_freqs.values())
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)

    def score_term(term: str, tf: Counter) -> int:
        idf = math.floor(
            1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 10 + 90 * tf.total() * len(term_freqs) // total_terms
        return idf * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))

    rows = []
    for query_id, text in sorted(queries.items()):
        query_terms = set(terms(text))
        scores = {
            i: sum(score_term(term, tf) for term in query_terms & tf.keys())
            for i, tf in term_freqs.items()
        }
        top_ids = sorted(
            filter(scores.get, scores), key=lambda doc_id: (-scores[doc_id], doc_id)
        )[:k]
        rows += [
            (query_id, rank, doc_id, scores[doc_id])
            for rank, doc_id in enumerate(top_ids, 1)
        ]
    return rows


def as_html(tree: tuple | str) -> str:
    """Render a tree as HTML. Each node is either a text string or a `(tag, *children)` tuple."""
    return (
        tree
        if isinstance(tree, str)
        else f"<{tree[0]}>{''.join(map(as_html, tree[1:]))}</{tree[0]}>"
    )


def remove_templates(pages: list[tuple[str, list]], min_pages: int) -> list[str]:
    """Extract each `(host, trees)` page's text, skipping subtrees on at least `min_pages` of the host's pages."""

    def get_subtrees(trees) -> set:
        return {
            node
            for tree in trees
            if isinstance(tree, tuple)
            for node in {tree} | get_subtrees(tree[1:])
        }

    def get_texts(host: str, tree: tuple | str) -> list[str]:
        if isinstance(tree, str):
            return [tree]
        return [
            text
            for child in tree[1:]
            if counts[host, tree] < min_pages
            for text in get_texts(host, child)
        ]

    counts = Counter(
        (host, subtree) for host, trees in pages for subtree in get_subtrees(trees)
    )
    return [
        "\n\n".join(text for tree in trees for text in get_texts(host, tree))
        for host, trees in pages
    ]


def tf_idf(text: str, corpus: list[str]) -> dict[str, float]:
    """Return the L2-normalized TF-IDF vector of a text's character n-grams, without feature hashing."""

    def count_ngrams(text: str) -> Counter:
        letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        return Counter(
            letters[i : i + n] for n in range(1, 5) for i in range(len(letters) - n + 1)
        )

    doc_freqs = Counter(ngram for doc in corpus for ngram in count_ngrams(doc))
    vector = {
        ngram: (1 + math.log(count))
        * (1 + math.log((1 + len(corpus)) / (1 + doc_freqs[ngram])))
        for ngram, count in count_ngrams(text).items()
    }
    norm = math.hypot(*vector.values())
    return {ngram: weight / norm for ngram, weight in vector.items()}


def class_probabilities(
    embeddings: dict, output_weights: list[list[float]], features: dict
) -> list[float]:
    hidden = [
        sum(value * embeddings[i][k] for i, value in features.items())
        for k in range(len(output_weights))
    ]
    exp_logits = [
        math.exp(math.sumprod(hidden, column)) for column in zip(*output_weights)
    ]
    return [value / sum(exp_logits) for value in exp_logits]


def merge_with_dropout(text: str, scores: dict[str, float], is_skipped) -> list[str]:
    """Apply BPE merges by highest score, leftmost on ties, except where `is_skipped(offset, piece)` is true."""
    pieces = list(enumerate(text))
    while True:
        merges = [
            (offset, left + right, i)
            for i, ((offset, left), (_, right)) in enumerate(pairwise(pieces))
        ]
        candidates = [
            merge
            for merge in merges
            if merge[1] in scores and not is_skipped(*merge[:2])
        ]
        if not candidates:
            return [piece for _, piece in pieces]
        offset, piece, i = max(candidates, key=lambda merge: scores[merge[1]])
        pieces[i : i + 2] = [(offset, piece)]
