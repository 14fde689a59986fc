"""Synthetic text generators and pure-Python reference implementations of the operators."""

import random
import re
import string
from itertools import combinations

DOCS_SCHEMA = "doc_id bigint, text string"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(n, seed, letters=string.ascii_lowercase):
    """Generate ``n`` random words, with a different sequence for each seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 12))) for _ in range(n)]


def make_text(n, seed, letters=string.ascii_lowercase):
    return " ".join(words(n, seed, letters))


def replace_words(text, n_edits, seed):
    """Replace ``n_edits`` randomly chosen words in the text."""
    tokens = text.split(" ")
    positions = random.Random(seed).sample(range(len(tokens)), n_edits)
    for position, word in zip(positions, words(n_edits, f"edit {seed}")):
        tokens[position] = word
    return " ".join(tokens)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def shingle_set(text, size=5):
    tokens = split_words(text)
    starts = range(max(len(tokens) - size + 1, 1) if tokens else 0)
    return {tuple(tokens[start : start + size]) for start in starts}


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in component_by_node.items()}


def find_similarity_components(texts):
    """Map each text's key to its connected component, using all-pairs shingle Jaccard similarity."""
    shingle_sets = {key: shingle_set(text) for key, text in texts.items()}
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(shingle_sets.items(), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= 75 * len(a | b)
    ]
    return components(texts, edges)
