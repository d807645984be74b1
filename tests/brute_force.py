"""Brute-force reference implementations of the algorithms that have no SQL reference query."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq


def users(edges) -> list:
    return sorted({user for edge in edges for user in edge})


def adjacency_lists(edges) -> dict:
    adjacency = defaultdict(set)
    for follower, followee in edges:
        adjacency[follower].add(followee)
    return adjacency


def reverse_edges(edges) -> set[tuple]:
    return {(b, a) for a, b in edges}


def shortest_distances(adjacency: dict, source) -> dict:
    distances, queue = {source: 0}, [source]
    for user in queue:
        for neighbor in adjacency[user]:
            if neighbor not in distances:
                distances[neighbor] = distances[user] + 1
                queue.append(neighbor)
    return distances


def friends_of_friends(edges, top_k: int = 10) -> list[tuple]:
    adjacency, rows = adjacency_lists(edges), []
    for user in list(adjacency):
        path_counts = Counter(
            candidate
            for via in adjacency[user]
            for candidate in adjacency[via] - adjacency[user] - {user}
        )
        top_candidates = sorted(
            path_counts, key=lambda candidate: (-path_counts[candidate], candidate)
        )[:top_k]
        rows += [
            (user, pos + 1, candidate, path_counts[candidate])
            for pos, candidate in enumerate(top_candidates)
        ]
    return rows


def core_numbers(edges) -> list[tuple]:
    adjacency = adjacency_lists(
        {(a, b) for a, b in set(edges) | reverse_edges(edges) if a != b}
    )
    core, core_by_user, k = set(adjacency), {}, 1
    while core:
        if low_degree_users := {
            user for user in core if len(adjacency[user] & core) < k
        }:
            core -= low_degree_users
        else:
            core_by_user |= dict.fromkeys(core, (k, len(core)))
            k += 1
    return [(user, len(adjacency[user]), *core_by_user[user]) for user in adjacency]


def transition_matrix(edges) -> np.ndarray:
    """Return the transition probabilities between users, indexed in the order of :func:`users`."""
    user_index = {user: i for i, user in enumerate(users(edges))}
    matrix = np.zeros((len(user_index), len(user_index)))
    for follower, followee in edges:
        matrix[user_index[follower], user_index[followee]] = 1
    return matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)


def stationary_ranks(edges, damping: float = 0.85) -> dict:
    matrix = transition_matrix(edges)
    n_users = len(matrix)
    matrix[matrix.sum(axis=1) == 0] = 1 / n_users
    ranks = np.linalg.solve(
        np.eye(n_users) - damping * matrix.T, np.full(n_users, 1 - damping)
    )
    return dict(zip(users(edges), ranks))


def words(line: str) -> list[str]:
    line = line.lower()
    url_pattern = r"(https?|ftp)://[-a-z0-9+&@#/%?=~_|!:,.;]*[-a-z0-9+&@#/%=~_|]"
    for noise_pattern in (r"<ref[^>]*>", r"</ref[^>]*>", url_pattern):
        line = re.sub(noise_pattern, " ", line)
    return re.findall(r"[a-z]+(?:'[a-z]+)*", line)


def phrase_counts(lines, length: int) -> Counter:
    return Counter(
        " ".join(tokens[start : start + length])
        for tokens in map(words, lines)
        for start in range(len(tokens) - length + 1)
    )
